"""Small test corpora. All texts, keys and labels are synthetic, and the unusual values are deliberate edge cases."""

import random
import re
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.support import INT, LONG, TEXT, create_arrow_table

COLUMNS = {
    "documents": {
        "doc_id": LONG,
        "text": TEXT,
        "lang": TEXT,
        "source": TEXT,
        "n_chars": LONG,
    },
    "labels": {"doc_id": LONG, "quality": INT, "toxic": INT},
    "conversations": {"conv_id": LONG, "turn": LONG, "role": TEXT, "text": TEXT},
}

PYTHON_OPERATORS = re.compile("Python|Pandas|Arrow")

_SYLLABLES = "ka lo mi ra te su no vi de an or el pu ti go".split()


def generate_text(seed, n_words, syllables=_SYLLABLES):
    """Generate ``n_words`` space-separated random words of one to three syllables."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "one",
    "Two  WORDS",
    "  leading and trailing  \n",
    "12345 67 !!! ###",
    "nul\x00byte \x1c\x1f separators\x85and\xa0spaces\N{IDEOGRAPHIC SPACE}that\N{LINE SEPARATOR}do not split",
    "ÉCOLE École İstanbul ΣΟΦΟΣ cafe\N{COMBINING ACUTE ACCENT} \N{COMBINING ACUTE ACCENT}x",
    "\N{PARTY POPPER}\N{PARTY POPPER} 日本語のテキストはスペースなしで書かれます \U00020000\N{REPLACEMENT CHARACTER}",
    "<s> </s> <unk> <0x41> <|endoftext|> a<|startoftext|>b \N{LOWER ONE EIGHTH BLOCK}mark it's we'll"
    + " " * 37
    + "x",
    "same line\nsame line\n\n\n \nsame line\r\nother\nsame line",
    "again and again and again and " * 9,
    "x" * 20_000,
    generate_text("long", 60_000),
]

# Covers the min and max 64-bit ids, a null id, a duplicate row, and two ids with the same text.
EDGE_CASE_ROWS = [
    *zip(
        [-(2**63), 2**63 - 1, 2**63 - 2, *range(-3, len(EDGE_CASE_TEXTS))],
        EDGE_CASE_TEXTS,
    ),
    (None, generate_text("no id", 30)),
    *[(900, generate_text("twice", 30))] * 2,
    (901, generate_text("twice", 30)),
]

# Names that the operators use for output and intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "score kept verdict n_words label place count fingerprint component_id root identity row salt size lot origin "
    "stratum copies target weight ids shard n_tokens anchors secrets prediction lang_pred col section part offset"
).split()


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_document_rows(rows):
    """Expand ``(doc_id, text[, lang[, source]])`` tuples to the full ``documents`` schema."""
    return [
        (*(*row, None, None)[:4], None if row[1] is None else len(row[1]))
        for row in rows
    ]


def table(spark, name, rows):
    return spark.createDataFrame(create_arrow_table(COLUMNS[name], rows))


def documents(spark, rows):
    return table(spark, "documents", make_document_rows(rows))


def with_conflicting_columns(df):
    return df.withColumns(
        {
            name: F.lit(f"my {name}")
            for name in (*CONFLICTING_COLUMN_NAMES, "dotted.name")
        }
    )


def write_corpus(folder, **tables):
    """Write the input tables to ``folder`` as Parquet. Omitted tables are written empty."""
    tables["documents"] = make_document_rows(tables.get("documents", []))
    for name, columns in COLUMNS.items():
        pq.write_table(
            create_arrow_table(columns, tables.get(name, [])),
            Path(folder) / f"{name}.parquet",
        )
    return str(folder)


def read_rows(folder, name="documents"):
    return pq.read_table(Path(folder) / f"{name}.parquet").to_pylist()


def to_string_array(texts):
    return pa.array([text or "" for text in texts], pa.string())


def sort_rows(rows):
    """Sort tuples with nulls first, matching the order of :func:`tests.support.rows_of`."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_matches_corpus_sql(result, folder, sql):
    """Assert that a DataFrame has the same columns, types and rows as a DuckDB query over the corpus."""
    with duckdb.connect() as connection:
        for name in COLUMNS:
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        arrow_tables = result.toArrow(), connection.sql(sql).to_arrow_table()
    actual, expected = (
        [(field.name, field.type) for field in tbl.schema] for tbl in arrow_tables
    )
    assert actual == expected
    actual, expected = (
        sort_rows(tuple(row.values()) for row in tbl.to_pylist())
        for tbl in arrow_tables
    )
    assert actual == expected
