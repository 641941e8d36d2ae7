"""Labelled training tokens for the secret scanner's models, for use when no hand-labelled data exists.

Keys are random by construction, so positive examples are seeded random strings in common alphabets, plus
keys matched by the fixed patterns. Negative examples are identifiers built from corpus words in common
naming styles. Both the matched keys and the words come from a bounded sample of the documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sandglass.llm.arrays import bind_once
from sandglass.llm.sampling import sample_texts
from sandglass.llm.secret_scan import ACCESS_KEY_PATTERN, HEX_KEY_PATTERN

SAMPLED_DOCUMENTS = 200
RANDOM_STRINGS = 2_000

# Maximum tokens per label from one document, so that a long text cannot dominate the training set.
TOKENS_PER_DOCUMENT = 2_000

# Common source code words. They are added as an extra document, so even an empty corpus yields a model.
CODE_WORDS = (
    "get set value from index list item name type file path read write buffer string number count size length "
    "create update delete request response server client config default error message handler manager factory "
    "object class method function return result query table column row user group project build version module "
    "import export public private static abstract interface exception thread queue window layout view button "
    "event stream socket network address password keyboard maximum minimum shadow check job sync zone quick"
)

_PLAIN_WORD_PATTERN = r"\b[A-Za-z]{2,24}\b"
_IDENTIFIER_WORDS = 3


def generate_labelled_tokens(
    docs: DataFrame,
    max_documents: int = SAMPLED_DOCUMENTS,
    per_document: int = TOKENS_PER_DOCUMENT,
    n_random_strings: int = RANDOM_STRINGS,
) -> DataFrame:
    """Generate ``token`` and ``is_secret`` rows from a sample of at most ``max_documents`` documents.

    Each document contributes up to ``per_document`` identifiers and as many keys, evenly spaced across its text.
    In addition, ``n_random_strings`` synthetic keys are generated per alphabet.
    """

    def build_identifiers(words: Column) -> Column:
        starts = _evenly_spaced_indices(
            F.greatest(F.size(words) - _IDENTIFIER_WORDS + 1, F.lit(1)), per_document
        )
        return F.transform(
            starts,
            lambda start: _build_identifier(
                F.slice(words, start + 1, _IDENTIFIER_WORDS)
            ),
        )

    def sample_keys(keys: Column) -> Column:
        return F.transform(
            _evenly_spaced_indices(F.size(keys), per_document),
            lambda index: F.get(keys, index),
        )

    spark = docs.sparkSession
    sample_df = sample_texts(
        docs, docs.select("doc_id", F.lit(0).alias("label")), max_documents
    ).select("text")
    texts_df = sample_df.union(spark.range(1).select(F.lit(CODE_WORDS)))
    identifiers = bind_once(
        F.regexp_extract_all(F.lower("text"), F.lit(_PLAIN_WORD_PATTERN), 0),
        build_identifiers,
    )
    matched_keys = bind_once(
        F.regexp_extract_all(
            "text", F.lit(f"{ACCESS_KEY_PATTERN}|{HEX_KEY_PATTERN}"), 0
        ),
        sample_keys,
    )
    corpus_tokens_df = texts_df.select(
        F.stack(F.lit(2), identifiers, F.lit(False), matched_keys, F.lit(True))
    )
    synthetic_keys_df = spark.range(n_random_strings).select(
        _generate_random_strings(F.col("id")), F.lit(True)
    )
    return (
        corpus_tokens_df.union(synthetic_keys_df)
        .toDF("tokens", "is_secret")
        .select(F.explode("tokens").alias("token"), "is_secret")
    )


def _evenly_spaced_indices(count: Column, max_indices: int) -> Column:
    """Return up to ``max_indices`` evenly spaced indices below ``count``, or null if there are none."""
    return F.when(
        count > 0,
        F.sequence(F.lit(0), count - 1, F.ceil(count / max_indices).cast("int")),
    )


def _build_identifier(words: Column) -> Column:
    """Join words into an identifier, using their hash to select a naming style."""
    words_hash = F.xxhash64(words)
    numeric_suffix = F.pmod(F.xxhash64(words_hash), F.lit(10_000)).cast("string")
    camel_case = F.concat_ws("", F.transform(words, lambda word: F.initcap(word)))
    styles = [
        F.concat_ws("", words),
        F.concat_ws("_", words),
        F.concat_ws("/", words),
        F.concat_ws("-", words, numeric_suffix),
        F.upper(F.concat_ws("_", words)),
        F.concat(F.lit("--"), F.concat_ws("-", words)),
        F.concat(F.lit("__"), F.concat_ws("_", words), F.lit("__")),
        camel_case,
        F.concat(camel_case, numeric_suffix),
    ]
    return F.get(F.array(*styles), F.pmod(words_hash, F.lit(len(styles))).cast("int"))


def _generate_random_strings(seed: Column) -> Column:
    """Generate hex, base64, URL-safe base64 and single-case alphanumeric strings from the seed's hash."""
    digest = F.sha2(seed.cast("string"), 256)
    base64 = F.base64(F.unhex(digest))
    alphanumeric = F.regexp_replace(base64, "[+/=]", "")
    single_case = F.when(seed % 2 == 0, F.upper(alphanumeric)).otherwise(
        F.lower(alphanumeric)
    )
    return F.array(
        F.left(digest, F.lit(40)), base64, F.translate(base64, "+/", "-_"), single_case
    )
