"""Pipeline from raw documents to training token ids: filter, deduplicate, redact, mix and encode.

Each stage takes the session, the previous stage's output and the input directory. Its result is
materialized to shared storage before the next stage starts, so losing an executor only recomputes part
of one stage. Every stage fits its models and statistics on its own input. All stages except the last
preserve the input columns, regardless of their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sandglass.cli import main
from sandglass.llm.corpus import read_documents, resolve_tokenizer_path
from sandglass.llm.jobs import PIECE_MODEL, SOURCE_WEIGHTS, fit_quality_model
from sandglass.llm.markov import CharacterModel
from sandglass.llm.mixing import assign_cyclic_weights, mix_documents
from sandglass.llm.pieces import encode_pieces
from sandglass.llm.quality import drop_low_quality
from sandglass.llm.secret_samples import generate_labelled_tokens
from sandglass.llm.secret_scan import redact_secrets
from sandglass.llm.simhash import drop_near_duplicates
from sandglass.sources.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, short and repetitive texts, and those that do not resemble documents marked good in ``labels``.

    Texts are scored without truncation and duplicate rows are kept or dropped together. Empty input gives empty output.
    """
    return drop_low_quality(docs, fit_quality_model(docs, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, the one with the lowest id, from each group of exact and near duplicates.

    Null ids sort last. Null, empty and blank texts count as duplicates of each other. Texts are hashed without
    truncation. Empty input gives empty output.
    """
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact the secrets in each row's text and set ``n_chars`` to the length of the redacted text.

    Null text stays null, with a null length, and empty text stays empty. Texts are scanned without truncation.
    All rows are preserved, including duplicates. Empty input gives empty output.
    """
    redacted = redact_secrets(docs, CharacterModel.fit(generate_labelled_tokens(docs)))
    return redacted.withColumn("n_chars", F.length("text").cast("bigint"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to match the source weights by dropping documents or repeating them up to three times.

    A null source is treated as a separate source. Documents are sampled whole, never truncated. Null or empty text
    has no words, so it does not count towards its source's share. Empty input gives empty output.
    """
    return mix_documents(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row with SentencePiece and return ``doc_id``, ``source``, ``n_tokens`` and ``ids``.

    Null or empty text produces no ids. Texts are encoded without truncation and duplicate rows are preserved.
    Empty input gives empty output.
    """
    encoded = encode_pieces(docs, resolve_tokenizer_path(PIECE_MODEL))
    return encoded.select(
        "doc_id", "source", F.size("ids").cast("bigint").alias("n_tokens"), "ids"
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("secret_scans", redact),
    ("source_mixing", mix),
    ("sentencepiece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final materialized result."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    main(jobs={"training_tokens": run})
