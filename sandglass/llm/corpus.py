"""Input table schemas and readers for the text jobs, plus definitions shared by all operators."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sandglass.session import estimate_size_bytes
from sandglass.sources.inputs import table_path
from sandglass.sources.scratch import materialize

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    # Binary labels (0 or 1) for a subset of the documents.
    "labels": "doc_id bigint, quality int, toxic int",
    # One row per turn.
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

# A word is a sequence of characters other than ASCII whitespace.
WORD = r"[^\x20\x09-\x0D]+"

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

_MIN_BYTES_PER_FILE = 2**20
_SMALL_BYTES_PER_CORE = 16 * 2**20


def read_corpus(
    spark: SparkSession, input_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read one of the tables in ``SCHEMAS`` from ``<input_dir>/<table_name>.parquet``."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(input_dir, table_name)
    )


def read_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the documents. A small corpus in a few files Spark cannot split is rewritten as up to one file per core."""
    docs = read_corpus(spark, input_dir)
    n_cores = spark.sparkContext.defaultParallelism
    size_bytes = estimate_size_bytes(docs)
    n_files = min(n_cores, size_bytes // _MIN_BYTES_PER_FILE)
    if (
        size_bytes < n_cores * _SMALL_BYTES_PER_CORE
        and len(docs.inputFiles()) < n_files
    ):
        return materialize(docs.repartition(n_files, "doc_id"), "documents")
    return docs


def null_to_empty(text: Column | str) -> Column:
    """Replace null with the empty string."""
    return F.coalesce(text, F.lit(""))


def is_in_fold(fold: int, n_folds: int) -> Column:
    """Return whether a row is in ``fold``, by the CRC-32 of ``doc_id`` modulo ``n_folds``. Null ids are in no fold."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % n_folds == fold, F.lit(False)
    )


def resolve_tokenizer_path(filename: str, tokenizer_dir: str = "") -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir``, falling back to the ``TOKENIZER_DIR`` env var."""
    tokenizer_dir = tokenizer_dir or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not tokenizer_dir:
        raise ValueError(
            f"Pass the folder that holds {filename}, or set {TOKENIZER_DIR_ENV_VAR} to it."
        )
    return str(Path(tokenizer_dir, filename))
