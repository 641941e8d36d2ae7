"""Compute checksums of formatted conversations, to validate their content against the source before training."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sandglass.llm.batches import prepare_workers
from sandglass.llm.chat import ChatTemplate

_DIGESTS_PER_BATCH = 4_096
_DIGEST_TYPE = "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"


def digest_conversations(
    formatted: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse the output of :func:`~sandglass.llm.chat.format_conversations` and return one digest row per ``conv_id``.

    ``turns_sha256`` hashes the roles and texts of all ``n_turns`` turns, with a newline after each role and text.
    ``loss_chars`` and ``loss_sha256`` cover the unescaped text in the loss spans, which may be empty, and
    ``formatted_chars`` is the length of the formatted text. Only multi-part conversations are shuffled.
    """
    text = F.col("text")
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    parsed = formatted.withColumn("turns", template.turns(text)).select(
        *("conv_id", "section", "part", "is_whole"),
        F.size("turns").alias("n_turns"),
        F.concat_ws("", lines).alias("lines"),
        F.concat_ws("", template.loss_texts(text, F.col("loss_spans"))).alias("loss"),
        F.length(text).alias("formatted_chars"),
    )
    digest_columns = F.sha2("lines", 256), F.length("loss"), F.sha2("loss", 256)
    unsplit_digests = parsed.where("is_whole").select(
        "conv_id", "n_turns", *digest_columns, "formatted_chars"
    )
    return _digest_parts(parsed.where("NOT is_whole")).union(unsplit_digests)


def _digest_parts(parts: DataFrame) -> DataFrame:
    """Hash each conversation by streaming its parts through one task in constant memory, as SHA-256 is sequential."""
    schema = to_arrow_schema(StructType.fromDDL(_DIGEST_TYPE))

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        digests = (
            _digest_conversation(*group)
            for group in groupby(rows, itemgetter("conv_id"))
        )
        while chunk := list(islice(digests, _DIGESTS_PER_BATCH)):
            yield pa.record_batch(list(zip(*chunk)), schema=schema)

    prepare_workers(parts.sparkSession)
    sorted_parts = parts.repartition("conv_id").sortWithinPartitions(
        "conv_id", "section", "part"
    )
    return sorted_parts.mapInArrow(digest_partition, _DIGEST_TYPE)


def _digest_conversation(conv_id: int | None, parts: Iterator[dict]) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        turns_hash.update(part["lines"].encode())
        loss_hash.update(part["loss"].encode())
        n_turns += part["n_turns"]
        loss_chars += len(part["loss"])
        formatted_chars += part["formatted_chars"]
    return (
        conv_id,
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )
