"""Parquet storage for token ids, laid out for predicate pushdown and column pruning.

A shard is one file holding a contiguous, sorted range of ``doc_id``, with one row per document. Token ids are
a list column, so queries on the other columns never read them. Row groups and pages have a configured size,
and page indexes let filters on ``doc_id`` or token stream position skip pages. A small index table records
each shard's start offset in the stream. Both tables are published in the same commit.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sandglass.llm.batches import (
    sizes_to_offsets,
    prepare_workers,
    get_value_sizes,
    split_by_size,
)
from sandglass.llm.corpus import null_to_empty
from sandglass.llm.id_ranges import IdRanges
from sandglass.llm.word_encoder import encoder_for
from sandglass.sources.outputs import OutputFolder

TOKENS, SHARDS = "tokens", "shards"

_ROW_TYPE = (
    "shard int, doc_id bigint, shard_offset bigint, n_tokens bigint, ids array<int>"
)


@dataclass(frozen=True)
class TokenFileLayout:
    """Parquet layout settings. ``dictionary`` encoding suits frequent ids; ``delta`` needs no per-row-group dictionary."""

    encoding: Literal["dictionary", "delta"] = "dictionary"
    row_group_bytes: int = 32 * 2**20
    page_bytes: int = 256 * 2**10
    page_rows: int = 1024

    def write_options(self) -> dict[str, str | int | bool]:
        """Return the options for Spark's Parquet writer, which always adds column and offset indexes."""
        return {
            "parquet.enable.dictionary": self.encoding == "dictionary",
            # The v2 writer delta-encodes integer columns that are not dictionary-encoded.
            "parquet.writer.version": {"dictionary": "v1", "delta": "v2"}[
                self.encoding
            ],
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            # A single row can fill a page, so check the size more often than the default of every 100 rows.
            "parquet.page.size.row.check.min": 8,
        }


class TokenFiles:
    """Reads the token files in an output folder, pinned to the snapshot current at construction time."""

    def __init__(self, spark: SparkSession, folder: str):
        output = OutputFolder(spark, folder)
        manifest = output.manifest()
        self.folder = output.path
        self._tokens = output.read(TOKENS, manifest)
        self._shards = output.read(SHARDS, manifest)

    def documents(self) -> DataFrame:
        """Return ``doc_id``, ``start`` (offset in the token stream), ``n_tokens`` and ``ids`` for every document."""
        return self._placed(self._tokens)

    def between(self, start: int, end: int) -> DataFrame:
        """Return the rows of :meth:`documents` that overlap the token stream range ``[start, end)``."""
        overlaps = (F.col("shard_start") < end) & (
            F.col("shard_start") + F.col("shard_tokens") > start
        )
        shard_info = F.struct("shard", "shard_start", "longest")
        first, last = (
            self._shards.filter(overlaps)
            .agg(F.min(shard_info), F.max(shard_info))
            .first()
        )
        if first is None or end <= start:
            return self.documents().limit(0)
        # Only column-to-literal comparisons are pushed down to the page indexes.
        shard = F.col("shard")
        offset = F.col("shard_offset")
        candidates = self._tokens.filter(
            shard.between(first.shard, last.shard)
            & (
                (shard > first.shard)
                | (offset > start - first.shard_start - first.longest)
            )
            & ((shard < last.shard) | (offset < end - last.shard_start))
        )
        return self._placed(candidates).filter(
            F.col("start") + F.col("n_tokens") > start
        )

    def _placed(self, tokens: DataFrame) -> DataFrame:
        # Safe to broadcast: there are at most id_ranges.MAX_RANGES shards.
        joined_df = tokens.join(F.broadcast(self._shards), "shard")
        return joined_df.select(
            "doc_id",
            (F.col("shard_start") + F.col("shard_offset")).alias("start"),
            "n_tokens",
            "ids",
        )


def write_token_files(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    folder: str | None = None,
    layout: TokenFileLayout = TokenFileLayout(),
    shards: int | None = None,
) -> TokenFiles:
    """Encode every text with a ``tokenizers`` file, append ``end_id``, and publish the token ids to ``folder``.

    Texts are shuffled once into ``shards`` id ranges (one per shuffle partition by default). A null or
    empty text encodes to just ``end_id``. Rows are sorted by ``doc_id``, nulls first, with ties broken by text.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    broadcast_definition = spark.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )

    def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_for(broadcast_definition.value)
        next_offset = 0
        for batch in batches:
            for chunk in split_by_size(get_value_sizes(batch["text"])):
                rows = batch[chunk]
                ids = encoder.encode(rows["text"], end_id)
                offsets = next_offset + sizes_to_offsets(get_value_sizes(ids))
                next_offset = offsets[-1]
                columns = [
                    rows["shard"],
                    rows["doc_id"],
                    offsets[:-1],
                    np.diff(offsets),
                    ids,
                ]
                yield pa.record_batch(
                    columns,
                    names=["shard", "doc_id", "shard_offset", "n_tokens", "ids"],
                )

    texts = docs.select(
        F.col("doc_id").cast("bigint"), null_to_empty("text").alias("text")
    )
    ranges = IdRanges.fit(texts, shards)
    tokens = (
        texts.withColumn("shard", ranges.number(F.col("doc_id")))
        .repartitionById(len(ranges), "shard")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(encode_shard, _ROW_TYPE)
    )
    output = OutputFolder(spark, folder)
    with output.commit() as commit:
        commit.replace(
            SHARDS,
            _index_shards(
                commit.replace(TOKENS, tokens, **layout.write_options()).result()
            ),
        )
    return TokenFiles(spark, output.path)


def _index_shards(tokens: DataFrame) -> DataFrame:
    shard_sizes = tokens.groupBy("shard").agg(
        F.sum("n_tokens").alias("shard_tokens"), F.max("n_tokens").alias("longest")
    )
    return shard_sizes.withColumn(
        "shard_start",
        F.sum("shard_tokens").over(Window.orderBy("shard")) - F.col("shard_tokens"),
    )
