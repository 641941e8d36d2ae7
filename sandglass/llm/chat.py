"""Format conversations as training text with a loss mask, and parse that text back into turns.

Rendering avoids building a string per turn. Offsets are computed from the segment lengths of a batch, and
markers, roles and texts are scattered from their Arrow buffers into a single preallocated output buffer.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import ArrayLike
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sandglass.llm.arrays import extract_substrings
from sandglass.llm.batches import (
    make_list_array,
    sizes_to_offsets,
    prepare_workers,
    get_value_sizes,
    split_by_size,
    make_struct_array,
    get_utf8_buffers,
)
from sandglass.llm.corpus import null_to_empty
from sandglass.session import get_shuffle_partitions
from sandglass.sources.scratch import materialize

PART_BYTES = 2**20

_ROW_TYPE = (
    "conv_id bigint, section bigint, part bigint, is_whole boolean, text string, "
    "loss_spans array<struct<start: int, end: int>>"
)


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``opening``, role, ``separator``, text, ``closing`` and a newline.

    A marker inside a role or text is escaped by inserting a backslash after its first character, even if
    backslashes are already there. Escaped content never contains a marker, and the escaping is reversible.
    """

    opening: str = "<turn>"
    separator: str = "<says>"
    closing: str = "</turn>"
    loss_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        prefix, markers = self.opening[:1], self._markers
        are_escapable = all(
            len(m) > 1 and m[0] == prefix and prefix not in m[1:] and "\\" not in m
            for m in markers
        )
        if not are_escapable or sum(
            a.startswith(b) for a in markers for b in markers
        ) > len(markers):
            raise ValueError(
                "Markers must start with one character that none repeats, differ, and hold no backslash."
            )

    def escape(self, text: Column) -> Column:
        """Escape any template markers in a role or text."""
        return F.regexp_replace(text, self._spelt_marker(""), r"$1\\$2")

    def unescape(self, text: Column) -> Column:
        """Reverse :meth:`escape`."""
        return F.regexp_replace(text, self._spelt_marker(r"\\"), "$1$2")

    def turns(self, formatted: Column) -> Column:
        """Parse formatted text into an array of turns, each with its original ``role`` and ``text``."""
        pattern = F.lit("(?s)" + "(.*?)".join(map(re.escape, self._markers)))
        return F.zip_with(
            F.regexp_extract_all(formatted, pattern, 1),
            F.regexp_extract_all(formatted, pattern, 2),
            lambda role, text: F.struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            ),
        )

    def loss_texts(self, formatted: Column, spans: Column) -> Column:
        """Extract and unescape the texts covered by the loss spans."""
        return F.transform(extract_substrings(formatted, spans), self.unescape)

    @property
    def _markers(self) -> tuple[str, str, str]:
        return self.opening, self.separator, self.closing

    def _spelt_marker(self, escape_pattern: str) -> str:
        suffixes = "|".join(re.escape(marker[1:]) for marker in self._markers)
        return rf"({re.escape(self.opening[0])}){escape_pattern}(\\*(?:{suffixes}))"


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Build each conversation's ``text`` and ``loss_spans`` from ``conv_id``, ``turn``, ``role`` and ``text`` rows.

    Spans are end-exclusive code point ranges covering the texts of the template's loss roles.
    A conversation of up to ``part_bytes`` produces one row with ``is_whole`` set, regardless of its turn numbers.
    A larger one is split at turn boundaries into rows of up to roughly that size, to be read in ``section`` and
    ``part`` order. Its sections are formatted by separate tasks.

    Input rows are not deduplicated. Null roles and texts are treated as empty strings. Null turn numbers
    sort last, and ties are broken by role and text. Rows with a null ``conv_id`` form one conversation.
    """
    prepare_workers(turns.sparkSession)
    normalized = turns.select(
        F.col("conv_id").cast("bigint"),
        F.coalesce(F.col("turn").cast("bigint"), F.lit(np.iinfo(np.int64).max)).alias(
            "turn"
        ),
        null_to_empty("role").alias("role"),
        null_to_empty("text").alias("text"),
    ).withColumn(
        "size",
        F.octet_length("role")
        + F.octet_length("text")
        + sum(map(len, template._markers)),
    )
    sizes = normalized.groupBy(F.col("conv_id").alias("large_id")).agg(
        F.sum("size").alias("size")
    )
    large_ids = materialize(
        sizes.filter(F.col("size") > part_bytes).select("large_id"),
        "large-conversations",
    )
    if large_ids.isEmpty():
        return _format_whole(normalized, template)
    is_large = F.col("conv_id").eqNullSafe(F.col("large_id"))
    parts = _format_in_parts(
        normalized.join(large_ids, is_large, "left_semi"), template, part_bytes
    )
    # Spark resamples range partition bounds on every action, so materialize the parts to keep the sections stable.
    return _format_whole(
        normalized.join(large_ids, is_large, "left_anti"), template
    ).union(materialize(parts, "chat-parts"))


def _format_whole(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    def format_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slice_batches(batches):
            zeros = np.zeros(len(batch), np.int64)
            yield _build_record_batch(
                batch["conv_id"],
                zeros,
                zeros,
                True,
                *_render_conversations(batch["turns"], template),
            )

    sorted_turns = F.sort_array(F.collect_list(F.struct("turn", "role", "text")))
    escaped = F.transform(
        sorted_turns, lambda turn: _escape_turn(turn["role"], turn["text"], template)
    )
    conversations = turns.groupBy("conv_id").agg(
        F.sum("size").alias("size"), escaped.alias("turns")
    )
    return conversations.mapInArrow(format_batches, _ROW_TYPE)


def _format_in_parts(
    turns: DataFrame, template: ChatTemplate, part_bytes: int
) -> DataFrame:
    """Format turns with one section per range partition. Duplicate turns are chunked so they can span partitions."""

    def format_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_parts = 0
        for batch in _slice_batches(batches):
            conv_indices = (
                batch["conv_id"].dictionary_encode("encode").indices.to_numpy()
            )
            offset_buckets = (
                sizes_to_offsets(batch["size"].to_numpy())[:-1] // part_bytes
            )
            starts = np.flatnonzero(
                np.diff(conv_indices, prepend=-1) | np.diff(offset_buckets, prepend=-1)
            )
            first_rows = batch.take(starts)
            part_turns = make_list_array(np.append(starts, len(batch)), batch["turn"])
            part_ids = n_parts + np.arange(len(starts))
            yield _build_record_batch(
                first_rows["conv_id"],
                first_rows["section"],
                part_ids,
                False,
                *_render_conversations(part_turns, template),
            )
            n_parts += len(starts)

    sort_keys = ("conv_id", "turn", "role", "text")
    chunk_size = F.ceil(part_bytes / F.col("size"))
    return (
        turns.groupBy(*sort_keys, "size")
        .count()
        .withColumn("left", F.explode(F.sequence("count", F.lit(1), -chunk_size)))
        .repartitionByRange(
            get_shuffle_partitions(turns.sparkSession), *sort_keys, "left"
        )
        .sortWithinPartitions(*sort_keys)
        .withColumn(
            "copy", F.explode(F.sequence(F.lit(1), F.least("left", chunk_size)))
        )
        .withColumn("section", F.spark_partition_id().cast("bigint"))
        .select(
            "conv_id",
            "section",
            "size",
            _escape_turn(F.col("role"), F.col("text"), template).alias("turn"),
        )
        .mapInArrow(format_batches, _ROW_TYPE)
    )


def _escape_turn(role: Column, text: Column, template: ChatTemplate) -> Column:
    has_loss = role.isin(*template.loss_roles).alias("has_loss")
    return F.struct(
        template.escape(role).alias("role"),
        template.escape(text).alias("text"),
        has_loss,
    )


def _slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in split_by_size(batch["size"].to_numpy())
    )


def _build_record_batch(
    conv_ids: pa.Array,
    sections: ArrayLike,
    parts: ArrayLike,
    is_whole: bool,
    texts: pa.Array,
    spans: pa.Array,
) -> pa.RecordBatch:
    metadata = {
        "conv_id": conv_ids,
        "section": sections,
        "part": parts,
        "is_whole": pa.repeat(is_whole, len(texts)),
    }
    return pa.record_batch({**metadata, "text": texts, "loss_spans": spans})


def _render_conversations(
    conversations: pa.ListArray, template: ChatTemplate
) -> tuple[pa.StringArray, pa.ListArray]:
    turns = conversations.flatten()
    turn_offsets = sizes_to_offsets(get_value_sizes(conversations))
    opening, separator, closing = (
        pa.repeat(marker, len(turns))
        for marker in (template.opening, template.separator, template.closing + "\n")
    )
    segments = [opening, turns.field("role"), separator, turns.field("text"), closing]
    text_index, n_segments = 3, len(segments)

    byte_offsets = sizes_to_offsets(
        np.column_stack([get_value_sizes(segment) for segment in segments]).ravel()
    )
    buffer = pa.allocate_buffer(int(byte_offsets[-1]))
    output_bytes = np.frombuffer(buffer, np.uint8)
    for index, segment in enumerate(segments):
        data, source_offsets = get_utf8_buffers(segment)
        shifts = byte_offsets[index:-1:n_segments] - source_offsets[:-1]
        output_bytes[
            np.arange(len(data)) + np.repeat(shifts, np.diff(source_offsets))
        ] = data
    row_offsets = pa.py_buffer(byte_offsets[turn_offsets * n_segments].astype(np.int32))

    char_offsets = sizes_to_offsets(
        np.column_stack([pc.utf8_length(segment) for segment in segments]).ravel()
    )
    row_starts = np.repeat(
        char_offsets[turn_offsets[:-1] * n_segments], np.diff(turn_offsets)
    )
    has_loss = turns.field("has_loss").to_numpy(False)
    start, end = (
        (char_offsets[text_index + boundary :: n_segments] - row_starts)[has_loss]
        for boundary in (0, 1)
    )
    spans = make_struct_array(start=start.astype(np.int32), end=end.astype(np.int32))
    return (
        pa.StringArray.from_buffers(len(conversations), row_offsets, buffer),
        make_list_array(sizes_to_offsets(has_loss)[turn_offsets], spans),
    )
