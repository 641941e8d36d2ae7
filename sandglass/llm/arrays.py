"""Helpers for column expressions that process one large array per row."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_CHUNK_LENGTH = 256


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Inlined in a lambda, it would be evaluated per element."""
    return F.transform(F.array(value), func)[0]


def array_literal(values: Sequence, data_type: str) -> Column:
    """Build an array from a single JSON literal, avoiding one call per element."""
    return F.from_json(F.lit(json.dumps(values)), data_type)


def map_sliding_windows(
    values: Column, window_size: int, func: Callable[[Column], Column]
) -> Column:
    """Apply ``func`` to each sliding window of ``window_size`` elements, or to the whole array if it is shorter."""
    starts = F.sequence(
        F.lit(1), F.greatest(F.size(values) - window_size + 1, F.lit(1))
    )
    return F.transform(starts, lambda start: func(F.slice(values, start, window_size)))


def extract_substrings(text: Column, spans: Column) -> Column:
    """Extract the substring for each ``[start, end)`` span, given as zero-based code point offsets.

    Spark scans from the start of the text for every substring, so extracting many takes quadratic time.
    To avoid this, the text is split once into fixed-length chunks and each span reads only those it overlaps.
    """

    def extract(chunks: Column, start: Column, end: Column) -> Column:
        first_chunk, last_chunk = (
            (offset / _CHUNK_LENGTH).cast("int") for offset in (start, end)
        )
        joined_chunks = F.concat_ws(
            "", F.slice(chunks, first_chunk + 1, last_chunk - first_chunk + 1)
        )
        return joined_chunks.substr(start % _CHUNK_LENGTH + 1, end - start)

    chunked = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_CHUNK_LENGTH}}}"), 0)
    return bind_once(
        chunked,
        lambda chunks: F.transform(
            spans, lambda span: extract(chunks, span["start"], span["end"])
        ),
    )


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute a prefix scan (cumulative sum or maximum) of non-negative integers with an associative ``combine``.

    Appending to an array copies it, so the ``n`` values are scanned in blocks of about ``sqrt(n)``,
    each seeded with the aggregate of the preceding blocks.
    """

    def scan(block: Column, seed: Column) -> Column:
        def accumulate(acc: Column, value: Column) -> Column:
            return F.concat(acc, F.array(combine(F.element_at(acc, -1), value)))

        return F.aggregate(block, F.array(seed), accumulate)

    def split_into_blocks(items: Column) -> Column:
        block_size = F.sqrt(F.size(items)).cast("int") + 1
        return F.transform(
            F.sequence(F.lit(0), block_size - 1),
            lambda i: F.slice(items, i * block_size + 1, block_size),
        )

    def scan_blocks(blocks: Column) -> Column:
        seeds = scan(
            F.transform(blocks, lambda block: F.aggregate(block, F.lit(0), combine)),
            F.lit(0),
        )
        seeds = F.slice(seeds, 1, F.size(blocks))
        return F.flatten(
            F.zip_with(
                blocks,
                seeds,
                lambda block, seed: F.slice(scan(block, seed), 2, F.size(block)),
            )
        )

    return bind_once(bind_once(values, split_into_blocks), scan_blocks)
