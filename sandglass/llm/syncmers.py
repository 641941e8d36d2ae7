"""Document fingerprinting with closed syncmers, implemented as native Spark column expressions.

A k-mer (``k`` consecutive symbols) is a closed syncmer if its first or last s-mer has the minimum hash of
all its s-mers; see Edgar, "Syncmers are more sensitive than minimizers for selecting conserved
k-mers in biological sequences" (PeerJ 2021). Selection depends only on the k-mer itself, so a passage
yields the same anchors regardless of context. About ``2 / (k - s + 1)`` of all k-mers are selected, and
every passage of ``2k - s - 1`` symbols contains at least one.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sandglass.llm.arrays import bind_once, map_sliding_windows
from sandglass.llm.corpus import null_to_empty

# Thai, Lao, Japanese and Chinese are written without spaces, so each of their characters counts as a word.
_UNSPACED_SCRIPT_RANGES = r"\x{0E00}-\x{0EFF}\x{3040}-\x{9FFF}"
WORD_PATTERN = (
    rf"[^\x20\x09-\x0D{_UNSPACED_SCRIPT_RANGES}]+|[{_UNSPACED_SCRIPT_RANGES}]"
)
CHARACTER_PATTERN = r"(?s)."


@dataclass(frozen=True)
class Syncmers:
    """Syncmer parameters: the k-mer and s-mer lengths in symbols, and the regex that matches one symbol."""

    k: int = 8
    s: int = 2
    symbol: str = WORD_PATTERN

    def __post_init__(self) -> None:
        if not 0 < self.s < self.k - 2:
            raise ValueError(
                "The inner length s must lie between 0 and k - 2, or most runs would be anchors."
            )

    def anchors(self, text: Column | str) -> Column:
        """Return the ``position`` (zero-based, in symbols) and ``hash`` of each closed syncmer, in text order.

        A text too short to contain one, including a null or empty text, gets a single anchor for the whole text.
        """
        symbols = F.regexp_extract_all(null_to_empty(text), F.lit(self.symbol), 0)
        return bind_once(
            symbols, lambda arr: bind_once(self._inner_hashes(arr), self._anchors_of)
        )

    def _inner_hashes(self, symbols: Column) -> Column:
        """Hash the s-mer starting at each position, truncating at the end of the text."""
        return F.transform(
            symbols,
            lambda symbol, i: F.xxhash64(
                symbol, *_get_elements_at_offsets(symbols, i, range(1, self.s))
            ),
        )

    def _anchors_of(self, smer_hashes: Column) -> Column:
        last_offset = self.k - self.s

        def is_closed_syncmer(pos: Column) -> Column:
            return F.least(
                *_get_elements_at_offsets(smer_hashes, pos, (0, last_offset))
            ) <= F.least(
                *_get_elements_at_offsets(smer_hashes, pos, range(1, last_offset))
            )

        def build_anchor(pos: Column) -> Column:
            covering_hashes = _get_elements_at_offsets(
                smer_hashes, pos, (*range(0, last_offset, self.s), last_offset)
            )
            return F.struct(
                pos.alias("position"), F.xxhash64(*covering_hashes).alias("hash")
            )

        def build_anchors_with_fallback(positions: Column) -> Column:
            fallback_anchor = F.struct(
                F.lit(0).alias("position"), F.xxhash64(smer_hashes).alias("hash")
            )
            return F.when(
                F.size(positions) > 0, F.transform(positions, build_anchor)
            ).otherwise(F.array(fallback_anchor))

        syncmer_positions = F.filter(
            F.sequence(F.lit(0), F.size(smer_hashes) - self.k), is_closed_syncmer
        )
        return bind_once(
            F.when(F.size(smer_hashes) >= self.k, syncmer_positions),
            build_anchors_with_fallback,
        )


def fingerprint_documents(
    docs: DataFrame, syncmers: Syncmers = Syncmers()
) -> DataFrame:
    """Return ``doc_id``, ``anchors`` and their string form, ``fingerprint``, for every row without a shuffle."""
    anchors_df = docs.select("doc_id", syncmers.anchors("text").alias("anchors"))
    return anchors_df.withColumn("fingerprint", format_anchors(F.col("anchors")))


def format_anchors(anchors: Column) -> Column:
    """Format anchors as comma-separated ``position:hash`` pairs with hexadecimal hashes."""
    parts = F.transform(
        anchors,
        lambda anchor: F.concat_ws(
            ":", anchor["position"].cast("string"), F.hex(anchor["hash"])
        ),
    )
    return F.concat_ws(",", parts)


def likeness(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two texts' anchor hashes: 1 for identical texts, 0 for unrelated ones."""
    return F.size(F.array_intersect(left["hash"], right["hash"])) / F.size(
        F.array_union(left["hash"], right["hash"])
    )


def matching_positions(left: Column, right: Column) -> Column:
    """Return each shared anchor's first position in both texts, as ``left`` and ``right``, sorted by ``left``.

    All matches within one copied passage have the same offset between their two positions.
    """

    def tag_anchors(anchors: Column, side: int, direction: int) -> Column:
        def tag_anchor(anchor: Column) -> Column:
            signed_position = direction * anchor["position"]
            return F.struct(
                anchor["hash"].alias("hash"),
                F.lit(side).alias("side"),
                signed_position.alias("place"),
            )

        return F.transform(anchors, tag_anchor)

    def extract_match(pair: Column) -> Column:
        first, second = F.get(pair, 0), F.get(pair, 1)
        is_match = (first["hash"] == second["hash"]) & (first["side"] != second["side"])
        return F.when(
            is_match,
            F.struct((-first["place"]).alias("left"), second["place"].alias("right")),
        )

    # Negate the left positions so that a hash's first occurrences on the two sides are adjacent after sorting.
    merged = F.sort_array(F.concat(tag_anchors(left, 0, -1), tag_anchors(right, 1, 1)))
    return F.sort_array(
        F.array_compact(
            bind_once(
                merged, lambda anchors: map_sliding_windows(anchors, 2, extract_match)
            )
        )
    )


def _get_elements_at_offsets(
    values: Column, pos: Column, offsets: Iterable[int]
) -> list[Column]:
    """Return the elements at ``offsets`` from ``pos``. Hashing or searching a slice is several times slower in Spark."""
    return [F.get(values, pos + offset if offset else pos) for offset in offsets]
