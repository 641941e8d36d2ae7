"""Syncmer-based similarity between a document and its edited version, with the next document as a baseline."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sandglass.llm.arrays import array_literal
from sandglass.llm.corpus import null_to_empty
from sandglass.llm.id_ranges import IdRanges
from sandglass.llm.syncmers import Syncmers, format_anchors, likeness


def with_next_document(docs: DataFrame, syncmers: Syncmers = Syncmers()) -> DataFrame:
    """Return each row's ``doc_id``, ``text`` and ``anchors``, plus ``next_text`` and ``next_anchors`` in id order.

    The order wraps around from the last document to the first, with ties broken by text. A row with a null id is
    paired with itself. Null text is treated as empty. Only one shuffle of the text is needed, because the first
    document of each id range is replicated to the end of the previous range as a lookahead row.
    """
    ranges = IdRanges.fit(docs)
    doc_id = F.col("doc_id")
    range_index = F.col("range")
    is_lookahead = F.col("is_guest")
    is_first_in_range = (
        F.get(array_literal(ranges.first_ids, "array<bigint>"), range_index) == doc_id
    )
    range_window = Window.partitionBy("range").orderBy("is_guest", "doc_id", "text")
    next_columns = {
        f"next_{name}": F.when(doc_id.isNull(), F.col(name)).otherwise(
            F.lead(name).over(range_window)
        )
        for name in ("text", "anchors")
    }
    return (
        docs.select("doc_id", null_to_empty("text").alias("text"))
        .withColumn(
            "range",
            F.when(doc_id.isNull(), F.hash("text")).otherwise(ranges.number(doc_id)),
        )
        .withColumn(
            "is_guest",
            F.explode(
                F.when(is_first_in_range, F.lit([False, True])).otherwise(
                    F.lit([False])
                )
            ),
        )
        .withColumn(
            "range", F.pmod(range_index - is_lookahead.cast("int"), F.lit(len(ranges)))
        )
        .repartitionById(len(ranges), "range")
        .withColumn("anchors", syncmers.anchors("text"))
        .withColumns(next_columns)
        .filter(~is_lookahead)
        .drop("range", "is_guest")
    )


def compare_revisions(
    paired_df: DataFrame, syncmers: Syncmers = Syncmers()
) -> DataFrame:
    """Compare each document with its edit, given :func:`with_next_document` output plus an ``edited_text`` column.

    Returns ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``, and the similarity
    to the edited text (``near_edited``) and to the next document (``near_next``). A null edit is treated as empty.
    """
    return paired_df.withColumn("edited", syncmers.anchors("edited_text")).select(
        "doc_id",
        F.length("text").cast("bigint").alias("n_chars"),
        F.sha2(null_to_empty("edited_text"), 256).alias("edited_sha256"),
        format_anchors(F.col("anchors")).alias("fingerprint"),
        format_anchors(F.col("edited")).alias("edited_fingerprint"),
        likeness(F.col("anchors"), F.col("edited")).alias("near_edited"),
        likeness(F.col("anchors"), F.col("next_anchors")).alias("near_next"),
    )
