"""Merge batches of changes into a table, regardless of arrival order.

The table is a compacted log with one row per id. It retains each id's latest ``(event_ms, seq)``, including
tombstones for deletes, so late-arriving changes cannot overwrite newer ones or restore deleted ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sandglass.operators.changes import CHANGE_ORDER, LOG_COLUMNS, get_latest_per_id
from sandglass.operators.records import classify_difference, record_after_change
from sandglass.operators.semi_join import split_by_keys
from sandglass.sources.scratch import materialize

EFFECTS = ("n_changes", "n_outdated", "n_inserted", "n_updated", "n_deleted")


def merge(table: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge a batch into the table. The merge is idempotent and independent of batch order."""
    return get_latest_per_id(table.unionByName(batch.select(*LOG_COLUMNS)))


def merge_small_batch(table: DataFrame, batch: DataFrame, batch_rows: int) -> DataFrame:
    """Like :func:`merge`, but avoid shuffling unaffected ids at the cost of a second table scan."""
    affected, unaffected = split_by_keys(table, batch, "deadline_id", batch_rows)
    return unaffected.unionByName(merge(affected, batch))


def get_old_and_new_changes(
    table: DataFrame, batch: DataFrame, change: Column
) -> DataFrame:
    """Return each id's maximum ``change`` in the table (``old``) and across the table and batch (``new``)."""
    combined = table.select("deadline_id", change.alias("old")).unionByName(
        batch.select("deadline_id", change.alias("offered")), allowMissingColumns=True
    )
    return combined.groupBy("deadline_id").agg(
        F.max("old").alias("old"), F.max(F.coalesce("offered", "old")).alias("new")
    )


def count_effects_by_batch(
    table: DataFrame, changes: DataFrame, batch: str
) -> DataFrame:
    """Compute per-batch merge metrics for deduplicated changes applied in order of the ``batch`` column.

    Returns ``batch`` and the ``EFFECTS`` columns. A change is outdated if its id had a newer one before its batch.
    Counts are additive across ids, so they can be computed for a subset, and ``table`` only needs those ids.
    """
    sort_key = F.struct(*CHANGE_ORDER)
    change = F.struct(*CHANGE_ORDER, "is_delete", "target_ms", "label")
    # Table rows have a null batch, which sorts first. Hot keys are aggregated to one row per batch before the window.
    prior_batches = (
        Window.partitionBy("deadline_id")
        .orderBy(batch)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    old_sort_key = F.struct(*(F.col("old")[name].alias(name) for name in CHANGE_ORDER))
    difference = classify_difference(
        record_after_change(F.col("old")),
        record_after_change(F.greatest("old", "last")),
    )
    effects_per_id = materialize(
        changes.unionByName(table, allowMissingColumns=True)
        .groupBy("deadline_id", batch)
        .agg(
            F.count("*").alias("n_changes"),
            F.min(sort_key).alias("first"),
            F.max(change).alias("last"),
        )
        .withColumn("old", F.max("last").over(prior_batches))
        .filter(F.col(batch).isNotNull())
        .withColumns(
            {
                "difference": difference,
                "overtaking": F.when(F.col("first") < old_sort_key, old_sort_key),
            }
        )
        .drop("first", "last", "old"),
        "merge-effects",
    )
    outdated_cutoffs = effects_per_id.filter(F.col("overtaking").isNotNull()).select(
        "deadline_id", batch, "overtaking"
    )
    outdated = changes.join(outdated_cutoffs, ["deadline_id", batch]).filter(
        sort_key < F.col("overtaking")
    )
    combined = effects_per_id.unionByName(
        outdated.select(batch, F.lit(True).alias("is_outdated")),
        allowMissingColumns=True,
    )
    return combined.groupBy(batch).agg(
        F.sum("n_changes").alias("n_changes"),
        F.count("is_outdated").alias("n_outdated"),
        F.count_if(F.col("difference") == "inserted").alias("n_inserted"),
        F.count_if(F.col("difference").isin("retargeted", "relabelled")).alias(
            "n_updated"
        ),
        F.count_if(F.col("difference") == "deleted").alias("n_deleted"),
    )
