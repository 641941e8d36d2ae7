"""Map sales orders to the deadlines schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sandglass.functions.clock import DAY_MS
from sandglass.functions.display import label_or_default, target_or_default

PAYMENT_TERM_DAYS = 30
PENDING_STATUS = "P"


def order_deadlines(orders: DataFrame, term_days: int = PAYMENT_TERM_DAYS) -> DataFrame:
    """Return one deadline per order, due ``term_days`` after its date. Pending and undated orders have no target."""
    due_ms = F.unix_millis("o_orderdate") + term_days * DAY_MS
    is_pending = F.col("o_orderstatus").eqNullSafe(PENDING_STATUS)
    return orders.select(
        F.col("o_orderkey").alias("deadline_id"),
        target_or_default(F.when(~is_pending, due_ms)).alias("target_ms"),
        label_or_default(F.col("o_orderpriority")).alias("label"),
    )
