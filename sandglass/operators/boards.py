"""Countdown boards: the status, label and remaining time of deadlines at given timestamps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sandglass.functions.alarms import REFRESH_PERIOD_MS
from sandglass.functions.clock import ceil_to_tick
from sandglass.functions.display import (
    DEFAULT_TEXTS,
    REACHED,
    RUNNING,
    UNCONFIGURED,
    BoardTexts,
    build_board_columns,
)
from sandglass.operators import messages
from sandglass.operators.history import build_record_spans
from sandglass.operators.records import lookup_as_of, lookup
from sandglass.session import get_shuffle_partitions


def render_board_rows(
    records: DataFrame, as_of_ms: int, texts: BoardTexts = DEFAULT_TEXTS
) -> DataFrame:
    """Return the board row for each record at ``as_of_ms``."""
    return records.withColumn("as_of_ms", F.lit(as_of_ms).cast("long")).select(
        *build_board_columns(texts)
    )


def build_board_at(
    roster: DataFrame,
    deadlines: DataFrame,
    as_of_ms: int,
    texts: BoardTexts = DEFAULT_TEXTS,
) -> DataFrame:
    """Return the board row for every active id at ``as_of_ms``; ids without a record are unconfigured."""
    return render_board_rows(lookup(roster, deadlines), as_of_ms, texts)


def answer_refreshes(
    refreshes: DataFrame,
    roster: DataFrame,
    log: DataFrame,
    texts: BoardTexts = DEFAULT_TEXTS,
) -> DataFrame:
    """Return one board row per message and covered id, with ``refresh_id``, ``kind`` and ``device_id``.

    The row is derived from the record as of the message's timestamp, never from the message
    kind, so an early alarm cannot make a deadline appear reached.
    """
    probes = messages.expand_to_covered_ids(refreshes, roster)
    return lookup_as_of(probes, log).select(
        "refresh_id", "kind", "device_id", *build_board_columns(texts)
    )


def build_boards_at_ticks(
    roster: DataFrame,
    log: DataFrame,
    start_ms: int,
    end_ms: int,
    period_ms: int = REFRESH_PERIOD_MS,
    texts: BoardTexts = DEFAULT_TEXTS,
) -> DataFrame:
    """Return the board row for every active id at each ``start_ms + k * period_ms`` before ``end_ms``.

    Each record's validity span is exploded into its own ticks, so the large output is never shuffled.
    """
    first_ms = ceil_to_tick(F.col("from_ms"), start_ms, period_ms)
    ticks = F.sequence(first_ms, F.col("to_ms") - 1, F.lit(period_ms).cast("long"))
    spans = build_record_spans(roster, log, start_ms, end_ms).filter(
        first_ms < F.col("to_ms")
    )
    # Repartition explicitly: AQE would size tasks by the few input spans rather than the many exploded rows.
    repartitioned = spans.repartition(
        get_shuffle_partitions(roster.sparkSession), "deadline_id", "from_ms"
    )
    return repartitioned.withColumn("as_of_ms", F.explode(ticks)).select(
        *build_board_columns(texts)
    )


def summarise_boots(
    boots: DataFrame, board_rows: DataFrame, alarm_offset_ms: int
) -> DataFrame:
    """For each boot, count its board rows by status and find its earliest re-armed alarm."""
    status = F.col("status")
    # Union in the boot messages with a null status so that a device with no ids gets zero counts.
    group_keys = ["refresh_id", "device_id", "as_of_ms"]
    combined = boots.select(*group_keys).unionByName(
        board_rows, allowMissingColumns=True
    )
    return combined.groupBy(*group_keys).agg(
        F.count_if(status == UNCONFIGURED).alias("n_unconfigured"),
        F.count_if(status == REACHED).alias("n_reached"),
        F.count_if(status == RUNNING).alias("n_rearmed"),
        F.min(F.when(status == RUNNING, F.col("target_ms") + alarm_offset_ms)).alias(
            "next_fire_ms"
        ),
    )
