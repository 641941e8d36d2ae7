"""Jobs that publish countdown boards at a point in time, at regular ticks, or in response to refresh messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sandglass.functions.alarms import ALARM_OFFSET_MS, REFRESH_PERIOD_MS
from sandglass.functions.clock import DAY_MS, parse_epoch_ms
from sandglass.functions.display import DEFAULT_TEXTS, BoardTexts
from sandglass.operators import boards, expiries, messages
from sandglass.period import REPORT_MS, START_MS
from sandglass.plans.inputs import read_full_log
from sandglass.sources.inputs import read_table, read_tables
from sandglass.sources.orders import PAYMENT_TERM_DAYS, order_deadlines
from sandglass.sources.outputs import OutputFolder, publish

ORDERS_AS_OF_MS = parse_epoch_ms("1998-06-01T12:34:56.789")


def countdown_board(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    as_of_ms: int = START_MS,
    texts: BoardTexts = DEFAULT_TEXTS,
) -> DataFrame:
    """Render the countdown board for all active ids as of ``as_of_ms``.

    The other board jobs produce this same view at other timestamps. Returns one row per roster id, with its
    status, display label, and remaining time as a number and as text. Overwrites ``board``.
    """
    roster, deadlines = read_tables(spark, input_dir, "roster", "deadlines")
    return publish(
        boards.build_board_at(roster, deadlines, as_of_ms, texts), output_dir, "board"
    )


def order_deadline_board(
    spark: SparkSession,
    input_dir: str,
    *,
    as_of_ms: int = ORDERS_AS_OF_MS,
    term_days: int = PAYMENT_TERM_DAYS,
) -> DataFrame:
    """Render a board that uses each order's payment due date as its deadline.

    The board logic is not device-specific and applies to any table with a due date. Returns one row per
    order; pending and undated orders are unconfigured.
    """
    return boards.render_board_rows(
        order_deadlines(read_table(spark, input_dir, "orders"), term_days), as_of_ms
    )


def refresh_boards(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    texts: BoardTexts = DEFAULT_TEXTS,
) -> DataFrame:
    """Reconstruct the board that a device displayed for each refresh message.

    Useful for auditing what a user saw and when. Returns one row per message and id that it covers, using the
    record as of the message time. Overwrites ``boards``.
    """
    refreshes, roster = read_tables(spark, input_dir, "refreshes", "roster")
    board_rows = boards.answer_refreshes(
        refreshes, roster, read_full_log(spark, input_dir), texts
    )
    return publish(board_rows.drop("kind", "device_id"), output_dir, "boards")


def boot_resync(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    alarm_offset_ms: int = ALARM_OFFSET_MS,
) -> DataFrame:
    """Compute the board rows and alarms that each device must restore after a reboot.

    A reboot clears the display and alarms but preserves the store, which this job only reads. Writes
    ``boards`` and ``alarms``. Returns one row per reboot, with id counts by status and the next alarm's fire
    time.
    """
    refreshes, roster = read_tables(spark, input_dir, "refreshes", "roster")
    boot_messages = messages.filter_boot_messages(refreshes)
    board_rows = boards.answer_refreshes(
        boot_messages, roster, read_full_log(spark, input_dir)
    )
    with OutputFolder(spark, output_dir).commit() as commit:
        written_boards = commit.replace("boards", board_rows).result()
        alarms = expiries.pending(written_boards, F.col("as_of_ms"), alarm_offset_ms)
        commit.replace(
            "alarms",
            alarms.select(
                "refresh_id", "device_id", "deadline_id", "target_ms", "fire_ms"
            ),
        )
    return boards.summarise_boots(boot_messages, written_boards, alarm_offset_ms)


def periodic_boards(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    start_ms: int = REPORT_MS,
    end_ms: int = REPORT_MS + DAY_MS,
    period_ms: int = REFRESH_PERIOD_MS,
    texts: BoardTexts = DEFAULT_TEXTS,
) -> DataFrame:
    """Render the fleet-wide board at regular ticks, mirroring the devices' periodic fallback refresh.

    Returns one row per roster id and tick in ``[start_ms, end_ms)``. Overwrites ``boards``, so reruns do not
    duplicate ticks.
    """
    roster = read_table(spark, input_dir, "roster")
    board_rows = boards.build_boards_at_ticks(
        roster, read_full_log(spark, input_dir), start_ms, end_ms, period_ms, texts
    )
    return publish(board_rows, output_dir, "boards")
