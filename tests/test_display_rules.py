"""Test status, label and countdown text edge cases against hand-computed expected values."""

from pyspark.sql import functions as F

from sandglass.functions.alarms import alarm_mode
from sandglass.functions.display import BoardTexts
from sandglass.operators import boards, expiries
from tests.support import T, create_input_df, rows_of

# Each case pairs a stored (target, label) with the expected (status, label, remaining time, display text) at T.
BOARD_CASES = [
    ((0, "TRIP"), ("UNCONFIGURED", "TAP TO SET", None, None)),
    ((-9, "TRIP"), ("UNCONFIGURED", "TAP TO SET", None, None)),
    ((1, "TRIP"), ("REACHED", "TRIP", None, "EVENT REACHED")),
    ((T, ""), ("REACHED", "COUNTDOWN", None, "EVENT REACHED")),
    ((T + 999, "\t\xa0\x1c"), ("RUNNING", "COUNTDOWN", 999, "0:00:00")),
    (
        (T + 1_000, "\N{ZERO WIDTH SPACE}"),
        ("RUNNING", "\N{ZERO WIDTH SPACE}", 1_000, "0:00:01"),
    ),
    ((T + 3_599_999, " exam "), ("RUNNING", " exam ", 3_599_999, "0:59:59")),
    (
        (T + 360_000_000, "E" * 5_000),
        ("RUNNING", "E" * 5_000, 360_000_000, "100:00:00"),
    ),
    ((T + 3_493_272_000, "LAUNCH"), ("RUNNING", "LAUNCH", 3_493_272_000, "970:21:12")),
]


def test_renders_expected_board_rows(spark):
    deadlines = create_input_df(
        spark, "deadlines", [(i, *stored) for i, (stored, _) in enumerate(BOARD_CASES)]
    )
    assert [row[3:] for row in rows_of(boards.render_board_rows(deadlines, T))] == [
        expected for _, expected in BOARD_CASES
    ]


def test_board_contains_exactly_the_roster_ids(spark):
    board = boards.build_board_at(
        create_input_df(spark, "roster", [(1, 10)]),
        create_input_df(spark, "deadlines", [(2, T + 5, "A")]),
        T,
    )
    assert rows_of(board) == [(1, T, -1, "UNCONFIGURED", "TAP TO SET", None, None)]


def test_unset_target_is_unconfigured_even_before_1970(spark):
    board = boards.render_board_rows(
        create_input_df(spark, "deadlines", [(1, -1, "A"), (2, 1, "A")]), -5
    )
    assert rows_of(board, "deadline_id", "status", "remaining_ms") == [
        (1, "UNCONFIGURED", None),
        (2, "RUNNING", 6),
    ]


def test_board_texts_can_be_overridden(spark):
    texts = BoardTexts(
        blank_label="Frist", unconfigured_label="Offen", reached_text="Erreicht"
    )
    board = boards.render_board_rows(
        create_input_df(spark, "deadlines", [(1, 0, ""), (2, 1, "")]), T, texts
    )
    assert rows_of(board, "display_label", "display_text") == [
        ("Frist", "Erreicht"),
        ("Offen", None),
    ]


def test_reached_target_is_not_pending_even_before_alarm_fires(spark):
    deadlines = create_input_df(
        spark, "deadlines", [(1, T - 1, ""), (2, T, ""), (3, T + 1, "")]
    )
    assert rows_of(expiries.pending(deadlines, F.lit(T)), "deadline_id", "fire_ms") == [
        (3, T + 501)
    ]


def test_alarm_modes(spark):
    expected = {
        (30, None): "exact",
        (30, False): "exact",
        (31, True): "exact",
        (None, True): "exact",
        (31, False): "inexact",
        (31, None): "unknown",
        (None, False): "unknown",
        (None, None): "unknown",
    }
    devices = create_input_df(
        spark, "devices", [(i, "UTC", *platform) for i, platform in enumerate(expected)]
    )
    modes = rows_of(
        devices,
        "api_level",
        "exact_allowed",
        alarm_mode(F.col("api_level"), F.col("exact_allowed")),
    )
    assert {row[:2]: row[2] for row in modes} == expected
