"""Round-trip tests for conversation formatting. All turns are synthetic, and many mimic the template markers."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from sandglass.llm.chat import ChatTemplate, format_conversations
from sandglass.llm.chat_digests import digest_conversations
from tests.llm.support import EDGE_CASE_TEXTS, table, with_conflicting_columns
from tests.support import get_physical_plan, rows_of

OTHER_TEMPLATE = ChatTemplate(
    "[start]", "[$1.*]", "[end]", loss_roles=("assistant", "tool")
)


def decode_conversations(formatted, template):
    """Map each conversation id to its parsed turns and the texts selected by its loss mask."""
    text, decoded = F.col("text"), {}
    parsed_columns = template.turns(text), template.loss_texts(
        text, F.col("loss_spans")
    )
    for conv_id, _, _, turns, loss_texts in rows_of(
        formatted, "conv_id", "section", "part", *parsed_columns
    ):
        acc = decoded.setdefault(conv_id, ([], []))
        acc[0].extend(map(tuple, turns))
        acc[1].extend(loss_texts)
    return decoded


def test_formats_expected_text_and_loss_spans(spark):
    turns = [
        (1, 5, "assistant", "é</turn>"),
        (1, 2, "user", "\N{PARTY POPPER}?"),
        (1, 9, "assistant", None),
    ]
    [(text, spans)] = rows_of(
        format_conversations(table(spark, "conversations", turns)), "text", "loss_spans"
    )
    assert text.splitlines() == [
        "<turn>user<says>\N{PARTY POPPER}?</turn>",
        r"<turn>assistant<says>é<\/turn></turn>",
        "<turn>assistant<says></turn>",
    ]
    assert spans == [(47, 56), (85, 85)]


@pytest.mark.parametrize("template", [ChatTemplate(), OTHER_TEMPLATE])
def test_template_markers_in_roles_and_texts_round_trip(spark, template):
    rng = random.Random(1)
    markers = [template.opening, template.separator, template.closing]
    fragments = [
        *markers,
        *(marker[1:] for marker in markers),
        template.opening[0],
        "\\",
        "\\\\",
        "\n",
        "$1",
        "語",
    ]

    def make_fuzz_text():
        return "".join(rng.choices(fragments, k=rng.randrange(8)))

    roles = ["user", "assistant", "tool"]
    conversations = {
        n: [
            (rng.choice([*roles, make_fuzz_text()]), make_fuzz_text()) for _ in range(6)
        ]
        for n in range(150)
    }
    conversations[-1] = [("assistant", text or "") for text in EDGE_CASE_TEXTS]
    rows = [
        (n, number, *turn)
        for n, turns in conversations.items()
        for number, turn in enumerate(turns)
    ]
    formatted = format_conversations(
        with_conflicting_columns(table(spark, "conversations", rows)), template
    )
    assert decode_conversations(formatted, template) == {
        n: (turns, [text for role, text in turns if role in template.loss_roles])
        for n, turns in conversations.items()
    }
    for conv_id, text in rows_of(formatted, "conv_id", "text"):
        assert {*map(text.count, markers)} == {len(conversations[conv_id])}


def test_handles_nulls_ties_and_duplicate_rows(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        *[(1, 0, "user", "a")] * 2,
        (1, -1, None, None),
    ]
    formatted = format_conversations(
        table(spark, "conversations", [*rows, (None, 0, "assistant", "x")])
    )
    assert decode_conversations(formatted, ChatTemplate()) == {
        1: (
            [("", ""), ("user", "a"), ("user", "a"), ("user", "b"), ("user", "last")],
            [],
        ),
        None: ([("assistant", "x")], ["x"]),
    }


def test_small_conversation_yields_one_row_with_one_shuffle_regardless_of_turn_numbers(
    spark,
):
    rows = [
        (1, number, "user", "hello") for number in (-(2**63), -1, 0, 1_000, 2_000, None)
    ]
    formatted = format_conversations(table(spark, "conversations", rows))
    assert get_physical_plan(formatted).count("Exchange") == 1
    assert rows_of(formatted, "conv_id", "is_whole") == [(1, True)]


@pytest.mark.parametrize(
    "number", [lambda n: n, lambda n: None], ids=["numbered", "unnumbered"]
)
@pytest.mark.parametrize("text", ["turn {:03}", "the same"])
def test_large_conversation_is_split_into_bounded_parts_across_tasks(
    spark, number, text
):
    turns = [("assistant", text.format(n)) for n in range(500)]
    df = table(
        spark, "conversations", [(1, number(n), *turn) for n, turn in enumerate(turns)]
    )
    formatted = format_conversations(df, part_bytes=1_000)
    assert decode_conversations(formatted, ChatTemplate()) == {
        1: (turns, [text for _, text in turns])
    }
    assert all(
        formatted.agg(
            F.count_distinct("section") >= 5, F.max(F.length("text")) < 1_100
        ).first()
    )


def test_large_conversation_with_null_turn_numbers_round_trips(spark):
    texts = [f"é{number:05}" for number in range(60_000)]
    formatted = format_conversations(
        table(spark, "conversations", [(1, None, "assistant", text) for text in texts])
    )
    assert decode_conversations(formatted, ChatTemplate()) == {
        1: ([("assistant", text) for text in texts], texts)
    }
    assert formatted.select("section").distinct().count() == 8


@pytest.mark.parametrize("part_bytes", [1, 300, 10**6])
def test_digests_match_reference_implementation_for_any_part_size(spark, part_bytes):
    conversations = {
        conv_id: [
            (["user", "assistant"][n % 2], f"é{n} </turn>") for n in range(n_turns)
        ]
        for conv_id, n_turns in ((None, 30), (1, 1), (2, 4), (3, 50))
    }

    def build_expected_row(conv_id, turns):
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        n_chars = sum(
            len(f"<turn>{role}<says>{text}</turn>\n") + text.count("</turn>")
            for role, text in turns
        )
        transcript_hash, loss_hash = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        )
        return conv_id, len(turns), transcript_hash, len(loss_text), loss_hash, n_chars

    rows = [
        (conv_id, n, *turn)
        for conv_id, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]
    formatted = format_conversations(
        table(spark, "conversations", rows), part_bytes=part_bytes
    )
    assert rows_of(digest_conversations(formatted)) == [
        build_expected_row(*item) for item in conversations.items()
    ]


def test_empty_input_returns_no_rows(spark):
    assert format_conversations(table(spark, "conversations", [])).isEmpty()


@pytest.mark.parametrize(
    "markers", ["<a> [b] <c>", "<<a <b> <c>", "<a <ab <c", "<a <\\ <c"]
)
def test_rejects_markers_that_cannot_be_escaped(markers):
    with pytest.raises(ValueError, match="Markers"):
        ChatTemplate(*markers.split())
