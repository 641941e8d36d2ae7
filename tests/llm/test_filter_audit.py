"""Tests for the filter audit against sequential filtering, and for the five quality filters at their thresholds."""

import random
from collections import Counter
from itertools import permutations
from math import factorial

import pytest
from pyspark.sql import functions as F

from sandglass.llm.filter_audit import audit_filters
from sandglass.llm.jobs import filter_interactions
from sandglass.llm.jobs_sql import FILTER_INTERACTIONS
from sandglass.llm.text_filters import QUALITY_FLAGS, flag_quality_issues
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_matches_corpus_sql,
    documents,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import integers, rows_of


def get_flaws_by_doc(docs):
    return [
        (row[0], [flag for flag, is_set in zip(QUALITY_FLAGS, row[2:]) if is_set])
        for row in rows_of(flag_quality_issues(docs))
    ]


@pytest.mark.parametrize(
    ("divisors", "permuted_steps"),
    [([2], 7), ([2, 3, 4, 101], 7), ([2, 3, 4, 5, 101], 2)],
)
def test_audit_counts_match_sequential_filtering_in_every_order(
    spark, divisors, permuted_steps
):
    numbers = random.Random(1).choices(range(1, 100), k=300)
    expected, shapley = [], Counter()
    for order in permutations(divisors):
        remaining = numbers
        for step, divisor in enumerate(order, 1):
            failing, removed = (
                [n for n in values if n % divisor == 0]
                for values in (numbers, remaining)
            )
            remaining = [n for n in remaining if n % divisor]
            n_exclusive = sum(
                all(n % other for other in divisors if other != divisor)
                for n in failing
            )
            counts = (
                len(remaining),
                len(removed),
                len(failing) - len(removed),
                n_exclusive,
                sum(n > 70 for n in removed),
            )
            expected.append(("", [*map(str, order)], step, str(divisor), *counts))
            shapley[str(divisor)] += len(removed)

    df = with_conflicting_columns(
        integers(spark, "mask weights", [(n, n) for n in numbers])
    )
    fail_conditions = {
        str(divisor): F.when(F.col("mask") % divisor == 0, True) for divisor in divisors
    }
    audit_df = audit_filters(
        df,
        fail_conditions,
        F.lit(None),
        {"large_lost": F.col("weights") > 70},
        permuted_steps,
    )
    assert rows_of(audit_df) == sorted((*row, shapley[row[3]]) for row in expected)


def test_quality_flags_at_threshold_boundaries(spark):
    words = [f"w{n:03}" for n in range(200)]
    clean_text = " ".join(words) + "\N{PARTY POPPER}"
    cases = {
        clean_text: [],
        "\x0b".join(words[:199]) + "\xa0word": ["is_short"],
        " ".join(words[:100] * 2): [],
        " ".join(words[:100] * 2 + ["w000"]): ["is_repetitive"],
        " ".join(words[:100] * 2 + ["W000"]): [],
        clean_text.replace("w", "W", 20).replace("w", "É"): [],
        clean_text.replace("w", "W", 21).replace("w", "É"): ["is_shouting"],
        clean_text + "<>@": [],
        **{clean_text + symbol: ["has_symbols"] for symbol in "#$%&*|"},
    }
    assert get_flaws_by_doc(documents(spark, list(enumerate(cases)))) == list(
        enumerate(cases.values())
    )


def test_flags_duplicate_only_when_smaller_id_has_same_text(spark):
    rows = [
        (None, "a"),
        (1, "a"),
        (1, "a"),
        *((n, "a", None, f"source {n}") for n in range(2, 300)),
    ]
    actual = get_flaws_by_doc(
        with_conflicting_columns(
            documents(spark, [*rows, (300, "a "), (301, ""), (302, None)])
        )
    )
    assert [doc_id for doc_id, flags in actual if "is_copy" not in flags] == [
        None,
        1,
        1,
        300,
        301,
    ]
    assert len(actual) == len(rows) + 3


def test_matches_reference_sql_on_sample_corpus(spark, corpus_dir):
    assert_matches_corpus_sql(
        filter_interactions(spark, corpus_dir), corpus_dir, FILTER_INTERACTIONS
    )


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS], ids=["no rows", "odd rows"])
def test_matches_reference_sql_on_edge_cases(spark, tmp_path, rows):
    docs = [(*row, None, [None, "", "web"][n % 3]) for n, row in enumerate(rows)]
    labels = [
        (900, 1, 0),
        (900, 0, 1),
        (901, None, 1),
        (None, 1, 1),
        (0, 2, None),
        (77, 1, 1),
    ]
    input_dir = write_corpus(tmp_path, documents=docs, labels=labels)
    assert_matches_corpus_sql(
        filter_interactions(spark, input_dir), input_dir, FILTER_INTERACTIONS
    )


def test_nine_filters_yield_all_permutations_and_exact_shapley_values(spark):
    numbers = range(1, 200)
    divisors = range(2, 11)
    n_orders = factorial(9)
    fail_conditions = {str(divisor): F.col("id") % divisor == 0 for divisor in divisors}
    audit_df = audit_filters(
        spark.range(numbers.start, numbers.stop), fail_conditions, F.lit("all")
    )
    shapley = {
        d: sum(
            n_orders // sum(n % e == 0 for e in divisors) for n in numbers if n % d == 0
        )
        for d in divisors
    }
    assert rows_of(audit_df.groupBy("filter", "shapley").count()) == sorted(
        (str(d), shapley[d], n_orders) for d in shapley
    )
    assert (
        audit_df.filter("step = 1").select("filter_order").distinct().count()
        == n_orders
    )


def test_audit_requires_at_least_one_filter(no_docs):
    with pytest.raises(ValueError, match="at least one filter"):
        audit_filters(no_docs, {}, "source")
