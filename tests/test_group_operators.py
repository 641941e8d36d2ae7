"""Test percentile, bundling, fan-out and connected component operators against brute-force implementations."""

import random
import time
from collections import Counter

import pyarrow.parquet as pq
import pytest

from sandglass.operators.bundles import bundle_events
from sandglass.operators.components import find_component_roots
from sandglass.operators.fan_out import fan_out_to_device_ids
from sandglass.operators.percentiles import compute_exact_percentiles
from tests.support import integers, rows_of


@pytest.mark.usefixtures("tiny_slices")
def test_percentiles_are_exact(spark):
    rng = random.Random(1)
    groups = {
        size: sorted(rng.randint(-50, 50) for _ in range(size))
        for size in (1, 2, 20, 21, 400)
    }
    histogram = [
        (key, *value_count)
        for key, values in groups.items()
        for value_count in Counter([*values, None]).items()
    ]

    def percentile(values, percent):
        return min(
            v
            for v in values
            if 100 * sum(other <= v for other in values) >= percent * len(values)
        )

    result_df = compute_exact_percentiles(
        integers(spark, "key value count", histogram),
        ["key"],
        "value",
        p50=50,
        p95=95,
        top=100,
    )
    assert rows_of(result_df) == [
        (key, *(percentile(values, p) for p in (50, 95, 100)))
        for key, values in groups.items()
    ]


@pytest.mark.parametrize(
    "max_swept", [1_000, 10], ids=["swept", "crowded keys by doubling"]
)
def test_bundles_match_greedy_reference(spark, max_swept):
    rng = random.Random(2)
    events = [
        (key, rng.randint(-60, 60))
        for key, count in ((1, 300), (2, 25), (3, 1))
        for _ in range(count)
    ]
    events += [(4, 0), (4, 10), (4, 11), (4, 21), (4, 22)]
    expected = []
    for key, event_time in sorted(events):
        if expected and expected[-1][0] == key and event_time <= expected[-1][1] + 10:
            expected[-1] = (key, expected[-1][1], event_time, expected[-1][3] + 1)
        else:
            expected.append((key, event_time, event_time, 1))
    assert (
        rows_of(
            bundle_events(
                integers(spark, "key at", [*events, (None, 5)]),
                "key",
                "at",
                10,
                max_swept,
            )
        )
        == expected
    )


def test_bundling_hot_key_finishes_within_time_limit(spark):
    events_df = spark.range(80_000).selectExpr("1L AS key", "6 * id AS at")
    start_time = time.perf_counter()
    assert rows_of(bundle_events(events_df, "key", "at", 10)) == [
        (1, 12 * n, 12 * n + 6, 2) for n in range(40_000)
    ]
    assert time.perf_counter() - start_time < 25


def test_fan_out_distributes_skewed_device_across_all_tasks(spark):
    messages = [(n, 0 if n % 3 == 0 else n % 200) for n in range(900)]
    roster = [(n, 0 if n % 3 == 0 else n % 250) for n in range(1_200)]
    join_inputs = integers(spark, "n device_id", messages), integers(
        spark, "deadline_id device_id", roster
    )
    pairs = fan_out_to_device_ids(*join_inputs, block_rows=20)
    assert rows_of(pairs.rows, "n", "deadline_id") == [
        (n, i) for n, a in messages for i, b in roster if a == b
    ]
    rows_by_task = [
        pq.read_metadata(path.removeprefix("file://")).num_rows
        for path in pairs.crowded.inputFiles()
    ]
    assert len(rows_by_task) == 8 and max(rows_by_task) < 2 * sum(rows_by_task) / 8
    assert sum(rows_by_task) > 0.95 * pairs.rows.count()


def compute_connected_components(edges):
    root_by_node = {node: node for edge in edges for node in edge}
    while unmerged_edges := [
        (a, b) for a, b in edges if root_by_node[a] != root_by_node[b]
    ]:
        for a, b in unmerged_edges:
            root_by_node[a] = root_by_node[b] = min(root_by_node[a], root_by_node[b])
    return sorted((node, root) for node, root in root_by_node.items() if node != root)


def test_components_of_long_chains(spark):
    shuffled_nodes = random.Random(3).sample(range(-150, 150), 300)
    edges = [
        *zip(shuffled_nodes, shuffled_nodes[1:], strict=False),
        *((n, n + 1) for n in range(1_000, 1_100)),
    ]
    assert rows_of(
        find_component_roots(integers(spark, "node peer", edges))
    ) == compute_connected_components(edges)


@pytest.mark.usefixtures("tiny_slices")
def test_components_with_hub_self_loops_and_duplicate_edges(spark):
    rng = random.Random(4)
    edges = [(rng.randrange(150), rng.randrange(150)) for _ in range(70)] + [
        (999, n) for n in range(140, 200)
    ]
    edges += [(500, 500), *edges[:10]]
    assert rows_of(
        find_component_roots(integers(spark, "node peer", edges))
    ) == compute_connected_components(edges)
