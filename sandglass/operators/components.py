"""Connected components, computed by alternating large-star and small-star steps.

See Kiveris, Lattanzi, Mirrokni, Rastogi and Vassilvitskii, "Connected Components in MapReduce and
Beyond" (SoCC 2014). The number of edges never grows, and the number of iterations is only
logarithmic in the length of the longest path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sandglass.operators.timeline import Timeline, min_before
from sandglass.sources.scratch import materialize


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each node to the smallest in its component, given undirected edges between integers ``node`` and ``peer``.

    The result has columns ``node`` and ``root``. Root nodes have no row of their own.
    """
    edges = materialize(
        edges.filter(F.col("node") != F.col("peer")).select("node", "peer"), "links"
    )
    while True:
        symmetric_edges = edges.select("node", "peer").union(
            edges.select("peer", "node")
        )
        # A root ends up adjacent to every node in its component, so it is a hot key whose edges must be sliced.
        timeline = Timeline.fit(symmetric_edges, ["node"], ["peer"])
        edges = materialize(
            _small_star(_large_star(symmetric_edges, timeline), timeline), "links"
        )
        if edges.filter("moved").isEmpty():
            return edges.select("node", F.col("peer").alias("root"))


def _large_star(symmetric_edges: DataFrame, timeline: Timeline) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    scanned = timeline.scan(symmetric_edges, smallest=min_before(F.col("peer")))
    min_node = F.least("smallest", "node")
    return scanned.filter(F.col("peer") > F.col("node")).select(
        F.col("peer").alias("node"),
        min_node.alias("peer"),
        (min_node != F.col("node")).alias("moved"),
    )


def _small_star(directed_edges: DataFrame, timeline: Timeline) -> DataFrame:
    """Keep only each node's edge to its smallest neighbour, and connect its other smaller neighbours to that one."""
    scanned = timeline.scan(
        directed_edges, keep="first", smallest=min_before(F.col("peer"))
    )
    has_smaller_peer = F.col("smallest").isNotNull()
    return scanned.select(
        F.when(has_smaller_peer, F.col("peer")).otherwise(F.col("node")).alias("node"),
        F.coalesce("smallest", "peer").alias("peer"),
        (F.col("moved") | has_smaller_peer).alias("moved"),
    )
