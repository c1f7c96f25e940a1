"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration merges every node into its leader: the node with the smallest hash among itself and
its neighbours. This removes a constant fraction of the nodes in expectation, so even a long path
converges in O(log n) iterations, and no adjacency list is ever collected. Each hash seed is used
twice in a row: the first iteration moves a star's centre to its minimum-hash node, and the second
merges the remaining nodes into it.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, min_by, xxhash64

from zonecast.plans.lookup import Lookup
from zonecast.plans.staging import stage


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and drop self-loops."""
    normalised = edges.selectExpr(
        "least(node, other) AS node", "greatest(node, other) AS other"
    )
    return stage(normalised.filter("node != other").distinct())


def _elect_leaders(edges: DataFrame, seed: int) -> Lookup:
    endpoints = edges.selectExpr(
        "explode(array(node, other)) AS node",
        f"if(xxhash64(node, {seed}) <= xxhash64(other, {seed}), node, other) AS leader",
    )
    leader = min_by("leader", xxhash64("leader", lit(seed)))
    return Lookup(endpoints.groupBy("node").agg(leader.alias("leader")), ["node"])


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` with a representative of its connected `component`.

    `edges` must have two bigint columns. Nodes with only a self-loop are excluded.
    """
    edges = _deduplicate_edges(edges.toDF("node", "other"))
    leader_lookups = []
    while not edges.isEmpty():
        leaders = _elect_leaders(edges, seed=len(leader_lookups) // 2)
        leader_lookups.append(leaders)
        reversed_edges = leaders.attach(edges).selectExpr(
            "other AS node", "leader AS other"
        )
        edges = _deduplicate_edges(
            leaders.attach(reversed_edges).selectExpr("leader AS node", "other")
        )
    if not leader_lookups:
        return edges.toDF("node", "component")

    # Resolve each node through successive leaders until one has no edges in the next iteration.
    labels = leader_lookups[0].table.toDF("start", "node")
    for leaders in leader_lookups[1:]:
        labels = leaders.attach(labels, "left").selectExpr(
            "start", "coalesce(leader, node) AS node"
        )
        if not leaders.is_small:
            labels = stage(labels)
    return labels.toDF("node", "component")
