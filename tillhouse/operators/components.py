"""Connected components by randomised contraction (Boegeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import skew_join
from tillhouse.sources.scratch import materialize

# With a fixed node ordering, a component converges in as many steps as its diameter, regardless of its node count.
_STEPS_PER_ORDER = 3


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the edges (``a``, ``b``) with its ``component`` (minimum node id) and component ``size``.

    Each step merges every node into its leader: the first of the node and its neighbours in a pseudo-random ordering.
    Each new ordering removes a constant fraction of the nodes, so even a long chain converges in O(log n) steps.
    """
    remaining_edges = materialize(edges.select("a", "b").filter("a <> b"))
    leader_maps: list[DataFrame] = []
    while not remaining_edges.isEmpty():
        leader_maps.append(
            materialize(
                _select_leaders(
                    remaining_edges, seed=len(leader_maps) // _STEPS_PER_ORDER
                )
            )
        )
        remaining_edges = materialize(_contract_edges(remaining_edges, leader_maps[-1]))

    labels = (
        leader_maps.pop() if leader_maps else remaining_edges.toDF("node", "leader")
    )
    for leader_map in reversed(leader_maps):
        joined = skew_join(
            leader_map, labels.toDF("leader", "final_leader"), "leader", "left"
        )
        labels = joined.selectExpr("node", "coalesce(final_leader, leader) AS leader")
    labels = materialize(labels) if leader_maps else labels
    components = labels.groupBy("leader").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return skew_join(labels, components, "leader").select("node", "component", "size")


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    neighbours = edges.selectExpr("stack(4, a, a, a, b, b, a, b, b) AS (node, near)")
    leader = F.min_by("near", F.xxhash64(F.lit(seed), "near"))
    return neighbours.groupBy("node").agg(leader.alias("leader"))


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        edges = skew_join(edges, leaders.toDF(endpoint, f"{endpoint}_leader"), endpoint)
    contracted = edges.selectExpr(
        "least(a_leader, b_leader) AS a", "greatest(a_leader, b_leader) AS b"
    )
    return contracted.filter("a <> b").distinct()
