"""Connected components by iterative graph contraction.

Each iteration merges every node into its leader, the lowest-ranked node among itself and its
neighbours, and relabels the edges. Ranks are rehashed per iteration, which removes a constant
fraction of the nodes each time, so even a long chain takes O(log n) passes over shrinking input.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courselake.operators.skew import skew_aware_join
from courselake.storage.scratch import materialize, materialize_with_metrics, release


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) labels for the undirected edges (a, b).

    Each component is identified by one of its nodes. Nodes with only self-loops are omitted.
    """
    edges, edge_count = _materialize_without_self_loops(edges)
    leader_mappings = []
    while edge_count:
        leaders = materialize(_select_leaders(edges, len(leader_mappings)))
        leader_mappings.append(leaders)
        previous_df = edges
        edges, edge_count = _materialize_without_self_loops(
            _relabel_edges(edges, leaders)
        )
        release(previous_df)

    labels = leader_mappings.pop() if leader_mappings else edges.toDF("node", "leader")
    for leaders in reversed(leader_mappings):
        final_labels = labels.toDF("leader", "final")
        joined = skew_aware_join(
            leaders, final_labels, ["leader"], "left", spread_by=["node"]
        )
        previous_df = labels
        labels = materialize(
            joined.selectExpr("node", "coalesce(final, leader) AS leader")
        )
        release(previous_df, leaders)
    return labels.toDF("node", "component")


def _materialize_without_self_loops(edges: DataFrame) -> tuple[DataFrame, int]:
    normalized = edges.filter("a <> b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    materialized, metrics = materialize_with_metrics(
        normalized.distinct(), edges=F.count("*")
    )
    return materialized, metrics["edges"]


def _select_leaders(edges: DataFrame, iteration: int) -> DataFrame:
    def rank(node: str) -> Column:
        # Rank by id first: the typical input, a star around its smallest id, contracts in one pass.
        return F.xxhash64(node, F.lit(iteration)) if iteration else F.col(node)

    edge_leader = F.when(rank("a") <= rank("b"), F.col("a")).otherwise(F.col("b"))
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), edge_leader.alias("offer")
    )
    return candidates.groupBy("node").agg(
        F.min_by("offer", rank("offer")).alias("leader")
    )


def _relabel_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    joined = skew_aware_join(edges, leaders.toDF("a", "new_a"), ["a"], spread_by=["b"])
    joined = skew_aware_join(
        joined, leaders.toDF("b", "new_b"), ["b"], spread_by=["a"], probe=edges
    )
    return joined.selectExpr("new_a AS a", "new_b AS b")
