"""Weighted PageRank, computed by iteratively joining scores with edges.

Teleportation and the scores of dangling nodes are routed through a virtual node with a null id.
Each iteration is then one join and sum with no global aggregate, so many can run in a single job.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courselake.operators.frames import union_by_name
from courselake.operators.skew import with_group_totals
from courselake.storage.scratch import materialize, materialize_with_metrics, release

_ITERATIONS_PER_JOB = 8
# The virtual node retains half of its score to prevent the scores from oscillating.
_SELF_LOOP_PROBABILITY = 0.5


def pagerank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-6
) -> DataFrame:
    """Compute PageRank for nodes (node) and edges (source, target, weight).

    Returns (node, score), with scores summing to 1. Stops when the total absolute change in scores
    over one job's iterations is below ``tolerance``.
    """
    nodes, metrics = materialize_with_metrics(nodes, count=F.count("*"))
    uniform_prob = 1 / max(metrics["count"], 1)
    edges = materialize(edges)
    transitions = materialize(_build_transitions(nodes, edges, damping, uniform_prob))

    scores = nodes.withColumn("score", F.lit(uniform_prob))
    while True:
        next_scores = previous_scores = scores
        for _ in range(_ITERATIONS_PER_JOB):
            next_scores = (
                next_scores.join(transitions, F.expr("node <=> source"))
                .groupBy(F.col("target").alias("node"))
                .agg(F.expr("sum(score * chance) AS score"))
            )
        comparison = (
            union_by_name([next_scores, scores.selectExpr("node", "score AS previous")])
            .groupBy("node")
            .agg(F.sum("score").alias("score"), F.sum("previous").alias("previous"))
        )
        scores, metrics = materialize_with_metrics(
            comparison,
            moved=F.expr("sum(abs(zeroifnull(score) - zeroifnull(previous)))"),
            on_nodes=F.expr("sum(if(node IS NULL, 0, score))"),
        )
        release(previous_scores)
        if (metrics["moved"] or 0) < tolerance:
            release(nodes, edges, transitions)
            normalized_score = F.col("score") / metrics["on_nodes"]
            return scores.filter("node IS NOT NULL").select(
                "node", normalized_score.alias("score")
            )


def _build_transitions(
    nodes: DataFrame, edges: DataFrame, damping: float, uniform_prob: float
) -> DataFrame:
    """Return the transition probability per (source, target). A null id is the virtual node."""
    weighted_edges = with_group_totals(
        edges, ["source"], {"outgoing": F.sum("weight")}, spread_by=["target"]
    )
    source_nodes = edges.selectExpr("source AS node", "true AS has_edges").distinct()
    teleport_prob = (
        F.when(F.col("has_edges"), 1 - damping).otherwise(1.0).alias("chance")
    )
    return union_by_name(
        [
            weighted_edges.withColumn(
                "chance", damping * F.col("weight") / F.col("outgoing")
            ),
            nodes.join(source_nodes, "node", "left").select(
                F.col("node").alias("source"), teleport_prob
            ),
            nodes.withColumns(
                {
                    "target": F.col("node"),
                    "chance": F.lit((1 - _SELF_LOOP_PROBABILITY) * uniform_prob),
                }
            ),
            nodes.sparkSession.range(0, 1, 1, 1).withColumn(
                "chance", F.lit(_SELF_LOOP_PROBABILITY)
            ),
        ]
    ).select("source", "target", "chance")
