"""Sample a corpus to match hierarchical target weights, such as by domain, language and source.

Capacity is aggregated bottom-up and the token budget is allocated top-down. Each node splits its
budget among its children by weight. A child's shortfall is redistributed to its siblings first, and
to an ancestor's siblings only once those are exhausted. Each leaf then samples its documents in
seeded epochs until its budget is met.

Uses DataFrame operations only. Budgets and cutoffs are computed from token counts, bucketed to
handle skewed leaves; the full documents are only joined to one small plan row per leaf.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courselake.operators.skew import skew_aware_join
from courselake.storage.scratch import (
    materialize,
    materialize_with_metrics,
    release,
    temporary,
)

WILDCARD = "*"
_SAMPLE_KEY_BITS = 63
_HISTOGRAM_BITS = 8


@dataclass(frozen=True)
class MixtureConfig:
    """Target weights and token budget for a data mixture.

    ``levels`` are the hierarchy columns, from root to leaf. ``weights`` maps a node's path, such as
    ``("web", "en")``, to its weight relative to its siblings; ``WILDCARD`` matches any value, and
    the first match wins. Weights default to 1, and a weight of 0 excludes a subtree.

    The budget is ``tokens`` if set, otherwise ``share`` times the corpus token count. No document
    is sampled more than ``max_epochs`` times, even if that leaves the budget unmet.
    """

    levels: Sequence[str]
    weights: Mapping[tuple[str | None, ...], float] = field(default_factory=dict)
    tokens: int | None = None
    share: float = 1.0
    max_epochs: int = 1
    seed: int = 0

    def __post_init__(self) -> None:
        if not self.levels or self.max_epochs < 1:
            raise ValueError("A recipe needs a level and an epoch at least")
        if min(self.tokens or 0, self.share, *self.weights.values()) < 0:
            raise ValueError("Weights and budgets cannot be negative")
        if not all(0 < len(path) <= len(self.levels) for path in self.weights):
            raise ValueError("A weight's path must name a node of the tree")


def build_mixture(
    docs: DataFrame, config: MixtureConfig, tokens: str | Column
) -> DataFrame:
    """Return one row per sampled occurrence of a document, with a zero-based ``epoch`` column.

    Each leaf contributes the shortest prefix of its epochs that meets its budget, so it overshoots
    by less than one document. Order within an epoch depends only on the seed, ``doc_id`` and
    ``tokens``.

    A null level value is treated as a regular node. Documents with a null or non-positive token
    count are never sampled. Rows with the same id (including null) and token count tie, so they are
    included or excluded together. Empty input gives an empty mixture. Other columns pass through,
    except that an existing ``epoch`` is overwritten.
    """
    rows = _add_path_and_tokens(docs, config, tokens)
    token_counts = materialize(rows.drop("row"))
    plan = _add_epoch_cutoffs(
        token_counts, _allocate_leaf_budgets(token_counts, config), config
    )
    joined = skew_aware_join(
        rows, plan, ["path"], spread_by=["doc_id", "tokens"], probe=token_counts
    )
    release(token_counts)

    in_partial_epoch = F.coalesce(
        _compute_sample_key(config) <= F.col("cutoff"), F.lit(False)
    )
    with_uses = joined.withColumn(
        "uses", F.col("full_epochs") + in_partial_epoch.cast("int")
    )
    epochs = F.when(F.col("uses") > 0, F.sequence(F.lit(0), F.col("uses") - 1))
    return with_uses.select("row.*", F.explode(epochs).alias("epoch"))


def compute_leaf_budgets(
    docs: DataFrame, config: MixtureConfig, tokens: str | Column
) -> DataFrame:
    """Return each leaf's ``path``, available ``tokens`` and :func:`build_mixture` ``budget``."""
    return _allocate_leaf_budgets(_add_path_and_tokens(docs, config, tokens), config)


def _add_path_and_tokens(
    docs: DataFrame, config: MixtureConfig, tokens: str | Column
) -> DataFrame:
    # Unlike a row filter, this evaluates an expensive token count expression only once.
    positive_tokens = F.filter(
        F.array(tokens).cast("array<long>"), lambda count: count > 0
    )
    return docs.select(
        F.struct(*(docs[f"`{name}`"] for name in docs.drop("epoch").columns)).alias(
            "row"
        ),
        F.array(*(F.col(level).cast("string") for level in config.levels)).alias(
            "path"
        ),
        "doc_id",
        F.explode(positive_tokens).alias("tokens"),
    )


def _allocate_leaf_budgets(token_counts: DataFrame, config: MixtureConfig) -> DataFrame:
    leaves, metrics = materialize_with_metrics(
        token_counts.groupBy("path").agg(F.sum("tokens").alias("tokens")),
        tokens=F.sum("tokens"),
    )
    depths = range(1, len(config.levels) + 1)
    included = leaves.filter(
        F.least(F.lit(1), *(_get_node_weight(config, depth) for depth in depths)) > 0
    )
    total_budget = (
        config.share * (metrics["tokens"] or 0)
        if config.tokens is None
        else config.tokens
    )

    budgets = None
    for depth in depths:
        nodes = included.groupBy(F.slice("path", 1, depth).alias("path")).agg(
            F.sum("tokens").alias("tokens")
        )
        children = nodes.withColumns(
            {
                "parent": F.slice("path", 1, depth - 1),
                "weight": _get_node_weight(config, depth),
                "capacity": F.col("tokens") * config.max_epochs,
            }
        )
        if budgets is None:
            children = children.withColumn("shared", F.lit(float(total_budget)))
        else:
            parents = budgets.selectExpr("path AS parent", "budget AS shared")
            children = skew_aware_join(
                children, parents, ["parent"], spread_by=["path"]
            )
        previous = budgets
        budgets = materialize(_distribute_parent_budget(children))
        if previous is not None:
            release(previous)
    release(leaves)
    return budgets.withColumn("budget", F.round("budget").cast("long"))


def _get_node_weight(config: MixtureConfig, depth: int) -> Column:
    """Return the weight of the node at the given depth of ``path``."""
    matches = []
    for path, weight in config.weights.items():
        if len(path) == depth:
            literal_parts = [
                (index, name) for index, name in enumerate(path) if name != WILDCARD
            ]
            conditions = (
                F.col("path")[index].eqNullSafe(name) for index, name in literal_parts
            )
            matches.append(F.when(reduce(and_, conditions, F.lit(True)), float(weight)))
    # Cast to decimal so that sums do not depend on aggregation order.
    return F.coalesce(*matches, F.lit(1.0)).cast("decimal(28, 12)")


def _distribute_parent_budget(children: DataFrame) -> DataFrame:
    """Split each parent's ``shared`` budget among its children using water-filling.

    Every child gets the same number of tokens per unit of weight, capped at its capacity. To find
    that rate, saturate the children in order and take the highest rate available to the rest.
    Children with the same saturation point are aggregated first. Capacities are integers, so for
    T tokens a parent's window has at most sqrt(2T) rows per distinct weight.
    """
    saturation_point = (F.col("capacity") / F.col("weight").cast("double")).alias(
        "dry_at"
    )
    steps = children.groupBy("parent", "shared", saturation_point).agg(
        F.sum("capacity").alias("capacity"), F.sum("weight").alias("weight")
    )
    window = Window.partitionBy("parent").orderBy("dry_at")
    saturated_capacity = F.sum("capacity").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    saturated_weight = F.sum("weight").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    active_weight = F.sum("weight").over(Window.partitionBy("parent")) - F.zeroifnull(
        saturated_weight
    )
    step_rate = (
        F.col("shared") - F.zeroifnull(saturated_capacity)
    ) / active_weight.cast("double")
    rates = (
        steps.withColumn("rate", step_rate)
        .groupBy("parent")
        .agg(F.max("rate").alias("rate"))
    )
    budget = F.least(F.col("capacity").cast("double"), F.col("rate") * F.col("weight"))
    with_rates = skew_aware_join(children, rates, ["parent"], spread_by=["path"])
    return with_rates.select("path", "tokens", budget.alias("budget"))


def _compute_sample_key(config: MixtureConfig) -> Column:
    """Return a sort key in [0, 2 ** 63) that orders documents in a leaf's final, partial epoch."""
    hashed = F.xxhash64(F.lit(config.seed), "full_epochs", "doc_id", "tokens")
    return F.shiftrightunsigned(hashed, 1)


def _add_epoch_cutoffs(
    token_counts: DataFrame, budgets: DataFrame, config: MixtureConfig
) -> DataFrame:
    """Return each leaf's ``full_epochs`` and the last sample key in its partial epoch, if any.

    A histogram of sample keys locates the bucket where the budget is reached. That bucket is
    subdivided until few documents remain to sort, so window size does not grow with leaf size.
    """
    leaves = budgets.selectExpr(
        "path",
        "cast(budget div tokens AS int) AS full_epochs",
        "budget % tokens AS missing",
    )
    partial = skew_aware_join(
        token_counts,
        leaves.filter("missing > 0"),
        ["path"],
        spread_by=["doc_id", "tokens"],
    )
    candidates = partial.select(
        "path", "missing", "tokens", _compute_sample_key(config).alias("draw")
    )
    for bits in range(
        _HISTOGRAM_BITS, token_counts.count().bit_length(), _HISTOGRAM_BITS
    ):
        bucketed = candidates.withColumn(
            "bucket", F.shiftright("draw", _SAMPLE_KEY_BITS - bits)
        )
        with temporary(_find_budget_cutoff(bucketed, "bucket")) as cutoff_buckets:
            narrowed = skew_aware_join(
                bucketed.drop("missing"),
                cutoff_buckets,
                ["path", "bucket"],
                spread_by=["draw"],
            )
            previous, candidates = candidates, materialize(narrowed)
        release(previous)
    cutoffs = _find_budget_cutoff(candidates, "draw").selectExpr(
        "path", "draw AS cutoff"
    )
    plan = materialize(leaves.drop("missing").join(cutoffs, "path", "left"))
    release(candidates)
    return plan


def _find_budget_cutoff(rows: DataFrame, order_col: str) -> DataFrame:
    """Return each leaf's cutoff in ``order_col`` and the tokens still ``missing`` just before it."""
    totals = rows.groupBy("path", "missing", order_col).agg(
        F.sum("tokens").alias("tokens")
    )
    preceding = (
        Window.partitionBy("path")
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    remaining = F.col("missing") - F.zeroifnull(F.sum("tokens").over(preceding))
    cutoffs = totals.withColumn("missing", remaining).filter(
        "missing > 0 AND missing <= tokens"
    )
    return cutoffs.select("path", order_col, "missing")
