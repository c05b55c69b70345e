"""Test that skew handling preserves results and splits each hot key across tasks."""

import random
from datetime import date, timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from courselake.operators.profiling import find_frequent_values
from courselake.operators.running import (
    last_before,
    max_before,
    sum_before,
    add_running_aggregates,
)
from courselake.operators.skew import (
    find_hot_keys,
    estimate_input_bytes,
    skew_aware_join,
)
from courselake.storage.scratch import materialize
from tests.support import make_df, physical_plan, collect_sorted

NUM_ROWS = 3000


@pytest.fixture(scope="module")
def cluster(spark):
    """Return a session with automatic broadcast joins and AQE (partition coalescing) disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    return session


@pytest.fixture(scope="module")
def skewed(cluster):
    """Return a DataFrame where key 7 and the null key each hold about a third of the rows."""
    rng = random.Random(1)
    days = [None, *(date(2024, 1, 1) + timedelta(offset) for offset in range(3))]
    rows = [
        (
            row_id,
            rng.choice([7, None, rng.randrange(200)]),
            rng.choice(days),
            rng.randrange(100) if rng.random() < 0.05 else None,
        )
        for row_id in range(NUM_ROWS)
    ]
    return make_df(cluster, "id long, key long, day date, value long", rows)


def max_partition_size(df):
    return max(df._jdf.javaRDD().glom().collect(), key=len).size()


def test_find_hot_keys_returns_only_skewed_keys(skewed):
    assert len(find_hot_keys(skewed, ["key"])) == 2
    assert find_hot_keys(skewed, ["id"]) == {}
    assert find_hot_keys(skewed.limit(0), ["key"]) == {}


def test_hot_key_threshold_depends_on_shuffle_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "4000")
    df = session.range(0, 20_000, 1, 2).selectExpr("if(id < 10, -1, id) AS key")
    assert list(find_hot_keys(df, ["key"]).values()) == [10]


def test_empty_initial_sample_does_not_affect_plan(skewed, monkeypatch):
    monkeypatch.setattr("courselake.operators.skew._SAMPLE_BYTES_PER_PARTITION", 0.01)
    assert len(find_hot_keys(skewed, ["key"])) == 2
    unkeyed_df = add_running_aggregates(
        skewed, [], ["id"], total=sum_before(F.col("value"))
    )
    assert "SinglePartition" not in physical_plan(unkeyed_df)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("key_type", ["long", "int"])
def test_skew_aware_join_matches_regular_join(cluster, skewed, how, key_type):
    lookup_df = make_df(
        cluster, f"key {key_type}, label string", [(k, f"#{k}") for k in range(100)]
    )
    result = skew_aware_join(skewed, lookup_df, ["key"], how, spread_by=["id"])
    assert collect_sorted(result) == collect_sorted(skewed.join(lookup_df, "key", how))
    assert "Broadcast" not in physical_plan(result)


def test_skew_aware_join_distributes_hot_keys(cluster, skewed):
    lookup_df = make_df(cluster, "key long, label string", [(7, "hot")])
    assert max_partition_size(skewed.join(lookup_df, "key", "left")) > NUM_ROWS / 3
    assert (
        max_partition_size(
            skew_aware_join(skewed, lookup_df, ["key"], "left", spread_by=["id"])
        )
        < NUM_ROWS / 4
    )


def test_skew_aware_join_distributes_hot_keys_when_lookup_size_is_underestimated(
    spark, skewed
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    compressible_df = session.range(0, 200, 1, 1).selectExpr(
        "id AS key", "repeat('x', 30) AS label"
    )
    materialized_df = materialize(compressible_df)
    session.conf.set(
        "spark.sql.autoBroadcastJoinThreshold",
        2 * estimate_input_bytes(materialized_df),
    )
    df = make_df(session, skewed.schema.toDDL(), collect_sorted(skewed))
    lookup_df = materialized_df.groupBy("key").agg(F.max("label").alias("label"))

    joined_df = skew_aware_join(df, lookup_df, ["key"], "left", spread_by=["id"])

    # A downstream groupBy on the join key can make Spark choose a shuffle join over a broadcast.
    per_task = joined_df.withColumn("task", F.spark_partition_id()).groupBy(
        "key", "label", "task"
    )
    assert max(row["count"] for row in per_task.count().collect()) < NUM_ROWS / 4


@pytest.mark.parametrize(
    "keys", [["key"], ["id"], []], ids=["hot", "no hot key", "unkeyed"]
)
def test_running_aggregates_match_window_functions(skewed, keys):
    value = F.col("value")
    result = add_running_aggregates(
        skewed,
        keys,
        ["day", "id"],
        last=last_before(value),
        most=max_before(value),
        total=sum_before(value),
    )
    window = Window.partitionBy(*keys).orderBy("day", "id")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    expected = skewed.select(
        "*",
        F.last(value, ignorenulls=True).over(preceding_window),
        F.max(value).over(preceding_window),
        F.zeroifnull(F.sum(value).over(preceding_window)),
    )
    assert collect_sorted(result) == collect_sorted(expected)
    assert max_partition_size(result) < NUM_ROWS / 4
    assert "SinglePartition" not in physical_plan(result)


def test_finds_frequent_values_in_high_cardinality_column(spark):
    values = [*range(1000, 10_851), *[1] * 50, *[2] * 49, *[3] * 50, *[None] * 90_000]
    random.Random(2).shuffle(values)
    df = make_df(spark, "n long", [(value,) for value in values])
    assert collect_sorted(find_frequent_values(df, ["n"], 0.005)) == [
        ("n", 1, 50),
        ("n", 3, 50),
    ]
