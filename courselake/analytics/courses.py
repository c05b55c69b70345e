"""Course and instructor performance analytics."""

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courselake.cleaning.tables import Silver
from courselake.entities import STUDENT_COURSE_KEYS
from courselake.functions.measures import percentage, total
from courselake.operators.dedup import top_per_group
from courselake.operators.frames import union_by_name
from courselake.operators.pagerank import pagerank
from courselake.operators.running import last_before, add_running_aggregates
from courselake.operators.skew import skew_aware_join, get_shuffle_partitions
from courselake.reports.courses import latest_attempts, is_passing_score
from courselake.storage.scratch import materialize_with_metrics


def build_participation(silver: Silver) -> DataFrame:
    """Aggregate facts to one row per student and course; ``passed`` is null without an attempt."""
    facts = union_by_name(
        [silver.enrollment, silver.payments, latest_attempts(silver.assessment)]
    )
    return facts.groupBy(*STUDENT_COURSE_KEYS).agg(
        F.count("status").alias("enrollments"),
        F.count_if(F.col("status") == "dropped").alias("dropped"),
        total("amount").alias("revenue"),
        F.max(is_passing_score()).alias("passed"),
    )


def instructor_scorecard(silver: Silver) -> DataFrame:
    """Summarize courses, distinct enrolled students, revenue, dropout and pass rates by instructor."""
    instructors = silver.courses.select("course_id", "instructor")
    participation = skew_aware_join(
        build_participation(silver),
        instructors,
        ["course_id"],
        spread_by=["student_id"],
    )
    combined = union_by_name(
        [participation, instructors.selectExpr("instructor", "true AS is_course")]
    )
    return combined.groupBy("instructor").agg(
        F.count("is_course").alias("courses"),
        F.expr("count(DISTINCT if(enrollments > 0, student_id, NULL))").alias(
            "students"
        ),
        F.zeroifnull(F.sum("revenue").cast("double")).alias("total_revenue"),
        percentage(F.sum("dropped"), F.sum("enrollments")).alias(
            "dropout_rate_percentage"
        ),
        percentage(F.count_if("passed"), F.count("passed")).alias(
            "pass_rate_percentage"
        ),
    )


def enrollment_funnel(silver: Silver) -> DataFrame:
    """Count students per course at each successive funnel stage: enrolled, paid, attempted, passed."""
    stage_counts = (
        build_participation(silver)
        .filter("enrollments > 0")
        .groupBy("course_id")
        .agg(
            F.count("*").alias("enrolled"),
            F.count("revenue").alias("paid"),
            F.expr("count_if(revenue IS NOT NULL AND passed IS NOT NULL)").alias(
                "attempted"
            ),
            F.expr("count_if(revenue IS NOT NULL AND passed)").alias("passed"),
        )
    )
    return (
        silver.courses.select("course_id")
        .join(stage_counts, "course_id", "left")
        .fillna(0)
    )


def course_leaderboard(silver: Silver, top_n: int = 10) -> DataFrame:
    """Return the top students per course by best score, then fewest attempts, then lowest id."""
    best_scores = silver.assessment.groupBy(*STUDENT_COURSE_KEYS).agg(
        F.max("score").alias("best_score"), F.count("*").alias("attempts")
    )
    order_by = [F.desc("best_score"), "attempts", "student_id"]
    return top_per_group(best_scores, ["course_id"], order_by, top_n).select(
        "course_id", "place", "student_id", "best_score", "attempts"
    )


def find_course_bundles(
    silver: Silver, min_students: int = 5, min_share: Fraction = Fraction(5, 1000)
) -> DataFrame:
    """Find frequent itemsets of two or more courses taken by the same students, using FP-growth.

    Each student's basket holds distinct courses, so its size is bounded by the course catalog.
    """
    baskets, metrics = materialize_with_metrics(
        silver.enrollment.groupBy("student_id").agg(
            F.collect_set("course_id").alias("items")
        ),
        students=F.count("*"),
    )
    student_count = max(metrics["students"], 1)
    min_support = max(min_students, math.ceil(min_share * student_count))
    # FPGrowth rounds minSupport * student_count up; subtract 0.5 so rounding cannot overshoot.
    fp_growth = FPGrowth(
        minSupport=min(1.0, (min_support - 0.5) / student_count),
        numPartitions=get_shuffle_partitions(baskets),
    )
    bundles = fp_growth.fit(baskets).freqItemsets.filter(
        f"size(items) > 1 AND freq >= {min_support}"
    )
    return bundles.selectExpr(
        "array_join(sort_array(items), ',') AS course_ids",
        "size(items) AS course_count",
        "freq AS students",
    )


def count_course_transitions(enrollment: DataFrame) -> DataFrame:
    """Count direct transitions between different courses, as (source, target, weight) edges."""
    with_previous = add_running_aggregates(
        enrollment.dropna(subset="enroll_date").drop("status"),
        ["student_id"],
        ["enroll_date", "enrollment_id"],
        source=last_before(F.col("course_id")),
    )
    transitions = with_previous.filter("source <> course_id").selectExpr(
        "source", "course_id AS target"
    )
    return transitions.groupBy("source", "target").agg(F.count("*").alias("weight"))


def course_path_rank(silver: Silver) -> DataFrame:
    """Compute the PageRank of each course in the course transition graph."""
    nodes = silver.courses.selectExpr("course_id AS node")
    return pagerank(nodes, count_course_transitions(silver.enrollment)).toDF(
        "course_id", "score"
    )
