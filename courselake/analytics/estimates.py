"""Approximate aggregations using fixed-size sketches that are built map-side and merged."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courselake.cleaning.tables import Silver
from courselake.functions.measures import truncate_to_month
from courselake.operators.skew import skew_aware_join

# 2^14 registers give a standard error of 0.8 percent.
_HLL_LG_CONFIG_K = 14
# A percentile's rank error is at most the course's attempt count divided by this value.
_PERCENTILE_ACCURACY = 1000


def estimate_active_students(silver: Silver) -> DataFrame:
    """Estimate distinct assessed students per category, by month and trailing twelve months.

    The yearly estimate merges twelve monthly HyperLogLog sketches, so attempts are scanned once.
    """
    categories = silver.courses.select("course_id", "category")
    dated_attempts = silver.assessment.dropna(subset="attempt_date")
    monthly_sketches = (
        skew_aware_join(
            dated_attempts, categories, ["course_id"], spread_by=["assessment_id"]
        )
        .groupBy("category", truncate_to_month("attempt_date").alias("month"))
        .agg(
            F.count("*").alias("attempts"),
            F.hll_sketch_agg("student_id", _HLL_LG_CONFIG_K).alias("students"),
        )
    )
    is_report_month = F.col("age") == 0
    return (
        monthly_sketches.selectExpr("*", "explode(sequence(0, 11)) AS age")
        .groupBy("category", F.add_months("month", "age").alias("attempt_month"))
        .agg(
            F.max(F.when(is_report_month, F.col("attempts"))).alias("attempts"),
            F.max(F.when(is_report_month, F.hll_sketch_estimate("students"))).alias(
                "month_students"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("students")).alias("year_students"),
        )
        .dropna(subset="attempts")
    )


def estimate_score_percentiles(silver: Silver) -> DataFrame:
    """Estimate the 10th, 50th and 90th score percentiles per course, without interpolation."""
    score = F.col("score").cast("double")
    percentiles = F.percentile_approx(score, [0.1, 0.5, 0.9], _PERCENTILE_ACCURACY)
    score_stats = silver.assessment.groupBy("course_id").agg(
        F.count("*").alias("attempts"), percentiles.alias("p")
    )
    return score_stats.selectExpr(
        "course_id", "attempts", "p[0] AS p10", "p[1] AS p50", "p[2] AS p90"
    )
