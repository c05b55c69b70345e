"""Student activity, retention and enrollment history analytics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courselake.cleaning.tables import Silver, cast_enrollment_updates
from courselake.entities import ENROLLMENT, STUDENT_COURSE_KEYS
from courselake.functions.measures import mean, truncate_to_month, total
from courselake.operators.dedup import keep_first
from courselake.operators.frames import union_by_name
from courselake.operators.running import last_before, sum_before, add_running_aggregates
from courselake.reports.courses import is_passing_score
from courselake.storage.scratch import materialize


def union_activity(silver: Silver) -> DataFrame:
    """Union the fact tables with a common ``activity_date`` so one aggregation replaces three joins."""
    return union_by_name(
        [
            silver.enrollment.withColumnRenamed("enroll_date", "activity_date"),
            silver.assessment.withColumnRenamed("attempt_date", "activity_date"),
            silver.payments.withColumnRenamed("payment_date", "activity_date"),
        ]
    )


def student_summary(silver: Silver) -> DataFrame:
    """Return one wide summary row per student, including students with no activity."""
    combined = union_by_name(
        [union_activity(silver), silver.students.select("student_id")]
    )
    return combined.groupBy("student_id").agg(
        F.count("status").alias("enrollments"),
        F.count_if(F.col("status") == "completed").alias("completed"),
        F.count("score").alias("attempts"),
        mean("score").alias("average_score"),
        F.zeroifnull(total("amount").cast("double")).alias("total_spent"),
        F.max("activity_date").alias("last_activity_date"),
    )


def cohort_retention(silver: Silver) -> DataFrame:
    """Compute the share of each signup cohort that is active in its signup month and later months."""
    cohorts = silver.students.select(
        "student_id", truncate_to_month("signup_date").alias("cohort_month")
    )
    cohort_sizes = cohorts.groupBy("cohort_month").agg(
        F.count("*").alias("cohort_size")
    )
    active_months = union_activity(silver).select(
        "student_id", truncate_to_month("activity_date").alias("month")
    )
    month_offset = F.months_between("month", "cohort_month").cast("int")
    active_counts = (
        active_months.distinct()
        .join(cohorts, "student_id")
        .groupBy("cohort_month", month_offset.alias("month_offset"))
        .agg(F.count("*").alias("active_students"))
        .filter("month_offset >= 0")
    )
    retention = F.col("active_students") / F.col("cohort_size")
    return active_counts.join(cohort_sizes, "cohort_month").withColumn(
        "retention", retention
    )


def add_attempt_number(assessment: DataFrame) -> DataFrame:
    """Add a 1-based ``attempt_no`` per student and course, ordered by date (nulls last), then id."""
    with_prior_count = add_running_aggregates(
        assessment.withColumn("undated", F.isnull("attempt_date")),
        STUDENT_COURSE_KEYS,
        ["undated", "attempt_date", "assessment_id"],
        earlier=sum_before(F.lit(1)),
    )
    return with_prior_count.selectExpr(*assessment.columns, "earlier + 1 AS attempt_no")


def attempts_until_pass(silver: Silver) -> DataFrame:
    """Compute attempts and days to first pass, and overall score gain, per student and course."""
    passing_attempt_no = F.when(is_passing_score(), F.col("attempt_no"))
    score_gain = F.max_by("score", "attempt_no") - F.min_by("score", "attempt_no")
    days_to_pass = F.datediff(
        F.min_by("attempt_date", passing_attempt_no),
        F.min_by("attempt_date", "attempt_no"),
    )
    return (
        add_attempt_number(silver.assessment)
        .groupBy(*STUDENT_COURSE_KEYS)
        .agg(
            F.count("*").alias("attempts"),
            score_gain.cast("decimal(18,2)").alias("score_gain"),
            F.min(passing_attempt_no).alias("attempts_to_pass"),
            days_to_pass.alias("days_to_pass"),
        )
    )


def enrollment_status_history(silver: Silver, updates: DataFrame) -> DataFrame:
    """Build each enrollment's SCD Type 2 status history from its silver row and dated updates."""
    typed_updates = cast_enrollment_updates(updates).dropna(subset="changed_at")
    valid_updates = silver.rules(ENROLLMENT, probe=typed_updates).clean(typed_updates)
    keys, order_by = ["enrollment_id"], ["changed_at"]
    deduped_updates = keep_first(
        valid_updates, [*keys, *order_by], [F.desc("update_id")]
    )
    states = materialize(
        union_by_name([silver.enrollment, deduped_updates]).select(
            *keys, *order_by, "status"
        )
    )

    with_previous = add_running_aggregates(
        states, keys, order_by, previous=last_before(F.col("status"))
    )
    changes = materialize(
        with_previous.filter("NOT status <=> previous").drop("previous")
    )
    versions = add_running_aggregates(
        changes, keys, order_by, earlier=sum_before(F.lit(1))
    )

    # Each change sets valid_from for its own version and valid_to for the previous version.
    boundaries = versions.selectExpr(
        "*", "explode(array(earlier + 1, earlier)) AS version_no"
    )
    is_start = F.expr("version_no > earlier")
    periods = (
        boundaries.filter("version_no > 0")
        .groupBy(*keys, "version_no")
        .agg(
            F.max(F.when(is_start, F.col("status"))).alias("status"),
            F.max(F.when(is_start, F.col("changed_at"))).alias("valid_from"),
            F.max(F.when(~is_start, F.col("changed_at"))).alias("valid_to"),
        )
    )
    return periods.withColumn("version_no", F.col("version_no").cast("int"))
