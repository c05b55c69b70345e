"""Reports on student performance by course."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courselake.cleaning.tables import Silver
from courselake.entities import STUDENT_COURSE_KEYS
from courselake.functions.measures import mean, percentage
from courselake.operators.dedup import keep_first

PASSING_SCORE = 70


def is_passing_score() -> Column:
    return F.col("score") >= PASSING_SCORE


def attempt_recency_order() -> list[Column]:
    """Return the keys that sort attempts from earliest to latest: date (nulls last), then id."""
    return [F.isnull("attempt_date"), F.col("attempt_date"), F.col("assessment_id")]


def latest_attempts(assessment: DataFrame) -> DataFrame:
    """Return each student's latest attempt in each course, which determines their outcome."""
    return keep_first(
        assessment,
        STUDENT_COURSE_KEYS,
        [sort_key.desc() for sort_key in attempt_recency_order()],
    )


def course_assessment_summary(silver: Silver) -> DataFrame:
    """Return the mean score, attempt count and latest attempt date per course id, not name."""
    scores_df = silver.assessment.groupBy("course_id").agg(
        mean("score").alias("avg_score"),
        F.count("*").alias("total_attempts"),
        F.max("attempt_date").alias("last_attempt_date"),
    )
    return with_course_name(silver, scores_df)


def dropout_rate_per_course(silver: Silver) -> DataFrame:
    """Return the dropout rate per course name, counting enrollments, not distinct students."""
    per_course_df = silver.enrollment.groupBy("course_id").agg(
        F.count_if(F.col("status") == "dropped").alias("dropped"),
        F.count("*").alias("enrolled"),
        F.max("enroll_date").alias("enroll_date"),
    )
    dropped_count = F.sum("dropped")
    enrolled_count = F.sum("enrolled")
    return (
        with_course_name(silver, per_course_df)
        .groupBy("course_name")
        .agg(
            dropped_count.alias("dropped_students"),
            enrolled_count.alias("total_enrolled_students"),
            percentage(dropped_count, enrolled_count).alias("dropout_rate_percentage"),
            F.max("enroll_date").alias("last_enroll_date"),
        )
    )


def pass_fail_rate(silver: Silver) -> DataFrame:
    """Count passing and failing students per course name, based on their latest attempt."""
    per_course_df = (
        latest_attempts(silver.assessment)
        .groupBy("course_id")
        .agg(
            F.count_if(~is_passing_score()).alias("failing"),
            F.count_if(is_passing_score()).alias("passing"),
        )
    )
    counts_df = (
        with_course_name(silver, per_course_df)
        .groupBy("course_name")
        .agg(
            F.sum("failing").alias("failing_students"),
            F.sum("passing").alias("passing_students"),
        )
    )
    return with_pass_rate(counts_df)


def with_pass_rate(counts_df: DataFrame) -> DataFrame:
    pass_count = F.col("passing_students")
    fail_count = F.col("failing_students")
    return counts_df.withColumn(
        "pass_rate_percentage", percentage(pass_count, pass_count + fail_count)
    )


def with_course_name(silver: Silver, per_course_df: DataFrame) -> DataFrame:
    return silver.courses.select("course_id", "course_name").join(
        per_course_df, "course_id"
    )
