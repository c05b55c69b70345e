"""Batch handlers for ``stream_facts`` that incrementally update reports from cleaned facts.

Each handler stores its per-key state in buckets and processes only the buckets affected by a
micro-batch. It never reads the stored fact tables.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courselake.entities import STUDENT_COURSE_KEYS
from courselake.functions.measures import truncate_to_month, total
from courselake.operators.frames import union_by_name
from courselake.operators.skew import skew_aware_join
from courselake.reports.courses import (
    latest_attempts,
    is_passing_score,
    with_course_name,
    with_pass_rate,
)
from courselake.storage.warehouse import Transaction, Warehouse
from courselake.streaming.facts import CleanBatch
from courselake.streaming.state import KeyedState, add_to_totals

REVENUE_TABLE = "gold.monthly_revenue"
PASS_RATE_TABLE = "gold.pass_fail_rate"
LATEST_ATTEMPTS_STATE = KeyedState("silver.latest_attempts", "student_id")
PAYMENT_DAYS_STATE = KeyedState("silver.payment_days", "student_id")
STUDY_SPELLS_STATE = KeyedState("gold.study_spells", "student_id")
UNPAID_ENROLLMENTS_STATE = KeyedState("gold.unpaid_enrollments", "student_id")

SPELL_GAP_DAYS = 7
PAYMENT_TERM_DAYS = 30


def follow_monthly_revenue(transaction: Transaction, batch: CleanBatch) -> None:
    """Add each new payment to the totals for its payment month, however late it arrives."""
    by_month = batch.arrived.payments.groupBy(
        truncate_to_month("payment_date").alias("payment_month")
    )
    deltas = by_month.agg(
        F.count("*").alias("payment_count"),
        total("amount").alias("total_monthly_revenue"),
    )
    add_to_totals(transaction, REVENUE_TABLE, deltas, ["payment_month"])


def read_monthly_revenue(warehouse: Warehouse) -> DataFrame:
    revenue = F.col("total_monthly_revenue").cast("double")
    return warehouse.read(REVENUE_TABLE).withColumn("total_monthly_revenue", revenue)


def follow_pass_rate(transaction: Transaction, batch: CleanBatch) -> None:
    """Update pass and fail counts, retracting outcomes superseded by a later attempt."""
    changelog = LATEST_ATTEMPTS_STATE.fold(
        transaction, batch.arrived.assessment, latest_attempts
    )
    weight = F.col("weight")
    per_course = changelog.groupBy("course_id").agg(
        F.sum(F.when(is_passing_score(), 0).otherwise(weight)).alias(
            "failing_students"
        ),
        F.sum(F.when(is_passing_score(), weight).otherwise(0)).alias(
            "passing_students"
        ),
    )
    deltas = with_course_name(batch.parents, per_course).drop("course_id")
    add_to_totals(transaction, PASS_RATE_TABLE, deltas, ["course_name"], with_pass_rate)


def follow_study_spells(transaction: Transaction, batch: CleanBatch) -> None:
    """Merge new attempt dates into each student's study spells; late data may merge two spells."""
    daily_attempts = (
        batch.arrived.assessment.dropna(subset="attempt_date")
        .selectExpr(
            "student_id", "attempt_date AS first_date", "attempt_date AS last_date"
        )
        .groupBy("student_id", "first_date", "last_date")
        .agg(F.count("*").alias("attempts"))
    )
    STUDY_SPELLS_STATE.fold(transaction, daily_attempts, merge_spells)


def merge_spells(intervals: DataFrame) -> DataFrame:
    """Sessionize each student's intervals, merging any that overlap or are at most a week apart.

    The input has at most two intervals per student per day, regardless of the number of attempts.
    """
    window = Window.partitionBy("student_id").orderBy("first_date", "last_date")
    max_prior_end = F.max("last_date").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_flag = F.when(F.datediff("first_date", max_prior_end) > SPELL_GAP_DAYS, 1)
    return (
        intervals.withColumn("after_gap", gap_flag)
        .withColumn("spell_no", F.count("after_gap").over(window))
        .groupBy("student_id", "spell_no")
        .agg(
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
            F.sum("attempts").alias("attempts"),
        )
        .drop("spell_no")
    )


def read_study_spells(warehouse: Warehouse) -> DataFrame:
    return warehouse.read(STUDY_SPELLS_STATE.table)


def follow_unpaid_enrollments(transaction: Transaction, batch: CleanBatch) -> None:
    """Add new unpaid enrollments and remove those now covered by a payment."""
    columns = ["enrollment_id", *STUDENT_COURSE_KEYS, "enroll_date"]
    new_enrollments = batch.arrived.enrollment.dropna(subset="enroll_date").select(
        *columns
    )
    new_payments = batch.arrived.payments.select(
        *STUDENT_COURSE_KEYS, "payment_date"
    ).dropna()
    students = union_by_name(
        df.select("student_id") for df in (new_enrollments, new_payments)
    )
    PAYMENT_DAYS_STATE.fold(transaction, new_payments, lambda df: df.distinct())
    payment_history = PAYMENT_DAYS_STATE.rows_near(transaction, students)

    def filter_unpaid(enrollments: DataFrame) -> DataFrame:
        return _with_payment_coverage(enrollments, payment_history).filter(
            "NOT covered"
        )

    UNPAID_ENROLLMENTS_STATE.fold(
        transaction, new_enrollments, filter_unpaid, touched=students
    )


def read_unpaid_enrollments(warehouse: Warehouse) -> DataFrame:
    return warehouse.read(UNPAID_ENROLLMENTS_STATE.table)


def _with_payment_coverage(enrollments: DataFrame, payments: DataFrame) -> DataFrame:
    """Add ``covered``: whether the student paid for the course within the payment term.

    Dates are grouped into bins one term long. Only the last payment in an enrollment's bin and
    the first in the next bin matter, so each enrollment joins to at most one aggregated row.
    """
    bin_template = f"floor(unix_date({{}}) / {PAYMENT_TERM_DAYS + 1})"
    payment_bounds = (
        payments.dropna(subset="payment_date")
        .selectExpr(
            *STUDENT_COURSE_KEYS, "payment_date", "explode(array(0, 1)) AS back"
        )
        .groupBy(
            *STUDENT_COURSE_KEYS,
            F.expr(f"{bin_template.format('payment_date')} - back AS block"),
        )
        .agg(
            F.expr("max(payment_date) FILTER (WHERE back = 0) AS last_in_block"),
            F.expr("min(payment_date) FILTER (WHERE back = 1) AS first_in_next"),
        )
    )
    binned = enrollments.selectExpr(
        "*", f"{bin_template.format('enroll_date')} AS block"
    )
    joined = skew_aware_join(
        binned,
        payment_bounds,
        [*STUDENT_COURSE_KEYS, "block"],
        "left",
        spread_by=["enrollment_id"],
    )
    within_term = f"datediff(first_in_next, enroll_date) <= {PAYMENT_TERM_DAYS}"
    is_covered = F.expr(f"(last_in_block >= enroll_date OR {within_term}) IS TRUE")
    return joined.withColumn("covered", is_covered)
