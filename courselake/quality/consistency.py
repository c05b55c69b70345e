"""Cross-row consistency checks for issues in cleaned data that row-level rules cannot detect."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courselake.cleaning.tables import Silver
from courselake.entities import STUDENT_COURSE_KEYS
from courselake.operators.running import last_before, add_running_aggregates
from courselake.operators.skew import skew_aware_join


def attempts_without_enrollment(silver: Silver) -> DataFrame:
    """Return attempts that have no enrollment in their course or predate every such enrollment.

    The date check applies only when all matching enrollments have a date.
    """
    enrollment_summary = silver.enrollment.groupBy(*STUDENT_COURSE_KEYS).agg(
        F.min("enroll_date").alias("first_date"),
        F.bool_and(F.isnotnull("enroll_date")).alias("all_dated"),
    )
    attempts = skew_aware_join(
        silver.assessment,
        enrollment_summary,
        STUDENT_COURSE_KEYS,
        "left",
        spread_by=["assessment_id"],
    )
    problem = F.when(F.isnull("all_dated"), "no_enrollment").when(
        F.expr("all_dated AND attempt_date < first_date"), "before_enrollment"
    )
    return attempts.select(
        "assessment_id", *STUDENT_COURSE_KEYS, "attempt_date", problem.alias("problem")
    ).dropna(subset="problem")


def double_charges(silver: Silver, within_days: int = 2) -> DataFrame:
    """Return payments that repeat the same student, course and amount within ``within_days``."""
    charge_keys = [*STUDENT_COURSE_KEYS, "amount"]
    lagged_df = add_running_aggregates(
        silver.payments.dropna(subset="payment_date").drop("method"),
        charge_keys,
        ["payment_date", "payment_id"],
        previous_payment_id=last_before(F.col("payment_id")),
        previous_date=last_before(F.col("payment_date")),
    )
    days_apart = F.datediff("payment_date", "previous_date")
    return lagged_df.filter(days_apart <= within_days).select(
        "payment_id",
        "previous_payment_id",
        *charge_keys,
        days_apart.alias("days_apart")
    )
