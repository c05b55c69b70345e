"""Revenue reports. Amounts are summed as exact decimals and cast to double only at the end."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courselake.cleaning.tables import Silver
from courselake.functions.measures import truncate_to_month, percentage, total
from courselake.reports.courses import with_course_name

COURSE_MONTH_KEYS = ["course_name", "category", "payment_month"]


def monthly_revenue_summary(silver: Silver) -> DataFrame:
    """Return revenue per calendar month; undated payments are grouped under a null month."""
    by_month = silver.payments.groupBy(
        truncate_to_month("payment_date").alias("payment_month")
    )
    return by_month.agg(total("amount").cast("double").alias("total_monthly_revenue"))


def course_payments_summary(silver: Silver) -> DataFrame:
    """Return the revenue, payment count and payment date range per course id, not name."""
    per_course_df = silver.payments.groupBy("course_id").agg(
        total("amount").cast("double").alias("total_revenue"),
        F.count("*").alias("total_payments"),
        F.min("payment_date").alias("first_payment_date"),
        F.max("payment_date").alias("last_payment_date"),
    )
    return with_course_name(silver, per_course_df)


def payment_method_distribution(silver: Silver) -> DataFrame:
    """Return each method's payment count, revenue and percentage of the total payment count."""
    per_method_df = silver.payments.groupBy("method").agg(
        F.count("*").alias("payment_count"),
        total("amount").cast("double").alias("total_revenue"),
        F.max("payment_date").alias("last_payment_date"),
    )
    # Cleaning allows only seven methods, so they safely fit in one row with the grand total.
    collected_df = per_method_df.agg(
        F.collect_list(F.struct("*")).alias("methods"),
        F.sum("payment_count").alias("payments"),
    )
    return collected_df.select(F.inline("methods"), "payments").select(
        "method",
        "payment_count",
        "total_revenue",
        percentage(F.col("payment_count"), F.col("payments")).alias(
            "percentage_of_payments"
        ),
        "last_payment_date",
    )


def revenue_per_course(silver: Silver) -> DataFrame:
    """Return monthly revenue per course, combining courses with the same name and category."""
    return format_course_revenue(exact_course_revenue(silver.payments, silver.courses))


def exact_course_revenue(payments_df: DataFrame, courses_df: DataFrame) -> DataFrame:
    """The figures of :func:`revenue_per_course` as decimals, which later sums can be added to."""
    per_course_df = payments_df.groupBy(
        "course_id", truncate_to_month("payment_date").alias("payment_month")
    ).agg(total("amount").alias("revenue"))
    revenue = F.sum("revenue").alias("total_revenue")
    return (
        per_course_df.join(courses_df, "course_id")
        .groupBy(*COURSE_MONTH_KEYS)
        .agg(revenue)
    )


def format_course_revenue(exact_revenue_df: DataFrame) -> DataFrame:
    revenue = F.col("total_revenue").cast("double")
    return exact_revenue_df.select("course_name", "category", revenue, "payment_month")
