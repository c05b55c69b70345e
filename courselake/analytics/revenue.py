"""Revenue, payment attribution and outstanding balance analytics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courselake.cleaning.tables import Silver
from courselake.entities import STUDENT_COURSE_KEYS
from courselake.functions.measures import truncate_to_month, total
from courselake.operators.frames import union_by_name
from courselake.operators.running import last_before, sum_before, add_running_aggregates
from courselake.operators.skew import skew_aware_join
from courselake.storage.scratch import materialize_with_metrics

_MONEY_TYPE = "decimal(28,2)"


def revenue_cube(silver: Silver) -> DataFrame:
    """Build a cube of payment count, distinct payers and revenue by category, method and month.

    ``grouping_level`` is a bitmask of rolled-up dimensions: category = 4, method = 2, month = 1.
    """
    categories = silver.courses.select("course_id", "category")
    payments = skew_aware_join(
        silver.payments, categories, ["course_id"], spread_by=["payment_id"]
    )
    dimensions = ["category", "method", "payment_month"]
    cube = (
        payments.withColumn("payment_month", truncate_to_month("payment_date"))
        .cube(*dimensions)
        .agg(
            F.grouping_id().cast("int").alias("grouping_level"),
            F.count("*").alias("payment_count"),
            F.count_distinct("student_id").alias("paying_students"),
            total("amount").cast("double").alias("total_revenue"),
        )
    )
    return cube.select(
        "grouping_level",
        *dimensions,
        "payment_count",
        "paying_students",
        "total_revenue",
    )


def rolling_course_revenue(silver: Silver) -> DataFrame:
    """Compute daily revenue per course, with trailing 30-day and running totals.

    Pre-aggregation limits the window input to one row per course and day, regardless of volume.
    """
    daily_revenue = (
        silver.payments.dropna(subset="payment_date")
        .groupBy("course_id", "payment_date")
        .agg(total("amount").alias("revenue"))
        .withColumn("day", F.unix_date("payment_date"))
    )
    window = Window.partitionBy("course_id").orderBy("day")
    return daily_revenue.select(
        "course_id",
        "payment_date",
        F.col("revenue").cast("double").alias("day_revenue"),
        F.sum("revenue")
        .over(window.rangeBetween(-29, 0))
        .cast("double")
        .alias("revenue_30d"),
        F.sum("revenue").over(window).cast("double").alias("running_revenue"),
    )


def student_spending_rank(silver: Silver) -> DataFrame:
    """Rank paying students by total spend and compute the cumulative revenue share, including ties.

    Only distinct totals are ranked, using range partitions, so no task processes all students.
    """
    spending, metrics = materialize_with_metrics(
        silver.payments.groupBy("student_id").agg(total("amount").alias("spent")),
        revenue=F.sum("spent").cast("double"),
    )
    spend_counts = (
        spending.groupBy("spent").count().withColumn("highest_first", -F.col("spent"))
    )
    running_totals = add_running_aggregates(
        spend_counts,
        [],
        ["highest_first"],
        students_above=sum_before(F.col("count")),
        spent_above=sum_before(F.expr(f"CAST(spent * count AS {_MONEY_TYPE})")),
    )
    share = F.expr("CAST(spent_above + spent * count AS double)") / metrics["revenue"]
    ranks = running_totals.select(
        "spent",
        F.expr("students_above + 1 AS spend_rank"),
        share.alias("cumulative_share"),
    )
    return skew_aware_join(
        spending, ranks, ["spent"], spread_by=["student_id"]
    ).selectExpr(
        "student_id",
        f"CAST(spent AS {_MONEY_TYPE}) AS total_spent",
        "spend_rank",
        "cumulative_share",
    )


def outstanding_balances(silver: Silver) -> DataFrame:
    """Return nonzero balances: the list price of non-dropped enrollments minus payments."""
    accounts = (
        union_by_name([silver.enrollment, silver.payments])
        .groupBy(*STUDENT_COURSE_KEYS)
        .agg(
            F.count_if(F.col("status") != "dropped").alias("standing"),
            F.zeroifnull(total("amount")).alias("paid"),
        )
    )
    prices = silver.courses.select("course_id", "price")
    balances = skew_aware_join(
        accounts, prices, ["course_id"], spread_by=["student_id"]
    ).selectExpr(
        *STUDENT_COURSE_KEYS,
        f"CAST(price * standing AS {_MONEY_TYPE}) AS amount_due",
        f"CAST(paid AS {_MONEY_TYPE}) AS amount_paid",
    )
    balance = F.expr(f"CAST(amount_due - amount_paid AS {_MONEY_TYPE})")
    return balances.filter("amount_due <> amount_paid").withColumn("balance", balance)


def payment_attribution(silver: Silver) -> DataFrame:
    """Attribute each payment to the student's latest enrollment in the course on or before its date.

    This as-of join unions both tables and orders by date, enrollments first, to avoid a
    many-to-many join. Payments with a null date sort before all enrollments and remain unmatched.
    """
    enrollments = silver.enrollment.dropna(subset="enroll_date")
    events = union_by_name(
        [
            enrollments.drop("status").withColumn("day", F.col("enroll_date")),
            silver.payments.selectExpr(
                "payment_id", *STUDENT_COURSE_KEYS, "payment_date AS day"
            ),
        ]
    )
    attributed = add_running_aggregates(
        events,
        STUDENT_COURSE_KEYS,
        ["day", "payment_id", "enrollment_id"],
        latest_id=last_before(F.col("enrollment_id")),
        latest_date=last_before(F.col("enroll_date")),
    )
    return attributed.dropna(subset="payment_id").selectExpr(
        "payment_id",
        "latest_id AS enrollment_id",
        "datediff(day, latest_date) AS days_after",
    )
