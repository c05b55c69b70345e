"""Compute anomaly scores for cleaned payments to catch errors that rule-based checks miss."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courselake.cleaning.tables import Silver
from courselake.entities import STUDENT_COURSE_KEYS
from courselake.functions.measures import total
from courselake.operators.frames import union_by_name
from courselake.operators.skew import skew_aware_join, with_group_totals
from courselake.storage.scratch import materialize

_PEER_GROUPS = ("student", "course", "method")
_PROFILE_KEYS = [*STUDENT_COURSE_KEYS, "method"]
# Variance is unreliable in small groups, so smooth it with this pseudo-count and prior variance.
_PRIOR_PAYMENTS = 3
_PRIOR_VARIANCE = 0.0625


def score_payment_anomalies(silver: Silver) -> DataFrame:
    """Return one row per payment with six anomaly signals, each 0 for a typical payment.

    * ``student_deviation``, ``course_deviation``, ``method_deviation``: absolute z-score of the
      ratio of amount to list price, relative to the other payments in that group.
    * ``method_surprise``: how rarely the student otherwise uses this method, as a log ratio.
    * ``overpayment``: log2 of the student's total paid over total due for the course, floored at 0.
    * ``unenrolled``: 1 if the student never enrolled in the course.

    ``anomaly_score`` is the sum of the signals and ``main_cause`` names the largest.
    """
    payments = skew_aware_join(
        silver.payments,
        _build_payment_profiles(silver),
        _PROFILE_KEYS,
        spread_by=["payment_id"],
    )
    payments = payments.selectExpr("*", "double(amount) / double(price) AS share")
    signals = {
        **{
            f"{group}_deviation": _leave_one_out_deviation(f"of_{group}")
            for group in _PEER_GROUPS
        },
        "method_surprise": F.expr("ln(of_student.n / paid_this_way)"),
        "overpayment": F.expr(
            "greatest(0, log2(paid / double(price * greatest(enrollments, 1))))"
        ),
        "unenrolled": F.expr("double(enrollments = 0)"),
    }
    scored = payments.withColumns(signals).select(
        "payment_id", *STUDENT_COURSE_KEYS, "amount", "method", *signals
    )
    score = F.expr(" + ".join(signals))
    signal_structs = (
        F.struct(F.round(name, 6).alias("size"), F.lit(name).alias("name"))
        for name in signals
    )
    top_signal = F.greatest(*signal_structs)
    main_cause = F.when(top_signal["size"] > 0, top_signal["name"])
    return scored.withColumns({"anomaly_score": score, "main_cause": main_cause})


def _build_payment_profiles(silver: Silver) -> DataFrame:
    """Aggregate payments by student, course and method, and add peer group statistics.

    Each student has one row per course and method, so window partition sizes are bounded by the
    course catalogue.
    """
    amount = F.col("amount").cast("double")
    totals = materialize(
        union_by_name([silver.payments, silver.enrollment])
        .groupBy(*_PROFILE_KEYS)
        .agg(
            F.count("amount").alias("n"),
            total("amount").alias("spent"),
            F.sum(amount * amount).alias("squares"),
            F.count("status").alias("enrollments"),
        )
    )
    prices = silver.courses.select("course_id", "price")
    totals_with_price = materialize(
        skew_aware_join(totals, prices, ["course_id"], spread_by=["student_id"])
    )

    moment_terms = {
        "n": F.col("n"),
        "sum": F.expr("double(spent) / double(price)"),
        "squares": F.expr("squares / double(price) / double(price)"),
    }
    student_window = Window.partitionBy("student_id")
    student_course_window = Window.partitionBy(*STUDENT_COURSE_KEYS)
    student_moments = (
        F.sum(term).over(student_window).alias(name)
        for name, term in moment_terms.items()
    )
    profiles = totals_with_price.withColumn(
        "of_student", F.struct(*student_moments)
    ).withColumns(
        {
            "paid_this_way": F.sum("n").over(
                Window.partitionBy("student_id", "method")
            ),
            "paid": F.sum("spent").over(student_course_window).cast("double"),
            "enrollments": F.sum("enrollments").over(student_course_window),
        }
    )
    profiles = profiles.filter("n > 0")
    moments = F.struct(
        *(F.sum(term).alias(name) for name, term in moment_terms.items())
    )
    for name, key in (("of_course", "course_id"), ("of_method", "method")):
        profiles = with_group_totals(
            profiles,
            [key],
            {name: moments},
            spread_by=["student_id"],
            source=totals_with_price,
        )
    return profiles


def _leave_one_out_deviation(moments_col: str) -> Column:
    """Return the absolute z-score of a payment's ``share`` against the rest of its group."""
    peer_count = f"({moments_col}.n - 1)"
    peer_sum = f"({moments_col}.sum - share)"
    squared_deviations = f"{moments_col}.squares - share * share - {peer_sum} * {peer_sum} / {peer_count}"
    variance = f"({squared_deviations} + {_PRIOR_PAYMENTS * _PRIOR_VARIANCE}) / ({peer_count} + {_PRIOR_PAYMENTS})"
    return F.expr(
        f"if({peer_count} > 0, abs(share - {peer_sum} / {peer_count}) / sqrt({variance}), 0)"
    )
