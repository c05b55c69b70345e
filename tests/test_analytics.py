"""Tests for ties, nulls and boundary conditions in the analytics queries, using synthetic data."""

from datetime import date, datetime
from fractions import Fraction

from courselake.analytics import courses, revenue, students
from courselake.cleaning.tables import CleaningRun
from courselake.entities import ASSESSMENT, ENROLLMENT, PAYMENTS
from courselake.quality import consistency, deliveries, losses
from courselake.sources.exports import UPDATES_SCHEMA
from tests.samples import CLEAN_ROWS, UPDATES
from tests.support import make_df, make_raw_tables, collect_sorted, make_silver


def january_date(day):
    return day and date(2024, 1, day)


def make_payments(*days):
    return [
        (payment_id, 1, 10, 60, january_date(day), "Cash")
        for payment_id, day in enumerate(days, start=1)
    ]


def test_payment_is_attributed_to_latest_enrollment_as_of_payment_date(spark):
    days = {1: None, 2: 5, 4: 10, 3: 10, 5: 20}
    enrollment = [
        (enrollment_id, 1, 10, january_date(day), "dropped")
        for enrollment_id, day in days.items()
    ]
    silver = make_silver(
        spark, {ENROLLMENT: enrollment, PAYMENTS: make_payments(None, 4, 9, 10, 19)}
    )
    assert collect_sorted(revenue.payment_attribution(silver)) == [
        (1, None, None),
        (2, None, None),
        (3, 2, 4),
        (4, 4, 0),
        (5, 4, 9),
    ]


def test_double_charge_chain_ends_at_three_day_gap(spark):
    silver = make_silver(spark, {PAYMENTS: make_payments(3, 1, 3, None, 6)})
    result = consistency.double_charges(silver).drop(
        "student_id", "course_id", "amount"
    )
    assert collect_sorted(result) == [(1, 2, 2), (3, 1, 0)]


def test_early_attempt_is_not_flagged_when_any_enrollment_date_is_null(spark):
    enrollment = [
        (1, 1, 10, january_date(9), "active"),
        (2, 2, 10, january_date(9), "active"),
    ]
    enrollment.append((3, 2, 10, None, "active"))
    attempts = [(1, 1, 8), (2, 1, 9), (3, 1, None), (4, 2, 8), (5, 3, None)]
    assessment = [
        (assessment_id, student_id, 10, 50, january_date(day))
        for assessment_id, student_id, day in attempts
    ]
    silver = make_silver(spark, {ENROLLMENT: enrollment, ASSESSMENT: assessment})
    problems = collect_sorted(
        consistency.attempts_without_enrollment(silver), "assessment_id", "problem"
    )
    assert problems == [(1, "before_enrollment"), (5, "no_enrollment")]


def test_attempts_until_pass_orders_null_dates_last(spark):
    attempts = [
        (1, 1, 20, None),
        (2, 1, 70, 9),
        (3, 1, 60, 2),
        (4, 2, 90, None),
        (5, 2, 10, 1),
    ]
    assessment = [
        (assessment_id, student_id, 10, score, january_date(day))
        for assessment_id, student_id, score, day in attempts
    ]
    result = students.attempts_until_pass(make_silver(spark, {ASSESSMENT: assessment}))
    assert collect_sorted(result) == [(1, 10, 3, -40, 2, 7), (2, 10, 2, 80, 2, None)]


def test_status_history_intervals_are_contiguous(spark):
    same_status_update = (9, "100", "1", "10", None, "completed", datetime(2026, 2, 1))
    updates = make_df(spark, UPDATES_SCHEMA.toDDL(), [*UPDATES, same_status_update])
    jan_2 = datetime(2026, 1, 2)
    jan_9 = datetime(2026, 1, 9)
    assert collect_sorted(
        students.enrollment_status_history(make_silver(spark, CLEAN_ROWS), updates)
    ) == [
        (100, 1, "active", None, jan_2),
        (100, 2, "dropped", jan_2, jan_9),
        (100, 3, "completed", jan_9, None),
        (101, 1, "active", None, None),
        (102, 1, "dropped", None, None),
        (103, 1, "dropped", None, jan_9),
        (103, 2, "active", jan_9, None),
        (104, 1, "completed", None, None),
        (105, 1, "active", jan_9, None),
    ]


def test_spending_ties_share_rank_and_skip_next_rank(spark):
    payments = [
        (i, i, 10, amount, None, "Cash")
        for i, amount in enumerate([500, 200, 200, 100])
    ]
    ranked = revenue.student_spending_rank(make_silver(spark, {PAYMENTS: payments}))
    assert [row[2:] for row in collect_sorted(ranked)] == [
        (1, 0.5),
        (2, 0.9),
        (2, 0.9),
        (4, 1.0),
    ]


def test_bundle_exactly_at_min_support_is_included(spark):
    baskets = [[9, 10, 10, 100]] * 7 + [[1, 2]] * 6 + [[3]] * 87
    student_courses = [
        (student_id, course_id)
        for student_id, basket in enumerate(baskets)
        for course_id in basket
    ]
    enrollment = [
        (enrollment_id, *pair, None, "active")
        for enrollment_id, pair in enumerate(student_courses)
    ]
    silver = make_silver(spark, {ENROLLMENT: enrollment})
    assert collect_sorted(
        courses.find_course_bundles(silver, min_share=Fraction(7, 100))
    ) == [
        ("10,100", 2, 7),
        ("9,10", 2, 7),
        ("9,10,100", 3, 7),
        ("9,100", 2, 7),
    ]


def test_key_conflicts_ignore_formatting_and_flag_dropped_valid_rows(spark):
    payments = [
        ("1", "1", "10", "60", "2024-01-02", "Cash"),
        ("01", "1.0", "10", "6e1", "1/2/2024", " CASH"),
        ("2", "99", "10", "60", None, "Cash"),
        ("2", "1", "10", "60", None, "Cash"),
        ("2", "1", "10", "60", "NA", "Cash"),
    ]
    cleaning = CleaningRun.of(
        make_raw_tables(spark, {**CLEAN_ROWS, PAYMENTS: payments})
    )
    assert collect_sorted(losses.duplicate_key_conflicts(cleaning, PAYMENTS)) == [
        (2, 3, 2, 3, True)
    ]


def test_duplicates_with_unparseable_amounts_sum_to_null_not_zero(spark):
    payments = [
        ("1", "1", "10", "60", None, "Cash"),
        ("1", "1", "10", "ten", None, "Cash"),
    ]
    cleaning = CleaningRun.of(
        make_raw_tables(spark, {**CLEAN_ROWS, PAYMENTS: payments})
    )
    outcomes = collect_sorted(losses.revenue_reconciliation(cleaning))
    assert outcomes == [(None, "duplicate", 1, None), (None, "kept", 1, 60)]


def test_attempt_is_late_when_delay_exceeds_seven_days(spark):
    attempts = [
        (None, None, None, None, january_date(day)) for day in (1, 20, 13, None, 12, 31)
    ]
    cleaning = CleaningRun.of(make_raw_tables(spark, {ASSESSMENT: attempts}))
    assert collect_sorted(deliveries.late_arrivals(cleaning)) == [
        (january_date(1), 5, 1, 8)
    ]
