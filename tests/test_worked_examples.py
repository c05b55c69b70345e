"""Analytics and data quality tests on the sample tables, with hand-calculated expected results."""

from datetime import date

import pytest

from courselake.analytics import courses, revenue, students
from courselake.cleaning.tables import CleaningRun
from courselake.entities import ASSESSMENT, PAYMENTS, STUDENTS
from courselake.operators.diff import snapshot_diff
from courselake.quality import deliveries, losses
from tests.samples import CLEAN_ROWS, DEFAULT_DATE, DIRTY_ROWS
from tests.support import make_raw_table, make_raw_tables, collect_sorted, make_silver

JANUARY_FIRST = date(2024, 1, 1)


@pytest.fixture(scope="module")
def silver(spark):
    return make_silver(spark, CLEAN_ROWS)


@pytest.fixture(scope="module")
def raw(spark):
    return make_raw_tables(spark, DIRTY_ROWS)


def test_rule_impact_counts_row_failing_two_rules_as_dropped_once_and_unrecoverable(
    raw,
):
    impact_df = losses.rule_impact(CleaningRun.of(raw)).filter(
        "table_name = 'payments'"
    )
    assert collect_sorted(impact_df.drop("table_name")) == [
        ("Amount out of range [50,500]", 2, 1, 0),
        ("Invalid FK student_id/course_id", 2, 1, 1),
        ("Invalid method enum", 3, 2, 2),
        ("Non-numeric amount", 1, 1, 0),
        ("Non-numeric payment_id", 1, 1, 1),
        ("Non-numeric student_id/course_id", 1, 1, 0),
    ]


def test_unreadable_values_excludes_missing_and_parseable_values(raw):
    assert collect_sorted(
        deliveries.unreadable_values(raw).filter("table_name <> 'enrollment'")
    ) == [
        ("assessment", "assessment_id", "a", 1, "a"),
        ("assessment", "score", "a", 1, "absent"),
        ("courses", "course_id", "a", 1, "c"),
        ("courses", "price", "a", 1, "free"),
        ("payments", "amount", "a", 1, "ten"),
        ("payments", "payment_id", "a", 1, "p"),
        ("payments", "student_id", "a", 1, "x"),
        ("students", "signup_date", "a", 1, "bad"),
        ("students", "student_id", "a", 2, "abc"),
    ]


def test_orphans_are_traced_to_the_rule_that_dropped_their_parent(raw):
    assert collect_sorted(losses.orphan_causes(CleaningRun.of(raw))) == [
        ("assessment", "present", "Price out of range [50,500]", 1),
        ("enrollment", "Missing city", "present", 1),
        ("payments", "unknown", "unknown", 1),
    ]


def test_column_profile_includes_duplicates_and_treats_blanks_as_non_null(raw):
    profile = collect_sorted(deliveries.column_profile(raw))
    assert len(profile) == 26
    assert profile[-5:] == [
        ("students", "city", 8, 0, 1, 5, 4),
        ("students", "email", 8, 1, 1, 6, 15),
        ("students", "name", 8, 0, 0, 6, 9),
        ("students", "signup_date", 8, 0, 0, 2, 10),
        ("students", "student_id", 8, 0, 0, 6, 3),
    ]


def test_snapshot_diff_ignores_normalized_differences_and_marks_rejected_rows_removed(
    spark, raw
):
    next_export = [
        ("1", "ANN LEE", " ann@example.com", "Pune", "1/1/2024"),
        ("2", "Bo O'Neil", "bo@example.com", None, None),
        ("3", "Cy Roy", None, "Rome", None),
        ("4", "Mcdonald", None, "Quito", DEFAULT_DATE),
    ]
    next_snapshot_df = CleaningRun.of(
        {STUDENTS: make_raw_table(spark, STUDENTS, next_export)}
    ).silver.students
    assert collect_sorted(
        snapshot_diff(
            CleaningRun.of(raw).silver.students, next_snapshot_df, "student_id"
        )
    ) == [
        (2, "removed", "Bo O'Neil", "bo@example.com", "Oslo", None),
        (3, "added", "Cy Roy", None, "Rome", None),
        (4, "changed", "Mcdonald", None, "Quito", JANUARY_FIRST),
    ]


def test_student_summary_fills_missing_activity_with_zeros(silver):
    assert collect_sorted(students.student_summary(silver)) == [
        (1, 3, 0, 2, 65, 150, date(2024, 3, 1)),
        (2, 1, 0, 2, 65, 560, date(2024, 3, 5)),
        (3, 1, 1, 0, None, 0, date(2024, 2, 2)),
        (4, 0, 0, 1, 80, 0, date(2024, 3, 9)),
    ]


def test_cohort_retention_counts_distinct_students_per_month_across_fact_tables(silver):
    assert collect_sorted(students.cohort_retention(silver)) == [
        (JANUARY_FIRST, 0, 2, 4, 0.5),
        (JANUARY_FIRST, 1, 2, 4, 0.5),
        (JANUARY_FIRST, 2, 3, 4, 0.75),
    ]


def test_each_funnel_stage_is_subset_of_previous_stage(silver):
    assert collect_sorted(courses.enrollment_funnel(silver)) == [
        (10, 1, 1, 1, 0),
        (11, 1, 1, 0, 0),
        (12, 2, 0, 0, 0),
        (13, 0, 0, 0, 0),
    ]


def test_instructor_without_activity_has_null_rates(silver):
    assert collect_sorted(courses.instructor_scorecard(silver)) == [
        ("Kay", 3, 3, 710, 40, 66.67),
        (None, 1, 0, 0, None, None),
    ]


def test_leaderboard_returns_top_ten_with_ties_broken_by_attempts_then_id(spark):
    attempts = [(n, n, 10, 80, None) for n in range(1, 12)]
    attempts += [
        (20, 1, 10, 5, None),
        (21, 12, 10, 5, None),
        (22, 12, 10, 81, DEFAULT_DATE),
    ]
    assert collect_sorted(
        courses.course_leaderboard(make_silver(spark, {ASSESSMENT: attempts}))
    ) == [
        (10, 1, 12, 81, 2),
        *((10, rank, rank, 80, 1) for rank in range(2, 11)),
    ]


def test_revenue_cube_distinguishes_null_month_from_subtotal(silver):
    cube = collect_sorted(revenue.revenue_cube(silver))
    assert [row for row in cube if row[0] in (0, 5, 6, 7)] == [
        (0, "data", "Cash", JANUARY_FIRST, 2, 2, 600),
        (0, "data", "Upi", JANUARY_FIRST, 1, 1, 50),
        (0, "design", "Cash", None, 1, 1, 60),
        (5, None, "Cash", None, 3, 2, 660),
        (5, None, "Upi", None, 1, 1, 50),
        (6, None, None, JANUARY_FIRST, 3, 2, 650),
        (6, None, None, None, 1, 1, 60),
        (7, None, None, None, 4, 2, 710),
    ]
    assert sum(row[-1] for row in cube) == 8 * 710


def test_rolling_revenue_window_spans_30_calendar_days(spark):
    payment_dates = ["2024-01-01", "2024-01-30", "2024-01-30", "2024-01-31", None]
    payments = [
        (n, 1, 10, 50 + n, payment_date, "Cash")
        for n, payment_date in enumerate(payment_dates)
    ]
    assert collect_sorted(
        revenue.rolling_course_revenue(make_silver(spark, {PAYMENTS: payments}))
    ) == [
        (10, JANUARY_FIRST, 50, 50, 50),
        (10, date(2024, 1, 30), 103, 153, 153),
        (10, date(2024, 1, 31), 53, 156, 206),
    ]


def test_outstanding_balances_exclude_dropped_and_include_repeat_enrollments(silver):
    assert collect_sorted(revenue.outstanding_balances(silver)) == [
        (1, 10, 200, 150, 50),
        (2, 11, 0, 500, -500),
        (2, 12, 0, 60, -60),
        (3, 12, 50, 0, 50),
    ]
