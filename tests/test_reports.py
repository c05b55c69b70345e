from datetime import date

import pytest
from pyspark.errors import ParseException

from courselake.reports import REPORTS, queries
from courselake.reports.custom import make_sql_report, find_referenced_tables
from tests.samples import CLEAN_ROWS
from tests.support import sort_rows, collect_sorted, make_silver


def make_date(month, day):
    return date(2024, month, day)


EXPECTED = {
    "student_overview": [
        (student_id, "Pune", make_date(1, 1)) for student_id in (1, 2, 3, 4)
    ],
    "students_with_no_payments": [(3, make_date(1, 1)), (4, make_date(1, 1))],
    "student_engagement": [(3, 2, 66.67)],
    "top_students_by_score": [
        (4, 80, make_date(3, 9)),
        (1, 65, make_date(3, 1)),
        (2, 65, make_date(3, 5)),
    ],
    "top_students_by_spending": [
        (2, 560, 2, make_date(1, 20)),
        (1, 150, 1, make_date(1, 31)),
    ],
    "total_spending_per_student": [
        (2, 560, make_date(1, 20)),
        (1, 150, make_date(1, 31)),
    ],
    "students_with_active_courses": [(1, 2, make_date(1, 5))],
    "students_with_courses_not_attempted": [
        (1, 1, make_date(1, 7)),
        (2, 1, make_date(2, 1)),
        (3, 1, make_date(2, 2)),
    ],
    "course_assessment_summary": [
        (11, "SQL", 80, 1, make_date(3, 9)),
        (10, "SQL", 65, 2, make_date(3, 1)),
        (12, "Art", 65, 2, make_date(3, 5)),
    ],
    "dropout_rate_per_course": [
        ("Art", 1, 2, 50.0, make_date(2, 2)),
        ("SQL", 1, 3, 33.33, make_date(2, 1)),
    ],
    "pass_fail_rate": [("Art", 0, 1, 100.0), ("SQL", 1, 1, 50.0)],
    "monthly_revenue_summary": [(make_date(1, 1), 650), (None, 60)],
    "course_payments_summary": [
        (11, "SQL", 500, 1, make_date(1, 20), make_date(1, 20)),
        (10, "SQL", 150, 2, make_date(1, 15), make_date(1, 31)),
        (12, "Art", 60, 1, None, None),
    ],
    "payment_method_distribution": [
        ("Cash", 3, 660, 75.0, make_date(1, 20)),
        ("Upi", 1, 50, 25.0, make_date(1, 31)),
    ],
    "revenue_per_course": [
        ("SQL", "data", 650, make_date(1, 1)),
        ("Art", "design", 60, None),
    ],
}
DESCENDING_SORT_COLUMNS = {
    "top_students_by_score": "average_score",
    "top_students_by_spending": "total_spent",
    "total_spending_per_student": "total_spent",
    "students_with_active_courses": "active_courses_count",
    "students_with_courses_not_attempted": "courses_not_attempted_count",
    "course_assessment_summary": "avg_score",
    "dropout_rate_per_course": "dropout_rate_percentage",
    "pass_fail_rate": "pass_rate_percentage",
    "course_payments_summary": "total_revenue",
    "payment_method_distribution": "total_revenue",
}


@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_hand_computed_rows(spark, name):
    report_df = REPORTS[name](make_silver(spark, CLEAN_ROWS)).drop(
        "name", "student_name", "email"
    )
    assert collect_sorted(report_df) == sort_rows(EXPECTED[name])


def test_reports_on_empty_tables(spark):
    silver = make_silver(spark, {})
    non_empty = {
        name: rows
        for name, report in REPORTS.items()
        if (rows := collect_sorted(report(silver)))
    }
    assert non_empty == {"student_engagement": [(0, 0, None)]}


@pytest.mark.parametrize("name, column", DESCENDING_SORT_COLUMNS.items())
def test_rankings_are_sorted_descending(spark, data_dir, name, column):
    values = [row[column] for row in getattr(queries, name)(spark, data_dir).collect()]
    assert values == sorted(values, reverse=True)


def test_revenue_is_sorted_by_month_with_nulls_last(spark, data_dir):
    rows = queries.revenue_per_course(spark, data_dir).collect()
    assert rows == sorted(
        rows, key=lambda row: (row.payment_month or date.max, -row.total_revenue)
    )


def test_sql_report_preserves_literals_and_comments(spark):
    statement = """
        -- Don't count silver.payments here.
        SELECT 'silver.students', "it's silver.courses", 'a\\'silver.courses' AS `silver.courses`
        FROM `silver`.`students` /* not silver.enrollment */ WHERE silver.students.student_id = 1
    """
    report_df = make_sql_report(statement)(make_silver(spark, CLEAN_ROWS))
    assert collect_sorted(report_df) == [
        ("silver.students", "it's silver.courses", "a'silver.courses")
    ]
    assert report_df.columns[-1] == "silver.courses"
    assert [entity.name for entity in find_referenced_tables(statement)] == ["students"]


def test_sql_report_rejects_non_query_statements(spark):
    with pytest.raises(ParseException):
        make_sql_report("DROP TABLE IF EXISTS silver_students")(
            make_silver(spark, CLEAN_ROWS)
        )
