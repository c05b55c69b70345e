"""The fifteen gold reports, each a function of the silver tables.

Facts are aggregated before they are joined to students or courses. Both sides of each join then
have few rows per key, so a hot key such as a shared account or a popular course causes no skew.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from courselake.cleaning.tables import Silver
from courselake.reports import courses, revenue, students

Report = Callable[[Silver], DataFrame]

REPORTS: dict[str, Report] = {
    report.__name__: report
    for report in (
        students.student_overview,
        students.students_with_no_payments,
        students.student_engagement,
        students.top_students_by_score,
        students.top_students_by_spending,
        students.total_spending_per_student,
        students.students_with_active_courses,
        students.students_with_courses_not_attempted,
        courses.course_assessment_summary,
        courses.dropout_rate_per_course,
        courses.pass_fail_rate,
        revenue.monthly_revenue_summary,
        revenue.course_payments_summary,
        revenue.payment_method_distribution,
        revenue.revenue_per_course,
    )
}
