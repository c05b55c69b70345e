"""The fifteen reports, run on a directory of raw exports and sorted for display.

Stored reports do not guarantee row order, so the gold build skips these sorts.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courselake.cleaning.tables import clean_exports
from courselake.reports import courses, revenue, students


def student_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all cleaned student records, sorted by id."""
    return students.student_overview(clean_exports(spark, data_dir)).orderBy(
        "student_id"
    )


def students_with_no_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the students who have no valid payment, unsorted."""
    return students.students_with_no_payments(clean_exports(spark, data_dir))


def student_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of enrolled students who attempted any assessment."""
    return students.student_engagement(clean_exports(spark, data_dir))


def top_students_by_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all assessed students, highest mean score first."""
    report_df = students.top_students_by_score(clean_exports(spark, data_dir))
    return report_df.orderBy(F.desc("average_score"), "student_id")


def top_students_by_spending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all paying students with the number of courses they bought, highest spend first."""
    report_df = students.top_students_by_spending(clean_exports(spark, data_dir))
    return report_df.orderBy(F.desc("total_spent"), "student_id")


def total_spending_per_student(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each paying student's total spend and latest payment date, highest spend first."""
    report_df = students.total_spending_per_student(clean_exports(spark, data_dir))
    return report_df.orderBy(F.desc("total_spent"), "student_id")


def students_with_active_courses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active enrollments per student, highest count first."""
    report_df = students.students_with_active_courses(clean_exports(spark, data_dir))
    return report_df.orderBy(F.desc("active_courses_count"), "student_id")


def students_with_courses_not_attempted(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Count each student's enrollments that have no attempt, highest count first."""
    report_df = students.students_with_courses_not_attempted(
        clean_exports(spark, data_dir)
    )
    return report_df.orderBy(F.desc("courses_not_attempted_count"), "student_id")


def course_assessment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize assessments per course, highest mean score first."""
    report_df = courses.course_assessment_summary(clean_exports(spark, data_dir))
    return report_df.orderBy(F.desc("avg_score"), "course_id")


def dropout_rate_per_course(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dropout rate per course name, highest first."""
    report_df = courses.dropout_rate_per_course(clean_exports(spark, data_dir))
    return report_df.orderBy(
        F.desc("dropout_rate_percentage"), F.asc_nulls_last("course_name")
    )


def pass_fail_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pass rate per course name, highest first."""
    report_df = courses.pass_fail_rate(clean_exports(spark, data_dir))
    return report_df.orderBy(
        F.desc("pass_rate_percentage"), F.asc_nulls_last("course_name")
    )


def monthly_revenue_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue in chronological order, with undated payments last."""
    report_df = revenue.monthly_revenue_summary(clean_exports(spark, data_dir))
    return report_df.orderBy(F.asc_nulls_last("payment_month"))


def course_payments_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize payments per course, highest revenue first."""
    report_df = revenue.course_payments_summary(clean_exports(spark, data_dir))
    return report_df.orderBy(F.desc("total_revenue"), "course_id")


def payment_method_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize payments per method, highest revenue first."""
    report_df = revenue.payment_method_distribution(clean_exports(spark, data_dir))
    return report_df.orderBy(F.desc("total_revenue"), "method")


def revenue_per_course(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue per course name and category, by month and then highest revenue."""
    report_df = revenue.revenue_per_course(clean_exports(spark, data_dir))
    return report_df.orderBy(
        F.asc_nulls_last("payment_month"),
        F.desc("total_revenue"),
        "course_name",
        "category",
    )
