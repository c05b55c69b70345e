"""Entry points that run the analytics queries on a directory of raw exports."""

from pyspark.sql import DataFrame, SparkSession

from courselake.analytics import courses, estimates, revenue, students
from courselake.cleaning.tables import clean_exports
from courselake.sources.exports import read_enrollment_updates


def student_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize enrollments, attempts and payments in one wide row per student."""
    return students.student_summary(clean_exports(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for each signup-month cohort."""
    return students.cohort_retention(clean_exports(spark, data_dir))


def attempts_until_pass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the attempts and days each student needed to pass each course."""
    return students.attempts_until_pass(clean_exports(spark, data_dir, reread=True))


def enrollment_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 status history of each enrollment."""
    updates = read_enrollment_updates(spark, data_dir)
    return students.enrollment_status_history(clean_exports(spark, data_dir), updates)


def instructor_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute student count, revenue, dropout rate and pass rate per instructor."""
    return courses.instructor_scorecard(clean_exports(spark, data_dir))


def enrollment_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count students per course at each funnel stage: enrolled, paid, attempted, passed."""
    return courses.enrollment_funnel(clean_exports(spark, data_dir))


def course_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten students per course."""
    return courses.course_leaderboard(clean_exports(spark, data_dir))


def course_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sets of courses that are frequently taken together."""
    return courses.find_course_bundles(clean_exports(spark, data_dir))


def course_path_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PageRank of each course in the course transition graph."""
    return courses.course_path_rank(clean_exports(spark, data_dir, reread=True))


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue and paying students by category, method and month, with all subtotals."""
    return revenue.revenue_cube(clean_exports(spark, data_dir))


def rolling_course_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily revenue per course, with trailing 30-day and running totals."""
    return revenue.rolling_course_revenue(clean_exports(spark, data_dir))


def student_spending_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank paying students by total spend, with the cumulative revenue share at each rank."""
    return revenue.student_spending_rank(clean_exports(spark, data_dir))


def outstanding_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the amount owed or overpaid per student and course."""
    return revenue.outstanding_balances(clean_exports(spark, data_dir))


def payment_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each payment to the latest matching enrollment as of the payment date."""
    return revenue.payment_attribution(clean_exports(spark, data_dir, reread=True))


def approx_active_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct assessed students per category, by month and trailing year."""
    return estimates.estimate_active_students(clean_exports(spark, data_dir))


def approx_score_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate score percentiles per course."""
    return estimates.estimate_score_percentiles(clean_exports(spark, data_dir))
