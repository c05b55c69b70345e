"""Reports about students."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courselake.cleaning.tables import Silver
from courselake.entities import ASSESSMENT, ENROLLMENT, PAYMENTS, STUDENT_COURSE_KEYS
from courselake.functions.measures import mean, percentage, total
from courselake.operators.frames import union_by_name


def student_overview(silver: Silver) -> DataFrame:
    """Return every student with contact details and signup date."""
    return silver.students


def students_with_no_payments(silver: Silver) -> DataFrame:
    """Return students without a valid payment, whether or not they enrolled."""
    payers_df = silver.for_student_join(PAYMENTS).select("student_id").distinct()
    non_payers_df = silver.students.join(payers_df, "student_id", "left_anti")
    return non_payers_df.selectExpr(
        "student_id", "name AS student_name", "email", "signup_date"
    )


def student_engagement(silver: Silver) -> DataFrame:
    """Return one row counting enrolled students and those with an attempt in any course."""
    activity_df = union_by_name(
        [
            silver.enrollment.selectExpr("student_id", "true AS enrolled"),
            silver.assessment.selectExpr("student_id", "true AS attempted"),
        ]
    )
    per_student_df = activity_df.groupBy("student_id").agg(
        F.max("enrolled").alias("enrolled"), F.max("attempted").alias("attempted")
    )
    enrolled_count = F.count("*")
    engaged_count = F.count("attempted")
    return per_student_df.filter("enrolled").agg(
        enrolled_count.alias("total_enrolled_students"),
        engaged_count.alias("students_attempted_assessment"),
        percentage(engaged_count, enrolled_count).alias("percentage_engaged"),
    )


def top_students_by_score(silver: Silver) -> DataFrame:
    """Return each assessed student's mean score over all attempts, including retakes."""
    scores_df = (
        silver.for_student_join(ASSESSMENT)
        .groupBy("student_id")
        .agg(
            mean("score").alias("average_score"),
            F.max("attempt_date").alias("last_attempt_date"),
        )
    )
    return _with_student_details(silver, scores_df, "email")


def top_students_by_spending(silver: Silver) -> DataFrame:
    """Return each paying student's total spend and number of distinct courses purchased."""
    spending_df = (
        silver.for_student_join(PAYMENTS)
        .groupBy("student_id")
        .agg(
            total("amount").cast("double").alias("total_spent"),
            F.count_distinct("course_id").alias("courses_purchased_count"),
            F.max("payment_date").alias("last_payment_date"),
        )
    )
    return _with_student_details(silver, spending_df, "email")


def total_spending_per_student(silver: Silver) -> DataFrame:
    """Return each paying student's total spend and latest payment date."""
    return spend_only(top_students_by_spending(silver))


def spend_only(spending_df: DataFrame) -> DataFrame:
    """Derive :func:`total_spending_per_student` from :func:`top_students_by_spending`."""
    return spending_df.drop("email", "courses_purchased_count")


def students_with_active_courses(silver: Silver) -> DataFrame:
    """Count each student's active enrollments; enrolling twice in a course counts twice."""
    active_df = silver.for_student_join(ENROLLMENT).filter("status = 'active'")
    counts_df = active_df.groupBy("student_id").agg(
        F.count("*").alias("active_courses_count"),
        F.max("enroll_date").alias("last_enroll_date"),
    )
    return _with_student_details(silver, counts_df)


def students_with_courses_not_attempted(silver: Silver) -> DataFrame:
    """Count each student's enrollments, of any status, in courses where they have no attempt."""
    enrolled_df = (
        silver.for_student_join(ENROLLMENT)
        .groupBy(*STUDENT_COURSE_KEYS)
        .agg(
            F.count("*").alias("enrollments"), F.max("enroll_date").alias("enroll_date")
        )
    )
    attempted_df = (
        silver.for_student_join(ASSESSMENT).select(*STUDENT_COURSE_KEYS).distinct()
    )
    counts_df = (
        enrolled_df.join(attempted_df, STUDENT_COURSE_KEYS, "left_anti")
        .groupBy("student_id")
        .agg(
            F.sum("enrollments").alias("courses_not_attempted_count"),
            F.max("enroll_date").alias("last_enroll_date"),
        )
    )
    return _with_student_details(silver, counts_df)


def _with_student_details(
    silver: Silver, per_student_df: DataFrame, *extra_cols: str
) -> DataFrame:
    students_df = silver.students.selectExpr(
        "student_id", "name AS student_name", *extra_cols
    )
    return students_df.join(per_student_df, "student_id")
