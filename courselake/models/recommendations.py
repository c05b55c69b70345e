"""Recommend courses based on the enrollments of students with the same courses and interests.

A course's score is the maximum of three signals: how often it directly precedes or follows one of
the student's courses, its popularity in a category the student favours, and its overall popularity.
The exact top k is found without scoring the whole catalogue for every student: each popularity
ranking is read only far enough to leave k candidates after excluding the student's own courses.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courselake.analytics.courses import count_course_transitions
from courselake.cleaning.tables import Silver
from courselake.entities import STUDENT_COURSE_KEYS
from courselake.models.holdout import EvaluationResult, is_held_out
from courselake.operators.dedup import top_per_group
from courselake.operators.frames import union_by_name
from courselake.operators.running import sum_before, add_running_aggregates
from courselake.operators.skew import skew_aware_join, with_group_totals
from courselake.storage.scratch import materialize

_PRIOR_STEPS = 5


def evaluate_recommendations(silver: Silver, top_k: int = 5) -> EvaluationResult:
    """Generate recommendations from the training enrollments and count hits on the holdout set."""
    enrollment = materialize(silver.enrollment)
    held_out = is_held_out("enrollment_id")
    recommendations = materialize(
        recommend_courses(enrollment.filter(~held_out), silver.courses, top_k)
    )
    holdout_pairs = enrollment.filter(held_out).select(*STUDENT_COURSE_KEYS).distinct()
    return EvaluationResult(
        recommendations,
        {"hits": recommendations.join(holdout_pairs, STUDENT_COURSE_KEYS).count()},
    )


def recommend_courses(
    enrollment: DataFrame,
    courses: DataFrame,
    top_k: int = 5,
    min_companion_share: float = 0.05,
) -> DataFrame:
    """Return the top new courses per enrolled student as student_id, place (1-based) and course_id.

    Course B is a companion of course A if it accounts for at least ``min_companion_share`` of the
    transitions into and out of A.
    """
    ranking_keys = F.expr("array('all', concat_ws(':', 'category', category)) AS lists")
    course_lists = materialize(courses.select("course_id", ranking_keys))
    enrolled_pairs = materialize(enrollment.select(*STUDENT_COURSE_KEYS).distinct())
    signals = union_by_name(
        [
            _get_popular_candidates(enrolled_pairs, course_lists, top_k),
            _get_companion_candidates(enrolled_pairs, enrollment, min_companion_share),
            enrolled_pairs.withColumn("taken", F.lit(True)),
        ]
    )
    scored = signals.groupBy(*STUDENT_COURSE_KEYS).agg(
        F.max("score").alias("score"), F.count("taken").alias("taken")
    )
    order_by = [F.desc("score"), "course_id"]
    recommendations = top_per_group(
        scored.filter("taken = 0"), ["student_id"], order_by, top_k
    )
    return recommendations.select("student_id", "place", "course_id")


def _get_popular_candidates(
    enrolled_pairs: DataFrame, course_lists: DataFrame, top_k: int
) -> DataFrame:
    """Return candidates from the most popular courses overall and in each student's categories."""
    interests = (
        skew_aware_join(
            enrolled_pairs, course_lists, ["course_id"], spread_by=["student_id"]
        )
        .select("student_id", F.explode("lists").alias("list"))
        .groupBy("student_id", "list")
        .agg(F.count("*").alias("own"))
    )
    total_enrolled = F.max("own").over(Window.partitionBy("student_id"))
    candidate_ranks = interests.withColumn(
        "interest", F.expr("if(list = 'all', 1, own)") / (total_enrolled + 1)
    )
    candidate_ranks = candidate_ranks.selectExpr(
        "*", f"explode(sequence(0, own + {top_k - 1})) AS ahead"
    )
    candidates = skew_aware_join(
        candidate_ranks,
        _rank_by_popularity(enrolled_pairs, course_lists),
        ["list", "ahead"],
        spread_by=["student_id"],
    )
    return candidates.selectExpr(*STUDENT_COURSE_KEYS, "interest * share AS score")


def _rank_by_popularity(
    enrolled_pairs: DataFrame, course_lists: DataFrame
) -> DataFrame:
    """Return each course's zero-based rank and enrollment share within each popularity list."""
    course_counts = materialize(
        course_lists.join(
            enrolled_pairs.groupBy("course_id").count(), "course_id", "left"
        ).selectExpr(
            "course_id", "explode(lists) AS list", "zeroifnull(count) AS students"
        )
    )
    ranked = add_running_aggregates(
        course_counts.withColumn("most_first", -F.col("students")),
        ["list"],
        ["most_first", "course_id"],
        ahead=sum_before(F.lit(1)),
    )
    ranked = with_group_totals(
        ranked,
        ["list"],
        {"everyone": F.sum("students")},
        spread_by=["course_id"],
        source=course_counts,
    )
    return ranked.selectExpr(
        "list", "ahead", "course_id", "students / (everyone + 1) AS share"
    )


def _get_companion_candidates(
    enrolled_pairs: DataFrame, enrollment: DataFrame, min_share: float
) -> DataFrame:
    """Return the companions of each student's courses; ``min_share`` bounds the fan-out."""
    undirected_transitions = (
        count_course_transitions(enrollment)
        .selectExpr("*", "explode(array(source, target)) AS course_id")
        .groupBy(
            "course_id", F.expr("if(course_id = source, target, source) AS companion")
        )
        .agg(F.sum("weight").alias("steps"))
    )
    total_transitions = F.sum("steps").over(Window.partitionBy("course_id"))
    companions = (
        undirected_transitions.withColumn(
            "score", F.col("steps") / (total_transitions + _PRIOR_STEPS)
        )
        .filter(f"steps > 1 AND score >= {min_share}")
        .groupBy("course_id")
        .agg(F.collect_list(F.struct("companion", "score")).alias("companions"))
    )
    candidates = skew_aware_join(
        enrolled_pairs, materialize(companions), ["course_id"], spread_by=["student_id"]
    )
    return candidates.select("student_id", F.inline("companions")).toDF(
        *STUDENT_COURSE_KEYS, "score"
    )
