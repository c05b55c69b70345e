"""Decompose scores into a global mean, per-student effects and per-course effects.

This is ridge regression with one coefficient per student, too many for a library that stores its
coefficients on one machine. Given the course effects, each student effect has a closed form. That
leaves a linear system in the course effects, solved by preconditioned conjugate gradients. All
vectors stay in DataFrames; each iteration runs one job and returns four scalars to the driver.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courselake.entities import STUDENT_COURSE_KEYS
from courselake.operators.frames import union_by_name
from courselake.operators.skew import skew_aware_join
from courselake.storage.scratch import (
    cached,
    materialize,
    materialize_with_metrics,
    release,
)


@dataclass(frozen=True)
class FittedEffects:
    """A fitted model; ``students`` and ``courses`` each have id, attempts and effect columns."""

    mean: float
    students: DataFrame
    courses: DataFrame


def fit_effects(
    attempts: DataFrame,
    l2_penalty: float,
    tolerance: float = 1e-5,
    relative_tolerance: float = 0.0,
) -> FittedEffects:
    """Minimise the squared errors of ``score`` plus ``l2_penalty`` times the squared effects.

    The solver stops once the residual is below ``tolerance``, or below ``relative_tolerance``
    times the initial residual.
    """
    pairs, metrics = materialize_with_metrics(
        attempts.groupBy(*STUDENT_COURSE_KEYS).agg(
            F.count("*").alias("n"),
            F.sum(F.col("score").cast("double")).alias("points"),
        ),
        mean=F.try_divide(F.sum("points"), F.sum("n")),
    )
    mean = metrics["mean"] or 0.0
    # Each student has one row per course, so window partitions are bounded by the course count.
    pairs = pairs.withColumns(
        {
            "excess": F.col("points") - F.col("n") * mean,
            "shrink": 1 / (_sum_per_student(F.col("n")) + l2_penalty),
        }
    )
    with cached(pairs):
        courses = _solve_course_effects(
            pairs, l2_penalty, tolerance, relative_tolerance
        )
        students = materialize(
            _join_course_column(pairs, courses, "effect")
            .groupBy("student_id")
            .agg(
                F.sum("n").alias("attempts"),
                F.expr("sum((excess - n * effect) * shrink)").alias("effect"),
            )
        )
    return FittedEffects(
        mean, students, courses.select("course_id", "attempts", "effect")
    )


def estimate_ability_and_difficulty(
    assessment: DataFrame, l2_penalty: float = 5.0
) -> DataFrame:
    """Estimate each student's score in an average course, and an average student's in each course.

    Unlike raw means, these scores control for course difficulty and student ability.
    """
    model = fit_effects(assessment, l2_penalty)
    return union_by_name(
        effects.select(
            F.lit(entity).alias("kind"),
            F.col(f"{entity}_id").alias("entity_id"),
            "attempts",
            (F.col("effect") + model.mean).alias("adjusted_score"),
        )
        for entity, effects in (("student", model.students), ("course", model.courses))
    )


def _solve_course_effects(
    pairs: DataFrame, l2_penalty: float, tolerance: float, relative_tolerance: float
) -> DataFrame:
    residual = F.col("residual")
    direction = F.col("direction")
    product = F.col("product")
    preconditioner = F.col("scale")
    state = checkpoint = materialize(
        pairs.withColumn("residual", _subtract_student_effect(F.col("excess")))
        .groupBy("course_id")
        .agg(
            F.sum("n").alias("attempts"),
            F.sum("residual").alias("residual"),
            (F.expr("sum(n - shrink * n * n)") + l2_penalty).alias("scale"),
        )
        .withColumns({"effect": F.lit(0.0), "direction": residual / preconditioner})
    )
    error_threshold = None
    while True:
        previous_checkpoint = checkpoint
        checkpoint, metrics = materialize_with_metrics(
            _add_matrix_vector_product(state, pairs, l2_penalty),
            error=F.sum(residual * residual / preconditioner),
            curvature=F.sum(direction * product),
            cross=F.sum(residual * product / preconditioner),
            spread=F.sum(product * product / preconditioner),
        )
        release(previous_checkpoint)
        if not metrics["error"]:
            return checkpoint
        error_threshold = error_threshold or max(
            tolerance**2, relative_tolerance**2 * metrics["error"]
        )
        step_size = metrics["error"] / metrics["curvature"]
        next_error = (
            metrics["error"]
            - 2 * step_size * metrics["cross"]
            + step_size**2 * metrics["spread"]
        )
        next_residual = residual - step_size * product
        state = checkpoint.withColumns(
            {
                "effect": F.col("effect") + step_size * direction,
                "residual": next_residual,
                "direction": next_residual / preconditioner
                + next_error / metrics["error"] * direction,
            }
        ).drop("product")
        if next_error <= error_threshold:
            return state


def _add_matrix_vector_product(
    state: DataFrame, pairs: DataFrame, l2_penalty: float
) -> DataFrame:
    """Add ``product``, the system matrix multiplied by the search direction."""
    pair_terms = _join_course_column(pairs, state, "direction").select(
        "course_id", _subtract_student_effect(F.expr("n * direction")).alias("product")
    )
    penalty_terms = state.withColumn("product", F.col("direction") * l2_penalty)
    aggregations = [
        F.expr(f"sum({name}) AS {name}")
        for name in penalty_terms.columns
        if name != "course_id"
    ]
    return (
        union_by_name([penalty_terms, pair_terms])
        .groupBy("course_id")
        .agg(*aggregations)
    )


def _subtract_student_effect(points: Column) -> Column:
    """Subtract the student effect's contribution from a student-course pair's points."""
    return points - F.expr("n * shrink") * _sum_per_student(points)


def _sum_per_student(value: Column) -> Column:
    return F.sum(value).over(Window.partitionBy("student_id"))


def _join_course_column(pairs: DataFrame, courses: DataFrame, column: str) -> DataFrame:
    course_values = courses.select("course_id", column)
    return skew_aware_join(
        pairs, course_values, ["course_id"], spread_by=["student_id"]
    )
