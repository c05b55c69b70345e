"""Predict assessment scores from the student, the course and the attempt number."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courselake.analytics.students import add_attempt_number
from courselake.models.effects import fit_effects
from courselake.models.holdout import EvaluationResult, is_held_out
from courselake.operators.skew import skew_aware_join
from courselake.storage.scratch import materialize_with_metrics

_L2_PENALTY = 2.0
_DEFAULT_SCORE = 50.0


def predict_scores(assessment: DataFrame, tolerance: float = 0.01) -> EvaluationResult:
    """Predict each held-out attempt's score, treating unseen students and courses as average.

    The solver runs until the residual falls to ``tolerance`` times its initial value.
    """
    held_out = is_held_out("assessment_id")
    score = F.col("score").cast("double")
    log_attempt = F.log("attempt_no")
    training_score = F.when(~held_out, score)
    attempts, trend = materialize_with_metrics(
        add_attempt_number(assessment).drop("attempt_date"),
        mean=F.coalesce(F.avg(training_score), F.lit(_DEFAULT_SCORE)),
        gain=F.zeroifnull(F.regr_slope(training_score, log_attempt)),
        usual_practice=F.zeroifnull(F.regr_avgx(training_score, log_attempt)),
    )
    baseline = trend["mean"] + trend["gain"] * (log_attempt - trend["usual_practice"])
    training = attempts.filter(~held_out).withColumn("score", score - baseline)
    model = fit_effects(training, _L2_PENALTY, relative_tolerance=tolerance)

    evaluation_df = attempts.filter(held_out)
    for entity, effects in (("student", model.students), ("course", model.courses)):
        effect_lookup = effects.selectExpr(f"{entity}_id", f"effect AS {entity}_effect")
        evaluation_df = skew_aware_join(
            evaluation_df,
            effect_lookup,
            [f"{entity}_id"],
            "left",
            spread_by=["assessment_id"],
            probe=attempts,
        )
    predicted = (
        baseline
        + model.mean
        + F.zeroifnull("student_effect")
        + F.zeroifnull("course_effect")
    )
    clipped = F.greatest(F.lit(0.0), F.least(F.lit(100.0), predicted))
    return EvaluationResult(
        *materialize_with_metrics(
            evaluation_df.select(
                "assessment_id", "score", clipped.alias("predicted_score")
            ),
            rmse=F.sqrt(F.avg((score - F.col("predicted_score")) ** 2)),
            rmse_of_the_mean=F.sqrt(F.avg((score - trend["mean"]) ** 2)),
        )
    )
