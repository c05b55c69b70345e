"""Entry points that fit each model on a directory of raw exports and log any holdout metrics."""

import logging

from pyspark.sql import DataFrame, SparkSession

from courselake.cleaning.tables import clean_exports
from courselake.models import anomalies, effects, forecast, segments
from courselake.models.dropout import predict_dropout
from courselake.models.holdout import EvaluationResult
from courselake.models.recommendations import evaluate_recommendations
from courselake.models.scores import predict_scores
from courselake.storage.scratch import materialize

log = logging.getLogger(__name__)


def ability_and_difficulty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jointly estimate ability and difficulty; a low adjusted score indicates a hard course."""
    return effects.estimate_ability_and_difficulty(
        clean_exports(spark, data_dir).assessment
    )


def score_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted and actual score of every held-out attempt."""
    assessment = clean_exports(spark, data_dir, reread=True).assessment
    return _log_metrics_and_get_rows("Score prediction", predict_scores(assessment))


def dropout_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dropout probability of each active or held-out enrollment."""
    enrollment = materialize(clean_exports(spark, data_dir).enrollment)
    return _log_metrics_and_get_rows("Dropout prediction", predict_dropout(enrollment))


def course_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five new courses for each student with an enrollment in the training set."""
    return _log_metrics_and_get_rows(
        "Recommendations", evaluate_recommendations(clean_exports(spark, data_dir))
    )


def student_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each student a segment from 0 to 4 based on enrollments, attempts and spend."""
    return segments.segment_students(clean_exports(spark, data_dir))


def revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual revenue per category for the latest three months."""
    return _log_metrics_and_get_rows(
        "Revenue forecast", forecast.forecast_revenue(clean_exports(spark, data_dir))
    )


def payment_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cleaned payment's anomaly score relative to its student, course and method."""
    return anomalies.score_payment_anomalies(
        clean_exports(spark, data_dir, reread=True)
    )


def _log_metrics_and_get_rows(model_name: str, result: EvaluationResult) -> DataFrame:
    log.info("%s on the held-out rows: %s", model_name, result.quality)
    return result.rows
