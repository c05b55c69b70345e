"""Predict enrollment dropout from student and course history."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courselake.models.holdout import EvaluationResult, is_held_out
from courselake.operators.skew import with_group_totals
from courselake.storage.scratch import materialize_with_metrics

# Pseudo-counts that smooth the dropout rates of small groups towards the overall rate.
_PRIOR_ENROLLMENTS = {"student": 5, "course": 10}


def predict_dropout(enrollment: DataFrame) -> EvaluationResult:
    """Predict the dropout probability of active enrollments and held-out finished enrollments.

    Fits a logistic regression on leave-one-out student and course dropout rates from the training
    set. Excluding each row from its own rates prevents target leakage.
    """
    split = (
        F.when(F.col("status") == "active", "active")
        .when(is_held_out("enrollment_id"), "holdout")
        .otherwise("training")
    )
    is_dropped = F.expr("CAST(status = 'dropped' AS int)")
    df = labelled = enrollment.drop("enroll_date").withColumns(
        {"split": split, "label": F.when(split == "training", is_dropped)}
    )
    for entity in _PRIOR_ENROLLMENTS:
        aggregations = {
            f"{entity}_finished": F.count("label"),
            f"{entity}_dropped": F.sum("label"),
        }
        df = with_group_totals(
            df,
            [f"{entity}_id"],
            aggregations,
            spread_by=["enrollment_id"],
            source=labelled,
        )
    df, counts = materialize_with_metrics(
        df,
        finished=F.count("label"),
        dropped=F.count_if(F.col("label") == 1),
        held_out=F.count_if(F.col("split") == "holdout"),
    )

    overall_rate = (counts["dropped"] + 0.5) / (counts["finished"] + 1)
    has_both_classes = 0 < counts["dropped"] < counts["finished"]
    probability = (
        _fit_dropout_probability(df, overall_rate)
        if has_both_classes
        else F.lit(overall_rate)
    )
    predictions = df.filter("split <> 'training'").withColumn(
        "dropout_probability", probability
    )

    holdout = predictions.filter("split = 'holdout'").withColumn("label", is_dropped)
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="dropout_probability")
    auc = evaluator.evaluate(holdout) if counts["held_out"] else None
    return EvaluationResult(
        predictions.select("enrollment_id", "split", "dropout_probability"),
        {"area_under_roc": auc},
    )


def _fit_dropout_probability(df: DataFrame, overall_rate: float) -> Column:
    features = []
    for entity, prior_count in _PRIOR_ENROLLMENTS.items():
        peer_count = F.expr(f"{entity}_finished - if(label IS NULL, 0, 1)")
        peer_dropouts = F.zeroifnull(f"{entity}_dropped") - F.zeroifnull("label")
        features.append(
            (peer_dropouts - peer_count * overall_rate) / (peer_count + prior_count)
        )
    feature_vector = array_to_vector(F.array(*features))
    training = df.dropna(subset="label").withColumn("features", feature_vector)
    model = LogisticRegression(regParam=0.001, tol=1e-5).fit(training)
    terms = (
        feature * float(weight) for feature, weight in zip(features, model.coefficients)
    )
    return 1 / (1 + F.exp(-sum(terms, model.intercept)))
