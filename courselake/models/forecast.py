"""Forecast each category's monthly revenue."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courselake.cleaning.tables import Silver
from courselake.functions.measures import truncate_to_month, total
from courselake.models.holdout import EvaluationResult
from courselake.storage.scratch import materialize_with_metrics

_HORIZON_MONTHS = 3
_LEVEL_MONTHS = 3


def forecast_revenue(silver: Silver, season_months: int = 12) -> EvaluationResult:
    """Backtest on the latest three months, returning forecast and actual revenue per category.

    A category's level is the mean of its last three training months. It is scaled by seasonal
    factors computed across all categories from the same months, ``season_months`` earlier. Pooling
    reduces noise for small categories. If any of those months has no revenue, for example because
    the history is too short, the forecast is flat.
    """
    per_course = (
        silver.payments.dropna(subset="payment_date")
        .groupBy("course_id", truncate_to_month("payment_date").alias("month"))
        .agg(total("amount").alias("revenue"))
    )
    per_category = per_course.join(silver.courses, "course_id").groupBy(
        "category", "month"
    )
    monthly_revenue, stats = materialize_with_metrics(
        per_category.agg(F.sum("revenue").cast("double").alias("revenue")),
        latest=F.max("month"),
    )
    cutoff_month = F.add_months(F.lit(stats["latest"]).cast("date"), -_HORIZON_MONTHS)
    monthly_revenue = monthly_revenue.withColumn(
        "ahead", F.months_between("month", cutoff_month).cast("int")
    )
    training = monthly_revenue.filter("ahead <= 0")

    trailing_mean = F.expr(
        f"sum(if(ahead > -{_LEVEL_MONTHS}, revenue, 0)) / {_LEVEL_MONTHS}"
    )
    levels = training.groupBy("category").agg(
        trailing_mean.alias("level"),
        F.expr("sum(if(ahead = 0, revenue, 0)) AS last_month"),
    )
    seasonal_factors = F.lit(_compute_seasonal_factors(training, season_months))
    forecasts = levels.select("*", F.posexplode(seasonal_factors)).selectExpr(
        "category", "pos + 1 AS ahead", "level * col AS forecast_revenue", "last_month"
    )
    actuals = monthly_revenue.selectExpr(
        "category AS of_category", "ahead AS of_month", "revenue"
    )
    comparison = forecasts.join(
        actuals, F.expr("category <=> of_category AND ahead = of_month"), "left"
    ).select(
        "category",
        F.add_months(cutoff_month, F.col("ahead")).alias("payment_month"),
        F.zeroifnull("revenue").alias("actual_revenue"),
        "forecast_revenue",
        "last_month",
    )
    predictions, metrics = materialize_with_metrics(
        comparison,
        absolute_error=F.expr("sum(abs(forecast_revenue - actual_revenue))"),
        absolute_error_of_last_month=F.expr("sum(abs(last_month - actual_revenue))"),
    )
    return EvaluationResult(predictions.drop("last_month"), metrics)


def _compute_seasonal_factors(training: DataFrame, season_months: int) -> list[float]:
    """Return the previous season's ratio of revenue to level for each forecast month."""
    month_offsets = range(
        1 - _LEVEL_MONTHS - season_months, 1 + _HORIZON_MONTHS - season_months
    )
    last_season = training.filter(F.col("ahead").isin(*month_offsets))
    totals = dict(last_season.groupBy("ahead").sum("revenue").collect())
    if len(totals) < len(month_offsets):
        return [1.0] * _HORIZON_MONTHS
    level = (
        sum(totals[month] for month in month_offsets[:_LEVEL_MONTHS]) / _LEVEL_MONTHS
    )
    return [totals[month] / level for month in month_offsets[_LEVEL_MONTHS:]]
