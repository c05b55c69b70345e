"""The training/holdout split and the result type for model evaluation."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class EvaluationResult:
    """Predictions and holdout metrics; a metric is None if the holdout set is empty."""

    rows: DataFrame
    quality: dict[str, float | None]


def is_held_out(id_column: str) -> Column:
    """Flag every fifth id as held out, so the split is deterministic across runs."""
    return F.col(id_column) % 5 == 0
