"""Shared model evaluation utilities: time-based holdout splits, metrics and the result type."""

import logging
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

logger = logging.getLogger(__name__)


class EvaluationResult(NamedTuple):
    """Predictions and holdout metrics. A metric is ``None`` if it cannot be computed from the held-out data."""

    predictions: DataFrame
    metrics: dict[str, float | None]

    def reported(self, model_name: str) -> DataFrame:
        """Log the metrics and return the predictions."""
        logger.info(
            "%s: %s",
            model_name,
            ", ".join(f"{name} = {value}" for name, value in self.metrics.items()),
        )
        return self.predictions


def get_last_training_day(df: DataFrame, holdout_days: int) -> date:
    """Return the training cutoff date, ``holdout_days`` before the latest ``order_day``."""
    latest_day = df.agg(F.max("order_day")).first()[0] or date.today()
    return latest_day - timedelta(holdout_days)


def area_under_roc(
    predictions: DataFrame, label_col: str, score_col: str
) -> float | None:
    """Return the exact ROC AUC, counting ties as half, or ``None`` unless both classes are present."""
    if not predictions.agg(F.min(label_col) < F.max(label_col)).first()[0]:
        return None
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol=score_col, labelCol=label_col, numBins=0
    )
    return evaluator.evaluate(
        predictions.select(score_col, col(label_col).cast("double"))
    )
