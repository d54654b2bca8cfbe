"""Logistic regression on a few numeric features."""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, exp, expr, lit

from ordermart.scratch import materialize, scratch_scope


def fit_logistic_regression(
    examples: DataFrame,
    label_col: str,
    features: Sequence[Column],
    reg_param: float = 0.001,
) -> Column:
    """Fit a model of the boolean ``label_col`` and return its predicted probability as an expression over ``features``.

    Uses iteratively reweighted least squares (IRLS), which needs only a few passes over the data. Unless both
    classes are present, fitting is skipped and the Laplace-smoothed positive rate is returned.
    """
    labelled = examples.select(
        col(label_col).cast("double").alias("label"),
        array(*features).cast("array<double>").alias("features"),
    )
    with scratch_scope(examples.sparkSession):
        training = materialize(labelled)
        total_count, positive_count = training.agg(
            count("*"), expr("count_if(label = 1)")
        ).first()
        if positive_count in (0, total_count):
            return lit((positive_count + 1) / (total_count + 2))
        regression = GeneralizedLinearRegression(
            family="binomial", regParam=reg_param, tol=1e-4
        )
        model = regression.fit(
            training.withColumn("features", array_to_vector(col("features")))
        )
    log_odds = model.intercept + sum(
        feature * float(weight) for feature, weight in zip(features, model.coefficients)
    )
    return 1 / (1 + exp(-log_odds))
