"""Naive Bayes classifier that predicts a product's category from its name and price.

The model is a table of counts, trained with an aggregation and applied with a join, so neither the vocabulary
nor the list of categories has to fit on one machine.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    expr,
    floor,
    lit,
    ln,
    log1p,
    log2,
    lower,
    regexp_extract_all,
    right,
    when,
)

from ordermart.models.evaluation import EvaluationResult
from ordermart.operators.joins import splittable_join
from ordermart.scratch import materialize

_TEST_ID_SUFFIXES = ("0", "1", "2")


def predict_categories(
    dim_product: DataFrame, smoothing: float = 10.0
) -> EvaluationResult:
    """Train on products whose ``role`` is ``train`` and assign every product a ``predicted_category``.

    Labelled products whose id ends in 0, 1 or 2 form the ``test`` set; products with no category are
    ``unlabelled``. ``smoothing`` is the pseudocount added to each feature, split across categories by their priors.
    """
    role = (
        when(col("category").isNull(), "unlabelled")
        .when(
            right(col("product_id").cast("string"), lit(1)).isin(*_TEST_ID_SUFFIXES),
            "test",
        )
        .otherwise("train")
    )
    valid_products = dim_product.filter("product_id IS NOT NULL")
    products = materialize(
        valid_products.select(
            "product_id",
            role.alias("role"),
            "category",
            _extract_features().alias("clues"),
        )
    )
    training = products.filter("role = 'train'")
    priors = materialize(_compute_priors(training))
    best_categories = _select_best_categories(
        products, _compute_feature_weights(training, priors, smoothing)
    )
    majority_class = priors.agg(expr("max(struct(prior, category)).category")).scalar()
    predictions = materialize(
        products.join(best_categories, "product_id", "left").select(
            "product_id",
            "role",
            "category",
            coalesce("best_category", majority_class).alias("predicted_category"),
        )
    )
    is_correct = expr("CAST(category <=> predicted_category AS int)")
    return EvaluationResult(
        predictions,
        {
            "test_accuracy": predictions.filter("role = 'test'")
            .agg(avg(is_correct))
            .first()[0]
        },
    )


def _extract_features() -> Column:
    """Return an array of the product name's distinct tokens and a log2 price bucket."""
    tokens = regexp_extract_all(
        lower(coalesce("product_name", lit(""))), lit(r"[\p{L}\p{N}]+"), 0
    )
    price_bucket = concat_ws(" ", lit("price"), floor(log2("unit_price")))
    return array_append(array_distinct(tokens), price_bucket)


def _compute_priors(training: DataFrame) -> DataFrame:
    prior = col("count") / training.agg(count("*")).scalar()
    return training.groupBy("category").count().select("category", prior.alias("prior"))


def _compute_feature_weights(
    training: DataFrame, priors: DataFrame, smoothing: float
) -> DataFrame:
    """Compute each feature's contribution to each category's log-likelihood. Unseen pairs contribute zero."""
    counts = (
        training.select("category", explode("clues").alias("clue"))
        .groupBy("clue", "category")
        .count()
    )
    weight = log1p(col("count") / (smoothing * col("prior")))
    return splittable_join(counts, priors, "category").select(
        "clue", "category", "prior", weight.alias("weight")
    )


def _select_best_categories(products: DataFrame, weights: DataFrame) -> DataFrame:
    features = splittable_join(
        products.select("product_id", explode("clues").alias("clue")), weights, "clue"
    )
    # Round so that floating-point summation order does not affect tie-breaking.
    score = F.round(ln("prior") + F.sum("weight"), 9)
    scores = features.groupBy("product_id", "category", "prior").agg(
        score.alias("score")
    )
    return scores.groupBy("product_id").agg(
        expr("max(struct(score, category)).category AS best_category")
    )
