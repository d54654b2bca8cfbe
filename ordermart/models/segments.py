"""Customer segmentation using k-means on recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count,
    expr,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from ordermart.marts.customers import compute_rfm_metrics
from ordermart.models.evaluation import EvaluationResult

_MEASURES = ("recency_days", "frequency", "monetary")


def segment_customers(
    sales: DataFrame, num_segments: int = 5, seed: int = 0
) -> EvaluationResult:
    """Assign each buyer a ``segment``, numbered from 0 in ascending order of spending.

    The RFM metrics are long-tailed and have different units, so they are log-transformed and standardised first.
    """
    buyers = compute_rfm_metrics(sales).withColumn(
        "monetary", expr("greatest(CAST(monetary AS double), 0)")
    )
    log_features = [log1p(name) for name in _MEASURES]
    stat_exprs = [struct(avg(feature), stddev_pop(feature)) for feature in log_features]
    buyer_count, *stats = buyers.agg(count("*"), *stat_exprs).first()
    num_varying_features = sum(1 for _, stddev in stats if stddev)
    if not num_varying_features:
        return EvaluationResult(
            buyers.withColumn("segment", lit(0)), {"unexplained_variance": None}
        )

    scaled_features = array(
        *(
            (feature - mean) / (stddev or 1)
            for feature, (mean, stddev) in zip(log_features, stats)
        )
    )
    features_df = buyers.withColumn("features", array_to_vector(scaled_features))
    model = KMeans(k=num_segments, seed=seed, tol=0.005, maxIter=50).fit(features_df)
    centroid_spending = [centroid[-1] for centroid in model.clusterCenters()]
    clusters_by_spending = sorted(
        range(len(centroid_spending)), key=lambda cluster: centroid_spending[cluster]
    )
    segment = (array_position(lit(clusters_by_spending), col("prediction")) - 1).cast(
        "int"
    )
    return EvaluationResult(
        model.transform(features_df).select(*buyers.columns, segment.alias("segment")),
        {
            "unexplained_variance": model.summary.trainingCost
            / (buyer_count * num_varying_features)
        },
    )
