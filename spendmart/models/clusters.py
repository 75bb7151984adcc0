"""K-means customer segmentation, for businesses that the fixed value segment thresholds don't suit."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendmart.session import run_concurrently
from spendmart.storage.scratch import materialize

_RFM_COLUMNS = ("recency_days", "order_count", "lifetime_spend")
_FEATURE_COLUMNS = ("recency", "frequency", "spend")


def assign_rfm_clusters(
    customers: DataFrame, clusters: int = 4, num_runs: int = 6
) -> DataFrame:
    """Add a ``cluster`` column based on recency, order count and spend. Cluster 0 has the lowest spend.

    The RFM metrics are heavily skewed, so they are log-transformed and standardized. K-means is fitted on the distinct
    feature vectors, weighted by customer count, and the lowest-cost model out of ``num_runs`` is used.
    """
    scaled_df = _standardize_features(customers)
    features = array_to_vector(F.array(*_FEATURE_COLUMNS)).alias("features")
    training_df = materialize(
        scaled_df.groupBy(*_FEATURE_COLUMNS).count().select(features, "count")
    )
    clusters = min(clusters, training_df.count())
    if clusters < 2:
        return customers.withColumn("cluster", F.lit(0))

    def fit_kmeans(seed: int) -> KMeansModel:
        return KMeans(
            k=clusters, weightCol="count", initMode="random", tol=0.01, seed=seed
        ).fit(training_df)

    models = run_concurrently(
        customers.sparkSession, *(partial(fit_kmeans, seed) for seed in range(num_runs))
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    centroids = sorted(
        (centroid.tolist() for centroid in best_model.clusterCenters()),
        key=lambda centroid: centroid[::-1],
    )
    return scaled_df.select(
        *customers.columns, _nearest_centroid(centroids).alias("cluster")
    )


def _standardize_features(customers: DataFrame) -> DataFrame:
    """Add ``_FEATURE_COLUMNS`` as z-scores of ln(1 + metric).

    Negative metrics are clipped to 0, and a feature with zero variance is set to 0.
    """
    log_df = customers.withColumns(
        {
            feature: F.log1p(F.greatest(metric, F.lit(0)))
            for feature, metric in zip(_FEATURE_COLUMNS, _RFM_COLUMNS, strict=True)
        }
    )
    stats = log_df.agg(
        *(
            F.struct(F.avg(feature), F.stddev_pop(feature)).alias(feature)
            for feature in _FEATURE_COLUMNS
        )
    ).first()
    return log_df.withColumns(
        {
            feature: (F.col(feature) - mean) / stddev if stddev else F.lit(0.0)
            for feature, (mean, stddev) in stats.asDict().items()
        }
    )


def _nearest_centroid(centroids: list[list[float]]) -> Column:
    distances = F.array(
        *(
            sum(
                (F.col(feature) - coord) ** 2
                for feature, coord in zip(_FEATURE_COLUMNS, centroid, strict=True)
            )
            for centroid in centroids
        )
    )
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
