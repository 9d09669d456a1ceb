"""Cluster senders by behaviour into peer groups for risk review."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remitlake.functions.measures import failed_count, row_count
from remitlake.session import run_concurrently
from remitlake.sources.tables import cached
from remitlake.sources.workspace import checkpoint_df

# k-means converges to a local optimum, so fit with several seeds and keep the best model.
_SEEDS = (1, 2, 3)


def sender_segments(silver: DataFrame, num_segments: int = 5) -> DataFrame:
    """Return each sender's behaviour metrics and `segment`, assigned by k-means on standardised features.

    The features are the sender's log transaction count, log mean amount, and proportions of failed
    and high-value payments.
    """
    senders = checkpoint_df(
        silver.filter(F.col("sender_upi_id").isNotNull())
        .groupBy("sender_upi_id")
        .agg(
            row_count().alias("transactions"),
            F.avg("amount").alias("mean_amount"),
            (failed_count() / row_count()).alias("failed_share"),
            (F.count_if("is_high_value") / row_count()).alias("high_value_share"),
        )
    )
    features = [
        F.log("transactions"),
        F.log("mean_amount"),
        F.col("failed_share"),
        F.col("high_value_share"),
    ]
    stat_exprs = [
        F.struct(F.avg(col), F.stddev_pop(col), F.min(col) < F.max(col))
        for col in features
    ]
    stats = senders.agg(*stat_exprs).first()
    if not any(has_variance for _, _, has_variance in stats):
        return senders.withColumn("segment", F.lit(0))

    scaled = [
        (col - mean) / stddev if has_variance else F.lit(0.0)
        for col, (mean, stddev, has_variance) in zip(features, stats)
    ]
    sender_features = senders.withColumn("point", F.array(*scaled))
    # Many senders have identical features. Weighted distinct points shrink the input and avoid duplicate initial centroids.
    points = (
        sender_features.groupBy("point")
        .count()
        .withColumn("features", array_to_vector("point"))
    )
    with cached(points):
        model = _fit_best_kmeans(points, num_segments)
    return model.transform(
        sender_features.withColumn("features", array_to_vector("point"))
    ).drop("point", "features")


def _fit_best_kmeans(points: DataFrame, num_segments: int) -> KMeansModel:
    def fit(seed: int) -> KMeansModel:
        kmeans = KMeans(
            k=num_segments,
            seed=seed,
            weightCol="count",
            predictionCol="segment",
            maxIter=30,
            tol=1e-2,
        )
        return kmeans.fit(points)

    models = run_concurrently(
        points.sparkSession, *[partial(fit, seed) for seed in _SEEDS]
    )
    return min(
        models,
        key=lambda model: (
            -sum(map(bool, model.summary.clusterSizes)),
            model.summary.trainingCost,
        ),
    )
