"""Seller clustering, so that rankings can compare sellers within a peer group."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.params import require_at_least
from tillstar.session import run_concurrently
from tillstar.sources.scratch import materialize
from tillstar.sources.tables import read_lines

NUM_SEGMENTS = 5
FEATURES = ["log_lines", "log_units", "log_price"]

# K-means can converge to a poor local optimum, so fit several seeds concurrently and keep the lowest-cost model.
SEEDS = (1, 2, 3)

# A standard deviation below this is floating-point error from averaging identical logarithms.
_CONSTANT_FEATURE_EPSILON = 1e-12


def segment_sellers(lines_df: DataFrame, segments: int = NUM_SEGMENTS) -> DataFrame:
    """Cluster sellers with k-means on standardised activity, typical quantity and price level."""
    require_at_least(2, segments=segments)
    sellers_df = materialize(
        lines_df.filter("units > 0 AND unit_price > 0")
        .groupBy("seller_id")
        .agg(F.log(F.count("*")), F.avg(F.log("units")), F.avg(F.log("unit_price")))
        .toDF("seller_id", *FEATURES)
    )
    feature_stats = sellers_df.agg(
        *(F.struct(F.avg(name), F.stddev_pop(name)) for name in FEATURES)
    ).first()
    scaled_features = [
        (F.col(name) - mean) / stddev
        for name, (mean, stddev) in zip(FEATURES, feature_stats)
        if (stddev or 0) > _CONSTANT_FEATURE_EPSILON
    ]
    if not scaled_features:
        return sellers_df.withColumn("segment", F.lit(0))

    features_df = sellers_df.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )

    def fit_kmeans(seed: int) -> KMeansModel:
        return KMeans(
            k=segments, predictionCol="segment", seed=seed, maxIter=50, tol=0.02
        ).fit(features_df)

    models = run_concurrently(
        lines_df.sparkSession, [partial(fit_kmeans, seed) for seed in SEEDS]
    )
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(features_df)
        .drop("features")
    )


def seller_segments(
    spark: SparkSession, data_dir: str, *, segments: int = NUM_SEGMENTS
) -> DataFrame:
    """Return each seller's three features and assigned segment number."""
    return segment_sellers(read_lines(spark, data_dir), segments)
