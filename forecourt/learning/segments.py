"""Dealer segmentation by sales volume and price level."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, col, count, lit, log, stddev_pop, struct

from forecourt.functions.measures import is_priced, rev_per_unit
from forecourt.session import run_in_parallel
from forecourt.sources.scratch import ScratchSpace

# k-means converges to a local optimum, so fit with this many seeds and keep the lowest-cost model.
N_INITIALIZATIONS = 3
# A feature with a standard deviation below this is constant apart from rounding error.
MIN_SPREAD = 1e-12


def segment_dealers(sales_df: DataFrame, n_segments: int = 4) -> DataFrame:
    """Return each dealer's priced sale count, mean log price and zero-based k-means `segment`."""
    dealers_df = ScratchSpace(sales_df.sparkSession).stage(
        sales_df.filter(is_priced())
        .dropna(subset="dealer_id")
        .groupBy("dealer_id")
        .agg(
            count("*").alias("sale_rows"),
            avg(log(rev_per_unit())).alias("mean_log_price"),
        )
    )
    features = [log("sale_rows"), col("mean_log_price")]
    moments = [struct(avg(feature), stddev_pop(feature)) for feature in features]
    n_dealers, *feature_stats = dealers_df.agg(count("*"), *moments).first()
    if not n_dealers:
        return dealers_df.withColumn("segment", lit(0))

    scaled_features = [
        _standardize(feature, *stats) for feature, stats in zip(features, feature_stats)
    ]
    features_df = dealers_df.withColumn(
        "features", array_to_vector(array(*scaled_features))
    )
    k_means = KMeans(
        k=n_segments, predictionCol="segment", initSteps=5, maxIter=50, tol=0.01
    )
    fit_tasks = [
        partial(k_means.fit, features_df, {k_means.seed: seed})
        for seed in range(N_INITIALIZATIONS)
    ]
    best_model = min(
        run_in_parallel(sales_df.sparkSession, fit_tasks),
        key=lambda model: model.summary.trainingCost,
    )
    return best_model.transform(features_df).drop("features")


def _standardize(feature: Column, mean: float, stddev: float) -> Column:
    return (feature - mean) / stddev if stddev > MIN_SPREAD else lit(0.0)
