"""Customer segmentation by recency, frequency and monetary value (RFM)."""

import logging

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count,
    date_diff,
    greatest,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from tillhouse.functions.arithmetic import money_sum
from tillhouse.storage.scratch import materialize

log = logging.getLogger(__name__)

FEATURES = ("recency_days", "order_count", "spend")
MAX_ITERATIONS = 100


def build_rfm_profiles(orders: DataFrame) -> DataFrame:
    """Compute recency in days, order count and spend per customer, as of the latest order date in `orders`."""
    totals = materialize(
        orders.groupBy("customer_id").agg(
            F.max("order_date").alias("last_order"),
            count("*").alias("order_count"),
            money_sum("total_amount").alias("spend"),
        )
    )
    as_of_date = totals.agg(F.max("last_order")).first()[0]
    recency = date_diff(lit(as_of_date), "last_order").alias("recency_days")
    return totals.select("customer_id", recency, "order_count", "spend")


def segment_customers(
    profiles: DataFrame,
    num_segments: int = 5,
    seed: int = 1,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Add each profile's k-means cluster as `segment`, numbered in ascending order of centroid spend.

    Logs a warning if training reaches `max_iterations`, since the model may not have converged.
    """
    if profiles.isEmpty():
        return profiles.withColumn("segment", lit(0))
    features_df = profiles.withColumn(
        "features", array_to_vector(array(_standardised_log_features(profiles)))
    )
    # The block solver fails when there are fewer distinct points than segments.
    model = KMeans(
        k=num_segments, seed=seed, maxIter=max_iterations, tol=0.01, solver="row"
    ).fit(features_df)
    if model.summary.numIter >= max_iterations:
        log.warning(
            "customer segments may not have converged in %d iterations", max_iterations
        )
    centroid_spend = [
        centroid[FEATURES.index("spend")] for centroid in model.clusterCenters()
    ]
    clusters_by_spend = sorted(
        range(len(centroid_spend)), key=centroid_spend.__getitem__
    )
    segment = (array_position(lit(clusters_by_spend), col("prediction")) - 1).cast(
        "int"
    )
    return model.transform(features_df).select(
        *profiles.columns, segment.alias("segment")
    )


def _standardised_log_features(profiles: DataFrame) -> list[Column]:
    """Return z-scores of the log-transformed features. The log keeps outliers from forming their own clusters."""
    log_features = [
        log1p(greatest(col(name).cast("double"), lit(0.0))) for name in FEATURES
    ]
    stats = profiles.agg(
        *[struct(avg(feature), stddev_pop(feature)) for feature in log_features]
    ).first()
    return [
        (feature - mean) / stddev if stddev > 1e-12 else lit(0.0)
        for feature, (mean, stddev) in zip(log_features, stats, strict=True)
    ]
