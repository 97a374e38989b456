"""Behavioural clustering of addresses."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    expm1,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from tallychain.functions.amounts import to_coins
from tallychain.models.evaluation import (
    ModelResult,
    order_deterministically,
    log_model_result,
)
from tallychain.plans.addresses import address_flow_summary
from tallychain.storage.scratch import materialize

SEGMENT_COUNT = 8


def segment_addresses(
    transfers: DataFrame, segment_count: int = SEGMENT_COUNT
) -> ModelResult:
    """Assign each address a k-means ``segment`` to separate exchanges, collectors and one-time users.

    The features are the standardised logarithms of transfer counts and coins in each direction and
    of the counterparty count. The report lists each segment's size and centroid in original units.
    """
    features = {
        "transfers_sent": col("out_count"),
        "transfers_received": col("in_count"),
        "coins_sent": to_coins("out_value"),
        "coins_received": to_coins("in_value"),
        "counterparties": col("counterparties"),
    }
    addresses = materialize(
        address_flow_summary(transfers).select(
            "address", *(log1p(value).alias(name) for name, value in features.items())
        )
    )
    scaled_features = _standardize_columns(addresses, list(features))
    if scaled_features:
        vectors = addresses.withColumn(
            "features", array_to_vector(array(*scaled_features))
        )
        kmeans = KMeans(k=segment_count, seed=0, tol=0.01, predictionCol="segment")
        segmented = kmeans.fit(order_deterministically(vectors, "address")).transform(
            vectors
        )
    else:
        segmented = addresses.withColumn("segment", lit(0))

    centroids = segmented.groupBy("segment").agg(
        count("*").alias("size"), *(expm1(avg(name)).alias(name) for name in features)
    )
    return log_model_result(
        "address segments",
        segmented.select("address", "segment"),
        segments=[centroid.asDict() for centroid in sorted(centroids.collect())],
    )


def _standardize_columns(df: DataFrame, columns: list[str]) -> list[Column]:
    """Return the columns scaled to zero mean and unit variance, omitting constant columns."""
    stats = df.select(
        *(
            struct(avg(name), stddev_pop(name), F.min(name) < F.max(name))
            for name in columns
        )
    ).first()
    return [
        (col(name) - mean) / stddev
        for name, (mean, stddev, has_variance) in zip(columns, stats, strict=True)
        if has_variance
    ]
