"""Transaction anomaly scoring against per-sender, per-recipient and per-day baselines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_if,
    greatest,
    lit,
    log,
    sqrt,
    struct,
    when,
)

from tallychain.functions.amounts import coalesce_zero
from tallychain.functions.dates import utc_day
from tallychain.operators.joins import skew_join
from tallychain.sources.views import latest
from tallychain.storage.scratch import materialize

# Maps each grouping key to the metrics compared within the group and their z-score column names.
# ``premium`` is the price relative to the daily mean, since a sender's prices drift with the market.
COMPARISONS = {
    "day": {"price": "price_for_day"},
    "from_address": {"value": "value_for_sender", "premium": "price_for_sender"},
    "to_address": {"value": "value_for_recipient", "gas": "gas_for_recipient"},
}
_FIELDS = {"value": "value", "gas": "gas", "price": "gas_price", "premium": "gas_price"}

# Pseudo-count for smoothing each group toward the global distribution, so that a new address falls
# back to the global baseline and an address with constant values still has a positive variance.
_PRIOR_WEIGHT = 3.0
# Variance floor, so that differences of about 10% are never anomalous.
_MIN_VARIANCE = 0.1**2


def transaction_anomaly_scores(transactions: DataFrame) -> DataFrame:
    """Return each transaction's z-scores, their Euclidean norm as ``score``, and a ``reason``.

    Metrics are compared on a log scale against leave-one-out baselines. Zero and negative values
    have no logarithm and are scored by how rare they are in the group. A zero ``value`` is normal if
    it is normal for either party, as it is for calls to many contracts. A z-score is null only if
    its metric could not be parsed. ``reason`` names the z-score with the largest magnitude.
    """
    log_metrics = materialize(
        latest(transactions).select(
            "hash",
            "from_address",
            "to_address",
            utc_day("block_timestamp").alias("day"),
            log("value").alias("value"),
            log("gas").alias("gas"),
            log("gas_price").alias("price"),
            struct(
                *((col(field) <= 0).alias(name) for name, field in _FIELDS.items())
            ).alias("is_zero"),
        )
    )
    # Small enough to broadcast: one row per calendar day.
    daily_prices = materialize(
        log_metrics.groupBy("day").agg(avg("price").alias("going_price"))
    )
    metrics = (
        log_metrics.join(broadcast(daily_prices), "day")
        .withColumn("premium", col("price") - col("going_price"))
        .drop("going_price")
    )
    value_z_cols = ("value_for_sender", "value_for_recipient")
    zero_value_z_score = when(col("is_zero.value"), greatest(*value_z_cols))
    scored = _with_z_scores(metrics, log_metrics).withColumns(
        {name: zero_value_z_score.otherwise(col(name)) for name in value_z_cols}
    )
    z_score_cols = [name for names in COMPARISONS.values() for name in names.values()]
    max_z_score = greatest(
        *(
            struct(F.abs(name).alias("size"), lit(name).alias("name"))
            for name in z_score_cols
        )
    )
    return scored.select(
        "hash",
        "from_address",
        "to_address",
        "day",
        sqrt(sum(coalesce_zero(name) ** 2 for name in z_score_cols)).alias("score"),
        when(max_z_score["size"].isNotNull(), max_z_score["name"]).alias("reason"),
        *z_score_cols,
    )


def _with_z_scores(metrics: DataFrame, sample_from: DataFrame) -> DataFrame:
    """Add the ``COMPARISONS`` z-scores. ``sample_from`` has the same keys and is cheap to scan."""
    global_moments = metrics.select(
        *(_moments(name).alias(name) for name in _FIELDS)
    ).first()
    scored = metrics
    for group_key, z_score_cols in COMPARISONS.items():
        moment_aggs = (
            _moments(metric).alias(name) for metric, name in z_score_cols.items()
        )
        group_moments = materialize(metrics.groupBy(group_key).agg(*moment_aggs))
        scored = skew_join(
            scored, group_moments, [group_key], sample_from=sample_from
        ).withColumns(
            {
                name: when(
                    col("is_zero")[metric],
                    _zero_indicator_z_score(col(name), global_moments[metric]),
                ).otherwise(_z_score(col(metric), col(name), global_moments[metric]))
                for metric, name in z_score_cols.items()
            }
        )
    return scored


def _moments(metric: str) -> Column:
    return struct(
        count(metric).alias("count"),
        coalesce_zero(F.sum(metric)).alias("sum"),
        coalesce_zero(F.sum(col(metric) ** 2)).alias("squares"),
        count_if(col("is_zero")[metric]).alias("zeros"),
    )


def _zero_indicator_z_score(group_moments: Column, global_moments: Row) -> Column:
    """Return the z-score of a zero, based on the zero rate in the rest of the group."""
    zero_rate = (global_moments["zeros"] - 0.5) / max(
        global_moments["zeros"] + global_moments["count"], 1
    )
    smoothed_zeros = group_moments["zeros"] - 1 + _PRIOR_WEIGHT * zero_rate
    return -sqrt(
        (group_moments["count"] + _PRIOR_WEIGHT * (1 - zero_rate)) / smoothed_zeros
    )


def _z_score(value: Column, group_moments: Column, global_moments: Row) -> Column:
    """Return a value's leave-one-out z-score in its group, smoothed with the global prior."""
    prior_mean, prior_mean_sq = (
        global_moments[name] / max(global_moments["count"], 1)
        for name in ("sum", "squares")
    )
    weight = group_moments["count"] - 1 + _PRIOR_WEIGHT
    mean = (group_moments["sum"] - value + _PRIOR_WEIGHT * prior_mean) / weight
    mean_sq = (
        group_moments["squares"] - value**2 + _PRIOR_WEIGHT * prior_mean_sq
    ) / weight
    return (value - mean) / sqrt(greatest(mean_sq - mean**2, lit(_MIN_VARIANCE)))
