"""Change point detection for sustained shifts in the ledger's daily metrics."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    exists,
    expm1,
    lit,
    log1p,
    percentile_approx,
    sqrt,
    struct,
    try_divide,
    unix_date,
    var_samp,
    when,
)

from tallychain.functions.amounts import to_coins
from tallychain.functions.dates import utc_day
from tallychain.operators.daily import fill_missing_days
from tallychain.operators.joins import join_small_lookup
from tallychain.sources.views import latest, get_scam_addresses

METRICS = ("gas_price", "tx_count", "scam_takings")

# Keeps the score finite for a zero-variance series.
_MIN_VARIANCE = 1e-6
# Minimum fraction of a shift that must appear in both the near and far windows. A step change shows
# all of it in both, a linear trend half in the near window, and a spike none in the far window.
_MIN_STEP_SHARE = 0.6


def detect_activity_change_points(
    transactions: DataFrame,
    scams: DataFrame,
    window_days: int = 28,
    min_change: float = 1.25,
    min_score: float = 4.0,
) -> DataFrame:
    """Detect the start of sustained step changes in ``gas_price``, ``tx_count`` and ``scam_takings``.

    A day's ``score`` is Welch's t statistic comparing the log values of the ``window_days`` starting
    on that day with the preceding ``window_days``. A day is reported if the level changes by at
    least a factor of ``min_change``, the score reaches ``min_score`` and no day in the surrounding
    window scores higher. Levels are geometric means, and ``scam_takings`` is in coins.

    Both levels must also persist for two more windows, so a six-week dip is not a change point.
    Windows count calendar days, and inactive days count as zero transactions and zero scam revenue.
    Only runs of ``window_days`` or more inactive days are treated as export gaps and excluded.
    """
    # Window partitions stay small: one row per metric and calendar day.
    metric_window = Window.partitionBy("metric").orderBy("day")

    def rolling(agg: Column, start: int, end: int) -> Column:
        return agg.over(metric_window.rowsBetween(start, end))

    mean = avg("level")
    count = F.count("level")
    half_window = window_days // 2
    before = (-window_days, -1)
    after = (0, window_days - 1)
    squared_std_error = sum(
        try_divide(rolling(var_samp("level"), *frame), rolling(count, *frame))
        for frame in (before, after)
    )
    # Use both statistics: the mean is sensitive to spikes, and the median misses sparse payments.
    mean_and_median = mean, percentile_approx("level", 0.5)
    long_before = (-3 * window_days, -window_days - 1)
    long_after = (window_days, 3 * window_days - 1)
    long_term_shifts = [
        rolling(agg, *long_after) - rolling(agg, *long_before)
        for agg in mean_and_median
    ]
    window_stats = _daily_log_metrics(transactions, scams, window_days).select(
        "metric",
        "day",
        rolling(mean, *before).alias("before"),
        rolling(mean, *after).alias("after"),
        (rolling(mean, 0, half_window - 1) - rolling(mean, -half_window, -1)).alias(
            "near_shift"
        ),
        (
            rolling(mean, half_window, window_days - 1)
            - rolling(mean, -window_days, -half_window - 1)
        ).alias("far_shift"),
        array(*long_term_shifts).alias("held_shifts"),
        sqrt(squared_std_error + _MIN_VARIANCE).alias("error"),
        col("level").isNotNull().alias("is_observed"),
    )

    shift = col("after") - col("before")
    is_scored = col("is_observed") & col("far_shift").isNotNull()
    score = when(is_scored, F.abs(shift) / col("error"))
    rank_key = struct(score, -unix_date("day"))
    return (
        window_stats.withColumn(
            "is_peak",
            rank_key == rolling(F.max(rank_key), 1 - window_days, window_days - 1),
        )
        .filter(
            col("is_peak")
            & (score >= min_score)
            & (F.abs(shift) >= math.log(min_change))
        )
        .filter(try_divide("near_shift", shift) >= _MIN_STEP_SHARE)
        .filter(try_divide("far_shift", shift) >= _MIN_STEP_SHARE)
        .filter(
            exists("held_shifts", lambda x: try_divide(x, shift) >= _MIN_STEP_SHARE)
        )
        .select(
            "metric",
            "day",
            when(shift > 0, "up").otherwise("down").alias("direction"),
            expm1("before").alias("level_before"),
            expm1("after").alias("level_after"),
            score.alias("score"),
        )
    )


def _daily_log_metrics(
    transactions: DataFrame, scams: DataFrame, min_gap_days: int
) -> DataFrame:
    """Return ln(1 + value) as ``level`` for each ``metric`` and ``day``, excluding export gaps."""
    scam_addresses = get_scam_addresses(scams, "to_address").withColumn(
        "is_scam", lit(True)
    )
    price, value = col("gas_price"), col("value")
    scam_revenue = F.sum(when(col("is_scam") & (value > 0), value))
    daily_metrics = (
        join_small_lookup(latest(transactions), scam_addresses, ["to_address"], "left")
        .groupBy(utc_day("block_timestamp").alias("day"))
        .agg(
            avg(when(price > 0, log1p(price))).alias("gas_price"),
            log1p(F.count("*")).alias("tx_count"),
            log1p(to_coins(scam_revenue)).alias("scam_takings"),
        )
    )
    return (
        fill_missing_days(daily_metrics, longest_gap=min_gap_days - 1)
        .fillna(0.0, ["tx_count", "scam_takings"])
        .unpivot("day", METRICS, "metric", "level")
    )
