"""Autoregressive forecast of the next block's median gas price."""

from __future__ import annotations

import math
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    avg,
    coalesce,
    col,
    collect_list,
    exp,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    log,
    reverse,
    sequence,
    sort_array,
)

from tallychain.functions.amounts import as_double
from tallychain.models.evaluation import ModelResult, log_model_result
from tallychain.models.linear import fit_linear
from tallychain.operators.quantiles import medians
from tallychain.operators.scans import row_number, add_running_aggregates
from tallychain.sources.views import latest
from tallychain.storage.scratch import materialize

DEFAULT_CUTOFF = datetime(2018, 7, 1, tzinfo=UTC)
HISTORY_STEPS = 8
# Fallback prediction for the first time step, which has no history.
INITIAL_PRICE = 2e10

_STEPS_PER_PAGE = 100_000
# Keeps the forecast finite when the history has outliers far outside the training range.
_MAX_LOG_CHANGE = math.log(1e6)


def forecast_gas_price(
    transactions: DataFrame, cutoff: datetime = DEFAULT_CUTOFF
) -> ModelResult:
    """Predict the median gas price for each block time at or after ``cutoff``.

    A linear model trained on the steps before the cutoff predicts the change in log price. Its
    features are the lagged log prices and their median, each relative to the previous step. The
    report compares the mean absolute log error with a naive baseline that repeats the last price.
    """
    steps = materialize(_steps_with_history(transactions))
    history = col("history")
    previous = coalesce(get(history, 0), lit(math.log(INITIAL_PRICE)))
    median = get(sort_array(history), (array_size(history) / 2).cast("int"))
    lags_and_median = [*(get(history, lag) for lag in range(1, HISTORY_STEPS)), median]
    features = [
        coalesce(log_price - previous, lit(0.0)) for log_price in lags_and_median
    ]

    is_training = col("block_time") < int(cutoff.timestamp())
    actual = log("actual_price")
    delta = fit_linear(
        steps.filter(is_training), features, actual - previous, intercept=False
    )
    predicted = previous + greatest(
        lit(-_MAX_LOG_CHANGE), least(delta, lit(_MAX_LOG_CHANGE))
    )
    forecasts = steps.filter(~is_training).withColumn("predicted_price", exp(predicted))

    def mean_abs_error(log_price: Column) -> Column:
        return avg(F.abs(log_price - actual))

    error, baseline_error = forecasts.select(
        mean_abs_error(predicted), mean_abs_error(previous)
    ).first()
    return log_model_result(
        "gas price forecast",
        forecasts.select("block_time", "actual_price", "predicted_price"),
        error=error,
        baseline_error=baseline_error,
    )


def _steps_with_history(transactions: DataFrame) -> DataFrame:
    """Return each block time's ``actual_price`` and ``history`` of prior log prices, newest first."""
    priced = latest(transactions).filter(col("gas_price") > 0)
    steps = medians(priced, ["block_timestamp"], "gas_price").select(
        col("block_timestamp").alias("block_time"),
        as_double("median").alias("actual_price"),
    )
    # Partition the series into overlapping pages, each including the previous page's last steps.
    current_page, next_page = (
        floor((col("step") + offset) / _STEPS_PER_PAGE) for offset in (0, HISTORY_STEPS)
    )
    lookback = (
        Window.partitionBy("page").orderBy("step").rowsBetween(-HISTORY_STEPS, -1)
    )
    return (
        add_running_aggregates(steps, [], ["block_time"], step=row_number())
        .withColumn("page", explode(sequence(current_page, next_page)))
        .withColumn(
            "history", reverse(collect_list(log("actual_price")).over(lookback))
        )
        .filter(col("page") == current_page)
        .select("block_time", "actual_price", "history")
    )
