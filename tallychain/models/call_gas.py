"""Gas estimation for contract calls before they are sent."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    exp,
    greatest,
    least,
    length,
    lit,
    log,
    log1p,
    percentile_approx,
)

from tallychain.functions import calldata
from tallychain.functions.amounts import as_double, coalesce_zero
from tallychain.models.evaluation import ModelResult, is_held_out, log_model_result
from tallychain.models.linear import fit_linear
from tallychain.operators.joins import skew_join
from tallychain.sources.views import latest
from tallychain.storage.scratch import materialize

# Gas cost of a plain payment, used as the fallback when there is no training data.
PLAIN_PAYMENT_GAS = 21_000

# (grouping keys, prior weight) pairs, applied in order. Each corrects the estimate by the group's
# mean residual. The prior weight is the sample count at which that mean is shrunk by half.
_EFFECTS = ((["to_address"], 1), (["to_address", "selector"], 4))


def estimate_call_gas(transactions: DataFrame, catalog: DataFrame) -> ModelResult:
    """Predict the gas of each held-out call to a catalog contract.

    The model is multiplicative: a trend in time and call data length, a per-contract factor and a
    per-function factor. Factors with few training examples are shrunk toward 1. The report compares
    the mean absolute error with a baseline that always predicts the training median.
    """
    calls = _get_contract_calls(transactions, catalog)
    is_training = ~is_held_out("hash")
    log_gas = log("gas")
    mean_log_gas, min_log_gas, max_log_gas, median_gas = (
        calls.filter(is_training)
        .select(
            avg(log_gas), F.min(log_gas), F.max(log_gas), percentile_approx("gas", 0.5)
        )
        .first()
    )
    base_log_gas = math.log(PLAIN_PAYMENT_GAS) if mean_log_gas is None else mean_log_gas
    features = [as_double("block_timestamp"), log1p("input_length")]
    trend = fit_linear(calls.filter(is_training), features, log_gas - base_log_gas)

    estimated = calls.withColumn("estimate", base_log_gas + trend)
    for keys, prior_weight in _EFFECTS:
        effects = (
            estimated.filter(is_training)
            .groupBy(*keys)
            .agg(
                (F.sum(log_gas - col("estimate")) / (count("*") + prior_weight)).alias(
                    "effect"
                )
            )
        )
        estimated = (
            skew_join(estimated, materialize(effects), keys, "left", sample_from=calls)
            .withColumn("estimate", col("estimate") + coalesce_zero("effect"))
            .drop("effect")
        )

    clipped_estimate = least(greatest("estimate", lit(min_log_gas)), lit(max_log_gas))
    predictions = materialize(
        estimated.filter(~is_training).select(
            "hash", "to_address", "gas", exp(clipped_estimate).alias("predicted_gas")
        )
    )
    error, baseline_error = predictions.select(
        *(
            avg(F.abs(col("gas") - pred))
            for pred in (col("predicted_gas"), lit(median_gas))
        )
    ).first()
    return log_model_result(
        "contract call gas", predictions, error=error, baseline_error=baseline_error
    )


def _get_contract_calls(transactions: DataFrame, catalog: DataFrame) -> DataFrame:
    # Extract the call data features first to avoid shuffling the raw input.
    with_features = transactions.withColumns(
        {"selector": calldata.selector("input"), "input_length": length("input")}
    )
    with_positive_gas = materialize(
        latest(with_features)
        .filter(col("gas") > 0)
        .select(
            "hash", "to_address", "gas", "selector", "input_length", "block_timestamp"
        )
    )
    contracts = catalog.select(col("address").alias("to_address"))
    return materialize(
        skew_join(with_positive_gas, contracts, ["to_address"], "left_semi")
    )
