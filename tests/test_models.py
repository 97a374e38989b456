"""Test holdout accuracy, data leakage and injected signal detection. Small inputs are synthetic."""

from __future__ import annotations

import math
from datetime import timedelta
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from tallychain import Ledger
from tallychain.models import gas_forecast
from tallychain.models.anomalies import transaction_anomaly_scores
from tallychain.models.call_gas import estimate_call_gas
from tallychain.models.change_points import detect_activity_change_points
from tallychain.models.evaluation import is_held_out
from tallychain.models.linear import fit_linear
from tallychain.models.scam_classifiers import predict_scam_categories, score_scam_risk
from tallychain.models.segments import segment_addresses
from tests.support import (
    COIN,
    DAY,
    NEW_YEAR_2017,
    assert_same_rows,
    to_utc_datetime,
    collect_sorted_rows,
    make_scams,
    make_transactions,
    run_typed_sql,
)


@pytest.fixture(scope="module")
def small(spark, data_dir):
    return Ledger(spark, str(data_dir / "sf0.01"))


@pytest.fixture(scope="module")
def large(spark, data_dir):
    return Ledger(spark, str(data_dir / "sf0.1"))


def test_scam_scores_have_high_auc_without_label_leakage(small):
    result = score_scam_risk(small.transfers, small.scams)
    rows = result.rows.collect()
    scam_scores, non_scam_scores = (
        np.array([r.score for r in rows if r.is_scam == label])
        for label in (True, False)
    )
    auc = (np.sign(scam_scores[:, None] - non_scam_scores).mean() + 1) / 2
    assert auc > 0.9 and result.report["area_under_roc"] == pytest.approx(auc, abs=0.01)
    assert all(row.address[-1] in "0123" and 0 <= row.score <= 1 for row in rows)

    retrained_scores_df = score_scam_risk(
        small.transfers, small.scams.filter(~is_held_out("address"))
    ).rows
    assert_same_rows(
        collect_sorted_rows(retrained_scores_df, "address", "score"),
        collect_sorted_rows(result.rows, "address", "score"),
    )


def test_scam_category_predictions_meet_balanced_accuracy_threshold(large):
    result = predict_scam_categories(large.transfers, large.scams)
    rows = result.rows.collect()
    recalls = [
        np.mean(
            [
                row.predicted_category == category
                for row in rows
                if row.category == category
            ]
        )
        for category in {row.category for row in rows}
    ]
    assert len(recalls) == 3 and np.mean(recalls) > 0.7
    assert result.report["balanced_accuracy"] == pytest.approx(np.mean(recalls))


def test_forecast_beats_last_price_baseline(large):
    result = gas_forecast.forecast_gas_price(large.transactions)
    median_prices = sorted(
        run_typed_sql(
            large.folder,
            """SELECT block_timestamp, list_sort(list(gas_price))[(count(*) + 1) // 2]::DOUBLE
               FROM latest_transactions WHERE gas_price > 0 GROUP BY 1""",
        )
    )
    held_out = [
        row
        for row in median_prices
        if row[0] >= gas_forecast.DEFAULT_CUTOFF.timestamp()
    ]
    forecasts = collect_sorted_rows(result.rows)
    assert [row[:2] for row in forecasts] == held_out
    error = np.mean(
        [abs(math.log(predicted / actual)) for _, actual, predicted in forecasts]
    )
    baseline_error = np.abs(np.diff(np.log([price for _, price in median_prices])))[
        -len(held_out) :
    ].mean()
    assert error < 0.9 * baseline_error
    assert result.report == pytest.approx(
        {"error": error, "baseline_error": baseline_error}
    )


def test_forecast_has_no_lookahead_and_is_independent_of_page_size(small, monkeypatch):
    def collect_predictions(transactions_df):
        forecasts_df = gas_forecast.forecast_gas_price(transactions_df).rows
        return collect_sorted_rows(forecasts_df, "block_time", "predicted_price")[:40]

    expected = collect_predictions(small.transactions)
    monkeypatch.setattr(gas_forecast, "_STEPS_PER_PAGE", 11)
    factor = when(col("block_timestamp") >= expected[-1][0], 50).otherwise(1)
    inflated_df = small.transactions.withColumn("gas_price", col("gas_price") * factor)
    assert_same_rows(collect_predictions(inflated_df), expected)


def test_call_gas_beats_median_baseline_without_label_leakage(small):
    result = estimate_call_gas(small.transactions, small.catalog)
    rows = result.rows.collect()
    mae = np.mean([abs(row.gas - row.predicted_gas) for row in rows])
    median_gas = np.median([row.gas for row in rows])
    assert mae < 0.7 * np.mean([abs(row.gas - median_gas) for row in rows])
    assert result.report["error"] == pytest.approx(mae)

    factor = when(is_held_out("hash"), 9).otherwise(1)
    perturbed_result = estimate_call_gas(
        small.transactions.withColumn("gas", col("gas") * factor), small.catalog
    )
    columns = ("hash", "predicted_gas")
    assert_same_rows(
        collect_sorted_rows(perturbed_result.rows, *columns),
        collect_sorted_rows(result.rows, *columns),
    )


def test_segments_explain_most_of_the_variance(small):
    address_features = sorted(
        run_typed_sql(
            small.folder,
            """SELECT address, count(*) FILTER (NOT incoming), count(*) FILTER (incoming),
                   sum(if(incoming, 0, value)) / 1e18, sum(if(incoming, value, 0)) / 1e18,
                   count(DISTINCT counterparty)
               FROM legs GROUP BY address""",
        )
    )
    points = np.log1p([features for _, *features in address_features])
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    result = segment_addresses(small.transfers)
    addresses, segments = map(
        np.array, zip(*collect_sorted_rows(result.rows), strict=True)
    )
    assert addresses.tolist() == [address for address, *_ in address_features]
    groups = [points[segments == segment] for segment in range(8)]
    assert (
        sum(group.var(axis=0).sum() * len(group) for group in groups)
        < 0.3 * points.size
    )
    assert [centroid["size"] for centroid in result.report["segments"]] == list(
        map(len, groups)
    )


def test_injected_anomalies_score_highest_with_expected_reasons(spark):
    rng = Random(7)

    def make_normal_record(sender: int, day: int) -> dict:
        return {
            "from_address": sender,
            "to_address": f"shop{sender}",
            "block_timestamp": NEW_YEAR_2017 + day * DAY,
            "value": int(3**sender * COIN * rng.uniform(0.8, 1.2)),
            "gas": 21_000 * (sender + 1),
            "gas_price": int(10**9 * (day + 1) * rng.uniform(0.9, 1.1)),
        }

    records = [
        make_normal_record(sender, day)
        for sender in range(4)
        for day in range(5)
        for _ in range(20)
    ]
    # Contextual anomalies: each value would be normal for another sender, recipient or day.
    anomalies = {"value": 27 * COIN, "gas": 84_000, "gas_price": 5 * 10**9}
    records += [
        make_normal_record(0, 0) | {"hash": field, field: outlier}
        for field, outlier in anomalies.items()
    ]
    records += [{"hash": "unreadable", "value": "", "gas": "", "gas_price": ""}]
    scores = transaction_anomaly_scores(make_transactions(spark, records)).collect()
    ranked = sorted(scores, key=lambda row: -row.score)
    assert len(ranked) == len(records)
    flagged_metrics = {row.hash: row.reason.partition("_for_")[0] for row in ranked[:3]}
    assert flagged_metrics == {"value": "value", "gas": "gas", "gas_price": "price"}
    assert (ranked[-1].hash, ranked[-1].score, ranked[-1].reason) == (
        "unreadable",
        0.0,
        None,
    )


def test_zero_is_anomalous_only_where_zeros_are_rare(spark):
    rng = Random(9)

    def make_payment(**overrides: object) -> dict:
        value, price = (int(mean * rng.uniform(0.8, 1.2)) for mean in (COIN, 10**9))
        defaults = {
            "from_address": "a",
            "to_address": "shop",
            "value": value,
            "gas_price": price,
        }
        return defaults | overrides

    records = [make_payment() for _ in range(200)]
    records += [
        make_payment(from_address=f"user{n}", to_address="token", value=0)
        for n in range(50)
    ]
    records += [
        make_payment(hash="free", gas_price=0),
        make_payment(hash="nothing", value=0),
    ]
    records += [make_payment(hash="call", to_address="token", value=0)]
    scores = transaction_anomaly_scores(make_transactions(spark, records)).collect()
    ranked = sorted(scores, key=lambda row: -row.score)
    flagged_metrics = {row.hash: row.reason.partition("_for_")[0] for row in ranked[:2]}
    assert flagged_metrics == {"free": "price", "nothing": "value"}
    assert ranked[1].score > 10 and ranked[2].score < 4


def test_fit_linear_handles_few_rows_and_logs_constant_target(spark, caplog):
    df, x = spark.range(3), col("id").cast("double")
    predictions = df.select(fit_linear(df, [x, x * 2], 3 * x + 1)).collect()
    assert [y for (y,) in predictions] == pytest.approx([1, 4, 7], abs=0.01)
    assert df.select(fit_linear(df, [x], lit(5.0))).first()[0] == 5
    assert "empty or constant" in caplog.text


def test_detects_drop_to_weekly_activity_and_ignores_temporary_dips_and_gaps(spark):
    days = [*range(300), *range(360, 480), *range(483, 640, 7)]
    records = [
        {
            "block_timestamp": NEW_YEAR_2017 + day * DAY,
            "gas_price": 50 if 100 <= day < 142 else 100,
        }
        for day in days
    ]
    change_points_df = detect_activity_change_points(
        make_transactions(spark, records), make_scams(spark, "scam")
    )
    change_date = to_utc_datetime(NEW_YEAR_2017 + 480 * DAY).date()
    assert collect_sorted_rows(change_points_df, "metric", "day", "direction") == [
        ("tx_count", change_date, "down")
    ]


def test_detects_sustained_level_shifts_and_ignores_spikes(spark):
    rng = Random(8)
    records = [
        {
            "block_timestamp": NEW_YEAR_2017 + day * DAY,
            "to_address": "scam" if tx_index == 0 else "shop",
            "value": int((COIN if day < 150 else 9 * COIN) * rng.uniform(0.7, 1.3)),
            "gas_price": int(
                (50 if day < 60 else 900 if 130 <= day < 137 else 20)
                * rng.uniform(8e8, 12e8)
            ),
        }
        for day in range(200)
        for tx_index in range(rng.randrange(4, 7) * (1 if day < 100 else 3))
    ]
    change_points_df = detect_activity_change_points(
        make_transactions(spark, records), make_scams(spark, "scam")
    )
    start_date = to_utc_datetime(NEW_YEAR_2017).date()
    assert collect_sorted_rows(change_points_df, "metric", "day", "direction") == [
        ("gas_price", start_date + timedelta(60), "down"),
        ("scam_takings", start_date + timedelta(150), "up"),
        ("tx_count", start_date + timedelta(100), "up"),
    ]


def test_detects_level_shift_across_gaps_and_ignores_steady_trend(spark):
    records = [
        {
            "block_timestamp": NEW_YEAR_2017 + week * 7 * DAY,
            "to_address": "scam",
            "value": int(100 * COIN * 1.03**week),
            "gas_price": 10**9 if week < 50 else 2 * 10**9,
        }
        for week in range(100)
    ]
    change_points_df = detect_activity_change_points(
        make_transactions(spark, records), make_scams(spark, "scam")
    )
    assert_same_rows(
        change_points_df.drop("score").collect(),
        [
            (
                "gas_price",
                to_utc_datetime(NEW_YEAR_2017 + 350 * DAY).date(),
                "up",
                1e9,
                2e9,
            )
        ],
    )
