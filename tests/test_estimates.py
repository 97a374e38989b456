"""Test approximate aggregations and sampling against exact results."""

from __future__ import annotations

import math

import pytest
from pyspark.sql.functions import col, lit, when

from tallychain import Ledger
from tallychain.plans import estimates
from tallychain.queries import tables, usage
from tests.support import collect_sorted_rows, run_typed_sql


@pytest.fixture(scope="module")
def archive(data_dir):
    return str(data_dir / "sf0.1")


def test_distinct_address_counts_are_within_five_percent(spark, archive):
    exact_rows = run_typed_sql(
        archive,
        """SELECT period, count(*), count(DISTINCT nullif(from_address, '')),
               count(DISTINCT nullif(to_address, ''))
           FROM (SELECT *, unnest([month, left(month, 4), 'all']) AS period FROM transactions)
           GROUP BY period""",
    )
    approx_rows = collect_sorted_rows(usage.approx_active_addresses(spark, archive))
    for approx_row, exact_row in zip(approx_rows, sorted(exact_rows), strict=True):
        assert approx_row[:2] == exact_row[:2]
        assert approx_row[2:] == pytest.approx(exact_row[2:], rel=0.05, abs=2)


def test_value_quantile_rank_error_is_within_half_a_percent(spark, archive):
    query = "SELECT month, list(value) FROM transactions WHERE value > 0 GROUP BY month"
    values_by_month = {
        month: sorted(amounts) for month, amounts in run_typed_sql(archive, query)
    }
    rows = usage.approx_value_quantiles(spark, archive).collect()
    assert len(rows) == len(values_by_month) * len(estimates.VALUE_PERCENTILES)
    for month, percentile, tx_count, estimate in rows:
        assert tx_count == len(values_by_month[month])
        low, high = (
            math.ceil((10 * percentile + offset) * tx_count / 1_000) - 1
            for offset in (-5, 5)
        )
        assert (
            float(values_by_month[month][low])
            <= estimate
            <= float(values_by_month[month][high])
        )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = col("id")
    address = (
        when(row_id % 3 == 0, "a third")
        .when(row_id % 300 < 5, "just over one percent")
        .when(row_id % 300 == 7, "a third of a percent")
        .otherwise(row_id.cast("string"))
    )
    transactions_df = spark.range(300_000).select(
        address.alias("to_address"), lit(0).alias("block_timestamp")
    )
    assert collect_sorted_rows(estimates.approx_heavy_recipients(transactions_df)) == [
        (1970, "a third", pytest.approx(100_000, abs=1_500), 300_000),
        (1970, "just over one percent", pytest.approx(3_000, abs=1_500), 300_000),
    ]


def test_stratified_sample_meets_quotas_and_is_weighted_unbiased_and_deterministic(
    spark, archive
):
    query = "SELECT month, count(*), count(*) FILTER (value = 0) FROM transactions GROUP BY 1"
    sample = collect_sorted_rows(usage.monthly_transaction_sample(spark, archive))
    expected_zeros = 0.0
    for month, tx_count, zero_count in run_typed_sql(archive, query):
        quota = min(tx_count, max(30, math.ceil(tx_count / 100)))
        assert [weight for _, m, _, _, weight in sample if m == month] == [
            tx_count / quota
        ] * quota
        expected_zeros += quota * zero_count / tx_count
    sampled_zeros = sum(value == 0 for _, _, _, value, _ in sample)
    assert abs(sampled_zeros - expected_zeros) <= 2.5 * math.sqrt(len(sample))
    assert len({line_id for line_id, *_ in sample}) == len(sample)
    repartitioned_df = Ledger(spark, archive).transactions.repartition(5, "hash")
    assert (
        collect_sorted_rows(estimates.monthly_transaction_sample(repartitioned_df))
        == sample
    )


def test_distinct_counts_per_field_are_within_five_percent(spark, archive):
    exact_rows = run_typed_sql(
        archive,
        "SELECT count(DISTINCT nullif(hash, '')), count(DISTINCT nullif(from_address, '')), "
        "count(DISTINCT nullif(to_address, '')) FROM transactions",
    )
    profile_df = tables.export_field_profile(spark, archive).filter(
        "source = 'transaction_lines'"
    )
    approx_counts = dict(
        collect_sorted_rows(profile_df, "position", "distinct_estimate")
    )
    assert (approx_counts[0], approx_counts[5], approx_counts[6]) == pytest.approx(
        exact_rows[0], rel=0.05
    )
