"""Tests for staging and merge behavior not visible in the final output. All data is synthetic."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit, raise_error

from tallychain.jobs import merges, staging
from tallychain.jobs.scam_takings import ScamRevenueTables
from tallychain.plans.activity import monthly_transaction_count
from tallychain.sources.ledger import SCHEMAS
from tallychain.sources.lines import parse_transactions
from tallychain.sources.replay import split_into_batches
from tallychain.sources.views import filter_transfers, transfers
from tests.awkward_archive import generate_edge_case_tables
from tests.support import (
    DAY,
    NEW_YEAR_2017,
    to_utc_datetime,
    make_line_table,
    collect_sorted_rows,
    make_parquet_df,
    transaction_line,
)

EDGE_CASE_TABLES = generate_edge_case_tables()


def create_edge_case_df(spark, table_name):
    return make_parquet_df(spark, EDGE_CASE_TABLES[table_name], SCHEMAS[table_name])


@pytest.mark.parametrize(
    ("stage", "table"),
    [
        (staging.stage_transactions, "transaction_lines"),
        (staging.stage_blocks, "block_lines"),
        (staging.stage_scam_reports, "scam_lines"),
    ],
)
def test_each_line_is_staged_or_quarantined_exactly_once_across_reruns(
    spark, tmp_path, stage, table
):
    lines_df = create_edge_case_df(spark, table)
    stage(lines_df, str(tmp_path))
    staged = stage(lines_df, str(tmp_path))
    valid_rows = collect_sorted_rows(staged.rows(), "line_id")
    rejected_rows = collect_sorted_rows(staged.quarantine(), "line_id", "line")
    assert sorted(row[0] for row in valid_rows + rejected_rows) == [
        row[0] for row in EDGE_CASE_TABLES[table]
    ]
    assert rejected_rows and set(rejected_rows) <= {
        (row[0], row[-1]) for row in EDGE_CASE_TABLES[table]
    }


def test_rejected_contract_line_does_not_overwrite_valid_record(spark, tmp_path):
    lines = ["a,0x,,,,1", "a,0x,,,,2", "a,0x,,,,soon", "a,0x,,,,soon", None]
    staged = staging.stage_contract_catalog(
        make_line_table(spark, lines), str(tmp_path)
    )
    assert collect_sorted_rows(staged.rows(), "address", "block_number") == [("a", 2)]
    reasons = collect_sorted_rows(staged.quarantine(), "line_id", "reason")
    assert reasons == [(3, "bad_number"), (4, "bad_number"), (5, "blank")]


def test_reading_one_staged_month_prunes_other_partitions(spark, tmp_path):
    lines = [
        transaction_line(block_timestamp=NEW_YEAR_2017 + seconds)
        for seconds in (-1, 0, 1)
    ]
    staged = staging.stage_transactions(make_line_table(spark, lines), str(tmp_path))
    january_df = staged.rows(month={"2017-01"})
    assert all("month=2017-01" in file for file in january_df.inputFiles())
    assert collect_sorted_rows(monthly_transaction_count(january_df)) == [
        ("2017-01", 2)
    ]


@pytest.mark.parametrize(
    ("merge", "table", "column"),
    [
        (merges.upsert_transactions, "transaction_lines", "loaded_at"),
        (merges.refresh_monthly_totals, "transaction_lines", "line_id"),
        (merges.merge_scam_registry, "scam_feed", "fetch_id"),
    ],
)
def test_merges_are_order_independent_atomic_and_idempotent(
    spark, tmp_path, merge, table, column
):
    source_df = create_edge_case_df(spark, table)
    batches = dict(reversed(split_into_batches(source_df, column).items()))
    first_id, second_id, _ = batches
    output_path = f"{tmp_path}/in_batches"

    rows_after_first_batch = collect_sorted_rows(
        merge(spark, {first_id: batches[first_id]}, output_path)
    )
    with pytest.raises(PySparkException):
        merge(
            spark,
            batches
            | {second_id: source_df.filter(raise_error(lit("stopped")).isNull())},
            output_path,
        )
    assert collect_sorted_rows(merge(spark, {}, output_path)) == rows_after_first_batch

    single_batch_df = merge(spark, {"all": source_df}, f"{tmp_path}/at_once")
    assert collect_sorted_rows(
        merge(spark, batches, output_path)
    ) == collect_sorted_rows(single_batch_df)


def test_upsert_moves_corrected_row_to_new_month_without_rewriting_files(
    spark, tmp_path
):
    def make_line(tx_hash, day):
        return transaction_line(hash=tx_hash, block_timestamp=NEW_YEAR_2017 + day * DAY)

    batches = {
        "first": make_line_table(
            spark, [(10, make_line("moved", 0)), (10, make_line("still", 70))]
        )
    }
    files_before = set(
        merges.upsert_transactions(spark, batches, str(tmp_path)).inputFiles()
    )
    batches["second"] = make_line_table(spark, [(20, make_line("moved", 40))])
    merged_df = merges.upsert_transactions(spark, batches, str(tmp_path))
    assert collect_sorted_rows(
        merged_df, "hash", "month", "first_loaded_at", "loaded_at"
    ) == [
        ("moved", "2017-02", to_utc_datetime(10), to_utc_datetime(20)),
        ("still", "2017-03", to_utc_datetime(10), to_utc_datetime(10)),
    ]
    assert files_before < set(merged_df.inputFiles())
    assert merges.transaction_table(spark, str(tmp_path)).versions().count() == 3


def test_transfers_from_merged_table_match_transfers_from_raw_lines(spark, tmp_path):
    lines_df = create_edge_case_df(spark, "transaction_lines")
    merges.upsert_transactions(spark, {"all": lines_df}, str(tmp_path))
    expected_df = transfers(parse_transactions(lines_df)).drop("input")
    actual_df = filter_transfers(merges.transaction_table(spark, str(tmp_path)).read())
    assert collect_sorted_rows(actual_df, *expected_df.columns) == collect_sorted_rows(
        expected_df
    )


def test_scam_revenue_reflects_registry_updates_and_corrections_after_failure(
    spark, tmp_path, monkeypatch
):
    def make_tx_batch(loaded_at, recipient, value):
        address_fields = {"from_address": "v", "to_address": recipient}
        line = transaction_line(hash="h", value=value * 10**20, **address_fields)
        return make_line_table(spark, [(loaded_at, line)]), str(loaded_at)

    def make_fetch_batch(fetched_at, addresses):
        schema = "fetch_id long, fetched_at timestamp_ntz, scam_id string, addresses array<string>"
        return make_parquet_df(
            spark, [(fetched_at, to_utc_datetime(fetched_at), "s", addresses)], schema
        ), str(fetched_at)

    def fail_write(*_):
        raise InterruptedError

    revenue_tables = ScamRevenueTables(spark, str(tmp_path))
    revenue_tables.add_transactions(*make_tx_batch(1, "x", 1))
    assert collect_sorted_rows(revenue_tables.read()) == []
    revenue_tables.add_fetches(*make_fetch_batch(2, ["x", "x", None]))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(revenue_tables.receipts, "append", fail_write)
        revenue_tables.add_transactions(*make_tx_batch(3, "y", 3))
    assert collect_sorted_rows(revenue_tables.read()) == [("s", "2017-01", 1, 1.0)]

    for batch in (
        make_tx_batch(5, "x", 5),
        make_tx_batch(3, "y", 3),
        make_tx_batch(4, "x", 4),
        make_tx_batch(5, "x", 5),
    ):
        revenue_tables.add_transactions(*batch)
        assert collect_sorted_rows(revenue_tables.read()) == [("s", "2017-01", 1, 5.0)]
    revenue_tables.add_fetches(*make_fetch_batch(9, None))
    assert revenue_tables.read().count() == 1
    revenue_tables.add_fetches(*make_fetch_batch(8, []))
    assert collect_sorted_rows(revenue_tables.read()) == []
