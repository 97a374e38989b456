"""Check physical plans for performance problems that small inputs would not expose."""

from __future__ import annotations

import re

import pytest

from tallychain.queries import reports, usage
from tests.support import get_physical_plan

STANDARD_REPORTS = [
    reports.monthly_transaction_count,
    reports.monthly_average_value,
    reports.top_contracts_by_value,
    reports.monthly_gas_price,
    reports.monthly_contract_gas,
    reports.scam_value_by_month_category,
    reports.scam_value_by_id,
]


@pytest.fixture
def plan(spark, data_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "10000")
    return lambda query: get_physical_plan(query(session, str(data_dir / "sf0.1")))


@pytest.mark.parametrize("query", STANDARD_REPORTS)
def test_standard_reports_scan_and_split_once_inside_the_jvm(plan, query):
    plan_text = plan(query)
    assert plan_text.count("transaction_lines.parquet") == 1
    assert (
        plan_text.count("split(")
        == plan_text.count("FileScan")
        == plan_text.count("struct<line:string>")
    )
    assert (
        "Python" not in plan_text
        and "NestedLoop" not in plan_text
        and "Cartesian" not in plan_text
    )


def test_unused_measures_are_not_parsed(plan):
    assert "decimal" not in plan(reports.monthly_transaction_count)


@pytest.mark.parametrize(
    "query", [reports.top_contracts_by_value, reports.top_miners_by_size]
)
def test_top_k_reports_avoid_global_sort(plan, query):
    assert "TakeOrderedAndProject" in plan(query) and "rangepartitioning" not in plan(
        query
    )


def test_scam_reports_filter_transactions_before_any_shuffle(plan):
    above_scan = plan(reports.scam_value_by_id).partition("transaction_lines.parquet")[
        0
    ]
    assert re.search(
        r"BroadcastHashJoin.*LeftSemi", above_scan.rpartition("Exchange")[2]
    )


def test_gas_is_aggregated_by_recipient_before_contract_join(plan):
    below_join = plan(reports.monthly_contract_gas).partition("Join")[2]
    assert re.search(
        r"keys=\[to_address#\d+, month#\d+\].*partial_sum\(cast\(gas#", below_join
    )


def test_call_data_and_bytecode_are_not_shuffled(plan):
    for query in (usage.token_transfer_decode, usage.contract_clone_groups):
        assert not re.search(r"\b(input|bytecode)#", plan(query))
