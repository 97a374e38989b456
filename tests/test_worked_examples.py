"""Tests for the most complex analyses against hand-calculated results. All data is synthetic."""

from __future__ import annotations

from collections import defaultdict, deque
from datetime import date
from random import Random

from tallychain.plans import (
    addresses,
    chain,
    mining,
    rankings,
    scam_flows,
    scam_tracker,
)
from tallychain.plans.holding import value_holding_times
from tallychain.plans.quality import export_field_profile
from tallychain.plans.wash_trading import wash_trade_round_trips
from tallychain.sources.layouts import CONTRACTS, SCAMS
from tallychain.sources.lines import parse_blocks, parse_contracts, parse_scams
from tallychain.sources.views import get_transfers_for_addresses
from tests.support import (
    DAY,
    NEW_YEAR_2017,
    assert_same_rows,
    to_utc_datetime,
    block_line,
    make_line_table,
    collect_sorted_rows,
    scam_line,
    make_scams,
    make_parquet_df,
    make_transactions,
    make_transfers,
)

START_TIMESTAMP = NEW_YEAR_2017
FETCHES_SCHEMA = (
    "fetch_id long, fetched_at timestamp_ntz, scam_id string, status string"
)


def create_blocks_df(spark, blocks):
    lines = [
        block_line(number=n, hash=block_hash, parent_hash=parent_hash)
        for n, block_hash, parent_hash in blocks
    ]
    return parse_blocks(make_line_table(spark, lines))


def create_scams_df(spark, scams):
    lines = [
        scam_line(scam_id=scam_id, address=address, url=url)
        for scam_id, address, url in scams
    ]
    return parse_scams(make_line_table(spark, lines))


def create_fetches_df(spark, fetches):
    rows = [
        (fetch_id, to_utc_datetime(START_TIMESTAMP + offset), scam_id, status)
        for fetch_id, offset, scam_id, status in fetches
    ]
    return make_parquet_df(spark, rows, FETCHES_SCHEMA)


def test_main_chain_tip_is_highest_block_with_ties_broken_by_lowest_hash(spark):
    blocks = [
        (1, "a", ""),
        (2, "b", "a"),
        (2, "c", "a"),
        (3, "e", "b"),
        (3, "d", "wrong"),
    ]
    blocks += [(3, "d", "c"), (5, "skips", "d"), ("", "unnumbered", "d")]
    assert collect_sorted_rows(
        chain.main_chain_selection(create_blocks_df(spark, blocks))
    ) == [
        ("a", 1, "a", "d", True),
        ("b", 2, "a", "d", False),
        ("c", 2, "a", "d", True),
        ("d", 3, "a", "d", True),
        ("e", 3, "a", "d", False),
        ("skips", 5, "skips", "skips", True),
    ]


def test_audit_reports_fork_and_broken_link_at_same_height_but_no_broken_link_across_gap(
    spark,
):
    blocks = [(1, "a", ""), (1, "a", ""), (2, "b", "a"), (2, "c", "A"), (2, "d", "")]
    blocks += [(3, "e", "c"), (7, "f", "unknown"), (9, "g", "f")]
    assert collect_sorted_rows(
        chain.chain_continuity_audit(create_blocks_df(spark, blocks))
    ) == [
        ("broken_link", 2, 2, 2),
        ("fork", 2, 2, 3),
        ("gap", 4, 6, 3),
        ("gap", 8, 8, 1),
    ]


def test_recurring_status_starts_new_period(spark):
    fetches = [
        (9, 0, "s", "Up"),
        (9, 0, "s", "Up"),
        (1, 1, "s", "Down"),
        (2, 1, "s", "Up"),
    ]
    fetches += [
        (3, 2, "s", "up"),
        (4, 2, "s", None),
        (5, 3, "s", "Up"),
        (6, 0, "t", None),
    ]
    assert collect_sorted_rows(
        scam_tracker.scam_status_history(create_fetches_df(spark, fetches))
    ) == [
        (
            "s",
            1,
            "Up",
            to_utc_datetime(START_TIMESTAMP),
            to_utc_datetime(START_TIMESTAMP + 2),
            2,
        ),
        (
            "s",
            2,
            "up",
            to_utc_datetime(START_TIMESTAMP + 2),
            to_utc_datetime(START_TIMESTAMP + 3),
            1,
        ),
        ("s", 3, "Up", to_utc_datetime(START_TIMESTAMP + 3), None, 1),
    ]


def test_payment_uses_latest_status_as_of_its_timestamp(spark):
    scams_df = create_scams_df(
        spark, [("s", "x", ""), ("s", "x", ""), ("unseen", "x", "")]
    )
    fetches = [(1, 10, "s", "Down"), (2, 10, "s", "Up"), (3, 15, "s", None)]
    fetches += [(4, 20.5, "s", "Down")]
    payments = [
        ("v", "x", value, offset)
        for value, offset in ((1, 9), (2, 10), (4, 20), (8, 21))
    ]
    result_df = scam_tracker.scam_payments_by_status(
        make_transfers(spark, payments), scams_df, create_fetches_df(spark, fetches)
    )
    assert_same_rows(
        result_df.drop("month").collect(),
        [(None, 5, 16.0, 2), ("Up", 2, 6.0, 1), ("Down", 1, 8.0, 1)],
    )


def test_half_revenue_threshold_is_inclusive_and_peak_day_tie_uses_earliest(spark):
    scams_df = create_scams_df(
        spark, [("s", "x", ""), ("s", "x", ""), ("s", "y", ""), ("t", "y", "")]
    )
    payments = [("v", "x", 2, 0), ("w", "x", 3, DAY - 1), ("v", "y", 5, DAY)]
    payments += [("u", "x", 0, 9 * DAY)]
    assert collect_sorted_rows(
        scam_flows.scam_lifetimes(make_transfers(spark, payments), scams_df)
    ) == [
        (
            "s",
            3,
            2,
            10.0,
            START_TIMESTAMP,
            START_TIMESTAMP + DAY,
            START_TIMESTAMP + DAY - 1,
            date(2017, 1, 1),
        ),
        (
            "t",
            1,
            1,
            5.0,
            START_TIMESTAMP + DAY,
            START_TIMESTAMP + DAY,
            START_TIMESTAMP + DAY,
            date(2017, 1, 2),
        ),
    ]


def test_campaigns_link_transitively_by_host_and_address_ignoring_blanks(spark):
    scams = [("9", "x", "HTTP://www.One.example/a"), ("10", "y", "one.example:80")]
    scams += [("8", "y", ""), ("1", "", ""), ("2", "", ""), ("3", "one.example", "")]
    payments_df = make_transfers(
        spark, [("v", "x", 1, 0), ("v", "y", 2, 0), ("v", "Y", 4, 0)]
    )
    assert collect_sorted_rows(
        scam_flows.scam_campaigns(payments_df, create_scams_df(spark, scams))
    ) == [
        ("1", "1", 1, 0, 0.0),
        ("10", "10", 3, 2, 3.0),
        ("2", "2", 1, 0, 0.0),
        ("3", "3", 1, 1, 0.0),
        ("8", "10", 3, 2, 3.0),
        ("9", "10", 3, 2, 3.0),
    ]


def test_mining_majority_requires_more_than_half_of_blocks(spark):
    blocks = [
        *((miner, START_TIMESTAMP - 1) for miner in "bbaa"),
        *((miner, START_TIMESTAMP) for miner in "ccd"),
    ]
    blocks += [("", START_TIMESTAMP), ("d", "never")]
    lines = [
        block_line(hash=n, miner=miner, block_time=block_time)
        for n, (miner, block_time) in enumerate(blocks)
    ]
    assert_same_rows(
        mining.mining_concentration(
            parse_blocks(make_line_table(spark, [*lines, lines[0]]))
        ).collect(),
        [("2016-12", 4, 2, "a", 0.5, 0.5, 2), ("2017-01", 3, 2, "c", 2 / 3, 5 / 9, 1)],
    )


def test_top_one_percent_recipient_count_rounds_up(spark):
    transfers = [
        ("v", "a", 1, -1),
        ("v", "b", 1, -1),
        ("v", "c", 1, -1),
        ("w", "c", 3, -1),
    ]
    transfers += [("v", f"r{n}", 7, 0) for n in range(101)] + [("c", "c", 9, 0)]
    assert_same_rows(
        addresses.recipient_value_concentration(
            make_transfers(spark, transfers)
        ).collect(),
        [("2016-12", 3, 6.0, 1 / 3, 2 / 3), ("2017-01", 101, 707.0, 0.0, 2 / 101)],
    )


def test_previous_rank_can_exceed_top_k_but_must_come_from_preceding_month(spark):
    payments = [
        ("a", 5, -1),
        ("b", 5, -1),
        ("c", 5, -1),
        ("unlisted", 99, -1),
        ("d", "", -1),
    ]
    payments += [("c", 3, 0), ("c", 3, 0), ("d", 3, 0), ("a", 1, 0), ("c", 0, 70)]
    transactions_df = make_transactions(
        spark,
        [
            {"to_address": to, "value": v, "block_timestamp": START_TIMESTAMP + d * DAY}
            for to, v, d in payments
        ],
    )
    contracts_df = parse_contracts(
        make_line_table(spark, [f"{address},,,,," for address in "abccd"])
    )
    assert collect_sorted_rows(
        rankings.monthly_top_contracts(transactions_df, contracts_df, k=2)
    ) == [
        ("2016-12", 1, "a", 5.0, 1 / 3, None),
        ("2016-12", 2, "b", 5.0, 1 / 3, None),
        ("2017-01", 1, "c", 6.0, 0.6, 3),
        ("2017-01", 2, "d", 3.0, 0.3, None),
        ("2017-03", 1, "c", 0.0, None, None),
    ]


def test_return_transfer_matches_multiple_transfers_within_one_week_inclusive(spark):
    transfers = [
        ("a", "b", 5, 0),
        ("a", "b", 5, 1),
        ("a", "b", 5, 2),
        ("b", "a", 5, 7 * DAY + 1),
    ]
    transfers += [("a", "b", 5, 7 * DAY + 1), ("b", "a", 6, 7 * DAY + 2)]
    result_df = wash_trade_round_trips(make_transfers(spark, transfers))
    assert collect_sorted_rows(result_df, "hash", "return_hash", "seconds_between") == [
        ("0x1", "0x3", 7 * DAY),
        ("0x2", "0x3", 7 * DAY - 1),
        ("0x3", "0x4", 0),
    ]


def test_address_filter_uses_latest_transaction_version(spark):
    versions = [
        ("off", "s", 1),
        ("off", "t", 1),
        ("on", "t", 2),
        ("on", "s", 2),
        ("", "s", 3),
    ]
    versions += [("void", "s", 4), ("void", "s", 0), ("more", "s", 5), ("more", "s", 6)]
    transactions_df = make_transactions(
        spark,
        [
            {"hash": h, "from_address": "v", "to_address": to, "value": v}
            for h, to, v in versions
        ],
    )
    result_df = get_transfers_for_addresses(
        transactions_df, make_scams(spark, "s", "s"), "to_address"
    )
    assert collect_sorted_rows(result_df, "hash", "value") == [("more", 6), ("on", 2)]


def test_fields_are_profiled_as_raw_bytes(spark):
    lines = ["é,a,,,,", "é,a,,,,", "e, a,,,,", "short", None]
    sources = {
        "contracts": (make_line_table(spark, lines), CONTRACTS),
        "blank": (make_line_table(spark, [",,,,,,,"]), SCAMS),
    }
    assert collect_sorted_rows(export_field_profile(sources)) == [
        *(("blank", position, 1, 1, 0, 0, None, 0) for position in range(8)),
        ("contracts", 0, 3, 0, 5, 2, 5 / 9, 2),
        ("contracts", 1, 3, 0, 4, 2, 4 / 9, 2),
        *(("contracts", position, 3, 3, 0, 0, 0.0, 0) for position in range(2, 6)),
    ]


def test_holding_times_match_fifo_reference_implementation(cluster):
    rng = Random(9)
    address_pool = ["hub"] * 6 + list("abcdefghijkl")
    address_pairs = [
        pair
        for _ in range(900)
        if len(set(pair := rng.choices(address_pool, k=2))) == 2
    ]
    transfers = [
        (*pair, rng.randint(1, 4) * (10**33 + 1), 7 * n)
        for n, pair in enumerate(address_pairs)
    ]
    lots, expected = defaultdict(deque), []
    for index, (sender, recipient, value, timestamp) in enumerate(transfers):
        unmatched_value, weighted_ages = value, []
        while unmatched_value and lots[sender]:
            lot_value, received_at = lots[sender].popleft()
            if lot_value > unmatched_value:
                lots[sender].appendleft((lot_value - unmatched_value, received_at))
            weighted_ages.append(
                min(lot_value, unmatched_value) * (timestamp - received_at)
            )
            unmatched_value -= min(lot_value, unmatched_value)
        mean_age = (
            sum(weighted_ages) / (value - unmatched_value) if weighted_ages else None
        )
        expected.append(
            (
                f"0x{index:x}",
                sender,
                value - unmatched_value,
                unmatched_value,
                len(weighted_ages),
                mean_age,
            )
        )
        lots[recipient].append((value, timestamp))
    assert_same_rows(
        value_holding_times(make_transfers(cluster, transfers)).collect(), expected
    )
