"""Tests for streaming job output between micro-batches and after failures. All data is synthetic."""

from __future__ import annotations

from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from tallychain.session import RECOMMENDED_SETTINGS
from tallychain.sources.inbox import Inbox
from tallychain.sources.ledger import LINE_TABLE_SCHEMA
from tallychain.streaming.activity import MonthlyActivity, TopContracts
from tallychain.streaming.block_match import BlockTransactionMatch
from tallychain.streaming.gas_windows import GasPriceWindows
from tallychain.streaming.ingest import TransactionIngest
from tallychain.streaming.scam_alerts import ScamAlerts, TakingsThresholds
from tallychain.streaming.sessions import SenderSessions
from tests.support import (
    COIN,
    DAY,
    NEW_YEAR_2017,
    to_utc_datetime,
    block_line,
    collect_sorted_rows,
    make_scams,
    transaction_line,
)

START_TIMESTAMP = NEW_YEAR_2017


class SequencedInbox:
    """An inbox wrapper that assigns sequential IDs to delivered lines."""

    def __init__(self, spark, path):
        self.inbox = Inbox(spark, str(path))
        self.stream = self.inbox.stream()
        self._line_ids = count(1)

    def deliver(self, seconds_after_start, *lines):
        rows = [
            (
                next(self._line_ids),
                to_utc_datetime(START_TIMESTAMP + seconds_after_start),
                line,
            )
            for line in lines
        ]
        df = self.inbox.spark.createDataFrame(rows, LINE_TABLE_SCHEMA).coalesce(1)
        self.inbox.deliver(df, f"from-{rows[0][0]}")


@pytest.fixture(scope="module")
def session(spark):
    """Return a session configured with the same state store as the CLI."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    for name, value in RECOMMENDED_SETTINGS.items():
        if ".streaming." in name:
            session.conf.set(name, value)
    return session


@pytest.fixture
def feed(session, tmp_path):
    return SequencedInbox(session, tmp_path / "transactions")


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "job")


def run_and_fail_after_write(job, table, monkeypatch, *streams):
    """Fail a micro-batch after it writes to ``table`` but before Spark commits it."""
    with monkeypatch.context() as patch:
        for method_name in ("append", "replace"):

            def write_then_fail(*args, write=getattr(table, method_name), **partitions):
                write(*args, **partitions)
                raise InterruptedError

            patch.setattr(table, method_name, write_then_fail)
        with pytest.raises(StreamingQueryException):
            job.run(*streams)


def test_monthly_state_is_correct_after_batch_replay(
    session, feed, folder, monkeypatch
):
    job = MonthlyActivity(session, folder)
    feed.deliver(0, transaction_line(value=2), "not a transaction")
    run_and_fail_after_write(job, job.months, monkeypatch, feed.stream)
    assert collect_sorted_rows(job.result()) == [("2017-01", 1, 2.0, 10.0)]
    feed.deliver(400 * DAY, transaction_line(value=4, gas_price=""))
    job.run(feed.stream)
    assert collect_sorted_rows(job.result()) == [("2017-01", 2, 3.0, 10.0)]


def test_running_job_processes_new_deliveries(session, feed, folder):
    job = MonthlyActivity(session, folder)
    (query,) = job.start(feed.stream, interval="100 milliseconds")
    try:
        for delivery_count in (1, 2):
            feed.deliver(delivery_count, transaction_line())
            query.processAllAvailable()
            assert collect_sorted_rows(job.result(), "tx_count") == [(delivery_count,)]
    finally:
        query.stop()


def test_resume_fails_when_tables_exist_without_checkpoints(session, feed, folder):
    job = MonthlyActivity(session, folder)
    job.months.replace(job.result(), "batch-0")
    with pytest.raises(ValueError, match="no checkpoints"):
        job.run(feed.stream)


def test_contract_is_ranked_once_its_record_arrives(session, feed, folder, tmp_path):
    job = TopContracts(session, folder)
    contract_feed = SequencedInbox(session, tmp_path / "contracts")
    feed.deliver(0, transaction_line(to_address="c", value=7))
    job.run(feed.stream, contract_feed.stream)
    assert collect_sorted_rows(job.result()) == []
    contract_feed.deliver(90 * DAY, "c,,,,,", "c,,,,,", "unpaid,,,,,")
    job.run(feed.stream, contract_feed.stream)
    assert collect_sorted_rows(job.result()) == [(1, "c", 7.0, 1)]


@pytest.mark.parametrize("last_written", ["quarantine", "transactions"])
def test_ingest_writes_first_record_per_hash_exactly_once(
    session, feed, folder, monkeypatch, last_written
):
    job = TransactionIngest(session, folder)
    feed.deliver(
        0, transaction_line(hash="a", value=1), transaction_line(hash=""), None
    )
    run_and_fail_after_write(job, getattr(job, last_written), monkeypatch, feed.stream)
    corrected_line = transaction_line(
        hash="a", value=2, block_timestamp=START_TIMESTAMP + 90 * DAY
    )
    feed.deliver(400 * DAY, corrected_line, transaction_line(hash="b", value=3))
    job.run(feed.stream)
    assert collect_sorted_rows(job.result(), "hash", "value") == [("a", 1), ("b", 3)]
    assert collect_sorted_rows(job.quarantine.read(), "line_id", "reason") == [
        (2, "no_hash"),
        (3, "blank"),
    ]


def test_duplicate_scam_payments_emit_one_alert(session, feed, folder, monkeypatch):
    job = ScamAlerts(session, folder, make_scams(session, "s", "s"))
    payment = transaction_line(hash="a", to_address="s")
    feed.deliver(0, payment, payment, transaction_line(hash="b", to_address="honest"))
    run_and_fail_after_write(job, job.alerts, monkeypatch, feed.stream)
    feed.deliver(400 * DAY, payment)
    job.run(feed.stream)
    assert collect_sorted_rows(job.result(), "hash", "scam_id", "line_id") == [
        ("a", "scam-s", 1)
    ]


@pytest.mark.parametrize("last_written", ["alerts", "takings"])
def test_cumulative_scam_revenue_recovers_after_failure(
    session, feed, folder, monkeypatch, last_written
):
    def make_payment(value):
        return transaction_line(to_address="s", value=value)

    job = TakingsThresholds(session, folder, make_scams(session, "s"))
    feed.deliver(0, make_payment(COIN - 1), make_payment(1))
    run_and_fail_after_write(job, getattr(job, last_written), monkeypatch, feed.stream)
    feed.deliver(
        DAY, make_payment(8 * COIN), make_payment(91 * COIN), make_payment(COIN)
    )
    job.run(feed.stream)
    assert collect_sorted_rows(job.result().drop("scam_id")) == [
        (1, 2, COIN),
        (10, 4, 100 * COIN),
        (100, 4, 100 * COIN),
    ]


def test_windows_still_update_after_future_dated_event(session, feed, folder):
    def make_line(offset_seconds, gas_price):
        return transaction_line(
            block_timestamp=START_TIMESTAMP + offset_seconds, gas_price=gas_price
        )

    job = GasPriceWindows(session, folder)
    feed.deliver(60, make_line(0, 10), make_line(900 * DAY, 70))
    job.run(feed.stream)
    feed.deliver(7 * DAY, make_line(0, 30), make_line(-1, 50))
    job.run(feed.stream)
    window_offsets = range(-2_700, 1, 900)
    assert collect_sorted_rows(job.result()) == [
        *((START_TIMESTAMP + offset, 2, 20.0, 30) for offset in window_offsets),
        *(
            (START_TIMESTAMP + 900 * DAY + offset, 1, 70.0, 70)
            for offset in window_offsets
        ),
    ]
    assert collect_sorted_rows(job.late_lines(), "line_id", "line") == [
        (4, make_line(-1, 50))
    ]


def test_block_join_matches_within_one_week_in_any_arrival_order(
    session, feed, folder, tmp_path, monkeypatch
):
    job = BlockTransactionMatch(session, folder)
    block_feed = SequencedInbox(session, tmp_path / "blocks")
    feed.deliver(
        0,
        *(
            transaction_line(block_hash=block_hash)
            for block_hash in ("", "in time", "too late")
        ),
    )
    run_and_fail_after_write(
        job, job.matches, monkeypatch, feed.stream, block_feed.stream
    )
    assert collect_sorted_rows(job.result(), "miner") == [(None,)] * 3

    block_feed.deliver(
        7 * DAY, block_line(hash="in time", miner="m"), block_line(hash="", miner="m")
    )
    block_feed.deliver(7 * DAY + 1, block_line(hash="too late", miner="m"))
    block_feed.deliver(400 * DAY, block_line(hash="far ahead", miner="m"))
    job.run(feed.stream, block_feed.stream)
    assert collect_sorted_rows(job.result(), "line_id", "miner") == [
        (1, None),
        (2, "m"),
        (3, None),
    ]

    feed.deliver(1, transaction_line(block_hash="too late"))
    block_feed.deliver(-7 * DAY, block_line(hash="in time", miner="n"))
    job.run(feed.stream, block_feed.stream)
    actual_rows = collect_sorted_rows(job.result(), "line_id", "miner")
    assert actual_rows == [(1, None), (2, "m"), (2, "n"), (3, None), (4, "m")]
    assert job.lines.read().filter("block_hash = ''").isEmpty()
    assert feed.inbox.read().count() == 4


def test_late_event_merges_sessions_and_expired_sessions_close(session, feed, folder):
    def make_line(offset_seconds):
        return transaction_line(
            from_address="a", block_timestamp=START_TIMESTAMP + offset_seconds
        )

    job = SenderSessions(session, folder)
    feed.deliver(DAY, make_line(0), make_line(3_600))
    job.run(feed.stream)
    assert job.result().count() == 2
    feed.deliver(7 * DAY + 1_800, make_line(1_800), make_line(1_799))
    feed.deliver(30 * DAY, make_line(30 * DAY))
    job.run(feed.stream)
    assert collect_sorted_rows(
        job.sessions.read(), "start_time", "end_time", "tx_count", "state"
    ) == [
        (START_TIMESTAMP, START_TIMESTAMP + 3_600, 3, "closed"),
        (START_TIMESTAMP + 30 * DAY, START_TIMESTAMP + 30 * DAY, 1, "open"),
    ]
