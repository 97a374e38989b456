"""Tests for community detection and taint propagation, which have no SQL cross-check."""

from __future__ import annotations
from itertools import pairwise
from random import Random

import pytest
from tallychain.graph import taint as taint_rule
from tallychain.plans.tracing import scam_taint_shares
from tallychain.storage import scratch
from tests.support import COIN, DAY, collect_sorted_rows, make_scams, make_transfers


class TestTaint:
    def test_taint_propagates_proportionally_and_only_forward_in_time(self, spark):
        edges = [
            ("clean", "mixer", 40, 0),
            ("mixer", "before", 10, DAY),
            ("scam", "mixer", 10, 2 * DAY),
        ]
        edges += [("mixer", "after", 20, 3 * DAY), ("after", "overdrawn", 50, 4 * DAY)]
        result = scam_taint_shares(
            make_transfers(spark, edges), make_scams(spark, "scam")
        )
        by_address = {
            row.address: (row.taint_share, row.tainted_balance)
            for row in result.collect()
        }
        assert by_address == {
            "clean": (0, 0),
            "before": (0, 0),
            "scam": (1, 0),
            "mixer": pytest.approx((0.2, 5)),
            "after": pytest.approx((0.25, 0)),
            "overdrawn": pytest.approx((0.1, 5)),
        }

    def test_converges_and_conserves_taint_for_small_amounts_long_chains_and_cycles(
        self, spark
    ):
        path = ["small", *"abcd"]
        chain = ["small", *(f"hop{n}" for n in range(40))]
        edges = [("large", "sink", 1_000 * COIN, 0)]
        edges += [
            (*pair, 5 * COIN, day * DAY) for day, pair in enumerate(pairwise(path))
        ]
        edges += [(*pair, 1, second) for second, pair in enumerate(pairwise(chain))]
        edges += [("small", "x", COIN, 0), ("clean", "x", 999 * COIN, 1)]
        edges += [
            (*pair, 1_000 * COIN, time)
            for time, pair in enumerate(pairwise("xyxyxy"), 2)
        ]
        result = scam_taint_shares(
            make_transfers(spark, edges), make_scams(spark, "large", "small")
        )
        rows = {row.address: row for row in result.collect()}
        assert all(
            rows[address].taint_share == pytest.approx(1) for address in path + chain
        )
        assert rows["y"].taint_share == pytest.approx(0.001)
        tainted_balances = {
            address: row.tainted_balance
            for address, row in rows.items()
            if row.tainted_balance
        }
        assert tainted_balances == pytest.approx(
            {"sink": 1_000 * COIN, "d": 5 * COIN, "hop39": 1, "y": COIN}
        )

    @pytest.mark.parametrize("settings", ["spark", "cluster"])
    def test_matches_sequential_simulation(self, request, settings):
        session = request.getfixturevalue(settings)
        rng = Random(6)
        address_count = 6
        edges = [
            (
                *sorted(rng.sample(range(address_count), 2)),
                10 ** rng.randrange(1, 25),
                second,
            )
            for second in range(750)
        ]
        # Address 6 forwards nearly everything it receives, so its taint is diluted over many epochs.
        for i in range(40):
            edges += [
                (i % 3, 6, 10**24 + 1, 1_000 + 2 * i),
                (6, 5, 10**24, 1_001 + 2 * i),
            ]
        balance, share, tainted_value = ([0] * (address_count + 1) for _ in range(3))
        for sender, recipient, value, _ in edges:
            funded_value = min(value, balance[sender])
            transferred_taint = value if sender == 1 else funded_value * share[sender]
            tainted_balance = balance[recipient] * share[recipient] + transferred_taint
            balance[sender] -= funded_value
            balance[recipient] += value
            share[recipient] = (
                1 if recipient == 1 else tainted_balance / balance[recipient]
            )
            tainted_value[recipient] += transferred_taint

        result = scam_taint_shares(
            make_transfers(session, edges), make_scams(session, "1")
        )
        for address, *taint in collect_sorted_rows(
            result, "address", "tainted_value", "tainted_balance"
        ):
            idx = int(address)
            assert taint == pytest.approx(
                [tainted_value[idx], balance[idx] * share[idx]], rel=1e-6
            )
        assert result.count() == address_count + 1

    def test_transfers_are_not_rematerialized_per_hop(self, spark, monkeypatch):
        # Taint enters at every node, so each hop updates all transfers out of the last node.
        chain = [f"hop{n}" for n in range(20)]
        payment_count = 400
        edges = [("scam", address, payment_count, 0) for address in chain]
        edges += [
            (*pair, payment_count * n, n) for n, pair in enumerate(pairwise(chain), 1)
        ]
        edges += [
            (chain[-1], f"payee{n % 4}", len(chain), DAY + n)
            for n in range(payment_count)
        ]
        transfers = make_transfers(spark, edges)
        scams = make_scams(spark, "scam")
        row_counts, original_write = [], scratch._write

        def write_spy(df, directory):
            written_df = original_write(df, directory)
            row_counts.append(written_df.count())
            return written_df

        monkeypatch.setattr(scratch, "_write", write_spy)
        result = scam_taint_shares(transfers, scams).filter("tainted_balance > 0")
        tainted_balances = dict(
            collect_sorted_rows(result, "address", "tainted_balance")
        )
        assert tainted_balances == pytest.approx({f"payee{n}": 2_000 for n in range(4)})
        assert sum(row_counts) < 6 * len(edges)

    def test_taint_propagates_across_history_segments(self, spark, monkeypatch):
        monkeypatch.setattr(taint_rule, "_LEAST_STRETCH", 1)
        edges = [("scam", "exchange", 100, 0), ("clean", "exchange", 300, 1)]
        edges += [("exchange", f"payee{n}", 10, 2 + n) for n in range(20)]
        result = scam_taint_shares(
            make_transfers(spark, edges), make_scams(spark, "scam")
        )
        tainted_balances = dict(
            collect_sorted_rows(
                result.filter("tainted_balance > 0"), "address", "tainted_balance"
            )
        )
        assert tainted_balances == pytest.approx(
            {"exchange": 50} | {f"payee{n}": 2.5 for n in range(20)}
        )

    def test_breaks_timestamp_ties_by_hash(self, spark):
        edges = [("clean", "mixer", 10, 0), ("mixer", "before", 10, 0)]
        edges += [("scam", "mixer", 10, 0), ("mixer", "after", 10, 0)]
        reversed_transfers = make_transfers(spark, edges).orderBy(
            "hash", ascending=False
        )
        result = scam_taint_shares(reversed_transfers, make_scams(spark, "scam"))
        assert collect_sorted_rows(result.filter("tainted_balance > 0"), "address") == [
            ("after",)
        ]
