"""Run the standard reports on CSV exports and compare them with hand-calculated results."""

from __future__ import annotations

import json
from dataclasses import replace

import pytest

from tallychain.jobs import charts
from tallychain.jobs.reports import REPORTS, Exports, run_reports
from tallychain.plans.quality import InvalidMeasureError
from tallychain.plans.rankings import top_contracts_by_value
from tallychain.plans.scam_value import scam_value_by_id
from tests.support import DAY, assert_same_rows, collect_sorted_rows, transaction_line

# Synthetic data. The first two transactions span a UTC month boundary; the last three are invalid.
CSV_EXPORTS = {
    "transactions": """\
c0,c1,c2,c3,c4,c5,to_address,value,gas,gas_price,c10,block_timestamp,c12,c13,c14
t1,,,,,,0xaa,100000000000000000000,21000,10,,1483228799,,,
t2,,,,,,0xaa,300000000000000000000,50000,20,,1483228800,,,
t3,,,,,,0xbb,200000000000000000000,35000,30,,1483228801,,,
t4,,,,,,0xcc,400000000000000000000,21000,40,,1485907200,,,
t5,,,,,,,0,90000,50,,1485907201,,,
t6,,,,,,0xAA,500000000000000000000,21000,60,,1485907202,,,
t7,,,,,,0xaa,1,1,1,,1.5,,,
t8,,,,,,0xaa,1,1,1,,1485907200,,
t9,,,,,,0xaa,1,1,1,,1485907200,"x,y",,
""",
    "contracts": """\
address,c1,c2,c3,c4,c5
0xaa,,,,,
0xbb,,,,,
0xbb,,,,,
0xcc,,"s1,s2",,,
0xdd,,,,,
""",
    "blocks": """\
c0,c1,c2,c3,c4,c5,c6,c7,c8,miner,c10,c11,size,c13,c14,c15,c16,c17,c18
b1,,,,,,,,,0x02,,,1200,,,,,,
b2,,,,,,,,,0x01,,,500,,,,,,
b3,,,,,,,,,0x01,,,700,,,,,,
b4,,,,,,,,,0x03,,,100,,,,,,
b5,,,,,,,,,0x03,,,big,,,,,,
""",
    "scams": """\
id,c1,c2,c3,category,c5,address,c7
1,,,,Phishing,,0xaa,
1,,,,Phishing,,0xbb,
2,,,,Scamming,,0xaa,
3,,,,Fake ICO,,0xee,
4,"a,b",,,Phishing,,0xcc,
""",
}

EXPECTED_SUMMARY = [
    ("monthly_count", 3, 6.0),
    ("monthly_mean", 3, 6.5e20),
    ("top_contracts", 3, 8e20),
    ("top_miners", 3, 2_500.0),
    ("gas_price", 3, 210.0),
    ("contract_gas", 2, 141_000.0),
    ("scam_month_category", 4, 10.0),
    ("scam", 2, 10.0),
]


@pytest.fixture
def exports(tmp_path) -> Exports:
    for name, content in CSV_EXPORTS.items():
        (tmp_path / f"{name}.csv").write_text(content)
    return Exports(**{name: f"{tmp_path}/{name}.csv" for name in CSV_EXPORTS})


@pytest.fixture
def saved_by(cluster, exports, tmp_path):
    """Provide a function that runs a job and returns its JSON and text outputs by file name."""

    def run_job(job) -> dict:
        job(cluster, exports, f"{tmp_path}/out", "run")
        run_dir = tmp_path / "out" / "run"
        json_outputs = {
            file.name: json.loads(file.read_text()) for file in run_dir.glob("*.json")
        }
        return json_outputs | {
            file.name: file.read_text() for file in run_dir.glob("*.txt")
        }

    return run_job


def test_monthly_activity(saved_by):
    assert saved_by(charts.run_monthly_activity) == {
        "monthly_count.json": [["2016-12", 1], ["2017-01", 2], ["2017-02", 3]],
        "monthly_mean.json": [
            ["2016-12", 1e20],
            ["2017-01", 2.5e20],
            ["2017-02", 3e20],
        ],
    }


def test_duplicate_contract_is_ranked_twice(saved_by):
    duplicate = ["0xbb", [2e20, "contract"]]
    assert saved_by(charts.run_top_contracts) == {
        "top_contracts.json": [["0xaa", [4e20, "contract"]], duplicate, duplicate],
        "top_contracts.txt": "0xaa,4.0E20\n0xbb,2.0E20\n0xbb,2.0E20\n",
    }


def test_top_miners_breaks_ties_by_address(saved_by):
    expected = [["0x01", 1_200], ["0x02", 1_200], ["0x03", 100]]
    assert saved_by(charts.run_top_miners) == {"top_miners.json": expected}


def test_gas_trends(saved_by):
    assert saved_by(charts.run_gas_trends) == {
        "gas_price.json": [
            ["2016-12", [10, 1]],
            ["2017-01", [50, 2]],
            ["2017-02", [150, 3]],
        ],
        "contract_gas.json": [["2016-12", [21_000, 1]], ["2017-01", [120_000, 3]]],
    }


def test_address_in_two_scams_counts_for_both(saved_by):
    assert saved_by(charts.run_scam_value) == {
        "scam_month_category.json": [
            ["2016-12", ["Phishing", 1.0, 1]],
            ["2016-12", ["Scamming", 1.0, 1]],
            ["2017-01", ["Phishing", 5.0, 2]],
            ["2017-01", ["Scamming", 3.0, 1]],
        ],
        "scam.json": [["1", [6.0, 3]], ["2", [4.0, 2]]],
    }


def test_top_scam_by_value_with_custom_divisor(spark, exports):
    inputs = exports.read(spark, "transactions"), exports.read(spark, "scams")
    assert collect_sorted_rows(scam_value_by_id(*inputs, k=1, divisor=1e18)) == [
        ("1", 600.0, 3)
    ]


def test_ranking_is_exact_beyond_double_precision(spark, exports, tmp_path):
    payments = (("0xaa", 10**30), ("0xdd", 10**30 + 1))
    lines = [
        transaction_line(to_address=address, value=value) for address, value in payments
    ]
    (tmp_path / "transactions.csv").write_text("\n".join(lines))
    top_contracts = top_contracts_by_value(
        exports.read(spark, "transactions"), exports.read(spark, "contracts")
    )
    assert collect_sorted_rows(top_contracts, "rank", "address") == [
        (1, "0xdd"),
        (2, "0xaa"),
    ]


def test_contract_gas_report_does_not_overflow_on_non_contract_recipients(
    spark, exports, tmp_path
):
    lines = [transaction_line(to_address="account", gas=2**63 - 1)] * 2
    lines.append(transaction_line(to_address="0xaa", gas=5))
    (tmp_path / "transactions.csv").write_text("\n".join(lines))
    summary = run_reports(spark, exports, str(tmp_path), reports=["contract_gas"])
    assert collect_sorted_rows(summary) == [("contract_gas", 1, 5.0)]


def test_row_limit_applies_only_to_json_output(spark, exports, tmp_path):
    lines = [transaction_line(block_timestamp=i * 31 * DAY) for i in range(230)]
    (tmp_path / "transactions.csv").write_text("\n".join(lines))
    months = collect_sorted_rows(
        charts.run_monthly_activity(spark, exports, str(tmp_path), "run"), "month"
    )
    json_rows = json.loads((tmp_path / "run" / "monthly_count.json").read_text())
    assert len(months) == 230 and [(month,) for month, _ in json_rows] == months[:200]


def test_interrupted_run_resumes_with_missing_reports(
    spark, exports, tmp_path, monkeypatch
):
    def interrupt_build(*inputs):
        raise InterruptedError

    output_dir = tmp_path / "out"
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setitem(
            REPORTS, "gas_price", replace(REPORTS["gas_price"], build=interrupt_build)
        )
        run_reports(spark, exports, str(output_dir), "run", file_format="csv")
    completed_parts = set(output_dir.glob("run/csv/*/part-*"))
    assert {part.parent.name for part in completed_parts} == set(REPORTS) - {
        "gas_price"
    }

    required_exports = Exports(transactions=exports.transactions)
    resumed = run_reports(
        spark, required_exports, str(output_dir), "run", file_format="csv"
    )
    assert_same_rows(resumed.collect(), EXPECTED_SUMMARY)
    assert completed_parts < set(output_dir.glob("run/csv/*/part-*"))
    rerun = run_reports(spark, Exports(), str(output_dir), "run", file_format="csv")
    assert_same_rows(rerun.collect(), EXPECTED_SUMMARY)


def test_strict_mode_reports_invalid_line_and_writes_no_output(
    spark, exports, tmp_path
):
    output_dir = tmp_path / "out"
    reports = ["top_miners", "monthly_count"]
    assert (
        run_reports(
            spark, exports, str(output_dir), "clean", reports, strict=True
        ).count()
        == 2
    )

    (tmp_path / "transactions.csv").write_text(
        CSV_EXPORTS["transactions"] + transaction_line(gas="n/a")
    )
    with pytest.raises(
        InvalidMeasureError, match="line 11: cannot read gas from 'n/a'"
    ):
        run_reports(spark, exports, str(output_dir), "strict", reports, strict=True)
    assert not (output_dir / "strict").exists()
    lenient = run_reports(spark, exports, str(output_dir), "lenient", ["monthly_count"])
    assert collect_sorted_rows(lenient) == [("monthly_count", 3, 7.0)]


def test_invalid_arguments_fail_fast(spark, tmp_path):
    with pytest.raises(ValueError, match="choose reports"):
        run_reports(spark, Exports(), str(tmp_path), reports=["weekly_count"])
    with pytest.raises(ValueError, match="blocks export"):
        run_reports(spark, Exports(), str(tmp_path), reports=["top_miners"])
