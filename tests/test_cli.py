from __future__ import annotations

import json

import pytest

from tallychain.cli import main
from tests.support import scam_line, transaction_line


@pytest.fixture
def run(spark, capsys, tmp_path):
    """Provide a CLI runner that expands ``{tmp}`` to ``tmp_path`` and returns captured output."""

    def run_command(command: str, exit_code: int = 0) -> str:
        assert (
            main([arg.format(tmp=tmp_path) for arg in command.split()], spark)
            == exit_code
        )
        return "".join(capsys.readouterr())

    transaction = transaction_line(
        hash="0x1", from_address="a", to_address="s", value=5
    )
    (tmp_path / "transactions.csv").write_text(
        f"header\n{transaction}\n{transaction}\n"
    )
    (tmp_path / "scams.csv").write_text(scam_line(scam_id="17", address="s"))
    return run_command


def test_list_prints_query_descriptions(run):
    assert "Transactions per month." in run("list")


def test_builds_and_previews_series_from_csv_export(run):
    output_args = "--output {tmp}/out --run-id first"
    run(f"chart monthly-activity --transactions {{tmp}}/transactions.csv {output_args}")
    assert "2017-01-01" in run("series count {tmp}/out/first/monthly_count.json")
    assert "monthly_mean" in run(f"reports --only monthly_mean {output_args}")


def test_chart_reports_missing_export(run):
    assert "need the blocks export" in run(
        "chart top-miners --output {tmp}/out", exit_code=1
    )


def test_stream_rejects_single_file_table(run, data_dir):
    command = f"stream sessions --archive {data_dir}/sf0.001 --output {{tmp}}/sessions"
    assert "not a folder of deliveries" in run(command, exit_code=1)


def test_query_stage_merge_and_stream_read_from_archive(run, tmp_path):
    def run_with_archive(command: str) -> str:
        return run(command + " --archive {tmp}/archive")

    assert "3 lines" in run_with_archive(
        "archive transaction_lines {tmp}/transactions.csv --delivery one"
    )
    run_with_archive("archive scam_lines {tmp}/scams.csv --delivery one")
    run_with_archive(
        "query monthly_transaction_count --output {tmp}/out --run-id r --format json"
    )
    (part_file,) = tmp_path.glob("out/r/json/monthly_transaction_count/part-*")
    assert json.loads(part_file.read_text()) == {"month": "2017-01", "tx_count": 2}
    assert "field_count" in run_with_archive(
        "stage transaction_lines --output {tmp}/staged"
    )
    assert "1 rows" in run_with_archive("merge transactions --output {tmp}/current")
    assert "|17" in run_with_archive("stream scam-alerts --output {tmp}/alerts")
