"""Tests for source readers and parsers. All lines are synthetic, some deliberately malformed."""

from __future__ import annotations

import gzip
import os
from datetime import date

from tallychain.jobs.archiving import archive_export
from tallychain.jobs.series import load_monthly_series
from tallychain.plans import series
from tallychain.sources.catalog import classify_contract_lines, contract_catalog
from tallychain.sources.layouts import TRANSACTIONS
from tallychain.sources.ledger import Ledger
from tallychain.sources.lines import classify_lines, parse_transactions, scan_lines
from tallychain.sources.numbered import scan_numbered_lines
from tallychain.sources.saved_series import scan_saved_series, explode_series_points
from tallychain.sources.views import transfers
from tests.support import (
    to_utc_datetime,
    make_line_table,
    get_physical_plan,
    collect_sorted_rows,
    transaction_line,
)


def test_lines_are_classified_by_first_matching_rule(spark):
    valid_line = transaction_line()
    lines = [
        None,
        "",
        valid_line + ",",
        transaction_line(block_timestamp="1.5"),
        valid_line,
    ]
    classified = classify_lines(make_line_table(spark, lines), TRANSACTIONS)
    outcomes = [
        outcome for _, outcome in collect_sorted_rows(classified, "line_id", "outcome")
    ]
    assert outcomes == ["blank", "blank", "field_count", "bad_number", "valid"]


def test_unparseable_measures_are_null_and_strings_are_preserved(spark):
    line = transaction_line(to_address=" 0xAb", value="nan", gas="5.0")
    parsed = parse_transactions(make_line_table(spark, [line]))
    assert collect_sorted_rows(parsed, "hash", "to_address", "value", "gas") == [
        ("", " 0xAb", None, None)
    ]


def test_zero_value_correction_removes_transfer(spark):
    def make_line(tx_hash, value):
        return transaction_line(
            hash=tx_hash, from_address="a", to_address="b", value=value
        )

    lines = [(20, make_line("withdrawn", 0)), (10, make_line("withdrawn", 5))]
    lines += [(10, make_line("raised", 1)), (10, make_line("raised", 2))]
    latest_transfers = transfers(parse_transactions(make_line_table(spark, lines)))
    assert collect_sorted_rows(latest_transfers, "hash", "value") == [("raised", 2)]


def test_catalog_parses_quoted_fields(spark):
    lines = [
        'a,0x60,"s2,s1,,s2",True,,7',
        '"b""",0x,s1,,false," 8"',
        "c," + "f" * 200_000 + ',"' + "s," * 20_000 + '",,,9',
        'd,0x,"s1"x,,,1',
        'e,0x,s"1,,,1',
        "f,0x,s1,s2,,,1",
        '"",0x,,,,1',
        "g,0x,,,,soon",
    ]
    lines_df = make_line_table(spark, lines)
    assert collect_sorted_rows(
        contract_catalog(lines_df).drop("line_id", "code_hash")
    ) == [
        ("a", 7, 4, ["s1", "s2"], True, None, True),
        ('b"', 8, 2, ["s1"], None, False, False),
        ("c", 9, 200_000, ["s"], None, None, True),
    ]
    outcomes = [
        outcome
        for _, outcome in collect_sorted_rows(
            classify_contract_lines(lines_df), "line_id", "outcome"
        )
    ]
    assert outcomes[3:] == [
        "bad_quoting",
        "bad_quoting",
        "field_count",
        "no_address",
        "bad_number",
    ]


def test_scan_lines_supports_gzip_and_crlf(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(b"one\r\ntwo\r\n")
    (tmp_path / "b.csv.gz").write_bytes(gzip.compress(b"three\n"))
    assert collect_sorted_rows(scan_lines(spark, str(tmp_path))) == [
        ("one",),
        ("three",),
        ("two",),
    ]


def test_line_numbers_are_consecutive_across_splits_and_files(cluster, tmp_path):
    session = cluster.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1k")
    session.conf.set("spark.sql.files.openCostInBytes", "1")
    session.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    files = [("z.csv", 100, range(1, 901)), ("a.csv", 200, range(901, 1_300))]
    for name, mtime, numbers in files:
        (tmp_path / name).write_text("".join(f"{number}\n" for number in numbers))
        os.utime(tmp_path / name, (mtime, mtime))
    assert collect_sorted_rows(scan_numbered_lines(session, str(tmp_path))) == [
        (number, to_utc_datetime(100 if number <= 900 else 200), str(number))
        for number in range(1, 1_300)
    ]


def test_archiving_continues_line_ids_and_is_idempotent_per_delivery(spark, tmp_path):
    export = tmp_path / "export.csv"
    archive = str(tmp_path / "archive")
    for delivery_id, content in (
        ("monday", "a\nb\n"),
        ("tuesday", "c\n"),
        ("monday", "again\n"),
    ):
        export.write_text(content)
        archive_export(spark, str(export), archive, "scam_lines", delivery_id)
    assert collect_sorted_rows(Ledger(spark, archive).table("scam_lines")) == [
        (1, "a"),
        (2, "b"),
        (3, "c"),
    ]


def test_saved_series_load_in_order_and_skip_malformed_data(spark, tmp_path):
    points_json = ",".join(f'["{year}-01", {year}]' for year in range(2_060, 2_000, -1))
    files = {
        "one/monthly_count.json": '[["2017-02", 3], ["2016-12", "1"],\n["2017-01", 2.0]]',
        "one/monthly_mean.json": '[["2017-02", 3e+20], ["2017-13", 1], ["2017-01", 2.5]]',
        "cut/monthly_count.json": '[["2017-02", 3], ["20',
        "long/monthly_count.json": f"[{points_json}]",
        "long/top_miners.json": '[["2017-02", 3]]',
    }
    for name, body in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(body)
    series_df = scan_saved_series(spark, str(tmp_path))

    counts = series.monthly_count_series(series_df).collect()
    assert [row.tx_count for row in counts] == [*range(2_001, 2_061), 1, 3]
    means = series.monthly_average_series(series_df).collect()
    assert [(row.run_id, row.month_start, row.avg_value) for row in means] == [
        ("one", date(2017, 1, 1), 2.5),
        ("one", date(2017, 2, 1), 3e20),
    ]
    preview_df = series.previews(series_df.filter("run_id = 'long'")).filter(
        "preview = 'sorted'"
    )
    assert [row.tx_count for row in preview_df.collect()] == list(range(2_001, 2_051))


def test_scan_saved_series_accepts_any_file_name(spark, tmp_path):
    (tmp_path / "averages.csv").write_text('[["2017-02", 3e+20], ["2016-12", 1e+20]]')
    points = explode_series_points(
        scan_saved_series(spark, f"{tmp_path}/*.csv", "mean")
    )
    assert collect_sorted_rows(points, "position", "avg_value") == [
        (1, 1e20),
        (2, 3e20),
    ]


def test_only_compressed_series_use_slow_text_reader(spark, tmp_path):
    bodies = {
        "plain.gz.txt": '[["2017-01", 1],\r\n["März", 2]]\n',
        "marked": "\ufeff[]",
    }
    for name, body in bodies.items():
        (tmp_path / name).write_bytes(body.encode())

    def read_and_count_text_scans() -> tuple[dict[str, str], int]:
        series_df = scan_saved_series(spark, str(tmp_path), "count")
        rows = series_df.collect()
        assert len(rows) == len(bodies)
        actual_bodies = {os.path.basename(row.path): row.body for row in rows}
        return actual_bodies, get_physical_plan(series_df).count("FileScan text")

    assert read_and_count_text_scans() == (bodies, 0)
    bodies["packed.gz"] = '[["2017-02", 3]]'
    (tmp_path / "packed.gz").write_bytes(gzip.compress(bodies["packed.gz"].encode()))
    assert read_and_count_text_scans() == (bodies, 1)


def test_files_with_any_name_are_fully_loaded_and_previewed_separately(spark, tmp_path):
    points_json = ",".join(f'["{year}-01", {year}]' for year in range(2_060, 2_000, -1))
    kind_by_path = {f"{tmp_path}/totals.csv": "count", f"{tmp_path}/averages": "mean"}
    for path in kind_by_path:
        (tmp_path / path).write_text(f'[["no month", 1], {points_json}]')
    loaded_series = load_monthly_series(spark, kind_by_path)
    assert [row.month_start.year for row in loaded_series.whole().collect()] == [
        *range(2_001, 2_061)
    ] * 2
    columns = "series", "preview", "position", "month_start", "series_length"
    assert collect_sorted_rows(loaded_series.previews(), *columns) == [
        (kind, preview, position, date(year, 1, 1), 60)
        for kind in ("count", "mean")
        for preview, years in (
            ("saved", range(2_060, 2_055, -1)),
            ("sorted", range(2_001, 2_051)),
        )
        for position, year in enumerate(years, 1)
    ]


def test_revisions_are_ordered_by_mtime_and_skip_malformed_files(spark, tmp_path):
    bodies = {
        "z": '[["2017-01", 1], ["2017-02", 2], ["2017-03", 3]]',
        "cut": '[["2017-01", 9], ["20',
        "b": '[["2017-02", 7], ["2017-04", 4], ["2017-03", 5], ["2017-02", "2"]]',
        "same": '[["2017-02", 2], ["2017-03", 5], ["2017-04", 4]]',
    }
    for mtime, (name, body) in enumerate(bodies.items(), 1):
        (tmp_path / name).write_text(body)
        os.utime(tmp_path / name, (mtime, mtime))
    changes = load_monthly_series(spark, {str(tmp_path): "count"}).revisions()
    assert collect_sorted_rows(
        changes, "month_start", "change", "old_value", "new_value"
    ) == [
        (date(2017, 1, 1), "dropped", 1.0, None),
        (date(2017, 3, 1), "revised", 3.0, 5.0),
        (date(2017, 4, 1), "added", None, 4.0),
    ]
