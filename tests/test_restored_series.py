"""File round-trip tests for archived series, using synthetic and deliberately malformed data."""

from __future__ import annotations

from datetime import date
from pathlib import Path
from uuid import uuid4

import pytest

from tallychain.jobs.series import load_monthly_series
from tallychain.queries import reports
from tallychain.sources import replay
from tallychain.sources.ledger import SCHEMAS
from tallychain.storage.location import Location
from tests.support import to_utc_datetime, collect_sorted_rows

FILE_IDS = range(-700, 1_400, 7)
JANUARY = date(2017, 1, 1)


@pytest.fixture(scope="module")
def series_archive(spark, tmp_path_factory) -> str:
    """Build an archive of files whose January count equals their ID, plus three malformed files."""
    rows = [
        (n, f"run{n}", to_utc_datetime(1_000 + n), "count", f'[\n["2017-01", {n}]]')
        for n in FILE_IDS
    ]
    rows += [
        (n, "broken", to_utc_datetime(0), "count", body)
        for n, body in enumerate([None, "", "[["], 1)
    ]
    archive_dir = tmp_path_factory.mktemp("series")
    files_df = spark.createDataFrame(rows, SCHEMAS["report_files"])
    files_df.coalesce(2).write.parquet(f"{archive_dir}/report_files.parquet")
    return str(archive_dir)


@pytest.mark.parametrize("mounted", [True, False])
def test_restores_one_file_per_series_in_shared_directories(
    spark, series_archive, monkeypatch, mounted
):
    files = []

    def load_spy(session, paths):
        files.extend(file for path in paths for file in Path(path).rglob("*.txt"))
        return load_monthly_series(session, paths)

    monkeypatch.setattr(reports, "load_monthly_series", load_spy)
    if not mounted:
        monkeypatch.setattr(Location, "mounted_path", None)
    result = reports.monthly_series_job(spark, series_archive)
    assert collect_sorted_rows(result) == [
        (n, 1, f"run{n}", "count", JANUARY, n, None) for n in FILE_IDS
    ]
    assert len(files) == len(FILE_IDS) + 3
    assert len({file.parent for file in files}) <= 8


def run_query_with_task_count(spark, query, archive: str) -> tuple[list[tuple], int]:
    """Run a query and return its sorted rows and the number of completed Spark tasks."""
    sc, job_group = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        rows = collect_sorted_rows(query(spark, archive))
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = map(
        tracker.getStageInfo, {stage for job in jobs for stage in job.stageIds}
    )
    return rows, sum(stage.numCompletedTasks for stage in stages if stage)


def test_revisions_use_far_fewer_tasks_than_files(spark, series_archive):
    rows, task_count = run_query_with_task_count(
        spark, reports.saved_series_revisions, series_archive
    )
    assert rows == [
        (n, JANUARY, n - 7, f"run{n}", "count", "revised", n - 7, n)
        for n in FILE_IDS[1:]
    ]
    assert 0 < task_count < len(FILE_IDS) / 2


def test_previews_use_far_fewer_tasks_than_files(spark, series_archive):
    rows, task_count = run_query_with_task_count(
        spark, reports.monthly_series_preview, series_archive
    )
    assert rows == [
        (n, preview, 1, "count", JANUARY, n, None, 1)
        for n in FILE_IDS
        for preview in ("saved", "sorted")
    ]
    assert 0 < task_count < len(FILE_IDS) / 2


def test_large_archive_is_fully_reloaded_in_small_batches(
    spark, series_archive, monkeypatch
):
    batches, on_disk_batch_counts = [], []

    def load_spy(session, paths):
        batches.append([file for path in paths for file in Path(path).rglob("*.txt")])
        on_disk_batch_counts.append(
            sum(any(map(Path.exists, files)) for files in batches)
        )
        return load_monthly_series(session, paths)

    monkeypatch.setattr(reports, "load_monthly_series", load_spy)
    monkeypatch.setattr(replay, "_FILES_PER_LOT", 70, raising=False)
    assert collect_sorted_rows(
        reports.monthly_series_preview(spark, series_archive)
    ) == [
        (n, preview, 1, "count", JANUARY, n, None, 1)
        for n in FILE_IDS
        for preview in ("saved", "sorted")
    ]
    assert sum(map(len, batches)) == len(FILE_IDS) + 3
    assert max(map(len, batches)) < 100
    assert max(on_disk_batch_counts) <= 3 < len(batches)


def test_revisions_are_detected_across_batches(spark, series_archive, monkeypatch):
    monkeypatch.setattr(replay, "_FILES_PER_LOT", 200)
    assert collect_sorted_rows(
        reports.saved_series_revisions(spark, series_archive)
    ) == [
        (n, JANUARY, n - 7, f"run{n}", "count", "revised", n - 7, n)
        for n in FILE_IDS[1:]
    ]
