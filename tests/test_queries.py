"""Run every named query end to end and compare it with its cross-check SQL, if any."""

from __future__ import annotations

import re
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tallychain.crosscheck import build_cross_check_statements
from tallychain.queries import discover_queries
from tallychain.sources.ledger import SCHEMAS
from tests.awkward_archive import generate_edge_case_tables
from tests.support import assert_same_rows, run_sql

QUERIES = discover_queries()
STATEMENTS = build_cross_check_statements()
QUERIES_MARKDOWN = (Path(__file__).parents[1] / "QUERIES.md").read_text()
DOCUMENTED_QUERY_COLUMNS = dict(
    re.findall(r"^\| `(\w+)` \|.*\| (.*) \|$", QUERIES_MARKDOWN, re.MULTILINE)
)
# These queries rely most on shared code, so the additional passes always run them.
# The rest are opt-in through the `exhaustive` marker.
REPRESENTATIVE_QUERIES = {
    "all_reports_run",
    "contract_co_usage",
    "contract_lifecycle",
    "gas_price_overpayments",
    "monthly_top_contracts",
    "saved_series_revisions",
    "scam_payments_by_status",
    "scam_takings_refresh",
    "stream_block_transaction_match",
    "stream_top_contracts",
}
ADDITIONAL_PASS_PARAMS = [
    pytest.param(
        name, marks=[] if name in REPRESENTATIVE_QUERIES else [pytest.mark.exhaustive]
    )
    for name in QUERIES
]


@dataclass(frozen=True)
class QueryRuns:
    archive: Path
    results: dict[str, Future]


def write_archive(
    spark: SparkSession, archive_dir: Path, tables: dict[str, list[tuple]]
) -> Path:
    for name, schema in SCHEMAS.items():
        df = spark.createDataFrame(tables.get(name, []), schema)
        df.coalesce(2).write.parquet(f"{archive_dir}/{name}.parquet")
    return archive_dir


def run_selected_queries(
    request: pytest.FixtureRequest, spark: SparkSession, archive: Path
) -> Iterator[QueryRuns]:
    """Run the selected tests' queries concurrently, since a single query leaves most cores idle."""

    def run_query(name: str) -> tuple[list[tuple[str, str]], list]:
        result = QUERIES[name](spark, str(archive))
        return result.dtypes, result.collect()

    tests = [test for test in request.session.items if test.cls is request.cls]
    query_names = [test.callspec.params["name"] for test in tests]
    pool = ThreadPoolExecutor(max_workers=5)
    yield QueryRuns(
        archive, {name: pool.submit(run_query, name) for name in query_names}
    )
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="class")
def sample(request, spark, data_dir):
    yield from run_selected_queries(request, spark, data_dir / "sf0.01")


@pytest.fixture(scope="class")
def awkward(request, spark, tmp_path_factory):
    archive = write_archive(
        spark, tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=0)
    )
    yield from run_selected_queries(request, spark, archive)


@pytest.fixture(scope="class")
def awkward_on_cluster(request, cluster, tmp_path_factory):
    archive = write_archive(
        cluster, tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=1)
    )
    yield from run_selected_queries(request, cluster, archive)


@pytest.fixture(scope="class")
def empty(request, spark, tmp_path_factory):
    yield from run_selected_queries(
        request, spark, write_archive(spark, tmp_path_factory.mktemp("empty"), {})
    )


def get_validated_rows(runs: QueryRuns, name: str) -> list:
    dtypes, rows = runs.results[name].result()
    assert ", ".join(map(" ".join, dtypes)) == DOCUMENTED_QUERY_COLUMNS[name]
    if name in STATEMENTS:
        expected_columns, expected_rows = run_sql(runs.archive, STATEMENTS[name])
        assert [column for column, _ in dtypes] == expected_columns
        assert_same_rows(rows, expected_rows)
    assert all(
        value == value for row in rows for value in row
    ), "a value is not a number"
    return rows


@pytest.mark.parametrize("name", QUERIES)
class TestSampleArchive:
    def test_result(self, sample, name):
        assert get_validated_rows(sample, name)


@pytest.mark.parametrize("name", QUERIES)
class TestEdgeCaseArchive:
    def test_result(self, awkward, name):
        get_validated_rows(awkward, name)


@pytest.mark.parametrize("name", ADDITIONAL_PASS_PARAMS)
class TestEdgeCaseArchiveWithClusterSettings:
    def test_result(self, awkward_on_cluster, name):
        get_validated_rows(awkward_on_cluster, name)


@pytest.mark.parametrize("name", ADDITIONAL_PASS_PARAMS)
class TestEmptyArchive:
    def test_result(self, empty, name):
        rows = get_validated_rows(empty, name)
        assert not rows or name == "all_reports_run"
