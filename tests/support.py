"""Test data builders and assertion helpers. All lines built here are synthetic."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from tallychain.crosscheck import with_typed_views
from tallychain.sources import views
from tallychain.sources.layouts import BLOCKS, SCAMS, TRANSACTIONS, Layout
from tallychain.sources.ledger import LINE_TABLE_SCHEMA, SCHEMAS
from tallychain.sources.lines import parse_scams, parse_transactions
from tallychain.storage.scratch import materialize

COIN = 10**18
DAY = 86_400
NEW_YEAR_2017 = 1_483_228_800


def to_utc_datetime(epoch_seconds: float) -> datetime:
    """Convert epoch seconds to a naive UTC datetime."""
    return datetime(1970, 1, 1) + timedelta(seconds=epoch_seconds)


def _format_line(layout: Layout, values: dict) -> str:
    fields = [""] * layout.width
    for name, value in values.items():
        fields[layout[name].place] = str(value)
    return ",".join(fields)


def transaction_line(**values: object) -> str:
    defaults = {
        "value": 1,
        "gas": 21_000,
        "gas_price": 10,
        "block_timestamp": NEW_YEAR_2017,
    }
    return _format_line(TRANSACTIONS, defaults | values)


def block_line(**values: object) -> str:
    return _format_line(BLOCKS, {"size": 500} | values)


def scam_line(**values: object) -> str:
    return _format_line(SCAMS, values)


def make_parquet_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Build a Parquet-backed DataFrame, which has size statistics unlike a list-backed one."""
    return materialize(
        spark.createDataFrame([tuple(row) for row in rows], schema).coalesce(2)
    )


def make_line_table(
    spark: SparkSession, lines: Iterable[str | None | tuple[float, str]]
) -> DataFrame:
    """Build a line table with IDs from 1, given lines or ``(delivery epoch seconds, line)`` pairs."""
    timestamped_lines = (
        line if isinstance(line, tuple) else (NEW_YEAR_2017, line) for line in lines
    )
    rows = [
        (line_id, to_utc_datetime(timestamp), line)
        for line_id, (timestamp, line) in enumerate(timestamped_lines, 1)
    ]
    return make_parquet_df(spark, rows, LINE_TABLE_SCHEMA)


def make_transactions(spark: SparkSession, records: Iterable[dict]) -> DataFrame:
    """Build parsed transactions from the given fields, with unique hashes by default."""
    lines = [
        transaction_line(**{"hash": f"0x{n:x}"} | record)
        for n, record in enumerate(records)
    ]
    return parse_transactions(make_line_table(spark, lines))


def make_transfers(
    spark: SparkSession, transfers: Iterable[tuple[str, str, int, int]]
) -> DataFrame:
    """Build transfers from ``(sender, recipient, value, seconds since 2017-01-01 UTC)`` tuples."""
    columns = ("from_address", "to_address", "value", "block_timestamp")
    records = [
        dict(zip(columns, (*fields, NEW_YEAR_2017 + offset), strict=True))
        for *fields, offset in transfers
    ]
    return views.transfers(make_transactions(spark, records))


def make_scams(spark: SparkSession, *addresses: str) -> DataFrame:
    """Build a scam list that reports each address under the ID ``scam-<address>``."""
    lines = [
        scam_line(scam_id=f"scam-{address}", address=address) for address in addresses
    ]
    return parse_scams(make_line_table(spark, lines))


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, selecting ``columns`` if given."""
    return _sort_rows(map(tuple, (df.select(*columns) if columns else df).collect()))


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows are equal as multisets, with a relative tolerance of 1e-9 for floats."""
    actual = _sort_rows(map(tuple, actual))
    expected = _sort_rows(map(tuple, expected))
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert all(
            _values_match(*pair) for pair in zip(actual_row, expected_row, strict=True)
        ), (actual_row, expected_row)
    assert len(actual) == len(expected), (len(actual), len(expected))


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9)
    return actual == expected


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        floats_last = sorted(row, key=lambda value: isinstance(value, float))
        return [
            (value is not None, isinstance(value, str), value) for value in floats_last
        ]

    return sorted(rows, key=sort_key)


def run_sql(archive: Path | str, query: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on an archive's raw tables and return the column names and rows."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for table in SCHEMAS:
            path = Path(archive, f"{table}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {table} AS FROM read_parquet('{files}')")
        cursor = connection.execute(query)
        return [column[0] for column in cursor.description], cursor.fetchall()


def run_typed_sql(archive: Path | str, query: str) -> list[tuple]:
    """Run a DuckDB query on an archive's typed views and return the rows."""
    return run_sql(archive, with_typed_views(query))[1]


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def simulate_executor_loss(spark: SparkSession) -> None:
    """Simulate executor loss by invalidating all shuffle output and cached blocks."""
    java_context = spark.sparkContext._jsc
    spark_env = java_context.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in java_context.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)
