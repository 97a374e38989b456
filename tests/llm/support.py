"""Helpers for small test corpora. All text generated here is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Column names that operators use internally. Added to every test table to expose name collisions.
CONFLICTING_COLUMN_NAMES = (
    "version route carried size count bucket digest kept score level stratum row document n_words "
    "pre_token position epoch target weight label statistics matches vector shard _place _slice"
).split()


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from ``rows``, adding every column in ``CONFLICTING_COLUMN_NAMES``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=False)) for row in rows]
    df = spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))
    return df.withColumns({name: lit("clash") for name in CONFLICTING_COLUMN_NAMES})


def make_documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create documents from ``(doc_id, text[, lang[, source]])`` rows. Omitted fields are null."""
    return table(spark, rows, DOCUMENT_SCHEMA)


def make_labels(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return table(spark, rows, "doc_id long, quality int")


def generate_text(seed: object, num_words: int) -> str:
    """Generate deterministic random text that shares no passage with text from other seeds."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices("abcdefghij", k=rng.randint(3, 7)))
        for _ in range(num_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def read_sample_rows(sample_dir: Path, table_name: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(
        sample_dir / f"{table_name}.parquet", columns=list(columns)
    )
    return list(zip(*arrow_table.to_pydict().values(), strict=True))


def query_documents(sample_dir: Path, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on the documents in ``sample_dir`` and return column names and rows."""
    with duckdb.connect(config={"threads": 2}) as connection:
        connection.register(
            "documents", pq.read_table(sample_dir / "documents.parquet")
        )
        cursor = connection.execute(sql)
        return [column[0] for column in cursor.description], cursor.fetchall()
