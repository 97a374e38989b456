"""Keyed tables whose upsert cost scales with batch size rather than table size.

Each batch only appends its rows as new versions of their keys. All files are bucketed by key, so
the versions of a key are colocated, and neither resolving them nor joining a batch to the table
shuffles stored data. The table is compacted, and its bucket count increased, when its batch count
has doubled.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallychain.operators.sizing import estimate_partition_count
from tallychain.storage.table import Table

_MIN_FOLDERS_TO_COMPACT = 16


class KeyedTable(Table):
    """A merge-on-read :class:`Table` that uses ``resolve`` to merge the versions of each key.

    ``resolve`` must preserve the columns and return the same result even if some versions have
    already been merged. If it is omitted, all rows are kept.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        resolve: Callable[[DataFrame], DataFrame] | None = None,
        schema: str | None = None,
    ) -> None:
        super().__init__(spark, path, schema=schema)
        self.keys = list(keys)
        self._resolve = resolve

    def versions(self) -> DataFrame:
        """Read all stored row versions without resolving them."""
        return super().read()

    def read(self) -> DataFrame:
        """Read the current rows, applying ``resolve`` if one was provided."""
        return self._resolve(self.versions()) if self._resolve else self.versions()

    def append(self, df: DataFrame, batch_id: str) -> None:
        """Append the rows as new versions. They are not compacted before the next append."""
        manifest = self._manifest()
        needs_compaction = len(manifest.folders) >= max(
            _MIN_FOLDERS_TO_COMPACT, len(manifest.batches) // 2
        )
        if batch_id not in manifest.batches and (
            needs_compaction or self._buckets() == 0
        ):
            self.replace(self.read())
        self._commit(df, batch_id, keep=lambda folder: True)

    def _buckets(self) -> int | None:
        """Parse the bucket count from the folder names: 0 if unbucketed, ``None`` if no folders."""
        folders = self._manifest().folders
        if not folders:
            return None
        bucket_match = re.search(r"-buckets(\d+)$", folders[0])
        return int(bucket_match[1]) if bucket_match else 0

    def _write(self, df: DataFrame, beside: Sequence[str]) -> list[str]:
        num_buckets = self._buckets() if beside else estimate_partition_count(df)
        folder = f"write=w{uuid4().hex}-buckets{num_buckets}"
        writer = df.repartition(num_buckets, *self.keys).write.bucketBy(
            num_buckets, self.keys
        )
        with self._catalog_name() as table_name:
            writer.sortBy(self.keys).saveAsTable(
                table_name, "parquet", path=(self._data / folder).full
            )
        return [folder]

    def _scan(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        num_buckets = self._buckets()
        if not num_buckets:
            return super()._scan(folders, schema)
        path_glob = f"{self._data.full}/{{{','.join(folders)}}}".replace("'", r"\'")
        with self._catalog_name() as table_name:
            self.spark.sql(
                f"CREATE TABLE {table_name} ({schema.toNullable().toDDL()}) USING parquet "
                f"CLUSTERED BY ({', '.join(self.keys)}) INTO {num_buckets} BUCKETS LOCATION '{path_glob}'"
            )
            return self.spark.table(table_name)

    @contextmanager
    def _catalog_name(self) -> Iterator[str]:
        """Yield a temporary table name and drop the table on exit.

        Spark tracks bucketing only in its catalog. Dropping an external table keeps its files.
        """
        table_name = f"tallychain_{uuid4().hex}"
        try:
            yield table_name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {table_name}")
