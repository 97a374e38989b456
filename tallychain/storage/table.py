"""Parquet tables with atomic batch commits.

Plain Parquet directories cannot be updated safely: an interrupted overwrite loses the old rows, and
a retried append duplicates the new ones. Each write therefore goes to its own directory, and a
small manifest, published last, lists the table's data directories and committed batch IDs::

    <table>/data/write=<id>/month=2018-01/part-*.parquet
    <table>/manifests/0000000007.json

A table supports one writer at a time and any number of readers. Use ``table.replace(table.read())``
to compact the small files left by many appends.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallychain.storage.location import Location


@dataclass(frozen=True)
class _Manifest:
    version: int = 0
    schema: dict | None = None
    folders: list[str] = field(default_factory=list)
    batches: list[str] = field(default_factory=list)


class Table:
    """A Parquet table partitioned by the ``partition_by`` columns.

    Writes with a batch ID are idempotent: repeating a committed batch ID is a no-op.
    Partition filters such as ``month={"2018-01"}`` restrict a read or overwrite to those partitions.
    A table with a declared ``schema`` reads as empty before its first write.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = (),
        schema: str | None = None,
    ) -> None:
        self.spark = spark
        self._data = Location(spark, path) / "data"
        self._manifests = Location(spark, path) / "manifests"
        self._partition_by = list(partition_by)
        self._schema = schema

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self._manifests.names())

    def applied_batches(self) -> list[str]:
        """Return the committed batch IDs in commit order."""
        return self._manifest().batches

    def read(self, **partition_filters: Collection[str]) -> DataFrame:
        """Read the current snapshot, pruning partitions before any data files are listed."""
        manifest = self._manifest()
        schema = (
            StructType.fromJson(manifest.schema) if manifest.schema else self._schema
        )
        if schema is None:
            raise FileNotFoundError(f"no manifest in {self._manifests.uri}")
        folders = [
            name
            for name in manifest.folders
            if _matches_partitions(name, partition_filters)
        ]
        if not folders:
            return self.spark.createDataFrame([], schema).limit(0)
        return self._scan(folders, schema)

    def read_like(
        self, df: DataFrame, **partition_filters: Collection[str]
    ) -> DataFrame:
        """Read the table projected to the columns of ``df``; empty before the first write."""
        return (
            self.read(**partition_filters).select(*df.columns)
            if self.exists()
            else df.limit(0)
        )

    def append(self, df: DataFrame, batch_id: str) -> None:
        """Append ``df`` to the table."""
        self._commit(df, batch_id, keep=lambda folder: True)

    def replace(
        self,
        df: DataFrame,
        batch_id: str | None = None,
        **partition_filters: Collection[str],
    ) -> None:
        """Overwrite the table, or only the given partitions, with ``df``."""
        self._commit(
            df,
            batch_id,
            keep=lambda folder: not _matches_partitions(folder, partition_filters),
        )

    def superseded_folders(self) -> list[str]:
        """List data directories not in the current manifest, for a retention job to expire."""
        active_folders = set(self._manifest().folders)
        all_folders = (
            name
            for write_folder in self._data.names()
            for name in self._folders_of(write_folder)
        )
        return [
            (self._data / name).uri
            for name in all_folders
            if name not in active_folders
        ]

    def _commit(
        self, df: DataFrame, batch_id: str | None, keep: Callable[[str], bool]
    ) -> None:
        manifest = self._manifest()
        if batch_id in manifest.batches:
            return
        retained_folders = list(filter(keep, manifest.folders))
        new_manifest = _Manifest(
            version=manifest.version + 1,
            schema=df.schema.jsonValue(),
            folders=[*retained_folders, *self._write(df, beside=retained_folders)],
            batches=(
                manifest.batches if batch_id is None else [*manifest.batches, batch_id]
            ),
        )
        (self._manifests / f"{new_manifest.version:010d}.json").publish_text(
            json.dumps(asdict(new_manifest))
        )

    def _scan(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        reader = self.spark.read.schema(schema).option("basePath", self._data.uri)
        return reader.parquet(*((self._data / name).uri for name in folders)).select(
            *schema.names
        )

    def _write(self, df: DataFrame, beside: Sequence[str]) -> list[str]:
        """Write ``df`` and return its directories, to be read together with those in ``beside``."""
        write_folder = f"write=w{uuid4().hex}"
        if "month" in self._partition_by:
            # Without rebalancing, every task would write a file per month. The hint coalesces a
            # small month into one file and splits a large one across many tasks.
            df = df.hint("rebalance", *self._partition_by)
        df.write.partitionBy(*self._partition_by).parquet(
            (self._data / write_folder).uri
        )
        return self._folders_of(write_folder)

    def _folders_of(self, write_folder: str) -> list[str]:
        folders = [write_folder]
        for _ in self._partition_by:
            folders = [
                f"{parent}/{name}"
                for parent in folders
                for name in (self._data / parent).names()
            ]
        return folders

    def _manifest(self) -> _Manifest:
        names = self._manifests.names()
        if not names:
            return _Manifest()
        return _Manifest(**json.loads((self._manifests / names[-1]).read_text()))


def collect_distinct_months(df: DataFrame) -> set[str]:
    """Collect the distinct ``month`` values. Low cardinality makes this safe for the driver."""
    return {row.month for row in df.select("month").distinct().collect()}


def _matches_partitions(
    folder: str, partition_filters: Mapping[str, Collection[str]]
) -> bool:
    values = dict(segment.split("=", 1) for segment in folder.split("/"))
    return all(
        values[column] in allowed for column, allowed in partition_filters.items()
    )
