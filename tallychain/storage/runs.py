"""Read and write named results in a run's output folder."""

from __future__ import annotations

import json
import logging
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
)
from pyspark.sql.types import StructType

from tallychain.functions import ColumnOrName
from tallychain.operators.ranking import first_n_rows
from tallychain.storage.location import Location, ManagedFolder, validate_folder_name

logger = logging.getLogger(__name__)

FORMATS = ("json", "csv", "parquet")

_SCHEMA_FILE = "_schema.json"
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def default_run_id() -> str:
    """Return the current UTC timestamp, omitting colons because they break Hadoop paths."""
    return datetime.now(UTC).strftime("%Y%m%dT%H%M%SZ")


class RunFolder:
    """The output folder for one run, at ``<output>/<run_id>``.

    Each result is written to a hidden staging folder and moved to its final path once complete.
    Completed results are never rewritten, so rerunning or resuming a run is idempotent.
    """

    def __init__(
        self, spark: SparkSession, output: str, run_id: str | None = None
    ) -> None:
        self.spark = spark
        self.run_id = (
            default_run_id() if run_id is None else validate_folder_name(run_id)
        )
        self.location = Location(spark, output) / self.run_id

    def is_finished(self, name: str, file_format: str = "parquet") -> bool:
        """Check whether a result is complete. The schema file, written last, marks success."""
        return (self._folder(name, file_format) / _SCHEMA_FILE).exists()

    def write(self, df: DataFrame, name: str, file_format: str = "parquet") -> None:
        """Save a result of any size as a folder of part files, along with its schema."""
        if self.is_finished(name, file_format):
            return
        staging_folder = self._draft(name)
        target = self._folder(name, file_format)
        options = _CSV_OPTIONS if file_format == "csv" else {}
        df.write.format(file_format).options(**options).save(staging_folder.uri)
        if target.exists():
            # Object stores move folders file by file, so an interruption can leave partial output.
            target.move_to(self._draft(f"{name}-unfinished"))
        staging_folder.move_to(target)
        (target / _SCHEMA_FILE).publish_text(df.schema.json())

    def read(self, name: str, file_format: str = "parquet") -> DataFrame:
        """Read a completed result using its saved schema."""
        folder = self._folder(name, file_format)
        if not self.is_finished(name, file_format):
            raise FileNotFoundError(f"no finished result in {folder.uri}")
        schema = StructType.fromJson(json.loads((folder / _SCHEMA_FILE).read_text()))
        reader = self.spark.read.schema(schema).format(file_format)
        if file_format == "csv":
            # Use a null marker no field can hold, so unquoted empty fields are null but "" is not.
            reader = reader.options(**_CSV_OPTIONS, nullValue="\n")
        return reader.load(folder.uri)

    def write_json_array(
        self,
        df: DataFrame,
        name: str,
        element: Column,
        order_by: Sequence[ColumnOrName],
        limit: int,
    ) -> None:
        """Save the first ``limit`` rows as a JSON array in one ``<name>.json`` file for charting.

        Logs a warning if the output is truncated. ``df`` is read twice and should be materialized.
        """
        if df.limit(limit + 1).count() > limit:
            logger.warning(
                "%s.json holds only the first %d rows of its report", name, limit
            )
        elements_df = _concat_rows(df, element, order_by, limit, separator=",")
        self._write_file(
            elements_df.select(concat(lit("["), "text", lit("]"))), f"{name}.json"
        )

    def write_lines(
        self,
        df: DataFrame,
        name: str,
        line: Column,
        order_by: Sequence[ColumnOrName],
        limit: int,
    ) -> None:
        """Save the first ``limit`` rows as lines in a single ``<name>.txt`` file."""
        lines_df = _concat_rows(df, line, order_by, limit, separator="\n")
        self._write_file(lines_df.filter(col("text") != ""), f"{name}.txt")

    def _write_file(self, text_df: DataFrame, file_name: str) -> None:
        target = self.location / file_name
        if target.exists():
            return
        staging_folder = self._draft(file_name)
        text_df.write.text(staging_folder.uri)
        (part_file,) = staging_folder.names()
        (staging_folder / part_file).move_to(target)
        staging_folder.remove()

    def _folder(self, name: str, file_format: str) -> Location:
        if file_format not in FORMATS:
            raise ValueError(
                f"unknown format {file_format!r}; choose from {', '.join(FORMATS)}"
            )
        return self.location / file_format / name

    def _draft(self, name: str) -> ManagedFolder:
        return ManagedFolder.under(self.location / "_drafts", name)


def _concat_rows(
    df: DataFrame,
    text: Column,
    order_by: Sequence[ColumnOrName],
    limit: int,
    separator: str,
) -> DataFrame:
    """Concatenate ``text`` from the first ``limit`` rows into one row, preserving sort order."""
    entries = sort_array(collect_list(struct("_place", text.alias("text"))))
    return first_n_rows(df, order_by, limit, place="_place").agg(
        array_join(entries["text"], separator).alias("text")
    )
