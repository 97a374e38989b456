"""Landing directory for incoming deliveries of export lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallychain.sources.ledger import LINE_TABLE_SCHEMA
from tallychain.storage.location import Location, ManagedFolder, validate_folder_name


class Inbox:
    """A folder with one subfolder of Parquet files (``line_id, loaded_at, line``) per delivery.

    It serves as a file source for streaming jobs, as batch input for merge jobs, and as a line
    table inside an archive. Each delivery is moved in as a unit, so readers never see its later
    lines before its earlier ones.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str = LINE_TABLE_SCHEMA
    ) -> None:
        self.spark = spark
        self._schema = schema
        self._location = Location(spark, path)
        if self._location.is_file():
            raise ValueError(f"{path} is a single file, not a folder of deliveries")

    def stream(self) -> DataFrame:
        """Read incoming rows as a streaming DataFrame."""
        self._location.make_folder()
        reader = self.spark.readStream.schema(self._schema)
        return reader.parquet(self._location.uri, recursiveFileLookup=True)

    def read(self, delivery: str | None = None) -> DataFrame:
        """Read one delivery, or all existing deliveries if none is specified."""
        folder = self._location if delivery is None else self._location / delivery
        return self.spark.read.schema(self._schema).parquet(
            folder.uri, recursiveFileLookup=True
        )

    def deliveries(self) -> list[str]:
        """List the existing delivery names in ascending order."""
        return self._location.names()

    def batches(self) -> dict[str, DataFrame]:
        """Return the existing deliveries as batches for the merge jobs, keyed by name."""
        return {delivery: self.read(delivery) for delivery in self.deliveries()}

    def deliver(self, df: DataFrame, delivery: str) -> None:
        """Stage the rows and publish them as a delivery. The name must not already exist."""
        staging_folder = ManagedFolder.under(self._location, "_draft")
        df.write.parquet(staging_folder.uri)
        self.accept(staging_folder, delivery)

    def accept(self, folder: Location, delivery: str) -> None:
        """Move a staged delivery into the inbox."""
        folder.move_to(self._location / validate_folder_name(delivery))
