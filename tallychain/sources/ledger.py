"""Access to the archived raw ledger tables and their typed views."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode

from tallychain.sources import lines, views
from tallychain.sources.catalog import contract_catalog

LINE_TABLE_SCHEMA = "line_id bigint, loaded_at timestamp_ntz, line string"

SCHEMAS = {
    "transaction_lines": LINE_TABLE_SCHEMA,
    "block_lines": LINE_TABLE_SCHEMA,
    "contract_lines": LINE_TABLE_SCHEMA,
    "scam_lines": "line_id bigint, line string",
    "scam_feed": (
        "fetch_id bigint, fetched_at timestamp_ntz, scam_id string, url string, category string, "
        "status string, addresses array<string>, "
        "hosting struct<ip: string, nameservers: array<string>>, description string"
    ),
    "report_files": (
        "file_id bigint, run_id string, saved_at timestamp_ntz, series string, body string"
    ),
}


@dataclass(frozen=True)
class Ledger:
    """An archive folder that stores each table in ``SCHEMAS`` as ``<name>.parquet``.

    All views are lazy, so a table only needs to exist if one of its views is used.
    """

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return a raw table's path, which may be a single Parquet file or a folder of them."""
        return f"{str(self.folder).rstrip('/')}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """Read a raw table from the archive."""
        reader = self.spark.read.schema(SCHEMAS[name])
        return reader.parquet(self.path(name), recursiveFileLookup=True)

    @property
    def transactions(self) -> DataFrame:
        """Valid transaction records, including duplicates."""
        return lines.parse_transactions(self.table("transaction_lines"))

    @property
    def transfers(self) -> DataFrame:
        """Value transfers between two different addresses, deduplicated by transaction hash."""
        return views.transfers(self.transactions)

    def transfers_to(self, addresses_df: DataFrame) -> DataFrame:
        """Return transfers to any ``address`` in a small lookup table, avoiding a full shuffle."""
        return views.get_transfers_for_addresses(
            self.transactions, addresses_df, "to_address"
        )

    def transfers_from(self, addresses_df: DataFrame) -> DataFrame:
        """Return transfers from any ``address`` in a small lookup table, avoiding a full shuffle."""
        return views.get_transfers_for_addresses(
            self.transactions, addresses_df, "from_address"
        )

    @property
    def blocks(self) -> DataFrame:
        """Valid block records, including duplicates and competing blocks from forks."""
        return lines.parse_blocks(self.table("block_lines"))

    @property
    def contracts(self) -> DataFrame:
        """Contract records that are valid under the plain comma split, including duplicates."""
        return lines.parse_contracts(self.table("contract_lines"))

    @property
    def catalog(self) -> DataFrame:
        """One row per contract address, parsed with quote-aware splitting."""
        return contract_catalog(self.table("contract_lines"))

    @property
    def scams(self) -> DataFrame:
        """Valid scam list records, including duplicates."""
        return lines.parse_scams(self.table("scam_lines"))

    @property
    def fetches(self) -> DataFrame:
        """Scam tracker feed records with a non-null ``scam_id``, including duplicates."""
        return self.table("scam_feed").filter(col("scam_id").isNotNull())

    @property
    def tracked_addresses(self) -> DataFrame:
        """Every ``address`` that the scam tracker has ever listed, including duplicates."""
        return self.fetches.select(explode("addresses").alias("address"))
