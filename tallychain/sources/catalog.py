"""Build the contract catalog by parsing the contract export with quote-aware splitting.

A contract with several functions lists their signatures in one quoted, comma-separated field. The
plain comma split drops all of those lines; this parser recovers them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    array_size,
    col,
    get,
    length,
    sha2,
    split,
    when,
)

from tallychain.functions.parsing import split_quoted_fields, to_flag, to_long, unquote
from tallychain.functions.text import distinct_non_empty_strings
from tallychain.sources.layouts import CONTRACTS
from tallychain.sources.lines import VALID, is_blank, with_fields
from tallychain.sources.views import latest

CATALOG_COLUMNS = (
    "address",
    "line_id",
    "block_number",
    "bytecode_length",
    "signatures",
    "is_token",
    "is_collectible",
    "recovered",
    "code_hash",
)


def classify_contract_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into typed fields and an ``outcome``: ``valid`` or the rejection reason.

    Bytecode can reach tens of kilobytes, so only its length and SHA-256 are kept; ``code_hash``
    is null for a contract without code. ``recovered`` flags lines that the plain split drops.
    """
    line = col("line")
    address, bytecode, signatures, is_token, is_collectible, block_number = (
        unquote(get("fields", index)) for index in range(CONTRACTS.width)
    )
    outcome = (
        when(is_blank(line), "blank")
        .when(array_join("fields", ",") != line, "bad_quoting")
        .when(array_size("fields") != CONTRACTS.width, "field_count")
        .when(address == "", "no_address")
        .when(to_long(block_number).isNull(), "bad_number")
        .otherwise(VALID)
    )
    return with_fields(lines, split_quoted_fields).select(
        *lines.columns,
        address.alias("address"),
        to_long(block_number).alias("block_number"),
        length(bytecode).alias("bytecode_length"),
        when(~bytecode.isin("", "0x"), sha2(bytecode, 256)).alias("code_hash"),
        distinct_non_empty_strings(split(signatures, ",")).alias("signatures"),
        to_flag(is_token).alias("is_token"),
        to_flag(is_collectible).alias("is_collectible"),
        array_join("fields", "").contains(",").alias("recovered"),
        outcome.alias("outcome"),
    )


def contract_catalog(lines: DataFrame) -> DataFrame:
    """Return the most recently loaded valid record for each contract address."""
    valid_df = classify_contract_lines(lines).filter(col("outcome") == VALID)
    return latest(valid_df, key="address").select(*CATALOG_COLUMNS)
