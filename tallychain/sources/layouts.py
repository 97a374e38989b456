"""Record layouts of the comma-separated exports: field counts, positions and types."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column
from pyspark.sql.functions import get

from tallychain.functions.parsing import to_amount, to_epoch_seconds, to_long


@dataclass(frozen=True)
class Field:
    """A field at zero-based index ``place``, parsed by ``reader`` or left as a raw string."""

    name: str
    place: int
    reader: Callable[[Column], Column] | None = None

    @cached_property
    def raw(self) -> Column:
        """The field's raw string from the array column ``fields``."""
        return get("fields", self.place)

    @cached_property
    def typed(self) -> Column:
        """The field's parsed value, or null if parsing fails."""
        return self.reader(self.raw) if self.reader else self.raw


@dataclass(frozen=True)
class Layout:
    """An export schema. Valid lines have ``width`` fields and a parseable ``required`` field."""

    width: int
    fields: tuple[Field, ...]
    required: str | None = None

    def __getitem__(self, name: str) -> Field:
        return {field.name: field for field in self.fields}[name]


TRANSACTIONS = Layout(
    width=15,
    required="block_timestamp",
    fields=(
        Field("hash", 0),
        Field("nonce", 1, to_long),
        Field("block_hash", 2),
        Field("block_number", 3, to_long),
        Field("transaction_index", 4, to_long),
        Field("from_address", 5),
        Field("to_address", 6),
        Field("value", 7, to_amount),
        Field("gas", 8, to_long),
        Field("gas_price", 9, to_amount),
        Field("input", 10),
        Field("block_timestamp", 11, to_epoch_seconds),
    ),
)

BLOCKS = Layout(
    width=19,
    required="size",
    fields=(
        Field("number", 0, to_long),
        Field("hash", 1),
        Field("parent_hash", 2),
        Field("miner", 9),
        Field("difficulty", 10, to_amount),
        Field("total_difficulty", 11, to_amount),
        Field("size", 12, to_long),
        Field("gas_limit", 14, to_long),
        Field("gas_used", 15, to_long),
        Field("block_time", 16, to_epoch_seconds),
        Field("transaction_count", 17, to_long),
    ),
)

CONTRACTS = Layout(width=6, fields=(Field("address", 0),))

SCAMS = Layout(
    width=8,
    fields=(
        Field("scam_id", 0),
        Field("url", 2),
        Field("category", 4),
        Field("address", 6),
        Field("status", 7),
    ),
)
