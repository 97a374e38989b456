"""Normalize chat records of different layouts to ``turns``, an array of ``role`` and ``text``.

A JSON record's layout is detected from its fingerprint, a hash of its nested field paths. The
fingerprint selects a declarative mapping, so supporting a new layout only requires an entry in
``LAYOUTS``. Everything runs inside the JVM.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    flatten,
    lit,
    map_entries,
    map_from_arrays,
    nullif,
    sha2,
    sort_array,
    struct,
    transform,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
)


def make_turn(role: Column, text: Column) -> Column:
    """Build a canonical turn struct, replacing a null role or text with an empty string."""
    return struct(
        coalesce(role.cast("string"), lit("")).alias("role"),
        coalesce(text.cast("string"), lit("")).alias("text"),
    )


def _get_variant_field(value: Column, path: str, data_type: str = "string") -> Column:
    return try_variant_get(value, f"$.{path}", data_type)


@dataclass(frozen=True)
class FieldMapping:
    """Maps the non-empty texts at ``paths``, joined by blank lines, to one turn for ``role``."""

    role: str
    paths: Sequence[str]
    only_if_present: bool = False

    def turns(self, record: Column) -> Column:
        texts = [_get_variant_field(record, path) for path in self.paths]
        text = concat_ws("\n\n", *(nullif(value, lit("")) for value in texts))
        should_emit = coalesce(*texts).isNotNull() | lit(not self.only_if_present)
        return array_repeat(make_turn(lit(self.role), text), should_emit.cast("int"))


@dataclass(frozen=True)
class MessageListMapping:
    """Maps each element of the array at ``path`` to one turn.

    ``roles`` maps speaker names to roles. If ``part_text`` is set, the text may also be an array of
    parts, each holding its text in that field.
    """

    path: str
    role: str
    text: str
    part_text: str | None = None
    roles: Mapping[str, str] = field(default_factory=dict)

    def turns(self, record: Column) -> Column:
        def message_to_turn(message: Column) -> Column:
            speaker = _get_variant_field(message, self.role)
            text = _get_variant_field(message, self.text)
            role_cases = (
                when(speaker == alias, role) for alias, role in self.roles.items()
            )
            if self.part_text:
                parts = _get_variant_field(message, self.text, "array<variant>")
                texts = transform(
                    parts, lambda part: _get_variant_field(part, self.part_text)
                )
                text = coalesce(array_join(texts, ""), text)
            return make_turn(coalesce(*role_cases, speaker), text)

        return transform(
            _get_variant_field(record, self.path, "array<variant>"), message_to_turn
        )


@dataclass(frozen=True)
class Layout:
    """A record schema with ``required`` and ``optional`` field paths; ``[]`` denotes an array."""

    name: str
    required: Sequence[str]
    optional: Sequence[str]
    mapping: Sequence[FieldMapping | MessageListMapping]

    def fingerprints(self) -> Iterator[str]:
        for count in range(len(self.optional) + 1):
            for optional_paths in combinations(self.optional, count):
                paths = "\n".join(sorted({*self.required, *optional_paths}))
                yield hashlib.sha256(paths.encode()).hexdigest()


_SYSTEM_MAPPING = FieldMapping("system", ["system"], only_if_present=True)
_ROLE_ALIASES = {"human": "user", "gpt": "assistant"}

LAYOUTS = (
    Layout(
        "messages",
        required=["messages[].role", "messages[].content"],
        optional=["system"],
        mapping=[_SYSTEM_MAPPING, MessageListMapping("messages", "role", "content")],
    ),
    Layout(
        "message_parts",
        required=["messages[].role", "messages[].content[].text"],
        optional=["system", "messages[].content"],
        mapping=[
            _SYSTEM_MAPPING,
            MessageListMapping("messages", "role", "content", part_text="text"),
        ],
    ),
    Layout(
        "speakers",
        required=["conversations[].from", "conversations[].value"],
        optional=["system"],
        mapping=[
            _SYSTEM_MAPPING,
            MessageListMapping("conversations", "from", "value", roles=_ROLE_ALIASES),
        ],
    ),
    Layout(
        "instruction",
        required=["instruction", "output"],
        optional=["system", "input"],
        mapping=[
            _SYSTEM_MAPPING,
            FieldMapping("user", ["instruction", "input"]),
            FieldMapping("assistant", ["output"]),
        ],
    ),
    Layout(
        "prompt",
        required=["prompt", "completion"],
        optional=["system"],
        mapping=[
            _SYSTEM_MAPPING,
            FieldMapping("user", ["prompt"]),
            FieldMapping("assistant", ["completion"]),
        ],
    ),
)


def normalize_turns(
    records: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Return ``conv_id``, ``fingerprint``, ``layout`` and ``turns`` for each JSON ``record``.

    Paths not used by any layout, such as ids and scores, are excluded from the fingerprint. Records
    that are null, are invalid JSON or match no layout are kept with a null layout and null turns,
    as are records that Spark's parser rejects for containing a string of over 20 million
    characters. Text is never truncated, and :func:`turns_from_rows` has no such limit. Null and
    duplicate ids pass through.
    """
    layout_names: dict[str, str] = {}
    for layout in layouts:
        for fingerprint in layout.fingerprints():
            if layout_names.setdefault(fingerprint, layout.name) != layout.name:
                raise ValueError(
                    f"layouts {layout_names[fingerprint]!r} and {layout.name!r} overlap"
                )
    known_paths = sorted(
        {path for layout in layouts for path in (*layout.required, *layout.optional)}
    )
    depth = max(1 + path.count(".") + path.count("[]") for path in known_paths)

    record = col("record")
    matched_paths = sort_array(
        array_intersect(field_paths(record, depth), lit(known_paths))
    )
    layout_lookup = map_from_arrays(
        lit(list(layout_names)), lit(list(layout_names.values()))
    )
    layout_cases = (
        when(
            col("layout") == layout.name,
            concat(*(mapping.turns(record) for mapping in layout.mapping)),
        )
        for layout in layouts
    )
    return (
        records.select("conv_id", try_parse_json(record.cast("string")).alias("record"))
        .withColumn("fingerprint", sha2(array_join(matched_paths, "\n"), 256))
        .withColumn("layout", try_element_at(layout_lookup, "fingerprint"))
        .select(
            "conv_id", "fingerprint", "layout", coalesce(*layout_cases).alias("turns")
        )
    )


def field_paths(record: Column, depth: int) -> Column:
    """Return a variant's distinct leaf paths, up to ``depth`` levels of objects and arrays."""

    def make_node(path: Column, value: Column) -> Column:
        return struct(path.alias("path"), value.alias("value"))

    def expand_node(parent: Column) -> Column:
        path, value = parent["path"], parent["value"]
        fields = map_entries(try_variant_get(value, "$", "map<string,variant>"))
        elements = try_variant_get(value, "$", "array<variant>")
        return coalesce(
            transform(
                fields, lambda x: make_node(concat_ws(".", path, x["key"]), x["value"])
            ),
            transform(elements, lambda x: make_node(concat_ws("", path, lit("[]")), x)),
            array(parent),
        )

    nodes = array(make_node(lit(None).cast("string"), record))
    for _ in range(depth):
        nodes = flatten(transform(nodes, expand_node))
    return array_distinct(nodes["path"])


def turns_from_rows(df: DataFrame) -> DataFrame:
    """Aggregate ``conv_id``, ``turn``, ``role`` and ``text`` rows into ``turns`` per ``conv_id``.

    Rows are sorted by turn (nulls last), then by role and text. Duplicate rows are kept, and null
    ids form one group. Each conversation is one training example and must fit in a single row.
    """
    index = col("turn")
    entry = struct(
        index.isNull(), index, make_turn(col("role"), col("text")).alias("said")
    )
    return df.groupBy("conv_id").agg(
        sort_array(collect_list(entry))["said"].alias("turns")
    )
