"""Render canonical turns as training text with a loss mask, and parse that text back into turns.

Control strings in roles and texts are escaped so that content cannot terminate its turn or inject
another speaker. Everything runs inside the JVM without a shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_remove,
    col,
    concat,
    inline,
    lit,
    regexp_replace,
    split,
    struct,
    substr,
    transform,
    when,
)

from tallychain.llm.chat_layouts import make_turn
from tallychain.llm.documents import bind_once


@dataclass(frozen=True)
class ChatTemplate:
    """Formats a turn as ``role_start``, role, ``role_end``, a newline, text and ``turn_end``.

    ``reserved`` lists additional special-token strings that must not appear unescaped.
    """

    role_start: str = "<|"
    role_end: str = "|>"
    turn_end: str = "</s>"
    reserved: Sequence[str] = ("<s>", "[INST]", "[/INST]")
    learned_roles: Sequence[str] = ("assistant",)

    def __post_init__(self) -> None:
        if any(len(control) < 2 or "\\" in control for control in self.controls):
            raise ValueError(
                "a control string needs two characters or more, and no backslash"
            )
        for delimiter in (self.role_end, self.turn_end):
            if any(
                delimiter.startswith(delimiter[i:]) for i in range(1, len(delimiter))
            ):
                raise ValueError(
                    f"{delimiter!r} ends as it starts, so a text could run into it"
                )

    @property
    def controls(self) -> tuple[str, ...]:
        return (self.role_start, self.role_end, self.turn_end, *self.reserved)

    def escape(self, text: Column) -> Column:
        """Double each backslash and insert one after the first character of each control string."""
        patterns = (
            f"{re.escape(token[0])}(?={re.escape(token[1:])})"
            for token in self.controls
        )
        return regexp_replace(text, "|".join([r"\\", *patterns]), r"$0\\")

    def unescape(self, text: Column) -> Column:
        return regexp_replace(text, r"(?s)\\(.)", "$1")

    def render(self, turns: Column) -> Column:
        """Render turns as a struct of the ``formatted`` text and its ``loss_mask``.

        The mask lists the spans of escaped text for ``learned_roles``, each with a zero-based
        ``start`` and a ``length`` in code points.
        """

        def render_turn(turn: Column) -> Column:
            role = self.escape(turn["role"])
            return struct(
                concat(lit(self.role_start), role, lit(f"{self.role_end}\n")).alias(
                    "head"
                ),
                self.escape(turn["text"]).alias("body"),
                turn["role"].isin(*self.learned_roles).alias("is_learned"),
            )

        def build_output(rendered_turns: Column) -> Column:
            end = lit(self.turn_end)
            turn_texts = transform(
                rendered_turns, lambda x: concat(x["head"], x["body"], end)
            )
            text = array_join(turn_texts, "").alias("formatted")
            return struct(text, self._mask(rendered_turns).alias("loss_mask"))

        return bind_once(transform(turns, render_turn), build_output)

    def _mask(self, rendered_turns: Column) -> Column:
        def make_state(offset: Column, spans: Column) -> Column:
            return struct(offset.alias("offset"), spans.alias("spans"))

        def update_state(acc: Column, turn: Column) -> Column:
            start = acc["offset"] + F.length(turn["head"])
            length = F.length(turn["body"])
            span = struct(start.alias("start"), length.alias("length"))
            extended = when(turn["is_learned"], concat(acc["spans"], array(span)))
            return make_state(
                start + length + len(self.turn_end), extended.otherwise(acc["spans"])
            )

        empty_spans = array().cast("array<struct<start int, length int>>")
        return aggregate(rendered_turns, make_state(lit(0), empty_spans), update_state)[
            "spans"
        ]

    def read_turns(self, formatted: Column) -> Column:
        """Parse ``formatted`` text back into turns."""

        def parse_turn(turn_text: Column) -> Column:
            without_prefix = substr(turn_text, lit(len(self.role_start) + 1))
            parts = split(without_prefix, re.escape(self.role_end) + r"\n", 2)
            return bind_once(
                parts,
                lambda pair: make_turn(self.unescape(pair[0]), self.unescape(pair[1])),
            )

        turn_texts = split(formatted, re.escape(self.turn_end))
        return transform(array_remove(turn_texts, ""), parse_turn)

    def read_learned(self, formatted: Column, loss_mask: Column) -> Column:
        """Return the text of all loss mask spans, unescaped and joined without a separator."""
        spans = transform(
            loss_mask, lambda span: substr(formatted, span["start"] + 1, span["length"])
        )
        return self.unescape(array_join(spans, ""))


def format_chats(chats: DataFrame, template: ChatTemplate | None = None) -> DataFrame:
    """Replace ``turns`` with ``formatted`` and ``loss_mask``, overwriting those columns if present.

    Returns one row per input row. Both columns are empty for empty turns and null for null turns.
    """
    rendered = inline(array((template or ChatTemplate()).render(col("turns"))))
    return chats.drop("formatted", "loss_mask").select("*", rendered).drop("turns")
