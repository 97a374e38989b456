"""Detect licence notices in documents in a single pass without a shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    flatten,
    greatest,
    lit,
    sequence,
    size,
    sort_array,
    transform,
)

from tallychain.llm.batches import map_arrow_chunks
from tallychain.llm.documents import doc_id, text_bytes
from tallychain.llm.license_templates import NOTICES, compile_template, tokenize_words

# (label, phrase) pairs in which the phrase names the licence explicitly.
BASE_PHRASES = (
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
)

Templates = Sequence[tuple[str, str]]


def find_notices(docs: DataFrame, templates: Templates = NOTICES) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and all ``matches`` of the ``(label, template)`` pairs.

    Each match has its ``template`` index, its ``label``, and a ``start`` and exclusive ``end`` as
    zero-based word offsets. Matches may overlap. Texts are scanned in full, and null or empty text
    has no words. Each input row yields one output row, even if its id is null or duplicated.
    """
    automata = [(label, compile_template(template)) for label, template in templates]
    mandatory_words = frozenset().union(
        *(automaton.mandatory for _, automaton in automata)
    )

    def search(text: bytes) -> tuple[int, list[tuple]]:
        words = tokenize_words(text)
        present_words = mandatory_words.intersection(words)
        return len(words), [
            (index, label, *span)
            for index, (label, automaton) in enumerate(automata)
            if automaton.mandatory <= present_words
            for span in automaton.matches(words)
        ]

    return map_arrow_chunks(
        docs.select(doc_id(), text_bytes()),
        lambda chunk: [
            chunk["doc_id"],
            *zip(*map(search, chunk["text"].to_pylist()), strict=True),
        ],
        "doc_id long, n_words long, "
        "matches array<struct<template int, label string, start long, end long>>",
    )


def build_license_report(
    docs: DataFrame, phrases: Templates = BASE_PHRASES, notices: Templates = NOTICES
) -> DataFrame:
    """Summarize the phrase and notice matches from :func:`find_notices` for each input row.

    ``n_base`` counts the phrase matches. ``first_word`` and ``last_word`` are their first and last
    start offsets, or null if there are none. ``base_labels`` lists the phrase labels and ``labels``
    also includes the notice labels; both are sorted and comma-separated. ``score`` is the fraction
    of words covered by a match.
    """
    base_matches = F.filter("matches", lambda match: match["template"] < len(phrases))
    positions = transform(
        "matches", lambda match: sequence(match["start"], match["end"] - 1)
    )
    num_matched_words = size(array_distinct(flatten(positions)))

    def format_labels(matches: Column) -> Column:
        return array_join(sort_array(array_distinct(matches["label"])), ",")

    return find_notices(docs, [*phrases, *notices]).select(
        "doc_id",
        "n_words",
        size(base_matches).cast("long").alias("n_base"),
        array_min(base_matches["start"]).alias("first_word"),
        array_max(base_matches["start"]).alias("last_word"),
        format_labels(base_matches).alias("base_labels"),
        format_labels(col("matches")).alias("labels"),
        (num_matched_words / greatest("n_words", lit(1))).alias("score"),
    )
