"""Mix sources to target weights using weighted fair queueing (Demers, Keshav and Shenker 1989).

Each source is a queue of shuffled documents, repeated once per allowed epoch. A document's virtual
finish time is its queue's cumulative word count divided by the source's target. Merging all queues
by finish time keeps every prefix of the mix close to the target proportions, and the mix is cut off
at the word budget. Running totals are range-partitioned, so no source ends up in a single task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    regexp_count,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tallychain.llm.documents import (
    WORD_PATTERN,
    doc_id,
    null_safe_key,
    deduplicate_by_id,
    version,
    text_or_empty,
)
from tallychain.operators.joins import skew_join
from tallychain.operators.scans import (
    overall,
    row_number,
    preceding,
    running,
    add_running_aggregates,
)
from tallychain.storage.scratch import materialize

# Weights keyed by source name, or a sequence assigned round-robin to the sources in name order.
Weights = Mapping[str | None, float] | Sequence[float]


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan for a data mix.

    ``sizes`` has ``doc_id``, ``source`` and ``size``; ``targets`` has ``source``, ``source_size``
    and ``target``; ``schedule`` has ``position`` (1-based), ``doc_id`` and ``epoch`` (0-based).
    """

    sizes: DataFrame
    targets: DataFrame
    schedule: DataFrame

    def shares(self) -> DataFrame:
        """Return ``size``, ``source_size``, ``target`` and words ``taken`` for each ``doc_id``."""
        sample_counts = self.schedule.groupBy("doc_id").count()
        sampled_words = col("size") * coalesce("count", lit(0))
        return (
            skew_join(self.sizes, self.targets, ["source"])
            .join(sample_counts, "doc_id", "left")
            .select(
                "doc_id", "size", "source_size", "target", sampled_words.alias("taken")
            )
        )

    def draw(self, docs: DataFrame) -> DataFrame:
        """Return the sampled rows of ``docs`` unchanged, ordered and repeated as scheduled."""
        keyed_docs = docs.select(
            doc_id(), version(), _source_key(), struct("*").alias("document")
        )
        sampled_docs = deduplicate_by_id(keyed_docs, "source").join(
            self.schedule, "doc_id"
        )
        return sampled_docs.orderBy("position").select("document.*")


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budget_share: float = 1.0,
    epochs: int = 3,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix by ``source`` with a budget of ``budget_share`` times the words in ``docs``.

    Each source is capped at ``epochs`` times its word count, and any excess is redistributed to the
    other sources by weight. Documents are never truncated, so a source may miss its target by about
    one document. The plan depends only on the rows and ``seed``; ties are broken by ``doc_id``.

    Null is treated as a source and sorts last. Sources without a weight and texts that are null or
    have no words are never sampled. Rows are deduplicated by id, and rows with a null id are
    dropped.
    """
    if epochs < 1 or budget_share < 0 or not weights:
        raise ValueError(
            "a mix needs weights, an epoch and a budget that is not negative"
        )
    word_count = (
        regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long").alias("size")
    )
    sizes = materialize(
        deduplicate_by_id(
            docs.select(doc_id(), version(), _source_key(), word_count), "source"
        )
    )
    sources = materialize(
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    budget = float(budget_share * (sources.agg(F.sum("source_size")).first()[0] or 0))
    targets = materialize(
        _allocate_budget(_with_weights(sources, weights), budget, epochs)
    )

    eligible_docs = skew_join(sizes, targets, ["source"]).filter(
        "size > 0 AND target > 0"
    )
    epoch = explode(sequence(lit(0), lit(epochs - 1))).alias("epoch")
    source_queues = add_running_aggregates(
        eligible_docs.select("source", "doc_id", "size", "target", epoch),
        ["source"],
        ["epoch", xxhash64(lit(seed), "epoch", "doc_id"), "doc_id"],
        served=running(F.sum, "size"),
    )
    finish_time = (col("served") / col("target")).alias("finish")
    # Materialize first: a range sort reads its input twice, once to sample partition bounds.
    merged_queue = add_running_aggregates(
        materialize(source_queues.select("doc_id", "epoch", "size", finish_time)),
        [],
        ["finish", "doc_id", "epoch"],
        spent=running(F.sum, "size"),
        position=row_number(),
    )
    schedule = merged_queue.filter(col("spent") <= budget).select(
        "position", "doc_id", "epoch"
    )
    return MixPlan(sizes, targets, schedule)


def _source_key() -> Column:
    return null_safe_key("source").alias("source")


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        weight_rows = [
            ((name is None, name), float(weight)) for name, weight in weights.items()
        ]
        schema = "source struct<is_null boolean, name string>, weight double"
        weight_lookup = broadcast(
            sources.sparkSession.createDataFrame(weight_rows, schema)
        )
        return sources.join(weight_lookup, "source", "left").fillna({"weight": 0.0})
    weight_array = lit([float(weight) for weight in weights])
    ranked_sources = add_running_aggregates(sources, [], ["source"], place=row_number())
    weight = weight_array[((col("place") - 1) % len(weights)).cast("int")]
    return ranked_sources.select("source", "source_size", weight.alias("weight"))


def _allocate_budget(sources: DataFrame, budget: float, epochs: int) -> DataFrame:
    """Allocate the budget by weight, capped at each source's capacity (weighted max-min fairness).

    Sort the sources by capacity per unit of weight. For each, compute the remaining words per unit
    of weight assuming all earlier sources are exhausted. This rate rises while sources hit their
    caps and falls afterwards, so its maximum is the rate for all uncapped sources.
    """
    weight = greatest("weight", lit(0.0))
    capacity = col("source_size") * epochs
    capacity = when(weight > 0, capacity).otherwise(0)
    running_totals = materialize(
        add_running_aggregates(
            sources,
            [],
            [try_divide(capacity, weight), "source"],
            given=preceding(F.sum, capacity),
            weight_before=preceding(F.sum, weight),
            all_weight=overall(F.sum, weight),
        )
    )
    remaining_words = budget - coalesce("given", lit(0))
    remaining_weight = col("all_weight") - coalesce("weight_before", lit(0))
    rate = (
        running_totals.agg(
            F.max(try_divide(remaining_words, remaining_weight))
        ).first()[0]
        or 0.0
    )
    target = least(capacity.cast("double"), weight * rate)
    return running_totals.select("source", "source_size", target.alias("target"))
