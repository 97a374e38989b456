"""Heuristic quality filters with a statistical bound on the false rejection rate.

The rule thresholds tighten together over a fixed grid of levels. Labelled documents, which are
independent of the grid, then select a level for each stratum ("Learn then Test"; Angelopoulos et
al. 2021). A level is certified if an exact binomial test shows that it rejects at most ``risk`` of
the good documents. Rejections are monotonic in the level, so testing levels in order needs no
multiple-testing correction; across strata the error is split evenly (Bonferroni). Everything runs
inside the JVM.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_min,
    coalesce,
    col,
    concat_ws,
    count_if,
    exp,
    flatten,
    floor,
    get,
    inline,
    least,
    length,
    lit,
    log,
    log1p,
    max_by,
    regexp_count,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tallychain.llm.documents import (
    WORD_PATTERN,
    doc_id,
    null_safe_key,
    bind_once,
    text_or_empty,
)
from tallychain.operators.joins import join_small_lookup, skew_join
from tallychain.storage.scratch import materialize

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
NUM_LEVELS = 50
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_TERMS_PER_CHUNK = 256


@dataclass(frozen=True)
class QualityRule:
    """An upper threshold on ``count / per``, interpolated by level from lenient to strict."""

    name: str
    count: str
    per: str
    lenient: float
    strict: float

    def cutoff(self, level: Column) -> Column:
        """Return the threshold for ``level``, or null at level 0, where the rule is disabled."""
        step = (self.strict - self.lenient) / (NUM_LEVELS - 1)
        return when(level > 0, self.lenient + (level - 1) * step)

    def rejects(self, level: Column) -> Column:
        return coalesce(
            try_divide(self.count, self.per) > self.cutoff(level), lit(False)
        )


RULES = (
    QualityRule("symbols", "n_symbols", "n_words", 0.6, 0.05),
    QualityRule("capitals", "n_capitals", "word_chars", 0.8, 0.25),
    QualityRule("long_words", "word_chars", "n_words", 20, 10),
    QualityRule("repeated_lines", "n_dup_lines", "n_lines", 0.8, 0.3),
    QualityRule("repeated_words", "n_repeat_words", "n_words", 0.8, 0.3),
)


@dataclass(frozen=True)
class QualityPolicy:
    """The quality rules and their calibration bounds, applied per value of ``stratum``."""

    rules: Sequence[QualityRule] = RULES
    stratum: str = "lang"
    risk: float = 0.05
    error: float = 0.05


DEFAULT_POLICY = QualityPolicy()


def apply_quality_rules(
    docs: DataFrame, labels: DataFrame, policy: QualityPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Calibrate the quality rules and evaluate them on every document.

    Returns ``doc_id``, the ``COUNT_COLUMNS``, ``base_failed``, ``kept`` and ``failed_rules``.

    A document fails the base rules if it is too short (including null and empty texts) or too
    repetitive; long texts are not truncated. Of the good documents that pass the base rules, the
    calibrated rules reject at most ``risk`` in every stratum, with confidence ``1 - error``. A
    stratum with too few labels to certify a level uses only the base rules. Null is its own
    stratum. A metric equal to its threshold passes. Rows with null or duplicate ids are evaluated
    independently.
    """
    metrics = materialize(measure(docs, policy.stratum))
    levels = materialize(calibrate(metrics, labels, policy))
    results = apply_thresholds(metrics, levels, policy.rules)
    return results.select(
        "doc_id", *COUNT_COLUMNS, "base_failed", "kept", "failed_rules"
    )


def filter_documents(
    docs: DataFrame, labels: DataFrame, policy: QualityPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return the rows of ``docs`` that pass :func:`apply_quality_rules`, unchanged.

    Joining the results back would shuffle the corpus, so this calibrates on the labelled documents
    first and then filters all documents map-side.
    """
    texts = docs.select(doc_id(), text_or_empty(), col(policy.stratum).alias("stratum"))
    ids = materialize(labels.select(doc_id()).distinct())
    labelled = materialize(
        measure(join_small_lookup(texts, ids, ["doc_id"], "left_semi"), "stratum")
    )
    levels = materialize(calibrate(labelled, labels, policy))
    metrics = measure(docs, policy.stratum, struct("*").alias("document"))
    return (
        apply_thresholds(metrics, levels, policy.rules)
        .filter("kept")
        .select("document.*")
    )


def measure(docs: DataFrame, stratum_col: str, *passthrough_cols: Column) -> DataFrame:
    """Compute the counts used by the rules, with ``doc_id``, ``stratum`` and ``base_failed``."""
    text = text_or_empty()
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    word_stats = bind_once(
        regexp_extract_all(text, lit(WORD_PATTERN), 0),
        lambda words: struct(
            size(words).cast("long").alias("n_words"),
            length(concat_ws("", words)).cast("long").alias("word_chars"),
            _count_repeated_words(words).cast("long").alias("n_repeat_words"),
        ),
    )
    line_stats = bind_once(
        lines,
        lambda arr: struct(
            size(arr).cast("long").alias("n_lines"),
            (size(arr) - size(array_distinct(arr))).cast("long").alias("n_dup_lines"),
        ),
    )
    counts = docs.select(
        doc_id(),
        null_safe_key(stratum_col).alias("stratum"),
        *passthrough_cols,
        regexp_count(text, lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        regexp_count(text, lit(r"\p{Lu}")).cast("long").alias("n_capitals"),
        # A generator is evaluated once; a projection would be re-evaluated for each struct field.
        inline(array(struct(word_stats.alias("words"), line_stats.alias("lines")))),
    )
    n_words = col("n_words")
    n_repeated = col("n_repeat_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * n_repeated > MAX_REPEAT_PERCENT * n_words
    )
    flattened = counts.select("*", "words.*", "lines.*").drop("words", "lines")
    return flattened.withColumn("base_failed", base_failed)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once in the text.

    Candidates are found cheaply by sorting integers that pack a trigram's hash (high bits) and
    position (low bits). Only the candidates are then sorted by their actual words.
    """

    def trigram_at(pos: Column) -> list[Column]:
        return [words[pos], words[pos + 1], words[pos + 2]]

    packed_hashes = transform(
        sequence(lit(0), size(words) - 3),
        lambda pos: shiftleft(xxhash64(*trigram_at(pos)), 32).bitwiseOR(pos),
    )
    candidate_positions = transform(
        _filter_to_duplicates(packed_hashes, key=lambda item: shiftright(item, 32)),
        lambda item: item.bitwiseAND(2**31 - 1).cast("int"),
    )
    candidate_trigrams = transform(
        candidate_positions,
        lambda pos: struct(
            concat_ws(" ", *trigram_at(pos)).alias("words"), pos.alias("at")
        ),
    )
    covered = transform(
        _filter_to_duplicates(candidate_trigrams, key=lambda item: item["words"]),
        lambda item: array(item["at"], item["at"] + 1, item["at"] + 2),
    )
    return when(size(words) > 3, size(array_distinct(flatten(covered)))).otherwise(0)


def _filter_to_duplicates(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items with a duplicate key. Sorting the items must make equal keys adjacent."""
    return bind_once(
        sort_array(items),
        lambda sorted_items: F.filter(
            sorted_items,
            lambda item, i: (key(item) == key(get(sorted_items, i - 1)))
            | (key(item) == key(get(sorted_items, i + 1))),
        ),
    )


def calibrate(
    metrics: DataFrame, labels: DataFrame, policy: QualityPolicy
) -> DataFrame:
    """Return the selected ``level``, its supporting counts and rule thresholds per ``stratum``.

    Selects the certified level that maximizes bad minus good documents rejected, breaking ties by
    the most lenient. Strata with no qualifying level are omitted. ``labels`` has ``doc_id`` and
    ``quality``: 1 is good, 0 is bad, and other values are ignored. Labels are deduplicated by id,
    and an id is good if any of its labels is good.
    """
    rules = policy.rules
    labels_by_id = labels.filter(col("quality").isin(0, 1)).groupBy(doc_id())
    all_levels = sequence(lit(1), lit(NUM_LEVELS))
    failing_levels = F.filter(
        all_levels, lambda level: size(_failed_rule_names(rules, level)) > 0
    )
    level_counts = materialize(
        metrics.filter(~col("base_failed"))
        .join(labels_by_id.agg((F.max("quality") == 1).alias("is_good")), "doc_id")
        .groupBy("doc_id", "stratum", "is_good")
        .agg(
            coalesce(F.min(array_min(failing_levels)), lit(NUM_LEVELS + 1)).alias(
                "level"
            )
        )
        .groupBy("stratum", "level")
        .agg(count_if("is_good").alias("good"), count_if(~col("is_good")).alias("bad"))
    )
    strata = level_counts.groupBy("stratum").agg(F.sum("good").alias("n_good"))
    allowed = max_allowed_failures(
        col("n_good"), policy.risk, policy.error / max(strata.count(), 1)
    )

    cumulative_window = Window.partitionBy("stratum").orderBy("level")
    gain = col("bad_rejected") - col("good_rejected")
    level_stats = struct("level", "n_good", "allowed", "good_rejected", "bad_rejected")
    return (
        level_counts.withColumn("good_rejected", F.sum("good").over(cumulative_window))
        .withColumn("bad_rejected", F.sum("bad").over(cumulative_window))
        .join(strata.withColumn("allowed", allowed), "stratum")
        .filter((col("level") <= NUM_LEVELS) & (col("good_rejected") <= col("allowed")))
        .filter(gain > 0)
        .groupBy("stratum")
        .agg(max_by(level_stats, struct(gain, -col("level"))).alias("best"))
        .select("stratum", "best.*")
        .withColumns(
            {f"{rule.name}_cutoff": rule.cutoff(col("level")) for rule in rules}
        )
    )


def max_allowed_failures(trials: Column, rate: float, alpha: float) -> Column:
    """Return the largest k with P(Binomial(trials, rate) <= k) <= alpha < 1/2, or -1 if none.

    The CDF is accumulated term by term in log space so that large samples do not underflow.
    """
    if not (0 < rate < 1 and 0 < alpha < 0.5):
        raise ValueError(
            "the risk must lie between 0 and 1, and the error between 0 and 0.5"
        )

    def make_state(log_pmf: Column, log_cdf: Column, max_k: Column) -> Column:
        return struct(
            log_pmf.alias("term"),
            log_cdf.alias("tail"),
            max_k.cast("long").alias("most"),
        )

    def add_term(acc: Column, k: Column) -> Column:
        log_pmf = acc["term"] + log((trials - k) / (k + 1) * rate / (1 - rate))
        log_cdf = acc["tail"] + log1p(exp(log_pmf - acc["tail"]))
        max_k = when(acc["tail"] <= math.log(alpha), k).otherwise(acc["most"])
        return make_state(log_pmf, log_cdf, max_k)

    def add_chunk(acc: Column, start: Column) -> Column:
        chunk = sequence(start, least(start + _TERMS_PER_CHUNK - 1, mean))
        return aggregate(chunk, acc, add_term)

    log_p0 = trials * math.log1p(-rate)
    mean = floor(trials * rate)
    chunk_starts = sequence(lit(0), mean, lit(_TERMS_PER_CHUNK))
    return aggregate(chunk_starts, make_state(log_p0, log_p0, lit(-1)), add_chunk)[
        "most"
    ]


def apply_thresholds(
    metrics: DataFrame, levels: DataFrame, rules: Sequence[QualityRule]
) -> DataFrame:
    """Add ``failed_rules`` and ``kept`` using the materialized result of :func:`calibrate`."""
    joined = skew_join(metrics, levels.select("stratum", "level"), ["stratum"], "left")
    results = joined.withColumn("failed_rules", _failed_rule_names(rules, col("level")))
    return results.withColumn("kept", ~col("base_failed") & (size("failed_rules") == 0))


def _failed_rule_names(rules: Sequence[QualityRule], level: Column) -> Column:
    return array_compact(
        array(*(when(rule.rejects(level), rule.name) for rule in rules))
    )
