"""Score document quality with calibrated kernel ridge regression over text statistics.

Random Fourier features (Rahimi and Recht 2007) approximate the Gaussian kernel with an inner
product of fixed dimension. Each partition computes partial sums of the normal equations, so the fit
needs no subsampling and the driver only solves a fixed-size system. Isotonic regression on a
holdout set then calibrates the ridge scores into probabilities.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, pmod, stddev_pop, xxhash64

from tallychain.llm.batches import map_arrow_chunks
from tallychain.llm.documents import doc_id, text_bytes
from tallychain.operators.sizing import get_shuffle_partitions
from tallychain.storage.scratch import materialize

# The fraction of a text's bytes in each of these classes is used as a statistic.
_BYTE_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".,;:",
    "!?",
    "#*$%&|<>=@^~_{}[]\\/+",
)
_BYTE_CLASS_MASKS = np.array(
    [[chr(byte) in byte_class for byte in range(256)] for byte_class in _BYTE_CLASSES],
    float,
)
NUM_STATISTICS = 6 + len(_BYTE_CLASSES)

_CALIBRATION_FOLDS = 4
# Bin width for calibration. Ridge scores target 0 and 1 and are clipped to [-1, 2] before binning.
_SCORE_STEP = 0.002
_ROWS_PER_FIT_TASK = 20_000
_ROWS_PER_CHUNK = 4096


def document_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and full-text ``statistics`` for each row, treating null text as empty."""
    return map_arrow_chunks(
        docs.select(doc_id(), text_bytes()),
        lambda batch: [
            batch["doc_id"],
            list(map(_compute_text_statistics, batch["text"].to_pylist())),
        ],
        "doc_id long, statistics array<double>",
    )


def _compute_text_statistics(text: bytes) -> np.ndarray:
    """Compute text statistics, taking logs of sizes and square roots of ratios to reduce skew."""
    words = text.split()
    lines = [line for line in text.splitlines() if line.strip()]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    sizes = [
        len(words),
        len(text) / max(len(words), 1),
        len(words) / max(len(lines), 1),
    ]
    duplicate_ratios = [
        1 - len(set(items)) / len(items) if items else 0
        for items in (words, trigrams, lines)
    ]
    class_counts = _BYTE_CLASS_MASKS @ np.bincount(
        np.frombuffer(text, np.uint8), minlength=256
    )
    return np.concatenate(
        [
            np.log1p(sizes),
            np.sqrt(duplicate_ratios),
            np.sqrt(class_counts / max(len(text), 1)),
        ]
    )


@dataclass(frozen=True)
class FourierFeatures:
    """Features whose inner products approximate a Gaussian kernel of the statistics."""

    frequencies: np.ndarray

    @classmethod
    def draw(
        cls, bandwidths: np.ndarray, num_features: int, seed: int
    ) -> FourierFeatures:
        """Sample random frequencies for a kernel with the given bandwidth per statistic."""
        standard_normal = np.random.default_rng(seed).normal(
            size=(len(bandwidths), num_features // 2)
        )
        return cls(standard_normal / bandwidths[:, None])

    def of(self, statistics: pa.ListArray) -> np.ndarray:
        """Transform each row of statistics into Fourier features, followed by a bias term."""
        angles = (
            statistics.flatten().to_numpy().reshape(len(statistics), -1)
            @ self.frequencies
        )
        features = np.hstack([np.cos(angles), np.sin(angles)]) / np.sqrt(
            angles.shape[1]
        )
        return np.hstack([features, np.ones((len(features), 1))])


@dataclass(frozen=True)
class QualityModel:
    """Ridge ``weights`` and a monotonic calibration ``curve`` mapping scores to probabilities."""

    features: FourierFeatures
    weights: np.ndarray
    curve: tuple[np.ndarray, np.ndarray]

    def score(self, statistics: DataFrame, key: str = "doc_id") -> DataFrame:
        """Return ``key`` and a ``score`` in [0, 1] per row. Identical texts get equal scores."""

        def score_batch(batch: pa.RecordBatch) -> list:
            ridge_scores = [
                self.features.of(chunk["statistics"]) @ self.weights
                for chunk in _iter_chunks(batch)
            ]
            return [
                batch[key],
                np.interp(0.5 + np.concatenate(ridge_scores).round(9), *self.curve),
            ]

        schema = f"{key} {statistics.schema[key].dataType.simpleString()}, score double"
        return map_arrow_chunks(
            statistics.select(key, "statistics"), score_batch, schema, "statistics"
        )


def fit_quality_model(
    statistics: DataFrame,
    labels: DataFrame,
    num_features: int = 512,
    bandwidth: float = 4.0,
    ridge_penalty: float = 0.1,
    seed: int = 0,
) -> QualityModel:
    """Fit a model on materialized :func:`document_statistics` and ``doc_id``/``quality`` labels.

    ``bandwidth`` is in standard deviations of each statistic over all documents. A quarter of
    the labelled rows is held out for calibration; if it lacks a class, scores are only clipped
    to [0, 1]. Labels other than 0 and 1 and rows with a null id are ignored, and multiple labels
    for one id are averaged. With no labels, every score is 0.5.
    """
    stddevs = statistics.agg(
        *(stddev_pop(col("statistics")[i]) for i in range(NUM_STATISTICS))
    ).first()
    # Round off summation-order noise, which would give a constant statistic a nonzero stddev.
    bandwidths = bandwidth * np.array(
        [round(stddev or 0, 6) or 1 for stddev in stddevs]
    )
    feature_map = FourierFeatures.draw(bandwidths, num_features, seed)

    labels_by_doc = labels.filter(col("quality").isin(0, 1)).groupBy(doc_id())
    labelled = materialize(
        statistics.join(labels_by_doc.agg(avg("quality").alias("label")), "doc_id")
    )
    is_holdout = pmod(xxhash64(lit(seed), "doc_id"), lit(_CALIBRATION_FOLDS)) == 0
    augmented_matrix = _normal_equations(labelled.filter(~is_holdout), feature_map)
    weights = np.linalg.solve(
        augmented_matrix[:, :-1] + ridge_penalty * np.eye(len(augmented_matrix)),
        augmented_matrix[:, -1],
    )

    score_range = np.array([-1.0, 2.0])
    uncalibrated = QualityModel(feature_map, weights, (score_range, score_range))
    return replace(
        uncalibrated,
        curve=_fit_isotonic_curve(
            uncalibrated.score(labelled.filter(is_holdout), "label")
        ),
    )


def _iter_chunks(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    return (
        batch[start : start + _ROWS_PER_CHUNK]
        for start in range(0, len(batch), _ROWS_PER_CHUNK)
    )


def _normal_equations(labelled: DataFrame, feature_map: FourierFeatures) -> np.ndarray:
    """Compute the augmented matrix [Z'Z | Z'(y - 1/2)] of the normal equations."""
    size = 2 * feature_map.frequencies.shape[1] + 1

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((size, size + 1))
        for chunk in (part for batch in batches for part in _iter_chunks(batch)):
            features = feature_map.of(chunk["statistics"])
            sums[:, :-1] += features.T @ features
            sums[:, -1] += features.T @ (chunk["label"].to_numpy() - 0.5)
        yield pa.record_batch({"row": np.arange(size), "sums": list(sums)})

    def merge_partial_sums(partials: pa.Table) -> pa.Table:
        sums = (
            partials["sums"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(partials), -1)
        )
        return pa.table({"row": partials["row"][:1], "sums": [sums.sum(axis=0)]})

    schema = "row long, sums array<double>"
    num_partitions = min(
        labelled.count() // _ROWS_PER_FIT_TASK + 1, get_shuffle_partitions(labelled)
    )
    repartitioned = labelled.repartition(num_partitions)
    totals = (
        repartitioned.mapInArrow(compute_partial_sums, schema)
        .groupBy("row")
        .applyInArrow(merge_partial_sums, schema)
    )
    return np.array(totals.toArrow().sort_by("row")["sums"].to_pylist())


def _fit_isotonic_curve(scored: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Fit an isotonic regression on binned scores with the pool adjacent violators algorithm."""
    bins = (
        scored.groupBy(F.round(col("score") / _SCORE_STEP).alias("step"))
        .agg(F.sum("label"), F.count("*"))
        .collect()
    )
    pools: list[tuple[float, float, float, int]] = []
    for score_bin, label_sum, count in sorted(bins):
        first_bin = score_bin
        while pools and pools[-1][2] * count >= label_sum * pools[-1][3]:
            first_bin, _, prev_label_sum, prev_count = pools.pop()
            label_sum, count = label_sum + prev_label_sum, count + prev_count
        pools.append((first_bin, score_bin, label_sum, count))
    if len(pools) < 2:
        return np.array([0.0, 1.0]), np.array([0.0, 1.0])
    points = {
        score_bin: label_sum / count
        for *endpoints, label_sum, count in pools
        for score_bin in endpoints
    }
    return _SCORE_STEP * np.array(list(points)), np.array(list(points.values()))
