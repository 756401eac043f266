"""A quality classifier for graded ratings: ordinal cumulative-link regression on hashed text features.

All grades share one weight per feature, and ordered thresholds map the resulting score to grades. Each text gets an
expected grade and the probability of reaching a given grade, which is used for filtering. The model is fitted on a
bounded sample of the rated documents. Scoring reads the full text and requires no shuffle.

Null text is treated as empty, so its prediction depends only on the thresholds. Rows are scored independently, so null
IDs and duplicate rows are preserved. Empty input produces empty output.
"""

from __future__ import annotations

import math
import string
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillscope.llm.batches import map_column, map_texts
from tillscope.llm.frames import deduplicate_by_key, stage
from tillscope.llm.hashing import combine, span_hashes
from tillscope.llm.ordinal import fit_cumulative_link
from tillscope.llm.ragged import (
    flatten,
    to_list_array,
    parent_indices,
    run_offsets,
    sum_lists,
)
from tillscope.llm.words import Words
from tillscope.operators.layout import evaluate_once
from tillscope.sources.scratch import stage_scope

FEATURE_BITS = 22
STEM_BYTES = (4, 6)
# Select a feature only if the mean grade of its texts is at least this many standard errors from the overall mean.
MIN_EVIDENCE = 3.0

_LOWER_CASE = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_IS_PUNCTUATION = np.isin(np.arange(256), list(string.punctuation.encode()))
# Word shapes map uppercase letters to "A", digits to "0" and other bytes to "a"; punctuation is unchanged.
_SHAPES = np.array(
    [
        ord("A" if c in string.ascii_uppercase else "0" if c in string.digits else "a")
        for c in map(chr, range(256))
    ]
)
_SHAPES[_IS_PUNCTUATION] = np.flatnonzero(_IS_PUNCTUATION)


@dataclass(frozen=True)
class QualityModel:
    """A fitted model: ``weights`` for the hashed ``features``, and ``thresholds`` between consecutive grades."""

    features: np.ndarray
    weights: np.ndarray
    thresholds: tuple[float, ...]
    n_examples: int

    def grade(
        self,
        docs: DataFrame,
        min_grade: int | None = None,
        min_probability: float = 0.5,
    ) -> DataFrame:
        """Add or replace the ``expected_grade``, ``tail_probability`` and ``kept`` columns.

        ``tail_probability`` is P(grade >= ``min_grade``), where ``min_grade`` defaults to the highest grade. ``kept``
        is true if that probability is at least ``min_probability``, or if the model had no training examples.
        """
        scored = evaluate_once(docs, expected_grade=self._score())
        score = F.col("expected_grade")
        threshold = self._threshold(min_grade)
        return scored.withColumns(
            {
                "expected_grade": sum(
                    1 / (1 + F.exp(cutpoint - score)) for cutpoint in self.thresholds
                ),
                "tail_probability": 1 / (1 + F.exp(threshold - score)),
                "kept": score >= self._least_score(min_grade, min_probability),
            }
        )

    def select(
        self,
        docs: DataFrame,
        min_grade: int | None = None,
        min_probability: float = 0.5,
    ) -> DataFrame:
        """Filter to the rows that ``grade`` marks as kept, without adding or overwriting any columns."""
        return docs.filter(
            self._score() >= self._least_score(min_grade, min_probability)
        )

    def _least_score(self, min_grade: int | None, probability: float) -> float:
        if not 0 < probability < 1:
            raise ValueError("min_probability must lie strictly between 0 and 1")
        return (
            self._threshold(min_grade) + math.log(probability / (1 - probability))
            if self.n_examples
            else -math.inf
        )

    def _threshold(self, min_grade: int | None) -> float:
        if min_grade is not None and not 1 <= min_grade <= len(self.thresholds):
            raise ValueError(f"min_grade must lie between 1 and {len(self.thresholds)}")
        return self.thresholds[-1 if min_grade is None else min_grade - 1]

    def _score(self) -> Column:
        features, weights = self.features, self.weights
        return map_column(
            F.col("text"),
            lambda: partial(_score_texts, _build_feature_lookup(features, weights, 0)),
            "double",
        )


def fit_quality_model(
    docs: DataFrame,
    ratings: DataFrame,
    n_grades: int,
    max_examples: int = 12_000,
    max_weights: int = 1024,
    ridge: float = 0.01,
    seed: int = 0,
) -> QualityModel:
    """Fit a model on ``ratings``, which holds ``doc_id`` and a ``grade`` from 0 (worst) to ``n_grades - 1``.

    Training uses a hash-based sample of at most ``max_examples`` rated documents and the ``max_weights`` most
    informative features, which bounds the size of the in-memory feature matrix. Ratings with a null ID, a null or
    out-of-range grade, or no matching document are ignored. A document with multiple ratings gets the lowest one.
    Documents are deduplicated by ID, keeping the text that sorts last. With no examples, all grades are equally likely.
    """
    valid = ratings.filter(F.col("grade").between(0, n_grades - 1)).join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    labels = valid.groupBy("doc_id").agg(F.min("grade").cast("int").alias("grade"))
    with stage_scope():
        sample = stage(
            labels.orderBy(F.xxhash64("doc_id", F.lit(seed)), "doc_id").limit(
                max_examples
            )
        )
        rated_docs = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
        schema = "doc_id long, grade int, features array<int>, values array<float>"
        examples = stage(
            map_texts(deduplicate_by_key(rated_docs), _build_examples, schema)
        )
        features = _select_features(examples, max_weights)
        project_batches = partial(map, partial(_project_features, features))
        table = examples.mapInArrow(project_batches, schema).toArrow().sort_by("doc_id")
    (columns, offsets), (values, _) = (
        flatten(table[name].combine_chunks()) for name in ("features", "values")
    )
    matrix = np.zeros((table.num_rows, len(features)), np.float32)
    matrix[parent_indices(offsets), columns] = values
    weights, thresholds = fit_cumulative_link(
        matrix, table["grade"].to_numpy(), n_grades, ridge
    )
    return QualityModel(
        features, weights.astype(np.float32), tuple(thresholds.tolist()), table.num_rows
    )


def text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Extract hashed features, returning the feature IDs, their values and the per-text offsets.

    Each word contributes itself and its prefix stems, lowercased and stripped of trailing punctuation, plus a shape
    feature that encodes how it starts and ends and whether it repeats the previous word. Each value is the square root
    of the feature's frequency per word, which normalizes for text length.
    """
    words = Words(texts)
    data = words.data
    starts = words.starts
    lengths = words.lengths.copy()
    text_idx = parent_indices(words.offsets)
    last = starts + lengths - 1
    to_trim = np.flatnonzero(_IS_PUNCTUATION[data[last]])
    for _ in range(4):
        to_trim = to_trim[
            (lengths[to_trim] > 1)
            & _IS_PUNCTUATION[data[starts[to_trim] + lengths[to_trim] - 1]]
        ]
        lengths[to_trim] -= 1
    lower = _LOWER_CASE[data]
    word_hashes = span_hashes(lower, starts, lengths)
    shapes = np.ones(len(starts), np.int64)
    shapes[run_offsets(word_hashes, text_idx)[:-1]] = 0
    for position in (starts, starts + 1, last - 1, last):
        shapes = shapes << 8 | _SHAPES[data[position]]
    groups = [(text_idx, word_hashes), (text_idx, combine(shapes, 0))]
    for size in STEM_BYTES:
        to_stem = np.flatnonzero(lengths > size)
        groups.append(
            (
                text_idx[to_stem],
                ~span_hashes(lower, starts[to_stem], np.full(len(to_stem), size)),
            )
        )
    keys = np.concatenate(
        [
            idx << FEATURE_BITS | (hashes >> 64 - FEATURE_BITS).view(np.int64)
            for idx, hashes in groups
        ]
    )
    keys.sort()
    key_offsets = run_offsets(keys)
    row_idx, features = np.divmod(keys[key_offsets[:-1]], 1 << FEATURE_BITS)
    values = np.sqrt(np.diff(key_offsets) / words.counts[row_idx]).astype(np.float32)
    return features, values, np.searchsorted(row_idx, np.arange(len(texts) + 1))


def _select_features(examples: DataFrame, top_k: int) -> np.ndarray:
    """Return up to ``top_k`` features most strongly associated with the grade, ranked by absolute z-score."""
    n_examples, mean, variance = examples.agg(
        F.count("*"), F.avg("grade"), F.var_pop("grade")
    ).first()
    by_feature = examples.select(
        "grade", F.explode("features").alias("feature")
    ).groupBy("feature")
    std_error = F.sqrt(F.count("*") * (1 - F.count("*") / n_examples) * variance)
    z_scores = by_feature.agg(
        F.abs(F.try_divide(F.sum("grade") - F.count("*") * mean, std_error)).alias(
            "evidence"
        )
    )
    top_rows = (
        z_scores.filter(F.col("evidence") >= MIN_EVIDENCE)
        .orderBy(F.desc("evidence"), "feature")
        .take(top_k)
    )
    return np.array([row.feature for row in top_rows], np.int64)


def _build_examples(batch: pa.RecordBatch) -> list:
    features, values, offsets = text_features(batch["text"])
    return [
        batch["doc_id"],
        batch["grade"],
        to_list_array(features, offsets),
        to_list_array(values, offsets),
    ]


def _project_features(chosen: np.ndarray, batch: pa.RecordBatch) -> pa.RecordBatch:
    """Keep only the ``chosen`` features of each example, reindexed by their position in ``chosen``."""
    (features, offsets), (values, _) = flatten(batch["features"]), flatten(
        batch["values"]
    )
    indices = _build_feature_lookup(chosen, np.arange(len(chosen), dtype=np.int32), -1)[
        features
    ]
    selected = np.flatnonzero(indices >= 0)
    columns = (
        to_list_array(column[selected], np.searchsorted(selected, offsets))
        for column in (indices, values)
    )
    return pa.record_batch(
        [batch["doc_id"], batch["grade"], *columns], names=batch.schema.names
    )


def _score_texts(weights: np.ndarray, texts: pa.Array) -> pa.Array:
    features, values, offsets = text_features(texts)
    return pa.array(sum_lists(weights[features] * values.astype(np.float64), offsets))


def _build_feature_lookup(
    features: np.ndarray, values: np.ndarray, default: int
) -> np.ndarray:
    lookup = np.full(1 << FEATURE_BITS, default, values.dtype)
    lookup[features] = values
    return lookup
