"""Frequent itemset mining with the Count Distribution algorithm (Agrawal and Shafer, 1996).

Each basket is encoded as a bitmask of its frequent items. Each pass counts a broadcast list of candidate
itemsets against the masks within each partition, so only counts are shuffled and popular items cause no
skew. This suits retail support thresholds, which leave hundreds of items. If there are too many candidates
to broadcast, mining falls back to MLlib's FP-Growth. Both algorithms are exact.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import chain, combinations, groupby, islice

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillscope.concurrency import run_concurrently
from tillscope.functions.ratios import min_count_for_share
from tillscope.operators.arrays import iter_chunks, to_matrix
from tillscope.operators.ranking import top_per_group
from tillscope.sources.scratch import create_local_dataframe, materialize

# Maximum candidates per segment across all passes. Bounds the data that is broadcast and collected.
MAX_COUNTERS = 500_000
# A pass also counts candidates from later levels, as long as the total stays within this limit.
LOOK_AHEAD = 5_000
CHUNK_CANDIDATES = 512

RESULT_SCHEMA = "segment long, items array<string>, n_baskets long, all_baskets long"

ItemCodes = tuple[int, ...]


def baskets(lines: DataFrame) -> DataFrame:
    """Collect each transaction's distinct, sorted ``product_ids``. Basket size is bounded by the catalogue size."""
    products = F.sort_array(F.array_distinct(F.collect_list("product_id")))
    return lines.groupBy("transaction_id").agg(products.alias("product_ids"))


def frequent_itemsets(
    lines: DataFrame,
    min_support: float,
    item: str = "product_id",
    by: str | None = None,
    min_baskets: int = 1,
    max_counters: int = MAX_COUNTERS,
    error: float = 0,
) -> DataFrame:
    """Find all itemsets of ``item`` values that meet both ``min_support`` and ``min_baskets``.

    Returns the sorted ``items``, their support count ``n_baskets`` and the total ``all_baskets``. If ``by`` names a
    low-cardinality numeric column (e.g. segment or month), each group is mined separately within the same passes.
    Duplicate lines are counted once. If ``error`` is set, each task drops partial counts below that fraction of its
    baskets, which removes most of them. Every basket is still scanned, and support is underestimated by less than
    ``error``.
    """
    if not 0 < min_support <= 1:
        raise ValueError(
            f"min_support must be above 0 and at most 1, not {min_support}"
        )
    segment = (F.col(by) if by else F.lit(0)).cast("long")
    lines = lines.select(
        segment.alias("segment"), "transaction_id", F.col(item).alias("item")
    )
    sizes = dict(
        lines.groupBy("segment").agg(F.count_distinct("transaction_id")).collect()
    )
    min_counts = {
        s: max(min_baskets, min_count_for_share(min_support, size))
        for s, size in sizes.items()
    }
    segments = _SegmentCounts(sizes, min_counts)
    rows_by_segment = _count_candidates(lines, segments, max_counters, error)
    itemsets = create_local_dataframe(
        lines.sparkSession, chain.from_iterable(rows_by_segment.values()), RESULT_SCHEMA
    )
    if fallback_jobs := [
        partial(_run_fp_growth, lines, segments, s)
        for s in sizes
        if s not in rows_by_segment
    ]:
        itemsets = materialize(
            reduce(
                DataFrame.union,
                run_concurrently(lines.sparkSession, fallback_jobs),
                itemsets,
            )
        )
    return itemsets.withColumnRenamed("segment", by) if by else itemsets.drop("segment")


@dataclass(frozen=True)
class _SegmentCounts:
    """Basket count (``sizes``) and minimum support count (``needed``) for each segment."""

    sizes: dict[int, int]
    needed: dict[int, int]

    def is_frequent(self, count: str) -> Column:
        min_counts = F.map_from_arrays(
            F.lit(list(self.needed)), F.lit(list(self.needed.values()))
        )
        return F.col(count) >= min_counts.cast("map<long, long>")[F.col("segment")]


def _count_candidates(
    lines: DataFrame, segments: _SegmentCounts, max_counters: int, error: float
) -> dict[int, list[tuple]]:
    """Return frequent itemset rows by segment, omitting segments that exceed ``max_counters`` candidates."""
    items = (
        _candidate_items(lines, segments, math.isqrt(2 * max_counters) + 1)
        if segments.sizes
        else {}
    )
    results = {segment: [] for segment in segments.sizes}
    budgets = dict.fromkeys(segments.sizes, max_counters)
    singles_and_pairs = {
        n: [*zip(range(n)), *combinations(range(n), 2)]
        for n in set(map(len, items.values()))
    }
    candidates, masks = {
        segment: singles_and_pairs[len(values)] for segment, values in items.items()
    }, None
    while True:
        for segment, itemsets in candidates.items():
            budgets[segment] -= len(itemsets)
        candidates = {
            segment: sets
            for segment, sets in candidates.items()
            if sets and budgets[segment] >= 0
        }
        if not candidates:
            return {
                segment: rows
                for segment, rows in results.items()
                if budgets[segment] >= 0
            }
        masks = masks or materialize(
            _basket_masks(lines, {segment: items[segment] for segment in candidates})
        )
        frontier = defaultdict(list)
        for segment, index, n_baskets in _find_frequent_candidates(
            masks, candidates, segments, error
        ):
            codes = candidates[segment][index]
            results[segment].append(
                (
                    segment,
                    [items[segment][c] for c in codes],
                    n_baskets,
                    segments.sizes[segment],
                )
            )
            if len(codes) == len(candidates[segment][-1]):
                frontier[segment].append(codes)
        candidates = {
            segment: _next_candidates(sorted(sets), budgets[segment])
            for segment, sets in frontier.items()
        }


def _candidate_items(
    lines: DataFrame, segments: _SegmentCounts, limit: int
) -> dict[int, list[str]]:
    """Return up to ``limit`` sorted candidate items per segment. A segment at the limit is already over budget."""
    # An item's line count is an upper bound on its basket count; the first pass computes the exact count.
    item_counts = (
        lines.groupBy("segment", "item").count().filter(segments.is_frequent("count"))
    )
    sorted_rows = sorted(
        top_per_group(item_counts, "segment", ["item"], limit)
        .select("segment", "item")
        .collect()
    )
    return {
        segment: [row.item for row in rows]
        for segment, rows in groupby(sorted_rows, lambda row: row.segment)
    }


def _next_candidates(frequent: Sequence[ItemCodes], budget: int) -> list[ItemCodes]:
    """Generate the next level of candidates, plus later levels while the total fits ``LOOK_AHEAD`` and ``budget``.

    Generation stops as soon as the list exceeds ``budget``, which signals the caller to drop the segment.
    """
    candidates = level = list(islice(_extend_itemsets(frequent), budget + 1))
    while level:
        remaining = max(min(LOOK_AHEAD, budget) - len(candidates), 0)
        level = list(islice(_extend_itemsets(level), remaining + 1))
        if len(level) > remaining:
            break
        candidates = candidates + level
    return candidates


def _extend_itemsets(itemsets: Sequence[ItemCodes]) -> Iterator[ItemCodes]:
    """Yield, in order, the (k+1)-itemsets whose k-subsets are all in the sorted ``itemsets`` (Apriori-gen)."""
    known = set(itemsets)
    for prefix, group in groupby(itemsets, key=lambda codes: codes[:-1]):
        for suffix in combinations([codes[-1] for codes in group], 2):
            candidate = prefix + suffix
            if all(
                candidate[:i] + candidate[i + 1 :] in known for i in range(len(prefix))
            ):
                yield candidate


def _basket_masks(lines: DataFrame, items: Mapping[int, Sequence[str]]) -> DataFrame:
    """Encode each basket containing any of its segment's ``items`` as a segment followed by 64-bit mask columns."""
    code_rows = (
        (segment, code, item)
        for segment, values in items.items()
        for code, item in enumerate(values)
    )
    codes = create_local_dataframe(
        lines.sparkSession, code_rows, "segment long, code int, item string"
    )
    words = [
        F.expr(f"bit_or(IF(code DIV 64 = {word}, shiftleft(1L, code % 64), 0L))").alias(
            f"word_{word}"
        )
        for word in range(math.ceil(max(map(len, items.values())) / 64))
    ]
    encoded = lines.join(F.broadcast(codes), ["segment", "item"])
    return (
        encoded.groupBy("segment", "transaction_id").agg(*words).drop("transaction_id")
    )


def _find_frequent_candidates(
    masks: DataFrame,
    candidates: Mapping[int, Sequence[ItemCodes]],
    segments: _SegmentCounts,
    error: float,
) -> list:
    """Scan the baskets once and return (segment, candidate index, basket count) for each frequent candidate."""
    padded = {
        segment: np.array(
            [
                codes + codes[:1] * (len(itemsets[-1]) - len(codes))
                for codes in itemsets
            ],
            np.uint16,
        )
        for segment, itemsets in candidates.items()
    }
    count_fn = partial(
        _count_partition,
        candidates=masks.sparkSession.sparkContext.broadcast(padded),
        error=error,
    )
    counts = masks.filter(F.col("segment").isin(*candidates)).mapInArrow(
        count_fn, "segment long, number long, n long"
    )
    totals = counts.groupBy("segment", "number").agg(F.sum("n").alias("n"))
    return totals.filter(segments.is_frequent("n")).collect()


def _count_partition(
    batches: Iterator[pa.RecordBatch], candidates: Broadcast, error: float
) -> Iterator[pa.RecordBatch]:
    totals = defaultdict(int)
    n_baskets = defaultdict(int)
    for batch in batches:
        segments = batch.column(0).to_numpy()
        words = to_matrix(batch, batch.schema.names[1:])
        for segment, size in zip(*np.unique(segments, return_counts=True), strict=True):
            item_masks, itemsets = (
                _transpose_masks(words[segments == segment]),
                candidates.value[segment],
            )
            matches = (
                np.bitwise_and.reduce(item_masks[chunk.T])
                for chunk in iter_chunks(itemsets, CHUNK_CANDIDATES)
            )
            totals[segment] += np.concatenate(
                [np.bitwise_count(bits).sum(axis=1, dtype=np.int64) for bits in matches]
            )
            n_baskets[segment] += size
    for segment, counts in totals.items():
        indices = np.flatnonzero(counts >= max(error * n_baskets[segment], 1))
        yield pa.record_batch(
            {
                "segment": np.full(len(indices), segment),
                "number": indices,
                "n": counts[indices],
            }
        )


def _transpose_masks(words: np.ndarray) -> np.ndarray:
    """Transpose a bitmask of items per basket into a bitmask of baskets per item."""
    padded = np.pad(words, ((0, -len(words) % 64), (0, 0)))
    bits = np.unpackbits(
        np.ascontiguousarray(padded).view(np.uint8), axis=1, bitorder="little"
    )
    return np.packbits(np.ascontiguousarray(bits.T), axis=1).view(np.uint64)


def _run_fp_growth(
    lines: DataFrame, segments: _SegmentCounts, segment: int
) -> DataFrame:
    segment_lines = lines.filter(F.col("segment") == segment)
    transactions = segment_lines.groupBy("transaction_id").agg(
        F.collect_set("item").alias("items")
    )
    # Subtract 0.5 so that FP-Growth rounds up to exactly the minimum support count.
    support = (segments.needed[segment] - 0.5) / segments.sizes[segment]
    itemsets = (
        FPGrowth(minSupport=min(support, 1.0))
        .fit(materialize(transactions.select("items")))
        .freqItemsets
    )
    return itemsets.filter(F.col("freq") >= segments.needed[segment]).select(
        F.lit(segment).cast("long").alias("segment"),
        F.sort_array("items").alias("items"),
        F.col("freq").alias("n_baskets"),
        F.lit(segments.sizes[segment]).cast("long").alias("all_baskets"),
    )
