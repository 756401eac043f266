"""Approximate nearest neighbours by inner product, using multiprobe cross-polytope LSH with exact reranking.

Each vector is hashed to one bucket per table, and each query probes its nearest few buckets. Vectors and queries are
grouped into tiles of bounded size and scored by matrix multiplication; each task emits only the top k per query. The
number of buckets scales with the corpus, and the probe count is tuned against brute force on a bounded query sample.

Vectors and queries are rows of ``vec_id`` and ``embedding``; a query never matches the row with its own id. Rows with a
null id are dropped, as are vectors that are null, empty or zero or have a null or non-finite component. Duplicate ids
are resolved by keeping the greatest vector. Shorter vectors are zero-padded. Ties go to the smaller id. Other columns
are ignored, and empty input gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillscope.llm.batches import map_groups
from tillscope.llm.cross_polytope import CrossPolytopeHash
from tillscope.llm.frames import deduplicate_by_key, stage, with_tiles
from tillscope.llm.ragged import (
    flatten,
    to_list_array,
    parent_indices,
    concat_ranges,
    run_offsets,
)
from tillscope.operators.arrays import iter_chunks
from tillscope.operators.ranking import top_per_group
from tillscope.sources.scratch import stage_scope

BUCKET_ROWS = 200
TILE_SIDE = 2048
ROW_BATCH_SIZE = 256
# Matrix products may round differently across tiles. Relative to the product of the norms, the error is far below this.
ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class SearchResult:
    """The ``neighbours`` (query_id, rank, vec_id, score), the probes per table and the recall on the query sample."""

    neighbours: DataFrame
    probes: int
    recall: float


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    n_tables: int = 12,
    target_recall: float = 0.97,
    sample_queries: int = 256,
    seed: int = 0,
) -> SearchResult:
    """Find each query's approximate top ``k`` neighbours with exact scores, or all other rows if there are fewer.

    Brute-force ground truth is computed for at most ``sample_queries`` queries. It is used only to choose the smallest
    probe count that reaches ``target_recall`` and to measure recall. A query whose buckets hold fewer than ``k`` rows
    falls back to a full scan.
    """
    with stage_scope() as retain:
        vectors, queries = _prepare_vectors(vectors), stage(_prepare_vectors(queries))
        n_rows, max_norm, dimension = _compute_vector_stats(vectors, queries)
        n_bits = max(0, round(math.log2(max(n_rows, 1) / BUCKET_ROWS)))
        hasher = CrossPolytopeHash(dimension, max_norm, n_bits, n_tables, seed)
        index = stage(
            _with_buckets(vectors, hasher, range(n_tables), 1, are_queries=False)
        )

        sample = stage(
            queries.orderBy(F.xxhash64("vec_id", F.lit(seed)), "vec_id").limit(
                sample_queries
            )
        )
        ground_truth = stage(_brute_force_search(index, sample, k, dimension))
        n_probes = _find_min_probes(hasher, index, sample, ground_truth, target_recall)

        def search_tables(tables: range, query_df: DataFrame) -> DataFrame:
            bucketed_vectors = index.withColumn(
                "buckets", F.slice("buckets", tables.start + 1, len(tables))
            )
            bucketed_queries = stage(
                _with_buckets(query_df, hasher, tables, n_probes, are_queries=True)
            )
            return _rerank(bucketed_vectors, bucketed_queries, k, dimension)

        # Each query's k-th score in the first table is a lower bound that prunes candidates from the other tables.
        initial_results = stage(_select_top_k(search_tables(range(1), queries), k))
        min_scores = initial_results.filter(F.col("rank") == k).selectExpr(
            "query_id AS vec_id", "score AS floor"
        )
        remaining_results = search_tables(
            range(1, n_tables), queries.drop("floor").join(min_scores, "vec_id", "left")
        )
        results = stage(
            _select_top_k(
                initial_results.drop("rank").union(remaining_results).distinct(), k
            )
        )

        complete_ids = results.filter(F.col("rank") == min(k, n_rows)).selectExpr(
            "query_id AS vec_id"
        )
        incomplete_queries = stage(queries.join(complete_ids, "vec_id", "left_anti"))
        if not incomplete_queries.isEmpty():
            results = stage(
                _select_top_k(
                    results.union(
                        _brute_force_search(index, incomplete_queries, k, dimension)
                    )
                    .drop("rank")
                    .distinct(),
                    k,
                )
            )
        n_true = ground_truth.count()
        n_found = results.join(
            F.broadcast(ground_truth), ["query_id", "vec_id"], "left_semi"
        ).count()
        return SearchResult(
            retain(results), n_probes, n_found / n_true if n_true else 1.0
        )


def _prepare_vectors(rows: DataFrame) -> DataFrame:
    norm = F.sqrt(
        F.aggregate(
            F.col("embedding").cast("array<double>"),
            F.lit(0.0),
            lambda acc, x: acc + x * x,
        )
    )
    deduplicated = deduplicate_by_key(
        rows.select(F.col("vec_id").cast("long"), "embedding"), "vec_id", "embedding"
    )
    # NaN sorts above infinity and a null component makes the norm null, so this filter drops both.
    valid_vectors = deduplicated.withColumn("length", norm).filter(
        F.nullif("length", F.lit(0.0)) < math.inf
    )
    return valid_vectors.withColumn("floor", F.lit(None).cast("double"))


def _compute_vector_stats(
    vectors: DataFrame, queries: DataFrame
) -> tuple[int, float, int]:
    """Return the number of vectors, their maximum norm, and the maximum dimension of any vector or query."""
    n_rows, max_norm, dimension = vectors.agg(
        F.count("*"), F.max("length"), F.max(F.size("embedding"))
    ).first()
    return (
        n_rows,
        max_norm or 1.0,
        max(dimension or 1, queries.agg(F.max(F.size("embedding"))).first()[0] or 1),
    )


def _with_buckets(
    rows: DataFrame,
    hasher: CrossPolytopeHash,
    tables: Sequence[int],
    count: int,
    are_queries: bool,
) -> DataFrame:
    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (
            chunk
            for input_batch in batches
            for chunk in iter_chunks(input_batch, ROW_BATCH_SIZE)
        ):
            points = hasher.on_sphere(
                _to_padded_matrix(batch["embedding"], hasher.dimension), are_queries
            )
            buckets = np.empty((len(batch), len(tables), count), np.int64)
            for i, table in enumerate(tables):
                buckets[:, i] = hasher.buckets(points, table, count)
            yield batch.append_column(
                "buckets",
                to_list_array(
                    buckets.ravel(), np.arange(len(batch) + 1) * buckets[0].size
                ),
            )

    return rows.mapInArrow(
        assign_buckets, f"{rows.schema.toDDL()}, buckets array<long>"
    )


def _find_min_probes(
    hasher: CrossPolytopeHash,
    index: DataFrame,
    sample: DataFrame,
    ground_truth: DataFrame,
    target_recall: float,
) -> int:
    """Return the minimum number of probes per table that reaches ``target_recall`` on the sampled queries."""
    query_neighbours = sample.selectExpr("vec_id AS query_id", "embedding").join(
        ground_truth, "query_id"
    )
    pairs = (
        index.select("vec_id", "buckets")
        .join(F.broadcast(query_neighbours), "vec_id")
        .toArrow()
    )
    if not pairs.num_rows:
        return 1
    _, first_rows, query_indices = np.unique(
        pairs["query_id"].to_numpy(), return_index=True, return_inverse=True
    )
    points = hasher.on_sphere(
        _to_padded_matrix(
            pairs["embedding"].combine_chunks().take(first_rows), hasher.dimension
        ),
        True,
    )
    neighbour_buckets = flatten(pairs["buckets"].combine_chunks())[0].reshape(
        len(query_indices), -1
    )
    n_probes = 1
    while True:
        n_probes = min(4 * n_probes, hasher.n_buckets)
        hits = [
            hasher.buckets(points, table, n_probes)[query_indices]
            == neighbour_buckets[:, [table]]
            for table in range(hasher.n_tables)
        ]
        recalls = np.logical_or.accumulate(np.any(hits, axis=0), axis=1).mean(axis=0)
        if recalls[-1] >= min(target_recall, 1):
            return int(np.argmax(recalls >= min(target_recall, 1))) + 1


def _brute_force_search(
    vectors: DataFrame, queries: DataFrame, k: int, dimension: int
) -> DataFrame:
    """Run an exact search by assigning everything to one bucket, which is split into tiles of queries and vectors."""
    vectors, queries = (
        rows.withColumn("buckets", F.array(F.lit(0))) for rows in (vectors, queries)
    )
    return _select_top_k(_rerank(vectors, queries, k, dimension), k)


def _rerank(
    vectors: DataFrame, queries: DataFrame, k: int, dimension: int
) -> DataFrame:
    """Return each query's top ``k`` from every tile of the ``buckets`` it probes, omitting scores below its ``floor``."""
    index_side, probe_side = (
        rows.select(
            F.explode("buckets").alias("bucket"),
            F.lit(is_probe).alias("probe"),
            "vec_id",
            "embedding",
            "floor",
        )
        for rows, is_probe in ((vectors, False), (queries, True))
    )
    tiles = with_tiles(index_side.union(probe_side), "vec_id", TILE_SIDE)
    schema = "query_id long, vec_id long, score double"
    return map_groups(
        tiles, "tile", partial(_score_tiles, k, dimension), schema, ["probe"]
    )


def _score_tiles(k: int, dimension: int, batch: pa.RecordBatch) -> list:
    ids = batch["vec_id"].to_numpy()
    vectors = _to_padded_matrix(batch["embedding"], dimension)
    is_probe = batch["probe"].to_numpy(zero_copy_only=False)
    min_scores = batch["floor"].fill_null(-np.inf).to_numpy()
    norms = np.linalg.norm(vectors, axis=1)
    candidates = [np.empty((2, 0), np.int64)]
    for start, end in pairwise(run_offsets(batch["tile"].to_numpy())):
        index_rows = np.arange(start, end - np.count_nonzero(is_probe[start:end]))
        for query_rows in (
            iter_chunks(np.arange(start + len(index_rows), end), ROW_BATCH_SIZE)
            if len(index_rows)
            else ()
        ):
            not_self = ids[query_rows, None] != ids[index_rows]
            approx_scores = np.where(
                not_self, vectors[query_rows] @ vectors[index_rows].T, -np.inf
            )
            kth_score = (
                np.partition(approx_scores, -k, axis=1)[:, -k]
                if len(index_rows) > k
                else -np.inf
            )
            cutoff = (
                np.maximum(kth_score, min_scores[query_rows])
                - ROUNDING_TOLERANCE * norms[query_rows] * norms[index_rows].max()
            )
            query_idx, vector_idx = np.nonzero(
                not_self & (approx_scores >= cutoff[:, None])
            )
            candidates.append(np.stack([query_rows[query_idx], index_rows[vector_idx]]))
    query_idx, vector_idx = np.concatenate(candidates, axis=1)
    # Sum components in a fixed order so that a pair scores the same in every tile and equal vectors get equal scores.
    scores = sum(
        component[query_idx] * component[vector_idx]
        for component in np.ascontiguousarray(vectors.T)
    )
    order = np.lexsort([ids[vector_idx], -scores, query_idx])
    query_offsets = run_offsets(query_idx[order])
    top_k = order[
        concat_ranges(query_offsets[:-1], np.minimum(np.diff(query_offsets), k))
    ]
    return [ids[query_idx[top_k]], ids[vector_idx[top_k]], scores[top_k]]


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    ranked = top_per_group(candidates, "query_id", [F.desc("score"), "vec_id"], k)
    return ranked.select("query_id", F.col("place").alias("rank"), "vec_id", "score")


def _to_padded_matrix(column: pa.ListArray, dimension: int) -> np.ndarray:
    values, offsets = flatten(column)
    if len(values) == len(column) * dimension:
        return values.astype(np.float64).reshape(-1, dimension)
    padded = np.zeros((len(column), dimension))
    rows = parent_indices(offsets)
    padded[rows, np.arange(len(values)) - offsets[rows]] = values
    return padded
