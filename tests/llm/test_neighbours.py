"""Test cross-polytope LSH and compare approximate nearest neighbour search with brute force."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.support import with_conflicting_columns
from tests.support import assert_rows
from tillscope.llm import neighbours
from tillscope.llm.cross_polytope import CrossPolytopeHash, hadamard_transform
from tillscope.llm.neighbours import nearest_neighbours
from tillscope.llm.queries import embedding_neighbours
from tillscope.sources.scratch import create_local_dataframe, materialize


def create_vectors_df(spark, rows):
    return materialize(
        create_local_dataframe(spark, rows, "vec_id long, embedding array<float>")
    )


def compute_recall(result, vectors, query_ids, k):
    """Return recall@k, asserting that every query has k correctly ranked rows with exact scores."""
    rows_per_query = np.array(sorted(row[:4] for row in result.collect())).reshape(
        len(query_ids), k, 4
    )
    hits = 0
    for query_id, rows in zip(query_ids, rows_per_query, strict=True):
        scores = (vectors.astype(float) * vectors[query_id]).sum(axis=1)
        scores[query_id], ids = -np.inf, rows[:, 2].astype(int)
        assert rows[:, :2].tolist() == [[query_id, rank] for rank in range(1, k + 1)]
        assert rows[:, 3] == pytest.approx(scores[ids], abs=1e-12)
        assert np.lexsort([ids, -rows[:, 3]]).tolist() == list(range(k))
        hits += len(set(ids) & set(np.argsort(-scores, kind="stable")[:k]))
    return hits / (k * len(query_ids))


def test_hadamard_transform_matches_sylvester_matrix():
    sylvester = np.array(
        [
            [(-1) ** (row & column).bit_count() for column in range(16)]
            for row in range(16)
        ]
    )
    assert hadamard_transform(np.eye(16)) == pytest.approx(sylvester / 4)


def test_probe_sequence_has_stable_prefix_and_covers_all_buckets():
    hasher = CrossPolytopeHash(dimension=7, longest=9.0, bits=6, n_tables=2, seed=0)
    points = hasher.on_sphere(
        np.random.default_rng(0).normal(size=(50, 7)), are_queries=True
    )
    all_buckets = hasher.buckets(points, 1, 64)
    assert (np.sort(all_buckets) == np.arange(64, 128)).all()
    assert all(
        (hasher.buckets(points, 1, n_probes) == all_buckets[:, :n_probes]).all()
        for n_probes in (1, 5, 20)
    )


def test_query_meets_recall_target(spark, sample_data):
    table = pq.read_table(sample_data / "sf0.1" / "embeddings.parquet").sort_by(
        "vec_id"
    )
    vectors = np.array(table["embedding"].to_pylist(), np.float32)
    result = embedding_neighbours(spark, str(sample_data / "sf0.1"))
    assert (
        0.95
        <= compute_recall(result, vectors, range(0, len(vectors), 20), 20)
        == result.first().measured_recall
    )


def test_recall_with_varying_norms_and_heavily_duplicated_vector(
    spark, setting, monkeypatch
):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(neighbours, "TILE_SIDE", 64)
    monkeypatch.setattr(neighbours, "BUCKET_ROWS", 10)
    rng = np.random.default_rng(1)
    vectors = (rng.normal(size=(3000, 12)) * rng.uniform(0.2, 2, (3000, 1))).astype(
        np.float32
    )
    vectors[::3] = 2.5
    vectors_df = create_vectors_df(spark, enumerate(vectors.tolist()))
    result = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 10 = 0"), k=10, sample_queries=100
    )
    assert (
        result.probes < 64
        and compute_recall(result.neighbours, vectors, range(0, 3000, 10), 10) >= 0.9
    )


def test_ignores_invalid_rows_and_breaks_ties_by_smallest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ]
    valid_vector_rows = [
        (1, [1.0, 0.0]),
        (2, [2.0, 5.0]),
        (3, [2.0]),
        (3, [2.0]),
        (4, [-1.0, 1.0]),
        (None, [9.0, 9.0]),
    ]
    vectors_df = with_conflicting_columns(
        create_vectors_df(spark, [*valid_vector_rows, *enumerate(invalid_vectors, 10)])
    )
    result = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id = 1 OR vec_id >= 10"), k=20
    )
    assert_rows(result.neighbours, [(1, 1, 2, 2.0), (1, 2, 3, 2.0), (1, 3, 4, -1.0)])


def test_empty_input_returns_no_rows(spark):
    assert (
        nearest_neighbours(
            create_vectors_df(spark, []), create_vectors_df(spark, []), k=3
        ).neighbours.collect()
        == []
    )
