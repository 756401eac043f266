"""Isolation forest (Liu, Ting and Zhou, 2008), which MLlib does not provide.

Each tree is fitted in a task on its own small sample. The model size depends only on its parameters (about
1 MB for 200 trees), so it is broadcast and scoring takes one pass with no shuffle. Split thresholds are drawn
uniformly from a feature's range, so no feature scaling is needed.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillscope.operators.arrays import to_matrix
from tillscope.operators.sampling import draw_samples

N_TREES = 200
SAMPLE_SIZE = 256

# Each tree is stored as a complete binary tree: node 1 is the root and node i has children 2i and 2i + 1.
# ``relative_depths`` holds the path length divided by the expected path length for each leaf slot.
TREE_SCHEMA = "tree long, features array<long>, thresholds array<double>, relative_depths array<double>"


def fit_forest(
    df: DataFrame,
    key: str,
    features: Sequence[str],
    seed: int,
    n_trees: int = N_TREES,
    sample_size: int = SAMPLE_SIZE,
) -> DataFrame:
    """Fit an isolation forest and return it as a DataFrame with one row per tree, ready to be saved."""
    n_rows = df.count()
    if not n_rows:
        raise ValueError("an isolation forest needs at least one row to learn from")

    def fit_sample(sample: pa.Table) -> pa.Table:
        tree_id = sample.column("sample")[0].as_py()
        tree = _fit_tree(
            to_matrix(sample, features), np.random.default_rng([seed, tree_id])
        )
        return pa.table(
            {"tree": [tree_id], **{name: [values] for name, values in tree.items()}}
        )

    samples = draw_samples(
        df.select(key, *_prepare_features(features)),
        key,
        n_rows,
        n_trees,
        sample_size,
        seed,
    )
    return samples.groupBy("sample").applyInArrow(fit_sample, TREE_SCHEMA)


def with_raw_score(
    df: DataFrame, features: Sequence[str], trees: DataFrame
) -> DataFrame:
    """Add ``raw_score``, ranging from -1 (most anomalous) to 0. Supports batch and streaming DataFrames."""
    forest = df.sparkSession.sparkContext.broadcast(
        trees.toArrow().sort_by("tree").to_pylist()
    )

    @F.arrow_udf("double")
    def raw_score(points: pa.Array) -> pa.Array:
        columns = [column.to_numpy() for column in points.flatten()]
        total_depth = np.zeros(len(points))
        for tree in forest.value:
            total_depth += np.take(
                tree["relative_depths"], _leaf_indices(tree, columns)
            )
        return pa.array(-np.exp2(-total_depth / len(forest.value)))

    return df.withColumn("raw_score", raw_score(F.struct(*_prepare_features(features))))


def expected_path_length(n_rows: int) -> float:
    """Return the average depth at which random splits isolate one of ``n_rows`` points."""
    if n_rows <= 2:
        return float(max(n_rows - 1, 0))
    return 2 * (math.log(n_rows - 1) + np.euler_gamma) - 2 * (n_rows - 1) / n_rows


def _prepare_features(features: Sequence[str]) -> list[Column]:
    """Cast features to float and fill nulls with 0. Single precision masks rounding noise from summation order."""
    return [F.expr(f"coalesce(float(`{name}`), 0F)").alias(name) for name in features]


def _fit_tree(points: np.ndarray, rng: np.random.Generator) -> dict[str, np.ndarray]:
    max_depth = max(1, math.ceil(math.log2(len(points))))
    n_leaves = 1 << max_depth
    # Unsplit nodes keep an infinite threshold, routing all rows left to the leaf slot that stores their path length.
    features = np.zeros(n_leaves, np.int64)
    thresholds = np.full(n_leaves, np.inf)
    depths = np.zeros(n_leaves)
    stack = [(1, 0, points)]
    while stack:
        node, depth, node_points = stack.pop()
        low = node_points.min(axis=0)
        high = node_points.max(axis=0)
        splittable = np.flatnonzero(low < high)
        if depth == max_depth or not len(splittable):
            depths[(node << (max_depth - depth)) - n_leaves] = (
                depth + expected_path_length(len(node_points))
            )
            continue
        feature = splittable[rng.integers(len(splittable))]
        threshold = np.float32(rng.uniform(low[feature], high[feature]))
        features[node], thresholds[node] = feature, (
            threshold if threshold < high[feature] else low[feature]
        )
        goes_right = node_points[:, feature] > thresholds[node]
        stack += [
            (2 * node, depth + 1, node_points[~goes_right]),
            (2 * node + 1, depth + 1, node_points[goes_right]),
        ]
    expected_depth = expected_path_length(len(points))
    relative_depths = depths / expected_depth if expected_depth else np.ones(n_leaves)
    return {
        "features": features,
        "thresholds": thresholds,
        "relative_depths": relative_depths,
    }


def _leaf_indices(tree: dict, columns: Sequence[np.ndarray]) -> np.ndarray:
    """Return each row's leaf index. Splits are vectorised over columns, which is faster than per-row traversal."""
    n_leaves = len(tree["features"])
    index_type = np.min_scalar_type(n_leaves - 1).type

    def traverse(node: int) -> np.ndarray:
        if node >= n_leaves or tree["thresholds"][node] == math.inf:
            return index_type(
                (node << (n_leaves.bit_length() - node.bit_length())) - n_leaves
            )
        left = traverse(2 * node)
        right = traverse(2 * node + 1)
        goes_right = columns[tree["features"][node]] > tree["thresholds"][node]
        return left + goes_right.view(np.uint8) * (right - left)

    return traverse(1)
