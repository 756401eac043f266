"""Mean silhouette score using Euclidean distance, computed in time linear in the number of points.

MLlib's evaluator uses squared distances, which gives a different score, and the exact definition needs all pairwise
distances. This module summarises each cluster as a grid of cells. The mean distance from a point to the members
of a cell with centre c and variance v lies between |x - c| and sqrt(|x - c|^2 + v), so scoring every point
against the cells gives both an estimate and a guaranteed error bound. The grid is refined until that
bound meets the tolerance. The grid is broadcast, so each task scores its points locally.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillscope.operators.arrays import iter_chunks, to_matrix, squared_distances
from tillscope.operators.joins import with_group_totals
from tillscope.operators.layout import repartition_if_small
from tillscope.sources.scratch import materialize

# Grid resolutions (cells per cluster radius, near the centre), tried in order up to the limit of double precision.
RESOLUTIONS = tuple(3 << exponent for exponent in range(52))
MAX_CELLS = 4_000_000
CHUNK_DISTANCES = 16_000


def mean_silhouettes(
    points: DataFrame,
    by: str,
    key: str,
    label: str,
    features: Sequence[str],
    tolerance: float = 0.02,
) -> DataFrame:
    """Return one row per ``by`` group with ``n_points``, ``n_clusters``, ``silhouette`` and its ``error_bound``.

    ``inertia``, the within-cluster sum of squared distances, is included at no extra cost.
    A point in a singleton cluster scores 0. A group with only one cluster has a null silhouette. Raises
    ``ValueError`` if no grid of at most ``MAX_CELLS`` cells can guarantee ``tolerance``.
    """
    cluster_stats = {
        "radius": F.sqrt(_total_variance(features)),
        **{f"centre_{name}": F.avg(name) for name in features},
    }
    renamed = points.select(by, key, label, *features).toDF(
        "model", "key", "label", *features
    )
    enriched = with_group_totals(
        renamed, ["model", "label"], cluster_stats, spread_by="key"
    )
    for resolution in RESOLUTIONS:
        grid = (
            _aggregate_cells(enriched, features, resolution)
            .limit(MAX_CELLS + 1)
            .toArrow()
        )
        if len(grid) > MAX_CELLS:
            break
        scores = materialize(
            _compute_scores(
                repartition_if_small(renamed, "key").drop("key"),
                grid.sort_by("label"),
                features,
            )
        )
        if scores.filter(F.col("error_bound") > tolerance).isEmpty():
            return scores.withColumnRenamed("model", by)
    raise ValueError(
        f"no grid of at most {MAX_CELLS} cells proves every silhouette to be within {tolerance}"
    )


def _total_variance(features: Sequence[str]) -> Column:
    return sum(F.var_pop(name) for name in features)


def _aggregate_cells(
    points: DataFrame, features: Sequence[str], resolution: int
) -> DataFrame:
    # Cells widen with distance from the centre, so the cell count grows very slowly with the data size.
    offsets = (
        F.try_divide(F.col(name) - F.col(f"centre_{name}"), "radius")
        for name in features
    )
    cells = points.groupBy(
        "model", "label", *(F.floor(F.asinh(offset) * resolution) for offset in offsets)
    ).agg(
        F.count("*").alias("n"),
        _total_variance(features).alias("variance"),
        F.sum(F.col("radius") * F.col("radius")).alias("inertia"),
        *(F.avg(name).alias(name) for name in features),
    )
    return cells.select("model", "label", "n", "variance", "inertia", *features)


def _compute_scores(
    points: DataFrame, grid: pa.Table, features: Sequence[str]
) -> DataFrame:
    broadcast_grid = points.sparkSession.sparkContext.broadcast(grid)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for model in batch["model"].unique():
                block, cells = (
                    rows.filter(pc.equal(rows["model"], model))
                    for rows in (batch, broadcast_grid.value)
                )
                yield from _score_block(block, cells, features).to_batches()

    metrics_schema = "clusters long, inertia double, n long, low double, estimate double, high double"
    partial_sums = points.mapInArrow(
        score_batches, f"model {dict(points.dtypes)['model']}, {metrics_schema}"
    )
    n = F.sum("n")
    estimate = F.sum("estimate")
    is_defined = F.max("clusters") > 1
    return partial_sums.groupBy("model").agg(
        n.alias("n_points"),
        F.max("clusters").cast("int").alias("n_clusters"),
        F.max("inertia").alias("inertia"),
        F.when(is_defined, estimate / n).alias("silhouette"),
        F.when(
            is_defined,
            F.greatest(F.sum("high") - estimate, estimate - F.sum("low")) / n,
        ).alias("error_bound"),
    )


def _score_block(
    block: pa.RecordBatch, grid: pa.Table, features: Sequence[str]
) -> pa.Table:
    labels, cluster_starts = np.unique(
        grid.column("label").to_numpy(), return_index=True
    )
    cluster_idx = np.searchsorted(labels, block.column("label").to_numpy())
    centres, (sizes, variances, inertias) = (
        to_matrix(grid, features),
        to_matrix(grid, ["n", "variance", "inertia"]).T.copy(),
    )
    low = estimate = high = 0.0
    if len(labels) > 1:
        chunks = iter_chunks(to_matrix(block, features), CHUNK_DISTANCES // len(grid))
        distances = np.hstack(
            [
                _distance_sums(chunk, centres, sizes, variances, cluster_starts)
                for chunk in chunks
            ]
        )
        low, estimate, high = _silhouette_sums(
            distances, cluster_idx, np.add.reduceat(sizes, cluster_starts)
        )
    model_stats = {"clusters": [len(labels)], "inertia": [inertias.sum()]}
    partial_sums = {
        "n": [len(block)],
        "low": [low],
        "estimate": [estimate],
        "high": [high],
    }
    return pa.table({"model": grid.column("model")[:1], **model_stats, **partial_sums})


def _distance_sums(
    points: np.ndarray,
    centres: np.ndarray,
    sizes: np.ndarray,
    variances: np.ndarray,
    cluster_starts: np.ndarray,
) -> np.ndarray:
    """Return the lower bound, estimate and upper bound of each point's total distance to each cluster's members."""
    squared = squared_distances(points, centres)
    low = np.add.reduceat(np.sqrt(squared) * sizes, cluster_starts, axis=1)
    high = np.add.reduceat(np.sqrt(squared + variances) * sizes, cluster_starts, axis=1)
    # Only variance orthogonal to the point-to-centre direction (d - 1 of d dimensions) increases the mean distance.
    return np.stack([low, high - (high - low) / points.shape[1], high])


def _silhouette_sums(
    distance_sums: np.ndarray, cluster_idx: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Return the lower bound, estimate and upper bound of the sum of the points' silhouette scores."""
    point_idx = np.arange(len(cluster_idx))
    # Reverse the bounds, since the largest intra-cluster distance gives the lowest silhouette.
    intra_dist = distance_sums[::-1, point_idx, cluster_idx] / np.maximum(
        sizes[cluster_idx] - 1, 1
    )
    mean_distances = distance_sums / sizes
    mean_distances[:, point_idx, cluster_idx] = np.inf
    inter_dist = mean_distances.min(axis=2)
    scale = np.maximum(intra_dist, inter_dist)
    is_defined = (scale > 1e-12) & (sizes[cluster_idx] > 1)
    return np.divide(
        inter_dist - intra_dist, scale, out=np.zeros_like(scale), where=is_defined
    ).sum(axis=1)
