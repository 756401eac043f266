"""K-means that fits multiple initialisations and values of k in a few passes over the data.

MLlib's ``KMeans`` fits one k from one initialisation, does not accept initial centres, and is sensitive to
partitioning. Here, one pass aggregates all rows into a grid fine enough that even tiny outlying clusters get their own
cells. Each run is seeded and fitted in parallel on these weighted cells. Lloyd's algorithm then refines all runs
together on the full dataset, and the one with the lowest inertia is selected for each k. No step subsamples the rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillscope.operators.arrays import to_matrix, squared_distances

MAX_ITERATIONS = 300
# Cells per standard deviation near the mean. Cells widen in the tails, so their count barely grows with the data.
GRID_RESOLUTION = 8
# Number of random candidates evaluated for each additional centre in greedy k-means++.
SEEDING_TRIALS = 3
# Convergence tolerances on the sum of squared centre shifts, for model selection and the final fit respectively.
CHOICE_TOLERANCE, FIT_TOLERANCE = 2e-3, 2e-5


@dataclass(frozen=True)
class KMeansFit:
    """Fitted centres, one per array row, and the number of iterations run.

    Inertia equals the sum of the points' squared norms minus ``explained``.
    """

    centres: np.ndarray
    iterations: int
    explained: float = 0.0


def nearest_centre(
    features: Sequence[str], centres: Mapping[int, Sequence[float]]
) -> Column:
    """Return a struct of the nearest centre's ``squared`` distance and ``label``, breaking ties by lowest label."""
    candidates = []
    for label, centre in centres.items():
        diffs = [
            f"(`{name}` - ({float(value)!r}D))"
            for name, value in zip(features, centre, strict=True)
        ]
        sq_dist = " + ".join(f"{diff} * {diff}" for diff in diffs)
        candidates.append(F.expr(f"struct({sq_dist} AS squared, {label}L AS label)"))
    return F.array_min(F.array(*candidates))


def refine_centres(
    points: DataFrame,
    features: Sequence[str],
    initial_centres: Mapping[int, np.ndarray],
    tolerance: float,
    max_iterations: int = MAX_ITERATIONS,
) -> dict[int, KMeansFit]:
    """Run Lloyd's algorithm for each model until its sum of squared centre shifts is within ``tolerance``.

    Each task pre-aggregates its rows to a count and sum per centre, so no points are shuffled.
    Empty clusters keep their previous centre.
    """
    fits = {
        model: KMeansFit(np.array(centres, dtype=float), 0)
        for model, centres in initial_centres.items()
    }
    active = {model: fit.centres for model, fit in fits.items()}
    schema = "model long, label long, n long, " + ", ".join(
        f"`{name}` double" for name in features
    )
    means = [F.sum(name) / F.sum("n") for name in features]
    for iteration in range(1, max_iterations + 1):
        if not active:
            break
        partial_sums = points.select(*features).mapInArrow(
            partial(_sums_by_centre, models=dict(active)), schema
        )
        updated = {model: centres.copy() for model, centres in active.items()}
        explained = dict.fromkeys(active, 0.0)
        for model, label, size, *mean in (
            partial_sums.groupBy("model", "label").agg(F.sum("n"), *means).collect()
        ):
            updated[model][label] = mean
            explained[model] += size * np.square(mean).sum()
        fits.update(
            {
                model: KMeansFit(centres, iteration, explained[model])
                for model, centres in updated.items()
            }
        )
        active = {
            m: centres
            for m, centres in updated.items()
            if np.square(centres - active[m]).sum() > tolerance
        }
    return fits


def fit_kmeans(
    points: DataFrame,
    features: Sequence[str],
    k_values: Sequence[int],
    n_init: int,
    seed: int,
) -> dict[int, np.ndarray]:
    """Fit centres for each k, sorted by the last feature descending. Requires ``max(k_values)`` distinct points."""
    inits = _fit_on_grid(
        _aggregate_to_grid(points, features), features, k_values, n_init, seed
    )
    if any(len(centres) < k for k, centres in inits):
        fallback_points = _first_distinct_points(points, features, max(k_values))
        inits = [(k, _pad_centres(centres, fallback_points, k)) for k, centres in inits]
    candidates = refine_centres(
        points,
        features,
        dict(enumerate(centres for _, centres in inits)),
        CHOICE_TOLERANCE,
    ).values()
    best_centres = {
        k: _select_best_fit(
            [fit for fit in candidates if len(fit.centres) == k]
        ).centres
        for k in k_values
    }
    fits = refine_centres(points, features, best_centres, FIT_TOLERANCE)
    return {k: fits[k].centres[np.lexsort(-fits[k].centres.T)] for k in k_values}


def count_distinct_points(
    points: DataFrame, features: Sequence[str], limit: int
) -> int:
    """Count distinct points, up to ``limit``, to bound k. Checking the first few rows usually avoids a full scan."""
    if len(set(points.select(*features).take(4 * limit))) >= limit:
        return limit
    return len(_first_distinct_points(points, features, limit))


def _first_distinct_points(
    points: DataFrame, features: Sequence[str], limit: int
) -> np.ndarray:
    return np.array(
        points.select(*features).distinct().orderBy(*features).take(limit), dtype=float
    )


def _aggregate_to_grid(points: DataFrame, features: Sequence[str]) -> DataFrame:
    """Bin points into a grid and return the point count (``weight``) and feature means of each non-empty ``cell``."""
    stats = points.agg(
        *(F.struct(F.avg(name), F.stddev_pop(name)) for name in features)
    ).first()
    scaled = (
        (F.col(name) - mean) / (stddev or 1)
        for name, (mean, stddev) in zip(features, stats, strict=True)
    )
    cell = F.array(
        *(F.floor(F.asinh(value) * GRID_RESOLUTION + 0.5) for value in scaled)
    ).alias("cell")
    return points.groupBy(cell).agg(
        F.count("*").alias("weight"), *(F.avg(name).alias(name) for name in features)
    )


def _fit_on_grid(
    cells: DataFrame,
    features: Sequence[str],
    k_values: Sequence[int],
    n_init: int,
    seed: int,
) -> list[tuple[int, np.ndarray]]:
    """Fit ``n_init`` runs per k on the grid and return the distinct (k, centres) results, ordered by k and run."""
    n_tasks = min(n_init, cells.sparkSession.sparkContext.defaultParallelism)
    replicated = cells.withColumns(
        {"cell": F.xxhash64("cell"), "task": F.explode(F.lit(list(range(n_tasks))))}
    )

    def fit_runs(table: pa.Table) -> pa.Table:
        table = table.sort_by("cell")
        means = np.asfortranarray(to_matrix(table, features))
        weights = table["weight"].to_numpy()
        rows = []
        for run in range(table["task"][0].as_py(), n_init, n_tasks):
            for k in k_values:
                seeds = _kmeans_plus_plus(
                    means, weights, k, np.random.default_rng([seed, k, run])
                )
                rows.append(
                    {
                        "k": k,
                        "start": run,
                        "centres": sorted(
                            _run_local_lloyd(means, weights, seeds).tolist()
                        ),
                    }
                )
        return pa.Table.from_pylist(rows)

    schema = "k long, start long, centres array<array<double>>"
    fits = (
        replicated.repartitionById(n_tasks, "task")
        .groupBy("task")
        .applyInArrow(fit_runs, schema)
    )
    distinct_fits = dict.fromkeys(
        (k, tuple(map(tuple, centres))) for k, _, centres in sorted(fits.collect())
    )
    return [(k, np.array(centres)) for k, centres in distinct_fits]


def _select_best_fit(fits: Sequence[KMeansFit]) -> KMeansFit:
    """Return the fit with the lowest inertia, taking the first of any that tie within floating-point tolerance."""
    max_explained = max(fit.explained for fit in fits)
    return next(fit for fit in fits if fit.explained >= max_explained * (1 - 1e-12))


def _kmeans_plus_plus(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Select k centres with greedy k-means++ (Arthur and Vassilvitskii, 2007), or fewer if distinct points run out."""
    centres = points[rng.choice(len(points), 1, p=weights / weights.sum())]
    (costs,) = squared_distances(centres, points) * weights
    while len(centres) < k and costs.any():
        candidates = points[
            rng.choice(len(points), SEEDING_TRIALS, p=costs / costs.sum())
        ]
        candidate_costs = np.minimum(
            costs, squared_distances(candidates, points) * weights
        )
        best = candidate_costs.sum(axis=1).astype(np.float32).argmin()
        centres = np.vstack([centres, candidates[best]])
        costs = candidate_costs[best]
    return centres


def _pad_centres(
    centres: np.ndarray, fallback_points: np.ndarray, k: int
) -> np.ndarray:
    """Pad ``centres`` to k with the farthest ``fallback_points``. Needed when distinct points share a grid cell."""
    while len(centres) < k:
        centres = np.vstack(
            [
                centres,
                fallback_points[
                    _assign_to_centres(centres, fallback_points)[1].argmax()
                ],
            ]
        )
    return centres


def _run_local_lloyd(
    points: np.ndarray, weights: np.ndarray, centres: np.ndarray
) -> np.ndarray:
    for _ in range(MAX_ITERATIONS):
        totals = _cluster_totals(centres, points, weights)
        sizes = totals[:, :1]
        previous = centres
        centres = np.divide(totals[:, 1:], sizes, out=centres.copy(), where=sizes > 0)
        if np.square(centres - previous).sum() <= FIT_TOLERANCE / 4:
            break
    return centres


def _assign_to_centres(
    centres: np.ndarray, points: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the label and squared distance of each point's nearest centre, breaking ties by lowest label."""
    labels = np.zeros(len(points), np.intp)
    min_sq_dist = np.full(len(points), np.inf)
    for label, centre in enumerate(centres):
        (sq_dist,) = squared_distances(centre[None], points)
        np.maximum(labels, label * (sq_dist < min_sq_dist), out=labels)
        np.minimum(min_sq_dist, sq_dist, out=min_sq_dist)
    return labels, min_sq_dist


def _cluster_totals(
    centres: np.ndarray, points: np.ndarray, weights: np.ndarray | None = None
) -> np.ndarray:
    """Return one row per cluster: its point count (or total weight) followed by its feature sums."""
    labels, _ = _assign_to_centres(centres, points)
    columns = points.T if weights is None else points.T * weights
    return np.column_stack(
        [np.bincount(labels, column, len(centres)) for column in (weights, *columns)]
    )


def _sums_by_centre(
    batches: Iterator[pa.RecordBatch], models: Mapping[int, np.ndarray]
) -> Iterator[pa.RecordBatch]:
    totals, features = {}, []
    for batch in batches:
        features = batch.schema.names
        points = np.asfortranarray(to_matrix(batch, features))
        totals = {
            model: totals.get(model, 0) + _cluster_totals(centres, points)
            for model, centres in models.items()
        }
    for model, total in totals.items():
        labels = np.flatnonzero(total[:, 0])
        sizes, *sums = total[labels].T
        columns = [np.full(len(labels), model), labels, sizes.astype(np.int64), *sums]
        yield pa.record_batch(columns, names=["model", "label", "n", *features])
