"""Feature standardisation and principal component analysis (PCA)."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillscope.operators.joins import with_group_totals, with_totals

# A standard deviation this small relative to the mean is floating-point error, so the feature is treated as constant.
STD_TOLERANCE = 1e-12


def with_z_scores(
    rows: DataFrame,
    features: Mapping[str, Column],
    by: str | None = None,
    spread_by: str | None = None,
) -> DataFrame:
    """Add a ``z_<name>`` column with each feature's z-score, using the population standard deviation.

    Constant features score 0. If ``by`` is set, each group is standardised separately.
    """
    moments = {}
    for name, feature in features.items():
        moments[f"_mean_{name}"] = F.avg(feature)
        moments[f"_std_{name}"] = F.stddev_pop(feature)
    rows = (
        with_group_totals(rows, [by], moments, spread_by=spread_by)
        if by
        else with_totals(rows, moments)
    )
    z_scores = {}
    for name, feature in features.items():
        mean = F.col(f"_mean_{name}")
        std = F.col(f"_std_{name}")
        z_scores[f"z_{name}"] = F.when(
            std > F.abs(mean) * STD_TOLERANCE, (feature - mean) / std
        ).otherwise(0.0)
    return rows.withColumns(z_scores).drop(*moments)


def with_map_coordinates(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add ``pca_x`` and ``pca_y`` by projecting already centred ``features`` onto their top two principal components.

    Each component is oriented so that its largest-magnitude loading is positive, keeping plots comparable across runs.
    """
    covariances = rows.agg(
        *(F.coalesce(F.covar_pop(a, b), F.lit(0.0)) for a in features for b in features)
    ).first()
    _, eigenvectors = np.linalg.eigh(
        np.reshape(covariances, (len(features), len(features)))
    )
    coordinates = {}
    for name, component in (
        ("pca_x", eigenvectors[:, -1]),
        ("pca_y", eigenvectors[:, -2]),
    ):
        weights = component * np.sign(component[np.abs(component).argmax()])
        coordinates[name] = sum(
            F.col(f) * w for f, w in zip(features, weights.tolist(), strict=True)
        )
    return rows.withColumns(coordinates)
