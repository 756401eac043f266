"""NumPy helpers for operators that process Arrow batches inside tasks."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa


def to_matrix(batch: pa.RecordBatch | pa.Table, columns: Sequence[str]) -> np.ndarray:
    """Stack ``columns`` into a 2-D array with one row per input row."""
    return np.column_stack([batch.column(name).to_numpy() for name in columns])


def iter_chunks(array: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """Yield consecutive slices of at most ``size`` rows (minimum one), so that temporaries fit in the CPU cache."""
    size = max(size, 1)
    return (array[start : start + size] for start in range(0, len(array), size))


def squared_distances(centres: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Return squared Euclidean distances, with one row per centre and one column per point."""
    total = np.zeros((len(centres), len(points)))
    for axis in range(points.shape[1]):
        difference = centres[:, axis, None] - np.ascontiguousarray(points[:, axis])
        total += np.square(difference, out=difference)
    return total
