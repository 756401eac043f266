"""Cross-polytope LSH (Andoni et al., 2015): rotate a unit vector and hash it to the nearest signed axis."""

from __future__ import annotations

import numpy as np

# Three rounds of random sign flips and a Hadamard transform approximate a random rotation in O(d log d).
ROTATION_STEPS = 3


class CrossPolytopeHash:
    """Hash vectors with norm at most ``longest`` into ``n_tables`` independent tables of ``2 ** bits`` buckets each.

    Indexed vectors are augmented with a coordinate that equalizes their norms, and queries with a zero. This reduces
    maximum inner product search to angular search (Neyshabur and Srebro, 2015). If one polytope has too few vertices
    for ``bits``, several hashes are concatenated, the last using fewer axes.
    """

    def __init__(
        self, dimension: int, longest: float, bits: int, n_tables: int, seed: int
    ) -> None:
        self.dimension = dimension
        self.longest = longest
        self.n_buckets = 1 << bits
        self.n_tables = n_tables
        self._width = 1 << dimension.bit_length()
        polytope_bits = self._width.bit_length()
        self._axes = [
            1 << (min(polytope_bits, bits - offset) - 1)
            for offset in range(0, bits, polytope_bits)
        ]
        shape = n_tables, len(self._axes), ROTATION_STEPS, self._width, 1
        self._signs = np.random.default_rng(seed).choice(np.float32([-1, 1]), shape)

    def on_sphere(self, vectors: np.ndarray, are_queries: bool) -> np.ndarray:
        """Map the rows of ``vectors`` onto the unit sphere, returning one unit vector per column."""
        norms = np.linalg.norm(vectors, axis=1)
        points = np.zeros((self._width, len(vectors)), np.float32)
        points[: self.dimension] = vectors.T / (norms if are_queries else self.longest)
        if not are_queries:
            points[self.dimension] = np.sqrt(
                np.maximum(1 - (norms / self.longest) ** 2, 0)
            )
        return points

    def buckets(self, points: np.ndarray, table: int, k: int) -> np.ndarray:
        """Return each point's ``k`` nearest buckets in ``table``, its own first. Ids are unique across tables."""
        buckets, scores = np.full((points.shape[1], 1), table), np.zeros(
            (points.shape[1], 1), np.float32
        )
        for signs, n_axes in zip(self._signs[table], self._axes, strict=True):
            rotated = points
            for step_signs in signs:
                rotated = hadamard_transform(rotated * step_signs)
            vertex_scores = np.concatenate([rotated[:n_axes], -rotated[:n_axes]]).T
            nearest = _top_k_indices(vertex_scores, k)
            # Prune to i * j <= k: the i-th best bucket with the j-th best vertex ranks below i * j - 1 other pairs.
            bucket_idx, vertex_idx = np.nonzero(
                np.outer(*(np.arange(1, a.shape[1] + 1) for a in (buckets, nearest)))
                <= k
            )
            combined_scores = (
                scores[:, bucket_idx]
                + np.take_along_axis(vertex_scores, nearest, 1)[:, vertex_idx]
            )
            top_k = _top_k_indices(combined_scores, k)
            buckets = np.take_along_axis(
                buckets[:, bucket_idx] * 2 * n_axes + nearest[:, vertex_idx], top_k, 1
            )
            scores = np.take_along_axis(combined_scores, top_k, 1)
        return buckets


def hadamard_transform(matrix: np.ndarray) -> np.ndarray:
    """Apply the fast Walsh-Hadamard transform to each column in place. Column length must be a power of two."""
    n_rows, n_cols = matrix.shape
    for level in range(n_rows.bit_length() - 1):
        upper, lower = matrix.reshape(-1, 2, n_cols << level).swapaxes(0, 1)
        difference = upper - lower
        upper += lower
        lower[:] = difference
    matrix *= n_rows**-0.5
    return matrix


def _top_k_indices(values: np.ndarray, k: int) -> np.ndarray:
    return (
        values.argmax(axis=1, keepdims=True)
        if k == 1
        else np.argsort(-values, kind="stable")[:, :k]
    )
