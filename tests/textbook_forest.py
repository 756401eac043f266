"""Recursive reference implementation of isolation forest, following the paper, for validating the library's version."""

import numpy as np
import pandas as pd


def reference_scores(train_points: np.ndarray, points: np.ndarray) -> np.ndarray:
    rng = np.random.default_rng(99)
    sample_size = min(256, len(train_points))

    def average_path_length(n_samples):
        return (
            2 * sum(1 / n for n in range(1, n_samples))
            - 2 * (n_samples - 1) / n_samples
        )

    def compute_path_lengths(sample, rows, depth):
        varying_features = np.flatnonzero(np.ptp(sample, axis=0) > 1e-9)
        if depth == 8 or not len(varying_features):
            return np.full(len(rows), depth + average_path_length(len(sample)))
        feature = rng.choice(varying_features)
        threshold = rng.uniform(sample[:, feature].min(), sample[:, feature].max())
        left_mask = rows[:, feature] <= threshold
        lengths = np.empty(len(rows))
        lengths[left_mask] = compute_path_lengths(
            sample[sample[:, feature] <= threshold], rows[left_mask], depth + 1
        )
        lengths[~left_mask] = compute_path_lengths(
            sample[sample[:, feature] > threshold], rows[~left_mask], depth + 1
        )
        return lengths

    mean_lengths = np.mean(
        [
            compute_path_lengths(
                rng.choice(train_points, sample_size, replace=False), points, 0
            )
            for _ in range(200)
        ],
        axis=0,
    )
    return -(2 ** (-mean_lengths / average_path_length(sample_size)))


def rank_correlation(x: np.ndarray, y: np.ndarray) -> float:
    return pd.Series(x).rank().corr(pd.Series(y).rank())
