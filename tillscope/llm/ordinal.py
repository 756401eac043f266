"""Cumulative-link (proportional odds) regression: P(grade > g) = sigmoid(score - threshold[g])."""

from __future__ import annotations

import numpy as np

MAX_STEPS = 50
# Stop fitting when a Newton step's predicted loss reduction falls below this.
TOLERANCE = 1e-3


def fit_cumulative_link(
    features: np.ndarray, grades: np.ndarray, n_grades: int, ridge: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the weights and ascending thresholds that maximise the penalised likelihood, using damped Newton steps.

    Adds one pseudo-observation with zero features per grade, keeping thresholds finite and distinct if a grade is absent.
    """
    n_weights = features.shape[1]
    pseudo_scores = np.zeros(n_grades)
    grades = np.concatenate([grades, np.arange(n_grades)]).astype(np.int64)
    # One-hot encode the upper and lower threshold of each example's grade.
    upper_mask = np.eye(n_grades)[grades, :-1]
    lower_mask = np.eye(n_grades)[grades, 1:]

    def compute_logits(parameters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        scores = np.concatenate(
            [features @ parameters[:n_weights].astype(features.dtype), pseudo_scores]
        )
        thresholds = np.concatenate([[-np.inf], parameters[n_weights:], [np.inf]])
        return thresholds[grades + 1] - scores, thresholds[grades] - scores

    def compute_loss(parameters: np.ndarray) -> float:
        if np.any(np.diff(parameters[n_weights:]) <= 0):
            return np.inf
        upper, lower = compute_logits(parameters)
        neg_log_likelihood = (
            np.logaddexp(0, -upper)
            + np.logaddexp(0, lower)
            - np.log(-np.expm1(lower - upper))
        )
        return neg_log_likelihood.sum() + ridge / 2 * np.sum(
            parameters[:n_weights] ** 2
        )

    empirical_cdf = np.cumsum(np.bincount(grades))[:-1] / len(grades)
    parameters = np.concatenate(
        [np.zeros(n_weights), np.log(empirical_cdf / (1 - empirical_cdf))]
    )
    for _ in range(MAX_STEPS):
        upper, lower = compute_logits(parameters)
        p_above = _sigmoid(-upper)
        p_below = _sigmoid(lower)
        gap_term = 1 / np.expm1(upper - lower)
        upper_curvature = upper_mask.T * p_above * (1 - p_above)
        lower_curvature = lower_mask.T * p_below * (1 - p_below)
        gap_jacobian = upper_mask - lower_mask
        curvature = (upper_curvature + lower_curvature)[:, : len(features)].astype(
            features.dtype
        )
        weight_gradient = (p_above - p_below)[: len(features)].astype(
            features.dtype
        ) @ features
        gradient = np.concatenate(
            [
                weight_gradient + ridge * parameters[:n_weights],
                p_below @ lower_mask - p_above @ upper_mask - gap_term @ gap_jacobian,
            ]
        )
        scaled = features * np.sqrt(curvature.sum(axis=0))[:, None]
        cross_hessian = -curvature @ features
        threshold_hessian = (
            upper_curvature @ upper_mask
            + lower_curvature @ lower_mask
            + (gap_jacobian.T * gap_term * (1 + gap_term)) @ gap_jacobian
        )
        hessian = np.block(
            [
                [scaled.T @ scaled + ridge * np.eye(n_weights), cross_hessian.T],
                [cross_hessian, threshold_hessian],
            ]
        )
        step = np.linalg.solve(hessian, gradient)
        current_loss = compute_loss(parameters)
        while (
            step @ gradient > TOLERANCE
            and compute_loss(parameters - step) > current_loss
        ):
            step /= 2
        if step @ gradient <= TOLERANCE:
            break
        parameters -= step
    return parameters[:n_weights], parameters[n_weights:]


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
