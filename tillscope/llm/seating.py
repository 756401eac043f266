"""Gibbs step for a Pitman-Yor Chinese restaurant process: sample the table count of each dish.

Predictions depend on the seating only through these counts, so all customers of a dish are resampled as a block, with
the seating arrangements marginalised out using generalised Stirling numbers (Teh, 2006; Buntine and Hutter, 2010).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np

from tillscope.llm.hashing import mix64, hashes_to_uniform
from tillscope.llm.ragged import run_offsets

# Dishes with more customers than this are sampled from a saddle-point normal approximation of the conditional.
TABULATED_CUSTOMERS = 256


@dataclass(frozen=True)
class PitmanYor:
    """A Pitman-Yor prior, in which a new table has weight ``strength + discount * tables``."""

    discount: float
    strength: float

    def __post_init__(self) -> None:
        if not (0 < self.discount < 1 and self.strength > 0):
            raise ValueError(
                "the discount must lie strictly between 0 and 1, and the strength above 0"
            )

    def draw_tables(
        self,
        customers: np.ndarray,
        tables: np.ndarray,
        all_tables: np.ndarray,
        parent: np.ndarray,
        keys: np.ndarray,
    ) -> np.ndarray:
        """Sample a new table count for each dish, given its current ``tables`` and its restaurant's ``all_tables``.

        ``parent`` is each dish's probability in the parent restaurant. ``keys`` are hashes that supply the randomness.
        """
        sampled = customers.astype(np.int64)
        is_tabulated = customers <= TABULATED_CUSTOMERS
        order = np.flatnonzero(is_tabulated & (customers > 1))
        order = order[np.argsort(customers[order].astype(np.int16), kind="stable")]
        for start, end in pairwise(run_offsets(customers[order])):
            dishes = order[start:end]
            count = customers[dishes[0]]
            other_tables = all_tables[dishes] - tables[dishes]
            table_mass = (
                self.strength
                + self.discount * (other_tables + np.arange(count)[:, None])
            ) * parent[dishes]
            log_weights = (
                np.log(table_mass).cumsum(axis=0)
                + self._log_stirling[count, 1 : count + 1, None]
            )
            cumulative = np.exp(log_weights - log_weights.max(axis=0)).cumsum(axis=0)
            sampled[dishes] = 1 + (
                cumulative < hashes_to_uniform(keys[dishes]) * cumulative[-1]
            ).sum(axis=0)
        if len(approx_idx := np.flatnonzero(~is_tabulated)):
            backoff = (self.strength + self.discount * all_tables[approx_idx]) * parent[
                approx_idx
            ]
            sampled[approx_idx] = self._draw_crowded(
                customers[approx_idx], backoff, keys[approx_idx]
            )
        return sampled

    @cached_property
    def _log_stirling(self) -> np.ndarray:
        """Log generalised Stirling numbers: entry [c, t] is the log total weight of seating c customers at t tables."""
        log_s = np.full((TABULATED_CUSTOMERS + 1,) * 2, -np.inf)
        log_s[1, 1] = 0
        for count in range(1, TABULATED_CUSTOMERS):
            tables = np.arange(1, count + 1)
            log_existing = log_s[count, tables] + np.log(count - self.discount * tables)
            log_s[count + 1, 1 : count + 2] = np.logaddexp(
                log_s[count, : count + 1], np.append(log_existing, -np.inf)
            )
        return log_s

    def _draw_crowded(
        self, customers: np.ndarray, backoff: np.ndarray, keys: np.ndarray
    ) -> np.ndarray:
        # Find the saddle point 1 - y of exp(backoff * (1 - y ** discount) / discount) by bisection on log y.
        discount = self.discount
        log_y = np.full(len(customers), -256.0)
        for step in 128.0 / 2 ** np.arange(50):
            too_small = (
                np.log(-backoff * np.expm1(log_y) / customers) + (discount - 1) * log_y
                > 0
            )
            log_y += np.where(too_small, step, -step)
        leading_term = -backoff * np.expm1(discount * log_y) / discount
        excess = (1 - discount) * np.expm1(-log_y)
        mean = leading_term + excess * np.exp(-log_y) / (2 * (1 + excess) ** 2)
        variance = np.maximum(leading_term - customers / (1 + excess), 0)
        normal = np.sqrt(-2 * np.log(hashes_to_uniform(keys))) * np.cos(
            2 * np.pi * hashes_to_uniform(mix64(keys))
        )
        return np.clip(np.rint(mean + np.sqrt(variance) * normal), 1, customers)
