"""Threshold checks on ratios of counts, using exact integer arithmetic.

In floating point 0.07 * 100 exceeds 7, so an itemset in exactly 7 of 100 baskets would miss a 7% threshold.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_fraction(threshold: float) -> Fraction:
    """Convert a threshold to a fraction without floating-point representation error, e.g. 0.015 to 3/200."""
    return Fraction(threshold).limit_denominator(10**9)


def min_count_for_share(share: float, total: int) -> int:
    """Return the smallest count that is at least ``share`` of ``total``."""
    return math.ceil(as_fraction(share) * total)


def ratio_meets_threshold(numerator: str, denominator: str, threshold: float) -> Column:
    """Check whether the ratio of two SQL count expressions is at least ``threshold``. A zero denominator passes."""
    fraction = as_fraction(threshold)
    return F.expr(
        f"{product(numerator, fraction.denominator)} >= {product(denominator, fraction.numerator)}"
    )


def product(count: str, factor: str | int) -> str:
    """Return SQL that multiplies two counts as decimals to avoid overflow."""
    return f"CAST({count} AS DECIMAL(38, 0)) * ({factor})"
