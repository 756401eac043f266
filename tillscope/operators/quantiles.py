"""Exact quantiles for groups of any size.

Spark's ``percentile`` holds all distinct values of a group in one task. Clamping the values to a bracket
around a quantile does not change that quantile. For large groups, an approximate quantile sketch therefore
finds a narrow bracket first, so that ``percentile`` sees few distinct values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillscope.operators.joins import lookup
from tillscope.operators.summaries import aggregate_summaries
from tillscope.sources.scratch import materialize

# Maximum number of values per group that a single task holds in memory.
MAX_VALUES_IN_TASK = 200_000
# Each narrowing pass splits a bracket into this many slices, with a rank error of at most one slice, and keeps
# MARGIN slices on either side of the target rank.
SLICES = 1024
MARGIN = 3


def exact_quantiles(
    df: DataFrame,
    by: str,
    value_col: str,
    probabilities: Sequence[float],
    max_values: int = MAX_VALUES_IN_TASK,
) -> DataFrame:
    """Return one row per group with a ``quantiles`` array, interpolated at position ``p * (n - 1)``.

    Null values are ignored; ``by`` must not contain nulls. ``df`` is scanned twice, plus once for every factor
    of 100 by which the largest group exceeds ``max_values``.
    """
    values = df.select(by, F.col(value_col).cast("double").alias("value"))
    large_groups = (
        values.groupBy(by)
        .agg(F.count("value").alias("n"))
        .filter(F.col("n") > max_values)
    )
    bracket_size = large_groups.agg(F.max("n")).first()[0]
    if bracket_size is None:
        counts = values.groupBy(by, "value").count()
        return counts.groupBy(by).agg(
            F.percentile("value", list(probabilities), F.col("count")).alias(
                "quantiles"
            )
        )

    unbounded = _bracket(F.lit(float("-inf")), F.lit(float("inf")))
    brackets = materialize(
        large_groups.select(
            by, F.array_repeat(unbounded, len(probabilities)).alias("brackets")
        )
    )
    while bracket_size > max_values:
        narrowed = F.array(
            *(
                _narrow_bracket(F.col("brackets")[i], p)
                for i, p in enumerate(probabilities)
            )
        )
        joined = lookup(values, brackets, by, spread_by="value")
        brackets = materialize(joined.groupBy(by).agg(narrowed.alias("brackets")))
        bracket_size = bracket_size * (2 * MARGIN + 4) // SLICES

    clamped = (
        _clamp_to_bracket(F.col("brackets")[i]).alias(f"value_{i}")
        for i in range(len(probabilities))
    )
    counts = (
        lookup(values, brackets, by, "left", spread_by="value")
        .groupBy(by, *clamped)
        .count()
    )
    quantiles = F.array(
        *(
            F.percentile(f"value_{i}", p, F.col("count"))
            for i, p in enumerate(probabilities)
        )
    )
    return counts.groupBy(by).agg(
        F.when(F.count("value_0") > 0, quantiles).alias("quantiles")
    )


def exact_quantile(df: DataFrame, value_col: str, probability: float) -> float | None:
    """Return one exact quantile of a whole column, or None if it has no non-null values."""
    flagged = df.select(F.col(value_col).isNotNull().alias("present"), value_col)
    results = exact_quantiles(flagged, "present", value_col, [probability]).collect()
    return next((row.quantiles[0] for row in results if row.present), None)


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column with its count, mean, sample standard deviation, min, max and exact quartiles."""
    values = df.select(*(F.col(name).cast("double") for name in columns))
    values = values.unpivot([], list(columns), "feature", "value")
    quartiles = exact_quantiles(values, "feature", "value", [0.25, 0.5, 0.75])
    stats = aggregate_summaries(df, map(_summary_aggregates, columns))
    quartile_cols = [
        F.col("quantiles")[i].alias(name)
        for i, name in enumerate(("p25", "p50", "p75"))
    ]
    return stats.join(quartiles, "feature", "left").select(
        "feature", "n", "mean", "std", "minimum", *quartile_cols, "maximum"
    )


def _summary_aggregates(name: str) -> dict[str, Column | str]:
    return {
        "feature": name,
        "n": F.count(name),
        "mean": F.avg(name),
        "std": F.stddev_samp(name),
        "minimum": F.min(name).cast("double"),
        "maximum": F.max(name).cast("double"),
    }


def _bracket(low: Column, high: Column) -> Column:
    return F.struct(low.alias("low"), high.alias("high"))


def _clamp_to_bracket(bracket: Column) -> Column:
    """Clamp ``value`` to the bracket. Small groups have a null bracket, which ``least`` and ``greatest`` ignore."""
    return F.when(
        F.col("value").isNotNull(),
        F.least(F.greatest("value", bracket.low), bracket.high),
    )


def _narrow_bracket(bracket: Column, probability: float) -> Column:
    """Return an aggregate for a narrower bracket that still contains both values adjacent to the quantile."""
    value = F.col("value")
    interior_value = F.when((value > bracket.low) & (value < bracket.high), value)
    fractions = F.expr(
        f"array({', '.join(f'{i / SLICES}D' for i in range(SLICES + 1))})"
    )
    boundaries = F.percentile_approx(interior_value, fractions, SLICES)
    rank = (F.count(value) - 1) * probability - F.count_if(value <= bracket.low)

    def get_boundary(position: Column, margin: int) -> Column:
        relative_rank = F.least(
            F.greatest(F.try_divide(position, F.count(interior_value)), F.lit(0.0)),
            F.lit(1.0),
        )
        return F.get(boundaries, (F.round(relative_rank * SLICES) + margin).cast("int"))

    return _bracket(
        F.coalesce(get_boundary(rank - 1, -MARGIN), F.min(bracket.low)),
        F.coalesce(get_boundary(rank + 2, MARGIN), F.max(bracket.high)),
    )
