"""Summary reports with a fixed set of rows, each aggregated from the same input."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def aggregate_summaries(
    df: DataFrame, summaries: Iterable[Mapping[str, Column | str | int]]
) -> DataFrame:
    """Compute one row per summary in a single pass. Each summary maps column names to aggregates or literals.

    Unlike ``groupBy``, this returns a row for every summary even when no input rows match it.
    """
    structs = (
        F.struct(*(F.lit(value).alias(name) for name, value in summary.items()))
        for summary in summaries
    )
    return df.agg(F.array(*structs).alias("summaries")).select(F.inline("summaries"))


def fingerprint(df: DataFrame) -> str:
    """Return an order-independent content hash of ``df``, which jobs use to detect previously processed input."""
    hashes = F.xxhash64(*df.columns, *map(F.isnull, df.columns)).cast("decimal(38, 0)")
    n_rows, hash_sum = df.agg(F.count("*"), F.sum(hashes)).first()
    return f"{n_rows}-{int(hash_sum or 0) % (1 << 64):016x}"
