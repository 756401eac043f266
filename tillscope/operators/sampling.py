"""Deterministic random sampling. Results depend on the data and the seed, not on row order or partitioning."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillscope.operators.ranking import top_per_group


def uniform(key: str, *seeds: Column | int) -> Column:
    """Return a deterministic uniform value in [0, 1) by hashing the row's ``key`` with the seeds."""
    return F.shiftrightunsigned(
        F.xxhash64(*(F.lit(seed) for seed in seeds), key), 11
    ) / float(1 << 53)


def draw_samples(
    df: DataFrame, key: str, n_rows: int, n_samples: int, size: int, seed: int
) -> DataFrame:
    """Draw multiple samples in one pass, adding each row's ``sample`` ID and its position in the sample, ``place``.

    Rows are hashed into buckets sized to exceed ``size`` with high probability, and each sample takes the top rows
    of one bucket. A large input has far more buckets than samples, so very little of it is shuffled. A small input
    has too few buckets, so it is replicated and each replica is bucketed independently.
    """
    n_buckets = max(1, n_rows // math.ceil(size + 8 * math.sqrt(size) + 32))
    replicated = df.withColumn(
        "_deal", F.explode(F.sequence(F.lit(0), F.lit((n_samples - 1) // n_buckets)))
    )
    sample_id = F.col("_deal") * n_buckets + F.floor(
        uniform(key, seed, F.col("_deal")) * n_buckets
    )
    bucketed = (
        replicated.withColumn("sample", sample_id)
        .filter(F.col("sample") < n_samples)
        .drop("_deal")
    )
    n_partitions = min(n_samples, df.sparkSession.sparkContext.defaultParallelism)
    order = [uniform(key, seed, -1, F.col("sample")), key]
    return top_per_group(
        bucketed.repartition(n_partitions, "sample"), "sample", order, size
    )
