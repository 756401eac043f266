"""Helpers for size estimation, partitioning and avoiding repeated evaluation of expensive expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Spark's minimum file split size. Inputs with less data than this per core leave cores idle.
MIN_SPLIT_BYTES = 4 << 20


def estimated_bytes(df: DataFrame) -> int:
    """Return the planner's size estimate without running a job. Scans use file sizes; joins are far overestimated."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(df: DataFrame) -> bool:
    """Whether ``rows`` is within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    return estimated_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def fixed_partition_count(spark: SparkSession) -> int:
    """Return an explicit partition count for shuffles that AQE should not coalesce.

    Uses ``spark.sql.shuffle.partitions``, capped at the number of cores in local mode.
    """
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sc = spark.sparkContext
    return (
        min(n_partitions, sc.defaultParallelism)
        if sc.master.startswith("local")
        else n_partitions
    )


def repartition_if_small(df: DataFrame, key: str) -> DataFrame:
    """Repartition a small input across all cores by a unique ``key``. Large inputs are returned unchanged."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(n_cores, key)
        if estimated_bytes(df) < n_cores * MIN_SPLIT_BYTES
        else df
    )


def evaluate_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns like ``withColumns``, without re-evaluating expensive expressions in downstream filters.

    Catalyst inlines a projected expression into every predicate it pushes down. Wrapping the expressions
    in a generator blocks that pushdown, so each column is computed once per row.
    """
    replaced_names = {name.lower() for name in columns}
    passthrough_cols = [
        f"`{name.replace('`', '``')}`"
        for name in df.columns
        if name.lower() not in replaced_names
    ]
    values = F.struct(*(column.alias(name) for name, column in columns.items()))
    return df.select(*passthrough_cols, F.inline(F.array(values)))
