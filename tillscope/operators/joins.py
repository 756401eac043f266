"""Skew-resistant joins and shuffles for data where one key holds a large share of the rows."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillscope.operators.layout import fits_broadcast
from tillscope.sources.scratch import create_local_dataframe, materialize

# A key is hot if it exceeds this share of an average shuffle partition and has enough rows to be worth salting.
# Hot keys are detected by sampling, which affects only the query plan, never the result.
HOT_SHARE = 0.25
HOT_ROWS = 20_000
SAMPLE_FRACTION = 0.01
# A stream cannot be sampled for hot keys, so every key gets this many salt buckets.
STREAM_SALT_BUCKETS = 16


def lookup(
    facts: DataFrame,
    dimension: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    spread_by: str,
) -> DataFrame:
    """Join ``facts`` to a ``dimension`` that has few rows per key (inner, left, semi or anti).

    The dimension is broadcast if it fits the session's broadcast threshold. Otherwise, fact rows with hot keys
    are salted by the ``spread_by`` column, and only those keys' dimension rows are replicated. The salt is a
    deterministic hash, so a retried task sends each row to the same partition.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    if any(dict(facts.dtypes)[key] != dict(dimension.dtypes)[key] for key in join_keys):
        raise TypeError(
            f"{join_keys} must have the same types on both sides, or equal keys would hash differently"
        )
    if fits_broadcast(dimension):
        return facts.join(F.broadcast(dimension), join_keys, how)
    if facts.isStreaming:
        facts, dimension = (
            df.withColumn("_ways", F.lit(STREAM_SALT_BUCKETS))
            for df in (facts, dimension)
        )
    elif (hot_keys_df := _find_hot_keys(facts, join_keys)) is not None:
        facts, dimension = (
            _with_salt_bucket_count(df, join_keys, hot_keys_df)
            for df in (facts, dimension)
        )
    else:
        return facts.join(dimension, join_keys, how)
    salted_df = facts.withColumn("_salt", F.pmod(F.hash(spread_by), "_ways"))
    replicated_df = dimension.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.col("_ways") - 1))
    )
    return salted_df.join(replicated_df, [*join_keys, "_salt"], how).drop(
        "_salt", "_ways"
    )


def split_hot_keys(
    rows: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Return non-hot rows repartitioned by key, and hot-key rows unshuffled (``None`` if there are none).

    Subsequent aggregations and windows on these keys reuse this single shuffle for the non-hot rows, while
    the hot-key rows should go through steps that pre-aggregate before shuffling.
    """
    hot_keys_df = _find_hot_keys(rows, keys)
    if hot_keys_df is None:
        return rows.repartition(*keys), None
    tagged_df = _with_salt_bucket_count(rows, keys, hot_keys_df)
    return tagged_df.filter("_ways = 1").drop("_ways").repartition(
        *keys
    ), tagged_df.filter("_ways > 1").drop("_ways")


def with_totals(rows: DataFrame, aggregations: Mapping[str, Column]) -> DataFrame:
    """Add global aggregates to every row as literal columns.

    Avoids a window, which would move all rows to one partition. ``rows`` is read twice, so materialize it
    if it is expensive to compute.
    """
    totals_df = rows.agg(*(expr.alias(name) for name, expr in aggregations.items()))
    # Collect the values as strings to avoid Python time zone conversion; doubles round-trip exactly.
    (totals_row,) = totals_df.selectExpr(
        *(f"string(`{name}`) AS `{name}`" for name in aggregations)
    ).collect()
    return rows.withColumns(
        {name: F.lit(totals_row[name]).cast(dtype) for name, dtype in totals_df.dtypes}
    )


def with_group_totals(
    rows: DataFrame,
    by: Sequence[str],
    aggregations: Mapping[str, Column],
    *,
    spread_by: str,
) -> DataFrame:
    """Add per-group aggregates to every row without shuffling an entire group into one partition."""
    totals_df = materialize(
        rows.groupBy(*by).agg(
            *(expr.alias(name) for name, expr in aggregations.items())
        )
    )
    return lookup(rows, totals_df, by, spread_by=spread_by)


def _find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return the hash and salt bucket count of each hot key, or ``None`` if there are no hot keys.

    The result is capped at ``1 / HOT_SHARE`` hot keys per shuffle partition, regardless of the size of ``rows``.
    """
    max_hot_keys = math.ceil(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")) / HOT_SHARE
    )
    counts_df = (
        rows.sample(SAMPLE_FRACTION, seed=0)
        .select(F.xxhash64(*keys).alias("_key"))
        .rollup("_key")
        .count()
    )
    (_, sample_size), *top_keys = counts_df.orderBy(F.desc("count"), "_key").take(
        max_hot_keys + 1
    ) or [(None, 0)]
    rows_per_bucket = max(sample_size / max_hot_keys, HOT_ROWS * SAMPLE_FRACTION)
    bucket_counts = [
        (key, math.ceil(count / rows_per_bucket))
        for key, count in top_keys
        if count > rows_per_bucket
    ]
    return (
        create_local_dataframe(rows.sparkSession, bucket_counts, "_key long, _ways int")
        if bucket_counts
        else None
    )


def _with_salt_bucket_count(
    rows: DataFrame, keys: Sequence[str], hot_keys_df: DataFrame
) -> DataFrame:
    tagged_df = rows.withColumn("_key", F.xxhash64(*keys)).join(
        F.broadcast(hot_keys_df), "_key", "left"
    )
    return tagged_df.drop("_key").fillna(1, "_ways")
