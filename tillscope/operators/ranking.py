"""Row numbering and top-N queries. Each function adds a 1-based ``place`` column; ``order`` must have no ties."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillscope.operators.layout import fits_broadcast
from tillscope.sources.scratch import materialize

SortOrder = Sequence[Column | str]

# monotonically_increasing_id stores the row number in this many low bits and the partition ID in the upper bits.
ROW_BITS = 33
# Candidate rows to fetch per requested row, since the join may drop some.
OVERFETCH_FACTOR = 4


def top_rows(df: DataFrame, order: SortOrder, limit: int) -> DataFrame:
    """Return the top ``limit`` rows. Each task keeps a local top-N, so the window sees only ``limit`` rows."""
    return (
        df.orderBy(*order)
        .limit(limit)
        .withColumn("place", F.row_number().over(Window.orderBy(*order)))
    )


def top_after_join(
    df: DataFrame,
    order: SortOrder,
    limit: int,
    join: Callable[[DataFrame], DataFrame],
    then: SortOrder = (),
) -> DataFrame:
    """Return the top ``limit`` rows of ``join(df)``, materialized. ``order`` must rank ``df`` without ties.

    To avoid shuffling a large table for a few rows, its top candidates are joined first. If they yield
    ``limit`` results, no other row can rank higher. Otherwise, this falls back to joining the whole table.
    """
    if not fits_broadcast(df):
        candidates = materialize(df.orderBy(*order).limit(OVERFETCH_FACTOR * limit))
        result = materialize(top_rows(join(candidates), [*order, *then], limit))
        if result.count() == limit:
            return result
    return materialize(top_rows(join(df), [*order, *then], limit))


def top_per_group(df: DataFrame, by: str, order: SortOrder, limit: int) -> DataFrame:
    """Return the top ``limit`` rows of each group.

    Spark truncates each group to ``limit`` rows per task before the shuffle, so skewed groups stay small.
    """
    row_number = F.row_number().over(Window.partitionBy(by).orderBy(*order))
    return df.withColumn("place", row_number).filter(F.col("place") <= limit)


def with_global_row_number(df: DataFrame, order: SortOrder) -> DataFrame:
    """Add a global row number: sort in parallel, then offset each partition by the sizes of the preceding ones."""
    ordered = materialize(
        df.orderBy(*order).withColumn("_position", F.monotonically_increasing_id())
    )
    partition_id = F.shiftright("_position", ROW_BITS).cast("int")
    partition_sizes = dict(ordered.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
        initial=1,
    )
    row_number = F.lit(list(offsets))[partition_id] + F.col("_position") % (
        1 << ROW_BITS
    )
    return ordered.withColumn("place", row_number.cast("int")).drop("_position")
