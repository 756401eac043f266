"""Apply vectorised functions to a DataFrame in Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillscope.llm.ragged import slices_by_size, run_offsets

# Temporary arrays are many times larger than the input text; this slice size keeps them close to the CPU cache size.
SLICE_BYTES = 1 << 20
# Three copies of each Arrow batch are held off-heap, so text needs a smaller limit than Spark's 64 MB default.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8 << 20

# Maps a record batch to output columns, in output schema order.
BatchFunction = Callable[[pa.RecordBatch], Sequence[np.ndarray | pa.Array]]


def iter_slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield row slices of about ``size`` bytes (text column) or elements (list column), never splitting a value."""
    lengths = (
        column.value_lengths()
        if pa.types.is_list(column.type)
        else pc.binary_length(column)
    )
    return slices_by_size(lengths.fill_null(0).to_numpy(), size)


def make_batch_builder(schema: str) -> Callable[[Sequence], pa.RecordBatch]:
    """Return a function that builds a record batch from columns, using the names and types in ``schema``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return lambda columns: pa.record_batch(
        list(columns), names=arrow_schema.names
    ).cast(arrow_schema)


def map_texts(
    docs: DataFrame, func: BatchFunction, schema: str, size: int = SLICE_BYTES
) -> DataFrame:
    """Apply ``func`` to batches containing about ``size`` bytes of ``text``."""
    build_batch = make_batch_builder(schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from (
            build_batch(func(batch[rows]))
            for batch in batches
            for rows in iter_slices(batch["text"], size)
        )
        pa.default_memory_pool().release_unused()

    _limit_batch_bytes(docs.sparkSession)
    return docs.mapInArrow(apply, schema)


def map_column(
    column: Column,
    make_func: Callable[[], Callable[[pa.Array], pa.Array]],
    return_type: str,
    size: int = SLICE_BYTES,
) -> Column:
    """Map slices of ``column`` to ``return_type`` with a function that ``make_func`` creates once per task."""

    @F.arrow_udf(return_type)
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = None
        for values in batches:
            func = func or make_func()
            yield from (func(values[rows]) for rows in iter_slices(values, size))
        pa.default_memory_pool().release_unused()

    _limit_batch_bytes(SparkSession.active())
    return apply(column)


def map_groups(
    df: DataFrame,
    key: str,
    func: BatchFunction,
    schema: str,
    order_by: Sequence[str],
    n_partitions: int | None = None,
) -> DataFrame:
    """Apply ``func`` to sorted batches that never split a ``key`` group. Group sizes must be bounded.

    Unlike ``applyInArrow``, this passes thousands of small groups to Python in one call. Set ``n_partitions``
    when rows are small but expensive to process, since Spark would otherwise coalesce their partitions.
    """
    build_batch = make_batch_builder(schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            batch = pa.concat_batches([*pending, batch])
            last_group_start = run_offsets(batch[key].to_numpy())[-2]
            pending = [batch[last_group_start:]]
            if last_group_start:
                yield build_batch(func(batch[:last_group_start]))
        yield from (build_batch(func(batch)) for batch in pending)
        pa.default_memory_pool().release_unused()

    repartitioned = (
        df.repartition(n_partitions, key) if n_partitions else df.repartition(key)
    )
    return repartitioned.sortWithinPartitions(key, *order_by).mapInArrow(apply, schema)


def _limit_batch_bytes(spark: SparkSession) -> None:
    """Limit Arrow batches to ``BATCH_BYTES`` unless the session already configures a limit.

    The setting is not restored afterwards because query plans read it at execution time.
    """
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)
