"""Scratch storage for intermediate results that is shared by all executors and survives executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillscope.sources.files import Location

_stage_dirs: WeakKeyDictionary[DataFrame, Location] = WeakKeyDictionary()
_job_stages: ContextVar[list[DataFrame] | None] = ContextVar("job_stages", default=None)


def new_scratch_path(spark: SparkSession, prefix: str) -> Location:
    """An unused path below ``spark.checkpoint.dir``; only a local session may leave that setting out."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillscope-"))
        checkpoint_dir = sc.getCheckpointDir()
    return Location(spark, checkpoint_dir) / f"{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, compact: bool = False) -> DataFrame:
    """Materialize ``rows`` as a Parquet table that lasts until its ``stage_scope`` or the application ends.

    Unlike a cache, it survives executor loss and needs no unpersist. Downstream reads get column pruning and
    accurate size statistics. ``compact`` enables stronger (zstd) compression, which is worthwhile for large tables.
    """
    stage_dir = new_scratch_path(rows.sparkSession, "stage")
    writer = rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    )
    writer.parquet(str(stage_dir), compression="zstd" if compact else None)
    stage_dir.discard_on_exit()
    staged_df = rows.sparkSession.read.schema(rows.schema).parquet(str(stage_dir))
    _stage_dirs[staged_df] = stage_dir
    _register_stages(staged_df)
    return staged_df


def discard(*staged_dfs: DataFrame) -> None:
    """Delete tables returned by ``materialize``. DataFrames derived from them must not be read afterwards."""
    for staged_df in staged_dfs:
        if stage_dir := _stage_dirs.pop(staged_df, None):
            stage_dir.discard()


@contextmanager
def stage_scope() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the tables materialized within a ``with`` block or decorated job when it exits.

    Tables passed to the yielded function are retained and registered with the enclosing scope.
    """
    staged_dfs, retained_dfs = [], []

    def retain(staged_df: DataFrame) -> DataFrame:
        retained_dfs.append(staged_df)
        return staged_df

    token = _job_stages.set(staged_dfs)
    try:
        yield retain
    finally:
        _job_stages.reset(token)
        discard(*(set(staged_dfs) - set(retained_dfs)))
        _register_stages(*retained_dfs)


def _register_stages(*staged_dfs: DataFrame) -> None:
    if (registered_dfs := _job_stages.get()) is not None:
        registered_dfs.extend(staged_dfs)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse by an iterative algorithm, and unpersist on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame from Python rows. Its size is known, and reading it starts no Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
