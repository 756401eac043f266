"""Replay a stored table as a stream, for backfills and incremental runs of the streaming jobs."""

from __future__ import annotations

import math
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillscope.operators.layout import estimated_bytes
from tillscope.sources.files import Location
from tillscope.sources.schemas import TABLE_SCHEMAS
from tillscope.sources.scratch import materialize, stage_scope
from tillscope.sources.store import Store

TARGET_BATCH_COUNT = 3
MAX_BATCH_BYTES = 256 << 20
# Batches read whole files, and files with equal row counts vary in size, so keep files well below the batch size.
FILES_PER_BATCH = 8
MIN_FILE_BYTES = 128 << 10


class SourceReplacedError(RuntimeError):
    """Raised when a stream cannot resume because previously ingested rows are missing from its source."""


def replay_table(
    origin: Store, table_name: str, store: Store, max_batch_bytes: int = MAX_BATCH_BYTES
) -> DataFrame:
    """Stream a table from ``origin``, in no particular order, in several batches of at most ``max_batch_bytes``.

    The stream reads from a landing directory in ``store``. Each call first appends the rows added to the table
    since the previous call, so a restarted query processes each row exactly once.
    """
    landing_dir = store.location / "landing" / table_name
    file_fingerprint = F.expr(
        "xxhash64(_metadata.file_path, _metadata.file_size, _metadata.file_modification_time)"
    )
    rows = origin.table(table_name).withColumn(
        "_file", file_fingerprint if table_name in origin else F.lit(0).cast("long")
    )
    rows = rows.select(*StructType.fromDDL(TABLE_SCHEMAS[table_name]).names, "_file")
    with stage_scope():
        new_rows = _find_new_rows(rows, landing_dir)
        batch_bytes = (
            max_batch_bytes
            if new_rows is None
            else _write_to_landing(new_rows, landing_dir, store, max_batch_bytes)
        )
    reader = store.spark.readStream.schema(rows.drop("_file").schema).option(
        "maxBytesPerTrigger", batch_bytes
    )
    return reader.parquet(str(landing_dir), recursiveFileLookup=True)


def _find_new_rows(rows: DataFrame, landing_dir: Location) -> DataFrame | None:
    """Return the rows not yet ingested, if any. Only rows from added, removed or modified files are compared."""
    if not landing_dir.names():
        return rows
    ingested = rows.sparkSession.read.schema(rows.schema).parquet(
        str(landing_dir), recursiveFileLookup=True
    )
    unchanged_files = materialize(
        rows.groupBy("_file").count().intersect(ingested.groupBy("_file").count())
    )
    rows, ingested = (
        df.join(unchanged_files, "_file", "anti").select(rows.columns)
        for df in (rows, ingested)
    )
    data_columns = rows.drop("_file").columns
    signed_rows = rows.withColumn("_n", F.lit(1)).union(
        ingested.withColumns({"_file": F.lit(None), "_n": F.lit(-1)})
    )
    net_counts = signed_rows.groupBy(*data_columns).agg(
        F.max("_file").alias("_file"), F.sum("_n").alias("_n")
    )
    deltas = materialize(net_counts.filter("_n != 0"))
    if not deltas.filter("_n < 0").isEmpty():
        raise SourceReplacedError(
            f"rows that were streamed through {landing_dir} have left the source; use a new output"
        )
    return (
        None
        if deltas.isEmpty()
        else deltas.withColumn("_n", F.explode(F.sequence(F.lit(1), "_n"))).drop("_n")
    )


def _write_to_landing(
    rows: DataFrame, landing_dir: Location, store: Store, max_batch_bytes: int
) -> int:
    """Atomically append ``rows`` to the landing directory and return a batch size that yields several batches."""
    input_bytes = estimated_bytes(rows)
    n_cores = store.spark.sparkContext.defaultParallelism
    min_files = TARGET_BATCH_COUNT * max(
        1, min(n_cores, input_bytes // (TARGET_BATCH_COUNT * MIN_FILE_BYTES))
    )
    n_files = max(min_files, math.ceil(FILES_PER_BATCH * input_bytes / max_batch_bytes))
    staging_dir = store.location / "landing" / f"_draft-{uuid.uuid4().hex}"
    rows.write.option(
        "maxRecordsPerFile", max(1, math.ceil(rows.count() / n_files))
    ).parquet(str(staging_dir))
    written_bytes = estimated_bytes(
        store.spark.read.schema(rows.schema).parquet(str(staging_dir))
    )
    staging_dir.rename(landing_dir / f"{len(landing_dir.names()):010d}")
    return min(max_batch_bytes, math.ceil(written_bytes / (TARGET_BATCH_COUNT - 0.5)))
