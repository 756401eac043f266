"""Start streaming queries with a checkpoint in the store and the Spark configuration that these jobs need."""

from __future__ import annotations

import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillscope.operators.layout import fixed_partition_count
from tillscope.sources.store import Store

_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"
# Use RocksDB because state without a watermark outgrows the JVM heap.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# On a mounted file system, the default checkpoint file manager spawns several processes per file rename.
MOUNTED_FS_DEFAULTS = {
    "spark.sql.streaming.checkpointFileManagerClass": f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
}

_query_start_lock = threading.Lock()


def start(
    writer: DataStreamWriter, store: Store, checkpoint_name: str, every: str | None
) -> StreamingQuery:
    """Start a query with the trigger interval ``every``; if it is unset, process the available data and stop.

    Values already set on the session take precedence over the defaults.
    """
    spark = store.spark
    checkpoint_path = str(store.location / "checkpoints" / checkpoint_name)
    defaults = STATE_STORE_DEFAULTS | (
        MOUNTED_FS_DEFAULTS if checkpoint_path.startswith("file:") else {}
    )
    settings = {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
    trigger = {"processingTime": every} if every else {"availableNow": True}
    with _query_start_lock, _temporary_conf(
        spark,
        {**settings, "spark.sql.shuffle.partitions": str(fixed_partition_count(spark))},
    ):
        return (
            writer.option("checkpointLocation", checkpoint_path)
            .trigger(**trigger)
            .start()
        )


@contextmanager
def _temporary_conf(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings. A query copies them on start, so they can be restored right after."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
