"""Streaming upserts into merge-on-read tables, with every micro-batch applied exactly once.

Instead of rewriting a table, each batch appends its changed rows under its batch ID, and rows are merged by key
at read time. Every ``COMPACT_AFTER`` batches, compaction replaces the accumulated changes with the merged table.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillscope.sources.scratch import cached, materialize, stage_scope
from tillscope.sources.store import Store
from tillscope.streaming.queries import start

# Maximum number of change sets that readers merge before the writer compacts them into one.
COMPACT_AFTER = 64
# Broadcast a batch's hashed keys up to this row count; larger batches are joined without prefiltering.
MAX_BROADCAST_KEYS = 4_000_000


def latest(column: str) -> Column:
    return F.max_by(column, "_batch")


@dataclass(frozen=True)
class LiveTable:
    """A keyed table in a store; ``combine`` returns the aggregate expression that merges a column's values per key.

    If ``combine`` is None, the table is append-only and each key must be written only once.
    """

    name: str
    key: tuple[str, ...]
    combine: Callable[[str], Column] | None = latest

    def read(self, store: Store) -> DataFrame:
        """Read the table as of the last committed batch."""
        changes = store.reopened().table(self.name)
        # A key has at most one row per batch, so map-side aggregation would sort and spill for little benefit.
        return self.combined(
            changes.repartition(*self.key) if self.combine else changes
        ).drop("_batch")

    def combined(self, changes: DataFrame) -> DataFrame:
        """Merge changes into one row per key. The result can be merged again with further changes."""
        if self.combine is None:
            return changes
        value_columns = changes.drop(*self.key).columns
        agg_exprs = (
            (F.max(name) if name == "_batch" else self.combine(name)).alias(name)
            for name in value_columns
        )
        return changes.groupBy(*self.key).agg(*agg_exprs).select(*changes.columns)

    def combined_batch(self, changes: DataFrame) -> DataFrame:
        """Apply ``combined`` to a materialized batch of mostly unique keys, without shuffling the unique rows."""
        key_hash = F.xxhash64(*self.key)
        duplicate_hashes = (
            changes.groupBy(key_hash.alias("hash"))
            .count()
            .filter("count > 1")
            .select("hash")
        )
        rows_to_merge, unique_rows = split_by_hash(
            changes, key_hash, materialize(duplicate_hashes)
        )
        return self.combined(rows_to_merge).unionByName(unique_rows)


BatchTransform = Callable[[DataFrame], DataFrame]
# Maps each target table to the transform that computes its changes from a batch of updated rows.
UpsertTargets = Mapping[LiveTable, BatchTransform]


def unchanged(batch: DataFrame) -> DataFrame:
    return batch


def prefilter_by_join_key(table: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Filter a large static ``table`` to the batch's join keys before any shuffle, if the keys fit in a broadcast."""
    if batch.count() > MAX_BROADCAST_KEYS:
        return table
    key_hashes = batch.select(F.xxhash64(key).alias("_wanted"))
    return table.join(
        F.broadcast(key_hashes), F.xxhash64(key) == F.col("_wanted"), "left_semi"
    )


def split_by_hash(
    rows: DataFrame, hash_expr: Column, lookup_hashes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches for the single-column ``lookup_hashes`` and the rest, without a shuffle."""
    if lookup_hashes.count() > MAX_BROADCAST_KEYS:
        return rows, rows.limit(0)
    broadcast_hashes = F.broadcast(lookup_hashes.toDF("_wanted"))
    join_condition = hash_expr == F.col("_wanted")
    return rows.join(broadcast_hashes, join_condition, "left_semi"), rows.join(
        broadcast_hashes, join_condition, "left_anti"
    )


def start_upsert_query(
    updates: DataFrame,
    store: Store,
    targets: UpsertTargets,
    every: str | None = None,
    prepare: BatchTransform = unchanged,
) -> StreamingQuery:
    """Start a query that applies ``prepare`` to each micro-batch of updates and upserts the result into ``targets``."""
    writer = updates.writeStream.outputMode("update")
    writer = writer.foreachBatch(
        lambda batch, batch_id: apply_batch(
            batch, batch_id, store.reopened(), targets, prepare
        )
    )
    return start(writer, store, next(iter(targets)).name, every)


@stage_scope()
def apply_batch(
    batch: DataFrame,
    number: int,
    store: Store,
    targets: UpsertTargets,
    prepare: BatchTransform = unchanged,
) -> None:
    """Atomically commit a batch to all tables, unless an earlier run committed it but stopped before checkpointing."""
    committed_ids = [int(label) for label in store.labels(next(iter(targets)).name)]
    if committed_ids and number < committed_ids[-1]:
        raise RuntimeError(
            f"the tables at {store.location} are at batch {committed_ids[-1]}, ahead of their checkpoint"
        )
    # Force full evaluation: Spark needs it to commit the batch's state, and a join with an empty table would skip it.
    with cached(batch):
        batch.select().write.format("noop").mode("append").save()
        if number not in committed_ids:
            _publish_batch(prepare(batch), number, store, targets)


def _publish_batch(
    batch: DataFrame, number: int, store: Store, targets: UpsertTargets
) -> None:
    changes = {
        table: transform(batch).withColumn("_batch", F.lit(number))
        for table, transform in targets.items()
    }
    if all(len(store.labels(table.name)) < COMPACT_AFTER for table in targets):
        store.publish(
            append={table.name: rows for table, rows in changes.items()},
            label=str(number),
        )
    else:
        compacted = {
            table.name: table.combined(rows.union(store.table(table.name)))
            for table, rows in changes.items()
        }
        store.publish(compacted, label=str(number))
