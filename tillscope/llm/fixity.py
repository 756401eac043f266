"""Fixity checks for WARC replicas using Merkle trees.

Each replica is hashed in place. A leaf covers the stored bytes of one record, an internal node covers the byte range of
its ordered children, and each file has its own root. Replicas are compared top-down from the roots, descending only
into nodes that differ. Record locations come from the archive index rather than the replica, so corruption that breaks
the gzip or WARC framing can still be located.
"""

from __future__ import annotations

import hashlib
from functools import partial
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillscope.llm.batches import map_groups
from tillscope.llm.frames import stage
from tillscope.llm.ragged import run_offsets
from tillscope.llm.warc import RECORD_LOCATION_SCHEMA, resolve_file_system
from tillscope.operators.joins import lookup
from tillscope.operators.layout import fixed_partition_count
from tillscope.sources.files import Location

FAN_OUT = 16
# Records starting in the same stripe are fetched in a single read, so large files are split across tasks.
STRIPE_BYTES = 4 << 20

_NODE_KEY = ["file", "position"]
_LEAF_PREFIX, _NODE_PREFIX = b"\x00", b"\x01"

# One DataFrame per level, from leaves to roots, with columns file, position (within the level), offset, length, digest.
MerkleTree = list[DataFrame]


def build_merkle_tree(index: DataFrame, folder: str) -> MerkleTree:
    """Build a Merkle tree for the replica in ``folder`` using a record ``index`` from ``write_warc`` or ``read_warc``.

    Each file gets a zero-length sentinel leaf to detect bytes after its last record. Leaves also report the number of
    bytes ``found``, which is null if the file is missing. Index rows with a null location are dropped, duplicates count
    once, and other columns are ignored. An empty index produces an empty tree.
    """
    spark = index.sparkSession
    locations = index.select(*_NODE_KEY, "offset", "length").dropna().distinct()
    sentinels = locations.groupBy("file").agg(
        F.max("position") + 1, F.max(F.col("offset") + F.col("length")), F.lit(0)
    )
    striped = locations.union(sentinels).withColumn(
        "stripe", F.xxhash64("file", F.expr(f"offset div {STRIPE_BYTES}"))
    )
    hash_fn = partial(_hash_records, str(Location(spark, folder)))
    schema = f"{RECORD_LOCATION_SCHEMA}, digest binary, found long"
    levels = [
        stage(
            map_groups(
                striped,
                "stripe",
                hash_fn,
                schema,
                ["file", "offset"],
                fixed_partition_count(spark),
            )
        )
    ]
    last_position = levels[0].agg(F.max("position")).first()[0]
    while last_position:
        levels.append(stage(_build_parent_level(levels[-1])))
        last_position //= FAN_OUT
    return levels


def find_corrupt_records(trusted: MerkleTree, replica: MerkleTree) -> DataFrame:
    """Return the location, ``damage`` and both digests of each leaf that differs between two trees of the same index.

    ``damage`` classifies the corruption in ``replica``: "missing file", "truncated", "trailing bytes" or "altered".
    """
    mismatches = None
    for trusted_level, replica_level in zip(
        reversed(trusted), reversed(replica), strict=True
    ):
        if mismatches is not None:
            trusted_level, replica_level = (
                _get_child_nodes(level, mismatches)
                for level in (trusted_level, replica_level)
            )
        expected = trusted_level.select(*_NODE_KEY, F.col("digest").alias("expected"))
        mismatches = stage(
            replica_level.join(expected, _NODE_KEY).filter("digest != expected")
        )
    corruption_type = (
        F.when(F.isnull("found"), "missing file")
        .when(F.expr("found < length"), "truncated")
        .when(F.expr("found > length"), "trailing bytes")
        .otherwise("altered")
    )
    digests = F.lower(F.hex("expected")).alias("expected_sha256"), F.lower(
        F.hex("digest")
    ).alias("found_sha256")
    return mismatches.select(
        *_NODE_KEY, "offset", "length", corruption_type.alias("damage"), *digests
    )


def _build_parent_level(level: DataFrame) -> DataFrame:
    child_digests = F.sort_array(F.collect_list(F.struct("position", "digest")))[
        "digest"
    ]
    digest = F.unhex(
        F.sha2(
            F.aggregate(
                child_digests, F.lit(_NODE_PREFIX), lambda acc, x: F.concat(acc, x)
            ),
            256,
        )
    )
    siblings = level.groupBy("file", F.expr(f"position div {FAN_OUT}").alias("parent"))
    nodes = siblings.agg(
        F.min("offset").alias("offset"),
        F.sum("length").alias("length"),
        digest.alias("digest"),
    )
    return nodes.withColumnRenamed("parent", "position")


def _get_child_nodes(level: DataFrame, parents: DataFrame) -> DataFrame:
    nodes = level.withColumn("parent", F.expr(f"position div {FAN_OUT}"))
    parent_keys = parents.selectExpr("file", "position AS parent")
    return lookup(
        nodes, parent_keys, ["file", "parent"], "left_semi", spread_by="position"
    ).drop("parent")


def _hash_records(folder: str, batch: pa.RecordBatch) -> list:
    fs, path = resolve_file_system(folder)
    file_names = batch["file"].to_numpy(zero_copy_only=False)
    offsets = batch["offset"].to_pylist()
    lengths = batch["length"].to_pylist()
    digests, sizes = [], []
    for first, end in pairwise(
        run_offsets(batch["stripe"].to_numpy(), file_names).tolist()
    ):
        start = offsets[first]
        try:
            with fs.open_input_file(f"{path}/{file_names[first]}") as input_file:
                file_size = input_file.size()
                stripe = input_file.read_at(
                    offsets[end - 1] + lengths[end - 1] - start, min(start, file_size)
                )
        except FileNotFoundError:
            file_size, stripe = None, b""
        for offset, length in zip(offsets[first:end], lengths[first:end], strict=True):
            content = stripe[offset - start : offset - start + length]
            actual_size = (
                None
                if file_size is None
                else len(content) if length else max(file_size - offset, 0)
            )
            digests.append(
                hashlib.sha256(
                    _LEAF_PREFIX + f"{offset} {actual_size} ".encode() + content
                ).digest()
            )
            sizes.append(actual_size)
    return [*batch.select([*_NODE_KEY, "offset", "length"]).columns, digests, sizes]
