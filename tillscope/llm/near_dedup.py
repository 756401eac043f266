"""Near-duplicate detection: MinHash LSH candidates, pruned by a sequential Bayesian test and verified on full sets.

Documents with identical shingle sets are deduplicated first. The candidate pairs in each LSH bucket are then resolved
in two passes, without being materialised as rows. The first compares every member with the bucket's centre, which
connects a large cluster of near duplicates in linear time. If a bucket still spans several components, the second
compares the members outside its largest component with all others, in tiles of bounded size. Bucket sizes are therefore
never capped, and no edge that would merge two components is skipped.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillscope.llm.batches import map_groups, map_texts
from tillscope.llm.frames import bloom_join, deduplicate_by_key, stage, with_tiles
from tillscope.llm.hashing import mix64
from tillscope.llm.minhash import MinHash
from tillscope.llm.ragged import (
    to_binary_array,
    flatten,
    to_list_array,
    parent_indices,
    slices_by_size,
    concat_ranges,
    run_offsets,
    unpack_bytes,
    sum_lists,
)
from tillscope.operators.components import connected_components
from tillscope.operators.joins import lookup
from tillscope.operators.layout import repartition_if_small
from tillscope.sources.scratch import stage_scope

# Approximate number of documents per tile side; a long document counts once per TILE_SHINGLES shingles.
TILE_SIDE = 256
TILE_SHINGLES = 4096
PAIR_BATCH_SIZE = 1 << 16

_SET_DIGEST = ["n_shingles", "set_sum", "set_mixed_sum"]


def find_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return one row per document: doc_id, n_shingles, component_id (its connected component's smallest id) and kept.

    Null, empty and blank texts have no shingles and match nothing. Texts are never truncated, and the similarity
    threshold is inclusive. Rows with a null id are dropped; duplicate ids are resolved by keeping the greatest text.
    Other columns are ignored, and empty input gives an empty result.
    """
    return _find_components(deduplicate_by_key(docs.select("doc_id", "text")), minhash)


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return one row per document that ``find_near_duplicates`` keeps, preserving all columns regardless of name."""
    unique_docs = deduplicate_by_key(docs)
    duplicate_ids = stage(
        _find_components(unique_docs, minhash).filter("NOT kept").select("doc_id")
    )
    return bloom_join(unique_docs, duplicate_ids, "left_anti").to(
        docs.schema.toNullable()
    )


def _find_components(docs: DataFrame, minhash: MinHash) -> DataFrame:
    docs = repartition_if_small(docs.select("doc_id", "text"), "doc_id")
    with stage_scope() as retain:
        schema = "doc_id long, n_shingles long, set_sum long, set_mixed_sum long, signature binary"
        sketches = stage(map_texts(docs, partial(_sketch, minhash), schema))
        representative_aggs = F.min("doc_id").alias("doc_id"), F.first(
            "signature"
        ).alias("signature")
        representatives = stage(
            sketches.filter("n_shingles > 0")
            .groupBy(*_SET_DIGEST)
            .agg(*representative_aggs)
        )
        with_roots = representatives.join(
            _link_candidates(docs, representatives, minhash), "doc_id", "left"
        )
        roots = stage(
            with_roots.select(*_SET_DIGEST, F.coalesce("root", "doc_id").alias("root"))
        )
        joined = lookup(sketches, roots, _SET_DIGEST, "left", spread_by="doc_id")
        labelled = joined.select(
            "doc_id", "n_shingles", F.coalesce("root", "doc_id").alias("component_id")
        )
        return retain(
            stage(labelled.withColumn("kept", F.expr("doc_id = component_id")))
        )


def _link_candidates(
    docs: DataFrame, sketches: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return the component ``root`` of each document in ``sketches`` that shares a bucket with another."""
    members = _shared_buckets(sketches, minhash)
    doc_aggs = F.sum("size").alias("reach"), F.collect_list("bucket").alias("buckets")
    candidates = stage(members.groupBy("doc_id").agg(*doc_aggs))
    texts = bloom_join(docs, candidates.select("doc_id"), "inner")
    shingle_sets = stage(
        map_texts(
            texts,
            partial(_shingle, minhash),
            "doc_id long, signature binary, shingles array<long>",
        )
    )

    def merge_components(tiles: DataFrame) -> DataFrame:
        # A large cluster's centre is a hot key in both joins. Use plain joins so Spark can split the skewed partitions.
        with_signatures = tiles.join(shingle_sets.drop("shingles"), "doc_id")
        screen = partial(_screen_candidates, minhash, minhash.least_matches())
        schema = "tile long, doc_id long, component long, partners array<int>"
        with_shingles = map_groups(
            with_signatures, "tile", screen, schema, ["probe"]
        ).join(shingle_sets.drop("signature"), "doc_id")
        edges = map_groups(
            with_shingles,
            "tile",
            partial(_verify_candidates, minhash),
            "first long, second long",
            ["doc_id"],
        )
        return connected_components(stage(edges))

    first_pass = merge_components(_centre_tiles(candidates)).toDF("doc_id", "component")

    def with_component(df: DataFrame) -> DataFrame:
        return df.join(first_pass, "doc_id", "left").withColumn(
            "component", F.coalesce("component", "doc_id")
        )

    second_pass = merge_components(_unresolved_tiles(with_component(members))).toDF(
        "component", "root"
    )
    merged = lookup(
        with_component(candidates), second_pass, "component", "left", spread_by="doc_id"
    )
    return merged.selectExpr("doc_id", "coalesce(root, component) AS root")


def _shared_buckets(sketches: DataFrame, minhash: MinHash) -> DataFrame:
    """Return one row per document and ``band`` whose ``bucket`` has multiple members, with the bucket's ``size``."""
    width = minhash.band_hashes
    band_keys = ", ".join(
        f"xxhash64({n}, substring(signature, {n * width + 1}, {width}))"
        for n in range(minhash.n_bands)
    )
    bands = sketches.selectExpr(
        "doc_id", "n_shingles", f"posexplode(array({band_keys})) AS (band, bucket)"
    )
    shared = stage(
        bands.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1")
    )
    return stage(bloom_join(bands, shared, "inner", "bucket"))


def _centre_tiles(candidates: DataFrame) -> DataFrame:
    """Build a tile for each member and its bucket's centre: the member with the largest total bucket size (``reach``)."""
    members = candidates.select("doc_id", "reach", F.explode("buckets").alias("bucket"))
    centres = stage(
        members.groupBy("bucket").agg(
            F.max_by("doc_id", F.struct("reach", "doc_id")).alias("centre")
        )
    )
    pairs = lookup(members, centres, "bucket", spread_by="doc_id").filter(
        "doc_id != centre"
    )
    endpoints = (
        pairs.groupBy("centre", "doc_id")
        .agg(F.lit(0).alias("band"))
        .selectExpr(
            "xxhash64(centre, doc_id) AS tile",
            "band",
            "stack(2, centre, false, doc_id, true) AS (member, probe)",
        )
    )
    return endpoints.selectExpr(
        "tile",
        "band",
        "member AS doc_id",
        "member AS component",
        "probe",
        "NOT probe AS leading",
    )


def _unresolved_tiles(members: DataFrame) -> DataFrame:
    """Build tiles for multi-component buckets. Members outside the largest (``leading``) component probe all members."""
    counts_by_bucket = members.groupBy("bucket", "component").count().groupBy("bucket")
    largest = counts_by_bucket.agg(
        F.max_by("component", F.struct("count", "component")).alias("leader"),
        F.count("*").alias("n"),
    )
    unresolved = lookup(
        members, stage(largest.filter("n > 1").drop("n")), "bucket", spread_by="doc_id"
    )
    with_probe_flag = stage(
        unresolved.withColumn("leading", F.expr("component = leader"))
    ).withColumn(
        "probe", F.explode(F.expr("if(leading, array(false), array(false, true))"))
    )
    tiles = with_tiles(
        with_probe_flag,
        "doc_id",
        TILE_SIDE,
        F.ceil(F.col("n_shingles") / TILE_SHINGLES),
    )
    return tiles.select("tile", "band", "doc_id", "component", "probe", "leading")


def _sketch(minhash: MinHash, batch: pa.RecordBatch) -> list:
    doc_ids, signatures, shingle_sets = _shingle(minhash, batch)
    shingles, offsets = flatten(shingle_sets)
    return [
        doc_ids,
        np.diff(offsets),
        sum_lists(shingles, offsets),
        sum_lists(mix64(shingles).view(np.int64), offsets),
        signatures,
    ]


def _shingle(minhash: MinHash, batch: pa.RecordBatch) -> list:
    shingles, offsets = minhash.shingle_sets(batch["text"])
    signatures = to_binary_array(
        minhash.signatures(shingles, offsets).ravel(),
        np.arange(len(offsets)) * minhash.n_hashes,
    )
    return [batch["doc_id"], signatures, to_list_array(shingles, offsets)]


def _screen_candidates(
    minhash: MinHash, least_matches: list[int], batch: pa.RecordBatch
) -> list:
    """Return each tile's documents that are in a pair that survives pruning, so only their shingle sets are shuffled.

    A probe's partners are encoded as offsets from its own position among the tile's surviving documents, sorted by id.
    """
    tile, band, doc_id, component, probe, leading = (
        batch[name].to_numpy(zero_copy_only=False)
        for name in "tile band doc_id component probe leading".split()
    )
    signatures = unpack_bytes(batch["signature"])[0].reshape(len(batch), -1)
    tile_offsets = run_offsets(tile)
    probe_rows = np.flatnonzero(probe)
    probe_tiles = parent_indices(tile_offsets)[probe_rows]
    starts = tile_offsets[probe_tiles]
    counts = sum_lists((~probe).astype(np.int64), tile_offsets)[probe_tiles]
    surviving_pairs = [np.empty((0, 2), np.int64)]
    for chunk in slices_by_size(counts, PAIR_BATCH_SIZE):
        left = np.repeat(probe_rows[chunk], counts[chunk])
        right = concat_ranges(starts[chunk], counts[chunk])
        pairs = np.column_stack([left, right])[
            leading[right] | (component[right] < component[left])
        ]
        pairs = minhash.survivors(signatures, pairs, least_matches)
        # Skip pairs that also collide in an earlier band; that band's bucket handles them.
        surviving_pairs.append(
            pairs[minhash.first_shared_band(signatures, pairs) >= band[pairs[:, 0]]]
        )
    rows, pairs = np.unique(np.concatenate(surviving_pairs), return_inverse=True)
    _, unique_indices, positions = np.unique(
        np.column_stack([tile[rows], doc_id[rows]]), True, True, axis=0
    )
    left, right = positions[pairs[np.argsort(positions[pairs[:, 0]])]].T
    partners = to_list_array(
        right - left, np.searchsorted(left, np.arange(len(unique_indices) + 1))
    )
    return [
        tile[rows[unique_indices]],
        doc_id[rows[unique_indices]],
        component[rows[unique_indices]],
        partners,
    ]


def _verify_candidates(minhash: MinHash, batch: pa.RecordBatch) -> np.ndarray:
    """Return edges between components, verified on full shingle sets. Union-find skips pairs already connected."""
    shingles, offsets = flatten(batch["shingles"])
    shingle_sets = np.split(shingles, offsets[1:-1])
    partner_deltas, partner_offsets = flatten(batch["partners"])
    probe_rows = parent_indices(partner_offsets)
    components = batch["component"].to_pylist()
    parents: dict[int, int] = {}

    def find_root(component: int) -> int:
        while (parent := parents.get(component)) is not None:
            parents[component], component = parents.get(parent, parent), parent
        return component

    for probe, partner in zip(
        probe_rows.tolist(), (probe_rows + partner_deltas).tolist(), strict=True
    ):
        probe_root = find_root(components[probe])
        partner_root = find_root(components[partner])
        if probe_root != partner_root and minhash.similar(
            shingle_sets[probe], shingle_sets[partner]
        ):
            parents[max(probe_root, partner_root)] = min(probe_root, partner_root)
    return np.array([list(parents), list(parents.values())], np.int64)
