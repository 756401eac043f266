"""Exact substring deduplication using fixed-size blocks as anchors.

Texts are split into non-overlapping blocks of half a window, so every window contains one whole block and the index has
one entry per block, not per word. Every n-gram of that length probes the index. Each match is then extended, word by
word in both directions, against the earliest block with the same words. The extensions overlap along a duplicate
passage, and their union is the maximal duplicate span.

A match is compared with only one block, however many identical blocks exist, so a passage found in a third of all
documents costs one row per occurrence. Windows around a match that its extension does not cover may still equal the
context of a later block; these are resolved against each other by aggregation. An in-document duplicate (a match with
the same context as an earlier one in the same text) already has the maximum extension, so it is never shuffled.
"""

from __future__ import annotations

from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillscope.llm.batches import BatchFunction, map_texts
from tillscope.llm.frames import bloom_join, deduplicate_by_key, stage
from tillscope.llm.hashing import combine, rolling_hashes
from tillscope.llm.ragged import (
    flatten,
    to_list_array,
    offsets_from_lengths,
    parent_indices,
    concat_ranges,
    sum_lists,
)
from tillscope.llm.words import Words
from tillscope.operators.joins import lookup
from tillscope.operators.layout import repartition_if_small
from tillscope.sources.scratch import discard, stage_scope

# Probe the index with the high 48 bits of a hash to shrink the largest shuffle. False positives produce no spans.
SPARE_BITS = 16
FINGERPRINT_MASK = -1 << SPARE_BITS


def remove_duplicate_substrings(
    docs: DataFrame, window: int = 20, passes: int = 2
) -> DataFrame:
    """Remove every word within a sequence of ``window`` consecutive words that also starts earlier in the corpus.

    Earlier means in a document with a smaller id, or at a lower position in the same one; duplicates are detected on
    the original input. Returns one row per document: doc_id, n_words, n_removed, ``repeats`` (the maximal removed
    spans, as 0-based word positions, end exclusive) and ``kept_text`` (the remaining words, joined by single spaces).
    The probes are shuffled in ``passes`` sequential passes; more passes need less disk but scan the texts more often.

    A null text has no words, a text shorter than a window loses none, and long texts are not truncated. Rows with a
    null id are dropped; rows that share an id are deduplicated, keeping the greatest text. Other columns are ignored,
    and empty input gives empty output.
    """
    if window < 1 or passes < 1:
        raise ValueError("window and passes must be at least 1")
    block = (window + 1) // 2
    docs = repartition_if_small(
        deduplicate_by_key(docs.select("doc_id", "text")), "doc_id"
    )
    with stage_scope() as retain:
        candidates = bloom_join(
            docs, _find_matching_fingerprints(docs, block, passes), "inner"
        )
        schema = "anchor long, doc_id long, position int, n_before int, n_after int, before string, after string"
        matches = stage(
            map_texts(
                candidates, partial(_extract_match_context, window, block), schema
            )
        )
        bounds = (F.collect_list(bound).alias(bound) for bound in ("start", "end"))
        spans = retain(
            stage(
                _extend_matches(matches, window, block).groupBy("doc_id").agg(*bounds)
            )
        )
    schema = "doc_id long, n_words long, n_removed long, repeats array<struct<start: int, end: int>>, kept_text string"
    return map_texts(bloom_join(docs, spans, "left"), _remove_spans, schema)


def _find_matching_fingerprints(docs: DataFrame, block: int, passes: int) -> DataFrame:
    """Return, per document, the ``fingerprints`` on which it matches an indexed block or other documents match it."""

    def explode_fingerprints(batch_fn: BatchFunction, col_name: str) -> DataFrame:
        arrays = map_texts(docs, batch_fn, "doc_id long, values array<long>")
        return arrays.select("doc_id", F.explode("values").alias(col_name))

    aggs = F.min("doc_id").alias("first_doc"), (F.count("*") > 1).alias("several")
    index = stage(
        explode_fingerprints(partial(_block_fingerprints, block), "fingerprint")
        .groupBy("fingerprint")
        .agg(*aggs)
    )
    pass_results = []
    for number in range(passes):
        probes = explode_fingerprints(
            partial(_probe_fingerprints, block, number, passes), "probe"
        )
        entries = index.filter(
            F.pmod(F.shiftright("fingerprint", SPARE_BITS), F.lit(passes)) == number
        )
        # Use a shuffled hash join built on the index to avoid sorting the probes; Spark splits skewed partitions.
        joined = probes.join(
            entries.hint("shuffle_hash"), F.expr("(probe & ~1) = fingerprint")
        )
        matches = joined.filter(
            "(several OR probe != fingerprint) AND doc_id >= first_doc"
        )
        pass_results.append(stage(matches.select("fingerprint", "doc_id", "first_doc")))
    matched_docs = reduce(DataFrame.union, pass_results).selectExpr(
        "explode(array(doc_id, first_doc)) AS doc_id", "fingerprint"
    )
    result = stage(
        matched_docs.distinct()
        .groupBy("doc_id")
        .agg(F.collect_list("fingerprint").alias("fingerprints"))
    )
    discard(index, *pass_results)
    return result


def _extend_matches(matches: DataFrame, window: int, block: int) -> DataFrame:
    """Extend matches into overlapping spans (doc_id, start, end) that together cover exactly the duplicate windows."""
    context_hash = F.xxhash64("before", F.lit(0), "after")
    earliest = F.min(F.struct("doc_id", "position", "before", "after"))
    first_cols = (
        earliest[name].alias(f"first_{name}")
        for name in ("doc_id", "position", "before", "after")
    )
    context_varies = (F.min(context_hash) != F.max(context_hash)).alias("varied")
    anchored = matches.filter("anchor IS NOT NULL")
    references = stage(
        anchored.filter(F.col("position") % block == 0)
        .groupBy("anchor")
        .agg(*first_cols, context_varies)
    )
    later_matches = lookup(anchored, references, "anchor", spread_by="doc_id").filter(
        "doc_id > first_doc_id OR doc_id = first_doc_id AND position > first_position"
    )
    left = _matching_word_count("before", block - 1)
    right = _matching_word_count("after", window - block)
    is_divergent = F.expr("varied AND (before != first_before OR after != first_after)")
    unresolved = F.when(
        is_divergent, F.struct("anchor", "n_before", "n_after", "before", "after")
    ).alias("unsettled")
    extents = later_matches.select(
        "doc_id", "position", left.alias("left"), right.alias("right"), unresolved
    )
    in_doc_duplicates = matches.filter("anchor IS NULL").selectExpr(
        "doc_id", "position", "n_before AS left", "n_after AS right"
    )
    extended = stage(extents.unionByName(in_doc_duplicates, allowMissingColumns=True))
    discard(matches, references)
    window_matches = extended.filter(F.col("left") + block + F.col("right") >= window)
    spans = window_matches.selectExpr(
        "doc_id", "position - left AS start", f"position + {block} + right AS end"
    )
    return spans.union(
        _resolve_divergent_matches(
            extended.filter("unsettled IS NOT NULL").select("*", "unsettled.*"),
            window,
            block,
        )
    )


def _resolve_divergent_matches(
    matches: DataFrame, window: int, block: int
) -> DataFrame:
    """Find duplicates among the windows around ``matches`` that differ from those around the earliest block."""
    candidates = matches.selectExpr(
        "*", f"explode(sequence(0, {block - 1})) AS lead"
    ).selectExpr("*", f"{window - block} - lead AS trail", "position - lead AS start")
    uncovered_windows = candidates.filter(
        "lead <= n_before AND trail <= n_after AND (lead > left OR trail > right)"
    )
    context_hash = F.expr(
        "xxhash64(anchor, lead, substring_index(before, ' ', lead), substring_index(after, ' ', trail))"
    )
    windows = uncovered_windows.withColumn("flanks", context_hash)
    join_keys = ["anchor", "flanks"]
    block_windows = windows.filter(F.col("position") % block == 0).groupBy(*join_keys)
    first_occurrences = stage(
        block_windows.agg(F.min(F.struct("doc_id", "start")).alias("first"))
    )
    duplicates = windows.join(first_occurrences.hint("shuffle_hash"), join_keys).filter(
        "(doc_id, start) > first"
    )
    return duplicates.selectExpr("doc_id", "start", f"start + {window} AS end")


def _matching_word_count(side: str, max_words: int) -> Column:
    """Count the consecutive context words, nearest first, shared with the earliest block, up to ``max_words``."""
    context = F.col(side)
    reference = F.col(f"first_{side}")

    def bisect(low: int, high: int) -> Column:
        if (middle := (low + high) // 2) == low:
            return F.lit(low)
        prefix_matches = F.substring_index(context, " ", middle) == F.substring_index(
            reference, " ", middle
        )
        return F.when(prefix_matches, bisect(middle, high)).otherwise(
            bisect(low, middle)
        )

    return F.when(context == reference, F.col(f"n_{side}")).otherwise(
        bisect(0, max_words)
    )


def _hash_ngrams(
    words: Words, block: int, step: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hash and start index of every ``step``-th n-gram of ``block`` words, and their per-text offsets."""
    counts = np.maximum((words.counts - block) // step + 1, 0)
    starts = concat_ranges(words.offsets[:-1], counts, step)
    return (
        rolling_hashes(words.hashes(), block)[starts].view(np.int64),
        starts,
        offsets_from_lengths(counts),
    )


def _block_fingerprints(block: int, batch: pa.RecordBatch) -> list:
    hashes, _, offsets = _hash_ngrams(Words(batch["text"]), block, block)
    return [batch["doc_id"], to_list_array(hashes & FINGERPRINT_MASK, offsets)]


def _probe_fingerprints(
    block: int, number: int, passes: int, batch: pa.RecordBatch
) -> list:
    """Return the n-gram fingerprints for pass ``number``. Those that are not block-aligned have the lowest bit set."""
    hashes, _, offsets = _hash_ngrams(Words(batch["text"]), block, 1)
    probes = hashes & FINGERPRINT_MASK | 1
    probes[
        concat_ranges(offsets[:-1], (np.diff(offsets) + block - 1) // block, block)
    ] -= 1
    pass_indices = np.flatnonzero((probes >> SPARE_BITS) % passes == number)
    return [
        batch["doc_id"],
        to_list_array(probes[pass_indices], np.searchsorted(pass_indices, offsets)),
    ]


def _extract_match_context(window: int, block: int, batch: pa.RecordBatch) -> list:
    """Return each match with the words before and after it, nearest first, covering every window it can anchor.

    In-document duplicates have a null anchor and carry only the context word counts.
    """
    words = Words(batch["text"])
    hashes, ngram_starts, offsets = _hash_ngrams(words, block, 1)
    is_match = pc.is_in(hashes & FINGERPRINT_MASK, batch["fingerprints"].flatten())
    matches = np.flatnonzero(is_match.to_numpy(zero_copy_only=False))
    ngram_starts = ngram_starts[matches]
    text_indices = parent_indices(offsets)[matches]
    strings = words.strings()
    positions = ngram_starts - words.offsets[text_indices]
    n_before = np.minimum(positions, block - 1)
    n_after = np.minimum(words.counts[text_indices] - positions, window) - block
    # The matched n-gram and the n-grams at either end of its context together cover the whole context.
    keys = reduce(
        combine,
        (
            hashes[matches - n_before],
            hashes[matches + n_after],
            n_before,
            n_after,
            text_indices,
        ),
        hashes[matches],
    )
    is_first = np.zeros(len(matches), bool)
    is_first[np.unique(keys, return_index=True)[1]] = True

    def join_words(starts: np.ndarray, counts: np.ndarray, step: int) -> pa.Array:
        return pc.binary_join(
            to_list_array(
                strings.take(concat_ranges(starts, counts, step)),
                offsets_from_lengths(counts),
            ),
            " ",
        )

    contexts = join_words(ngram_starts - 1, n_before * is_first, -1), join_words(
        ngram_starts + block, n_after * is_first, 1
    )
    return [
        pa.array(hashes[matches], mask=~is_first),
        batch["doc_id"].take(text_indices),
        positions,
        n_before,
        n_after,
        *contexts,
    ]


def _remove_spans(batch: pa.RecordBatch) -> list:
    words = Words(batch["text"])
    (starts, offsets), (ends, _) = flatten(batch["start"]), flatten(batch["end"])
    # Pad each text with one extra slot so that spans in adjacent texts do not merge.
    text_offsets = offsets_from_lengths(words.counts + 1)
    n_starts, n_ends = (
        np.bincount(
            text_offsets[parent_indices(offsets)] + pos, minlength=text_offsets[-1]
        )
        for pos in (starts, ends)
    )
    is_removed = np.cumsum(n_starts - n_ends) > 0
    bounds = np.flatnonzero(np.diff(is_removed, prepend=False)).reshape(-1, 2)
    span_offsets = np.searchsorted(bounds[:, 0], text_offsets)
    bounds -= text_offsets[parent_indices(span_offsets), None]
    n_removed = sum_lists(bounds[:, 1] - bounds[:, 0], span_offsets)
    repeats = to_list_array(
        pa.StructArray.from_arrays(list(bounds.T), ["start", "end"]), span_offsets
    )
    kept_words = to_list_array(
        words.strings().filter(~np.delete(is_removed, text_offsets[1:] - 1)),
        offsets_from_lengths(words.counts - n_removed),
    )
    return [
        batch["doc_id"],
        words.counts,
        n_removed,
        repeats,
        pc.binary_join(kept_words, " "),
    ]
