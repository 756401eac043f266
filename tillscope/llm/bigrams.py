"""Unigram and bigram counts for a corpus, with bigrams grouped by context (their first word).

Tokens are 64-bit hashes of ASCII-lowercased words. A boundary token terminates each text and also serves as the context
of its first token, so a token's count equals its count as a context. The successors of a frequent context are
hash-partitioned into parts to keep row and group sizes bounded as the corpus grows. Since most contexts are rare, parts
are hashed into shards for the shuffle, and each slice of texts emits one row per shard (as in Brants et al., 2007).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillscope.llm.batches import make_batch_builder, map_texts, iter_slices
from tillscope.llm.frames import stage
from tillscope.llm.hashing import combine
from tillscope.llm.ragged import (
    to_list_array,
    offsets_from_lengths,
    parent_indices,
    concat_ranges,
    run_offsets,
    sum_lists,
    unpack_vectors,
    pack_vectors,
)
from tillscope.llm.words import Words

BOUNDARY = 0
KEY = ["context", "part"]
PART_WORDS = 16_384
SHARD_TOKENS, MIN_SHARDS = 1 << 18, 2048
SHARD_SCHEMA = "shard long, contexts binary, parts binary, lengths binary"
# Larger slices contain more repeated words, so map-side aggregation leaves fewer rows to shuffle.
SLICE_BYTES = 8 << 20


@dataclass(frozen=True)
class Vocabulary:
    """Corpus word counts. The subset of ``words`` with ``count >= frequent_count`` is small enough to broadcast."""

    words: DataFrame
    n_tokens: int
    n_words: int
    n_singles: int
    frequent_count: int

    def is_frequent(self) -> Column:
        return F.col("count") >= self.frequent_count

    def n_parts(self) -> Column:
        """Return the number of parts that a word's successors are split into."""
        max_successors = F.least("count", F.lit(self.n_words))
        return (
            F.when(self.is_frequent(), F.ceil(max_successors / PART_WORDS))
            .otherwise(1)
            .cast("int")
        )

    @property
    def n_shards(self) -> int:
        return max(self.n_tokens // SHARD_TOKENS, MIN_SHARDS)

    def shard(self) -> Column:
        """Return the shard id for ``context`` and ``part``, matching the assignment in ``pack_shards``."""
        return F.pmod(F.shiftright("context", 8) + F.col("part"), F.lit(self.n_shards))

    def share_parts(self) -> Broadcast:
        return share(
            self.words.select("word", self.n_parts().alias("parts")).filter("parts > 1")
        )


def count_words(docs: DataFrame, max_frequent: int) -> Vocabulary:
    partial_counts = map_texts(
        docs, _count_tokens, "word long, count long", SLICE_BYTES
    )
    words = stage(partial_counts.groupBy("word").agg(F.sum("count").alias("count")))
    # N tokens yield fewer than sqrt(2 N) distinct counts, so this unpartitioned window is small.
    running_total = F.sum("n").over(Window.orderBy(F.desc("count")))
    histogram = (
        words.groupBy("count")
        .agg(F.count("*").alias("n"))
        .withColumn("from_the_top", running_total)
    )
    totals = (
        "sum(n * count)",
        "sum(n)",
        "sum(if(count = 1, n, 0))",
        f"max(if(from_the_top > {max_frequent}, count, 0))",
    )
    n_tokens, n_words, n_singletons, max_rare_count = (
        total or 0 for total in histogram.selectExpr(*totals).first()
    )
    return Vocabulary(words, n_tokens, n_words, n_singletons, max_rare_count + 1)


def count_bigrams(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Count bigrams, returning one row per context and part.

    The ``singles`` vector holds successors seen once; ``words`` and ``counts`` hold the rest. The ``rare_singles`` and
    ``rare`` arrays list the successors in each group that are infrequent in the corpus.
    """
    frequent_words = share(
        vocabulary.words.filter(vocabulary.is_frequent()).select("word", F.lit(True))
    )
    partial_schema = f"{SHARD_SCHEMA}, words binary, counts binary"
    successor_schema = "words binary, counts binary, singles binary, rare array<long>, rare_singles array<long>"
    schema = f"context long, part int, {successor_schema}"
    n_shards = vocabulary.n_shards
    make_partial = make_batch_builder(partial_schema)
    make_output = make_batch_builder(schema)

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for chunk in (
            batch[span]
            for batch in batches
            for span in iter_slices(batch["words"], SLICE_BYTES)
        ):
            merged = make_partial(
                _merge_bigram_counts(
                    n_shards, pa.concat_batches([*pending, make_partial(chunk.columns)])
                )
            )
            pending = [merged[-1:]]
            yield make_output(_split_by_frequency(frequent_words, merged[:-1]))
        yield from (
            make_output(_split_by_frequency(frequent_words, merged))
            for merged in pending
        )

    count_batch = partial(_count_followers, vocabulary.share_parts(), n_shards)
    partial_counts = map_texts(docs, count_batch, partial_schema, SLICE_BYTES)
    return stage(
        partial_counts.repartition("shard")
        .sortWithinPartitions("shard")
        .mapInArrow(merge_partition, schema)
    )


def share(rows: DataFrame) -> Broadcast:
    """Broadcast a bounded-size table of ``word`` and one value column for use with ``lookup_sorted``."""
    table = rows.toArrow().sort_by("word")
    return rows.sparkSession.sparkContext.broadcast(
        [column.to_numpy() for column in table.columns]
    )


def lookup_sorted(
    keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray, default: object
) -> np.ndarray:
    """Look up each query key in the sorted ``keys`` and return its value, or ``default`` if it is missing."""
    if not len(keys):
        return np.broadcast_to(default, query_keys.shape).astype(values.dtype)
    # Search for each distinct key once, in sorted order, for CPU cache locality on large tables.
    uniques, codes = factorize(query_keys)
    order = np.argsort(uniques)
    indices = np.empty_like(order)
    indices[order] = np.minimum(np.searchsorted(keys, uniques[order]), len(keys) - 1)
    return np.where((keys[indices] == uniques)[codes], values[indices][codes], default)


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode ``values``, returning the unique values and each element's index into them."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy().astype(np.int64)


def tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of all tokens and the token count per text. Null texts are treated as empty."""
    words = Words(texts, lower=True)
    return (
        np.insert(words.hashes().view(np.int64), words.offsets[1:], BOUNDARY),
        words.counts + 1,
    )


def group_by_context(
    contexts: np.ndarray, words: np.ndarray, values: np.ndarray, parts: Broadcast
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Group ``values`` (one small integer per bigram), returning contexts, parts, group offsets and sorted values."""
    uniques, codes = factorize(contexts)
    n_parts = lookup_sorted(*parts.value, uniques, 1)
    part_offsets = offsets_from_lengths(n_parts)
    value_bits = len(values).bit_length()
    keys = (part_offsets[codes] + (words >> 32) % n_parts[codes]) << value_bits | values
    keys.sort()
    offsets = run_offsets(keys >> value_bits)
    group_ids = keys[offsets[:-1]] >> value_bits
    context_indices = np.searchsorted(part_offsets, group_ids, "right") - 1
    return (
        uniques[context_indices],
        group_ids - part_offsets[context_indices],
        offsets,
        keys & (1 << value_bits) - 1,
    )


def pack_shards(
    n_shards: int,
    context: np.ndarray,
    part: np.ndarray,
    offsets: np.ndarray,
    *values: np.ndarray,
) -> list:
    """Pack per-(context, part) lists into one row per shard, sorted: ``SHARD_SCHEMA`` columns, then ``values``."""
    shards = ((context >> 8) + part) % n_shards
    order = np.argsort(shards)
    lengths = np.diff(offsets)[order]
    key_offsets = run_offsets(shards[order])
    indices = concat_ranges(offsets[order], lengths)
    value_offsets = offsets_from_lengths(lengths)[key_offsets]
    keys = (
        pack_vectors(col, key_offsets) for col in (context[order], part[order], lengths)
    )
    return [
        shards[order[key_offsets[:-1]]],
        *keys,
        *(pack_vectors(col[indices], value_offsets) for col in values),
    ]


def unpack_shards(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the contexts, parts and list offsets from rows produced by ``pack_shards``."""
    context, part, lengths = (
        unpack_vectors(batch[name])[0] for name in ("contexts", "parts", "lengths")
    )
    return context, part, offsets_from_lengths(lengths)


def _count_tokens(batch: pa.RecordBatch) -> list:
    return pc.value_counts(tokenize(batch["text"])[0]).flatten()


def _count_followers(parts: Broadcast, n_shards: int, batch: pa.RecordBatch) -> list:
    tokens, _ = tokenize(batch["text"])
    uniques, codes = factorize(tokens)
    context, part, offsets, successors = group_by_context(
        np.roll(tokens, 1), tokens, codes, parts
    )
    bigram_offsets = run_offsets(successors, parent_indices(offsets))
    offsets = np.searchsorted(bigram_offsets, offsets)
    return pack_shards(
        n_shards,
        context,
        part,
        offsets,
        uniques[successors[bigram_offsets[:-1]]],
        np.diff(bigram_offsets),
    )


def _merge_bigram_counts(n_shards: int, batch: pa.RecordBatch) -> list:
    """Sum the partial counts for each bigram."""
    context, part, offsets = unpack_shards(batch)
    words, counts = (unpack_vectors(batch[name])[0] for name in ("words", "counts"))
    parents = parent_indices(offsets)
    keys = factorize(combine(context, part))[1][parents] << 32 | factorize(words)[1]
    order = np.argsort(keys)
    bigram_offsets = run_offsets(keys[order])
    first_idx = order[bigram_offsets[:-1]]
    offsets = run_offsets(keys[first_idx] >> 32)
    parents = parents[first_idx[offsets[:-1]]]
    return pack_shards(
        n_shards,
        context[parents],
        part[parents],
        offsets,
        words[first_idx],
        sum_lists(counts[order], bigram_offsets),
    )


def _split_by_frequency(frequent_words: Broadcast, batch: pa.RecordBatch) -> list:
    context, part, offsets = unpack_shards(batch)
    words, counts = (unpack_vectors(batch[name])[0] for name in ("words", "counts"))
    is_rare = ~lookup_sorted(*frequent_words.value, words, False)
    is_single = counts == 1
    single_offsets = offsets_from_lengths(is_single)[offsets]
    repeated_cols = (
        pack_vectors(values[~is_single], offsets - single_offsets)
        for values in (words, counts)
    )
    rare_cols = (
        to_list_array(words[mask], offsets_from_lengths(mask)[offsets])
        for mask in (is_rare & ~is_single, is_rare & is_single)
    )
    return [
        context,
        part,
        *repeated_cols,
        pack_vectors(words[is_single], single_offsets),
        *rare_cols,
    ]
