"""Byte-level BPE encoding and decoding from a ranks file, producing the same token ids as ``tiktoken``.

Pre-tokenized pieces are encoded in two tiers. A vectorized minimal perfect hash lookup resolves pieces that are already
tokens. The rest are merged using a heap over a linked list of bytes, which is O(n log n) even for a million-byte
piece. No shuffle is required.

Rows are processed independently, so null ids and duplicate rows are preserved. Empty input produces empty output.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Mapping
from functools import lru_cache, partial
from heapq import heapify, heappop, heappush
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscope.llm.batches import map_column
from tillscope.llm.perfect_hash import build_displacements, lookup_slots
from tillscope.llm.pretokens import (
    CACHED_PIECE_BYTES,
    CACHED_PIECES,
    SLICE_BYTES,
    character_classes,
    pretokenize,
)
from tillscope.llm.ragged import (
    to_binary_array,
    flatten,
    to_list_array,
    offsets_from_lengths,
    concat_ranges,
    unpack_bytes,
)


class BytePairCodec:
    """BPE codec loaded from a file with one base64-encoded token and its rank (also its id) per line."""

    def __init__(self, spark: SparkSession, ranks_path: str | Path) -> None:
        ranks = read_ranks(ranks_path)
        if not all(bytes([byte]) in ranks for byte in range(256)):
            raise ValueError(f"{ranks_path} lacks a token for some single byte")
        tokens = pa.array(ranks, pa.binary())
        ids = np.fromiter(ranks.values(), np.int32)
        displacements = build_displacements(tokens)
        slot_ids = ids[np.argsort(lookup_slots(displacements, tokens))]
        id_to_token = {rank: token for token, rank in ranks.items()}
        spellings = pa.array(
            [id_to_token.get(rank) for rank in range(max(id_to_token) + 1)], pa.binary()
        )
        # The size of these broadcasts depends only on the vocabulary.
        self._spellings = spark.sparkContext.broadcast(spellings)
        self._lookup = spark.sparkContext.broadcast(
            (ranks, displacements, slot_ids, character_classes())
        )

    def encode(self, docs: DataFrame) -> DataFrame:
        """Add or replace ``token_ids`` with the encoding of the full ``text``, without special tokens.

        Null and empty texts produce an empty array. Invalid UTF-8 is replaced with U+FFFD. When pairs tie on rank,
        the leftmost is merged first.
        """
        spellings = self._spellings
        lookup = self._lookup
        text = F.make_valid_utf8("text")
        ids = map_column(
            text,
            lambda: _make_encoder(spellings.value, *lookup.value),
            "array<int>",
            SLICE_BYTES,
        )
        return docs.withColumn("token_ids", ids)

    def decode(self, df: DataFrame) -> DataFrame:
        """Add or replace ``decoded`` with the bytes of ``token_ids``. Null is treated as empty; unknown ids raise."""
        spellings = self._spellings
        decoded = map_column(
            F.col("token_ids"), lambda: partial(_decode, spellings.value), "binary"
        )
        return df.withColumn("decoded", decoded)

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Apply ``encode`` then ``decode`` using one Python worker per task instead of two."""
        spellings, lookup = self._spellings, self._lookup

        def make_transform() -> Callable[[pa.Array], pa.Array]:
            encode = _make_encoder(spellings.value, *lookup.value)

            def encode_and_decode(texts: pa.Array) -> pa.Array:
                ids = encode(texts)
                return pa.StructArray.from_arrays(
                    [ids, _decode(spellings.value, ids)], ["ids", "bytes"]
                )

            return encode_and_decode

        result = map_column(
            F.make_valid_utf8("text"),
            make_transform,
            "struct<ids: array<int>, bytes: binary>",
            SLICE_BYTES,
        )
        return docs.withColumns(
            {"token_ids": result["ids"], "decoded": result["bytes"]}
        )


def read_ranks(path: str | Path) -> dict[bytes, int]:
    lines = (
        line.split() for line in Path(path).read_bytes().splitlines() if line.strip()
    )
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def make_merger(ranks: Mapping[bytes, int]) -> Callable[[bytes], tuple[int, ...]]:
    """Return a function that encodes a piece by repeatedly merging the adjacent pair with the lowest rank."""
    get_rank = ranks.get
    byte_ids = [ranks[bytes([byte])] for byte in range(256)]

    def merge(piece: bytes) -> tuple[int, ...]:
        # Segments are indexed by start offset. pair_ranks holds the rank of each segment merged with the next. Heap
        # entries are encoded as rank * size + start, and are stale once they no longer match pair_ranks.
        size = len(piece)
        next_start = list(range(1, size + 1))
        prev_start = list(range(-1, size))
        ids = [byte_ids[byte] for byte in piece]
        pair_ranks = [
            get_rank(piece[start : start + 2]) for start in range(size - 1)
        ] + [None]
        heap = [
            rank * size + start
            for start, rank in enumerate(pair_ranks)
            if rank is not None
        ]
        heapify(heap)
        while heap:
            rank, start = divmod(heappop(heap), size)
            if pair_ranks[start] != rank:
                continue
            right_start = next_start[start]
            end = next_start[start] = next_start[right_start]
            ids[start], prev_start[end] = rank, start
            ids[right_start] = pair_ranks[right_start] = None
            rank = pair_ranks[start] = (
                get_rank(piece[start : next_start[end]]) if end < size else None
            )
            if rank is not None:
                heappush(heap, rank * size + start)
            if start:
                start = prev_start[start]
                rank = pair_ranks[start] = get_rank(piece[start:end])
                if rank is not None:
                    heappush(heap, rank * size + start)
        return tuple([token for token in ids if token is not None])

    return merge


def _make_encoder(
    spellings: pa.BinaryArray,
    ranks: Mapping[bytes, int],
    displacements: np.ndarray,
    slot_ids: np.ndarray,
    char_classes: np.ndarray,
) -> Callable[[pa.Array], pa.Array]:
    merge = make_merger(ranks)
    cached_merge = lru_cache(CACHED_PIECES)(merge)

    def encode(texts: pa.Array) -> pa.Array:
        pieces, piece_indices, offsets = pretokenize(texts, char_classes)
        candidate_ids = slot_ids[lookup_slots(displacements, pieces)]
        needs_merge = pc.not_equal(spellings.take(candidate_ids), pieces).to_numpy(
            zero_copy_only=False
        )
        merged = [
            cached_merge(piece) if len(piece) <= CACHED_PIECE_BYTES else merge(piece)
            for piece in pieces.filter(needs_merge).to_numpy(zero_copy_only=False)
        ]
        ids = np.concatenate(
            [candidate_ids, np.fromiter(chain.from_iterable(merged), np.int32)]
        )
        starts = np.arange(len(pieces))
        lengths = np.ones(len(pieces), np.int64)
        lengths[needs_merge] = np.fromiter(map(len, merged), np.int64)
        starts[needs_merge] = (
            len(candidate_ids) + offsets_from_lengths(lengths[needs_merge])[:-1]
        )
        lengths = lengths[piece_indices]
        return to_list_array(
            ids[concat_ranges(starts[piece_indices], lengths)],
            offsets_from_lengths(lengths)[offsets],
        )

    return encode


def _decode(spellings: pa.BinaryArray, token_ids: pa.ListArray) -> pa.Array:
    tokens = spellings.take(token_ids.flatten())
    if tokens.null_count:
        raise ValueError("token_ids holds an id that is not in the vocabulary")
    data, token_offsets = unpack_bytes(tokens)
    return to_binary_array(data, token_offsets[flatten(token_ids)[1]])
