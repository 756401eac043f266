"""Token counts for a byte-level BPE tokenizer, with a fast path for single-token pieces.

A string in the vocabulary does not always encode to one token: the merges may never produce it. So every vocabulary
string is encoded on its own once, before the job, and those that yield one token form a lookup set. A piece of text in
that set counts as 1, and only the other pieces go through BPE merging. No token ids are kept and there is no shuffle.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillscope.llm.batches import map_column
from tillscope.llm.pretokens import (
    CACHED_PIECE_BYTES,
    CACHED_PIECES,
    SLICE_BYTES,
    character_classes,
    pretokenize,
)
from tillscope.llm.ragged import sum_lists

# A byte-level vocabulary maps printable Latin-1 bytes to themselves, and the rest to code points in order from U+0100.
_PRINTABLE_BYTES = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_NON_PRINTABLE_CODE_POINTS = {
    byte: 0x100 + index
    for index, byte in enumerate(sorted(set(range(256)) - _PRINTABLE_BYTES))
}
_ALPHABET = [chr(_NON_PRINTABLE_CODE_POINTS.get(byte, byte)) for byte in range(256)]


def with_token_counts(docs: DataFrame, tokenizer_path: str | Path) -> DataFrame:
    """Add or replace ``n_tokens``: the token count of the full ``text``, using the given ``tokenizers`` file.

    No special tokens are added, and one that appears in a text counts as 1, as in that library. Null and empty texts
    count as 0, and invalid UTF-8 is read as U+FFFD. Rows are counted independently, so null ids and duplicate rows are
    preserved. Empty input gives empty output.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    special_tokens = _get_special_tokens(json.loads(tokenizer_json))
    single_tokens = single_token_bytes(Tokenizer.from_str(tokenizer_json))
    # The broadcast size depends only on the vocabulary.
    broadcast = docs.sparkSession.sparkContext.broadcast(
        (tokenizer_json, special_tokens, single_tokens, character_classes())
    )
    counts = map_column(
        F.make_valid_utf8("text"),
        lambda: _make_token_counter(*broadcast.value),
        "long",
        SLICE_BYTES,
    )
    return docs.withColumn("n_tokens", counts)


def single_token_bytes(tokenizer: Tokenizer) -> pa.BinaryArray:
    """Return the bytes of every vocabulary string that encodes to exactly one token."""
    model = tokenizer.model
    char_to_byte = {char: byte for byte, char in enumerate(_ALPHABET)}
    tokens = (
        token
        for token in tokenizer.get_vocab(with_added_tokens=False)
        if char_to_byte.keys() >= set(token)
    )
    return pa.array(
        [
            bytes(map(char_to_byte.get, token))
            for token in tokens
            if len(model.tokenize(token)) == 1
        ],
        pa.binary(),
    )


def _get_special_tokens(config: dict) -> list[str]:
    """Return the added token strings, longest first. Raise ValueError unless the tokenizer is plain byte-level BPE."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    added_tokens = config["added_tokens"]
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    has_plain_tokens = not any(
        token[option]
        for token in added_tokens
        for option in ("single_word", "lstrip", "rstrip")
    )
    alters_encoding = (
        config["normalizer"]
        or pre_tokenizer.get("add_prefix_space")
        or model.get("dropout")
    )
    if (
        model["type"] != "BPE"
        or not is_byte_level
        or not has_plain_tokens
        or alters_encoding
    ):
        raise ValueError("only plain byte-level BPE tokenizers are supported")
    return sorted((token["content"] for token in added_tokens), key=len, reverse=True)


def _make_token_counter(
    tokenizer_json: str,
    special_tokens: list[str],
    single_tokens: pa.BinaryArray,
    char_classes: np.ndarray,
) -> Callable[[pa.Array], pa.Array]:
    tokenize = Tokenizer.from_str(tokenizer_json).model.tokenize
    special_pattern = "|".join(
        "".join(rf"\x{{{ord(char):x}}}" for char in token) for token in special_tokens
    )

    def bpe_length(piece: bytes) -> int:
        return len(tokenize(piece.decode("latin-1").translate(_ALPHABET)))

    cached_bpe_length = lru_cache(CACHED_PIECES)(bpe_length)

    def count_ordinary_tokens(texts: pa.Array) -> np.ndarray:
        pieces, piece_indices, offsets = pretokenize(texts, char_classes)
        lengths = np.ones(len(pieces), np.int64)
        needs_bpe = ~pc.is_in(pieces, single_tokens).to_numpy(zero_copy_only=False)
        lengths[needs_bpe] = [
            (
                cached_bpe_length(piece)
                if len(piece) <= CACHED_PIECE_BYTES
                else bpe_length(piece)
            )
            for piece in pieces.filter(needs_bpe).to_numpy(zero_copy_only=False)
        ]
        return sum_lists(lengths[piece_indices], offsets)

    def count_tokens(texts: pa.Array) -> pa.Array:
        if not special_tokens:
            return pa.array(count_ordinary_tokens(texts))
        segments = pc.split_pattern_regex(texts.fill_null(""), special_pattern)
        return pa.array(
            sum_lists(
                count_ordinary_tokens(segments.values) + 1, segments.offsets.to_numpy()
            )
            - 1
        )

    return count_tokens
