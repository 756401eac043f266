"""Vectorized pre-tokenization: split a batch of texts into the pre-tokens that byte-level BPE encodes independently."""

from __future__ import annotations

import os
import sys
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken

from tillscope.llm.ragged import to_binary_array, unpack_bytes

# The split pattern of the GPT-2 family of tokenizers. ``pretokenize`` returns exactly its matches.
PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

OTHER, LETTER, NUMBER, SPACE = range(4)

# Larger slices deduplicate more pre-tokens. Each task also caches BPE results for up to CACHED_PIECES pre-tokens.
SLICE_BYTES = 2 << 20
CACHED_PIECES = 1 << 18
CACHED_PIECE_BYTES = 64


def tokenizer_file(name: str, folder: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``folder``, which defaults to the TOKENIZER_DIR environment variable."""
    if not (folder := folder or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(f"name the folder of {name}, or set TOKENIZER_DIR")
    return Path(folder, name)


def character_classes() -> np.ndarray:
    """Build a lookup table from code point to character class.

    Uses tiktoken to classify characters, because Python's Unicode version differs from the tokenizer libraries'.
    """
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "ignore")
    )
    classes = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    ranks = {bytes([byte]): byte for byte in range(256)}
    for char_class, pattern in ((LETTER, r"\p{L}"), (NUMBER, r"\p{N}"), (SPACE, r"\s")):
        matcher = tiktoken.Encoding(
            "class", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )
        classes[_code_points(bytes(matcher.encode_ordinary(all_chars)))] = char_class
    return classes


def pretokenize(
    texts: pa.Array, classes: np.ndarray
) -> tuple[pa.BinaryArray, np.ndarray, np.ndarray]:
    """Split valid UTF-8 ``texts``; return the distinct pre-tokens, the dictionary indices and the per-text offsets."""
    data, text_offsets = unpack_bytes(texts)
    code_points = _code_points(data.tobytes())
    byte_offsets = np.flatnonzero(np.append(data & 0xC0 != 0x80, True))
    text_starts = np.searchsorted(byte_offsets, text_offsets)
    starts = np.flatnonzero(
        _piece_starts(code_points, classes[code_points], text_starts)
    )
    pretokens = to_binary_array(data, byte_offsets[starts]).dictionary_encode()
    return (
        pretokens.dictionary,
        pretokens.indices.to_numpy(),
        np.searchsorted(starts, text_starts),
    )


def _piece_starts(
    code_points: np.ndarray, char_classes: np.ndarray, text_starts: np.ndarray
) -> np.ndarray:
    """Return a mask of the characters that start a ``PATTERN`` match, with an extra entry for the end of input."""
    is_text_start = np.zeros(len(code_points) + 1, bool)
    is_text_start[text_starts] = True
    is_start = is_text_start.copy()
    is_start[1:-1] |= char_classes[1:] != char_classes[:-1]
    # Split off the last whitespace character before a word, and attach it to the word if it is a plain space.
    is_last_space = (
        (char_classes[:-1] == SPACE)
        & (char_classes[1:] != SPACE)
        & ~is_text_start[1:-1]
    )
    is_start[:-2] |= is_last_space
    is_start[1:-1] &= ~(is_last_space & (code_points[:-1] == ord(" ")))
    apostrophes = np.flatnonzero(is_start[:-1] & (code_points == ord("'")))
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_text_start[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(letter)]
        is_start[matches + 1], is_start[matches + 1 + len(suffix)] = False, True
    return is_start


def _code_points(text: bytes) -> np.ndarray:
    return np.frombuffer(text.decode().encode("utf-32-le"), "<u4")
