"""Vectorized 64-bit hashing. Hashes are deterministic across tasks and runs, so task retries give the same output."""

from __future__ import annotations

import numpy as np
import xxhash

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTES = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)
# Spans longer than this many bytes are rare and are hashed individually.
_LONG_SPAN = 48


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to 64-bit integers."""
    values = values.view(np.uint64)
    mixed = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def combine(first: np.ndarray, second: np.ndarray | int) -> np.ndarray:
    """Hash ordered pairs of 64-bit integers."""
    return mix64(
        first.view(np.uint64) * GOLDEN_GAMMA + np.asarray(second).astype(np.uint64)
    )


def hashes_to_uniform(hashes: np.ndarray) -> np.ndarray:
    """Map each hash to a float in the open interval (0, 1)."""
    return ((hashes >> 12) + 0.5) / (1 << 52)


def span_hashes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash byte spans of ``data`` in eight-byte chunks, vectorized across spans."""
    chunks = np.ndarray(
        len(data) + 1,
        "<u8",
        np.concatenate([data, np.zeros(8, np.uint8)]),
        strides=(1,),
    )
    hashes = mix64(
        (chunks[starts] & _LOW_BYTES[np.minimum(lengths, 8)])
        + lengths.astype(np.uint64) * GOLDEN_GAMMA
    )
    active = np.flatnonzero(lengths > 8)
    for pos in range(8, _LONG_SPAN, 8):
        remaining = lengths[active] - pos
        hashes[active] = mix64(
            hashes[active]
            ^ (chunks[starts[active] + pos] & _LOW_BYTES[np.minimum(remaining, 8)])
        )
        active = active[remaining > 8]
    for span in active:
        hashes[span] = xxhash.xxh3_64_intdigest(
            data[starts[span] : starts[span] + lengths[span]]
        )
    return hashes


def rolling_hashes(values: np.ndarray, window_size: int) -> np.ndarray:
    """Hash the sliding window of ``window_size`` hashes starting at each position, zero-padding past the end."""
    padded = np.concatenate([values, np.zeros(window_size, np.uint64)])
    acc = values.copy()
    for shift in range(1, window_size):
        acc *= GOLDEN_GAMMA
        acc += padded[shift : shift + len(values)]
    return mix64(acc)
