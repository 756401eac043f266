"""Minimal perfect hashing of byte strings, using hash and displace (Belazzougui, Botelho and Dietzfelbinger, 2009).

Keys are hashed into small buckets. Each bucket stores one displacement that maps its keys to free slots: a hash seed
or, for a singleton bucket, the negated slot index. There are exactly as many slots as keys.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tillscope.llm.hashing import combine, span_hashes
from tillscope.llm.ragged import unpack_bytes


def build_displacements(keys: pa.BinaryArray) -> np.ndarray:
    """Build the displacement table that ``lookup_slots`` uses to map each of the distinct ``keys`` to a unique slot."""
    hashes, size = _hash_strings(keys), len(keys)
    if len(np.unique(hashes)) < size:
        raise ValueError("the keys and their hashes must be distinct")
    buckets = (hashes % size).astype(np.int64)
    is_singleton = np.bincount(buckets, minlength=size)[buckets] == 1
    displacements = np.zeros(size, np.int32)
    occupied = np.zeros(size, bool)
    pending, seed = np.flatnonzero(~is_singleton), 0
    while len(pending):
        seed += 1
        candidate_slots = (combine(hashes[pending], seed) % size).astype(np.int64)
        has_collision = occupied[candidate_slots] | (
            np.bincount(candidate_slots, minlength=size)[candidate_slots] > 1
        )
        assigned = ~np.isin(buckets[pending], buckets[pending[has_collision]])
        (
            displacements[buckets[pending[assigned]]],
            occupied[candidate_slots[assigned]],
        ) = (seed, True)
        pending = pending[~assigned]
    displacements[buckets[is_singleton]] = -np.flatnonzero(~occupied)
    return displacements


def lookup_slots(displacements: np.ndarray, strings: pa.BinaryArray) -> np.ndarray:
    """Return each string's slot. Unknown strings map to an arbitrary slot, so callers must check the stored key."""
    hashes = _hash_strings(strings)
    size = len(displacements)
    displacement = displacements[(hashes % size).astype(np.int64)]
    return np.where(
        displacement > 0,
        (combine(hashes, displacement) % size).astype(np.int64),
        -displacement,
    )


def _hash_strings(strings: pa.BinaryArray) -> np.ndarray:
    data, offsets = unpack_bytes(strings)
    return span_hashes(data, offsets[:-1], np.diff(offsets))
