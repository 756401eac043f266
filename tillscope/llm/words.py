"""Split a batch of texts into words and hash them without creating a Python object per word."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillscope.llm.hashing import span_hashes
from tillscope.llm.ragged import to_binary_array, offsets_from_lengths, unpack_bytes


class Words:
    """The whitespace-delimited words of a batch of texts.

    Word ``i`` is the ``lengths[i]`` bytes of ``data`` starting at ``starts[i]``; ``offsets`` groups the words by text.
    A null text has no words. ``lower`` lowercases ASCII letters only.
    """

    def __init__(self, texts: pa.Array, lower: bool = False) -> None:
        texts = texts.cast(pa.string()).fill_null("")
        padded = pc.binary_join_element_wise(
            "", pc.ascii_lower(texts) if lower else texts, "", " "
        )
        self.data, text_offsets = unpack_bytes(padded)
        self._blank = (self.data == 0x20) | (self.data - 0x09 <= 0x0D - 0x09)
        boundaries = np.flatnonzero(self._blank[1:] != self._blank[:-1])
        self.starts = boundaries[::2] + 1
        self.lengths = boundaries[1::2] - boundaries[::2]
        self.offsets = np.searchsorted(self.starts, text_offsets)
        self.counts = np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        return span_hashes(self.data, self.starts, self.lengths)

    def strings(self) -> pa.StringArray:
        return to_binary_array(
            self.data[~self._blank], offsets_from_lengths(self.lengths)
        ).view(pa.string())
