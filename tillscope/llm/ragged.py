"""Helpers for ragged arrays stored as flat values plus offsets, matching Arrow's variable-length list layout."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def offsets_from_lengths(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that contains each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray, step: int = 1) -> np.ndarray:
    """Concatenate ranges of ``lengths[i]`` values, each starting at ``starts[i]`` and spaced ``step`` apart."""
    offsets = offsets_from_lengths(lengths) * step
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(0, offsets[-1], step)


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in all ``columns``."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def sum_lists(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each list, or 0 for an empty list."""
    totals = np.zeros(len(offsets) - 1, values.dtype)
    non_empty = np.diff(offsets) > 0
    totals[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty])
    return totals


def slices_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split ``sizes`` into consecutive slices that each sum to less than ``limit``, excluding their last element."""
    boundaries = run_offsets(offsets_from_lengths(sizes)[:-1] // limit).tolist()
    return map(slice, boundaries, boundaries[1:])


def flatten(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a numeric list column. Null lists are treated as empty."""
    lengths = column.value_lengths().fill_null(0).to_numpy()
    return column.flatten().to_numpy(zero_copy_only=False), offsets_from_lengths(
        lengths
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def unpack_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary column. Nulls are treated as empty."""
    column = column.cast(pa.binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(
        offsets, np.int32, len(column) + 1, 4 * column.offset
    ).astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary column from ``data`` and ``offsets``. Inverse of ``unpack_bytes``."""
    buffers = [
        None,
        pa.array(offsets, pa.int32()).buffers()[1],
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def pack_vectors(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Pack numeric lists into a binary column, which Spark copies in bulk instead of converting element by element."""
    return to_binary_array(
        np.ascontiguousarray(values).view(np.uint8), offsets * values.itemsize
    )


def unpack_vectors(
    column: pa.BinaryArray, dtype: type = np.int64
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a column built by ``pack_vectors``. Nulls are treated as empty."""
    data, offsets = unpack_bytes(column)
    return (
        np.require(data.view(dtype), requirements="A"),
        offsets // np.dtype(dtype).itemsize,
    )
