"""Helpers for ragged arrays stored as a flat NumPy array plus row offsets."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def flat_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a binary column's bytes and its zero-based offsets."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flat_values(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a list column's flattened values and zero-based offsets. Null lists count as empty."""
    lengths = column.value_lengths().fill_null(0).to_numpy()
    return column.flatten().to_numpy(), offsets_from_lengths(lengths)


def matrix(column: pa.Array) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a 2D array with one row per list."""
    return column.flatten().to_numpy().reshape(len(column), -1)


def binary_column(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def list_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def matrix_column(rows: np.ndarray) -> pa.Array:
    return list_column(rows.ravel(), np.arange(len(rows) + 1) * rows.shape[1])


def offsets_from_lengths(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each (start, length) pair."""
    offsets = offsets_from_lengths(lengths)
    return (starts - offsets[:-1]).repeat(lengths) + np.arange(offsets[-1])


def find_runs(changes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return run starts and lengths. ``changes[i]`` marks a boundary between items i and i + 1."""
    bounds = np.concatenate(([True], changes, [True])).nonzero()[0]
    return bounds[:-1], bounds[1:] - bounds[:-1]
