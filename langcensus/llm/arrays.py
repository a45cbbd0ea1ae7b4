"""Executor-side NumPy helpers for hashing, run-length encoding and flattened list arrays."""

import numpy as np
import pandas as pd
import pyarrow as pa

from langcensus.session import pickle_module_by_value

pickle_module_by_value(__name__)

# An odd multiplier with well-distributed bits, for polynomial hashes modulo 2**64.
MULTIPLIER = 0x5851F42D4C957F2D


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finaliser."""
    bits = values.astype(np.uint64)
    bits ^= bits >> np.uint64(30)
    bits *= np.uint64(0xBF58476D1CE4E5B9)
    bits ^= bits >> np.uint64(27)
    bits *= np.uint64(0x94D049BB133111EB)
    bits ^= bits >> np.uint64(31)
    return bits.view(np.int64)


def assign_shards(keys: np.ndarray, shards: int) -> np.ndarray:
    return (mix64(keys) % shards).astype(np.int32)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return each list's start offset in the flattened array, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the parent list index of each element in the flattened array."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive rows that are equal in all columns."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def totals(
    keys: np.ndarray, weights: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the unique keys, the summed weights (or count) per key, and each row's index into the unique keys."""
    codes, unique_keys = pd.factorize(keys)
    return (
        unique_keys,
        np.bincount(codes, weights, len(unique_keys)).astype(np.int64),
        codes,
    )


def is_first_occurrence(keys: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first occurrence of each key."""
    return ~pd.Index(keys).duplicated()


def as_lists(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )


def from_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """Return a list column's flattened values and list lengths, treating null lists as empty."""
    lists = _contiguous(lists)
    return lists.flatten(), lists.value_lengths().fill_null(0).to_numpy()


def as_binary(values: np.ndarray, lengths: np.ndarray) -> pa.BinaryArray:
    """Pack ``values`` into a binary column whose row ``i`` holds the raw bytes of ``lengths[i]`` elements."""
    offsets = (lengths_to_offsets(lengths) * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)


def from_binary(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and row offsets of a string or binary column, treating nulls as empty."""
    column = _contiguous(column).cast(pa.large_binary()).fill_null(b"")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_python_strings(column: pa.Array) -> list[str]:
    """Decode a column to Python strings; nulls become empty and invalid UTF-8 becomes replacement characters."""
    return [
        (text or b"").decode(errors="replace")
        for text in column.cast(pa.large_binary()).to_pylist()
    ]


def _contiguous(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
