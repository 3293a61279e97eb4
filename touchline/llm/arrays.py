"""NumPy and Arrow helpers for processing data within a Spark task."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def below(hashes: np.ndarray, limit: int) -> np.ndarray:
    """Map 64-bit hashes uniformly to ``range(limit)`` using their upper 32 bits."""
    return ((hashes >> 32) * np.uint64(limit) >> 32).view(np.int64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the last segment's end offset."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def expand_segments(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's segment index and its position within that segment."""
    segment_ids = np.repeat(np.arange(len(lengths)), lengths)
    return (
        segment_ids,
        np.arange(len(segment_ids)) - lengths_to_offsets(lengths)[segment_ids],
    )


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers or booleans in each segment. Empty segments sum to 0."""
    sums = np.zeros(len(offsets) - 1, np.int64)
    non_empty = offsets[1:] > offsets[:-1]
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=np.int64)
    return sums


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and every row that differs from the previous one."""
    mask = np.zeros(len(columns[0]), bool)
    mask[:1] = True
    for column in columns:
        mask[1:] |= column[1:] != column[:-1]
    return mask


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of equal rows."""
    return np.append(np.flatnonzero(is_run_start(*columns)), len(columns[0]))


def split_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield slices whose total weight, excluding the last element, is at most ``limit``."""
    for start, end in pairwise(
        run_offsets(lengths_to_offsets(weights)[:-1] // limit).tolist()
    ):
        yield slice(start, end)


def to_list_array(lengths: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Convert consecutive segments of ``values`` to an Arrow list array."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def from_list_array(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return lengths and flat values, inverting :func:`to_list_array`. Nulls count as empty."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return lengths, lists.flatten().to_numpy(zero_copy_only=False)


def pack_segments(offsets: np.ndarray, values: np.ndarray) -> pa.Array:
    """Serialize each segment as binary, which Spark copies in bulk rather than per list element."""
    buffers = [
        None,
        pa.py_buffer(offsets * values.itemsize),
        pa.py_buffer(values.tobytes()),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def unpack_segments(segments: pa.Array, dtype: type) -> np.ndarray:
    """Deserialize the output of :func:`pack_segments` into one flat array."""
    return np.frombuffer(b"".join(segments.to_pylist()), dtype)


def rows_as_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return to_list_array(np.full(len(matrix), matrix.shape[1]), matrix.ravel())


def lists_as_rows(lists: pa.ListArray) -> np.ndarray:
    """Convert a non-empty list array to a matrix, inverting :func:`rows_as_lists`."""
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def columns_to_numpy(batch: pa.RecordBatch | pa.Table, *names: str) -> list[np.ndarray]:
    """Convert the named columns to NumPy arrays. They must be flat and contain no nulls."""
    return [batch[name].to_numpy(zero_copy_only=False) for name in names]


def to_record_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from lists, NumPy arrays or Arrow arrays, cast to the schema's types."""
    arrays = [
        column.cast(dtype) if isinstance(column, pa.Array) else pa.array(column, dtype)
        for column, dtype in zip(columns, schema.types, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)
