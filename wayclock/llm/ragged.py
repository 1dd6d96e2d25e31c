"""Helpers for ragged arrays: variable-length rows stored as a flat values array plus row offsets."""

import itertools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def iter_row_slices(offsets: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split rows into balanced slices of up to roughly ``target_size`` values. Oversized rows are not split."""
    cumulative_weights = offsets + np.arange(len(offsets))
    boundaries = np.searchsorted(
        cumulative_weights,
        np.linspace(
            0, cumulative_weights[-1], -(-cumulative_weights[-1] // target_size) + 1
        ),
    )
    return itertools.starmap(slice, itertools.pairwise(np.unique(boundaries).tolist()))


def row_numbers(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def positions_in_rows(lengths: np.ndarray) -> np.ndarray:
    """Return the position of each value within its row."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the scalars or vectors in each row. Empty rows sum to zero."""
    is_non_empty = np.diff(offsets) > 0
    non_empty_sums = np.add.reduceat(values, offsets[:-1][is_non_empty], axis=0)
    sums = np.zeros((len(is_non_empty), *values.shape[1:]), non_empty_sums.dtype)
    sums[is_non_empty] = non_empty_sums
    return sums


def flatten(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the values and offsets of an Arrow list array. Null lists contribute no values."""
    offsets = lists.offsets.to_numpy() if len(lists) else np.zeros(1, np.int32)
    return lists.flatten(), offsets - offsets[0]


def to_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes (zero-copy) and offsets of an Arrow string or binary array, which must not contain nulls."""
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(1, np.int32)
    _, offsets, data = values.buffers()
    offset_dtype = (
        np.int64 if values.type in (pa.large_string(), pa.large_binary()) else np.int32
    )
    offsets = np.frombuffer(offsets, offset_dtype, values.offset + len(values) + 1)[
        values.offset :
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType | None = None
) -> pa.Array:
    """Build an Arrow array (binary by default) from bytes and offsets. Inverse of ``to_bytes``."""
    buffers = [
        None,
        pa.array(offsets).cast(pa.int32()).buffers()[1],
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(data_type or pa.binary(), len(offsets) - 1, buffers)


def pack_numbers(rows: Iterable[list[int]], dtype: np.dtype) -> pa.Array:
    """Serialize each list of numbers to a binary value."""
    numbers, offsets = flatten(pa.array(rows, pa.list_(pa.int64())))
    return from_bytes(numbers.to_numpy().astype(dtype), offsets * dtype.itemsize)


def unpack_numbers(values: pa.Array, dtype: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize binary values into a flat array of numbers and its row offsets."""
    data, offsets = to_bytes(values)
    return data.view(dtype), offsets // dtype.itemsize


def concatenate_rows(values: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Concatenate the binary values within each row."""
    data, byte_offsets = to_bytes(values)
    return from_bytes(data, byte_offsets[offsets])
