"""Helpers that expose Arrow text columns as flat NumPy arrays for vectorized document processing."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Yield slices of ``batches`` with about ``chunk_bytes`` of data in ``column``. Rows are never split."""
    for batch in batches:
        for start, end in iter_slice_bounds(
            np.diff(to_flat_bytes(batch[column])[1]), chunk_bytes
        ):
            yield batch.slice(start, end - start)


def iter_slice_bounds(sizes: np.ndarray, target_size: int) -> Iterator[tuple[int, int]]:
    """Return the bounds of consecutive slices whose total size exceeds ``target_size`` by at most their last item."""
    starts = find_run_starts((np.cumsum(sizes) - sizes) // target_size).tolist()
    return zip(starts, [*starts[1:], len(sizes)])


def to_flat_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string or binary column's concatenated bytes, and the value offsets."""
    large_binary = column.cast(pa.large_binary())
    _, offsets_buffer, data = large_binary.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        large_binary.offset : large_binary.offset + len(large_binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_flat_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. Inverse of ``to_flat_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def sliding_byte_view(data: np.ndarray, dtype: str) -> np.ndarray:
    """Return a sliding-window view whose element ``i`` is the ``dtype`` value starting at byte ``i``."""
    count = max(len(data) - np.dtype(dtype).itemsize + 1, 0)
    return np.ndarray((count,), dtype, data, strides=(1,))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of contiguous groups of the given sizes, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def sizes_to_group_ids(sizes: np.ndarray) -> np.ndarray:
    """Return the group id of each element, for contiguous groups of the given sizes."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal rows."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_run_start)
