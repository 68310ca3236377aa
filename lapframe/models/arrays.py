"""Helpers for NumPy code on executors: conversion to and from Arrow list columns, and hashing."""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa


def to_matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert a column's non-null lists, each of length ``width``, to the rows of a matrix."""
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def to_byte_planes(records: np.ndarray) -> bytes:
    """Byte-shuffle records (all first bytes, then all second bytes, etc.) so that unused high bytes compress well."""
    return records.view(np.uint8).reshape(-1, records.itemsize).T.copy().tobytes()


def from_byte_planes(buffers: Iterable[bytes], dtype: np.dtype) -> np.ndarray:
    """Decode buffers produced by ``to_byte_planes`` and concatenate their records."""
    planes = [
        np.frombuffer(buffer, np.uint8).reshape(dtype.itemsize, -1)
        for buffer in buffers
    ]
    return np.concatenate(planes, axis=1).T.ravel().view(dtype)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Compute a well-distributed 64-bit hash of each uint64 value using the SplitMix64 output function."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    values ^= values >> 30
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values
