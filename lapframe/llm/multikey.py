"""Multikey quicksort (Bentley and Sedgewick, 1997) over strings stored in a single byte array."""

import numpy as np

from lapframe.llm.arrays import sizes_to_offsets, sliding_byte_view, concat_ranges

SYMBOL_BYTES = 8


def multikey_sort(
    data: np.ndarray, starts: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order of the ``length``-byte strings at ``starts``, and the start of each run of equal strings.

    Each range is partitioned three ways on the pivot's current symbol, and only the equal partition advances to
    the next symbol. Symbols are eight bytes wide, and each step is vectorized across all active ranges.
    """
    symbols = sliding_byte_view(data, ">u8")
    rng = np.random.default_rng(0)
    order = np.empty(len(starts), np.int64)
    is_run_start = np.zeros(len(starts), bool)
    indices, keys = np.arange(len(starts)), symbols[starts].astype(np.uint64)
    range_starts, sizes, depths = (
        np.zeros(1, np.int64),
        np.array([len(starts)]),
        np.zeros(1, np.int64),
    )
    while len(indices):
        offsets = sizes_to_offsets(sizes)
        a, b, c = (
            keys[offsets[:-1] + (sizes * fraction).astype(np.int64)]
            for fraction in rng.random(3)
        )
        pivots = np.repeat(np.clip(c, np.minimum(a, b), np.maximum(a, b)), sizes)
        less, equal, greater = map(
            np.flatnonzero, (keys < pivots, keys == pivots, keys > pivots)
        )
        less_sizes, equal_sizes = (
            np.diff(np.searchsorted(partition, offsets)) for partition in (less, equal)
        )

        next_depths = depths + SYMBOL_BYTES
        keys[equal] = symbols[
            starts[indices[equal]]
            + np.repeat(np.minimum(next_depths, length - SYMBOL_BYTES), equal_sizes)
        ]
        permutation = np.concatenate([less, equal, greater])
        range_starts = np.concatenate(
            [
                range_starts,
                range_starts + less_sizes,
                range_starts + less_sizes + equal_sizes,
            ]
        )
        sizes = np.concatenate(
            [less_sizes, equal_sizes, sizes - less_sizes - equal_sizes]
        )
        depths = np.concatenate([depths, next_depths, depths])

        is_active = (sizes > 1) & (depths < length)
        done = np.flatnonzero(~is_active & (sizes > 0))
        active = np.flatnonzero(is_active)
        done_positions = concat_ranges(sizes_to_offsets(sizes)[done], sizes[done])
        (
            order[concat_ranges(range_starts[done], sizes[done])],
            is_run_start[range_starts[done]],
        ) = (indices[permutation[done_positions]], True)
        permutation = np.delete(permutation, done_positions)
        indices, keys = indices[permutation], keys[permutation]
        range_starts, sizes, depths = (
            range_starts[active],
            sizes[active],
            depths[active],
        )
    return order, np.flatnonzero(is_run_start)
