"""Apply BPE merges using a segment tree over the ranks of adjacent pairs.

Leaf ``i`` stores ``rank * width + i`` for the pair starting at symbol ``i``, and each internal node stores the minimum
of its children. The root is therefore the leftmost pair with the lowest rank. A merge updates three leaves, each in
O(log n) for a word of length n, so even a million-byte word is merged in near-linear time.
"""

import numpy as np

from lapframe.llm.arrays import sizes_to_offsets, concat_ranges

REMOVED_ID = -1
MIN_VECTORIZED_WORDS = 24
SYMBOLS_PER_BATCH = 1 << 17


class MergeTable:
    """A vocabulary's BPE merge rules, with one row of (left id, right id, merged id) per rank."""

    def __init__(self, merges: np.ndarray):
        self.no_rank = len(merges)
        self._merged = merges[:, 2].astype(np.int64)
        self._rank_of = {
            pair: rank
            for rank, pair in enumerate(
                _pack_pair(*merges.astype(np.int64).T[:2]).tolist()
            )
        }
        pairs = sorted(self._rank_of)
        self._pairs = np.array([*pairs, np.iinfo(np.int64).max])
        self._ranks = np.array([*map(self._rank_of.get, pairs), self.no_rank])

    def merge_words(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge pairs within each word of a flat array until no rule applies. Return the tokens and new offsets."""
        symbols = symbols.astype(np.int64)
        lengths = np.diff(offsets)
        depths = np.frexp(lengths + 1)[1]
        for depth in np.unique(depths[lengths > 1]).tolist():
            word_indices = np.flatnonzero((depths == depth) & (lengths > 1))
            batch_size = max(SYMBOLS_PER_BATCH >> depth, 1)
            for batch in np.split(
                word_indices, range(batch_size, len(word_indices), batch_size)
            ):
                # Pad each row at both ends so that every symbol has a left and a right neighbour.
                rows = np.full((len(batch), 1 << depth), REMOVED_ID)
                source_indices = concat_ranges(offsets[batch], lengths[batch])
                target_indices = concat_ranges(
                    (np.arange(len(batch)) << depth) + 1, lengths[batch]
                )
                rows.ravel()[target_indices] = symbols[source_indices]
                if len(batch) >= MIN_VECTORIZED_WORDS:
                    self._merge_in_step(rows)
                else:
                    rows[:] = [self._merge_alone(row) for row in rows]
                symbols[source_indices] = rows.ravel()[target_indices]
        keep_mask = symbols != REMOVED_ID
        return symbols[keep_mask], sizes_to_offsets(keep_mask)[offsets]

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = _pack_pair(left, right)
        indices = np.searchsorted(self._pairs, pairs)
        return np.where(
            self._pairs[indices] == pairs, self._ranks[indices], self.no_rank
        )

    def _trees(self, rows: np.ndarray) -> np.ndarray:
        """Build one segment tree per row. Node 1 is the root, and node ``n`` has children ``2n`` and ``2n + 1``."""
        width = rows.shape[1]
        trees = np.full((len(rows), 2 * width), self.no_rank * width)
        row, position = np.nonzero(rows[:, 1:] != REMOVED_ID)
        trees[row, width + position] = (
            self._rank(rows[row, position], rows[row, position + 1]) * width + position
        )
        while width := width // 2:
            children = trees[:, 2 * width : 4 * width]
            trees[:, width : 2 * width] = np.minimum(
                children[:, ::2], children[:, 1::2]
            )
        return trees

    def _merge_in_step(self, rows: np.ndarray) -> None:
        """Merge a batch of words in place, applying one merge per word in each vectorized iteration."""
        width = rows.shape[1]
        trees = self._trees(rows).ravel()
        symbols = rows.ravel()
        prev_index = np.arange(rows.size) - 1
        next_index = np.arange(rows.size) + 1
        row_offsets = np.arange(len(rows)) * width
        while len(
            row_offsets := row_offsets[
                trees[2 * row_offsets + 1] < self.no_rank * width
            ]
        ):
            tree_offsets = 2 * row_offsets
            rank, position = np.divmod(trees[tree_offsets + 1], width)
            left = row_offsets + position
            before, right = prev_index[left], next_index[left]
            after = next_index[right]
            symbols[left], symbols[right] = self._merged[rank], REMOVED_ID
            next_index[left], prev_index[after] = after, left

            positions = np.stack([before, left, right]) - row_offsets
            ranks = np.full(positions.shape, self.no_rank)
            ranks[0], ranks[1] = self._rank(symbols[before], symbols[left]), self._rank(
                symbols[left], symbols[after]
            )
            nodes = positions + width
            values = ranks * width + positions
            trees[tree_offsets + nodes] = values
            for _ in range(width.bit_length() - 1):
                values = np.minimum(values, trees[tree_offsets + (nodes ^ 1)])
                nodes >>= 1
                trees[tree_offsets + nodes] = values

    def _merge_alone(self, row: np.ndarray) -> list[int]:
        """Merge a single word. Python lists are faster when a batch is too small to amortize NumPy call overhead."""
        width = len(row)
        tree = self._trees(row[None])[0].tolist()
        symbols = row.tolist()
        prev_index = list(range(-1, width - 1))
        next_index = list(range(1, width + 1))
        while tree[1] < self.no_rank * width:
            rank, left = divmod(tree[1], width)
            right = next_index[left]
            symbols[left], symbols[right] = int(self._merged[rank]), REMOVED_ID
            next_index[left], prev_index[next_index[right]] = next_index[right], left
            for position in (prev_index[left], left, right):
                node = width + position
                pair = _pack_pair(symbols[position], symbols[next_index[position]])
                value = self._rank_of.get(pair, self.no_rank) * width + position
                while node and tree[node] != value:
                    tree[node] = value
                    value = min(value, tree[node ^ 1])
                    node = node >> 1
        return symbols


def _pack_pair[Ids: (int, np.ndarray)](left: Ids, right: Ids) -> Ids:
    """Pack two ids into one integer, which is negative if either is ``REMOVED_ID``."""
    return left << 32 | right
