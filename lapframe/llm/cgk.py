"""Find text windows within a small word-level edit distance of a benchmark item.

The CGK embedding (Chakraborty, Goldenberg and Koucký, 2016) is a random walk over a string. Each step emits the
current word and advances if a random bit, determined by the step and the word, is set. Walks over two similar strings
resynchronise soon after each edit, so their embeddings have a small Hamming distance. Sampling positions from the
embedding then gives a locality-sensitive hash (Zhang and Zhang, EmbedJoin, 2017).

One walk starts at every word of a text. A shorter window's embedding is a prefix of a longer one's, so the same walk
covers items of every length. Walks that converge never diverge again, so they are merged and computed only once.

Short items have too few positions to sample and use exact lookups instead. By the pigeonhole principle, an item split
into ``max_edits + 1`` pieces has at least one unedited piece in every match.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa

from lapframe.llm.arrays import (
    sizes_to_offsets,
    iter_slice_bounds,
    sizes_to_group_ids,
    concat_ranges,
    find_run_starts,
)
from lapframe.llm.words import Words, split_words
from lapframe.models.arrays import splitmix64

# The embedding is sampled per segment, so an edit only affects the hash tables of nearby segments.
FIRST_SEGMENT_STEPS = 8
SEGMENT_STEPS = 16
TABLES_PER_SEGMENT = 4
SAMPLES_PER_TABLE = 4

# Hashes over fewer distinct words than this would produce too many false positives in any corpus.
MIN_SAMPLED_WORDS = 3

# Items shorter than LONG_ITEM_WORDS are looked up by piece. Each piece is keyed on a prefix of up to PIECE_WORDS words.
LONG_ITEM_WORDS = 30
PIECE_WORDS = 4

MAX_REPETITIONS = 64
RECALL_TRIALS = 2_000


class HashFilter:
    """Approximate membership filter for 32-bit hashes, with no false negatives and about 1% false positives."""

    def __init__(self, hashes: np.ndarray):
        self._shift = 32 - min(len(hashes).bit_length() + 6, 26)
        self._present = np.zeros(1 << (32 - self._shift), bool)
        self._present[hashes >> self._shift] = True

    def admits(self, hashes: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the hashes that may be in the set."""
        return self._present.take(hashes >> self._shift)


class Repetition:
    """One LSH repetition: a random embedding, its sampling tables and an inverted index of the long items."""

    def __init__(self, items: Words, seed: Sequence[int]):
        rng = np.random.default_rng(seed)
        self._factor = rng.integers(1 << 64, dtype=np.uint64) | np.uint64(1)
        num_steps = 2 * int(items.counts.max())
        self._stretches = list(
            pairwise(
                [
                    0,
                    *range(
                        FIRST_SEGMENT_STEPS, num_steps + SEGMENT_STEPS, SEGMENT_STEPS
                    ),
                ]
            )
        )
        self._tables = [
            [
                np.sort(rng.choice(end - start, SAMPLES_PER_TABLE, replace=False))
                for _ in range(TABLES_PER_SEGMENT)
            ]
            for start, end in self._stretches
        ]
        self._salts = (
            rng.integers(
                1 << 32,
                size=(len(self._stretches), TABLES_PER_SEGMENT),
                dtype=np.uint32,
            )
            | 1
        )

        entries = []
        is_long = items.counts >= LONG_ITEM_WORDS
        for hashes, positions in self._sample(
            items.hashes, items.bounds[:-1], merge=False
        ):
            num_distinct = 1 + np.count_nonzero(np.diff(positions, axis=0), axis=0)
            item_idx = np.flatnonzero(
                is_long
                & (positions[-1] < items.bounds[1:])
                & (num_distinct >= MIN_SAMPLED_WORDS)
            )
            entries.append(
                (
                    hashes[item_idx],
                    item_idx,
                    positions[0][item_idx] - items.bounds[item_idx],
                )
            )
        self.postings = Postings(*map(np.concatenate, zip(*entries)))

    def collisions(self, word_hashes: np.ndarray) -> Iterator[np.ndarray]:
        """Yield arrays of (item index, word position, offset in item) for windows that collide with an item."""
        for hashes, positions in self._sample(
            word_hashes, np.arange(len(word_hashes)), merge=True
        ):
            yield self.postings.find(hashes, positions[0])

    def _sample(
        self, word_hashes: np.ndarray, walk_starts: np.ndarray, merge: bool
    ) -> Iterator[tuple[np.ndarray, list]]:
        """Yield the hash and sampled word positions of every walk, one table at a time."""
        symbols = (word_hashes * self._factor >> 32).astype(np.uint32)
        positions = walk_starts
        for (start, end), tables, salts in zip(
            self._stretches, self._tables, self._salts
        ):
            positions = (
                positions[find_run_starts(positions)] if merge and start else positions
            )
            path, embedding = [], []
            for step in range(start, end):
                path.append(positions)
                embedding.append(symbols.take(positions, mode="clip"))
                positions = positions + (embedding[-1] >> step % 32 & 1)
            for table, salt in zip(tables, salts):
                hashes = embedding[table[0]] * salt
                for step in table[1:]:
                    hashes += embedding[step]
                    hashes *= salt
                yield hashes, [path[step] for step in table]


class Postings:
    """Inverted index from each hash to the items that contain it and its word offset in each item."""

    def __init__(self, hashes: np.ndarray, items: np.ndarray, offsets: np.ndarray):
        order = np.argsort(hashes)
        self._hashes = hashes[order]
        self.items = items[order]
        self._offsets = offsets[order]
        self._filter = HashFilter(hashes)

    def find(self, hashes: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return an (item index, word position, offset in item) row for every posting of each hash."""
        candidates = np.flatnonzero(self._filter.admits(hashes))
        starts, ends = (
            np.searchsorted(self._hashes, hashes[candidates], side)
            for side in ("left", "right")
        )
        matches = concat_ranges(starts, ends - starts)
        return np.column_stack(
            [
                self.items[matches],
                np.repeat(positions[candidates], ends - starts),
                self._offsets[matches],
            ]
        )


class Pieces:
    """Exact-match index that splits each selected item into ``max_edits + 1`` pieces, so one is always unedited."""

    def __init__(self, items: Words, selected: np.ndarray, max_edits: np.ndarray):
        num_pieces = max_edits + 1
        item_idx = np.repeat(selected, num_pieces[selected])
        piece_idx = concat_ranges(np.zeros_like(selected), num_pieces[selected])
        starts, ends = (
            boundary * items.counts[item_idx] // num_pieces[item_idx]
            for boundary in (piece_idx, piece_idx + 1)
        )
        widths = np.minimum(ends - starts, PIECE_WORDS)
        self._postings = []
        for width, hashes in enumerate(_iter_ngram_hashes(items.hashes), start=1):
            posting_items = item_idx[widths == width]
            offsets = starts[widths == width]
            self._postings.append(
                Postings(
                    hashes[items.bounds[posting_items] + offsets],
                    posting_items,
                    offsets,
                )
            )

    def collisions(self, word_hashes: np.ndarray) -> Iterator[np.ndarray]:
        """Yield arrays of (item index, word position, offset in item) for n-grams that collide with a piece."""
        for postings, hashes in zip(self._postings, _iter_ngram_hashes(word_hashes)):
            yield postings.find(hashes, np.arange(len(hashes)))


@dataclass(frozen=True)
class MatchSettings:
    """Fuzzy match settings. A match allows ``max_edit_rate`` edits per word of the item, rounded down.

    Recall is 100% for items with fewer than ``LONG_ITEM_WORDS`` words. For longer items, the search uses enough
    repetitions to reach ``target_recall`` at the length of the shortest one, with the maximum number of edits applied
    at random positions. Recall is higher for copies with fewer edits, and exact copies are always found.
    """

    max_edit_rate: float = 0.2
    target_recall: float = 0.98
    seed: int = 42

    def __post_init__(self) -> None:
        if not (0 <= self.max_edit_rate < 1 and 0 < self.target_recall <= 1):
            raise ValueError(
                "max_edit_rate must be in [0, 1) and target_recall in (0, 1]"
            )


class ItemIndex:
    """Fuzzy search index for finding benchmark items in texts. At least one item must contain a word."""

    def __init__(self, texts: Sequence[str], settings: MatchSettings, repetitions: int):
        self.items = split_words(pa.array(texts, pa.string()))
        self.max_edits = (self.items.counts * settings.max_edit_rate + 1e-9).astype(
            np.int64
        )
        self._repetitions = [
            Repetition(self.items, (settings.seed, i)) for i in range(repetitions)
        ]
        self._item_words = HashFilter(
            _hash_word_item_pairs(self.items.hashes, self.items.texts())
        )

        # Fall back to piece lookups for items that no table has sampled.
        sampled_items = np.concatenate(
            [repetition.postings.items for repetition in self._repetitions]
        )
        unsampled_items = np.setdiff1d(np.flatnonzero(self.items.counts), sampled_items)
        self._pieces = Pieces(self.items, unsampled_items, self.max_edits)

    def search(self, words: Words) -> dict[tuple[int, int], int]:
        """Return the minimum edit distance found for each match, keyed by (text index, item index)."""
        matches: dict[tuple[int, int], int] = {}
        for text_idx, item_idx, start, end in self._likely_regions(words).tolist():
            limit = matches.get((text_idx, item_idx), self.max_edits[item_idx] + 1)
            if limit:
                edits = substring_edit_distance(
                    self.items.spell(*self.items.bounds[item_idx : item_idx + 2]),
                    words.spell(start, end),
                )
                if edits < limit:
                    matches[text_idx, item_idx] = edits
        return matches

    def _likely_regions(self, words: Words) -> np.ndarray:
        """Return candidate (text index, item index, start, end) regions around collisions with enough word overlap."""
        hits = list(self._pieces.collisions(words.hashes))
        if len(words.hashes):
            hits += [
                rows
                for repetition in self._repetitions
                for rows in repetition.collisions(words.hashes)
            ]
        hits = np.concatenate(hits)
        item_idx, positions, offsets = hits[hits[:, 1] < len(words.hashes)].T
        text_idx = np.searchsorted(words.bounds, positions, "right") - 1
        starts = np.maximum(
            positions - offsets - self.max_edits[item_idx], words.bounds[text_idx]
        )
        ends = np.minimum(
            positions - offsets + (self.items.counts + self.max_edits)[item_idx],
            words.bounds[text_idx + 1],
        )
        regions = np.unique(np.column_stack([text_idx, item_idx, starts, ends]), axis=0)

        _, item_idx, starts, ends = regions.T
        sizes = ends - starts
        overlap = np.zeros(len(regions))
        for batch in (slice(*bounds) for bounds in iter_slice_bounds(sizes, 1 << 20)):
            region_idx = sizes_to_group_ids(sizes[batch])
            hashes = _hash_word_item_pairs(
                words.hashes[concat_ranges(starts[batch], sizes[batch])],
                item_idx[batch][region_idx],
            )
            overlap[batch] = np.bincount(
                region_idx, self._item_words.admits(hashes), len(sizes[batch])
            )
        return regions[overlap >= (self.items.counts - self.max_edits)[item_idx]]


def estimate_repetitions(texts: Sequence[str], settings: MatchSettings) -> int:
    """Estimate the repetitions needed to reach the target recall at every item length, or 0 if no item has words.

    An item's hashes include those of its prefixes, so the shortest items have the lowest recall. The trials therefore
    truncate the long items to the length of the shortest among them, and round the number of edits up.
    """
    items = split_words(pa.array(texts, pa.string()))
    if not len(items.hashes):
        return 0
    rng = np.random.default_rng(settings.seed)
    max_edits = ItemIndex(texts, settings, 1).max_edits
    eligible_items = np.flatnonzero((max_edits > 0) & (items.counts >= LONG_ITEM_WORDS))
    if not len(eligible_items):
        return 1
    trial_items = rng.choice(eligible_items, RECALL_TRIALS)
    min_length = items.counts[eligible_items].min()
    num_edits = ceil(min_length * settings.max_edit_rate - 1e-9)
    copies = [
        _apply_random_edits(items.hashes[start : start + min_length], num_edits, rng)
        for start in items.bounds[trial_items]
    ]
    word_hashes = np.concatenate(copies)
    bounds = sizes_to_offsets(np.array([len(copy) for copy in copies]))

    is_detected = np.zeros(RECALL_TRIALS, bool)
    for i in range(MAX_REPETITIONS):
        item_idx, positions, _ = np.concatenate(
            list(Repetition(items, (settings.seed, i)).collisions(word_hashes))
        ).T
        trial_idx = np.searchsorted(bounds[:-1], positions, "right") - 1
        is_detected[trial_idx[trial_items[trial_idx] == item_idx]] = True
        if is_detected.mean() >= settings.target_recall:
            return i + 1
    raise ValueError(
        f"{MAX_REPETITIONS} repetitions reach a recall of only {is_detected.mean():.3f}; allow fewer edits"
    )


def substring_edit_distance(pattern: Sequence[bytes], text: Sequence[bytes]) -> int:
    """Return the minimum edit distance from ``pattern`` to any substring of ``text``.

    Uses Myers's bit-parallel algorithm (1999).
    """
    match_masks: dict[bytes, int] = {}
    for i, word in enumerate(pattern):
        match_masks[word] = match_masks.get(word, 0) | 1 << i
    full_mask = (1 << len(pattern)) - 1
    high_bit = 1 << len(pattern) - 1
    vert_pos = full_mask
    vert_neg = 0
    distance = len(pattern)
    min_distance = len(pattern)
    for word in text:
        match_mask = match_masks.get(word, 0)
        diag_zero = (
            ((match_mask & vert_pos) + vert_pos ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += bool(horiz_pos & high_bit) - bool(horiz_neg & high_bit)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & full_mask
        vert_neg = horiz_pos << 1 & diag_zero & full_mask
        min_distance = min(min_distance, distance)
    return min_distance


def _iter_ngram_hashes(word_hashes: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the hashes of all word n-grams, indexed by start position, for each n from 1 to ``PIECE_WORDS``."""
    hashes = word_hashes
    for width in range(1, PIECE_WORDS + 1):
        yield hashes.astype(np.uint32)
        hashes = splitmix64(hashes[:-1]) + word_hashes[width:]


def _hash_word_item_pairs(word_hashes: np.ndarray, item_idx: np.ndarray) -> np.ndarray:
    return splitmix64(word_hashes + item_idx.astype(np.uint64)).astype(np.uint32)


def _apply_random_edits(
    word_hashes: np.ndarray, num_edits: int, rng: np.random.Generator
) -> np.ndarray:
    """Return a copy with random word substitutions, insertions and deletions, prefixed with random padding words."""
    edited = word_hashes.tolist()
    random_words = rng.integers(
        1 << 64, size=num_edits + SEGMENT_STEPS, dtype=np.uint64
    ).tolist()
    for position in sorted(
        rng.choice(len(edited), num_edits, replace=False).tolist(), reverse=True
    ):
        random_word = random_words.pop()
        edited[position : position + 1] = (
            [random_word],
            [random_word, edited[position]],
            [],
        )[random_word % 3]
    return np.array(random_words + edited, np.uint64)
