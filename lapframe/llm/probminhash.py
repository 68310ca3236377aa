"""Weighted word shingles, ProbMinHash signatures and exact probability Jaccard similarity.

See Moulton and Jiang, "Maximally Consistent Sampling and the Jaccard Index of Probability Distributions" (2018),
and Ertl, "ProbMinHash" (2020).
"""

from dataclasses import dataclass

import numpy as np

from lapframe.llm.arrays import sizes_to_group_ids, concat_ranges, find_run_starts
from lapframe.llm.words import Words
from lapframe.models.arrays import splitmix64

HASH_BITS = 48
MAX_TEXTS = 1 << (64 - HASH_BITS)


@dataclass(frozen=True)
class Shingles:
    """Distinct shingles of ``text_count`` texts with their frequencies. Sorted ``keys`` pack text index and hash."""

    keys: np.ndarray
    weights: np.ndarray
    text_count: int

    @property
    def texts(self) -> np.ndarray:
        """The index of the text that each shingle belongs to."""
        return (self.keys >> HASH_BITS).view(np.int64)

    @property
    def hashes(self) -> np.ndarray:
        """The hash of each shingle, independent of the text it appears in."""
        return self.keys & np.uint64((1 << HASH_BITS) - 1)

    def totals(self) -> np.ndarray:
        """Return the total shingle weight of each text."""
        return np.bincount(self.texts, self.weights, self.text_count)


def word_shingles(words: Words, size: int) -> Shingles:
    """Build ``size``-word shingles for up to ``MAX_TEXTS`` texts.

    A text with fewer than ``size`` words forms a single shingle, or none if it has no words.
    """
    text_count = len(words.counts)
    # Zero-pad each text so that shingles do not cross text boundaries.
    padded = np.zeros(len(words.hashes) + size * text_count, np.uint64)
    text_starts = words.bounds[:-1] + size * np.arange(text_count)
    padded[concat_ranges(text_starts, words.counts)] = words.hashes
    window_hashes = padded[: len(padded) - size + 1].copy()
    for offset in range(1, size):
        window_hashes *= np.uint64(0x9E3779B97F4A7C15)
        window_hashes += padded[offset : offset + len(window_hashes)]

    shingle_counts = np.maximum(words.counts - size + 1, words.counts > 0)
    hashes = splitmix64(window_hashes[concat_ranges(text_starts, shingle_counts)]) >> (
        64 - HASH_BITS
    )
    keys = np.sort(
        sizes_to_group_ids(shingle_counts).view(np.uint64) << HASH_BITS | hashes
    )
    run_starts = find_run_starts(keys)
    return Shingles(
        keys[run_starts],
        np.diff(run_starts, append=len(keys)).astype(float),
        text_count,
    )


def compute_signatures(shingles: Shingles, num_registers: int) -> np.ndarray:
    """Compute one ProbMinHash signature row per text.

    The probability that two texts agree on a register equals their probability Jaccard similarity.

    Each shingle is a Poisson process seeded by its hash, with a rate equal to its weight. Every arrival is assigned
    to a random register, which stores the shingle with the earliest arrival. A shingle stops sampling once it can no
    longer update any of its text's registers, so most shingles of a long text draw a single arrival.
    """
    min_arrivals = np.full((shingles.text_count, num_registers), np.inf)
    signatures = np.zeros(min_arrivals.shape, np.uint64)
    text_ids = shingles.texts
    hashes = shingles.hashes
    weights = shingles.weights
    elapsed, num_draws = np.zeros(len(hashes)), 0
    while len(hashes):
        draw_indices = np.arange(
            num_draws, num_draws + num_draws // 2 + 1, dtype=np.uint64
        )
        draws = splitmix64(hashes + splitmix64(draw_indices)[:, None])
        interarrivals = (
            -np.log(((draws >> 32).view(np.int64) + 0.5) / (1 << 32)) / weights
        )
        arrivals = elapsed + (
            np.cumsum(interarrivals, axis=0) if len(draw_indices) > 1 else interarrivals
        )
        register_ids = text_ids * num_registers + (
            (draws & 0xFFFFFFFF) * num_registers >> 32
        ).view(np.int64)

        np.minimum.at(min_arrivals.ravel(), register_ids.ravel(), arrivals.ravel())
        min_indices = np.flatnonzero(min_arrivals.ravel()[register_ids] == arrivals)
        signatures.ravel()[register_ids.ravel()[min_indices]] = hashes[
            min_indices % len(hashes)
        ]

        active = np.flatnonzero(arrivals[-1] < min_arrivals.max(axis=1)[text_ids])
        text_ids = text_ids[active]
        hashes = hashes[active]
        weights = weights[active]
        elapsed = arrivals[-1, active]
        num_draws += len(draw_indices)
    return signatures


def compute_band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Hash each band of consecutive registers into one signed 64-bit LSH key per text."""
    registers = signatures.reshape(len(signatures), num_bands, -1)
    keys = np.arange(num_bands, dtype=np.uint64)
    for row in range(registers.shape[2]):
        keys = splitmix64(keys) ^ registers[:, :, row]
    return splitmix64(keys).view(np.int64)


def probability_jaccard(left: Shingles, right: Shingles) -> np.ndarray:
    """Compute the exact probability Jaccard similarity of the texts at each index of ``left`` and ``right``.

    With weights ``a`` and ``b``, it is the sum over shared shingles ``i`` of ``1 / sum_j max(a_j/a_i, b_j/b_i)``.
    After sorting by ``a/b``, shingles before ``i`` contribute their ``b`` term and the rest their ``a`` term, so
    prefix sums suffice. The result equals the plain Jaccard similarity when no shingle repeats.
    """
    _, left_indices, right_indices = np.intersect1d(
        left.keys, right.keys, assume_unique=True, return_indices=True
    )
    pair_ids, a, b = (
        left.texts[left_indices],
        left.weights[left_indices],
        right.weights[right_indices],
    )
    order = np.lexsort((a / b, pair_ids))
    a, b = a[order], b[order]

    shared_a, shared_b = (
        np.bincount(pair_ids, weights, left.text_count) for weights in (a, b)
    )
    a_prefix = np.cumsum(a) - a - (np.cumsum(shared_a) - shared_a)[pair_ids]
    b_prefix = np.cumsum(b) - b - (np.cumsum(shared_b) - shared_b)[pair_ids]
    denominators = (left.totals()[pair_ids] - a_prefix) / a + (
        (right.totals() - shared_b)[pair_ids] + b_prefix
    ) / b
    return np.bincount(pair_ids, 1 / denominators, left.text_count).astype(float)
