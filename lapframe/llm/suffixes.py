"""Split texts into minimizer-anchored suffixes, range-partition them, and find duplicates within a range.

A *window* is a substring of the minimum duplicate length. Its *minimizer* (``lead``) is its 16-byte substring with the
smallest hash, and its *anchor* is the offset where that substring starts. Equal windows have equal minimizers at equal
offsets, and adjacent windows usually share an anchor (Roberts et al., 2004). All windows with the same anchor are
shuffled as one *piece*: the suffix starting at the anchor plus the bytes before it. This is lossless and shuffles about
four bytes per window, before compression, instead of the full window length.

Windows are sorted by minimizer, then by content, document ``rank`` and offset.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from math import ceil

import numpy as np
import zstandard

from lapframe.llm.arrays import (
    iter_slice_bounds,
    sliding_byte_view,
    sizes_to_group_ids,
    concat_ranges,
    find_run_starts,
)
from lapframe.llm.multikey import multikey_sort
from lapframe.models.arrays import splitmix64

LEAD = 16
SLAB_BYTES = 60_000
PIECES_PER_DEAL = 300_000

# Sorting needs several times the memory of its input, so each range is sorted in chunks of roughly these sizes.
PIECES_PER_SORT = 40_000
WINDOWS_PER_SORT = 150_000

# A piece's location: its document, anchor offset, and byte counts before the anchor and from the anchor onward.
PLACE = np.dtype(
    [
        ("rank", "<i8"),
        ("variant", "<i8"),
        ("anchor", "<i4"),
        ("before", "<i2"),
        ("after", "<i2"),
    ]
)


@dataclass(frozen=True)
class Pieces:
    """A batch of pieces: their locations (``places``) and a byte matrix (``rows``) aligned on the anchor column."""

    places: np.ndarray
    rows: np.ndarray

    def __len__(self) -> int:
        return len(self.places)

    @property
    def flank(self) -> int:
        """The maximum number of bytes before a window's anchor, which is also the anchor's column index."""
        return (self.rows.shape[1] - LEAD) // 2

    @property
    def window(self) -> int:
        """The window length in bytes."""
        return self.flank + LEAD

    @staticmethod
    def joined(chunks: Sequence["Pieces"]) -> "Pieces":
        """Concatenate chunks of pieces."""
        return Pieces(
            np.concatenate([chunk.places for chunk in chunks]),
            np.concatenate([chunk.rows for chunk in chunks]),
        )

    def take(self, indices: np.ndarray) -> "Pieces":
        """Return a copy of the pieces at ``indices``."""
        return Pieces(self.places.take(indices), self.rows.take(indices, axis=0))

    def extent(self) -> np.ndarray:
        """Return a boolean mask of the bytes in each row that belong to its piece."""
        columns = np.arange(self.rows.shape[1]) - self.flank
        lengths = np.arange(self.window + 1)[:, None]
        return (columns >= -lengths).take(self.places["before"], 0) & (
            columns < lengths
        ).take(self.places["after"], 0)

    def windows(
        self, min_before: np.ndarray, max_before: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Enumerate the windows that start ``min_before`` to ``max_before`` bytes before each anchor, inclusive.

        Returns each window's piece index, byte count before the anchor, and start offset in the flattened ``rows``.
        """
        counts = np.maximum(max_before.astype(np.int64) - min_before + 1, 0)
        piece_ids = sizes_to_group_ids(counts)
        bytes_before = concat_ranges(min_before, counts)
        return (
            piece_ids,
            bytes_before,
            piece_ids * self.rows.shape[1] + self.flank - bytes_before,
        )

    def pack(self, compressor: zstandard.ZstdCompressor) -> tuple[bytes, bytes]:
        """Return the compressed locations and bytes. Ranks are delta-encoded and locations split into byte planes."""
        places = self.places.copy()
        places["rank"] = np.diff(places["rank"], prepend=0)
        byte_planes = places.view(np.uint8).reshape(len(self), -1).T
        return compressor.compress(byte_planes.tobytes()), compressor.compress(
            self.rows[self.extent()]
        )

    @staticmethod
    def unpack(packed_places: bytes, packed_bytes: bytes, window: int) -> "Pieces":
        """Deserialize the output of ``pack``, zero-padding each piece."""
        byte_planes = np.frombuffer(
            zstandard.decompress(packed_places), np.uint8
        ).reshape(PLACE.itemsize, -1)
        places = byte_planes.T.copy().view(PLACE).ravel()
        places["rank"] = np.cumsum(places["rank"])
        pieces = Pieces(places, np.zeros((len(places), 2 * window - LEAD), np.uint8))
        pieces.rows[pieces.extent()] = np.frombuffer(
            zstandard.decompress(packed_bytes), np.uint8
        )
        return pieces


def split_into_pieces(
    data: np.ndarray,
    bounds: np.ndarray,
    ranks: np.ndarray,
    variants: np.ndarray,
    window: int,
) -> Iterator[Pieces]:
    """Yield pieces covering every window of the concatenated texts in ``data``, ``SLAB_BYTES`` at a time."""
    flank = window - LEAD
    context_view = sliding_byte_view(np.pad(data, flank), f"V{window + flank}")
    split_points = np.union1d(bounds, bounds - window + 1)
    for offset in range(0, len(data) - window + 1, SLAB_BYTES):
        anchors = _find_anchors(data[offset : offset + SLAB_BYTES + window - 1], window)
        is_piece_start = np.append(True, anchors[1:] != anchors[:-1])
        is_piece_start[
            split_points[
                slice(*np.searchsorted(split_points, [offset, offset + len(anchors)]))
            ]
            - offset
        ] = True
        first_windows = np.flatnonzero(is_piece_start)
        last_windows = np.append(first_windows[1:], len(anchors)) - 1
        piece_anchors = anchors[first_windows].astype(np.int64)
        text_ids = np.searchsorted(bounds, offset + first_windows, "right") - 1

        places = np.empty(len(first_windows), PLACE)
        places["rank"], places["variant"] = ranks[text_ids], variants[text_ids]
        places["anchor"] = offset + piece_anchors - bounds[text_ids]
        places["before"], places["after"] = (
            piece_anchors - first_windows,
            last_windows + window - piece_anchors,
        )
        rows = (
            context_view[offset + piece_anchors]
            .view(np.uint8)
            .reshape(len(first_windows), -1)
        )
        yield Pieces(places, rows).take(
            np.flatnonzero(offset + first_windows + window <= bounds[text_ids + 1])
        )


def window_keys(pieces: Pieces) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each window's piece index, byte count before the anchor, and binary sort key."""
    piece_ids, bytes_before, starts = pieces.windows(
        pieces.window - pieces.places["after"], pieces.places["before"]
    )
    keys = np.empty(
        len(piece_ids),
        [
            ("lead", f"V{LEAD}"),
            ("bytes", f"V{pieces.window}"),
            ("rank", ">u8"),
            ("at", ">u4"),
        ],
    )
    keys["lead"] = sliding_byte_view(pieces.rows.ravel(), f"V{LEAD}")[
        starts + bytes_before
    ]
    keys["bytes"] = sliding_byte_view(pieces.rows.ravel(), f"V{pieces.window}")[starts]
    keys["rank"] = pieces.places["rank"][piece_ids].view(np.uint64) ^ np.uint64(1 << 63)
    keys["at"] = pieces.places["anchor"][piece_ids] - bytes_before
    return piece_ids, bytes_before, keys.view(f"S{keys.itemsize}")


def range_partition(
    chunks: Iterable[Pieces], splitters: Sequence[bytes]
) -> Iterator[list[tuple[int, bytes, bytes]]]:
    """Yield batches of packed blocks, each with its range id: the number of sorted ``splitters`` below its windows."""
    compressor = zstandard.ZstdCompressor(level=1)
    splitter_keys = np.array(splitters, "S")
    for pieces, range_ids in _iter_buffered_batches(
        _assign_ranges(chunk, splitter_keys) for chunk in chunks
    ):
        order = np.argsort(range_ids, kind="stable")
        block_indices = np.split(order, find_run_starts(range_ids[order])[1:])
        yield [
            (int(range_ids[indices[0]]), *pieces.take(indices).pack(compressor))
            for indices in block_indices
        ]


def find_repeats(pieces: Pieces) -> np.ndarray:
    """Return the locations of spans covered by windows that also occur in a document with a smaller rank.

    Equal windows have equal minimizers at equal offsets, so the work is partitioned by minimizer and then by offset.
    """
    minimizer_words = pieces.rows[:, pieces.flank : pieces.window].copy().view("<u8")
    partition_ids = splitmix64(
        splitmix64(minimizer_words[:, 0]) + minimizer_words[:, 1]
    ) % np.uint64(ceil(len(pieces) / PIECES_PER_SORT))
    partitions = (
        pieces.take(np.flatnonzero(partition_ids == partition_id))
        for partition_id in np.unique(partition_ids)
    )
    return np.concatenate(
        [places for partition in partitions for places in _iter_repeats(partition)]
    )


def _iter_repeats(pieces: Pieces) -> Iterator[np.ndarray]:
    places, window = pieces.places, pieces.window
    duplicate_pieces, max_match_lengths = _compare_pieces(pieces)
    yield places.take(duplicate_pieces)

    min_before = window - np.minimum(max_match_lengths, places["after"])
    max_before = places["before"].copy()
    counts = [
        np.count_nonzero((min_before <= bytes_before) & (bytes_before <= max_before))
        for bytes_before in range(pieces.flank + 1)
    ]
    for start, end in iter_slice_bounds(np.array(counts), WINDOWS_PER_SORT):
        piece_ids, bytes_before, window_starts = pieces.windows(
            np.maximum(min_before, start), np.minimum(max_before, end - 1)
        )
        order, run_starts = multikey_sort(pieces.rows.ravel(), window_starts, window)
        duplicates = np.sort(
            order[_exceeds_min_rank(places["rank"][piece_ids[order]], run_starts)]
        )
        # All windows in a piece overlap, so its first and last duplicate windows cover the ones in between.
        yield _compute_run_spans(
            places,
            piece_ids[duplicates],
            bytes_before[duplicates],
            find_run_starts(piece_ids[duplicates]),
            window,
        )


def _compare_pieces(pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """Find the pieces that are exact duplicates of a piece with a smaller rank.

    Returns their indices and, for every other piece, an upper bound on the match length from its anchor.
    """
    places, flank = pieces.places, pieces.flank
    extents = np.column_stack([places["after"], places["before"]]).view(np.uint8)
    keys = np.hstack([pieces.rows[:, flank:], pieces.rows[:, :flank], extents])
    order, run_starts = multikey_sort(
        keys.ravel(), np.arange(len(keys)) * keys.shape[1], keys.shape[1]
    )
    is_duplicate = _exceeds_min_rank(places["rank"][order], run_starts)

    # A match between distinct pieces is bounded by the longest common prefix (LCP) with an adjacent sorted suffix.
    lcp = np.zeros(len(run_starts) + 1, np.int16)
    for start in range(0, len(run_starts), PIECES_PER_SORT):
        distinct_keys = keys.take(
            order[run_starts[start : start + PIECES_PER_SORT + 1]], axis=0
        )
        lcp[start + 1 : start + len(distinct_keys)] = (
            distinct_keys[1:] != distinct_keys[:-1]
        ).argmax(axis=1)
    max_match_lengths = np.zeros(len(pieces), np.int16)
    max_match_lengths[order] = (
        np.repeat(np.maximum(lcp[1:], lcp[:-1]), np.diff(run_starts, append=len(order)))
        * ~is_duplicate
    )
    return order[is_duplicate], max_match_lengths


def _find_anchors(data: np.ndarray, window: int) -> np.ndarray:
    """Return each window's anchor. Offsets are packed into the low bits of the hash, so ties pick the leftmost."""
    words = sliding_byte_view(data, "<u8").copy()
    hashes = words[:-8] * np.uint64(0x9E3779B97F4A7C15) + words[8:] * np.uint64(
        0xBF58476D1CE4E5B9
    )
    rolling_min = (hashes >> 48).astype(np.uint32) << 16 | np.arange(
        len(hashes), dtype=np.uint32
    )
    width, hashes_per_window = 1, window - LEAD + 1
    while step := min(width, hashes_per_window - width):
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        width = width + step
    return rolling_min & 0xFFFF


def _assign_ranges(pieces: Pieces, splitters: np.ndarray) -> tuple[Pieces, np.ndarray]:
    """Assign a range id to each piece. Pieces that share a minimizer with a splitter are split at range boundaries."""
    if not len(splitters):
        return pieces, np.zeros(len(pieces), np.int64)
    minimizers = (
        pieces.rows[:, pieces.flank : pieces.window].copy().view(f"S{LEAD}").ravel()
    )
    splitter_minimizers = splitters.astype(f"S{LEAD}")
    range_ids = np.searchsorted(splitter_minimizers, minimizers)
    is_tied = splitter_minimizers.take(range_ids, mode="clip") == minimizers
    if not is_tied.any():
        return pieces, range_ids

    tied_pieces = pieces.take(np.flatnonzero(is_tied))
    untied_indices = np.flatnonzero(~is_tied)
    piece_ids, bytes_before, keys = window_keys(tied_pieces)
    window_range_ids = np.searchsorted(splitters, keys)
    run_starts = find_run_starts(piece_ids, window_range_ids)
    split_pieces = Pieces(
        _compute_run_spans(
            tied_pieces.places, piece_ids, bytes_before, run_starts, pieces.window
        ),
        tied_pieces.rows[piece_ids[run_starts]],
    )
    return Pieces.joined([pieces.take(untied_indices), split_pieces]), np.concatenate(
        [range_ids[untied_indices], window_range_ids[run_starts]]
    )


def _compute_run_spans(
    places: np.ndarray,
    piece_ids: np.ndarray,
    bytes_before: np.ndarray,
    run_starts: np.ndarray,
    window: int,
) -> np.ndarray:
    """Return the span covered by each run of windows from the same piece."""
    spans = places.take(piece_ids[run_starts])
    spans["before"], spans["after"] = (
        np.maximum.reduceat(bytes_before, run_starts),
        window - bytes_before[run_starts],
    )
    return spans


def _exceeds_min_rank(ranks: np.ndarray, run_starts: np.ndarray) -> np.ndarray:
    return ranks > np.repeat(
        np.minimum.reduceat(ranks, run_starts), np.diff(run_starts, append=len(ranks))
    )


def _iter_buffered_batches(
    chunks: Iterable[tuple[Pieces, np.ndarray]],
) -> Iterator[tuple[Pieces, np.ndarray]]:
    """Yield batches of pieces and their range ids from a reused buffer. Each batch overwrites the previous one."""
    buffer = None
    range_id_buffer = np.empty(PIECES_PER_DEAL, np.uint16)
    size = 0
    for pieces, range_ids in chunks:
        if buffer is None:
            buffer = Pieces(
                np.empty(PIECES_PER_DEAL, PLACE),
                np.empty((PIECES_PER_DEAL, pieces.rows.shape[1]), np.uint8),
            )
        start = 0
        while count := min(len(pieces) - start, PIECES_PER_DEAL - size):
            dst = slice(size, size + count)
            src = slice(start, start + count)
            buffer.places[dst], buffer.rows[dst] = pieces.places[src], pieces.rows[src]
            range_id_buffer[dst], start, size = (
                range_ids[src],
                src.stop,
                dst.stop % PIECES_PER_DEAL,
            )
            if not size:
                yield buffer, range_id_buffer
    if size:
        yield Pieces(buffer.places[:size], buffer.rows[:size]), range_id_buffer[:size]
