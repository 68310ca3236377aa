"""Vectorized tokenization of texts into hashed words.

A word is a run of letters and digits. Word comparison is case-insensitive.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lapframe.llm.arrays import (
    sizes_to_offsets,
    to_flat_bytes,
    sliding_byte_view,
    sizes_to_group_ids,
    concat_ranges,
)
from lapframe.models.arrays import splitmix64

_WORD_BYTE_TABLE = bytes(
    byte > 127 or chr(byte) in string.ascii_letters + string.digits
    for byte in range(256)
)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

# UTF-8 two-byte prefix range and encoded length for Latin-1 symbols, general punctuation and CJK punctuation.
_WIDE_SEPARATORS = ((0xC280, 0xC2BF, 2), (0xE280, 0xE281, 3), (0xE380, 0xE380, 3))


@dataclass(frozen=True)
class Words:
    """The flattened words of a batch of texts: byte offsets into ``folded``, and per-text word offsets in ``bounds``."""

    folded: bytes
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def texts(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return sizes_to_group_ids(self.counts)

    def spell(self, start_index: int, end_index: int) -> list[bytes]:
        """Return the case-folded bytes of each word in ``[start_index, end_index)``."""
        return [
            self.folded[start:end]
            for start, end in zip(
                self.starts[start_index:end_index], self.ends[start_index:end_index]
            )
        ]


def split_words(texts: pa.Array) -> Words:
    """Tokenize a text column into words. The column must not contain nulls."""
    lowercased = pc.binary_join_element_wise(
        pc.utf8_lower(texts).cast(pa.string()), "", " "
    )
    data, text_offsets = to_flat_bytes(lowercased)
    # Sharp s and final sigma do not round-trip through upper case. Both replacements preserve the byte length.
    folded = data.tobytes().replace("ß".encode(), b"ss").replace(
        "ς".encode(), "σ".encode()
    ) + bytes(8)
    data = np.frombuffer(folded, np.uint8)

    in_word = np.frombuffer(bytearray(folded.translate(_WORD_BYTE_TABLE)), bool)
    multibyte_starts = np.flatnonzero(data >= 0xC2)
    prefixes = sliding_byte_view(data, ">u2")[multibyte_starts]
    for low, high, length in _WIDE_SEPARATORS:
        in_word[
            multibyte_starts[(prefixes >= low) & (prefixes <= high), None]
            + np.arange(length)
        ] = False

    starts, ends = (
        np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T.copy()
    )
    return Words(
        folded,
        starts,
        ends,
        _hash_spans(data, starts, ends),
        np.searchsorted(starts, text_offsets),
    )


def _hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each span, reading 8-byte chunks."""
    uint64_view = sliding_byte_view(data, "<u8")
    lengths = ends - starts
    hashes = splitmix64(uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    long_spans = np.flatnonzero(lengths > 8)
    if len(long_spans):
        num_extra_chunks = (lengths[long_spans] - 1) // 8
        span_ids = np.repeat(long_spans, num_extra_chunks)
        offsets = 8 * concat_ranges(np.ones_like(num_extra_chunks), num_extra_chunks)
        chunks = (
            uint64_view[starts[span_ids] + offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[span_ids] - offsets, 8)]
        )
        hashes[long_spans] += np.add.reduceat(
            splitmix64(splitmix64(chunks) + offsets.view(np.uint64)),
            sizes_to_offsets(num_extra_chunks)[:-1],
        )
    return hashes
