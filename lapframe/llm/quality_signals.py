"""Inputs to the quality classifier: heuristic labelling function votes and hashed text features."""

import string
from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lapframe.llm.arrays import to_flat_bytes, sliding_byte_view, sizes_to_group_ids
from lapframe.llm.probminhash import word_shingles
from lapframe.llm.words import split_words

GOOD, JUNK = 1, -1

# The feature space has separate index ranges for text shapes, words and repetition levels.
SHAPE_BITS, WORD_BITS, REPEAT_SLOTS = 12, 10, 16
NUM_FEATURES = (1 << SHAPE_BITS) + (1 << WORD_BITS) + REPEAT_SLOTS

_PROSE_PUNCTUATION = ".,:;?'\"-()"


def _get_byte_shape(byte: int) -> int:
    if byte > 127 or chr(byte).islower():
        return ord("a")
    predicates = {"A": str.isupper, "0": str.isdigit, " ": str.isspace}
    return next(
        (ord(shape) for shape, predicate in predicates.items() if predicate(chr(byte))),
        byte,
    )


def _build_byte_mask(characters: str) -> np.ndarray:
    return np.isin(np.arange(256), list(characters.encode()))


_SHAPE_TABLE = bytes(map(_get_byte_shape, range(256)))
_PUNCTUATION_MASK = _build_byte_mask(string.punctuation)
_SYMBOL_MASK = _PUNCTUATION_MASK & ~_build_byte_mask(_PROSE_PUNCTUATION)
_SENTENCE_END_MASK = _build_byte_mask(".?!")


class TextSignals:
    """Quality signals for a batch of texts, each an array with one value per text. Most are normalized by word count.

    The *shape* of a text collapses each run of lowercase letters to ``a``, uppercase letters to ``A``, digits to
    ``0`` and whitespace to one space. Non-ASCII characters are treated as lowercase letters.
    """

    def __init__(self, texts: pa.Array):
        self._words = split_words(texts)
        self.words = self._words.counts
        data, offsets = to_flat_bytes(
            pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
        )
        shapes = np.frombuffer(data.tobytes().translate(_SHAPE_TABLE), np.uint8)
        is_run_start = np.append(True, shapes[1:] != shapes[:-1])
        is_run_start[offsets[:-1]] = True
        run_starts = np.flatnonzero(is_run_start)
        self._shapes = np.append(shapes[run_starts], np.frombuffer(b"   ", np.uint8))
        self._run_lengths = np.diff(run_starts)
        self._run_bounds = np.searchsorted(run_starts, offsets)
        self._marks = np.flatnonzero(_PUNCTUATION_MASK.take(self._shapes))

    @cached_property
    def symbols(self) -> np.ndarray:
        """Runs of symbols that are uncommon in prose, per word."""
        return self._runs_per_word(self._marks[_SYMBOL_MASK[self._shapes[self._marks]]])

    @cached_property
    def marks(self) -> np.ndarray:
        """Punctuation characters per word."""
        return self._runs_per_word(
            np.repeat(self._marks, self._run_lengths[self._marks])
        )

    @cached_property
    def doubled_marks(self) -> np.ndarray:
        """Runs of a repeated punctuation character, per word."""
        return self._runs_per_word(self._marks[self._run_lengths[self._marks] > 1])

    @cached_property
    def loose_marks(self) -> np.ndarray:
        """Punctuation runs surrounded by whitespace, such as menu separators, per word."""
        before = self._shapes[self._marks - 1]
        after = self._shapes[self._marks + 1]
        return self._runs_per_word(
            self._marks[(before == ord(" ")) & (after == ord(" "))]
        )

    @cached_property
    def sentence_ends(self) -> np.ndarray:
        """Single sentence terminators followed by whitespace, per word."""
        single = self._marks[self._run_lengths[self._marks] == 1]
        return self._runs_per_word(
            single[
                _SENTENCE_END_MASK[self._shapes[single]]
                & (self._shapes[single + 1] == ord(" "))
            ]
        )

    @cached_property
    def shouted(self) -> np.ndarray:
        """Runs of two or more uppercase letters, per word."""
        uppercase_runs = np.flatnonzero(self._shapes == ord("A"))
        return self._runs_per_word(
            uppercase_runs[self._run_lengths[uppercase_runs] > 1]
        )

    @cached_property
    def numbers(self) -> np.ndarray:
        """Runs of digits per word."""
        return self._runs_per_word(np.flatnonzero(self._shapes == ord("0")))

    @cached_property
    def short_words(self) -> np.ndarray:
        """The fraction of words of at most three bytes, a proxy for stop words in most languages."""
        return self._share_of_words(
            np.flatnonzero(self._words.ends - self._words.starts <= 3)
        )

    @cached_property
    def stutter(self) -> np.ndarray:
        """The fraction of words that repeat the previous word."""
        repeats = np.flatnonzero(self._words.hashes[1:] == self._words.hashes[:-1]) + 1
        return self._share_of_words(repeats[~np.isin(repeats, self._words.bounds)])

    @cached_property
    def repeated_phrases(self) -> np.ndarray:
        """Duplicate word trigrams per word."""
        trigrams = word_shingles(self._words, 3)
        return np.bincount(
            trigrams.texts, trigrams.weights - 1, len(self.words)
        ) / np.maximum(self.words, 1)

    @cached_property
    def variety(self) -> np.ndarray:
        """The root type-token ratio (distinct words / sqrt(total words)), which is fairly insensitive to length."""
        distinct_counts = np.bincount(
            word_shingles(self._words, 1).texts, minlength=len(self.words)
        )
        return distinct_counts / np.sqrt(np.maximum(self.words, 1))

    def votes(self) -> np.ndarray:
        """Return the votes of the ``LABELLING_FUNCTIONS``, one row per text. All abstain on texts without words."""
        return np.column_stack(
            [
                vote * (predicate(self) & (self.words > 0))
                for vote, predicate in LABELLING_FUNCTIONS.values()
            ]
        )

    def features(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield sparse (text index, feature index, value) arrays for shape trigrams, words and repetition.

        Sum the values with matching indices to get each text's feature vector.
        """
        text_ids = sizes_to_group_ids(np.diff(self._run_bounds))
        word_weights = 1 / np.maximum(self.words, 1)
        trigrams = sliding_byte_view(self._shapes, "<u4") & 0xFFFFFF
        # A text's last two trigrams cross its boundary. Map them to one bucket so adjacent texts cannot leak in.
        trigrams[
            np.maximum(self._run_bounds[1:, None] - [1, 2], self._run_bounds[:-1, None])
        ] = 0
        yield text_ids, trigrams * np.uint32(0x9E3779B1) >> 32 - SHAPE_BITS, (
            1 / np.diff(self._run_bounds)
        )[text_ids]

        text_ids = self._words.texts()
        yield text_ids, (1 << SHAPE_BITS) + (self._words.hashes >> 64 - WORD_BITS).view(
            np.int64
        ), word_weights[text_ids]

        num_levels = REPEAT_SLOTS // 2
        for i, ratio in enumerate((self.stutter, self.repeated_phrases)):
            text_ids, level = np.nonzero(
                ratio[:, None] > np.arange(1, num_levels + 1) / (num_levels + 2)
            )
            yield text_ids, NUM_FEATURES - REPEAT_SLOTS + i * num_levels + level, np.ones(
                len(text_ids)
            )

    def _runs_per_word(self, run_indices: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(run_indices, self._run_bounds)) / np.maximum(
            self.words, 1
        )

    def _share_of_words(self, word_indices: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(word_indices, self._words.bounds)) / np.maximum(
            self.words, 1
        )


# Maps each name to (vote, predicate). The overlap is intentional: accuracies are estimated from agreement.
LABELLING_FUNCTIONS: dict[str, tuple[int, Callable[[TextSignals], np.ndarray]]] = {
    "many_symbols": (JUNK, lambda signals: signals.symbols > 0.25),
    "many_marks": (JUNK, lambda signals: (signals.marks > 0.7) & (signals.words >= 10)),
    "doubled_marks": (JUNK, lambda signals: signals.doubled_marks > 0.2),
    "loose_marks": (JUNK, lambda signals: signals.loose_marks > 0.2),
    "shouting": (JUNK, lambda signals: (signals.shouted > 0.4) & (signals.words >= 5)),
    "mostly_numbers": (
        JUNK,
        lambda signals: (signals.numbers > 0.5) & (signals.words >= 10),
    ),
    "stutter": (JUNK, lambda signals: (signals.stutter > 0.25) & (signals.words >= 8)),
    "repeated_phrases": (JUNK, lambda signals: signals.repeated_phrases > 0.4),
    "few_different_words": (
        JUNK,
        lambda signals: (signals.variety < 2.5) & (signals.words >= 15),
    ),
    "no_sentences": (
        JUNK,
        lambda signals: (signals.sentence_ends < 0.005) & (signals.words >= 100),
    ),
    "no_short_words": (
        JUNK,
        lambda signals: (signals.short_words < 0.05) & (signals.words >= 30),
    ),
    "sentences": (
        GOOD,
        lambda signals: (signals.sentence_ends > 0.02)
        & (signals.symbols < 0.1)
        & (signals.stutter < 0.1),
    ),
    "short_words": (
        GOOD,
        lambda signals: (signals.short_words > 0.15)
        & (signals.marks < 0.5)
        & (signals.variety > 3),
    ),
    "fresh_prose": (
        GOOD,
        lambda signals: (
            signals.repeated_phrases
            + signals.stutter
            + signals.symbols
            + signals.numbers
        )
        < 0.15,
    ),
}
