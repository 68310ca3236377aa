"""Tests for substring deduplication by distributed suffix sort, checked against a dictionary of all windows."""

import random
import re
import tracemalloc

import numpy as np
import pytest

from lapframe.llm import suffixes
from lapframe.llm.arrays import sizes_to_offsets
from lapframe.llm.multikey import multikey_sort
from lapframe.llm.substring_dedup import SubstringSettings, dedup_substrings
from lapframe.llm.suffixes import (
    Pieces,
    split_into_pieces,
    range_partition,
    find_repeats,
    window_keys,
)
from tests.llm.support import (
    make_documents_df,
    id_sort_key,
    make_edge_case_documents,
    generate_text,
)
from tests.support import assert_same_rows


def brute_force_substring_dedup(rows, window_size):
    encoded_rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_seen = {}
    for doc_id, text in sorted(encoded_rows, key=lambda row: id_sort_key(row[0])):
        duplicate_mask = bytearray(len(text))
        for start in range(len(text) - window_size + 1):
            if (
                first_seen.setdefault(text[start : start + window_size], doc_id)
                != doc_id
            ):
                duplicate_mask[start : start + window_size] = b"x" * window_size
        spans = [match.span() for match in re.finditer(b"x+", duplicate_mask)]
        yield doc_id, len(text), spans, bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )


def make_overlapping_documents():
    rng = random.Random(0)
    source = generate_text(0, 150)
    slices = [(rng.randrange(len(source)), rng.randint(40, 130)) for _ in range(120)]
    spliced_texts = [
        "|".join(source[start : start + size] for start, size in rng.sample(slices, 3))
        for _ in range(40)
    ]
    window = "0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMN"
    periodic_texts = [
        "a" * 400,
        "b" + "a" * 50,
        "a" * 49,
        "ab" * 99,
        "\0" * 70,
        "x" + "\0" * 50,
        "ba" * 30,
    ]
    texts = [
        *spliced_texts,
        window[:25],
        window[25:],
        window,
        window[:49],
        f"é{window}{window}",
        generate_text(1, 20) * 3,
        *periodic_texts,
    ]
    return [*enumerate(texts), *((100 + i, generate_text(2, 15)) for i in range(40))]


@pytest.mark.parametrize("length", [8, 13, 50])
def test_multikey_quicksort_sorts_and_groups_equal_strings(length):
    data = np.random.default_rng(0).choice(
        np.array([0, 200], np.uint8), 3_000, p=[0.95, 0.05]
    )
    strings = [data[start : start + length].tobytes() for start in range(2_900)]
    order, run_starts = multikey_sort(data, np.arange(len(strings)), length)
    assert sorted(order) == list(range(len(strings))) and [
        strings[i] for i in order
    ] == sorted(strings)
    assert [strings[i] for i in order[run_starts]] == sorted(set(strings))


@pytest.mark.parametrize(
    ("settings", "extra"),
    [
        (SubstringSettings(), make_edge_case_documents()),
        (SubstringSettings(50, 150, 7), []),
        (SubstringSettings(16, 2_000), []),
    ],
    ids=["odd_rows", "dealt_repeatedly_to_tiny_buckets", "shortest_window"],
)
def test_dedup_substrings_matches_brute_force(spark, settings, extra):
    rows = make_overlapping_documents() + extra
    result_rows = dedup_substrings(make_documents_df(spark, rows), settings).collect()
    actual = [
        (row.doc_id, row.n_bytes, list(map(tuple, row.removed)), bytes(row.kept))
        for row in result_rows
    ]
    assert_same_rows(actual, brute_force_substring_dedup(rows, settings.window))


def test_range_partition_distributes_identical_windows_evenly():
    data = np.frombuffer(b"0123456789" * 5 * 900, np.uint8)
    ranks = np.arange(900)
    [pieces] = split_into_pieces(
        data, np.arange(901) * 50, ranks, np.zeros_like(ranks), 50
    )
    [blocks] = range_partition([pieces], np.sort(window_keys(pieces)[2])[[299, 599]])
    assert [
        len(Pieces.unpack(positions, packed, 50)) for _, positions, packed in blocks
    ] == [300] * 3


def split_into_chunks(texts):
    encoded = [text.encode() for text in texts]
    ranks = np.arange(len(texts))
    data = np.frombuffer(b"".join(encoded), np.uint8)
    offsets = sizes_to_offsets(list(map(len, encoded)))
    return Pieces.joined(
        list(split_into_pieces(data, offsets, ranks, np.zeros_like(ranks), 50))
    )


def test_sorting_partition_of_near_duplicates_uses_bounded_memory():
    rng = np.random.default_rng(0)
    passage = np.frombuffer(
        generate_text(3, 100).encode("ascii", "ignore")[:500], np.uint8
    )
    near_duplicates = np.where(
        rng.random((6_000, 500)) < 0.03,
        rng.integers(33, 127, (6_000, 500), np.uint8),
        passage,
    )
    pieces = split_into_chunks([row.tobytes().decode() for row in near_duplicates])
    tracemalloc.start()
    try:
        repeats = find_repeats(pieces)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert len(np.unique(repeats["rank"])) > 5_900
    assert peak_bytes < 50 * 2**20


def test_sorting_partition_in_batches_finds_all_repeats(monkeypatch):
    monkeypatch.setattr(suffixes, "PIECES_PER_SORT", 7)
    monkeypatch.setattr(suffixes, "WINDOWS_PER_SORT", 5)
    texts = [text for _, text in make_overlapping_documents()]
    repeats = find_repeats(split_into_chunks(texts)).tolist()
    expected = brute_force_substring_dedup(enumerate(texts), 50)
    actual = {
        (rank, pos)
        for rank, _, anchor, before, after in repeats
        for pos in range(anchor - before, anchor + after)
    }
    assert actual == {
        (rank, pos)
        for rank, _, spans, _ in expected
        for span in spans
        for pos in range(*span)
    }


def test_range_partitioning_in_batches_preserves_all_windows(monkeypatch):
    monkeypatch.setattr(suffixes, "PIECES_PER_DEAL", 37)
    pieces = split_into_chunks([text for _, text in make_overlapping_documents()])
    keys = np.sort(window_keys(pieces)[2])
    batches = map(pieces.take, np.split(np.arange(len(pieces)), [5, 5, 37, 200]))
    partitioned = [
        Pieces.unpack(positions, data, 50)
        for blocks in range_partition(batches, keys[::900])
        for _, positions, data in blocks
    ]
    assert np.array_equal(np.sort(window_keys(Pieces.joined(partitioned))[2]), keys)


def test_handles_empty_input_and_texts_shorter_than_window(spark):
    assert dedup_substrings(make_documents_df(spark, [])).isEmpty()
    short_docs_df = make_documents_df(spark, [(1, None), (2, "é")])
    assert_same_rows(
        dedup_substrings(short_docs_df), [(1, 0, [], b""), (2, 2, [], b"\xc3\xa9")]
    )
