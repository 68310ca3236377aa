"""Tests for the CGK search, checked against the edit distance from every benchmark item to every document."""

import random
import re

import pyarrow as pa
import pytest

from lapframe.llm.cgk import (
    ItemIndex,
    MatchSettings,
    substring_edit_distance,
    estimate_repetitions,
)
from lapframe.llm.decontamination import flag_contaminated, find_leaks
from lapframe.llm.words import split_words
from tests.llm.support import (
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    replace_words,
)
from tests.support import assert_same_rows, make_df

BENCHMARK_SCHEMA = "item_id bigint, text string"
BENCHMARK_ITEMS = [
    generate_text(500 + size, size) for size in (1, 3, 6, 14, 25, 40, 60, 150)
]


def tokenize(text):
    return re.findall(r"[^\W_]+", (text or "").casefold())


def reference_edit_distance(pattern, text):
    row = [0] * (len(text) + 1)
    for i, pattern_word in enumerate(pattern, start=1):
        prev_row, row = row, [i]
        for j, word in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (word != pattern_word),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


def measure_recall_among_long_items(size):
    """Return the recall on maximally edited copies of a few ``size``-word items indexed among many long items."""
    rng = random.Random(size)
    settings = MatchSettings()
    texts = []
    items = [generate_text(i, size if i < 5 else 100) for i in range(500)]
    # The items and their corrupted copies are synthetic.
    for i in range(1_000):
        words = items[i % 5].split()
        for pos in sorted(rng.sample(range(size), size // 5), reverse=True):
            words[pos : pos + 1] = rng.choice([[], ["other"], ["other", words[pos]]])
        texts.append(
            f"{generate_text(1_000 + i, i % 7)} {' '.join(words)} {generate_text(2_000 + i, i % 3)}"
        )
    matches = ItemIndex(items, settings, estimate_repetitions(items, settings)).search(
        split_words(pa.array(texts))
    )
    return sum((i, i % 5) in matches for i in range(len(texts))) / len(texts)


def test_split_words_returns_casefolded_alphanumeric_tokens():
    texts = [
        "",
        "Straße, STRASSE—x_y\xa0z’s 12a",
        "…",
        "Ü" * 99 + "a " + "ü" * 99 + "b",
        generate_text(0, 50),
    ]
    words = split_words(pa.array(texts))
    tokens = words.spell(0, len(words.hashes))
    assert words.counts.tolist() == [len(tokenize(text)) for text in texts]
    assert tokens == [word.encode() for text in texts for word in tokenize(text)]
    assert (
        len(set(zip(tokens, words.hashes)))
        == len(set(tokens))
        == len(set(words.hashes))
    )


def test_bit_parallel_edit_distance_matches_dynamic_programming():
    rng = random.Random(0)
    for _ in range(200):
        pattern = rng.choices("abc", k=rng.randint(1, 80))
        text = rng.choices("abc", k=rng.randint(0, 90))
        assert substring_edit_distance(pattern, text) == reference_edit_distance(
            pattern, text
        )


def test_search_meets_target_recall_at_max_edit_distance():
    rng = random.Random(1)
    settings = MatchSettings()
    texts = []
    items = [generate_text(i, rng.randint(12, 60)) for i in range(100)]
    for i in range(1_000):
        words = items[i % 100].split()
        for _ in range(len(words) // 5):
            pos = rng.randrange(len(words))
            words[pos : pos + 1] = rng.choice([[], ["other"], ["other", words[pos]]])
        texts.append(
            f"{generate_text(1_000 + i, 20)} {' '.join(words)} {generate_text(2_000 + i, 20)}"
        )
    matches = ItemIndex(items, settings, estimate_repetitions(items, settings)).search(
        split_words(pa.array(texts))
    )
    assert all(item_index == text_index % 100 for text_index, item_index in matches)
    assert len(matches) / len(texts) >= settings.target_recall - 0.015


@pytest.mark.parametrize("size", [5, 10, 15, 20, 25])
def test_finds_all_edited_copies_of_short_items(size):
    assert measure_recall_among_long_items(size) == 1


@pytest.mark.parametrize("size", [30, 35, 40, 50])
def test_shorter_items_meet_target_recall_among_many_long_items(size):
    assert measure_recall_among_long_items(size) >= MatchSettings().target_recall


def test_flag_contaminated_matches_brute_force(spark):
    items = [
        *enumerate(BENCHMARK_ITEMS),
        (4, BENCHMARK_ITEMS[4]),
        (20, None),
        (21, ""),
        (22, "?!"),
    ]
    rows = [
        (i, f"{generate_text(i, 9)} {item.upper()}!! {generate_text(i + 50, 9)}")
        for i, item in enumerate(BENCHMARK_ITEMS)
    ]
    rows += [
        (10, replace_words(BENCHMARK_ITEMS[5], 0, 20, 39)),
        (11, replace_words(BENCHMARK_ITEMS[5], *range(20, 29))),
        (12, BENCHMARK_ITEMS[4][: len(BENCHMARK_ITEMS[4]) // 2]),
        (13, BENCHMARK_ITEMS[4][len(BENCHMARK_ITEMS[4]) // 2 :]),
        *[(None, f"{BENCHMARK_ITEMS[3]}\n{BENCHMARK_ITEMS[6]}")] * 2,
        *make_edge_case_documents(),
    ]
    expected = []
    for doc_id, text in rows:
        distances = {
            item_id: reference_edit_distance(tokenize(item), tokenize(text))
            for item_id, item in enumerate(BENCHMARK_ITEMS)
        }
        leaks = {
            item_id: edits
            for item_id, edits in distances.items()
            if edits <= len(tokenize(BENCHMARK_ITEMS[item_id])) // 5
        }
        expected.append(
            (doc_id, bool(leaks), sorted(leaks), min(leaks.values(), default=None))
        )
    assert_same_rows(
        flag_contaminated(
            make_documents_df(spark, rows), make_df(spark, BENCHMARK_SCHEMA, items)
        ),
        expected,
    )


def test_handles_multi_block_benchmark_and_empty_inputs(spark):
    docs_df = make_documents_df(
        spark, [(1, f"{BENCHMARK_ITEMS[4]} {BENCHMARK_ITEMS[6]}"), (2, None)]
    )
    benchmark_df = make_df(
        spark, BENCHMARK_SCHEMA, [(None, BENCHMARK_ITEMS[4]), (6, BENCHMARK_ITEMS[6])]
    )
    leaks_df = find_leaks(docs_df, benchmark_df, block_bytes=100)
    assert_same_rows(
        leaks_df.select("key.doc_id", "item_id", "edits"), [(1, None, 0), (1, 6, 0)]
    )
    assert (
        find_leaks(docs_df, benchmark_df.limit(0)).isEmpty()
        and flag_contaminated(docs_df.limit(0), benchmark_df).isEmpty()
    )
