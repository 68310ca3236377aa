"""Tests for ProbMinHash and near-duplicate clustering, checked against brute-force probability Jaccard similarity."""

import random
import re
from collections import Counter
from functools import cache

import pyarrow as pa
import pytest

from lapframe.llm.near_dedup import NearDedupSettings, flag_near_duplicates
from lapframe.llm.probminhash import probability_jaccard, compute_signatures
from tests.llm.support import (
    brute_force_components,
    make_documents_df,
    id_sort_key,
    make_edge_case_documents,
    generate_text,
    replace_words,
)
from tests.support import assert_same_rows


@cache
def shingle_counts(text, size=5):
    words = re.findall(r"[^\W_]+", text.casefold())
    return Counter(
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, bool(words)))
    )


def reference_probability_jaccard(a, b):
    return sum(
        1 / sum(max(a[j] / a[i], b[j] / b[i]) for j in a | b)
        for i in a.keys() & b.keys()
    )


def make_weighted_pairs():
    rng = random.Random(0)
    sides = [
        [
            " ".join(rng.choices("abcdefgh", range(1, 9), k=rng.randint(1, 40)))
            for _ in range(40)
        ]
        for _ in "ab"
    ]
    expected = [
        reference_probability_jaccard(shingle_counts(left, 1), shingle_counts(right, 1))
        for left, right in zip(*sides)
    ]
    return (
        *(
            NearDedupSettings(shingle_words=1).shingles(pa.array(side))
            for side in sides
        ),
        expected,
    )


def test_probability_jaccard_matches_reference():
    left, right, expected = make_weighted_pairs()
    assert probability_jaccard(left, right) == pytest.approx(expected)


def test_signature_collision_rate_approximates_probability_jaccard():
    left, right, expected = make_weighted_pairs()
    assert (compute_signatures(left, 4_096) == compute_signatures(right, 4_096)).mean(
        axis=1
    ) == pytest.approx(expected, abs=0.03)


def test_clusters_match_brute_force(spark):
    base = generate_text(0, 120)
    template = generate_text(1, 100)
    edit_chain = [
        replace_words(base, *range(10, 10 + 6 * edits, 6)) for edits in range(0, 14, 2)
    ]
    templated_texts = [
        f"{template} {generate_text(100 + i, 3 if i < 3 else 25)}" for i in range(70)
    ]
    short_texts = ["One two.", "ONE, two", "one three", "?!", "!?"]
    rows = [
        *enumerate(
            [
                *edit_chain,
                base.upper(),
                *templated_texts,
                *short_texts,
                "ha " * 200 + "x y z",
                "ha " * 900,
            ]
        ),
        *make_edge_case_documents(),
    ]

    clusters = brute_force_components(
        [text or "" for _, text in rows],
        lambda a, b: reference_probability_jaccard(shingle_counts(a), shingle_counts(b))
        >= 0.8 - 1e-9,
    )
    ids_by_cluster = {}
    for doc_id, text in sorted(rows, key=lambda row: id_sort_key(row[0])):
        ids_by_cluster.setdefault(clusters[text or ""], []).append(doc_id)
    assert len(ids_by_cluster[clusters[base]]) == len(edit_chain) + 1
    expected = [
        (doc_id, ids[0], len(ids), not pos)
        for ids in ids_by_cluster.values()
        for pos, doc_id in enumerate(ids)
    ]
    assert_same_rows(
        flag_near_duplicates(make_documents_df(spark, rows)).drop("key"), expected
    )


def test_empty_input_returns_no_rows(spark):
    assert flag_near_duplicates(make_documents_df(spark, [])).isEmpty()
