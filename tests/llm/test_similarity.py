"""Tests for union-find and similarity clustering, including the number of comparisons in hot LSH buckets."""

import random
from collections import Counter
from hashlib import sha256

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_union,
    explode,
    size,
    split,
    transform,
    xxhash64,
)

from lapframe.llm import similarity
from lapframe.llm.components import connected_components
from lapframe.llm.similarity import (
    SimilarityMeasure,
    find_shared_buckets,
    cluster_by_similarity,
)
from tests.llm.support import brute_force_components
from tests.support import make_df


def partition(components):
    return {
        frozenset(node for node in components if components[node] == root)
        for root in components.values()
    }


def reference_band_keys(words, num_bands=20, rows_per_band=4):
    minhashes = [
        min(sha256(f"{seed} {word}".encode()).digest() for word in words)
        for seed in range(num_bands * rows_per_band)
    ]
    return [
        int.from_bytes(sha256(b"".join(minhashes[band::num_bands])).digest()[:7])
        for band in range(num_bands)
    ]


def word_jaccard(pairs):
    left = split("left_text", " ")
    right = split("right_text", " ")
    jaccard = size(array_intersect(left, right)) / size(array_union(left, right))
    return pairs.select("left", "right", jaccard.alias("similarity"))


def shingles(texts):
    hashes = transform(split("text", " "), lambda word: xxhash64(word))
    return texts.withColumn("share", 1 / size(hashes)).withColumn(
        "shingle", explode(hashes)
    )


def test_connected_components_of_chain_star_and_random_edges(spark, small_tasks):
    rng = random.Random(0)
    edges = (
        {(node, node + 1) for node in range(40)}
        | {(node, 99) for node in range(50, 90)}
        | {(3, 3), (1, 0)}
    )
    edges |= {tuple(rng.sample(range(-60, 0), 2)) for _ in range(30)}
    expected = brute_force_components(
        [node for edge in edges for node in edge], lambda a, b: {(a, b), (b, a)} & edges
    )
    actual = dict(
        connected_components(
            make_df(spark, "left bigint, right bigint", edges)
        ).collect()
    )
    assert partition(actual) == partition(expected) and all(
        actual[root] == root for root in actual.values()
    )


def test_bucket_sizes_are_exact_and_large_buckets_are_split_across_tasks(
    spark, monkeypatch
):
    rows = [
        (node, [-1, -2 - node % 9, int(node**0.5), 1_000 + node])
        for node in range(9_000)
    ]
    original_stage, staged_dfs = similarity.stage, []
    monkeypatch.setattr(
        similarity,
        "stage",
        lambda df: staged_dfs.append(original_stage(df)) or staged_dfs[-1],
    )
    members_df = find_shared_buckets(
        make_df(spark, "node bigint, bands array<bigint>", rows)
    )

    sizes = Counter(bucket for _, bands in rows for bucket in bands)
    expected = [
        (bucket, node, sizes[bucket])
        for node, bands in rows
        for bucket in bands
        if sizes[bucket] > 1
    ]
    assert sorted(members_df.collect()) == sorted(expected)
    (partial_counts_df,) = (
        df for df in staged_dfs if {"probes", "size"} <= set(df.columns)
    )
    assert partial_counts_df.agg(F.max("size")).first()[0] <= 1_000


def test_clusters_near_duplicates_among_templated_texts_with_few_comparisons(spark):
    template = [f"t{i}" for i in range(40)]
    word_sets = [{*template, f"copy{node}"} for node in range(150)]
    word_sets += [
        {*template, *(f"own{node}-{i}" for i in range(12))} for node in range(150)
    ]
    word_sets += [word_sets[-1] | {"twin"}]
    comparison_counts = []

    def compare_spy(pairs):
        comparison_counts.append(pairs.count())
        return word_jaccard(pairs)

    rows = [
        (node, reference_band_keys(words), " ".join(words))
        for node, words in enumerate(word_sets)
    ]
    nodes_df = make_df(spark, "node bigint, bands array<bigint>, text string", rows)
    clusters_df = cluster_by_similarity(
        find_shared_buckets(nodes_df),
        nodes_df,
        SimilarityMeasure(0.8, compare_spy, shingles),
    )
    expected = brute_force_components(
        range(len(word_sets)),
        lambda a, b: len(word_sets[a] & word_sets[b]) / len(word_sets[a] | word_sets[b])
        >= 0.8,
    )
    assert partition(dict(clusters_df.collect())) == partition(expected)
    assert sum(comparison_counts) < 3 * len(word_sets)


def test_text_in_hot_bucket_clusters_with_near_duplicate_outside_it(spark):
    word_sets = [{f"own{node}-{i}" for i in range(20)} for node in range(40)]
    word_sets[1] = word_sets[0] | {"twin"}
    # The near-duplicates share only the small bucket. The last text is similar to neither and is the pivot of both buckets.
    hot_bucket, small_bucket = 0, 1
    bands = {
        0: [hot_bucket, small_bucket],
        1: [small_bucket],
        len(word_sets) - 1: [hot_bucket, small_bucket],
    }

    rows = [
        (node, bands.get(node, [hot_bucket]), " ".join(words))
        for node, words in enumerate(word_sets)
    ]
    nodes_df = make_df(spark, "node bigint, bands array<bigint>, text string", rows)
    actual = dict(
        cluster_by_similarity(
            find_shared_buckets(nodes_df),
            nodes_df,
            SimilarityMeasure(0.8, word_jaccard, shingles),
        ).collect()
    )
    expected = brute_force_components(
        range(len(word_sets)),
        lambda a, b: len(word_sets[a] & word_sets[b]) / len(word_sets[a] | word_sets[b])
        >= 0.8,
    )
    assert expected[0] == expected[1]
    assert partition({node: actual.get(node, node) for node in expected}) == partition(
        expected
    )


@pytest.mark.parametrize(
    ("crowd", "template_words", "own_words"), [(1_030, 0, 20), (14, 6_000, 1_800)]
)
def test_shingle_document_frequency_is_computed_only_in_hot_buckets(
    spark, monkeypatch, crowd, template_words, own_words
):
    # In the first case the hot bucket has too many texts to compare at once. In the second they are too long for their bitmaps.
    template = {f"t{i}" for i in range(template_words)}
    word_sets = [
        template | {f"own{node}-{i}" for i in range(own_words)}
        for node in range(crowd + 5)
    ]
    near_duplicates = {1: 2, crowd: 0, crowd + 2: crowd + 3}
    for duplicate, original in near_duplicates.items():
        word_sets[duplicate] = word_sets[original] | {"twin"}
    # One near-duplicate pair is inside the hot bucket, one spans its boundary and one is outside. None includes a pivot.
    bands = {
        0: [0, 1],
        crowd - 1: [0, 1],
        crowd: [1],
        crowd + 1: [1],
        crowd + 2: [2],
        crowd + 3: [2],
        crowd + 4: [2],
    }
    original_own_shares = similarity._own_shares
    counted_nodes = set()

    def own_shares_spy(shingles_df):
        counted_nodes.update(
            row.node for row in shingles_df.select("node").distinct().collect()
        )
        return original_own_shares(shingles_df)

    monkeypatch.setattr(similarity, "_own_shares", own_shares_spy)
    rows = [
        (node, bands.get(node, [0]), " ".join(words))
        for node, words in enumerate(word_sets)
    ]
    nodes_df = make_df(spark, "node bigint, bands array<bigint>, text string", rows)
    actual = dict(
        cluster_by_similarity(
            find_shared_buckets(nodes_df),
            nodes_df,
            SimilarityMeasure(0.8, word_jaccard, shingles),
        ).collect()
    )
    assert {members for members in partition(actual) if len(members) > 1} == set(
        map(frozenset, near_duplicates.items())
    )
    assert counted_nodes == set(range(crowd - 1))
