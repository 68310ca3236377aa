"""Tests for fuzzy line deduplication, checked against an all-pairs comparison of lines."""

import re
from functools import cache
from itertools import product

from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, isnull, lit, sequence

from lapframe.llm.corpus import force_eval_before_explode, unchecked_arithmetic
from lapframe.llm.line_dedup import dedup_lines
from lapframe.llm.line_hashing import LineHashing
from tests.llm.support import (
    brute_force_components,
    make_documents_df,
    id_sort_key,
    make_edge_case_documents,
    generate_text,
    replace_words,
)
from tests.support import assert_same_rows, make_df, get_physical_plan


@cache
def shingles(line):
    return {line[start : start + 8] for start in range(max(len(line) - 7, 1))}


def brute_force_line_dedup(rows):
    lines_by_row = {
        row: [line.strip(" \t\r") for line in (row[1] or "").split("\n")]
        for row in rows
    }
    clusters = brute_force_components(
        [line for doc_lines in lines_by_row.values() for line in doc_lines if line],
        lambda a, b: 9 * len(shingles(a) & shingles(b))
        >= 4 * (len(shingles(a)) + len(shingles(b))),
    )
    first_seen, results = {}, {}
    for row in sorted(lines_by_row, key=lambda row: id_sort_key(row[0])):
        line_clusters = [
            (i, clusters[line]) for i, line in enumerate(lines_by_row[row]) if line
        ]
        removed = [
            i
            for i, cluster in line_clusters
            if first_seen.setdefault(cluster, (row, i)) != (row, i)
        ]
        retained_lines = (
            line
            for i, line in enumerate((row[1] or "").split("\n"))
            if i not in removed
        )
        results[row] = (
            row[0],
            len(lines_by_row[row]),
            removed,
            "\n".join(retained_lines),
        )
    return [results[row] for row in rows]


def make_hashed_lines_df(spark, texts):
    lines_df = make_df(spark, "text string", [(text,) for text in texts]).repartition(4)
    return lines_df.selectExpr(
        "text", "struct(xxhash64(text) AS high, 0L AS low) AS digest"
    )


def count_exploded_rows(df):
    """Execute ``df`` and return the output row count of its last explode. The plan must not use joins or AQE."""
    df.collect()
    plan_node = df._jdf.queryExecution().executedPlan()
    while plan_node.nodeName() != "Generate":
        plan_node = plan_node.children().head()
    return plan_node.longMetric("numOutputRows").value()


def test_dedup_lines_matches_brute_force(spark):
    base = generate_text(0, 60)
    template = generate_text(1, 40)
    edit_chain = [replace_words(base, *range(0, 5 * edits, 5)) for edits in range(9)]
    rows = [
        (50 - i, f"Home 😀\n{line}\n\n{generate_text(10 + i, 12)}\n  Home 😀\r\n")
        for i, line in enumerate(edit_chain)
    ]
    rows += [
        (100 + i, f"{template} {generate_text(200 + i, 1 if i < 3 else 14)}")
        for i in range(60)
    ]
    rows += [(1, "ab\nabc\nab\n\n\n"), *make_edge_case_documents()]
    expected = brute_force_line_dedup(rows)
    assert [removed for _, _, removed, _ in expected[: len(edit_chain)]] == [
        [0, 1, 4]
    ] * (len(edit_chain) - 1) + [[4]]
    assert_same_rows(dedup_lines(make_documents_df(spark, rows)), expected)


def test_computes_exact_jaccard_with_two_set_operations(spark):
    line = generate_text(0, 30)
    texts = [
        line,
        replace_words(line, 4),
        line * 2,
        line[:60],
        generate_text(1, 30),
        "ab",
        "a" * 40,
        "😀é" * 9,
    ]
    pairs = [
        (left, right, a, b)
        for (left, a), (right, b) in product(enumerate(texts), repeat=2)
    ]
    pairs_df = make_df(
        spark, "left bigint, right bigint, left_text string, right_text string", pairs
    )
    similarity_df = LineHashing().measure().compare(pairs_df.repartition(2))
    assert (
        len(
            re.findall(
                r"array_(?:distinct|except|intersect|union)\(",
                get_physical_plan(similarity_df),
            )
        )
        == 2
    )
    shingle_pairs = [
        (left, right, shingles(a), shingles(b)) for left, right, a, b in pairs
    ]
    assert sorted(similarity_df.collect()) == [
        (left, right, len(a & b) / len(a | b)) for left, right, a, b in shingle_pairs
    ]


def test_empty_input_returns_no_rows(spark):
    assert dedup_lines(make_documents_df(spark, [])).isEmpty()


def test_signature_depends_only_on_shingle_set(spark):
    # Vary the length so the periodic texts end at every offset within a shingle group.
    texts = [("abcdé" * 30)[:length] for length in range(12, 150)] + [
        "another line",
        "another line",
    ]
    lines_df = spark.createDataFrame([(text,) for text in texts], "text string")
    lines_df = lines_df.selectExpr(
        "text", "struct(xxhash64(text) AS high, 0L AS low) AS digest"
    )
    counts_df = (
        LineHashing()
        .sketches(lines_df)
        .groupBy("bands")
        .agg(count("*"), F.sum("copies"))
        .drop("bands")
    )
    assert_same_rows(counts_df, [(138, 138), (1, 2)])
    assert spark.conf.get("spark.sql.ansi.enabled") == "true"


def test_signature_matches_minhash_over_all_shingles(spark):
    hashing = LineHashing()
    lines_df = make_hashed_lines_df(
        spark, [generate_text(length, 60)[:length] for length in range(1, 150)]
    )
    starts = "sequence(1, greatest(length(text) - 7, 1))"
    hashes = f"transform({starts}, start -> hash(encode(substr(text, start, 8), 'UTF-16LE')))"
    minhashes = [
        f"array_min(transform({hashes}, value -> value * {factor}))"
        for factor in hashing._factors()
    ]
    bands = (
        f"xxhash64({band}, {', '.join(minhashes[4 * band : 4 * band + 4])})"
        for band in range(9)
    )
    with unchecked_arithmetic(lines_df):
        expected = lines_df.selectExpr(
            "digest", "1L", f"array({', '.join(bands)})"
        ).collect()
    assert sorted(hashing.sketches(lines_df).collect()) == sorted(expected)


def test_duplicate_lines_are_shingled_once(spark, configure):
    configure({"spark.sql.adaptive.enabled": False})
    single_df, repeated_df = (
        LineHashing().sketches(
            make_hashed_lines_df(spark, [generate_text(0, 60)] * copies)
        )
        for copies in (1, 200)
    )
    assert count_exploded_rows(repeated_df) == count_exploded_rows(single_df) > 0
    assert [row.copies for row in repeated_df.collect()] == [200]


def test_signature_codegen_stays_below_jit_method_size_limit(spark, configure, capsys):
    configure({"spark.sql.adaptive.enabled": False})
    LineHashing().sketches(make_hashed_lines_df(spark, [generate_text(0, 60)])).explain(
        "codegen"
    )
    method_sizes = [
        int(size)
        for size in re.findall(r"maxMethodCodeSize:(-?\d+)", capsys.readouterr().out)
    ]
    assert 0 < min(method_sizes) <= max(method_sizes) < 8_000


def test_preserves_session_config(spark, configure):
    configure({"spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "1m"})
    docs_df = make_documents_df(spark, [(1, "Home\nHome")])
    original_conf = spark.conf.getAll
    assert_same_rows(dedup_lines(docs_df), [(1, 2, [1], "Home")])
    assert spark.conf.getAll == original_conf


def test_expensive_columns_are_evaluated_before_explode_loop(spark, capsys):
    df = spark.range(2).selectExpr("id", "crc32(string(nullif(id, 0))) AS costly")
    exploded_df = df.select(
        isnull("costly"),
        explode(force_eval_before_explode(["costly"], sequence(lit(0), "id"))),
    )
    assert_same_rows(exploded_df, [(True, 0), (False, 0), (False, 1)])
    exploded_df.explain("codegen")
    generated_code = capsys.readouterr().out
    assert generated_code.rindex("CRC32") < generated_code.index(
        "for (int generate_index"
    )
