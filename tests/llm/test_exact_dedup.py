"""Tests for exact deduplication and the digest index used to deduplicate across batches."""

import hashlib
import re

import pyarrow.parquet as pq

from lapframe.llm.exact_dedup import (
    DigestIndex,
    drop_exact_duplicates,
    flag_exact_duplicates,
    text_digest,
)
from lapframe.sources import files
from tests.llm.support import make_documents_df, id_sort_key, make_edge_case_documents
from tests.support import (
    assert_same_rows,
    list_data_files,
    get_physical_plan,
    stopping_at,
)


def test_duplicate_groups_match_brute_force(spark):
    whitespace_rows = [
        (5, "a b"),
        (3, "a \t\r\n\x0b\x0cb"),
        (4, "a\tb"),
        (6, " a b"),
        (7, "a\xa0b"),
        (8, "A b"),
        (9, " "),
    ]
    rows = whitespace_rows + make_edge_case_documents()
    groups = {}
    for doc_id, text in sorted(rows, key=lambda row: id_sort_key(row[0])):
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(
            doc_id
        )
    expected = [
        (doc_id, ids[0], len(ids), pos == 0, hashlib.sha256(text.encode()).hexdigest())
        for text, ids in groups.items()
        for pos, doc_id in enumerate(ids)
    ]
    assert_same_rows(
        flag_exact_duplicates(make_documents_df(spark, rows)).drop("key"), expected
    )


def test_empty_input_returns_no_rows(spark):
    assert flag_exact_duplicates(make_documents_df(spark, [])).isEmpty()


def test_deduplicates_later_batches_against_stored_index_after_interruption(
    spark, tmp_path
):
    def process_batch(batch_name, rows):
        index = DigestIndex(spark, str(tmp_path), buckets=3)
        return drop_exact_duplicates(
            make_documents_df(spark, rows), index, batch_name
        ).select("doc_id")

    assert_same_rows(process_batch("monday", [(10, "old"), (11, "old")]), [(10,)])
    second_batch = [(1, "old"), (2, "new"), (20, "new"), (21, "newer")]
    with stopping_at(files, "write_json", call=2):
        process_batch("tuesday", second_batch)
    for table in spark.catalog.listTables(pattern="digest_index_*"):
        spark.sql(f"DROP TABLE {table.name}")
    for _ in range(2):
        assert_same_rows(process_batch("tuesday", second_batch), [(2,), (21,)])
    assert_same_rows(
        DigestIndex(spark, str(tmp_path)).entries().select("keep_id"),
        [(2,), (10,), (21,)],
    )


def test_index_is_stored_sorted_and_joined_without_shuffle(spark, tmp_path):
    index = DigestIndex(spark, str(tmp_path), buckets=3)
    digests_df = make_documents_df(spark, [(i, str(i)) for i in range(60)]).select(
        "doc_id", text_digest()
    )
    index.append(digests_df, "first")
    stored_buckets = [
        pq.ParquetFile(path).read()["text_sha256"].to_pylist()
        for path in list_data_files(tmp_path / "entries")
    ]
    assert len(stored_buckets) == 3 and all(
        bucket == sorted(bucket) for bucket in stored_buckets
    )

    plan = get_physical_plan(index.unseen(digests_df))
    assert re.search("SortMergeJoin .*LeftAnti", plan) and "Bucketed: true" in plan
    assert "Exchange" not in plan[plan.rindex("+- Sort") :]
