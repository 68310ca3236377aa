"""Tests that each pipeline stage drops exactly the expected documents. The low-quality text is synthetic."""

import pytest

import corpus_pipeline
from lapframe.llm.corpus import stage
from lapframe.sources.tables import table_path, write_table
from tests.llm.support import (
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    replace_words,
)
from tests.support import assert_same_rows, make_df

BENCHMARK_ITEM = generate_text(700, 30)
LOW_QUALITY_DOCS = [
    (200 + i, "$$$ ".join(generate_text(200 + i, 50).split())) for i in range(6)
]
COPY = (210, generate_text(0, 150).replace(" ", "  ", 3))
NEAR_COPY = (211, replace_words(generate_text(1, 150), 70))
CONTAMINATED_DOC = (
    212,
    f"{generate_text(212, 50)} {replace_words(BENCHMARK_ITEM, 15)} {generate_text(213, 50)}",
)
CLEAN_DOCS = [(i, generate_text(i, 150)) for i in range(30)]

# Edge-case documents that contain no words, and those that duplicate an earlier document.
DOCS_WITHOUT_WORDS = [(900, None), (901, ""), (None, None), (905, " \n\t"), (906, "?!")]
DUPLICATE_DOCS = [
    (901, ""),
    (None, None),
    (None, generate_text(901, 40)),
    *[(903, generate_text(903, 40))] * 2,
    (2**62, generate_text(908, 40)),
]


@pytest.fixture
def folder(spark, tmp_path):
    write_table(
        make_df(
            spark, "item_id bigint, text string", [(1, BENCHMARK_ITEM), (None, None)]
        ),
        str(tmp_path),
        "benchmark",
    )
    return str(tmp_path)


def test_pipeline_tokenizes_only_clean_documents(spark, folder):
    make_documents_df(
        spark, [*CLEAN_DOCS, *LOW_QUALITY_DOCS, COPY, NEAR_COPY, CONTAMINATED_DOC]
    ).write.parquet(table_path(folder, "documents"))
    tokenized_rows = corpus_pipeline.run_pipeline(spark, folder).collect()
    assert sorted(row.doc_id for row in tokenized_rows) == [
        doc_id for doc_id, _ in CLEAN_DOCS
    ]
    assert all(len(row.token_ids) == 4 * row.n_tokens > 600 for row in tokenized_rows)


@pytest.mark.parametrize(
    ("name", "dropped"),
    [
        ("quality_classifier", DOCS_WITHOUT_WORDS),
        ("exact_dedup", DUPLICATE_DOCS),
        ("near_dedup", DUPLICATE_DOCS),
        ("decontamination", []),
    ],
)
def test_stage_filters_edge_case_rows_and_preserves_columns(
    spark, folder, name, dropped
):
    docs_df = make_documents_df(spark, make_edge_case_documents())
    expected_rows = make_edge_case_documents()
    for row in dropped:
        expected_rows.remove(row)
    result_df = stage(dict(corpus_pipeline.STAGES)[name](spark, docs_df, folder))
    assert result_df.dtypes == docs_df.dtypes
    assert_same_rows(result_df, make_documents_df(spark, expected_rows))


def test_empty_input_returns_no_rows(spark, folder):
    make_documents_df(spark, []).write.parquet(table_path(folder, "documents"))
    assert corpus_pipeline.run_pipeline(spark, folder).isEmpty()
