"""Tests for the label model (simulated votes) and classifier (held-out documents). The low-quality text is synthetic."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col

from lapframe.llm.label_model import fit_label_model
from lapframe.llm.quality import QualitySettings, classify_quality, fit_quality
from lapframe.llm.quality_signals import NUM_FEATURES, TextSignals
from lapframe.llm.queries import read_texts
from tests.llm.support import make_documents_df, make_edge_case_documents, generate_text
from tests.support import assert_same_rows


def make_low_quality_text(seed):
    words = generate_text(seed, 60).split()
    return [
        "### ".join(words),
        "!! ".join(words).upper(),
        " | ".join(words),
        " ".join(sorted(words[:8] * 9)),
    ][seed % 4]


def test_label_model_recovers_accuracies_without_labels():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.9, 0.75, 0.6, 0.85])
    true_labels = rng.choice([1, -1], (30_000, 1), p=[0.7, 0.3])
    votes = np.where(
        rng.random((30_000, 5)) < accuracies, true_labels, -true_labels
    ) * (rng.random((30_000, 5)) < 0.6)
    model = fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    assert model.accuracies == pytest.approx(
        accuracies, abs=0.02
    ) and model.good_share == pytest.approx(0.7, abs=0.02)


def test_signals_are_independent_of_other_texts_in_batch():
    def extract_signals(texts):
        signals = TextSignals(pa.array(texts))
        features = np.zeros((len(texts), NUM_FEATURES))
        for text_indices, feature_indices, values in signals.features():
            np.add.at(features, (text_indices, feature_indices), values)
        return np.hstack([signals.votes(), features])

    texts = [
        "",
        "| a",
        "a",
        " a a !!",
        "",
        generate_text(0, 30),
        make_low_quality_text(0),
        make_low_quality_text(3),
        "?",
    ]
    assert extract_signals(texts) == pytest.approx(
        np.vstack([extract_signals([text]) for text in texts])
    )


def test_rejects_only_low_quality_and_wordless_documents(spark):
    base_rows = [
        (i, generate_text(i, 20 + 3 * i)) for i in range(80)
    ] + make_edge_case_documents()
    low_quality_rows = [(i, make_low_quality_text(i)) for i in range(100, 124)]
    expected = [(doc_id, len(text or "") > 3) for doc_id, text in base_rows] + [
        (doc_id, False) for doc_id, _ in low_quality_rows
    ]
    assert_same_rows(
        classify_quality(make_documents_df(spark, base_rows + low_quality_rows)).select(
            "doc_id", "keep"
        ),
        expected,
    )


@pytest.mark.parametrize(
    "texts",
    [
        [],
        [None],
        [generate_text(0, 40)],
        [generate_text(seed, 40) for seed in range(9)],
    ],
    ids=len,
)
def test_keeps_all_prose_when_input_has_no_low_quality_text(spark, texts):
    classified_df = classify_quality(make_documents_df(spark, list(enumerate(texts))))
    assert_same_rows(
        classified_df.select("doc_id", "keep"),
        [(doc_id, bool(text)) for doc_id, text in enumerate(texts)],
    )


def test_held_out_predictions_match_labels(spark, data_dir):
    docs_df = read_texts(spark, data_dir)
    is_held_out = col("doc_id") % 2 == 0
    model = fit_quality(
        docs_df.filter(~is_held_out), QualitySettings(training_rows=450)
    )
    classified_df = classify_quality(docs_df.filter(is_held_out), model).join(
        read_texts(spark, data_dir, "labels"), "doc_id"
    )
    keep_rate_by_label = dict(
        classified_df.groupBy("quality").agg(avg(col("keep").cast("int"))).collect()
    )
    assert keep_rate_by_label[1] >= 0.98 and keep_rate_by_label[0] <= 0.1
