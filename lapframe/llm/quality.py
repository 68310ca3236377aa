"""A weakly supervised quality classifier that needs no manual labels.

Heuristic labelling functions vote on every document. A label model estimates their accuracies from corpus-wide
vote pattern counts, and its posteriors are used to train a logistic regression on hashed features. The resulting
classifier also scores documents on which the labelling functions abstain or disagree.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, xxhash64

from lapframe.llm.arrays import sizes_to_offsets, iter_slice_bounds, to_flat_bytes
from lapframe.llm.corpus import document_id, document_text, stage
from lapframe.llm.label_model import LabelModel, fit_label_model
from lapframe.llm.probminhash import MAX_TEXTS
from lapframe.llm.quality_signals import NUM_FEATURES, LABELLING_FUNCTIONS, TextSignals
from lapframe.schemas import DOUBLE, build_schema
from lapframe.session import get_task_slots

CHUNK_BYTES = 1 << 19


@dataclass(frozen=True)
class QualitySettings:
    """Training settings. Up to ``training_rows`` distinct texts are sampled by hash from those with a vote."""

    training_rows: int = 20_000
    penalty: float = 0.01
    iterations: int = 20


@dataclass(frozen=True)
class QualityModel:
    """A fitted label model (``labels``) and the classifier trained on its posteriors."""

    labels: LabelModel
    weights: np.ndarray
    intercept: float

    @property
    def accuracies(self) -> dict[str, float]:
        """The estimated accuracy of each labelling function, keyed by name."""
        return dict(zip(LABELLING_FUNCTIONS, self.labels.accuracies.tolist()))

    def score(self) -> Column:
        """Return the probability that a row's ``text`` is high quality, or 0 if it is null or has no words."""
        weights, intercept = self.weights, self.intercept
        return arrow_udf(
            lambda texts: _score_texts(weights, intercept, texts), "double"
        )(document_text())


def fit_quality(
    docs: DataFrame, settings: QualitySettings = QualitySettings()
) -> QualityModel:
    """Fit the label model on all of ``docs`` and the classifier on a bounded sample.

    If no document receives a vote, all texts with words get the same score.
    """
    vote_pattern = arrow_udf(lambda texts: _compute_vote_patterns(texts), "int")(
        document_text()
    )
    text_hash = xxhash64(document_text()).alias("text_hash")
    labelled = stage(docs.select(text_hash, vote_pattern.alias("pattern"))).filter(
        col("pattern") != 0
    )
    # Safe to collect: there are at most 2 ** len(LABELLING_FUNCTIONS) patterns, regardless of corpus size.
    patterns, counts = (
        np.array(sorted(labelled.groupBy("pattern").count().collect()), np.int64)
        .reshape(-1, 2)
        .T
    )
    label_model = fit_label_model(_decode_vote_patterns(patterns), counts)
    if not len(patterns):
        return QualityModel(label_model, np.zeros(NUM_FEATURES), 0.0)

    sample_hashes = (
        labelled.select("text_hash")
        .distinct()
        .orderBy("text_hash")
        .limit(settings.training_rows)
    )
    sample = (
        docs.select(document_text())
        .filter(text_hash <= sample_hashes.agg(F.max("text_hash")).first()[0])
        .distinct()
    )
    examples = sample.repartition(get_task_slots(docs.sparkSession)).mapInArrow(
        partial(_build_training_examples, label_model),
        build_schema(features=VectorUDT(), posterior=DOUBLE),
    )
    # Encode each soft label as a positive and a negative row, weighted by their class probabilities.
    train_df = stage(examples).selectExpr(
        "features", "stack(2, 1D, posterior, 0D, 1 - posterior) AS (label, weight)"
    )
    estimator = LogisticRegression(
        weightCol="weight", regParam=settings.penalty, maxIter=settings.iterations
    )
    classifier = estimator.fit(train_df)
    return QualityModel(
        label_model, classifier.coefficients.toArray(), classifier.intercept
    )


def classify_quality(
    docs: DataFrame, model: QualityModel | None = None, threshold: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, ``quality_score`` and ``keep`` for each row, fitting a model on ``docs`` if none is given.

    The threshold is inclusive. Null, empty and wordless texts score 0, and long texts are not truncated. Every input
    row produces an output row, including duplicates and rows with a null id. Empty input returns no rows, and extra
    columns are ignored.
    """
    scored = docs.select(
        document_id(), (model or fit_quality(docs)).score().alias("quality_score")
    )
    return scored.withColumn("keep", col("quality_score") >= threshold)


def drop_low_quality(
    docs: DataFrame, model: QualityModel | None = None, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that ``classify_quality`` keeps, with all input columns. Only training needs a shuffle."""
    return docs.filter((model or fit_quality(docs)).score() >= threshold)


def _iter_text_signals(texts: pa.Array) -> Iterator[TextSignals]:
    for start, end in iter_slice_bounds(
        np.diff(to_flat_bytes(texts)[1]) + CHUNK_BYTES // MAX_TEXTS, CHUNK_BYTES
    ):
        yield TextSignals(texts.slice(start, end - start))


def _compute_vote_patterns(texts: pa.Array) -> pa.Array:
    """Return a bitmask for each text, with bit ``n`` set if labelling function ``n`` voted."""
    patterns = [
        (signals.votes() != 0) @ (1 << np.arange(len(LABELLING_FUNCTIONS)))
        for signals in _iter_text_signals(texts)
    ]
    return pa.array(np.concatenate([[], *patterns]).astype(np.int32))


def _decode_vote_patterns(patterns: np.ndarray) -> np.ndarray:
    return (patterns[:, None] >> np.arange(len(LABELLING_FUNCTIONS)) & 1) * [
        vote for vote, _ in LABELLING_FUNCTIONS.values()
    ]


def _score_texts(weights: np.ndarray, intercept: float, texts: pa.Array) -> pa.Array:
    scores = [np.zeros(0)]
    for signals in _iter_text_signals(texts):
        text_count, features = len(signals.words), signals.features()
        margins = sum(
            np.bincount(text_ids, weights.take(feature_ids) * values, text_count)
            for text_ids, feature_ids, values in features
        )
        scores.append(
            (1 + np.tanh((margins + intercept) / 2)) / 2 * (signals.words > 0)
        )
    return pa.array(np.concatenate(scores))


def _build_training_examples(
    labels: LabelModel, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield batches with each text's features, in the sparse ``VectorUDT`` storage format, and its posterior."""
    for signals in (
        signals for batch in batches for signals in _iter_text_signals(batch["text"])
    ):
        text_ids, feature_ids, values = map(np.concatenate, zip(*signals.features()))
        flat_indices, inverse = np.unique(
            text_ids * NUM_FEATURES + feature_ids, return_inverse=True
        )
        text_count = len(signals.words)
        offsets = sizes_to_offsets(
            np.bincount(flat_indices // NUM_FEATURES, minlength=text_count)
        )
        fields = {
            "type": np.zeros(text_count, np.int8),
            "size": np.full(text_count, NUM_FEATURES, np.int32),
            "indices": pa.ListArray.from_arrays(
                offsets, (flat_indices % NUM_FEATURES).astype(np.int32)
            ),
            "values": pa.ListArray.from_arrays(offsets, np.bincount(inverse, values)),
        }
        vectors = pa.StructArray.from_arrays(list(fields.values()), list(fields))
        yield pa.record_batch(
            {"features": vectors, "posterior": labels.posterior(signals.votes())}
        )
