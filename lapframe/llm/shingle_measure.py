"""Build a ``SimilarityMeasure`` from any NumPy-based function that extracts shingles from a text column."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa

from lapframe.llm.arrays import iter_slice_bounds, to_flat_bytes
from lapframe.llm.probminhash import MAX_TEXTS, Shingles, probability_jaccard
from lapframe.llm.similarity import SimilarityMeasure

CHUNK_BYTES = 1 << 19


def build_shingle_measure(
    threshold: float, extract_shingles: Callable[[pa.Array], Shingles]
) -> SimilarityMeasure:
    """Build a probability Jaccard measure, which equals standard Jaccard when shingle weights are uniform."""

    def compute_similarity(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_shingle_chunks(batches, "left_text", "right_text"):
            similarity = probability_jaccard(
                extract_shingles(chunk["left_text"]),
                extract_shingles(chunk["right_text"]),
            )
            yield chunk.select(["left", "right"]).append_column(
                "similarity", pa.array(similarity)
            )

    def explode_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_shingle_chunks(batches, "text"):
            shingles = extract_shingles(chunk["text"])
            id_columns = {
                name: chunk[name].take(shingles.texts) for name in ("node", "component")
            }
            normalized_weights = shingles.weights / shingles.totals()[shingles.texts]
            yield pa.record_batch(
                {
                    **id_columns,
                    "shingle": shingles.hashes.view(np.int64),
                    "share": normalized_weights,
                }
            )

    return SimilarityMeasure(
        threshold,
        lambda pairs: pairs.mapInArrow(
            compute_similarity, "left bigint, right bigint, similarity double"
        ),
        lambda texts: texts.mapInArrow(
            explode_shingles,
            "node bigint, component bigint, shingle bigint, share double",
        ),
    )


def iter_shingle_chunks(
    batches: Iterable[pa.RecordBatch], *columns: str
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices bounded by the byte size of ``columns`` and the row limit of one ``Shingles`` instance."""
    for batch in batches:
        row_sizes = (
            sum(np.diff(to_flat_bytes(batch[column])[1]) for column in columns)
            + CHUNK_BYTES // MAX_TEXTS
        )
        for start, end in iter_slice_bounds(row_sizes, CHUNK_BYTES):
            yield batch.slice(start, end - start)
