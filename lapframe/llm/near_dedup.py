"""Near-duplicate document detection using ProbMinHash LSH, exact verification and connected components."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    sha2,
    struct,
    unhex,
)

from lapframe.llm.arrays import sizes_to_offsets
from lapframe.llm.components import map_to_components
from lapframe.llm.corpus import (
    KEY_TYPE,
    document_key,
    document_text,
    select_one_per_key,
    stage,
)
from lapframe.llm.probminhash import (
    Shingles,
    compute_band_keys,
    compute_signatures,
    word_shingles,
)
from lapframe.llm.shingle_measure import iter_shingle_chunks, build_shingle_measure
from lapframe.llm.similarity import find_shared_buckets, cluster_by_similarity
from lapframe.llm.words import split_words
from lapframe.operators.joins import lookup_join, semi_join


@dataclass(frozen=True)
class NearDedupSettings:
    """Similarity threshold and LSH banding. The defaults miss 1 in 17,000 pairs at the threshold."""

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    rows: int = 6

    def shingles(self, texts: pa.Array) -> Shingles:
        """Return the weighted word shingles of an array of texts."""
        return word_shingles(split_words(texts), self.shingle_words)


def flag_near_duplicates(
    docs: DataFrame, settings: NearDedupSettings = NearDedupSettings()
) -> DataFrame:
    """Cluster near duplicates and return ``doc_id``, ``class_id``, ``class_size``, ``kept`` and ``key`` for each row.

    Two documents match if their texts are equal, or if their frequency-weighted word shingles have a probability
    Jaccard similarity at or above the threshold. A cluster is a connected component of matches. Its ``class_id``
    is its smallest ``doc_id``, and that row is kept.

    Null texts are treated as empty. A text shorter than a shingle forms a single shingle, and a text without words
    matches only exact duplicates. A row with a null id is kept only if all ids in its cluster are null. At most one
    copy of a duplicated row is kept. Empty input returns no rows, and extra columns are ignored.
    """
    texts = docs.select(
        document_key(),
        unhex(sha2(document_text(), 256)).alias("digest"),
        document_text(),
    )
    sketches = texts.mapInArrow(
        partial(_compute_sketches, settings),
        f"key {KEY_TYPE}, digest binary, bands array<bigint>",
    )
    rows = stage(sketches.withColumn("row", monotonically_increasing_id()))

    # Collapse exact duplicates into one graph node before the search. Any of their row ids can serve as the node id.
    nodes = stage(
        rows.groupBy("digest").agg(
            F.min("row").alias("node"),
            count("*").alias("copies"),
            F.min(struct("key", "row")).alias("first"),
        )
    )
    node_sketches = rows.select(col("row").alias("node"), "bands").join(
        nodes, "node", "left_semi"
    )
    candidates = find_shared_buckets(stage(node_sketches))
    candidate_texts = lookup_join(
        texts,
        semi_join(nodes.select("digest", "node"), candidates, ["node"]),
        ["digest"],
        "inner",
    )
    components = cluster_by_similarity(
        candidates,
        candidate_texts,
        build_shingle_measure(settings.threshold, settings.shingles),
    )

    clustered_nodes = stage(map_to_components(nodes, "node", components))
    clusters = clustered_nodes.groupBy("node").agg(
        F.sum("copies").alias("class_size"), F.min("first").alias("first")
    )
    clustered_rows = lookup_join(
        rows.drop("bands"),
        lookup_join(clustered_nodes.select("digest", "node"), clusters, ["node"]),
        ["digest"],
    )
    return clustered_rows.select(
        "key.doc_id",
        col("first.key.doc_id").alias("class_id"),
        "class_size",
        (col("row") == col("first.row")).alias("kept"),
        "key",
    )


def drop_near_duplicates(
    docs: DataFrame, settings: NearDedupSettings = NearDedupSettings()
) -> DataFrame:
    """Return the row that ``flag_near_duplicates`` keeps from each cluster, with all input columns."""
    return select_one_per_key(
        docs, flag_near_duplicates(docs, settings).filter("kept").select("key")
    )


def _compute_sketches(
    settings: NearDedupSettings, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_shingle_chunks(batches, "text"):
        shingles = settings.shingles(chunk["text"])
        band_keys = compute_band_keys(
            compute_signatures(shingles, settings.bands * settings.rows), settings.bands
        )
        has_words = shingles.totals() > 0
        bands = pa.ListArray.from_arrays(
            sizes_to_offsets(has_words * settings.bands), band_keys[has_words].ravel()
        )
        yield chunk.drop_columns("text").append_column("bands", bands)
