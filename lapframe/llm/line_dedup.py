"""Remove exact and near-duplicate lines across a corpus.

MinHash signatures are computed over the character shingles of each distinct line. Lines that share an LSH band are
verified by exact Jaccard similarity and clustered with union-find. Each component keeps its first line in the corpus.
Only DataFrame operations are used, so executors start no Python workers.
"""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    get,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from lapframe.llm.components import map_to_components
from lapframe.llm.corpus import (
    force_eval_before_explode,
    document_key,
    document_text,
    stage,
    join_texts_with_results,
)
from lapframe.llm.line_hashing import LineHashing
from lapframe.llm.similarity import find_shared_buckets, cluster_by_similarity
from lapframe.operators.joins import lookup_join
from lapframe.session import setting

TRIM_CHARS = " \t\r"


def dedup_lines(docs: DataFrame, hashing: LineHashing = LineHashing()) -> DataFrame:
    """Deduplicate lines, returning each row's ``doc_id``, ``n_lines``, zero-based ``removed_lines`` and new ``text``.

    Lines are split on line feeds and compared after trimming spaces, tabs and carriage returns. Two lines match if the
    similarity of their character shingle sets meets the threshold; lines shorter than a shingle must match exactly.
    Each cluster of matching lines keeps the first occurrence in the document with the smallest ``doc_id``.

    Blank lines are always kept. A null text counts as one blank line. Null ids sort last, and duplicate rows count as
    one document and all get the same result. Empty input returns no rows, and other columns are ignored.
    """
    advisory_partition_size = docs.sparkSession.conf.get(
        "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    )
    with (
        # Let AQE use a shuffled hash join instead of a sort-merge join when one side's partitions are small enough.
        setting(
            docs.sparkSession,
            "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold",
            advisory_partition_size,
        ),
        # Intermediate tables are mostly hashes, for which Parquet would build dictionaries only to discard them.
        setting(docs.sparkSession, "parquet.enable.dictionary", "false"),
    ):
        # The collect_set aggregation sorts lines by document, which is much faster with a high-cardinality first column.
        by_document = _find_duplicate_lines(docs, hashing).groupBy(
            "key.text_hash", "key"
        )
        removed_lines = stage(
            by_document.agg(collect_set("number").alias("removed")).select(
                "key", "removed"
            )
        )
    lines = split("text", "\n")
    remaining_lines = transform(
        array_except(sequence(lit(0), size("lines") - 1), "removed"),
        lambda line_idx: get("lines", line_idx),
    )
    return (
        join_texts_with_results(docs, removed_lines)
        .withColumn("lines", lines)
        .select(
            "doc_id",
            size("lines").alias("n_lines"),
            sort_array(coalesce("removed", array())).alias("removed_lines"),
            when(isnull("removed"), col("text"))
            .otherwise(array_join(remaining_lines, "\n"))
            .alias("text"),
        )
    )


def _find_duplicate_lines(docs: DataFrame, hashing: LineHashing) -> DataFrame:
    """Return the document ``key`` and line ``number`` of every line that is not the first in its component."""
    lines = _explode_lines(docs)
    sketches = stage(
        hashing.sketches(lines).withColumn("node", monotonically_increasing_id())
    )
    bucket_members = find_shared_buckets(sketches)

    # Rescan for lines that have an exact duplicate or are near-duplicate candidates. Keep text only for the candidates.
    candidates = bucket_members.select(
        "node", lit(True).alias("is_candidate")
    ).distinct()
    possible_duplicates = lookup_join(
        sketches.drop("bands"), candidates, ["node"]
    ).filter("copies > 1 OR is_candidate")
    occurrences = lookup_join(
        lines, stage(possible_duplicates.drop("copies")), ["digest"], "inner"
    )
    occurrences = stage(
        occurrences.selectExpr(
            "node",
            "struct(key, number) AS place",
            "if(is_candidate, text, NULL) AS text",
        )
    )
    components = cluster_by_similarity(
        bucket_members, occurrences.filter(isnotnull("text")), hashing.measure()
    )

    positions = stage(map_to_components(occurrences.drop("text"), "node", components))
    first_positions = positions.groupBy("node").agg(F.min("place").alias("first"))
    return (
        lookup_join(positions, first_positions, ["node"])
        .filter(col("place") != col("first"))
        .select("place.*")
    )


def _explode_lines(docs: DataFrame) -> DataFrame:
    """Return one row per non-blank line, with a 128-bit ``digest`` of its trimmed ``text``."""
    exploded = docs.select(document_key(), document_text()).select(
        "key",
        posexplode(force_eval_before_explode(["key"], split("text", "\n"))).alias(
            "number", "line"
        ),
    )
    # Trimming a set of characters scans the whole line, so only trim lines that need it.
    line = col("line")
    needs_trim = reduce(
        or_, (line.startswith(char) | line.endswith(char) for char in TRIM_CHARS)
    )
    text = when(needs_trim, btrim(line, lit(TRIM_CHARS))).otherwise(line)
    trimmed = exploded.select("key", "number", text.alias("text"))
    digest = struct(
        *(xxhash64(lit(half), "text").alias(half) for half in ("high", "low"))
    )
    return trimmed.filter(col("text") != "").withColumn("digest", digest)
