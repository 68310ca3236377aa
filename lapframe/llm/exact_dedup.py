"""Exact deduplication against a persistent index of digests.

The index is a Parquet table bucketed and sorted by digest. Each batch is deduplicated by digest, repartitioned to
match the buckets and anti-joined against them, so neither the index nor the document text is shuffled.
"""

import hashlib
import uuid
from itertools import count, takewhile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    sha2,
    struct,
)

from lapframe.llm.corpus import (
    document_id,
    document_key,
    document_text,
    select_one_per_key,
    stage,
)
from lapframe.operators.joins import lookup_join
from lapframe.sources import files
from lapframe.workspace import new_scratch_path

DIGEST_COL = "text_sha256"

# Matches any run of ASCII whitespace other than a single space.
_IRREGULAR_WHITESPACE_PATTERN = r"\s(?:\s+|(?<!\x20))"


def text_digest() -> Column:
    """Return the hex SHA-256 of the text after collapsing each run of ASCII whitespace to one space."""
    return sha2(
        regexp_replace(document_text(), _IRREGULAR_WHITESPACE_PATTERN, " "), 256
    ).alias(DIGEST_COL)


class DigestIndex:
    """Persistent index at ``path`` mapping each text digest to the ``keep_id`` of the document that introduced it.

    Each append writes a new segment and then a commit record that references it. Only committed segments are read, so
    an interrupted append has no effect. The index supports one writer at a time and is registered in the session
    catalog as an external table. ``buckets`` is fixed by the first append and defaults to the session's number of
    shuffle partitions.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        self.spark, self.path = spark, path.rstrip("/")
        self._commits = list(
            takewhile(
                bool,
                (
                    files.read_json(spark, self._commit_path(version))
                    for version in count()
                ),
            )
        )
        requested_buckets = buckets or int(
            spark.conf.get("spark.sql.shuffle.partitions")
        )
        self.buckets = (
            self._commits[0]["buckets"] if self._commits else requested_buckets
        )

        location = files.qualified_path(spark, f"{self.path}/entries")
        self._table = f"digest_index_{hashlib.sha256(location.encode()).hexdigest()[:16]}_{self.buckets}"
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._table} ({DIGEST_COL} STRING, keep_id BIGINT, segment STRING) USING parquet "
            f"PARTITIONED BY (segment) CLUSTERED BY ({DIGEST_COL}) SORTED BY ({DIGEST_COL}) INTO {self.buckets} BUCKETS "
            "LOCATION {location}",
            location=location,
        )
        if self._commits:
            spark.catalog.recoverPartitions(self._table)

    def entries(self) -> DataFrame:
        """Return the committed rows: ``text_sha256``, ``keep_id`` and the ``segment`` that added them."""
        segments = [commit["segment"] for commit in self._commits]
        return self.spark.table(self._table).filter(col("segment").isin(segments))

    def unseen(self, digests: DataFrame) -> DataFrame:
        """Return the ``text_sha256`` values not yet indexed, each with its smallest ``doc_id`` as ``keep_id``."""
        min_ids = (
            digests.groupBy(DIGEST_COL)
            .agg(F.min("doc_id").alias("doc_id"))
            .repartition(self.buckets, DIGEST_COL)
        )
        # Without this second aggregation, Spark would push the anti-join below the repartition and shuffle the index.
        bucketed = min_ids.groupBy(DIGEST_COL).agg(F.min("doc_id").alias("keep_id"))
        return bucketed.join(self.entries().hint("merge"), DIGEST_COL, "left_anti")

    def with_entries(self, df: DataFrame) -> DataFrame:
        """Left join ``df``, which must be unique on ``text_sha256``, to the index. Only ``df`` is shuffled."""
        return df.repartition(self.buckets, DIGEST_COL).join(
            self.entries().hint("merge"), DIGEST_COL, "left"
        )

    def append(self, digests: DataFrame, name: str) -> str:
        """Append new digests and return their segment. If ``name`` is already committed, only return its segment."""
        for commit in self._commits:
            if commit["name"] == name:
                return commit["segment"]
        commit = {
            "name": name,
            "segment": f"s{uuid.uuid4().hex}",
            "buckets": self.buckets,
        }
        self.unseen(digests).withColumn(
            "segment", lit(commit["segment"])
        ).write.insertInto(self._table)
        files.write_json(self.spark, self._commit_path(len(self._commits)), commit)
        self._commits.append(commit)
        return commit["segment"]

    def _commit_path(self, version: int) -> str:
        return f"{self.path}/commits/{version:06}.json"


def flag_exact_duplicates(
    docs: DataFrame,
    index: DigestIndex | None = None,
    batch_id: str | None = None,
    num_steps: int = 2,
) -> DataFrame:
    """Add ``docs`` to the index and flag whether each row is kept.

    Returns ``doc_id``, ``keep_id``, ``group_size`` (number of equal texts in ``docs``), ``kept``, ``text_sha256`` and
    ``key``. A text from an earlier batch retains its ``keep_id``; otherwise the smallest ``doc_id`` is kept. Rows are
    appended in ``num_steps`` ascending id ranges. Rerunning with the same ``batch_id`` resumes after the last
    committed step and returns the same result. If ``index`` is omitted, a new one is created in the shared folder.

    Null texts are treated as empty. A row with a null id is kept only if no row with equal text has an id. Ties
    between duplicate rows are broken so that only one is ``kept``. Empty input returns no rows, and other columns are
    ignored.
    """
    spark = docs.sparkSession
    index = index or DigestIndex(spark, new_scratch_path(spark, "digests"))
    batch_id = batch_id or uuid.uuid4().hex
    row_id = monotonically_increasing_id().alias("row")
    digests = stage(docs.select(document_key(), document_id(), text_digest(), row_id))
    step_col = _id_range_bucket(digests, num_steps)
    segments = [
        index.append(digests.filter(step_col == step), f"{batch_id}/{step}")
        for step in range(num_steps)
    ]

    groups = digests.groupBy(DIGEST_COL).agg(
        F.count("*").alias("group_size"),
        F.min(struct("key", "row"))["row"].alias("first_row"),
    )
    is_kept = col("segment").isin(segments) & (col("row") == col("first_row"))
    joined = lookup_join(digests, index.with_entries(groups), [DIGEST_COL])
    return joined.select(
        "doc_id", "keep_id", "group_size", is_kept.alias("kept"), DIGEST_COL, "key"
    )


def drop_exact_duplicates(
    docs: DataFrame, index: DigestIndex | None = None, batch_id: str | None = None
) -> DataFrame:
    """Return the rows that ``flag_exact_duplicates`` marks as kept, preserving all columns."""
    return select_one_per_key(
        docs, flag_exact_duplicates(docs, index, batch_id).filter("kept").select("key")
    )


def _id_range_bucket(digests: DataFrame, num_ranges: int) -> Column:
    """Assign each row to one of ``num_ranges`` equal-width id ranges. Null ids go in the last range."""
    min_id, max_id = digests.agg(F.min("doc_id"), F.max("doc_id")).first()
    boundaries = (
        []
        if min_id is None
        else [
            min_id + (max_id - min_id) * i // num_ranges for i in range(1, num_ranges)
        ]
    )
    range_idx = sum(
        ((col("doc_id") > boundary).cast("int") for boundary in boundaries), lit(0)
    )
    return coalesce(range_idx, lit(num_ranges - 1))
