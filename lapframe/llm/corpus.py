"""Shared helpers for identifying, ordering and selecting the rows of a document table.

A document table has an integer ``doc_id``, a ``text`` and any other columns. Both may be null or non-unique, so a
document is identified by a composite *key* built from the two. Keys sort by ``doc_id`` with nulls last, then by a
hash of the text. Rows with the same key are *duplicate rows*.

Operators work on narrow key tables. The caller's other columns are always packed into a single struct, so their
names cannot collide with intermediate columns.
"""

from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    min_by,
    struct,
    to_json,
    when,
    xxhash64,
)

from lapframe.operators.joins import lookup_join, anti_join
from lapframe.session import setting
from lapframe.workspace import materialize_table

KEY_TYPE = "struct<no_id: boolean, doc_id: bigint, text_hash: bigint>"


def document_id() -> Column:
    """Return ``doc_id`` cast to a 64-bit integer."""
    return col("doc_id").cast("bigint").alias("doc_id")


def document_text() -> Column:
    """Return ``text`` with nulls replaced by the empty string."""
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def document_key() -> Column:
    """Return the composite ``key`` used to identify and sort documents."""
    text_hash = xxhash64(document_text()).alias("text_hash")
    return (
        struct(isnull("doc_id").alias("no_id"), document_id(), text_hash)
        .cast(KEY_TYPE)
        .alias("key")
    )


def select_one_per_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one row of ``docs`` for each ``key`` in ``keys``, breaking ties deterministically by row content."""
    tiebreak_cols = [
        col("row")[name] for name in docs.columns if name.lower() != "text"
    ]
    deduplicated = (
        _to_keyed_rows(docs)
        .groupBy("key")
        .agg(min_by("row", to_json(struct(*tiebreak_cols))).alias("row"))
    )
    return deduplicated.join(keys, "key", "left_semi").select("row.*")


def exclude_keys(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``key`` is not in ``keys``."""
    return anti_join(_to_keyed_rows(docs), keys, ["key"]).select("row.*")


def join_texts_with_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left join each row's ``doc_id`` and ``text`` to ``results`` on the document key."""
    return lookup_join(
        docs.select(document_key(), document_id(), document_text()), results, ["key"]
    ).drop("key")


def force_eval_before_explode(columns: Sequence[Column | str], array: Column) -> Column:
    """Return ``array`` unchanged, forcing the expensive ``columns`` to be evaluated before it is exploded.

    Spark's generated code evaluates a column at its first use. That is inside the explode loop, once per element,
    unless the exploded expression also references it. An always-true condition adds that reference.
    """
    return when(F.hash(*columns).bitwiseOR(1) != 0, array)


def unchecked_arithmetic(rows: DataFrame) -> AbstractContextManager[None]:
    """Temporarily disable ANSI mode so integers wrap on overflow. Expressions keep the mode they were analysed in."""
    return setting(rows.sparkSession, "spark.sql.ansi.enabled", "false")


def stage(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to the shared folder and free upstream shuffle files so they do not accumulate across steps."""
    return materialize_table(rows, free_shuffles=True)


def _to_keyed_rows(docs: DataFrame) -> DataFrame:
    return docs.select(document_key(), struct("*").alias("row"))
