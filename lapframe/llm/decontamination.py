"""Find and drop documents that contain an exact or near-exact copy of a benchmark item.

The search only scans the corpus. The benchmark is broadcast in size-bounded blocks, with one scan per block, and each
task builds a small ``cgk`` index from the block.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    isnotnull,
    octet_length,
    sort_array,
)

from lapframe.llm.arrays import iter_text_chunks
from lapframe.llm.cgk import ItemIndex, MatchSettings, estimate_repetitions
from lapframe.llm.corpus import (
    KEY_TYPE,
    document_id,
    document_key,
    document_text,
    stage,
    exclude_keys,
)
from lapframe.llm.words import split_words
from lapframe.operators.joins import lookup_join
from lapframe.operators.running import with_running_totals

BLOCK_BYTES = 4 << 20
CHUNK_BYTES = 1 << 19

_LEAK_SCHEMA = f"key {KEY_TYPE}, item_id bigint, edits int"


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: MatchSettings = MatchSettings(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the document ``key``, ``item_id`` and minimum word ``edits`` for each item found in a document.

    ``benchmark`` has an integer ``item_id`` and a ``text``. Case, punctuation and whitespace are ignored. Every leak
    is verified by its exact edit distance; see ``MatchSettings`` for recall. Texts and items that are null or have no
    words never match. Null ids are preserved, and either table may be empty.
    """
    texts = docs.select(document_key(), document_text())
    leak_dfs = [texts.limit(0).selectExpr("key", "0L AS item_id", "0 AS edits")]
    for item_ids, item_texts in _iter_item_blocks(benchmark, block_bytes):
        if repetitions := estimate_repetitions(item_texts, settings):
            block = docs.sparkSession.sparkContext.broadcast((item_ids, item_texts))
            leak_dfs.append(
                stage(
                    texts.mapInArrow(
                        partial(_search_item_block, block, settings, repetitions),
                        _LEAK_SCHEMA,
                    )
                )
            )
            block.destroy()
    return (
        reduce(DataFrame.unionByName, leak_dfs)
        .groupBy("key", "item_id")
        .agg(F.min("edits").alias("edits"))
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Return each row's ``doc_id``, a ``contaminated`` flag, the sorted matching ``item_ids`` and their ``min_edits``.

    The output has one row per input row, including duplicates and rows with a null id. Other columns are ignored.
    """
    leaks_by_doc = find_leaks(docs, benchmark, settings).groupBy("key")
    summary = leaks_by_doc.agg(
        collect_list("item_id").alias("item_ids"), F.min("edits").alias("min_edits")
    )
    return lookup_join(
        docs.select(document_key(), document_id()), summary, ["key"]
    ).select(
        "doc_id",
        isnotnull("min_edits").alias("contaminated"),
        sort_array(coalesce("item_ids", array())).alias("item_ids"),
        "min_edits",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Drop the rows matched by ``find_leaks``, preserving all columns."""
    return exclude_keys(docs, find_leaks(docs, benchmark, settings))


def _iter_item_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[tuple[tuple[int | None, ...], tuple[str, ...]]]:
    """Yield the item ids and texts one block at a time. A block exceeds ``block_bytes`` by at most one item."""
    items = (
        benchmark.select(col("item_id").cast("bigint"), "text")
        .filter(col("text") != "")
        .distinct()
    )
    # The longest item in a block determines the CGK walk length, so group items of similar size.
    size = octet_length("text")
    running_totals = with_running_totals(
        items, [], [size, "text", "item_id"], {"passed": size}
    )
    blocks = stage(
        running_totals.selectExpr(
            "item_id", "text", f"passed DIV {block_bytes} AS block"
        )
    )
    for (block_id,) in sorted(blocks.select("block").distinct().collect()):
        yield tuple(
            zip(
                *blocks.filter(col("block") == block_id)
                .select("item_id", "text")
                .collect()
            )
        )


def _search_item_block(
    block: Broadcast,
    settings: MatchSettings,
    repetitions: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    item_ids, item_texts = block.value
    index = ItemIndex(item_texts, settings, repetitions)
    for chunk in iter_text_chunks(batches, CHUNK_BYTES):
        if matches := index.search(split_words(chunk["text"])):
            yield pa.record_batch(
                {
                    "key": chunk["key"].take([text_idx for text_idx, _ in matches]),
                    "item_id": pa.array(
                        [item_ids[item_idx] for _, item_idx in matches], pa.int64()
                    ),
                    "edits": pa.array(matches.values(), pa.int32()),
                }
            )
