"""Remove long substrings that also occur in an earlier document, using a distributed suffix sort.

Sampled splitters range-partition the suffixes into buckets of roughly equal size, which are sorted independently
(see ``suffixes``). Ties are broken by document, so even a single heavily repeated string is spread across as many
buckets as needed. Each splitter is the last suffix of the preceding bucket, so copying it into the next bucket is
enough to detect duplicates across the boundary.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import count
from math import ceil

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    expr,
    length,
    lit,
    pmod,
    substring,
    when,
    xxhash64,
)

from lapframe.llm.arrays import iter_slice_bounds, to_flat_bytes, iter_text_chunks
from lapframe.llm.corpus import document_id, document_text, stage
from lapframe.llm.suffixes import (
    LEAD,
    SLAB_BYTES,
    Pieces,
    split_into_pieces,
    range_partition,
    find_repeats,
    window_keys,
)
from lapframe.operators.joins import lookup_join
from lapframe.operators.running import with_running_totals
from lapframe.session import setting, get_task_slots

MAX_WINDOW = 1_024
MAX_FAN_OUT = 4_096
CHUNK_BYTES = 1 << 20
SAMPLES_PER_BUCKET = 32
BUCKETS_PER_PARTITIONING_TASK = 8

# Suffixes with a frequent prefix may be shuffled as individual windows, so shrink their buckets by this weight.
FREQUENT_PREFIX_SAMPLES = 3
FREQUENT_PREFIX_WEIGHT = 8

_BLOCK_SCHEMA = "bucket bigint, places binary, bytes binary"

# The default Arrow batch is 10,000 full texts, which both the executor and its Python worker hold off-heap.
_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


@dataclass(frozen=True)
class SubstringSettings:
    """The minimum duplicate length in bytes (``window``) and two partitioning settings that do not affect results.

    A bucket holds about ``bucket_windows`` suffixes. A task writes to at most ``fan_out`` ranges, so a corpus with
    more buckets is partitioned in multiple rounds, and no task or broadcast ever holds all splitters.
    """

    window: int = 50
    bucket_windows: int = 4 << 20
    fan_out: int = MAX_FAN_OUT

    def __post_init__(self) -> None:
        if not (LEAD <= self.window <= MAX_WINDOW and 2 <= self.fan_out <= MAX_FAN_OUT):
            raise ValueError(
                f"window must be {LEAD} to {MAX_WINDOW}, and fan_out 2 to {MAX_FAN_OUT}"
            )


def dedup_substrings(
    docs: DataFrame, settings: SubstringSettings = SubstringSettings()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_bytes``, ``removed`` spans (``start``, ``end``) and remaining ``kept`` bytes.

    Texts are encoded as UTF-8. A byte is removed if it lies in a window that also occurs in the original text of a
    document with a smaller ``doc_id``. Spans are maximal, end-exclusive byte ranges and may split a character.

    Null texts are treated as empty, and texts shorter than a window are unchanged. Null ids sort last. Rows with the
    same id, including null, are not deduplicated against each other, and each produces an output row. Empty input
    returns no rows, and other columns are ignored.
    """
    rank = coalesce(document_id(), lit((1 << 63) - 1)).alias("rank")
    texts = docs.select(
        document_id(), rank, document_text().cast("binary").alias("text")
    )
    rank_stats = texts.groupBy("rank").agg(
        F.count("*").alias("rows"), F.sum(length("text")).alias("bytes")
    )
    max_rows_per_id, total_bytes = (
        value or 0 for value in rank_stats.agg(F.max("rows"), F.sum("bytes")).first()
    )
    # The text hash is only needed to distinguish rows with the same id. A constant adds no shuffle cost.
    texts = texts.withColumn(
        "variant", xxhash64("text") if max_rows_per_id > 1 else lit(0).cast("bigint")
    )
    distinct_texts = (
        texts.drop("doc_id").distinct() if max_rows_per_id > 1 else texts.drop("doc_id")
    )

    bucket_windows = min(
        settings.bucket_windows, total_bytes // get_task_slots(docs.sparkSession)
    )
    splitters = stage(
        _choose_splitters(distinct_texts, bucket_windows, settings.window)
    )
    blocks = _partition_into_buckets(distinct_texts, splitters, settings).unionByName(
        splitters.drop("key")
    )
    repeats = blocks.groupBy("bucket").applyInArrow(
        lambda bucket: _find_bucket_repeats(bucket, settings.window),
        "rank bigint, variant bigint, span bigint",
    )
    with setting(docs.sparkSession, _ARROW_BATCH_BYTES, str(CHUNK_BYTES)):
        repeats = stage(repeats)
    spans = repeats.groupBy("rank", "variant").agg(collect_list("span").alias("spans"))
    schema = "doc_id bigint, n_bytes bigint, removed array<struct<start: bigint, end: bigint>>, kept binary"
    return (
        lookup_join(texts, spans, ["rank", "variant"])
        .select("doc_id", "text", "spans")
        .mapInArrow(_remove_duplicate_spans, schema)
    )


def _choose_splitters(texts: DataFrame, bucket_windows: int, window: int) -> DataFrame:
    """Return a splitter for each ``bucket`` except the first: the preceding suffix's sort ``key`` and packed block."""
    stride = max(bucket_windows // SAMPLES_PER_BUCKET, 1)
    sampled_windows = (
        texts.selectExpr(
            "*",
            f"pmod(xxhash64(rank, variant), {stride}) AS first",
            f"length(text) - {window} AS last",
        )
        .filter("first <= last")
        .selectExpr("*", f"explode(sequence(first, last, {stride})) AS start")
        .selectExpr(
            "rank",
            "variant",
            "start",
            f"substr(text, int(start) + 1, {window}) AS text",
        )
    )
    sample = stage(
        sampled_windows.mapInArrow(
            partial(_compute_sample_keys, window),
            "key binary, places binary, bytes binary",
        )
    )
    sample = sample.withColumn("lead", substring("key", 1, LEAD))
    weight = when(
        F.count("*") >= FREQUENT_PREFIX_SAMPLES, FREQUENT_PREFIX_WEIGHT
    ).otherwise(1)
    weighted_sample = stage(
        lookup_join(
            sample, sample.groupBy("lead").agg(weight.alias("weight")), ["lead"]
        )
    )
    return (
        with_running_totals(
            weighted_sample, [], ["key", "places"], {"passed": col("weight")}
        )
        .withColumn("bucket", expr(f"(passed + weight) DIV {SAMPLES_PER_BUCKET}"))
        .filter(f"bucket > passed DIV {SAMPLES_PER_BUCKET}")
        .select("bucket", "key", "places", "bytes")
    )


def _partition_into_buckets(
    texts: DataFrame, splitters: DataFrame, settings: SubstringSettings
) -> DataFrame:
    """Range-partition all suffixes into packed blocks.

    After each round, a block's ``bucket`` is the first in the range of ``stride`` buckets its suffixes may belong to.
    """
    bucket_count = splitters.count() + 1
    round_count = next(n for n in count(1) if settings.fan_out**n >= bucket_count)
    fan_out = next(n for n in count(1) if n**round_count >= bucket_count)
    stride = fan_out ** (round_count - 1)
    splitter_keys = sorted(
        bytes(row.key)
        for row in splitters.filter(col("bucket") % stride == 0).select("key").collect()
    )
    blocks = texts.mapInArrow(
        partial(_partition_texts, splitter_keys, stride, settings.window), _BLOCK_SCHEMA
    )
    while stride > 1:
        blocks = _repartition_blocks(
            blocks, splitters, stride, stride // fan_out, settings.window
        )
        stride //= fan_out
    return blocks


def _repartition_blocks(
    blocks: DataFrame,
    splitters: DataFrame,
    parent_stride: int,
    stride: int,
    window: int,
) -> DataFrame:
    """Subdivide each range of ``parent_stride`` buckets, salting it into slices that each get its splitters."""
    slice_count = ceil(parent_stride / BUCKETS_PER_PARTITIONING_TASK)
    inner_splitters = splitters.filter(
        f"bucket % {stride} = 0 AND bucket % {parent_stride} > 0"
    ).selectExpr(
        f"bucket - bucket % {parent_stride} AS bucket",
        f"explode(sequence(0L, {slice_count - 1}L)) AS slice",
        "key",
    )
    salted_blocks = blocks.withColumn(
        "slice", pmod(xxhash64("places"), lit(slice_count))
    )

    def partition_slice(slice_blocks: pa.Table, slice_splitters: pa.Table) -> pa.Table:
        first_bucket = slice_blocks["bucket"][0].as_py() if len(slice_blocks) else 0
        block_batches = range_partition(
            _iter_piece_chunks(_unpack_blocks(slice_blocks, window)),
            sorted(slice_splitters["key"].to_pylist()),
        )
        return pa.table(
            _to_record_batch(
                [block for blocks in block_batches for block in blocks],
                first_bucket,
                stride,
            )
        )

    return (
        salted_blocks.groupBy("bucket", "slice")
        .cogroup(inner_splitters.groupBy("bucket", "slice"))
        .applyInArrow(partition_slice, _BLOCK_SCHEMA)
    )


def _split_chunk(chunk: pa.RecordBatch, window: int) -> Iterator[Pieces]:
    return split_into_pieces(
        *to_flat_bytes(chunk["text"]),
        chunk["rank"].to_numpy(),
        chunk["variant"].to_numpy(),
        window,
    )


def _compute_sample_keys(
    window: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    compressor = zstandard.ZstdCompressor()
    for chunk in iter_text_chunks(batches, CHUNK_BYTES):
        pieces = Pieces.joined(list(_split_chunk(chunk, window)))
        pieces.places["anchor"] += chunk["start"].to_numpy()
        keys = window_keys(pieces)[2]
        places, data = zip(
            *(
                pieces.take(np.array([index])).pack(compressor)
                for index in range(len(pieces))
            )
        )
        yield pa.record_batch(
            {
                "key": keys.view(f"V{keys.itemsize}").tolist(),
                "places": places,
                "bytes": data,
            }
        )


def _partition_texts(
    splitters: Sequence[bytes],
    stride: int,
    window: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    piece_chunks = (
        pieces
        for chunk in iter_text_chunks(batches, CHUNK_BYTES)
        for pieces in _split_chunk(chunk, window)
    )
    for blocks in range_partition(piece_chunks, splitters):
        for start, end in iter_slice_bounds(
            np.array([len(data) for _, _, data in blocks]), CHUNK_BYTES
        ):
            yield _to_record_batch(blocks[start:end], 0, stride)
        blocks.clear()


def _to_record_batch(
    blocks: Sequence[tuple[int, bytes, bytes]], first_bucket: int, stride: int
) -> pa.RecordBatch:
    rows = [
        {"bucket": first_bucket + range_id * stride, "places": places, "bytes": data}
        for range_id, places, data in blocks
    ]
    schema = pa.schema(
        {"bucket": pa.int64(), "places": pa.binary(), "bytes": pa.binary()}
    )
    return pa.RecordBatch.from_pylist(rows, schema)


def _unpack_blocks(blocks: pa.Table, window: int) -> Iterator[Pieces]:
    for places, data in zip(blocks["places"], blocks["bytes"]):
        yield Pieces.unpack(places.as_py(), data.as_py(), window)


def _iter_piece_chunks(chunks: Iterable[Pieces]) -> Iterator[Pieces]:
    """Yield the pieces in chunks that stay small even if every piece is split into individual windows."""
    for chunk in chunks:
        yield from map(
            chunk.take,
            np.array_split(
                np.arange(len(chunk)), ceil(len(chunk) * chunk.window / SLAB_BYTES)
            ),
        )


def _find_bucket_repeats(blocks: pa.Table, window: int) -> pa.Table:
    """Find one bucket's duplicate spans. A ``span`` packs its start in the high 32 bits and its end in the low 32."""
    repeats = find_repeats(Pieces.joined(list(_unpack_blocks(blocks, window))))
    anchors = repeats["anchor"].astype(np.int64)
    spans = (anchors - repeats["before"]) << 32 | (anchors + repeats["after"])
    return pa.table(
        {
            "rank": repeats["rank"].copy(),
            "variant": repeats["variant"].copy(),
            "span": spans,
        }
    )


def _remove_duplicate_spans(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    span_type = pa.struct({"start": pa.int64(), "end": pa.int64()})
    for chunk in iter_text_chunks(batches, CHUNK_BYTES):
        texts = chunk["text"].to_pylist()
        removed_spans = [
            _merge_spans(spans.values.to_numpy()) if spans.is_valid else []
            for spans in chunk["spans"]
        ]
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_bytes": pa.array(map(len, texts), pa.int64()),
                "removed": pa.array(removed_spans, pa.list_(span_type)),
                "kept": pa.array(
                    map(_remove_byte_ranges, texts, removed_spans), pa.binary()
                ),
            }
        )


def _merge_spans(spans: np.ndarray) -> list[tuple[int, int]]:
    sorted_spans = np.sort(spans)
    starts = sorted_spans >> 32
    ends = np.maximum.accumulate(sorted_spans & 0xFFFFFFFF)
    has_gap = starts[1:] > ends[:-1]
    return list(
        zip(
            starts[np.append(True, has_gap)].tolist(),
            ends[np.append(has_gap, True)].tolist(),
        )
    )


def _remove_byte_ranges(text: bytes, runs: Sequence[tuple[int, int]]) -> bytes:
    bounds = [0, *(offset for span in runs for offset in span), len(text)]
    return b"".join(text[start:end] for start, end in zip(bounds[::2], bounds[1::2]))
