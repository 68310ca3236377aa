"""Size-limited sharding with extendible hashing, implemented with DataFrame operations only.

Every document has a deterministic hash. A bucket holds all hashes with a given prefix, and a bucket that exceeds the
byte limit splits on the next bit. Adding documents therefore splits only oversized shards and leaves the rest in place.

A prefix is encoded as an integer with a leading 1 bit: the root is 1, and bucket ``b`` splits into ``2b`` and
``2b + 1``. The directory is a lookup table that maps prefixes of 10, 20, ... bits, called cells, to their bucket.
Only oversized cells are expanded to the next level, so one deep bucket does not double the whole directory.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    concat,
    concat_ws,
    count,
    explode,
    floor,
    greatest,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    shiftright,
    shiftrightunsigned,
    struct,
    substring,
    when,
    xxhash64,
)

from lapframe.llm.corpus import document_key, document_text, stage
from lapframe.operators.joins import lookup_join, semi_join
from lapframe.operators.running import with_row_number

DEFAULT_SHARD_BYTES = 64 << 20

HASH_BITS = 60
LEVEL_BITS = 10
MAX_BROADCAST_CELLS = 1 << 21


@dataclass(frozen=True)
class ShardDirectory:
    """Maps the ``cells`` of all ``levels`` to their ``bucket`` and, for overflowing buckets, ``rows_per_page``."""

    cells: DataFrame
    cell_count: int
    levels: int
    overflows: bool


def build_directory(
    docs: DataFrame, max_bytes: int = DEFAULT_SHARD_BYTES
) -> ShardDirectory:
    """Split buckets until each holds at most ``max_bytes`` of UTF-8 text or a single hash. Scans the input once."""
    if max_bytes < 1:
        raise ValueError("max_bytes must be positive")
    pending = stage(
        docs.select(
            _hash_address(), octet_length(document_text()).cast("bigint").alias("size")
        )
    )
    levels, cell_count, has_overflow = [], 0, False
    while True:
        pending = pending.withColumn("cell", _cell_at_level(len(levels)))
        cells = stage(_split_level(pending, max_bytes))
        total_count, assigned_count, overflow_count = cells.agg(
            count("*"), count("bucket"), count("rows_per_page")
        ).first()
        levels.append(cells.filter(isnotnull("bucket")))
        cell_count = cell_count + assigned_count
        has_overflow = has_overflow or overflow_count > 0
        if assigned_count == total_count:
            return ShardDirectory(
                reduce(DataFrame.unionByName, levels),
                cell_count,
                len(levels),
                has_overflow,
            )
        pending = stage(semi_join(pending, cells.filter(isnull("bucket")), ["cell"]))


def assign_shards(docs: DataFrame, max_bytes: int = DEFAULT_SHARD_BYTES) -> DataFrame:
    """Return ``docs`` with a ``shard`` name column: ``h`` followed by the bits of the bucket's hash prefix.

    Every shard holds at most ``max_bytes`` of text, except that a single oversized document gets its own shard.
    Duplicate rows share a hash and cannot be split by prefix; if their total size exceeds the limit, they are assigned
    to numbered overflow pages such as ``h0110-2``. Null text counts as zero bytes, a null id is hashed like any other,
    and empty input returns no rows. An existing ``shard`` column is replaced.
    """
    directory = build_directory(docs, max_bytes)
    cells = (
        broadcast(directory.cells)
        if directory.cell_count <= MAX_BROADCAST_CELLS
        else directory.cells
    )
    doc_cells = docs.select(struct("*").alias("row"), _hash_address()).select(
        "row",
        explode(array(*map(_cell_at_level, range(directory.levels)))).alias("cell"),
    )
    shard_name = concat(lit("h"), substring(F.bin("bucket"), 2, HASH_BITS))
    sharded = lookup_join(doc_cells, cells, ["cell"], "inner").withColumn(
        "shard", shard_name
    )
    if directory.overflows:
        is_single_page = isnull("rows_per_page")
        sharded = (
            sharded.filter(is_single_page)
            .select("row", "shard")
            .unionByName(_assign_overflow_pages(sharded.filter(~is_single_page)))
        )
    return sharded.select(
        col("row").withField("shard", col("shard")).alias("row")
    ).select("row.*")


def write_shards(
    docs: DataFrame, path: str, max_bytes: int = DEFAULT_SHARD_BYTES
) -> DataFrame:
    """Write one Parquet file per shard to the new directory ``path`` and return the data read back from it."""
    sharded = assign_shards(docs, max_bytes)
    sharded.repartition("shard").write.partitionBy("shard").parquet(path)
    return docs.sparkSession.read.schema(sharded.schema).parquet(path)


def _hash_address() -> Column:
    hashed = shiftrightunsigned(xxhash64(document_key()), 64 - HASH_BITS)
    return hashed.bitwiseOR(1 << HASH_BITS).alias("address")


def _cell_at_level(level: int) -> Column:
    return shiftright("address", HASH_BITS - LEVEL_BITS * (level + 1))


def _split_level(pending: DataFrame, max_bytes: int) -> DataFrame:
    """Map each cell to its shortest prefix that needs no split, or to null if the cell itself must be split.

    Each window partition contains at most 1,024 cells.
    """
    cell_stats = pending.groupBy("cell").agg(
        F.sum("size").alias("size"),
        F.max("size").alias("largest"),
        F.min("address").alias("low"),
        F.max("address").alias("high"),
    )
    prefixes = array(*(shiftright("cell", bits) for bits in range(LEVEL_BITS + 1)))
    bucket_window = Window.partitionBy("bucket")
    bucket_stats = cell_stats.withColumn("bucket", explode(prefixes)).select(
        "cell",
        "bucket",
        F.sum("size").over(bucket_window).alias("size"),
        F.max("largest").over(bucket_window).alias("largest"),
        (F.min("low").over(bucket_window) == F.max("high").over(bucket_window)).alias(
            "one_hash"
        ),
    )
    size = col("size")
    max_doc_size = col("largest")
    rows_per_page = when(
        (size > max_bytes) & (size > max_doc_size),
        greatest(floor(max_bytes / max_doc_size), lit(1)),
    )
    assignment = when(
        (size <= max_bytes) | col("one_hash"),
        struct("bucket", rows_per_page.alias("rows_per_page")),
    )
    return (
        bucket_stats.groupBy("cell")
        .agg(F.min(assignment).alias("settled"))
        .select("cell", "settled.*")
    )


def _assign_overflow_pages(overflow_rows: DataFrame) -> DataFrame:
    rows_with_id = stage(
        overflow_rows.withColumn("copy", monotonically_increasing_id())
    )
    page = floor((col("rank") - 1) / col("rows_per_page"))
    return with_row_number(rows_with_id, "rank", ["copy"], ["bucket"]).select(
        "row", concat_ws("-", "shard", page).alias("shard")
    )
