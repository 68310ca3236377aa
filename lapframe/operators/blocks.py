"""Range-partition oversized ordered groups into consecutive blocks that separate tasks can sort.

A window sends each group to one task. Ordered operators instead partition by group *and* block, and exchange
the small amount of cross-block state separately. The boundaries come from a sample, as in any range
partitioning, and affect only how work is distributed: any choice of boundaries gives the same result.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    get,
    lit,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from lapframe.schemas import build_schema
from lapframe.session import get_rows_per_task, get_task_slots
from lapframe.workspace import materialize, create_small_dataframe

BLOCK_COL = "_block"

MAX_BOUNDARIES = 16_384
SAMPLES_PER_BLOCK = 32
BLOCKS_PER_TASK = 2


@dataclass(frozen=True)
class BlockBoundaries:
    """A table's block boundaries (``cuts``) and a predicate for whether they split a row's group (``is_split``).

    ``cuts`` is a single row holding a sorted array of at most ``MAX_BOUNDARIES`` sort keys, each made up of the
    group keys followed by the ordering values.
    """

    keys: Sequence[str]
    cuts: DataFrame
    cut_count: int
    is_split: Column

    def assign(
        self, rows: DataFrame, order: Sequence[Column | str], name: str = BLOCK_COL
    ) -> DataFrame:
        """Add each row's block id: the number of boundaries at or before its sort key, or 0 in an unsplit group.

        The binary search uses one projection per step, which keeps it within whole-stage codegen.
        """
        sort_key = _build_sort_key(self.keys, order).cast(
            self.cuts.schema[0].dataType.elementType
        )
        rows = rows.withColumns(
            {name: lit(0), "_position": when(self.is_split, sort_key)}
        )
        boundaries = self.cuts.scalar()
        block_id = col(name)
        for step in (1 << bit for bit in reversed(range(self.cut_count.bit_length()))):
            at_or_after_boundary = col("_position") >= get(
                boundaries, block_id + (step - 1)
            )
            rows = rows.withColumn(
                name, block_id + when(at_or_after_boundary, step).otherwise(0)
            )
        return rows.drop("_position")


def find_block_boundaries(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    rows_per_block: int | None = None,
    row_count: int | None = None,
) -> BlockBoundaries | None:
    """Sample boundaries for groups larger than ``rows_per_block`` (default: rows per task); return None if none are."""
    row_count = rows.count() if row_count is None else row_count
    rows_per_block = max(
        rows_per_block or get_rows_per_task(rows.sparkSession),
        row_count // MAX_BOUNDARIES + 1,
    )
    if row_count <= rows_per_block:
        return None

    stride = min(SAMPLES_PER_BLOCK, rows_per_block)
    group_hash = xxhash64(lit(0), *keys)
    sample = rows.select(*keys, _build_sort_key(keys, order).alias("_position")).sample(
        stride / rows_per_block, seed=0
    )
    ranked = sample.withColumn(
        "_rank", row_number().over(Window.partitionBy(*keys).orderBy("_position"))
    )
    boundary_rows = (
        ranked.filter(col("_rank") % stride == 0)
        .select("_position", group_hash)
        .take(MAX_BOUNDARIES)
    )
    if not boundary_rows:
        return None

    sort_keys, split_hashes = zip(*boundary_rows)
    schema = build_schema(
        cuts=ArrayType(sample.schema["_position"].dataType.toNullable())
    )
    boundaries_df = create_small_dataframe(
        rows.sparkSession, [([sort_key.asDict() for sort_key in sort_keys],)], schema
    )
    return BlockBoundaries(
        keys,
        materialize(boundaries_df.select(sort_array("cuts"))),
        len(boundary_rows),
        group_hash.isin(set(split_hashes)),
    )


def repartition_by_row_count(
    rows: DataFrame, keys: Sequence[str], row_count: int
) -> DataFrame:
    """Repartition about ``row_count`` rows by ``keys`` to bound task size before a window or aggregation on those keys.

    By default, Spark sizes tasks by compressed bytes, so highly compressible data gives each task millions of rows.
    """
    num_partitions = ceil(
        row_count / (BLOCKS_PER_TASK * get_rows_per_task(rows.sparkSession))
    )
    return (
        rows.repartition(num_partitions, *keys)
        if num_partitions > get_task_slots(rows.sparkSession)
        else rows
    )


def _build_sort_key(keys: Sequence[str], order: Sequence[Column | str]) -> Column:
    columns = [
        col(column) if isinstance(column, str) else column for column in (*keys, *order)
    ]
    return struct(*(column.alias(f"_{index}") for index, column in enumerate(columns)))
