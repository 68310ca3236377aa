"""Running totals and row numbers over groups of any size, including a whole table."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    isnull,
    lit,
    negative,
    row_number,
    struct,
)

from lapframe.operators.blocks import BLOCK_COL, find_block_boundaries
from lapframe.workspace import materialize

Order = Sequence[Column | str]
Amounts = Mapping[str, Column]


def asc_nulls_last_keys(name: str) -> list[Column]:
    """Return sort keys that order a column ascending, nulls last."""
    return [isnull(name), col(name)]


def desc_nulls_last_keys(name: str) -> list[Column]:
    """Return sort keys that order a numeric column descending, nulls last."""
    return [isnull(name), negative(name)]


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: Order,
    running_sums: Amounts,
    group_sums: Amounts | None = None,
) -> DataFrame:
    """Add sums within each row's group: ``running_sums`` over the preceding rows and ``group_sums`` over all rows.

    ``order`` is ascending with nulls first and must be unique within a group. Sums skip nulls and are 0 when
    there are no values. An oversized group is summed block by block, and each block is then offset by the
    totals of the others. ``df`` is read more than once, so materialize it if it is expensive to compute.
    """
    group_sums = group_sums or {}
    boundaries = find_block_boundaries(df, keys, order)
    if boundaries is None:
        return df.withColumns(_window_sums(keys, order, running_sums, group_sums))

    df_with_blocks = boundaries.assign(df, order)
    block_totals = (
        df_with_blocks.filter(boundaries.is_split)
        .groupBy(*keys, BLOCK_COL)
        .agg(
            *(
                F.sum(amount).alias(name)
                for name, amount in {**running_sums, **group_sums}.items()
            )
        )
    )
    cross_block_sums = _window_sums(
        keys, [BLOCK_COL], _to_column_refs(running_sums), _to_column_refs(group_sums)
    )
    # Only blocks adjacent to a boundary have offsets, so this table has at most two rows per boundary.
    offsets = materialize(
        block_totals.withColumns(cross_block_sums).select(struct("*").alias("_offset"))
    )

    offset = col("_offset")
    return (
        df_with_blocks.withColumns(
            _window_sums([*keys, BLOCK_COL], order, running_sums, group_sums)
        )
        .join(
            broadcast(offsets),
            [col(key).eqNullSafe(offset[key]) for key in (*keys, BLOCK_COL)],
            "left",
        )
        .withColumns(
            {name: col(name) + coalesce(offset[name], lit(0)) for name in running_sums}
        )
        .withColumns({name: coalesce(offset[name], name) for name in group_sums})
        .drop(BLOCK_COL, "_offset")
    )


def with_row_number(
    df: DataFrame, output_col: str, order: Order, keys: Sequence[str] = ()
) -> DataFrame:
    """Number the rows of each group, or of the whole table, from 1 without gaps."""
    return with_running_totals(df, keys, order, {output_col: lit(1)}).withColumn(
        output_col, col(output_col) + 1
    )


def top_n(df: DataFrame, n: int, output_col: str, order: Order) -> DataFrame:
    """Return the first ``n`` rows by ``order``, numbered from 1. Each task emits only its local top ``n``."""
    return (
        df.orderBy(*order)
        .limit(n)
        .withColumn(output_col, row_number().over(Window.orderBy(*order)))
    )


def _to_column_refs(amounts: Amounts) -> Amounts:
    return {name: col(name) for name in amounts}


def _window_sums(
    keys: Sequence[str], order: Order, running_sums: Amounts, group_sums: Amounts
) -> dict[str, Column]:
    window = Window.partitionBy(*keys).orderBy(*order)
    preceding_frame = window.rowsBetween(Window.unboundedPreceding, -1)
    full_frame = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return {
        name: coalesce(F.sum(amount).over(frame), lit(0))
        for amounts, frame in (
            (running_sums, preceding_frame),
            (group_sums, full_frame),
        )
        for name, amount in amounts.items()
    }
