"""Skew-tolerant lookup joins and latest-record deduplication."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, max_by, struct, xxhash64
from pyspark.sql.types import (
    BooleanType,
    DateType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)

_KEY_DIGEST_COL = "_key_digest"
_FIXED_WIDTH_TYPES = (
    NumericType,
    BooleanType,
    DateType,
    TimestampType,
    TimestampNTZType,
)


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which must have at most one row per key.

    Spark broadcasts the lookup table if it is small enough, and otherwise shuffles both sides. Adaptive query
    execution then splits skewed partitions, but only if neither shuffle is shared with an adjacent aggregation
    or join. Prepending an internal hash column to the join keys prevents that sharing, and lets the sort-merge
    join compare one number instead of long strings.

    Keys of different types match as in any join: both sides are cast to their common type before hashing.
    """
    digest = xxhash64(*_cast_keys_to_common_types(df, lookup_df, keys))
    df = df.withColumn(_KEY_DIGEST_COL, digest)
    lookup_df = lookup_df.withColumn(_KEY_DIGEST_COL, digest)
    if how != "inner":
        return df.join(lookup_df, [_KEY_DIGEST_COL, *keys], how).drop(_KEY_DIGEST_COL)
    # Use a left join and filter: in an inner join Spark may broadcast df instead, based on its compressed size on disk.
    joined = df.join(
        lookup_df.withColumn("_matched", col(_KEY_DIGEST_COL)),
        [_KEY_DIGEST_COL, *keys],
        "left",
    )
    return joined.filter(col("_matched").eqNullSafe(col(_KEY_DIGEST_COL))).drop(
        _KEY_DIGEST_COL, "_matched"
    )


def semi_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``left_df`` whose key occurs at least once in ``right_df``."""
    return lookup_join(left_df, right_df.select(*keys).distinct(), keys, "left_semi")


def anti_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``left_df`` whose key does not occur in ``right_df``."""
    return lookup_join(left_df, right_df.select(*keys).distinct(), keys, "left_anti")


def latest(
    records: DataFrame,
    keys: Sequence[str],
    order: str = "source_order",
    **measures: Column
) -> DataFrame:
    """Return the full record with the highest ``order`` per key, plus any ``measures`` over all the key's records.

    Partial aggregation runs before the shuffle, so frequently updated keys do not cause skew.
    """
    fields = [
        name for name in records.columns if name not in keys and name not in measures
    ]
    measure_exprs = (measure.alias(name) for name, measure in measures.items())
    # Spark uses hash aggregation for fixed-width values, but falls back to sort aggregation for strings and structs.
    if all(
        isinstance(records.schema[name].dataType, _FIXED_WIDTH_TYPES) for name in fields
    ):
        return records.groupBy(*keys).agg(
            *(max_by(name, order).alias(name) for name in fields), *measure_exprs
        )
    latest_record = max_by(struct(*fields), order).alias("_newest")
    return (
        records.groupBy(*keys)
        .agg(latest_record, *measure_exprs)
        .select(*keys, "_newest.*", *measures)
    )


def _cast_keys_to_common_types(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str]
) -> Sequence[Column | str]:
    left_types = dict(left_df.dtypes)
    right_types = dict(right_df.dtypes)
    if all(
        key in left_types and left_types[key] == right_types.get(key) for key in keys
    ):
        return keys
    common_schema = left_df.select(*keys).union(right_df.select(*keys)).schema
    return [col(key).cast(field.dataType) for key, field in zip(keys, common_schema)]
