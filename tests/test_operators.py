"""Test the generic operators against brute-force references and under key skew."""

from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, var_pop

from lapframe.operators.blocks import BLOCK_COL, find_block_boundaries
from lapframe.operators.joins import lookup_join
from lapframe.operators.running import (
    desc_nulls_last_keys,
    with_running_totals,
    with_row_number,
)
from lapframe.operators.statistics import (
    compute_correlations,
    fill_with_means,
    linear_fit_aggregates,
    regression_metrics,
)
from lapframe.session import ROWS_PER_TASK_CONF
from tests.support import assert_same_rows, make_df

parametrize_task_rows = pytest.mark.parametrize("task_rows", [3, 40, 10_000])


def test_only_skewed_group_is_split_into_balanced_blocks(spark, configure):
    configure({ROWS_PER_TASK_CONF: 1_000})
    df = spark.range(60_000).selectExpr("if(id % 3 = 0, NULL, id % 500) AS key", "id")
    block_counts = (
        find_block_boundaries(df, ["key"], ["id"])
        .assign(df, ["id"])
        .groupBy("key", BLOCK_COL)
        .count()
        .collect()
    )
    assert max(row["count"] for row in block_counts) < 2_000
    assert {row[BLOCK_COL] for row in block_counts if row.key is not None} == {0}


def test_large_table_with_small_groups_is_not_split(spark, configure):
    configure({ROWS_PER_TASK_CONF: 1_000})
    assert (
        find_block_boundaries(
            spark.range(60_000).selectExpr("id % 500 AS key", "id"), ["key"], ["id"]
        )
        is None
    )


@parametrize_task_rows
def test_running_totals_match_brute_force(spark, configure, task_rows):
    configure({ROWS_PER_TASK_CONF: task_rows})
    rng = Random(1)
    rows = [
        (rng.choice(["hot", "hot", "hot", "", None, "x"]), n, rng.choice([None, 1, 5]))
        for n in range(300)
    ]
    group_totals = Counter()
    running_totals = Counter()
    expected = []
    for key, _, amount in rows:
        group_totals[key] += amount or 0
    for key, step, amount in rows:
        expected.append((key, step, amount, running_totals[key], group_totals[key]))
        running_totals[key] += amount or 0

    df = make_df(spark, "key string, step int, amount int", rng.sample(rows, len(rows)))
    amount = col("amount")
    assert_same_rows(
        with_running_totals(
            df, ["key"], ["step"], {"before": amount}, {"overall": amount}
        ),
        expected,
    )


@parametrize_task_rows
def test_global_row_number_orders_nulls_last(spark, configure, task_rows):
    configure({ROWS_PER_TASK_CONF: task_rows})
    rng = Random(2)
    rows = [(rng.choice([None, 0.0, -0.0, 1.5, -2.0]), f"d{i:03}") for i in range(200)]
    sorted_rows = sorted(rows, key=lambda row: (row[0] is None, -(row[0] or 0), row[1]))
    ranked_df = with_row_number(
        make_df(spark, "gain double, name string", rows),
        "rank",
        [*desc_nulls_last_keys("gain"), "name"],
    )
    assert_same_rows(
        ranked_df, [(*row, rank) for rank, row in enumerate(sorted_rows, start=1)]
    )


@pytest.mark.parametrize("how", ["left", "inner"])
def test_lookup_join_uses_aqe_skew_join_between_aggregations_on_join_key(
    spark, configure, how
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    df = spark.range(0, 80_000, numPartitions=8).selectExpr(
        "if(id % 10 > 0, 0, id % 1000) AS key", "id"
    )
    joined_df = lookup_join(
        df, df.groupBy("key").agg(F.max("id").alias("last")), ["key"], how
    )
    result_df = joined_df.groupBy("key").agg(expr("sum(last - id)"))
    assert len(result_df.collect()) == 100
    assert "skew=true" in result_df._jdf.queryExecution().executedPlan().toString()


def test_correlation_uses_complete_rows_and_is_null_for_constant_column(spark):
    df = make_df(
        spark,
        "a int, b int, c double",
        [(1, 2, 0.1), (2, 1, 0.1), (3, 4, 0.1), (4, 3, 0.1), (9, 0, None)],
    )
    actual = {
        (row.x, row.y): row.r
        for row in compute_correlations(df, ["a", "b", "c"]).collect()
    }
    assert actual["a", "b"] == pytest.approx(0.6) == actual["b", "a"]
    assert (
        actual["a", "a"] == 1 and actual["a", "c"] is None and actual["c", "c"] is None
    )


def test_linear_fit_skips_incomplete_pairs_and_has_null_r2_for_constant_column(spark):
    df = make_df(
        spark,
        "x int, y int, flat int",
        [(1, 2, 5), (2, 1, 5), (3, 4, 5), (4, 3, 5), (None, 9, 5)],
    )
    assert_same_rows(df.agg(*linear_fit_aggregates("y", "x")), [(4, 0.6, 1.0, 0.36)])
    assert_same_rows(df.agg(*linear_fit_aggregates("flat", "x")), [(4, 0.0, 5.0, None)])
    assert_same_rows(
        df.agg(*linear_fit_aggregates("y", "flat")), [(5, None, None, None)]
    )


def test_r2_is_negative_for_model_worse_than_mean_baseline(spark):
    df = make_df(
        spark,
        "actual int, late double, one double",
        [(1, 2.0, 1.0), (2, 3.0, None), (3, 4.0, None)],
    )
    metrics_df = regression_metrics(df, "actual", {"late": "late", "one": "one"})
    assert_same_rows(
        metrics_df, [("late", 3, 1.0, 1.0, -0.5), ("one", 1, 0.0, 0.0, None)]
    )


def test_mean_imputation_leaves_all_null_column_unchanged(spark):
    df = make_df(
        spark, "a double, b double", [(10.0, None), (None, None), (20.0, None)]
    )
    assert_same_rows(
        fill_with_means(df, ["a", "b"]),
        [(10.0, None, 0), (15.0, None, 1), (20.0, None, 0)],
    )


def test_constant_column_is_detected_despite_partition_merge_rounding_error(spark):
    df = spark.range(0, 49 * 4, numPartitions=4).selectExpr(
        "double(id) AS x", "if(id < 0, 0D, 1D) AS flat"
    )
    assert df.agg(var_pop("flat")).first()[0] > 0
    assert {
        row.r
        for row in compute_correlations(df, ["x", "flat"])
        .filter("'flat' IN (x, y)")
        .collect()
    } == {None}
    assert_same_rows(
        df.agg(*linear_fit_aggregates("x", "flat")), [(196, None, None, None)]
    )
    assert_same_rows(
        df.agg(*linear_fit_aggregates("flat", "x")), [(196, 0.0, 1.0, None)]
    )
    assert regression_metrics(df, "flat", {"model": "x"}).first().r2 is None


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize(
    "types", [("int", "bigint"), ("bigint", "int"), ("int", "double")]
)
def test_lookup_join_matches_builtin_join_for_mixed_key_types(spark, types, how):
    df = make_df(
        spark,
        f"name string, key {types[0]}",
        [("a", 1), ("a", 2), ("b", 2), ("a", None)],
    )
    lookup_df = make_df(
        spark,
        f"name string, key {types[1]}, value int",
        [("a", 1, 10), ("b", 2, 20), ("a", 3, 30)],
    )
    assert_same_rows(
        lookup_join(df, lookup_df, ["name", "key"], how),
        df.join(lookup_df, ["name", "key"], how),
    )
