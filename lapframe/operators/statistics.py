"""Correlation, simple linear regression, error metrics and imputation, each computed in a single aggregation.

Constant columns are detected by comparing min and max. Variance is unreliable for this: merging the moments of
several partitions can leave a rounding error where there should be zero.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, expr, inline, isnull, lit


def compute_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute Pearson's r for each ordered pair of ``columns`` as (x, y, r, row_count).

    Rows with a missing value in any of the columns are excluded. r is null if either column is constant, where
    Spark's built-in ``corr`` would raise a division error. The aggregation is grouped by x, because a single
    aggregate over all pairs generates more code than the JVM will compile.
    """
    complete_df = df.selectExpr(
        *(f"double({name}) AS _{name}" for name in columns)
    ).dropna()
    # Aggregates skip this all-null row, but it gives every x a group even if no row is complete.
    null_row_df = df.sparkSession.range(1, numPartitions=1).selectExpr(
        *["double(NULL)"] * len(columns)
    )
    stack_args = ", ".join(f"'{name}', _{name}" for name in columns)
    covariances = ", ".join(f"'{name}', covar_pop(value, _{name})" for name in columns)
    pair_stats = (
        complete_df.union(null_row_df)
        .selectExpr("*", f"stack({len(columns)}, {stack_args}) AS (x, value)")
        .groupBy("x")
        .agg(
            expr(f"map({covariances}) AS covariances"),
            expr("min(value) < max(value) AS varies"),
            expr("count(value) AS row_count"),
        )
        .selectExpr(
            "x",
            "if(varies, covariances[x], NULL) AS xx",
            "explode(covariances) AS (y, xy)",
            "row_count",
        )
    )
    y_variance = F.max(expr("if(x = y, xx, NULL)")).over(Window.partitionBy("y"))
    return pair_stats.withColumn("yy", y_variance).selectExpr(
        "x",
        "y",
        "CASE WHEN xx * yy > 0 THEN greatest(-1, least(1, xy / sqrt(xx * yy))) END AS r",
        "row_count",
    )


def has_variance_sql(value_col: str, paired_col: str) -> str:
    """Build a SQL aggregate that checks whether ``value_col`` varies over the rows where ``paired_col`` is non-null."""
    filter_clause = f"FILTER (WHERE {paired_col} IS NOT NULL)"
    return f"(min({value_col}) {filter_clause} < max({value_col}) {filter_clause})"


def linear_fit_aggregates(y: str, x: str) -> list[Column]:
    """Build aggregates for the least-squares regression of ``y`` on ``x``; each is null where it is undefined."""
    return [
        expr(f"regr_count({y}, {x}) AS row_count"),
        expr(f"if({has_variance_sql(x, y)}, regr_slope({y}, {x}), NULL) AS slope"),
        expr(
            f"if({has_variance_sql(x, y)}, regr_intercept({y}, {x}), NULL) AS intercept"
        ),
        expr(
            f"if({has_variance_sql(x, y)} AND {has_variance_sql(y, x)}, regr_r2({y}, {x}), NULL) AS r2"
        ),
    ]


def regression_metrics(
    df: DataFrame, target_col: str, prediction_cols: dict[str, str]
) -> DataFrame:
    """Return one row of row_count, rmse, mae and r2 per model; ``prediction_cols`` maps model names to columns.

    Each model is evaluated on the rows where its prediction and ``target_col`` are non-null. r2 is one minus the
    fraction of variance unexplained, so it is negative for a model worse than predicting the mean.
    """

    def build_metrics_sql(model: str, prediction_col: str) -> str:
        error = f"(double({target_col}) - {prediction_col})"
        variance = f"if({has_variance_sql(target_col, prediction_col)}, var_pop({target_col}) FILTER (WHERE {prediction_col} IS NOT NULL), 0)"
        return f"""struct('{model}' AS model,
                          count({error}) AS row_count,
                          sqrt(avg({error} * {error})) AS rmse,
                          avg(abs({error})) AS mae,
                          1 - try_divide(avg({error} * {error}), {variance}) AS r2)"""

    metric_structs = ", ".join(
        build_metrics_sql(model, prediction_col)
        for model, prediction_col in prediction_cols.items()
    )
    return df.selectExpr(f"array({metric_structs}) AS models").select(inline("models"))


def fill_with_means(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Impute nulls in ``columns`` with the column mean and count each row's imputed values in ``filled``."""
    means = df.agg(*(avg(name).alias(name) for name in columns)).first().asDict()
    fill_values = {name: mean for name, mean in means.items() if mean is not None}
    filled_count = sum((isnull(name).cast("int") for name in fill_values), lit(0))
    return df.withColumn("filled", filled_count).withColumns(
        {name: coalesce(name, lit(mean)) for name, mean in fill_values.items()}
    )
