"""Rankings, distributions and trends computed from the driver-race table for the charts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    desc,
    expr,
    isnotnull,
    lit,
    percentile_approx,
    signum,
)

from lapframe.functions.racing import position_gain, millis_to_seconds
from lapframe.operators.joins import lookup_join
from lapframe.operators.quantiles import (
    BOX_MEASURES,
    QUARTILES,
    box_statistics,
    exact_quantiles,
    pooled,
    value_counts,
)
from lapframe.operators.running import (
    desc_nulls_last_keys,
    with_running_totals,
    top_n,
    with_row_number,
)
from lapframe.operators.statistics import compute_correlations, linear_fit_aggregates
from lapframe.racing.collection import get_latest_results
from lapframe.schemas import ENTRY_KEY, RACE_DRIVER_KEY, SECTOR_MEAN_COLUMNS
from lapframe.workspace import materialize

# Columns compared pairwise in the correlation chart.
CORRELATION_COLUMNS = (
    "grid_position",
    "finish_position",
    "points",
    "avg_lap_time",
    "std_lap_time",
    "best_lap_time",
    "pit_stop_count",
    "position_gain",
    "avg_air_temp",
    "avg_track_temp",
    "rain_probability",
)

TAIL_QUANTILES = {"p01": 0.01, "p99": 0.99}

# Axis padding beyond the maximum position in the grid vs. finish chart.
AXIS_MARGIN = 2


def get_top_teams(entries: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` teams by mean points per entry."""
    teams = _aggregate_by_category(entries, "team", "avg(points) AS avg_points")
    return top_n(teams, n, "points_rank", [*desc_nulls_last_keys("avg_points"), "team"])


def get_top_drivers(entries: DataFrame, n: int = 5) -> DataFrame:
    """Return the top ``n`` drivers by total points across all seasons."""
    drivers = _aggregate_by_category(
        entries, "driver", "coalesce(sum(points), 0) AS total_points"
    )
    return top_n(
        drivers, n, "points_rank", [*desc_nulls_last_keys("total_points"), "driver"]
    )


def compute_sector_pace(entries: DataFrame, n: int = 5) -> DataFrame:
    """Compute mean sector times for the ``n`` teams with the most entries, weighting each race entry equally."""
    teams = _aggregate_by_category(
        entries, "team", *(f"avg({name}) AS {name}" for name in SECTOR_MEAN_COLUMNS)
    )
    return teams.orderBy(desc("entries"), "team").limit(n)


def compute_season_trend(entries: DataFrame, n: int = 5) -> DataFrame:
    """Compute the mean finishing position per season for the top ``n`` drivers by total points."""
    return (
        entries.join(broadcast(get_top_drivers(entries, n)), "driver", "left_semi")
        .groupBy("driver", "season")
        .agg(count("*").alias("entries"), avg("finish_position").alias("avg_finish"))
    )


def championship_points(entries: DataFrame) -> DataFrame:
    """Compute each driver's cumulative season points after every race. Null points count as 0."""
    entry_points = entries.select(*ENTRY_KEY, "points")
    totals = with_running_totals(
        entry_points,
        ["season", "driver"],
        ["event_date", "race_name"],
        {"earlier": col("points")},
    )
    return totals.selectExpr(
        *entry_points.columns, "earlier + coalesce(points, 0) AS championship_points"
    )


def rank_by_entry_count(entries: DataFrame) -> DataFrame:
    """Rank drivers and teams separately by number of entries."""
    labels = entries.unpivot([], ["driver", "team"], "category", "label").filter(
        "label IS NOT NULL"
    )
    counts = materialize(
        labels.groupBy("category", "label").agg(count("*").alias("entries"))
    )
    return with_row_number(
        counts,
        "entry_rank",
        [*desc_nulls_last_keys("entries"), "label"],
        keys=["category"],
    )


def rank_by_position_gain(entries: DataFrame) -> DataFrame:
    """Rank drivers by mean positions gained from grid to finish, in descending order."""
    gains = entries.groupBy("driver").agg(
        count(position_gain()).alias("races"), avg(position_gain()).alias("avg_gain")
    )
    return with_row_number(
        materialize(gains), "gain_rank", [*desc_nulls_last_keys("avg_gain"), "driver"]
    )


def compute_finish_distribution(entries: DataFrame) -> DataFrame:
    """Compute box plot statistics of finishing position per driver.

    The half of the drivers with the most entries, rounded down, is labelled ``top``.
    """
    one = lit(1)
    counts = materialize(_aggregate_by_category(entries, "driver"))
    ranked = with_running_totals(
        counts,
        [],
        [*desc_nulls_last_keys("entries"), "driver"],
        {"busier": one},
        {"drivers": one},
    )
    box_stats = box_statistics(
        value_counts(entries, ["driver"], "finish_position"), ["driver"]
    )
    return lookup_join(ranked, box_stats, ["driver"]).selectExpr(
        "driver",
        "entries",
        "busier + 1 AS entry_rank",
        "if(busier < drivers DIV 2, 'top', 'bottom') AS half",
        *BOX_MEASURES,
    )


def count_grid_finish_pairs(entries: DataFrame) -> DataFrame:
    """Count entries by grid and finishing position; ``side`` is the sign of the position gain."""
    position_cols = ["grid_position", "finish_position"]
    counts = (
        entries.filter("grid_position IS NOT NULL AND finish_position IS NOT NULL")
        .groupBy(*position_cols)
        .count()
    )
    return counts.select(
        *position_cols,
        col("count").alias("entries"),
        signum(position_gain()).cast("int").alias("side"),
    )


def fit_grid_finish_line(entries: DataFrame) -> DataFrame:
    """Fit a least-squares line of finish on grid position, and compute an axis limit that covers all entries."""
    axis_max = expr(
        f"greatest(max(grid_position), max(finish_position)) + {AXIS_MARGIN} AS axis_max"
    )
    return entries.agg(
        *linear_fit_aggregates("finish_position", "grid_position"), axis_max
    )


def measure_correlations(entries: DataFrame) -> DataFrame:
    """Compute pairwise correlations of ``CORRELATION_COLUMNS`` over entries where all of them are non-null."""
    return compute_correlations(
        entries.withColumn("position_gain", position_gain()), CORRELATION_COLUMNS
    )


def get_feed_lap_times(laps: DataFrame, results: DataFrame) -> DataFrame:
    """Return (team, season, lap_time_ms) for every timed lap in the feed whose driver has a team."""
    driver_teams = get_latest_results(results, ["team"]).filter("team IS NOT NULL")
    timed_laps = laps.filter("lap_time_ms IS NOT NULL")
    return lookup_join(timed_laps, driver_teams, RACE_DRIVER_KEY, "inner").select(
        "team", "season", "lap_time_ms"
    )


def get_cleaned_lap_times(laps: DataFrame) -> DataFrame:
    """Return (team, season, lap_time_ms) from the cleaned laps, converting seconds at microsecond precision."""
    timed_laps = laps.filter("team IS NOT NULL AND lap_time IS NOT NULL")
    return timed_laps.selectExpr(
        "team", "season", "rint(lap_time * 1e6) / 1000 AS lap_time_ms"
    )


def count_top_team_lap_times(
    entries: DataFrame, lap_times: DataFrame, n: int = 10
) -> DataFrame:
    """Count laps by team and lap time for the top ``n`` teams by mean points."""
    teams = [row.team for row in get_top_teams(entries, n).select("team").collect()]
    return value_counts(
        lap_times.filter(col("team").isin(teams)), ["team"], "lap_time_ms"
    )


def compute_lap_time_box_stats(lap_counts: DataFrame) -> DataFrame:
    """Compute box plot statistics of lap times per team, in seconds.

    Outlier fences are computed in milliseconds, where they are exact.
    """
    return box_statistics(lap_counts, ["team"]).select(
        "team",
        col("observations").alias("laps"),
        *(millis_to_seconds(name).alias(name) for name in BOX_MEASURES),
        "outliers",
    )


def compute_lap_time_tail_quantiles(lap_counts: DataFrame) -> DataFrame:
    """Compute the 1st and 99th percentiles of all lap times, used as axis limits for the box plot."""
    quantiles = exact_quantiles(pooled(lap_counts), [], TAIL_QUANTILES)
    return quantiles.select(
        col("observations").alias("laps"),
        *(millis_to_seconds(name).alias(name) for name in TAIL_QUANTILES),
    )


def estimate_lap_quantiles(lap_times: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate lap time quartiles and tail quantiles per team and season.

    Estimates come from mergeable sketches and have a relative rank error of at most 1 / ``accuracy``.
    """
    probabilities = dict(
        sorted({**TAIL_QUANTILES, **QUARTILES}.items(), key=lambda item: item[1])
    )
    approx_quantiles = lap_times.groupBy("team", "season").agg(
        count("*").alias("laps"),
        percentile_approx("lap_time_ms", list(probabilities.values()), accuracy).alias(
            "estimates"
        ),
    )
    quantile_exprs = (
        millis_to_seconds(col("estimates")[index]).alias(name)
        for index, name in enumerate(probabilities)
    )
    return approx_quantiles.select("team", "season", "laps", *quantile_exprs)


def _aggregate_by_category(
    entries: DataFrame, category: str, *agg_exprs: str
) -> DataFrame:
    non_null_entries = entries.filter(isnotnull(category))
    return non_null_entries.groupBy(category).agg(
        count("*").alias("entries"), *map(expr, agg_exprs)
    )
