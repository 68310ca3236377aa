"""Join the five timing feeds into result sheets and the lap table, and report on excluded records."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, expr, least, lit

from lapframe.functions.racing import millis_to_seconds
from lapframe.operators.blocks import repartition_by_row_count
from lapframe.operators.joins import latest, lookup_join, semi_join
from lapframe.operators.nearest import nearest_join
from lapframe.racing.laps import in_seconds
from lapframe.schemas import (
    RACE_KEY,
    RACE_DRIVER_KEY,
    SEASON_LAPS_SCHEMA,
    WEATHER_FIELDS,
)
from lapframe.sources.feeds import FEED_TABLES, Feeds

RESULT_FIELDS = ("team", "grid_position", "finish_position", "points_scored", "status")


def filter_race_events(schedule: DataFrame) -> DataFrame:
    """Filter out ``testing`` events from the schedule. Events with a null format are kept."""
    return schedule.filter("event_format IS DISTINCT FROM 'testing'")


def get_latest_results(
    results: DataFrame, fields: Sequence[str] = RESULT_FIELDS
) -> DataFrame:
    """Return ``fields`` from the latest result record for each race and driver."""
    records = results.filter("driver IS NOT NULL").select(
        *RACE_DRIVER_KEY, "source_order", *fields
    )
    return latest(records, RACE_DRIVER_KEY).drop("source_order")


def get_latest_qualifying(qualifying: DataFrame) -> DataFrame:
    """Return the position and fastest time from the latest qualifying record for each race and driver."""
    best_time = millis_to_seconds(least("q1_ms", "q2_ms", "q3_ms")).alias(
        "qualifying_time"
    )
    records = qualifying.select(
        *RACE_DRIVER_KEY, "source_order", "qualifying_position", best_time
    )
    return latest(records, RACE_DRIVER_KEY).drop("source_order")


def build_result_sheet(
    schedule: DataFrame, results: DataFrame, qualifying: DataFrame
) -> DataFrame:
    """Join the latest result for each race and driver with the event details and any qualifying result."""
    events = filter_race_events(schedule).drop("event_format")
    result_sheet = lookup_join(
        lookup_join(get_latest_results(results), events, RACE_KEY, "inner"),
        get_latest_qualifying(qualifying),
        RACE_DRIVER_KEY,
    )
    event_cols = ("event_date", "circuit_name", "country")
    return result_sheet.select(
        *RACE_DRIVER_KEY,
        *event_cols,
        *RESULT_FIELDS,
        "qualifying_position",
        "qualifying_time",
    )


def get_collectable_entries(
    schedule: DataFrame, results: DataFrame, qualifying: DataFrame
) -> DataFrame:
    """Return result sheets for races with a qualifying session. Laps are collected only for these entries."""
    return build_result_sheet(
        semi_join(schedule, qualifying, RACE_KEY), results, qualifying
    )


def get_results_with_laps(
    schedule: DataFrame, results: DataFrame, laps: DataFrame
) -> DataFrame:
    """Return the latest grid and finishing positions of drivers with at least one lap in a scheduled race."""
    positions = get_latest_results(results, ["grid_position", "finish_position"])
    return semi_join(
        lookup_join(positions, filter_race_events(schedule), RACE_KEY, "left_semi"),
        laps,
        RACE_DRIVER_KEY,
    )


def join_nearest_weather(
    laps: DataFrame, weather: DataFrame, fields: Sequence[str] = WEATHER_FIELDS
) -> DataFrame:
    """Join each lap to its race's nearest weather sample, adding ``sample_id``, ``offset_ms`` and ``fields``."""
    samples = weather.select(*RACE_KEY, "session_time_ms", "sample_id", *fields)
    return nearest_join(
        laps, samples, RACE_KEY, "session_time_ms", "sample_id", "reading"
    ).selectExpr(
        *laps.columns,
        "reading.sample_id",
        "reading.session_time_ms - session_time_ms AS offset_ms",
        *(f"reading.{name}" for name in fields),
    )


def build_season_laps(feeds: Feeds) -> DataFrame:
    """Build the 33-column lap table by enriching laps with event, result, qualifying and weather data.

    Weather is joined first, while the rows are still narrow. Entry columns are joined afterwards to keep long
    name and status strings out of the sort by session time.
    """
    laps = in_seconds(join_nearest_weather(feeds.laps, feeds.weather))
    entries = get_collectable_entries(feeds.schedule, feeds.results, feeds.qualifying)
    joined = lookup_join(laps, entries, RACE_DRIVER_KEY, "inner")
    return joined.withColumn("championship_points", col("points_scored")).selectExpr(
        *SEASON_LAPS_SCHEMA.names
    )


def get_collection_status(feeds: Feeds) -> DataFrame:
    """Return each scheduled event's row count per feed and its outcome: ``collected`` or the skip reason."""
    count_cols = ("result_rows", "lap_rows", "qualifying_rows", "weather_rows")
    counts = _count_by_source(
        dict(
            zip(
                count_cols, (feeds.results, feeds.laps, feeds.qualifying, feeds.weather)
            )
        ),
        RACE_KEY,
    )
    outcome_expr = """CASE WHEN event_format = 'testing' THEN 'testing'
                      WHEN result_rows = 0 OR lap_rows = 0 THEN 'no_race'
                      WHEN qualifying_rows = 0 THEN 'no_qualifying'
                      ELSE 'collected' END AS outcome"""
    return (
        lookup_join(feeds.schedule, counts, RACE_KEY)
        .fillna(0, count_cols)
        .selectExpr(*RACE_KEY, outcome_expr, *count_cols)
    )


def find_unmatched_entries(results: DataFrame, laps: DataFrame) -> DataFrame:
    """Return the race entries that have a result but no laps, or laps but no result."""
    counts = _count_by_source({"results": results, "laps": laps}, RACE_DRIVER_KEY)
    return counts.filter("driver IS NOT NULL AND (results = 0 OR laps = 0)").selectExpr(
        *RACE_DRIVER_KEY,
        "if(laps = 0, 'result_without_laps', 'laps_without_result') AS problem",
        "results + laps AS row_count",
    )


def build_feed_inventory(feeds: Feeds) -> DataFrame:
    """Count rows, redelivered duplicates, races and rows from unscheduled races per feed and season.

    Record IDs are never reused, so rows with the same ID are duplicates and no other column needs comparing.
    """
    feed_records = [
        feeds.schedule.select(
            lit(FEED_TABLES[0]).alias("feed"), *RACE_KEY, lit(0).alias("record")
        )
    ]
    for name, feed in zip(FEED_TABLES[1:], feeds.sessions()):
        id_col = "sample_id" if "sample_id" in feed.columns else "source_order"
        feed_records.append(
            feed.select(lit(name).alias("feed"), *RACE_KEY, col(id_col).alias("record"))
        )
    all_records = reduce(DataFrame.unionByName, feed_records)
    counts_per_race = (
        repartition_by_row_count(
            all_records, [*RACE_KEY, "record"], all_records.count()
        )
        .groupBy("feed", *RACE_KEY)
        .agg(count("*").alias("row_count"), count_distinct("record").alias("records"))
    )
    return (
        lookup_join(
            counts_per_race,
            feeds.schedule.selectExpr(*RACE_KEY, "true AS scheduled"),
            RACE_KEY,
        )
        .groupBy("feed", "season")
        .agg(
            expr("sum(row_count) AS row_count"),
            expr("sum(row_count - records) AS repeated_rows"),
            expr("count(*) AS races"),
            expr("sum(if(scheduled, 0, row_count)) AS unscheduled_rows"),
        )
    )


def _count_by_source(sources: dict[str, DataFrame], keys: Sequence[str]) -> DataFrame:
    """Count rows per key with one column per source, using a single shuffle instead of a join per source."""
    tagged_sources = [
        df.select(*keys, lit(index).alias("source"))
        for index, df in enumerate(sources.values())
    ]
    count_exprs = [
        expr(f"count_if(source = {index}) AS {name}")
        for index, name in enumerate(sources)
    ]
    return (
        reduce(DataFrame.unionByName, tagged_sources).groupBy(*keys).agg(*count_exprs)
    )
