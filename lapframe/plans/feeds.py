"""Queries that ingest, validate and join the timing feeds."""

from pyspark.sql import DataFrame, SparkSession

from lapframe.jobs import collect
from lapframe.racing import collection, history
from lapframe.schemas import LAP_KEY
from lapframe.sources.feeds import read_feeds
from lapframe.sources.tables import read_tables
from lapframe.workspace import new_scratch_path


def season_feeds_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the five feeds with fixed schemas, partitioned by season, and return a per-season summary."""
    return collect.land_feeds(spark, data_dir, new_scratch_path(spark, "landed-feeds"))


def event_collection_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each scheduled event can be collected, or why it is skipped."""
    return collection.get_collection_status(read_feeds(spark, data_dir))


def unmatched_feed_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the entries dropped by joining results to laps: results without laps, and laps without a result."""
    return collection.find_unmatched_entries(
        *read_tables(spark, data_dir, "race_results", "race_laps")
    )


def event_result_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each race's latest results with event details, qualifying position and best qualifying time."""
    return collection.build_result_sheet(
        *read_tables(
            spark, data_dir, "race_schedule", "race_results", "qualifying_results"
        )
    )


def lap_nearest_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each lap record to the weather sample from the same race that is nearest in session time."""
    laps, weather = read_tables(spark, data_dir, "race_laps", "weather_samples")
    lap_timestamps = laps.select("source_order", *LAP_KEY, "session_time_ms")
    return collection.join_nearest_weather(lap_timestamps, weather).drop(
        "session_time_ms"
    )


def collect_season_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the feeds into the 33-column lap table, write it partitioned by season, and read it back."""
    collected = collect.collect_seasons(
        spark, data_dir, new_scratch_path(spark, "collection")
    )
    return collect.read_collected_laps(spark, collected.laps_dir)


def feeds_to_driver_races(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the feeds directly into the 23-column driver-race table and save it."""
    return collect.build_driver_races(
        spark, data_dir, new_scratch_path(spark, "driver-races")
    )


def feed_position_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank drivers by positions gained from grid to finish, using the raw feeds."""
    feeds = read_tables(spark, data_dir, "race_schedule", "race_results", "race_laps")
    return history.rank_by_position_gain(collection.get_results_with_laps(*feeds))
