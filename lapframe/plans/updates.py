"""Queries that load a stored table as of a cutoff, apply an incremental update, and return the result."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit

from lapframe.functions.racing import split_name
from lapframe.jobs import refresh
from lapframe.jobs.collect import driver_race_store
from lapframe.jobs.form_state import ENTRY_FORM_SCHEMA, FormState
from lapframe.operators.joins import lookup_join
from lapframe.racing.collection import RESULT_FIELDS
from lapframe.racing.form import DRIVER_FORM, with_strict_form
from lapframe.racing.rollup import roll_up_feeds
from lapframe.schemas import ENTRY_KEY, LAP_KEY, RACE_KEY, RACE_DRIVER_KEY
from lapframe.sources.feeds import read_feeds
from lapframe.sources.predictions import PredictionsTable
from lapframe.sources.tables import read_table
from lapframe.workspace import new_scratch_path

# Default cutoffs for the initial load: by arrival time for feeds, by race date for form.
FEED_CUTOFF = datetime(2023, 6, 25)
FORM_CUTOFF = date(2024, 1, 1)

_LAP_FIELDS = (
    "lap_time_ms",
    "sector1_ms",
    "sector2_ms",
    "sector3_ms",
    "tyre_compound",
    "pit_in_ms",
    "pit_out_ms",
)


def season_partition_refresh(
    spark: SparkSession, data_dir: str, cutoff: datetime = FEED_CUTOFF
) -> DataFrame:
    """Overwrite the season partitions that received laps since the cutoff and return per-season statistics."""
    lap_table = refresh.get_lap_table(spark, new_scratch_path(spark, "lap-store"))
    lap_table.overwrite(
        _filter_before_cutoff(cutoff, read_table(spark, data_dir, "race_laps"))
    )
    rewritten_seasons = refresh.refresh_lap_seasons(
        spark, data_dir, lap_table.folder, cutoff
    )
    season_stats = (
        lap_table.read()
        .groupBy("season")
        .agg(
            count("*").alias("laps"),
            count_distinct("race_name").alias("races"),
            F.min("lap_time_ms").alias("best_lap_ms"),
            count_if(refresh.received_since(cutoff)).alias("added_laps"),
        )
    )
    return season_stats.withColumn("rewritten", col("season").isin(rewritten_seasons))


def race_results_upsert(
    spark: SparkSession, data_dir: str, cutoff: datetime = FEED_CUTOFF
) -> DataFrame:
    """Upsert the records received since the cutoff and return the current results table."""
    table_path = new_scratch_path(spark, "current-results")
    current_results = refresh.CurrentRecords.of_results(spark, table_path)
    current_results.merge(
        _filter_before_cutoff(cutoff, read_table(spark, data_dir, "race_results"))
    )
    refresh.merge_results(spark, data_dir, table_path, cutoff)
    return current_results.table.read().select(
        *RACE_DRIVER_KEY, "source_order", *RESULT_FIELDS
    )


def lap_corrections_merge(
    spark: SparkSession, data_dir: str, cutoff: datetime = FEED_CUTOFF
) -> DataFrame:
    """Upsert the records received since the cutoff and return each current lap with its ``merge_action``."""
    table_path = new_scratch_path(spark, "current-laps")
    current_laps = refresh.CurrentRecords.of_laps(spark, table_path)
    current_laps.merge(
        _filter_before_cutoff(cutoff, read_table(spark, data_dir, "race_laps"))
    )
    refresh.merge_laps(spark, data_dir, table_path, cutoff)
    return current_laps.changes_since(cutoff).select(
        *LAP_KEY, "source_order", *_LAP_FIELDS, "merge_action"
    )


def driver_race_incremental_refresh(
    spark: SparkSession, data_dir: str, cutoff: datetime = FEED_CUTOFF
) -> DataFrame:
    """Re-aggregate only the races that received records since the cutoff and return the driver-race table."""
    table = driver_race_store(spark, new_scratch_path(spark, "driver-races"))
    table.overwrite(
        roll_up_feeds(
            read_feeds(spark, data_dir).map_sessions(
                lambda feed: _filter_before_cutoff(cutoff, feed)
            )
        )
    )
    refreshed_races = refresh.refresh_driver_races(
        spark, data_dir, table.folder, cutoff
    )
    return lookup_join(
        table.read(), refreshed_races.withColumn("refreshed", lit(True)), RACE_KEY
    ).fillna({"refreshed": False})


def form_incremental_update(
    spark: SparkSession, data_dir: str, cutoff: date = FORM_CUTOFF
) -> DataFrame:
    """Compute driver and team form for races on or after the cutoff, using saved totals from earlier races."""
    entries = read_table(spark, data_dir, "driver_races")
    state = FormState(spark, new_scratch_path(spark, "form-state"))
    state.start(entries.filter(col("event_date") < cutoff))
    return state.advance(entries.filter(col("event_date") >= cutoff)).select(
        ENTRY_FORM_SCHEMA.names
    )


def prediction_table_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write grid position as a baseline prediction for the holdout set, then merge in a driver form baseline."""
    entries = read_table(spark, data_dir, "driver_races")
    table = PredictionsTable(
        spark, f"{new_scratch_path(spark, 'baselines')}/predictions"
    )
    table.overwrite(
        entries.filter(split_name() == "test").selectExpr(
            *ENTRY_KEY,
            "team",
            "double(finish_position) AS actual",
            "double(grid_position) AS grid_pred",
        )
    )
    table.merge(
        with_strict_form(entries, DRIVER_FORM).withColumnRenamed(
            "past_avg_pos", "form_pred"
        ),
        "form_pred",
    )
    return table.read()


def _filter_before_cutoff(cutoff: datetime, feed: DataFrame) -> DataFrame:
    return feed.filter(~refresh.received_since(cutoff))
