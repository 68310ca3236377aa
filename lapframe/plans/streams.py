"""Queries that run a streaming job over all available input and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from lapframe.sources.tables import table_path
from lapframe.streaming import form, laps, scenarios, season_files
from lapframe.workspace import new_scratch_path


def stream_lap_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate streamed lap records and enrich them with event and result data."""
    output_dir = new_scratch_path(spark, "lap-collection")
    laps.start_lap_collection(spark, data_dir, output_dir).awaitTermination()
    return laps.get_collected_laps_table(spark, output_dir).read()


def stream_lap_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each streamed lap record to the streamed weather sample nearest in time."""
    output_dir = new_scratch_path(spark, "lap-weather")
    laps.start_weather_matching(spark, data_dir, output_dir).awaitTermination()
    return (
        laps.get_weather_matches_table(spark, output_dir)
        .read()
        .drop("session_time_ms", "offset_ms")
    )


def stream_driver_race_pace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each driver's race pace and pit count after processing all streamed laps and corrections."""
    output_dir = new_scratch_path(spark, "race-pace")
    laps.start_race_pace(spark, data_dir, output_dir).awaitTermination()
    return laps.race_pace(spark, output_dir).read()


def stream_form_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all-time driver and team form after processing all streamed results and revisions."""
    output_dir = new_scratch_path(spark, "form-totals")
    form.start_form_totals(spark, data_dir, output_dir).awaitTermination()
    return form.current_form(spark, output_dir)


def stream_season_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and append each season file's laps, and return per-file ingestion statistics."""
    output_dir = new_scratch_path(spark, "season-file-ingest")
    season_files.start_season_file_ingest(
        spark, table_path(data_dir, "season_file_lines"), output_dir
    ).awaitTermination()
    return season_files.read_file_stats(spark, output_dir)


def stream_scenario_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each streamed scenario request with the saved network."""
    output_dir = new_scratch_path(spark, "scenario-answers")
    requests_path = table_path(data_dir, "race_scenarios")
    entries_path = table_path(data_dir, "driver_races")
    scenarios.start_scenario_scoring(
        spark, requests_path, entries_path, data_dir, output_dir
    ).awaitTermination()
    return scenarios.read_predictions(spark, output_dir)
