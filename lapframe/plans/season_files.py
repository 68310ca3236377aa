"""Queries that validate, load and prepare the season files, and export the result as CSV."""

from pyspark.sql import DataFrame, SparkSession

from lapframe.jobs import prepare
from lapframe.jobs.collect import collect_seasons
from lapframe.operators.running import with_row_number
from lapframe.racing.rollup import chronological, clean_laps
from lapframe.schemas import FILE_LINE_KEY
from lapframe.sources.season_files import audit_headers, only_season_files, parse_lines
from lapframe.sources.tables import read_table, table_path
from lapframe.workspace import new_scratch_path

_ARCHIVE = "season_file_lines"


def season_file_header_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each season file's header with the standard lap schema."""
    return audit_headers(only_season_files(read_table(spark, data_dir, _ARCHIVE)))


def season_file_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine lines that are rejected, excluded from aggregation or repaired, each with a reason code."""
    parsed_lines = parse_lines(only_season_files(read_table(spark, data_dir, _ARCHIVE)))
    return prepare.quarantine_lines(parsed_lines, new_scratch_path(spark, "processed"))


def season_files_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all season files into one typed lap table, parsing each file with its own header."""
    return prepare.load_season_files(
        spark, table_path(data_dir, _ARCHIVE), new_scratch_path(spark, "processed")
    )


def clean_season_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned laps and return them with their source line and chronological row number."""
    processed_dir = new_scratch_path(spark, "processed")
    laps = prepare.load_season_files(
        spark, table_path(data_dir, _ARCHIVE), processed_dir
    )
    prepare.write_cleaned_laps(laps, processed_dir)
    return with_row_number(clean_laps(laps), "lap_order", chronological())


def prepare_driver_races(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the season files' laps, aggregate them per driver and race, and write both tables."""
    return prepare.prepare_season_files(
        spark, table_path(data_dir, _ARCHIVE), new_scratch_path(spark, "processed")
    )


def season_files_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feeds to season files and reload them as the prepare job does; the round trip must be lossless."""
    output_dir = new_scratch_path(spark, "season-files")
    collect_seasons(spark, data_dir, f"{output_dir}/raw")
    return prepare.load_season_files(
        spark, f"{output_dir}/raw", f"{output_dir}/processed"
    ).drop(*FILE_LINE_KEY)


def driver_race_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the driver-race table to CSV and read it back as the downstream stage does."""
    return prepare.export_driver_races(
        read_table(spark, data_dir, "driver_races"), new_scratch_path(spark, "export")
    )
