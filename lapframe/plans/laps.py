"""Queries on each driver's laps in each race."""

from pyspark.sql import DataFrame, SparkSession

from lapframe.racing import laps, rollup
from lapframe.sources.tables import read_table, read_tables


def pit_stop_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pit stop's duration, from a lap's pit entry to the next lap's pit exit."""
    return laps.pit_stops(read_table(spark, data_dir, "race_laps"))


def pit_stop_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pit laps (in-laps and out-laps) and pit entries per driver and race."""
    return laps.pit_counts(read_table(spark, data_dir, "race_laps"))


def driver_lap_pace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lap-time statistics and mean sector times per driver and race."""
    return laps.lap_pace(read_table(spark, data_dir, "race_laps"))


def driver_race_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lap-weighted weather averages and the fraction of wet laps per driver and race."""
    return rollup.race_conditions(
        *read_tables(spark, data_dir, "race_laps", "weather_samples")
    )


def main_tyre_compound(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most used, first and last tyre compound per driver and race."""
    return laps.tyre_use(read_table(spark, data_dir, "race_laps"))


def tyre_degradation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the lap-time increase per lap of tyre age, by season and compound."""
    return laps.tyre_wear(read_table(spark, data_dir, "race_laps"))
