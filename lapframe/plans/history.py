"""Queries on historical results: rankings, distributions, trends, and the reports built from them."""

from pyspark.sql import DataFrame, SparkSession

from lapframe.jobs import reports
from lapframe.racing import history
from lapframe.racing.rollup import with_outcomes
from lapframe.schemas import ENTRY_KEY
from lapframe.sources.tables import read_table, read_tables, table_path
from lapframe.workspace import new_scratch_path


def entry_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entry's classification flag and positions gained from the grid."""
    return with_outcomes(read_table(spark, data_dir, "driver_races")).select(
        *ENTRY_KEY, "is_classified", "position_gain"
    )


def entry_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank drivers and teams by number of race entries."""
    return history.rank_by_entry_count(read_table(spark, data_dir, "driver_races"))


def top_teams_by_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten teams by mean points per entry."""
    return history.get_top_teams(read_table(spark, data_dir, "driver_races"))


def top_drivers_by_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five drivers by total points."""
    return history.get_top_drivers(read_table(spark, data_dir, "driver_races"))


def driver_position_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all drivers by mean positions gained from grid to finish."""
    return history.rank_by_position_gain(read_table(spark, data_dir, "driver_races"))


def driver_season_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean finishing position per season for the top five drivers by total points."""
    return history.compute_season_trend(read_table(spark, data_dir, "driver_races"))


def championship_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each driver's running points total within each season."""
    return history.championship_points(read_table(spark, data_dir, "driver_races"))


def driver_finish_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute finishing-position quartiles and whiskers per driver, splitting drivers into halves by entry count."""
    return history.compute_finish_distribution(
        read_table(spark, data_dir, "driver_races")
    )


def team_sector_pace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean sector times for the five teams with the most entries."""
    return history.compute_sector_pace(read_table(spark, data_dir, "driver_races"))


def grid_finish_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count entries by grid position and finishing position."""
    return history.count_grid_finish_pairs(read_table(spark, data_dir, "driver_races"))


def grid_finish_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a least-squares regression of finishing position on grid position."""
    return history.fit_grid_finish_line(read_table(spark, data_dir, "driver_races"))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of eleven race metrics, excluding entries missing any of them."""
    return history.measure_correlations(read_table(spark, data_dir, "driver_races"))


def team_lap_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lap-time quartiles and whiskers for the top ten teams by points per entry."""
    return history.compute_lap_time_box_stats(
        _load_top_team_lap_counts(spark, data_dir)
    )


def lap_time_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact 1st and 99th lap-time percentiles across the top ten teams by points per entry."""
    return history.compute_lap_time_tail_quantiles(
        _load_top_team_lap_counts(spark, data_dir)
    )


def team_lap_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate lap-time quartiles and tail quantiles per team and season."""
    return history.estimate_lap_quantiles(_load_lap_times(spark, data_dir))


def exploratory_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the five exploratory analysis tables and return their metrics in long format."""
    entries_path = table_path(data_dir, "driver_races")
    output_dir = new_scratch_path(spark, "exploratory-report")
    return reports.long_form(
        reports.write_exploratory_report(spark, entries_path, data_dir, output_dir)
    )


def history_dashboard_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the four history dashboard tables and return their metrics in long format."""
    entries_path = table_path(data_dir, "driver_races")
    output_dir = new_scratch_path(spark, "dashboard")
    return reports.long_form(
        reports.write_dashboard_tables(spark, entries_path, output_dir)
    )


def _load_lap_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.get_feed_lap_times(
        *read_tables(spark, data_dir, "race_laps", "race_results")
    )


def _load_top_team_lap_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.count_top_team_lap_times(
        read_table(spark, data_dir, "driver_races"), _load_lap_times(spark, data_dir)
    )
