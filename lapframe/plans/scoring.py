"""Scoring queries that need no model training: simple baselines and the saved network."""

from pyspark.sql import DataFrame, SparkSession

from lapframe.jobs.score import score_scenario_table
from lapframe.models.network import load_network
from lapframe.operators.statistics import regression_metrics
from lapframe.racing import holdout, scenarios
from lapframe.racing.features import build_model_inputs
from lapframe.racing.form import FORM_COLUMNS
from lapframe.schemas import ENTRY_KEY
from lapframe.sources.tables import read_table, read_tables, table_path
from lapframe.workspace import new_scratch_path


def baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute holdout RMSE, MAE and R2 for the four baselines used to benchmark trained models."""
    predictions = holdout.baseline_predictions(
        read_table(spark, data_dir, "driver_races")
    )
    return regression_metrics(predictions, "actual", holdout.BASELINES)


def prediction_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actual finish, predicted finish and residual for each baseline and holdout entry."""
    predictions = holdout.baseline_predictions(
        read_table(spark, data_dir, "driver_races")
    )
    return holdout.align_predictions(predictions, holdout.BASELINES)


def team_prediction_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute holdout bias and MAE per baseline and team."""
    return holdout.errors_by_team(prediction_alignment(spark, data_dir))


def saved_network_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every historical entry with the saved network."""
    features_df = build_model_inputs(read_table(spark, data_dir, "driver_races"))
    return (
        load_network(spark, data_dir)
        .predict(features_df)
        .select(*ENTRY_KEY, "prediction")
    )


def scenario_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all-time driver and team form per scenario, with defaults for unseen drivers and teams."""
    requests, entries = read_tables(spark, data_dir, "race_scenarios", "driver_races")
    return scenarios.with_historical_form(
        requests, scenarios.History.of(entries)
    ).select("scenario_id", *FORM_COLUMNS)


def score_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the scenario requests with the saved network and write the labelled predictions."""
    requests_path = table_path(data_dir, "race_scenarios")
    entries_path = table_path(data_dir, "driver_races")
    return score_scenario_table(
        spark,
        requests_path,
        entries_path,
        data_dir,
        new_scratch_path(spark, "scenarios"),
    )


def scenario_grid_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each known driver's finish for every combination of grid position and rain probability."""
    return scenarios.sweep_grid_and_rain(
        read_table(spark, data_dir, "driver_races"), load_network(spark, data_dir)
    )
