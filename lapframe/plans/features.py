"""Queries that build model inputs from the driver-race table and profile those inputs."""

from pyspark.sql import DataFrame, SparkSession

from lapframe.functions.racing import split_name
from lapframe.jobs import train
from lapframe.operators.folds import with_time_folds
from lapframe.operators.statistics import fill_with_means
from lapframe.racing import features, holdout
from lapframe.racing.form import DRIVER_FORM, TEAM_FORM, with_form, with_strict_form
from lapframe.schemas import CHRONOLOGICAL_ORDER, ENTRY_KEY, SECTOR_MEAN_COLUMNS
from lapframe.sources.tables import read_table, table_path
from lapframe.workspace import new_scratch_path


def driver_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each driver's mean finishing position and points over all earlier races, as of the start of each race."""
    form_df = with_form(read_table(spark, data_dir, "driver_races"), DRIVER_FORM)
    return form_df.selectExpr(
        *ENTRY_KEY, "driver_past_entries AS past_races", *DRIVER_FORM.sources
    )


def team_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's mean points over all its earlier entries, as used by the models."""
    return with_form(read_table(spark, data_dir, "driver_races"), TEAM_FORM).select(
        *ENTRY_KEY, "team", "team_avg_points"
    )


def team_form_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute team form from earlier dates only, to avoid leaking a teammate's result from the same race."""
    form_df = with_strict_form(read_table(spark, data_dir, "driver_races"), TEAM_FORM)
    return form_df.selectExpr(
        *ENTRY_KEY, "team", "team_avg_points_count AS past_entries", "team_avg_points"
    )


def sector_mean_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing sector times with the column mean."""
    return fill_with_means(
        read_table(spark, data_dir, "driver_races").select(
            *ENTRY_KEY, *SECTOR_MEAN_COLUMNS
        ),
        SECTOR_MEAN_COLUMNS,
    )


def classic_model_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the classic models' inputs: ten numeric features, one-hot indices for team and compound, and the target."""
    return features.build_classic_frame(
        read_table(spark, data_dir, "driver_races")
    ).rows.drop("team")


def category_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the sorted label encodings for driver, team, race name and compound."""
    return train.save_vocabulary(
        read_table(spark, data_dir, "driver_races"),
        new_scratch_path(spark, "vocabulary"),
    )


def feature_scaler_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the mean and scale of the network's twelve numeric features on the training seasons."""
    inputs_df = features.build_model_inputs(read_table(spark, data_dir, "driver_races"))
    return train.save_scaler(inputs_df, new_scratch_path(spark, "scaler"))


def prepare_neural_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the network's packed inputs, scaler and vocabularies, and return the inputs with one column per feature."""
    entries_path = table_path(data_dir, "driver_races")
    output_path = new_scratch_path(spark, "network-inputs")
    return train.prepare_network_inputs(
        spark, entries_path, output_path
    ).packed.selectExpr(
        *ENTRY_KEY,
        "split",
        *(
            f"numerics[{index}] AS z_{name}"
            for index, name in enumerate(features.NETWORK_NUMERIC_FEATURES)
        ),
        *(
            f"codes[{index}] AS {name}_code"
            for index, name in enumerate(features.NETWORK_CATEGORICAL_FEATURES)
        ),
        "target",
    )


def time_series_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the training rows to five expanding-window time-series validation folds."""
    train_df = read_table(spark, data_dir, "driver_races").filter(
        split_name() == "train"
    )
    return with_time_folds(train_df.select(*ENTRY_KEY), CHRONOLOGICAL_ORDER)


def holdout_split_extents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the size and range of the training set, the holdout set and the full table."""
    return holdout.split_extents(read_table(spark, data_dir, "driver_races"))


def category_cardinality_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each categorical feature, for sizing embedding tables."""
    return holdout.estimated_cardinalities(read_table(spark, data_dir, "driver_races"))


def unseen_holdout_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the drivers, teams, races and compounds that occur in the holdout set but not in the training set."""
    return holdout.unseen_labels(read_table(spark, data_dir, "driver_races"))
