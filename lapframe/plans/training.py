"""Queries that train, tune and compare the finishing-position models."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from lapframe.concurrency import run_concurrently
from lapframe.jobs import reports, train, workflow
from lapframe.models.ensembles import fit_boosting, fit_forest
from lapframe.models.linear import cross_validate_linear, fit_linear, linear_holdout
from lapframe.models.network import load_network, save_network
from lapframe.models.network_training import train_network
from lapframe.models.perceptron import COMPACT
from lapframe.models.tuning import tune_forest
from lapframe.operators.folds import with_time_folds
from lapframe.operators.statistics import regression_metrics
from lapframe.racing.features import (
    PRE_RACE_NUMERIC_FEATURES,
    ClassicFrame,
    FeatureOptions,
    build_classic_frame,
    build_model_inputs,
    build_pre_race_inputs,
)
from lapframe.schemas import (
    CHRONOLOGICAL_ORDER,
    DOUBLE,
    ENTRY_KEY,
    INT,
    LONG,
    build_schema,
)
from lapframe.sources.tables import read_table, table_path
from lapframe.workspace import (
    materialize_table,
    new_scratch_path,
    create_small_dataframe,
)

TOP_FEATURES = 10

FEATURE_SETS = {
    "standard": FeatureOptions(),
    "imputed_sectors": FeatureOptions(impute_sectors=True),
    "strict_team_form": FeatureOptions(strict_team_form=True),
    "no_race_measures": FeatureOptions(
        strict_team_form=True,
        classic_numerics=PRE_RACE_NUMERIC_FEATURES,
        classic_indicators=("team",),
    ),
}


def linear_regression_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return holdout predictions from a least-squares regression on the standardised features."""
    return _select_actual_and_prediction(
        linear_holdout(_load_classic_frame(spark, data_dir))
    )


def linear_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate the linear model on five expanding-window folds and return the error per fold."""
    features_df, feature_count = _load_classic_frame(spark, data_dir).linear_inputs()
    return cross_validate_linear(
        with_time_folds(features_df.filter("split = 'train'"), CHRONOLOGICAL_ORDER),
        feature_count,
    )


def pre_race_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return holdout predictions using only pre-race features: grid position, driver form and team form."""
    features_df = materialize_table(
        build_pre_race_inputs(read_table(spark, data_dir, "driver_races"))
    )
    model = fit_linear(
        features_df.filter("split = 'train' AND target IS NOT NULL"),
        len(PRE_RACE_NUMERIC_FEATURES),
    )
    return _select_actual_and_prediction(
        model.predict(features_df.filter("split = 'test'"))
    )


def feature_set_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the linear model's holdout error across ``FEATURE_SETS`` to measure the effect of data leakage."""
    entries = read_table(spark, data_dir, "driver_races")

    def evaluate(name: str) -> DataFrame:
        frame = build_classic_frame(entries, FEATURE_SETS[name]).materialized()
        return regression_metrics(linear_holdout(frame), "target", {name: "prediction"})

    metrics = run_concurrently(
        spark, *(partial(evaluate, name) for name in FEATURE_SETS)
    )
    return reduce(DataFrame.unionByName, metrics).withColumnRenamed(
        "model", "feature_set"
    )


def random_forest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return holdout predictions from a random forest of 100 trees of depth 10."""
    frame = _load_classic_frame(spark, data_dir)
    return _select_actual_and_prediction(
        fit_forest(frame).predict(frame.rows.filter("split = 'test'"))
    )


def forest_top_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the random forest's top ten features by importance."""
    importances = fit_forest(_load_classic_frame(spark, data_dir)).importances
    return importances.filter(f"importance_rank <= {TOP_FEATURES}").select(
        "importance_rank", "feature", "importance"
    )


def forest_random_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a ten-trial random search on five time-ordered folds, refit the best forest and return the trials."""
    return tune_forest(_load_classic_frame(spark, data_dir)).trials


def gradient_boosting_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return holdout predictions from 200 gradient-boosted trees of depth 5."""
    frame = _load_classic_frame(spark, data_dir)
    return _select_actual_and_prediction(
        fit_boosting(frame).predict(frame.split("test"))
    )


def boosting_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the gradient-boosted model's feature importances by feature name."""
    return train.export_importances(
        fit_boosting(_load_classic_frame(spark, data_dir)),
        new_scratch_path(spark, "importance"),
    )


def train_classic_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the linear, tuned forest and boosted models, and export their holdout predictions."""
    return train.train_classic(
        spark, table_path(data_dir, "driver_races"), new_scratch_path(spark, "models")
    )


def neural_compact_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return holdout predictions from the compact embedding network trained with dropout."""
    features_df = _load_model_inputs(spark, data_dir)
    output_dir = new_scratch_path(spark, "network")
    run = train_network(
        train.pack_network_inputs(features_df, f"{output_dir}/inputs"),
        COMPACT,
        f"{output_dir}/training",
    )
    return _select_actual_and_prediction(
        run.network.predict(features_df.filter("split = 'test'"))
    )


def neural_training_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the compact network halfway, resume using only the saved files, and return the loss per epoch."""
    output_dir = new_scratch_path(spark, "network")
    inputs = train.prepare_network_inputs(
        spark, table_path(data_dir, "driver_races"), f"{output_dir}/inputs"
    )
    train_network(
        inputs, COMPACT, f"{output_dir}/training", stop_after=COMPACT.epochs // 2
    )

    saved_inputs = train.read_network_inputs(spark, f"{output_dir}/inputs")
    run = train_network(saved_inputs, COMPACT, f"{output_dir}/training")
    epoch_metrics = [
        (epoch, run.train_rows, loss) for epoch, loss in enumerate(run.losses, start=1)
    ]
    return create_small_dataframe(
        spark, epoch_metrics, build_schema(epoch=INT, train_rows=LONG, train_mse=DOUBLE)
    )


def model_save_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return holdout predictions from a trained network and from its saved and reloaded copy."""
    features_df = _load_model_inputs(spark, data_dir)
    output_dir = new_scratch_path(spark, "network")
    inputs = train.pack_network_inputs(features_df, f"{output_dir}/inputs")
    network = train_network(inputs, COMPACT, f"{output_dir}/training").network
    save_network(network, inputs.vocabulary, COMPACT, output_dir)
    predictions = load_network(spark, output_dir).predict(
        network.predict(features_df.filter("split = 'test'")), "reloaded_prediction"
    )
    return _select_actual_and_prediction(predictions, "reloaded_prediction")


def train_neural_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the wide embedding network, and return its holdout predictions."""
    entries_path = table_path(data_dir, "driver_races")
    output_dir = new_scratch_path(spark, "models")
    return train.train_neural(
        spark,
        entries_path,
        f"{output_dir}/network",
        f"{output_dir}/{train.PREDICTIONS}",
    )


def model_evaluation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train all four models and compare them on the holdout by RMSE, MAE and R2."""
    entries_path = table_path(data_dir, "driver_races")
    output_dir = new_scratch_path(spark, "models")
    predictions_path = f"{output_dir}/{train.PREDICTIONS}"
    train.train_classic(spark, entries_path, output_dir)
    train.train_neural(spark, entries_path, f"{output_dir}/network", predictions_path)
    return reports.write_model_evaluation(
        spark, predictions_path, f"{output_dir}/evaluation"
    )["model_metrics"]


def feeds_to_predictions(
    spark: SparkSession,
    data_dir: str,
    settings: train.ModelSettings = train.DEFAULT_MODELS,
) -> DataFrame:
    """Run the end-to-end pipeline from the raw feeds to the four models' holdout predictions."""
    return workflow.run_workflow(
        spark, data_dir, new_scratch_path(spark, "workflow"), settings
    )


def _load_classic_frame(spark: SparkSession, data_dir: str) -> ClassicFrame:
    return build_classic_frame(
        read_table(spark, data_dir, "driver_races")
    ).materialized()


def _load_model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize_table(
        build_model_inputs(read_table(spark, data_dir, "driver_races"))
    )


def _select_actual_and_prediction(
    predictions: DataFrame, *extra_cols: str
) -> DataFrame:
    return predictions.selectExpr(
        *ENTRY_KEY, "target AS actual", "prediction", *extra_cols
    )
