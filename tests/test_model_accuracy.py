"""Evaluate the full-size training queries on the held-out seasons of the shared tables."""

import numpy as np
import pytest
from lapframe.plans import training
from lapframe.plans.feeds_sql import FEEDS_TO_DRIVER_RACES
from lapframe.racing.features import build_classic_frame
from lapframe.sources.tables import read_table
from tests.brute_force import compute_relative_rmse
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def shared_frame(spark, data_dir):
    return build_classic_frame(
        read_table(spark, data_dir, "driver_races")
    ).materialized()


def test_random_forest_meets_rmse_threshold(spark, data_dir):
    assert (
        compute_relative_rmse(
            training.random_forest_predictions(spark, data_dir), "prediction", data_dir
        )
        <= 0.7
    )


def test_forest_top_features_include_grid_position_and_is_classified(spark, data_dir):
    ranks, features, importances = zip(
        *sorted(training.forest_top_features(spark, data_dir).collect())
    )
    assert (
        ranks == tuple(range(1, 11))
        and list(importances) == sorted(importances, reverse=True)
        and sum(importances) <= 1
    )
    assert {"grid_position", "is_classified"} <= set(features[:5])


def test_compact_network_predictions_match_after_reload(spark, data_dir):
    predictions_df = training.model_save_reload(spark, data_dir)
    assert compute_relative_rmse(predictions_df, "prediction", data_dir) <= 0.8
    assert_same_rows(
        predictions_df.drop("prediction"),
        training.neural_compact_predictions(spark, data_dir),
    )
    assert_same_rows(
        predictions_df.drop("prediction"), predictions_df.drop("reloaded_prediction")
    )


def test_wide_network_meets_rmse_threshold(spark, data_dir, caplog):
    assert (
        compute_relative_rmse(
            training.train_neural_model(spark, data_dir), "dl_pred", data_dir
        )
        <= 0.85
    )
    assert "dl_pred was not merged" in caplog.text
