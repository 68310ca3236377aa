"""Compare distributed least squares with a NumPy reference fitted on the full matrix."""

import numpy as np
import pandas as pd
import pytest
from lapframe.plans import training
from lapframe.plans.features_sql import (
    EARLIER_DATES,
    MODEL_INPUTS,
    SECTOR_MEAN_IMPUTATION,
    TEAM_FORM_STRICT,
)
from lapframe.racing.features import CLASSIC_NUMERIC_FEATURES, PRE_RACE_NUMERIC_FEATURES
from lapframe.schemas import SECTOR_MEAN_COLUMNS
from tests.brute_force import (
    build_classic_matrix,
    collect_column_in_time_order,
    query_in_time_order,
    predict_least_squares,
)
from tests.odd_tables import odd_tables
from tests.support import assert_same_rows, write_part


@pytest.fixture(params=["data_dir", "odd_dir"])
def tables(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize(
    "tables", ["data_dir", "odd_dir", "many_teams_dir"], indirect=True
)
def test_holdout_predictions_match_numpy(spark, tables):
    features, target, is_train = build_classic_matrix(tables)
    actual = collect_column_in_time_order(
        training.linear_regression_predictions(spark, tables), "prediction"
    )
    assert actual == pytest.approx(
        predict_least_squares(
            features[is_train], target[is_train], features[~is_train]
        ),
        abs=1e-8,
    )


def test_cross_validation_fits_each_fold_on_preceding_rows(spark, tables):
    features, target, is_train = build_classic_matrix(tables)
    features = features[is_train]
    target = target[is_train]
    n_val = int(is_train.sum()) // 6
    expected = []
    for fold in range(5):
        n_train = len(target) - (5 - fold) * n_val
        errors = (
            predict_least_squares(
                features[:n_train],
                target[:n_train],
                features[n_train : n_train + n_val],
            )
            - target[n_train : n_train + n_val]
        )
        expected.append(
            (
                fold,
                n_train,
                n_val,
                float(np.mean(errors**2) ** 0.5),
                float(np.mean(np.abs(errors))),
            )
        )
    assert_same_rows(training.linear_cross_validation(spark, tables), expected)


def test_pre_race_forecast_matches_numpy(spark, tables):
    pdf = query_in_time_order(
        f"""SELECT season, finish_position, grid_position, avg(finish_position) OVER d AS a, avg(points) OVER d AS b,
                   if(team IS NULL, NULL, avg(points) OVER (PARTITION BY team {EARLIER_DATES})) AS c
            FROM driver_races WINDOW d AS (PARTITION BY driver {EARLIER_DATES})""",
        tables,
    )
    features = pdf.iloc[:, 2:].fillna(0).to_numpy()
    is_train = (pdf.season <= 2023) & pdf.finish_position.notna()
    expected = predict_least_squares(
        features[is_train],
        pdf.finish_position[is_train].to_numpy(),
        features[pdf.season > 2023],
    )
    assert collect_column_in_time_order(
        training.pre_race_forecast(spark, tables), "prediction"
    ) == pytest.approx(expected)


def test_feature_set_rmse_matches_numpy_and_improves_with_in_race_features(
    spark, data_dir
):
    pdf = query_in_time_order(f"SELECT * FROM {MODEL_INPUTS}", data_dir)
    target = pdf.target.to_numpy()
    is_train = (pdf.split == "train").to_numpy()
    imputed_pdf = pdf.assign(
        **query_in_time_order(SECTOR_MEAN_IMPUTATION, data_dir)[
            list(SECTOR_MEAN_COLUMNS)
        ]
    )
    strict_pdf = pdf.assign(
        team_avg_points=query_in_time_order(
            TEAM_FORM_STRICT, data_dir
        ).team_avg_points.fillna(0)
    )

    def compute_rmse(
        input_pdf,
        numeric_cols=CLASSIC_NUMERIC_FEATURES,
        categorical_cols=("team", "main_compound"),
    ):
        features = pd.get_dummies(
            input_pdf[[*numeric_cols, *categorical_cols]], drop_first=True
        ).to_numpy(float)
        predictions = predict_least_squares(
            features[is_train], target[is_train], features[~is_train]
        )
        return np.mean((predictions - target[~is_train]) ** 2) ** 0.5

    rmse = {
        row.feature_set: row.rmse
        for row in training.feature_set_comparison(spark, data_dir).collect()
    }
    expected = {
        "standard": compute_rmse(pdf),
        "imputed_sectors": compute_rmse(imputed_pdf),
        "strict_team_form": compute_rmse(strict_pdf),
    }
    assert rmse == pytest.approx(
        expected
        | {
            "no_race_measures": compute_rmse(
                strict_pdf, PRE_RACE_NUMERIC_FEATURES, ["team"]
            )
        },
        rel=1e-9,
    )
    assert rmse["standard"] < rmse["no_race_measures"] < target[~is_train].std()


def test_empty_training_set_yields_null_predictions_and_no_folds(spark, tmp_path):
    write_part(
        tmp_path,
        "driver_races",
        [row for row in odd_tables()["driver_races"] if row["season"] > 2023],
    )
    predictions_df = training.linear_regression_predictions(spark, str(tmp_path))
    assert set(collect_column_in_time_order(predictions_df, "prediction")) == {None}
    assert training.linear_cross_validation(spark, str(tmp_path)).isEmpty()
