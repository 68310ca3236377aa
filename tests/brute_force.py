"""Naive single-machine reference implementations used to verify the distributed models."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from lapframe.plans.features_sql import CLASSIC_MODEL_FRAME
from lapframe.racing.features import CLASSIC_NUMERIC_FEATURES
from lapframe.schemas import CHRONOLOGICAL_ORDER
from tests.support import connect_duckdb


def query_in_time_order(sql: str, data_dir: str) -> pd.DataFrame:
    """Run a DuckDB query over race entries and return the rows in chronological order."""
    return (
        connect_duckdb(data_dir)
        .sql(f"{sql} ORDER BY {', '.join(CHRONOLOGICAL_ORDER)}")
        .to_arrow_table()
        .to_pandas()
    )


def collect_column_in_time_order(df: DataFrame, column: str) -> list:
    """Collect one column from a DataFrame of race entries in chronological order."""
    return [row[column] for row in df.orderBy(*CHRONOLOGICAL_ORDER).collect()]


def build_classic_matrix(data_dir: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the feature matrix, target vector and training mask for the classic models."""
    pdf = query_in_time_order(CLASSIC_MODEL_FRAME, data_dir)
    one_hot_features = [
        pd.get_dummies(pdf[column]) for column in ("team_slot", "compound_slot")
    ]
    features = np.hstack(
        [pdf[list(CLASSIC_NUMERIC_FEATURES)], *one_hot_features]
    ).astype(float)
    return features, pdf.target.to_numpy(), (pdf.split == "train").to_numpy()


def predict_least_squares(
    features: np.ndarray, target: np.ndarray, test_features: np.ndarray
) -> np.ndarray:
    """Fit minimum-norm least squares on standardised features and return predictions for ``test_features``."""
    non_constant = np.ptp(features, axis=0) > 0
    mean = features[:, non_constant].mean(axis=0)
    std = features[:, non_constant].std(axis=0)
    coefficients = np.linalg.lstsq(
        (features[:, non_constant] - mean) / std, target - target.mean(), rcond=1e-11
    )[0]
    return target.mean() + (test_features[:, non_constant] - mean) / std @ coefficients


def fit_predict_tree(
    features: np.ndarray,
    target: np.ndarray,
    min_samples_split: int,
    min_samples_leaf: int,
    max_depth: int,
) -> np.ndarray:
    """Fit a greedy regression tree with exhaustive split search and return its in-sample predictions."""
    predictions = np.full(len(target), target.mean())
    best_sse = target.var() * len(target) - 1e-9
    if max_depth == 0 or len(target) < min_samples_split:
        return predictions
    best_split = None
    for left_mask in (
        column <= threshold for column in features.T for threshold in np.unique(column)
    ):
        if min(left_mask.sum(), (~left_mask).sum()) >= min_samples_leaf:
            sse = sum(
                target[mask].var() * mask.sum() for mask in (left_mask, ~left_mask)
            )
            if sse < best_sse:
                best_split, best_sse = left_mask, sse
    for mask in () if best_split is None else (best_split, ~best_split):
        predictions[mask] = fit_predict_tree(
            features[mask],
            target[mask],
            min_samples_split,
            min_samples_leaf,
            max_depth - 1,
        )
    return predictions


def compute_relative_rmse(
    predictions: DataFrame, prediction_col: str, data_dir: str
) -> float:
    """Return the RMSE on the full holdout set, relative to a baseline that predicts the training mean."""
    _, target, train_mask = build_classic_matrix(data_dir)
    assert (
        collect_column_in_time_order(predictions, "actual")
        == target[~train_mask].tolist()
    )
    errors = (
        np.array(collect_column_in_time_order(predictions, prediction_col))
        - target[~train_mask]
    )
    return float(
        np.linalg.norm(errors)
        / np.linalg.norm(target[train_mask].mean() - target[~train_mask])
    )
