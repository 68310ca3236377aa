"""Test racing logic and its options against hand-computed results, and check approximation error bounds."""

from datetime import date
from math import ceil, floor

import pytest

from lapframe import schemas
from lapframe.plans.features import category_cardinality_approx
from lapframe.plans.history import team_lap_quantiles_approx
from lapframe.plans.history_sql import TEAM_LAP_TIMES
from lapframe.racing import features, history
from lapframe.racing.form import DRIVER_FORM, TEAM_FORM, with_form, with_strict_form
from lapframe.sources.tables import read_table
from tests.support import assert_same_rows, connect_duckdb, make_df

BASE_ROW = {"season": 2023, "race_name": "Hill Cup", "driver": "ACE"}


def entries(spark, *rows):
    return make_df(
        spark,
        schemas.DRIVER_RACES_SCHEMA,
        [BASE_ROW | {"event_date": date(2023, 5, day)} | row for day, row in rows],
    )


def collect_in_time_order(df, column):
    return [row[column] for row in df.orderBy(*schemas.CHRONOLOGICAL_ORDER).collect()]


def test_championship_points_accumulate_per_driver_and_reset_each_season(spark):
    df = entries(
        spark,
        (1, {"points": 25.0}),
        (2, {"points": None}),
        (3, {"points": 18.0, "driver": "BOB"}),
        (4, {"points": 0.5, "race_name": "A Sprint"}),
        (4, {"points": 10.0}),
        (5, {"points": 1.0, "season": 2024}),
    )
    assert collect_in_time_order(
        history.championship_points(df), "championship_points"
    ) == [25, 25, 18, 25.5, 35.5, 1]


def test_driver_form_excludes_null_finishes_and_current_race(spark):
    df = entries(
        spark,
        *(
            (day, {"finish_position": finish})
            for day, finish in enumerate([4, None, 2, 6], 1)
        ),
    )
    assert collect_in_time_order(with_form(df, DRIVER_FORM), "past_avg_pos") == [
        None,
        4,
        4,
        3,
    ]


def test_only_strict_team_form_excludes_same_race_teammate(spark):
    results = [(1, "A", 25.0), (1, "B", 18.0), (2, "A", 11.0), (2, "B", 8.0)]
    df = entries(
        spark,
        *(
            (day, {"driver": driver, "team": "X", "points": points})
            for day, driver, points in results
        ),
    )
    assert collect_in_time_order(with_form(df, TEAM_FORM), "team_avg_points") == [
        None,
        25,
        21.5,
        18,
    ]
    assert collect_in_time_order(
        with_strict_form(df, TEAM_FORM), "team_avg_points"
    ) == [None, None, 21.5, 21.5]


def test_model_inputs_do_not_leak_future_races(spark, odd_dir):
    df = read_table(spark, odd_dir, "driver_races")
    before_cutoff = "event_date < '2023-06-01'"
    assert_same_rows(
        features.build_model_inputs(df).filter(before_cutoff),
        features.build_model_inputs(df.filter(before_cutoff)),
    )


def test_feature_options(spark):
    df = entries(
        spark,
        (1, {"avg_sector1": 10.0, "finish_position": 1}),
        (2, {"finish_position": 2, "season": 2022}),
        (3, {"avg_sector1": 20.0}),
    )
    assert collect_in_time_order(features.build_model_inputs(df), "avg_sector1") == [
        10,
        0,
        20,
    ]
    options = features.FeatureOptions(
        last_training_season=2022, impute_sectors=True, drop_missing_targets=True
    )
    inputs_df = features.build_model_inputs(df, options)
    assert_same_rows(
        inputs_df.select("split", "avg_sector1"), [("test", 10.0), ("train", 15.0)]
    )


def test_one_hot_encoding_drops_first_category_and_names_features(spark):
    df = entries(
        spark,
        (1, {"team": "C", "grid_position": 3}),
        (2, {"team": "A"}),
        (3, {"team": "B"}),
    )
    feature_frame = features.build_classic_frame(
        df, features.FeatureOptions(classic_numerics=["grid_position"])
    )
    assert_same_rows(
        feature_frame.feature_names(),
        [(0, "grid_position"), (1, "team_B"), (2, "team_C")],
    )
    vectors = collect_in_time_order(feature_frame.split("train"), "features")
    assert [vector.toArray().tolist() for vector in vectors] == [
        [3, 0, 1],
        [0, 0, 0],
        [0, 1, 0],
    ]


def test_one_hot_encoding_supports_high_cardinality(spark):
    df = entries(spark, *((1, {"team": f"T{i:04}"}) for i in range(2_100)))
    feature_frame = features.build_classic_frame(
        df, features.FeatureOptions(classic_numerics=["grid_position"])
    )
    assert feature_frame.feature_names().count() == 2_100
    vectors = dict(feature_frame.split("train").select("team", "features").collect())
    assert {team: vector.indices.tolist() for team, vector in vectors.items()} == {
        f"T{i:04}": sorted({0, i}) for i in range(2_100)
    }


@pytest.mark.parametrize("tables", ["data_dir", "odd_dir"])
def test_approx_quantiles_are_within_rank_error_bound(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    groups = connect_duckdb(input_dir).sql(
        f"SELECT team, season, list(x / 1000 ORDER BY x) FROM {TEAM_LAP_TIMES} GROUP BY ALL"
    )
    lap_times = {
        (team, season): sorted_times for team, season, sorted_times in groups.fetchall()
    }
    estimates = team_lap_quantiles_approx(spark, input_dir).collect()
    assert {(row.team, row.season): row.laps for row in estimates} == {
        key: len(laps) for key, laps in lap_times.items()
    }
    for team, season, count, *quantiles in estimates:
        for level, estimate in zip(
            (0.01, 0.25, 0.5, 0.75, 0.99), quantiles, strict=True
        ):
            min_rank = max(1, floor((level - 0.001) * count))
            max_rank = min(count, ceil((level + 0.001) * count) + 1)
            assert (
                lap_times[team, season][min_rank - 1]
                <= estimate
                <= lap_times[team, season][max_rank - 1]
            )


def test_approx_cardinality_is_exact_for_small_vocabularies(spark, odd_dir):
    exact_sql = " UNION ALL ".join(
        f"SELECT '{name}', '{split}', count(*), count(DISTINCT coalesce({name}, '0')) FROM driver_races WHERE {predicate}"
        for name in features.NETWORK_CATEGORICAL_FEATURES
        for split, predicate in {
            "train": "season < 2024",
            "test": "season > 2023",
            "all": "true",
        }.items()
    )
    assert_same_rows(
        category_cardinality_approx(spark, odd_dir),
        connect_duckdb(odd_dir).sql(exact_sql).fetchall(),
    )
