"""Check physical plans for scalability problems that timings on small data would not reveal."""

import re

import pytest
from lapframe.operators.joins import lookup_join
from lapframe.plans import features, feeds, history, laps, scoring
from lapframe.racing.scenarios import History


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.usefixtures("small_tasks")
@pytest.mark.parametrize(
    "query",
    [
        feeds.lap_nearest_weather,
        history.lap_time_bounds,
        history.correlation_matrix,
        history.driver_finish_distribution,
        features.time_series_folds,
        scoring.saved_network_scores,
        scoring.scenario_grid_sweep,
    ],
)
def test_plan_has_no_cartesian_or_nested_loop_join(spark, odd_dir, plan_of, query):
    assert not re.search("CartesianProduct|NestedLoop", plan_of(query(spark, odd_dir)))


@pytest.mark.usefixtures("small_tasks")
def test_row_numbering_avoids_single_partition_for_large_table(spark, odd_dir, plan_of):
    assert "SinglePartition" not in plan_of(features.time_series_folds(spark, odd_dir))


def test_lookup_join_does_not_broadcast_left_side(spark, plan_of):
    assert "Broadcast" not in plan_of(
        lookup_join(spark.range(10), spark.range(10**9), ["id"], "inner")
    )


def test_lap_scan_prunes_unused_columns(spark, odd_dir, plan_of):
    pruned_schema = "ReadSchema: struct<season:int,race_name:string,driver:string,session_time_ms:bigint>"
    assert pruned_schema in plan_of(laps.driver_race_weather(spark, odd_dir))
