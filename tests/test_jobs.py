"""Tests for batch job output and idempotency across reruns and restarts."""

import csv
import inspect

import pytest

from lapframe import cli
from lapframe.jobs import refresh
from lapframe.jobs.form_state import FormState, update_form
from lapframe.plans import history_sql, updates_sql
from lapframe.plans.updates import FEED_CUTOFF
from lapframe.sources.tables import read_table, table_path
from tests.odd_tables import odd_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    list_data_files,
    write_part,
)


def read_csv_rows(directory):
    rows = []
    for path in sorted(list_data_files(directory)):
        with path.open(newline="", encoding="utf-8") as file:
            rows += csv.DictReader(file)
    return rows


def filter_before_cutoff(feed_df):
    return feed_df.filter(~refresh.received_since(FEED_CUTOFF))


def test_season_refresh_is_idempotent_and_preserves_unaffected_files(
    spark, odd_dir, tmp_path, small_tasks
):
    laps_df = read_table(spark, odd_dir, "race_laps")
    lap_table = refresh.get_lap_table(spark, str(tmp_path / "laps"))
    lap_table.overwrite(filter_before_cutoff(laps_df))
    unaffected_files = {
        path for path in lap_table.read().inputFiles() if "season=2022" in path
    }
    for _ in range(2):
        assert refresh.refresh_lap_seasons(
            spark, odd_dir, lap_table.folder, FEED_CUTOFF
        ) == [2023, 2024, 2025]
    assert_same_rows(lap_table.read(), laps_df)
    assert unaffected_files and unaffected_files <= set(lap_table.read().inputFiles())


def test_first_form_update_bootstraps_state_and_start_resets_it(
    spark, odd_dir, tmp_path
):
    state = FormState(spark, str(tmp_path / "state"))
    for is_new in (False, True):
        rows = [
            row
            for row in odd_tables()["driver_races"]
            if (row["event_date"].year >= 2024) == is_new
        ]
        write_part(tmp_path / str(is_new), "driver_races", rows)
        update_form(
            spark, table_path(str(tmp_path / str(is_new)), "driver_races"), state.folder
        )
    assert_matches_sql(
        state.entry_form.read(), updates_sql.FORM_INCREMENTAL_UPDATE, odd_dir
    )
    state.start(read_table(spark, odd_dir, "driver_races"))
    assert state.entry_form.read().isEmpty()


def test_driver_races_refresh_requires_initial_load(spark, odd_dir, tmp_path):
    with pytest.raises(FileNotFoundError, match="no table yet"):
        refresh.refresh_driver_races(spark, odd_dir, str(tmp_path), FEED_CUTOFF)


def test_cli_runs_query_by_name(spark, odd_dir, tmp_path):
    cli.main(["query", "history.entry_counts", odd_dir, str(tmp_path)])
    assert_matches_sql(
        spark.read.parquet(table_path(str(tmp_path), "entry_counts")),
        history_sql.ENTRY_COUNTS,
        odd_dir,
    )
    with pytest.raises(ValueError, match="no query"):
        cli.main(["query", "entry_counts", odd_dir, str(tmp_path)])


@pytest.mark.parametrize("name", cli.COMMANDS)
def test_command_arguments_match_job_signature(name):
    command = cli.COMMANDS[name]
    since_args = ["--since", "2023-06-25"] if "--since" in command.options.flags else []
    job, job_kwargs = cli.parse_command([name, *command.operands, *since_args])
    bound_args = inspect.signature(job).bind("session", **job_kwargs).arguments
    assert all(bound_args[operand] == operand for operand in command.operands)
