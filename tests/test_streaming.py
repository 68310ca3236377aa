"""Tests that streaming results are independent of input batching, arrival order and restarts."""

from pathlib import Path

import pytest
from lapframe.plans import season_files_sql, streams_sql
from lapframe.sources.store import StoredTable
from lapframe.sources.tables import table_path
from lapframe.streaming import form, laps, scenarios, season_files
from lapframe.streaming.runner import TriggerConfig
from tests.odd_tables import odd_tables
from tests.support import (
    assert_matches_sql,
    list_data_files,
    count_parquet_rows,
    stopping_at,
    write_part,
    write_archive_files,
)

NUM_PARTS = 3


def write_input_part(input_dir, table_names, part):
    for name in table_names:
        write_part(input_dir, name, odd_tables()[name][part::NUM_PARTS], part)


def delete_last_commit(output_dir):
    """Delete the latest checkpoint commit to simulate a crash between a batch's last write and its commit."""
    last_commit = max(
        list_data_files(Path(output_dir) / "checkpoint" / "commits"),
        key=lambda path: int(path.name),
    )
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink()


STREAM_CASES = [
    pytest.param(
        ["race_laps"],
        laps.start_lap_collection,
        lambda *args: laps.get_collected_laps_table(*args).read(),
        streams_sql.STREAM_LAP_COLLECTION,
        id="lap_collection",
    ),
    pytest.param(
        ["race_laps"],
        laps.start_race_pace,
        lambda *args: laps.race_pace(*args).read(),
        streams_sql.STREAM_DRIVER_RACE_PACE,
        id="race_pace",
    ),
    pytest.param(
        ["race_laps", "weather_samples"],
        laps.start_weather_matching,
        lambda *args: laps.get_weather_matches_table(*args)
        .read()
        .drop("session_time_ms", "offset_ms"),
        streams_sql.STREAM_LAP_WEATHER,
        id="weather_matching",
    ),
    pytest.param(
        ["race_results"],
        form.start_form_totals,
        form.current_form,
        streams_sql.STREAM_FORM_TOTALS,
        id="form",
    ),
]


@pytest.mark.parametrize(("streamed", "start", "read", "sql"), STREAM_CASES)
def test_out_of_order_stream_with_restarts_matches_batch_result(
    spark, configure, tmp_path, streamed, start, read, sql
):
    configure({"spark.lapframe.tableBuckets": 2})
    input_dir = tmp_path / "feeds"
    output_dir = str(tmp_path / "output")
    for name in {"race_schedule", "race_results", "qualifying_results"} - set(streamed):
        write_part(input_dir, name, odd_tables()[name])

    def run_stream():
        start(spark, str(input_dir), output_dir).awaitTermination()

    write_input_part(input_dir, streamed, 0)
    run_stream()
    delete_last_commit(output_dir)
    run_stream()
    assert_matches_sql(read(spark, output_dir), sql, input_dir)

    write_input_part(input_dir, streamed, 1)
    with stopping_at(StoredTable, "append"):
        run_stream()
    for name in streamed:
        write_input_part(input_dir, [name], 2)
        run_stream()
    delete_last_commit(output_dir)
    run_stream()
    assert_matches_sql(read(spark, output_dir), sql, input_dir)


@pytest.mark.parametrize(
    ("start", "read", "sql"),
    [case.values[1:] for case in STREAM_CASES[1:3]],
    ids=["pace", "weather"],
)
def test_small_batches_for_large_race_write_only_changed_rows(
    spark, tmp_path, start, read, sql
):
    input_dir = tmp_path / "feeds"
    output_dir = tmp_path / "output"
    race_key = {"season": 2023, "race_name": "Open meeting"}

    def ingest_and_count_written_rows(part, lap_indices, sample_times_ms):
        lap_rows = [
            race_key
            | {
                "source_order": 10_000 * part + n,
                "driver": f"D{n % 50}",
                "lap_number": n // 50,
            }
            | {"session_time_ms": 10 * n, "lap_time_ms": 90_000 + n + part}
            for n in lap_indices
        ]
        weather_rows = [
            race_key | {"sample_id": time_ms, "session_time_ms": time_ms}
            for time_ms in sample_times_ms
        ]
        write_part(input_dir, "race_laps", lap_rows, part)
        write_part(input_dir, "weather_samples", weather_rows, part)
        existing_files = list_data_files(output_dir)
        start(spark, str(input_dir), str(output_dir)).awaitTermination()
        return count_parquet_rows(list_data_files(output_dir) - existing_files)

    assert (
        ingest_and_count_written_rows(0, range(5_000), range(0, 50_000, 100)) >= 5_000
    )
    row_counts = [
        ingest_and_count_written_rows(
            part, [5_000 + part, 600 * part], [6_000 * part + 50]
        )
        for part in range(1, 8)
    ]
    assert max(row_counts) <= 120 and sum(row_counts) <= 250
    assert_matches_sql(read(spark, str(output_dir)), sql, input_dir)


def test_revision_retracts_result_from_previous_team(spark, tmp_path):
    base_row = odd_tables()["race_results"][0] | {
        "driver": "ACE",
        "finish_position": 2,
        "points_scored": 0.1,
    }
    for part, (source_order, team) in enumerate([(1, "Old"), (3, "New"), (2, "Stale")]):
        write_part(
            tmp_path,
            "race_results",
            [base_row | {"source_order": source_order, "team": team}],
            part,
        )
    form.start_form_totals(
        spark, str(tmp_path), str(tmp_path / "out"), TriggerConfig(files_per_batch=1)
    ).awaitTermination()
    form_df = form.current_form(spark, str(tmp_path / "out"))
    assert sorted(map(tuple, form_df.collect())) == [
        ("driver", "ACE", 1, 2, 0.1),
        ("team", "New", 1, 2, 0.1),
    ]


def test_season_files_are_ingested_incrementally_exactly_once(spark, odd_dir, tmp_path):
    raw_dir = tmp_path / "raw"
    output_dir = str(tmp_path / "output")
    for is_late in (False, True):
        write_archive_files(
            raw_dir,
            [
                line
                for line in odd_tables()["season_file_lines"]
                if ("late" in line["file_path"]) == is_late
            ],
        )
        season_files.start_season_file_ingest(
            spark, str(raw_dir), output_dir, TriggerConfig(files_per_batch=3)
        ).awaitTermination()
        delete_last_commit(output_dir)

    assert_matches_sql(
        season_files.read_file_stats(spark, output_dir),
        streams_sql.STREAM_SEASON_FILE_INGEST,
        odd_dir,
    )
    expected_sql_by_table = {
        season_files.CLEANED_LAPS_TABLE: f"SELECT * EXCLUDE (lap_order) FROM ({season_files_sql.CLEAN_SEASON_LAPS})",
        season_files.REJECTED_LINES_TABLE: f"{season_files_sql.SEASON_FILE_REJECTS} AND rejected",
    }
    for table, sql in expected_sql_by_table.items():
        assert_matches_sql(
            spark.read.parquet(f"{output_dir}/{table}").drop("batch"), sql, odd_dir
        )


def test_archived_lines_may_arrive_before_or_after_their_header(
    spark, odd_dir, tmp_path
):
    archive_path = table_path(str(tmp_path), "season_file_lines")
    output_dir = str(tmp_path / "output")
    for part in range(NUM_PARTS):
        write_input_part(tmp_path, ["season_file_lines"], part)
    for _ in range(2):
        season_files.start_season_file_ingest(
            spark, archive_path, output_dir, TriggerConfig(files_per_batch=1)
        ).awaitTermination()
        delete_last_commit(output_dir)
    assert_matches_sql(
        season_files.read_file_stats(spark, output_dir),
        streams_sql.STREAM_SEASON_FILE_INGEST,
        odd_dir,
    )


def test_scenario_scoring_is_idempotent_on_replay(spark, odd_dir, tmp_path):
    output_dir = str(tmp_path / "output")
    input_paths = (
        table_path(str(tmp_path), "race_scenarios"),
        table_path(odd_dir, "driver_races"),
        odd_dir,
    )
    for part in range(NUM_PARTS):
        write_input_part(tmp_path, ["race_scenarios"], part)
        scenarios.start_scenario_scoring(
            spark, *input_paths, output_dir
        ).awaitTermination()
        delete_last_commit(output_dir)
    assert_matches_sql(
        scenarios.read_predictions(spark, output_dir),
        streams_sql.STREAM_SCENARIO_SCORING,
        odd_dir,
    )
