"""Test table reads, writes, rewrites and crash recovery. The corrupt files are synthetic."""

import gzip
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import expr

from lapframe import schemas
from lapframe.sources import files
from lapframe.sources.csv_tables import read_csv, write_csv
from lapframe.sources.store import StoredTable
from lapframe.sources.tables import read_validated_table, read_table, table_path
from lapframe.workspace import get_checkpoint_dir
from tests.odd_tables import EDGE_CASE_STRINGS
from tests.support import assert_same_rows, list_data_files, make_df, stopping_at

RESULTS_SCHEMA = schemas.build_schema(
    season=schemas.INT, race_name=schemas.TEXT, points=schemas.INT
)


def test_csv_round_trip_preserves_edge_case_strings(spark, tmp_path):
    texts = [
        *EDGE_CASE_STRINGS,
        None,
        "a\nb",
        "a\r\nb",
        "\r",
        "\t",
        '"',
        '""',
        '\\"',
        "#x",
        "a\0b",
        "NaN",
        "x" * 50_000,
    ]
    df = make_df(
        spark,
        "first string, number double, last string",
        [(text, 0.1 + 0.2, text) for text in texts],
    )
    for _ in range(2):
        write_csv(df, str(tmp_path / "table"))
    assert sorted(
        read_csv(spark, str(tmp_path / "table"), df.schema).collect(), key=repr
    ) == sorted(df.collect(), key=repr)


def test_read_csv_rejects_missing_files_and_header_mismatch(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_csv(spark, str(tmp_path / "absent"), RESULTS_SCHEMA)
    with pytest.raises(FileNotFoundError):
        read_csv(spark, str(tmp_path), RESULTS_SCHEMA)
    (tmp_path / "part.csv").write_text("race_name,season,points\nHill Cup,2023,1\n")
    with pytest.raises(ValueError, match="has the columns"):
        read_csv(spark, str(tmp_path), RESULTS_SCHEMA)


def test_write_csv_limits_records_per_file(spark, tmp_path, small_tasks):
    write_csv(spark.range(40).coalesce(1), str(tmp_path / "table"))
    assert [
        len(path.read_text().splitlines()) for path in sorted(list_data_files(tmp_path))
    ] == [17, 17, 9]


def test_validated_read_rejects_missing_table_and_schema_mismatch(
    spark, odd_dir, tmp_path
):
    with pytest.raises(FileNotFoundError):
        read_validated_table(spark, str(tmp_path), "race_schedule")
    invalid_df = (
        read_table(spark, odd_dir, "race_schedule")
        .drop("country")
        .withColumn("season", expr("string(season)"))
    )
    invalid_df.write.parquet(table_path(str(tmp_path), "race_schedule"))
    with pytest.raises(
        ValueError,
        match="season should be int but is string; country should be string but is missing",
    ):
        read_validated_table(spark, str(tmp_path), "race_schedule")


def test_truncated_json_file_is_treated_as_missing(spark, tmp_path):
    path = tmp_path / "note.json"
    files.write_json(spark, str(path), {"finished": True})
    assert files.read_json(spark, str(path)) == {"finished": True}
    path.write_bytes(path.read_bytes()[:5])
    assert files.read_json(spark, str(path)) is None


def test_cluster_requires_explicit_checkpoint_dir():
    def make_stub_session(master):
        context = SimpleNamespace(
            master=master,
            getCheckpointDir=lambda: None,
            setCheckpointDir=checkpoint_dirs.append,
        )
        return SimpleNamespace(sparkContext=context, conf={})

    checkpoint_dirs = []
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_stub_session("yarn"))
    assert [get_checkpoint_dir(make_stub_session("local[2]"))] == checkpoint_dirs


@pytest.fixture
def store(spark, tmp_path):
    table = StoredTable(
        spark,
        str(tmp_path / "results"),
        RESULTS_SCHEMA,
        schemas.RACE_KEY,
        cluster_by=["race_name"],
    )
    table.overwrite(
        make_df(
            spark,
            RESULTS_SCHEMA,
            [(season, f"race {n}", 0) for season in (2022, 2023) for n in range(2_000)],
        )
    )
    return table


def test_large_change_set_falls_back_to_partition_lookup(spark, store):
    assert store.read_around(store.read().filter("season = 2022")).count() == 2_000


def test_crash_before_or_during_commit_preserves_existing_rows(spark, store):
    updates_df = make_df(spark, RESULTS_SCHEMA, [(2023, "race 3", 25)])
    with stopping_at(files, "write_json"):
        store.append(updates_df)
    (Path(store.path) / "_manifest_0.json").write_text('{"version": 2, "segm')
    assert_same_rows(store.read().groupBy("points").count(), [(0, 4_000)])
    store.append(updates_df)
    assert_same_rows(store.read().groupBy("points").count(), [(0, 3_999), (25, 1)])
