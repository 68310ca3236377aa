"""Streaming ingestion and cleaning of season files."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnotnull
from pyspark.sql.types import StructType
from pyspark.sql.streaming import StreamingQuery

from lapframe import schemas
from lapframe.concurrency import run_concurrently
from lapframe.functions.racing import is_pit_lap
from lapframe.operators.joins import lookup_join, semi_join, anti_join
from lapframe.racing.rollup import clean_laps
from lapframe.sources import files, season_files
from lapframe.sources.tables import is_parquet
from lapframe.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    for_each_batch,
    read_stream,
)
from lapframe.workspace import materialize_table, create_small_dataframe

CLEANED_LAPS_TABLE = "cleaned_laps"
REJECTED_LINES_TABLE = "rejected_lines"
FILE_STATS_TABLE = "file_accounts"
_BUFFERED_LINES_TABLE = "kept_lines"

_COUNT_COLUMNS = ("laps", "timed_laps", "pit_laps", "rejected_lines")
_FILE_STATS_SCHEMA = schemas.build_schema(
    file_path=schemas.TEXT, **dict.fromkeys(_COUNT_COLUMNS, schemas.LONG)
)


def start_season_file_ingest(
    spark: SparkSession,
    raw: str,
    output_dir: str,
    cadence: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Start a query that appends cleaned laps, rejected lines and file statistics for each new season file.

    ``raw`` is either a directory tree where complete files land, or a Parquet archive to which their lines are
    appended in any order. Each micro-batch overwrites its own partition, so replays are idempotent.
    """
    is_archive = is_parquet(raw)
    if is_archive:
        stream = season_files.only_season_files(
            read_stream(spark, raw, schemas.SEASON_FILE_LINES_SCHEMA, cadence)
        )
    else:
        stream = season_files.locate_lines(
            cadence.reader(spark).options(**season_files.TREE_OPTIONS).text(raw)
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        lines = (
            _with_headers(batch_df, batch_id, output_dir)
            if is_archive
            else season_files.number_lines(batch_df, raw)
        )
        parsed = materialize_table(season_files.parse_lines(lines))
        tables = {
            CLEANED_LAPS_TABLE: clean_laps(season_files.accepted_laps(parsed)),
            REJECTED_LINES_TABLE: season_files.faulty_lines(parsed).filter(
                season_files.is_rejected()
            ),
            FILE_STATS_TABLE: _compute_file_stats(lines, parsed),
        }
        run_concurrently(
            spark,
            *(
                partial(_write, df, f"{output_dir}/{name}", batch_id)
                for name, df in tables.items()
            ),
        )

    return for_each_batch(stream, process_batch, output_dir, cadence)


def read_file_stats(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the counts of laps, timed laps, pit laps and rejected lines for each ingested file."""
    batch_stats = _read_or_empty(
        spark, f"{output_dir}/{FILE_STATS_TABLE}", _FILE_STATS_SCHEMA
    )
    return batch_stats.groupBy("file_path").agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    )


def _with_headers(batch_df: DataFrame, batch_id: int, output_dir: str) -> DataFrame:
    """Return the archived lines that are ready to parse, together with their headers.

    Headers are persisted for later batches, and lines that arrive before their header are buffered until it arrives.
    """
    path = f"{output_dir}/{_BUFFERED_LINES_TABLE}"
    join_keys = ["file_path"]
    is_header = col("line_no") == 1
    new_lines = materialize_table(batch_df)
    buffered_lines = (
        _read_or_empty(batch_df.sparkSession, path, schemas.SEASON_FILE_LINES_SCHEMA)
        .filter(col("batch") < batch_id)
        .drop("batch")
    )
    headers = materialize_table(
        new_lines.filter(is_header).unionByName(
            semi_join(buffered_lines.filter(is_header), new_lines, join_keys)
        )
    )
    _write(
        new_lines.filter(is_header).unionByName(
            anti_join(new_lines, headers, join_keys)
        ),
        path,
        batch_id,
    )

    flushed_lines = semi_join(
        buffered_lines.filter(~is_header), new_lines.filter(is_header), join_keys
    )
    return (
        semi_join(new_lines.filter(~is_header), headers, join_keys)
        .unionByName(flushed_lines)
        .unionByName(headers)
    )


def _write(rows: DataFrame, path: str, batch_id: int) -> None:
    rows.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")


def _read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    read_schema = schemas.extend_schema(schema, batch=schemas.LONG)
    return (
        spark.read.schema(read_schema).parquet(path)
        if files.exists(spark, path)
        else create_small_dataframe(spark, [], read_schema)
    )


def _compute_file_stats(lines: DataFrame, parsed: DataFrame) -> DataFrame:
    is_accepted = ~season_files.is_rejected()
    conditions = (
        is_accepted,
        is_accepted & isnotnull("lap_time"),
        is_accepted & (is_pit_lap() == 1),
        ~is_accepted,
    )
    counts = parsed.groupBy("file_path").agg(
        *(
            count_if(condition).alias(name)
            for name, condition in zip(_COUNT_COLUMNS, conditions)
        )
    )
    return lookup_join(
        lines.filter("line_no = 1").select("file_path"), counts, ["file_path"]
    ).fillna(0)
