"""Incrementally update lap tables from streams of laps, corrections and weather readings.

Records can arrive arbitrarily late, so streaming state cannot be expired with a watermark. History is persisted in
stored tables instead. Each micro-batch reads only the affected races and drivers and writes only rows that may change.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr
from pyspark.sql.streaming import StreamingQuery

from lapframe import schemas
from lapframe.functions.racing import is_pit_lap
from lapframe.operators.joins import lookup_join, semi_join
from lapframe.racing.collection import get_collectable_entries, join_nearest_weather
from lapframe.racing.laps import corrected_pace, has_lap_key, in_seconds
from lapframe.schemas import (
    DOUBLE,
    INT,
    LAP_KEY,
    LONG,
    RACE_KEY,
    RACE_DRIVER_KEY,
    TEXT,
    WEATHER_FIELDS,
)
from lapframe.sources.store import StoredTable
from lapframe.sources.tables import read_validated_table, table_path
from lapframe.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    for_each_batch,
    read_stream,
)
from lapframe.workspace import materialize_table

COLLECTED_LAPS_SCHEMA = schemas.build_schema(
    source_order=LONG,
    **schemas.ENTRY_TYPES,
    team=TEXT,
    grid_position=INT,
    finish_position=INT,
    lap_number=INT,
    lap_time=DOUBLE,
    pitted=INT,
)
RACE_PACE_SCHEMA = schemas.build_schema(
    **schemas.get_column_types(schemas.RACE_LAPS_SCHEMA, *RACE_DRIVER_KEY),
    laps=LONG,
    last_lap=INT,
    avg_lap_time=DOUBLE,
    std_lap_time=DOUBLE,
    best_lap_time=DOUBLE,
    pit_stop_count=LONG,
)
_PACE_RECORDS_SCHEMA = schemas.build_schema(
    **schemas.get_column_types(
        schemas.RACE_LAPS_SCHEMA,
        "source_order",
        *LAP_KEY,
        "lap_time_ms",
        "pit_in_ms",
        "pit_out_ms",
    )
)
_LAP_MATCH_COLUMNS = ("source_order", *RACE_KEY, "session_time_ms")
WEATHER_MATCHES_SCHEMA = schemas.build_schema(
    **schemas.get_column_types(schemas.RACE_LAPS_SCHEMA, *_LAP_MATCH_COLUMNS),
    **schemas.get_column_types(
        schemas.WEATHER_SAMPLES_SCHEMA, "sample_id", *WEATHER_FIELDS
    ),
    offset_ms=LONG,
)
_RACE_TIME_LAYOUT = {"cluster_by": ["race_name"], "sort_by": ["session_time_ms"]}


def get_collected_laps_table(spark: SparkSession, output_dir: str) -> StoredTable:
    """Return the output table of ``start_lap_collection``."""
    return StoredTable(spark, f"{output_dir}/laps", COLLECTED_LAPS_SCHEMA)


def race_pace(spark: SparkSession, output_dir: str) -> StoredTable:
    """Return the output table of ``start_race_pace``."""
    return StoredTable(
        spark, f"{output_dir}/race_pace", RACE_PACE_SCHEMA, RACE_DRIVER_KEY
    )


def get_weather_matches_table(spark: SparkSession, output_dir: str) -> StoredTable:
    """Return the output table of ``start_weather_matching``."""
    return StoredTable(
        spark,
        f"{output_dir}/weather_matches",
        WEATHER_MATCHES_SCHEMA,
        _LAP_MATCH_COLUMNS,
        **_RACE_TIME_LAYOUT,
    )


def start_lap_collection(
    spark: SparkSession,
    feeds_dir: str,
    output_dir: str,
    cadence: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Start a query that appends each lap record exactly once, enriched with event and result data as of job start."""
    static_tables = ("race_schedule", "race_results", "qualifying_results")
    collectable_entries = get_collectable_entries(
        *(read_validated_table(spark, feeds_dir, name) for name in static_tables)
    )
    entries = materialize_table(
        collectable_entries.select(
            *RACE_DRIVER_KEY, "event_date", "team", "grid_position", "finish_position"
        )
    )
    laps_table = get_collected_laps_table(spark, output_dir)

    def process_batch(laps: DataFrame, _: int) -> None:
        laps_table.append_new(
            lookup_join(laps, entries, RACE_DRIVER_KEY, "inner"), "source_order"
        )

    laps = in_seconds(_read_feed_stream(spark, feeds_dir, "race_laps", cadence))
    lap_stream = laps.select(
        "source_order", *LAP_KEY, "lap_time", is_pit_lap().alias("pitted")
    )
    return for_each_batch(lap_stream, process_batch, output_dir, cadence)


def start_race_pace(
    spark: SparkSession,
    feeds_dir: str,
    output_dir: str,
    cadence: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Start a query that upserts each driver's pace statistics and pit stop count per race.

    A correction can retract a best lap, which a running aggregate cannot undo, so the driver-races in each
    micro-batch are recomputed from their stored records.
    """
    records_table = StoredTable(
        spark, f"{output_dir}/lap_records", _PACE_RECORDS_SCHEMA
    )
    pace_table = race_pace(spark, output_dir)

    def process_batch(laps: DataFrame, batch_id: int) -> None:
        existing_laps = semi_join(
            records_table.read_around(laps), laps, RACE_DRIVER_KEY
        )
        pace_table.append(corrected_pace(existing_laps.unionByName(laps)), batch_id)
        records_table.append(laps, batch_id)

    lap_stream = (
        _read_feed_stream(spark, feeds_dir, "race_laps", cadence)
        .filter(has_lap_key())
        .select(_PACE_RECORDS_SCHEMA.names)
    )
    return for_each_batch(lap_stream, process_batch, output_dir, cadence)


def start_weather_matching(
    spark: SparkSession,
    feeds_dir: str,
    output_dir: str,
    cadence: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Start a query that joins laps to the nearest weather reading and rematches them if a new one may be closer.

    Both feeds are unioned into one query, so a single writer processes all laps and readings in a consistent order.
    """
    readings_table = StoredTable(
        spark,
        f"{output_dir}/readings",
        schemas.WEATHER_SAMPLES_SCHEMA,
        **_RACE_TIME_LAYOUT,
    )
    matches_table = get_weather_matches_table(spark, output_dir)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_laps = batch_df.filter("source_order IS NOT NULL").select(
            *_LAP_MATCH_COLUMNS
        )
        new_readings = batch_df.filter("source_order IS NULL").select(
            schemas.WEATHER_SAMPLES_SCHEMA.names
        )
        existing_readings = semi_join(
            readings_table.read_around(batch_df), batch_df, RACE_KEY
        )
        laps = (
            new_laps.unionByName(
                _find_laps_to_rematch(matches_table, existing_readings, new_readings)
            )
            if matches_table.exists()
            else new_laps
        )
        matches_table.append(
            join_nearest_weather(
                laps, existing_readings.unionByName(new_readings)
            ).distinct(),
            batch_id,
        )
        readings_table.append(new_readings, batch_id)

    laps = _read_feed_stream(spark, feeds_dir, "race_laps", cadence).select(
        *_LAP_MATCH_COLUMNS
    )
    timed_readings = _read_feed_stream(
        spark, feeds_dir, "weather_samples", cadence
    ).filter("session_time_ms IS NOT NULL")
    return for_each_batch(
        laps.unionByName(timed_readings, allowMissingColumns=True),
        process_batch,
        output_dir,
        cadence,
    )


def _find_laps_to_rematch(
    matches_table: StoredTable, existing_readings: DataFrame, new_readings: DataFrame
) -> DataFrame:
    """Return stored laps that have no match closer than the time range of their race's new readings.

    These laps all fall between the existing readings on either side of that range, so only that interval is scanned.
    """
    time_col = "session_time_ms"
    new_ranges = new_readings.groupBy(*RACE_KEY).agg(
        F.min(time_col).alias("first"), F.max(time_col).alias("last")
    )
    readings = lookup_join(
        existing_readings.unionByName(new_readings), new_ranges, RACE_KEY, "inner"
    )
    scan_bounds = readings.groupBy(*RACE_KEY).agg(
        expr(f"max(if({time_col} < first, {time_col}, {-(2**63)}L)) AS before"),
        expr(f"min(if({time_col} > last, {time_col}, {2**63 - 1}L)) AS after"),
    )
    in_bounds = col(time_col).between(
        *scan_bounds.agg(F.min("before"), F.max("after")).first()
    )
    candidates = lookup_join(
        matches_table.read_around(new_readings).filter(in_bounds),
        new_ranges,
        RACE_KEY,
        "inner",
    )
    laps_to_rematch = candidates.filter(
        f"offset_ms IS NULL OR abs(offset_ms) >= greatest(first - {time_col}, {time_col} - last)"
    )
    return materialize_table(laps_to_rematch.select(*_LAP_MATCH_COLUMNS))


def _read_feed_stream(
    spark: SparkSession, feeds_dir: str, name: str, cadence: TriggerConfig
) -> DataFrame:
    return read_stream(
        spark, table_path(feeds_dir, name), schemas.TABLE_SCHEMAS[name], cadence
    )
