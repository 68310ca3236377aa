"""Schema definitions and shared key columns for all tables."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

RACE_KEY = ("season", "race_name")
RACE_DRIVER_KEY = (*RACE_KEY, "driver")
LAP_KEY = (*RACE_DRIVER_KEY, "lap_number")
ENTRY_KEY = (*RACE_KEY, "event_date", "driver")
CHRONOLOGICAL_ORDER = ("event_date", *RACE_KEY, "driver")
FILE_LINE_KEY = ("file_path", "line_no")

SECTOR_MEAN_COLUMNS = ("avg_sector1", "avg_sector2", "avg_sector3")

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
FLOAT = FloatType()
INT = IntegerType()
LONG = LongType()
TEXT = StringType()
TIMESTAMP = TimestampNTZType()


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def extend_schema(schema: StructType, **columns: DataType) -> StructType:
    """Return a copy of ``schema`` with ``columns`` appended."""
    return StructType([*schema, *build_schema(**columns)])


def get_column_types(schema: StructType, *names: str) -> dict[str, DataType]:
    """Map the given column names to their data types, for use with ``build_schema``."""
    return {name: schema[name].dataType for name in names}


_RACE_TYPES = {"season": INT, "race_name": TEXT}
_WEATHER_TYPES = {
    "air_temperature": DOUBLE,
    "track_temperature": DOUBLE,
    "humidity": DOUBLE,
    "pressure": DOUBLE,
    "rainfall": BOOLEAN,
    "wind_speed": DOUBLE,
    "wind_direction": INT,
}
WEATHER_FIELDS = tuple(_WEATHER_TYPES)
ENTRY_TYPES = {**_RACE_TYPES, "event_date": DATE, "driver": TEXT}

RACE_SCHEDULE_SCHEMA = build_schema(
    **_RACE_TYPES, event_date=DATE, circuit_name=TEXT, country=TEXT, event_format=TEXT
)

RACE_RESULTS_SCHEMA = build_schema(
    source_order=LONG,
    **_RACE_TYPES,
    driver=TEXT,
    team=TEXT,
    grid_position=INT,
    finish_position=INT,
    points_scored=DOUBLE,
    status=TEXT,
    received_at=TIMESTAMP,
)

QUALIFYING_RESULTS_SCHEMA = build_schema(
    source_order=LONG,
    **_RACE_TYPES,
    driver=TEXT,
    qualifying_position=INT,
    q1_ms=LONG,
    q2_ms=LONG,
    q3_ms=LONG,
    received_at=TIMESTAMP,
)

RACE_LAPS_SCHEMA = build_schema(
    source_order=LONG,
    **_RACE_TYPES,
    driver=TEXT,
    lap_number=INT,
    session_time_ms=LONG,
    lap_time_ms=LONG,
    sector1_ms=LONG,
    sector2_ms=LONG,
    sector3_ms=LONG,
    tyre_compound=TEXT,
    tyre_life=DOUBLE,
    is_new_tyre=BOOLEAN,
    pit_in_ms=LONG,
    pit_out_ms=LONG,
    track_status=TEXT,
    received_at=TIMESTAMP,
)

WEATHER_SAMPLES_SCHEMA = build_schema(
    sample_id=LONG,
    **_RACE_TYPES,
    session_time_ms=LONG,
    **_WEATHER_TYPES,
    received_at=TIMESTAMP,
)

SEASON_FILE_LINES_SCHEMA = build_schema(file_path=TEXT, line_no=LONG, line_text=TEXT)

# The 33 columns of a season file, in standard order. Times are in seconds.
SEASON_LAPS_SCHEMA = build_schema(
    **_RACE_TYPES,
    event_date=DATE,
    circuit_name=TEXT,
    country=TEXT,
    driver=TEXT,
    team=TEXT,
    grid_position=INT,
    qualifying_position=INT,
    qualifying_time=DOUBLE,
    finish_position=INT,
    points_scored=DOUBLE,
    championship_points=DOUBLE,
    status=TEXT,
    lap_number=INT,
    lap_time=DOUBLE,
    sector1_time=DOUBLE,
    sector2_time=DOUBLE,
    sector3_time=DOUBLE,
    tyre_compound=TEXT,
    tyre_life=DOUBLE,
    is_new_tyre=BOOLEAN,
    pit_in_time=DOUBLE,
    pit_out_time=DOUBLE,
    pit_duration=DOUBLE,
    **_WEATHER_TYPES,
    track_status=TEXT,
)
CLEANED_LAPS_SCHEMA = extend_schema(SEASON_LAPS_SCHEMA, pitted=INT)

_DRIVER_RACE_TYPES = {
    **ENTRY_TYPES,
    "grid_position": INT,
    "finish_position": INT,
    "points": DOUBLE,
    "team": TEXT,
    "avg_lap_time": DOUBLE,
    "std_lap_time": DOUBLE,
    "best_lap_time": DOUBLE,
    "avg_sector1": DOUBLE,
    "avg_sector2": DOUBLE,
    "avg_sector3": DOUBLE,
    "main_compound": TEXT,
    "pit_stop_count": LONG,
    "status": TEXT,
    "avg_air_temp": DOUBLE,
    "avg_track_temp": DOUBLE,
    "avg_humidity": DOUBLE,
    "rain_probability": DOUBLE,
}
DRIVER_RACES_SCHEMA = build_schema(**_DRIVER_RACE_TYPES)
DRIVER_RACE_OUTCOMES_SCHEMA = build_schema(
    **_DRIVER_RACE_TYPES, is_classified=INT, position_gain=INT
)

RACE_SCENARIOS_SCHEMA = build_schema(
    scenario_id=LONG,
    driver=TEXT,
    team=TEXT,
    grid_position=INT,
    rain_probability=DOUBLE,
    main_compound=TEXT,
    avg_track_temp=DOUBLE,
)

NETWORK_EMBEDDINGS_SCHEMA = build_schema(
    category=TEXT, label=TEXT, embedding=ArrayType(FLOAT)
)
NETWORK_LAYERS_SCHEMA = build_schema(
    layer=INT, unit=INT, bias=FLOAT, weights=ArrayType(FLOAT)
)
NETWORK_SCALER_SCHEMA = build_schema(
    feature=TEXT, slot=INT, center=DOUBLE, spread=DOUBLE
)
NETWORK_VOCABULARY_SCHEMA = build_schema(
    category=TEXT, label=TEXT, code=LONG, vocabulary_size=LONG, row_count=LONG
)
NETWORK_INPUTS_SCHEMA = build_schema(
    **ENTRY_TYPES,
    split=TEXT,
    numerics=ArrayType(DOUBLE),
    codes=ArrayType(LONG),
    target=DOUBLE,
)

TABLE_SCHEMAS = {
    "race_schedule": RACE_SCHEDULE_SCHEMA,
    "race_results": RACE_RESULTS_SCHEMA,
    "qualifying_results": QUALIFYING_RESULTS_SCHEMA,
    "race_laps": RACE_LAPS_SCHEMA,
    "weather_samples": WEATHER_SAMPLES_SCHEMA,
    "season_file_lines": SEASON_FILE_LINES_SCHEMA,
    "driver_races": DRIVER_RACES_SCHEMA,
    "race_scenarios": RACE_SCENARIOS_SCHEMA,
    "network_embeddings": NETWORK_EMBEDDINGS_SCHEMA,
    "network_layers": NETWORK_LAYERS_SCHEMA,
    "network_scaler": NETWORK_SCALER_SCHEMA,
    "network_vocabulary": NETWORK_VOCABULARY_SCHEMA,
    "network_inputs": NETWORK_INPUTS_SCHEMA,
}
