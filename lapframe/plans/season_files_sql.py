"""DuckDB SQL equivalents of the queries in ``season_files``."""

from lapframe.plans.feeds_sql import (
    COLLECT_SEASON_LAPS,
    IS_CLASSIFIED,
    driver_race_rollup_sql,
)
from lapframe.schemas import SEASON_LAPS_SCHEMA

SEASON_LINES = r"""(
    SELECT *, list_transform(
        regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^,]*)', 1),
        lambda field: if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)) AS fields
    FROM season_file_lines WHERE regexp_full_match(file_path, '(?s)(.*/)?season_[^/]*\.csv')
)"""


def _text(name: str) -> str:
    return f"nullif(nullif(nullif(nullif(fields[list_position(names, '{name}')], ''), 'nan'), 'NaN'), 'None')"


def _cast_column_sql(name: str, kind: str) -> str:
    text_col = f"{name}_text"
    number_sql = f"try_cast({text_col} AS DOUBLE)"
    is_number = rf"regexp_full_match({text_col}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite({number_sql})"
    is_date = rf"regexp_full_match({text_col}, '\d\d\d\d-\d\d-\d\d( 00:00:00)?') AND {text_col} NOT LIKE '0000%'"
    return {
        "string": text_col,
        "double": f"CASE WHEN {is_number} THEN {number_sql} END",
        "int": f"CASE WHEN {is_number} AND {number_sql} = floor({number_sql}) THEN try_cast({number_sql} AS INT) END",
        "boolean": f"CASE WHEN {text_col} IN ('True', 'False') THEN {text_col} = 'True' END",
        "date": f"CASE WHEN {is_date} THEN try_cast({text_col}[:10] AS DATE) END",
    }[kind]


_TEXTS = ", ".join(f"{_text(name)} AS {name}_text" for name in SEASON_LAPS_SCHEMA.names)
_VALUES = ", ".join(
    f"{_cast_column_sql(field.name, field.dataType.simpleString())} AS {field.name}"
    for field in SEASON_LAPS_SCHEMA
)

PARSED_LINES = f"""(
    WITH texts AS MATERIALIZED (
        SELECT file_path, line_no, line_text, len(fields) - len(names) AS surplus, {_TEXTS}
        FROM {SEASON_LINES} JOIN (SELECT file_path, fields AS names FROM {SEASON_LINES} WHERE line_no = 1)
        USING (file_path)
        WHERE line_no > 1 AND line_text != ''
    )
    SELECT *, CASE WHEN surplus > 0 THEN 'extra_fields'
                   WHEN event_date_text IS NOT NULL AND event_date IS NULL THEN 'bad_date'
                   WHEN season || race_name || event_date || driver IS NULL THEN 'missing_key'
                   WHEN surplus < 0 THEN 'short_line'
                   WHEN lap_time_text IS NOT NULL AND lap_time IS NULL THEN 'bad_lap_time' END AS reason,
           coalesce(reason IN ('extra_fields', 'bad_date'), false) AS rejected
    FROM (SELECT *, {_VALUES} FROM texts)
)"""

SEASON_FILE_HEADER_AUDIT = f"""
WITH headers AS (SELECT file_path, fields, {SEASON_LAPS_SCHEMA.names} AS standard FROM {SEASON_LINES} WHERE line_no = 1)
SELECT file_path,
       array_to_string(list_sort([name FOR name IN standard IF name NOT IN fields]), ',') AS missing_columns,
       array_to_string(list_sort([name FOR name IN fields IF name NOT IN standard]), ',') AS extra_columns,
       [name FOR name IN fields IF name IN standard] = [name FOR name IN standard IF name IN fields]
           AS in_standard_order,
       (SELECT count(*) FROM season_file_lines l
        WHERE l.file_path = headers.file_path AND line_no > 1 AND line_text != '') AS data_lines
FROM headers
"""

SEASON_FILE_REJECTS = f"SELECT file_path, line_no, reason, line_text FROM {PARSED_LINES} WHERE reason IS NOT NULL"

SEASON_FILES_LOAD = f"SELECT file_path, line_no, {', '.join(SEASON_LAPS_SCHEMA.names)} FROM {PARSED_LINES} WHERE NOT rejected"

CLEAN_SEASON_LAPS = f"""
SELECT *, (pit_in_time IS NOT NULL OR pit_out_time IS NOT NULL)::INT AS pitted,
       row_number() OVER (ORDER BY event_date NULLS LAST, lap_number NULLS LAST, file_path, line_no) AS lap_order
FROM ({SEASON_FILES_LOAD})
"""

PREPARE_DRIVER_RACES = driver_race_rollup_sql(
    SEASON_FILES_LOAD, "lap_number NULLS LAST, file_path, line_no"
)

SEASON_FILES_ROUNDTRIP = COLLECT_SEASON_LAPS

DRIVER_RACE_CSV_ROUNDTRIP = f"""
SELECT * REPLACE (nullif(team, '') AS team, nullif(status, '') AS status, nullif(main_compound, '') AS main_compound),
       {IS_CLASSIFIED} AS is_classified, grid_position - finish_position AS position_gain
FROM driver_races
"""
