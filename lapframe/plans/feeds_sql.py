"""DuckDB SQL equivalents of the queries in ``feeds``."""


def latest_records_sql(
    table: str,
    keys: str = "season, race_name, driver",
    where: str = "driver IS NOT NULL",
) -> str:
    """Build a subquery that selects the record with the highest ``source_order`` per key."""
    return f"""(SELECT * FROM {table} WHERE {where}
                QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY source_order DESC) = 1)"""


CURRENT_RESULTS = latest_records_sql("race_results")
CURRENT_LAPS = latest_records_sql(
    "race_laps",
    "season, race_name, driver, lap_number",
    "driver IS NOT NULL AND lap_number IS NOT NULL",
)
RACE_EVENTS = (
    "(SELECT * FROM race_schedule WHERE event_format IS DISTINCT FROM 'testing')"
)
IS_CLASSIFIED = "coalesce(status LIKE 'Finished%' OR status LIKE '+%', false)::INT"
WEATHER_FIELDS = "air_temperature, track_temperature, humidity, pressure, rainfall, wind_speed, wind_direction"

LAPS_WITH_WEATHER = f"""(
    WITH nearest AS (
        SELECT l.source_order, w.sample_id, w.session_time_ms - l.session_time_ms AS offset_ms, {WEATHER_FIELDS}
        FROM race_laps l JOIN weather_samples w USING (season, race_name)
        WHERE offset_ms IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY l.source_order ORDER BY abs(offset_ms), offset_ms, w.sample_id) = 1
    )
    SELECT * FROM race_laps LEFT JOIN nearest USING (source_order)
)"""

SEASON_FEEDS_LOAD = " UNION ALL ".join(
    f"""
    SELECT '{feed}' AS feed, season, sum(copies)::BIGINT AS row_count, sum(copies - 1)::BIGINT AS repeated_rows,
           count(DISTINCT race_name) AS races, sum(if(listed, 0, copies))::BIGINT AS unscheduled_rows
    FROM (SELECT *, count(*) AS copies FROM {feed} GROUP BY ALL)
    LEFT JOIN (SELECT season, race_name, true AS listed FROM race_schedule) USING (season, race_name)
    GROUP BY season"""
    for feed in (
        "race_schedule",
        "race_results",
        "qualifying_results",
        "race_laps",
        "weather_samples",
    )
)

EVENT_COLLECTION_STATUS = """
WITH counted AS (
    SELECT season, race_name, event_format,
        (SELECT count(*) FROM race_results f WHERE f.season = s.season AND f.race_name = s.race_name) AS result_rows,
        (SELECT count(*) FROM race_laps f WHERE f.season = s.season AND f.race_name = s.race_name) AS lap_rows,
        (SELECT count(*) FROM qualifying_results f
         WHERE f.season = s.season AND f.race_name = s.race_name) AS qualifying_rows,
        (SELECT count(*) FROM weather_samples f WHERE f.season = s.season AND f.race_name = s.race_name) AS weather_rows
    FROM race_schedule s
)
SELECT season, race_name,
       CASE WHEN event_format = 'testing' THEN 'testing'
            WHEN least(result_rows, lap_rows) = 0 THEN 'no_race'
            WHEN qualifying_rows = 0 THEN 'no_qualifying'
            ELSE 'collected' END AS outcome,
       result_rows, lap_rows, qualifying_rows, weather_rows
FROM counted
"""

UNMATCHED_FEED_ENTRIES = """
SELECT season, race_name, driver, 'result_without_laps' AS problem, count(*) AS row_count
FROM race_results ANTI JOIN race_laps USING (season, race_name, driver) WHERE driver IS NOT NULL GROUP BY ALL
UNION ALL
SELECT season, race_name, driver, 'laps_without_result', count(*)
FROM race_laps ANTI JOIN race_results USING (season, race_name, driver) WHERE driver IS NOT NULL GROUP BY ALL
"""

EVENT_RESULT_SHEET = f"""
SELECT season, race_name, driver, event_date, circuit_name, country, team, grid_position, finish_position,
       points_scored, status, qualifying_position, least(q1_ms, q2_ms, q3_ms) / 1000 AS qualifying_time
FROM {CURRENT_RESULTS}
JOIN {RACE_EVENTS} USING (season, race_name)
LEFT JOIN {latest_records_sql("qualifying_results")} USING (season, race_name, driver)
"""

LAP_NEAREST_WEATHER = f"""
SELECT source_order, season, race_name, driver, lap_number, sample_id, offset_ms, {WEATHER_FIELDS}
FROM {LAPS_WITH_WEATHER}
"""

COLLECTABLE_ENTRIES = f"(SELECT * FROM ({EVENT_RESULT_SHEET}) SEMI JOIN qualifying_results USING (season, race_name))"

COLLECT_SEASON_LAPS = f"""
SELECT season, race_name, event_date, circuit_name, country, driver, team, grid_position, qualifying_position,
       qualifying_time, finish_position, points_scored, points_scored AS championship_points, status, lap_number,
       lap_time_ms / 1000 AS lap_time, sector1_ms / 1000 AS sector1_time, sector2_ms / 1000 AS sector2_time,
       sector3_ms / 1000 AS sector3_time, tyre_compound, tyre_life, is_new_tyre, pit_in_ms / 1000 AS pit_in_time,
       pit_out_ms / 1000 AS pit_out_time, (pit_out_ms - pit_in_ms) / 1000 AS pit_duration, {WEATHER_FIELDS},
       track_status
FROM {LAPS_WITH_WEATHER} JOIN {COLLECTABLE_ENTRIES} USING (season, race_name, driver)
"""


def driver_race_rollup_sql(laps: str, order: str) -> str:
    """Build a query that aggregates the ``laps`` query, ordered by ``order``, into the driver-race table."""
    return f"""
    WITH laps AS (
        SELECT *, row_number() OVER (ORDER BY {order}) AS place FROM ({laps})
        WHERE season IS NOT NULL AND race_name IS NOT NULL AND event_date IS NOT NULL AND driver IS NOT NULL
    ), compounds AS (
        SELECT season, race_name, event_date, driver, tyre_compound AS main_compound
        FROM laps WHERE tyre_compound IS NOT NULL GROUP BY season, race_name, event_date, driver, tyre_compound
        QUALIFY row_number() OVER (
            PARTITION BY season, race_name, event_date, driver ORDER BY count(*) DESC, tyre_compound) = 1
    ), entries AS (
        SELECT season, race_name, event_date, driver, arg_min(grid_position, place) AS grid_position,
               arg_max(finish_position, place) AS finish_position, arg_max(points_scored, place) AS points,
               arg_max(team, place) AS team, avg(lap_time) AS avg_lap_time, stddev_samp(lap_time) AS std_lap_time,
               min(lap_time) AS best_lap_time, avg(sector1_time) AS avg_sector1, avg(sector2_time) AS avg_sector2,
               avg(sector3_time) AS avg_sector3, any_value(main_compound) AS main_compound,
               count(coalesce(pit_in_time, pit_out_time)) AS pit_stop_count, arg_max(status, place) AS status,
               avg(air_temperature) AS avg_air_temp, avg(track_temperature) AS avg_track_temp,
               avg(humidity) AS avg_humidity, avg(rainfall::INT) AS rain_probability
        FROM laps LEFT JOIN compounds USING (season, race_name, event_date, driver)
        GROUP BY season, race_name, event_date, driver
    )
    SELECT *, {IS_CLASSIFIED} AS is_classified, grid_position - finish_position AS position_gain FROM entries
    """


FEEDS_TO_DRIVER_RACES = driver_race_rollup_sql(COLLECT_SEASON_LAPS, "lap_number")


def position_gains_sql(entries: str) -> str:
    """Build a query that ranks the drivers in ``entries`` by average positions gained."""
    return f"""
    SELECT driver, count(grid_position - finish_position) AS races, avg(grid_position - finish_position) AS avg_gain,
           row_number() OVER (ORDER BY avg_gain DESC NULLS LAST, driver) AS gain_rank
    FROM {entries} GROUP BY driver
    """


FEED_POSITION_GAIN = position_gains_sql(f"""(
    SELECT * FROM {CURRENT_RESULTS}
    SEMI JOIN {RACE_EVENTS} USING (season, race_name)
    SEMI JOIN race_laps USING (season, race_name, driver)
)""")
