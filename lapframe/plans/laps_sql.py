"""DuckDB SQL equivalents of the queries in ``laps``."""

from lapframe.plans.feeds_sql import CURRENT_LAPS, LAPS_WITH_WEATHER

PIT_STOP_DURATIONS = f"""
WITH laps AS {CURRENT_LAPS}
SELECT a.season, a.race_name, a.driver, a.lap_number, (b.pit_out_ms - a.pit_in_ms) / 1000 AS stop_duration,
       (a.pit_out_ms - a.pit_in_ms) / 1000 AS same_row_duration
FROM laps a LEFT JOIN laps b
  ON a.season = b.season AND a.race_name = b.race_name AND a.driver = b.driver AND b.lap_number = a.lap_number + 1
WHERE a.pit_in_ms IS NOT NULL
"""

PIT_STOP_COUNTS = """
SELECT season, race_name, driver, count(*) AS laps, count(coalesce(pit_in_ms, pit_out_ms)) AS pit_stop_count,
       count(pit_in_ms) AS pit_entries
FROM race_laps WHERE driver IS NOT NULL GROUP BY ALL
"""

DRIVER_LAP_PACE = """
SELECT season, race_name, driver, count(lap_time_ms) AS timed_laps, avg(lap_time_ms) / 1000 AS avg_lap_time,
       stddev_samp(lap_time_ms) / 1000 AS std_lap_time, min(lap_time_ms) / 1000 AS best_lap_time,
       avg(sector1_ms) / 1000 AS avg_sector1, avg(sector2_ms) / 1000 AS avg_sector2,
       avg(sector3_ms) / 1000 AS avg_sector3
FROM race_laps WHERE driver IS NOT NULL GROUP BY ALL
"""

DRIVER_RACE_WEATHER = f"""
SELECT season, race_name, driver, count(*) AS laps, avg(air_temperature) AS avg_air_temp,
       avg(track_temperature) AS avg_track_temp, avg(humidity) AS avg_humidity,
       avg(rainfall::INT) AS rain_probability, avg((rainfall IS NOT false)::INT) AS rain_or_unknown_share
FROM {LAPS_WITH_WEATHER} WHERE driver IS NOT NULL GROUP BY ALL
"""

MAIN_TYRE_COMPOUND = """
WITH laps AS (
    SELECT *, count(tyre_compound) OVER (PARTITION BY season, race_name, driver, tyre_compound) AS uses,
           row_number() OVER (ORDER BY lap_number NULLS LAST, source_order) AS place
    FROM race_laps WHERE driver IS NOT NULL
)
SELECT season, race_name, driver, first(tyre_compound ORDER BY uses DESC, tyre_compound) AS main_compound,
       max(uses) AS main_compound_laps, arg_min(tyre_compound, place) AS first_compound,
       arg_max(tyre_compound, place) AS last_compound
FROM laps GROUP BY ALL
"""

TYRE_DEGRADATION = f"""
WITH centred AS (
    SELECT season, tyre_compound, tyre_life - avg(tyre_life) OVER run AS age,
           lap_time_ms - avg(lap_time_ms) OVER run AS loss
    FROM {CURRENT_LAPS}
    WHERE track_status = '1' AND pit_in_ms IS NULL AND pit_out_ms IS NULL AND tyre_compound IS NOT NULL
      AND lap_time_ms + tyre_life IS NOT NULL
    WINDOW run AS (PARTITION BY season, race_name, driver, tyre_compound)
)
SELECT season, tyre_compound, count(*) AS laps,
       sum(age * loss) / nullif(sum(age * age), 0) / 1000 AS seconds_per_lap_of_age
FROM centred GROUP BY ALL
"""
