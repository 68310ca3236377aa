"""DuckDB SQL equivalents of the queries in ``streams``: the output tables after all input is processed."""

from lapframe.plans.feeds_sql import (
    COLLECTABLE_ENTRIES,
    CURRENT_LAPS,
    CURRENT_RESULTS,
    LAPS_WITH_WEATHER,
    WEATHER_FIELDS,
)
from lapframe.plans.scoring_sql import SCORE_SCENARIOS
from lapframe.plans.season_files_sql import PARSED_LINES, SEASON_LINES

STREAM_LAP_COLLECTION = f"""
SELECT DISTINCT source_order, season, race_name, event_date, driver, team, grid_position, finish_position, lap_number,
       lap_time_ms / 1000 AS lap_time, (pit_in_ms IS NOT NULL OR pit_out_ms IS NOT NULL)::INT AS pitted
FROM race_laps JOIN {COLLECTABLE_ENTRIES} USING (season, race_name, driver)
"""

STREAM_LAP_WEATHER = f"""
SELECT DISTINCT source_order, season, race_name, sample_id, {WEATHER_FIELDS} FROM {LAPS_WITH_WEATHER}
"""

STREAM_DRIVER_RACE_PACE = f"""
SELECT season, race_name, driver, count(*) AS laps, max(lap_number) AS last_lap,
       avg(lap_time_ms) / 1000 AS avg_lap_time, stddev_samp(lap_time_ms) / 1000 AS std_lap_time,
       min(lap_time_ms) / 1000 AS best_lap_time, count(coalesce(pit_in_ms, pit_out_ms)) AS pit_stop_count
FROM {CURRENT_LAPS} GROUP BY ALL
"""

STREAM_FORM_TOTALS = " UNION ALL ".join(
    f"""
    SELECT '{category}' AS category, {category} AS label, count(*) AS entries, avg(finish_position) AS avg_finish,
           avg(points_scored) AS avg_points
    FROM {CURRENT_RESULTS} WHERE {category} IS NOT NULL GROUP BY {category}"""
    for category in ("driver", "team")
)

STREAM_SEASON_FILE_INGEST = f"""
SELECT file_path, count(*) FILTER (NOT rejected) AS laps, count(lap_time) FILTER (NOT rejected) AS timed_laps,
       count(coalesce(pit_in_time, pit_out_time)) FILTER (NOT rejected) AS pit_laps,
       count(*) FILTER (rejected) AS rejected_lines
FROM (SELECT DISTINCT file_path FROM {SEASON_LINES}) LEFT JOIN {PARSED_LINES} USING (file_path)
GROUP BY file_path
"""

STREAM_SCENARIO_SCORING = SCORE_SCENARIOS
