"""DuckDB SQL equivalents of the queries in ``updates``, written as full recomputations."""

from lapframe.plans.features_sql import EARLIER_DATES, ENTRIES_WITH_FORM, KEY
from lapframe.plans.feeds_sql import (
    CURRENT_LAPS,
    CURRENT_RESULTS,
    FEEDS_TO_DRIVER_RACES,
)

_IS_LATE = "received_at >= TIMESTAMP '2023-06-25'"

SEASON_PARTITION_REFRESH = f"""
SELECT season, count(*) AS laps, count(DISTINCT race_name) AS races, min(lap_time_ms) AS best_lap_ms,
       count(*) FILTER ({_IS_LATE}) AS added_laps, added_laps > 0 AS rewritten
FROM race_laps GROUP BY season
"""

RACE_RESULTS_UPSERT = f"""
SELECT season, race_name, driver, source_order, team, grid_position, finish_position, points_scored, status
FROM {CURRENT_RESULTS}
"""

LAP_CORRECTIONS_MERGE = f"""
SELECT season, race_name, driver, lap_number, source_order, lap_time_ms, sector1_ms, sector2_ms, sector3_ms,
       tyre_compound, pit_in_ms, pit_out_ms,
       CASE WHEN stored IS NULL THEN 'inserted' WHEN stored < source_order THEN 'updated' ELSE 'unchanged' END
           AS merge_action
FROM {CURRENT_LAPS}
LEFT JOIN (SELECT season, race_name, driver, lap_number, max(source_order) AS stored
           FROM race_laps WHERE NOT {_IS_LATE} GROUP BY ALL) USING (season, race_name, driver, lap_number)
"""

_TOUCHED_RACES = " UNION ".join(
    f"SELECT season, race_name, true AS touched FROM {feed} WHERE {_IS_LATE}"
    for feed in ("race_results", "qualifying_results", "race_laps", "weather_samples")
)

DRIVER_RACE_INCREMENTAL_REFRESH = f"""
SELECT entries.*, touched IS NOT NULL AS refreshed
FROM ({FEEDS_TO_DRIVER_RACES}) entries LEFT JOIN ({_TOUCHED_RACES}) USING (season, race_name)
"""

FORM_INCREMENTAL_UPDATE = f"""
SELECT {KEY}, team, past_avg_pos, past_avg_points, team_avg_points
FROM {ENTRIES_WITH_FORM} WHERE event_date >= DATE '2024-01-01'
"""

PREDICTION_TABLE_MERGE = f"""
SELECT {KEY}, team, finish_position::DOUBLE AS actual, grid_position::DOUBLE AS grid_pred,
       avg(finish_position) OVER (PARTITION BY driver {EARLIER_DATES}) AS form_pred
FROM driver_races QUALIFY season >= 2024
"""
