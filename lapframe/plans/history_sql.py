"""DuckDB SQL equivalents of the queries in ``history``."""

from lapframe.plans.feeds_sql import CURRENT_RESULTS, IS_CLASSIFIED, position_gains_sql

ENTRY_OUTCOMES = f"""
SELECT season, race_name, event_date, driver, {IS_CLASSIFIED} AS is_classified,
       grid_position - finish_position AS position_gain
FROM driver_races
"""

ENTRY_COUNTS = """
SELECT category, label, count(*) AS entries,
       row_number() OVER (PARTITION BY category ORDER BY entries DESC, label) AS entry_rank
FROM (SELECT 'driver' AS category, driver AS label FROM driver_races UNION ALL SELECT 'team', team FROM driver_races)
WHERE label IS NOT NULL GROUP BY category, label
"""

TOP_TEAMS_BY_POINTS = """
SELECT team, count(*) AS entries, avg(points) AS avg_points,
       (row_number() OVER (ORDER BY avg_points DESC NULLS LAST, team))::INT AS points_rank
FROM driver_races WHERE team IS NOT NULL GROUP BY team QUALIFY points_rank <= 10
"""

TOP_DRIVERS_BY_POINTS = """
SELECT driver, count(*) AS entries, sum(coalesce(points, 0)) AS total_points,
       (row_number() OVER (ORDER BY total_points DESC, driver))::INT AS points_rank
FROM driver_races GROUP BY driver QUALIFY points_rank <= 5
"""

DRIVER_POSITION_GAIN = position_gains_sql("driver_races")

DRIVER_SEASON_TREND = f"""
SELECT driver, season, count(*) AS entries, avg(finish_position) AS avg_finish
FROM driver_races SEMI JOIN ({TOP_DRIVERS_BY_POINTS}) USING (driver) GROUP BY ALL
"""

CHAMPIONSHIP_PROGRESS = """
SELECT season, race_name, event_date, driver, points,
       sum(coalesce(points, 0)) OVER (PARTITION BY season, driver ORDER BY event_date, race_name) AS championship_points
FROM driver_races
"""


def _box_plot_sql(observations_sql: str, key: str) -> str:
    return f"""(
    WITH marked AS (
        SELECT {key}, x, quantile_cont(x, 0.25::DOUBLE) OVER w AS q1, quantile_cont(x, 0.5::DOUBLE) OVER w AS median,
               quantile_cont(x, 0.75::DOUBLE) OVER w AS q3,
               x BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
        FROM {observations_sql} WINDOW w AS (PARTITION BY {key})
    )
    SELECT {key}, count(*) AS n, q1, median, q3, min(x) FILTER (inside) AS whisker_low,
           max(x) FILTER (inside) AS whisker_high, count(*) FILTER (NOT inside) AS outliers
    FROM marked GROUP BY {key}, q1, median, q3
    )"""


DRIVER_FINISH_DISTRIBUTION = f"""
SELECT driver, n AS entries, row_number() OVER (ORDER BY n DESC, driver) AS entry_rank,
       if(entry_rank <= count(*) OVER () // 2, 'top', 'bottom') AS half, q1, median, q3, whisker_low, whisker_high
FROM {_box_plot_sql("(SELECT driver, finish_position::DOUBLE AS x FROM driver_races)", "driver")}
"""

TEAM_SECTOR_PACE = """
SELECT team, count(*) AS entries, avg(avg_sector1) AS avg_sector1, avg(avg_sector2) AS avg_sector2,
       avg(avg_sector3) AS avg_sector3
FROM driver_races WHERE team IS NOT NULL GROUP BY team ORDER BY entries DESC, team LIMIT 5
"""

GRID_FINISH_MATRIX = """
SELECT grid_position, finish_position, count(*) AS entries, sign(grid_position - finish_position)::INT AS side
FROM driver_races WHERE grid_position + finish_position IS NOT NULL GROUP BY grid_position, finish_position
"""

GRID_FINISH_TREND = """
SELECT count(*) AS row_count,
       if(count(DISTINCT x) > 1, regr_slope(y, x), NULL) AS slope,
       if(count(DISTINCT x) > 1, regr_intercept(y, x), NULL) AS intercept,
       if(count(DISTINCT x) > 1 AND count(DISTINCT y) > 1, corr(y, x) ** 2, NULL) AS r2,
       (SELECT max(greatest(grid_position, finish_position)) + 2 FROM driver_races) AS axis_max
FROM (SELECT grid_position AS x, finish_position AS y FROM driver_races WHERE x + y IS NOT NULL)
"""

CORRELATION_MATRIX = """
WITH names AS (
    SELECT ['grid_position', 'finish_position', 'points', 'avg_lap_time', 'std_lap_time', 'best_lap_time',
            'pit_stop_count', 'position_gain', 'avg_air_temp', 'avg_track_temp', 'rain_probability'] AS name
), complete AS (
    SELECT [grid_position, finish_position, points, avg_lap_time, std_lap_time, best_lap_time, pit_stop_count,
            grid_position - finish_position, avg_air_temp, avg_track_temp, rain_probability] AS v
    FROM driver_races WHERE list_count(v) = 11
), cells AS (
    SELECT name, cell // 11 + 1 AS i, cell % 11 + 1 AS j FROM (SELECT name, unnest(range(121)) AS cell FROM names)
)
SELECT name[i] AS x, name[j] AS y,
       (SELECT if(min(a) < max(a) AND min(b) < max(b), corr(a, b), NULL)
        FROM (SELECT v[i] AS a, v[j] AS b FROM complete)) AS r,
       (SELECT count(*) FROM complete) AS row_count
FROM cells
"""

TEAM_LAP_TIMES = f"""(
    SELECT team, season, lap_time_ms::DOUBLE AS x
    FROM race_laps JOIN {CURRENT_RESULTS} USING (season, race_name, driver)
    WHERE lap_time_ms IS NOT NULL AND team IS NOT NULL
)"""
_TOP_TEAM_LAP_TIMES = (
    f"(SELECT * FROM {TEAM_LAP_TIMES} SEMI JOIN ({TOP_TEAMS_BY_POINTS}) USING (team))"
)

TEAM_LAP_DISTRIBUTION = f"""
SELECT team, n AS laps, q1 / 1000 AS q1, median / 1000 AS median, q3 / 1000 AS q3,
       whisker_low / 1000 AS whisker_low, whisker_high / 1000 AS whisker_high, outliers
FROM {_box_plot_sql(_TOP_TEAM_LAP_TIMES, "team")}
"""

LAP_TIME_BOUNDS = f"""
SELECT count(*) AS laps, quantile_cont(x, 0.01::DOUBLE) / 1000 AS p01, quantile_cont(x, 0.99::DOUBLE) / 1000 AS p99
FROM {_TOP_TEAM_LAP_TIMES}
"""


def _dashboard_section_sql(
    name: str, query: str, measures: str, item: str = "''", detail: str = "''"
) -> str:
    return f"""
    SELECT '{name}' AS section, {item}::VARCHAR AS item, {detail}::VARCHAR AS detail,
           unnest({measures.split(", ")}) AS measure, unnest([{measures}]::DOUBLE[]) AS value
    FROM ({query})"""


_BOX = "q1, median, q3, whisker_low, whisker_high"

EXPLORATORY_REPORT = " UNION ALL ".join(
    [
        _dashboard_section_sql(
            "team_lap_distribution", TEAM_LAP_DISTRIBUTION, _BOX, "team"
        ),
        _dashboard_section_sql("lap_time_bounds", LAP_TIME_BOUNDS, "p01, p99"),
        _dashboard_section_sql(
            "grid_finish_matrix",
            GRID_FINISH_MATRIX,
            "entries",
            "grid_position",
            "finish_position",
        ),
        _dashboard_section_sql("correlation_matrix", CORRELATION_MATRIX, "r", "x", "y"),
        _dashboard_section_sql(
            "driver_season_trend", DRIVER_SEASON_TREND, "avg_finish", "driver", "season"
        ),
    ]
)

HISTORY_DASHBOARD_TABLES = " UNION ALL ".join(
    [
        _dashboard_section_sql(
            "driver_finish_distribution",
            DRIVER_FINISH_DISTRIBUTION,
            f"entries, {_BOX}",
            "driver",
            "half",
        ),
        _dashboard_section_sql(
            "grid_finish_trend", GRID_FINISH_TREND, "slope, intercept, r2, axis_max"
        ),
        _dashboard_section_sql(
            "team_sector_pace",
            TEAM_SECTOR_PACE,
            "avg_sector1, avg_sector2, avg_sector3",
            "team",
        ),
        _dashboard_section_sql(
            "driver_position_gain",
            DRIVER_POSITION_GAIN,
            "avg_gain, gain_rank",
            "driver",
        ),
    ]
)
