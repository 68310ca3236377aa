"""DuckDB SQL equivalents of the queries in ``scoring``."""

from lapframe.plans.features_sql import CATEGORIES, KEY, MODEL_INPUTS, NUMERICS

_BASELINES = ["train_mean", "grid", "grid_line", "driver_mean"]

PREDICTION_ALIGNMENT = f"""
WITH training AS (SELECT * FROM driver_races WHERE season <= 2023 AND finish_position IS NOT NULL),
line AS (
    SELECT regr_slope(finish_position, grid_position) AS slope, regr_intercept(finish_position, grid_position) AS base
    FROM training HAVING count(DISTINCT grid_position) > 1
), guesses AS (
    SELECT *, [(SELECT avg(finish_position) FROM training), grid_position,
               (SELECT base + slope * grid_position FROM line),
               (SELECT avg(t.finish_position) FROM training t WHERE t.driver = e.driver)] AS guess
    FROM driver_races e WHERE season >= 2024
)
SELECT *, actual - prediction AS residual
FROM (SELECT {KEY}, unnest({_BASELINES}) AS model, team, finish_position::DOUBLE AS actual, unnest(guess) AS prediction
      FROM guesses)
"""

BASELINE_METRICS = f"""
SELECT model, count(residual) AS row_count, sqrt(avg(residual ** 2)) AS rmse, avg(abs(residual)) AS mae,
       if(count(DISTINCT actual) > 1, 1 - avg(residual ** 2) / var_pop(actual), NULL) AS r2
FROM (SELECT unnest({_BASELINES}) AS model)
LEFT JOIN (SELECT * FROM ({PREDICTION_ALIGNMENT}) WHERE residual IS NOT NULL) USING (model)
GROUP BY model
"""

TEAM_PREDICTION_ERRORS = f"""
SELECT model, team, count(residual) AS entries, avg(residual) AS bias, avg(abs(residual)) AS mae
FROM ({PREDICTION_ALIGNMENT}) WHERE team IS NOT NULL GROUP BY model, team HAVING entries > 0
"""

_FIRST_RACE = "(SELECT min(label) FROM network_embeddings WHERE category = 'race_name')"
_ASSUMED = f"""30 AS avg_sector1, 40 AS avg_sector2, 30 AS avg_sector3, avg_track_temp - 10 AS avg_air_temp,
               50 AS avg_humidity, 1 AS is_classified, {_FIRST_RACE} AS race_name"""
_LABEL = "if(prediction IS NULL, NULL, 'P' || greatest(1, round_even(prediction, 0))::BIGINT) AS position_label"


def _dense_layer_sql(rows: str, layer: int, min_activation: str) -> str:
    units_sql = f"""(SELECT list({{'b': bias::DOUBLE, 'w': weights::DOUBLE[]}} ORDER BY unit)
                 FROM network_layers WHERE layer = {layer})"""
    return f"""(
        SELECT * EXCLUDE (v, units), [greatest({min_activation}, u.b + list_dot_product(u.w, v)) FOR u IN units] AS v
        FROM (SELECT *, {units_sql} AS units FROM {rows})
    )"""


def _predictions_sql(rows: str) -> str:
    """Build SQL that adds the saved network's ``prediction`` to a subquery, dropping rows with unknown categories."""
    feature_value_sql = (
        "CASE s.feature "
        + " ".join(f"WHEN '{name}' THEN {name}" for name in NUMERICS)
        + " END"
    )
    embeddings_sql = " || ".join(f"{name}_vector" for name in CATEGORIES)
    joins_sql = " ".join(
        f"""JOIN (SELECT label AS {name}, embedding::DOUBLE[] AS {name}_vector
                  FROM network_embeddings WHERE category = '{name}') USING ({name})"""
        for name in CATEGORIES
    )
    inputs_sql = f"""(
        SELECT * EXCLUDE (scaler), [({feature_value_sql} - s.center) / s.spread FOR s IN scaler] || {embeddings_sql} AS v
        FROM (SELECT *, (SELECT list(s ORDER BY slot) FROM network_scaler s) AS scaler FROM {rows} {joins_sql})
    )"""
    hidden_layers_sql = _dense_layer_sql(_dense_layer_sql(inputs_sql, 1, "0"), 2, "0")
    return f"(SELECT *, v[1] AS prediction FROM {_dense_layer_sql(hidden_layers_sql, 3, 'NULL')})"


SAVED_NETWORK_SCORES = f"SELECT {KEY}, prediction FROM driver_races LEFT JOIN {_predictions_sql(MODEL_INPUTS)} USING ({KEY})"

_DRIVER_HISTORY = """(SELECT driver, avg(finish_position) AS mean_finish, avg(points) AS mean_points, true AS has_raced
                      FROM driver_races GROUP BY driver)"""
_TEAM_HISTORY = "(SELECT team, avg(points) AS team_points, true AS has_entered FROM driver_races GROUP BY team)"

SCENARIO_HISTORY = f"""
SELECT scenario_id, if(has_raced, mean_finish, 10) AS past_avg_pos, if(has_raced, mean_points, 5) AS past_avg_points,
       if(has_entered, team_points, 5) AS team_avg_points
FROM race_scenarios LEFT JOIN {_DRIVER_HISTORY} USING (driver) LEFT JOIN {_TEAM_HISTORY} USING (team)
"""

_KNOWN_LABELS = " AND ".join(
    f"{name} IN (SELECT label FROM network_embeddings WHERE category = '{name}')"
    for name in ("driver", "team", "main_compound")
)

SCORE_SCENARIOS = f"""
WITH judged AS (
    SELECT *, {_ASSUMED},
           CASE WHEN (driver || team || main_compound IS NOT NULL AND grid_position BETWEEN 1 AND 20
                      AND rain_probability BETWEEN 0 AND 1 AND avg_track_temp BETWEEN 15 AND 60) IS NOT true
                    THEN 'invalid'
                WHEN NOT ({_KNOWN_LABELS}) THEN 'unknown_label'
                WHEN past_avg_pos + past_avg_points + team_avg_points IS NULL THEN 'null_history'
                ELSE 'scored' END AS outcome
    FROM race_scenarios JOIN ({SCENARIO_HISTORY}) USING (scenario_id)
)
SELECT scenario_id, judged.outcome, prediction, {_LABEL}
FROM judged LEFT JOIN {_predictions_sql("(SELECT * FROM judged WHERE outcome = 'scored')")} USING (scenario_id)
"""

SCENARIO_GRID_SWEEP = f"""
WITH drivers AS (
    SELECT driver, team, main_compound, mean_finish AS past_avg_pos, mean_points AS past_avg_points,
           team_points AS team_avg_points, 30 AS avg_track_temp, unnest(range(220)) AS cell
    FROM (SELECT * FROM driver_races
          QUALIFY row_number() OVER (PARTITION BY driver ORDER BY event_date DESC, season DESC, race_name DESC) = 1)
    JOIN {_DRIVER_HISTORY} USING (driver) JOIN {_TEAM_HISTORY} USING (team)
    WHERE mean_finish + mean_points + team_points IS NOT NULL AND {_KNOWN_LABELS}
), swept AS (
    SELECT *, (cell // 11 + 1)::INT AS grid_position, (cell % 11)::INT AS rain_tenths,
           rain_tenths / 10 AS rain_probability, {_ASSUMED}
    FROM drivers
)
SELECT driver, grid_position, rain_tenths, prediction, {_LABEL} FROM {_predictions_sql("swept")}
"""
