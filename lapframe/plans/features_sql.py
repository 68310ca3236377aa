"""DuckDB SQL equivalents of the queries in ``features``."""

from lapframe.plans.feeds_sql import IS_CLASSIFIED

KEY = "season, race_name, event_date, driver"
NUMERICS = (
    "grid_position, past_avg_pos, past_avg_points, team_avg_points, avg_sector1, avg_sector2, avg_sector3, "
    "avg_air_temp, avg_track_temp, avg_humidity, rain_probability, is_classified"
).split(", ")
CATEGORIES = ["driver", "team", "race_name", "main_compound"]

_EARLIER = "ORDER BY event_date, season, race_name, driver ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
EARLIER_DATES = (
    "ORDER BY event_date RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING"
)

ENTRIES_WITH_FORM = f"""(
    SELECT *, count(*) OVER d AS past_races, avg(finish_position) OVER d AS past_avg_pos,
           avg(points) OVER d AS past_avg_points, if(team IS NULL, NULL, avg(points) OVER t) AS team_avg_points,
           {IS_CLASSIFIED} AS is_classified
    FROM driver_races WINDOW d AS (PARTITION BY driver {_EARLIER}), t AS (PARTITION BY team {_EARLIER})
)"""

MODEL_INPUTS = f"""(
    SELECT {KEY}, if(season <= 2023, 'train', 'test') AS split, coalesce(team, '0') AS team,
           coalesce(main_compound, '0') AS main_compound, coalesce(finish_position, 0)::DOUBLE AS target,
           {", ".join(f"coalesce({name}, 0)::DOUBLE AS {name}" for name in NUMERICS)}
    FROM {ENTRIES_WITH_FORM}
)"""

_LABELS = f"""(
    SELECT season, event_date, category, coalesce(label, '0') AS label
    FROM (SELECT season, event_date, unnest({CATEGORIES}) AS category, unnest([{", ".join(CATEGORIES)}]) AS label
          FROM driver_races)
)"""

DRIVER_FORM = (
    f"SELECT {KEY}, past_races, past_avg_pos, past_avg_points FROM {ENTRIES_WITH_FORM}"
)

TEAM_FORM = f"SELECT {KEY}, team, team_avg_points FROM {ENTRIES_WITH_FORM}"

TEAM_FORM_STRICT = f"""
SELECT {KEY}, team, count(points) FILTER (team IS NOT NULL) OVER t AS past_entries,
       avg(points) FILTER (team IS NOT NULL) OVER t AS team_avg_points
FROM driver_races WINDOW t AS (PARTITION BY team {EARLIER_DATES})
"""

SECTOR_MEAN_IMPUTATION = f"""
SELECT {KEY}, s1 AS avg_sector1, s2 AS avg_sector2, s3 AS avg_sector3, (list_count([s1, s2, s3]) - given)::INT AS filled
FROM (SELECT {KEY}, coalesce(avg_sector1, avg(avg_sector1) OVER ()) AS s1,
             coalesce(avg_sector2, avg(avg_sector2) OVER ()) AS s2,
             coalesce(avg_sector3, avg(avg_sector3) OVER ()) AS s3,
             list_count([avg_sector1, avg_sector2, avg_sector3]) AS given
      FROM driver_races)
"""

CLASSIC_MODEL_FRAME = f"""
SELECT {KEY}, split, grid_position, past_avg_pos, past_avg_points, team_avg_points, rain_probability, avg_air_temp,
       avg_sector1, avg_sector2, avg_sector3, is_classified,
       nullif(dense_rank() OVER (ORDER BY team) - 2, -1)::INT AS team_slot,
       nullif(dense_rank() OVER (ORDER BY main_compound) - 2, -1)::INT AS compound_slot, target
FROM {MODEL_INPUTS}
"""

CATEGORY_VOCABULARY = f"""
SELECT category, label, row_number() OVER (PARTITION BY category ORDER BY label) - 1 AS code,
       count(*) OVER (PARTITION BY category) AS vocabulary_size, count(*) AS row_count
FROM {_LABELS} GROUP BY category, label
"""


def _train_mean_sql(name: str) -> str:
    return f"(SELECT avg({name}) FROM inputs WHERE split = 'train')"


def _train_scale_sql(name: str) -> str:
    return f"(SELECT if(count(DISTINCT {name}) = 1, 1, stddev_pop({name})) FROM inputs WHERE split = 'train')"


FEATURE_SCALER_FIT = f"WITH inputs AS MATERIALIZED {MODEL_INPUTS} " + " UNION ALL ".join(
    f"SELECT '{name}' AS feature, {index} AS slot, {_train_mean_sql(name)} AS center, {_train_scale_sql(name)} AS spread"
    for index, name in enumerate(NUMERICS)
)

PREPARE_NEURAL_INPUTS = f"""
WITH inputs AS MATERIALIZED {MODEL_INPUTS}
SELECT {KEY}, split,
       {", ".join(f"({name} - {_train_mean_sql(name)}) / {_train_scale_sql(name)} AS z_{name}" for name in NUMERICS)},
       {", ".join(f"dense_rank() OVER (ORDER BY {name}) - 1 AS {name}_code" for name in CATEGORIES)},
       target
FROM inputs
"""

TIME_SERIES_FOLDS = f"""
WITH placed AS (
    SELECT {KEY}, row_number() OVER (ORDER BY event_date, season, race_name, driver) - 1 AS row_position,
           count(*) OVER () AS n, n // 6 AS t
    FROM driver_races WHERE season <= 2023
)
SELECT {KEY}, row_position,
       [i FOR i IN range(5) IF row_position BETWEEN n - (5 - i) * t AND n - (4 - i) * t - 1][1]::INT AS validation_fold,
       len([i FOR i IN range(5) IF t > 0 AND row_position < n - (5 - i) * t])::INT AS training_folds
FROM placed
"""

HOLDOUT_SPLIT_EXTENTS = " UNION ALL ".join(
    f"""
    SELECT '{split}' AS split, count(*) AS row_count, count(*) - count(finish_position) AS null_targets,
           min(event_date) AS first_date, max(event_date) AS last_date,
           greatest(max(grid_position), max(finish_position)) AS max_position
    FROM driver_races WHERE {condition}"""
    for split, condition in {
        "train": "season <= 2023",
        "test": "season >= 2024",
        "all": "true",
    }.items()
)

UNSEEN_HOLDOUT_LABELS = f"""
SELECT category, label, count(*) AS holdout_rows, min(event_date) AS first_date
FROM {_LABELS} ANTI JOIN (SELECT * FROM {_LABELS} WHERE season <= 2023) USING (category, label) GROUP BY ALL
"""
