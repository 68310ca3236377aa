"""What-if scoring: use the network to predict the finish for a driver, team, grid position and weather."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, coalesce, col, expr, lit, max_by, struct, when

from lapframe.functions.racing import position_label
from lapframe.models.network import Network
from lapframe.operators.joins import lookup_join
from lapframe.racing.form import (
    DRIVER_FORM,
    FORM_COLUMNS,
    TEAM_FORM,
    compute_all_time_form,
)
from lapframe.schemas import CHRONOLOGICAL_ORDER
from lapframe.session import get_task_slots

# Default form for a driver or team with no history.
DEFAULT_FORM_VALUES = {
    "past_avg_pos": 10.0,
    "past_avg_points": 5.0,
    "team_avg_points": 5.0,
}

# Default SQL expressions for conditions that are missing or null in a request.
ASSUMED_CONDITIONS = {
    "avg_sector1": "30",
    "avg_sector2": "40",
    "avg_sector3": "30",
    "avg_air_temp": "avg_track_temp - 10",
    "avg_humidity": "50",
    "is_classified": "1",
}

# Valid request ranges (inclusive), required categorical columns, and the track temperature used in sweeps.
REQUEST_RANGES = {
    "grid_position": (1, 20),
    "rain_probability": (0, 1),
    "avg_track_temp": (15, 60),
}
REQUEST_CATEGORICAL_COLUMNS = ("driver", "team", "main_compound")
SWEEP_TRACK_TEMP = 30


class History(NamedTuple):
    """The all-time form of every driver and team."""

    drivers: DataFrame
    teams: DataFrame

    @classmethod
    def of(cls, entries: DataFrame) -> "History":
        """Compute all-time form from a driver-race table, including holdout seasons."""
        return cls(
            compute_all_time_form(entries, DRIVER_FORM),
            compute_all_time_form(entries, TEAM_FORM),
        )


def with_historical_form(requests: DataFrame, history: History) -> DataFrame:
    """Add driver and team form. Unknown drivers and teams get defaults; an all-null history stays null."""
    for spec, form_table in (
        (DRIVER_FORM, history.drivers),
        (TEAM_FORM, history.teams),
    ):
        mean_exprs = {
            mean_col: expr(f"if(_known, {mean_col}, {DEFAULT_FORM_VALUES[mean_col]}D)")
            for mean_col in spec.sources
        }
        form_lookup = form_table.withColumn("_known", lit(True))
        requests = (
            lookup_join(requests, form_lookup, [spec.owner])
            .withColumns(mean_exprs)
            .drop("_known")
        )
    return requests


def score_requests(
    requests: DataFrame, history: History, network: Network
) -> DataFrame:
    """Return a prediction and position label for each batch or streaming request, or why it was not scored."""
    model_inputs = _complete_inputs(with_historical_form(requests, history), network)
    outcome = (
        when(~_is_valid_request(), "invalid")
        .when(~network.knows_labels(), "unknown_label")
        .when(
            expr(" OR ".join(f"{mean_col} IS NULL" for mean_col in FORM_COLUMNS)),
            "null_history",
        )
        .otherwise("scored")
    )
    prediction = network.forward(when(col("outcome") == "scored", network.inputs()))
    predictions = model_inputs.withColumn("outcome", outcome).select(
        "scenario_id", "outcome", prediction.alias("prediction")
    )
    return _with_position_label(predictions)


def sweep_grid_and_rain(entries: DataFrame, network: Network) -> DataFrame:
    """Score every known driver for each grid position and rain probability, in steps of 0.1.

    Each driver is scored with the team and tyre compound from their latest entry.
    """
    latest_car = max_by(
        struct("team", "main_compound"), struct(*CHRONOLOGICAL_ORDER)
    ).alias("car")
    form_exprs = [
        avg(source_col).alias(mean_col)
        for mean_col, source_col in DRIVER_FORM.sources.items()
    ]
    drivers = (
        entries.groupBy("driver")
        .agg(latest_car, *form_exprs)
        .select("driver", "car.*", *DRIVER_FORM.sources)
    )
    driver_features = lookup_join(
        drivers, compute_all_time_form(entries, TEAM_FORM), ["team"]
    ).dropna()
    model_inputs = _complete_inputs(
        driver_features.withColumn("avg_track_temp", lit(SWEEP_TRACK_TEMP)), network
    )

    # Repartition explicitly: each row explodes into hundreds of forward passes, so its size understates the work.
    known_drivers = model_inputs.filter(network.knows_labels()).repartition(
        get_task_slots(entries.sparkSession)
    )
    min_position, max_position = REQUEST_RANGES["grid_position"]
    scenarios = (
        known_drivers.withColumn(
            "grid_position", expr(f"explode(sequence({min_position}, {max_position}))")
        )
        .withColumn("rain_tenths", expr("explode(sequence(0, 10))"))
        .withColumn("rain_probability", expr("rain_tenths / 10"))
    )
    prediction = network.forward(network.inputs()).alias("prediction")
    return _with_position_label(
        scenarios.select("driver", "grid_position", "rain_tenths", prediction)
    )


def _complete_inputs(requests: DataFrame, network: Network) -> DataFrame:
    """Fill in default conditions and add all embeddings. A missing race defaults to the first known label."""
    if "race_name" not in network.categories:
        raise ValueError("The network has no embedding for any race")
    race_category = network.categories["race_name"]
    request_cols = requests.columns
    defaults = {name: expr(value) for name, value in ASSUMED_CONDITIONS.items()}
    filled_requests = requests.withColumns(
        {
            name: coalesce(name, value) if name in request_cols else value
            for name, value in defaults.items()
        }
    )
    if "race_name" in request_cols:
        return network.embed(
            filled_requests.fillna({"race_name": race_category.first_label})
        )
    return network.embed(filled_requests, REQUEST_CATEGORICAL_COLUMNS).withColumn(
        "race_name_embedding", lit(race_category.first_embedding)
    )


def _is_valid_request() -> Column:
    checks = [
        f"{name} IS NOT NULL"
        for name in (*REQUEST_CATEGORICAL_COLUMNS, *REQUEST_RANGES)
    ]
    checks += [
        f"{name} BETWEEN {low} AND {high}"
        for name, (low, high) in REQUEST_RANGES.items()
    ]
    return expr(" AND ".join(checks))


def _with_position_label(predictions: DataFrame) -> DataFrame:
    return predictions.withColumn("position_label", position_label(col("prediction")))
