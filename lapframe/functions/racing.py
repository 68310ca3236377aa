"""Column expressions for racing metrics."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    bround,
    coalesce,
    col,
    concat,
    expr,
    greatest,
    lit,
    when,
)

LAST_TRAINING_SEASON = 2023

# Placeholder for a missing driver, team, race name or tyre compound.
MISSING_LABEL = "0"


def millis_to_seconds(milliseconds: Column | str) -> Column:
    """Convert milliseconds to fractional seconds."""
    return (col(milliseconds) if isinstance(milliseconds, str) else milliseconds) / 1000


def is_pit_lap(
    pit_in_col: str = "pit_in_time", pit_out_col: str = "pit_out_time"
) -> Column:
    """Return 1 if the lap enters or leaves the pits, else 0. A normal pit stop therefore flags two laps."""
    return coalesce(pit_in_col, pit_out_col).isNotNull().cast("int")


def is_classified() -> Column:
    """Return 1 if ``status`` indicates a finish, on the lead lap or ``+n`` laps behind, else 0."""
    return expr("if(startswith(status, 'Finished') OR startswith(status, '+'), 1, 0)")


def position_gain() -> Column:
    """Return the positions gained from grid to finish. A pit-lane start counts as grid position 0."""
    return expr("grid_position - finish_position")


def position_label(prediction: Column) -> Column:
    """Format a predicted position as ``P1``, ``P2`` and so on, rounding half to even and preserving nulls."""
    position = greatest(bround(prediction), lit(1)).try_cast("decimal(38, 0)")
    return when(prediction.isNotNull(), concat(lit("P"), position.cast("string")))


def split_name(last_training_season: int = LAST_TRAINING_SEASON) -> Column:
    """Return ``train`` for seasons through ``last_training_season`` and ``test`` for later, held-out seasons."""
    return when(col("season") <= last_training_season, "train").otherwise("test")
