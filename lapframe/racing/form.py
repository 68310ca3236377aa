"""Driver and team form: cumulative mean results over all preceding entries.

Means are stored as a sum and a count so that they can be accumulated across blocks and dates, and updated
incrementally from saved state as new races arrive.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, isnotnull, lit, struct, try_divide

from lapframe.operators.joins import lookup_join
from lapframe.operators.running import with_running_totals
from lapframe.schemas import CHRONOLOGICAL_ORDER


@dataclass(frozen=True)
class FormSpec:
    """Means to compute, grouped by the ``owner`` column. ``sources`` maps each mean's name to its source column."""

    owner: str
    sources: Mapping[str, str]

    def tallies(self) -> dict[str, Column]:
        """Return an entry's contribution to ``<mean>_sum`` and ``<mean>_count``; 0 if its owner or value is null."""
        increments = {}
        for mean_col, source_col in self.sources.items():
            is_valid = f"{self.owner} IS NOT NULL AND {source_col} IS NOT NULL"
            increments[f"{mean_col}_sum"] = expr(
                f"if({is_valid}, double({source_col}), 0)"
            )
            increments[f"{mean_col}_count"] = expr(f"if({is_valid}, 1L, 0L)")
        return increments

    def means(self) -> dict[str, Column]:
        """Return expressions that compute each mean from its sum and count; null if the count is 0."""
        return {
            mean_col: try_divide(f"{mean_col}_sum", f"{mean_col}_count")
            for mean_col in self.sources
        }

    def totals(self, entries: DataFrame, *group_cols: str) -> DataFrame:
        """Aggregate the sums and counts by ``owner`` and any additional ``group_cols``."""
        sum_exprs = [
            F.sum(increment).alias(name) for name, increment in self.tallies().items()
        ]
        return (
            entries.filter(isnotnull(self.owner))
            .groupBy(self.owner, *group_cols)
            .agg(*sum_exprs)
        )


DRIVER_FORM = FormSpec(
    "driver", {"past_avg_pos": "finish_position", "past_avg_points": "points"}
)
TEAM_FORM = FormSpec("team", {"team_avg_points": "points"})
FORM_COLUMNS = (*DRIVER_FORM.sources, *TEAM_FORM.sources)


def with_form(
    entries: DataFrame, spec: FormSpec, initial_totals: DataFrame | None = None
) -> DataFrame:
    """Add the means over each owner's preceding entries, and their count as ``<owner>_past_entries``.

    Entries on the same date are ordered by race and driver, so the form of a team's second car includes the
    first car's result in the same race. ``initial_totals`` holds the aggregated history before ``entries``.
    """
    increments = spec.tallies()
    order_cols = [name for name in CHRONOLOGICAL_ORDER if name != spec.owner]
    running_totals = with_running_totals(
        entries,
        [spec.owner],
        order_cols,
        {**increments, f"{spec.owner}_past_entries": lit(1)},
    )
    if initial_totals is not None:
        initial_state = initial_totals.select(
            spec.owner, struct(*increments).alias("_opening")
        )
        total_exprs = {
            name: expr(f"{name} + coalesce(_opening.{name}, 0)") for name in increments
        }
        running_totals = (
            lookup_join(running_totals, initial_state, [spec.owner])
            .withColumns(total_exprs)
            .drop("_opening")
        )
    return running_totals.withColumns(spec.means())


def with_strict_form(entries: DataFrame, *specs: FormSpec) -> DataFrame:
    """Add the means over earlier dates only, to avoid leaking results that are unknown before the race.

    The window runs over one row per owner and date, so its size is bounded by the number of race dates.
    """
    df = entries
    for spec in specs:
        total_cols = list(spec.tallies())
        prior_window = (
            Window.partitionBy(spec.owner)
            .orderBy("event_date")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        prior_totals = spec.totals(entries, "event_date").withColumns(
            {name: F.sum(name).over(prior_window) for name in total_cols}
        )
        df = (
            lookup_join(df, prior_totals, [spec.owner, "event_date"])
            .fillna(0, total_cols)
            .withColumns(spec.means())
        )
    return df


def compute_all_time_form(entries: DataFrame, spec: FormSpec) -> DataFrame:
    """Compute each owner's means over all entries."""
    return (
        spec.totals(entries).withColumns(spec.means()).select(spec.owner, *spec.sources)
    )
