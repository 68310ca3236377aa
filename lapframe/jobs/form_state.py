"""Compute form incrementally from persisted running totals, without rescanning earlier seasons."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, struct

from lapframe import schemas
from lapframe.operators.joins import semi_join, anti_join
from lapframe.racing.form import (
    DRIVER_FORM,
    FORM_COLUMNS,
    TEAM_FORM,
    FormSpec,
    with_form,
)
from lapframe.schemas import (
    CHRONOLOGICAL_ORDER,
    DOUBLE,
    ENTRY_KEY,
    ENTRY_TYPES,
    LONG,
    TEXT,
)
from lapframe.sources.store import StoredTable
from lapframe.sources.tables import read_driver_races
from lapframe.workspace import create_small_dataframe

_FORM_SPECS = (DRIVER_FORM, TEAM_FORM)
_SUM_COUNT_TYPES = {
    f"{metric}_{agg}": dtype
    for metric in FORM_COLUMNS
    for agg, dtype in (("sum", DOUBLE), ("count", LONG))
}
_SORT_KEY_SCHEMA = schemas.build_schema(
    **{name: ENTRY_TYPES[name] for name in CHRONOLOGICAL_ORDER}
)

TOTALS_SCHEMA = schemas.build_schema(
    category=TEXT, label=TEXT, **_SUM_COUNT_TYPES, last_entry=_SORT_KEY_SCHEMA
)
ENTRY_FORM_SCHEMA = schemas.build_schema(
    **ENTRY_TYPES, team=TEXT, **dict.fromkeys(FORM_COLUMNS, DOUBLE)
)


@dataclass(frozen=True)
class FormState:
    """Persisted running totals per driver and team, and the form computed for each entry since initialization."""

    spark: SparkSession
    folder: str

    @property
    def totals(self) -> StoredTable:
        """The running sums and counts per driver and team, with the last entry they include."""
        layout = {"partition_by": "category", "cluster_by": ["label"]}
        return StoredTable(
            self.spark,
            f"{self.folder}/totals",
            TOTALS_SCHEMA,
            ("category", "label"),
            _aggregate_contributions,
            **layout,
        )

    @property
    def entry_form(self) -> StoredTable:
        """The pre-race form of each entry."""
        return StoredTable(
            self.spark, f"{self.folder}/entry_form", ENTRY_FORM_SCHEMA, ENTRY_KEY
        )

    def start(self, history_df: DataFrame) -> None:
        """Reset the state to the totals computed from ``history_df``."""
        if self.entry_form.exists():
            self.entry_form.overwrite(
                create_small_dataframe(self.spark, [], ENTRY_FORM_SCHEMA)
            )
        self.totals.overwrite(_compute_contributions(history_df))

    def advance(self, entries_df: DataFrame) -> DataFrame:
        """Add ``entries_df`` to the running totals and return the pre-race form of each entry.

        Previously processed entries return their stored form and are not counted again. An unseen entry that
        predates the last processed one raises ``ValueError``, as it would invalidate form already returned.
        """
        is_new = self._is_after_totals()
        earlier_df = entries_df.filter(~is_new)
        if not anti_join(
            earlier_df, self.entry_form.read_around(earlier_df), ENTRY_KEY
        ).isEmpty():
            raise ValueError(
                "Some entries precede the saved totals; start again from the full history"
            )

        new_df = entries_df.filter(is_new)
        contributions_df = _compute_contributions(new_df)
        totals_df = self.totals.read_around(contributions_df)
        form_df = reduce(
            lambda df, spec: with_form(df, spec, _select_form_totals(totals_df, spec)),
            _FORM_SPECS,
            new_df,
        )
        # Write the form first: until the totals are updated, a retry recomputes the same rows.
        self.entry_form.append(form_df)
        self.totals.append(contributions_df)
        return semi_join(self.entry_form.read_around(entries_df), entries_df, ENTRY_KEY)

    def _is_after_totals(self) -> Column:
        last_entry = self.totals.read().agg(F.max("last_entry")).first()[0]
        if last_entry is None:
            return lit(True)
        return struct(*CHRONOLOGICAL_ORDER) > struct(
            *(lit(last_entry[name]).alias(name) for name in CHRONOLOGICAL_ORDER)
        )


def update_form(spark: SparkSession, driver_races: str, output_dir: str) -> None:
    """Update the saved form state with new entries. The first run initializes it, using the input as the history."""
    state = FormState(spark, output_dir)
    entries_df = read_driver_races(spark, driver_races)
    if state.totals.exists():
        state.advance(entries_df)
    else:
        state.start(entries_df)


def _select_form_totals(totals_df: DataFrame, spec: FormSpec) -> DataFrame:
    return totals_df.filter(col("category") == spec.owner).withColumnRenamed(
        "label", spec.owner
    )


def _compute_contributions(entries_df: DataFrame) -> DataFrame:
    """Compute each entry's contribution to its driver and team totals."""
    drivers_df, teams_df = (
        entries_df.filter(isnotnull(spec.owner)).select(
            lit(spec.owner).alias("category"),
            col(spec.owner).alias("label"),
            *(expr.alias(name) for name, expr in spec.tallies().items()),
            struct(*CHRONOLOGICAL_ORDER).alias("last_entry"),
        )
        for spec in _FORM_SPECS
    )
    return drivers_df.unionByName(teams_df, allowMissingColumns=True)


def _aggregate_contributions(contributions: DataFrame) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in _SUM_COUNT_TYPES)
    return contributions.groupBy("category", "label").agg(
        *sums, F.max("last_entry").alias("last_entry")
    )
