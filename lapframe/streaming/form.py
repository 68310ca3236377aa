"""Incrementally aggregate all-time driver and team form from a stream of results and revisions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType
from pyspark.sql.streaming import StreamingQuery

from lapframe import schemas
from lapframe.operators.joins import latest, semi_join
from lapframe.schemas import DOUBLE, LONG, RACE_DRIVER_KEY, TEXT
from lapframe.sources.store import StoredTable
from lapframe.sources.tables import table_path
from lapframe.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    for_each_batch,
    read_stream,
)

_FORM_KEY = ("category", "label")

# Sum points as decimals so that retracting a result leaves no floating-point rounding error.
_TOTALS_TYPES = {
    "entries": LONG,
    "finish_sum": LONG,
    "finish_count": LONG,
    "points_sum": DecimalType(38, 15),
    "points_count": LONG,
}
FORM_TOTALS_SCHEMA = schemas.build_schema(
    category=TEXT, label=TEXT, **_TOTALS_TYPES, avg_finish=DOUBLE, avg_points=DOUBLE
)

_RESULT_COLUMNS = (
    "source_order",
    *RACE_DRIVER_KEY,
    "team",
    "finish_position",
    "points_scored",
)
_RESULT_RECORDS_SCHEMA = schemas.build_schema(
    **schemas.get_column_types(schemas.RACE_RESULTS_SCHEMA, *_RESULT_COLUMNS)
)


def current_form(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the entry count, average finish and average points for each driver and team with a current result."""
    totals = _get_form_totals_table(spark, output_dir).read()
    return totals.filter("entries > 0").select(
        *_FORM_KEY, "entries", "avg_finish", "avg_points"
    )


def start_form_totals(
    spark: SparkSession,
    feeds_dir: str,
    output_dir: str,
    cadence: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Start a query that adds the latest results to driver and team totals and retracts superseded records.

    Each micro-batch appends its deltas to the totals before appending its records. Both writes are idempotent per
    batch ID, so a replayed batch either sees the same previous records or has already updated the totals.
    """
    records_table = StoredTable(
        spark, f"{output_dir}/result_records", _RESULT_RECORDS_SCHEMA
    )
    totals_table = _get_form_totals_table(spark, output_dir)

    def process_batch(results: DataFrame, batch_id: int) -> None:
        existing_results = semi_join(
            records_table.read_around(results), results, RACE_DRIVER_KEY
        )
        retractions = _compute_deltas(
            latest(existing_results, RACE_DRIVER_KEY), sign=-1
        )
        additions = _compute_deltas(
            latest(existing_results.unionByName(results), RACE_DRIVER_KEY), sign=1
        )
        totals_table.append(retractions.unionByName(additions), batch_id)
        records_table.append(results, batch_id)

    results = read_stream(
        spark,
        table_path(feeds_dir, "race_results"),
        schemas.RACE_RESULTS_SCHEMA,
        cadence,
    )
    return for_each_batch(
        results.filter("driver IS NOT NULL").select(*_RESULT_COLUMNS),
        process_batch,
        output_dir,
        cadence,
    )


def _get_form_totals_table(spark: SparkSession, output_dir: str) -> StoredTable:
    layout = {"partition_by": "category", "cluster_by": ["label"]}
    return StoredTable(
        spark,
        f"{output_dir}/form_totals",
        FORM_TOTALS_SCHEMA,
        _FORM_KEY,
        _aggregate_totals,
        **layout,
    )


def _compute_deltas(results: DataFrame, sign: int) -> DataFrame:
    unpivoted = results.unpivot(
        ["finish_position", "points_scored"], ["driver", "team"], *_FORM_KEY
    )
    return unpivoted.filter("label IS NOT NULL").selectExpr(
        *_FORM_KEY,
        f"{sign} AS entries",
        f"{sign}L * finish_position AS finish_sum",
        f"nvl2(finish_position, {sign}, 0) AS finish_count",
        f"cast({sign} * points_scored AS {_TOTALS_TYPES['points_sum'].simpleString()}) AS points_sum",
        f"nvl2(points_scored, {sign}, 0) AS points_count",
    )


def _aggregate_totals(contributions: DataFrame) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in _TOTALS_TYPES)
    return (
        contributions.groupBy(*_FORM_KEY)
        .agg(*sums)
        .selectExpr(
            "*",
            "try_divide(finish_sum, finish_count) AS avg_finish",
            "try_divide(double(points_sum), points_count) AS avg_points",
        )
    )
