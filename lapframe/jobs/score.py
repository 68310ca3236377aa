"""Score a table of what-if requests with a saved neural network."""

from pyspark.sql import DataFrame, SparkSession

from lapframe import schemas
from lapframe.models.network import load_network
from lapframe.racing.scenarios import History, score_requests
from lapframe.sources.tables import (
    read_validated_parquet,
    read_driver_races,
    write_table,
)
from lapframe.workspace import repartition_across_cores

SCORED_SCENARIOS = "scored_scenarios"


def score_scenario_table(
    spark: SparkSession,
    scenarios: str,
    driver_races: str,
    model_dir: str,
    output_dir: str,
) -> DataFrame:
    """Score requests and overwrite the output table. Invalid requests are flagged without affecting the others."""
    network = load_network(spark, model_dir)
    requests_df = repartition_across_cores(
        read_validated_parquet(spark, scenarios, schemas.RACE_SCENARIOS_SCHEMA)
    )
    history = History.of(read_driver_races(spark, driver_races))
    return write_table(
        score_requests(requests_df, history, network), output_dir, SCORED_SCENARIOS
    )
