"""Score a stream of what-if scenario requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lapframe import schemas
from lapframe.models.network import load_network
from lapframe.racing.scenarios import History, score_requests
from lapframe.schemas import DOUBLE, LONG, TEXT
from lapframe.sources.tables import read_driver_races
from lapframe.streaming.runner import AVAILABLE_NOW, TriggerConfig, read_stream
from lapframe.workspace import materialize_table

PREDICTIONS_SCHEMA = schemas.build_schema(
    scenario_id=LONG, outcome=TEXT, prediction=DOUBLE, position_label=TEXT
)


def start_scenario_scoring(
    spark: SparkSession,
    scenarios: str,
    driver_races: str,
    model_dir: str,
    output_dir: str,
    cadence: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Start a query that appends one prediction per request, using the history and model as of job start.

    Requests are independent, so the file sink's commit log is enough to guarantee exactly-once output.
    """
    network = load_network(spark, model_dir)
    history = History(
        *map(materialize_table, History.of(read_driver_races(spark, driver_races)))
    )
    predictions = score_requests(
        read_stream(spark, scenarios, schemas.RACE_SCENARIOS_SCHEMA, cadence),
        history,
        network,
    )
    return cadence.start(
        predictions.writeStream.format("parquet").option(
            "path", f"{output_dir}/answers"
        ),
        output_dir,
    )


def read_predictions(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the predictions written so far."""
    return spark.read.schema(PREDICTIONS_SCHEMA).parquet(f"{output_dir}/answers")
