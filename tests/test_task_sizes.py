"""Tests for the partition size setting that keeps task sizes stable as tables grow."""

from lapframe.schemas import RACE_LAPS_SCHEMA
from lapframe.sources.tables import table_path
from lapframe.streaming.runner import (
    BATCH_TASK_BYTES,
    AVAILABLE_NOW,
    for_each_batch,
    read_stream,
)


def test_advisory_partition_size_is_overridden_only_in_batch_session(
    spark, odd_dir, tmp_path
):
    conf_key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    observed_sizes = []
    original_size = spark.conf.get(conf_key)

    def record_advisory_sizes(batch_df, _):
        observed_sizes.append(
            (batch_df.sparkSession.conf.get(conf_key), spark.conf.get(conf_key))
        )

    laps_df = read_stream(
        spark, table_path(odd_dir, "race_laps"), RACE_LAPS_SCHEMA, AVAILABLE_NOW
    )
    for_each_batch(
        laps_df, record_advisory_sizes, str(tmp_path), AVAILABLE_NOW
    ).awaitTermination()
    assert observed_sizes == [(BATCH_TASK_BYTES, original_size)]
