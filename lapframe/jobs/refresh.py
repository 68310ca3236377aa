"""Incrementally refresh stored tables with new, late-arriving and corrected records. All jobs are idempotent."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when
from pyspark.sql.types import StructType

from lapframe import schemas
from lapframe.concurrency import run_concurrently
from lapframe.jobs.collect import driver_race_store
from lapframe.operators.joins import latest, lookup_join
from lapframe.racing.rollup import roll_up_feeds
from lapframe.schemas import LAP_KEY, RACE_KEY, RACE_DRIVER_KEY
from lapframe.sources.feeds import read_checked_feeds, seasons_of
from lapframe.sources.store import StoredTable
from lapframe.sources.tables import read_validated_table
from lapframe.workspace import materialize_table


def received_since(since: datetime, column: str = "received_at") -> Column:
    """Return a predicate for records received at or after ``since``. Naive datetimes are treated as UTC."""
    if since.tzinfo is not None:
        since = since.astimezone(UTC)
    return expr(f"{column} >= TIMESTAMP_NTZ '{since:%Y-%m-%d %H:%M:%S.%f}'")


def get_lap_table(spark: SparkSession, table_dir: str) -> StoredTable:
    """Return the stored copy of the lap feed, including duplicates and corrections."""
    return StoredTable(spark, table_dir, schemas.RACE_LAPS_SCHEMA)


def refresh_lap_seasons(
    spark: SparkSession, feeds_dir: str, table_dir: str, since: datetime
) -> list[int]:
    """Overwrite the season partitions that received lap records ``since`` the last load and return those seasons.

    The initial load writes all seasons.
    """
    laps_df = read_validated_table(spark, feeds_dir, "race_laps")
    table = get_lap_table(spark, table_dir)
    seasons = seasons_of(
        laps_df.filter(received_since(since)) if table.exists() else laps_df
    )
    if seasons:
        table.overwrite_partitions(laps_df.filter(col("season").isin(seasons)))
    return seasons


def refresh_driver_races(
    spark: SparkSession, feeds_dir: str, table_dir: str, since: datetime
) -> DataFrame:
    """Re-aggregate the races that changed in any feed ``since`` the last load and return their keys.

    Feeds are append-only, so a driver is never removed from a race and an upsert by key is sufficient.
    """
    feeds = read_checked_feeds(spark, feeds_dir)
    table = driver_race_store(spark, table_dir)
    table.require()
    race_key_dfs = [
        feed.filter(received_since(since)).select(*RACE_KEY)
        for feed in feeds.sessions()
    ]
    changed_races_df = materialize_table(
        reduce(DataFrame.unionByName, race_key_dfs).distinct()
    )
    seasons = seasons_of(changed_races_df)
    if seasons:
        filtered_feeds = feeds.for_seasons(seasons).map_sessions(
            lambda feed: lookup_join(feed, changed_races_df, RACE_KEY, "left_semi")
        )
        table.append(roll_up_feeds(filtered_feeds))
    return changed_races_df


def merge_laps(
    spark: SparkSession, feeds_dir: str, output_dir: str, since: datetime
) -> None:
    """Upsert the laps and timing corrections received ``since`` the last load into the current laps table."""
    laps_df = read_validated_table(spark, feeds_dir, "race_laps")
    CurrentRecords.of_laps(spark, output_dir).merge(
        laps_df.filter(received_since(since))
    )


def merge_results(
    spark: SparkSession, feeds_dir: str, output_dir: str, since: datetime
) -> None:
    """Upsert the race results received ``since`` the last load into the current results table."""
    results_df = read_validated_table(spark, feeds_dir, "race_results")
    CurrentRecords.of_results(spark, output_dir).merge(
        results_df.filter(received_since(since))
    )


@dataclass(frozen=True)
class CurrentRecords:
    """A stored ``table`` of the latest issued record per key, and a ``quarantine`` for records with a null key column.

    Each row also tracks when its key first arrived, in ``first_received_at``. The table is merge-on-read: a merge
    does not read existing records, and deduplication happens when the table is read or compacted.
    """

    table: StoredTable
    quarantine: StoredTable
    keys: Sequence[str]

    @classmethod
    def of_laps(cls, spark: SparkSession, base_dir: str) -> "CurrentRecords":
        """Return the current laps stored in ``base_dir``."""
        return cls._of(spark, base_dir, schemas.RACE_LAPS_SCHEMA, LAP_KEY)

    @classmethod
    def of_results(cls, spark: SparkSession, base_dir: str) -> "CurrentRecords":
        """Return the current race results stored in ``base_dir``."""
        return cls._of(spark, base_dir, schemas.RACE_RESULTS_SCHEMA, RACE_DRIVER_KEY)

    def merge(self, updates_df: DataFrame) -> None:
        """Upsert records by key. The operation is idempotent and independent of arrival order."""
        has_key = expr(" AND ".join(f"{key} IS NOT NULL" for key in self.keys))
        run_concurrently(
            updates_df.sparkSession,
            lambda: self.table.append(
                updates_df.filter(has_key).withColumn(
                    "first_received_at", col("received_at")
                )
            ),
            lambda: self.quarantine.append_new(
                updates_df.filter(~has_key), "source_order"
            ),
        )

    def changes_since(self, since: datetime) -> DataFrame:
        """Return the table with each row's ``merge_action``, based on records received at or after ``since``."""
        action = (
            when(received_since(since, "first_received_at"), "inserted")
            .when(received_since(since), "updated")
            .otherwise("unchanged")
        )
        return self.table.read().withColumn("merge_action", action)

    @classmethod
    def _of(
        cls,
        spark: SparkSession,
        base_dir: str,
        feed_schema: StructType,
        keys: Sequence[str],
    ) -> "CurrentRecords":
        schema = schemas.extend_schema(feed_schema, first_received_at=schemas.TIMESTAMP)
        keep_latest = partial(
            latest, keys=keys, first_received_at=F.min("first_received_at")
        )
        table = StoredTable(spark, f"{base_dir}/current", schema, keys, keep_latest)
        return cls(
            table, StoredTable(spark, f"{base_dir}/quarantine", feed_schema), keys
        )
