"""SparkSession defaults and the settings for rows per task and table bucket count."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from math import ceil

from pyspark.sql import SparkSession

ROWS_PER_TASK_CONF = "spark.lapframe.rowsPerTask"
TABLE_BUCKETS_CONF = "spark.lapframe.tableBuckets"

DEFAULT_ROWS_PER_TASK = 250_000
CORES_PER_BUCKET = 8


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession for the CLI or tests. The library also works with any other session."""
    builder = SparkSession.builder.appName("lapframe")
    if master is not None:
        builder = builder.master(master)
    defaults = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.session.timeZone": "UTC",
        # Recording the Python call site costs a dozen JVM calls per column expression.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    return builder.config(map={**defaults, **(settings or {})}).getOrCreate()


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session setting. On exit, restore its previous value, or unset it if it had none."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the row count threshold above which a group is split across multiple tasks."""
    return int(spark.conf.get(ROWS_PER_TASK_CONF, str(DEFAULT_ROWS_PER_TASK)))


def get_task_slots(spark: SparkSession) -> int:
    """Return the number of tasks the cluster can run concurrently."""
    return spark.sparkContext.defaultParallelism


def compute_num_partitions(spark: SparkSession, row_count: int, min_rows: int) -> int:
    """Return a partition count that limits rows per task and uses every core as long as each gets ``min_rows``."""
    return max(
        ceil(row_count / get_rows_per_task(spark)),
        min(get_task_slots(spark), row_count // min_rows),
    )


def get_num_table_buckets(spark: SparkSession) -> int:
    """Return the number of race buckets per season for table writes. The default scales with cluster size."""
    return int(
        spark.conf.get(
            TABLE_BUCKETS_CONF, str(max(1, get_task_slots(spark) // CORES_PER_BUCKET))
        )
    )
