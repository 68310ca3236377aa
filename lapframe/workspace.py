"""Materialize intermediate results on shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager, nullcontext

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from lapframe.session import setting, get_task_slots

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    active_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_CONF, None) or active_dir
    if checkpoint_dir is None:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_CONF} to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="lapframe-")
    if active_dir is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to truncate the lineage. Best for narrow DataFrames that are read in full."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_table(rows: DataFrame, *, free_shuffles: bool = False) -> DataFrame:
    """Materialize ``rows`` as Parquet, giving downstream plans column pruning and accurate size statistics.

    With ``free_shuffles``, Spark deletes the shuffle files immediately so they do not accumulate across large steps.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "table")
    with (
        setting(spark, _SHUFFLE_CLEANUP_CONF, "true")
        if free_shuffles
        else nullcontext()
    ):
        rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_bucketed(rows: DataFrame, num_buckets: int, key: str) -> DataFrame:
    """Materialize ``rows`` bucketed by ``key``, so that later aggregations on that key avoid a shuffle."""
    spark = rows.sparkSession
    writer = (
        rows.repartition(num_buckets, key).write.bucketBy(num_buckets, key).sortBy(key)
    )
    with passing_table(spark) as table_name:
        writer.saveAsTable(
            table_name, format="parquet", path=new_scratch_path(spark, "buckets")
        )
        return spark.table(table_name)


def read_bucketed(
    spark: SparkSession, path: str, schema: str, num_buckets: int, key: str
) -> DataFrame:
    """Read the files currently in ``path`` as a bucketed table. They must already be bucketed by ``key``."""
    with passing_table(spark) as table_name:
        table_spec = (
            f"({schema}) USING parquet CLUSTERED BY ({key}) INTO {num_buckets} BUCKETS"
        )
        spark.sql(
            f"CREATE TABLE {table_name} {table_spec} LOCATION {{path}}", path=path
        )
        return spark.table(table_name)


@contextmanager
def passing_table(spark: SparkSession) -> Iterator[str]:
    """Yield a name for a temporary external table that exposes bucketing metadata to the planner.

    The table is dropped on exit, but its files are retained.
    """
    table_name = f"lapframe_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid starting Python workers."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, to_arrow_schema(schema)))


def repartition_across_cores(df: DataFrame) -> DataFrame:
    """Repartition a scan of a few highly compressed files so that expensive per-row work uses every core."""
    task_slots = get_task_slots(df.sparkSession)
    return df.repartition(task_slots) if df.rdd.getNumPartitions() < task_slots else df
