"""Read and write named Parquet tables, each stored as ``<directory>/<name>.parquet`` with a fixed schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from lapframe import schemas
from lapframe.sources import files
from lapframe.sources.csv_tables import read_exported_csv

_SUFFIX = ".parquet"


def table_path(directory: str, name: str) -> str:
    """Return the path of a named table, which may be a single file or a directory of part files."""
    return f"{directory.rstrip('/')}/{name}{_SUFFIX}"


def is_parquet(path: str) -> bool:
    """Return whether the path's suffix indicates a Parquet table rather than CSV files."""
    return path.rstrip("/").endswith(_SUFFIX)


def read_table(spark: SparkSession, directory: str, name: str) -> DataFrame:
    """Read a named table with its declared schema, avoiding the cost of schema inference."""
    return _scan(spark, table_path(directory, name), schemas.TABLE_SCHEMAS[name])


def read_tables(spark: SparkSession, directory: str, *names: str) -> list[DataFrame]:
    """Read several named tables, returning them in the requested order."""
    return [read_table(spark, directory, name) for name in names]


def read_validated_parquet(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read a Parquet table after validating it against ``schema``, since Spark would read missing columns as null."""
    files.require(spark, path)
    actual_types = {
        field.name: _type_name(field) for field in spark.read.parquet(path).schema
    }
    mismatches = [
        f"{field.name} should be {_type_name(field)} but is {actual_types.get(field.name, 'missing')}"
        for field in schema
        if actual_types.get(field.name) != _type_name(field)
    ]
    if mismatches:
        raise ValueError(f"{path} does not match its schema: {'; '.join(mismatches)}")
    return _scan(spark, path, schema)


def read_validated_table(spark: SparkSession, directory: str, name: str) -> DataFrame:
    """Read a named table, failing on a missing table, missing column or type mismatch."""
    return read_validated_parquet(
        spark, table_path(directory, name), schemas.TABLE_SCHEMAS[name]
    )


def write_table(
    df: DataFrame, directory: str, name: str, partition_by: str | None = None
) -> DataFrame:
    """Overwrite a named table, optionally partitioned by a column, and read it back."""
    path = table_path(directory, name)
    df.write.option("partitionOverwriteMode", "static").parquet(
        path, mode="overwrite", partitionBy=partition_by
    )
    return _scan(df.sparkSession, path, df.schema)


def read_driver_races(spark: SparkSession, path: str) -> DataFrame:
    """Read the driver-race table from a Parquet archive, or from CSV written by the preparation job or pandas."""
    if is_parquet(path):
        return read_validated_parquet(spark, path, schemas.DRIVER_RACES_SCHEMA)
    return read_exported_csv(spark, path, schemas.DRIVER_RACE_OUTCOMES_SCHEMA).select(
        schemas.DRIVER_RACES_SCHEMA.names
    )


def _scan(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path).selectExpr(*schema.names)


def _type_name(field: StructField) -> str:
    """Return the type name, treating ``timestamp_ntz`` as ``timestamp`` because arrival times are always UTC."""
    return field.dataType.simpleString().removesuffix("_ntz")
