"""Lossless reading and writing of CSV tables with a header row."""

import csv

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import DoubleType, IntegralType, StructField, StructType

from lapframe.session import get_rows_per_task
from lapframe.sources import files

_CSV_OPTIONS = {"header": True, "escape": '"', "lineSep": "\n", "encoding": "UTF-8"}

# Nulls are written as empty fields and empty strings as a pair of quotes. The reader only distinguishes them
# if nullValue is set to something else, so use a placeholder containing a Unicode noncharacter.
_NULL_PLACEHOLDER = "\uffffnull"


def build_csv_writer(df: DataFrame) -> DataFrameWriter:
    """Build an overwrite-mode CSV writer that preserves whitespace, doubles quotes and writes ``True``/``False``.

    Multiline CSV files are not splittable, so each file is capped at the number of rows one task should read.
    """
    bool_columns = {
        name: expr(f"initcap(string(`{name}`))")
        for name, dtype in df.dtypes
        if dtype == "boolean"
    }
    options = {
        **_CSV_OPTIONS,
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    options["maxRecordsPerFile"] = get_rows_per_task(df.sparkSession)
    return (
        df.withColumns(bool_columns)
        .write.format("csv")
        .mode("overwrite")
        .options(**options)
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite the table at ``path``. Sort order is preserved when the part files are read in filename order."""
    build_csv_writer(df).save(path)


def read_header(spark: SparkSession, path: str) -> list[str]:
    """Return the column names of a CSV table. Raise ``FileNotFoundError`` if it has no files."""
    files.require(spark, path)
    first_line = (
        spark.read.text(path, recursiveFileLookup=True)
        .where("_metadata.file_block_start = 0")
        .first()
    )
    if first_line is None:
        raise FileNotFoundError(f"{path} holds no CSV file with a header")
    return next(csv.reader([first_line.value]))


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV table with an explicit schema, failing on a header mismatch or malformed value."""
    header = read_header(spark, path)
    if header != schema.names:
        raise ValueError(f"{path} has the columns {header}, not {schema.names}")
    options = {
        **_CSV_OPTIONS,
        "multiLine": True,
        "nullValue": _NULL_PLACEHOLDER,
        "enforceSchema": False,
    }
    return spark.read.schema(schema).options(**options, mode="FAILFAST").csv(path)


def read_exported_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Like ``read_csv``, but accept integers formatted as floats (``12.0``), as pandas may write them.

    Fractional values in an integer column still raise an error.
    """
    integer_types = {
        field.name: field.dataType
        for field in schema
        if isinstance(field.dataType, IntegralType)
    }
    widened_fields = [
        StructField(field.name, DoubleType()) if field.name in integer_types else field
        for field in schema
    ]

    def validate_integer(name: str) -> Column:
        return expr(
            f"if({name} != rint({name}), raise_error('{name} is not a whole number: ' || {name}), {name})"
        )

    df = read_csv(spark, path, StructType(widened_fields))
    return df.withColumns(
        {
            name: validate_integer(name).cast(dtype)
            for name, dtype in integer_types.items()
        }
    )
