"""Helpers for building small tables and comparing results."""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from itertools import count
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from lapframe import schemas
from lapframe.session import ROWS_PER_TASK_CONF, TABLE_BUCKETS_CONF

# Force small tables through the large-table code paths: group splitting, shuffle joins and bucketing.
SMALL_TASK_SETTINGS = {
    ROWS_PER_TASK_CONF: 16,
    TABLE_BUCKETS_CONF: 3,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    previous = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def make_arrow_table(rows: Iterable[Mapping], schema: StructType) -> pa.Table:
    """Build an Arrow table from dictionaries, filling missing columns with nulls."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[Mapping | Sequence]
) -> DataFrame:
    """Build a DataFrame from dictionaries or tuples."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return spark.createDataFrame(make_arrow_table(records, schema), schema)


def write_part(
    data_dir: Path, name: str, rows: Iterable[Mapping], part_index: int = 0
) -> None:
    """Write one Parquet part file to the named table."""
    table_dir = data_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(rows, schemas.TABLE_SCHEMAS[name]),
        table_dir / f"part-{part_index:03}.parquet",
    )


def write_archive_files(output_dir: Path, lines: Iterable[Mapping]) -> None:
    """Reconstruct the source text files from the rows of a line archive."""
    for line in sorted(lines, key=lambda line: line["line_no"]):
        path = output_dir / line["file_path"]
        path.parent.mkdir(parents=True, exist_ok=True)
        with path.open("a", encoding="utf-8") as file:
            file.write(line["line_text"] + "\n")


def list_data_files(directory: str | Path) -> set[Path]:
    """Recursively list the part files in a directory. Spark generates new file names on every write."""
    return {
        path
        for path in Path(directory).rglob("*")
        if path.is_file() and not path.name.startswith((".", "_"))
    }


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as an indented tree."""
    return df._jdf.queryExecution().executedPlan().toString()


def count_parquet_rows(paths: Iterable[Path]) -> int:
    """Return the total row count of the Parquet files in ``paths``, ignoring other files."""
    return sum(
        pq.read_metadata(path).num_rows for path in paths if path.suffix == ".parquet"
    )


class SimulatedStop(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopping_at(owner: object, name: str, call: int = 1) -> Iterator[None]:
    """Inject ``SimulatedStop`` just before the ``call``-th call to ``owner.name`` and assert the block fails with it."""
    original = getattr(owner, name)
    call_counter = count(1)

    def raise_or_delegate(*args: object, **kwargs: object) -> object:
        if next(call_counter) == call:
            raise SimulatedStop("SimulatedStop")
        return original(*args, **kwargs)

    with mock.patch.object(owner, name, raise_or_delegate), pytest.raises(
        Exception, match="SimulatedStop"
    ):
        yield


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{file_pattern}')"
        )
    return connection


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that both inputs contain the same rows, ignoring order and allowing floating-point tolerance."""
    actual_rows, expected_rows = (
        _sort_rows(rows.collect() if isinstance(rows, DataFrame) else rows)
        for rows in (actual, expected)
    )
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_equal, left, right)
        ), f"{left} instead of {right}"


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str | Path) -> None:
    """Assert that the DataFrame's column names, types and rows match DuckDB's result for ``sql``."""
    expected = connect_duckdb(data_dir).sql(sql).to_arrow_table()
    actual_schema = to_arrow_schema(actual.schema)
    assert list(zip(actual_schema.names, actual_schema.types)) == list(
        zip(expected.schema.names, expected.schema.types)
    )
    assert_same_rows(actual, zip(*expected.to_pydict().values()))


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple[str, str]:
        non_floats = [value for value in row if not isinstance(value, float)]
        return repr(non_floats), repr(
            [
                round(value, 5) + 0.0 if isinstance(value, float) else None
                for value in row
            ]
        )

    return sorted(map(tuple, rows), key=sort_key)


def _values_equal(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, (int, float)):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted
