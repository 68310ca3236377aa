"""Run a named query and write its result."""

from pkgutil import resolve_name

from pyspark.sql import DataFrame, SparkSession

from lapframe.sources.tables import write_table


def write_named_query(
    spark: SparkSession, query: str, data_dir: str, output_dir: str
) -> DataFrame:
    """Run a ``lapframe.plans`` query, such as ``history.top_teams_by_points``, and overwrite its result table."""
    module_name, _, query_name = query.rpartition(".")
    try:
        query_fn = resolve_name(f"lapframe.plans.{module_name}:{query_name}")
    except (ImportError, AttributeError, ValueError) as error:
        raise ValueError(
            f"There is no query {query}; name one as <module>.<function> of lapframe.plans"
        ) from error
    return write_table(query_fn(spark, data_dir), output_dir, query_name)
