"""Named queries. Each takes a SparkSession and a directory of Parquet tables and returns a DataFrame.

Queries that write output use a new directory under ``spark.checkpoint.dir``; call the underlying job to
choose the output path. Each ``*_sql`` module reimplements the corresponding queries in DuckDB SQL, as an
independent check.
"""
