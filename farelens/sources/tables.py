"""Read the trip tables of one data root.

A root is a folder (any Hadoop URI) holding one parquet dataset per table,
``<root>/<table>.parquet``. Each dataset may be one file or a folder of
files; Spark prunes columns and pushes filters into the scan either way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The parquet table ``name`` under ``root``."""
    return spark.read.parquet(table_path(root, name))


def table_schema(spark: SparkSession, root: str, name: str):
    """The stored schema of a table, for stream readers that need one up front."""
    return read_table(spark, root, name).schema
