"""Reading landed raw tables.

A landing folder holds one Parquet table per raw input (``<name>.parquet``),
each row carrying the file that delivered it.  Reads apply the declared schema,
so only referenced columns are scanned and types never depend on inference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.sources.schemas import RAW_TABLES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One landed raw table, read with its declared schema."""
    return spark.read.schema(RAW_TABLES[name]).parquet(table_path(root, name))
