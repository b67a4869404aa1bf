"""Named tables in the session catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def reset_tables(spark: SparkSession, database: str, specs: dict[str, str], location: str | None = None) -> None:
    """Create ``database`` if needed and recreate each table empty from its DDL.

    ``specs`` maps table names to column DDL.  Tables are Parquet; with
    ``location`` each table lives in ``<location>/<name>``.  Running it again
    gives the same empty tables.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    for name, ddl in specs.items():
        spark.sql(f"DROP TABLE IF EXISTS `{database}`.`{name}`")
        where = f" LOCATION '{location.rstrip('/')}/{name}'" if location else ""
        spark.sql(f"CREATE TABLE `{database}`.`{name}` ({ddl}) USING parquet{where}")


def register_views(tables: dict[str, DataFrame]) -> None:
    """Expose DataFrames to SQL under their names for this session."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
