"""Writers: Parquet tables, partitioned folders, quoted CSV and keyed layouts."""

from __future__ import annotations

import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starloom.config import new_run_dir

# Options of the quoted CSV dialect: header, every field quoted, quotes doubled,
# and no trimming of leading or trailing spaces (the writer trims by default).
QUOTED_CSV = {
    "header": "true",
    "quoteAll": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Write a Parquet table; by default refuse to overwrite an existing folder."""
    df.write.mode(mode).parquet(path)
    return path


def store(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table to a fresh shared folder and read it back.

    Later steps reread it instead of repeating the steps before, also after an
    executor is lost, and the planner knows its real size.
    """
    return df.sparkSession.read.schema(df.schema).parquet(write_table(df, new_run_dir(df.sparkSession, name)))


def write_partitioned(df: DataFrame, path: str, by: Sequence[str], mode: str = "errorifexists") -> str:
    """Write Parquet partitioned into folders by ``by``.

    Rows are first rebalanced on the partition columns so each folder is written
    by few tasks, which keeps the file count near one per folder.
    """
    df.hint("rebalance", *by).write.mode(mode).partitionBy(*by).parquet(path)
    return path


def write_quoted_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Write UTF-8 CSV with a header and every field quoted, spaces kept."""
    df.write.mode(mode).options(**QUOTED_CSV).csv(path)
    return path


def read_quoted_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read back what :func:`write_quoted_csv` wrote, with a declared schema."""
    return spark.read.schema(schema).options(**QUOTED_CSV, multiLine="true").csv(path)


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Write a query result as UTF-8 CSV with a header, for analysts.

    A result with no rows still gets a file holding the header.
    """
    df.write.mode(mode).option("header", "true").option("escape", '"').option(
        "ignoreLeadingWhiteSpace", "false"
    ).option("ignoreTrailingWhiteSpace", "false").csv(path)
    return path


def write_keyed_table(
    df: DataFrame,
    path: str,
    partition_key: Sequence[str],
    clustering: Sequence[str],
    mode: str = "errorifexists",
) -> str:
    """Lay a key-unique table out for lookups by its partition key.

    Rows are range-partitioned on the partition key followed by the clustering
    columns and sorted the same way inside each file, so a lookup of one key
    touches few files and Parquet statistics skip the rest.  Because the range
    bounds include the clustering columns, a key holding a large share of the
    rows is split over several consecutive files instead of one task.  Folders
    per key value are not used: most keys are far too small for a folder of
    their own.
    """
    keys = [*partition_key, *clustering]
    df.repartitionByRange(*keys).sortWithinPartitions(*keys).write.mode(mode).parquet(path)
    return path


# ---------------------------------------------------------------- publishing

POINTER = "_current"


def _sequence() -> int:
    """A commit sequence number: nanoseconds since the epoch on the Spark driver."""
    return time.time_ns()


def publish(spark: SparkSession, root: str, version: str) -> None:
    """Point readers of ``root`` at a fully written version folder.

    Versions are written beside each other and never modified.  Publishing
    appends one record (version, sequence) to the pointer log; readers take
    the latest record.  Nothing is overwritten or removed, so a failed run
    leaves the previous version current.
    """
    record = spark.range(1).select(F.lit(version).alias("version"), F.lit(_sequence()).cast("long").alias("seq"))
    record.coalesce(1).write.mode("append").parquet(f"{root.rstrip('/')}/{POINTER}")


def current_version(spark: SparkSession, root: str) -> str | None:
    """The version folder ``root`` currently points at, or None before the first publish."""
    path = f"{root.rstrip('/')}/{POINTER}"
    try:
        rows = spark.read.schema("version STRING, seq BIGINT").parquet(path).orderBy(F.desc("seq")).limit(1).collect()
    except Exception as err:  # the pointer does not exist before the first publish
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return None
        raise
    return rows[0][0] if rows else None


# ---------------------------------------------------------------- versioned partitions

VERSIONS = "_versions"


def write_partition_version(df: DataFrame, table: str, column: str, value) -> None:
    """Replace the rows of one partition value of ``table`` without deleting anything.

    The rows are appended under a new version folder of that partition and a
    (value, version) record is appended to the table's version log; readers of
    :func:`read_current_partitions` see only the latest version of each value,
    so a rerun replaces the partition and other partitions stay untouched.
    """
    seq = _sequence()
    df.withColumn(column, F.lit(value)).withColumn("_version", F.lit(seq).cast("long")).write.mode(
        "append"
    ).partitionBy(column, "_version").parquet(table)
    record = df.sparkSession.range(1).select(F.lit(value).alias(column), F.lit(seq).cast("long").alias("_version"))
    record.coalesce(1).write.mode("append").parquet(f"{table.rstrip('/')}/{VERSIONS}")


def read_current_partitions(spark: SparkSession, table: str, column: str, schema: StructType | None = None) -> DataFrame:
    """The rows of the latest version of every partition value of ``table``.

    ``schema`` declares the other columns; a table whose partitions are all empty needs it.
    """
    log = spark.read.parquet(f"{table.rstrip('/')}/{VERSIONS}")
    latest = log.groupBy(column).agg(F.max("_version").alias("_version")).collect()
    reader = spark.read
    if schema is not None:
        reader = reader.schema(StructType([*schema.fields, log.schema[column], log.schema["_version"]]))
    data = reader.parquet(table)
    keep = F.lit(False)
    for row in latest:  # one pair per partition value: a small list
        keep = keep | ((F.col(column) == F.lit(row[column])) & (F.col("_version") == F.lit(row["_version"])))
    return data.where(keep).drop("_version")
