"""Stores of several tables that change together.

A load writes its rows to new version folders, which no reader looks at yet.
One record, appended as a single file, then makes the new versions of all its
tables current at once.  A load that dies before that leaves every table as it
was, and one that is repeated starts from the same state.

Two kinds of tables share a store: appended tables, where every committed
version adds rows, and bucketed tables, where a version replaces the hash
buckets that it holds.  One load at a time writes to a store.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LOG = "_commits"
LOG_SCHEMA = "seq BIGINT, table STRING, version STRING, bucket_count INT, buckets ARRAY<INT>"


@dataclass(frozen=True)
class Buckets:
    """A bucketed table: its number of buckets and the current version of each filled one."""

    count: int
    versions: Mapping[int, str] = field(default_factory=dict)

    def of(self, key: str | Column) -> Column:
        """The bucket of a key."""
        return F.pmod(F.xxhash64(key), F.lit(self.count)).cast("int")

    def replaced(self, touched: Iterable[int], version: str) -> Buckets:
        return Buckets(self.count, {**self.versions, **dict.fromkeys(touched, version)})


def new_version() -> str:
    """A name for the folders of one load."""
    return uuid.uuid4().hex


def commit(spark: SparkSession, root: str, version: str, appended: Sequence[str] = (), buckets: Mapping[str, tuple[int, Sequence[int]]] | None = None) -> None:
    """Make ``version`` current in all listed tables at once.

    ``buckets`` gives, per bucketed table, its number of buckets and those that
    the version replaces.
    """
    changes = [(name, None, []) for name in appended] + [(name, n, sorted(held)) for name, (n, held) in (buckets or {}).items()]
    rows = F.array(*[
        F.struct(
            F.lit(name).alias("table"), F.lit(version).alias("version"), F.lit(n).cast("int").alias("bucket_count"),
            F.lit(held).cast("array<int>").alias("buckets"),
        )
        for name, n, held in changes
    ])
    record = spark.range(1, numPartitions=1).select(F.lit(time.time_ns()).alias("seq"), F.inline(rows))
    record.write.mode("append").parquet(f"{root.rstrip('/')}/{LOG}")


def commits(spark: SparkSession, root: str, table: str) -> DataFrame | None:
    """The committed versions of a table, or None before the store's first commit."""
    log = read_or_none(spark, f"{root.rstrip('/')}/{LOG}", LOG_SCHEMA)
    return None if log is None else log.where(F.col("table") == F.lit(table))


def read_or_none(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    """A Parquet table, or None if it does not exist yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return None
        raise


# ---------------------------------------------------------------- appended tables

def append_version(df: DataFrame, root: str, table: str, version: str, by: Sequence[str] = ()) -> None:
    """Add rows to an appended table, unseen until ``version`` is committed.

    Folders go by ``by`` first, so readers of a few values open only theirs.
    """
    rows = df.hint("rebalance", *by) if by else df
    rows.withColumn("version", F.lit(version)).write.mode("append").partitionBy(*by, "version").parquet(f"{root.rstrip('/')}/{table}")


def read_appended(spark: SparkSession, root: str, table: str, schema: str) -> DataFrame:
    """The rows of all committed versions."""
    log, stored = commits(spark, root, table), read_or_none(spark, f"{root.rstrip('/')}/{table}", f"{schema}, version STRING")
    if log is None or stored is None:
        return spark.createDataFrame([], schema)
    return stored.join(log.select("version"), "version", "left_semi").drop("version")


# ---------------------------------------------------------------- bucketed tables

def current_buckets(spark: SparkSession, root: str, table: str, count: int) -> Buckets:
    """The current version of each bucket; ``count`` holds only for a table that is still empty."""
    log = commits(spark, root, table)
    if log is None:
        return Buckets(count)
    latest = log.select("seq", "version", "bucket_count", F.explode("buckets").alias("bucket")).groupBy("bucket").agg(
        F.max_by("version", "seq").alias("version"), F.max("bucket_count").alias("bucket_count")
    ).collect()  # one row per bucket
    return Buckets(latest[0].bucket_count, {r.bucket: r.version for r in latest}) if latest else Buckets(count)


def read_buckets(spark: SparkSession, root: str, table: str, buckets: Buckets, schema: str, only: Iterable[int] | None = None) -> DataFrame:
    """The current rows of a bucketed table, or of some buckets; no other folder is listed or read."""
    wanted = buckets.versions if only is None else buckets.versions.keys() & set(only)
    paths = [f"{root.rstrip('/')}/{table}/version={buckets.versions[b]}/bucket={b}" for b in sorted(wanted)]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def write_buckets(df: DataFrame, root: str, table: str, version: str) -> None:
    """Write whole buckets (column ``bucket``), unseen until ``version`` is committed."""
    df.write.partitionBy("bucket").parquet(f"{root.rstrip('/')}/{table}/version={version}")
