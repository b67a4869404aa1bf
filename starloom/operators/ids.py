"""Consecutive surrogate keys without a single-task global sort.

A global ``row_number()`` moves every row into one task.  Instead the rows are
sorted with a range partitioning, whose bounds Spark samples from the data so a
dense stretch of the order (a busy minute, a popular day) is split over many
tasks.  Each sorted partition counts its rows, and a partition's first id is the
count of rows in the partitions before it.  The only global step is a running
sum over one row per partition, which is broadcast back to the rows: its size is
the number of partitions, not the data.

The sorted rows are checkpointed to the shared folder before they are counted,
so the counts and the ids come from the same materialisation even when tasks
are retried or executors are lost.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.config import ensure_checkpoint_dir


def assign_ids(
    df: DataFrame,
    order: Sequence[Column | str],
    name: str,
    start: int = 1,
) -> DataFrame:
    """Number rows ``start, start+1, ...`` in ``order``.

    ``order`` must be a total order for the numbering to be deterministic.    """
    ensure_checkpoint_dir(df.sparkSession)
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    # The position inside a sorted partition is the generated id minus the
    # partition's smallest one (the id counts rows within each partition).
    ordered = (
        df.orderBy(*order_cols)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
        .checkpoint()
    )
    sizes = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
    # One row per partition: the running sum runs in a single small task.
    offsets = sizes.select(
        "_part", "_first",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    return (
        ordered.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + F.col("_pos") - F.col("_first") + F.lit(start)).cast("bigint"))
        .drop("_part", "_pos", "_first", "_offset")
    )
