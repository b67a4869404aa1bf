"""Intermediate tables in the shared folder, and running sums over sorted rows."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.config import new_run_dir


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table of a landing folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")


def store(df: DataFrame, name: str) -> DataFrame:
    """Write a table to a fresh shared folder and read it back.

    Later steps read the stored rows, so a lost executor costs a reread and not
    the steps before, and the planner knows the table's real size.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unused_name(df: DataFrame, name: str) -> str:
    """The name, after as many underscores as it takes to clash with no column."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def numbered(docs: DataFrame, name: str) -> tuple[DataFrame, str]:
    """Store documents with a number of each row's own, and tell the name of that column.

    A ``doc_id`` can be null or repeated, so it does not tell which rows to
    remove.  The numbers are stored, so no later read can deal them out anew.
    """
    row = unused_name(docs, "_row")
    return store(docs.withColumn(row, F.monotonically_increasing_id()), name), row


def positioned(docs: DataFrame) -> tuple[DataFrame, str]:
    """Number the rows of a table as it is read from Parquet, by file and place, without a copy of it.

    ``docs`` must be the plain result of reading files, as their rows then have
    the same places in every read.
    """
    row, path = unused_name(docs, "_row"), unused_name(docs, "_path")
    where = docs.select(F.col("_metadata.file_path").alias(path)).distinct()
    # One row per file, a list that the reader of the files holds as well.
    files = store(where.withColumn("_file", F.row_number().over(Window.orderBy(path)).cast("long") - 1), "files")
    placed = docs.select("*", F.col("_metadata.file_path").alias(path), F.col("_metadata.row_index").alias(row))
    return placed.join(files, path).withColumn(row, F.shiftleft(F.col("_file"), 40) + F.col(row)).select(*docs.columns, row), row


def running_sum(
    df: DataFrame, name: str, order: Sequence[str], weight: str | None = None, group: str | None = None
) -> DataFrame:
    """Add ``name``: the sum of ``weight`` (1 if none) over the rows before, in ``order``.

    Sums start anew for each value of ``group``.  Rows are range-partitioned on
    group and order, so a group with most of the rows spans many tasks; only
    one total per partition and group is gathered to offset the partitions.
    ``order`` must be total within a group.
    """
    keys = ([group] if group else []) + list(order)
    ordered = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    schema = T.StructType([*df.schema.fields, T.StructField(name, T.LongType()), T.StructField("_part", T.IntegerType())])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, last, total = TaskContext.get().partitionId(), None, 0
        for batch in batches:
            rows = batch.num_rows
            if not rows:
                continue
            sizes = np.ones(rows, np.int64) if weight is None else batch.column(weight).to_numpy(zero_copy_only=False).astype(np.int64)
            groups = batch.column(group).to_numpy(zero_copy_only=False) if group else np.zeros(rows, np.int8)
            before = np.cumsum(sizes) - sizes
            starts = np.flatnonzero(np.concatenate([[True], groups[1:] != groups[:-1]]))
            shift = -before[starts]
            if last is not None and groups[0] == last:
                shift[0] += total
            sums = before + np.repeat(shift, np.diff(np.append(starts, rows)))
            last, total = groups[-1], int(sums[-1] + sizes[-1])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(sums), pa.array(np.full(rows, part, np.int32))], names=schema.names
            )

    stored = store(ordered.mapInArrow(add, schema), "running")
    by = ["_part"] + ([group] if group else [])
    amount: Column = F.lit(1) if weight is None else F.col(weight)
    totals = stored.groupBy(*by).agg(F.sum(amount).alias("_total"))
    # One row per partition and group that it holds: a contiguous range of groups.
    window = Window.partitionBy(*([group] if group else [F.lit(0)])).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*by, F.coalesce(F.sum("_total").over(window), F.lit(0)).alias("_offset"))
    return stored.join(offsets, by).withColumn(name, F.col(name) + F.col("_offset")).select(*df.columns, name)


def whole_groups(batches: Iterator[pa.RecordBatch], *keys: str) -> Iterator[pa.RecordBatch]:
    """Regroup sorted batches so that rows equal in integer ``keys`` are never split."""
    held: pa.RecordBatch | None = None
    for batch in batches:
        if held is not None:
            batch = pa.Table.from_batches([held, batch]).combine_chunks().to_batches()[0]
        if not batch.num_rows:
            continue
        last = np.ones(batch.num_rows, bool)
        for key in keys:
            values = batch.column(key).to_numpy()
            last &= values == values[-1]
        cut = int(np.argmax(last))
        if cut:
            yield batch.slice(0, cut)
        held = batch.slice(cut)
    if held is not None:
        yield held
