"""Exact deduplication by a tree-merge of sorted digest runs.

Each task turns its documents into a run: one row per distinct text, sorted by
digest.  Partitions then exchange runs in rounds, as the processors of a
binomial tree do: in round r a row goes to the partition whose number has the
row's own digit r, so after the last round every digest has met all its equals.
Each round merges the sorted runs that arrive and keeps one identifier per
text, so a text with a third of all copies moves at most one row per partition.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.stored import documents, numbered, store
from starloom.llm.text import utf8

#: Partitions that exchange runs with each other in one round.
FAN_IN = 8

_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
_KEY = ["digest", "n_bytes", "check"]


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        own = [c for c in batch.schema.names if c != "text"]
        data, offsets = utf8(batch.column("text"))
        texts = [data[a:b].tobytes().translate(_LOWER) for a, b in zip(offsets[:-1], offsets[1:])]
        yield pa.RecordBatch.from_arrays(
            [
                *(batch.column(c) for c in own),
                pa.array([hashlib.sha256(t).digest() for t in texts], pa.binary()),
                pa.array([len(t) for t in texts], pa.int64()),
                pa.array([zlib.crc32(t) for t in texts], pa.int64()),
            ],
            names=[*own, *_KEY],
        )


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge sorted runs: rows equal in digest, length and check become one.

    The last text of a batch waits for the next batch, so nothing is held but
    one batch, however many rows a text has.
    """
    held: pa.RecordBatch | None = None
    for batch in batches:
        if not batch.num_rows:
            continue
        if held is not None:
            batch = pa.Table.from_batches([held, batch]).combine_chunks().to_batches()[0]
        data, offsets = utf8(batch.column("digest"))
        digests = data[offsets[0] : offsets[-1]].reshape(-1, 32)
        new = np.any(digests[1:] != digests[:-1], axis=1)
        for name in ("n_bytes", "check"):
            values = batch.column(name).to_numpy()
            new |= values[1:] != values[:-1]
        starts = np.flatnonzero(np.concatenate([[True], new]))
        merged = pa.RecordBatch.from_arrays(
            [
                *(batch.column(c).take(pa.array(starts)) for c in _KEY),
                pa.array(np.maximum.reduceat(batch.column("keep_id").to_numpy(), starts)),
                pa.array(np.add.reduceat(batch.column("group_size").to_numpy(), starts)),
            ],
            schema=batch.schema,
        )
        yield merged.slice(0, merged.num_rows - 1)
        held = merged.slice(merged.num_rows - 1)
    if held is not None:
        yield held


def groups(docs: DataFrame, keep: str = "largest", also: Sequence[str] = ()) -> DataFrame:
    """One row per document with the group of equal texts that it belongs to.

    Texts are equal when they are identical after lower-casing A-Z; a null text
    counts as empty.  The row with the ``largest`` or ``smallest`` ``doc_id``
    stays.  Returns ``doc_id, keep_id, group_size, kept, text_sha256``.  Rows
    that repeat both id and text share one decision, each counts in the group,
    and a null id never stays unless all ids of its group are null.  Columns
    named in ``also`` are passed on.
    """
    sign = {"largest": 1, "smallest": -1}[keep]
    lowest = -(1 << 63)
    schema = docs.select("doc_id", *also).schema.add("digest", "binary").add("n_bytes", "long").add("check", "long")
    members = store(docs.select("doc_id", *also, "text").mapInArrow(_digests, schema), "exact-digests")
    runs = members.select(
        *_KEY, F.coalesce(F.lit(sign) * F.col("doc_id"), F.lit(lowest)).cast("long").alias("keep_id"),
        F.lit(1).cast("long").alias("group_size"),
    )
    rounds, partitions = 1, FAN_IN
    while partitions < int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        rounds, partitions = rounds + 1, partitions * FAN_IN
    run_schema = runs.schema
    runs = runs.sortWithinPartitions(*_KEY).mapInArrow(_merge, run_schema)
    target = F.conv(F.substring(F.hex("digest"), 1, 10), 16, 10).cast("long") % partitions
    slot = F.spark_partition_id().cast("long") % partitions
    for r in range(rounds):
        size = FAN_IN**r
        moved = slot + (F.floor(target / size) % FAN_IN - F.floor(slot / size) % FAN_IN) * size
        runs = (
            runs.withColumn("_slot", moved.cast("int")).repartitionById(partitions, F.col("_slot")).drop("_slot")
            .sortWithinPartitions(*_KEY).mapInArrow(_merge, run_schema)
        )
    kept = runs.withColumn("keep_id", F.when(F.col("keep_id") != lowest, F.lit(sign) * F.col("keep_id")))
    return members.join(kept, _KEY).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"), *also,
    )


def remove_copies(docs: DataFrame, keep: str = "largest", row: str | None = None) -> DataFrame:
    """One row of each group of equal texts, with all its columns.

    Of rows that share the id that stays, or that all have none, one stays.
    ``row`` names a column that numbers the rows, the same in every read; without
    it a numbered copy of the documents is stored.
    """
    rows, row = (docs, row) if row else numbered(docs, "exact-rows")
    copies = groups(rows, keep, also=[row]).where("group_size > 1").select(row, "kept", "text_sha256")
    copies = store(copies, "exact-copies")
    staying = copies.where("kept").groupBy("text_sha256").agg(F.min(row).alias(row))
    dropped = store(copies.select(row).join(staying.select(row), row, "left_anti"), "exact-dropped")
    return rows.join(dropped, row, "left_anti").select(*docs.columns)


def copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of equal texts over the documents of a landing folder."""
    return groups(documents(spark, folder))
