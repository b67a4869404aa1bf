"""Shards by jump consistent hashing.

A key's shard follows from the key and the number of shards alone.  Appending
a shard moves only the rows that the new shard takes, about 1 in n + 1.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.stored import documents, running_sum
from starloom.llm.text import mix, utf8


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard, from 0, of each 64-bit key."""
    keys, shard, following = keys.astype(np.uint64), np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int64)
    while (active := following < shards).any():
        shard[active] = following[active]
        keys = keys * np.uint64(2862933555777941757) + np.uint64(1)
        leap = float(1 << 31) / ((keys >> np.uint64(33)).astype(np.float64) + 1)
        following = np.where(active, ((shard + 1) * leap).astype(np.int64), following)
    return shard


def assign_shards(docs: DataFrame, shards: int = 16) -> DataFrame:
    """Place every document in a shard by its ``doc_id``.

    Returns ``doc_id, size`` (UTF-8 bytes of the text plus 1, a null text has
    none), ``text_crc32, shard, slot`` (gapless from 0 within the shard, by
    ``doc_id``) and ``grown_shard``, the shard after one more is appended.
    Rows without an id share one shard.
    """
    schema = docs.select("doc_id").schema.add("size", "long").add("text_crc32", "long").add("shard", "integer").add("grown_shard", "integer")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch.column("text"))
            checks = [zlib.crc32(data[a:b]) for a, b in zip(offsets[:-1], offsets[1:])]
            keys = mix(batch.column("doc_id").fill_null(-1).to_numpy().astype(np.int64).view(np.uint64))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"), pa.array(np.diff(offsets) + 1), pa.array(checks, pa.int64()),
                    *(pa.array(jump_hash(keys, n).astype(np.int32)) for n in (shards, shards + 1)),
                ],
                names=schema.names,
            )

    placed = docs.select("doc_id", "text").mapInArrow(place, schema)
    return running_sum(placed, "slot", ["doc_id", "text_crc32"], group="shard")


def write_shards(docs: DataFrame, path: str, shards: int = 16) -> None:
    """Write all columns of the documents under ``path``, one ``shard=`` folder each.

    ``path`` must not exist.  A shard too large for one task is written by several.
    """
    placed = assign_shards(docs, shards).select(F.col("doc_id").alias("_id"), "shard").distinct()
    joined = docs.join(placed, docs["doc_id"].eqNullSafe(placed["_id"])).drop("_id")
    joined.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Shard, slot and next shard of every document of a landing folder, placed by key."""
    return assign_shards(documents(spark, folder)).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard"
    )
