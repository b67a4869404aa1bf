"""Padded training batches from optimal length buckets.

Sequences of one batch are padded to their bucket's length.  The exact
histogram of all lengths decides the bucket boundaries: dynamic programming
finds those with the least padding overall.  Inside each bucket, batches of a
fixed token budget are filled one after the other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.stored import documents, running_sum, store
from starloom.llm.tokens import default_vocabulary, encoder, load_vocabulary


def best_boundaries(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """At most ``buckets`` upper lengths that minimise the padding of all sequences.

    ``lengths`` are distinct and ascending; each boundary is one of them.
    """
    n = len(lengths)
    rows = np.concatenate([[0], np.cumsum(counts)]).astype(np.float64)
    total = np.concatenate([[0], np.cumsum(counts * lengths)]).astype(np.float64)
    best = np.concatenate([[0], lengths * rows[1:] - total[1:]])  # with one bucket
    choices = []
    for _ in range(min(buckets, n) - 1):
        following, choice = best.copy(), np.zeros(n + 1, np.int64)
        for end in range(1, n + 1):
            cost = best[:end] + lengths[end - 1] * (rows[end] - rows[:end]) - (total[end] - total[:end])
            choice[end] = int(np.argmin(cost))
            following[end] = cost[choice[end]]
        best = following
        choices.append(choice)
    found, end = [], n
    for choice in reversed(choices):
        found.append(int(lengths[end - 1]))
        end = int(choice[end])
        if end == 0:
            return sorted(found)
    return sorted([*found, int(lengths[end - 1])]) if n else []


def token_lengths(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id`` and ``n_tokens`` of every document, an end token included."""
    schema = docs.select("doc_id").schema.add("n_tokens", "long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(vocabulary).encode
        for batch in batches:
            sizes = pa.array([len(ids) + 1 for ids in encode(batch.column("text"))], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), sizes], names=["doc_id", "n_tokens"])

    return docs.select("doc_id", "text").mapInArrow(run, schema)


def pack(lengths: DataFrame, context: int = 4096, budget: int = 1 << 17, buckets: int = 16) -> DataFrame:
    """Place every token of every document into padded batches.

    ``lengths`` has ``doc_id`` and ``n_tokens``.  A document of more than
    ``context`` tokens becomes several sequences.  Returns one row per sequence:
    ``doc_id, first_token, n_tokens, bucket_length, batch, row``.  A batch is
    unique with its ``bucket_length`` and holds ``budget // bucket_length``
    sequences, the last one of a bucket perhaps fewer.  Documents without
    tokens have no sequence; an empty table gives an empty result.
    """
    if budget < context:
        raise ValueError("the token budget must hold a sequence of full context")
    starts = F.sequence(F.lit(0).cast("long"), F.col("n_tokens") - 1, F.lit(context).cast("long"))
    pieces = store(
        lengths.where("n_tokens > 0").select("doc_id", F.col("n_tokens").alias("_all"), F.explode(starts).alias("first_token"))
        .select("doc_id", "first_token", F.least(F.lit(context), F.col("_all") - F.col("first_token")).alias("n_tokens")),
        "sequences",
    )
    # At most one row per length up to the context.
    histogram = sorted(tuple(r) for r in pieces.groupBy("n_tokens").count().collect())
    sizes, counts = np.array(histogram, np.int64).reshape(-1, 2).T
    bounds = best_boundaries(sizes, counts, buckets)
    bucket = F.lit(None).cast("long")
    for bound in reversed(bounds):
        bucket = F.when(F.col("n_tokens") <= bound, F.lit(bound).cast("long")).otherwise(bucket)
    placed = running_sum(
        pieces.withColumn("bucket_length", bucket).withColumn("_mixed", F.xxhash64("doc_id", "first_token")),
        "_place", ["_mixed", "doc_id", "first_token"], group="bucket_length",
    )
    room = F.floor(F.lit(budget) / F.col("bucket_length"))
    return placed.select(
        "doc_id", "first_token", "n_tokens", "bucket_length",
        F.floor(F.col("_place") / room).alias("batch"), (F.col("_place") % room).alias("row"),
    )


def pack_documents(spark: SparkSession, folder: str, vocabulary_path: str | None = None) -> DataFrame:
    """Padded batches over all documents of a landing folder."""
    return pack(token_lengths(documents(spark, folder), load_vocabulary(vocabulary_path or default_vocabulary())))
