"""Exactly ``n`` independent uniform draws, with replacement, fixed by a seed.

``DataFrame.sample`` keeps each row with a probability, so it cannot return an
exact count and never repeats a row.  Here rows are numbered 0..N-1 in a given
order (see :mod:`starloom.operators.ids`), draw ``d`` picks the row numbered
``hash(seed, d) mod N``, and the draws are joined back to the rows by number.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.ids import assign_ids


def sample_with_replacement(
    spark: SparkSession, df: DataFrame, n: int, seed: int, order: Sequence[str]
) -> DataFrame:
    """``n`` rows of ``df`` drawn uniformly with replacement, numbered by ``draw``.

    ``order`` must be a total order of ``df``, so the numbering (and with it the
    draws) is the same on every run.
    """
    indexed = assign_ids(df, order, "_idx", start=0)
    total = indexed.count()
    if total == 0 or n <= 0:
        return indexed.limit(0).select(F.lit(0).alias("draw"), *df.columns)
    draws = spark.range(n).select(
        F.col("id").cast("int").alias("draw"),
        F.pmod(F.xxhash64(F.lit(seed), F.col("id")), F.lit(total)).alias("_idx"),
    )
    return draws.join(indexed, "_idx").select("draw", *df.columns)
