"""First or last row per key under an explicit total order.

Sequential inserts keep the first row per key (insert-or-ignore) or the last
(upsert).  Here the same result comes from one grouped ``min``/``max`` over a
struct whose leading fields are the order key, so Spark aggregates partially on
the map side: a key holding a third of all rows costs one small partial result
per task, not one giant task, and exact repeats never change the answer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _pick(df: DataFrame, key: Sequence[str], order: Sequence[str], cols: Sequence[str], agg) -> DataFrame:
    names = [f"_o{i}" for i in range(len(order))]
    packed = F.struct(*[F.col(o).alias(n) for o, n in zip(order, names)], *[F.col(c) for c in cols])
    out = df.groupBy(*key).agg(agg(packed).alias("_pick"))
    return out.select(*key, *[F.col("_pick")[c].alias(c) for c in cols])


def first_per_key(df: DataFrame, key: Sequence[str], order: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """One row per key, with ``cols`` taken from the row that comes first in ``order``."""
    return _pick(df, key, order, cols, F.min)


def last_per_key(df: DataFrame, key: Sequence[str], order: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """One row per key, with ``cols`` taken from the row that comes last in ``order``."""
    return _pick(df, key, order, cols, F.max)


def first_and_last(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    first_cols: Sequence[str],
    last_cols: Sequence[str],
) -> DataFrame:
    """One row per key: ``first_cols`` from the first row and ``last_cols`` from the last.

    Also returns the first and last order keys (``first_<o>``, ``last_<o>``) so a
    later merge can tell whether new rows come before or after the stored ones.
    """
    def packed(cols: Sequence[str]) -> Column:
        return F.struct(*[F.col(o).alias(f"_o{i}") for i, o in enumerate(order)], *[F.col(c) for c in cols])

    out = df.groupBy(*key).agg(F.min(packed(first_cols)).alias("_f"), F.max(packed(last_cols)).alias("_l"))
    return out.select(
        *key,
        *[F.col("_f")[c].alias(c) for c in first_cols],
        *[F.col("_l")[c].alias(c) for c in last_cols],
        *[F.col("_f")[f"_o{i}"].alias(f"first_{o}") for i, o in enumerate(order)],
        *[F.col("_l")[f"_o{i}"].alias(f"last_{o}") for i, o in enumerate(order)],
    )
