"""Best rows per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_col: str = "rank",
    ties: str = "row_number",
) -> DataFrame:
    """Rows ranked 1..k within each group.

    ``ties='row_number'`` gives each row its own rank (``order`` should be total);
    ``ties='rank'`` lets tied rows share a rank and keeps all of them.  Spark plans
    the filter as a group limit before the shuffle, so each task forwards at most
    ``k`` rows per group.
    """
    fn = {"row_number": F.row_number, "rank": F.rank}[ties]
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, fn().over(w)).where(F.col(rank_col) <= k)


def global_top(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of the whole frame in ``order``, numbered 1..k.

    The limit runs as a distributed top-k; only the ``k`` survivors are numbered.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
