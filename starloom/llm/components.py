"""Connected components of a link table by alternating star operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.stored import store


def _star(links: DataFrame, large: bool) -> DataFrame:
    """Move each node's links to the smallest node next to it.

    The large star moves links to larger neighbours, the small star those to
    smaller ones and the node's own.  Both keep all components connected.
    """
    down = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    near = down.union(down.select(F.col("v").alias("u"), F.col("u").alias("v"))) if large else down
    lowest = near.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
    moved = near.join(lowest, "u")
    if large:
        moved = moved.where("v > u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    else:
        moved = moved.select(F.explode(F.array("u", "v")).alias("a"), F.col("m").alias("b"))
    return moved.where("a != b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node, component``: the smallest node that each linked node reaches.

    ``links`` has two integer columns ``a`` and ``b``; nodes without a link to
    another node are not returned.  The number of passes grows with the
    logarithm of a component's size, and each pass is stored, so a lost
    executor does not repeat earlier ones.
    """
    links = store(links.select("a", "b").where("a != b").distinct(), "links")
    before = None
    while True:
        links = store(_star(_star(links, large=True), large=False), "links")
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if tuple(state) == before:
            break
        before = tuple(state)
    return links.groupBy("a").agg(F.min("b").alias("component")).select(F.col("a").alias("node"), "component").union(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
