"""Communities of a weighted two-sided graph, such as artists and their listeners.

Items belong together when they share many of the same partners, more than
their popularity alone explains.  The measure is Barber's modularity: the weight
of links inside communities less the weight expected there if every node kept
its total weight but linked at random.

Items that share a partner are never paired: a listener of everything would
pair all of them.  Labels travel over the links instead, so each round costs one
grouped sum over the links, however many a node has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.sources.sinks import store


def _relabel(links: DataFrame, source: str, target: str, labels: DataFrame, total: int) -> DataFrame:
    """Give each node of the ``target`` side the label that adds most modularity.

    With the labels of the other side fixed, the nodes don't depend on each
    other, so all choose at once and the modularity never falls.  Ties go to the
    smallest label.  Rows are ``node, label`` and the node's total weight.
    """
    inside = links.join(labels.select(F.col("node").alias(source), "label"), source).groupBy(target, "label").agg(
        F.sum("weight").alias("inside"), F.first(f"{target}_total").alias("total")
    )
    mass = labels.groupBy("label").agg(F.sum("total").cast("double").alias("mass"))
    gain = F.col("inside") * F.lit(float(total)) - F.col("total") * F.col("mass")
    best = inside.join(mass, "label").groupBy(target).agg(
        F.min(F.struct((-gain).alias("loss"), "label", "total")).alias("best")
    )
    return store(best.select(F.col(target).alias("node"), "best.label", "best.total"), "labels")


def _partners(flows: DataFrame, total: int) -> DataFrame:
    """Pairs of communities (``label`` is merged into ``into``) that gain most by merging with each other.

    ``flows`` has the weight from the items of one community to the partners of another.
    """
    items = flows.groupBy("items").agg(F.sum("weight").alias("item_mass"))
    others = flows.groupBy("others").agg(F.sum("weight").alias("other_mass"))
    masses = items.join(others, F.col("items") == F.col("others"), "full").select(
        F.coalesce("items", "others").alias("label"),
        F.coalesce("item_mass", F.lit(0)).cast("double").alias("item_mass"),
        F.coalesce("other_mass", F.lit(0)).cast("double").alias("other_mass"),
    )
    between = (
        flows.where("items <> others").groupBy(F.least("items", "others").alias("a"), F.greatest("items", "others").alias("b"))
        .agg(F.sum("weight").alias("weight"))
    )
    for side in ("a", "b"):
        between = between.join(
            masses.select(F.col("label").alias(side), F.col("item_mass").alias(f"{side}_items"), F.col("other_mass").alias(f"{side}_others")), side
        )
    expected = F.col("a_items") * F.col("b_others") + F.col("b_items") * F.col("a_others")
    better = between.withColumn("gain", F.col("weight") * F.lit(float(total)) - expected).where("gain > 0")
    both = better.select(
        F.explode(F.array(F.struct(F.col("a").alias("label"), F.col("b").alias("into")), F.struct(F.col("b").alias("label"), F.col("a").alias("into")))).alias("p"),
        "gain",
    ).select("p.*", "gain")
    wish = both.groupBy("label").agg(F.min(F.struct((-F.col("gain")).alias("loss"), "into")).alias("best")).select("label", "best.into")
    back = wish.select(F.col("label").alias("into"), F.col("into").alias("label"))
    return wish.join(back, ["label", "into"]).where("label > into")


def communities(links: DataFrame, item: str, partner: str, rounds: int = 10) -> DataFrame:
    """Group the values of ``item`` by the values of ``partner`` they share.

    ``links`` has one row per linked pair with an integer ``weight`` above zero.
    Returns ``item`` and ``community``, the smallest item in it.  First labels
    spread until none changes, at most ``rounds`` times; then communities that
    gain by it are merged, each with its best match, until none does.
    """
    links = links.select(F.col(item).alias("item"), F.col(partner).alias("partner"), "weight")
    for side in ("item", "partner"):
        links = links.join(links.groupBy(side).agg(F.sum("weight").alias(f"{side}_total")), side)
    links = store(links, "links")
    total = links.agg(F.sum("weight")).first()[0]
    if not total:
        return links.select(F.col("item").alias(item), F.col("item").alias("community"))

    labels = links.select(F.col("item").alias("node"), F.col("item").alias("label"), F.col("item_total").alias("total")).distinct()
    for _ in range(rounds):
        others = _relabel(links, "item", "partner", labels, total)
        before, labels = labels, _relabel(links, "partner", "item", others, total)
        if labels.join(before, ["node", "label"], "left_anti").isEmpty():
            break
    others = _relabel(links, "item", "partner", labels, total)
    flows = (
        links.join(labels.select(F.col("node").alias("item"), F.col("label").alias("items")), "item")
        .join(others.select(F.col("node").alias("partner"), F.col("label").alias("others")), "partner")
        .groupBy("items", "others").agg(F.sum("weight").alias("weight"))
    )
    flows = store(flows, "flows")
    while not (merged := store(_partners(flows, total), "merged")).isEmpty():
        labels = labels.join(merged, "label", "left").select("node", F.coalesce("into", "label").alias("label"))
        for side in ("items", "others"):
            flows = flows.join(merged.withColumnRenamed("label", side), side, "left").withColumn(side, F.coalesce("into", side)).drop("into")
        flows = store(flows.groupBy("items", "others").agg(F.sum("weight").alias("weight")), "flows")
    names = labels.groupBy("label").agg(F.min("node").alias("community"))
    return labels.join(names, "label").select(F.col("node").alias(item), "community")
