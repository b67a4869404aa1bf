"""Counts and nearest neighbours from a pyramid of cell counts.

The sphere is halved in latitude and longitude over and over.  The pyramid holds
how many points every occupied cell of every third halving has.  A search looks
at whole cells: those wholly within reach are added up, those out of reach are
left out, and only points of small cells on the edge are measured one by one.
So neither a large radius nor a dense city adds work for each point in it.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.geo import EARTH_RADIUS_M, haversine_m
from starloom.operators.topk import top_per_group
from starloom.sources.sinks import store

#: Halvings of the finest cells, about 10 m high, and from one level of the pyramid to the next.
FINEST, STEP = 21, 3

#: Cells with so few points are measured rather than split.
FEW = 64

#: Metres by which a rounded distance may be off.
_SLACK = 0.001


def _halved(level: Column) -> Column:
    """Cells per axis after so many halvings."""
    return F.pow(F.lit(2.0), level)


def _row(phi: Column, level: Column) -> Column:
    last = _halved(level) - 1
    return F.greatest(F.lit(0.0), F.least(F.floor((phi + math.pi / 2) / math.pi * (last + 1)), last)).cast("long")


def _column(lam: Column, level: Column) -> Column:
    cells = _halved(level).cast("long")
    return F.pmod(F.floor((lam + math.pi) / (2 * math.pi) * cells).cast("long"), cells)


def _key(level: Column, row: Column, column: Column) -> Column:
    """One number for a cell."""
    return (level.cast("long") * (1 << FINEST) + row) * (1 << FINEST) + column


def _centre_and_reach() -> tuple[Column, Column, Column]:
    """Latitude and longitude of a cell's centre in degrees, and how far its points are from it at most."""
    height = F.lit(math.pi) / _halved(F.col("level"))
    phi = (F.col("row") + 0.5) * height - math.pi / 2
    lam = (F.col("column") + 0.5) * height * 2 - math.pi
    # Along the centre's parallel, then along a meridian.
    return F.degrees(phi), F.degrees(lam), (height / 2 + height * F.cos(phi)) * EARTH_RADIUS_M


def _placed(points: DataFrame) -> DataFrame:
    """Store points with the finest cell that each is in."""
    finest = F.lit(FINEST)
    return store(
        points.withColumn("_row", _row(F.radians("p_lat"), finest)).withColumn("_column", _column(F.radians("p_lon"), finest)), "spots"
    )


def _pyramid(spots: DataFrame, weights: Sequence[str] = (), by: Sequence[str] = ()) -> DataFrame:
    """The occupied cells of all levels: how many spots each has (``n``), summed weights, its parent, centre and extent.

    Spots that differ in ``by`` are counted apart.
    """
    sums = [F.sum(w).alias(w) for w in weights]
    cells = spots.groupBy("_row", "_column", *by).agg(F.count(F.lit(1)).alias("n"), *sums)
    levels = F.explode(F.array(*[F.lit(level) for level in range(0, FINEST + 1, STEP)])).alias("level")
    up = (F.lit(FINEST) - F.col("level")).cast("int")
    shifted = [F.call_function("shiftright", F.col(c), up).alias(c[1:]) for c in ("_row", "_column")]
    summed = (
        cells.select("*", levels).select("level", *shifted, *by, "n", *weights).groupBy("level", "row", "column", *by)
        .agg(F.sum("n").alias("n"), *sums)
    )
    centre_lat, centre_lon, extent = _centre_and_reach()
    return store(
        summed.select(
            *by, "n", *weights, "level", _key(F.col("level"), F.col("row"), F.col("column")).alias("cell"),
            _key(F.col("level") - STEP, *(F.shiftright(c, STEP) for c in ("row", "column"))).alias("parent"),
            centre_lat.alias("_clat"), centre_lon.alias("_clon"), extent.alias("_extent"),
        ),
        "pyramid",
    )


def _first_cells(lat: str, lon: str, metres: str) -> Column:
    """Keys of the at most nine cells, each at least as large as the radius, that hold all within it."""
    phi, lam = F.radians(lat), F.radians(lon)
    reach = F.least(F.lit(math.pi), F.col(metres) / EARTH_RADIUS_M * (1 + 1e-9) + 1e-12)
    ratio = F.sin(reach) / F.cos(phi)
    across = F.when((reach < math.pi / 2) & (ratio < 1) & (F.cos(phi) > 1e-9), F.asin(F.least(ratio, F.lit(1.0))) * (1 + 1e-9)).otherwise(math.pi)
    halvings = F.floor(F.log2(F.least(F.lit(math.pi) / reach, F.lit(2 * math.pi) / across) * (1 - 1e-9)))
    level = F.greatest(F.lit(0), F.least(F.lit(FINEST), halvings - F.pmod(halvings, F.lit(STEP)))).cast("int")
    rows = F.array_distinct(F.array(*[_row(phi + reach * i, level) for i in (-1, 0, 1)]))
    columns = F.array_distinct(F.array(*[_column(lam + across * i, level) for i in (-1, 0, 1)]))
    return F.flatten(F.transform(rows, lambda r: F.transform(columns, lambda c: _key(level, r, c))))


def _cells_around(lat: str, lon: str, metres: float) -> Column:
    """Keys of the cells of all levels that a centre is in, as far as they are lower than the radius."""
    levels = [F.lit(level) for level in range(0, FINEST + 1, STEP) if math.pi * EARTH_RADIUS_M / 2**level < metres]
    return F.array(*[_key(level, _row(F.radians(lat), level), _column(F.radians(lon), level)) for level in levels]).cast("array<bigint>")


def _meet(frontier: DataFrame, cells: DataFrame, key: Sequence[str]) -> DataFrame:
    """The occupied cells that are asked for, by ``cell`` or by ``parent``.

    Both sides are shuffled: a search can ask for many more cells than the
    planner expects, too many to broadcast.
    """
    return frontier.join(cells.hint("merge"), list(key))


def _levels(cells: DataFrame, split: Column) -> tuple[set[int], bool]:
    """The levels of the cells whose points are to be measured, and whether others are to be split."""
    found = cells.select("level", split.alias("split")).distinct().collect()
    return {row["level"] for row in found if not row["split"]}, any(row["split"] for row in found)


def _at_levels(spots: DataFrame, levels: set[int]) -> DataFrame:
    """The points with the key of the cell that each is in, once for each level."""
    keys = [_key(F.lit(level), *(F.shiftright(F.col(c), FINEST - level) for c in ("_row", "_column"))) for level in sorted(levels)]
    return spots.withColumn("cell", F.explode(F.array(*keys).cast("array<bigint>"))).drop("_row", "_column")


def count_within(
    centres: DataFrame, points: DataFrame, keys: Sequence[str], metres: str, weights: Sequence[str], lat: str = "lat", lon: str = "lon"
) -> DataFrame:
    """Sum the ``weights`` of the points within each centre's own radius, the column ``metres``.

    ``points`` has coordinates ``p_lat, p_lon``.  Returns ``keys``, which name a
    centre, and the sums, for centres with a point in reach.  Rows without
    coordinates or radius have none, and a negative radius reaches nothing.
    """
    located = points.where(F.col("p_lat").isNotNull() & F.col("p_lon").isNotNull())
    # Points at the same coordinates are one spot, so no cell of the finest level is crowded.
    spots = _placed(located.groupBy("p_lat", "p_lon").agg(*[F.sum(w).alias(w) for w in weights]))
    cells = _pyramid(spots, weights)
    own = list(dict.fromkeys([*keys, lat, lon, metres]))
    asking = centres.where(F.col(lat).isNotNull() & F.col(lon).isNotNull() & (F.col(metres) >= 0)).select(*own)
    frontier, key = asking.withColumn("cell", F.explode(_first_cells(lat, lon, metres))), "cell"
    whole, edges, levels, more = [], [], set(), True
    while more:
        away = haversine_m(lat, lon, "_clat", "_clon")
        met = store(
            _meet(frontier, cells, [key]).withColumn("_inside", away + F.col("_extent") + _SLACK <= F.col(metres))
            .where(away - F.col("_extent") - _SLACK <= F.col(metres)).drop("parent", "_clat", "_clon", "_extent"),
            "cells-met",
        )
        split = ~F.col("_inside") & (F.col("n") > FEW) & (F.col("level") < FINEST)
        whole.append(met.where("_inside").select(*keys, *weights))
        edges.append(met.where(~F.col("_inside") & ~split).select(*own, "cell"))
        frontier, key = met.where(split).select(*own, F.col("cell").alias("parent")), "parent"
        measured_levels, more = _levels(met.where(~F.col("_inside")), split)
        levels |= measured_levels
    edge = reduce(DataFrame.unionByName, edges)
    measured = edge.join(_at_levels(spots, levels).hint("merge"), "cell").where(haversine_m(lat, lon, "p_lat", "p_lon") <= F.col(metres))
    found = measured.select(*keys, *weights)
    return reduce(DataFrame.unionByName, whole, found).groupBy(*keys).agg(*[F.sum(w).alias(w) for w in weights])


def _within_limit(met: DataFrame, group: Sequence[str], k: int) -> DataFrame:
    """Lower the ``_limit`` of each group of cells to where they have ``k`` points between them, and leave out cells beyond it."""
    group = Window.partitionBy(*group)
    # Cells around a centre hold points of searched cells too, so each counts by itself.
    enough = (F.sum(F.when(~F.col("_around"), F.col("n"))).over(group.orderBy("_far")) >= k) | (F.col("_around") & (F.col("n") >= k))
    limited = met.withColumn("_bound", F.least("_limit", F.when(enough, F.col("_far")))).withColumn("_limit", F.min("_bound").over(group))
    return limited.where(~F.col("_around") & (F.col("_near") <= F.col("_limit"))).drop("_bound")


def nearest(
    centres: DataFrame, points: DataFrame, centre_key: str, point_key: str, k: int = 1, metres: float | None = None,
    by: Sequence[str] = (), lat: str = "lat", lon: str = "lon",
) -> DataFrame:
    """The ``k`` nearest points of each centre, ties to the lower ``point_key``, with ``rank`` and ``distance_m``.

    ``points`` has coordinates ``p_lat, p_lon``.  With ``by``, the nearest are
    found for each value of those columns; with ``metres``, none is further.
    Rows without coordinates have no neighbours.

    The smallest cells around a centre that have ``k`` points show how far the
    nearest can be at most, so a search starts with that limit.  Each step then
    halves the cells that can hold a nearest point a few times, and cells beyond
    the limit are left out where they are met.
    """
    located = points.where(F.col("p_lat").isNotNull() & F.col("p_lon").isNotNull())
    spots = _placed(top_per_group(located, ["p_lat", "p_lon", *by], [F.col(point_key).asc()], k, rank_col="_copy").drop("_copy"))
    cells = _pyramid(spots, by=by)
    own = [centre_key, lat, lon]
    asking = centres.where(F.col(lat).isNotNull() & F.col(lon).isNotNull()).select(*own)
    reach = math.pi * EARTH_RADIUS_M + 1 if metres is None else float(metres)
    asking = asking.withColumn("_limit", F.lit(reach))
    searched = F.transform(_first_cells(lat, lon, "_limit"), lambda c: F.struct(c.alias("cell"), F.lit(False).alias("_around")))
    around = F.transform(_cells_around(lat, lon, reach), lambda c: F.struct(c.alias("cell"), F.lit(True).alias("_around")))
    frontier, key = asking.select("*", F.inline(F.concat(searched, around))), ["cell"]
    away = haversine_m(lat, lon, "_clat", "_clon")
    settled: DataFrame | None = None
    more = True
    while more:
        met = _meet(frontier, cells, key).select(
            *own, *by, "parent", "cell", "level", "n", "_around", "_limit",
            (away - F.col("_extent") - _SLACK).alias("_near"), (away + F.col("_extent") + _SLACK).alias("_far"),
        ).where(F.col("_near") <= F.col("_limit"))
        if settled is not None:
            # The parts of one cell are in one task, so most are left out before any is shuffled.
            met = _within_limit(met, [centre_key, *key], k).drop("parent").unionByName(settled)
        met = store(_within_limit(met, [centre_key, *by], k).drop("parent"), "cells-near")
        split = (F.col("n") > FEW) & (F.col("level") < FINEST)
        settled, key = met.where(~split), ["parent", *by]
        frontier = met.where(split).select(*own, *by, "_around", "_limit", F.col("cell").alias("parent"))
        levels, more = _levels(met, split)
    pairs = settled.select(*own, *by, "_limit", "cell").join(_at_levels(spots, levels).hint("merge"), ["cell", *by]).drop("cell")
    measured = pairs.withColumn("distance_m", haversine_m(lat, lon, "p_lat", "p_lon")).where(F.col("distance_m") <= F.col("_limit")).drop("_limit")
    return top_per_group(measured, [centre_key, *by], [F.col("distance_m").asc(), F.col(point_key).asc()], k)
