"""Distance joins between point sets, without comparing all pairs.

Both sides are keyed by grid cells as large as the search radius (see
:class:`starloom.functions.geo.Grid`): each centre is copied into the at most
nine cells that can hold a neighbour, each point sits in one cell, and an
equi-join on the cell is followed by the exact great-circle filter.  Work grows
with the number of true neighbours, not with the size of a city, and cells are
small, so a dense city spreads over many join keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.geo import Grid, haversine_m


def within_distance(
    centres: DataFrame,
    points: DataFrame,
    metres: float,
    centre_lat: str = "lat",
    centre_lon: str = "lon",
    point_lat: str = "p_lat",
    point_lon: str = "p_lon",
    distance_col: str = "distance_m",
) -> DataFrame:
    """All (centre, point) pairs at great-circle distance ``<= metres``.

    Column names of the two sides must not clash.  Rows with a null coordinate
    have no neighbours.
    """
    grid = Grid(metres)
    c = centres.where(F.col(centre_lat).isNotNull() & F.col(centre_lon).isNotNull()).withColumn(
        "_cell", F.explode(grid.cells_near(centre_lat, centre_lon))
    )
    p = points.where(F.col(point_lat).isNotNull() & F.col(point_lon).isNotNull()).withColumn(
        "_pcell", grid.cell_of(point_lat, point_lon)
    )
    joined = c.join(p, (F.col("_cell.row") == F.col("_pcell.row")) & (F.col("_cell.col") == F.col("_pcell.col")))
    d = haversine_m(centre_lat, centre_lon, point_lat, point_lon)
    return joined.withColumn(distance_col, d).where(F.col(distance_col) <= F.lit(float(metres))).drop("_cell", "_pcell")
