"""Great-circle distance and the grid cells of the proximity join."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius in metres, the sphere all distances are measured on.
EARTH_RADIUS_M = 6371008.8


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def haversine_m(lat1, lon1, lat2, lon2) -> Column:
    """Great-circle distance in metres between two points given in degrees."""
    p1, p2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    dphi = p2 - p1
    dlmb = F.radians(_col(lon2)) - F.radians(_col(lon1))
    h = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2 * EARTH_RADIUS_M) * F.asin(F.sqrt(F.least(F.lit(1.0), h)))


class Grid:
    """Cells of angular height ``a`` (the search radius) over the sphere.

    Row ``j`` covers latitudes ``[-pi/2 + j*a, -pi/2 + (j+1)*a)`` and is cut into
    ``n_j`` equal longitude cells, each at least as wide as the longitude span
    of the radius anywhere in rows ``j-1..j+1``.  A point within the radius of a
    centre therefore lies in one of at most three cells of each of the centre's
    three neighbouring rows.  Cells wrap at the antimeridian, and rows that
    touch a pole are a single cell, so no pair is lost anywhere on the sphere.
    """

    def __init__(self, metres: float):
        if metres <= 0:
            raise ValueError("radius must be positive")
        # A hair larger than the radius so rounding never pushes a pair out of reach.
        self.a = min(math.pi, metres / EARTH_RADIUS_M * (1 + 1e-9) + 1e-15)
        self.rows = int(math.ceil(math.pi / self.a))

    def _lon_cells(self, j: Column) -> Column:
        a = self.a
        lo = F.lit(-math.pi / 2) + (j - 1) * a
        hi = F.lit(-math.pi / 2) + (j + 2) * a
        phi_max = F.least(F.greatest(F.abs(lo), F.abs(hi)), F.lit(math.pi / 2))
        span = F.when(
            F.cos(phi_max) > math.sin(a), F.asin(F.lit(math.sin(a)) / F.cos(phi_max))
        ).otherwise(F.lit(math.pi))
        return F.greatest(F.lit(1), F.floor(F.lit(2 * math.pi) / span)).cast("long")

    def row_of(self, lat) -> Column:
        return F.least(
            F.floor((F.radians(_col(lat)) + math.pi / 2) / self.a), F.lit(self.rows - 1)
        ).cast("long")

    def cell_of(self, lat, lon) -> Column:
        """The one cell (row, column) holding a point."""
        j = self.row_of(lat)
        n = self._lon_cells(j)
        c = F.pmod(F.floor((F.radians(_col(lon)) + math.pi) / (F.lit(2 * math.pi) / n)).cast("long"), n)
        return F.struct(j.alias("row"), c.alias("col"))

    def cells_near(self, lat, lon) -> Column:
        """Every cell that can hold a point within the radius of (lat, lon)."""
        a = self.a
        phi = F.radians(_col(lat))
        lmb = F.radians(_col(lon))
        delta = F.when(F.cos(phi) > math.sin(a), F.asin(F.lit(math.sin(a)) / F.cos(phi))).otherwise(F.lit(math.pi))
        delta = delta * (1 + 1e-9) + 1e-12
        i = self.row_of(lat)
        rows = F.filter(F.sequence(i - 1, i + 1), lambda j: (j >= 0) & (j < self.rows))

        def cells_in_row(j: Column) -> Column:
            n = self._lon_cells(j)
            w = F.lit(2 * math.pi) / n
            first = F.floor((lmb - delta + math.pi) / w).cast("long")
            last = F.least(F.floor((lmb + delta + math.pi) / w).cast("long"), first + n - 1)
            return F.transform(
                F.array_distinct(F.transform(F.sequence(first, last), lambda c: F.pmod(c, n))),
                lambda c: F.struct(j.alias("row"), c.alias("col")),
            )

        return F.flatten(F.transform(rows, cells_in_row))
