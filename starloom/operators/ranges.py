"""Top-k over a numeric range without comparing every query with every row.

Rows are indexed under the nodes of a dyadic tree over an integer axis: at
level ``l`` a row with value ``v`` sits in node ``v >> l``.  Any closed range
``[lo, hi]`` is the disjoint union of at most two nodes per level (its
canonical cover).  Keeping only the best ``k`` rows of each node therefore
keeps every row that can be among a range's best ``k``, and a query needs one
equi-join per cover node instead of a scan of all rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _shr(value: Column, bits: Column) -> Column:
    return F.call_function("shiftright", value, bits)


def _shl(value: Column, bits: Column) -> Column:
    return F.call_function("shiftleft", value, bits)


def node_levels(levels: int) -> Column:
    return F.sequence(F.lit(0), F.lit(levels))


def nodes_of(value: Column, levels: int) -> Column:
    """Array of (level, node) structs: the node holding ``value`` at every level."""
    return F.transform(
        node_levels(levels),
        lambda lvl: F.struct(lvl.alias("level"), _shr(value, lvl).alias("node")),
    )


def cover(lo: Column, hi: Column, levels: int) -> Column:
    """Array of (level, node) structs whose ranges exactly tile ``[lo, hi]``.

    At level ``l`` the nodes wholly inside the range are ``first..last``; a node
    belongs to the cover when its parent is not wholly inside.  Only ``first``
    and ``last`` can qualify, so the cover has at most two nodes per level.
    """

    def inside(lvl: Column):
        first = _shr(lo + _shl(F.lit(1).cast("long"), lvl) - 1, lvl)
        last = _shr(hi + 1, lvl) - 1
        return first, last

    def level_nodes(lvl: Column) -> Column:
        first, last = inside(lvl)
        pfirst, plast = inside(lvl + 1)

        def keep(b: Column) -> Column:
            parent = _shr(b, F.lit(1))
            parent_inside = (parent >= pfirst) & (parent <= plast) & (lvl < levels)
            return (b >= first) & (b <= last) & ~parent_inside

        picks = F.array_distinct(F.array(first, last))
        return F.transform(
            F.filter(picks, keep), lambda b: F.struct(lvl.alias("level"), b.alias("node"))
        )

    return F.flatten(F.transform(node_levels(levels), level_nodes))
