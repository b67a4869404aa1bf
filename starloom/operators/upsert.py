"""Conflict rules of sequential loads, as set operations on whole tables.

``insert_ignore`` keeps the stored row of a key, else the first arriving one
(``new_rows`` gives only what it adds, for tables that are appended to);
``upsert_in_order`` merges by the order of events instead of arrival, so late
rows cannot restore old values;
``upsert_rows`` lets the last arriving row of a key replace the stored one;
``upsert_columns`` updates listed columns to the last value (even null) and
keeps the first value of the others.  Each is one grouped aggregation over the
stored rows and the new rows, ordered stored-first, so the result does not
depend on partitioning and applying the same rows twice changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.pick import first_per_key


def _tagged(target: DataFrame, rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Stored rows first (``_src`` 0), then new rows (``_src`` 1) in ``order``."""
    stored = target.select("*", F.lit(0).alias("_src"), *[F.lit(None).cast(rows.schema[o].dataType).alias(f"_ord_{o}") for o in order])
    new = rows.select(*target.columns, F.lit(1).alias("_src"), *[F.col(o).alias(f"_ord_{o}") for o in order])
    return stored.unionByName(new)


def _ordered_struct(order: Sequence[str], cols: Sequence[str]):
    return F.struct(F.col("_src"), *[F.col(f"_ord_{o}") for o in order], *[F.col(c) for c in cols])


def new_rows(stored: DataFrame, rows: DataFrame, key: Sequence[str], order: Sequence[str] = ()) -> DataFrame:
    """One row per key that is not stored yet: the first in ``order``, then by value.

    Null keys count as equal.
    """
    first = first_per_key(rows, key, order, [c for c in rows.columns if c not in key])
    known = stored.select(*[F.col(k).alias(f"_known_{k}") for k in key])
    same = [F.col(k).eqNullSafe(F.col(f"_known_{k}")) for k in key]
    return first.join(known, same, "left_anti").select(*rows.columns)


def insert_ignore(target: DataFrame, rows: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Add rows whose key is new; among new rows of one key the first in ``order`` wins."""
    return target.unionByName(new_rows(target, rows, key, order).select(*target.columns))


def upsert_in_order(
    rows: DataFrame, key: Sequence[str], order: Sequence[str], keep: Sequence[str], update: Sequence[str]
) -> DataFrame:
    """Stored and changed rows, put together, as one row per key.

    ``keep`` columns hold the value of a key's first event, ``update`` columns
    that of its last.  All rows carry the order of those events in ``first_<o>``
    and ``last_<o>`` (see :func:`starloom.operators.pick.first_and_last`), so the
    result is the same however events are batched, repeated or delayed.
    """
    starts, ends = [f"first_{o}" for o in order], [f"last_{o}" for o in order]
    merged = rows.groupBy(*key).agg(
        F.min(F.struct(*starts, *keep)).alias("_first"), F.max(F.struct(*ends, *update)).alias("_last")
    )
    values = {c: F.col("_first")[c] for c in [*starts, *keep]} | {c: F.col("_last")[c] for c in [*ends, *update]}
    return merged.select(*[values[c].alias(c) if c in values else F.col(c) for c in rows.columns])


def upsert_rows(target: DataFrame, rows: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The last row of each key in arrival order replaces any stored one."""
    cols = [c for c in target.columns if c not in key]
    both = _tagged(target, rows, order)
    picked = both.groupBy(*key).agg(F.max(_ordered_struct(order, cols)).alias("_p"))
    return picked.select(*key, *[F.col("_p")[c].alias(c) for c in cols]).select(*target.columns)


def upsert_columns(
    target: DataFrame, rows: DataFrame, key: Sequence[str], update: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """``update`` columns take the last value of the key (even null); the other
    columns keep the first (the stored one when present)."""
    kept = [c for c in target.columns if c not in key and c not in update]
    both = _tagged(target, rows, order)
    picked = both.groupBy(*key).agg(
        F.min(_ordered_struct(order, kept)).alias("_f"), F.max(_ordered_struct(order, update)).alias("_l")
    )
    return picked.select(
        *key, *[F.col("_f")[c].alias(c) for c in kept], *[F.col("_l")[c].alias(c) for c in update]
    ).select(*target.columns)
