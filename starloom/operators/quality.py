"""Data-quality checks that run as one aggregation pass per table.

Each check yields a row ``(table_name, column_name, check_name, violations,
passed)``.  All checks of a table are computed in a single ``agg`` so a table
is scanned once however many constraints it declares.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def check_constraints(
    df: DataFrame,
    table: str,
    key: Sequence[str] | None = None,
    not_null: Sequence[str] = (),
    max_length: dict[str, int] | None = None,
) -> DataFrame:
    """Count key, not-null and text-length violations of one table.

    ``duplicate_key`` is rows minus distinct non-null keys; ``null`` counts null
    values; ``too_long`` counts values longer than the declared length.
    """
    max_length = max_length or {}
    specs: list[tuple[str, str, F.Column]] = []
    if key:
        key_col = key[0] if len(key) == 1 else "(" + ", ".join(key) + ")"
        distinct = F.count_distinct(*[F.col(k) for k in key])
        specs.append((key_col, "duplicate_key", F.count(F.lit(1)) - distinct))
    for c in not_null:
        specs.append((c, "null", F.count_if(F.col(c).isNull())))
    for c, n in max_length.items():
        specs.append((c, "too_long", F.count_if(F.length(c) > n)))
    row = df.agg(*[expr.cast("bigint").alias(f"_v{i}") for i, (_, _, expr) in enumerate(specs)])
    entries = F.array(
        *[
            F.struct(F.lit(col).alias("column_name"), F.lit(check).alias("check_name"), F.col(f"_v{i}").alias("violations"))
            for i, (col, check, _) in enumerate(specs)
        ]
    )
    out = row.select(F.inline(entries))
    return out.select(
        F.lit(table).alias("table_name"), "column_name", "check_name", "violations",
        (F.col("violations") == 0).alias("passed"),
    )


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def gate_report(tables: dict[str, DataFrame], null_keys: dict[str, str]) -> DataFrame:
    """The scheduled load's gate: each table non-empty, listed keys never null.

    Rows ``(table_name, check_name, observed, expected, passed)``.
    """
    frames = []
    for name, df in tables.items():
        aggs = [F.count(F.lit(1)).alias("_rows")]
        if name in null_keys:
            aggs.append(F.count_if(F.col(null_keys[name]).isNull()).alias("_nulls"))
        row = df.agg(*aggs)
        frames.append(
            row.select(
                F.lit(name).alias("table_name"), F.lit("not_empty").alias("check_name"),
                F.col("_rows").cast("bigint").alias("observed"), F.lit(1).cast("bigint").alias("expected"),
                (F.col("_rows") >= 1).alias("passed"),
            )
        )
        if name in null_keys:
            frames.append(
                row.select(
                    F.lit(name).alias("table_name"), F.lit("null_key").alias("check_name"),
                    F.col("_nulls").cast("bigint").alias("observed"), F.lit(0).cast("bigint").alias("expected"),
                    (F.col("_nulls") == 0).alias("passed"),
                )
            )
    return union_all(frames)


class QualityGateError(ValueError):
    """Raised when a gate check fails; nothing is published."""


def enforce(report: DataFrame) -> None:
    """Raise :class:`QualityGateError` listing the failed checks, if any."""
    failed = report.where(~F.col("passed")).limit(100).collect()
    if failed:
        raise QualityGateError("quality checks failed: " + "; ".join(str(r.asDict()) for r in failed))
