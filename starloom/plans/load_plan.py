"""Loads and checks that a caller lists: fill tables from queries, then publish them
together only if every check passes.

    report = run_load_plan(spark, {"listen_log": log}, [
        Load("plays", "SELECT DISTINCT * FROM {listen_log} WHERE page = 'NextSong'"),
        Check("plays", "SELECT count(*) FROM {plays} WHERE userId IS NULL", expected=0),
    ], out)

Queries are Spark SQL and name inputs, and tables loaded by earlier steps, in braces.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.sources.sinks import current_version, publish, write_table

REPORT = "step INT, kind STRING, table_name STRING, observed BIGINT, expected BIGINT, passed BOOLEAN"
TABLES = "_tables"


@dataclass(frozen=True)
class Load:
    """Append a query's rows to a table, or replace the table by them."""

    table: str
    query: str
    replace: bool = False


@dataclass(frozen=True)
class Check:
    """A query that gives one number, and the number it should give."""

    table: str
    query: str
    expected: int


def run_load_plan(spark: SparkSession, inputs: Mapping[str, DataFrame], steps: Sequence[Load | Check], out: str) -> DataFrame:
    """Run all steps in order and return one report row for each.

    Tables start empty and are written to fresh folders under ``out``.  After
    the last step they become current together, or, if a check failed, none does.
    """
    version = f"{out.rstrip('/')}/v-{uuid.uuid4().hex}"
    folders: dict[str, str] = {}
    tables = dict(inputs)
    report = []
    for number, step in enumerate(steps, 1):
        result = spark.sql(step.query, **tables)
        if isinstance(step, Check):
            observed = result.first()[0]
            report.append((number, "check", step.table, observed, step.expected, observed == step.expected))
            continue
        if step.replace or step.table not in folders:
            folders[step.table] = f"{version}/{step.table}-{number}"
        else:
            result = result.select(*tables[step.table].columns)
        write_table(result, folders[step.table], mode="append")
        tables[step.table] = spark.read.parquet(folders[step.table])
        report.append((number, "load", step.table, tables[step.table].count(), None, True))
    rows = spark.createDataFrame(report, REPORT).coalesce(1)
    write_table(rows, f"{version}/_report")
    write_table(spark.createDataFrame(list(folders.items()), "name STRING, folder STRING").coalesce(1), f"{version}/{TABLES}")
    if all(passed for *_, passed in report):
        publish(spark, out, version)
    return spark.read.schema(REPORT).parquet(f"{version}/_report")


def loaded_table(spark: SparkSession, out: str, name: str) -> DataFrame:
    """A table of the last plan under ``out`` whose checks all passed."""
    version = current_version(spark, out)
    if version is None:
        raise FileNotFoundError(f"nothing has been published under {out}")
    folder = spark.read.parquet(f"{version}/{TABLES}").where(F.col("name") == name).first()
    if folder is None:
        raise KeyError(name)
    return spark.read.parquet(folder["folder"])


_PLAYS = "SELECT DISTINCT * FROM {listen_log} WHERE page = 'NextSong' AND ts"
_USERS = "SELECT DISTINCT userId, firstName, lastName, gender, level FROM {songplays}"

#: Plays in two parts around 1 April 2026 (UTC), the users and songs they need, and checks of both keys.
MUSIC_PLAN = (
    Load("songplays", f"{_PLAYS} < 1775001600000"),
    Load("songplays", f"{_PLAYS} >= 1775001600000"),
    Load("users", _USERS),
    Load("users", _USERS, replace=True),
    Load("songs", "SELECT DISTINCT song_id, title, artist_id, year, duration FROM {song_files}"),
    Check("users", "SELECT count_if(userId IS NULL) FROM {users}", expected=0),
    Check("songs", "SELECT count_if(song_id IS NULL) FROM {songs}", expected=0),
)


# ---------------------------------------------------------------- reference SQL

MUSIC_PLAN_SQL = """
WITH p AS (SELECT DISTINCT * FROM listen_log WHERE page = 'NextSong'),
u AS (SELECT DISTINCT userId, firstName, lastName, gender, level FROM p),
s AS (SELECT DISTINCT song_id, title, artist_id, year, duration FROM song_files),
r AS (
  SELECT 1 AS step, 'load' AS kind, 'songplays' AS table_name, (SELECT count(*) FROM p WHERE ts < 1775001600000) AS observed, NULL AS expected
  UNION ALL SELECT 2, 'load', 'songplays', (SELECT count(*) FROM p), NULL
  UNION ALL SELECT 3, 'load', 'users', (SELECT count(*) FROM u), NULL
  UNION ALL SELECT 4, 'load', 'users', (SELECT count(*) FROM u), NULL
  UNION ALL SELECT 5, 'load', 'songs', (SELECT count(*) FROM s), NULL
  UNION ALL SELECT 6, 'check', 'users', (SELECT count(*) FROM u WHERE userId IS NULL), 0
  UNION ALL SELECT 7, 'check', 'songs', (SELECT count(*) FROM s WHERE song_id IS NULL), 0)
SELECT CAST(step AS INTEGER) AS step, kind, table_name, observed, CAST(expected AS BIGINT) AS expected,
       expected IS NULL OR observed = expected AS passed
FROM r
"""
