"""Jobs over the daily event CSV export (landed as ``event_csv``)."""

from __future__ import annotations

from collections.abc import Collection
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.config import new_run_dir
from starloom.plans import query_tables as q
from starloom.sources.sinks import read_quoted_csv, write_keyed_table, write_quoted_csv, write_table
from starloom.sources.tables import read_raw


def _staged(spark: SparkSession, root: str, judged: Collection[str], out: str) -> DataFrame:
    """Typed rows; those whose ``judged`` numbers do not parse go to ``<out>_quarantine``."""
    typed, rejected = q.stage_event_csv(read_raw(spark, root, "event_csv"), judged)
    write_table(rejected, f"{out}_quarantine")
    return typed


def stage_event_csv(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Typed event rows; rows whose numbers do not parse go to ``<out>/quarantine``."""
    out = out or new_run_dir(spark, "event_csv_staging")
    typed, rejected = q.stage_event_csv(read_raw(spark, root, "event_csv"))
    write_table(rejected, f"{out}/quarantine")
    return typed


def event_extract(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the extract as quoted CSV and return what reads back from the file."""
    out = out or new_run_dir(spark, "event_extract")
    write_quoted_csv(q.event_extract(_staged(spark, root, q.EXTRACT_COLUMNS, out)), out)
    return read_quoted_csv(spark, out, q.EXTRACT_SCHEMA)


def songs_length_library(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store the table keyed by session and item position, and return it."""
    out = out or new_run_dir(spark, "songs_length_library")
    rows = q.songs_length_library(_staged(spark, root, q.LENGTH_NUMBERS, out))
    return spark.read.parquet(write_keyed_table(rows, out, ["session_id"], ["item_in_session"]))


def songs_user_library(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store the table keyed by listener and session, and return it."""
    out = out or new_run_dir(spark, "songs_user_library")
    rows = q.songs_user_library(_staged(spark, root, q.USER_NUMBERS, out))
    return spark.read.parquet(write_keyed_table(rows, out, ["user_id", "session_id"], ["item_in_session"]))


def songs_search_library(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store the table keyed by song title, and return it."""
    out = out or new_run_dir(spark, "songs_search_library")
    rows = q.songs_search_library(_staged(spark, root, q.SEARCH_NUMBERS, out))
    return spark.read.parquet(write_keyed_table(rows, out, ["song_title"], ["user_id"]))


def song_at(spark: SparkSession, root: str, session_id: int = 2, item_in_session: int = 1) -> DataFrame:
    """Song at one position of a session, looked up in the stored table."""
    return q.song_at(songs_length_library(spark, root), session_id, item_in_session)


def session_playlist(spark: SparkSession, root: str, user_id: int = 1) -> DataFrame:
    """One listener's songs in play order, looked up in the stored table."""
    return q.session_playlist(songs_user_library(spark, root), user_id)


def listeners_of(spark: SparkSession, root: str, title: str = "Paper Lanterns") -> DataFrame:
    """Everyone who played a title, looked up in the stored table."""
    return q.listeners_of(songs_search_library(spark, root), title)


def build_query_tables(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the extract and the three lookup tables; return each table's row count.

    Counts are read back from the written tables, so they report what was stored.
    """
    out = out or new_run_dir(spark, "query_tables")
    event_extract(spark, root, f"{out}/event_extract")
    songs_length_library(spark, root, f"{out}/songs_length_library")
    songs_user_library(spark, root, f"{out}/songs_user_library")
    songs_search_library(spark, root, f"{out}/songs_search_library")
    counts = [
        read_quoted_csv(spark, f"{out}/event_extract", q.EXTRACT_SCHEMA).agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit("event_extract").alias("table_name"), "row_count")
    ]
    for name in ("songs_length_library", "songs_user_library", "songs_search_library"):
        counts.append(
            spark.read.parquet(f"{out}/{name}").agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(name).alias("table_name"), "row_count")
        )
    return reduce(DataFrame.unionByName, counts)
