"""Loading the listening star into storage: the checked star, the partitioned
lake, the bulk-loaded warehouse, the scheduled load with its quality gate,
date backfills and the daily user merge."""

from __future__ import annotations

import datetime as dt
import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.time import MS_PER_DAY
from starloom.operators.quality import check_constraints, gate_report, union_all
from starloom.operators.upsert import upsert_in_order
from starloom.plans import music as m
from starloom.sources.commits import Buckets, commit, current_buckets, new_version, read_buckets, write_buckets
from starloom.sources.files import LOG_FILE_TEMPLATE
from starloom.sources.sinks import (
    current_version,
    publish,
    write_partition_version,
    write_partitioned,
    write_table,
)

STAR_KEYS = {
    "songs": "song_id",
    "artists": "artist_id",
    "users": "user_id",
    "time": "start_time",
    "songplays": "songplay_id",
}


# ---------------------------------------------------------------- checked star

def star_tables(log: DataFrame, song_files: DataFrame) -> dict[str, DataFrame]:
    """The five star tables in the default style (first-per-key dimensions,
    users upserted, one fact row per play numbered in event order)."""
    return {
        "songs": m.songs_dimension(song_files),
        "artists": m.artists_dimension(song_files),
        "users": m.users_current(log),
        "time": m.time_dimension(log),
        "songplays": m.songplays_lookup(log, song_files),
    }


def star_checks(tables: dict[str, DataFrame]) -> DataFrame:
    """Every table non-empty and its key never null."""
    return gate_report(tables, {n: STAR_KEYS[n] for n in tables if n in STAR_KEYS})


def build_checked_star(spark: SparkSession, log: DataFrame, song_files: DataFrame, out: str) -> dict:
    """Write the star to a new version under ``out``, check it, and publish only if
    every check passes.  Returns ``{"version", "report", "published"}``.

    Versions are keyed by a run id, so a rerun writes a new version with the
    same content and switches to it; nothing half-written is ever current.
    """
    version = f"{out.rstrip('/')}/v-{uuid.uuid4().hex}"
    for name, df in star_tables(log, song_files).items():
        write_table(df, f"{version}/{name}")
    stored = {name: spark.read.parquet(f"{version}/{name}") for name in STAR_KEYS}
    report = star_checks(stored)
    write_table(report, f"{version}/_quality")
    report = spark.read.parquet(f"{version}/_quality")
    ok = report.where(~F.col("passed")).isEmpty()
    if ok:
        publish(spark, out, version)
    return {"version": version, "report": report, "published": ok}


def published_table(spark: SparkSession, out: str, name: str) -> DataFrame:
    version = current_version(spark, out)
    if version is None:
        raise FileNotFoundError(f"nothing has been published under {out}")
    return spark.read.parquet(f"{version}/{name}")


# ---------------------------------------------------------------- lake

def build_lake(log: DataFrame, song_files: DataFrame, out: str) -> None:
    """Write the star as Parquet folders: songs by (year, artist_id), time and
    songplays by (year, month).  Refuses to write into an existing folder."""
    keyed = song_files.where(F.col("song_id").isNotNull())
    write_partitioned(m.songs_distinct(keyed), f"{out}/songs", ["year", "artist_id"])
    write_table(m.artists_distinct(song_files.where(F.col("artist_id").isNotNull())), f"{out}/artists")
    write_table(m.users_distinct(log), f"{out}/users")
    t = m.time_dimension(log, weekday_style="name")
    write_partitioned(t, f"{out}/time", ["year", "month"])
    write_partitioned(m.songplays_matched(log, song_files), f"{out}/songplays", ["year", "month"])


# ---------------------------------------------------------------- warehouse

def build_warehouse(log: DataFrame, song_files: DataFrame, out: str) -> None:
    """Bulk-stage both inputs, then fill the star with set statements: distinct
    dimension rows, time with Sunday = 0, and the left-joined fact numbered from 0."""
    write_table(song_files, f"{out}/staging_songs")
    write_table(log, f"{out}/staging_events")
    spark = log.sparkSession
    songs = spark.read.parquet(f"{out}/staging_songs")
    events = spark.read.parquet(f"{out}/staging_events")
    write_table(m.users_distinct(events), f"{out}/users")
    write_table(m.songs_distinct(songs), f"{out}/songs")
    write_table(m.artists_distinct(songs), f"{out}/artists")
    write_table(m.time_dimension(events, weekday_style="sunday0"), f"{out}/time")
    write_table(m.songplays_warehouse(events, songs), f"{out}/songplays")


# ---------------------------------------------------------------- scheduled load

def scheduled_tables(log: DataFrame, song_files: DataFrame) -> dict[str, DataFrame]:
    """The scheduled load's tables: staging as delivered, set-based dimensions,
    the hashed left-join fact and whole-second time rows."""
    return {
        "staging_events": log,
        "staging_songs": song_files,
        "songplays": m.songplays_staged(log, song_files),
        "users": m.users_distinct(log, logged_in=False),
        "songs": m.songs_distinct(song_files),
        "artists": m.artists_distinct(song_files),
        "time": m.time_dimension(log, weekday_style="sunday0", truncate_to_second=True),
    }


GATE_NULL_KEYS = {"users": "user_id", "songs": "song_id", "artists": "artist_id"}


def run_with_retry(task: Callable[[], dict], retries: int = 1, delay_s: float = 300.0) -> dict:
    """Run ``task``; if it raises, wait and try again, ``retries`` more times."""
    for attempt in range(retries + 1):
        try:
            return task()
        except Exception:
            if attempt == retries:
                raise
            time.sleep(delay_s)
    raise AssertionError("unreachable")


def scheduled_load(
    spark: SparkSession,
    log: DataFrame,
    song_files: DataFrame,
    out: str,
    run_id: str | None = None,
    dimension_mode: str = "replace",
) -> dict:
    """One scheduled run: stage, append the fact, replace or append dimensions,
    run the gate and publish only when every check passes.

    Every attempt writes to fresh folders and nothing is overwritten.  The fact
    is append-only: an attempt's rows go to their own ``attempt`` partition of
    ``<out>/songplays`` and become visible when the attempt is published (the
    published version lists the committed attempts; a new attempt of the same
    ``run_id`` supersedes the earlier one).  Dimensions are written per
    attempt, replacing the previous ones or, with ``dimension_mode='append'``,
    added to them.  A failed gate leaves the previous version current.

    Returns ``{"version", "report", "published"}``.
    """
    if dimension_mode not in ("replace", "append"):
        raise ValueError("dimension_mode must be 'replace' or 'append'")
    run_id = run_id or uuid.uuid4().hex
    attempt = f"{run_id}.{uuid.uuid4().hex[:12]}"
    version = f"{out.rstrip('/')}/runs/{attempt}"
    previous = current_version(spark, out)
    write_table(log, f"{version}/staging_events")
    write_table(song_files, f"{version}/staging_songs")
    events = spark.read.parquet(f"{version}/staging_events")
    songs = spark.read.parquet(f"{version}/staging_songs")
    built = scheduled_tables(events, songs)
    built["songplays"].withColumn("attempt", F.lit(attempt)).write.mode("append").partitionBy("attempt").parquet(
        f"{out}/songplays"
    )
    for name in ("users", "songs", "artists", "time"):
        df = built[name]
        if dimension_mode == "append" and previous is not None:
            df = spark.read.parquet(f"{previous}/{name}").unionByName(df)
        write_table(df, f"{version}/{name}")
    new_runs = spark.range(1).select(F.lit(attempt).alias("attempt"), F.lit(run_id).alias("run_id"))
    if previous is not None:
        new_runs = committed_runs(spark, previous).where(F.col("run_id") != F.lit(run_id)).unionByName(new_runs)
    write_table(new_runs.coalesce(1), f"{version}/_runs")
    fact = _fact_of(spark, out, spark.read.parquet(f"{version}/_runs"))
    stored = {"staging_events": events, "staging_songs": songs, "songplays": fact}
    stored.update({name: spark.read.parquet(f"{version}/{name}") for name in ("users", "songs", "artists", "time")})
    write_table(gate_report(stored, GATE_NULL_KEYS), f"{version}/_gate")
    report = spark.read.parquet(f"{version}/_gate")
    ok = report.where(~F.col("passed")).isEmpty()
    if ok:
        publish(spark, out, version)
    return {"version": version, "report": report, "published": ok}


def committed_runs(spark: SparkSession, version: str) -> DataFrame:
    """The (attempt, run_id) pairs whose fact rows a version includes; one row per
    scheduled run, kept as a table rather than a driver-side list."""
    return spark.read.parquet(f"{version}/_runs")


def _fact_of(spark: SparkSession, out: str, runs: DataFrame) -> DataFrame:
    # Runs are one row per scheduled run: while they are small enough to broadcast,
    # joining them prunes the fact's attempt partitions at run time.
    fact = spark.read.parquet(f"{out}/songplays")
    return fact.join(runs.select("attempt"), "attempt", "left_semi").drop("attempt")


def published_fact(spark: SparkSession, out: str) -> DataFrame:
    """The scheduled fact as published: the rows of every committed run."""
    version = current_version(spark, out)
    if version is None:
        raise FileNotFoundError(f"nothing has been published under {out}")
    return _fact_of(spark, out, committed_runs(spark, version))


def scheduled_constraints(log: DataFrame, song_files: DataFrame) -> DataFrame:
    """Key, not-null and text-length checks of the scheduled load's star tables."""
    t = scheduled_tables(log, song_files)
    t["users"] = m.users_distinct(log)
    return union_all([
        check_constraints(t["songplays"], "songplays", ["songplay_id"], ["songplay_id", "start_time", "user_id"],
                          {"user_agent": 256}),
        check_constraints(t["users"], "users", ["user_id"], ["user_id"]),
        check_constraints(t["songs"], "songs", ["song_id"], ["song_id"], {"title": 256}),
        check_constraints(t["artists"], "artists", ["artist_id"], ["artist_id"], {"name": 256}),
    ])


# ---------------------------------------------------------------- periods and backfills


def stage_log_period(log: DataFrame, run_date: dt.date, template: str = LOG_FILE_TEMPLATE) -> tuple[DataFrame, DataFrame]:
    """The staged rows of one run date's log file (late rows and repeats kept), and those set aside."""
    path = template.format(d=run_date)
    return m.stage_listen_log(log.where(F.col("file_path") == F.lit(path)))


def _day_bounds(day: dt.date) -> tuple[int, int]:
    start = int(dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc).timestamp() * 1000)
    return start, start + MS_PER_DAY


def backfill_fact_day(log: DataFrame, song_files: DataFrame, day: dt.date, table: str) -> None:
    """Recompute the scheduled fact for plays whose ``ts`` falls on ``day`` (UTC),
    from any file, and replace that day's partition of ``table``.  Other days stay
    untouched and a second run leaves the table unchanged."""
    lo, hi = _day_bounds(day)
    plays = log.where((F.col("ts") >= lo) & (F.col("ts") < hi))
    write_partition_version(m.songplays_staged(plays, song_files), table, "play_date", day)


# ---------------------------------------------------------------- daily user merge

USER_STATE_SCHEMA = (
    "user_id BIGINT, firstName STRING, lastName STRING, gender STRING, level STRING, first_ts BIGINT, "
    "first_sessionId BIGINT, first_itemInSession INT, last_ts BIGINT, last_sessionId BIGINT, last_itemInSession INT"
)
#: Hash buckets of a new users table.  A merge rewrites the buckets of the users it
#: changes, so there should be enough for one bucket to stay within some 100 MB.
USER_BUCKETS = 16


def merge_user_state(state: DataFrame, changes: DataFrame, users: Buckets = Buckets(USER_BUCKETS)) -> DataFrame:
    """Merge the users of some log rows (see :func:`starloom.plans.music.user_versions`)
    into the users state: first-seen names, last-seen level, by the order of events.

    One shuffle by ``bucket``, which is added, serves the merge and the writing of whole buckets.
    """
    both = state.unionByName(changes.select(*state.columns)).withColumn("bucket", users.of("user_id")).repartition("bucket")
    return upsert_in_order(both, ["bucket", "user_id"], m.EVENT_ORDER, m.USER_FIRST, ["level"])


def users_from_state(state: DataFrame) -> DataFrame:
    return state.select(
        "user_id", F.col("firstName").alias("first_name"), F.col("lastName").alias("last_name"), "gender", "level"
    )


def write_users(
    spark: SparkSession, root: str, changes: DataFrame, users: Buckets, touched: Sequence[int], version: str
) -> None:
    """Merge changed users into new versions of the ``touched`` buckets, which must hold
    them all; readers see them once ``version`` is committed."""
    stored = read_buckets(spark, root, "users", users, USER_STATE_SCHEMA, touched)
    write_buckets(merge_user_state(stored, changes, users), root, "users", version)


def merge_users(spark: SparkSession, root: str, changes: DataFrame, users: Buckets, touched: Sequence[int]) -> Buckets:
    """Merge changed users into the table ``users`` of a store and switch to the result."""
    if not touched:
        return users
    version = new_version()
    write_users(spark, root, changes, users, touched, version)
    commit(spark, root, version, buckets={"users": (users.count, touched)})
    return users.replaced(touched, version)


def stored_users(spark: SparkSession, root: str) -> DataFrame:
    """The users table of a store as last committed; empty before that."""
    users = current_buckets(spark, root, "users", USER_BUCKETS)
    return users_from_state(read_buckets(spark, root, "users", users, USER_STATE_SCHEMA))


def source_row_counts(song_files: DataFrame, log: DataFrame, events: DataFrame) -> DataFrame:
    """Rows, delivering files and plays of each raw music input."""
    def counts(df: DataFrame, name: str, file_col: str, with_plays: bool) -> DataFrame:
        plays = F.count_if(F.col("page") == F.lit("NextSong")) if with_plays else F.lit(None)
        return df.agg(
            F.count(F.lit(1)).alias("row_count"), F.count_distinct(file_col).alias("file_count"),
            plays.cast("bigint").alias("play_count"),
        ).select(F.lit(name).alias("table_name"), "row_count", "file_count", "play_count")

    return union_all([
        counts(song_files, "song_files", "file_path", False),
        counts(log, "listen_log", "file_path", True),
        counts(events, "event_csv", "file_name", True),
    ])


# ---------------------------------------------------------------- reference SQL

_UID = "CAST(nullif(userId, '') AS BIGINT)"

STAGE_LOG_PERIOD_SQL = f"""
SELECT artist, auth, firstName, gender, itemInSession, lastName, length, level, location, method, page,
       registration, sessionId, song, status, ts, make_timestamp(ts * 1000) AS start_time, userAgent,
       {_UID} AS user_id, file_path
FROM listen_log WHERE file_path = 'log_data/2026/03/2026-03-10-events.json'
  AND (userId = '' OR regexp_full_match(userId, '[0-9]+'))
"""

BACKFILL_PLAY_DAY_SQL = f"""
WITH p AS (SELECT DISTINCT * FROM listen_log WHERE page = 'NextSong'
           AND ts >= 1773100800000 AND ts < 1773187200000),
s AS (SELECT DISTINCT * FROM song_files),
j AS (SELECT p.*, s.song_id, s.artist_id, make_timestamp((ts // 1000) * 1000000) AS st
      FROM p LEFT JOIN s ON p.song = s.title AND p.artist = s.artist_name AND p.length = s.duration)
SELECT md5(CAST(sessionId AS VARCHAR) || strftime(st, '%Y-%m-%d %H:%M:%S')) AS songplay_id, st AS start_time,
       {_UID} AS user_id, level, song_id, artist_id, sessionId AS session_id, location, userAgent AS user_agent
FROM j
"""

SOURCE_ROW_COUNTS_SQL = """
SELECT 'song_files' AS table_name, count(*) AS row_count, count(DISTINCT file_path) AS file_count,
       CAST(NULL AS BIGINT) AS play_count FROM song_files
UNION ALL SELECT 'listen_log', count(*), count(DISTINCT file_path), count(*) FILTER (WHERE page = 'NextSong') FROM listen_log
UNION ALL SELECT 'event_csv', count(*), count(DISTINCT file_name), count(*) FILTER (WHERE page = 'NextSong') FROM event_csv
"""

_SCHEDULED = f"""
p AS (SELECT DISTINCT * FROM listen_log WHERE page = 'NextSong'),
s AS (SELECT DISTINCT * FROM song_files),
sp AS (SELECT md5(CAST(sessionId AS VARCHAR) || strftime(make_timestamp((ts // 1000) * 1000000), '%Y-%m-%d %H:%M:%S'))
              AS songplay_id, make_timestamp((ts // 1000) * 1000000) AS start_time, {_UID} AS user_id,
              userAgent AS user_agent
       FROM p LEFT JOIN s ON p.song = s.title AND p.artist = s.artist_name AND p.length = s.duration),
u AS (SELECT DISTINCT CAST(userId AS BIGINT) AS user_id, firstName, lastName, gender, level FROM p WHERE userId <> ''),
ua AS (SELECT DISTINCT {_UID} AS user_id, firstName, lastName, gender, level FROM p),
so AS (SELECT DISTINCT song_id, title, artist_id, year, duration FROM song_files),
a AS (SELECT DISTINCT artist_id, artist_name AS name, artist_location, artist_latitude, artist_longitude FROM song_files),
t AS (SELECT DISTINCT ts // 1000 AS sec FROM p)
"""

CHECK_STAR_CONSTRAINTS_SQL = f"""
WITH {_SCHEDULED},
checks AS (
  SELECT 'songplays' AS table_name, 'songplay_id' AS column_name, 'duplicate_key' AS check_name,
         count(*) - count(DISTINCT songplay_id) AS violations FROM sp
  UNION ALL SELECT 'songplays', 'songplay_id', 'null', count(*) FILTER (WHERE songplay_id IS NULL) FROM sp
  UNION ALL SELECT 'songplays', 'start_time', 'null', count(*) FILTER (WHERE start_time IS NULL) FROM sp
  UNION ALL SELECT 'songplays', 'user_id', 'null', count(*) FILTER (WHERE user_id IS NULL) FROM sp
  UNION ALL SELECT 'songplays', 'user_agent', 'too_long', count(*) FILTER (WHERE length(user_agent) > 256) FROM sp
  UNION ALL SELECT 'users', 'user_id', 'duplicate_key', count(*) - count(DISTINCT user_id) FROM u
  UNION ALL SELECT 'users', 'user_id', 'null', count(*) FILTER (WHERE user_id IS NULL) FROM u
  UNION ALL SELECT 'songs', 'song_id', 'duplicate_key', count(*) - count(DISTINCT song_id) FROM so
  UNION ALL SELECT 'songs', 'song_id', 'null', count(*) FILTER (WHERE song_id IS NULL) FROM so
  UNION ALL SELECT 'songs', 'title', 'too_long', count(*) FILTER (WHERE length(title) > 256) FROM so
  UNION ALL SELECT 'artists', 'artist_id', 'duplicate_key', count(*) - count(DISTINCT artist_id) FROM a
  UNION ALL SELECT 'artists', 'artist_id', 'null', count(*) FILTER (WHERE artist_id IS NULL) FROM a
  UNION ALL SELECT 'artists', 'name', 'too_long', count(*) FILTER (WHERE length(name) > 256) FROM a)
SELECT table_name, column_name, check_name, CAST(violations AS BIGINT) AS violations, violations = 0 AS passed FROM checks
"""

HOURLY_GATE_SQL = f"""
WITH {_SCHEDULED},
counts AS (
  SELECT 'staging_events' AS table_name, 'not_empty' AS check_name, (SELECT count(*) FROM listen_log) AS observed, 1 AS expected
  UNION ALL SELECT 'staging_songs', 'not_empty', (SELECT count(*) FROM song_files), 1
  UNION ALL SELECT 'songplays', 'not_empty', (SELECT count(*) FROM sp), 1
  UNION ALL SELECT 'users', 'not_empty', (SELECT count(*) FROM ua), 1
  UNION ALL SELECT 'songs', 'not_empty', (SELECT count(*) FROM so), 1
  UNION ALL SELECT 'artists', 'not_empty', (SELECT count(*) FROM a), 1
  UNION ALL SELECT 'time', 'not_empty', (SELECT count(*) FROM t), 1
  UNION ALL SELECT 'users', 'null_key', (SELECT count(*) FILTER (WHERE user_id IS NULL) FROM ua), 0
  UNION ALL SELECT 'songs', 'null_key', (SELECT count(*) FILTER (WHERE song_id IS NULL) FROM so), 0
  UNION ALL SELECT 'artists', 'null_key', (SELECT count(*) FILTER (WHERE artist_id IS NULL) FROM a), 0)
SELECT table_name, check_name, CAST(observed AS BIGINT) AS observed, CAST(expected AS BIGINT) AS expected,
       CASE WHEN check_name = 'not_empty' THEN observed >= expected ELSE observed = expected END AS passed
FROM counts
"""
