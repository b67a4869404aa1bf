"""Reports over listening activity.

Each report works from the raw log (and the song catalogue where songs are
resolved), so it scans only the columns it needs and removes exact repeats
after projection.  Reductions are grouped aggregations, which Spark combines
partially before the shuffle; the heavy listener who produces a tenth of all
rows therefore costs one partial row per task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.text import user_id_of
from starloom.functions.time import utc_date, utc_hour, weekday_of
from starloom.operators.topk import global_top, top_per_group
from starloom.plans.audience import affinity, audience
from starloom.plans.music import (
    EVENT_ORDER,
    distinct_plays,
    plays,
    resolved_plays,
    songplays_lookup,
)


def plays_by_user_weekday(log: DataFrame) -> DataFrame:
    """Plays per listener and weekday (Monday = 0).  ``n_sessions`` counts plays."""
    p = distinct_plays(log, ["userId", "ts"], logged_in=True)
    return p.groupBy(
        user_id_of("userId").alias("user_id"), weekday_of("ts").alias("weekday")
    ).agg(F.count(F.lit(1)).alias("n_sessions"))


def user_activity(log: DataFrame, user_id: int) -> DataFrame:
    """One listener's plays by day of month and weekday, ordered by day then weekday."""
    p = distinct_plays(log.where(F.col("userId") == F.lit(str(user_id))), ["ts"])
    out = p.groupBy(
        F.dayofmonth(utc_date("ts")).alias("day"), weekday_of("ts").alias("weekday")
    ).agg(F.count(F.lit(1)).alias("plays"))
    return out.orderBy("day", "weekday")


def matched_plays(log: DataFrame, song_files: DataFrame) -> DataFrame:
    """Fact rows (one per play, numbered in event order) whose play resolved to a song."""
    return songplays_lookup(log, song_files).where(F.col("song_id").isNotNull())


def daily_plays(log: DataFrame) -> DataFrame:
    """Plays per listener per UTC day of the play itself (late rows count on their own day)."""
    p = distinct_plays(log, ["userId", "ts"], logged_in=True)
    return p.groupBy(user_id_of("userId").alias("user_id"), utc_date("ts").alias("play_date")).agg(
        F.count(F.lit(1)).alias("plays")
    )


def _epoch_ms(t: dt.datetime) -> int:
    if t.tzinfo is None:
        t = t.replace(tzinfo=dt.timezone.utc)
    return int(t.timestamp() * 1000)


def distinct_songs(log: DataFrame, song_files: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Different resolved songs per listener among plays with ``start <= ts < end``."""
    in_range = log.where((F.col("ts") >= _epoch_ms(start)) & (F.col("ts") < _epoch_ms(end)))
    r = resolved_plays(in_range, song_files, ["userId"], logged_in=True)
    return r.groupBy(user_id_of("userId").alias("user_id")).agg(F.count_distinct("song_id").alias("distinct_songs"))


def audience_profile(log: DataFrame, song_files: DataFrame) -> DataFrame:
    """Listeners and plays per song by first-play gender and play-time level."""
    return audience(log, song_files, "song_id")


def profile_affinity(log: DataFrame, song_files: DataFrame, k: int = 5, min_plays: int = 20) -> DataFrame:
    """Per (gender, level) profile, the ``k`` artists with the highest lift."""
    return affinity(log, song_files, "artist_id", k, min_plays)


def listening_times(log: DataFrame) -> DataFrame:
    """Plays and share of all plays by weekday (Monday = 0) and UTC hour."""
    p = distinct_plays(log, ["ts"])
    cells = p.groupBy(weekday_of("ts").alias("weekday"), utc_hour("ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("plays")
    )
    # At most 168 cells, so the grand total is a window over one tiny partition.
    return cells.withColumn("share", F.col("plays") / F.sum("plays").over(Window.partitionBy()))


# ---------------------------------------------------------------- approximate

def approx_song_reach(log: DataFrame, song_files: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct listeners per resolved song (HLL sketch), exact play count.

    A sketch keeps per-song state to a few kilobytes however many listeners a
    popular song has, and sketches of partial aggregates merge before the shuffle.
    """
    r = resolved_plays(log, song_files, ["userId"], logged_in=False).withColumn("user_id", user_id_of("userId"))
    out = r.groupBy("song_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_k)).cast("double").alias("listeners"),
        F.count(F.lit(1)).alias("plays"),
        F.count("user_id").alias("_with_listener"),
    )
    return out.where(F.col("_with_listener") > 0).drop("_with_listener")


def approx_daily_listeners(log: DataFrame, lg_k: int = 16) -> DataFrame:
    """Per UTC day: estimated distinct listeners over all rows, exact play count."""
    rows = log.select("sessionId", "itemInSession", "ts", "userId", "page").dropDuplicates(["sessionId", "itemInSession"])
    return rows.groupBy(utc_date("ts").alias("day")).agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(user_id_of("userId"), lg_k)), F.lit(0)).cast("double").alias("active_listeners"),
        F.count_if(F.col("page") == F.lit("NextSong")).alias("plays"),
    )


def approx_top_songs(log: DataFrame, song_files: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most-played resolved songs.

    Counting per song is a single grouped aggregation whose partial step already
    reduces each task to one row per song it saw, so it is cheaper than a sketch
    and its counts are exact; the top ``k`` is then a distributed top-k.
    """
    r = resolved_plays(log, song_files, [], logged_in=False)
    counts = r.groupBy("song_id").agg(F.count(F.lit(1)).alias("plays"))
    top = global_top(counts, [F.col("plays").desc(), F.col("song_id").asc()], k)
    return top.select(F.col("rank").cast("int"), "song_id", "plays")


# ---------------------------------------------------------------- reference SQL

_PLAYS = """SELECT DISTINCT sessionId, itemInSession, {cols} FROM listen_log
  WHERE page = 'NextSong' {extra}"""

_INDEX = """SELECT title, artist_name, duration, min(struct_pack(s := song_id, a := artist_id)) AS m
  FROM song_files WHERE song_id IS NOT NULL GROUP BY ALL"""

PLAYS_BY_USER_WEEKDAY_SQL = f"""
WITH p AS ({_PLAYS.format(cols="userId, ts", extra="AND userId <> ''")})
SELECT CAST(userId AS BIGINT) AS user_id, CAST(((ts // 86400000) + 3) % 7 AS INTEGER) AS weekday,
       count(*) AS n_sessions
FROM p GROUP BY ALL
"""

USER_ACTIVITY_SQL = f"""
WITH p AS ({_PLAYS.format(cols="ts", extra="AND userId = '1'")})
SELECT CAST(day(make_timestamp(ts * 1000)) AS INTEGER) AS day,
       CAST(((ts // 86400000) + 3) % 7 AS INTEGER) AS weekday, count(*) AS plays
FROM p GROUP BY ALL ORDER BY 1, 2
"""

DAILY_PLAYS_SQL = f"""
WITH p AS ({_PLAYS.format(cols="userId, ts", extra="AND userId <> ''")})
SELECT CAST(userId AS BIGINT) AS user_id, CAST(make_timestamp(ts * 1000) AS DATE) AS play_date,
       count(*) AS plays
FROM p GROUP BY ALL
"""

MATCHED_PLAYS_SQL = f"""
WITH p AS ({_PLAYS.format(cols="ts, userId, level, song, artist, length, location, userAgent", extra="")}),
idx AS ({_INDEX}),
f AS (
  SELECT row_number() OVER (ORDER BY ts, sessionId, itemInSession) AS songplay_id,
         make_timestamp(ts * 1000) AS start_time,
         CAST(nullif(userId, '') AS BIGINT) AS user_id, level, idx.m.s AS song_id, idx.m.a AS artist_id,
         sessionId AS session_id, location, userAgent AS user_agent
  FROM p LEFT JOIN idx ON p.song = idx.title AND p.artist = idx.artist_name AND p.length = idx.duration)
SELECT * FROM f WHERE song_id IS NOT NULL
"""

DISTINCT_SONGS_SQL = f"""
WITH p AS ({_PLAYS.format(cols="userId, ts, song, artist, length", extra="AND userId <> '' AND ts >= 1773014400000 AND ts < 1773619200000")}),
idx AS ({_INDEX})
SELECT CAST(userId AS BIGINT) AS user_id, count(DISTINCT idx.m.s) AS distinct_songs
FROM p JOIN idx ON p.song = idx.title AND p.artist = idx.artist_name AND p.length = idx.duration
GROUP BY ALL
"""

_FIRST_GENDER = """SELECT userId, min(struct_pack(a := ts, b := sessionId, c := itemInSession, g := gender)).g AS gender
  FROM listen_log WHERE page = 'NextSong' AND userId <> '' GROUP BY ALL"""

AUDIENCE_PROFILE_SQL = f"""
WITH p AS ({_PLAYS.format(cols="userId, level, song, artist, length", extra="AND userId <> ''")}),
idx AS ({_INDEX}), g AS ({_FIRST_GENDER})
SELECT idx.m.s AS song_id, g.gender, p.level, count(DISTINCT p.userId) AS listeners, count(*) AS plays
FROM p JOIN idx ON p.song = idx.title AND p.artist = idx.artist_name AND p.length = idx.duration
JOIN g USING (userId)
GROUP BY ALL
"""

PROFILE_AFFINITY_SQL = f"""
WITH p AS ({_PLAYS.format(cols="userId, level, song, artist, length", extra="AND userId <> ''")}),
idx AS ({_INDEX}), g AS ({_FIRST_GENDER}),
r AS (SELECT g.gender, p.level, idx.m.a AS artist_id
      FROM p JOIN idx ON p.song = idx.title AND p.artist = idx.artist_name AND p.length = idx.duration
      JOIN g USING (userId)),
cell AS (SELECT gender, level, artist_id, count(*) AS plays FROM r GROUP BY ALL),
prof AS (SELECT gender, level, sum(plays) AS pt FROM cell GROUP BY ALL),
art AS (SELECT artist_id, sum(plays) AS at FROM cell GROUP BY ALL),
tot AS (SELECT sum(plays) AS n FROM cell),
s AS (SELECT cell.gender, cell.level, cell.artist_id, cell.plays,
             (cell.plays / CAST(prof.pt AS DOUBLE)) / (art.at / CAST(tot.n AS DOUBLE)) AS lift
      FROM cell JOIN prof ON cell.gender IS NOT DISTINCT FROM prof.gender AND cell.level IS NOT DISTINCT FROM prof.level
      JOIN art USING (artist_id) CROSS JOIN tot WHERE cell.plays >= 20),
ranked AS (SELECT *, row_number() OVER (PARTITION BY gender, level ORDER BY lift DESC, plays DESC, artist_id) AS rank FROM s)
SELECT gender, level, CAST(rank AS INTEGER) AS rank, artist_id, plays, lift FROM ranked WHERE rank <= 5
"""

LISTENING_TIMES_SQL = f"""
WITH p AS ({_PLAYS.format(cols="ts", extra="")}),
c AS (SELECT CAST(((ts // 86400000) + 3) % 7 AS INTEGER) AS weekday,
             CAST((ts // 3600000) % 24 AS INTEGER) AS hour, count(*) AS plays FROM p GROUP BY ALL)
SELECT weekday, hour, plays, plays / CAST(sum(plays) OVER () AS DOUBLE) AS share FROM c
"""


# ---------------------------------------------------------------- sessions and subscriptions

def session_summary(log: DataFrame) -> DataFrame:
    """Per (session, listener): plays, distinct songs, first and last play and the
    seconds between them.  Logged-out plays form their own null-listener row."""
    p = distinct_plays(log, ["userId", "ts", "song", "artist"])
    out = p.groupBy(F.col("sessionId").alias("session_id"), user_id_of("userId").alias("user_id")).agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_distinct(F.struct("song", "artist")).alias("distinct_songs"),
        F.min("ts").alias("_first"), F.max("ts").alias("_last"),
    )
    return out.select(
        "session_id", "user_id", "plays", "distinct_songs",
        F.timestamp_millis("_first").alias("first_play"), F.timestamp_millis("_last").alias("last_play"),
        ((F.col("_last") - F.col("_first")) / 1000.0).alias("span_s"),
    )


SUBSCRIPTION_PAGES = ("Submit Upgrade", "Submit Downgrade")


def subscription_changes(log: DataFrame) -> DataFrame:
    """Per listener: upgrade and downgrade submissions, and the first and last of them."""
    rows = log.where(F.col("page").isin(*SUBSCRIPTION_PAGES) & (F.col("userId") != "")).select(
        "sessionId", "itemInSession", "userId", "page", "ts"
    ).dropDuplicates(["sessionId", "itemInSession"])
    out = rows.groupBy(user_id_of("userId").alias("user_id")).agg(
        F.count_if(F.col("page") == "Submit Upgrade").alias("upgrades"),
        F.count_if(F.col("page") == "Submit Downgrade").alias("downgrades"),
        F.min("ts").alias("_first"), F.max("ts").alias("_last"),
    )
    return out.select(
        "user_id", "upgrades", "downgrades", F.timestamp_millis("_first").alias("first_change"),
        F.timestamp_millis("_last").alias("last_change"),
    )


SESSION_SUMMARY_SQL = """
WITH p AS (SELECT DISTINCT sessionId, itemInSession, userId, ts, song, artist FROM listen_log WHERE page = 'NextSong')
SELECT sessionId AS session_id, CAST(nullif(userId, '') AS BIGINT) AS user_id, count(*) AS plays,
       count(DISTINCT (song, artist)) AS distinct_songs, make_timestamp(min(ts) * 1000) AS first_play,
       make_timestamp(max(ts) * 1000) AS last_play, (max(ts) - min(ts)) / 1000.0 AS span_s
FROM p GROUP BY 1, 2
"""

SUBSCRIPTION_CHANGES_SQL = """
WITH r AS (SELECT DISTINCT sessionId, itemInSession, userId, page, ts FROM listen_log
           WHERE page IN ('Submit Upgrade', 'Submit Downgrade') AND userId <> '')
SELECT CAST(userId AS BIGINT) AS user_id, count(*) FILTER (WHERE page = 'Submit Upgrade') AS upgrades,
       count(*) FILTER (WHERE page = 'Submit Downgrade') AS downgrades,
       make_timestamp(min(ts) * 1000) AS first_change, make_timestamp(max(ts) * 1000) AS last_change
FROM r GROUP BY 1
"""


def churn_by_month(log: DataFrame) -> DataFrame:
    """Listeners whose last play falls in each UTC month, by their level on that play."""
    p = plays(log, logged_in=True).select("userId", *EVENT_ORDER, "level")
    last = p.groupBy("userId").agg(F.max(F.struct(*EVENT_ORDER, "level")).alias("_l"))
    return last.groupBy(
        F.trunc(utc_date(F.col("_l.ts")), "month").alias("month"), F.col("_l.level").alias("level")
    ).agg(F.count(F.lit(1)).alias("listeners"))


CHURN_BY_MONTH_SQL = """
WITH l AS (SELECT userId, max(struct_pack(a := ts, b := sessionId, c := itemInSession, lv := level)) AS m
           FROM listen_log WHERE page = 'NextSong' AND userId <> '' GROUP BY 1)
SELECT CAST(date_trunc('month', make_timestamp(m.a * 1000)) AS DATE) AS month, m.lv AS level, count(*) AS listeners
FROM l GROUP BY 1, 2
"""


def artist_reach(log: DataFrame, song_files: DataFrame) -> DataFrame:
    """Distinct listeners and plays per resolved artist and UTC month.

    Plays are first counted per (artist, month, listener), so the distinct
    listener count is a count of rows and a heavy listener adds one partial row
    per task rather than all of their plays.
    """
    r = resolved_plays(log, song_files, ["userId", "ts"], logged_in=True)
    month = F.trunc(utc_date("ts"), "month").alias("month")
    per_user = r.groupBy("artist_id", month, "userId").agg(F.count(F.lit(1)).alias("_n"))
    return per_user.groupBy("artist_id", "month").agg(
        F.count(F.lit(1)).alias("listeners"), F.sum("_n").alias("plays")
    )


ARTIST_REACH_SQL = f"""
WITH p AS ({_PLAYS.format(cols="userId, ts, song, artist, length", extra="AND userId <> ''")}),
idx AS ({_INDEX})
SELECT idx.m.a AS artist_id, CAST(date_trunc('month', make_timestamp(p.ts * 1000)) AS DATE) AS month,
       count(DISTINCT p.userId) AS listeners, count(*) AS plays
FROM p JOIN idx ON p.song = idx.title AND p.artist = idx.artist_name AND p.length = idx.duration
GROUP BY 1, 2
"""
