"""The listening star: staging, dimensions and the fact in its load styles.

Inputs are the song catalogue (one row per song file) and the activity log (one
row per event).  A *play* is a log row with ``page == 'NextSong'``.  Event order
is ``(ts, sessionId, itemInSession)``; after exact repeats are removed,
``(sessionId, itemInSession)`` identifies a play.

Fact styles:

* ``lookup``  -- one row per play, each resolved to at most one song (the lowest
  matching ``song_id``), ids 1, 2, 3... in event order.
* ``staged``  -- plays left-joined to every matching song file, id = MD5 of
  session and second, start time cut to the second.
* ``warehouse`` -- the same left join with ids 0, 1, 2... in event order.
* ``matched`` -- distinct plays matched on title and artist name only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.keys import session_second_key
from starloom.functions.text import is_user_id_text, user_id_of
from starloom.functions.time import calendar_parts, from_epoch_ms, from_epoch_ms_truncated
from starloom.operators.ids import assign_ids
from starloom.operators.pick import first_and_last, first_per_key

EVENT_ORDER = ("ts", "sessionId", "itemInSession")
PLAY_KEY = ("sessionId", "itemInSession")
PLAY_PAGE = "NextSong"

FACT_COLUMNS = (
    "songplay_id", "start_time", "user_id", "level", "song_id", "artist_id",
    "session_id", "location", "user_agent",
)


# ---------------------------------------------------------------- staging

def stage_listen_log(log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed log rows and the rows set aside.

    Valid rows get ``user_id`` (the text id as a long, null when logged out) and
    ``start_time`` (UTC, milliseconds kept).  A row whose ``userId`` is neither
    empty nor decimal digits is set aside rather than cast to null.
    """
    ok = is_user_id_text("userId")
    valid = log.where(ok).select(
        "artist", "auth", "firstName", "gender", "itemInSession", "lastName", "length",
        "level", "location", "method", "page", "registration", "sessionId", "song",
        "status", "ts", from_epoch_ms("ts").alias("start_time"), "userAgent",
        user_id_of("userId").alias("user_id"), "file_path",
    )
    rejected = log.where(~ok | F.col("userId").isNull())
    return valid, rejected


def stage_song_files(song_files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All song rows flagged ``valid`` (song and artist id present), and the invalid ones."""
    flagged = song_files.withColumn("valid", F.col("song_id").isNotNull() & F.col("artist_id").isNotNull())
    return flagged, flagged.where(~F.col("valid"))


# ---------------------------------------------------------------- plays

def plays(log: DataFrame, logged_in: bool = False) -> DataFrame:
    """Play rows of the log; with ``logged_in`` only those with a listener id."""
    p = log.where(F.col("page") == F.lit(PLAY_PAGE))
    if logged_in:
        p = p.where(F.col("userId") != F.lit(""))
    return p


def distinct_plays(log: DataFrame, cols: tuple[str, ...] | list[str], logged_in: bool = False) -> DataFrame:
    """Plays with exact repeats removed, keeping only ``cols`` (plus the play key).

    Different plays differ in the key, so repeats are the rows that are equal in
    these columns.  Spark removes them by hashing, without a sort.
    """
    keep = list(dict.fromkeys([*PLAY_KEY, *cols]))
    return plays(log, logged_in).select(*keep).distinct()


# ---------------------------------------------------------------- song matching

def song_index(song_files: DataFrame) -> DataFrame:
    """One row per (title, artist_name, duration): the lowest ``song_id`` and the artist
    in its file with the smallest path.

    Files without ``song_id`` never match.  The result is no larger than the
    catalogue, and much smaller than the log, so the fact join keeps the log on
    the streamed side.
    """
    best = (
        song_files.where(F.col("song_id").isNotNull())
        .groupBy("title", "artist_name", "duration")
        .agg(F.min(F.struct("song_id", "file_path", "artist_id")).alias("_m"))
    )
    return best.select(
        F.col("title").alias("_title"), F.col("artist_name").alias("_artist_name"),
        F.col("duration").alias("_duration"), F.col("_m.song_id").alias("song_id"),
        F.col("_m.artist_id").alias("artist_id"),
    )


def resolve_first(p: DataFrame, index: DataFrame, how: str = "left") -> DataFrame:
    """Attach ``song_id``/``artist_id`` of the play's lowest matching song (or nulls)."""
    cond = (
        (F.col("song") == F.col("_title"))
        & (F.col("artist") == F.col("_artist_name"))
        & (F.col("length") == F.col("_duration"))
    )
    return p.join(index, cond, how).drop("_title", "_artist_name", "_duration")


def resolved_plays(log: DataFrame, song_files: DataFrame, cols: list[str], logged_in: bool = True) -> DataFrame:
    """Distinct plays that resolve to a song, with ``song_id`` and ``artist_id``."""
    p = distinct_plays(log, [*cols, "song", "artist", "length"], logged_in)
    return resolve_first(p, song_index(song_files), "inner")


def song_files_once(song_files: DataFrame) -> DataFrame:
    """Each delivered file once: a file delivered twice has one path and identical rows."""
    return song_files.dropDuplicates(["file_path"])


def match_every_file(
    p: DataFrame, song_files: DataFrame, how: str = "left", use_duration: bool = True, whole_seconds: bool = False
) -> DataFrame:
    """Join plays to every matching song file: n matches give n rows.

    With ``whole_seconds`` lengths are equal when they round to the same second.
    Rows that name no song match nothing, so a left join passes them by: they
    would all meet in one task.
    """
    cat = song_files_once(song_files).select(
        F.col("title").alias("_title"), F.col("artist_name").alias("_artist_name"),
        F.col("duration").alias("_duration"), "song_id", "artist_id",
    )
    cond = (F.col("song") == F.col("_title")) & (F.col("artist") == F.col("_artist_name"))
    if use_duration:
        length, duration = F.col("length"), F.col("_duration")
        cond = cond & ((F.round(length) == F.round(duration)) if whole_seconds else (length == duration))
    named = F.col("song").isNotNull() & F.col("artist").isNotNull()
    if use_duration:
        named = named & F.col("length").isNotNull()
    matched = p.where(named).join(cat, cond, how).drop("_title", "_artist_name", "_duration")
    if how != "left":
        return matched
    ids = {c: F.lit(None).cast(cat.schema[c].dataType) for c in ("song_id", "artist_id")}
    return matched.unionByName(p.where(~named).withColumns(ids))


# ---------------------------------------------------------------- facts

def _fact_select(df: DataFrame, start_time: Column) -> list[Column]:
    return [
        start_time.alias("start_time"), user_id_of("userId").alias("user_id"), "level",
        "song_id", "artist_id", F.col("sessionId").alias("session_id"), "location",
        F.col("userAgent").alias("user_agent"),
    ]


_FACT_SOURCE = ["ts", "userId", "level", "location", "userAgent", "song", "artist", "length"]


def songplays_lookup(log: DataFrame, song_files: DataFrame) -> DataFrame:
    """One fact row per play, ids 1, 2, 3... in event order, at most one song each.

    Plays are numbered first, exact repeats removed, then resolved against the song index, which is far smaller than
    the log.
    """
    numbered = assign_ids(distinct_plays(log, _FACT_SOURCE), list(EVENT_ORDER), "songplay_id", start=1)
    resolved = resolve_first(numbered, song_index(song_files), "left")
    return resolved.select("songplay_id", *_fact_select(resolved, from_epoch_ms("ts")))


def songplays_staged(log: DataFrame, song_files: DataFrame) -> DataFrame:
    """The scheduled load's fact: left join to every matching file, MD5 id of session and second."""
    p = distinct_plays(log, _FACT_SOURCE)
    joined = match_every_file(p, song_files, "left")
    return joined.select(
        session_second_key("sessionId", "ts").alias("songplay_id"),
        *_fact_select(joined, from_epoch_ms_truncated("ts")),
    )


def songplays_warehouse(log: DataFrame, song_files: DataFrame) -> DataFrame:
    """The bulk load's fact: left join to every matching file, ids 0, 1, 2... in event order."""
    p = distinct_plays(log, _FACT_SOURCE)
    joined = match_every_file(p, song_files, "left")
    order = [*EVENT_ORDER, F.col("song_id").asc_nulls_first()]
    numbered = assign_ids(joined, order, "songplay_id", start=0)
    return numbered.select("songplay_id", *_fact_select(numbered, from_epoch_ms("ts")))


def all_events_fact(log: DataFrame, song_files: DataFrame) -> DataFrame:
    """Every logged event, page views included, left-joined to the song files of equal
    title and artist whose length rounds to the same second; ids 0, 1, 2..."""
    events = log.select(*PLAY_KEY, *_FACT_SOURCE).distinct()
    joined = match_every_file(events, song_files, "left", whole_seconds=True)
    numbered = assign_ids(joined, [*EVENT_ORDER, F.col("song_id").asc_nulls_first()], "songplay_id", start=0)
    return numbered.select("songplay_id", *_fact_select(numbered, from_epoch_ms("ts")))


def songplays_matched(log: DataFrame, song_files: DataFrame) -> DataFrame:
    """The lake's fact: plays matched on title and artist name, distinct, with year and month.

    A song can match a great many files, so repeats are removed from the plays
    and from the catalogue before they are joined.  After that only a song that
    the catalogue has under several names can give a row twice.
    """
    p = plays(log).select(
        from_epoch_ms("ts").alias("start_time"), user_id_of("userId").alias("user_id"), "level",
        F.col("sessionId").alias("session_id"), "location", F.col("userAgent").alias("user_agent"), "song", "artist",
    ).distinct()
    names = song_files.where(F.col("song_id").isNotNull()).select("title", "artist_name", "song_id", "artist_id").distinct()
    several = F.count(F.lit(1)).over(Window.partitionBy("song_id", "artist_id")) > 1
    joined = p.join(names.withColumn("_several", several), (F.col("song") == F.col("title")) & (F.col("artist") == F.col("artist_name")))
    columns = [c for c in FACT_COLUMNS if c != "songplay_id"]
    rows = joined.where(~F.col("_several")).select(*columns).unionByName(joined.where("_several").select(*columns).distinct())
    return rows.select(F.monotonically_increasing_id().alias("songplay_id"), *columns).withColumns(_year_month("start_time"))


def _year_month(ts_col: str) -> dict[str, Column]:
    ms = F.unix_millis(F.col(ts_col))
    parts = calendar_parts(ms)
    return {"year": parts["year"], "month": parts["month"]}


# ---------------------------------------------------------------- dimensions

def songs_dimension(song_files: DataFrame) -> DataFrame:
    """One row per song id, values from the song's file with the smallest path."""
    return first_per_key(
        song_files.where(F.col("song_id").isNotNull()), ["song_id"], ["file_path"],
        ["title", "artist_id", "year", "duration"],
    )


def artists_dimension(song_files: DataFrame) -> DataFrame:
    """One row per artist id, values from the artist's file with the smallest path."""
    src = song_files.where(F.col("artist_id").isNotNull()).select(
        "artist_id", "file_path", F.col("artist_name").alias("name"),
        F.col("artist_location").alias("location"), F.col("artist_latitude").alias("latitude"),
        F.col("artist_longitude").alias("longitude"),
    )
    return first_per_key(src, ["artist_id"], ["file_path"], ["name", "location", "latitude", "longitude"])


def songs_distinct(song_files: DataFrame) -> DataFrame:
    """Distinct song rows, as set-based loads build them."""
    return song_files.select("song_id", "title", "artist_id", "year", "duration").distinct()


def artists_distinct(song_files: DataFrame) -> DataFrame:
    """Distinct artist rows, as set-based loads build them."""
    return song_files.select(
        "artist_id", F.col("artist_name").alias("name"), F.col("artist_location").alias("location"),
        F.col("artist_latitude").alias("latitude"), F.col("artist_longitude").alias("longitude"),
    ).distinct()


USER_FIRST = ("firstName", "lastName", "gender")


def user_versions(log: DataFrame, *per: str) -> DataFrame:
    """Per listener: first-seen names and gender, last-seen level, and both order keys.

    Further columns ``per`` split the rows, for example by delivered file.
    """
    p = plays(log, logged_in=True).select(*per, user_id_of("userId").alias("user_id"), *EVENT_ORDER, *USER_FIRST, "level")
    return first_and_last(p, [*per, "user_id"], list(EVENT_ORDER), list(USER_FIRST), ["level"])


def users_current(log: DataFrame) -> DataFrame:
    """One row per listener: first-seen name and gender, last-seen level (even if null)."""
    v = user_versions(log)
    return v.select(
        "user_id", F.col("firstName").alias("first_name"), F.col("lastName").alias("last_name"),
        "gender", "level",
    )


def users_distinct(log: DataFrame, logged_in: bool = True) -> DataFrame:
    """Every distinct (user_id, names, gender, level) among plays.

    With ``logged_in=False`` logged-out plays contribute a row with a null id,
    as a set-based load that keeps null keys does.
    """
    return plays(log, logged_in=logged_in).select(
        user_id_of("userId").alias("user_id"), F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"), "gender", "level",
    ).distinct()


def time_dimension(log: DataFrame, weekday_style: str = "monday0", truncate_to_second: bool = False) -> DataFrame:
    """One row per distinct play start instant with its UTC calendar parts."""
    p = plays(log)
    ms = (F.floor(F.col("ts") / 1000) * 1000) if truncate_to_second else F.col("ts")
    instants = p.select(ms.alias("_ms")).distinct()
    parts = calendar_parts(F.col("_ms"), weekday_style)
    return instants.select(from_epoch_ms("_ms").alias("start_time"), *[v.alias(k) for k, v in parts.items()])


# ---------------------------------------------------------------- reference SQL

_TS = "make_timestamp(ts * 1000)"
_UID = "CAST(nullif(userId, '') AS BIGINT)"
_DEDUPED_PLAYS = "SELECT DISTINCT * FROM listen_log WHERE page = 'NextSong'"

SONGS_DIMENSION_SQL = """
SELECT song_id, m.t AS title, m.a AS artist_id, m.y AS year, m.d AS duration FROM (
  SELECT song_id, min(struct_pack(f := file_path, t := title, a := artist_id, y := year, d := duration)) AS m
  FROM song_files WHERE song_id IS NOT NULL GROUP BY song_id)
"""

ARTISTS_DIMENSION_SQL = """
SELECT artist_id, m.n AS name, m.l AS location, m.la AS latitude, m.lo AS longitude FROM (
  SELECT artist_id, min(struct_pack(f := file_path, n := artist_name, l := artist_location,
                                    la := artist_latitude, lo := artist_longitude)) AS m
  FROM song_files WHERE artist_id IS NOT NULL GROUP BY artist_id)
"""

USERS_CURRENT_SQL = """
SELECT CAST(userId AS BIGINT) AS user_id, f.fn AS first_name, f.ln AS last_name, f.g AS gender, l.lv AS level FROM (
  SELECT userId,
         min(struct_pack(a := ts, b := sessionId, c := itemInSession, fn := firstName, ln := lastName, g := gender)) AS f,
         max(struct_pack(a := ts, b := sessionId, c := itemInSession, lv := level)) AS l
  FROM listen_log WHERE page = 'NextSong' AND userId <> '' GROUP BY userId)
"""

USERS_DISTINCT_SQL = """
SELECT DISTINCT CAST(userId AS BIGINT) AS user_id, firstName AS first_name, lastName AS last_name, gender, level
FROM listen_log WHERE page = 'NextSong' AND userId <> ''
"""

TIME_DIMENSION_SQL = f"""
SELECT DISTINCT {_TS} AS start_time,
  CAST((ts // 3600000) % 24 AS INTEGER) AS hour, CAST(day({_TS}) AS INTEGER) AS day,
  CAST(week({_TS}) AS INTEGER) AS week, CAST(month({_TS}) AS INTEGER) AS month,
  CAST(year({_TS}) AS INTEGER) AS year, CAST(((ts // 86400000) + 3) % 7 AS INTEGER) AS weekday
FROM listen_log WHERE page = 'NextSong'
"""

SONGPLAYS_LOOKUP_SQL = f"""
WITH p AS ({_DEDUPED_PLAYS}),
idx AS (SELECT title, artist_name, duration, min(struct_pack(s := song_id, a := artist_id)) AS m
        FROM song_files WHERE song_id IS NOT NULL GROUP BY ALL)
SELECT row_number() OVER (ORDER BY ts, sessionId, itemInSession) AS songplay_id, {_TS} AS start_time,
       {_UID} AS user_id, level, idx.m.s AS song_id, idx.m.a AS artist_id, sessionId AS session_id,
       location, userAgent AS user_agent
FROM p LEFT JOIN idx ON p.song = idx.title AND p.artist = idx.artist_name AND p.length = idx.duration
"""

SONGPLAYS_STAGED_SQL = f"""
WITH p AS ({_DEDUPED_PLAYS}), s AS (SELECT DISTINCT * FROM song_files),
j AS (SELECT p.*, s.song_id, s.artist_id, make_timestamp((ts // 1000) * 1000000) AS st
      FROM p LEFT JOIN s ON p.song = s.title AND p.artist = s.artist_name AND p.length = s.duration)
SELECT md5(CAST(sessionId AS VARCHAR) || strftime(st, '%Y-%m-%d %H:%M:%S')) AS songplay_id, st AS start_time,
       {_UID} AS user_id, level, song_id, artist_id, sessionId AS session_id, location, userAgent AS user_agent
FROM j
"""

SONGPLAYS_WAREHOUSE_SQL = f"""
WITH p AS ({_DEDUPED_PLAYS}), s AS (SELECT DISTINCT * FROM song_files),
j AS (SELECT p.*, s.song_id, s.artist_id
      FROM p LEFT JOIN s ON p.song = s.title AND p.artist = s.artist_name AND p.length = s.duration)
SELECT row_number() OVER (ORDER BY ts, sessionId, itemInSession, song_id NULLS FIRST) - 1 AS songplay_id,
       {_TS} AS start_time, {_UID} AS user_id, level, song_id, artist_id, sessionId AS session_id,
       location, userAgent AS user_agent
FROM j
"""

ALL_EVENTS_FACT_SQL = f"""
WITH e AS (SELECT DISTINCT * FROM listen_log), s AS (SELECT DISTINCT * FROM song_files),
j AS (SELECT e.*, s.song_id, s.artist_id
      FROM e LEFT JOIN s ON e.song = s.title AND e.artist = s.artist_name AND round(e.length) = round(s.duration))
SELECT row_number() OVER (ORDER BY ts, sessionId, itemInSession, song_id NULLS FIRST) - 1 AS songplay_id,
       {_TS} AS start_time, {_UID} AS user_id, level, song_id, artist_id, sessionId AS session_id,
       location, userAgent AS user_agent
FROM j
"""

STAGE_LISTEN_LOG_SQL = f"""
SELECT artist, auth, firstName, gender, itemInSession, lastName, length, level, location, method, page,
       registration, sessionId, song, status, {_TS} AS start_time, userAgent, {_UID} AS user_id, file_path
FROM listen_log WHERE userId = '' OR regexp_full_match(userId, '[0-9]+')
"""

STAGE_SONG_FILES_SQL = """
SELECT *, song_id IS NOT NULL AND artist_id IS NOT NULL AS valid FROM song_files
"""
