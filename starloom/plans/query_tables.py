"""Lookup tables built from the daily event CSV export.

The export is typed once (``stage_event_csv``), narrowed to the rows that name
an artist (the *extract*), and turned into three key-unique tables, each laid
out for one question: which song was played at a session position, which songs
a listener played in a session, and who played a title.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.pick import last_per_key

FILE_ORDER = ("file_name", "sessionId", "itemInSession")

_NUMERIC = {
    "itemInSession": "int",
    "length": "double",
    "registration": "double",
    "sessionId": "bigint",
    "status": "int",
    "ts": "double",
    "userId": "bigint",
}


def _empty_to_null(name: str):
    c = F.col(name)
    return F.when(c == F.lit(""), F.lit(None)).otherwise(c)


def stage_event_csv(events: DataFrame, judged: Collection[str] = tuple(_NUMERIC)) -> tuple[DataFrame, DataFrame]:
    """Typed event rows, and the rows set aside because a number does not parse.

    Only the ``judged`` columns can set a row aside; in any other column a
    number that does not parse becomes null.
    Numbers are parsed from their text (``1.77641E+12`` is 1776410000000.0);
    empty fields become null; all other text passes unchanged.
    """
    typed = events
    bad = F.lit(False)
    for name, t in _NUMERIC.items():
        raw = _empty_to_null(name)
        parsed = raw.try_cast(t)
        if name in judged:
            bad = bad | (raw.isNotNull() & parsed.isNull())
    cols = []
    for name in events.columns:
        if name in _NUMERIC:
            cols.append(_empty_to_null(name).try_cast(_NUMERIC[name]).alias(name))
        elif name == "file_name":
            cols.append(F.col(name))
        else:
            cols.append(_empty_to_null(name).alias(name))
    flagged = typed.select(*cols, bad.alias("_bad"))
    return flagged.where(~F.col("_bad")).drop("_bad"), events.where(bad)


EXTRACT_COLUMNS = (
    "artist", "firstName", "gender", "itemInSession", "lastName", "length", "level",
    "location", "sessionId", "song", "userId",
)

EXTRACT_SCHEMA = (
    "artist STRING, firstName STRING, gender STRING, itemInSession INT, lastName STRING, "
    "length DOUBLE, level STRING, location STRING, sessionId BIGINT, song STRING, userId BIGINT"
)


#: The numbers that each lookup table holds.
LENGTH_NUMBERS = ("sessionId", "itemInSession", "length")
USER_NUMBERS = ("userId", "sessionId", "itemInSession")
SEARCH_NUMBERS = ("userId",)


def event_rows(staged: DataFrame) -> DataFrame:
    """Typed rows that name an artist (neither null nor empty, nothing trimmed)."""
    return staged.where(F.col("artist").isNotNull() & (F.col("artist") != F.lit("")))


def event_extract(staged: DataFrame) -> DataFrame:
    """The narrow extract: eleven columns of every row that names an artist."""
    return event_rows(staged).select(*EXTRACT_COLUMNS)


def songs_length_library(staged: DataFrame) -> DataFrame:
    """Key (session_id, item_in_session) -> the song played there."""
    rows = event_rows(staged).select(
        F.col("sessionId").alias("session_id"), F.col("itemInSession").alias("item_in_session"),
        F.col("artist").alias("artist_name"), F.col("song").alias("song_title"),
        F.col("length").alias("song_length"), *FILE_ORDER,
    )
    return last_per_key(
        rows, ["session_id", "item_in_session"], list(FILE_ORDER), ["artist_name", "song_title", "song_length"]
    )


def songs_user_library(staged: DataFrame) -> DataFrame:
    """Key (user_id, session_id, item_in_session) -> song and listener name."""
    rows = event_rows(staged).where(F.col("userId").isNotNull()).select(
        F.col("userId").alias("user_id"), F.col("sessionId").alias("session_id"),
        F.col("itemInSession").alias("item_in_session"), F.col("artist").alias("artist_name"),
        F.col("song").alias("song_title"), F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"), *FILE_ORDER,
    )
    return last_per_key(
        rows, ["user_id", "session_id", "item_in_session"], list(FILE_ORDER),
        ["artist_name", "song_title", "first_name", "last_name"],
    )


def songs_search_library(staged: DataFrame) -> DataFrame:
    """Key (song_title, user_id) -> the listener's name from their last such row."""
    rows = event_rows(staged).where(F.col("userId").isNotNull()).select(
        F.col("song").alias("song_title"), F.col("userId").alias("user_id"),
        F.col("firstName").alias("first_name"), F.col("lastName").alias("last_name"), *FILE_ORDER,
    )
    return last_per_key(rows, ["song_title", "user_id"], list(FILE_ORDER), ["first_name", "last_name"])


def song_at(library: DataFrame, session_id: int, item_in_session: int) -> DataFrame:
    """Artist, title and length of the song at one session position (zero or one row)."""
    return library.where(
        (F.col("session_id") == F.lit(session_id)) & (F.col("item_in_session") == F.lit(item_in_session))
    ).select("artist_name", "song_title", "song_length")


def session_playlist(library: DataFrame, user_id: int) -> DataFrame:
    """One listener's songs, session by session in play order."""
    return (
        library.where(F.col("user_id") == F.lit(user_id))
        .select("session_id", "item_in_session", "artist_name", "song_title", "first_name", "last_name")
        .orderBy("session_id", "item_in_session")
    )


def listeners_of(library: DataFrame, title: str) -> DataFrame:
    """Every listener id that played ``title`` (compared exactly), with their name."""
    return (
        library.where(F.col("song_title") == F.lit(title))
        .select("user_id", "first_name", "last_name")
        .orderBy("user_id")
    )


# ---------------------------------------------------------------- reference SQL

_TYPED = """SELECT artist, firstName, gender, CAST(itemInSession AS INTEGER) AS itemInSession, lastName,
  CAST(length AS DOUBLE) AS length, level, location, CAST(sessionId AS BIGINT) AS sessionId, song,
  CAST(userId AS BIGINT) AS userId, file_name FROM event_csv WHERE artist IS NOT NULL AND artist <> ''"""

STAGE_EVENT_CSV_SQL = """
SELECT artist, auth, firstName, gender, CAST(itemInSession AS INTEGER) AS itemInSession, lastName,
  CAST(length AS DOUBLE) AS length, level, location, method, page, CAST(registration AS DOUBLE) AS registration,
  CAST(sessionId AS BIGINT) AS sessionId, song, CAST(status AS INTEGER) AS status, CAST(ts AS DOUBLE) AS ts,
  CAST(userId AS BIGINT) AS userId, file_name
FROM event_csv
"""

EVENT_EXTRACT_SQL = f"""
SELECT artist, firstName, gender, itemInSession, lastName, length, level, location, sessionId, song, userId
FROM ({_TYPED})
"""

SONGS_LENGTH_LIBRARY_SQL = f"""
SELECT sessionId AS session_id, itemInSession AS item_in_session, m.a AS artist_name, m.s AS song_title,
       m.l AS song_length FROM (
  SELECT sessionId, itemInSession,
         max(struct_pack(f := file_name, x := sessionId, y := itemInSession, a := artist, s := song, l := length)) AS m
  FROM ({_TYPED}) GROUP BY ALL)
"""

SONGS_USER_LIBRARY_SQL = f"""
SELECT userId AS user_id, sessionId AS session_id, itemInSession AS item_in_session, m.a AS artist_name,
       m.s AS song_title, m.fn AS first_name, m.ln AS last_name FROM (
  SELECT userId, sessionId, itemInSession,
         max(struct_pack(f := file_name, x := sessionId, y := itemInSession, a := artist, s := song,
                         fn := firstName, ln := lastName)) AS m
  FROM ({_TYPED}) WHERE userId IS NOT NULL GROUP BY ALL)
"""

SONGS_SEARCH_LIBRARY_SQL = f"""
SELECT song AS song_title, userId AS user_id, m.fn AS first_name, m.ln AS last_name FROM (
  SELECT song, userId, max(struct_pack(f := file_name, x := sessionId, y := itemInSession,
                                       fn := firstName, ln := lastName)) AS m
  FROM ({_TYPED}) WHERE userId IS NOT NULL GROUP BY ALL)
"""

SONG_AT_SQL = f"""
SELECT DISTINCT artist AS artist_name, song AS song_title, length AS song_length
FROM ({_TYPED}) WHERE sessionId = 2 AND itemInSession = 1
"""

SESSION_PLAYLIST_SQL = f"""
SELECT DISTINCT sessionId AS session_id, itemInSession AS item_in_session, artist AS artist_name,
       song AS song_title, firstName AS first_name, lastName AS last_name
FROM ({_TYPED}) WHERE userId = 1 ORDER BY 1, 2
"""

LISTENERS_OF_SQL = f"""
SELECT userId AS user_id, m.fn AS first_name, m.ln AS last_name FROM (
  SELECT userId, max(struct_pack(f := file_name, x := sessionId, y := itemInSession,
                                 fn := firstName, ln := lastName)) AS m
  FROM ({_TYPED}) WHERE userId IS NOT NULL AND song = 'Paper Lanterns' GROUP BY ALL)
ORDER BY user_id
"""

BUILD_QUERY_TABLES_SQL = f"""
SELECT 'event_extract' AS table_name, count(*) AS row_count FROM ({EVENT_EXTRACT_SQL})
UNION ALL SELECT 'songs_length_library', count(*) FROM ({SONGS_LENGTH_LIBRARY_SQL})
UNION ALL SELECT 'songs_user_library', count(*) FROM ({SONGS_USER_LIBRARY_SQL})
UNION ALL SELECT 'songs_search_library', count(*) FROM ({SONGS_SEARCH_LIBRARY_SQL})
"""
