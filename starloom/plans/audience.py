"""Who listens to what: audiences of artists, songs that profiles favour, songs that
share listeners, subscription levels by month and played songs the catalogue lacks.

Plays are counted per song and listener before anything else is joined, so a
listener with a large share of all plays brings a few rows instead of all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.time import utc_date
from starloom.operators.communities import communities
from starloom.operators.ids import assign_ids
from starloom.operators.pick import first_per_key
from starloom.operators.topk import global_top, top_per_group
from starloom.plans.music import EVENT_ORDER, distinct_plays, plays, resolved_plays
from starloom.sources.sinks import store


def first_gender(log: DataFrame) -> DataFrame:
    """Each listener's gender on their first play in event order."""
    p = plays(log, logged_in=True).select("userId", *EVENT_ORDER, "gender")
    return first_per_key(p, ["userId"], list(EVENT_ORDER), ["gender"])


def listener_counts(log: DataFrame, song_files: DataFrame, item: str) -> DataFrame:
    """Plays per ``item`` (``song_id`` or ``artist_id``), level and listener, with the listener's gender."""
    resolved = resolved_plays(log, song_files, ["userId", "level"], logged_in=True)
    counts = resolved.groupBy(item, "level", "userId").agg(F.count(F.lit(1)).alias("n"))
    return counts.join(first_gender(log), "userId")


def audience(log: DataFrame, song_files: DataFrame, item: str) -> DataFrame:
    """Listeners and plays per ``item`` by first-play gender and play-time level."""
    counts = listener_counts(log, song_files, item).where(F.col(item).isNotNull())
    return counts.groupBy(item, "gender", "level").agg(
        F.count(F.lit(1)).alias("listeners"), F.sum("n").alias("plays")
    )


def affinity(log: DataFrame, song_files: DataFrame, item: str, k: int = 5, min_plays: int = 20) -> DataFrame:
    """Per (gender, level) profile, the ``k`` values of ``item`` with the highest lift.

    lift = (share of the profile's plays) / (share of all resolved plays).  Within
    a profile it orders as plays in the profile / plays overall, one division
    whose result is equal for equal fractions, so ties are exact.
    """
    cell = listener_counts(log, song_files, item).groupBy("gender", "level", item).agg(F.sum("n").alias("plays"))
    # One row per profile (gender x level); the grand total is summed over those few rows.
    profile = cell.groupBy("gender", "level").agg(F.sum("plays").alias("_profile")).withColumn(
        "_all", F.sum("_profile").over(Window.partitionBy())
    ).withColumnsRenamed({"gender": "_g", "level": "_l"})
    overall = cell.groupBy(item).agg(F.sum("plays").alias("_overall"))
    scored = (
        cell.where(F.col("plays") >= min_plays)
        .join(profile, F.col("gender").eqNullSafe(F.col("_g")) & F.col("level").eqNullSafe(F.col("_l")))
        .join(overall, item)
        .withColumn("_share", F.col("plays") / F.col("_overall"))
        .withColumn("lift", (F.col("plays") / F.col("_profile")) / (F.col("_overall") / F.col("_all")))
    )
    order = [F.col("_share").desc(), F.col("plays").desc(), F.col(item).asc()]
    ranked = top_per_group(scored, ["gender", "level"], order, k)
    return ranked.select("gender", "level", F.col("rank").cast("int"), item, "plays", "lift")


def artist_clusters(log: DataFrame, song_files: DataFrame) -> DataFrame:
    """Artists grouped by the listeners they share, with who listens to each group.

    One row per artist with a resolved play by a known listener.  A link between
    artist and listener weighs one more each time its plays double.  ``profiles``
    describes the listeners of the whole cluster by first-play gender and
    play-time level, the most typical first: ``lift`` is the profile's share of
    the cluster's plays over its share of all plays.
    """
    counts = store(listener_counts(log, song_files, "artist_id").where(F.col("artist_id").isNotNull()), "artist-listeners")
    links = counts.groupBy("artist_id", "userId").agg(F.length(F.bin(F.sum("n"))).cast("bigint").alias("weight"))
    clusters = store(communities(links, "artist_id", "userId").withColumnRenamed("community", "cluster"), "artist-clusters")

    per_listener = counts.join(clusters, "artist_id").groupBy("cluster", "gender", "level", "userId").agg(F.sum("n").alias("n"))
    cells = per_listener.groupBy("cluster", "gender", "level").agg(F.count(F.lit(1)).alias("listeners"), F.sum("n").alias("plays"))
    overall = cells.groupBy(F.col("gender").alias("_g"), F.col("level").alias("_l")).agg(F.sum("plays").alias("_profile"))
    # One row per profile, so the grand total is a window over a handful of rows.
    overall = overall.withColumn("_all", F.sum("_profile").over(Window.partitionBy()))
    sizes = cells.groupBy("cluster").agg(F.sum("plays").alias("_cluster"))
    lift = (F.col("plays") / F.col("_cluster")) / (F.col("_profile") / F.col("_all"))
    profile = F.struct((-lift).alias("_order"), "gender", "level", "listeners", "plays", lift.alias("lift"))
    described = (
        cells.join(sizes, "cluster").join(overall, F.col("gender").eqNullSafe(F.col("_g")) & F.col("level").eqNullSafe(F.col("_l")))
        .groupBy("cluster").agg(F.transform(F.sort_array(F.collect_list(profile)), lambda p: p.dropFields("_order")).alias("profiles"))
    )
    members = clusters.groupBy("cluster").agg(F.count(F.lit(1)).alias("artists"))
    names = first_per_key(song_files.where(F.col("artist_id").isNotNull()), ["artist_id"], ["file_path"], ["artist_name"])
    return clusters.join(members, "cluster").join(described, "cluster").join(names, "artist_id", "left").select(
        "cluster", "artist_id", "artist_name", "artists", "profiles"
    )


#: Listeners of the most songs, each a bit of a 64-bit number, and songs in one list of a listener.
BROADEST, LIST = 64, 10_000


def songs_played_together(log: DataFrame, song_files: DataFrame, k: int = 10, min_common: int = 3) -> DataFrame:
    """Per song, the ``k`` songs with the most similar listeners (shared / all listeners of both).

    Two songs count only with at least ``min_common`` shared listeners, so songs
    with fewer are left out first.  Each listener's songs are sent as lists to
    every song that they heard, and counted there, so no pair of songs crosses
    a shuffle before it is known to share enough.

    The ``BROADEST`` listeners would pair nearly all songs.  Which of them heard
    a song is kept as bits of one number instead, and two songs share as many
    as their numbers have common bits.  Such a listener only proposes pairs of
    songs that ``min_common - 1`` still broader ones heard: of the shared
    listeners of any pair, the least broad one does.
    """
    heard = resolved_plays(log, song_files, ["userId"], logged_in=True).select("song_id", "userId").distinct()
    heard = store(heard, "heard")
    sizes = heard.groupBy("song_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_common)
    # Numbers are in the order of ids, so they settle ties alike.
    songs = store(assign_ids(sizes, ["song_id"], "song").withColumn("song", F.col("song").cast("int")), "songs")
    known = heard.join(songs, "song_id").select("song", "userId")
    breadth = known.groupBy("userId").agg(F.count(F.lit(1)).alias("songs"))
    broad = global_top(breadth, [F.col("songs").desc(), F.col("userId").asc()], BROADEST, "place").select("userId", "place")
    known = store(known.join(breadth.join(broad, "userId", "left"), "userId"), "known-songs")

    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.col("place") - 1)
    marks = known.groupBy("song").agg(F.coalesce(F.bit_or(bit), F.lit(0)).cast("bigint").alias("broad"))
    marked = store(songs.join(marks, "song").select("song", "n", "broad"), "marked-songs")
    narrower = F.row_number().over(Window.partitionBy("song").orderBy("place")) >= min_common
    proposing = known.where("place is null").unionByName(
        known.where("place is not null").withColumn("_proposes", narrower).where("_proposes").drop("_proposes")
    ).withColumn("counted", F.col("place").isNull().cast("int"))
    part = F.pmod(F.xxhash64("song"), F.ceil(F.col("songs") / LIST)).alias("part")
    lists = proposing.groupBy("userId", "counted", part).agg(F.collect_list("song").alias("others")).drop("part")
    sent = proposing.select("song", "userId").join(marked, "song").select("song", "userId", F.bit_count("broad").alias("most"))
    met = sent.join(lists.hint("merge"), "userId").select("song", "most", "counted", "others").repartition("song")
    shared = met.select("song", "most", "counted", F.explode("others").alias("other")).where("song <> other").groupBy(
        "song", "most", "other"
    ).agg(F.sum("counted").alias("common")).where(F.col("common") + F.col("most") >= min_common)

    other = marked.select(F.col("song").alias("other"), F.col("n").alias("other_n"), F.col("broad").alias("other_broad"))
    common = F.col("common") + F.bit_count(F.col("broad").bitwiseAND(F.col("other_broad")))
    pairs = shared.join(marked, "song").join(other, "other").select("song", "other", "n", "other_n", common.alias("common_listeners")).where(
        F.col("common_listeners") >= min_common
    ).withColumn("similarity", F.col("common_listeners") / (F.col("n") + F.col("other_n") - F.col("common_listeners")))
    top = top_per_group(pairs, ["song"], [F.col("similarity").desc(), F.col("common_listeners").desc(), F.col("other").asc()], k)
    names = songs.select("song", "song_id")
    others = songs.select(F.col("song").alias("other"), F.col("song_id").alias("other_song_id"))
    return top.join(names, "song").join(others, "other").select(
        "song_id", F.col("rank").cast("int"), "other_song_id", "common_listeners", "similarity"
    )


def unmatched_songs(log: DataFrame, song_files: DataFrame) -> DataFrame:
    """Played songs without a catalogue entry of equal title, artist and length.

    ``missing`` names what the catalogue lacks: the ``length`` where it has the
    title by this artist, the ``title`` where it has the artist, else the ``artist``.
    """
    known = song_files.where(F.col("song_id").isNotNull()).select(
        F.col("title").alias("_title"), F.col("artist_name").alias("_artist"), F.col("duration").alias("_duration")
    )
    same_title = (F.col("song") == F.col("_title")) & (F.col("artist") == F.col("_artist"))
    played = distinct_plays(log, ["userId", "song", "artist", "length"]).groupBy("artist", "song", "length", "userId").agg(
        F.count(F.lit(1)).alias("n")
    )
    unmatched = played.join(known, same_title & (F.col("length") == F.col("_duration")), "left_anti")
    listener = F.when(F.col("userId") != "", F.col("userId"))
    per_listener = unmatched.groupBy("artist", "song", listener.alias("listener")).agg(F.sum("n").alias("n"))
    songs = per_listener.groupBy("artist", "song").agg(F.sum("n").alias("plays"), F.count("listener").alias("listeners"))
    titles = known.select("_title", "_artist").distinct().withColumn("_has_title", F.lit(True))
    artists = known.select(F.col("_artist").alias("_name")).distinct()
    missing = F.when(F.col("_has_title"), "length").when(F.col("_name").isNotNull(), "title").otherwise("artist")
    return songs.join(titles, same_title, "left").join(artists, F.col("artist") == F.col("_name"), "left").select(
        "artist", "song", missing.alias("missing"), "plays", "listeners"
    )


def level_by_month(log: DataFrame) -> DataFrame:
    """Listeners per UTC month of their plays, by their level on the month's last play."""
    p = plays(log, logged_in=True).select("userId", *EVENT_ORDER, "level")
    day = utc_date("ts")
    last = p.groupBy("userId", F.year(day).alias("year"), F.month(day).alias("month")).agg(
        F.max(F.struct(*EVENT_ORDER, "level")).alias("_last")
    )
    return last.groupBy("year", "month", F.col("_last.level").alias("level")).agg(F.count(F.lit(1)).alias("listeners"))


# ---------------------------------------------------------------- reference SQL

_RESOLVED = """p AS (SELECT DISTINCT sessionId, itemInSession, userId, level, song, artist, length
  FROM listen_log WHERE page = 'NextSong' AND userId <> ''),
idx AS (SELECT title, artist_name, duration, min(struct_pack(s := song_id, f := file_path, a := artist_id)) AS m
  FROM song_files WHERE song_id IS NOT NULL GROUP BY ALL),
g AS (SELECT userId, min(struct_pack(a := ts, b := sessionId, c := itemInSession, g := gender)).g AS gender
  FROM listen_log WHERE page = 'NextSong' AND userId <> '' GROUP BY ALL),
r AS (SELECT p.userId, g.gender, p.level, idx.m.s AS song_id, idx.m.a AS artist_id
  FROM p JOIN idx ON p.song = idx.title AND p.artist = idx.artist_name AND p.length = idx.duration
  JOIN g USING (userId))"""

ARTIST_AUDIENCE_SQL = f"""
WITH {_RESOLVED}
SELECT artist_id, gender, level, count(DISTINCT userId) AS listeners, count(*) AS plays
FROM r WHERE artist_id IS NOT NULL GROUP BY ALL
"""

SONG_AFFINITY_SQL = f"""
WITH {_RESOLVED},
cell AS (SELECT gender, level, song_id, count(*) AS plays FROM r GROUP BY ALL),
t AS (SELECT *, sum(plays) OVER (PARTITION BY gender, level) AS profile, sum(plays) OVER (PARTITION BY song_id) AS overall,
             sum(plays) OVER () AS everything FROM cell),
s AS (SELECT *, row_number() OVER (PARTITION BY gender, level
        ORDER BY plays / CAST(overall AS DOUBLE) DESC, plays DESC, song_id) AS rank FROM t WHERE plays >= 20)
SELECT gender, level, CAST(rank AS INTEGER) AS rank, song_id, plays,
       (plays / CAST(profile AS DOUBLE)) / (overall / CAST(everything AS DOUBLE)) AS lift
FROM s WHERE rank <= 5
"""

SONGS_PLAYED_TOGETHER_SQL = f"""
WITH {_RESOLVED},
h AS (SELECT DISTINCT song_id, userId FROM r),
n AS (SELECT song_id, count(*) AS n FROM h GROUP BY 1),
c AS (SELECT a.song_id, b.song_id AS other_song_id, count(*) AS common_listeners
      FROM h a JOIN h b ON a.userId = b.userId AND a.song_id <> b.song_id GROUP BY 1, 2 HAVING count(*) >= 3),
s AS (SELECT c.*, common_listeners / CAST(n.n + o.n - common_listeners AS DOUBLE) AS similarity
      FROM c JOIN n USING (song_id) JOIN n o ON o.song_id = c.other_song_id)
SELECT song_id, CAST(rank AS INTEGER) AS rank, other_song_id, common_listeners, similarity FROM (
  SELECT *, row_number() OVER (PARTITION BY song_id ORDER BY similarity DESC, common_listeners DESC, other_song_id) AS rank FROM s)
WHERE rank <= 10
"""

UNMATCHED_SONGS_SQL = """
WITH p AS (SELECT DISTINCT sessionId, itemInSession, userId, song, artist, length FROM listen_log WHERE page = 'NextSong'),
f AS (SELECT title, artist_name, duration FROM song_files WHERE song_id IS NOT NULL),
u AS (SELECT * FROM p WHERE NOT EXISTS (
        SELECT 1 FROM f WHERE f.title = p.song AND f.artist_name = p.artist AND f.duration = p.length)),
s AS (SELECT artist, song, count(*) AS plays, count(DISTINCT nullif(userId, '')) AS listeners FROM u GROUP BY 1, 2)
SELECT artist, song,
       CASE WHEN EXISTS (SELECT 1 FROM f WHERE f.title = s.song AND f.artist_name = s.artist) THEN 'length'
            WHEN EXISTS (SELECT 1 FROM f WHERE f.artist_name = s.artist) THEN 'title' ELSE 'artist' END AS missing,
       plays, listeners
FROM s
"""

LEVEL_BY_MONTH_SQL = """
WITH l AS (SELECT userId, year(make_timestamp(ts * 1000)) AS y, month(make_timestamp(ts * 1000)) AS m,
                  max(struct_pack(a := ts, b := sessionId, c := itemInSession, lv := level)).lv AS level
           FROM listen_log WHERE page = 'NextSong' AND userId <> '' GROUP BY 1, 2, 3)
SELECT CAST(y AS INTEGER) AS year, CAST(m AS INTEGER) AS month, level, count(*) AS listeners FROM l GROUP BY ALL
"""
