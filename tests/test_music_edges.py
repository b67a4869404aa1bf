"""Edge cases of song matching, users and ids on small invented rows."""

import datetime as dt

from starloom.plans import music as m
from starloom.plans import music_reports as r

LOG_DDL = (
    "artist STRING, auth STRING, firstName STRING, gender STRING, itemInSession INT, lastName STRING, "
    "length DOUBLE, level STRING, location STRING, method STRING, page STRING, registration DOUBLE, "
    "sessionId BIGINT, song STRING, status INT, ts BIGINT, userAgent STRING, userId STRING, file_path STRING"
)
SONG_DDL = (
    "num_songs INT, artist_id STRING, artist_latitude DOUBLE, artist_longitude DOUBLE, artist_location STRING, "
    "artist_name STRING, song_id STRING, title STRING, duration DOUBLE, year INT, file_path STRING"
)
T0 = 1772445600000  # 2026-03-02 10:00 UTC


def play(session, item, ts, user, song, artist, length, level="free", first="Ann", last="Lee", gender="F", page="NextSong"):
    return (artist, "Logged In" if user else "Logged Out", first if user else None, gender if user else None, item,
            last if user else None, length, level, "Town", "PUT", page, None, session, song, 200, ts, "agent", user,
            "log_data/2026/03/2026-03-02-events.json")


def song(song_id, title, artist, duration, artist_id="AR1", path=None):
    return (1, artist_id, None, None, "", artist, song_id, title, duration, 0, path or f"song_data/A/{song_id}.json")


def test_song_matching_rules(spark):
    # Invented catalogue: one title twice with the same key, a near miss, another artist, a file without id.
    songs = spark.createDataFrame([
        song("SOB", "Tide", "Mara", 200.5), song("SOA", "Tide", "Mara", 200.5, artist_id="AR9"),
        song("SOC", "Tide", "Other", 200.5), song(None, "Dune", "Mara", 100.0), song("SOD", "Glow", "Mara", 150.0),
    ], SONG_DDL)
    log = spark.createDataFrame([
        play(1, 0, T0, "7", "Tide", "Mara", 200.5),       # two matches: lowest song id wins
        play(1, 1, T0 + 1, "7", "Glow", "Mara", 150.01),  # duration off by 0.01: no match
        play(1, 2, T0 + 2, "7", "Dune", "Mara", 100.0),   # only a file without song id: no match
        play(1, 2, T0 + 2, "7", "Dune", "Mara", 100.0),   # exact repeat
        play(2, 0, T0 + 2, "", "Tide", "Other", 200.5),   # logged out, same ms as another play
    ], LOG_DDL)
    fact = {(x.session_id, x.start_time): x for x in m.songplays_lookup(log, songs).collect()}
    assert len(fact) == 4
    ids = sorted(x.songplay_id for x in fact.values())
    assert ids == [1, 2, 3, 4]
    first = next(x for x in fact.values() if x.songplay_id == 1)
    assert (first.song_id, first.artist_id) == ("SOA", "AR9")
    assert [x.song_id for x in fact.values() if x.songplay_id in (2, 3)] == [None, None]
    other = next(x for x in fact.values() if x.session_id == 2)
    assert other.song_id == "SOC" and other.user_id is None and other.songplay_id == 4
    staged = m.songplays_staged(log, songs).collect()
    assert sum(1 for x in staged if x.session_id == 1 and x.start_time == dt.datetime(2026, 3, 2, 10)) == 4


def test_users_first_name_last_level(spark):
    # Invented listener who upgrades, downgrades, changes last name and ends with no level.
    log = spark.createDataFrame([
        play(5, 0, T0, "9", "s", "a", 1.0, level="free"),
        play(5, 1, T0 + 10, "9", "s", "a", 1.0, level="paid", last="Lee-Park"),
        play(6, 0, T0 + 20, "9", "s", "a", 1.0, level="free", last="Lee-Park"),
        play(6, 1, T0 + 30, "9", "s", "a", 1.0, level=None, last="Park"),
        play(6, 2, T0 + 40, "", "s", "a", 1.0),
        play(6, 3, T0 + 50, "9", None, None, None, page="Home", level="paid"),
    ], LOG_DDL)
    cur = m.users_current(log).collect()
    assert [(u.user_id, u.last_name, u.level) for u in cur] == [(9, "Lee", None)]
    distinct = m.users_distinct(log).collect()
    assert len(distinct) == 4 and {u.user_id for u in distinct} == {9}
    with_null = m.users_distinct(log, logged_in=False).collect()
    assert any(u.user_id is None for u in with_null)
    weekday = r.plays_by_user_weekday(log).collect()
    assert [(w.user_id, w.weekday, w.n_sessions) for w in weekday] == [(9, 0, 4)]


def test_rows_without_a_song_are_not_matched(spark, capsys):
    plays = spark.createDataFrame([(1, "s", "a", 1.2), (2, None, None, None), (3, "s", "a", None)], "n INT, song STRING, artist STRING, length DOUBLE")
    files = spark.createDataFrame(
        [("f", "S", "A", "s", "a", 1.0)], "file_path STRING, song_id STRING, artist_id STRING, title STRING, artist_name STRING, duration DOUBLE"
    )
    found = m.match_every_file(plays, files, whole_seconds=True)
    assert sorted((r.n, r.song_id, r.artist_id) for r in found.collect()) == [(1, "S", "A"), (2, None, None), (3, None, None)]
    found.explain()
    assert "Union" in capsys.readouterr().out


def test_a_song_under_two_names_gives_one_row(spark):
    """Made-up plays at one instant of a song that the catalogue has under two titles."""
    log = spark.createDataFrame(
        [(7, i, "5", 1000, "NextSong", "free", "here", "agent", title, "a", 1.0) for i, title in enumerate(["s", "t", "t", "u"])],
        "sessionId BIGINT, itemInSession INT, userId STRING, ts BIGINT, page STRING, level STRING, location STRING, userAgent STRING, "
        "song STRING, artist STRING, length DOUBLE",
    )
    names = [("f", "S", "s"), ("g", "S", "t"), ("h", "U", "u"), ("i", "U", "u"), ("j", None, "u")]
    files = spark.createDataFrame(
        [(f, s, "A", t, "a", float(i)) for i, (f, s, t) in enumerate(names)],
        "file_path STRING, song_id STRING, artist_id STRING, title STRING, artist_name STRING, duration DOUBLE",
    )
    rows = m.songplays_matched(log, files).collect()
    assert sorted(r.song_id for r in rows) == ["S", "U"] and len({r.songplay_id for r in rows}) == 2
