import random

from starloom.operators.communities import communities
from starloom.plans import audience

LOG = (
    "sessionId BIGINT, itemInSession INT, userId STRING, ts BIGINT, page STRING, gender STRING, level STRING, "
    "song STRING, artist STRING, length DOUBLE"
)
FILES = "file_path STRING, song_id STRING, artist_id STRING, title STRING, artist_name STRING, duration DOUBLE"


def test_songs_that_share_listeners(spark):
    """Made-up plays: listener 9 knows every song, so pairs must come from the others."""
    heard = {"A": "1239", "B": "1234" + "9", "C": "349", "D": "9"}
    plays = [(s, u) for s, users in heard.items() for u in users]
    log = spark.createDataFrame(
        [(i, 0, u, i, "NextSong", "F", "free", s, "x", 1.0) for i, (s, u) in enumerate(plays)], LOG
    )
    files = spark.createDataFrame([(s, s, "x", s, "x", 1.0) for s in heard], FILES)
    rows = sorted(map(tuple, audience.songs_played_together(log, files).collect()))
    assert rows == [("A", 1, "B", 4, 0.8), ("B", 1, "A", 4, 0.8), ("B", 2, "C", 3, 0.6), ("C", 1, "B", 3, 0.6)]


def test_broad_listeners_count_without_pairing_their_songs(spark, monkeypatch):
    """Made-up plays by some narrow and some very broad listeners, against comparing all pairs."""
    monkeypatch.setattr(audience, "BROADEST", 6)
    monkeypatch.setattr(audience, "LIST", 4)
    draw, songs = random.Random(5), [f"s{i:02}" for i in range(30)]
    heard = {(s, str(u)) for u in range(40) for s in draw.sample(songs, 28 - u if u < 8 else draw.randrange(1, 6))}
    log = spark.createDataFrame([(i, 0, u, i, "NextSong", "F", "free", s, "x", 1.0) for i, (s, u) in enumerate(sorted(heard))], LOG)
    files = spark.createDataFrame([(s, s, "x", s, "x", 1.0) for s in songs], FILES)
    fans, want = {s: {u for t, u in heard if t == s} for s in songs}, set()
    for s in songs:
        shared = [(len(fans[s] & fans[t]) / len(fans[s] | fans[t]), len(fans[s] & fans[t]), t) for t in songs if t != s]
        ranked = sorted((x for x in shared if x[1] >= 3), key=lambda x: (-x[0], -x[1], x[2]))[:10]
        want |= {(s, i + 1, t, n, share) for i, (share, n, t) in enumerate(ranked)}
    assert {tuple(r) for r in audience.songs_played_together(log, files).collect()} == want and len(want) > 200


def test_what_the_catalogue_lacks(spark):
    played = [("here", "x", 1.0), ("here", "x", 2.0), ("new", "x", 1.0), ("here", "y", 1.0), (None, None, None)]
    log = spark.createDataFrame(
        [(i, 0, "" if i == 2 else "5", i, "NextSong", "F", "free", *p) for i, p in enumerate(played)], LOG
    )
    files = spark.createDataFrame([("f", "S", "x", "here", "x", 1.0)], FILES)
    rows = {tuple(r) for r in audience.unmatched_songs(log, files).collect()}
    assert rows == {
        ("x", "here", "length", 1, 1), ("x", "new", "title", 1, 0), ("y", "here", "artist", 1, 1), (None, None, "artist", 1, 1),
    }


def test_level_of_the_last_play_in_each_month(spark):
    day = 86_400_000
    log = spark.createDataFrame(
        [(1, i, "5", t, "NextSong", "F", lv, "s", "a", 1.0) for i, (t, lv) in enumerate([(0, "free"), (day, "paid"), (31 * day, "free")])],
        LOG,
    )
    assert {tuple(r) for r in audience.level_by_month(log).collect()} == {(1970, 1, "paid", 1), (1970, 2, "free", 1)}


def test_planted_groups_of_artists_and_their_listeners(spark):
    """Made-up plays: three groups of artists, one of them heard by paying women, and a listener of everything."""
    draw, played = random.Random(3), []
    for user in range(150):
        for _ in range(10):
            group = user % 3 if draw.random() < 0.8 else draw.randrange(3)
            played.append((f"{group}-{draw.randrange(12)}", user))
    played += [(f"{g}-{i}", 999) for g in range(3) for i in range(12)] * 4
    who = lambda u: ("F", "paid") if u % 3 == 1 and u < 999 else ("M", "free")
    log = spark.createDataFrame([(i, 0, str(u), i, "NextSong", *who(u), a, "x", 1.0) for i, (a, u) in enumerate(played)], LOG)
    files = spark.createDataFrame([(a, a, a, a, "x", 1.0) for a in sorted({a for a, _ in played})], FILES)
    rows = audience.artist_clusters(log, files).collect()
    assert {r["cluster"]: r["artists"] for r in rows} == {"0-0": 12, "1-0": 12, "2-0": 12}
    assert len(rows) == 36 and all(r["artist_id"][0] == r["cluster"][0] for r in rows)
    first = next(r["profiles"] for r in rows if r["cluster"] == "1-0")
    assert (first[0]["gender"], first[0]["level"]) == ("F", "paid") and first[0]["lift"] > 1.5
    plays = {r["cluster"]: sum(p["plays"] for p in r["profiles"]) for r in rows}
    assert sum(plays.values()) == len(played)


def test_communities_without_links(spark):
    links = spark.createDataFrame([], "item STRING, partner INT, weight BIGINT")
    assert communities(links, "item", "partner").count() == 0
