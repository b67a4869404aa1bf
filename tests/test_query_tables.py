import pytest

from oracle import assert_same, data_dir, duck
from starloom.jobs import query_tables as jobs
from starloom.plans import query_tables as q

CASES = [
    (jobs.stage_event_csv, q.STAGE_EVENT_CSV_SQL, False),
    (jobs.event_extract, q.EVENT_EXTRACT_SQL, False),
    (jobs.songs_length_library, q.SONGS_LENGTH_LIBRARY_SQL, False),
    (jobs.songs_user_library, q.SONGS_USER_LIBRARY_SQL, False),
    (jobs.songs_search_library, q.SONGS_SEARCH_LIBRARY_SQL, False),
    (jobs.song_at, q.SONG_AT_SQL, False),
    (jobs.session_playlist, q.SESSION_PLAYLIST_SQL, True),
    (jobs.listeners_of, q.LISTENERS_OF_SQL, True),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_table_matches_reference_sql(spark, folder, job, sql, ordered):
    root = data_dir(folder)
    assert_same(job(spark, root), duck(root), sql, ordered)


BUILD_SQL = f"""
SELECT 'event_extract' AS table_name, count(*) AS row_count FROM ({q.EVENT_EXTRACT_SQL})
UNION ALL SELECT 'songs_length_library', count(*) FROM ({q.SONGS_LENGTH_LIBRARY_SQL})
UNION ALL SELECT 'songs_user_library', count(*) FROM ({q.SONGS_USER_LIBRARY_SQL})
UNION ALL SELECT 'songs_search_library', count(*) FROM ({q.SONGS_SEARCH_LIBRARY_SQL})
"""


def test_build_query_tables_counts_written_rows(spark, scratch_dir):
    root = data_dir("odd")
    out = f"{scratch_dir}/query_tables"
    assert_same(jobs.build_query_tables(spark, root, out), duck(root), BUILD_SQL)
    # The keyed table holds each session's items sorted inside its files.
    lib = spark.read.parquet(f"{out}/songs_length_library")
    assert lib.count() == lib.select("session_id", "item_in_session").distinct().count()


def test_quoted_csv_round_trip_keeps_text(spark, scratch_dir):
    # Made-up rows with quotes, commas, outer spaces and mis-encoded text.
    rows = [
        ("A \"quoted\" artist", "Ann", "F", 0, "Lee", 1.5, "free", "Town, ST", 7, " spaced title ", 3),
        ("CafÃ© band", None, None, 1, None, None, "paid", None, 7, "x", None),
    ]
    df = spark.createDataFrame(rows, q.EXTRACT_SCHEMA)
    from starloom.sources.sinks import read_quoted_csv, write_quoted_csv

    path = f"{scratch_dir}/roundtrip"
    write_quoted_csv(df, path)
    back = read_quoted_csv(spark, path, q.EXTRACT_SCHEMA)
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)
    import os

    text = "".join(
        open(f"{path}/{n}", encoding="utf-8").read() for n in os.listdir(path) if n.endswith(".csv")
    )
    assert '"A ""quoted"" artist"' in text and '" spaced title "' in text


def test_rows_with_bad_numbers_are_quarantined(spark, scratch_dir):
    # A made-up export row whose session id is not a number.
    bad = spark.createDataFrame(
        [("A", "Logged In", "Ann", "F", "x1", "Lee", "1.5", "free", "T", "PUT", "NextSong", "1.7E+12", "zz", "S",
          "200", "1.77641E+12", "3", "event_data/2026-03-02-events.csv")],
        ", ".join(f"{c} STRING" for c in (
            "artist auth firstName gender itemInSession lastName length level location method page registration "
            "sessionId song status ts userId file_name").split()),
    )
    typed, rejected = q.stage_event_csv(bad)
    assert typed.count() == 0 and rejected.count() == 1
    out = f"{scratch_dir}/event_staging"
    jobs.stage_event_csv(spark, data_dir("odd"), out)
    assert spark.read.parquet(f"{out}/quarantine").count() == 0
