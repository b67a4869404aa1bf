import pytest

from oracle import assert_same, data_dir, duck
from starloom.jobs import music as jobs
from starloom.plans import audience as a
from starloom.plans import load_plan
from starloom.plans import music_reports as r

CASES = [
    (jobs.plays_by_user_weekday, r.PLAYS_BY_USER_WEEKDAY_SQL, False),
    (jobs.user_activity, r.USER_ACTIVITY_SQL, True),
    (jobs.daily_plays, r.DAILY_PLAYS_SQL, False),
    (jobs.matched_plays, r.MATCHED_PLAYS_SQL, False),
    (jobs.distinct_songs, r.DISTINCT_SONGS_SQL, False),
    (jobs.audience_profile, r.AUDIENCE_PROFILE_SQL, False),
    (jobs.profile_affinity, r.PROFILE_AFFINITY_SQL, False),
    (jobs.listening_times, r.LISTENING_TIMES_SQL, False),
    (jobs.session_summary, r.SESSION_SUMMARY_SQL, False),
    (jobs.subscription_changes, r.SUBSCRIPTION_CHANGES_SQL, False),
    (jobs.churn_by_month, r.CHURN_BY_MONTH_SQL, False),
    (jobs.artist_reach, r.ARTIST_REACH_SQL, False),
    (jobs.artist_audience, a.ARTIST_AUDIENCE_SQL, False),
    (jobs.song_affinity, a.SONG_AFFINITY_SQL, False),
    (jobs.songs_played_together, a.SONGS_PLAYED_TOGETHER_SQL, False),
    (jobs.unmatched_songs, a.UNMATCHED_SONGS_SQL, False),
    (jobs.level_by_month, a.LEVEL_BY_MONTH_SQL, False),
    (jobs.run_load_plan, load_plan.MUSIC_PLAN_SQL, False),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_reference_sql(spark, folder, job, sql, ordered):
    root = data_dir(folder)
    assert_same(job(spark, root), duck(root), sql, ordered)


from starloom.plans import music as m

STAR = [
    (jobs.songs_dimension, m.SONGS_DIMENSION_SQL),
    (jobs.artists_dimension, m.ARTISTS_DIMENSION_SQL),
    (jobs.users_current, m.USERS_CURRENT_SQL),
    (jobs.users_distinct, m.USERS_DISTINCT_SQL),
    (jobs.time_dimension, m.TIME_DIMENSION_SQL),
    (jobs.songplays_lookup, m.SONGPLAYS_LOOKUP_SQL),
    (jobs.songplays_staged, m.SONGPLAYS_STAGED_SQL),
    (jobs.all_events_fact, m.ALL_EVENTS_FACT_SQL),
    (jobs.stage_listen_log, m.STAGE_LISTEN_LOG_SQL),
    (jobs.stage_song_files, m.STAGE_SONG_FILES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", STAR, ids=[c[0].__name__ for c in STAR])
def test_star_table_matches_reference_sql(spark, folder, job, sql):
    root = data_dir(folder)
    assert_same(job(spark, root), duck(root), sql)


def test_warehouse_fact_matches_reference_sql(spark):
    from starloom.sources.tables import read_raw

    root = data_dir("odd")
    df = m.songplays_warehouse(read_raw(spark, root, "listen_log"), read_raw(spark, root, "song_files"))
    assert_same(df, duck(root), m.SONGPLAYS_WAREHOUSE_SQL)
