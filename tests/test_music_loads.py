import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from oracle import assert_same, data_dir, duck
from starloom.jobs import music as jobs
from starloom.plans import music as m
from starloom.plans import music_loads as loads
from starloom.plans import music_reports as r
from starloom.sources.sinks import current_version, read_current_partitions
from starloom.sources.tables import read_raw


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "job,sql",
    [
        (jobs.stage_log_period, loads.STAGE_LOG_PERIOD_SQL),
        (jobs.backfill_play_day, loads.BACKFILL_PLAY_DAY_SQL),
        (jobs.source_row_counts, loads.SOURCE_ROW_COUNTS_SQL),
        (jobs.check_star_constraints, loads.CHECK_STAR_CONSTRAINTS_SQL),
        (jobs.merge_users_daily, m.USERS_CURRENT_SQL),
    ],
    ids=["stage_log_period", "backfill_play_day", "source_row_counts", "check_star_constraints", "merge_users_daily"],
)
def test_load_matches_reference_sql(spark, folder, job, sql):
    root = data_dir(folder)
    assert_same(job(spark, root), duck(root), sql)


def test_hourly_load_reports_gate_and_publishes_only_on_pass(spark, scratch_dir):
    root = data_dir("odd")
    out = f"{scratch_dir}/hourly"
    report = jobs.hourly_music_load(spark, root, out, retry_delay_s=0)
    assert_same(report, duck(root), loads.HOURLY_GATE_SQL)
    all_passed = report.where("NOT passed").isEmpty()
    assert (current_version(spark, out) is not None) == all_passed


def test_star_is_checked_published_and_rerun_stable(spark, scratch_dir):
    root = data_dir("odd")
    out = f"{scratch_dir}/star"
    first = jobs.build_music_star(spark, root, out)
    assert_same(first, duck(root), m.SONGPLAYS_LOOKUP_SQL)
    v1 = current_version(spark, out)
    again = jobs.build_music_star(spark, root, out)
    assert current_version(spark, out) != v1
    assert sorted(again.collect()) == sorted(spark.read.parquet(f"{v1}/songplays").collect())
    for name in ("songs", "artists", "users", "time"):
        assert spark.read.parquet(f"{v1}/{name}").count() > 0


def test_failed_check_publishes_nothing(spark, scratch_dir):
    root = data_dir("odd")
    out = f"{scratch_dir}/star_empty"
    log = read_raw(spark, root, "listen_log").limit(0)
    res = loads.build_checked_star(spark, log, read_raw(spark, root, "song_files"), out)
    assert not res["published"]
    assert current_version(spark, out) is None


def test_warehouse_fact(spark, scratch_dir):
    root = data_dir("odd")
    fact = jobs.build_music_warehouse(spark, root, f"{scratch_dir}/warehouse")
    assert_same(fact, duck(root), m.SONGPLAYS_WAREHOUSE_SQL)
    t = spark.read.parquet(f"{scratch_dir}/warehouse/time")
    # 2026-03-08 was a Sunday: weekday 0 in this style.
    sunday = t.where(F.to_date("start_time") == F.lit(dt.date(2026, 3, 8))).select("weekday").distinct().collect()
    assert [row.weekday for row in sunday] in ([], [0])


LAKE_SQL = """
WITH p AS (SELECT * FROM listen_log WHERE page = 'NextSong'),
s AS (SELECT * FROM song_files WHERE song_id IS NOT NULL)
SELECT DISTINCT make_timestamp(ts * 1000) AS start_time, CAST(nullif(userId, '') AS BIGINT) AS user_id, level,
       s.song_id, s.artist_id, sessionId AS session_id, location, userAgent AS user_agent,
       CAST(year(make_timestamp(ts * 1000)) AS INTEGER) AS year, CAST(month(make_timestamp(ts * 1000)) AS INTEGER) AS month
FROM p JOIN s ON p.song = s.title AND p.artist = s.artist_name
"""


def test_lake_fact_and_layout(spark, scratch_dir):
    root = data_dir("odd")
    out = f"{scratch_dir}/lake"
    fact = jobs.build_music_lake(spark, root, out)
    assert fact.select("songplay_id").distinct().count() == fact.count()
    assert_same(fact.drop("songplay_id"), duck(root), LAKE_SQL)
    assert any(n.startswith("year=") for n in os.listdir(f"{out}/songs"))
    assert any(n.startswith("year=") for n in os.listdir(f"{out}/songplays"))
    with pytest.raises(Exception):
        jobs.build_music_lake(spark, root, out)


def test_backfill_leaves_other_days_untouched(spark, scratch_dir):
    root = data_dir("odd")
    table = f"{scratch_dir}/by_day"
    log, songs = read_raw(spark, root, "listen_log"), read_raw(spark, root, "song_files")
    loads.backfill_fact_day(log, songs, dt.date(2026, 3, 11), table)
    other = sorted(read_current_partitions(spark, table, "play_date").collect())
    loads.backfill_fact_day(log, songs, dt.date(2026, 3, 10), table)
    first = sorted(read_current_partitions(spark, table, "play_date").where("play_date = '2026-03-10'").collect())
    loads.backfill_fact_day(log, songs, dt.date(2026, 3, 10), table)
    stored = read_current_partitions(spark, table, "play_date")
    assert sorted(stored.where("play_date = '2026-03-11'").collect()) == other
    assert sorted(stored.where("play_date = '2026-03-10'").collect()) == first and first


def test_merge_is_order_free(spark):
    root = data_dir("odd")
    log = read_raw(spark, root, "listen_log")
    files = [x[0] for x in log.select("file_path").distinct().orderBy(F.desc("file_path")).collect()]
    state = spark.createDataFrame([], loads.USER_STATE_SCHEMA)
    for f in files[:5] + files[:2]:  # reversed order, with two files replayed
        state = loads.merge_user_state(state, m.user_versions(log.where(F.col("file_path") == f))).drop("bucket").cache()
    whole = m.user_versions(log.where(F.col("file_path").isin(files[:5]))).select(*state.columns)
    assert sorted(state.collect()) == sorted(whole.collect())


def test_approximate_reports_are_within_bounds(spark):
    root = data_dir("sf0.01")
    con = duck(root)
    reach = {x.song_id: x for x in jobs.approx_song_reach(spark, root).collect()}
    exact = con.execute(
        f"""WITH p AS (SELECT DISTINCT * FROM listen_log WHERE page = 'NextSong'),
        idx AS ({r._INDEX})
        SELECT idx.m.s, count(DISTINCT nullif(userId, '')), count(*) FROM p JOIN idx
        ON p.song = idx.title AND p.artist = idx.artist_name AND p.length = idx.duration GROUP BY 1
        HAVING count(DISTINCT nullif(userId, '')) > 0"""
    ).fetchall()
    assert len(reach) == len(exact)
    for song, listeners, plays in exact:
        assert abs(reach[song].listeners - listeners) <= 0.05 * listeners
        assert reach[song].plays == plays
    daily = {x.day: x for x in jobs.approx_daily_listeners(spark, root).collect()}
    exact = con.execute(
        """WITH p AS (SELECT DISTINCT * FROM listen_log)
        SELECT CAST(make_timestamp(ts * 1000) AS DATE), count(DISTINCT nullif(userId, '')),
               count(*) FILTER (WHERE page = 'NextSong') FROM p GROUP BY 1"""
    ).fetchall()
    assert len(daily) == len(exact)
    for day, listeners, plays in exact:
        assert abs(daily[day].active_listeners - listeners) <= 0.02 * listeners
        assert daily[day].plays == plays
    top = jobs.approx_top_songs(spark, root).orderBy("rank").collect()
    counts = con.execute(
        f"""WITH p AS (SELECT DISTINCT * FROM listen_log WHERE page = 'NextSong'), idx AS ({r._INDEX})
        SELECT idx.m.s, count(*) FROM p JOIN idx ON p.song = idx.title AND p.artist = idx.artist_name
        AND p.length = idx.duration GROUP BY 1 ORDER BY 2 DESC"""
    ).fetchall()
    n = sum(c for _, c in counts)
    kth = counts[min(20, len(counts)) - 1][1]
    exact_of = dict(counts)
    assert [x.rank for x in top] == list(range(1, min(20, len(counts)) + 1))
    for x in top:
        assert abs(x.plays - exact_of[x.song_id]) <= 0.001 * n
        assert exact_of[x.song_id] >= kth - 0.002 * n
    listed = {x.song_id for x in top}
    for song, c in counts:
        if c > kth + 0.002 * n:
            assert song in listed


def test_approx_price_quantiles_rank_error(spark):
    from starloom.jobs import travel

    root = data_dir("odd")
    con = duck(root)
    got = travel.approx_price_quantiles(spark, root).collect()
    prices = con.execute(
        """WITH l AS (SELECT lower(trim(nullif(city, 'NA'))) AS city, nullif(room_type, 'NA') AS room_type,
                  TRY_CAST(regexp_replace(nullif(price, 'NA'), '[$,]', '', 'g') AS DECIMAL(12,2)) AS price
           FROM listing_raw QUALIFY row_number() OVER (PARTITION BY id ORDER BY scrape_id DESC) = 1)
        SELECT city, room_type, list(CAST(price AS DOUBLE) ORDER BY price) FROM l
        WHERE city IS NOT NULL AND price IS NOT NULL GROUP BY ALL"""
    ).fetchall()
    by_key = {(c, rt): v for c, rt, v in prices}
    assert len(got) == len(by_key)
    for row in got:
        values = by_key[(row.city, row.room_type)]
        n = len(values)
        assert row.n_priced == n
        for q, est in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75)):
            ranks = [i for i, v in enumerate(values) if v == est]
            assert ranks and min(abs(i - q * n) for i in ranks) <= 0.01 * n + 1


def test_scheduled_runs_append_the_fact_and_hide_failed_runs(spark, scratch_dir):
    root = data_dir("odd")
    out = f"{scratch_dir}/scheduled"
    log, songs = read_raw(spark, root, "listen_log"), read_raw(spark, root, "song_files")
    day1 = log.where(F.col("file_path") == "log_data/2026/03/2026-03-10-events.json")
    day2 = log.where(F.col("file_path") == "log_data/2026/03/2026-03-11-events.json")
    keyed = songs.where("song_id IS NOT NULL AND artist_id IS NOT NULL")
    first = loads.scheduled_load(spark, day1, keyed, out, "r1", "append")
    assert first["published"]
    second = loads.scheduled_load(spark, day2, keyed, out, "r2", "append")
    assert second["published"]
    # Running r2 again supersedes its first attempt instead of adding to it.
    assert loads.scheduled_load(spark, day2, keyed, out, "r2", "append")["published"]
    fact = loads.published_fact(spark, out)
    both = m.songplays_staged(day1, keyed).unionByName(m.songplays_staged(day2, keyed))
    assert sorted(fact.collect()) == sorted(both.collect())
    users = spark.read.parquet(f"{current_version(spark, out)}/users")
    assert users.count() >= m.users_distinct(day1.unionByName(day2), logged_in=False).count()
    # A run whose catalogue lacks keys fails the gate and stays invisible.
    failed = loads.scheduled_load(spark, day2, songs, out, "r3", "replace")
    assert not failed["published"]
    assert sorted(loads.published_fact(spark, out).collect()) == sorted(both.collect())
