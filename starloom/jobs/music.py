"""Music jobs over a landing folder holding ``song_files`` and ``listen_log``."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.config import new_run_dir
from starloom.operators.quality import QualityGateError
from starloom.plans import audience as a
from starloom.plans import load_plan
from starloom.plans import music as m
from starloom.plans import music_loads as loads
from starloom.plans import music_reports as r
from starloom.plans.load_plan import MUSIC_PLAN, Check, Load
from starloom.sources.commits import current_buckets
from starloom.sources.sinks import read_current_partitions, write_partition_version, write_table
from starloom.sources.tables import read_raw


def _log(spark: SparkSession, root: str) -> DataFrame:
    return read_raw(spark, root, "listen_log")


def _songs(spark: SparkSession, root: str) -> DataFrame:
    return read_raw(spark, root, "song_files")


def plays_by_user_weekday(spark: SparkSession, root: str) -> DataFrame:
    """Plays per listener and weekday: the flagship report."""
    return r.plays_by_user_weekday(_log(spark, root))


def user_activity(spark: SparkSession, root: str, user_id: int = 1) -> DataFrame:
    return r.user_activity(_log(spark, root), user_id)


def matched_plays(spark: SparkSession, root: str) -> DataFrame:
    return r.matched_plays(_log(spark, root), _songs(spark, root))


def daily_plays(spark: SparkSession, root: str) -> DataFrame:
    return r.daily_plays(_log(spark, root))


def distinct_songs(
    spark: SparkSession,
    root: str,
    start: dt.datetime = dt.datetime(2026, 3, 9, tzinfo=dt.timezone.utc),
    end: dt.datetime = dt.datetime(2026, 3, 16, tzinfo=dt.timezone.utc),
) -> DataFrame:
    return r.distinct_songs(_log(spark, root), _songs(spark, root), start, end)


def audience_profile(spark: SparkSession, root: str) -> DataFrame:
    return r.audience_profile(_log(spark, root), _songs(spark, root))


def profile_affinity(spark: SparkSession, root: str, k: int = 5, min_plays: int = 20) -> DataFrame:
    return r.profile_affinity(_log(spark, root), _songs(spark, root), k, min_plays)


def listening_times(spark: SparkSession, root: str) -> DataFrame:
    return r.listening_times(_log(spark, root))


def approx_song_reach(spark: SparkSession, root: str) -> DataFrame:
    return r.approx_song_reach(_log(spark, root), _songs(spark, root))


def approx_daily_listeners(spark: SparkSession, root: str) -> DataFrame:
    return r.approx_daily_listeners(_log(spark, root))


def approx_top_songs(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    return r.approx_top_songs(_log(spark, root), _songs(spark, root), k)


def songs_dimension(spark: SparkSession, root: str) -> DataFrame:
    return m.songs_dimension(_songs(spark, root))


def artists_dimension(spark: SparkSession, root: str) -> DataFrame:
    return m.artists_dimension(_songs(spark, root))


def users_current(spark: SparkSession, root: str) -> DataFrame:
    return m.users_current(_log(spark, root))


def users_distinct(spark: SparkSession, root: str) -> DataFrame:
    return m.users_distinct(_log(spark, root))


def time_dimension(spark: SparkSession, root: str) -> DataFrame:
    return m.time_dimension(_log(spark, root))


def songplays_lookup(spark: SparkSession, root: str) -> DataFrame:
    return m.songplays_lookup(_log(spark, root), _songs(spark, root))


def songplays_staged(spark: SparkSession, root: str) -> DataFrame:
    return m.songplays_staged(_log(spark, root), _songs(spark, root))


def songplays_matched(spark: SparkSession, root: str) -> DataFrame:
    return m.songplays_matched(_log(spark, root), _songs(spark, root))


def stage_listen_log(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Typed log rows; rows with an invalid listener id go to ``<out>/quarantine``."""
    out = out or new_run_dir(spark, "listen_log_staging")
    valid, rejected = m.stage_listen_log(_log(spark, root))
    write_table(rejected, f"{out}/quarantine")
    return valid.drop("ts")


def stage_song_files(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """All song rows flagged ``valid``; rows lacking a song or artist id also go to
    ``<out>/quarantine``."""
    out = out or new_run_dir(spark, "song_files_staging")
    flagged, invalid = m.stage_song_files(_songs(spark, root))
    write_table(invalid, f"{out}/quarantine")
    return flagged


# ---------------------------------------------------------------- loads


def build_music_star(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Build, check and publish the five-table star; return the published fact."""
    out = out or new_run_dir(spark, "music_star")
    result = loads.build_checked_star(spark, _log(spark, root), _songs(spark, root), out)
    if not result["published"]:
        failed = [r.asDict() for r in result["report"].where("NOT passed").collect()]
        raise QualityGateError(f"star not published, failed checks: {failed}")
    return loads.published_table(spark, out, "songplays")


def build_music_lake(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the partitioned lake and return its fact as stored."""
    out = out or new_run_dir(spark, "music_lake")
    loads.build_lake(_log(spark, root), _songs(spark, root), out)
    return spark.read.parquet(f"{out}/songplays")


def build_music_warehouse(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Bulk-stage and fill the warehouse star; return its fact as stored."""
    out = out or new_run_dir(spark, "music_warehouse")
    loads.build_warehouse(_log(spark, root), _songs(spark, root), out)
    return spark.read.parquet(f"{out}/songplays")


def hourly_music_load(
    spark: SparkSession,
    root: str,
    out: str | None = None,
    retry_delay_s: float = 300.0,
    run_date: dt.date | None = None,
    dimension_mode: str = "replace",
) -> DataFrame:
    """Run the scheduled load (one retry on error) and return its gate report.

    With ``run_date`` only that date's log file is staged, as a scheduled or
    backfill run does; by default every file is.  The run is published only
    when every check passes.
    """
    out = out or new_run_dir(spark, "music_hourly")

    def run() -> dict:
        log = _log(spark, root)
        if run_date is not None:
            log = log.where(F.col("file_path") == F.lit(loads.LOG_FILE_TEMPLATE.format(d=run_date)))
        run_id = run_date.isoformat() if run_date else None
        return loads.scheduled_load(spark, log, _songs(spark, root), out, run_id, dimension_mode)

    return loads.run_with_retry(run, 1, retry_delay_s)["report"]


def stage_log_period(
    spark: SparkSession, root: str, run_date: dt.date = dt.date(2026, 3, 10), out: str | None = None
) -> DataFrame:
    """Stage one run date's log file into its partition of the staging table.

    Rows that break the schema go to the same partition of ``<out>_quarantine``.
    Staging a date again replaces both.
    """
    out = out or new_run_dir(spark, "log_staging")
    staged, rejected = loads.stage_log_period(_log(spark, root), run_date)
    write_partition_version(rejected, f"{out}_quarantine", "run_date", run_date)
    write_partition_version(staged, out, "run_date", run_date)
    current = read_current_partitions(spark, out, "run_date", staged.schema)
    return current.where(F.col("run_date") == F.lit(run_date)).drop("run_date")


def backfill_play_day(
    spark: SparkSession, root: str, day: dt.date = dt.date(2026, 3, 10), out: str | None = None
) -> DataFrame:
    """Backfill one day of the scheduled fact; running it again leaves the stored day unchanged."""
    out = out or new_run_dir(spark, "songplays_by_day")
    loads.backfill_fact_day(_log(spark, root), _songs(spark, root), day, out)
    current = read_current_partitions(spark, out, "play_date")
    return current.where(F.col("play_date") == F.lit(day)).drop("play_date")


def merge_users_daily(
    spark: SparkSession, root: str, store: str | None = None, buckets: int = loads.USER_BUCKETS
) -> DataFrame:
    """Merge each delivered log file in path order into the stored users table.

    The users of every file are worked out in one pass over the log.  A merge
    then reads its file's users and rewrites only the buckets that hold them.
    A new table gets ``buckets`` hash buckets; a large one needs more.
    """
    store = store or new_run_dir(spark, "users_state")
    users = current_buckets(spark, store, "users", buckets)
    changes = m.user_versions(_log(spark, root), "file_path").repartitionByRange("file_path").persist()
    files = changes.groupBy("file_path").agg(F.collect_set(users.of("user_id")).alias("buckets")).orderBy("file_path")
    for path, touched in files.collect():  # a file and at most all bucket numbers each
        users = loads.merge_users(spark, store, changes.where(F.col("file_path") == F.lit(path)), users, touched)
    changes.unpersist()
    return loads.stored_users(spark, store)


def source_row_counts(spark: SparkSession, root: str) -> DataFrame:
    return loads.source_row_counts(_songs(spark, root), _log(spark, root), read_raw(spark, root, "event_csv"))


def check_star_constraints(spark: SparkSession, root: str) -> DataFrame:
    return loads.scheduled_constraints(_log(spark, root), _songs(spark, root))


def session_summary(spark: SparkSession, root: str) -> DataFrame:
    return r.session_summary(_log(spark, root))


def subscription_changes(spark: SparkSession, root: str) -> DataFrame:
    return r.subscription_changes(_log(spark, root))


def churn_by_month(spark: SparkSession, root: str) -> DataFrame:
    return r.churn_by_month(_log(spark, root))


def artist_reach(spark: SparkSession, root: str) -> DataFrame:
    return r.artist_reach(_log(spark, root), _songs(spark, root))


def artist_audience(spark: SparkSession, root: str) -> DataFrame:
    return a.audience(_log(spark, root), _songs(spark, root), "artist_id")


def artist_clusters(spark: SparkSession, root: str) -> DataFrame:
    return a.artist_clusters(_log(spark, root), _songs(spark, root))


def song_affinity(spark: SparkSession, root: str, k: int = 5, min_plays: int = 20) -> DataFrame:
    return a.affinity(_log(spark, root), _songs(spark, root), "song_id", k, min_plays)


def songs_played_together(spark: SparkSession, root: str, k: int = 10, min_common: int = 3) -> DataFrame:
    return a.songs_played_together(_log(spark, root), _songs(spark, root), k, min_common)


def unmatched_songs(spark: SparkSession, root: str) -> DataFrame:
    return a.unmatched_songs(_log(spark, root), _songs(spark, root))


def level_by_month(spark: SparkSession, root: str) -> DataFrame:
    return a.level_by_month(_log(spark, root))


def all_events_fact(spark: SparkSession, root: str) -> DataFrame:
    return m.all_events_fact(_log(spark, root), _songs(spark, root))


def run_load_plan(
    spark: SparkSession, root: str, steps: Sequence[Load | Check] = MUSIC_PLAN, out: str | None = None
) -> DataFrame:
    """Run a caller's loads and checks over the landed music tables; return a report row per step."""
    inputs = {"listen_log": _log(spark, root), "song_files": _songs(spark, root)}
    return load_plan.run_load_plan(spark, inputs, steps, out or new_run_dir(spark, "load_plan"))
