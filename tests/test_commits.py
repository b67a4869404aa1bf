"""Stores whose tables change together: stops, replays and touched buckets.  All rows are made up."""

import glob
import threading
import uuid

import pytest
from pyspark.sql import functions as F

from starloom.config import shared_dir
from starloom.operators.quality import QualityGateError
from starloom.plans import music as m
from starloom.plans import music_loads as loads
from starloom.sources.commits import Buckets, append_version, current_buckets
from starloom.streaming import music as streaming

LOG = (
    "artist STRING, auth STRING, firstName STRING, gender STRING, itemInSession INT, lastName STRING, length DOUBLE, level STRING, "
    "location STRING, method STRING, page STRING, registration DOUBLE, sessionId BIGINT, song STRING, status INT, ts BIGINT, "
    "userAgent STRING, userId STRING, file_path STRING"
)


def play(session, item, user="3", level="free", ts=1_772_500_000_000):
    return ("A", "Logged In", "Ann", "F", item, "Lee", 1.5, level, "T", "PUT", "NextSong", 1.0, session, "S", 200, ts + (item or 0), "x", user, "f")


@pytest.fixture
def out(spark):
    return f"{shared_dir(spark)}/commits-{uuid.uuid4().hex}"


def contents(spark, out):
    tables = streaming.stored_plays(spark, out), streaming.stored_instants(spark, out), streaming.rejected_plays(spark, out)
    return [sorted(map(repr, t.collect())) for t in (*tables, loads.stored_users(spark, out))]


def test_a_stop_after_any_write_and_a_replay_leave_what_one_run_does(spark, out, monkeypatch):
    early = spark.createDataFrame([play(1, i) for i in range(5)] + [play(1, None), play(1, 2), play(None, 1, user="")], LOG)
    late = spark.createDataFrame([play(1, 4), play(2, 0, "4"), play(2, 9, level="paid"), play(1, None)], LOG)
    whole = f"{out}-whole"
    streaming.load_star_batch(early.union(late), whole, Buckets(4))
    users = streaming.load_star_batch(early, out, Buckets(4))
    before = contents(spark, out)
    assert [len(t) for t in before] == [5, 5, 2, 1]
    writers = [(streaming, "append_version", 1), (streaming, "append_version", 2), (loads, "write_buckets", 1), (streaming, "commit", 0)]
    for module, name, allowed in writers:
        with monkeypatch.context() as patch:
            write, calls = getattr(module, name), []

            def stop(*args, **options):
                calls.append(1)
                if len(calls) > allowed:
                    raise OSError("stopped")
                write(*args, **options)
                if name == "write_buckets":
                    raise OSError("stopped")

            patch.setattr(module, name, stop)
            with pytest.raises(OSError):
                streaming.load_star_batch(late, out, users)
        assert contents(spark, out) == before
    users = streaming.load_star_batch(late, out, users)
    assert contents(spark, out) == contents(spark, whole)
    streaming.load_star_batch(late, out, users)
    streaming.load_star_batch(early, out, current_buckets(spark, out, "users", 99))
    assert contents(spark, out) == contents(spark, whole)
    assert [r.level for r in loads.stored_users(spark, out).orderBy("user_id").collect()] == ["paid", "free"]


def test_the_tables_of_a_batch_are_written_at_the_same_time(spark, out, monkeypatch):
    all_writes = threading.Barrier(3, timeout=60)  # plays, instants and users

    def meeting(write):
        def run(*args):
            all_writes.wait()
            write(*args)
        return run

    monkeypatch.setattr(streaming, "append_version", meeting(streaming.append_version))
    monkeypatch.setattr(loads, "write_buckets", meeting(loads.write_buckets))
    streaming.load_star_batch(spark.createDataFrame([play(1, 1), play(2, 1, "4")], LOG), out, Buckets(4))
    assert [len(t) for t in contents(spark, out)] == [2, 1, 0, 2]


def test_a_failed_check_leaves_the_tables_as_they_were(spark, out, monkeypatch):
    users = streaming.load_star_batch(spark.createDataFrame([play(1, 1)], LOG), out, Buckets(4))
    before = contents(spark, out)
    twice = lambda df, *rest: append_version(df.union(df), *rest)
    monkeypatch.setattr(streaming, "append_version", twice)
    with pytest.raises(QualityGateError):
        streaming.load_star_batch(spark.createDataFrame([play(1, 2)], LOG), out, users)
    assert contents(spark, out) == before


def test_a_merge_writes_only_the_buckets_it_touches(spark, out):
    everyone = m.user_versions(spark.createDataFrame([play(i, 1, str(i)) for i in range(200)], LOG))
    users = loads.merge_users(spark, out, everyone, Buckets(8), range(8))
    assert len(glob.glob(f"{out}/users/version=*/bucket=*")) == 8
    change = m.user_versions(spark.createDataFrame([play(500, 1, "7", "paid", 1_772_600_000_000)], LOG))
    touched = [r[0] for r in change.select(users.of("user_id")).collect()]
    after = loads.merge_users(spark, out, change, users, touched)
    assert len(glob.glob(f"{out}/users/version=*/bucket=*")) == 9
    assert after == current_buckets(spark, out, "users", 99) and after.count == 8
    stored = loads.stored_users(spark, out)
    assert stored.count() == 200 and [r.user_id for r in stored.where(F.col("level") == "paid").collect()] == [7]
