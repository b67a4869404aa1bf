import datetime as dt

from pyspark.sql import functions as F

from starloom.functions.geo import haversine_m
from starloom.functions.keys import session_second_key, utc_second_text
from starloom.functions.text import parse_iso_date, parse_money, parse_percent, user_id_of
from starloom.functions.time import calendar_parts, from_epoch_ms, from_epoch_ms_truncated, weekday_of


def test_calendar_parts_of_known_instants(spark):
    rows = [
        (1541106106796,),  # 2018-11-01 21:01:46.796 UTC, a Thursday
        (1546214400000,),  # 2018-12-31 00:00 UTC: ISO week 1, calendar year 2018
        (1772928000000,),  # 2026-03-08 00:00 UTC, a Sunday
        (-1,),             # 1969-12-31 23:59:59.999 UTC, a Wednesday
    ]
    df = spark.createDataFrame(rows, "ts BIGINT").select(
        "ts", from_epoch_ms("ts").alias("t"), *[v.alias(k) for k, v in calendar_parts(F.col("ts")).items()],
        weekday_of("ts", "sunday0").alias("wd_sun"), weekday_of("ts", "name").alias("wd_name"),
        from_epoch_ms_truncated("ts").alias("t_sec"), utc_second_text("ts").alias("text"),
    )
    got = {r.ts: r for r in df.collect()}
    a = got[1541106106796]
    assert a.t == dt.datetime(2018, 11, 1, 21, 1, 46, 796000)
    assert (a.hour, a.day, a.week, a.month, a.year, a.weekday, a.wd_sun, a.wd_name) == (21, 1, 44, 11, 2018, 3, 4, "Thursday")
    assert a.t_sec == dt.datetime(2018, 11, 1, 21, 1, 46) and a.text == "2018-11-01 21:01:46"
    b = got[1546214400000]
    assert (b.week, b.year, b.weekday) == (1, 2018, 0)
    c = got[1772928000000]
    assert (c.weekday, c.wd_sun, c.wd_name) == (6, 0, "Sunday")
    d = got[-1]
    assert (d.year, d.month, d.day, d.hour, d.weekday) == (1969, 12, 31, 23, 2)
    assert d.t_sec == dt.datetime(1969, 12, 31, 23, 59, 59)


def test_session_second_key_matches_the_published_hash(spark):
    df = spark.createDataFrame([(139, 1541106106796), (None, 1541106106796)], "sid BIGINT, ts BIGINT")
    keys = [r.k for r in df.select(session_second_key("sid", "ts").alias("k")).collect()]
    assert keys == ["e30eb65b5ce5534fed9764a7996916ec", None]


def test_text_parsers(spark):
    rows = [("$1,250.00", "95%", "2024-02-29", "12"), ("NA", "N/A", "2023-02-29", ""), (None, " 7.5% ", "12/05/2018", "x")]
    df = spark.createDataFrame(rows, "price STRING, rate STRING, d STRING, uid STRING").select(
        parse_money("price").alias("p"), parse_percent("rate").alias("r"), parse_iso_date("d").alias("d"),
        user_id_of("uid").alias("u"),
    )
    out = df.collect()
    assert float(out[0].p) == 1250.0 and out[0].r == 95.0 and out[0].d == dt.date(2024, 2, 29) and out[0].u == 12
    assert out[1].p is None and out[1].r is None and out[1].d is None and out[1].u is None
    assert out[2].p is None and out[2].r == 7.5 and out[2].d is None and out[2].u is None


def test_haversine_known_distances(spark):
    rows = [(0.0, 0.0, 0.0, 1.0), (51.5, -0.1, 48.85, 2.35), (10.0, 179.9, 10.0, -179.9)]
    df = spark.createDataFrame(rows, "a DOUBLE, b DOUBLE, c DOUBLE, d DOUBLE")
    d = [r[0] for r in df.select(haversine_m("a", "b", "c", "d")).collect()]
    assert abs(d[0] - 111195.08) < 1
    assert 340_000 < d[1] < 345_000
    assert abs(d[2] - 21_900) < 100  # across the antimeridian
