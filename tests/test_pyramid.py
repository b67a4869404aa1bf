"""Cell counts against measuring every pair, over made-up points: dense, repeated, at the poles and across the date line."""

import random

import pytest
from pyspark.sql import functions as F

from starloom.functions.geo import haversine_m
from starloom.operators import pyramid


@pytest.fixture(scope="module")
def spots(spark):
    draw = random.Random(11)
    around = lambda lat, lon, spread, n: [(min(90.0, lat + draw.gauss(0, spread)), lon + draw.gauss(0, spread)) for _ in range(n)]
    places = around(48.85, 2.35, 0.02, 700) + around(89.9, 10.0, 0.03, 40) + around(0.0, 179.99, 0.005, 40) + around(0.0, -179.99, 0.005, 40)
    places += [(48.85, 2.35)] * 200 + [(None, 1.0), (-90.0, 0.0), (90.0, 50.0), (0.0, 180.0), (0.0, -180.0)]
    points = spark.createDataFrame([(i, *p, i % 3) for i, p in enumerate(places)], "pid INT, p_lat DOUBLE, p_lon DOUBLE, w LONG")
    centres = around(48.85, 2.35, 0.03, 60) + around(89.95, -100.0, 0.02, 10) + [(0.0, 180.0), (-90.0, 7.0), (48.85, 2.35), (10.0, 60.0), (None, 2.0)]
    return centres, points


def test_counts_equal_measuring_every_pair(spark, spots):
    centres, points = spots
    radii = [0, 30, 400, 2_500, 9_000, 3_000_000, 21_000_000]
    rows = [(i, lat, lon, r) for i, (lat, lon) in enumerate(centres) for r in radii]
    df = spark.createDataFrame([*rows, (0, 48.85, 2.35, None), (0, 48.85, 2.35, -5)], "cid INT, lat DOUBLE, lon DOUBLE, r INT")
    every = df.dropna().crossJoin(points.dropna()).where(haversine_m("lat", "lon", "p_lat", "p_lon") <= F.col("r"))
    want = {tuple(x) for x in every.groupBy("cid", "r").agg(F.count(F.lit(1)), F.sum("w")).collect()}
    got = pyramid.count_within(df, points.withColumn("one", F.lit(1)), ["cid", "r"], "r", ["one", "w"])
    found = {tuple(x) for x in got.collect()}
    assert not found ^ want, sorted(found ^ want)[:12]
    assert len(want) > 300


@pytest.mark.parametrize(("k", "metres"), [(1, None), (3, 1500.0)])
def test_nearest_equal_measuring_every_pair(spark, spots, k, metres):
    centres, points = spots
    df = spark.createDataFrame([(i, *c) for i, c in enumerate(centres)], "cid INT, lat DOUBLE, lon DOUBLE")
    every = df.dropna().crossJoin(points.dropna()).withColumn("d", haversine_m("lat", "lon", "p_lat", "p_lon"))
    ranked = {}
    for row in every.where(F.col("d") <= (metres or 1e9)).orderBy("d", "pid").collect():
        ranked.setdefault((row["cid"], row["w"]), []).append(row["pid"])
    want = {(*key, i + 1, pid) for key, pids in ranked.items() for i, pid in enumerate(pids[:k])}
    got = pyramid.nearest(df, points, "cid", "pid", k, metres, by=["w"]).select("cid", "w", "rank", "pid")
    assert {tuple(x) for x in got.collect()} == want and len(want) > 50


def test_a_search_broadcasts_nothing(spark, spots, capsys):
    centres, points = spots
    df = spark.createDataFrame([(i, *c) for i, c in enumerate(centres)], "cid INT, lat DOUBLE, lon DOUBLE")
    pyramid.nearest(df, points, "cid", "pid").explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_a_search_in_a_dense_city_keeps_few_cells(spark, monkeypatch):
    draw, kept, store = random.Random(3), [], pyramid.store
    around = lambda n: [(i, 48.85 + draw.uniform(-0.02, 0.02), 2.35 + draw.uniform(-0.02, 0.02)) for i in range(n)]

    def counted(df, name):
        stored = store(df, name)
        kept.append(stored.count() if name == "cells-near" else 0)
        return stored

    monkeypatch.setattr(pyramid, "store", counted)
    points = spark.createDataFrame(around(6000), "pid INT, p_lat DOUBLE, p_lon DOUBLE")
    found = pyramid.nearest(spark.createDataFrame(around(100), "cid INT, lat DOUBLE, lon DOUBLE"), points, "cid", "pid", 1, 1500.0)
    assert found.count() == 100
    assert sum(kept) < 25 * 100
