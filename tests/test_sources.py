"""Round trips: landed tables written out in their raw delivery formats and read back."""

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from oracle import data_dir
from starloom.sources import files
from starloom.sources.tables import read_raw

ROOT = data_dir("odd")


def _same(a, b):
    assert sorted(map(tuple, a.collect()), key=repr) == sorted(map(tuple, b.collect()), key=repr)


def test_song_files_round_trip_keeps_lineage(spark):
    out = tempfile.mkdtemp(prefix="songs-")
    songs = read_raw(spark, ROOT, "song_files").dropDuplicates(["file_path"]).limit(40)
    for row in songs.collect():
        target = os.path.join(out, row.file_path)
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "w", encoding="utf-8") as fh:
            json.dump({k: v for k, v in row.asDict().items() if k != "file_path"}, fh)
    back = files.read_song_files(spark, out)
    _same(back, songs)


def test_log_files_round_trip(spark):
    out = tempfile.mkdtemp(prefix="logs-")
    log = read_raw(spark, ROOT, "listen_log")
    log.drop("file_path").write.json(f"{out}/log_data")
    back = files.read_log_files(spark, out).drop("file_path")
    _same(back, log.drop("file_path"))
    assert files.read_log_files(spark, out).where(~F.col("file_path").startswith("log_data/")).isEmpty()


def test_event_csv_round_trip_keeps_text(spark):
    out = tempfile.mkdtemp(prefix="events-")
    events = read_raw(spark, ROOT, "event_csv")
    events.drop("file_name").write.options(header="true", quote='"', escape='"', quoteAll="true",
                                          ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false").csv(f"{out}/event_data")
    back = files.read_event_csv_files(spark, out)
    _same(back.drop("file_name"), events.drop("file_name"))


@pytest.mark.parametrize("table,reader", [("listing_raw", files.read_listings_csv), ("review_raw", files.read_reviews_csv)])
def test_exports_round_trip_with_multiline_text(spark, table, reader):
    out = tempfile.mkdtemp(prefix="export-")
    df = read_raw(spark, ROOT, table)
    df.write.options(header="true", quote='"', escape='"', ignoreLeadingWhiteSpace="false",
                     ignoreTrailingWhiteSpace="false").csv(f"{out}/csv")
    good, bad = reader(spark, f"{out}/csv")
    assert bad.isEmpty()
    # CSV cannot tell an empty text from a missing one; compare with empties as nulls.
    norm = df.select([F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c) if t == "string" else F.col(c)
                      for c, t in df.dtypes])
    _same(good, norm)


def test_export_rows_with_bad_numbers_are_set_aside(spark):
    out = tempfile.mkdtemp(prefix="bad-")
    # A made-up reviews file with one well-formed row and one whose id is not a number.
    with open(f"{out}/reviews.csv", "w", encoding="utf-8") as fh:
        fh.write('listing_id,id,date,reviewer_id,reviewer_name,comments\n')
        fh.write('1,10,2026-03-02,5,Ann,"fine\nstay"\n')
        fh.write('1,x9,2026-03-02,5,Bo,ok\n')
    good, bad = files.read_reviews_csv(spark, out)
    assert [r.comments for r in good.collect()] == ["fine\nstay"]
    assert bad.count() == 1


def test_places_and_recipes_round_trip(spark):
    out = tempfile.mkdtemp(prefix="places-")
    places = read_raw(spark, ROOT, "restaurant_raw")
    places.write.json(f"{out}/json")
    _same(files.read_places(spark, f"{out}/json"), places)
    places.write.options(sep=";", header="false", compression="gzip", quote="\u0000",
                         ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false").csv(f"{out}/gz")
    back = files.read_places(spark, f"{out}/gz", "delimited")
    norm = places.select([F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c) if t == "string" else F.col(c)
                          for c, t in places.dtypes])
    _same(back, norm)
    recipes = read_raw(spark, ROOT, "recipe_responses")
    recipes.write.json(f"{out}/recipes")
    _same(files.read_recipe_responses(spark, f"{out}/recipes"), recipes)


def test_reading_one_period_opens_only_that_file(spark):
    import datetime as dt

    out = tempfile.mkdtemp(prefix="period-")
    log = read_raw(spark, ROOT, "listen_log")
    for path in ("log_data/2026/03/2026-03-10-events.json", "log_data/2026/03/2026-03-11-events.json"):
        target = os.path.join(out, path)
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "w", encoding="utf-8") as fh:
            for row in log.where(F.col("file_path") == path).drop("file_path").collect():
                fh.write(json.dumps(row.asDict()) + "\n")
    got = files.read_log_period(spark, out, dt.date(2026, 3, 10))
    want = log.where(F.col("file_path") == "log_data/2026/03/2026-03-10-events.json")
    _same(got, want)


def test_keyed_table_splits_a_hot_key_over_files_and_keeps_every_row(spark, scratch_dir):
    from pyspark.sql import functions as F

    from starloom.sources.sinks import write_keyed_table

    rows = [("hot", i, f"v{i}") for i in range(900)] + [(f"k{i}", i, None) for i in range(100)]
    df = spark.createDataFrame(rows, "key STRING, item INT, val STRING")
    # With so few rows adaptive execution would merge all ranges into one file;
    # keep the ranges apart so the split is visible.
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        path = write_keyed_table(df, f"{scratch_dir}/keyed_hot", ["key"], ["item"])
    finally:
        spark.conf.set(key, before)
    back = spark.read.parquet(path)
    assert sorted(back.collect()) == sorted(df.collect())
    files = back.where(F.col("key") == "hot").select(F.input_file_name()).distinct().count()
    assert files > 1
