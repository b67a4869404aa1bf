"""Rows that unrelated faults must not remove.  All rows are made up."""

from pyspark.sql import functions as F

from starloom.plans import query_tables as q
from starloom.plans import travel_reports as reports

EVENT = "artist auth firstName gender itemInSession lastName length level location method page registration sessionId song status ts userId file_name"

def test_only_numbers_of_the_table_set_an_event_aside(spark):
    row = ("A", "Logged In", "Ann", "F", "1", "Lee", "1.5", "free", "T", "PUT", "NextSong", "1.7E+12", "7", "S", "n/a", "1.77641E+12", "3", "f")
    events = spark.createDataFrame([row], ", ".join(f"{c} STRING" for c in EVENT.split()))
    typed, rejected = q.stage_event_csv(events, q.EXTRACT_COLUMNS)
    assert (typed.count(), rejected.count()) == (1, 0)
    assert q.event_extract(typed).first().sessionId == 7
    assert q.stage_event_csv(events)[1].count() == 1


def test_listing_without_room_type_fits_a_traveller_open_to_any(spark):
    listings = spark.createDataFrame(
        [(1, "rome", None, 2, "50.00", 3, 100), (2, "rome", "Loft", 2, "60.00", 2, 100)],
        "listing_id BIGINT, city STRING, room_type STRING, accommodates INT, price STRING, nearby_places BIGINT, radius_m INT",
    ).withColumn("price", F.col("price").cast("decimal(12,2)"))
    prefs = spark.createDataFrame(
        [(1, "Rome", None, 1, None, None, 100), (2, "Rome", "Loft", 1, None, None, 100)],
        "pref_id BIGINT, city STRING, room_type STRING, guests INT, budget_min DECIMAL(12,2), budget_max DECIMAL(12,2), radius_m INT",
    )
    ranked = reports.rank_fitting(listings, prefs, "nearby_places", 5)
    assert sorted((r.pref_id, r["rank"], r.listing_id) for r in ranked.collect()) == [(1, 1, 1), (1, 2, 2), (2, 1, 2)]


def test_nodes_that_preferences_read_are_not_broadcast(spark, capsys):
    listings = spark.createDataFrame(
        [(1, "rome", "Loft", 2, 3, 100)], "listing_id BIGINT, city STRING, room_type STRING, accommodates INT, nearby_places BIGINT, radius_m INT"
    ).withColumn("price", F.lit(50).cast("decimal(12,2)"))
    prefs = spark.createDataFrame(
        [(1, "Rome", None, 1, None, None, 100)],
        "pref_id BIGINT, city STRING, room_type STRING, guests INT, budget_min DECIMAL(12,2), budget_max DECIMAL(12,2), radius_m INT",
    )
    reports.rank_fitting(listings, prefs, "nearby_places", 5).explain()
    assert "Broadcast" not in capsys.readouterr().out
