"""Physical plans stay JVM-side, join on keys and push filters into the scan."""

import contextlib
import io

import pytest

from oracle import data_dir
from starloom.jobs import music, query_tables, recipes, travel
from starloom.sources.catalog import register_views, reset_tables

QUERIES = [
    music.plays_by_user_weekday, music.songplays_lookup, music.songplays_staged, music.users_current,
    music.audience_profile, music.profile_affinity, music.approx_song_reach, music.time_dimension,
    query_tables.songs_search_library, travel.listings_table, travel.places_within, travel.nearest_places,
    travel.listing_place_counts, travel.suggest_listings, travel.text_sentiment, travel.city_segments,
    travel.hosts_table, recipes.recipes_by_ingredient,
]


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("job", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_no_pairs_and_no_python_in_plan(spark, job):
    plan = plan_of(job(spark, data_dir("sf0.01")))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan, f"{bad} in plan of {job.__name__}"


def test_filters_and_projection_reach_the_scan(spark):
    plan = plan_of(music.user_activity(spark, data_dir("sf0.01")))
    assert "PushedFilters: [IsNotNull(userId), IsNotNull(page), EqualTo(userId,1), EqualTo(page,NextSong)]" in plan or (
        "EqualTo(userId,1)" in plan and "EqualTo(page,NextSong)" in plan
    )
    assert "ReadSchema: struct<itemInSession:int,page:string,sessionId:bigint,ts:bigint,userId:string>" in plan


def test_catalog_tables_can_be_reset_and_viewed(spark, scratch_dir):
    reset_tables(spark, "starloom_test", {"users": "user_id BIGINT, level STRING"}, f"{scratch_dir}/catalog")
    reset_tables(spark, "starloom_test", {"users": "user_id BIGINT, level STRING"}, f"{scratch_dir}/catalog")
    assert spark.table("starloom_test.users").count() == 0
    register_views({"tiny": spark.range(3)})
    assert spark.sql("SELECT count(*) AS n FROM tiny").first().n == 3
