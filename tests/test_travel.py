import pytest

from oracle import assert_same, data_dir, duck
from starloom.jobs import travel as jobs
from starloom.plans import listing_features, scrapes
from starloom.plans import travel as t
from starloom.plans import travel_reports as r

CASES = [
    (jobs.stage_listings, t.STAGE_LISTINGS_SQL),
    (jobs.stage_reviews, t.STAGE_REVIEWS_SQL),
    (jobs.stage_places, t.STAGE_PLACES_SQL),
    (jobs.cities_dimension, t.CITIES_SQL),
    (jobs.listings_table, t.LISTINGS_TABLE_SQL),
    (jobs.hosts_table, t.HOSTS_TABLE_SQL),
    (jobs.reviews_table, t.REVIEWS_TABLE_SQL),
    (jobs.restaurants_table, t.RESTAURANTS_TABLE_SQL),
    (jobs.attractions_table, t.ATTRACTIONS_TABLE_SQL),
    (jobs.places_within, r.PLACES_WITHIN_SQL),
    (jobs.nearest_places, r.NEAREST_PLACES_SQL),
    (jobs.listing_place_counts, r.LISTING_PLACE_COUNTS_SQL),
    (jobs.top_neighbourhoods, r.TOP_NEIGHBOURHOODS_SQL),
    (jobs.best_listings, r.BEST_LISTINGS_SQL),
    (jobs.best_vs_average, r.BEST_VS_AVERAGE_SQL),
    (jobs.city_segments, r.CITY_SEGMENTS_SQL),
    (jobs.text_sentiment, r.TEXT_SENTIMENT_SQL),
    (jobs.listings_vs_attractions, r.LISTINGS_VS_ATTRACTIONS_SQL),
    (jobs.review_activity, r.REVIEW_ACTIVITY_SQL),
    (jobs.host_portfolio, r.HOST_PORTFOLIO_SQL),
    (jobs.host_response_trend, r.HOST_RESPONSE_TREND_SQL),
    (jobs.host_superhost_changes, scrapes.HOST_SUPERHOST_CHANGES_SQL),
    (jobs.merge_listing_scrapes, scrapes.MERGE_LISTING_SCRAPES_SQL),
    (jobs.build_listing_features, listing_features.LISTING_FEATURES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_travel_matches_reference_sql(spark, folder, job, sql):
    root = data_dir(folder)
    assert_same(job(spark, root), duck(root), sql)


def test_constraints_and_warehouse_build(spark, scratch_dir):
    root = data_dir("odd")
    con = duck(root)
    assert_same(jobs.check_travel_constraints(spark, root), con, t.CHECK_TRAVEL_CONSTRAINTS_SQL)
    out = f"{scratch_dir}/travel"
    assert_same(jobs.build_travel_warehouse(spark, root, out), con, t.BUILD_TRAVEL_WAREHOUSE_SQL)
    assert spark.read.parquet(f"{out}/_constraints").count() > 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_suggestions_match_brute_force(spark, folder):
    root = data_dir(folder)
    assert_same(jobs.suggest_listings(spark, root), duck(root), r.SUGGEST_LISTINGS_SQL)


def test_range_cover_tiles_the_range(spark):
    from pyspark.sql import functions as F

    from starloom.operators.ranges import cover

    cases = [(0, 0), (3, 17), (5, 5), (8, 15), (1, 1000), (1023, 1024), (7, 6)]
    df = spark.createDataFrame(cases, "lo long, hi long").select("lo", "hi", cover(F.col("lo"), F.col("hi"), 12).alias("c"))
    for row in df.collect():
        covered = []
        for node in row.c:
            covered += list(range(node.node << node.level, (node.node + 1) << node.level))
        assert sorted(covered) == list(range(row.lo, row.hi + 1))
        assert len(row.c) <= 2 * 13


def test_grid_join_finds_pairs_across_edges_poles_and_the_antimeridian(spark):
    import math
    import random

    from starloom.functions.geo import EARTH_RADIUS_M
    from starloom.operators.proximity import within_distance

    rng = random.Random(5)
    # Made-up points clustered near cell edges, the antimeridian and both poles.
    centres = [(i, rng.uniform(-90, 90), rng.uniform(-180, 180)) for i in range(60)]
    centres += [(100 + i, 89.99 - rng.random() * 0.02, rng.uniform(-180, 180)) for i in range(20)]
    centres += [(200 + i, rng.uniform(-5, 5), 179.999 - rng.random() * 0.004) for i in range(20)]
    points = [(f"p{i}", c[1] + rng.uniform(-0.01, 0.01), ((c[2] + rng.uniform(-0.01, 0.01) + 180) % 360) - 180)
              for i, c in enumerate(centres * 3)]
    points += [(f"q{i}", -89.995, rng.uniform(-180, 180)) for i in range(10)]
    metres = 900.0
    cdf = spark.createDataFrame(centres, "cid INT, lat DOUBLE, lon DOUBLE")
    pdf = spark.createDataFrame(points, "pid STRING, p_lat DOUBLE, p_lon DOUBLE")
    got = {(r.cid, r.pid) for r in within_distance(cdf, pdf, metres).collect()}

    def dist(a, b, c, d):
        p1, p2 = math.radians(a), math.radians(c)
        h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(d - b) / 2) ** 2
        return 2 * EARTH_RADIUS_M * math.asin(math.sqrt(min(1.0, h)))

    want = {(c[0], p[0]) for c in centres for p in points if dist(c[1], c[2], p[1], p[2]) <= metres}
    assert got == want and len(want) > 100


def test_nearby_counts_match_brute_force_per_city_radii(spark):
    import math

    from starloom.functions.geo import EARTH_RADIUS_M

    # Made-up listings and places: points spread a few kilometres around two centres.
    listings = [(i, "paris" if i % 3 else "lyon", 48.85 + (i % 7) * 0.004, 2.35 + (i % 5) * 0.006) for i in range(1, 31)]
    places = [(f"p{j}", 48.85 + (j % 11) * 0.003, 2.35 + (j % 13) * 0.004) for j in range(40)]
    # Radii of different sizes per city, a repeated pair, zero, and a city without listings.
    wanted = [("paris", 0), ("paris", 256), ("paris", 300), ("paris", 1024), ("lyon", 1024), ("lyon", 5000),
              ("nice", 700), ("paris", 256)]
    lst = spark.createDataFrame(listings, "listing_id INT, city STRING, lat DOUBLE, lon DOUBLE")
    pl = spark.createDataFrame(places, "place_id STRING, p_lat DOUBLE, p_lon DOUBLE")
    wt = spark.createDataFrame(wanted, "city STRING, radius_m INT")
    got = {(row.listing_id, row.radius_m): row.nearby_places for row in r.nearby_counts(lst, pl, wt).collect()}

    def dist(a, b, c, d):
        p1, p2, dl = math.radians(a), math.radians(c), math.radians(d - b)
        h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
        return 2 * EARTH_RADIUS_M * math.asin(min(1.0, math.sqrt(h)))

    expected = {}
    for lid, city, la, lo in listings:
        for rad in {w[1] for w in wanted if w[0] == city}:
            expected[(lid, rad)] = sum(dist(la, lo, pa, po) <= rad for _, pa, po in places)
    assert got == expected
