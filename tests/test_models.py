from decimal import Decimal

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from oracle import assert_same, data_dir, duck
from starloom.jobs import travel as jobs
from starloom.plans import taste
from starloom.plans import travel as t
from starloom.plans import travel_models as tm
from starloom.plans import travel_reports as r
from starloom.sources.tables import read_raw


def _staged(spark, root):
    return t.stage_listings(read_raw(spark, root, "listing_raw"))


def test_segments_assign_each_listing_to_its_nearest_centre(spark):
    root = data_dir("sf0.01")
    model, data = tm.fit_segments(_staged(spark, root), k=4, seed=3)
    centres = np.array(tm.segment_centres(model))
    rows = model.transform(data).select(vector_to_array("features").alias("x"), "segment").collect()
    assert len(rows) == data.count() > 0
    for row in rows:
        d = ((centres - np.array(row.x)) ** 2).sum(axis=1)
        assert d[row.segment] <= d.min() + 1e-9
    out = jobs.listing_segments(spark, root, k=4, seed=3)
    assert out.count() == len(rows)
    assert out.select("segment").distinct().count() == 4


def test_price_model_beats_the_mean_on_held_out_listings(spark):
    scored = jobs.listing_price_model(spark, data_dir("sf0.01"))
    q = tm.price_model_quality(scored).first()
    assert q.n_holdout > 0
    assert q.rmse_model < q.rmse_mean
    assert scored.where("flagged").count() < scored.count() * 0.2
    # Brute force: a listing is flagged when its residual is more than two sample
    # standard deviations from the mean residual of its (city, room type) segment.
    pdf = scored.select("listing_id", "city", "room_type", "residual", "flagged").toPandas()
    seg = pdf.groupby(["city", "room_type"], dropna=False)["residual"]
    dev = (pdf["residual"] - seg.transform("mean")).abs()
    expected = (dev > 2.0 * seg.transform("std")).fillna(False)
    assert (expected.to_numpy() == pdf["flagged"].to_numpy()).all()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_place_polarity_matches_brute_force(spark, folder):
    root = data_dir(folder)
    assert_same(jobs.place_review_polarity(spark, root), duck(root), tm.PLACE_REVIEW_POLARITY_SQL)


def test_recommender_ranks_fitting_listings_by_score(spark):
    root = data_dir("sf0.01")
    staged = _staged(spark, root)
    reviews = t.stage_reviews(read_raw(spark, root, "review_raw"))
    prefs = read_raw(spark, root, "traveller_prefs")
    places = r.proximity_places(t.stage_places(read_raw(spark, root, "restaurant_raw"), read_raw(spark, root, "attraction_raw")))
    lexicon = read_raw(spark, root, "word_polarity")
    scored, model = tm.recommender_scores(staged, reviews, prefs, places, lexicon)
    assert model.accuracy()["model"] > 0.6  # a guess is right half of the time
    scored = scored.cache()
    got = r.rank_fitting(scored, taste.with_kind(prefs), "score", 5, also=["wish", "party"]).toPandas()
    s = scored.toPandas()
    p = prefs.toPandas()
    expected = []
    for pref in p.itertuples():
        fit = s[(s.city == pref.city.strip().lower()) & (s.radius_m == pref.radius_m) & (s.accommodates >= pref.guests)]
        fit = fit[(fit.wish == ("any" if pref.room_type is None else "=" + pref.room_type)) & (fit.party == (1 if pref.guests <= 2 else 2 if pref.guests <= 4 else 3))]
        if pref.room_type is not None:
            fit = fit[fit.room_type == pref.room_type]
        if pref.budget_min is not None:
            fit = fit[fit.price >= pref.budget_min]
        if pref.budget_max is not None:
            fit = fit[fit.price <= pref.budget_max]
        fit = fit.sort_values(["score", "price", "listing_id"], ascending=[False, True, True]).head(5)
        expected += [(pref.pref_id, i + 1, row.listing_id) for i, row in enumerate(fit.itertuples())]
    assert sorted(expected) == sorted(zip(got.pref_id, got["rank"], got.listing_id))


def test_recommender_learns_what_kinds_of_travellers_like(spark):
    """Made-up stays: couples like even listings of a city and families odd ones, all equally popular."""
    draw = np.random.default_rng(4)
    rows = [(i, "rome", "Private room" if i < 40 else "Entire home/apt", 2 if i < 40 else 4, Decimal(80)) for i in range(80)]
    listings = spark.createDataFrame(rows, "listing_id BIGINT, city STRING, room_type STRING, accommodates INT, price DECIMAL(12,2)")
    found = []
    for reviewer in range(600):
        kind = reviewer % 2
        for _ in range(8):
            # Rooms of the size that the kind needs, a little more often; listings that it likes, nearly always.
            size, parity = 40 * int(draw.random() < (0.35, 0.65)[kind]), kind if draw.random() < 0.95 else 1 - kind
            found.append((reviewer, int(size + 2 * draw.integers(20) + parity)))
    stays = spark.createDataFrame([(*x, 0.0, 1.0) for x in set(found)], "reviewer_id BIGINT, listing_id BIGINT, sentiment DOUBLE, weight DOUBLE")
    nearby = listings.selectExpr("listing_id", "500 AS radius_m", "3L AS nearby_places")
    model = taste.fit_recommender(stays, listings, nearby)
    accuracy = model.accuracy()
    # Half of the pairs are two listings that the kind likes alike, so 0.75 would be perfect.
    assert accuracy["model"] > accuracy["popularity"] + 0.1

    prefs = spark.createDataFrame([("Rome", None, 2), ("rome ", None, 4), (None, None, 1)], "city STRING, room_type STRING, guests INT")
    scored = taste.scored_listings(model, listings, nearby, prefs).toPandas()
    liked = scored.assign(odd=scored.listing_id % 2).groupby(["party", "odd"])["score"].mean()
    assert liked[1, 0] > liked[1, 1] and liked[2, 1] > liked[2, 0]


def test_recommender_without_stays(spark):
    listings = spark.createDataFrame([(1, "rome", None, 2, Decimal(80))], "listing_id BIGINT, city STRING, room_type STRING, accommodates INT, price DECIMAL(12,2)")
    stays = spark.createDataFrame([], "reviewer_id BIGINT, listing_id BIGINT, sentiment DOUBLE, weight DOUBLE")
    nearby = listings.selectExpr("listing_id", "500 AS radius_m", "3L AS nearby_places")
    prefs = spark.createDataFrame([("rome", None, 2)], "city STRING, room_type STRING, guests INT")
    scored = taste.scored_listings(taste.fit_recommender(stays, listings, nearby), listings, nearby, prefs)
    assert [row["score"] for row in scored.collect()] == [0.0]


def test_tastes_of_kinds_broadcast_no_stays_or_listings(spark, capsys):
    from starloom.sources.sinks import store

    table = lambda schema: store(spark.range(50).select(*[F.col("id").cast(t).alias(c) for c, t in schema.items()]), "small")
    factors = lambda key, name: store(spark.range(50).select(F.col("id").alias(key), F.array(F.lit(1.0).cast("float")).alias(name)), "small")
    listings = table({"listing_id": "long", "city": "string", "room_type": "string", "accommodates": "int"})
    found = table({"reviewer_id": "long", "listing_id": "long"})
    model = taste.Taste(factors("reviewer_id", "taste"), factors("listing_id", "appeal"))
    taste.kinds_of_travellers(model, found, listings).explain()
    assert "Broadcast" not in capsys.readouterr().out
