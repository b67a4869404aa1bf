"""Learned views of the listings market, trained with Spark ML on whole tables.

* ``listing_segments``: k-means market segments over price, size, rating and
  location, refined iteratively by Spark's distributed k-means.
* ``listing_price_model``: a regression of log nightly price on room type,
  size, neighbourhood, city and rating; listings whose residual lies far from
  their segment's are flagged.
* ``place_review_polarity``: each place's stated polarity against the lexicon
  sentiment of reviews of the listings around it, per city and category.
* ``listing_recommender``: the listings that fit each traveller's preferences,
  ranked by what travellers of their kind choose (see :mod:`starloom.plans.taste`).
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Imputer, OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.config import ensure_checkpoint_dir
from starloom.functions.text import fold_city, parse_money, parse_whole_number
from starloom.operators.proximity import within_distance
from starloom.plans import taste
from starloom.plans.travel import latest_listings, report_listings
from starloom.plans.travel_reports import (
    nearby_counts,
    preference_radii,
    priced_listings,
    rank_fitting,
    review_scores,
)
from starloom.sources.sinks import store

# Share of listings held out from training, chosen by a hash of the listing id.
HOLDOUT_BUCKETS = 5


def _holdout(id_col: str) -> F.Column:
    return F.pmod(F.xxhash64(F.col(id_col)), F.lit(HOLDOUT_BUCKETS)) == 0


# ---------------------------------------------------------------- segments

SEGMENT_FEATURES = ["log_price", "accommodates", "rating", "lat", "lon"]


def segment_inputs(staged: DataFrame) -> DataFrame:
    lst = report_listings(
        staged, ["city", "room_type", "price", "accommodates", "review_scores_rating", "latitude", "longitude"]
    )
    return lst.select(
        F.col("id").alias("listing_id"), "city", "room_type",
        F.log1p(parse_money("price").cast("double")).alias("log_price"),
        F.col("accommodates").cast("double").alias("accommodates"),
        parse_whole_number("review_scores_rating").cast("double").alias("rating"),
        F.col("latitude").alias("lat"), F.col("longitude").alias("lon"),
    ).where(F.col("log_price").isNotNull())


def fit_segments(staged: DataFrame, k: int = 6, seed: int = 7, max_iter: int = 30):
    """Fit the segment model; returns (fitted pipeline, listings with features)."""
    ensure_checkpoint_dir(staged.sparkSession)
    data = segment_inputs(staged).checkpoint()
    pipeline = Pipeline(stages=[
        Imputer(inputCols=["rating"], outputCols=["rating_f"], strategy="median"),
        VectorAssembler(inputCols=["log_price", "accommodates", "rating_f", "lat", "lon"], outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features", predictionCol="segment"),
    ])
    return pipeline.fit(data), data


def segment_centres(model) -> list[list[float]]:
    return [list(map(float, c)) for c in model.stages[-1].clusterCenters()]


def listing_segments(staged: DataFrame, k: int = 6, seed: int = 7, max_iter: int = 30) -> DataFrame:
    """Each listing's market segment and its distance to the segment centre
    (in standardised feature units)."""
    model, data = fit_segments(staged, k, seed, max_iter)
    centres = segment_centres(model)
    out = model.transform(data).withColumn("_x", vector_to_array("features"))
    centre = F.array(*[F.array(*[F.lit(v) for v in c]) for c in centres])[F.col("segment")]
    dist = F.sqrt(F.aggregate(
        F.zip_with("_x", centre, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda acc, x: acc + x
    ))
    return out.select(
        "listing_id", "city", "room_type", F.col("segment").cast("int"), dist.alias("distance"),
        F.expm1("log_price").alias("price"), "accommodates", "rating", "lat", "lon",
    )


# ---------------------------------------------------------------- price model

def price_inputs(staged: DataFrame) -> DataFrame:
    lst = report_listings(
        staged, ["city", "room_type", "price", "accommodates", "neighbourhood_cleansed", "review_scores_rating"]
    )
    return lst.select(
        F.col("id").alias("listing_id"), "city", F.coalesce("room_type", F.lit("unknown")).alias("room_type"),
        F.coalesce("neighbourhood_cleansed", F.lit("unknown")).alias("neighbourhood"),
        F.col("accommodates").cast("double").alias("accommodates"),
        parse_whole_number("review_scores_rating").cast("double").alias("rating"),
        parse_money("price").cast("double").alias("price"),
    ).where(F.col("price") > 0).withColumn("log_price", F.log("price")).withColumn("holdout", _holdout("listing_id"))


def fit_price_model(staged: DataFrame, reg: float = 0.01):
    ensure_checkpoint_dir(staged.sparkSession)
    data = price_inputs(staged).checkpoint()
    cats = ["room_type", "neighbourhood", "city"]
    pipeline = Pipeline(stages=[
        StringIndexer(inputCols=cats, outputCols=[f"{c}_i" for c in cats], handleInvalid="keep"),
        OneHotEncoder(inputCols=[f"{c}_i" for c in cats], outputCols=[f"{c}_v" for c in cats], handleInvalid="keep"),
        Imputer(inputCols=["rating"], outputCols=["rating_f"], strategy="median"),
        VectorAssembler(inputCols=["accommodates", "rating_f", *[f"{c}_v" for c in cats]], outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="log_price", predictionCol="pred", regParam=reg),
    ])
    return pipeline.fit(data.where(~F.col("holdout"))), data


def listing_price_model(staged: DataFrame, reg: float = 0.01, z: float = 2.0) -> DataFrame:
    """Predicted nightly price of every listing; ``flagged`` marks listings whose
    log-price residual is more than ``z`` standard deviations from the mean
    residual of their (city, room type) segment."""
    model, data = fit_price_model(staged, reg)
    pred = model.transform(data).withColumn("residual", F.col("log_price") - F.col("pred"))
    # Segment statistics are a grouped aggregate (partial sums per task, one row per
    # segment) joined back on the segment, so a large segment is never one task.
    stats = pred.groupBy("city", "room_type").agg(
        F.avg("residual").alias("_m"), F.stddev("residual").alias("_s")
    ).withColumnsRenamed({"city": "_city", "room_type": "_room"})
    scored = pred.join(
        stats,
        F.col("city").eqNullSafe(F.col("_city")) & F.col("room_type").eqNullSafe(F.col("_room")),
        "left",
    )
    return scored.select(
        "listing_id", "city", "room_type", "neighbourhood", "price", F.exp("pred").alias("predicted_price"),
        "residual", "holdout",
        (F.coalesce(F.abs(F.col("residual") - F.col("_m")) > z * F.col("_s"), F.lit(False))).alias("flagged"),
    )


def price_model_quality(scored: DataFrame) -> DataFrame:
    """Held-out root mean squared error of the model against predicting the
    training mean, both on log price."""
    train_mean = scored.where(~F.col("holdout")).agg(F.avg(F.log("price"))).first()[0]
    test = scored.where(F.col("holdout"))
    return test.agg(
        F.sqrt(F.avg(F.pow(F.col("residual"), 2))).alias("rmse_model"),
        F.sqrt(F.avg(F.pow(F.log("price") - F.lit(train_mean), 2))).alias("rmse_mean"),
        F.count(F.lit(1)).alias("n_holdout"),
    )


# ---------------------------------------------------------------- place polarity

def place_review_polarity(staged: DataFrame, staged_reviews: DataFrame, places: DataFrame,
                          lexicon: DataFrame, metres: float = 500.0) -> DataFrame:
    """Per (city, category): places, their mean stated polarity, the mean lexicon
    sentiment of reviews of listings within ``metres`` of them, and the
    correlation of the two across places."""
    per_listing = review_scores(staged_reviews, lexicon).groupBy("listing_id").agg(
        F.sum("score").alias("_sum"), F.count(F.lit(1)).alias("_n")
    )
    listings = latest_listings(staged.select("id", "scrape_id", "latitude", "longitude"), ["latitude", "longitude"]).select(
        F.col("id").alias("listing_id"), F.col("latitude").alias("p_lat"), F.col("longitude").alias("p_lon")
    )
    located = places.where(F.col("lat").isNotNull() & F.col("lng").isNotNull()).dropDuplicates(["category", "id"]).select(
        "category", F.col("id").alias("place_id"), fold_city("location").alias("city"), "polarity",
        F.col("lat").alias("lat"), F.col("lng").alias("lon"),
    )
    pairs = within_distance(located, listings, metres).join(per_listing, "listing_id")
    per_place = pairs.groupBy("category", "place_id").agg(
        (F.sum("_sum") / F.sum("_n")).alias("review_sentiment"), F.sum("_n").alias("n_reviews")
    )
    joined = located.join(per_place, ["category", "place_id"], "left")
    return joined.groupBy("city", "category").agg(
        F.count(F.lit(1)).alias("n_places"),
        F.count("review_sentiment").alias("n_places_reviewed"),
        F.avg("polarity").alias("avg_polarity"),
        F.avg("review_sentiment").alias("avg_review_sentiment"),
        F.corr("polarity", "review_sentiment").alias("polarity_sentiment_corr"),
        F.coalesce(F.sum("n_reviews"), F.lit(0)).cast("bigint").alias("n_reviews"),
    )


# ---------------------------------------------------------------- recommender

# Radius the recommender learns at when no preference states one.
DEFAULT_RADIUS_M = 500


def training_radius(prefs: DataFrame) -> int:
    """The middle of the distinct preference radii (the upper one of an even count)."""
    radii = prefs.select("radius_m").where(F.col("radius_m").isNotNull()).distinct()
    n = radii.count()
    if n == 0:
        return DEFAULT_RADIUS_M
    return radii.orderBy("radius_m").offset(n // 2).first()[0]


def recommender_scores(staged: DataFrame, staged_reviews: DataFrame, prefs: DataFrame, places: DataFrame,
                       lexicon: DataFrame) -> tuple[DataFrame, taste.Recommender]:
    """Model score of every priced listing for the kinds of travellers and the radii
    that preferences in its city have, and the fitted model."""
    train_radius = training_radius(prefs)
    listings = store(priced_listings(staged), "priced-listings")
    # Every listing is counted at the training radius, and at others only where they are asked for.
    cities = listings.select("city").distinct().select("city", F.lit(train_radius).alias("radius_m"))
    nearby = store(nearby_counts(listings, places, preference_radii(prefs).unionByName(cities)), "nearby")
    stays = store(taste.stays(staged_reviews, lexicon), "stays")
    model = taste.fit_recommender(stays, listings, nearby.where(F.col("radius_m") == train_radius))
    return taste.scored_listings(model, listings, nearby, prefs), model


def listing_recommender(staged: DataFrame, staged_reviews: DataFrame, prefs: DataFrame, places: DataFrame,
                        lexicon: DataFrame, k: int = 5) -> DataFrame:
    """Per preference, the ``k`` fitting listings that its kind of traveller is most
    likely to choose, with nearby places counted at the preference's radius."""
    scored, _ = recommender_scores(staged, staged_reviews, prefs, places, lexicon)
    return rank_fitting(scored, taste.with_kind(prefs), "score", k, also=["wish", "party"])


PLACE_REVIEW_POLARITY_SQL = """
WITH rv AS (SELECT DISTINCT id, listing_id, comments FROM review_raw WHERE comments IS NOT NULL AND comments <> 'NA'),
w AS (SELECT id, unnest(regexp_extract_all(lower(comments), '\\p{L}+')) AS word FROM rv),
rs AS (SELECT rv.id, rv.listing_id, coalesce(sum(wp.score), 0) AS score
       FROM rv LEFT JOIN w USING (id) LEFT JOIN word_polarity wp USING (word) GROUP BY ALL),
pl AS (SELECT listing_id, sum(score) AS s, count(*) AS n FROM rs GROUP BY 1),
l AS (SELECT id AS listing_id, latitude, longitude FROM listing_raw
      QUALIFY row_number() OVER (PARTITION BY id ORDER BY scrape_id DESC) = 1),
p AS (SELECT DISTINCT ON (category, id) category, id AS place_id, lower(trim(location)) AS city,
             CASE WHEN regexp_full_match(trim(polarity), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(polarity) AS DOUBLE) END AS polarity, lat, lng
      FROM (SELECT * FROM restaurant_raw UNION ALL SELECT * FROM attraction_raw) WHERE lat IS NOT NULL AND lng IS NOT NULL),
pairs AS (SELECT p.category, p.place_id, pl.s, pl.n FROM p, l JOIN pl USING (listing_id)
          WHERE 2 * 6371008.8 * asin(sqrt(least(1.0, pow(sin((radians(l.latitude) - radians(p.lat)) / 2), 2)
                + cos(radians(p.lat)) * cos(radians(l.latitude)) * pow(sin((radians(l.longitude) - radians(p.lng)) / 2), 2)))) <= 500),
pp AS (SELECT category, place_id, sum(s) / sum(n) AS rs, sum(n) AS nr FROM pairs GROUP BY ALL),
j AS (SELECT p.*, pp.rs, pp.nr FROM p LEFT JOIN pp USING (category, place_id))
SELECT city, category, count(*) AS n_places, count(rs) AS n_places_reviewed, avg(polarity) AS avg_polarity,
       avg(rs) AS avg_review_sentiment,
       CASE WHEN isnan(corr(polarity, rs)) THEN NULL ELSE corr(polarity, rs) END AS polarity_sentiment_corr,
       CAST(coalesce(sum(nr), 0) AS BIGINT) AS n_reviews
FROM j GROUP BY ALL
"""
