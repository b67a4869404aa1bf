"""The recommender's input: what each listing costs, how it is rated and described,
and what lies around it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.text import parse_money, parse_whole_number
from starloom.operators.pick import last_per_key
from starloom.plans.travel_reports import listing_place_counts, proximity_listings, text_scores, text_sentiment


def listing_features(
    staged: DataFrame, staged_reviews: DataFrame, places: DataFrame, lexicon: DataFrame, metres: float = 500.0
) -> DataFrame:
    """One row per listing from its latest scrape.

    Holds price, rating, the lexicon scores of description and neighbourhood
    overview, the number of reviews with a comment and their mean score, and the
    restaurants and attractions within ``metres``.  Texts are scored before the
    latest scrape is picked, so only numbers are shuffled.
    """
    rows = staged.select(
        "id", "scrape_id", parse_money("price").alias("price"), parse_whole_number("review_scores_rating").alias("rating"),
        F.col("description").alias("description_score"), F.col("neighborhood_overview").alias("overview_score"),
    )
    scored = text_scores(rows, ["description_score", "overview_score"], lexicon)
    latest = last_per_key(scored, ["id"], ["scrape_id"], ["price", "rating", "description_score", "overview_score"])
    reviews = text_sentiment(staged_reviews, lexicon)
    nearby = listing_place_counts(proximity_listings(staged), places, metres)
    return latest.withColumnRenamed("id", "listing_id").join(reviews, "listing_id", "left").join(nearby, "listing_id").select(
        "listing_id", "price", "rating", "description_score", "overview_score",
        F.coalesce("n_reviews", F.lit(0)).cast("bigint").alias("n_reviews"), F.col("avg_score").alias("review_score"),
        "n_restaurants", "n_attractions",
    )


# ---------------------------------------------------------------- reference SQL

LISTING_FEATURES_SQL = """
WITH l AS (SELECT id, scrape_id, latitude, longitude, nullif(description, 'NA') AS d, nullif(neighborhood_overview, 'NA') AS o,
    TRY_CAST(regexp_replace(nullif(price, 'NA'), '[$,]', '', 'g') AS DECIMAL(12,2)) AS price,
    CASE WHEN regexp_full_match(review_scores_rating, '[+-]?[0-9]+') THEN TRY_CAST(review_scores_rating AS INTEGER) END AS rating
  FROM listing_raw QUALIFY row_number() OVER (PARTITION BY id ORDER BY scrape_id DESC) = 1),
t AS (SELECT DISTINCT 'd' AS kind, id, id AS listing_id, d AS text FROM l WHERE d IS NOT NULL
  UNION ALL SELECT 'o', id, id, o FROM l WHERE o IS NOT NULL
  UNION ALL SELECT DISTINCT 'r', id, listing_id, comments FROM review_raw WHERE comments <> 'NA'),
w AS (SELECT kind, id, unnest(regexp_extract_all(lower(text), '\\p{L}+')) AS word FROM t),
s AS (SELECT t.kind, t.id, t.listing_id, coalesce(sum(wp.score), 0) AS score
  FROM t LEFT JOIN w USING (kind, id) LEFT JOIN word_polarity wp USING (word) GROUP BY ALL),
x AS (SELECT listing_id, max(score) FILTER (WHERE kind = 'd') AS ds, max(score) FILTER (WHERE kind = 'o') AS os,
  count(*) FILTER (WHERE kind = 'r') AS n, avg(score) FILTER (WHERE kind = 'r') AS rs FROM s GROUP BY 1),
pl AS (SELECT DISTINCT category, id, lat, lng FROM (SELECT * FROM restaurant_raw UNION ALL SELECT * FROM attraction_raw)
  WHERE lat IS NOT NULL AND lng IS NOT NULL),
near AS (SELECT l.id, pl.category FROM l, pl WHERE 2 * 6371008.8 * asin(sqrt(least(1.0,
    pow(sin((radians(pl.lat) - radians(l.latitude)) / 2), 2)
    + cos(radians(l.latitude)) * cos(radians(pl.lat)) * pow(sin((radians(pl.lng) - radians(l.longitude)) / 2), 2)))) <= 500),
c AS (SELECT id, count(*) FILTER (WHERE category = 'restaurant') AS r, count(*) FILTER (WHERE category = 'attraction') AS a
  FROM near GROUP BY 1)
SELECT l.id AS listing_id, l.price, l.rating, x.ds AS description_score, x.os AS overview_score, coalesce(x.n, 0) AS n_reviews,
       x.rs AS review_score, coalesce(c.r, 0) AS n_restaurants, coalesce(c.a, 0) AS n_attractions
FROM l LEFT JOIN x ON x.listing_id = l.id LEFT JOIN c ON c.id = l.id
"""
