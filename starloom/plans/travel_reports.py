"""Questions the travel warehouse answers: where listings cluster, which are
best, how cities segment, what reviews say and what lies near each listing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.text import fold_city, parse_money, parse_percent, parse_whole_number
from starloom.operators.proximity import within_distance
from starloom.operators.pyramid import count_within, nearest
from starloom.operators.topk import top_per_group
from starloom.plans.travel import latest_listings, report_listings
from starloom.sources.sinks import store


def proximity_listings(staged: DataFrame) -> DataFrame:
    """Latest listings (all cities) with their coordinates."""
    return latest_listings(staged.select("id", "scrape_id", "latitude", "longitude"), ["latitude", "longitude"]).select(
        F.col("id").alias("listing_id"), F.col("latitude").alias("lat"), F.col("longitude").alias("lon")
    )


def proximity_places(places: DataFrame) -> DataFrame:
    """Places with coordinates, one per (category, id)."""
    located = places.where(F.col("lat").isNotNull() & F.col("lng").isNotNull())
    return located.select(
        F.col("category").alias("place_kind"), F.col("id").alias("place_id"),
        F.col("lat").alias("p_lat"), F.col("lng").alias("p_lon"),
    ).dropDuplicates(["place_kind", "place_id"])


def places_within(listings: DataFrame, places: DataFrame, metres: float = 250.0) -> DataFrame:
    """Every (listing, place) pair at great-circle distance at most ``metres``."""
    pairs = within_distance(listings, places, metres)
    return pairs.select("listing_id", "place_kind", "place_id", "distance_m")


def nearest_places(listings: DataFrame, places: DataFrame, k: int = 3, max_metres: float = 1000.0) -> DataFrame:
    """Per listing and place kind, the ``k`` closest places within ``max_metres``."""
    near = nearest(listings, places, "listing_id", "place_id", k, max_metres, by=["place_kind"])
    return near.select("listing_id", "place_kind", F.col("rank").cast("int"), "place_id", "distance_m")


def listing_place_counts(listings: DataFrame, places: DataFrame, metres: float = 500.0) -> DataFrame:
    """Restaurants and attractions within ``metres`` of each listing (zero when none)."""
    kinds = places.select(
        "p_lat", "p_lon", (F.col("place_kind") == "restaurant").cast("bigint").alias("n_restaurants"),
        (F.col("place_kind") == "attraction").cast("bigint").alias("n_attractions"),
    )
    counts = count_within(
        listings.withColumn("metres", F.lit(metres)), kinds, ["listing_id"], "metres", ["n_restaurants", "n_attractions"]
    )
    out = listings.select("listing_id").join(counts, "listing_id", "left")
    return out.select(
        "listing_id",
        F.coalesce("n_restaurants", F.lit(0)).cast("bigint").alias("n_restaurants"),
        F.coalesce("n_attractions", F.lit(0)).cast("bigint").alias("n_attractions"),
    )


def top_neighbourhoods(staged: DataFrame, k: int = 5) -> DataFrame:
    """Per city, neighbourhoods ranked by listing count; ties share a rank."""
    lst = report_listings(staged, ["city", "neighbourhood_cleansed"]).where(F.col("neighbourhood_cleansed").isNotNull())
    counts = lst.groupBy("city", F.col("neighbourhood_cleansed").alias("neighbourhood")).agg(
        F.count(F.lit(1)).alias("n_listings")
    )
    ranked = top_per_group(counts, ["city"], [F.col("n_listings").desc()], k, ties="rank")
    return ranked.select("city", "neighbourhood", "n_listings", F.col("rank").cast("int"))


def listings_vs_attractions(staged: DataFrame, attraction_raw: DataFrame) -> DataFrame:
    """Listings and attractions per neighbourhood, each with its rank in the city.

    An attraction belongs to the neighbourhood of its nearest listing.
    """
    lst = report_listings(staged, ["city", "neighbourhood_cleansed", "latitude", "longitude"]).where(
        F.col("neighbourhood_cleansed").isNotNull()
    ).select(
        F.col("id").alias("listing_id"), "city", F.col("neighbourhood_cleansed").alias("neighbourhood"),
        F.col("latitude").alias("p_lat"), F.col("longitude").alias("p_lon"),
    )
    attr = attraction_raw.where(F.col("lat").isNotNull() & F.col("lng").isNotNull()).select(
        F.col("id").alias("attraction_id"), F.col("lat").alias("lat"), F.col("lng").alias("lon")
    ).dropDuplicates(["attraction_id"])
    near = nearest(attr, lst, "attraction_id", "listing_id")
    n_attr = near.groupBy("city", "neighbourhood").agg(F.count(F.lit(1)).alias("n_attractions"))
    n_list = lst.groupBy("city", "neighbourhood").agg(F.count(F.lit(1)).alias("n_listings"))
    both = n_list.join(n_attr, ["city", "neighbourhood"], "left").withColumn(
        "n_attractions", F.coalesce("n_attractions", F.lit(0)).cast("bigint")
    )
    w = Window.partitionBy("city")
    return both.select(
        "city", "neighbourhood", "n_listings", "n_attractions",
        F.rank().over(w.orderBy(F.col("n_listings").desc())).cast("int").alias("listing_rank"),
        F.rank().over(w.orderBy(F.col("n_attractions").desc())).cast("int").alias("attraction_rank"),
    )


def _best_candidates(staged: DataFrame, min_reviews: int) -> DataFrame:
    lst = report_listings(staged, ["city", "number_of_reviews", "review_scores_rating", "price"])
    return lst.withColumn("rating", parse_whole_number("review_scores_rating")).where(
        (F.col("number_of_reviews") >= min_reviews) & F.col("rating").isNotNull()
    )


def _best_order():
    return [F.col("rating").desc(), F.col("number_of_reviews").desc(), F.col("id").asc()]


def best_listings(staged: DataFrame, k: int = 10, min_reviews: int = 5) -> DataFrame:
    """Per city, the ``k`` best listings by rating, then review count, then id."""
    ranked = top_per_group(_best_candidates(staged, min_reviews), ["city"], _best_order(), k)
    return ranked.select(
        "city", F.col("rank").cast("int"), F.col("id").alias("listing_id"), "rating", "number_of_reviews",
        parse_money("price").alias("price"),
    )


def best_vs_average(staged: DataFrame, k: int = 10, min_reviews: int = 5) -> DataFrame:
    """Per city: price, response rate and fast-response share, all listings versus the best."""
    lst = report_listings(staged, ["city", "price", "host_response_rate", "host_response_time"])
    best = top_per_group(_best_candidates(staged, min_reviews), ["city"], _best_order(), k).select(
        "id", F.lit(True).alias("_best")
    )
    x = lst.join(best, "id", "left").select(
        "city", F.coalesce("_best", F.lit(False)).alias("b"), parse_money("price").alias("p"),
        parse_percent("host_response_rate").alias("rr"),
        F.when(F.col("host_response_time").isNotNull(), (F.col("host_response_time") == "within an hour").cast("int")).alias("wh"),
    )

    def best(c: str):
        return F.when(F.col("b"), F.col(c))

    return x.groupBy("city").agg(
        F.count(F.lit(1)).alias("n_listings"), F.count_if("b").alias("n_best"),
        F.avg(F.col("p").cast("double")).alias("avg_price_all"), F.avg(best("p").cast("double")).alias("avg_price_best"),
        F.avg("rr").alias("avg_response_rate_all"), F.avg(best("rr")).alias("avg_response_rate_best"),
        F.avg("wh").alias("share_within_hour_all"), F.avg(best("wh")).alias("share_within_hour_best"),
    )


def exact_median(df: DataFrame, group: list[str], value: str, out: str) -> DataFrame:
    """Exact median per group, interpolating between the two middle values.

    Values are first counted per (group, value), so each group's sort runs over
    its distinct values rather than all rows; a city with a third of all
    listings still has only as many distinct prices as the price list has.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(*group, value).agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(*group)
    cum = counts.withColumn("_cum", F.sum("_c").over(w.orderBy(value).rowsBetween(Window.unboundedPreceding, 0))).withColumn(
        "_n", F.sum("_c").over(w)
    )
    lo = F.min(F.when(F.col("_cum") > F.floor((F.col("_n") - 1) / 2), F.col(value)))
    hi = F.min(F.when(F.col("_cum") > F.floor(F.col("_n") / 2), F.col(value)))
    return cum.groupBy(*group).agg(((lo + hi) / 2).cast("double").alias(out))


def city_segments(staged: DataFrame) -> DataFrame:
    """Per city and room type: count, mean and median price, mean rating and size."""
    lst = report_listings(staged, ["city", "room_type", "price", "review_scores_rating", "accommodates"]).select(
        "city", "room_type", parse_money("price").alias("price"),
        parse_whole_number("review_scores_rating").alias("rating"), "accommodates",
    )
    stats = lst.groupBy("city", "room_type").agg(
        F.count(F.lit(1)).alias("n_listings"), F.avg(F.col("price").cast("double")).alias("avg_price"),
        F.avg("rating").alias("avg_rating"), F.avg("accommodates").alias("avg_accommodates"),
    )
    med = exact_median(lst, ["city", "room_type"], "price", "median_price")
    joined = stats.join(med, [stats.city.eqNullSafe(med.city), stats.room_type.eqNullSafe(med.room_type)], "left")
    return joined.select(
        stats.city, stats.room_type, "n_listings", "avg_price", "median_price", "avg_rating", "avg_accommodates"
    )


def approx_price_quantiles(staged: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate price quartiles per city and room type (rank error at most n/accuracy)."""
    lst = report_listings(staged, ["city", "room_type", "price"]).select(
        "city", "room_type", parse_money("price").cast("double").alias("price")
    ).where(F.col("price").isNotNull())
    q = F.percentile_approx("price", [0.25, 0.5, 0.75], accuracy)
    out = lst.groupBy("city", "room_type").agg(F.count(F.lit(1)).alias("n_priced"), q.alias("_q"))
    return out.select(
        "city", "room_type", "n_priced", F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"),
        F.col("_q")[2].alias("p75"),
    )


# Words are maximal runs of Unicode letters.
WORD_PATTERN = r"\p{L}+"


def text_scores(rows: DataFrame, texts: list[str], lexicon: DataFrame) -> DataFrame:
    """Each row with every column of ``texts`` replaced by its lexicon score.

    A score is the sum over all words of the text, unknown words 0, and null for
    a null text.  Rows are scored where they were read: their words are exploded
    in place, joined with the lexicon (which Spark broadcasts while it is small)
    and summed per row, so no text crosses a shuffle.
    """
    others = [c for c in rows.columns if c not in texts]
    entries = F.array(*[F.struct(F.lit(t).alias("name"), F.col(t).alias("text")) for t in texts])
    # The row number is taken first: taken beside the explode, it would number the exploded rows.
    texts_of = rows.select(F.monotonically_increasing_id().alias("_row"), "*").select("_row", *others, F.explode(entries).alias("_t"))
    found = F.regexp_extract_all(F.lower("_t.text"), F.lit(WORD_PATTERN), 0)
    words = texts_of.select(
        "_row", *others, "_t.name", F.isnotnull("_t.text").alias("_given"), F.explode_outer(found).alias("word")
    )
    scored = words.join(lexicon.select("word", F.col("score").alias("_score")), "word", "left")
    value = F.when(F.col("_given"), F.coalesce("_score", F.lit(0.0)))
    return scored.groupBy("_row", *others).agg(
        *[F.sum(F.when(F.col("name") == t, value)).alias(t) for t in texts]
    ).drop("_row")


def review_scores(staged_reviews: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Lexicon score of each review with a comment; repeated deliveries count once."""
    rows = staged_reviews.where(F.col("comments").isNotNull()).select("id", "listing_id", F.col("comments").alias("score"))
    return text_scores(rows, ["score"], lexicon).dropDuplicates(["id"])


def text_sentiment(staged_reviews: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Per listing: number of scored reviews and their mean lexicon score."""
    s = review_scores(staged_reviews, lexicon)
    return s.groupBy("listing_id").agg(F.count(F.lit(1)).alias("n_reviews"), F.avg("score").alias("avg_score"))


# ---------------------------------------------------------------- reference SQL

_REPORT_LISTINGS = """
SELECT * REPLACE (lower(trim(nullif(city, 'NA'))) AS city) FROM listing_raw
QUALIFY row_number() OVER (PARTITION BY id ORDER BY scrape_id DESC) = 1
"""
_RL = f"(SELECT * FROM ({_REPORT_LISTINGS}) WHERE city IS NOT NULL)"
_PRICE = "TRY_CAST(regexp_replace(nullif(price, 'NA'), '[$,]', '', 'g') AS DECIMAL(12,2))"
_RATING = "CASE WHEN regexp_full_match(nullif(review_scores_rating, 'NA'), '[+-]?[0-9]+') THEN TRY_CAST(review_scores_rating AS INTEGER) END"

_HAVERSINE = (
    "2 * 6371008.8 * asin(sqrt(least(1.0, pow(sin((radians({lat2}) - radians({lat1})) / 2), 2) + "
    "cos(radians({lat1})) * cos(radians({lat2})) * pow(sin((radians({lon2}) - radians({lon1})) / 2), 2))))"
)
_PX_LISTINGS = "(SELECT id AS listing_id, latitude AS lat, longitude AS lon FROM listing_raw QUALIFY row_number() OVER (PARTITION BY id ORDER BY scrape_id DESC) = 1)"
_PX_PLACES = """(SELECT DISTINCT ON (category, id) category AS place_kind, id AS place_id, lat AS p_lat, lng AS p_lon FROM (
  SELECT * FROM restaurant_raw UNION ALL SELECT * FROM attraction_raw) WHERE lat IS NOT NULL AND lng IS NOT NULL)"""
_PAIRS = f"""(SELECT l.listing_id, p.place_kind, p.place_id,
  {_HAVERSINE.format(lat1="l.lat", lon1="l.lon", lat2="p.p_lat", lon2="p.p_lon")} AS distance_m
  FROM {_PX_LISTINGS} l, {_PX_PLACES} p WHERE l.lat IS NOT NULL AND l.lon IS NOT NULL)"""

PLACES_WITHIN_SQL = f"SELECT * FROM {_PAIRS} WHERE distance_m <= 250"

NEAREST_PLACES_SQL = f"""
SELECT listing_id, place_kind, CAST(rank AS INTEGER) AS rank, place_id, distance_m FROM (
  SELECT *, row_number() OVER (PARTITION BY listing_id, place_kind ORDER BY distance_m, place_id) AS rank
  FROM {_PAIRS} WHERE distance_m <= 1000) WHERE rank <= 3
"""

LISTING_PLACE_COUNTS_SQL = f"""
SELECT l.listing_id, count(*) FILTER (WHERE p.place_kind = 'restaurant') AS n_restaurants,
       count(*) FILTER (WHERE p.place_kind = 'attraction') AS n_attractions
FROM {_PX_LISTINGS} l LEFT JOIN (SELECT * FROM {_PAIRS} WHERE distance_m <= 500) p USING (listing_id)
GROUP BY l.listing_id
"""

TOP_NEIGHBOURHOODS_SQL = f"""
WITH c AS (SELECT city, nullif(neighbourhood_cleansed, 'NA') AS neighbourhood, count(*) AS n_listings
           FROM {_RL} WHERE nullif(neighbourhood_cleansed, 'NA') IS NOT NULL GROUP BY 1, 2)
SELECT city, neighbourhood, n_listings, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, rank() OVER (PARTITION BY city ORDER BY n_listings DESC) AS rank FROM c)
WHERE rank <= 5
"""

_BEST = f"""(SELECT city, id, {_RATING} AS rating, number_of_reviews, {_PRICE} AS price,
  row_number() OVER (PARTITION BY city ORDER BY {_RATING} DESC, number_of_reviews DESC, id) AS rank
  FROM {_RL} WHERE number_of_reviews >= 5 AND {_RATING} IS NOT NULL)"""

BEST_LISTINGS_SQL = f"""
SELECT city, CAST(rank AS INTEGER) AS rank, id AS listing_id, rating, number_of_reviews, price
FROM {_BEST} WHERE rank <= 10
"""

_RATE = "CASE WHEN regexp_full_match(nullif(host_response_rate, 'NA'), '\\s*[0-9]+(\\.[0-9]+)?%\\s*') THEN CAST(regexp_extract(host_response_rate, '([0-9]+(\\.[0-9]+)?)', 1) AS DOUBLE) END"

BEST_VS_AVERAGE_SQL = f"""
WITH b AS (SELECT id FROM {_BEST} WHERE rank <= 10),
x AS (SELECT city, b.id IS NOT NULL AS best, {_PRICE} AS p, {_RATE} AS rr,
             CASE WHEN nullif(host_response_time, 'NA') IS NOT NULL
                  THEN CAST(host_response_time = 'within an hour' AS INTEGER) END AS wh
      FROM {_RL} l LEFT JOIN b USING (id))
SELECT city, count(*) AS n_listings, count(*) FILTER (WHERE best) AS n_best,
       CAST(avg(p) AS DOUBLE) AS avg_price_all, CAST(avg(p) FILTER (WHERE best) AS DOUBLE) AS avg_price_best,
       avg(rr) AS avg_response_rate_all, avg(rr) FILTER (WHERE best) AS avg_response_rate_best,
       avg(wh) AS share_within_hour_all, avg(wh) FILTER (WHERE best) AS share_within_hour_best
FROM x GROUP BY city
"""

CITY_SEGMENTS_SQL = f"""
SELECT city, nullif(room_type, 'NA') AS room_type, count(*) AS n_listings, CAST(avg({_PRICE}) AS DOUBLE) AS avg_price,
       CAST(quantile_cont({_PRICE}, 0.5) AS DOUBLE) AS median_price, avg({_RATING}) AS avg_rating,
       avg(accommodates) AS avg_accommodates
FROM {_RL} GROUP BY 1, 2
"""

TEXT_SENTIMENT_SQL = """
WITH r AS (SELECT DISTINCT id, listing_id, comments FROM review_raw WHERE comments IS NOT NULL AND comments <> 'NA'),
w AS (SELECT id, unnest(regexp_extract_all(lower(comments), '\\p{L}+')) AS word FROM r),
s AS (SELECT r.id, r.listing_id, coalesce(sum(wp.score), 0) AS score
      FROM r LEFT JOIN w USING (id) LEFT JOIN word_polarity wp USING (word) GROUP BY ALL)
SELECT listing_id, count(*) AS n_reviews, avg(score) AS avg_score FROM s GROUP BY listing_id
"""

LISTINGS_VS_ATTRACTIONS_SQL = f"""
WITH l AS (SELECT id AS listing_id, city, nullif(neighbourhood_cleansed, 'NA') AS neighbourhood,
                  latitude, longitude FROM {_RL} WHERE nullif(neighbourhood_cleansed, 'NA') IS NOT NULL),
a AS (SELECT DISTINCT ON (id) id, lat, lng FROM attraction_raw WHERE lat IS NOT NULL AND lng IS NOT NULL),
n AS (SELECT a.id, l.city, l.neighbourhood,
             row_number() OVER (PARTITION BY a.id ORDER BY {_HAVERSINE.format(lat1="a.lat", lon1="a.lng", lat2="l.latitude", lon2="l.longitude")}, l.listing_id) AS rk
      FROM a, l),
na AS (SELECT city, neighbourhood, count(*) AS n_attractions FROM n WHERE rk = 1 GROUP BY ALL),
nl AS (SELECT city, neighbourhood, count(*) AS n_listings FROM l GROUP BY ALL),
b AS (SELECT nl.city, nl.neighbourhood, nl.n_listings, coalesce(na.n_attractions, 0) AS n_attractions
      FROM nl LEFT JOIN na USING (city, neighbourhood))
SELECT city, neighbourhood, n_listings, n_attractions,
       CAST(rank() OVER (PARTITION BY city ORDER BY n_listings DESC) AS INTEGER) AS listing_rank,
       CAST(rank() OVER (PARTITION BY city ORDER BY n_attractions DESC) AS INTEGER) AS attraction_rank
FROM b
"""


# ---------------------------------------------------------------- suggestions

# Prices and budgets are whole cents shifted onto a non-negative axis that
# holds every decimal(12,2) value.
_CENT_OFFSET = 1 << 40


def _cents(c) -> F.Column:
    return (c * 100).cast("long") + F.lit(_CENT_OFFSET)


def nearby_counts(listings: DataFrame, places: DataFrame, wanted: DataFrame) -> DataFrame:
    """Places near each listing: one row per listing and per radius that ``wanted``
    (rows of ``city``, ``radius_m``) lists for the listing's city.

    Each listing is only counted at the radii that its own city asks for, and a
    large radius adds up whole cells, so it costs little and only where it is asked.
    """
    radii = wanted.select("city", "radius_m").where(F.col("radius_m").isNotNull()).distinct()
    every = store(listings.select("listing_id", "city", "lat", "lon").join(radii, "city").drop("city"), "asked-radii")
    counts = count_within(every, places.withColumn("nearby_places", F.lit(1)), ["listing_id", "radius_m"], "radius_m", ["nearby_places"])
    return every.join(counts, ["listing_id", "radius_m"], "left").select(
        "listing_id", "radius_m", F.coalesce("nearby_places", F.lit(0)).cast("bigint").alias("nearby_places")
    )


def priced_listings(staged: DataFrame) -> DataFrame:
    """Latest listings with a known city and a parsed price, with coordinates."""
    return report_listings(staged, ["city", "room_type", "price", "accommodates", "latitude", "longitude"]).select(
        F.col("id").alias("listing_id"), "city", "room_type", "accommodates",
        parse_money("price").alias("price"), F.col("latitude").alias("lat"), F.col("longitude").alias("lon"),
    ).where(F.col("price").isNotNull())


def preference_radii(prefs: DataFrame) -> DataFrame:
    """The distinct (city, radius_m) pairs the preferences search, city folded."""
    return prefs.where(F.col("radius_m").isNotNull() & F.col("city").isNotNull()).select(
        fold_city("city").alias("city"), "radius_m"
    ).distinct()


def rank_fitting(scored: DataFrame, prefs: DataFrame, score: str, k: int, also: Sequence[str] = ()) -> DataFrame:
    """Per preference, the ``k`` fitting listings by ``score`` desc, price asc, id asc.

    ``scored`` holds one row per (listing, radius_m) with ``city``, ``room_type``,
    ``accommodates``, ``price`` and ``score``.  No preference is paired with
    every listing of its city: listings are indexed per (city, room type,
    radius, size, price node) keeping the best ``k`` per node, and each
    preference reads only the nodes that cover its budget (see
    :mod:`starloom.operators.ranges`).  The price axis spans only the prices
    that occur, so a listing is indexed under about ``log2(price range in
    cents)`` nodes.  Each listing stands under its own room type, if it has one,
    and under a key for any, which a preference without a room type asks.  With
    ``also``, a listing has a score for each value of those columns, and only
    that of the preference's own values counts.
    """
    from starloom.operators.ranges import cover, nodes_of

    # Small values of the listings: the price range and the sizes that occur.
    bounds = scored.agg(
        F.min(_cents(F.col("price"))).alias("lo"), F.max(_cents(F.col("price"))).alias("hi"),
        F.collect_set("accommodates").alias("sizes"),
    ).first()
    if bounds["lo"] is None or not bounds["sizes"]:
        return prefs.limit(0).select(
            "pref_id", F.lit(0).alias("rank"), F.lit(0).cast("bigint").alias("listing_id"),
            F.lit(None).cast("decimal(12,2)").alias("price"), F.lit(None).alias(score),
        )
    base, top, sizes = bounds["lo"], bounds["hi"], F.array(*[F.lit(size) for size in sorted(bounds["sizes"])])
    levels = max(1, int(top - base).bit_length())
    own_room = F.concat(F.lit("="), F.col("room_type"))
    indexed = (
        scored.withColumn("_v", _cents(F.col("price")) - F.lit(base))
        .withColumn("_room", F.explode(F.array_compact(F.array(F.lit("any"), own_room))))
        .select("*", F.inline(nodes_of(F.col("_v"), levels)))
    )
    key = ["city", "_room", "radius_m", *also, "accommodates", "level", "node"]
    order = [F.col(score).desc(), F.col("price").asc(), F.col("listing_id").asc()]
    best = top_per_group(indexed, key, order, k, rank_col="_nk").drop("_nk")

    lo = F.greatest(F.coalesce(_cents(F.col("budget_min")), F.lit(base)), F.lit(base)) - F.lit(base)
    hi = F.least(F.coalesce(_cents(F.col("budget_max")), F.lit(top)), F.lit(top)) - F.lit(base)
    asks = prefs.select(
        "pref_id", F.lower(F.trim("city")).alias("city"), F.coalesce(own_room, F.lit("any")).alias("_room"), "radius_m", *also,
        F.explode(F.filter(sizes, lambda size: size >= F.col("guests"))).alias("accommodates"),
        lo.alias("_lo"), hi.alias("_hi"),
    ).where(F.col("_lo") <= F.col("_hi")).select("*", F.inline(cover(F.col("_lo"), F.col("_hi"), levels)))
    # A preference reads some hundred nodes, so there are far more rows than the planner expects: too many to broadcast.
    candidates = asks.hint("merge").join(best.select(*key, "listing_id", "price", score), key)
    ranked = top_per_group(candidates, ["pref_id"], order, k)
    return ranked.select("pref_id", F.col("rank").cast("int"), "listing_id", "price", score)


def suggest_listings(staged: DataFrame, prefs: DataFrame, places: DataFrame, k: int = 5) -> DataFrame:
    """For each traveller preference, the ``k`` fitting listings with most places nearby.

    A listing fits when city, room type (any when the preference has none),
    budget (null bounds open) and guests all match.  Ranking is by nearby places
    within the preference's radius (desc), price (asc) and listing id.
    """
    lst = priced_listings(staged)
    scored = lst.join(nearby_counts(lst, places, preference_radii(prefs)), "listing_id")
    return rank_fitting(scored, prefs, "nearby_places", k)


SUGGEST_LISTINGS_SQL = f"""
WITH l AS (SELECT id AS listing_id, city, nullif(room_type, 'NA') AS room_type, accommodates, {_PRICE} AS price,
                  latitude, longitude FROM {_RL} WHERE {_PRICE} IS NOT NULL),
pl AS {_PX_PLACES},
r AS (SELECT DISTINCT radius_m FROM traveller_prefs),
nb AS (SELECT l.listing_id, r.radius_m,
              count(pl.place_id) FILTER (WHERE {_HAVERSINE.format(lat1="l.latitude", lon1="l.longitude", lat2="pl.p_lat", lon2="pl.p_lon")} <= r.radius_m) AS nearby_places
       FROM l CROSS JOIN r CROSS JOIN pl GROUP BY ALL),
f AS (SELECT p.pref_id, l.listing_id, l.price, nb.nearby_places
      FROM traveller_prefs p JOIN l ON l.city = lower(trim(p.city))
      JOIN nb ON nb.listing_id = l.listing_id AND nb.radius_m = p.radius_m
      WHERE (p.room_type IS NULL OR l.room_type = p.room_type)
        AND (p.budget_min IS NULL OR l.price >= p.budget_min) AND (p.budget_max IS NULL OR l.price <= p.budget_max)
        AND l.accommodates >= p.guests),
ranked AS (SELECT *, row_number() OVER (PARTITION BY pref_id ORDER BY nearby_places DESC, price, listing_id) AS rank FROM f)
SELECT pref_id, CAST(rank AS INTEGER) AS rank, listing_id, price, nearby_places FROM ranked WHERE rank <= 5
"""


# ---------------------------------------------------------------- review activity

# The text of the notes the platform posts itself when a host cancels.
AUTOMATED_NOTE = "This is an automated posting."


def review_activity(staged_reviews: DataFrame) -> DataFrame:
    """Reviews per listing and month (of valid review dates), with the number and
    share of automated cancellation notes among them."""
    from starloom.functions.text import parse_iso_date

    r = staged_reviews.select("id", "listing_id", "date", "comments").dropDuplicates(["id"]).withColumn(
        "_d", parse_iso_date("date")
    ).where(F.col("_d").isNotNull())
    automated = F.coalesce(F.col("comments").contains(AUTOMATED_NOTE), F.lit(False))
    out = r.groupBy("listing_id", F.trunc("_d", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("reviews"), F.count_if(automated).alias("automated")
    )
    return out.withColumn("automated_share", F.col("automated") / F.col("reviews"))


REVIEW_ACTIVITY_SQL = """
WITH r AS (SELECT DISTINCT id, listing_id, nullif(date, 'NA') AS date, nullif(comments, 'NA') AS comments FROM review_raw),
d AS (SELECT *, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS dd FROM r)
SELECT listing_id, CAST(date_trunc('month', dd) AS DATE) AS month, count(*) AS reviews,
       count(*) FILTER (WHERE coalesce(contains(comments, 'This is an automated posting.'), false)) AS automated,
       count(*) FILTER (WHERE coalesce(contains(comments, 'This is an automated posting.'), false)) / CAST(count(*) AS DOUBLE) AS automated_share
FROM d WHERE dd IS NOT NULL GROUP BY 1, 2
"""


def host_portfolio(staged: DataFrame) -> DataFrame:
    """Per host over the latest scrape: listings, cities, mean price and mean rating."""
    lst = report_listings(staged, ["host_id", "city", "price", "review_scores_rating"]).select(
        "host_id", "city", parse_money("price").cast("double").alias("price"),
        parse_whole_number("review_scores_rating").alias("rating"),
    )
    return lst.groupBy("host_id").agg(
        F.count(F.lit(1)).alias("listings"), F.count_distinct("city").alias("cities"),
        F.avg("price").alias("avg_price"), F.avg("rating").alias("avg_rating"),
    )


HOST_PORTFOLIO_SQL = f"""
SELECT host_id, count(*) AS listings, count(DISTINCT city) AS cities, avg(CAST({_PRICE} AS DOUBLE)) AS avg_price,
       avg({_RATING}) AS avg_rating
FROM {_RL} GROUP BY 1
"""


# Response times count toward the within-an-hour share when stated; "N/A" is the
# listings file's text for a host without a stated time.
_NO_RESPONSE_TIME = "N/A"


def host_response_trend(staged: DataFrame) -> DataFrame:
    """Per host and scrape: listings, mean response rate and the share of listings
    whose host answers within an hour, to see whether hosts answer faster over time.

    Exact repeats of a listing row count once.  Rates that are not ``NN%`` are
    null and left out of the mean; the share is over listings with a stated time.
    """
    rows = staged.where(F.col("host_id").isNotNull()).select(
        "host_id", "scrape_id", "id", "host_response_time",
        parse_percent("host_response_rate").alias("rate"),
    ).distinct()
    stated = F.col("host_response_time").isNotNull() & (F.col("host_response_time") != _NO_RESPONSE_TIME)
    return rows.groupBy("host_id", "scrape_id").agg(
        F.count_distinct("id").alias("listings"),
        F.avg("rate").alias("avg_response_rate"),
        F.avg(F.when(stated, (F.col("host_response_time") == "within an hour").cast("double"))).alias(
            "within_hour_share"
        ),
    )


HOST_RESPONSE_TREND_SQL = r"""
WITH r AS (
  SELECT DISTINCT host_id, scrape_id, id, nullif(host_response_time, 'NA') AS t,
         CASE WHEN regexp_full_match(host_response_rate, '\s*[0-9]+(\.[0-9]+)?%\s*')
              THEN CAST(regexp_extract(host_response_rate, '([0-9]+(\.[0-9]+)?)', 1) AS DOUBLE) END AS rate
  FROM listing_raw WHERE host_id IS NOT NULL)
SELECT host_id, scrape_id, count(DISTINCT id) AS listings, avg(rate) AS avg_response_rate,
       avg(CASE WHEN t IS NOT NULL AND t <> 'N/A' THEN CAST(t = 'within an hour' AS DOUBLE) END) AS within_hour_share
FROM r GROUP BY 1, 2
"""
