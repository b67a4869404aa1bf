"""The normalised travel warehouse: cities, listings, hosts, reviews, restaurants
and attractions, built from the listings and reviews exports and the place files.

The exports write ``NA`` for a missing value; staging turns exactly that text
into null in string columns and leaves everything else as written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from starloom.functions.text import (
    fold_city,
    na_to_null,
    parse_digits_int,
    parse_iso_date,
    parse_money,
    parse_number,
)
from starloom.operators.ids import assign_ids
from starloom.operators.pick import first_per_key, last_per_key


def _null_markers(df: DataFrame) -> DataFrame:
    return df.select(
        *[
            na_to_null(f.name).alias(f.name) if isinstance(f.dataType, StringType) else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def stage_listings(raw: DataFrame) -> DataFrame:
    """Listings rows with the missing-value marker read as null in string columns."""
    return _null_markers(raw)


def stage_reviews(raw: DataFrame) -> DataFrame:
    """Review rows with ``date`` and ``comments`` null when exactly the marker."""
    return raw.withColumn("date", na_to_null("date")).withColumn("comments", na_to_null("comments"))


def stage_places(restaurants: DataFrame, attractions: DataFrame) -> DataFrame:
    """Restaurants and attractions in one table; polarity parsed as a double."""
    both = restaurants.unionByName(attractions)
    return both.withColumn("polarity", parse_number("polarity"))


def latest_listings(staged: DataFrame, cols: list[str]) -> DataFrame:
    """One row per listing id from its greatest ``scrape_id``."""
    return last_per_key(staged, ["id"], ["scrape_id"], [c for c in cols if c != "id"])


CITY_COLUMNS = ("city_name", "state", "country_code", "country_name")


def _city_parts(df: DataFrame) -> list[Column]:
    return [
        F.lower("city").alias("city_name"), F.lower("state").alias("state"),
        F.upper("country_code").alias("country_code"), F.lower("country").alias("country_name"),
    ]


def cities(staged: DataFrame) -> DataFrame:
    """Every distinct (city, state, country code, country) spelling, ids from 0
    in the order of the spelling's columns (nulls first)."""
    spellings = staged.where(F.col("city").isNotNull()).select(*_city_parts(staged)).distinct()
    order = [F.col(c).asc_nulls_first() for c in CITY_COLUMNS]
    return assign_ids(spellings, order, "city_id", start=0).select("city_id", *CITY_COLUMNS)


def listings(staged: DataFrame, city_table: DataFrame) -> DataFrame:
    """One row per listing from its latest scrape, with parsed price and city id."""
    cols = [
        "id", "name", "summary", "space", "description", "room_type", "price", "host_id",
        "neighbourhood_cleansed", "neighborhood_overview", "latitude", "longitude",
        "city", "state", "country_code", "country",
    ]
    latest = latest_listings(staged.select(*cols, "scrape_id"), cols)
    parts = dict(zip(CITY_COLUMNS, _city_parts(latest)))
    keyed = latest.select("*", *[parts[c].alias(f"_k_{c}") for c in CITY_COLUMNS])
    ids = city_table.select(*[F.col(c).alias(f"_c_{c}") for c in CITY_COLUMNS], "city_id")
    cond = F.col("_k_city_name") == F.col("_c_city_name")
    for c in CITY_COLUMNS[1:]:
        cond = cond & F.col(f"_k_{c}").eqNullSafe(F.col(f"_c_{c}"))
    joined = keyed.join(ids, cond, "left")
    return joined.select(
        F.col("id").alias("listing_id"), F.col("name").alias("listing_name"), "summary", "space",
        "description", "room_type", parse_money("price").alias("price"), "host_id",
        F.col("neighbourhood_cleansed").alias("neighbourhood"),
        F.col("neighborhood_overview").alias("neighbourhood_overview"),
        F.col("latitude").alias("listing_lat"), F.col("longitude").alias("listing_long"), "city_id",
    )


HOST_COLUMNS = (
    "host_name", "host_since", "host_location", "host_about", "host_response_time",
    "host_response_rate", "host_acceptance_rate", "host_is_superhost", "host_listings_count",
    "host_identity_verified",
)


def hosts(staged: DataFrame) -> DataFrame:
    """One row per host from the host's row with the greatest (scrape_id, id)."""
    h = last_per_key(staged, ["host_id"], ["scrape_id", "id"], list(HOST_COLUMNS))
    return h.select(
        "host_id", "host_name", parse_iso_date("host_since").alias("host_since"), "host_location",
        "host_about", "host_response_time", "host_response_rate", "host_acceptance_rate",
        "host_is_superhost", parse_digits_int("host_listings_count").alias("host_listings_count"),
        "host_identity_verified",
    )


def reviews(staged_reviews: DataFrame) -> DataFrame:
    """One row per review id with a parsed date; exact repeats collapse."""
    once = staged_reviews.dropDuplicates(["id"])
    return once.select(
        F.col("id").alias("review_id"), "listing_id", parse_iso_date("date").alias("date"),
        "reviewer_id", "reviewer_name", "comments",
    )


def _city_ids_by_name(city_table: DataFrame) -> DataFrame:
    return city_table.groupBy(F.col("city_name").alias("_city_name")).agg(F.min("city_id").alias("city_id"))


def _places_in_cities(places: DataFrame, city_table: DataFrame) -> DataFrame:
    known = places.join(_city_ids_by_name(city_table), F.lower("location") == F.col("_city_name"))
    return first_per_key(
        known, ["originalid"], ["id"], ["name", "subcategory", "lat", "lng", "address", "city_id"]
    )


def restaurants(places: DataFrame, city_table: DataFrame) -> DataFrame:
    """Each restaurant in a known city, with the lowest city id of that name."""
    p = _places_in_cities(places, city_table)
    return p.select(
        F.col("originalid").alias("restaurant_id"), F.col("name").alias("restaurant_name"),
        F.col("subcategory").alias("restaurant_category"), F.col("lat").alias("restaurant_lat"),
        F.col("lng").alias("restaurant_long"), F.col("address").alias("restaurant_address"), "city_id",
    )


def attractions(places: DataFrame, city_table: DataFrame) -> DataFrame:
    """Each attraction in a known city, with the lowest city id of that name."""
    p = _places_in_cities(places, city_table)
    return p.select(
        F.col("originalid").alias("attraction_id"), F.col("name").alias("attraction_name"),
        F.col("subcategory").alias("attraction_category"), F.col("lat").alias("attraction_lat"),
        F.col("lng").alias("attraction_long"), "city_id",
    )


def report_listings(staged: DataFrame, cols: list[str]) -> DataFrame:
    """Latest listings with a known city, ``city`` folded to trimmed lower case."""
    latest = latest_listings(staged.select("id", "scrape_id", *[c for c in cols if c not in ("id", "scrape_id")]), cols)
    return latest.withColumn("city", fold_city("city")).where(F.col("city").isNotNull())


# ---------------------------------------------------------------- reference SQL

_NA = "nullif({0}, 'NA')"
LATEST_LISTINGS_SQL = "SELECT * FROM listing_raw QUALIFY row_number() OVER (PARTITION BY id ORDER BY scrape_id DESC) = 1"

CITIES_SQL = """
WITH s AS (
  SELECT DISTINCT lower(nullif(city, 'NA')) AS city_name, lower(nullif(state, 'NA')) AS state,
         upper(nullif(country_code, 'NA')) AS country_code, lower(nullif(country, 'NA')) AS country_name
  FROM listing_raw WHERE nullif(city, 'NA') IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY city_name NULLS FIRST, state NULLS FIRST, country_code NULLS FIRST,
                              country_name NULLS FIRST) - 1 AS BIGINT) AS city_id, *
FROM s
"""

LISTINGS_TABLE_SQL = f"""
WITH l AS ({LATEST_LISTINGS_SQL}), c AS ({CITIES_SQL})
SELECT l.id AS listing_id, nullif(l.name, 'NA') AS listing_name, nullif(summary, 'NA') AS summary,
       nullif(space, 'NA') AS space, nullif(description, 'NA') AS description, nullif(room_type, 'NA') AS room_type,
       TRY_CAST(regexp_replace(nullif(price, 'NA'), '[$,]', '', 'g') AS DECIMAL(12,2)) AS price, host_id,
       nullif(neighbourhood_cleansed, 'NA') AS neighbourhood, nullif(neighborhood_overview, 'NA') AS neighbourhood_overview,
       latitude AS listing_lat, longitude AS listing_long, c.city_id
FROM l LEFT JOIN c ON lower(nullif(l.city, 'NA')) = c.city_name
  AND lower(nullif(l.state, 'NA')) IS NOT DISTINCT FROM c.state
  AND upper(nullif(l.country_code, 'NA')) IS NOT DISTINCT FROM c.country_code
  AND lower(nullif(l.country, 'NA')) IS NOT DISTINCT FROM c.country_name
"""

_ISO_DATE = "CASE WHEN regexp_full_match({0}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN CAST(try_strptime({0}, '%Y-%m-%d') AS DATE) END"

HOSTS_TABLE_SQL = f"""
WITH h AS (SELECT * FROM listing_raw QUALIFY row_number() OVER (PARTITION BY host_id ORDER BY scrape_id DESC, id DESC) = 1)
SELECT host_id, nullif(host_name, 'NA') AS host_name, {_ISO_DATE.format("nullif(host_since, 'NA')")} AS host_since,
       nullif(host_location, 'NA') AS host_location, nullif(host_about, 'NA') AS host_about,
       nullif(host_response_time, 'NA') AS host_response_time, nullif(host_response_rate, 'NA') AS host_response_rate,
       nullif(host_acceptance_rate, 'NA') AS host_acceptance_rate, nullif(host_is_superhost, 'NA') AS host_is_superhost,
       CASE WHEN regexp_full_match(host_listings_count, '[0-9]+') THEN TRY_CAST(host_listings_count AS INTEGER) END
         AS host_listings_count,
       nullif(host_identity_verified, 'NA') AS host_identity_verified
FROM h
"""

REVIEWS_TABLE_SQL = f"""
SELECT DISTINCT id AS review_id, listing_id, {_ISO_DATE.format("nullif(date, 'NA')")} AS date, reviewer_id,
       reviewer_name, nullif(comments, 'NA') AS comments
FROM review_raw
"""

_PLACES_IN_CITIES = f"""
WITH c AS ({CITIES_SQL}), cn AS (SELECT city_name, min(city_id) AS city_id FROM c GROUP BY 1),
k AS (SELECT p.*, cn.city_id FROM {{table}} p JOIN cn ON lower(p.location) = cn.city_name
      QUALIFY row_number() OVER (PARTITION BY originalid ORDER BY id) = 1)
"""

RESTAURANTS_TABLE_SQL = _PLACES_IN_CITIES.format(table="restaurant_raw") + """
SELECT originalid AS restaurant_id, name AS restaurant_name, subcategory AS restaurant_category,
       lat AS restaurant_lat, lng AS restaurant_long, address AS restaurant_address, city_id FROM k
"""

ATTRACTIONS_TABLE_SQL = _PLACES_IN_CITIES.format(table="attraction_raw") + """
SELECT originalid AS attraction_id, name AS attraction_name, subcategory AS attraction_category,
       lat AS attraction_lat, lng AS attraction_long, city_id FROM k
"""

_STRING_LISTING_COLUMNS = (
    "listing_url", "last_scraped", "name", "summary", "space", "description", "neighborhood_overview",
    "host_url", "host_name", "host_since", "host_location", "host_about", "host_response_time",
    "host_response_rate", "host_acceptance_rate", "host_is_superhost", "host_listings_count",
    "host_identity_verified", "street", "neighbourhood", "neighbourhood_cleansed", "city", "state",
    "country_code", "country", "property_type", "room_type", "bathrooms", "bedrooms", "beds", "amenities",
    "square_feet", "price", "cleaning_fee", "first_review", "last_review", "review_scores_rating",
    "reviews_per_month", "instant_bookable", "cancellation_policy",
)

STAGE_LISTINGS_SQL = (
    "SELECT * REPLACE ("
    + ", ".join(f"nullif({c}, 'NA') AS {c}" for c in _STRING_LISTING_COLUMNS)
    + ") FROM listing_raw"
)

STAGE_REVIEWS_SQL = "SELECT * REPLACE (nullif(date, 'NA') AS date, nullif(comments, 'NA') AS comments) FROM review_raw"

_NUMBER = "CASE WHEN regexp_full_match(trim(polarity), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(polarity) AS DOUBLE) END"
STAGE_PLACES_SQL = f"""
SELECT * REPLACE ({_NUMBER} AS polarity) FROM restaurant_raw
UNION ALL SELECT * REPLACE ({_NUMBER} AS polarity) FROM attraction_raw
"""

_TABLE_SQL = {
    "cities": CITIES_SQL,
    "listings": LISTINGS_TABLE_SQL,
    "hosts": HOSTS_TABLE_SQL,
    "reviews": REVIEWS_TABLE_SQL,
    "restaurants": RESTAURANTS_TABLE_SQL,
    "attractions": ATTRACTIONS_TABLE_SQL,
}

BUILD_TRAVEL_WAREHOUSE_SQL = "\nUNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM ({sql})" for name, sql in _TABLE_SQL.items()
)

# Declared constraints of the six tables: key, not-null columns, text lengths.
TRAVEL_CONSTRAINTS = {
    "cities": ("city_id", ["city_name", "country_code", "country_name"],
               {"city_name": 100, "country_code": 5, "country_name": 20}),
    "listings": ("listing_id", ["listing_name", "price", "host_id", "listing_lat", "listing_long", "city_id"],
                 {"room_type": 20}),
    "hosts": ("host_id", ["host_name", "host_since"], {"host_response_rate": 4}),
    "reviews": ("review_id", ["review_id", "listing_id", "date", "reviewer_id", "reviewer_name", "comments"],
                {"reviewer_name": 100}),
    "restaurants": ("restaurant_id", ["restaurant_name", "restaurant_lat", "restaurant_long", "city_id"], {}),
    "attractions": ("attraction_id", ["attraction_name", "attraction_lat", "attraction_long", "city_id"], {}),
}


def _constraint_sql() -> str:
    parts = []
    for name, (key, not_null, lengths) in TRAVEL_CONSTRAINTS.items():
        src = f"({_TABLE_SQL[name]})"
        parts.append(f"SELECT '{name}', '{key}', 'duplicate_key', count(*) - count(DISTINCT {key}) FROM {src}")
        parts += [f"SELECT '{name}', '{c}', 'null', count(*) FILTER (WHERE {c} IS NULL) FROM {src}" for c in not_null]
        parts += [
            f"SELECT '{name}', '{c}', 'too_long', count(*) FILTER (WHERE length({c}) > {n}) FROM {src}"
            for c, n in lengths.items()
        ]
    body = "\nUNION ALL ".join(parts)
    return (
        "SELECT table_name, column_name, check_name, CAST(v AS BIGINT) AS violations, v = 0 AS passed FROM (\n"
        + body.replace("SELECT '", "SELECT '", 1)
        + "\n) AS c(table_name, column_name, check_name, v)"
    )


CHECK_TRAVEL_CONSTRAINTS_SQL = _constraint_sql()
