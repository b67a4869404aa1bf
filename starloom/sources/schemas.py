"""Declared schemas of the raw inputs, as Spark DDL.

Every reader applies one of these instead of inferring types, so a scan reads
only the columns a job needs and a change in the files cannot silently change
the types downstream.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

_RECIPE_SLOTS = ", ".join(
    [f"strIngredient{i} STRING" for i in range(1, 21)] + [f"strMeasure{i} STRING" for i in range(1, 21)]
)

# One JSON object per song file.
SONG_FILE = (
    "num_songs INT, artist_id STRING, artist_latitude DOUBLE, artist_longitude DOUBLE, "
    "artist_location STRING, artist_name STRING, song_id STRING, title STRING, "
    "duration DOUBLE, year INT"
)

# One JSON line per activity-log event.  userId stays text: logged-out rows carry "".
LISTEN_LOG = (
    "artist STRING, auth STRING, firstName STRING, gender STRING, itemInSession INT, "
    "lastName STRING, length DOUBLE, level STRING, location STRING, method STRING, "
    "page STRING, registration DOUBLE, sessionId BIGINT, song STRING, status INT, "
    "ts BIGINT, userAgent STRING, userId STRING"
)

# The daily event CSV export, every field as written.
EVENT_CSV = (
    "artist STRING, auth STRING, firstName STRING, gender STRING, itemInSession STRING, "
    "lastName STRING, length STRING, level STRING, location STRING, method STRING, "
    "page STRING, registration STRING, sessionId STRING, song STRING, status STRING, "
    "ts STRING, userId STRING"
)

# The archive of earlier monthly scrapes, with the columns that change.
LISTING_HISTORY = (
    "id BIGINT, scrape_id BIGINT, last_scraped STRING, host_id BIGINT, host_is_superhost STRING, price STRING, "
    "number_of_reviews INT, review_scores_rating STRING, availability_365 INT"
)

# The listings export, in file column order.
LISTING = (
    "id BIGINT, listing_url STRING, scrape_id BIGINT, last_scraped STRING, name STRING, "
    "summary STRING, space STRING, description STRING, neighborhood_overview STRING, "
    "host_id BIGINT, host_url STRING, host_name STRING, host_since STRING, "
    "host_location STRING, host_about STRING, host_response_time STRING, "
    "host_response_rate STRING, host_acceptance_rate STRING, host_is_superhost STRING, "
    "host_listings_count STRING, host_identity_verified STRING, street STRING, "
    "neighbourhood STRING, neighbourhood_cleansed STRING, city STRING, state STRING, "
    "country_code STRING, country STRING, latitude DOUBLE, longitude DOUBLE, "
    "property_type STRING, room_type STRING, accommodates INT, bathrooms STRING, "
    "bedrooms STRING, beds STRING, amenities STRING, square_feet STRING, price STRING, "
    "cleaning_fee STRING, minimum_nights INT, availability_365 INT, number_of_reviews INT, "
    "first_review STRING, last_review STRING, review_scores_rating STRING, "
    "reviews_per_month STRING, instant_bookable STRING, cancellation_policy STRING"
)

# The reviews export.
REVIEW = (
    "listing_id BIGINT, id BIGINT, date STRING, reviewer_id BIGINT, reviewer_name STRING, "
    "comments STRING"
)

# Restaurants and attractions share one shape.
PLACE = (
    "address STRING, category STRING, id STRING, lat DOUBLE, lng DOUBLE, location STRING, "
    "name STRING, originalid STRING, polarity STRING, subcategory STRING, details STRING, "
    "reviews STRING"
)

TRAVELLER_PREFS = (
    "pref_id BIGINT, submitted_at TIMESTAMP, city STRING, room_type STRING, guests INT, "
    "budget_min DECIMAL(12,2), budget_max DECIMAL(12,2), radius_m INT"
)

WORD_POLARITY = "word STRING, score DOUBLE"

RECIPE = (
    "idMeal STRING, strMeal STRING, strDrinkAlternate STRING, strCategory STRING, "
    "strArea STRING, strInstructions STRING, strMealThumb STRING, strTags STRING, "
    f"strYoutube STRING, {_RECIPE_SLOTS}, strSource STRING, dateModified STRING"
)

# A saved response of the recipe service: the request and its {"meals": [...]} body.
RECIPE_RESPONSE = (
    f"response_id BIGINT, request STRING, received_at TIMESTAMP, meals ARRAY<STRUCT<{RECIPE.replace(' STRING', ': STRING')}>>"
)

# The raw tables of a landing folder and the schema each is read with.  The
# lineage column (the file that delivered a row) is part of the landed table.
RAW_TABLES = {
    "song_files": SONG_FILE + ", file_path STRING",
    "listen_log": LISTEN_LOG + ", file_path STRING",
    "event_csv": EVENT_CSV + ", file_name STRING",
    "listing_raw": LISTING,
    "listing_history": LISTING_HISTORY,
    "review_raw": REVIEW,
    "restaurant_raw": PLACE,
    "attraction_raw": PLACE,
    "traveller_prefs": TRAVELLER_PREFS,
    "word_polarity": WORD_POLARITY,
    "recipe_responses": RECIPE_RESPONSE,
}


def struct(ddl: str) -> StructType:
    """The StructType of a DDL column list."""
    return StructType.fromDDL(ddl)
