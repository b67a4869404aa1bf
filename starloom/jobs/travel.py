"""Travel jobs over a landing folder holding the listings, reviews, place and
preference tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.config import new_run_dir
from starloom.operators.quality import check_constraints, union_all
from starloom.plans import scrapes as s
from starloom.plans import travel as t
from starloom.plans import travel_reports as r
from starloom.plans.listing_features import listing_features
from starloom.sources.sinks import write_table
from starloom.sources.tables import read_raw


def _listings(spark: SparkSession, root: str) -> DataFrame:
    return t.stage_listings(read_raw(spark, root, "listing_raw"))


def _reviews(spark: SparkSession, root: str) -> DataFrame:
    return t.stage_reviews(read_raw(spark, root, "review_raw"))


def _places(spark: SparkSession, root: str) -> DataFrame:
    return t.stage_places(read_raw(spark, root, "restaurant_raw"), read_raw(spark, root, "attraction_raw"))


def stage_listings(spark: SparkSession, root: str) -> DataFrame:
    return _listings(spark, root)


def stage_reviews(spark: SparkSession, root: str) -> DataFrame:
    return _reviews(spark, root)


def stage_places(spark: SparkSession, root: str) -> DataFrame:
    return _places(spark, root)


def cities_dimension(spark: SparkSession, root: str) -> DataFrame:
    return t.cities(_listings(spark, root))


def listings_table(spark: SparkSession, root: str) -> DataFrame:
    staged = _listings(spark, root)
    return t.listings(staged, t.cities(staged))


def hosts_table(spark: SparkSession, root: str) -> DataFrame:
    return t.hosts(_listings(spark, root))


def reviews_table(spark: SparkSession, root: str) -> DataFrame:
    return t.reviews(_reviews(spark, root))


def restaurants_table(spark: SparkSession, root: str) -> DataFrame:
    return t.restaurants(read_raw(spark, root, "restaurant_raw"), t.cities(_listings(spark, root)))


def attractions_table(spark: SparkSession, root: str) -> DataFrame:
    return t.attractions(read_raw(spark, root, "attraction_raw"), t.cities(_listings(spark, root)))


def travel_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The six warehouse tables, cities first (the others take its ids)."""
    staged = _listings(spark, root)
    city = t.cities(staged)
    return {
        "cities": city,
        "listings": t.listings(staged, city),
        "hosts": t.hosts(staged),
        "reviews": t.reviews(_reviews(spark, root)),
        "restaurants": t.restaurants(read_raw(spark, root, "restaurant_raw"), city),
        "attractions": t.attractions(read_raw(spark, root, "attraction_raw"), city),
    }


def travel_constraints(tables: dict[str, DataFrame]) -> DataFrame:
    """Key, not-null and length checks of the six tables against their declared DDL."""
    return union_all([
        check_constraints(tables[name], name, [key], not_null, lengths)
        for name, (key, not_null, lengths) in t.TRAVEL_CONSTRAINTS.items()
    ])


def check_travel_constraints(spark: SparkSession, root: str) -> DataFrame:
    return travel_constraints(travel_tables(spark, root))


def build_travel_warehouse(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the six tables (cities first) and return each written table's row count.

    The constraint report is written beside them as ``_constraints``.
    """
    out = out or new_run_dir(spark, "travel_warehouse")
    tables = travel_tables(spark, root)
    write_table(tables["cities"], f"{out}/cities")
    # Later tables take city ids from the stored cities, so ids are fixed once.
    city = spark.read.parquet(f"{out}/cities")
    staged = _listings(spark, root)
    stored = {
        "cities": city,
        "listings": t.listings(staged, city),
        "hosts": tables["hosts"],
        "reviews": tables["reviews"],
        "restaurants": t.restaurants(read_raw(spark, root, "restaurant_raw"), city),
        "attractions": t.attractions(read_raw(spark, root, "attraction_raw"), city),
    }
    for name, df in stored.items():
        if name != "cities":
            write_table(df, f"{out}/{name}")
    written = {name: spark.read.parquet(f"{out}/{name}") for name in stored}
    write_table(travel_constraints(written), f"{out}/_constraints")
    counts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name, df in written.items()
    ]
    return reduce(DataFrame.unionByName, counts)


def _px(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return r.proximity_listings(read_raw(spark, root, "listing_raw")), r.proximity_places(_places(spark, root))


def places_within(spark: SparkSession, root: str, metres: float = 250.0) -> DataFrame:
    return r.places_within(*_px(spark, root), metres)


def nearest_places(spark: SparkSession, root: str, k: int = 3, max_metres: float = 1000.0) -> DataFrame:
    return r.nearest_places(*_px(spark, root), k, max_metres)


def listing_place_counts(spark: SparkSession, root: str, metres: float = 500.0) -> DataFrame:
    return r.listing_place_counts(*_px(spark, root), metres)


def top_neighbourhoods(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    return r.top_neighbourhoods(_listings(spark, root), k)


def listings_vs_attractions(spark: SparkSession, root: str) -> DataFrame:
    return r.listings_vs_attractions(_listings(spark, root), read_raw(spark, root, "attraction_raw"))


def best_listings(spark: SparkSession, root: str, k: int = 10, min_reviews: int = 5) -> DataFrame:
    return r.best_listings(_listings(spark, root), k, min_reviews)


def best_vs_average(spark: SparkSession, root: str, k: int = 10, min_reviews: int = 5) -> DataFrame:
    return r.best_vs_average(_listings(spark, root), k, min_reviews)


def city_segments(spark: SparkSession, root: str) -> DataFrame:
    return r.city_segments(_listings(spark, root))


def approx_price_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return r.approx_price_quantiles(_listings(spark, root))


def text_sentiment(spark: SparkSession, root: str) -> DataFrame:
    return r.text_sentiment(_reviews(spark, root), read_raw(spark, root, "word_polarity"))


def suggest_listings(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    return r.suggest_listings(
        _listings(spark, root), read_raw(spark, root, "traveller_prefs"), r.proximity_places(_places(spark, root)), k
    )


def listing_segments(spark: SparkSession, root: str, k: int = 6, seed: int = 7) -> DataFrame:
    from starloom.plans import travel_models as tm

    return tm.listing_segments(_listings(spark, root), k, seed)


def listing_price_model(spark: SparkSession, root: str) -> DataFrame:
    from starloom.plans import travel_models as tm

    return tm.listing_price_model(_listings(spark, root))


def place_review_polarity(spark: SparkSession, root: str, metres: float = 500.0) -> DataFrame:
    from starloom.plans import travel_models as tm

    return tm.place_review_polarity(
        _listings(spark, root), _reviews(spark, root), _places(spark, root), read_raw(spark, root, "word_polarity"), metres
    )


def listing_recommender(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    from starloom.plans import travel_models as tm

    return tm.listing_recommender(
        _listings(spark, root), _reviews(spark, root), read_raw(spark, root, "traveller_prefs"),
        r.proximity_places(_places(spark, root)), read_raw(spark, root, "word_polarity"), k,
    )


def review_activity(spark: SparkSession, root: str) -> DataFrame:
    return r.review_activity(_reviews(spark, root))


def host_portfolio(spark: SparkSession, root: str) -> DataFrame:
    return r.host_portfolio(_listings(spark, root))


def host_response_trend(spark: SparkSession, root: str) -> DataFrame:
    return r.host_response_trend(_listings(spark, root))


def merge_listing_scrapes(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Merge the archived scrapes one at a time into the stored listings table and return it."""
    return s.merge_scrapes(spark, read_raw(spark, root, "listing_history"), out or new_run_dir(spark, "listing_scrapes"))


def host_superhost_changes(spark: SparkSession, root: str) -> DataFrame:
    return s.host_superhost_changes(read_raw(spark, root, "listing_history"), read_raw(spark, root, "listing_raw"))


def build_listing_features(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the recommender's input table and return it as stored."""
    out = out or new_run_dir(spark, "listing_features")
    features = listing_features(
        _listings(spark, root), _reviews(spark, root), r.proximity_places(_places(spark, root)), read_raw(spark, root, "word_polarity")
    )
    write_table(features, out)
    return spark.read.parquet(out)
