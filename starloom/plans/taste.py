"""Which listings suit which travellers, learned from where reviewers stayed.

A latent-factor model gives reviewers who choose alike similar tastes, and
listings chosen by the same people a similar appeal.  A second model learns from
stays that the first has not seen how much that agreement counts beside a
listing's popularity, reviews, price, size and the places around it.

A traveller who only states a preference has no history, so their kind stands in
for them: the reviewers who stayed in that city, room type and size of party.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.text import fold_city
from starloom.operators.ids import assign_ids
from starloom.plans.travel_reports import review_scores
from starloom.sources.sinks import store

#: One in so many stays is held out to measure the model.
HELD_OUT = 5

#: The kind of travellers who state no room type.
ANY_ROOM = "any"


def join_large(left: DataFrame, right: DataFrame, on: str | list[str] | Column, how: str = "inner") -> DataFrame:
    """Join two tables that both grow with reviewers or listings, by shuffling them.

    Their columns are stored in so few bytes that the planner takes them for
    small ones, and would gather a whole table on the driver to broadcast it.
    """
    return left.join(right.hint("merge"), on, how)


def party(guests: Column) -> Column:
    """Size of party: 1 for up to two guests, 2 for up to four, 3 for more."""
    return F.when(guests <= 2, 1).when(guests <= 4, 2).otherwise(3)


def room_wish(room_type: Column) -> Column:
    """A room type as part of a kind of traveller; a null one is any."""
    return F.coalesce(F.concat(F.lit("="), room_type), F.lit(ANY_ROOM))


def with_kind(prefs: DataFrame) -> DataFrame:
    """Preferences with the kind of traveller who has them, ``wish`` and ``party``."""
    return prefs.withColumn("wish", room_wish(F.col("room_type"))).withColumn("party", party(F.col("guests")))


def stays(staged_reviews: DataFrame, lexicon: DataFrame) -> DataFrame:
    """One row per reviewer and listing: the mean ``sentiment`` of the reviews, and a ``weight`` of 1 or more for a good one."""
    scores = review_scores(staged_reviews, lexicon).select("id", "score")
    reviews = staged_reviews.where(F.col("reviewer_id").isNotNull() & F.col("listing_id").isNotNull()).dropDuplicates(["id"])
    scored = join_large(reviews.select("id", "reviewer_id", "listing_id"), scores, "id", "left")
    mean = F.coalesce(F.avg("score"), F.lit(0.0))
    return scored.groupBy("reviewer_id", "listing_id").agg(
        mean.alias("sentiment"), (1 + F.greatest(F.lit(0.0), mean)).alias("weight")
    )


@dataclass
class Taste:
    """Factors of reviewers (``reviewer_id, taste``) and of listings (``listing_id, appeal``)."""

    reviewers: DataFrame
    listings: DataFrame


def dot(a: str, b: str) -> Column:
    """How well a taste and an appeal agree."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: x.cast("double") * y), F.lit(0.0), lambda total, x: total + x)


def fit_taste(found: DataFrame, rank: int = 8, reg: float = 1.0, alpha: float = 2.0, seed: int = 7) -> Taste:
    """Fit the factors on stays; nobody and nothing without a stay has any.

    The model numbers its rows with 32 bits, so reviewers and listings are
    numbered from 1 first.
    """
    reviewers = store(assign_ids(found.select("reviewer_id").distinct(), ["reviewer_id"], "user"), "taste-reviewers")
    listings = store(assign_ids(found.select("listing_id").distinct(), ["listing_id"], "item"), "taste-listings")
    numbered = join_large(join_large(found, reviewers, "reviewer_id"), listings, "listing_id").select(
        F.col("user").cast("int"), F.col("item").cast("int"), F.col("weight").cast("float")
    )
    if numbered.isEmpty():
        none = F.array().cast("array<float>")
        return Taste(reviewers.select("reviewer_id", none.alias("taste")), listings.select("listing_id", none.alias("appeal")))
    model = ALS(
        userCol="user", itemCol="item", ratingCol="weight", implicitPrefs=True, rank=rank, regParam=reg, alpha=alpha, maxIter=10,
        seed=seed, checkpointInterval=5,
    ).fit(store(numbered, "taste-stays"))
    users = join_large(reviewers, model.userFactors, F.col("user") == F.col("id")).select("reviewer_id", F.col("features").alias("taste"))
    items = join_large(listings, model.itemFactors, F.col("item") == F.col("id")).select("listing_id", F.col("features").alias("appeal"))
    return Taste(store(users, "taste-factors"), store(items, "taste-appeals"))


def kinds_of_travellers(taste: Taste, found: DataFrame, listings: DataFrame) -> DataFrame:
    """The mean taste of each kind: ``city, wish, party, taste``.

    A stay counts for the listing's room type and for any, and for its size and
    for all sizes (party 0).
    """
    kinds = listings.select(
        "listing_id", "city", F.explode(F.array_distinct(F.array(F.lit(ANY_ROOM), room_wish(F.col("room_type"))))).alias("wish"),
        party(F.col("accommodates")).alias("own"),
    ).select("listing_id", "city", "wish", F.explode(F.array(F.lit(0), F.col("own"))).alias("party"))
    each = join_large(join_large(found, taste.reviewers, "reviewer_id"), kinds, "listing_id")
    means = each.select("city", "wish", "party", F.posexplode("taste").alias("factor", "value")).groupBy("city", "wish", "party", "factor").agg(
        F.avg(F.col("value").cast("double")).alias("mean")
    )
    # As many values as the model has factors.
    return means.groupBy("city", "wish", "party").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("factor", "mean"))), lambda x: x["mean"]).alias("taste")
    )


def asked_kinds(prefs: DataFrame) -> DataFrame:
    """The kinds of travellers that ask for each city."""
    return with_kind(prefs.where(F.col("city").isNotNull())).select(fold_city("city").alias("city"), "wish", "party").distinct()


def affinities(taste: Taste, found: DataFrame, listings: DataFrame, prefs: DataFrame) -> DataFrame:
    """How each listing suits each kind of traveller that asks for its city: ``listing_id, wish, party, affinity``.

    A kind without stays has the taste of all who stayed in the city.  Only
    listings of the wished room type are scored; one without a stay has none.
    """
    asked = asked_kinds(prefs)
    kinds = store(kinds_of_travellers(taste, found, listings), "traveller-kinds")
    overall = kinds.where((F.col("wish") == ANY_ROOM) & (F.col("party") == 0)).select("city", F.col("taste").alias("_city_taste"))
    tastes = asked.join(kinds, ["city", "wish", "party"], "left").join(overall, "city").withColumn("taste", F.coalesce("taste", "_city_taste"))
    offered = join_large(listings.select("listing_id", "city", "room_type"), taste.listings, "listing_id")
    suits = F.col("wish").isin(ANY_ROOM) | (F.col("wish") == room_wish(F.col("room_type")))
    return offered.join(tastes, "city").where(suits).select("listing_id", "wish", "party", dot("taste", "appeal").alias("affinity"))


#: What a listing is judged by, besides how it suits the traveller's taste.
LISTING_FEATURES = ["popularity", "sentiment", "nearby", "log_price", "size", "entire_home"]
FEATURES = ["affinity", *LISTING_FEATURES]


def listing_features(listings: DataFrame, nearby: DataFrame, known: DataFrame) -> DataFrame:
    """The features of each listing at each radius of ``nearby``; reviews count only as far as they are ``known``."""
    reviewed = known.groupBy("listing_id").agg(F.log1p(F.count(F.lit(1))).alias("popularity"), F.avg("sentiment").alias("sentiment"))
    return join_large(join_large(listings, nearby, "listing_id"), reviewed, "listing_id", "left").select(
        "listing_id", "city", "room_type", "accommodates", "price", "radius_m",
        F.coalesce("popularity", F.lit(0.0)).alias("popularity"), F.coalesce("sentiment", F.lit(0.0)).alias("sentiment"),
        F.log1p("nearby_places").alias("nearby"), F.log1p(F.col("price").cast("double")).alias("log_price"),
        F.col("accommodates").cast("double").alias("size"), F.coalesce((F.col("room_type") == "Entire home/apt").cast("double"), F.lit(0.0)).alias("entire_home"),
    )


def choices(held: DataFrame, taste: Taste, features: DataFrame) -> DataFrame:
    """Each held-out stay beside a listing drawn evenly from all: the difference in every feature.

    ``features`` has one row per listing.  Every second pair is turned round, so
    ``label`` tells whether the first of the two was chosen.
    """
    appealing = join_large(features, taste.listings, "listing_id", "left").select("listing_id", *LISTING_FEATURES, "appeal")
    items = store(assign_ids(appealing, ["listing_id"], "item"), "choice-items")
    drawn = F.pmod(F.xxhash64("listing_id", "reviewer_id", F.lit(1)), F.lit(max(1, items.count()))) + 1
    other = items.select("item", *[F.col(c).alias(f"_{c}") for c in (*LISTING_FEATURES, "appeal")])
    known = join_large(held.select("reviewer_id", "listing_id"), taste.reviewers, "reviewer_id", "left")
    pairs = join_large(known, items.drop("item"), "listing_id")
    turned = F.pmod(F.xxhash64("reviewer_id", "listing_id", F.lit(2)), F.lit(2))
    suits = lambda appeal: F.coalesce(dot("taste", appeal), F.lit(0.0))
    sign = F.when(turned == 1, -1.0).otherwise(1.0)
    differences = [((suits("appeal") - suits("_appeal")) * sign).alias("affinity"), *[((F.col(c) - F.col(f"_{c}")) * sign).alias(c) for c in LISTING_FEATURES]]
    return join_large(pairs.withColumn("item", drawn), other, "item").select("reviewer_id", "listing_id", (1.0 - turned).alias("label"), *differences)


def fit_choice(pairs: DataFrame) -> dict[str, float]:
    """How much each feature counts when travellers choose; nothing does without two kinds of pairs."""
    if pairs.select("label").distinct().count() < 2:
        return dict.fromkeys(FEATURES, 0.0)
    # Between two listings only differences count, so there is no intercept.
    data = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(pairs)
    model = LogisticRegression(fitIntercept=False, regParam=0.001, maxIter=50).fit(data)
    return dict(zip(FEATURES, map(float, model.coefficients)))


def utility(weights: dict[str, float]) -> Column:
    """The value of a row of features to its traveller."""
    return sum((F.col(c) * w for c, w in weights.items()), F.lit(0.0))


@dataclass
class Recommender:
    """A fitted model: the tastes, the weights of the features, and the pairs kept to measure it."""

    taste: Taste
    known: DataFrame
    weights: dict[str, float]
    test: DataFrame

    def accuracy(self) -> dict[str, float]:
        """How often the chosen one of two listings is ranked first, by the model and by popularity; ties count half."""
        right = lambda value: F.avg(F.when(value == 0, 0.5).otherwise(((value > 0) == (F.col("label") == 1)).cast("double")))
        return self.test.agg(
            right(utility(self.weights)).alias("model"), right(F.col("popularity")).alias("popularity"), F.count(F.lit(1)).alias("pairs")
        ).first().asDict()


def fit_recommender(found: DataFrame, listings: DataFrame, nearby: DataFrame) -> Recommender:
    """Learn tastes from four stays in five, and the weights from half of the rest.

    ``nearby`` has the places near each listing at one radius.
    """
    part = F.pmod(F.xxhash64("reviewer_id", "listing_id"), F.lit(2 * HELD_OUT))
    known = store(found.where(part > 1), "taste-known")
    taste = fit_taste(known)
    features = listing_features(listings, nearby, known)
    pairs = store(choices(found.where(part <= 1), taste, features).withColumn("test", part == 1), "choices")
    return Recommender(taste, known, fit_choice(pairs.where("not test")), pairs.where("test"))


def scored_listings(model: Recommender, listings: DataFrame, nearby: DataFrame, prefs: DataFrame) -> DataFrame:
    """The ``score`` of each listing at each radius for each kind of traveller (``wish, party``) that asks for its city."""
    features = listing_features(listings, nearby, model.known)
    suits = F.col("wish").isin(ANY_ROOM) | (F.col("wish") == room_wish(F.col("room_type")))
    asked = features.join(asked_kinds(prefs), "city").where(suits)
    known = affinities(model.taste, model.known, listings, prefs)
    return join_large(asked, known, ["listing_id", "wish", "party"], "left").fillna(0.0, ["affinity"]).select(
        "listing_id", "city", "room_type", "accommodates", "price", "radius_m", "wish", "party", utility(model.weights).alias("score")
    )
