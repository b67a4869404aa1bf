"""The recipe catalogue: saved service responses flattened into one row per recipe,
with filters, search, random draws and a CSV export.

Text matching ignores case; result order is (strMeal, idMeal).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.sample import sample_with_replacement
from starloom.operators.pick import last_per_key

SLOTS = range(1, 21)
RECIPE_FIELDS = (
    "idMeal", "strMeal", "strDrinkAlternate", "strCategory", "strArea", "strInstructions",
    "strMealThumb", "strTags", "strYoutube", "strSource", "dateModified",
)
FACETS = {"category": "strCategory", "area": "strArea", "ingredient": None}


def meals(responses: DataFrame) -> DataFrame:
    """Every recipe element of every response; null or empty lists give no rows."""
    return responses.select("response_id", "received_at", F.inline("meals")).where(F.col("idMeal").isNotNull())


def ingredient_slots() -> Column:
    """The twenty (ingredient, measure) slots in order, trimmed, blank measures null."""
    return F.array(
        *[
            F.struct(
                F.trim(F.col(f"strIngredient{i}")).alias("ingredient"),
                F.nullif(F.trim(F.col(f"strMeasure{i}")), F.lit("")).alias("measure"),
            )
            for i in SLOTS
        ]
    )


def _used(slot: Column) -> Column:
    return slot["ingredient"].isNotNull() & (slot["ingredient"] != F.lit(""))


def catalogue(responses: DataFrame) -> DataFrame:
    """One row per recipe: the copy from the latest response wins.

    ``ingredients`` lists the used slots in order as (ingredient, measure).
    """
    flat = meals(responses).withColumn("ingredients", F.filter(ingredient_slots(), _used))
    keep = [c for c in RECIPE_FIELDS if c != "idMeal"] + ["ingredients"]
    latest = last_per_key(flat, ["idMeal"], ["received_at", "response_id"], keep)
    return latest.select(*RECIPE_FIELDS, "ingredients")


def catalogue_slots(responses: DataFrame) -> DataFrame:
    """The winning copy of each recipe with its raw twenty slot pairs, positions kept."""
    flat = meals(responses).withColumn("slots", ingredient_slots())
    return last_per_key(flat, ["idMeal"], ["received_at", "response_id"], ["slots"])


def recipe_ingredients_long(responses: DataFrame) -> DataFrame:
    """One row per (idMeal, slot) whose ingredient is used."""
    s = catalogue_slots(responses).select("idMeal", F.posexplode("slots").alias("pos", "s"))
    return s.where(_used(F.col("s"))).select(
        "idMeal", (F.col("pos") + 1).cast("int").alias("slot"), F.col("s.ingredient").alias("ingredient"),
        F.col("s.measure").alias("measure"),
    )


def facet_values(cat: DataFrame, facets: tuple[str, ...] = ("category", "area", "ingredient")) -> DataFrame:
    """Distinct values of each facet; ingredients lower-cased.  Unknown facets raise."""
    unknown = [f for f in facets if f not in FACETS]
    if unknown:
        raise ValueError(f"unknown facet(s) {unknown}; expected one of {sorted(FACETS)}")
    parts = []
    for facet in facets:
        if facet == "ingredient":
            values = cat.select(F.explode("ingredients").alias("s")).select(F.lower("s.ingredient").alias("value"))
        else:
            values = cat.select(F.col(FACETS[facet]).alias("value"))
        parts.append(values.where(F.col("value").isNotNull()).distinct().select(F.lit(facet).alias("facet"), "value"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


_ORDER = ("strMeal", "idMeal")
_SHORT = ("idMeal", "strMeal", "strMealThumb")


def _limit(df: DataFrame, n: int | None) -> DataFrame:
    ordered = df.orderBy(*_ORDER)
    return ordered if not n else ordered.limit(n)


def filter_recipes(cat: DataFrame, facet: str, value: str, n: int | None = None) -> DataFrame:
    """Recipes whose category or area equals ``value`` ignoring case, or that use the
    ingredient in any slot; ``n`` of None or 0 means all.  Returns id, name, thumbnail."""
    if facet == "ingredient":
        hit = F.exists("ingredients", lambda s: F.lower(s["ingredient"]) == F.lower(F.lit(value)))
    elif facet in FACETS:
        hit = F.lower(F.col(FACETS[facet])) == F.lower(F.lit(value))
    else:
        raise ValueError(f"unknown facet {facet!r}; expected one of {sorted(FACETS)}")
    return _limit(cat.where(hit).select(*_SHORT), n)


def search_recipes(cat: DataFrame, text: str) -> DataFrame:
    """Full rows whose name contains ``text`` ignoring case."""
    return cat.where(F.lower("strMeal").contains(F.lower(F.lit(text)))).orderBy(*_ORDER)


def recipe_by_id(cat: DataFrame, meal_id: str) -> DataFrame:
    """The full row of one recipe id (text, exact), or no row."""
    return cat.where(F.col("idMeal") == F.lit(meal_id))


def random_recipes(spark: SparkSession, cat: DataFrame, n: int = 1, seed: int = 0) -> DataFrame:
    """``n`` independent uniform draws from the catalogue (repeats allowed), fixed by ``seed``."""
    return sample_with_replacement(
        spark, cat.select(*RECIPE_FIELDS, "ingredients"), n, seed, ["idMeal"]
    )


# ---------------------------------------------------------------- reference SQL

_SLOT_LIST = ", ".join(
    f"{{'ingredient': trim(strIngredient{i}), 'measure': nullif(trim(strMeasure{i}), '')}}" for i in SLOTS
)
_FIELDS = ", ".join(RECIPE_FIELDS)

CATALOGUE_SQL = f"""
WITH m AS (SELECT response_id, received_at, unnest(meals, max_depth := 2) FROM recipe_responses),
c AS (SELECT * FROM m WHERE idMeal IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY idMeal ORDER BY received_at DESC, response_id DESC) = 1)
SELECT {_FIELDS}, list_filter([{_SLOT_LIST}], lambda s: s.ingredient IS NOT NULL AND s.ingredient <> '') AS ingredients
FROM c
"""

FACET_VALUES_SQL = f"""
WITH c AS ({CATALOGUE_SQL})
SELECT DISTINCT 'category' AS facet, strCategory AS value FROM c WHERE strCategory IS NOT NULL
UNION ALL SELECT DISTINCT 'area', strArea FROM c WHERE strArea IS NOT NULL
UNION ALL SELECT DISTINCT 'ingredient', lower(s.ingredient) FROM (SELECT unnest(ingredients) AS s FROM c)
"""

RECIPES_BY_AREA_SQL = f"""
SELECT idMeal, strMeal, strMealThumb FROM ({CATALOGUE_SQL}) WHERE lower(strArea) = lower('coastal')
ORDER BY strMeal, idMeal LIMIT 10
"""

RECIPES_BY_CATEGORY_SQL = f"""
SELECT idMeal, strMeal, strMealThumb FROM ({CATALOGUE_SQL}) WHERE lower(strCategory) = lower('beef')
ORDER BY strMeal, idMeal
"""

RECIPES_BY_INGREDIENT_SQL = f"""
SELECT idMeal, strMeal, strMealThumb FROM ({CATALOGUE_SQL})
WHERE len(list_filter(ingredients, lambda s: lower(s.ingredient) = lower('garlic'))) > 0
ORDER BY strMeal, idMeal
"""

SEARCH_RECIPES_SQL = f"""
SELECT * FROM ({CATALOGUE_SQL}) WHERE contains(lower(strMeal), lower('stew')) ORDER BY strMeal, idMeal
"""

RECIPE_BY_ID_SQL = f"SELECT * FROM ({CATALOGUE_SQL}) WHERE idMeal = '60001'"

RECIPE_INGREDIENTS_LONG_SQL = f"""
WITH m AS (SELECT response_id, received_at, unnest(meals, max_depth := 2) FROM recipe_responses),
c AS (SELECT * FROM m WHERE idMeal IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY idMeal ORDER BY received_at DESC, response_id DESC) = 1),
s AS (SELECT idMeal, unnest(range(1, 21)) AS slot, unnest([{_SLOT_LIST}]) AS x FROM c)
SELECT idMeal, CAST(slot AS INTEGER) AS slot, x.ingredient AS ingredient, x.measure AS measure FROM s
WHERE x.ingredient IS NOT NULL AND x.ingredient <> ''
"""

EXPORT_CATEGORY_CSV_SQL = f"""
SELECT idMeal, strMeal, strMealThumb FROM ({CATALOGUE_SQL}) WHERE lower(strCategory) = lower('dessert')
ORDER BY strMeal, idMeal
"""
