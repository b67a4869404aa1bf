"""Recipe catalogue jobs over a landing folder holding ``recipe_responses``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.config import new_run_dir
from starloom.plans import recipes as c
from starloom.sources.sinks import write_csv, write_table
from starloom.sources.tables import read_raw


def _responses(spark: SparkSession, root: str) -> DataFrame:
    return read_raw(spark, root, "recipe_responses")


def _cat(spark: SparkSession, root: str) -> DataFrame:
    return c.catalogue(_responses(spark, root))


def load_recipe_catalogue(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the catalogue table and return it as stored."""
    out = out or new_run_dir(spark, "recipe_catalogue")
    write_table(_cat(spark, root), out)
    return spark.read.parquet(out)


def facet_values(spark: SparkSession, root: str) -> DataFrame:
    return c.facet_values(_cat(spark, root))


def recipes_by_area(spark: SparkSession, root: str, area: str = "coastal", n: int = 10) -> DataFrame:
    return c.filter_recipes(_cat(spark, root), "area", area, n)


def recipes_by_category(spark: SparkSession, root: str, category: str = "beef", n: int = 0) -> DataFrame:
    return c.filter_recipes(_cat(spark, root), "category", category, n)


def recipes_by_ingredient(spark: SparkSession, root: str, ingredient: str = "garlic", n: int = 0) -> DataFrame:
    return c.filter_recipes(_cat(spark, root), "ingredient", ingredient, n)


def search_recipes(spark: SparkSession, root: str, text: str = "stew") -> DataFrame:
    return c.search_recipes(_cat(spark, root), text)


def recipe_by_id(spark: SparkSession, root: str, meal_id: str = "60001") -> DataFrame:
    return c.recipe_by_id(_cat(spark, root), meal_id)


def random_recipes(spark: SparkSession, root: str, n: int = 5, seed: int = 7) -> DataFrame:
    return c.random_recipes(spark, _cat(spark, root), n, seed)


def recipe_ingredients_long(spark: SparkSession, root: str) -> DataFrame:
    return c.recipe_ingredients_long(_responses(spark, root))


EXPORT_SCHEMA = "idMeal STRING, strMeal STRING, strMealThumb STRING"


def export_category_csv(spark: SparkSession, root: str, category: str = "dessert", out: str | None = None) -> DataFrame:
    """Write one category's recipes as CSV (header, no index) and return the rows read back."""
    out = out or new_run_dir(spark, "category_csv")
    rows = c.filter_recipes(_cat(spark, root), "category", category)
    write_csv(rows, out)
    back = spark.read.schema(EXPORT_SCHEMA).option("header", "true").option("escape", '"').option("multiLine", "true").csv(out)
    return back.orderBy("strMeal", "idMeal")
