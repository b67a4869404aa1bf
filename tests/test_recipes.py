import os

import pytest

from oracle import assert_same, data_dir, duck
from starloom.jobs import recipes as jobs
from starloom.plans import recipes as c

CASES = [
    (jobs.load_recipe_catalogue, c.CATALOGUE_SQL, False),
    (jobs.facet_values, c.FACET_VALUES_SQL, False),
    (jobs.recipes_by_area, c.RECIPES_BY_AREA_SQL, True),
    (jobs.recipes_by_category, c.RECIPES_BY_CATEGORY_SQL, True),
    (jobs.recipes_by_ingredient, c.RECIPES_BY_INGREDIENT_SQL, True),
    (jobs.search_recipes, c.SEARCH_RECIPES_SQL, True),
    (jobs.recipe_by_id, c.RECIPE_BY_ID_SQL, False),
    (jobs.recipe_ingredients_long, c.RECIPE_INGREDIENTS_LONG_SQL, False),
    (jobs.export_category_csv, c.EXPORT_CATEGORY_CSV_SQL, True),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[x[0].__name__ for x in CASES])
def test_recipes_match_reference_sql(spark, folder, job, sql, ordered):
    root = data_dir(folder)
    assert_same(job(spark, root), duck(root), sql, ordered)


def test_random_draws_are_exact_reproducible_and_whole_rows(spark):
    root = data_dir("odd")
    cat = {r.idMeal: r for r in jobs.load_recipe_catalogue(spark, root).collect()}
    a = jobs.random_recipes(spark, root, n=40, seed=7).orderBy("draw").collect()
    b = jobs.random_recipes(spark, root, n=40, seed=7).orderBy("draw").collect()
    assert [r.draw for r in a] == list(range(40))
    assert a == b
    assert len({r.idMeal for r in a}) < 40  # 40 draws from 15 recipes must repeat
    for r in a:
        assert r.asDict() | {"draw": 0} == cat[r.idMeal].asDict() | {"draw": 0}
    other = jobs.random_recipes(spark, root, n=40, seed=8).orderBy("draw").collect()
    assert [r.idMeal for r in other] != [r.idMeal for r in a]


def test_random_draws_cover_the_catalogue_evenly(spark):
    root = data_dir("odd")
    counts = jobs.random_recipes(spark, root, n=15000, seed=3).groupBy("idMeal").count().collect()
    assert len(counts) == 15
    assert all(800 < r["count"] < 1200 for r in counts)


def test_unknown_facet_is_an_error(spark):
    root = data_dir("odd")
    cat = c.catalogue(spark.read.parquet(os.path.join(root, "recipe_responses.parquet")))
    with pytest.raises(ValueError):
        c.facet_values(cat, ("colour",))
    with pytest.raises(ValueError):
        c.filter_recipes(cat, "colour", "red")


def test_empty_export_writes_header_only(spark, scratch_dir):
    root = data_dir("odd")
    out = f"{scratch_dir}/empty_export"
    df = jobs.export_category_csv(spark, root, category="no such category", out=out)
    assert df.count() == 0
    text = "".join(open(f"{out}/{n}").read() for n in os.listdir(out) if n.endswith(".csv"))
    assert text.splitlines()[0] == "idMeal,strMeal,strMealThumb"
