import pytest

from starloom.plans.load_plan import Check, Load, loaded_table, run_load_plan


def test_tables_are_published_only_when_all_checks_pass(spark, scratch_dir):
    rows = {"numbers": spark.range(5)}
    out = f"{scratch_dir}/load_plan"
    steps = [
        Load("small", "SELECT id FROM {numbers} WHERE id < 2"),
        Load("small", "SELECT id FROM {numbers} WHERE id >= 3"),
        Load("top", "SELECT id FROM {small}"),
        Load("top", "SELECT max(id) AS id FROM {small}", replace=True),
        Check("top", "SELECT count(*) FROM {top}", expected=1),
    ]
    report = run_load_plan(spark, rows, steps, out).orderBy("step").collect()
    assert [(r.observed, r.passed) for r in report] == [(2, True), (4, True), (4, True), (1, True), (1, True)]
    assert [r.id for r in loaded_table(spark, out, "top").collect()] == [4]

    failing = [Load("top", "SELECT id FROM {numbers}"), Check("top", "SELECT count(*) FROM {top}", expected=4)]
    report = run_load_plan(spark, rows, failing, out).orderBy("step").collect()
    assert [r.passed for r in report] == [True, False]
    assert [r.id for r in loaded_table(spark, out, "top").collect()] == [4]


def test_nothing_is_readable_before_a_plan_has_passed(spark, scratch_dir):
    out = f"{scratch_dir}/load_plan_failed"
    run_load_plan(spark, {"numbers": spark.range(1)}, [Load("a", "SELECT * FROM {numbers}"), Check("a", "SELECT 1", 2)], out)
    with pytest.raises(FileNotFoundError):
        loaded_table(spark, out, "a")
