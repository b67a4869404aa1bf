from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starloom.operators.ids import assign_ids
from starloom.operators.upsert import insert_ignore, upsert_columns, upsert_rows

SCHEMA = "k INT, v STRING, lvl STRING, t INT"

rows_strategy = st.lists(
    st.tuples(st.integers(0, 4), st.sampled_from(["a", "b", None]), st.sampled_from(["free", "paid", None]),
              st.integers(0, 1000)),
    max_size=25, unique_by=lambda r: r[3],
)


def _sorted(df):
    return sorted(df.collect(), key=repr)


@settings(max_examples=15, deadline=None)
@given(stored=rows_strategy, new=rows_strategy)
def test_upserts_are_idempotent_and_follow_their_rules(spark, stored, new):
    target = insert_ignore(spark.createDataFrame([], SCHEMA), spark.createDataFrame(stored, SCHEMA), ["k"], ["t"])
    batch = spark.createDataFrame(new, SCHEMA)
    ins = insert_ignore(target, batch, ["k"], ["t"])
    assert _sorted(insert_ignore(ins, batch, ["k"], ["t"])) == _sorted(ins)
    stored_keys = {r.k: r for r in target.collect()}
    first_new = {}
    for r in sorted(new, key=lambda r: r[3]):
        first_new.setdefault(r[0], r)
    for r in ins.collect():
        want = stored_keys.get(r.k) or first_new[r.k]
        assert tuple(r) == tuple(want)
    up = upsert_rows(target, batch, ["k"], ["t"])
    last_new = {r[0]: r for r in sorted(new, key=lambda r: r[3])}
    for r in up.collect():
        assert tuple(r) == tuple(last_new.get(r.k) or stored_keys[r.k])
    cols = upsert_columns(target, batch, ["k"], ["lvl"], ["t"])
    assert _sorted(upsert_columns(cols, batch, ["k"], ["lvl"], ["t"])) == _sorted(cols)
    for r in cols.collect():
        first = stored_keys.get(r.k) or first_new[r.k]
        last = last_new.get(r.k) or stored_keys[r.k]
        assert (r.v, r.t) == (first[1], first[3]) and r.lvl == last[2]


@settings(max_examples=10, deadline=None)
@given(values=st.lists(st.integers(0, 10_000), max_size=60, unique=True), parts=st.integers(1, 7))
def test_ids_are_consecutive_in_order_whatever_the_partitioning(spark, values, parts):
    df = spark.createDataFrame([(v,) for v in values], "x INT").repartition(parts)
    out = assign_ids(df, ["x"], "id", start=1).collect()
    assert sorted((r.x, r.id) for r in out) == [(v, i + 1) for i, v in enumerate(sorted(values))]
