import hashlib

import pytest
from pyspark.sql import functions as F

from starloom.llm import manifest

COLUMNS = ["doc_id", "lang", "text"]


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def field(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def plain_tree(nodes):
    """Root of one tree and the siblings of each leaf, level by level."""
    siblings, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[i : i + 8] for i in range(0, len(nodes), 8)]
        for leaf, place in enumerate(at):
            run = runs[place // 8]
            siblings[leaf].append((run[: place % 8], run[place % 8 + 1 :]))
        nodes, at = [digest(*run) for run in runs], [place // 8 for place in at]
    return nodes[0], siblings


def plain(rows, changed):
    """Every row's manifest values with all nodes in memory."""
    trees = {}
    for row in rows:
        trees.setdefault(row[1], []).append((row[0] is not None, row[0] or 0, digest(*map(field, row)), row))
    names = sorted(trees, key=lambda n: (n is not None, (n or "").encode()))
    built = {n: plain_tree([leaf for *_, leaf, _ in sorted(trees[n], key=lambda r: r[:3])]) for n in names}
    root, upper = plain_tree([built[n][0] for n in names])
    out = []
    for name, above in zip(names, upper):
        subroot, siblings = built[name]
        for (*_, leaf, row), below in zip(sorted(trees[name], key=lambda r: r[:3]), siblings):
            path = below + above
            end = digest(*map(field, (*row[:2], "changed"))) if row[0] in changed else leaf
            for before, after in path:
                end = digest(*before, end, *after)
            proof = digest(*(x for before, after in path for x in before + after))
            out.append((row[0], leaf, subroot, root, proof, end, end == root))
    return sorted(out, key=repr)


def verified(spark, rows, changed):
    df = spark.createDataFrame([(*r, 1) for r in rows], "doc_id BIGINT, lang STRING, text STRING, place INT").repartition(4)
    held = F.when(F.col("doc_id").isin(list(changed)), F.lit("changed")).otherwise(F.col("text"))
    df = df.withColumn("claimed", manifest.leaf_hash([F.col("doc_id"), F.col("lang"), held]))
    return manifest.verify(manifest.build(df, COLUMNS, also=["claimed"]), "claimed")


@pytest.mark.parametrize("sizes", [(1,), (9, 1), (700, 8, 513, 64, 2)])
def test_equals_a_tree_held_in_memory(spark, sizes):
    names = [None, "de", "É", "en", ""]
    rows = [(1000 * t + 3 * i, names[t], f"text {i} É") for t, size in enumerate(sizes) for i in range(size)]
    changed = {r[0] for r in rows[::5]}
    assert sorted(map(tuple, verified(spark, rows, changed).collect()), key=repr) == plain(rows, changed)


def test_many_groups_null_and_repeated_keys(spark):
    rows = [(i, f"group {i % 600}", "t") for i in range(900)]
    rows += [(None, "en", None), (None, "en", ""), (7, "en", "a"), (7, "en", "b"), (7, "en", "b")]
    found = sorted(map(tuple, verified(spark, rows, {5}).collect()), key=repr)
    assert found == plain(rows, {5})
    assert [r[0] for r in found if not r[-1]] == [5]


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id BIGINT, lang STRING, text STRING, claimed STRING")
    assert manifest.verify(manifest.build(df, COLUMNS, also=["claimed"]), "claimed").count() == 0
