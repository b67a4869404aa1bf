import hashlib
import math

import numpy as np
from pyspark.sql import functions as F

from starloom.llm.centroids import cluster, nearest_centroids, neighbour_lists


def test_search_finds_the_nearest_centroid_and_the_smaller_number_on_ties():
    draw = np.random.default_rng(5)
    for spread in (2, 40, 10_000):  # small spreads make many ties and equal centroids
        centroids, vectors = draw.integers(-spread, spread, (23, 3)), draw.integers(-spread, spread, (3000, 3))
        found, distance = nearest_centroids(vectors, centroids, neighbour_lists(centroids))
        every = ((vectors[:, None] - centroids[None]) ** 2).sum(axis=2)
        assert (found == every.argmin(axis=1)).all() and (distance == every.min(axis=1)).all()


def plain(rows, k, rounds, dims, scale):
    """The same clustering by measuring every pair."""
    usable = [
        (i, [math.floor(scale * x) for x in v]) for i, v in rows
        if v is not None and len(v) == dims and all(x is not None and math.isfinite(x) for x in v)
    ]
    centroids = [v for _, v in sorted(usable, key=lambda r: hashlib.sha256(f"1:{r[0]}".encode()).hexdigest())[:k]]
    far = lambda v, c: sum((a - b) ** 2 for a, b in zip(v, c))
    nearest = lambda v: min(range(len(centroids)), key=lambda i: (far(v, centroids[i]), i))
    for _ in range(rounds):
        own = [[v for _, v in usable if nearest(v) == i] for i in range(len(centroids))]
        centroids = [[sum(x) // len(vs) for x in zip(*vs)] if vs else c for vs, c in zip(own, centroids)]
    placed = [(i, nearest(v), far(v, centroids[nearest(v)])) for i, v in usable]
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    total = lambda c: sum(d for _, own, d in placed if c in (None, own))
    return sorted((i, c, d, total(c), total(None), digest[c]) for i, c, d in placed)


def test_equals_clustering_by_every_pair(spark):
    draw = np.random.default_rng(7)
    rows = [(i, draw.normal(i % 5, 0.4, 4).round(2).tolist()) for i in range(400)]
    rows += [(400 + i, [1.0, 1.0, 1.0, 1.0]) for i in range(100)]  # equal vectors
    odd = [None, [], [1.0], [1.0, None, 1.0, 1.0], [math.nan] * 4, [math.inf, 0.0, 0.0, 0.0], [0.0] * 5]
    rows += [(1000 + i, v) for i, v in enumerate(odd)]
    # The extra column has a name that the result uses too.
    df = spark.createDataFrame([(*r, "x") for r in rows], "vec_id BIGINT, vector ARRAY<FLOAT>, cluster STRING").repartition(5)
    single = [(i, None if v is None else [None if x is None else float(np.float32(x)) for x in v]) for i, v in rows]
    assert sorted(map(tuple, cluster(df, 6, 3, 4, 8).collect())) == plain(single, 6, 3, 4, 8)


def test_few_rows_null_ids_and_an_empty_table(spark):
    df = spark.createDataFrame([(None, [1.0, 2.0]), (3, [5.0, 5.0]), (3, [5.0, 5.0]), (4, [1e30, -1e30])], "vec_id BIGINT, vector ARRAY<DOUBLE>")
    found = cluster(df, 16, 2, 2, 1)
    assert found.count() == 4 and found.agg(F.sum("distance")).first()[0] == 0
    assert cluster(df.where("false"), 16, 2, 2, 1).count() == 0
    assert cluster(df, 16, 2, 3, 1).count() == 0
