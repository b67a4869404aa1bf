"""Clustering of integer vectors around centroids, searched with Orchard's lists.

Each centroid has a list of the others, nearest first.  A vector starts at one
centroid and walks down its list.  Whenever it meets a closer centroid it goes
on with that one's list, and it never measures a centroid twice.  Once the next
centroid of the list is strictly more than twice as far from the current one as
the vector is, none of the rest can be closer, by the triangle inequality.

All distances are squared and whole numbers, so results are exact and do not
depend on how rows are dealt over tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.stored import store

#: Scaled components beyond this magnitude count as this, so that a squared distance always fits 64 bits.
LARGEST = 1 << 27

#: Vector-centroid pairs that one step of the search tracks at a time.
_PAIRS = 1 << 22


def neighbour_lists(centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each centroid the others, nearest first, and their squared distances."""
    near, far = [], []
    for i, centroid in enumerate(centroids):
        distance = ((centroids - centroid) ** 2).sum(axis=1)
        order = np.argsort(distance, kind="stable")
        order = order[order != i]
        near.append(order)
        far.append(distance[order])
    return np.array(near, np.int64), np.array(far, np.int64)


def nearest_centroids(
    vectors: np.ndarray, centroids: np.ndarray, lists: tuple[np.ndarray, np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector (ties: the smaller number) and its squared distance."""
    near, far = lists
    rows, k = len(vectors), len(centroids)
    current = np.zeros(rows, np.int64)
    distance = ((vectors - centroids[0]) ** 2).sum(axis=1)
    visited = np.zeros((rows, k), bool)
    visited[:, 0] = True
    place = np.zeros(rows, np.int64)  # in the current centroid's list
    walking = np.arange(rows if k > 1 else 0)
    while len(walking):
        at, step = current[walking], place[walking]
        # Strictly beyond twice the current distance is, in squares, beyond four times it; divided, so that it fits.
        walking = walking[(far[at, step] + 3) // 4 <= distance[walking]]
        candidate = near[current[walking], place[walking]]
        place[walking] += 1
        new = ~visited[walking, candidate]
        fresh, candidate = walking[new], candidate[new]
        visited[fresh, candidate] = True
        measured = ((vectors[fresh] - centroids[candidate]) ** 2).sum(axis=1)
        closer = (measured < distance[fresh]) | ((measured == distance[fresh]) & (candidate < current[fresh]))
        moved = fresh[closer]
        current[moved], distance[moved], place[moved] = candidate[closer], measured[closer], 0
        walking = walking[place[walking] < k - 1]
    return current, distance


def scaled_vectors(column: pa.Array, dims: int, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Which rows hold ``dims`` finite components, and those rows' ``floor(scale * x)``."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    lengths = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    rows = np.flatnonzero(lengths == dims)
    values = column.take(pa.array(rows)).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    values = values.reshape(len(rows), dims)  # a null component is NaN here
    usable = np.isfinite(values).all(axis=1)
    scaled = np.floor(np.clip(values[usable] * scale, -LARGEST, LARGEST))
    return rows[usable], scaled.astype(np.int64)


def _searched(batches: Iterator[pa.RecordBatch], centroids: np.ndarray, scale: int):
    """Each piece of the batches: ids, scaled vectors, clusters and distances."""
    lists = neighbour_lists(centroids)
    k, dims = centroids.shape
    for batch in batches:
        rows, vectors = scaled_vectors(batch.column("vector"), dims, scale)
        ids = batch.column("vec_id").take(pa.array(rows))
        size = max(1, _PAIRS // k)
        for first in range(0, len(vectors), size):
            piece = vectors[first : first + size]
            yield ids.slice(first, len(piece)), piece, *nearest_centroids(piece, centroids, lists)


def first_centroids(vectors: DataFrame, k: int, dims: int, scale: int, seed: int) -> np.ndarray:
    """The ``k`` usable vectors whose id, with the seed before it, has the smallest SHA-256."""
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    chosen = (
        vectors.where((F.size("vector") == dims) & finite)
        .orderBy(drawn.asc_nulls_last(), "vector").limit(k).collect()
    )
    column = pa.array([row["vector"] for row in chosen], pa.list_(pa.float64()))
    return scaled_vectors(column, dims, scale)[1]


def moved_centroids(vectors: DataFrame, centroids: np.ndarray, scale: int) -> np.ndarray:
    """Each centroid moved to its vectors' mean, rounded down; one without vectors stays.

    Every task sends one sum per cluster and component, however many rows it has.
    """
    k, dims = centroids.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros((k, dims), np.int64), np.zeros(k, np.int64)
        for _, piece, cluster, _ in _searched(batches, centroids, scale):
            order = np.argsort(cluster, kind="stable")
            held, starts = np.unique(cluster[order], return_index=True)
            total[held] += np.add.reduceat(piece[order], starts, axis=0)
            count += np.bincount(cluster, minlength=k)
        held = np.flatnonzero(count)
        yield pa.RecordBatch.from_arrays(
            [pa.array(held), pa.array(count[held]), pa.array(list(total[held]), pa.list_(pa.int64()))],
            names=["cluster", "n", "total"],
        )

    parts = vectors.mapInArrow(sums, "cluster BIGINT, n BIGINT, total ARRAY<BIGINT>")
    by_component = parts.select("cluster", "n", F.posexplode("total").alias("component", "part"))
    moved = centroids.copy()
    for row in by_component.groupBy("cluster", "component").agg(F.sum("n").alias("n"), F.sum("part").alias("total")).collect():
        moved[row["cluster"], row["component"]] = row["total"] // row["n"]
    return moved


def cluster(
    vectors: DataFrame, k: int = 16, rounds: int = 3, dims: int = 64, scale: int = 64, seed: int = 1
) -> DataFrame:
    """Cluster ``vec_id, vector`` rows around ``k`` centroids moved ``rounds`` times.

    A component x counts as ``floor(scale * x)``.  Rows whose vector is null, has
    another number of components than ``dims``, or a null or non-finite one, are
    left out.  With fewer usable rows than ``k`` there is one centroid each;
    with none the result is empty.  Rows with a repeated id are clustered each
    on its own, and rows with a null id are the last to become first centroids.

    Returns ``vec_id, cluster, distance`` (squared), ``cluster_inertia`` and
    ``inertia`` (distances summed over the cluster and over all rows) and
    ``centroid_sha256``, the digest of the final centroid's components joined by
    commas.  The input is read once per round and twice more; only the centroids
    and sums of their size come to the driver.
    """
    result = "vec_id BIGINT, cluster INT, distance BIGINT"
    centroids = first_centroids(vectors, k, dims, scale, seed)
    for _ in range(rounds if len(centroids) else 0):
        centroids = moved_centroids(vectors, centroids, scale)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, _, found, distance in _searched(batches, centroids, scale):
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(found.astype(np.int32)), pa.array(distance)], names=["vec_id", "cluster", "distance"]
            )

    session = vectors.sparkSession
    if not len(centroids):
        assigned = session.createDataFrame([], result)
    else:
        assigned = store(vectors.mapInArrow(assign, result), "vector-clusters")
    inertia = {row["cluster"]: row["total"] for row in assigned.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    named = session.createDataFrame(
        [
            (i, inertia[i], sum(inertia.values()), hashlib.sha256(",".join(map(str, centroids[i].tolist())).encode()).hexdigest())
            for i in sorted(inertia)
        ],
        "cluster INT, cluster_inertia BIGINT, inertia BIGINT, centroid_sha256 STRING",
    )
    return assigned.join(named, "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def clustered_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Clusters of the ``embeddings`` of a landing folder."""
    vectors = spark.read.parquet(f"{folder.rstrip('/')}/embeddings.parquet")
    return cluster(vectors.select("vec_id", F.col("embedding").alias("vector")))
