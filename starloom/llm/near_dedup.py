"""Near-duplicate documents by b-bit MinHash, confirmed on full shingle sets.

Each distinct set of word shingles gets ``HASHES`` minima.  Bands of minima
propose candidates; of each minimum only the low ``BITS`` bits are kept, packed
into a short signature whose equal fields, corrected for chance collisions,
estimate the similarity.  Sets that the bands connect meet in blocks of bounded
size, where promising pairs that are not yet connected are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.llm.components import components
from starloom.llm.stored import documents, numbered, store
from starloom.llm.text import WHITESPACE, chunks, mix, shingle_hashes, utf8, word_hashes

#: Minima per document, minima per band, and bits kept of each minimum.
HASHES, ROWS, BITS = 128, 4, 4
#: Words of a shingle.
WIDTH = 5
#: An estimate may fall this far below the threshold before a pair is left out: five standard errors.
MARGIN = 0.17
#: Sets and bytes of text in one block of a comparison task.
BLOCK_SETS, BLOCK_BYTES = 1000, 16 << 20

_SEEDS = mix(np.arange(1, 2 * HASHES + 1, dtype=np.uint64)).astype(np.uint32)
_FACTORS, _MASKS = _SEEDS[:HASHES, None] | np.uint32(1), _SEEDS[HASHES:, None]
_BAND_FACTORS = mix(np.arange(1, ROWS + 1, dtype=np.uint64)) | np.uint64(1)
_LOW_BITS = np.uint64(0x1111111111111111)


def shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """The distinct shingle hashes of every text, sorted."""
    data, offsets = utf8(column)
    for first, last in chunks(offsets):
        words, bounds, _ = word_hashes(data, offsets[first : last + 1], WHITESPACE)
        shingles, ends = shingle_hashes(words, bounds, WIDTH)
        for a, b in zip(ends[:-1], ends[1:]):
            yield np.unique(shingles[a:b])


def minima(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of a set under each hash function."""
    values = shingles.astype(np.uint32)[None, :]
    parts = [((values[:, i : i + 4096] ^ _MASKS) * _FACTORS).min(1) for i in range(0, values.shape[1], 4096)]
    return np.min(parts, axis=0)


def pack(lowest: np.ndarray) -> np.ndarray:
    """The low bits of all minima in 64-bit words."""
    fields = (lowest & np.uint32((1 << BITS) - 1)).astype(np.uint64).reshape(-1, 64 // BITS)
    return np.bitwise_or.reduce(fields << (np.arange(64 // BITS, dtype=np.uint64) * np.uint64(BITS)), axis=1)


def estimate(signature: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Similarity of one packed signature to others, corrected for fields that agree by chance."""
    different = signature ^ others
    different |= different >> np.uint64(2)
    different |= different >> np.uint64(1)
    agree = 1 - np.bitwise_count(different & _LOW_BITS).sum(1, dtype=np.int64) / HASHES
    chance = 1 / (1 << BITS)
    return (agree - chance) / (1 - chance)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, keys, checks, signatures, bands = [], [], [], [], []
        for s in shingle_sets(batch.column("text")):
            sizes.append(len(s))
            keys.append(int(s.sum(dtype=np.uint64).view(np.int64)) if len(s) else 0)
            checks.append(int(mix(s).sum(dtype=np.uint64).view(np.int64)) if len(s) else 0)
            if len(s):
                lowest = minima(s)
                signatures.append(pack(lowest).tobytes())
                grouped = (lowest.astype(np.uint64).reshape(-1, ROWS) * _BAND_FACTORS).sum(1)
                bands.append(mix(grouped + np.arange(len(grouped), dtype=np.uint64) * _BAND_FACTORS[0]).view(np.int64))
            else:
                signatures.append(b"")
                bands.append(np.zeros(0, np.int64))
        ends = np.concatenate([[0], np.cumsum([len(b) for b in bands])]).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()), pa.array(checks, pa.int64()),
                pa.array(signatures, pa.binary()), pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(bands or [np.zeros(0, np.int64)]))),
            ],
            names=["doc_id", "n_shingles", "key", "check", "signature", "bands"],
        )


def linked_sets(
    ids: np.ndarray, sides: np.ndarray, signatures: np.ndarray, sets: list[np.ndarray], percent: int
) -> list[tuple[int, int]]:
    """Links that connect what is similar among the sets of one block, or between two.

    ``sides`` is 0 and 1 for two different blocks, else all 0.  Pairs that are
    already connected are not compared again, so the links are at most as many
    as the sets, yet every similar pair ends up connected.
    """
    _, places = np.unique(np.concatenate(sets), return_inverse=True)
    sizes = np.array([len(s) for s in sets])
    members = np.split(places, np.cumsum(sizes)[:-1])
    seen = np.zeros(int(places.max()) + 1, np.int32)
    group, links, across = np.arange(len(ids)), [], sides.max() > 0
    for i in range(len(ids) - 1):
        if across and sides[i]:
            continue
        others = np.arange(i + 1, len(ids)) if not across else np.flatnonzero(sides)
        others = others[group[others] != group[i]]
        small, large = np.minimum(sizes[others], sizes[i]), np.maximum(sizes[others], sizes[i])
        others = others[100 * small >= percent * large]
        if len(others):
            others = others[estimate(signatures[i], signatures[others]) >= percent / 100 - MARGIN]
        if not len(others):
            continue
        seen[members[i]] = 1
        starts = np.concatenate([[0], np.cumsum(sizes[others])[:-1]])
        common = np.add.reduceat(seen[np.concatenate([members[j] for j in others])], starts)
        seen[members[i]] = 0
        for j in others[100 * common >= percent * (sizes[i] + sizes[others] - common)]:
            if group[j] != group[i]:
                links.append((int(ids[i]), int(ids[j])))
                group[group == group[j]] = group[i]
    return links


def _compare(percent: int):
    def finish(rows: list[pa.RecordBatch]) -> list[tuple[int, int]]:
        table = pa.Table.from_batches(rows).combine_chunks()
        if table.num_rows < 2:
            return []
        signatures = np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint64).reshape(table.num_rows, -1)
        return linked_sets(
            table["doc_id"].to_numpy(), table["side"].to_numpy(), signatures, list(shingle_sets(table["text"])), percent
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows arrive sorted by task; each task's rows are compared once complete."""
        held, current = [], None
        for batch in batches:
            tasks = batch.column("task").to_numpy()
            cuts = np.concatenate([[0], np.flatnonzero(tasks[1:] != tasks[:-1]) + 1, [len(tasks)]])
            links: list[tuple[int, int]] = []
            for a, b in zip(cuts[:-1], cuts[1:]):
                if a == b:
                    continue
                if tasks[a] != current and held:
                    links += finish(held)
                    held = []
                current = tasks[a]
                held.append(batch.slice(a, b - a))
            yield _links(links)
        if held:
            yield _links(finish(held))

    return run


def _links(pairs: list[tuple[int, int]]) -> pa.RecordBatch:
    flat = np.array(pairs, np.int64).reshape(-1, 2)
    return pa.RecordBatch.from_arrays([pa.array(flat[:, 0]), pa.array(flat[:, 1])], names=["a", "b"])


def near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Groups of documents that links of at least ``percent`` % Jaccard similarity connect.

    Shingles are runs of five white-space separated words, A-Z as a-z; a
    shorter text is one shingle.  Returns ``doc_id, n_shingles, component_id,
    kept``: the smallest ``doc_id`` of the group, which stays.  Null, empty and
    blank texts have no shingles and are linked with nothing.  Rows that repeat
    a ``doc_id`` share its decision; rows without an id are kept and not linked.
    """
    schema = (
        docs.select("doc_id").schema.add("n_shingles", "long").add("key", "long").add("check", "long")
        .add("signature", "binary").add("bands", T.ArrayType(T.LongType()))
    )
    signed = store(docs.select("doc_id", "text").mapInArrow(_sign, schema), "near-signatures")
    one_set = ["key", "check", "n_shingles"]
    # Documents with equal sets are one node, named by the smallest id.
    sets = store(
        signed.where("n_shingles > 0 and doc_id is not null").groupBy(*one_set)
        .agg(F.min("doc_id").alias("node"), F.max("signature").alias("signature"), F.first("bands").alias("bands")),
        "near-sets",
    )
    banded = sets.select("node", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("node").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    near = banded.join(shared, "band").select(F.col("node").alias("a"), F.col("first").alias("b"))
    clusters = store(components(near), "near-clusters")

    members = (
        clusters.join(sets.select("node", "signature"), "node").hint("merge")  # grows with the documents
        .join(docs.select(F.col("doc_id").alias("node"), "text"), "node")
    )
    members = store(members.withColumn("bytes", F.octet_length("text")), "near-members")
    blocks = members.groupBy("component").agg(
        F.ceil(F.greatest(F.count(F.lit(1)) / BLOCK_SETS, F.sum("bytes") / BLOCK_BYTES)).cast("int").alias("blocks")
    )
    # Of n blocks, each meets itself and every other one in a task of its own.
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    meets = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda o: F.struct(
        F.xxhash64("component", F.least(o, own), F.greatest(o, own)).alias("task"), (own > o).cast("int").alias("side")
    ))
    placed = members.join(blocks, "component").select(F.col("node").alias("doc_id"), "signature", "text", F.explode(meets).alias("m"))
    placed = placed.select("m.task", "m.side", "doc_id", "signature", "text").repartition("task").sortWithinPartitions("task", "doc_id")
    links = placed.mapInArrow(_compare(percent), "a long, b long")
    found = components(links)

    named = sets.select(*one_set, "node").join(found, "node", "left").select(*one_set, F.coalesce("component", "node").alias("component_id"))
    result = signed.select("doc_id", *one_set).join(named, one_set, "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return result.select("doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))


def remove_near_duplicates(docs: DataFrame, percent: int = 80, row: str | None = None) -> DataFrame:
    """One row of every group, with all its columns: that of the smallest id, or any if none has an id.

    ``row`` names an integer column that numbers the rows, the same in every
    read; without it a numbered copy of the documents is stored.
    """
    rows, row = (docs, row) if row else numbered(docs, "near-rows")
    found = near_duplicates(rows.select(F.col(row).alias("doc_id"), "text"), percent)
    found = store(found.select(F.col("doc_id").alias("node"), "component_id"), "near-components")
    shared = found.where("node <> component_id").select("component_id").distinct()
    grouped = store(found.join(shared, "component_id", "left_semi"), "near-grouped")
    named = store(grouped.join(rows.select(F.col(row).alias("node"), "doc_id"), "node"), "near-named")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "node"))
    staying = named.groupBy("component_id").agg(first.alias("f")).select("f.node")
    dropped = store(named.select("node").join(staying, "node", "left_anti").withColumnRenamed("node", row), "near-dropped")
    return rows.join(dropped, row, "left_anti").select(*docs.columns)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups at 85 % over the documents of a landing folder."""
    return near_duplicates(documents(spark, folder), percent=85)
