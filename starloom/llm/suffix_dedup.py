"""Remove byte strings that an earlier document holds, by sorted suffixes.

Only text around repeated anchors can hold a repeated string: an anchor is the
smallest k-gram hash of a window, so equal windows have equal anchors.  The
text around each anchor that several documents have is dealt out by the anchor,
and every task sorts the suffixes of its share with the difference-cover
algorithm: it sorts the triples at two of three positions, recurses on their
names, and merges the remaining suffixes into that order.  Neighbours in the
order that agree in their first ``LENGTH`` bytes are one repeated string.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.packed import PACKED, blocks, pack
from starloom.llm.stored import documents, whole_groups
from starloom.llm.text import chunks, mix, utf8

#: Bytes of a repeated string, and of an anchor within it (a power of two).
LENGTH, ANCHOR = 50, 16

_GRAMS = LENGTH - ANCHOR + 1
#: Bits of an anchor's hash.  Anchors that share one by chance are compared like equal ones, by their text.
_HASH_BITS = 40
_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
_SHIFTS = np.cumprod(np.full(ANCHOR, 0x9E3779B97F4A7C15, np.uint64))


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in ascending order; symbols are positive integers."""
    n = len(symbols)
    if n < 4:
        return np.array(sorted(range(n), key=lambda i: symbols[i:].tolist()), np.int64)
    s = np.concatenate([symbols.astype(np.int64), np.zeros(4, np.int64)])
    top = int(s.max()) + 1
    # With n = 1 (mod 3) an empty suffix joins the sample, so each other suffix has a sampled follower.
    sample = np.arange(n + (n % 3 == 1))
    sample = sample[sample % 3 != 0]
    triples = s[sample] * top + s[sample + 1]
    if top**3 >= 1 << 63:  # number the pairs, so that a triple fits into 64 bits
        triples = np.unique(triples, return_inverse=True)[1]
    triples = triples * top + s[sample + 2]
    by = np.argsort(triples)
    order, triples = sample[by], triples[by]
    names = np.cumsum(np.concatenate([[True], triples[1:] != triples[:-1]]))
    if names[-1] < len(order):
        half = np.count_nonzero(sample % 3 == 1)
        spot = lambda p: p // 3 + np.where(p % 3 == 1, 0, half)
        named = np.empty(len(order), np.int64)
        named[spot(order)] = names
        below = suffix_array(named)
        order = np.where(below < half, 3 * below + 1, 3 * (below - half) + 2)
    rank = np.zeros(n + 5, np.int64)
    rank[order] = np.arange(1, len(order) + 1)
    order = order[order < n]

    def keys(p: np.ndarray, following: np.ndarray) -> np.ndarray:
        """One number that orders suffixes by their first symbol and the suffix behind it."""
        return s[p] * (n + 5) + following[p + 1]

    rest = np.arange(0, n, 3)
    rest = rest[np.argsort(keys(rest, rank))]
    # Behind a suffix at 1 (mod 3), and behind the rest, is a sampled one, so their ranks decide.
    ones, twos = order[order % 3 == 1], order[order % 3 == 2]
    among_ones = np.searchsorted(keys(ones, rank), keys(rest, rank))
    # Behind one at 2 (mod 3) is one of the rest; the order of the first two kinds together decides.
    merged = np.zeros(n + 5, np.int64)
    merged[np.insert(ones, among_ones, rest)] = np.arange(1, len(ones) + len(rest) + 1)
    among_twos = np.searchsorted(keys(twos, merged), keys(rest, merged))
    return np.insert(order, among_ones + among_twos, rest)


def anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each row's anchors: row, hash, and the first and last start of the strings that they stand for."""
    base, size = int(offsets[0]), int(offsets[-1] - offsets[0])
    if size < LENGTH:
        return (np.zeros(0, np.int64),) * 4
    grams, width = _BYTE_VALUES[data[base : base + size]], 1
    while width < ANCHOR:  # hashes of 1, 2, 4, ... bytes, each from two halves
        grams = grams[:-width] * _SHIFTS[width - 1] + grams[width:]
        width *= 2
    # The smallest gram of each string, by halving: windows of 1, 2, 4, ... grams, then two that overlap.
    lowest, width = mix(grams), 1
    while width < _GRAMS:
        step = min(width, _GRAMS - width)
        lowest = np.minimum(lowest[:-step], lowest[step:])
        width += step
    first, lengths = offsets[:-1] - base, np.diff(offsets)
    final = first + lengths - LENGTH
    new = np.concatenate([[True], lowest[1:] != lowest[:-1]])
    new[first[lengths >= LENGTH]] = True
    begin = np.flatnonzero(new)
    rows = np.searchsorted(first, begin, "right") - 1
    end = np.minimum(np.append(begin[1:], len(lowest)) - 1, final[rows])
    inside = begin <= final[rows]
    rows, begin, end = rows[inside], begin[inside], end[inside]
    return rows, (lowest[begin] >> np.uint64(64 - _HASH_BITS)).view(np.int64), begin - first[rows], end - first[rows]


def _deal(keys: np.ndarray, parts: int) -> np.ndarray:
    """The partition that each key's rows meet in."""
    return (mix(keys.view(np.uint64)) % np.uint64(parts)).astype(np.int64)


def _find(parts: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Anchors of a task's documents, each once per document.

    Of documents in the task that share an anchor only the first goes where the
    anchor is looked up; the others are known to repeat it and are spread.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, docs = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            data, offsets = utf8(batch.column("text"))
            for first, last in chunks(offsets):
                rows, hashed, _, _ = anchors(data, offsets[first : last + 1])
                hashes.append(hashed)
                docs.append(ids[first + rows])
        hashed, doc = np.concatenate(hashes), np.concatenate(docs)
        order = np.lexsort((doc, hashed))
        hashed, doc = hashed[order], doc[order]
        if not len(hashed):
            return
        once = np.concatenate([[True], (hashed[1:] != hashed[:-1]) | (doc[1:] != doc[:-1])])
        hashed, doc = hashed[once], doc[once]
        first = np.concatenate([[True], hashed[1:] != hashed[:-1]])
        several = np.diff(np.append(np.flatnonzero(first), len(hashed)))[np.cumsum(first) - 1] > 1
        spread = mix(doc.view(np.uint64)).view(np.int64) ^ hashed
        yield pack(_deal(np.where(first, hashed, spread), parts), [hashed, doc, several.astype(np.int64)])

    return run


def _found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for (hashed, doc, several), _ in blocks(batches, 3):
        yield pa.RecordBatch.from_arrays([pa.array(hashed), pa.array(doc), pa.array(several == 1)], names=["hash", "doc_id", "several"])


def _repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents and anchors where the anchor is in another document too."""
    for batch in whole_groups(batches, "hash"):
        hashed, several = batch.column("hash").to_numpy(), batch.column("several").to_numpy(zero_copy_only=False)
        new = np.concatenate([[True], hashed[1:] != hashed[:-1]])
        met = np.diff(np.append(np.flatnonzero(new), len(hashed)))[np.cumsum(new) - 1] > 1
        yield batch.select(["doc_id", "hash"]).filter(pa.array(met | several))


def _surroundings(parts: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The text that holds all strings of each repeated anchor.

    Of equal pieces in a batch only that of the smallest document is compared
    further.  The others are settled here and carry no text, so a passage that
    most documents have sends about one piece per batch to its anchor's task.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, wanted = batch.column("doc_id").to_numpy(), batch.column("anchors")
            data, offsets = utf8(batch.column("text"))
            hashes, docs, starts, pieces = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], []
            for first, last in chunks(offsets):
                rows, hashed, start, end = anchors(data, offsets[first : last + 1])
                asked = wanted.slice(first, last - first)
                salt = mix(np.arange(last - first, dtype=np.uint64)).view(np.int64)  # tells equal anchors of two rows apart
                keep = np.isin(hashed ^ salt[rows], asked.flatten().to_numpy() ^ np.repeat(salt, asked.value_lengths().to_numpy()))
                begin = offsets[first + rows[keep]] + start[keep]
                stop = offsets[first + rows[keep]] + end[keep] + LENGTH
                pieces += [data[a:b].tobytes() for a, b in zip(begin.tolist(), stop.tolist())]
                hashes.append(hashed[keep])
                docs.append(ids[first + rows[keep]])
                starts.append(start[keep])
            if not pieces:
                continue
            hashed, doc, start = np.concatenate(hashes), np.concatenate(docs), np.concatenate(starts)
            end = start + np.array([len(p) for p in pieces], np.int64)
            least: dict[bytes, int] = {}
            for piece, owner in zip(pieces, doc.tolist()):
                least[piece] = min(owner, least.get(piece, owner))
            settled = np.array([least[piece] for piece in pieces], np.int64) < doc
            # Settled pieces are spread, by negative keys that no anchor has.
            spread = -1 - (mix(doc.view(np.uint64) * np.uint64(31) + start.astype(np.uint64)) >> np.uint64(1)).view(np.int64)
            key = np.where(settled, spread, hashed)
            order = np.argsort(key, kind="stable")
            texts = [b"" if settled[i] else pieces[i] for i in order.tolist()]
            yield pack(_deal(key[order], parts), [c[order] for c in (key, doc, start, end)], texts)

    return run


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for (key, doc, start, end), texts in blocks(batches, 4):
        settled = key < 0
        offsets = np.concatenate([[0], np.cumsum(np.where(settled, 0, end - start))]).astype(np.int32)
        there = pa.array(~settled).buffers()[1]
        piece = pa.Array.from_buffers(pa.binary(), len(key), [there, pa.py_buffer(offsets), pa.py_buffer(texts)])
        yield pa.RecordBatch.from_arrays([*map(pa.array, (key, doc, start, end)), piece], names=["hash", "doc_id", "start", "end", "piece"])


def earlier_spans(
    pieces: list[bytes], owners: np.ndarray, docs: np.ndarray, kinds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What strings that also start in a smaller document cover: index in ``docs``, begin and end in its piece.

    ``pieces`` are distinct, ``owners`` the smallest document that has each,
    and ``kinds`` the piece of each of ``docs``.
    """
    text = np.frombuffer(b"".join(pieces), np.uint8).astype(np.int64) + 2
    sizes = np.array([len(p) for p in pieces])
    ends = np.cumsum(sizes)
    joined = np.insert(text, ends, 1)  # a 1 ends each piece
    begins = ends - sizes + np.arange(len(sizes))
    row = np.repeat(np.arange(len(sizes)), sizes + 1)
    order = suffix_array(joined)
    order = order[order - begins[row[order]] <= sizes[row[order]] - LENGTH]
    windows = np.lib.stride_tricks.sliding_window_view(joined.astype(np.int16), LENGTH)
    new = np.ones(len(order), bool)
    for i in range(1, len(order), 1 << 16):
        part = order[i : i + (1 << 16)]
        new[i : i + len(part)] = (windows[part] != windows[order[i - 1 : i - 1 + len(part)]]).any(1)
    starts = np.flatnonzero(new)
    least = np.minimum.reduceat(owners[row[order]], starts)[np.cumsum(new) - 1]
    first = np.full(len(joined), np.iinfo(np.int64).max)
    first[order] = least
    # The strings of all documents' pieces in one row, and the runs of those that start earlier.
    strings = sizes[kinds] - LENGTH + 1
    edges = np.cumsum(strings) - strings
    of = np.repeat(np.arange(len(kinds)), strings)
    place = np.arange(len(of)) - edges[of]
    found = np.flatnonzero(first[begins[kinds][of] + place] < docs[of])
    of, place = of[found], place[found]
    apart = (found[1:] != found[:-1] + 1) | (of[1:] != of[:-1])
    opens, closes = np.concatenate([[True], apart])[: len(found)], np.concatenate([apart, [True]])[: len(found)]
    return of[opens], place[opens], place[closes] + LENGTH


def _sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans of each document that an earlier one holds.

    Where all pieces around an anchor are equal, the smallest document keeps
    its own and there is nothing to sort.
    """
    for batch in whole_groups(batches, "hash"):
        hashed, docs, start, end = (batch.column(c).to_numpy() for c in ("hash", "doc_id", "start", "end"))
        pieces = batch.column("piece").to_pylist()
        number: dict[tuple[int, bytes | None], int] = {}
        kind = np.array([number.setdefault(key, len(number)) for key in zip(hashed.tolist(), pieces)])
        owner = np.full(len(number), np.iinfo(np.int64).max)
        np.minimum.at(owner, kind, docs)
        owner[kind[batch.column("piece").is_null().to_numpy(zero_copy_only=False)]] = np.iinfo(np.int64).min  # settled before
        _, anchor, several = np.unique([h for h, _ in number], return_inverse=True, return_counts=True)
        alone = several[anchor] == 1
        whole = alone[kind] & (owner[kind] < docs)
        yield _spans(docs[whole], start[whole], end[whole])
        rest = np.flatnonzero(~alone[kind])
        if not len(rest):
            continue
        compared = np.flatnonzero(~alone)
        texts = [piece for (_, piece), lone in zip(number, alone) if not lone]
        row, begin, stop = earlier_spans(texts, owner[compared], docs[rest], np.searchsorted(compared, kind[rest]))
        yield _spans(docs[rest][row], start[rest][row] + begin, start[rest][row] + stop)


def _spans(docs: np.ndarray, begin: np.ndarray, end: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(docs), pa.array(begin), pa.array(end)], names=["doc_id", "begin", "end"])


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = utf8(batch.column("text"))
        rows = []
        for row, spans in enumerate(batch.column("spans")):
            text = data[offsets[row] : offsets[row + 1]]
            depth = np.zeros(len(text) + 1, np.int32)
            if spans.is_valid:
                np.add.at(depth, spans.values.field("begin").to_numpy(), 1)
                np.add.at(depth, spans.values.field("end").to_numpy(), -1)
            gone = np.cumsum(depth[:-1]) > 0
            kept = text[~gone].tobytes()
            runs = int(np.count_nonzero(gone[1:] & ~gone[:-1]) + (len(gone) > 0 and gone[0]))
            rows.append((len(text), len(text) - len(kept), runs, kept))
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"), *(pa.array([r[i] for r in rows], pa.int64()) for i in range(3)), pa.array([r[3] for r in rows], pa.binary()),
                pa.array([hashlib.sha256(r[3]).hexdigest() for r in rows], pa.string()),
            ],
            names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept", "kept_sha256"],
        )


def remove_repeated(docs: DataFrame) -> DataFrame:
    """Every document without the ``LENGTH``-byte strings that an earlier one holds.

    A byte goes if any such string covers it; strings are judged on the input.
    The earliest document is the one with the smallest ``doc_id``.  Returns
    ``doc_id, n_bytes, n_removed, n_spans, kept`` (the remaining bytes, which
    may cut a character) and ``kept_sha256``.  A null text is empty.  Rows
    without an id count as the last document, and rows that repeat an id as one.
    """
    last = F.lit((1 << 63) - 1)
    docs = docs.select(F.coalesce(F.col("doc_id"), last).cast("long").alias("doc_id"), "text")
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = docs.mapInArrow(_find(parts), PACKED).repartitionById(parts, F.col("part")).mapInArrow(_found, "hash long, doc_id long, several boolean")
    repeated = found.sortWithinPartitions("hash").mapInArrow(_repeated, "doc_id long, hash long")
    wanted = repeated.groupBy("doc_id").agg(F.collect_set("hash").alias("anchors"))
    # Nothing is stored between the two joins, so both read the documents from one shuffle.
    around = docs.join(wanted.hint("merge"), "doc_id").mapInArrow(_surroundings(parts), PACKED).repartitionById(parts, F.col("part"))
    pieces = around.mapInArrow(_pieces, "hash long, doc_id long, start long, end long, piece binary")
    spans = pieces.sortWithinPartitions("hash").mapInArrow(_sort, "doc_id long, begin long, end long")
    spans = spans.groupBy("doc_id").agg(F.collect_list(F.struct("begin", "end")).alias("spans")).hint("merge")
    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string"
    return docs.join(spans, "doc_id", "left").select("doc_id", "text", "spans").mapInArrow(_remove, schema).withColumn(
        "doc_id", F.when(F.col("doc_id") != last, F.col("doc_id"))
    )


def deduplicated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What repeated strings leave of every document of a landing folder."""
    return remove_repeated(documents(spark, folder)).drop("kept")
