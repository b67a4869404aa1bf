"""Benchmark decontamination by winnowing, in DataFrame functions only.

A text is hashed in grams of ``GRAM`` words, and of every ``SPAN`` words only
the smallest gram hash stays as a fingerprint.  A span shared by a document and
a benchmark item has the same smallest gram in both, so the join of their
fingerprints finds every shared span.  Each hit is then extended to the windows
that hold its gram and compared over all their words.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.stored import documents, numbered, store

#: Words of a window that must agree, and of a fingerprinted gram.
SPAN, GRAM = 10, 5

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once, however often the body reads it."""
    return F.transform(F.array(value), body)[0]


def word_hashes(text: Column) -> Column:
    """Hashes of a text's words: runs of digits, letters and non-ASCII characters, A-Z as a-z."""
    ascii_only = F.length(text) == F.octet_length(text)
    folded = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER))
    words = F.array_remove(F.split(F.coalesce(folded, F.lit("")), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")
    return F.transform(words, lambda w: F.xxhash64(w))


def _numbers(first: Column, last: Column) -> Column:
    """first..last, or nothing if last is smaller."""
    return F.when(last >= first, F.sequence(first, last)).otherwise(F.array().cast("array<int>"))


def _gram(words: Column, at: Column, size: int | Column) -> Column:
    """Hash of the ``size`` words from position ``at`` (from 0)."""
    return F.xxhash64(F.slice(words, at + 1, F.lit(size) if isinstance(size, int) else size))


def fingerprints(words: Column) -> Column:
    """Winnowed grams of a text as an array of (position, hash)."""
    width = SPAN - GRAM + 1

    def chosen(grams: Column) -> Column:
        smallest = lambda i: _let(F.slice(grams, i, width), lambda w: (i + F.array_position(w, F.array_min(w)) - 2).cast("int"))
        places = F.array_distinct(F.transform(_numbers(F.lit(1), F.size(grams) - (width - 1)), smallest))
        return F.transform(places, lambda p: F.struct(p.alias("at"), F.get(grams, p).alias("gram")))

    return _let(F.transform(_numbers(F.lit(0), F.size(words) - GRAM), lambda i: _gram(words, i, GRAM)), chosen)


def _short_grams(words: Column, sizes: list[int]) -> Column:
    """Every gram of the given sizes: items shorter than a window have no winnowed fingerprint."""
    of = lambda n: F.transform(
        _numbers(F.lit(0), F.size(words) - n), lambda i: F.struct(i.cast("int").alias("at"), F.xxhash64(F.lit(n), _gram(words, i, n)).alias("gram"))
    )
    return F.concat(*map(of, sizes))


def _windows(items: DataFrame) -> DataFrame:
    """Fingerprints of the items with the windows around them.

    Returns ``gram``, and for each window that holds it ``back`` (the gram's
    distance from the window's start), ``size``, ``window`` (hash) and the
    ``items`` that have the window.
    """
    hashed = items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), word_hashes(F.col("text")).alias("w"))
    hashed = store(hashed, "benchmark-words")
    n = F.size("w")
    long = hashed.where(n >= SPAN).select("item", "w", F.explode(fingerprints(F.col("w"))).alias("f"))
    starts = _numbers(F.greatest(F.lit(0), F.col("f.at") - (SPAN - GRAM)), F.least(F.col("f.at"), n - SPAN))
    long = long.select(
        "item", F.col("f.gram").alias("gram"),
        F.explode(F.transform(starts, lambda s: F.struct((F.col("f.at") - s).cast("int").alias("back"), _gram(F.col("w"), s, SPAN).alias("window")))).alias("s"),
    ).select("item", "gram", "s.back", F.lit(SPAN).alias("size"), "s.window")
    whole = _gram(F.col("w"), F.lit(0), n)
    short = hashed.where((n > 0) & (n < SPAN)).select(
        "item", F.xxhash64(n, whole).alias("gram"), F.lit(0).alias("back"), n.alias("size"), whole.alias("window")
    )
    return long.union(short).groupBy("gram", "back", "size", "window").agg(F.collect_set("item").alias("items"))


def contamination(docs: DataFrame, items: DataFrame, hit_only: bool = False) -> DataFrame:
    """Words of each document that stand in a window of a benchmark item.

    A window is ``SPAN`` consecutive words of an item; an item of fewer words,
    but not none, is one window.  Returns ``doc_id, n_words, n_hit, item_ids``,
    the last sorted as strings.  Null and empty texts have no words; an item
    without an id counts under the empty id.  Rows that repeat a ``doc_id``
    with different texts share the windows to look for, not the result.  With
    ``hit_only`` only documents that may share a window are returned.
    """
    windows = store(_windows(items), "benchmark-windows")
    sizes = sorted(r.size for r in windows.where(F.col("size") < SPAN).select("size").distinct().collect())  # at most 9
    found = lambda w: F.concat(fingerprints(w), _short_grams(w, sizes)) if sizes else fingerprints(w)
    grams = docs.select("doc_id", F.explode(_let(word_hashes(F.col("text")), found)).alias("f")).select("doc_id", "f.at", "f.gram")
    hits = (
        grams.join(windows, "gram").where(F.col("at") >= F.col("back"))
        .groupBy("doc_id").agg(F.collect_set(F.struct((F.col("at") - F.col("back")).alias("start"), "size", "window", "items")).alias("hits"))
    )
    hits = store(hits, "benchmark-hits").withColumnRenamed("doc_id", "_id")

    def measured(words: Column) -> Column:
        same = F.filter("hits", lambda h: _gram(words, h["start"], h["size"]) == h["window"])
        state = F.struct(F.lit(0).alias("covered"), F.lit(0).alias("end"))

        def add(done: Column, h: Column) -> Column:
            end = h["start"] + h["size"]
            new = F.greatest(F.lit(0), end - F.greatest(done["end"], h["start"]))
            return F.struct((done["covered"] + new).alias("covered"), F.greatest(done["end"], end).alias("end"))

        return _let(F.array_sort(F.coalesce(same, F.array().cast("array<struct<start:int,size:int,window:bigint,items:array<string>>>"))), lambda s: F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.aggregate(s, state, add)["covered"].cast("long").alias("n_hit"),
            F.array_sort(F.array_distinct(F.flatten(F.transform(s, lambda h: h["items"])))).alias("item_ids"),
        ))

    same_id = F.col("doc_id").eqNullSafe(F.col("_id"))
    if hit_only:
        # The ids alone are a small table for longer, so the texts of all others are not moved.
        joined = store(docs.select("doc_id", "text").join(hits.select("_id"), same_id, "left_semi"), "benchmark-candidates").join(hits, same_id)
    else:
        # Hits grow with the documents, so they are never the small side of the join.
        joined = docs.select("doc_id", "text").join(hits.hint("merge"), same_id, "left")
    return joined.select("doc_id", _let(word_hashes(F.col("text")), measured).alias("m")).select("doc_id", "m.*")


def remove_contaminated(docs: DataFrame, items: DataFrame, least: int = SPAN, row: str | None = None) -> DataFrame:
    """The documents of which fewer than ``least`` words stand in windows of an item, with all their columns.

    So an item of one or two common words removes nothing by itself.  ``row``
    names a column that numbers the rows, the same in every read; without it a
    numbered copy of the documents is stored.
    """
    rows, row = (docs, row) if row else numbered(docs, "benchmark-rows")
    found = contamination(rows.select(F.col(row).alias("doc_id"), "text"), items, hit_only=True)
    dropped = store(found.where(F.col("n_hit") >= least).select(F.col("doc_id").alias(row)), "benchmark-dropped")
    return rows.join(dropped, row, "left_anti").select(*docs.columns)


def benchmark(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Contamination of every document of a landing folder by its benchmark."""
    found = contamination(documents(spark, folder), benchmark(spark, folder))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )
