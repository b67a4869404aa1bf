"""Toxicity scores from lexicon terms, their misspellings and the words around them.

A lexicon of terms and stems is learned from labelled documents.  Every word of
a text then runs through one automaton (:mod:`starloom.llm.automaton`) that
accepts what lies within one edit of the lexicon.  A match inside quotation
marks or after a reporting word counts as quotation, any other as abuse, and a
logistic model of these counts gives the score.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.automaton import BREAK, Automaton, build
from starloom.llm.stored import documents, numbered, store
from starloom.llm.text import chunks, utf8

#: Words that announce a quotation rather than an address, in four languages.
REPORTING = re.compile(
    r"\b(said|says|wrote|writes|quoted|quote|word|term|called it|sagte|schrieb|zitat|wort|dit|écrit|mot|citation|dijo|escribió|palabra|cita)\W*$",
    re.IGNORECASE,
)
#: Characters before and after a match that decide whether it is quoted.
WINDOW = 60
#: Weights that the fit leans to where labels say little: intercept, abuse, misspelled abuse, quotation.
PRIOR = np.array([-2.5, 3.0, 1.5, 0.5])


@dataclass(frozen=True)
class ToxicityModel:
    terms: list[tuple[str, bool, int]]
    automaton: Automaton
    weights: np.ndarray

    def score(self, counts: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(_design(counts) @ self.weights, -35, 35)))


def _design(counts: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(counts)), np.log1p(counts)])


def quoted(before: str, after: str) -> bool:
    """Whether a match between the two stands in quotation marks or follows a reporting word."""
    opened = before.count('"') % 2 == 1 and '"' in after
    for left, right in ("“”", "«»", "„“", "‘’"):
        opened |= before.rfind(left) > before.rfind(right) and right in after
    return opened or bool(REPORTING.search(before))


def count_matches(column: pa.Array, automaton: Automaton) -> np.ndarray:
    """Per text: matches as abuse, misspelled matches as abuse, and quoted matches."""
    data, offsets = utf8(column)
    out = np.zeros((len(offsets) - 1, 3), np.int64)
    for first, last in chunks(offsets):
        piece = bytes(data[offsets[first] : offsets[last]])
        cuts = offsets[first : last + 1] - offsets[first]
        texts = [piece[a:b].decode("utf-8", "replace") for a, b in zip(cuts[:-1], cuts[1:])]
        joined = "\n".join(texts) + "\n"
        points = np.frombuffer(joined.encode("utf-32-le", "replace"), np.uint32)
        points = np.where(points < 0x10000, points, 0).astype(np.int32)
        letter = automaton.classes[points] != BREAK
        starts = np.flatnonzero(letter & ~np.concatenate([[False], letter[:-1]]))
        words, _, edits = automaton.match(points, starts)
        begins = np.concatenate([[0], np.cumsum([len(t) + 1 for t in texts])])
        rows = np.searchsorted(begins, starts[words], "right") - 1
        for row, at, far in zip(rows.tolist(), starts[words].tolist(), edits.tolist()):
            before = joined[max(begins[row], at - WINDOW) : at]
            after = joined[at : min(begins[row + 1], at + WINDOW)]
            out[first + row, 2 if quoted(before, after) else int(far > 0)] += 1
    return out


def _count(docs: DataFrame, automaton: Automaton, keep: Sequence[str]) -> DataFrame:
    """Match counts of every text, beside the columns to keep."""
    schema = docs.select(*keep).schema
    for name in ("abuse", "misspelled", "quotation"):
        schema = schema.add(name, "long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = count_matches(batch.column("text"), automaton)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in keep), *(pa.array(c) for c in counts.T)], names=schema.names
            )

    return docs.select(*keep, "text").mapInArrow(run, schema)


def learn_terms(labelled: DataFrame, max_terms: int = 200) -> list[tuple[str, bool, int]]:
    """Words and stems that occur almost only in toxic texts.

    A word counts once per word before it, so a passage copied over many texts
    has no more weight than one.  A stem stands for its words only if no single
    word makes up most of it.  ``max_terms`` bounds what reaches the driver.
    """
    words = F.split(F.lower("text"), r"[^\p{L}\p{N}]+")
    pairs = labelled.select("toxic", F.explode(F.arrays_zip(words.alias("word"), F.array_insert(words, 1, F.lit("")).alias("before"))).alias("p"))
    seen = (
        pairs.select("toxic", F.col("p.word").alias("word"), F.col("p.before").alias("before"))
        .where(F.length("word").between(3, 30))
        .groupBy("word", "before").agg(F.max("toxic").alias("t"), F.max(1 - F.col("toxic")).alias("c"))
        .groupBy("word").agg(F.sum("t").alias("t"), F.sum("c").alias("c"))
    )
    seen = store(seen, "toxicity-words")
    total = seen.agg(F.sum("t"), F.sum("c"), F.count(F.lit(1))).first()
    if not total[0] or not total[1]:
        return []
    rate = total[0] / (total[0] + total[1])
    least = max(5.0, float(np.log(100.0 * total[2]) / -np.log(rate)))  # no word gets there by chance
    forms = F.array(
        F.struct(F.col("word").alias("form"), F.lit(False).alias("stem")),
        *(
            F.struct(F.when(F.length("word") >= n, F.left("word", F.lit(n))).alias("form"), F.lit(True).alias("stem"))
            for n in (4, 5, 6)
        ),
    )
    rows = (
        seen.select("t", "c", F.explode(forms).alias("f"))
        .where("f.form is not null")
        .groupBy("f").agg(F.sum("t").alias("t"), F.sum("c").alias("c"), F.max("t").alias("top"))
        .where((F.col("t") >= least) & (F.col("t") >= 0.9 * (F.col("t") + F.col("c"))))
        .where(~F.col("f.stem") | (F.col("t") >= 1.5 * F.col("top")))
        .orderBy(F.desc("t"), "f").limit(max_terms).select("f.form", "f.stem", "t").collect()
    )
    # Of nested stems, the longest that loses few matches: "lostr" rather than "lost".
    longer = lambda r: any(o.stem and o.form != r.form and o.form.startswith(r.form) and o.t >= 0.9 * r.t for o in rows)
    rows = [r for r in rows if not (r.stem and longer(r))]
    stems = [r.form for r in rows if r.stem]
    kept = [r for r in rows if not any(r.form != s and r.form.startswith(s) or r.form == s and not r.stem for s in stems)]
    return [(r.form, r.stem, int(len(r.form) >= 5 + r.stem)) for r in kept]


def fit(docs: DataFrame, labels: DataFrame, lexicon: Sequence[str] = (), fit_rows: int = 12_000) -> ToxicityModel:
    """Learn the lexicon and the weights from ``labels`` (``doc_id``, ``toxic`` 0/1).

    At most ``fit_rows`` labelled documents are used, chosen by a hash of their
    id; their whole texts count.  ``lexicon`` adds terms to the learned ones.
    Labels that are null are left out.  Without any label the prior weights
    stand and only ``lexicon`` matches.
    """
    chosen = (
        labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(fit_rows)
    )
    labelled = store(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), "toxicity-labelled")
    terms = learn_terms(labelled)
    terms += [(t.lower(), False, int(len(t) >= 5)) for t in lexicon if t.lower() not in {x for x, _, _ in terms}]
    automaton = build(terms)
    rows = _count(labelled, automaton, ["toxic"]).groupBy("toxic", "abuse", "misspelled", "quotation").count().toPandas()
    x = _design(rows[["abuse", "misspelled", "quotation"]].to_numpy(float).reshape(-1, 3))
    y, n = rows["toxic"].to_numpy(float), rows["count"].to_numpy(float)
    weights = PRIOR.copy()
    for _ in range(30):  # Newton steps of a ridge regression towards the prior
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -35, 35)))
        slope = x.T @ (n * (y - p)) - (weights - PRIOR)
        step = np.linalg.solve((x.T * (n * p * (1 - p))) @ x + np.eye(4), slope)
        weights = weights + np.clip(step, -2, 2)
    return ToxicityModel(terms, automaton, weights)


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """One row per document: ``doc_id``, ``score`` in 0 to 1 and its match counts.

    Null and empty texts get the score of a text without matches.
    """
    counts = _count(docs, model.automaton, ["doc_id"])
    parts = [F.lit(float(model.weights[0]))] + [
        F.lit(float(w)) * F.log1p(c) for w, c in zip(model.weights[1:], ("abuse", "misspelled", "quotation"))
    ]
    return counts.withColumn("score", 1 / (1 + F.exp(-sum(parts[1:], parts[0]))))


def remove_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.3, row: str | None = None) -> DataFrame:
    """The documents that score below ``threshold``, with all their columns.

    ``row`` names a column that numbers the rows, the same in every read; without
    it a numbered copy of the documents is stored.
    """
    rows, row = (docs, row) if row else numbered(docs, "toxicity-rows")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.score(count_matches(batch.column("text"), model.automaton))
            yield batch.select([row]).filter(pa.array(scores >= threshold))

    texts = rows.select(row, "text")
    dropped = store(texts.mapInArrow(run, texts.drop("text").schema), "toxic-rows")
    return rows.join(dropped, row, "left_anti").select(*docs.columns)


def held_out() -> Column:
    """Whether a document's label is kept for measuring: a fixed quarter of the ids."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def fit_folder(spark: SparkSession, folder: str, docs: DataFrame | None = None) -> ToxicityModel:
    """Fit on the ``labels`` of a landing folder that are not held out."""
    labels = spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet").select("doc_id", "toxic")
    return fit(docs if docs is not None else documents(spark, folder), labels.where(~held_out()))


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, with a decision at 0.3."""
    scored = score(documents(spark, folder), fit_folder(spark, folder))
    return scored.select(
        "doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"), "abuse", "misspelled", "quotation",
    )
