"""Text quality by ordinal regression on graded ratings.

One weight per hashed word and text statistic gives a text a place on a line;
ordered thresholds cut that line into grades (a cumulative-link model).  All
grades share the weights, so few ratings of one grade still help the others.
The model gives the expected grade and the probability of at least a grade.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.stored import documents
from starloom.llm.text import WHITESPACE, chunks, utf8, word_hashes
from starloom.llm.tokens import KINDS
from starloom.llm.toxicity import held_out

#: Places for hashed words; the text statistics follow them.
WORDS = 1 << 16
STATISTICS = 7

_LETTER = np.array([b >= 128 or chr(b).isalpha() for b in range(256)])
_UPPER = np.array([65 <= b <= 90 for b in range(256)])
_DIGIT = np.array([48 <= b <= 57 for b in range(256)])
_MARK = KINDS == 2


@dataclass(frozen=True)
class QualityModel:
    weights: np.ndarray
    thresholds: np.ndarray

    def at_least(self, places: np.ndarray) -> np.ndarray:
        """Probability of at least grade 1, 2, ... for texts at ``places`` on the line."""
        return _sigmoid(places[:, None] - self.thresholds[None, :])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def features(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and values of each text's features: word weights of unit length, then statistics."""
    data, offsets = utf8(column)
    statistics = np.arange(WORDS, WORDS + STATISTICS)
    for first, last in chunks(offsets):
        hashes, bounds, _ = word_hashes(data, offsets[first : last + 1], WHITESPACE, True, KINDS)
        spots = (hashes >> np.uint64(48)).astype(np.int64)  # the top 16 bits
        for row in range(last - first):
            words = spots[bounds[row] : bounds[row + 1]]
            text = data[offsets[first + row] : offsets[first + row + 1]]
            n, size = max(1, len(words)), max(1, len(text))
            distinct, counts = np.unique(words, return_counts=True)
            values = np.log1p(counts)
            values /= max(1e-9, float(np.sqrt((values**2).sum())))
            letters = max(1, int(_LETTER[text].sum()))
            measured = np.array([
                np.log1p(len(words)) / 8, len(distinct) / n, letters / size, _UPPER[text].sum() / letters,
                _DIGIT[text].sum() / size, _MARK[text].sum() / size, min(2.0, size / n / 10),
            ])
            yield np.concatenate([distinct, statistics]), np.concatenate([values, measured])


def fit(docs: DataFrame, ratings: DataFrame, grades: int, fit_rows: int = 6000, steps: int = 200) -> QualityModel:
    """Learn from ``ratings`` (``doc_id``, ``grade`` from 0 to ``grades`` - 1).

    At most ``fit_rows`` rated documents are used, chosen by a hash of their id;
    their whole texts count.  Null grades are left out.  Without ratings every
    text has the same, even chances.
    """
    chosen = (
        ratings.where("grade is not null and doc_id is not null").groupBy("doc_id").agg(F.max("grade").alias("grade"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(fit_rows)
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = list(features(batch.column("text")))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("grade").cast(pa.int32()), pa.array([p.astype(np.int32).tobytes() for p, _ in rows], pa.binary()),
                    pa.array([v.astype(np.float32).tobytes() for _, v in rows], pa.binary()),
                ],
                names=["grade", "places", "values"],
            )

    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").mapInArrow(run, "grade int, places binary, values binary").toArrow()
    n = rows.num_rows
    start = np.log((np.arange(1, grades)) / np.arange(grades - 1, 0, -1)) if grades > 2 else np.zeros(1)
    if not n:
        return QualityModel(np.zeros(WORDS + STATISTICS), start)
    places = np.frombuffer(b"".join(rows["places"].to_pylist()), np.int32)
    values = np.frombuffer(b"".join(rows["values"].to_pylist()), np.float32).astype(np.float64)
    sizes = np.array([len(p) // 4 for p in rows["places"].to_pylist()])
    begins, owner = np.cumsum(sizes) - sizes, np.repeat(np.arange(n), sizes)
    grade = np.clip(rows["grade"].to_numpy(), 0, grades - 1)[:, None]

    # Thresholds are a first one and positive gaps, which keeps them in order.
    p = np.concatenate([np.zeros(WORDS + STATISTICS), start[:1], np.log(np.maximum(np.diff(start), 0.1))])
    mean, square, cut = np.zeros_like(p), np.zeros_like(p), WORDS + STATISTICS
    for step in range(1, steps + 1):
        gaps = np.exp(p[cut + 1 :])
        thresholds = p[cut] + np.concatenate([[0], np.cumsum(gaps)])
        line = np.add.reduceat(values * p[places], begins)
        # The chance of a grade is that of at least it, less that of at least the next;
        # ``error`` holds the slopes of its negative logarithm in both distances from a threshold.
        reached = np.pad(_sigmoid(line[:, None] - thresholds), ((0, 0), (1, 1)), constant_values=((0, 0), (1, 0)))
        chance = np.take_along_axis(reached, grade, 1) - np.take_along_axis(reached, grade + 1, 1)
        steep = reached * (1 - reached) / np.maximum(chance, 1e-12)
        columns = np.arange(grades + 1)
        error = (steep * (columns == grade + 1) - steep * (columns == grade))[:, 1:-1]
        slope = np.zeros_like(p)
        slope[:cut] = np.bincount(places, values * error.sum(1)[owner], cut) / n + 1e-3 * p[:cut]
        down = -error.sum(0) / n
        slope[cut] = down.sum()
        slope[cut + 1 :] = gaps * np.cumsum(down[::-1])[::-1][1:]
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        p = p - 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)
    return QualityModel(p[:cut], p[cut] + np.concatenate([[0], np.cumsum(np.exp(p[cut + 1 :]))]))


def score(docs: DataFrame, model: QualityModel, least: int = 1) -> DataFrame:
    """``doc_id, expected_grade, p_selected, selected`` of every document.

    ``p_selected`` is the probability of at least grade ``least``; documents
    with one half or more are selected.  Null and empty texts are scored as
    texts without words.
    """
    schema = docs.select("doc_id").schema.add("expected_grade", "double").add("p_selected", "double")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            line = np.array([values @ model.weights[places] for places, values in features(batch.column("text"))])
            chances = model.at_least(line)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(chances.sum(1)), pa.array(chances[:, least - 1])], names=schema.names
            )

    return docs.select("doc_id", "text").mapInArrow(run, schema).withColumn("selected", F.col("p_selected") >= 0.5)


def rated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document of a landing folder.

    The ratings come from its labels: 0 for poor text, 1 for good but toxic
    text and 2 for good text.  A fixed quarter of the labels is held out.
    """
    labels = spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet")
    grade = F.when(F.col("quality") == 0, 0).when(F.col("quality") == 1, F.when(F.col("toxic") == 1, 1).otherwise(2))
    docs = documents(spark, folder)
    model = fit(docs, labels.where(~held_out()).select("doc_id", grade.alias("grade")), grades=3)
    return score(docs, model).withColumn("held_out", F.coalesce(held_out(), F.lit(False)))
