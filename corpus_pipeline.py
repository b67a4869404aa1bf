"""Prepares a text corpus for training, one stored stage after the other.

Each stage takes ``(spark, docs, folder)``, where ``docs`` has the columns of
``documents``, as read from Parquet, and ``folder`` holds the landed tables.  All
but the last return the documents that stay, with the same columns.  Each writes
down which rows go, so the texts themselves are read but hardly moved.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from starloom.llm import decontamination, exact_dedup, near_dedup, packing, toxicity
from starloom.llm.stored import documents, positioned, store
from starloom.llm.tokens import default_vocabulary, load_vocabulary


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that score below 0.3 for toxicity."""
    model = toxicity.fit_folder(spark, folder, docs)
    docs, row = positioned(docs)
    return toxicity.remove_toxic(docs, model, row=row).drop(row)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts."""
    docs, row = positioned(docs)
    return exact_dedup.remove_copies(docs, row=row).drop(row)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that similarities of 80 % or more connect."""
    docs, row = positioned(docs)
    return near_dedup.remove_near_duplicates(docs, row=row).drop(row)


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that share no ten words in a row with the benchmark."""
    docs, row = positioned(docs)
    return decontamination.remove_contaminated(docs, decontamination.benchmark(spark, folder), row=row).drop(row)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The place of each sequence in padded training batches."""
    return packing.pack(packing.token_lengths(docs, load_vocabulary(default_vocabulary())))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a landing folder, storing each one's result."""
    docs = documents(spark, folder)
    for name, stage in STAGES:
        docs = store(stage(spark, docs, folder), f"corpus-{name}")
    return docs
