"""The stages in a row, over made-up documents with known copies, near copies and benchmark passages."""

import os

import corpus_pipeline
from pyspark.sql import functions as F
from starloom.llm import decontamination, exact_dedup, near_dedup
from starloom.llm.stored import positioned

WORDS = [f"w{i}" for i in range(4000)]
ITEM = " ".join(WORDS[100:130])


def text(first, n=60):
    return " ".join(WORDS[first : first + n])


def rows():
    near = text(1000, 200)
    texts = {
        1: text(2000), 2: text(2000).upper(), 3: near, 4: near.replace("w1100", "changed"), 5: f"{text(3000)} {ITEM} {text(3100)}",
        6: "w100 w101 alone", 7: None, 8: "", 9: text(3300),
    }
    return [(i, t, "en", "made up", 1, "x") for i, t in texts.items()] + [(None, text(3500), "en", "made up", 1, "x")] * 2


def test_removing_stages_keep_what_is_clean(spark, scratch_dir):
    path = os.path.join(scratch_dir, "pipeline-docs")
    schema = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars INT, _row STRING"
    spark.createDataFrame(rows(), schema).repartition(3).write.parquet(path)
    items = spark.createDataFrame([("a", ITEM), ("b", "w100 w101"), ("c", None)], "item_id STRING, text STRING")
    docs = spark.read.parquet(path)
    ids = lambda df: sorted((r["doc_id"] for r in df.collect()), key=lambda i: i or 0)
    placed, row = positioned(docs)
    assert placed.select(row).distinct().count() == 11 and row != "_row"
    for df, key in ((placed, row), (docs, None)):  # numbered by place, and by a stored copy
        kept = exact_dedup.remove_copies(df, row=key)
        assert ids(kept) == [None, 2, 3, 4, 5, 6, 8, 9] and kept.columns == df.columns
        assert ids(near_dedup.remove_near_duplicates(df, row=key)) == [None, 1, 3, 5, 6, 7, 8, 9]
        assert ids(decontamination.remove_contaminated(df, items, row=key)) == [None, None, 1, 2, 3, 4, 6, 7, 8, 9]
    assert exact_dedup.remove_copies(docs.where("false")).count() == 0
    assert [name for name, _ in corpus_pipeline.STAGES] == ["toxicity", "exact_dedup", "near_dedup", "decontamination", "packing"]
    stage = dict(corpus_pipeline.STAGES)["exact_dedup"]
    assert stage(spark, docs, scratch_dir).columns == docs.columns


def test_leaks_are_dropped_without_python_workers(spark, scratch_dir, monkeypatch):
    folder = os.path.join(scratch_dir, "native")
    spark.createDataFrame([(1, f"x {ITEM}"), (2, "clean")], "doc_id BIGINT, text STRING").repartition(2).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([("a", ITEM)], "item_id STRING, text STRING").write.parquet(f"{folder}/benchmark.parquet")
    docs = spark.read.parquet(f"{folder}/documents.parquet")

    def refuse(*_, **__):
        raise AssertionError("a Python worker is asked for")

    monkeypatch.setattr(type(docs), "mapInArrow", refuse)
    assert [r.doc_id for r in corpus_pipeline.drop_leaks(spark, docs, folder).collect()] == [2]
