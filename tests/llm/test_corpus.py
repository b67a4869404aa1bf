"""Scores, benchmark leaks, tokens, batches and shards on made-up texts."""

import random
import re
import zlib

import numpy as np
from tokenizers import Tokenizer

from starloom.llm import decontamination, packing, quality, sharding, token_files, toxicity
from starloom.llm.automaton import build
from starloom.llm.tokens import default_vocabulary, load_vocabulary

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def rated(spark, make):
    """Invented ratings: texts with an invented insult are toxic, texts of marks are poor."""
    pick = random.Random(1)
    texts, labels = [], []
    for i in range(300):
        words = [f"{pick.choice('bcdfg')}{pick.choice('aeiou')}{pick.choice('lmnrt')}{pick.choice('aeiou')}" for _ in range(60)]
        toxic, good = i % 5 == 0, i % 3 > 0
        for _ in range(4 * toxic):
            words.insert(pick.randrange(len(words)), "zorbnik")
        texts.append(" ".join(words) if good else "%% ".join(words))
        labels.append((i, int(good), int(toxic)))
    return make(texts), spark.createDataFrame(labels, "doc_id BIGINT, quality INT, toxic INT")


def test_toxicity_learns_terms_and_forgives_quotation(spark, make, odd_texts):
    docs, labels = rated(spark, make)
    model = toxicity.fit(docs, labels.where("doc_id % 4 != 2"))
    assert [t for t, _, _ in model.terms] == ["zorbnik"]
    held = toxicity.score(docs, model).join(labels.where("doc_id % 4 = 2"), "doc_id").collect()
    assert all((r.score >= 0.3) == bool(r.toxic) for r in held)
    probe = toxicity.score(make(["you zorbnik", "you zorbmik", 'he said "zorbnik" once', *odd_texts]), model)
    scores = {r.doc_id: r.score for r in probe.collect()}
    assert scores[0] > scores[1] > scores[2] > scores[3] and all(0 <= s <= 1 for s in scores.values())
    assert toxicity.remove_toxic(docs, model).columns == docs.columns
    assert toxicity.fit(make([]), labels).terms == []


def test_automaton_prefers_fewest_edits():
    found = build([("stone", False, 1), ("store", False, 1), ("lowe", True, 0)])
    text = "stone storm lowering stxxe STORE"
    points = np.array([ord(c) for c in text + " "])
    starts = np.array([0, 6, 12, 21, 27])
    words, entries, edits = found.match(points, starts)
    assert list(zip(words.tolist(), entries.tolist(), edits.tolist())) == [(0, 0, 0), (1, 1, 1), (2, 2, 0), (4, 1, 0)]


def test_quality_orders_held_out_texts(spark, make, odd_texts):
    docs, labels = rated(spark, make)
    ratings = labels.selectExpr("doc_id", "case when quality = 0 then 0 when toxic = 1 then 1 else 2 end as grade")
    model = quality.fit(docs, ratings.where("doc_id % 4 != 2"), grades=3)
    rows = quality.score(docs, model).join(labels.where("doc_id % 4 = 2"), "doc_id").collect()
    assert np.mean([r.selected == bool(r.quality) for r in rows]) > 0.95
    assert (np.diff(model.thresholds) > 0).all()
    assert all(0 <= r.expected_grade <= 2 for r in quality.score(make(odd_texts), model).collect())


def test_contamination_equals_brute_force(spark, make, odd_texts):
    item = " ".join(f"q{i}" for i in range(30))
    items = [(1, item), (2, "Short item"), (2, "Short item"), (3, None), (4, " ".join(f"q{i}" for i in range(5, 16)))]
    texts = odd_texts + [f"a {item} b", item[:60], "a short, ITEM!", " ".join(f"q{i}" for i in range(3, 14)) + " z", item.replace("q9", "zz")]
    windows = {}
    for i, t in items:
        w = WORDS.findall((t or "").lower())
        for s in range(len(w) - min(10, len(w)) + 1 if w else 0):
            windows.setdefault(tuple(w[s : s + 10]), set()).add(str(i))
    want = {}
    for i, t in enumerate(texts):
        w, hit, found = WORDS.findall((t or "").replace("É", "É").lower()), set(), set()
        for s in range(len(w)):
            for size in {len(k) for k in windows}:
                if s + size <= len(w) and tuple(w[s : s + size]) in windows:
                    hit |= set(range(s, s + size))
                    found |= windows[tuple(w[s : s + size])]
        want[i] = (len(w), len(hit), sorted(found))
    table = spark.createDataFrame(items, "item_id BIGINT, text STRING")
    got = decontamination.contamination(make(texts), table)
    assert {r.doc_id: (r.n_words, r.n_hit, r.item_ids) for r in got.collect()} == want
    assert decontamination.contamination(make(texts), table.limit(0)).where("n_hit > 0").count() == 0
    assert decontamination.contamination(make([]), table).count() == 0


def test_token_files_give_back_every_id(make, odd_texts):
    vocabulary = load_vocabulary(default_vocabulary())
    whole = Tokenizer.from_str(vocabulary)
    files, dictionary = token_files.write_token_files(make(odd_texts), vocabulary)
    got, start = {r.doc_id: r for r in token_files.read_token_files(files, dictionary).collect()}, 0
    for i, t in enumerate(odd_texts):
        ids = whole.encode(t or "", add_special_tokens=False).ids + [1]
        assert (got[i].start, got[i].n_tokens, got[i].ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    empty = token_files.write_token_files(make([]), vocabulary)
    assert token_files.read_token_files(*empty).count() == 0


def test_bucket_boundaries_are_optimal_and_batches_full(spark):
    lengths, counts = np.array([2, 3, 7, 8, 20]), np.array([5, 1, 9, 2, 1])
    padding = lambda bounds: sum(c * (min(b for b in bounds if b >= n) - n) for n, c in zip(lengths, counts))
    options = [[a, b, 20] for a in lengths for b in lengths]
    assert padding(packing.best_boundaries(lengths, counts, 3)) == min(map(padding, options))
    docs = spark.createDataFrame([(i, 1 + i * 7 % 50) for i in range(200)] + [(200, 130), (201, 0)], "doc_id BIGINT, n_tokens BIGINT")
    rows = packing.pack(docs, context=64, budget=256, buckets=4).collect()
    assert sum(r.n_tokens for r in rows) == sum(1 + i * 7 % 50 for i in range(200)) + 130
    assert len({(r.bucket_length, r.batch, r.row) for r in rows}) == len(rows)
    assert all(r.n_tokens <= r.bucket_length and r.row < 256 // r.bucket_length for r in rows)
    assert packing.pack(docs.limit(0)).count() == 0


def test_new_shard_takes_rows_only_into_itself(make, odd_texts):
    rows = sharding.assign_shards(make(odd_texts + [f"t{i}" for i in range(500)])).collect()
    assert all(r.grown_shard in (r.shard, 16) for r in rows) and {r.shard for r in rows} == set(range(16))
    for shard in range(16):
        own = sorted((r.slot, r.doc_id) for r in rows if r.shard == shard)
        assert [s for s, _ in own] == list(range(len(own))) and own == sorted(own, key=lambda x: x[1])
    assert all(r.size == len((t or "").encode()) + 1 for r, t in zip(sorted(rows, key=lambda r: r.doc_id), odd_texts))
    assert sharding.assign_shards(make([])).count() == 0
