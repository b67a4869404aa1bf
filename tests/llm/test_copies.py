"""Exact, near, fuzzy and byte-wise repeats against brute force on made-up texts."""

import hashlib
import random
import re

import numpy as np

from starloom.llm.components import components
from starloom.llm.decontamination import remove_contaminated
from starloom.llm.exact_dedup import groups, remove_copies
from starloom.llm.near_dedup import near_duplicates, remove_near_duplicates
from starloom.llm.packed import blocks, pack, unpack
from starloom.llm.suffix_dedup import remove_repeated, suffix_array

FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def family(seed, size, words=120, edits=3):
    """Variants of one invented text, each with a few words changed."""
    pick = random.Random(seed)
    base = [f"w{pick.randrange(5000)}" for _ in range(words)]
    out = []
    for _ in range(size):
        own = list(base)
        for _ in range(pick.randrange(edits + 1)):
            own[pick.randrange(words)] = f"x{pick.randrange(10**6)}"
        out.append(" ".join(own))
    return out


def test_equal_texts_keep_the_largest_id(make, odd_texts):
    texts = odd_texts + ["ONE", None, "One"]
    want = {}
    for i, t in enumerate(texts):
        want.setdefault((t or "").translate(FOLD), []).append(i)
    got = {r.doc_id: r for r in groups(make(texts)).collect()}
    for text, ids in want.items():
        for i in ids:
            r = got[i]
            assert (r.keep_id, r.group_size, r.kept) == (max(ids), len(ids), i == max(ids))
            assert r.text_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert remove_copies(make(texts)).columns == ["doc_id", "text", "score"]
    assert remove_copies(make(texts)).count() == len(want)
    assert groups(make([])).count() == 0


def test_rows_without_an_id_or_with_a_repeated_one_are_removed_one_by_one(spark, make):
    near = family(9, 2, words=200, edits=1)
    texts = ["copy", "copy", "alone", "Copy", "same", "same", "other", *near, near[0], None]
    ids = [None, 7, None, None, 3, 3, 3, None, None, 4, None]
    docs = make(texts, ids)
    left = sorted((r.doc_id or 0, r.text or "") for r in remove_copies(docs).collect())
    assert left == sorted([(7, "copy"), (0, "alone"), (3, "same"), (3, "other"), (0, near[1]), (4, near[0]), (0, "")])
    left = sorted((r.doc_id or 0, r.text or "") for r in remove_near_duplicates(docs).collect())
    assert left == sorted([(7, "copy"), (0, "alone"), (3, "same"), (3, "other"), (4, near[0]), (0, "")])
    items = spark.createDataFrame([("q", " ".join(near[0].split()[:40]))], "item_id STRING, text STRING")
    left = remove_contaminated(docs, items)
    assert left.columns == docs.columns
    assert sorted(r.text or "" for r in left.collect()) == sorted(t or "" for t in texts if t not in near)


def test_runs_of_several_batches_merge(spark, make):
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    spark.conf.set(key, "3")
    try:
        rows = groups(make([f"t{i % 40}" for i in range(200)])).collect()
    finally:
        spark.conf.set(key, before)
    assert {(r.doc_id, r.keep_id, r.group_size) for r in rows} == {(i, 160 + i % 40, 5) for i in range(200)}


def test_near_duplicates_equal_brute_force(make, odd_texts):
    texts = odd_texts + [t for s in range(6) for t in family(s, 9)]
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate(FOLD))
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]):
                a, b = sorted((group[i], group[j]))
                group = [a if g == b else g for g in group]
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(make(texts), 85).collect()}
    assert got == {i: (len(sets[i]), group[i], group[i] == i) for i in range(len(texts))}
    assert near_duplicates(make([])).count() == 0
    assert remove_near_duplicates(make([None, "a", "A"], ids=[None, 1, 2])).count() == 2


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (7, 7)], "a BIGINT, b BIGINT")
    assert {r.node: r.component for r in components(links).collect()} == {**{i: 0 for i in range(61)}, 100: 100, 101: 100}


def test_suffix_array_equals_sorting():
    pick = np.random.default_rng(3)
    for n in range(1, 60):
        s = pick.integers(1, 4, n)
        assert suffix_array(s).tolist() == sorted(range(n), key=lambda i: s[i:].tolist())


def test_repeated_strings_equal_brute_force(make, odd_texts):
    texts = odd_texts + family(1, 6) + family(2, 1) * 4 + ["ab" * 60, "x" * 49, "x" * 49]
    seen, want = {}, {}
    for i, t in enumerate(texts):
        b = (t or "").encode()
        gone = np.zeros(len(b), bool)
        for p in range(len(b) - 49):
            if seen.setdefault(b[p : p + 50], i) < i:
                gone[p : p + 50] = True
        want[i] = (int(gone.sum()), np.frombuffer(b, np.uint8)[~gone].tobytes())
    assert {r.doc_id: (r.n_removed, bytes(r.kept)) for r in remove_repeated(make(texts)).collect()} == want
    assert remove_repeated(make([])).count() == 0


def test_texts_are_shuffled_once_to_remove_repeated_strings(make):
    left = remove_repeated(make(family(3, 4)))
    assert len(left.collect()) == 4
    plan = left._jdf.queryExecution().executedPlan().toString()
    assert "ReusedExchange" in plan.split("Initial Plan")[0]


def test_packed_rows_come_back_with_their_texts():
    parts, numbers = np.array([2, 0, 2, 0, 2]), np.array([5, -7, 1 << 62, 0, -(1 << 63)])
    batch = pack(parts, [numbers, parts], [b"a", b"", b"bc", b"\xff", b""])
    assert batch.column("part").to_pylist() == [0, 2]
    got = [([c.tolist() for c in columns], texts) for columns, texts in blocks([batch], 2)]
    assert got == [([[-7, 0], [0, 0]], b"\xff"), ([[5, 1 << 62, -(1 << 63)], [2, 2, 2]], b"abc")]
    assert [c.tolist() for c in unpack([batch], 2)] == [[-7, 0, 5, 1 << 62, -(1 << 63)], [0, 0, 2, 2, 2]]
    assert [len(c) for c in unpack([], 2)] == [0, 0]
