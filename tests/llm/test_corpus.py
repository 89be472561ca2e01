"""Operators that compare texts or vectors across the corpus, against brute force on small made-up tables."""

import math
import random

import numpy as np
import pandas as pd

from rollbook.llm import repeats, simhash, vectors
from rollbook.llm.components import components


def test_repeated_passages_match_brute_force(spark):
    draw = random.Random(1)
    word = lambda: "".join(draw.choice("abcdé") for _ in range(draw.randrange(1, 9)))
    passage = " ".join(word() for _ in range(60))
    texts = [" ".join(word() for _ in range(80)) for _ in range(12)]
    texts = [t[:100] + (passage[k: 250 + k] if k % 2 else "") + t[100:] for k, t in enumerate(texts)]
    texts += [texts[3], texts[3][:200] + "X" + texts[3][200:], "a" * 700, "ab" * 300, None, "", "é" * 49]
    seen, want = set(), {}
    for k, text in enumerate(texts):
        data = (text or "").encode()
        mark = np.zeros(len(data) + 1, bool)
        for p in range(len(data) - 99):
            if data[p: p + 100] in seen:
                mark[p: p + 100] = True
            seen.add(data[p: p + 100])
        runs = int((np.diff(mark.astype(int), prepend=0) == 1).sum())
        want[k] = (len(data), int(mark.sum()), runs, bytes(b for b, m in zip(data, mark) if not m))
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in repeats.remove_repeats(table).collect()}
    assert got == want
    assert repeats.remove_repeats(table.limit(0)).count() == 0


def test_repeated_ids_keep_the_first_row_whole(spark):
    table = spark.createDataFrame([(1, "q" * 40 + "xyz" * 50), (1, "q" * 40 + "xyz" * 50), (None, "k" * 20)], "doc_id long, text string")
    removed = sorted(r["n_removed"] for r in repeats.remove_repeats(table).where("doc_id = 1").collect())
    assert len(removed) == 2 and removed[0] < removed[1] == 190


def test_covering_masks_miss_no_pair():
    draw = random.Random(2)
    for _ in range(300):
        bits = sum(1 << b for b in draw.sample(range(64), 3))
        assert any(not mask & bits for mask in simhash.covering_masks(3))


def test_dense_buckets_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(simhash, "DENSE", 256)
    draw = random.Random(3)
    prints = {c ^ sum(1 << b for b in draw.sample(range(64), draw.randrange(4))) for c in (0, 2**63 - 1) for _ in range(500)}
    signed = [(int(np.uint64(x).astype(np.int64)),) for x in prints]
    groups = components(simhash.linked(spark.createDataFrame(signed, "fp long"))).collect()
    assert len({r["component"] for r in groups}) == 2 and len(groups) == len(prints)


def test_near_duplicates_of_odd_rows(spark):
    rows = [(5, None), (3, " "), (7, "one two three four"), (9, "ONE two\tthree four"), (None, "alone here"), (8, "x")]
    got = {r["doc_id"]: r["component_id"] for r in simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {5: 3, 3: 3, 7: 7, 9: 7, None: None, 8: 8}


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(60)] + [(100, 101), (7, 7)], "a long, b long")
    got = {r["node"]: r["component"] for r in components(links).collect()}
    assert got == {**{k: 0 for k in range(61)}, 100: 100, 101: 100}


def test_nearest_vectors_find_nine_tenths(spark):
    x = np.random.default_rng(5).normal(size=(600, 16)).astype(np.float32)
    x[11] = x[12] = x[10]
    rows = [(k, v.tolist()) for k, v in enumerate(x)]
    rows += [(600, None), (601, [0.0] * 16), (602, [float("nan")] * 16), (603, [None] * 16), (604, [1.0])]
    table = spark.createDataFrame(rows, "id long, vector array<float>")
    got = {}
    for r in vectors.nearest(table, table["id"] % 10 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["id"], r["score"]))
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    hits = 0
    for q, found in got.items():
        cosine = unit @ unit[q]
        assert len(found) == 5 and all(abs(cosine[k] - s) < 1e-9 for k, s in found)
        cosine[q] = -2
        hits += len({k for k, _ in found} & set(np.argsort(-cosine, kind="stable")[:5].tolist()))
    assert len(got) == 60 and hits >= 0.9 * 300
    assert [k for k, _ in got[10]][:2] == [11, 12]
    assert vectors.nearest(table.limit(0), table["id"] >= 0).count() == 0


def test_ties_of_scaled_copies_go_to_the_smallest_ids(spark):
    x = np.random.default_rng(7).normal(size=(200, 8))
    x[20:50] = x[20] * 2.0 ** np.arange(30)[:, None]  # exact ties: powers of two change no digit
    x[60] = x[61] * (1 + 1e-12)  # told apart by double precision alone
    table = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(x[::-1])], "id long, vector array<double>")
    found = vectors.nearest(table, table["id"].isin(150, 160, 179)).orderBy("query_id", "rank").collect()
    assert [r["id"] for r in found if r["query_id"] == 160] == [150, 151, 152, 153, 154]
    assert [r["id"] for r in found if r["query_id"] == 150] == [151, 152, 153, 154, 155]
