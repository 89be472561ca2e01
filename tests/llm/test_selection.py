"""Shared lines, hard negatives and whitening against brute force on small made-up tables."""

import random
from collections import defaultdict

import numpy as np
import pytest

from rollbook.llm import lines, negatives, whitening

SPACE = " \t\n\x0b\x0c\r"


def ascii_lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text)


def test_frequent_lines_match_brute_force(spark):
    draw = random.Random(1)
    common = ["Subscribe to the Newsletter of this made-up page today", "É" * 40, "É" * 39, "k" * 40, "K" * 40, "x" * 38 + " y"]
    texts = []
    for k in range(60):
        own = [draw.choice([" ", "\t", ""]) + draw.choice([str.upper, str])(draw.choice(common)) + draw.choice([" ", "\r", ""]) for _ in range(4)]
        texts.append("\n".join(own + [f"a line of its own that no other document has: {k}", "", "short"]))
    texts += [None, "", "\n", "\n".join([common[0]] * 3000), texts[0]]
    rows = [(k, t, f"kept {k}") for k, t in enumerate(texts)] + [(7, texts[8], "same id"), (None, texts[9], "no id")]

    holders = defaultdict(set)
    key = lambda line: ascii_lower(line.strip(SPACE))
    for doc, text, _ in rows:
        for line in (text or "").split("\n"):
            if len(key(line)) >= 40:
                holders[key(line)].add(doc)
    keeper = {k: max((d for d in ids if d is not None), default=None) for k, ids in holders.items() if len(ids) >= 5}
    want = {}
    for doc, text, note in rows:
        own = (text or "").split("\n")
        kept = [x for x in own if key(x) not in keeper or keeper[key(x)] == doc]
        want[note] = (doc, len(own), len(own) - len(kept), "\n".join(kept))

    table = spark.createDataFrame(rows, "doc_id long, text string, n_lines string")
    got = {r["row"]["n_lines"]: (r["row"]["doc_id"], r["n_lines"], r["n_dropped"], r["kept"]) for r in lines.cut_frequent_lines(table).collect()}
    assert got == want and any(w[2] for w in want.values())
    assert lines.cut_frequent_lines(table.limit(0)).count() == 0


def mined(rows, is_anchor):
    """Hard negatives by scores of all rows: {anchor: [(positive, rank, negative, positive score, score)]}."""
    out = {}
    for a, label, x in rows:
        if is_anchor(a):
            scored = sorted((-sum(p * q for p, q in zip(x, y)), b, other) for b, other, y in rows if b != a)
            out[a] = []
            for s, positive, _ in [r for r in scored if r[2] == label][:5]:
                fit = [r for r in scored if r[2] != label and 30 * -s <= 100 * -r[0] <= 90 * -s][:10]
                out[a] += [(positive, k, b, -s, -t) for k, (t, b, _) in enumerate(fit, 1)]
    return out


@pytest.mark.parametrize("block, anchors", [(64, 7), (16_384, 16_384)])
def test_hard_negatives_match_brute_force(spark, monkeypatch, block, anchors):
    monkeypatch.setattr(negatives, "BLOCK", block)
    monkeypatch.setattr(negatives, "ANCHORS", anchors)
    x = np.random.default_rng(2).normal(size=(400, 12)).round(2)
    x[50:90] = x[50]  # equal rows tie
    x[200] = 0
    rows = [(k, 0 if k % 3 == 0 else k % 11, v.tolist()) for k, v in enumerate(x)] + [(400, 99, x[1].tolist())]
    odd = [(401, None, x[1].tolist()), (402, 1, None), (403, 1, [float("nan")] * 12), (404, 1, [None] * 12), (405, 1, [1.0]), (None, 1, x[1].tolist())]
    table = spark.createDataFrame(rows + odd, "id long, label int, vector array<double>")
    got = defaultdict(list)
    for r in negatives.hard_negatives(table, table["id"] % 10 == 0).orderBy("anchor_id", "positive_score", "positive_id", "rank").collect():
        got[r["anchor_id"]].append((r["positive_id"], r["rank"], r["negative_id"], r["positive_score"], r["negative_score"]))
    whole = [(k, label, [int(np.floor(256 * c)) for c in v]) for k, label, v in rows]
    want = mined(whole, lambda k: k % 10 == 0)
    assert {a: sorted(found) for a, found in got.items()} == {a: sorted(found) for a, found in want.items() if found}
    assert len(got) > 30 and negatives.hard_negatives(table.limit(0), table["id"] >= 0).count() == 0


def test_huge_components_keep_scores_in_range(spark):
    rows = [(k, k % 2, [1e300 * (k - 3), 1.0]) for k in range(8)]
    found = negatives.hard_negatives(spark.createDataFrame(rows, "id long, label int, vector array<double>"), window=(30, 100), is_anchor=negatives.F.col("id") == 7)
    assert {abs(r["negative_score"]) < 2**62 for r in found.collect()} == {True}


@pytest.mark.parametrize("case", ["graded", "equal values", "two clusters", "few rows", "empty columns", "one column"])
def test_singular_vectors(case):
    draw = np.random.default_rng(3)
    turn = np.linalg.qr(draw.normal(size=(40, 40)))[0]
    rows = {
        "graded": draw.normal(size=(200, 40)) * np.logspace(0, -6, 40),
        "equal values": 3 * turn,
        "two clusters": turn * np.repeat([3.0, 1.0], 20) @ np.linalg.qr(draw.normal(size=(40, 40)))[0],
        "few rows": draw.normal(size=(3, 40)),
        "empty columns": np.hstack([draw.normal(size=(50, 5)), np.zeros((50, 3))]),
        "one column": draw.normal(size=(9, 1)),
    }[case]
    squares, vectors = whitening.principal_directions(whitening._triangular(rows), min(rows.shape))
    want = np.linalg.svd(rows, compute_uv=False)[: len(squares)] ** 2
    real = want > 1e-20 * want[0]
    assert np.allclose(squares[real], want[real], rtol=1e-10)
    assert np.abs(vectors.T @ vectors - np.eye(len(squares))).max() < 1e-8
    assert np.abs(rows.T @ (rows @ vectors) - vectors * squares).max() < 1e-8 * squares[0]


def test_whitened_vectors_match_a_dense_solver(spark, monkeypatch):
    monkeypatch.setattr(whitening, "FAN_IN", 2)
    x = np.random.default_rng(4).normal(size=(500, 12)) * np.linspace(3, 0.2, 12)
    x[100:300] = x[100]
    rows = [(k, v.tolist()) for k, v in enumerate(x)] + [(7, x[7].tolist()), (None, x[8].tolist())]
    odd = [(501, None), (502, [float("inf")] * 12), (503, [None] * 12), (504, [1.0])]
    table = spark.createDataFrame(rows + odd, "id long, vector array<double>").repartition(7)
    got = whitening.whiten(table, 5).collect()
    assert len(got) == 5 * len(rows)
    whole = np.floor(64 * x).astype(int) + 1_000_000
    fitted = np.unique(whole, axis=0)
    centred = fitted - fitted.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(fitted))
    for r in got:
        assert r["n"] == len(fitted) and r["identity_error"] < 1e-10
        k = -r["component"]
        assert abs(r["explained"] - values[k] / values.sum()) < 1e-12
        own = whole[8 if r["id"] is None else r["id"]]
        assert abs(abs(r["whitened"]) - abs((own - fitted.mean(axis=0)) @ vectors[:, k] / values[k] ** 0.5)) < 1e-8
        assert r["deviation"] == sum((len(fitted) * int(a) - int(s)) ** 2 for a, s in zip(own, fitted.sum(axis=0)))
    assert whitening.whiten(table.limit(0)).count() == 0
    same = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "id long, vector array<double>")
    assert whitening.whiten(same).count() == 0
