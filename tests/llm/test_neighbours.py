"""Nearest neighbours against brute force."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from ledgerflow.llm import neighbours

SCHEMA = "vec_id long, embedding array<float>, extra string"


def brute_force(rows, k):
    usable = [(i, v) for i, v, _ in rows if v and None not in v and all(abs(x) < float("inf") for x in v) and any(v)]
    out = {}
    for i, v in usable:
        if i % 100 == 0:
            far = sorted((sum((a - b) ** 2 for a, b in zip(v, w, strict=True)) ** 0.5, j) for j, w in usable if j != i)
            out[i] = [(j, round(d, 9)) for d, j in far[:k]]
    return out


def search(frame, k=10):
    out = {}
    for r in neighbours.nearest(frame, "vec_id", "embedding", F.col("vec_id") % 100 == 0, k).orderBy("query_id", "rank").collect():
        out.setdefault(r.query_id, []).append((r.vec_id, round(r.score, 9)))
        assert r.rank == len(out[r.query_id])
    return out


def test_recall_and_exact_distances(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "LEAST", 20)
    monkeypatch.setattr(neighbours, "QUERIES", 16)
    draw = random.Random(1)
    rows = [(i, [draw.randrange(-64, 64) / 64 for _ in range(16)], "x") for i in range(4000)]
    for i in range(3000, 3900):  # one very common vector
        rows[i] = (i, rows[3000][1], None)
    expected, got = brute_force(rows, 10), search(spark.createDataFrame(rows, SCHEMA))
    assert got.keys() == expected.keys()
    assert sum(len(set(got[q]) & set(expected[q])) for q in expected) >= 0.95 * 10 * len(expected)
    assert got[3000] == expected[3000] and got[3100] == expected[3100]


def test_odd_vectors_take_no_part(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0], "a"), (1, [1.0, 1.0], "b"), (2, None, "c"), (3, [0.0, 0.0], "d"), (4, [nan, 1.0], "e"),
            (5, [inf, 1.0], "f"), (6, [None, 1.0], "g"), (7, [1.0, -1.0], "h"), (100, [1.0, 0.0], "i"), (200, [], "j")]
    assert search(spark.createDataFrame(rows, SCHEMA)) == {
        0: [(100, 0.0), (1, 1.0), (7, 1.0)], 100: [(0, 0.0), (1, 1.0), (7, 1.0)]}
    assert search(spark.createDataFrame([], SCHEMA)) == {}
