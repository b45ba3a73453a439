"""Vector operators against plain Python integers, on small made-up tables with odd rows."""

from __future__ import annotations

import hashlib
from collections import defaultdict
from math import floor, isfinite

import numpy as np
import pytest
from pyspark.sql import functions as F

from skuflow.llm import hard_negatives, vector_codes
from skuflow.llm.integer_vectors import exact_products

SCHEMA = "vec_id long, embedding array<double>, label int, score string, shard string, code string"


def finite(vector) -> bool:
    return vector is not None and all(x is not None and isfinite(x) for x in vector)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    random = np.random.default_rng(11)
    vectors = [v.tolist() for v in random.normal(size=(12, 8)) + random.normal(size=(25, 1, 8)) for v in v]
    rows = [(i, v, int(i * i % 4) if i % 9 else None) for i, v in enumerate(vectors)]
    hot = vectors[40]
    rows += [(1000 + i, hot, i % 3) for i in range(100)]
    rows += [
        (2000, None, 1),
        (2001, [float("nan")] * 8, 1),
        (2002, [None] + hot[1:], 1),
        (2003, [float("inf")] + hot[1:], 2),
        (2004, [0.0] * 8, 2),
        (2005, hot[:5], 3),
        (2010, [], 3),
    ]
    return rows


@pytest.fixture(scope="module")
def table(spark, rows):
    return spark.createDataFrame([(*r, "own", "own", "own") for r in rows], SCHEMA).repartition(5).cache()


def whole(vector, scale: int, width: int = 8) -> list[int]:
    return [floor(scale * x) for x in vector] + [0] * (width - len(vector))


@pytest.mark.parametrize("size", [10, 1 << 20, 1 << 28])
def test_exact_products(size):
    random = np.random.default_rng(size)
    a, b = random.integers(-size, size, (30, 7)), random.integers(-size, size, (20, 7))
    true = [[sum(int(x) * int(y) for x, y in zip(v, w)) for w in b] for v in a]
    assert exact_products(a, b).tolist() == true


def test_products_that_do_not_fit():
    with pytest.raises(OverflowError):
        exact_products(np.full((1, 2), 1 << 40), np.full((1, 2), 1 << 40))


def test_hard_negatives(spark, table, rows, monkeypatch):
    monkeypatch.setattr(hard_negatives, "TILE_VECTORS", 16)
    monkeypatch.setattr(hard_negatives, "SHARD_VECTORS", 100)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 10)
    own = {i: (whole(v, 256), label) for i, v, label in rows if label is not None and finite(v)}
    expected = {}
    for anchor in (i for i in own if i % 10 == 0):
        score = {i: sum(x * y for x, y in zip(own[anchor][0], v)) for i, (v, _) in own.items()}
        order = sorted((i for i in own if i != anchor), key=lambda i: (-score[i], i))
        for p in [i for i in order if own[i][1] == own[anchor][1]][:5]:
            inside = [i for i in order if 80 * score[p] <= 100 * score[i] <= 100 * score[p]]
            others = [i for i in inside if own[i][1] != own[anchor][1]][:5]
            expected |= {(anchor, p, k): (i, score[p], score[i]) for k, i in enumerate(others, 1)}
    found = hard_negatives.mine_hard_negatives(table.union(table.limit(50)), F.col("vec_id") % 10 == 0).collect()
    assert {tuple(r[:3]): tuple(r[3:]) for r in found} == expected and len(found) == len(expected) > 100


def test_bounds_keep_every_pair_in_the_window():
    random = np.random.default_rng(5)
    a, b = (hard_negatives.Summarised(random.integers(-300, 300, (n, 16))) for n in (20, 50))
    true = a.vectors @ b.vectors.T
    low, high = np.full(20, 200_000), np.full(20, 400_000)
    kept = a.may_score(b, low, high, np.ones((20, 50), bool))
    assert (kept | (true < 200_000) | (true > 400_000)).all() and not kept.all()


def test_vector_codes(table, rows):
    coded, books = vector_codes.compress_vectors(table, keep=("label",), entries=16, rounds=3)
    own = sorted((i, whole(v, 1024)) for i, v, _ in rows if finite(v))
    parts = {i: [tuple(v[p : p + 2]) for p in (0, 2, 4, 6)] for i, v in own}
    entries = [[parts[i][p] for i, _ in own[:16]] for p in range(4)]

    def nearest(x, p):
        return min((sum((a - b) ** 2 for a, b in zip(x, e)), k) for k, e in enumerate(entries[p]))

    for _ in range(3):
        groups = defaultdict(list)
        for v in parts.values():
            for p in range(4):
                groups[p, nearest(v[p], p)[1]].append(v[p])
        for (p, k), members in groups.items():
            entries[p][k] = tuple(sum(c) // len(members) for c in zip(*members))
    expected = {i: [nearest(v[p], p) for p in range(4)] for i, v in parts.items()}
    found = {r.vec_id: (r.code, r.error) for r in coded.collect()}
    assert found == {i: ([k for _, k in e], sum(d for d, _ in e)) for i, e in expected.items()}
    text = ",".join(str(c) for own in entries for e in own for c in e)
    assert books.digest() == hashlib.sha256(text.encode()).hexdigest()


def test_no_vectors(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert vector_codes.compress_vectors(empty)[0].count() == 0
    assert hard_negatives.mine_hard_negatives(empty, F.lit(True)).count() == 0
