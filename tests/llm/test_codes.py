"""Vector codes against plain Lloyd rounds that compare every vector with every entry."""

import math
import random

import numpy as np
import pytest

from tenure.llm import codes

VECTORS = "vec_id long, embedding array<float>, label int, code string, error string"


def brute_force(rows, parts, entries, rounds):
    kept = [(i, np.array([math.floor(1024 * x) for x in np.float32(v)]), label) for i, v, label, *_ in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    kept.sort(key=lambda r: (r[0], r[1].tolist()))
    pieces = [np.split(v, parts) for _, v, _ in kept]
    books = [[p[k].tolist() for p in pieces[:entries]] for k in range(parts)]

    def nearest(piece, book):
        return min((sum((int(a) - b) ** 2 for a, b in zip(piece, entry)), j) for j, entry in enumerate(book))

    for _ in range(rounds):
        for k, book in enumerate(books):
            members = {}
            for p in pieces:
                members.setdefault(nearest(p[k], book)[1], []).append(p[k])
            books[k] = [[int(sum(c)) // len(members[j]) for c in zip(*members[j])] if j in members else e for j, e in enumerate(book)]
    found = [[nearest(p[k], books[k]) for k in range(parts)] for p in pieces]
    return [(i, label, [j for _, j in f], sum(e for e, _ in f)) for (i, _, label), f in zip(kept, found)], books


def some_vectors(n, size, rng):
    centres = [[rng.gauss(0, 0.3) for _ in range(size)] for _ in range(5)]
    return [[rng.gauss(c, 0.02) for c in centres[k % 5]] for k in range(n)]


@pytest.mark.parametrize("entries", [4, 40])
def test_codes_equal_brute_force(spark, monkeypatch, entries):
    monkeypatch.setattr(codes, "BLOCK_VECTORS", 50)
    monkeypatch.setattr(codes, "LEAF_POINTS", 3)
    rng = random.Random(entries)
    rows = [(k, v, k % 3 or None, "x", "y") for k, v in enumerate(some_vectors(160, 8, rng))]
    rows += [(500 + k, rows[3][1], 1, None, None) for k in range(30)] + [(5, rows[9][1], 2, None, None), rows[7]]
    rows += [(-1, None, 1, None, None), (-2, [None] * 8, 1, None, None), (-3, [float("nan")] * 8, 1, None, None), (-4, [math.inf] + [0.0] * 7, 1, None, None)]
    coded, books = codes.compress(spark.createDataFrame(rows, VECTORS).repartition(3), parts=4, entries=entries, rounds=3)
    expected, expected_books = brute_force(rows, 4, entries, 3)
    assert [b.tolist() for b in books] == expected_books
    key = lambda r: (r[0], str(r[1]), r[2], r[3])
    assert sorted((tuple(r) for r in coded.collect()), key=key) == sorted(expected, key=key)


def test_few_or_no_vectors(spark):
    coded, books = codes.compress(spark.createDataFrame([], VECTORS))
    assert coded.collect() == [] and books == []
    coded, books = codes.compress(spark.createDataFrame([(1, [0.5, -0.5, 0.0, 1.0], None, "", "")], VECTORS))
    assert [tuple(r) for r in coded.collect()] == [(1, None, [0, 0, 0, 0], 0)] and [b.tolist() for b in books] == [[[512]], [[-512]], [[0]], [[1024]]]


def test_most_points_are_assigned_with_their_subtree(monkeypatch):
    rng = random.Random(3)
    points = np.array([[round(1000 * x) for x in v] for v in some_vectors(2000, 4, rng)])
    tree = codes.cover_tree(points)
    compared = []
    real = codes.squared_distances
    monkeypatch.setattr(codes, "squared_distances", lambda a, b: compared.append(len(a)) or real(a, b))
    nearest, counts, sums = codes.assign(tree, points[:5])
    assert (nearest == real(tree.points, points[:5]).argmin(axis=1)).all()
    assert sum(compared) < 200 and counts.sum() == 2000 and (sums.sum(axis=0) == points.sum(axis=0)).all()
