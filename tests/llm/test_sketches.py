"""Near-duplicate groups from sketches against exact similarities of all pairs."""

import random

import numpy as np
import pytest

from tenure.llm import sketches

DOCS = "doc_id long, text string, n long, value string, a string"


def groups(texts, width, percent):
    sets = []
    for text in texts:
        w = (text or "").lower().split()
        sets.append({tuple(w[k : k + width]) for k in range(max(1, len(w) - width + 1))} if w else set())
    group = list(range(len(texts)))
    for x in range(len(texts)):
        for y in range(x):
            if sets[x] and sets[y] and 100 * len(sets[x] & sets[y]) >= percent * len(sets[x] | sets[y]):
                low, high = sorted((group[x], group[y]))
                group = [low if g == high else g for g in group]
    return [(k, len(s), g) for k, (s, g) in enumerate(zip(sets, group, strict=True))]


def changed(rng, base, edits):
    words = base.split()
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"w{rng.random()}"
    return " ".join(words)


@pytest.mark.parametrize("hubs", [0, 3])
def test_groups_equal_all_pairs(spark, monkeypatch, hubs):
    monkeypatch.setattr(sketches, "HUBS", hubs)
    monkeypatch.setattr(sketches, "KEY_ROWS", 10)
    monkeypatch.setattr(sketches, "BLOCK_MEMBERS", 16)
    monkeypatch.setattr(sketches, "BLOCK_VALUES", 50)
    rng = random.Random(hubs)
    texts = [None, "", "  \n", "One", "one", "one two", "a a a a a a"]
    for size, copies in ((12, 8), (45, 30), (150, 30), (1000, 6), (8000, 3)):
        base = " ".join(f"t{rng.randrange(10**6)}" for _ in range(size))
        texts += [base, base.upper()] + [changed(rng, base, k % (size // 25 + 2)) for k in range(copies)]
    rows = [(k, t, 5, "x", None) for k, t in enumerate(texts)]
    found = sketches.near_duplicates(spark.createDataFrame([*rows, rows[9]], DOCS), width=3, percent=85)
    expected = groups(texts, 3, 85)
    assert sorted(map(tuple, found.collect())) == sorted([*expected, expected[9]])


def test_groups_are_joined_to_documents_not_to_list_entries(spark):
    listed = spark.createDataFrame([(k, 70, list(range(60)) + [100 + k]) for k in range(5)], "doc_id long, n long, listed array<long>")
    lists = sketches._inverted_lists(listed, 85)
    assert sorted(r["doc_id"] for r in lists.collect()) == list(range(5))
    assert sketches._entries(lists.withColumn("group", lists.doc_id)).count() > 50


def test_no_documents(spark):
    assert sketches.near_duplicates(spark.createDataFrame([], DOCS)).collect() == []


def test_shared_values_are_counted_in_blocks(monkeypatch):
    monkeypatch.setattr(sketches, "BLOCK_VALUES", 7)
    rng = np.random.default_rng(1)
    left, right = ([np.unique(rng.integers(0, 60, 20)) for _ in range(n)] for n in (9, 13))
    assert sketches.shared_values(left, right).tolist() == [[len(np.intersect1d(a, b)) for b in right] for a in left]


def test_sketches_of_similar_sets_share_enough():
    assert 30 <= sketches.least_shared(85, 64) <= 36 and sketches.least_shared(100, 64) == 64
