"""Decontamination, license scan, top-k search and language against brute force on small rows."""

import hashlib
import re

import numpy as np
import pytest

from tenure.llm import decontaminate, language, licenses, topk

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
DOCS = "doc_id long, text string, items string"


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_passages_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    make = lambda n: " ".join(rng.choice(["a", "b", "É", "x1"], n))
    items = [(1, make(14)), (2, "b, B a"), (2, "b, B a"), (10, None), (11, ""), (None, "a a"), (12, make(10))]
    docs = [(k, make(n), "x") for k, n in enumerate([0, 1, 3, 40, 400, 3000])] + [(20, None, None), (21, "x " + items[0][1] + "!", "")]
    windows = {}
    for item, text in items:
        w = words(text)
        for s in range(max(1, len(w) - 9) if w and item is not None else 0):
            windows.setdefault(tuple(w[s : s + 10]), set()).add(item)
    frame = spark.createDataFrame(docs, DOCS)
    found = {r.doc_id: r for r in decontaminate.contamination(frame, spark.createDataFrame(items, "item_id long, text string")).collect()}
    for doc_id, text, _ in docs:
        w, hit, ids = words(text), set(), set()
        for window, holders in windows.items():
            for s in range(len(w) - len(window) + 1):
                if tuple(w[s : s + len(window)]) == window:
                    hit.update(range(s, s + len(window)))
                    ids |= holders
        digest = hashlib.sha256(",".join(sorted(map(str, ids))).encode()).hexdigest()
        assert found[doc_id][:6] == (doc_id, len(w), len(hit), len(ids), digest, bool(hit))
    kept = decontaminate.without_passages(frame, spark.createDataFrame(items, "item_id long, text string"))
    assert {r.doc_id for r in kept.collect()} == {k for k, r in found.items() if not r.contaminated}
    assert kept.columns == frame.columns


def test_license_places(spark):
    notice = next(text for text, label in licenses.NOTICES.items() if label == "bsd")
    docs = [
        (1, "The MIT License, and the mit-license. CC BY 4.0", None),
        (2, notice.upper() + " end", None),
        (3, "general public license gnu", None),
        (4, None, None),
        (5, "word " * 500 + "GNU General\nPublic License", None),
        (6, "", None),
    ]
    found = {r.doc_id: r for r in licenses.scan_licenses(spark.createDataFrame(docs, DOCS)).collect()}
    assert found[1][1:7] == (11, 3, 1, 7, "cc-by,mit", "cc-by,mit")
    assert (found[2].n_base, found[2].first_word, found[2].labels, found[2].score) == (0, None, "bsd", 1.0)
    assert (found[3].n_base, found[3].labels) == (0, "")
    assert found[4][1:] == found[6][1:] == (0, 0, None, None, "", "", 0.0)
    assert (found[5].first_word, found[5].base_labels) == (500, "gpl")


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(5)
    vectors = [(k, rng.normal(size=8).tolist(), "x") for k in range(400)]
    vectors += [(k, vectors[7][1], "x") for k in range(400, 450)]  # ties
    odd = [(500, None, "x"), (600, [1.0, None] * 4, "x"), (700, [float("nan")] * 8, "x"), (800, [float("inf")] * 8, "x")]
    frame = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>, score string")
    found = {}
    for r in topk.top_k(frame, frame.where("vec_id % 100 = 0 or vec_id = 7")).collect():
        found.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    ids = np.array([v[0] for v in vectors])
    whole = np.floor(1024 * np.array([v[1] for v in vectors])).astype(int)
    assert sorted(found) == [0, 7, 100, 200, 300, 400]
    for query, best in found.items():
        scores = whole @ whole[list(ids).index(query)]
        order = [k for k in np.lexsort((ids, -scores)) if ids[k] != query][:10]
        assert sorted(best) == [(n + 1, ids[k], scores[k]) for n, k in enumerate(order)]


def test_top_k_of_nothing(spark):
    frame = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert topk.top_k(frame, frame).collect() == []


def test_languages(spark):
    texts = {"en": "the cat and the dog were in the house with them", "de": "der hund und die katze waren nicht in dem haus"}
    rows = [(k, texts[lang] + f" {k}", lang) for k, lang in enumerate(["en", "de"] * 10)]
    profiles = language.learn_profiles(spark.createDataFrame(rows + [(99, "zzz", None)], "doc_id long, text string, lang string"))
    asked = [(1, "the house and the dog", "de"), (2, "DIE KATZE UND DER HUND", None), (3, None, None), (4, " 12 !", "en"), (5, "", "en")]
    found = {r.doc_id: r for r in language.identify(spark.createDataFrame(asked, "doc_id long, text string, score string"), profiles).collect()}
    assert [found[k].lang_pred for k in range(1, 6)] == ["en", "de", "und", "und", "und"]
    assert all(0 <= r.score <= 1 for r in found.values())
    none = language.identify(spark.createDataFrame(asked, "doc_id long, text string, score string"), {})
    assert {r.lang_pred for r in none.collect()} == {"und"}


@pytest.mark.parametrize("length", [1, 2, 5])
def test_shifts_skip_no_occurrence(length):
    rng = np.random.default_rng(length)
    text = [bytes([c]) for c in rng.integers(97, 100, 500).tolist()]
    patterns = {tuple(text[s : s + length]): {s} for s in range(0, 60, 7)}
    found = [s for s, _ in decontaminate.Searcher(length, patterns).find(text)]
    assert found == [s for s in range(501 - length) if tuple(text[s : s + length]) in patterns]


def test_blocks_of_items_give_the_same_rows(spark, monkeypatch):
    items = spark.createDataFrame([(k, " ".join(f"w{k}x{j}" for j in range(14))) for k in range(9)] + [(9, "short one"), (10, None)], "item_id long, text string")
    texts = [None, "", "short one here", " ".join(f"w3x{j}" for j in range(12)) + " and w5x0", " ".join(f"w{k}x{j}" for k in (1, 7) for j in range(14)), "word " * 30000 + "short one"]
    rows = [(k % len(texts), texts[k % len(texts)], "x") for k in range(12)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, items string")
    order = lambda df: sorted(map(tuple, df.collect()))
    once = order(decontaminate.contamination(docs, items))
    monkeypatch.setattr(decontaminate, "ITEM_BLOCK_BYTES", 200)
    assert len(once) == 12 and order(decontaminate.contamination(docs, items)) == once
    assert [r[2] for r in once[::2]] == [0, 0, 2, 12, 28, 2]
    assert decontaminate.contamination(docs.limit(0), items).collect() == []
    assert {r.n_hit for r in decontaminate.contamination(docs, items.limit(0)).collect()} == {0}
