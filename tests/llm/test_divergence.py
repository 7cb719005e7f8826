"""Source divergences against a plain count with whole numbers."""

import re
from collections import Counter

from tenure.llm import divergence

DOCS = "doc_id long, text string, lang string, source string, n string, term string"
TERM = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")


def lowered(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def brute_force(rows, top):
    groups, held = {}, {}
    for _, text, lang, source, *_ in rows:
        words = TERM.findall(lowered(text or ""))
        groups.setdefault(lang or "", {}).setdefault(source or "", Counter()).update(words)
        held.setdefault(lang or "", Counter()).update(set(words))
    out = set()
    for lang, sources in groups.items():
        kept = [t for t, n in held[lang].items() if n >= 3]
        whole = sum(sources.values(), Counter())

        def share(counts):
            total = sum(counts[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (counts[t] + 1) // total for t in kept}

        p = {s: share(c) for s, c in sources.items()}
        q = share(whole)
        excess = lambda a, b: (a - b) ** 2 // b
        for s, counts in sources.items():
            pairs = [(-sum(excess(p[s][t], p[o][t]) for t in kept), o.encode()) for o in sources if o != s]
            terms = [(-excess(p[s][t], q[t]), t.encode()) for t in kept if counts[t] and p[s][t] > q[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out |= {(lang, s, part, item.decode(), -value, k) for k, (value, item) in enumerate(found, 1)}
    return out


def some_rows():
    texts = ["The cat, the DOG", "a cat\x00a dog's", "Öl und ÖL und öl", None, "", "1234 !?", "the the the owl", "cat " * 5000, "éa zz zz", "zz \U0001f989 owl"]
    rows = [(k, texts[(k * 7 + k // 9) % len(texts)], ["en", "de", None][k % 3], f"s{k % 5}", "x", "y") for k in range(60)]
    rows += [(100, "unique words here", "fr", "s1", None, None), (101, None, "xx", "s1", None, None), (101, None, "xx", "s2", None, None)]
    return [*rows, rows[0], rows[0], (102, "the cat", "en", None, None, None)]


def test_divergences_equal_brute_force(spark):
    rows = some_rows()
    found = [tuple(r) for r in divergence.source_divergence(spark.createDataFrame(rows, DOCS)).collect()]
    assert len(found) == len(set(found)) and set(found) == brute_force(rows, 200)


def test_many_shards_give_the_same_result(spark, monkeypatch):
    monkeypatch.setattr(divergence, "SHARD_ROWS", 4)
    monkeypatch.setattr(divergence, "TILE_CELLS", 6)
    monkeypatch.setattr(divergence, "TOP_TERMS", 2)
    rows = some_rows()
    found = [tuple(r) for r in divergence.source_divergence(spark.createDataFrame(rows, DOCS)).collect()]
    assert len(found) == len(set(found)) and set(found) == brute_force(rows, 2)


def test_no_documents_give_no_rows(spark):
    assert divergence.source_divergence(spark.createDataFrame([], DOCS)).collect() == []


def test_partial_counts_are_handed_on_in_parts(monkeypatch):
    import pyarrow as pa

    monkeypatch.setattr(divergence, "SLICE_BYTES", 10)
    batch = pa.RecordBatch.from_pydict({"lang": ["en"] * 6, "source": ["a", "b"] * 3, "text": ["one two three", "two", "three three", "", "four one", "two " * 9]})
    total = Counter()
    for part in divergence._partial_counts(iter([batch, batch])):
        for r in part.to_pylist():
            total[r["source"], r["term"]] += r["n"]
            total[r["source"], r["term"], "docs"] += r["docs"]
    assert total["b", "two"] == 20 and total["b", "two", "docs"] == 4 and total["a", "three"] == 6 and total["a", "one", "docs"] == 4


def test_shares_are_exact_for_very_large_counts():
    import numpy as np

    counts, total = [1, 12345678901234567, 7 * 10**17], 8 * 10**17
    assert divergence.shares(np.array(counts), total).tolist() == [1 + 10**9 * c // total for c in counts]
