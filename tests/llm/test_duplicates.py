"""Similarity groups, repeated strings and repeated lines against brute force on small rows."""

import random

import numpy as np
from tenure.llm import lines, similar, substrings
from tenure.llm.graph import components

DOCS = "doc_id long, text string, n long, removed string"


def frame(spark, texts):
    return spark.createDataFrame([(k, t, 5, "x") for k, t in enumerate(texts)], DOCS)


def varied(rng, base, edits):
    words = base.split()
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"w{rng.random()}"
    return " ".join(words)


def test_components_of_a_long_path(spark):
    links = [(k, k + 1) for k in range(0, 40)] + [(100, 101), (7, 7)]
    found = {r.id: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {k: 0 for k in range(41)} | {100: 100, 101: 100}


def test_groups_equal_brute_force(spark):
    rng = random.Random(1)
    texts = [None, "", "  \n", "One", "one", "one two", "a a a a a a"]
    for size in (12, 60, 150):
        base = " ".join(f"t{rng.randrange(10**6)}" for _ in range(size))
        texts += [base, base.upper()] + [varied(rng, base, k % 4) for k in range(25)]
    found = {r.doc_id: r for r in similar.group_similar(frame(spark, texts), 3, 90).collect()}
    sets = []
    for text in texts:
        w = (text or "").lower().split()
        sets.append({tuple(w[k : k + 3]) for k in range(max(1, len(w) - 2))} if w else set())
    group = list(range(len(texts)))
    for x in range(len(texts)):
        for y in range(x):
            if sets[x] and sets[y] and 100 * len(sets[x] & sets[y]) >= 90 * len(sets[x] | sets[y]):
                low, high = sorted((group[x], group[y]))
                group = [low if g == high else g for g in group]
    assert [(found[k].n_shingles, found[k].component_id) for k in range(len(texts))] == [(len(s), g) for s, g in zip(sets, group, strict=True)]


def test_long_lists_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(similar, "BLOCK_MEMBERS", 16)
    monkeypatch.setattr(similar, "TILE", (3, 5))
    rng = random.Random(5)
    sizes = [rng.randrange(40, 130) for _ in range(150)] + [90, 100] * 60
    rows = [(7, k, n, k, [rng.getrandbits(3)] + [0] * 31) for k, n in enumerate(sizes)] + [(8, k, 50, k // 2, [0] * 32) for k in range(6)]
    members = spark.createDataFrame(rows, "gram long, doc_id long, n long, c long, sketch array<long>")
    dealt = similar._block_pairs(members, 90).groupBy("gram", "x", "y").count().collect()
    assert max(r["count"] for r in dealt) <= 5 * 16 and len(dealt) > 20
    found = sorted(tuple(r) for r in similar._apart(members, 90).collect())
    expected = set()
    for gram, a, n, c, sketch in rows:
        for other, b, m, d, second in rows:
            close = (sketch[0] ^ second[0]).bit_count() * 190 <= 10 * (n + m)
            if gram == other and a < b and c != d and close:
                expected.add((a, b))
    within = {(a, b) for a, b in expected if 100 * min(sizes[a], sizes[b]) >= 90 * max(sizes[a], sizes[b])}
    assert len(found) == len(set(found)) and within <= set(found) <= expected


def test_no_group_is_taken_for_a_byte():
    # 200 suffixes without a common prefix, each after another byte: nothing repeats.
    n, lefts = 200, [bytes([k]) for k in range(200)]
    found = substrings.repeated_windows(np.zeros(n, int), lefts, np.ones(n, int), np.zeros(n, int), np.ones(n, int), 40)
    assert not found.any()


def test_repeated_ids_are_documents_of_their_own(spark):
    rng = random.Random(4)
    one, two, three = ("".join(rng.choices("abcdefgh ", k=73)) for _ in range(3))
    rows = [(1, one), (1, two), (2, two[:50]), (None, three), (0, three), (3, one[::-1]), (3, one[::-1])]
    found = substrings.without_repeated_bytes(spark.createDataFrame(rows, "doc_id long, text string"), window=40).collect()
    kept = sorted((r.doc_id or 0, bytes(r.kept).decode()) for r in found)
    assert kept == sorted([(1, one), (1, two[50:]), (2, ""), (0, ""), (0, ""), (3, ""), (3, "")])


def test_frequent_hashes_are_kept_like_others(spark):
    # Hash 1 occurs 300 times, hash 2 twice, and the others once.
    rows = [(1, k, 0, k) for k in range(300)] + [(2, 1, 0, 5), (2, 2, 0, 5)] + [(k, k, 0, 9) for k in range(3, 90)]
    table = spark.createDataFrame(rows, "hash long, row_id long, text_hash long, place long")
    for hot, step in ((4, 2), (2, 1), (10**6, 64)):
        assert sorted(tuple(r) for r in substrings.occurring_again(table, hot, step).collect()) == rows[:302]


def test_repeated_bytes_equal_brute_force(spark):
    rng = random.Random(2)
    passage = "".join(rng.choices("abcdé ", k=90))
    texts = ["".join(rng.choices("xyz ", k=rng.randrange(200))) for _ in range(20)]
    texts = [t + passage[rng.randrange(30) :] + t[:9] if k % 3 == 0 else t for k, t in enumerate(texts)]
    texts += [None, "", "a" * 300, texts[0], texts[1], passage * 3]
    found = {r.doc_id: r for r in substrings.without_repeated_bytes(frame(spark, texts), window=40).collect()}
    seen: dict = {}
    raw = [(t or "").encode() for t in texts]
    for text in raw:
        for s in range(len(text) - 39):
            seen[text[s : s + 40]] = seen.get(text[s : s + 40], 0) + 1
    for k, text in enumerate(raw):
        gone = {p for s in range(len(text) - 39) if seen[text[s : s + 40]] > 1 for p in range(s, s + 40)}
        runs = sum(p - 1 not in gone for p in gone)
        kept = bytes(b for p, b in enumerate(text) if p not in gone)
        assert (bytes(found[k].kept), found[k].n_bytes, found[k].n_removed, found[k].n_spans) == (kept, len(text), len(gone), runs)


def test_loser_tree_merges_front_coded_runs():
    rng = random.Random(3)
    runs = [sorted(bytes(rng.choices(b"ab", k=rng.randrange(12))) for _ in range(rng.randrange(40))) for _ in range(7)]
    merged = [(shared, text) for shared, text, _, _ in substrings.merge_runs([substrings.front_code(r) for r in runs])]
    texts = sorted(text for run in runs for text in run)
    assert merged == list(zip(substrings.front_code(texts)[0], texts, strict=True))
    assert list(substrings.merge_runs([])) == []


def test_alignment_finds_moved_and_repeated_lines():
    assert lines.align([1, 2, 3, 4], [9, 2, 3, 8, 4]) == [(1, 1), (2, 2), (3, 4)]
    assert lines.align([5, 5, 5], [6, 5, 5]) == [(1, 1), (2, 2)]
    assert lines.align([], [1]) == []


def test_later_documents_lose_common_blocks(spark):
    block = "\n".join(" ".join(f"word{k}{j}" for j in range(9)) for k in range(4))
    texts = [f"first\n{block}\nend", f"own line\n\n{block}\nown end", "short\nshared", "short\nshared", None, "", block]
    found = {r.doc_id: r for r in lines.without_repeated_lines(frame(spark, texts)).collect()}
    assert [found[k].text for k in range(7)] == [texts[0], "own line\n\nown end", texts[2], texts[3], None, "", ""]
    assert [found[k].removed_lines for k in range(7)] == [0, 4, 0, 0, 0, 0, 4]
    assert found[0].removed == "x"


def test_swapped_and_doubled_passages_go():
    a, b = [1, 2, 3], [4, 5]
    words = lambda text: [10] * len(text)
    for earlier, later, kept in [
        ([*a, 90, *b], [*b, 91, *a], [91]),
        ([*a, 90], [91, *a, 92, *a], [91, 92]),
        ([*a, 60, 61, 62, 63], [60, 70, 61, 71, 62, 72, 63, 73, *a], [60, 70, 61, 71, 62, 72, 63, 73]),
        ([*a, 90], [3, 91, 2, 92, 1], [3, 91, 2, 92, 1]),
    ]:
        gone = lines.common_lines(earlier, later, words(later), 20)
        assert [x for j, x in enumerate(later) if j not in gone] == kept


def test_no_shared_run_is_left():
    rng = random.Random(4)
    for _ in range(500):
        earlier, later = ([rng.randrange(6) for _ in range(rng.randrange(14))] for _ in range(2))
        words = [line * 3 for line in later]
        gone = set(lines.common_lines(earlier, later, words, 20))
        held = {tuple(earlier[i:k]) for i in range(len(earlier)) for k in range(i + 1, len(earlier) + 1)}
        shared = [range(i, k) for i in range(len(later)) for k in range(i + 1, len(later) + 1) if tuple(later[i:k]) in held and sum(words[i:k]) >= 20]
        assert all(gone & set(run) for run in shared)
        assert gone <= {j for run in shared for j in run}


def test_documents_lose_swapped_and_doubled_passages(spark):
    a, b = ("\n".join(" ".join(f"{name}{k}{j}" for j in range(9)) for k in range(4)) for name in ("left", "right"))
    texts = [f"{a}\nx\n{b}", f"{b}\ny\n{a}", f"own\n{a}\nz\n{a}"]
    found = {r.doc_id: r.text for r in lines.without_repeated_lines(frame(spark, texts)).collect()}
    assert found == {0: texts[0], 1: "y", 2: "own\nz"}
