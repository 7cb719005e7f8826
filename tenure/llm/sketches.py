"""Group near-duplicate documents found by bottom-k sketches of one hash function.

A sketch keeps the smallest hashes of a document's word n-grams. Similar documents share
most of them, so they meet in the inverted lists of retained values; each document is only
listed under its rarest ones, as many as it takes to meet every partner. Within a list, all
members are held against one of them instead of against each other, and once more against
others while the list spans several groups. What is still apart is settled by counting
shared values for all members at once. Pairs found this way are estimated from the sketch of
their union, and the exact similarity of the full sets decides.

Documents with equal sets are one node from the start. Sketches can miss a pair of large
sets only by chance, with a probability below MISS.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenure.llm.graph import components
from tenure.llm.similar import sets_of
from tenure.llm.store import marked, written
from tenure.llm.tokens import mix
from tenure.operators.skew import hot_key_join, hot_keys

#: Hashes that a sketch retains, by their upper 32 bits.
RETAINED = 1024
#: The smallest of them, under which a document may be listed.
LISTED = 64
#: Accepted chance that the sketches of one similar pair share too few values.
MISS = 1e-9
#: Times, at most, that each inverted list is held against a single member before all members are compared.
HUBS = 3
#: Rows of one key that a task receives in a join.
KEY_ROWS = 20_000
#: Members of a list that are compared with each other at once; longer lists are cut into blocks.
BLOCK_MEMBERS = 2048
#: Pairs that are estimated at once.
BLOCK_PAIRS = 1000
#: Values whose holders are counted at once.
BLOCK_VALUES = 4096


@cache
def least_shared(percent: int, retained: int) -> int:
    """Of so many retained values, those that sketches of similar sets share, but for a chance of MISS (binomial tail)."""
    p, chance, shared = percent / 100, 0.0, 0
    while shared < retained:
        chance += math.comb(retained, shared) * p**shared * (1 - p) ** (retained - shared)
        if chance > MISS:
            break
        shared += 1
    return max(1, shared)


def _listed(docs: DataFrame, width: int) -> DataFrame:
    """Per document: number of n-grams, a 128-bit signature of the set, and its LISTED smallest hashes."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, signatures, listed = [], [], []
            for found in sets_of(batch.column(1), width):
                sizes.append(len(found))
                signatures.append(mix(found).sum().tobytes() + mix(~found).sum().tobytes())
                listed.append(found[:LISTED].view(np.int64))
            columns = [batch.column(0), pa.array(sizes, pa.int64()), pa.array(signatures, pa.binary()), pa.array(listed, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n", "signature", "listed"])

    return docs.mapInArrow(read, "doc_id long, n long, signature binary, listed array<long>")


def _sets(docs: DataFrame, lists: DataFrame, width: int) -> DataFrame:
    """doc_id, n, sketch and grams (the full set) of every document in an inverted list."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(sets_of(batch.column(1), width))
            sketches = [(found[:RETAINED] >> np.uint64(32)).astype(np.uint32).view(np.int32) for found in sets]
            columns = [batch.column(0), pa.array([len(found) for found in sets], pa.int64())]
            columns += [pa.array(sketches, pa.list_(pa.int32())), pa.array([found.view(np.int64) for found in sets], pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n", "sketch", "grams"])

    listed = lists.select("doc_id")
    rows, likely = marked(docs, listed)
    texts = rows.where(likely).select(docs.columns).join(listed.hint("merge"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return written(texts.mapInArrow(read, "doc_id long, n long, sketch array<int>, grams array<long>"), "sets")


def _with(rows: DataFrame, values: DataFrame, key: str, spread: str) -> DataFrame:
    """Inner join to a table with one row per key, in which a frequent key of `rows` is dealt to several tasks."""
    counts = rows.groupBy(key).agg(F.count("*").alias("_rows"))
    return hot_key_join(rows, values, key, hot_keys(counts, key, "_rows", KEY_ROWS), salt_source=spread)


def _inverted_lists(listed: DataFrame, percent: int) -> DataFrame:
    """One row per document: doc_id, n, own (retained values that no other document has) and its rarest shared ``values``."""
    held = listed.select("doc_id", "n", F.explode("listed").alias("value"))
    shared = written(held.groupBy("value").agg(F.count("*").alias("df")).where("df > 1"), "shared-values")
    common = hot_key_join(held, shared, "value", hot_keys(shared, "value", "df", KEY_ROWS), salt_source="doc_id")
    size = F.least("n", F.lit(LISTED))
    lists = common.groupBy("doc_id", "n").agg(F.array_sort(F.collect_list(F.struct("df", "value"))).alias("found"))
    lists = lists.withColumn("own", size - F.size("found"))
    # Two sketches that share s values share one of the rarest, if each leaves out its s - 1 most frequent.
    keep = size - F.least(F.ceil(F.col("n") * percent / 100), F.lit(least_shared(percent, LISTED))) + 1 - F.col("own")
    return lists.where(keep > 0).select("doc_id", "n", "own", F.slice("found", 1, keep.cast("int"))["value"].alias("values"))


def _entries(placed: DataFrame) -> DataFrame:
    """The entries of the inverted lists: value, doc_id, n, own and group."""
    return placed.select(F.explode("values").alias("value"), "doc_id", "n", "own", "group")


def _estimated(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) that the sketch of their union allows: of its values, enough are held by both.

    The sketches of two small sets are complete, and so is that of their union.
    """
    least = least_shared(percent, RETAINED)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top = np.int64(1 << 32)
        for batch in (b.slice(k, BLOCK_PAIRS) for b in batches for k in range(0, len(b), BLOCK_PAIRS)):
            both = np.full((len(batch), 2 * RETAINED), top)
            for k in (0, 1):
                column = batch.column(4 + k)
                sizes = np.diff(column.offsets.to_numpy())
                row = np.repeat(np.arange(len(batch)), sizes)
                place = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
                both[row, k * RETAINED + place] = column.flatten().to_numpy().view(np.uint32)
            both.sort(axis=1)
            filled = both != top
            new = np.concatenate([filled[:, :1], (both[:, 1:] != both[:, :-1]) & filled[:, 1:]], axis=1)
            rank = np.cumsum(new, axis=1)
            whole = np.maximum(*(batch.column(2 + k).to_numpy() for k in (0, 1))) <= RETAINED
            limit = np.where(whole, 2 * RETAINED, RETAINED)
            matched = (filled & ~new & (rank <= limit[:, None])).sum(axis=1)
            union = np.minimum(rank[:, -1], limit)
            yield batch.select([0, 1]).filter(pa.array(np.where(whole, 100 * matched >= percent * union, matched >= least)))

    side = lambda name: sets.select(F.col("doc_id").alias(name), F.col("n").alias(f"n_{name}"), F.col("sketch").alias(f"sketch_{name}"))
    joined = _with(_with(pairs, side("a"), "a", "b"), side("b"), "b", "a")
    return joined.select("a", "b", "n_a", "n_b", "sketch_a", "sketch_b").mapInArrow(read, "a long, b long")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) whose full sets are similar enough."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for a, b in zip(batch.column(2), batch.column(3), strict=True):
                a, b = a.values.to_numpy().view(np.uint64), b.values.to_numpy().view(np.uint64)
                small, large = sorted((a, b), key=len)
                shared = int((large[np.minimum(np.searchsorted(large, small), len(large) - 1)] == small).sum())
                keep.append(100 * shared >= percent * (len(a) + len(b) - shared))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    side = lambda name: sets.select(F.col("doc_id").alias(name), F.col("grams").alias(f"grams_{name}"))
    joined = _with(_with(pairs, side("a"), "a", "b"), side("b"), "b", "a")
    return joined.select("a", "b", "grams_a", "grams_b").mapInArrow(compare, "a long, b long")


def _similar_size(n: Column, m: Column, percent: int) -> Column:
    return 100 * F.least(n, m) >= percent * F.greatest(n, m)


def _open_lists(placed: DataFrame, order: Column) -> DataFrame:
    """value, size and hub (the first member by `order`) of every list whose members are in several groups.

    Of lists with the same members one is enough.
    """
    lists = placed.groupBy("value").agg(
        F.count("*").alias("size"), F.bit_xor(F.xxhash64("doc_id")).alias("members"), F.min("group").alias("low"), F.max("group").alias("high"),
        F.min_by(F.struct("doc_id", "n", "group"), order).alias("hub"),
    )
    lists = lists.where("low != high").groupBy("size", "members", "low", "high").agg(F.min(F.struct("value", "hub")).alias("one"))
    return written(lists.select("one.value", "size", "one.hub"), "open-lists")


def _members(placed: DataFrame, lists: DataFrame) -> DataFrame:
    return hot_key_join(placed, lists, "value", hot_keys(lists, "value", "size", KEY_ROWS), salt_source="doc_id")


def shared_values(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many values each sketch on the left shares with each on the right."""
    every, code, times = np.unique(np.concatenate([*left, *right]), return_inverse=True, return_counts=True)
    rank = np.cumsum(times > 1) - 1
    owner = np.repeat(np.arange(len(left) + len(right)), [len(s) for s in (*left, *right)])
    often = times[code] > 1
    owner, rank = owner[often], rank[code[often]]
    total = np.zeros((len(left), len(right)), dtype=np.float32)
    for start in range(0, int((times > 1).sum()), BLOCK_VALUES):
        some = (rank >= start) & (rank < start + BLOCK_VALUES)
        held = np.zeros((len(left) + len(right), BLOCK_VALUES), dtype=np.float32)
        held[owner[some], rank[some] - start] = 1
        total += held[: len(left)] @ held[len(left) :].T
    return total


def _apart(placed: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of one open list that are in different groups and share enough retained values.

    Lists that have the same member with the smallest hash are mostly alike, and are joined to
    one unit. Large units are cut into blocks; each task counts for one pair of blocks, or for
    many small units.
    """
    lists = _open_lists(placed, F.xxhash64("doc_id", F.lit(-1)))
    units = _members(placed, lists).select(F.col("hub.doc_id").alias("unit"), "doc_id", "n", "group").distinct()
    units = written(units, "units")
    sizes = units.groupBy("unit").agg(F.count("*").alias("size"))
    buckets = units.count() // BLOCK_MEMBERS + 1
    members = hot_key_join(units, sizes, "unit", hot_keys(sizes, "unit", "size", KEY_ROWS), salt_source="doc_id")
    members = _with(members, sets.select("doc_id", "sketch"), "doc_id", "unit")
    parts = F.ceil(F.col("size") / BLOCK_MEMBERS).cast("int")
    own = F.pmod(F.xxhash64("doc_id"), parts).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), parts - 1), lambda k: F.struct(F.least(own, k).alias("x"), F.greatest(own, k).alias("y"), (k < own).alias("second")))
    bucket = F.when(parts > 1, F.col("unit")).otherwise(F.pmod(F.xxhash64("unit"), F.lit(buckets)) - buckets)
    dealt = members.select(bucket.alias("bucket"), F.explode(pairs).alias("pair"), "unit", "doc_id", "n", "group", "sketch")
    least = least_shared(percent, RETAINED)

    def compare(members: pa.Table) -> pa.Table:
        unit, ids, n, group, second, x, y = (members[c].to_numpy() for c in ("unit", "doc_id", "n", "group", "second", "x", "y"))
        column = members["sketch"].combine_chunks()
        sketches = np.split(column.flatten().to_numpy(), np.cumsum(np.diff(column.offsets.to_numpy()))[:-1])
        order = np.argsort(unit, kind="stable")
        found = [np.zeros((0, 2), dtype=np.int64)]
        for rows in np.split(order, np.flatnonzero(np.diff(unit[order])) + 1):
            left, right = (rows, rows) if x[0] == y[0] else (rows[~second[rows]], rows[second[rows]])
            if not len(left) or not len(right):
                continue
            shared = shared_values([sketches[k] for k in left], [sketches[k] for k in right])
            a, b = n[left][:, None], n[right][None, :]
            # Complete sketches show the exact similarity.
            needed = np.where(np.maximum(a, b) <= RETAINED, percent * (a + b) / (100 + percent), least)
            i, j = np.nonzero((shared >= needed) & (100 * np.minimum(a, b) >= percent * np.maximum(a, b)) & (group[left][:, None] != group[right][None, :]))
            found.append(np.sort(np.stack([ids[left[i]], ids[right[j]]], axis=1), axis=1))
        pairs = np.unique(np.concatenate(found), axis=0)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    dealt = dealt.select("bucket", "pair.*", "unit", "doc_id", "n", "group", "sketch")
    return dealt.groupBy("bucket", "x", "y").applyInArrow(compare, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles and component_id of every document.

    Words are separated by ASCII white space and A-Z is lower-cased. The set of a document
    holds its distinct runs of `width` words, or its whole text as one run if it has fewer.
    Two documents are linked when 100 * shared >= percent * union; component_id is the
    smallest doc_id reachable by links. Null and blank texts have size 0 and stand alone.
    doc_id must be unique but for repeated rows, which are repeated in the result. Other
    columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    every = written(_listed(docs, width), "listed")
    classes = written(every.where("n > 0").groupBy("signature").agg(F.min("doc_id").alias("node"), F.count("*").alias("size")), "classes")
    nodes = classes.select(F.col("node").alias("doc_id"))
    listed = every.select("doc_id", "n", "listed").join(nodes.hint("merge"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    lists = written(_inverted_lists(written(listed, "class-listed"), percent), "inverted-lists")
    sets = _sets(docs, lists, width)

    links = None
    placed = _entries(lists.withColumn("group", F.col("doc_id")))
    by_hub = HUBS
    while True:
        if by_hub:
            # The first hub has the fewest values of its own, so it is the most likely to be the original.
            order = F.struct("own", "doc_id") if by_hub == HUBS else F.struct(F.xxhash64("doc_id", F.lit(by_hub)), "doc_id")
            near = _similar_size(F.col("n"), F.col("hub.n"), percent) & (F.col("group") != F.col("hub.group"))
            pairs = _members(placed, _open_lists(placed, order)).where(near).select(F.col("hub.doc_id").alias("a"), F.col("doc_id").alias("b")).distinct()
        else:
            pairs = _apart(placed, sets, percent)
        near = written(_estimated(written(pairs, "pairs"), sets, percent), "estimated")
        found = None if near.isEmpty() else written(_confirmed(near, sets, percent), "links")
        some = found is not None and not found.isEmpty()
        if some:
            links = found if links is None else links.union(found)
            groups = written(components(links), "components")
            placed = lists.join(groups, lists.doc_id == groups.id, "left").select(lists["*"], F.coalesce("component", "doc_id").alias("group"))
            placed = _entries(written(placed, "placed"))
        if not by_hub:
            break
        by_hub = by_hub - 1 if some else 0

    named = classes.select("signature", "size", F.col("node").alias("component_id"))
    if links is not None:
        named = classes.join(groups, classes.node == groups.id, "left").select("signature", "size", F.coalesce("component", "node").alias("component_id"))
    named = written(named, "named")
    found = hot_key_join(every.drop("listed"), named.drop("size"), "signature", hot_keys(named, "signature", "size", KEY_ROWS), how="left", salt_source="doc_id")
    return found.select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))
