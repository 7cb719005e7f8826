"""Group documents by the Jaccard similarity of their word n-grams, exactly.

Documents with equal sets are one class, and only its smallest id goes on. A pair of
similar sets shares the first few n-grams of any fixed order. Each class therefore lists
a short prefix by hash; how often each prefix n-gram occurs is counted, and of those the
rarest that are still enough to meet every partner are kept as inverted lists.

Each list links its members to the one with the fewest n-grams of its own, and a
T-occurrence search (DivideSkip) verifies these candidates: short lists are merged by
counting, long ones are probed by binary search, and documents that reach the required
overlap are kept. Members that are still in different groups are then compared pair by
pair, so no link between different texts is lost and groups of copies cost linear work.
Long lists are cut into blocks by size, and tasks share the pairs of blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenure.llm.graph import components
from tenure.llm.store import marked, written
from tenure.llm.tokens import NON_SPACE, chunks, mix, shingle_hashes, word_hashes

#: Prefix n-grams beyond the least that a similar pair must share; the most frequent of them are dropped again.
SPARE = 32
#: Candidates of one document that a task verifies together.
CANDIDATES = 2000
#: Members of an inverted list that one task compares with each other; longer lists are cut into blocks of about so many.
BLOCK_MEMBERS = 4096
#: Rows and columns of sketches that are compared at once.
TILE = (64, 1024)
#: Bits of a set's parity sketch: bit k says whether an odd number of n-grams falls on k.
SKETCH_BITS = 2048


def least_overlap(size: int, percent: int) -> int:
    """N-grams that a set of `size` shares with any set of at least `percent` similarity."""
    return -(-percent * size // 100)


def sets_of(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct n-gram hashes of each text."""
    for chunk in chunks(column):
        words, firsts = word_hashes(chunk, NON_SPACE)
        for k in range(len(chunk)):
            yield np.unique(shingle_hashes(words[firsts[k] : firsts[k + 1]], width))


def _fingerprints(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Per document: size, signature and parity sketch of its set, and the first n-grams by hash."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, signatures, prefixes, sketches = [], [], [], []
            for found in sets_of(batch.column(1), width):
                n = len(found)
                sizes.append(n)
                signatures.append(int(mix(found).sum().view(np.int64)) if n else 0)
                prefixes.append(found[: min(n, n - least_overlap(n, percent) + SPARE)].view(np.int64))
                bits = np.bincount((found % np.uint64(SKETCH_BITS)).astype(np.int64), minlength=SKETCH_BITS) % 2
                sketches.append(np.packbits(bits.astype(np.uint8)).view(np.int64))
            lists = [pa.array(x, pa.list_(pa.int64())) for x in (prefixes, sketches)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(signatures, pa.int64()), *lists],
                ["doc_id", "n", "signature", "prefix", "sketch"],
            )

    return docs.mapInArrow(read, "doc_id long, n long, signature long, prefix array<long>, sketch array<long>")


def _inverted_lists(classes: DataFrame, percent: int) -> DataFrame:
    """gram, doc_id, n and own (n-grams of the prefix that no other class has), for grams that can reveal a partner."""
    grams = classes.select("doc_id", "n", F.explode("prefix").alias("gram"))
    common = grams.withColumn("df", F.count("*").over(Window.partitionBy("gram"))).where("df > 1")
    share = lambda n: F.ceil(n * percent / F.lit(100))
    common = common.withColumn("p", F.least("n", F.col("n") - share(F.col("n")) + SPARE))
    # A partner may be smaller and so list fewer spare n-grams.
    keep = F.col("p") - F.least(share(share(F.col("n"))), F.lit(SPARE)) + 1
    own = F.col("p") - F.size("found")
    lists = common.groupBy("doc_id", "n", "p").agg(F.array_sort(F.collect_list(F.struct("df", "gram"))).alias("found"))
    lists = lists.withColumn("own", own).where(keep > own)
    return lists.select("doc_id", "n", "own", F.explode(F.slice("found", 1, (keep - own).cast("int"))["gram"]).alias("gram"))


def occurrences(query: np.ndarray, sets: list[np.ndarray], needed: np.ndarray) -> np.ndarray:
    """Which of the sorted `sets` share at least `needed` elements with the sorted `query` (DivideSkip)."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    elements = np.concatenate(sets)
    at = np.minimum(np.searchsorted(query, elements), len(query) - 1)
    hit = query[at] == elements
    owner, at = owner[hit], at[hit]
    lengths = np.bincount(at, minlength=len(query))
    least = int(needed.min())
    long_lists = min(least - 1, int(least / (0.01 * math.log2(lengths.max(initial=0) + 2) + 1)))
    by_length = np.argsort(-lengths, kind="stable")[:long_lists] if len(sets) > 8 else np.zeros(0, np.int64)
    is_long = np.zeros(len(query), dtype=bool)
    is_long[by_length] = True
    counts = np.bincount(owner[~is_long[at]], minlength=len(sets))
    open_ = np.flatnonzero(counts + len(by_length) >= needed)
    lists = np.split(owner[np.argsort(at, kind="stable")], np.cumsum(lengths)[:-1])
    for k in by_length.tolist():
        place = np.searchsorted(lists[k], open_)
        counts[open_] += (place < len(lists[k])) & (lists[k][np.minimum(place, max(0, len(lists[k]) - 1))] == open_) if len(lists[k]) else 0
    return counts >= needed


def _possible(pairs: DataFrame, prints: DataFrame, percent: int) -> DataFrame:
    """Pairs whose sketches do not rule the similarity out: sets differ in at least as many n-grams as sketches in bits."""
    side = lambda name: prints.select(F.col("doc_id").alias(name), F.struct("n", "sketch").alias(f"of_{name}"))
    flipped = F.zip_with("of_a.sketch", "of_b.sketch", lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    differ = F.aggregate(flipped, F.lit(0), lambda total, x: total + x)
    most = (100 - percent) * (F.col("of_a.n") + F.col("of_b.n"))
    return pairs.join(side("a"), "a").join(side("b"), "b").where(differ * (100 + percent) <= most).select("a", "b")


def _block_pairs(members: DataFrame, percent: int) -> DataFrame:
    """The members with the pairs of blocks (gram, x, y) that each takes part in, and whether it stands on the side of y.

    A short list is one block, paired with itself. A long one is cut into bands of sizes,
    such that partners are in the same band or in neighbouring ones, and bands into blocks.
    """
    width = 1.001 * math.log(100 / percent) if percent < 100 else 1.0
    members = members.withColumn("band", F.floor(F.log("n") / width).cast("int"))
    bands = members.groupBy("gram", "band").agg(F.count("*").alias("size"))
    parts = F.struct("band", F.ceil(F.col("size") / BLOCK_MEMBERS).cast("int").alias("parts"))
    long_lists = bands.groupBy("gram").agg(F.sum("size").alias("size"), F.map_from_entries(F.collect_list(parts)).alias("parts"))
    long_lists = written(long_lists.where(F.col("size") > BLOCK_MEMBERS).drop("size"), "long-lists")

    def block(band: Column, part: Column) -> Column:
        return F.shiftleft(band.cast("long"), 32) + part

    def blocks(band: Column) -> Column:
        n = F.coalesce(F.try_element_at("parts", band), F.lit(0))
        return F.when(n > 0, F.transform(F.sequence(F.lit(0), n - 1), lambda part: block(band, part))).otherwise(F.array().cast("array<long>"))

    band = F.col("band")
    own = block(band, F.pmod(F.xxhash64("doc_id"), F.try_element_at("parts", band)))
    others = F.concat(blocks(band - 1), blocks(band), blocks(band + 1))
    pairs = F.transform(others, lambda other: F.struct(F.least("own", other).alias("x"), F.greatest("own", other).alias("y"), (other < F.col("own")).alias("second")))
    whole = F.array(F.struct(F.lit(0).cast("long").alias("x"), F.lit(0).cast("long").alias("y"), F.lit(False).alias("second")))
    placed = members.join(F.broadcast(long_lists), "gram", "left").withColumn("own", own)
    placed = placed.withColumn("pair", F.explode(F.when(F.col("parts").isNull(), whole).otherwise(pairs)))
    return placed.select("gram", "pair.x", "pair.y", "pair.second", "doc_id", "n", "c", "sketch")


def _apart(members: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of one inverted list that are in different groups and whose sketches allow a link.

    A task holds one pair of blocks at a time, a sketch per member, and compares tiles of them at once.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: tuple[np.ndarray, ...] = ()

        def near(left: tuple[np.ndarray, ...], right: tuple[np.ndarray, ...]) -> Iterator[np.ndarray]:
            for k in range(0, len(left[0]), TILE[0]):
                ids, n, group, sketch = (c[k : k + TILE[0], None] for c in left)
                for j in range(0, len(right[0]), TILE[1]):
                    other_ids, other_n, other_group, other_sketch = (c[None, j : j + TILE[1]] for c in right)
                    differ = np.bitwise_count(sketch ^ other_sketch).sum(axis=2, dtype=np.int64)
                    x, y = np.nonzero((differ * (100 + percent) <= (100 - percent) * (n + other_n)) & (group != other_group))
                    if len(x):
                        yield np.sort(np.stack([ids[x, 0], other_ids[0, y]], axis=1), axis=1)

        def pairs(columns: tuple[np.ndarray, ...], ends: np.ndarray) -> Iterator[pa.RecordBatch]:
            found, n_found = [], 0
            for start, end in zip(np.append(0, ends[:-1]), ends, strict=True):
                x, y, second = (c[start:end] for c in columns[1:4])
                unit = tuple(c[start:end] for c in columns[4:])
                left, right = (unit, unit) if x[0] == y[0] else (tuple(c[~second] for c in unit), tuple(c[second] for c in unit))
                for some in near(left, right):
                    found.append(some)
                    n_found += len(some)
                    if n_found > 100_000:
                        yield batch_of(found)
                        found, n_found = [], 0
            if found:
                yield batch_of(found)

        def batch_of(found: list[np.ndarray]) -> pa.RecordBatch:
            both = np.unique(np.concatenate(found), axis=0)
            return pa.RecordBatch.from_arrays([pa.array(both[:, 0]), pa.array(both[:, 1])], ["a", "b"])

        for batch in batches:
            sketch = batch.column(7).flatten().to_numpy().reshape(len(batch), -1)
            columns = (*(batch.column(k).to_numpy(zero_copy_only=False) for k in range(7)), sketch)
            waiting = tuple(map(np.concatenate, zip(waiting, columns, strict=True))) if waiting else columns
            ends = np.flatnonzero(np.any([c[1:] != c[:-1] for c in waiting[:3]], axis=0)) + 1
            if len(ends):
                yield from pairs(waiting, ends)
                waiting = tuple(c[ends[-1] :] for c in waiting)
        if waiting:
            yield from pairs(waiting, np.array([len(waiting[0])]))

    dealt = _block_pairs(members, percent).repartition("gram", "x", "y").sortWithinPartitions("gram", "x", "y")
    return dealt.mapInArrow(compare, "a long, b long").distinct()


def _sets(docs: DataFrame, pairs: DataFrame, width: int) -> DataFrame:
    """doc_id and grams, the sorted set, of every document in a pair."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams = [found.view(np.int64) for found in sets_of(batch.column(1), width)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(grams, pa.list_(pa.int64()))], ["doc_id", "grams"])

    wanted = written(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "wanted")
    # Most texts are in no pair and stay where they are.
    rows, likely = marked(docs, wanted)
    chosen = rows.where(likely).select("doc_id", "text").join(wanted.hint("merge"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return written(chosen.mapInArrow(read, "doc_id long, grams array<long>"), "sets")


def _verify(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose similarity is at least `percent`. A node with many pairs is split over tasks."""
    per_a = pairs.groupBy("a").agg(F.ceil(F.count("*") / CANDIDATES).cast("int").alias("parts"))
    asked = per_a.join(sets, per_a.a == sets.doc_id).select(
        "a", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.lit(None).cast("long").alias("b"), "grams"
    )
    pairs = pairs.join(per_a, "a").withColumn("part", F.pmod(F.xxhash64("b"), F.col("parts")).cast("int"))
    others = pairs.join(sets, pairs.b == sets.doc_id).select("a", "part", "b", "grams")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query, waiting = np.zeros(0, np.uint64), []
        key, found = None, []

        def flush() -> None:
            if waiting:
                sets = [grams for _, grams in waiting]
                total = np.array([len(s) for s in sets]) + len(query)
                needed = -(-percent * total // (100 + percent))  # overlap o of sizes x, y: 100 o >= percent (x + y - o)
                keep = occurrences(query, sets, needed)
                found.extend((key[0], b) for (b, _), ok in zip(waiting, keep.tolist(), strict=True) if ok)
                waiting.clear()

        for batch in batches:
            a, part, b = (batch.column(k).to_pylist() for k in range(3))
            values, cuts = batch.column(3).flatten().to_numpy().view(np.uint64), batch.column(3).offsets.to_numpy()
            cuts = cuts - cuts[0]
            for k in range(len(batch)):
                grams = values[cuts[k] : cuts[k + 1]]
                if (a[k], part[k]) != key or len(waiting) >= 256:
                    flush()
                if b[k] is None:
                    key, query = (a[k], part[k]), grams.copy()
                else:
                    waiting.append((b[k], grams.copy()))
            if len(found) > 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*found, strict=True)], ["a", "b"])
                found.clear()
        flush()
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*found, strict=True)], ["a", "b"])

    together = asked.unionByName(others).repartition("a", "part").sortWithinPartitions("a", "part", F.asc_nulls_first("b"))
    return together.mapInArrow(search, "a long, b long")


def group_similar(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """doc_id, n_shingles and component_id of every document.

    Words are separated by ASCII white space and A-Z is lower-cased. The set of a document
    holds its distinct runs of `width` words, or its whole text as one run if it has
    fewer. Two documents are linked when 100 * shared >= percent * union; component_id is
    the smallest doc_id reachable by links. Null and blank texts have size 0 and stand
    alone. Repeated rows are repeated in the result; other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    prints = written(_fingerprints(docs, width, percent), "fingerprints")
    classes = written(prints.where("n > 0").groupBy("n", "signature").agg(F.min("doc_id").alias("doc_id")), "classes")
    chosen = prints.select("doc_id", "n", "prefix").join(classes.select("doc_id").hint("merge"), "doc_id", "left_semi")
    lists = written(_inverted_lists(chosen, percent), "inverted-lists")

    near = (100 * F.least("n", "hub.n") >= percent * F.greatest("n", "hub.n")) & (F.col("doc_id") != F.col("hub.doc_id"))
    hub = F.min(F.struct("own", "doc_id", "n")).over(Window.partitionBy("gram"))
    stars = lists.withColumn("hub", hub).where(near).select(F.col("hub.doc_id").alias("a"), F.col("doc_id").alias("b")).distinct()
    stars = written(_possible(stars, prints, percent), "stars")
    links = written(_verify(stars, _sets(docs, stars, width), percent), "links")

    found = written(components(links), "components")
    placed = lists.join(found, lists.doc_id == found.id, "left").select("gram", "doc_id", "n", F.coalesce("component", "doc_id").alias("c"))
    placed = placed.withColumn("several", F.min("c").over(Window.partitionBy("gram")) != F.max("c").over(Window.partitionBy("gram")))
    placed = written(placed.where("several"), "unlinked")
    rest = written(_apart(placed.join(prints.select("doc_id", "sketch"), "doc_id"), percent), "rest")
    if not rest.isEmpty():
        more = written(_verify(rest, _sets(docs, rest, width), percent), "links")
        found = written(components(links.union(more)), "components")

    named = classes.join(found, classes.doc_id == found.id, "left").select("n", "signature", F.coalesce("component", "doc_id").alias("component_id"))
    return prints.drop("prefix", "sketch").join(written(named, "classes"), ["n", "signature"], "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
    )
