"""Compress vectors to short codes: product quantisation, fitted by Lloyd's method over cover trees.

Each part of a vector is coded by its nearest codebook entry. Tasks arrange blocks of
vectors once in one cover tree per part: a node's points lie within a radius of its centre
and are neighbours in storage, so that running sums give the total of any subtree. In every
round the triangle inequality rules out entries for whole subtrees. A subtree with one entry
left is assigned as a whole; the others descend, and only points of undecided leaves are
compared with the entries still possible. All arithmetic is in whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenure.llm.store import written

#: Integer steps per unit of a component.
SCALE = 1024
#: Vectors in one tree.
BLOCK_VECTORS = 4096
#: Points that a leaf holds at most, unless they are all equal.
LEAF_POINTS = 16
#: Radius of child nodes as a share of their parent's.
SHRINK = 0.75
#: Components up to this size, in integer steps, keep squared distances exact.
LARGEST = 1 << 22


@dataclass
class CoverTree:
    """Points in tree order, and nodes level by level (columns: centre, start, end, first child, end of children)."""

    points: np.ndarray
    order: np.ndarray
    nodes: np.ndarray
    radius: np.ndarray


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Between all rows of `a` and `b`; exact, as all terms are whole numbers below 2**53."""
    a, b = a.astype(np.float64), b.astype(np.float64)
    return (a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1)[None, :] - 2 * (a @ b.T)


def cover_tree(points: np.ndarray) -> CoverTree:
    """Split each node at centres that are far from each other until its leaves are small."""
    order = np.arange(len(points))
    nodes, radius = [[0, 0, len(points), 0, 0]], []
    at = 0
    while at < len(nodes):
        centre, start, end, *_ = nodes[at]
        mine = order[start:end]
        held = points[mine].astype(np.float64)
        away = ((held - points[centre]) ** 2).sum(axis=1)
        reach = np.sqrt(away.max())
        radius.append(reach)
        nodes[at][3] = nodes[at][4] = len(nodes)
        if len(mine) > LEAF_POINTS and reach > 0:
            owner, centres, limit = np.zeros(len(mine), dtype=np.int64), [centre], (SHRINK * reach) ** 2
            while away.max() > limit:
                furthest = int(away.argmax())
                other = ((held - held[furthest]) ** 2).sum(axis=1)
                closer = other < away
                owner[closer] = len(centres)
                away = np.where(closer, other, away)
                centres.append(int(mine[furthest]))
            by_owner = np.argsort(owner, kind="stable")
            order[start:end] = mine[by_owner]
            ends = start + np.cumsum(np.bincount(owner, minlength=len(centres)))
            for child, stop in zip(centres, ends.tolist(), strict=True):
                nodes.append([child, start, stop, 0, 0])
                start = stop
            nodes[at][4] = len(nodes)
        at += 1
    nodes = np.array(nodes, dtype=np.int64)
    place = np.empty(len(order), dtype=np.int64)
    place[order] = np.arange(len(order))
    nodes[:, 0] = place[nodes[:, 0]]
    return CoverTree(points[order], order, nodes, np.array(radius))


def assign(tree: CoverTree, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Nearest entry of each point in tree order (the first of equally near ones), and per entry the points' number and sum."""
    nearest = np.empty(len(tree.points), dtype=np.int64)
    sums, counts = np.zeros(entries.shape, dtype=np.int64), np.zeros(len(entries), dtype=np.int64)
    running = np.concatenate([np.zeros((1, entries.shape[1]), dtype=np.int64), np.cumsum(tree.points, axis=0)])
    # Of equal entries only the first can be chosen.
    distinct = np.zeros(len(entries), dtype=bool)
    distinct[np.unique(entries, axis=0, return_index=True)[1]] = True
    level, possible = np.zeros(1, dtype=np.int64), distinct[None, :]
    while len(level):
        centre, start, end, child, last_child = tree.nodes[level].T
        distance = np.where(possible, np.sqrt(squared_distances(tree.points[centre], entries)), np.inf)
        limit = distance.min(axis=1) + 2 * tree.radius[level]
        possible = distance <= (limit * (1 + 1e-9) + 1e-6)[:, None]
        whole = possible.sum(axis=1) == 1
        entry = possible.argmax(axis=1)
        np.add.at(sums, entry[whole], running[end[whole]] - running[start[whole]])
        np.add.at(counts, entry[whole], end[whole] - start[whole])
        for k in np.flatnonzero(whole).tolist():
            nearest[start[k] : end[k]] = entry[k]

        leaf = np.flatnonzero(~whole & (child == last_child))
        if len(leaf):
            sizes = (end - start)[leaf]
            points = np.repeat(start[leaf] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
            allowed = np.repeat(leaf, sizes)
            for k in range(0, len(points), BLOCK_VECTORS):
                some = points[k : k + BLOCK_VECTORS]
                exact = np.where(possible[allowed[k : k + BLOCK_VECTORS]], squared_distances(tree.points[some], entries), np.inf)
                nearest[some] = exact.argmin(axis=1)
            np.add.at(sums, nearest[points], tree.points[points])
            np.add.at(counts, nearest[points], 1)

        inner = np.flatnonzero(~whole & (child < last_child))
        sizes = (last_child - child)[inner]
        level = np.repeat(child[inner] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        possible = possible[np.repeat(inner, sizes)]
    return nearest, counts, sums


def _whole_numbers(vectors: pa.Array) -> np.ndarray:
    """One row per vector: its components as integer steps."""
    sizes = np.unique(np.diff(vectors.offsets.to_numpy()))
    if len(sizes) != 1:
        raise ValueError(f"vectors need one length, found {sizes.tolist()}")
    steps = np.floor(SCALE * vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    if steps.size and np.abs(steps).max() > LARGEST:
        raise ValueError(f"components beyond {LARGEST // SCALE} cannot be coded exactly")
    return steps.astype(np.int64).reshape(len(vectors), sizes[0])


TREES = "points array<array<long>>, order array<array<long>>, nodes array<array<long>>, radius array<array<double>>"


def _trees(vectors: DataFrame, parts: int) -> DataFrame:
    """vec_id and label of a block of vectors, and the cover tree of each of their parts; one row per block."""

    def block(rows: pa.Table) -> pa.RecordBatch:
        rows = rows.combine_chunks()
        steps = _whole_numbers(rows.column(2).chunk(0))
        if steps.shape[1] % parts:
            raise ValueError(f"vectors of {steps.shape[1]} components cannot be cut into {parts} equal parts")
        trees = [cover_tree(np.ascontiguousarray(part)) for part in np.split(steps, parts, axis=1)]
        held = [[rows.column(k).to_pylist()] for k in range(2)]
        kinds = [pa.list_(rows.schema.types[0]), pa.list_(rows.schema.types[1])]
        for name in ("points", "order", "nodes", "radius"):
            held.append([[getattr(t, name).ravel() for t in trees]])
            kinds.append(pa.list_(pa.list_(pa.float64() if name == "radius" else pa.int64())))
        return pa.RecordBatch.from_arrays([pa.array(h, k) for h, k in zip(held, kinds, strict=True)], ["vec_id", "label", "points", "order", "nodes", "radius"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, n = [], 0
        for batch in batches:
            for start in range(0, len(batch), BLOCK_VECTORS):
                some = batch.slice(start, BLOCK_VECTORS)
                if n + len(some) > BLOCK_VECTORS:
                    yield block(pa.Table.from_batches(waiting))
                    waiting, n = [], 0
                waiting.append(some)
                n += len(some)
        if n:
            yield block(pa.Table.from_batches(waiting))

    kind = vectors.schema["label"].dataType.simpleString()
    return vectors.mapInArrow(read, f"vec_id array<long>, label array<{kind}>, {TREES}")


def _stored_trees(batch: pa.RecordBatch, row: int) -> list[CoverTree]:
    points, order, nodes, radius = ([np.array(part.values) for part in batch.column(name)[row]] for name in ("points", "order", "nodes", "radius"))
    return [CoverTree(p.reshape(len(o), -1), o, n.reshape(-1, 5), r) for p, o, n, r in zip(points, order, nodes, radius, strict=True)]


def _refined(trees: DataFrame, books: list[np.ndarray]) -> list[np.ndarray]:
    """Codebooks with every entry moved to the floor of its points' mean; unused entries stay."""
    shared = trees.sparkSession.sparkContext.broadcast(books)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = [np.zeros(len(b), dtype=np.int64) for b in shared.value]
        totals = [np.zeros(b.shape, dtype=np.int64) for b in shared.value]
        for batch in batches:
            for row in range(len(batch)):
                for k, tree in enumerate(_stored_trees(batch, row)):
                    _, n, total = assign(tree, shared.value[k])
                    counts[k] += n
                    totals[k] += total
        for k, (n, total) in enumerate(zip(counts, totals, strict=True)):
            used = np.flatnonzero(n)
            entry, place = (x.ravel() for x in np.meshgrid(used, np.arange(total.shape[1]), indexing="ij"))
            columns = [np.full(len(entry), k), entry, place, n[entry], total[entry, place]]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["part", "entry", "place", "n", "total"])

    found = trees.mapInArrow(sums, "part long, entry long, place long, n long, total long")
    # As many rows as the codebooks have components.
    merged = found.groupBy("part", "entry", "place").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).collect()
    books = [b.copy() for b in books]
    for r in merged:
        books[r.part][r.entry, r.place] = r.total // r.n
    return books


def compress(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4) -> tuple[DataFrame, list[np.ndarray]]:
    """vec_id, label, code (entry of each part) and error (squared distance in integer steps), and the codebooks.

    `vectors` has vec_id, label and embedding. Components become floor(1024 * x). Vectors that
    are null or hold null or non-finite components get no row; the others need one length that
    `parts` divides. Codebooks start with the vectors of the smallest ids (of repeated ids the
    smaller vector first) and take `rounds` rounds of Lloyd's method. A part belongs to its
    nearest entry, to the first of equally near ones. Repeated rows are repeated in the result;
    other columns are ignored. Without vectors the codebooks are empty.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    vectors = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "label", "embedding").where(F.col("embedding").isNotNull() & finite)
    first = vectors.select("vec_id", "embedding").orderBy("vec_id", "embedding").limit(entries).toArrow()
    if not len(first):
        return vectors.select("vec_id", "label", F.array().cast("array<int>").alias("code"), F.lit(0).cast("long").alias("error")), []
    books = np.split(_whole_numbers(first.column(1).combine_chunks()), parts, axis=1)
    trees = written(_trees(vectors, parts), "vector-trees")
    for _ in range(rounds):
        books = _refined(trees, books)
    shared = vectors.sparkSession.sparkContext.broadcast(books)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                ids, labels = (batch.column(k)[row].values for k in range(2))
                codes, error = np.zeros((len(ids), len(shared.value)), dtype=np.int32), np.zeros(len(ids), dtype=np.int64)
                for k, (tree, book) in enumerate(zip(_stored_trees(batch, row), shared.value, strict=True)):
                    nearest, _, _ = assign(tree, book)
                    codes[tree.order, k] = nearest
                    error[tree.order] += ((tree.points - book[nearest]) ** 2).sum(axis=1)
                code = pa.ListArray.from_arrays(np.arange(len(ids) + 1, dtype=np.int32) * codes.shape[1], codes.ravel())
                yield pa.RecordBatch.from_arrays([ids, labels, code, pa.array(error)], ["vec_id", "label", "code", "error"])

    kind = vectors.schema["label"].dataType.simpleString()
    return trees.mapInArrow(encode, f"vec_id long, label {kind}, code array<int>, error long"), books
