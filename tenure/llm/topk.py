"""Exact top-k inner-product search with an impact-ordered, score-at-a-time index.

Each task indexes the vectors it reads, a bounded block at a time. A vector component x
gives two postings, x + m and m - x, where m is the largest magnitude in the block, so
every impact is positive whatever the sign of the query. Postings are grouped in
segments by quantised impact and added to all scores from the highest segment down.
After each segment the impacts not yet seen are bounded; a query stops only when the
bound proves that few vectors can still be among its best, and those are rescored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Levels of quantised impact, vectors of an index block, queries that one pass broadcasts.
LEVELS = 8
BLOCK_ROWS = 8192
QUERY_ROWS = 1 << 14
#: A query is rescored once at most this share of a block can still be among its best.
RESCORE_SHARE = 1 / 32


def usable(vector: str) -> Column:
    """True for vectors without null or non-finite components."""
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return F.col(vector).isNotNull() & ~F.exists(vector, bad)


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """Integer vectors as rows, shorter ones filled up with zeros."""
    lengths = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width), dtype=np.int64)
    out[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


class Best:
    """The k best vectors of each query so far: higher score first, then smaller id."""

    def __init__(self, queries: int, k: int) -> None:
        self.k = k
        self.found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * queries

    def floor(self) -> np.ndarray:
        """Score that a vector must reach to enter, per query."""
        return np.array([s[-1] if len(s) == self.k else -np.inf for _, s in self.found], dtype=np.float64)

    def add(self, query: int, ids: np.ndarray, scores: np.ndarray) -> None:
        ids, scores = np.append(self.found[query][0], ids), np.append(self.found[query][1], scores)
        order = np.lexsort((ids, -scores))[: self.k]
        self.found[query] = (ids[order], scores[order])


def search_block(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, best: Best) -> None:
    """Score one index block against all queries, highest impacts first."""
    top = np.abs(vectors).max(initial=1)
    impacts = np.concatenate([vectors + top, top - vectors], axis=1).astype(np.float64)
    edges = np.linspace(0, 2 * top, LEVELS + 1)
    level = np.minimum((impacts * (LEVELS / (2 * top))).astype(np.int64), LEVELS - 1)
    weights = np.concatenate([np.maximum(queries, 0), np.maximum(-queries, 0)], axis=1).astype(np.float64)
    offset = weights.sum(axis=1) * top
    slack = 1 + 1e-9 * offset
    open_ = np.arange(len(queries))
    scores = np.zeros((len(queries), len(ids)))
    unseen = np.ones_like(impacts)
    for at in range(LEVELS - 1, -1, -1):
        segment = level == at
        scores += weights[open_] @ np.where(segment, impacts, 0).T
        unseen[segment] = 0
        if at > LEVELS // 2:
            continue  # too little is known yet for a proof
        least = scores - offset[open_, None]
        most = least + edges[at] * (weights[open_] @ unseen.T)
        floor = best.floor()[open_]
        if len(ids) > best.k + 1:  # one of the best may be the query itself
            floor = np.maximum(floor, -np.partition(-least, best.k, axis=1)[:, best.k])
        possible = most + slack[open_, None] >= floor[:, None]
        done = (possible.sum(axis=1) <= max(4 * best.k, RESCORE_SHARE * len(ids))) | (at == 0)
        for row in np.flatnonzero(done).tolist():
            query = open_[row]
            keep = np.flatnonzero(possible[row] & (ids != query_ids[query]))
            best.add(query, ids[keep], vectors[keep] @ queries[query])
        open_, scores = open_[~done], scores[~done]
        if not len(open_):
            return


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10, scale: int = 1024) -> DataFrame:
    """The k highest inner products of each query with all other vectors: query_id, rank, vec_id, score.

    Both tables have vec_id and embedding; components are turned into floor(scale * x).
    Ties go to the smaller vec_id, and a vector is never compared with its own id. Null
    vectors and those with null or non-finite components take no part; shorter vectors
    count as filled up with zeros. Fewer vectors than k give fewer rows.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    pick = lambda df: df.where(usable("embedding")).select(F.col("vec_id").cast("long"), whole.alias("embedding"))
    vectors, queries = pick(vectors), pick(queries)
    n, width = queries.agg(F.count("*"), F.max(F.size("embedding"))).first()
    passes = max(1, -(-n // QUERY_ROWS))
    parts = []
    for turn in range(passes):
        rows = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(passes)) == turn).toArrow()
        shared = vectors.sparkSession.sparkContext.broadcast(
            (rows["vec_id"].to_numpy(), matrix(rows["embedding"].combine_chunks(), width or 0)) if rows.num_rows else None
        )

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            if shared.value is None:
                return
            query_ids, asked = shared.value
            best = Best(len(query_ids), k)
            for batch in batches:
                for start in range(0, len(batch), BLOCK_ROWS):
                    block = batch.slice(start, BLOCK_ROWS)
                    own = int(np.diff(block.column(1).offsets.to_numpy()).max(initial=0))
                    wide = max(own, asked.shape[1])
                    padded = np.pad(asked, ((0, 0), (0, wide - asked.shape[1])))
                    search_block(block.column(0).to_numpy(), matrix(block.column(1), wide), query_ids, padded, best)
            counts = [len(ids) for ids, _ in best.found]
            columns = [np.repeat(query_ids, counts), *(np.concatenate(x) for x in zip(*best.found, strict=True))]
            yield pa.RecordBatch.from_arrays([pa.array(c, type=pa.int64()) for c in columns], ["query_id", "vec_id", "score"])

        parts.append(vectors.mapInArrow(search, "query_id long, vec_id long, score long"))
    found = parts[0]
    for part in parts[1:]:
        found = found.unionByName(part)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
