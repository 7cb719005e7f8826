"""Find test-set passages in documents with Wu-Manber multi-pattern search over words.

A pattern is a run of words of a benchmark item. For all patterns of one length, a shift
table says for each block of two words how far the search may jump; blocks that end a
pattern lead to a bucket of patterns, which are then compared word by word.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
#: Bytes of item texts that one search holds; further items go to further searches.
ITEM_BLOCK_BYTES = 32 << 20

HITS = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("n_words", pa.int64()),
        ("spans", pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))),
        ("items", pa.list_(pa.int64())),
    ]
)
HITS_DDL = "doc_id long, n_words long, spans array<struct<first: long, last: long>>, items array<long>"


def words_of(text: bytes | None) -> list[bytes]:
    """Words of letters, digits and non-ASCII characters; only A-Z is lower-cased."""
    return WORD.findall(text.lower()) if text else []


class Searcher:
    """Wu-Manber tables for patterns of one length, given with the items that hold them."""

    def __init__(self, length: int, patterns: dict[tuple[bytes, ...], set[int]]) -> None:
        self.length, self.block = length, min(2, length)
        self.furthest = length - self.block + 1
        self.shift: dict[tuple[bytes, ...], int] = {}
        self.buckets: dict[tuple[bytes, ...], dict[tuple[bytes, ...], set[int]]] = defaultdict(dict)
        for pattern, items in patterns.items():
            for end in range(self.block, length + 1):
                block = pattern[end - self.block : end]
                self.shift[block] = min(self.shift.get(block, self.furthest), length - end)
            self.buckets[pattern[-self.block :]][pattern] = items

    def find(self, words: list[bytes]) -> Iterator[tuple[int, set[int]]]:
        """Start of every occurrence, in order, with the items that hold the passage."""
        shift, furthest, size, end = self.shift, self.furthest, self.block, self.length
        while end <= len(words):
            block = tuple(words[end - size : end])
            jump = shift.get(block, furthest)
            if jump:
                end += jump
                continue
            items = self.buckets[block].get(tuple(words[end - self.length : end]))
            if items:
                yield end - self.length, items
            end += 1


def searchers(items: Iterable[tuple[int, bytes | None]], window: int) -> list[Searcher]:
    """One searcher per pattern length: `window` words, or the whole item where it has fewer."""
    patterns: dict[int, dict[tuple[bytes, ...], set[int]]] = defaultdict(lambda: defaultdict(set))
    for item_id, text in items:
        words = words_of(text)
        length = min(window, len(words))
        for start in range(len(words) - length + 1 if length else 0):
            patterns[length][tuple(words[start : start + length])].add(item_id)
    return [Searcher(length, found) for length, found in patterns.items()]


def merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for first, last in sorted(spans):
        if merged and first <= merged[-1][1] + 1:
            merged[-1] = (merged[-1][0], max(last, merged[-1][1]))
        else:
            merged.append((first, last))
    return merged


def _shared_items(items: DataFrame) -> Iterator[Broadcast]:
    """Ids and texts of the items, broadcast in blocks of bounded size by a hash of the id."""
    items = items.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("binary").alias("text")).where("item_id is not null")
    size = items.agg(F.coalesce(F.sum(F.octet_length("text") + 16), F.lit(0))).first()[0]
    n = max(1, -(-size // (ITEM_BLOCK_BYTES // 2)))
    for k in range(n):
        rows = items.where(F.pmod(F.xxhash64("item_id"), F.lit(n)) == k).collect()
        yield items.sparkSession.sparkContext.broadcast([(r.item_id, bytes(r.text) if r.text is not None else None) for r in rows])


def find_passages(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """Word spans of each document that repeat `window` consecutive words of an item, and those items.

    One row per document row: doc_id, n_words, spans (first and last word, disjoint and
    in order) and items (distinct ids, in order). Null and empty texts have no words;
    items without words or without an id match nothing. Other columns are ignored.
    """
    found = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    blocks = list(_shared_items(items))
    for k, shared in enumerate(blocks):
        # Texts travel on while further items wait; each row keeps what was found so far.
        last = k == len(blocks) - 1
        schema = HITS if last else HITS.append(pa.field("text", pa.binary()))

        def search(batches: Iterator[pa.RecordBatch], shared=shared, last=last, schema=schema) -> Iterator[pa.RecordBatch]:
            tables = searchers(shared.value, window)
            for batch in batches:
                out = []
                earlier = batch.select(["spans", "items"]).to_pylist() if "spans" in batch.schema.names else [{"spans": [], "items": []}] * len(batch)
                for doc_id, text, before in zip(batch["doc_id"].to_pylist(), batch["text"], earlier, strict=True):
                    text = text.as_py()
                    words, spans, items = words_of(text), [(s["first"], s["last"]) for s in before["spans"]], set(before["items"])
                    for table in tables:
                        for start, holders in table.find(words):
                            spans.append((start, start + table.length - 1))
                            items |= holders
                    merged = [{"first": a, "last": b} for a, b in merge_spans(spans)]
                    row = {"doc_id": doc_id, "n_words": len(words), "spans": merged, "items": sorted(items)}
                    out.append(row if last else row | {"text": text})
                yield pa.RecordBatch.from_pylist(out, schema=schema)

        found = found.mapInArrow(search, HITS_DDL if last else f"{HITS_DDL}, text binary")
    return found


def contamination(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """Per document: words, words inside benchmark passages, items found and a digest of their ids."""
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, x: n + x["last"] - x["first"] + 1)
    ids = F.array_join(F.array_sort(F.transform("items", lambda x: x.cast("string"))), ",")
    return find_passages(docs, items, window).select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(ids, 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )


def _clean(text: Column, shared: Broadcast, window: int) -> Column:
    """True for texts that hold no passage of the shared items."""

    def clean(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tables = searchers(shared.value, window)
        for texts in batches:
            words = (words_of(text.as_py()) for text in texts)
            yield pa.array([all(next(table.find(w), None) is None for table in tables) for w in words], pa.bool_())

    return F.arrow_udf(clean, "boolean")(text.cast("binary"))


def without_passages(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """The documents, all columns, that repeat no `window` consecutive words of an item."""
    for shared in _shared_items(items):
        docs = docs.where(_clean(F.col("text"), shared, window))
    return docs
