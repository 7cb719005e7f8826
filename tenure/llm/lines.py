"""Delete passages of lines that an earlier document already has.

Runs of lines with enough words to matter are rare; their hashes tell which documents
overlap. Each shared run points its later holders to an earlier one. The two line
sequences are aligned with patience diff, and aligned blocks are deleted from the later
document. An alignment keeps the order of lines, so passages that stand in another order
or are repeated are then looked up in the whole earlier document and deleted too. The
first holder of a passage keeps it.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenure.llm.store import written
from tenure.llm.tokens import NON_SPACE, chunks, mix, prefix_hash, span_hash, word_spans

#: Fewer words in a common block are left alone: headings, signatures, license lines.
BLOCK_WORDS = 20

LINES_DDL = "doc_id long, lines array<long>, words array<long>"


def _line_hashes(docs: DataFrame) -> DataFrame:
    """Hash and number of words of every line of each document, blank lines included."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, words, counts = [], [], []
            for chunk in chunks(batch.column(1)):
                breaks = np.flatnonzero(chunk.data == 10)
                starts = np.sort(np.concatenate([chunk.bounds[:-1], breaks + 1]))
                ends = np.sort(np.concatenate([breaks, chunk.bounds[1:]]))
                hashes.append(span_hash(prefix_hash(chunk.data), starts, ends).view(np.int64))
                first_words, _, _ = word_spans(chunk, NON_SPACE)
                words.append(np.searchsorted(first_words, ends) - np.searchsorted(first_words, starts))
                counts.append(np.diff(np.searchsorted(breaks, chunk.bounds)) + 1)
            if not counts:
                continue
            offsets = pa.array(np.append(0, np.cumsum(np.concatenate(counts))), pa.int32())
            lists = [pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(x), pa.int64())) for x in (hashes, words)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *lists], ["doc_id", "lines", "words"])

    return docs.mapInArrow(read, LINES_DDL)


def run_hashes(lines: np.ndarray, words: np.ndarray, least: int) -> np.ndarray:
    """Hash of the shortest run with `least` words from each line on; lines with no such run are left out."""
    before = np.append(0, np.cumsum(words))
    starts = np.flatnonzero(words > 0)
    ends = np.searchsorted(before, before[starts] + least)
    starts, ends = starts[ends <= len(lines)], ends[ends <= len(lines)]
    weights = mix(np.arange(1, int((ends - starts).max(initial=0)) + 1, dtype=np.uint64))
    total = np.zeros(len(starts), dtype=np.uint64)
    for k in range(len(weights)):
        inside = starts + k < ends
        total[inside] += mix(lines[starts[inside] + k] ^ weights[k])
    return mix(total)


def _holders(lines: DataFrame, least: int) -> DataFrame:
    """run, doc_id, earlier: the first holder of each run among neighbouring rows, and links of the others to it."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            cuts = [batch.column(k).offsets.to_numpy() for k in (1, 2)]
            hashes, words = batch.column(1).flatten().to_numpy().view(np.uint64), batch.column(2).flatten().to_numpy()
            low = cuts[0] - cuts[0][0]
            runs = [np.unique(run_hashes(hashes[low[k] : low[k + 1]], words[low[k] : low[k + 1]], least)) for k in range(len(ids))]
            holder, run = np.repeat(ids, [len(r) for r in runs]), np.concatenate(runs) if runs else np.zeros(0, np.uint64)
            order = np.lexsort((holder, run))
            holder, run = holder[order], run[order]
            new = np.append(True, run[1:] != run[:-1])[: len(run)]
            first = holder[new][np.cumsum(new) - 1] if len(run) else holder
            links = np.unique(np.stack([holder, first], axis=1)[holder != first], axis=0)
            none = pa.nulls(len(links), pa.int64())
            yield pa.RecordBatch.from_arrays([none, pa.array(links[:, 0]), pa.array(links[:, 1])], ["run", "doc_id", "earlier"])
            none = pa.nulls(int(new.sum()), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(run[new].view(np.int64)), pa.array(holder[new]), none], ["run", "doc_id", "earlier"])

    return lines.mapInArrow(read, "run long, doc_id long, earlier long")


def _rising(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Longest chain of pairs that rise in both places; `pairs` rise in the first."""
    tails: list[int] = []
    at: list[int] = []
    back: list[int] = []
    for k, (_, j) in enumerate(pairs):
        place = bisect_left(tails, j)
        back.append(at[place - 1] if place else -1)
        if place == len(tails):
            tails.append(j)
            at.append(k)
        else:
            tails[place], at[place] = j, k
    chain, k = [], at[-1] if at else -1
    while k >= 0:
        chain.append(pairs[k])
        k = back[k]
    return chain[::-1]


def _numbered(items: list[int]) -> list[tuple[int, int]]:
    """Each item with how often it has occurred before."""
    seen: Counter = Counter()
    out = []
    for item in items:
        out.append((item, seen[item]))
        seen[item] += 1
    return out


def align(a: list[int], b: list[int]) -> list[tuple[int, int]]:
    """Places of equal lines in a patience diff, rising in both.

    Lines that are unique in both texts are the anchors. Where none is, repeated lines are
    matched by their number of occurrence instead.
    """
    out, todo = [], [(0, len(a), 0, len(b))]
    while todo:
        a0, a1, b0, b1 = todo.pop()
        while a0 < a1 and b0 < b1 and a[a0] == b[b0]:
            out.append((a0, b0))
            a0, b0 = a0 + 1, b0 + 1
        while a0 < a1 and b0 < b1 and a[a1 - 1] == b[b1 - 1]:
            a1, b1 = a1 - 1, b1 - 1
            out.append((a1, b1))
        if a0 == a1 or b0 == b1:
            continue
        in_a, in_b = Counter(a[a0:a1]), Counter(b[b0:b1])
        places = {x: j for j, x in enumerate(b[b0:b1], b0) if in_b[x] == 1 and in_a[x] == 1}
        anchors = _rising([(i, places[x]) for i, x in enumerate(a[a0:a1], a0) if x in places])
        if anchors:
            for i, j in [*anchors, (a1, b1)]:
                todo.append((a0, i, b0, j))
                a0, b0 = i + 1, j + 1
            out += anchors
        else:
            numbered = {x: j for j, x in enumerate(_numbered(b[b0:b1]), b0)}
            out += _rising([(i, numbered[x]) for i, x in enumerate(_numbered(a[a0:a1]), a0) if x in numbered])
    return sorted(out)


def runs_up_to(earlier: list[int], later: list[int | None]) -> list[int]:
    """For each line of `later`, the length of the longest run ending there that `earlier` holds (suffix automaton)."""
    steps: list[dict[int, int]] = [{}]
    length, link, last = [0], [-1], 0
    for line in earlier:
        new, at = len(steps), last
        steps.append({})
        length.append(length[last] + 1)
        link.append(0)
        while at >= 0 and line not in steps[at]:
            steps[at][line] = new
            at = link[at]
        if at >= 0:
            to = steps[at][line]
            link[new] = to
            if length[to] > length[at] + 1:
                link[new] = copy = len(steps)
                steps.append(dict(steps[to]))
                length.append(length[at] + 1)
                link.append(link[to])
                link[to] = copy
                while at >= 0 and steps[at].get(line) == to:
                    steps[at][line] = copy
                    at = link[at]
        last = new
    out, at, run = [], 0, 0
    for line in later:
        while at and line not in steps[at]:
            at = link[at]
            run = length[at]
        if line in steps[at]:
            at, run = steps[at][line], run + 1
        out.append(run)
    return out


def common_lines(earlier: list[int], later: list[int], words: list[int], least: int) -> list[int]:
    """Lines of the later text in blocks of at least `least` words that the earlier one has, in any order and number."""
    blocks: dict[int, list[int]] = defaultdict(list)
    block, last = 0, (-2, -2)
    for i, j in align(earlier, later):
        block += (i, j) != (last[0] + 1, last[1] + 1)
        blocks[block].append(j)
        last = (i, j)
    gone = {j for lines in blocks.values() if sum(words[j] for j in lines) >= least for j in lines}
    known = set(earlier)
    if sum(n for j, n in enumerate(words) if j not in gone and later[j] in known) >= least:
        runs = runs_up_to(earlier, [None if j in gone else line for j, line in enumerate(later)])
        before, first = [0, *accumulate(words)], len(later)
        for j in range(len(later) - 1, -1, -1):
            start = j + 1 - runs[j]
            if before[j + 1] - before[start] >= least:
                first = min(first, start)
            if j >= first:
                gone.add(j)
    return sorted(gone)


def repeated_lines(docs: DataFrame, least_words: int = BLOCK_WORDS) -> DataFrame:
    """doc_id and removed (line numbers from 0, in order) of documents that repeat a block of an earlier one."""
    lines = written(_line_hashes(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")), "lines")
    holders = written(_holders(lines, least_words), "holders")
    runs = holders.where("run is not null").select("run", "doc_id")
    firsts = runs.groupBy("run").agg(F.min("doc_id").alias("earlier"), F.count("*").alias("n")).where("n > 1").drop("n")
    far = runs.join(firsts, "run").where("doc_id > earlier").select("doc_id", "earlier")
    pairs = holders.where("run is null").select("doc_id", "earlier").union(far).distinct()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, later, words, earlier = (column.to_pylist() for column in batch.columns)
            found = [common_lines(e, b, w, least_words) for e, b, w in zip(earlier, later, words, strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(found, pa.list_(pa.int64()))], ["doc_id", "removed"])

    first_lines = lines.select(F.col("doc_id").alias("earlier"), F.col("lines").alias("earlier_lines"))
    both = pairs.join(first_lines, "earlier").join(lines, "doc_id").select("doc_id", "lines", "words", "earlier_lines")
    removed = both.mapInArrow(compare, "doc_id long, removed array<long>").where(F.size("removed") > 0)
    return removed.groupBy("doc_id").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("removed")))).alias("removed"))


def without_repeated_lines(docs: DataFrame, least_words: int = BLOCK_WORDS) -> DataFrame:
    """The documents with a text free of passages that earlier documents (by doc_id) have, and `removed_lines`.

    Only blocks of at least `least_words` words are deleted; a text may become empty.
    Null stays null. Rows that share a doc_id are one document's copies and keep what
    they share. All columns are kept; one named `removed_lines` is replaced.
    """
    gone = written(repeated_lines(docs, least_words), "removed").select(F.col("doc_id").alias("_gone_id"), F.col("removed").alias("_gone"))
    left = F.filter(F.split("text", "\n", -1), lambda line, k: ~F.array_contains("_gone", k.cast("long")))
    joined = docs.drop("removed_lines").join(gone.hint("merge"), docs.doc_id == gone._gone_id, "left")
    changed = F.col("_gone").isNotNull()
    return joined.withColumns(
        {
            "text": F.when(changed, F.array_join(left, "\n")).otherwise(F.col("text")),
            "removed_lines": F.when(changed, F.size("_gone")).otherwise(0).cast("long"),
        }
    ).drop("_gone_id", "_gone")
