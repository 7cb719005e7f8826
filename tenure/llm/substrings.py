"""Remove byte strings that occur more than once in a corpus, by merging sorted suffixes.

Every window of the given length contains an anchor, the place of its smallest k-gram
hash; equal windows have it in the same place. Only anchors whose k-gram occurs again can
lie in a repeated window, and only suffixes that start there are sorted. Tasks sort their
suffixes into runs, front-code them (each stores what differs from the one before) and
exchange them by range. A loser tree merges the runs of a range and compares two suffixes
only beyond the prefix that both are known to share with the last one written. The common
prefixes of neighbours, with the bytes before the anchors, tell which windows repeat.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenure.llm.store import written
from tenure.llm.tokens import Chunk, chunks, mix, prefix_hash, span_hash

#: Anchors that one range of suffixes holds on average.
RANGE_ANCHORS = 25_000

#: Anchors with one hash from which on they are not gathered to be counted.
HOT_ANCHORS = 50_000

#: Every how many-th anchor is looked at to find such hashes.
HOT_STEP = 64

#: Tell rows apart, also those that repeat an id with another text. Equal rows lose the same bytes.
ROW = ["row_id", "text_hash"]

#: Bits for each of the distances from an anchor back to its first and last window.
REACH_BITS = 16


def anchors(chunk: Chunk, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash and place of each anchor, and the first and last window start that it stands for."""
    gram = window // 2
    span, n = window - gram + 1, len(chunk.data)
    if n < window:
        return (np.zeros(0, np.int64),) * 4
    starts = np.arange(n - gram + 1)
    hashes = span_hash(prefix_hash(chunk.data), starts, starts + gram)
    low_bits = np.uint64((1 << max(20, n.bit_length())) - 1)
    keys = (hashes & ~low_bits) | starts.astype(np.uint64)  # of equal hashes the leftmost counts
    blocks = -(-len(keys) // span)
    padded = np.full(blocks * span, np.iinfo(np.uint64).max, dtype=np.uint64)
    padded[: len(keys)] = keys
    padded = padded.reshape(blocks, span)
    up_to = np.minimum.accumulate(padded, axis=1).ravel()
    from_on = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    places = (np.minimum(from_on[: n - window + 1], up_to[span - 1 : span + n - window]) & low_bits).astype(np.int64)
    windows = np.arange(len(places))
    owner_end = np.repeat(chunk.bounds[1:], np.diff(chunk.bounds))[: len(places)]
    inside = windows + window <= owner_end
    places = np.where(inside, places, -1)
    first = np.flatnonzero(np.append(True, places[1:] != places[:-1]))
    last = np.append(first[1:], len(places)) - 1
    kept = places[first] >= 0
    at = places[first][kept]
    return hashes[at].view(np.int64), at, first[kept], last[kept]


def _anchor_table(docs: DataFrame, window: int) -> DataFrame:
    """hash, row, place in the text with its distances to the first and last window, and the first bytes from it on.

    Place and distances share one number, as this table is the largest that is exchanged.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            for chunk in chunks(batch.column(2)):
                hashes, at, first, last = anchors(chunk, window)
                doc = np.searchsorted(chunk.bounds, first, side="right") - 1
                base = chunk.bounds[doc]
                head = np.zeros(len(at), dtype=np.int64)
                for k in range(7):
                    head = head << 8 | chunk.data[at + k]
                place = ((at - base) << REACH_BITS | (at - first)) << REACH_BITS | (at - last)
                columns = [hashes, ids[chunk.first + doc], texts[chunk.first + doc], place, head]
                names = ["hash", *ROW, "place", "head"]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

    return docs.select(*ROW, "text").mapInArrow(read, "hash long, row_id long, text_hash long, place long, head long")


def occurring_again(anchors: DataFrame, hot_anchors: int = HOT_ANCHORS, step: int = HOT_STEP) -> DataFrame:
    """Anchors whose hash another anchor has, too.

    Anchors are brought together by hash to be counted, but for very frequent hashes. Those
    show in every ``step``-th anchor: more than one there already proves that they repeat, so
    the result is exact whichever are found. At most one in ``hot_anchors`` / 2 anchors can
    add a hash to the list that is broadcast.
    """
    seen = anchors.where(F.pmod(F.xxhash64(*ROW, "place"), F.lit(step)) == 0).groupBy("hash").count()
    hot = F.broadcast(seen.where(F.col("count") > max(1, hot_anchors // step)).select("hash"))
    counted = anchors.join(hot, "hash", "left_anti").withColumn("times", F.count("*").over(Window.partitionBy("hash")))
    return counted.where("times > 1").drop("times").unionByName(anchors.join(hot, "hash", "left_semi"))


def shared_prefix(a: bytes, b: bytes, known: int = 0) -> int:
    """Length of the common prefix of two strings that agree in the first `known` bytes."""
    end = min(len(a), len(b))
    differ = int.from_bytes(a[known:end]) ^ int.from_bytes(b[known:end])
    return end - (differ.bit_length() + 7) // 8


def front_code(strings: list[bytes]) -> tuple[list[int], list[bytes]]:
    """For sorted strings: how much each shares with the one before, and the rest of it."""
    shared, previous = [], b""
    for text in strings:
        shared.append(shared_prefix(previous, text))
        previous = text
    return shared, [text[n:] for text, n in zip(strings, shared, strict=True)]


def merge_runs(runs: list[tuple[list[int], list[bytes]]]) -> Iterator[tuple[int, bytes, int, int]]:
    """Merge front-coded runs with a loser tree.

    Yields the common prefix with the string before, the string, its run and its place
    there. Each loser keeps the length that it shares with the string that beat it; the
    longer one wins unseen, and equal ones are compared from there on.
    """
    size = 1
    while size < max(1, len(runs)):
        size *= 2
    text: list[bytes | None] = [None] * size
    place = [-1] * size

    def advance(run: int) -> int:
        place[run] += 1
        if run >= len(runs) or place[run] == len(runs[run][0]):
            text[run] = None
            return -1
        shared = runs[run][0][place[run]]
        text[run] = (text[run] or b"")[:shared] + runs[run][1][place[run]]
        return shared

    losers: list[tuple[int, int]] = [(-1, -1)] * size

    def play(shared: int, run: int, other_shared: int, other: int) -> tuple[int, int, int, int]:
        """Winner and loser of two strings, each with what it shares with the last string written."""
        if shared == other_shared >= 0:
            a, b = text[run], text[other]
            common = shared_prefix(a, b, shared)
            if a[common : common + 1] <= b[common : common + 1]:
                return shared, run, common, other
            return shared, other, common, run
        if shared > other_shared:
            return shared, run, other_shared, other
        return other_shared, other, shared, run

    def build(node: int) -> tuple[int, int]:
        if node >= size:
            return advance(node - size), node - size
        shared, run, lost, loser = play(*build(2 * node), *build(2 * node + 1))
        losers[node] = (lost, loser)
        return shared, run

    shared, run = build(1)
    while text[run] is not None:
        yield shared, text[run], run, place[run]
        shared, node = advance(run), (run + size) // 2
        while node:
            shared, run, lost, loser = play(shared, run, *losers[node])
            losers[node] = (lost, loser)
            node //= 2


def repeated_windows(shared: np.ndarray, lefts: list[bytes], lengths: np.ndarray, closest: np.ndarray, times: np.ndarray, window: int) -> np.ndarray:
    """For sorted distinct suffixes: which windows occur again, by how far they start before the anchor.

    `shared` is the common prefix with the suffix before. A window that starts d bytes
    before its anchor repeats where another suffix shares window - d bytes and the d bytes
    before it are equal too. `closest` is the smallest d of each suffix, its left part the
    largest.
    """
    reach = window - window // 2
    before = np.zeros((len(lefts), reach + 1), dtype=np.uint8)
    for k, left in enumerate(lefts):
        if left:
            before[k, 1 : len(left) + 1] = np.frombuffer(left, dtype=np.uint8)[::-1]
    out = np.zeros((len(lefts), reach + 1), dtype=bool)
    hashed = np.zeros(len(lefts), dtype=np.uint64)
    for d in range(reach + 1):
        if d:
            hashed = mix(hashed + before[:, d].astype(np.uint64) + np.uint64(1))
        held = np.flatnonzero((closest <= d) & (lengths >= d))
        if not len(held):
            continue
        # Numbered from beyond all bytes, so that no group and byte hash alike and cancel out.
        group = np.cumsum(shared < window - d).astype(np.uint64)[held] + np.uint64(1 << 40)
        key = mix(group) ^ hashed[held]
        order = np.argsort(key)
        key = key[order]
        new = np.append(True, key[1:] != key[:-1])
        count = np.add.reduceat(times[held][order], np.flatnonzero(new))
        out[held[order], d] = (count > 1)[np.cumsum(new) - 1]
    return out


RUN_DDL = (
    "part int, shared array<int>, rests array<binary>, lefts array<binary>, closest array<int>, "
    "rows array<array<long>>, hashes array<array<long>>, places array<array<long>>"
)


def _runs(docs: DataFrame, window: int, splits: list[int]) -> DataFrame:
    """Front-coded sorted runs of the suffixes at each document's anchors, one row per run and range."""
    far = (1 << REACH_BITS) - 1

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ranges: dict[int, dict[tuple[bytes, bytes], tuple[int, list, list, list]]] = {}
            for row_id, text_hash, text, found in zip(*batch.columns, strict=True):
                row_id, text_hash, text, found = row_id.as_py(), text_hash.as_py(), text.as_py(), found.as_py()
                parts = np.searchsorted(splits, [a["head"] for a in found], side="right").tolist()
                for part, a in zip(parts, found, strict=True):
                    at = a["place"] >> 2 * REACH_BITS
                    first, last = at - (a["place"] >> REACH_BITS & far), at - (a["place"] & far)
                    key = (text[at : last + window], text[first:at])
                    _, *holders = ranges.setdefault(part, {}).setdefault(key, (at - last, [], [], []))
                    for held, value in zip(holders, (row_id, text_hash, at), strict=True):
                        held.append(value)
            rows = []
            for part, held in ranges.items():
                keys = sorted(held)
                shared, rests = front_code([suffix for suffix, _ in keys])
                closest, *holders = zip(*(held[k] for k in keys), strict=True)
                rows.append((part, shared, rests, [left for _, left in keys], closest, *holders))
            if rows:
                kinds = [pa.int32(), pa.list_(pa.int32()), pa.list_(pa.binary()), pa.list_(pa.binary()), pa.list_(pa.int32())]
                kinds += [pa.list_(pa.list_(pa.int64()))] * 3
                columns = [pa.array(list(c), kind) for c, kind in zip(zip(*rows, strict=True), kinds, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, ["part", "shared", "rests", "lefts", "closest", "rows", "hashes", "places"])

    return docs.mapInArrow(read, RUN_DDL)


def _merge_range(table: pa.Table, window: int) -> pa.Table:
    """Row, start and end of the repeated bytes around each anchor of one range."""
    runs = table.to_pylist()
    shared, lefts, closest, holders, known = [], [], [], [], {}
    for common, suffix, run, place in merge_runs([(r["shared"], r["rests"]) for r in runs]):
        row = runs[run]
        if not shared or common < len(suffix) or common < previous:
            known = {}
        previous, left = len(suffix), row["lefts"][place]
        refs = list(zip(row["rows"][place], row["hashes"][place], row["places"][place], strict=True))
        if left in known:
            holders[known[left]] += refs
            continue
        known[left] = len(shared)
        shared.append(common)
        lefts.append(left)
        closest.append(row["closest"][place])
        holders.append(refs)
    times = np.array([len(h) for h in holders], dtype=np.int64)
    lengths = np.array([len(left) for left in lefts], dtype=np.int64)
    found = repeated_windows(np.array(shared), lefts, lengths, np.array(closest), times, window)
    edges = np.diff(np.pad(found, ((0, 0), (1, 1))).astype(np.int8), axis=1)
    rows, first = np.nonzero(edges == 1)
    _, end = np.nonzero(edges == -1)
    repeated = zip(rows.tolist(), first.tolist(), end.tolist(), strict=True)
    out = [(*row, at - (e - 1), at - s + window) for k, s, e in repeated for *row, at in holders[k]]
    columns = list(zip(*out, strict=True)) or [()] * 4
    return pa.table([pa.array(c, pa.int64()) for c in columns], names=[*ROW, "start", "end"])


def repeated_bytes(docs: DataFrame, window: int) -> DataFrame:
    """Row and spans (start, end; overlapping) that cover every repeated string of `window` bytes.

    `docs` has the columns that tell rows apart and the text as binary.
    """
    if window >> REACH_BITS:
        raise ValueError(f"strings must be shorter than {1 << REACH_BITS} bytes")
    again = written(occurring_again(written(_anchor_table(docs, window), "anchors")).drop("hash"), "repeated-anchors")
    n = again.count()
    steps = max(1, -(-n // RANGE_ANCHORS))
    shares = [k / steps for k in range(1, steps)]
    splits = again.agg(F.percentile_approx("head", shares, 10 * steps)).first()[0] if shares else []
    # A set, as equal rows bring the same anchors and each row is joined to them.
    per_row = again.groupBy(*ROW).agg(F.collect_set(F.struct("place", "head")).alias("anchors"))
    runs = _runs(docs.join(per_row, ROW).select(*ROW, "text", "anchors"), window, splits)
    spans = runs.groupBy("part").applyInArrow(lambda t: _merge_range(t, window), "row_id long, text_hash long, start long, end long")
    return spans.groupBy(*ROW).agg(F.collect_list(F.struct("start", "end")).alias("spans"))


def without_repeated_bytes(docs: DataFrame, window: int = 400) -> DataFrame:
    """Each document's bytes without those covered by a string of `window` bytes that also starts elsewhere.

    Returns doc_id, kept (binary), n_bytes, n_removed and n_spans (runs of removed bytes).
    Texts are UTF-8, null is empty, and strings do not cross documents. Strings are judged
    on the input, so all copies of a passage go. Rows with the same or no doc_id are
    documents of their own; a repeated row is a copy. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    docs = docs.select("doc_id", F.coalesce("doc_id", F.lit(0)).alias("row_id"), F.xxhash64("text").alias("text_hash"), "text")
    spans = written(repeated_bytes(docs, window), "spans")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, removed, runs = [], [], []
            for text, spans in zip(batch.column(1), batch.column(2), strict=True):
                text, parts, end, n = text.as_py(), [], 0, 0
                for span in sorted((s["start"], s["end"]) for s in spans.as_py() or []):
                    if span[0] > end or not n:
                        parts.append(text[end : span[0]])
                        n += 1
                    end = max(end, span[1])
                parts.append(text[end:])
                kept.append(b"".join(parts))
                removed.append(len(text) - len(kept[-1]))
                runs.append(n)
            sizes = [k + r for k, r in zip(map(len, kept), removed, strict=True)]
            columns = [batch.column(0), pa.array(kept, pa.binary()), *(pa.array(x, pa.int64()) for x in (sizes, removed, runs))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])

    joined = docs.join(spans, ROW, "left").select("doc_id", "text", "spans")
    return joined.mapInArrow(cut, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long")
