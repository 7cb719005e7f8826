"""Pack tokenized documents into fixed-length training sequences.

A document is its tokens and one end-of-text id. Whole sequences are cut off its front;
what remains is packed with the remainders of neighbouring documents by multiway
differencing (Karmarkar and Karp): partial partitions with the largest imbalance are
merged so that the fullest window of one meets the emptiest of the other. Windows come
out nearly equal; if the fullest one exceeds the capacity, one more window is opened.

Each task packs the documents it reads, a bounded group at a time, so nothing is
shuffled and a lost task is repeated from its input.
"""

from __future__ import annotations

import base64
import heapq
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

#: How the vocabulary cuts text before merging, written without backtracking.
SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
#: Windows of one packing group; padding is about half a window per group.
GROUP_WINDOWS = 32
#: Pieces that level the windows are halved down to this many tokens.
FINEST = 4

PIECES = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("start", pa.int64()),
        ("length", pa.int64()),
        ("ids_crc32", pa.int64()),
        ("doc_tokens", pa.int64()),
        ("sequence_id", pa.int64()),
        ("offset", pa.int64()),
    ]
)
PIECES_DDL = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
)


@lru_cache(maxsize=2)
def encoder(ranks_file: str):
    """Byte-level BPE from a file of base64 tokens and ranks; special-token strings are ordinary text."""
    import tiktoken

    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("documents", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def balance(sizes: list[int], windows: int) -> tuple[np.ndarray, int]:
    """Window of each item, and the total of the fullest window, by multiway differencing."""
    follow = np.full(len(sizes), -1, dtype=np.int64)
    heap = []
    for item, size in enumerate(sizes):
        sums, heads = np.zeros(windows, dtype=np.int64), np.full(windows, -1, dtype=np.int64)
        sums[0], heads[0] = size, item
        heap.append((-size, item, sums, heads, heads))
    heapq.heapify(heap)
    while len(heap) > 1:
        _, order, sums, heads, tails = heapq.heappop(heap)
        _, _, sums_b, heads_b, tails_b = heapq.heappop(heap)
        sums, heads_b, tails_b = sums + sums_b[::-1], heads_b[::-1], tails_b[::-1]
        both = (tails >= 0) & (heads_b >= 0)
        follow[tails[both]] = heads_b[both]
        heads, tails = np.where(heads >= 0, heads, heads_b), np.where(tails_b >= 0, tails_b, tails)
        by_size = np.argsort(-sums, kind="stable")
        sums = sums[by_size]
        spread = int(sums[-1] - sums[0])
        heapq.heappush(heap, (spread, order, sums - sums[-1], heads[by_size], tails[by_size]))
    assigned, totals = np.zeros(len(sizes), dtype=np.int64), np.zeros(windows, dtype=np.int64)
    for window, item in enumerate(heap[0][3] if heap else []):
        while item >= 0:
            assigned[item] = window
            totals[window] += sizes[item]
            item = follow[item]
    return assigned, int(totals.max(initial=0))


def fit(sizes: list[int], capacity: int) -> np.ndarray:
    """Near-equal windows of at most `capacity`: as few as hold the total, one more each time the fullest overflows."""
    windows = max(1, -(-sum(sizes) // capacity))
    while True:
        assigned, fullest = balance(sizes, windows)
        if fullest <= capacity:
            return assigned
        windows += 1


def halves(start: int, length: int) -> Iterator[tuple[int, int]]:
    """Cut a piece into halves, quarters and so on, whose many sizes level the windows."""
    while length >= 2 * FINEST:
        yield start, (length + 1) // 2
        start, length = start + (length + 1) // 2, length // 2
    if length:
        yield start, length


class Packer:
    """Packs the documents of one task; `rows` returns what is finished."""

    def __init__(self, capacity: int, first_sequence: int) -> None:
        self.capacity, self.sequence = capacity, first_sequence
        self.out: list[tuple] = []
        self.rest: list[tuple[int, int, np.ndarray]] = []
        self.waiting = 0

    def piece(self, doc_id: int, ids: np.ndarray, start: int, length: int, total: int, sequence: int, at: int) -> None:
        self.out.append((doc_id, start, length, zlib.crc32(ids), total, sequence, at))

    def add(self, doc_id: int, ids: np.ndarray) -> None:
        whole = len(ids) // self.capacity * self.capacity
        for start in range(0, whole, self.capacity):
            part = ids[start : start + self.capacity]
            self.piece(doc_id, part, start, self.capacity, len(ids), self.sequence, 0)
            self.sequence += 1
        if whole < len(ids):
            self.rest.append((doc_id, len(ids), ids[whole:].copy()))
            self.waiting += len(ids) - whole
            if self.waiting >= GROUP_WINDOWS * self.capacity:
                self.pack()

    def pack(self) -> None:
        """Close the group: every other remainder is cut fine, the rest stay whole."""
        rest, items = sorted(self.rest, key=lambda x: len(x[2])), []
        for k, (_, _, ids) in enumerate(rest):
            items += [(k, *cut) for cut in (halves(0, len(ids)) if k % 2 else [(0, len(ids))])]
        assigned = fit([length for _, _, length in items], self.capacity)
        filled = np.zeros(int(assigned.max(initial=-1)) + 1, dtype=np.int64)
        for (k, start, length), window in zip(items, assigned.tolist(), strict=True):
            doc_id, total, ids = rest[k]
            part, before = ids[start : start + length], total - len(ids)
            self.piece(doc_id, part, before + start, length, total, self.sequence + window, int(filled[window]))
            filled[window] += length
        self.sequence += len(filled)
        self.rest, self.waiting = [], 0

    def rows(self) -> pa.RecordBatch:
        columns = list(zip(*self.out, strict=True)) or [()] * len(PIECES)
        self.out = []
        return pa.RecordBatch.from_arrays([pa.array(c, type=pa.int64()) for c in columns], schema=PIECES)


def pack_documents(docs: DataFrame, ranks_file: str, capacity: int = 1024, end_id: int = 0) -> DataFrame:
    """One row per piece: which ids of which document stand where in which sequence.

    A null text is an empty one, that is, the end id alone. Repeated rows are packed as
    often as they occur. Every id lies in exactly one piece, and a sequence has no gaps.
    Columns other than doc_id and text are ignored.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(ranks_file).encode_to_numpy
        packer = Packer(capacity, TaskContext.get().partitionId() << 40)
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = encode(text.as_py() or "", disallowed_special=())
                packer.add(doc_id, np.append(ids, np.uint32(end_id)))
                if len(packer.out) >= 20_000:
                    yield packer.rows()
        if packer.rest:
            packer.pack()
        yield packer.rows()

    return docs.select("doc_id", "text").mapInArrow(pack, PIECES_DDL)


def default_ranks() -> str:
    """The byte-level BPE of 50k tokens in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
