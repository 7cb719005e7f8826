"""Find license notices in documents with an exact set-similarity join.

Documents are cut into overlapping blocks of words. A template matches a block when the
block holds at least a given share of the template's distinct words. Words are ordered
by how rare they are in the whole corpus, so a matching block must hold one of the first
few words of the template (prefix filter); it must have enough words (length filter),
and enough of the template must follow the first common word (positional filter). Only
blocks that pass are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tenure.llm.tokens import ALNUM, Chunk, chunks, word_hashes

#: Phrases that name a license; a place counts where the words stand consecutively.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Opening sentences of common license notices, in lower case.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
    "documentation files the software to deal in the software without restriction": "mit",
    "licensed under the apache license version 2 0 you may not use this file except in compliance with the license": "apache",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general "
    "public license as published by the free software foundation": "gpl",
    "this work is licensed under a creative commons attribution 4 0 international license": "cc-by",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the "
    "following conditions are met": "bsd",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted": "isc",
}

#: Words of a block; half a block is the step, so a template of up to 64 words lies in one block.
BLOCK_WORDS = 128

SCANS = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("n_words", pa.int64()),
        ("n_base", pa.int64()),
        ("first_word", pa.int64()),
        ("last_word", pa.int64()),
        ("base_labels", pa.string()),
        ("labels", pa.string()),
        ("score", pa.float64()),
    ]
)
SCANS_DDL = (
    "doc_id long, n_words long, n_base long, first_word long, last_word long, "
    "base_labels string, labels string, score double"
)


def hashes_of(text: str) -> np.ndarray:
    data = np.frombuffer(text.encode(), dtype=np.uint8)
    return word_hashes(Chunk(0, data, np.array([0, len(data)])), ALNUM)[0]


@dataclass
class Template:
    label: str
    words: np.ndarray
    phrase: bool
    #: Distinct words, rarest in the corpus first.
    ordered: np.ndarray
    needed: int

    @property
    def prefix(self) -> np.ndarray:
        return self.ordered[: len(self.ordered) - self.needed + 1]


def templates(counts: dict[int, int], threshold: float) -> list[Template]:
    """Phrases must be held whole; notices by the share `threshold` of their distinct words."""
    out = []
    for texts, phrase in ((PHRASES, True), (NOTICES, False)):
        for text, label in texts.items():
            words = hashes_of(text)
            ordered = np.array(sorted(set(words.tolist()), key=lambda w: (counts.get(w, 0), w)), dtype=np.uint64)
            needed = len(ordered) if phrase else int(np.ceil(threshold * len(ordered) - 1e-9))
            out.append(Template(label, words, phrase, ordered, needed))
    return out


def template_words() -> np.ndarray:
    return np.unique(np.concatenate([hashes_of(text) for text in (*PHRASES, *NOTICES)]))


def among(words: np.ndarray, few: np.ndarray) -> np.ndarray:
    """Index of each word in the sorted array `few`, or -1."""
    at = np.minimum(np.searchsorted(few, words), len(few) - 1)
    return np.where(few[at] == words, at, -1)


def word_counts(docs: DataFrame, wanted: np.ndarray) -> dict[int, int]:
    """How often each of a few words occurs in all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(wanted), dtype=np.int64)
        for batch in batches:
            for chunk in chunks(batch.column(0)):
                at = among(word_hashes(chunk, ALNUM)[0], wanted)
                total += np.bincount(at[at >= 0], minlength=len(wanted))
        yield pa.RecordBatch.from_pydict({"word": np.arange(len(wanted)), "n": total})

    rows = docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").sum("n").collect()
    found = {r[0]: r[1] for r in rows}
    return {int(w): found.get(k, 0) for k, w in enumerate(wanted.tolist())}


class Scanner:
    """Scans one document's word hashes for all templates."""

    def __init__(self, known: list[Template]) -> None:
        self.known = known
        self.prefixes = np.unique(np.concatenate([t.prefix for t in known]))
        self.by_word: dict[int, list[tuple[int, Template]]] = {}
        for t in known:
            for rank, word in enumerate(t.prefix.tolist()):
                self.by_word.setdefault(word, []).append((rank, t))

    def scan(self, words: np.ndarray, hits: np.ndarray) -> tuple[set[int], set[str], set[str], float]:
        """Starts of phrases, their labels, all labels and the best containment; `hits` are places of prefix words."""
        starts: set[int] = set()
        base, labels, best = set(), set(), 0.0
        seen: set[tuple[int, int]] = set()
        step = BLOCK_WORDS // 2
        for place in hits.tolist():
            for rank, t in self.by_word[int(words[place])]:
                if t.phrase:
                    for back in np.flatnonzero(t.words == words[place]).tolist():
                        start = place - back
                        if start >= 0 and np.array_equal(words[start : start + len(t.words)], t.words):
                            starts.add(start)
                            base.add(t.label)
                            best = 1.0
                    continue
                for block in range(max(place // step - 1, 0), place // step + 1):
                    held, key = words[block * step : block * step + BLOCK_WORDS], (id(t), block)
                    if key in seen or len(held) < t.needed or len(t.ordered) - rank < t.needed:
                        continue
                    seen.add(key)
                    share = int(np.isin(t.ordered, held).sum())
                    if share >= t.needed:
                        labels.add(t.label)
                        best = max(best, share / len(t.ordered))
        return starts, base, labels | base, best


def scan_licenses(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Per document: its words, the places where a license is named, and the licenses found.

    `n_base`, `first_word`, `last_word` and `base_labels` come from the phrases alone;
    `labels` adds notices that a block holds to the share `threshold`; `score` is the
    largest share found. Null and empty texts have no words, no places and empty labels.
    Columns other than doc_id and text are ignored; repeated rows give repeated results.
    """
    known = templates(word_counts(docs, template_words()), threshold)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(known)
        for batch in batches:
            ids, rows = batch.column(0).to_pylist(), []
            for chunk in chunks(batch.column(1)):
                words, firsts = word_hashes(chunk, ALNUM)
                hits = np.flatnonzero(among(words, scanner.prefixes) >= 0)
                cuts = np.searchsorted(hits, firsts)
                for k in range(len(chunk)):
                    first, last = firsts[k], firsts[k + 1]
                    row = (ids[chunk.first + k], int(last - first), 0, None, None, "", "", 0.0)
                    if cuts[k] < cuts[k + 1]:
                        own = hits[cuts[k] : cuts[k + 1]] - first
                        starts, base, labels, best = scanner.scan(words[first:last], own)
                        ends = (min(starts), max(starts)) if starts else (None, None)
                        row = (*row[:2], len(starts), *ends, ",".join(sorted(base)), ",".join(sorted(labels)), best)
                    rows.append(row)
            columns = zip(*rows, strict=True) if rows else [()] * len(SCANS)
            yield pa.RecordBatch.from_arrays([pa.array(c, type=f.type) for c, f in zip(columns, SCANS, strict=True)], schema=SCANS)

    return docs.select("doc_id", "text").mapInArrow(scan, SCANS_DDL)

