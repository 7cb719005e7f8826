"""Language identification by rank-order profiles (Cavnar and Trenkle).

A profile lists the most frequent letter n-grams of a language, best first. A document's
own list is compared with each profile by how far every n-gram is out of place; the
nearest profile names the language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenure.llm.sampling import bounded_sample

UNKNOWN = "und"
PROFILE_SIZE = 300
#: Documents of each language that its profile is learned from.
DOCUMENTS_PER_LANGUAGE = 4000
#: Stands for everything between words.
GAP = 1

_LETTER: np.ndarray | None = None


def letters() -> np.ndarray:
    """For each code point, whether it is a letter."""
    global _LETTER
    if _LETTER is None:
        _LETTER = np.array([chr(i).isalpha() for i in range(0x110000)])
    return _LETTER


def grams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct runs of one to three letters or gaps, and how often each occurs."""
    points = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), dtype=np.uint32).astype(np.int64)
    points = np.where(letters()[points], points, GAP)
    points = np.concatenate([[GAP], points, [GAP]])
    points = points[np.append(True, (points[1:] != GAP) | (points[:-1] != GAP))]
    if len(points) < 3:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    pairs = points[:-1] << 21 | points[1:]
    codes = np.sort(np.concatenate([points[points != GAP], pairs, pairs[:-1] << 21 | points[2:]]))
    starts = np.flatnonzero(np.append(True, codes[1:] != codes[:-1]))
    return codes[starts], np.diff(np.append(starts, len(codes)))


def ranked(codes: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """The `size` most frequent n-grams, best first; ties by code."""
    if len(codes) > size:
        least = np.partition(counts, len(counts) - size)[len(counts) - size]
        codes, counts = codes[counts >= least], counts[counts >= least]
    return codes[np.lexsort((codes, -counts))][:size]


def learn_profiles(docs: DataFrame, size: int = PROFILE_SIZE, per_language: int = DOCUMENTS_PER_LANGUAGE) -> dict[str, np.ndarray]:
    """Profile of every non-null `lang`, from a bounded sample of its documents, whole texts each."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_lang: dict[str, list] = {}
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                by_lang.setdefault(lang, []).append(grams(text.as_py()))
            for lang, found in by_lang.items():
                codes, at = np.unique(np.concatenate([c for c, _ in found]), return_inverse=True)
                n = np.bincount(at, weights=np.concatenate([n for _, n in found]), minlength=len(codes)).astype(np.int64)
                yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(codes), pa.string()), "gram": codes, "n": n})

    chosen = bounded_sample(docs.select("doc_id", "lang", "text"), "lang", per_language)
    totals = chosen.select("lang", "text").mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    best = totals.withColumn("place", place).where(F.col("place") <= size).select("lang", "gram", "place").collect()
    profiles: dict[str, list] = {}
    for row in sorted(best, key=lambda r: (r.lang, r.place)):
        profiles.setdefault(row.lang, []).append(row.gram)
    return {lang: np.array(codes, dtype=np.int64) for lang, codes in profiles.items()}


class Identifier:
    """All profiles as one table: the place of each known n-gram in each language."""

    def __init__(self, profiles: dict[str, np.ndarray], size: int) -> None:
        self.size, self.names = size, sorted(profiles)
        self.codes = np.unique(np.concatenate([*profiles.values(), np.zeros(1, np.int64)]))
        self.places = np.full((len(self.codes), len(self.names)), -1, dtype=np.int64)
        for k, name in enumerate(self.names):
            self.places[np.searchsorted(self.codes, profiles[name]), k] = np.arange(len(profiles[name]))

    def name(self, text: str | None) -> tuple[str, float]:
        """Nearest language, and how clearly it beats the next one (0.5 for a tie, 1 for a perfect match)."""
        codes, counts = grams(text)
        if not len(codes) or not self.names:
            return UNKNOWN, 0.0
        own = ranked(codes, counts, self.size)
        at = np.minimum(np.searchsorted(self.codes, own), len(self.codes) - 1)
        places = np.where((self.codes[at] == own)[:, None], self.places[at], -1)
        away = np.where(places >= 0, np.abs(places - np.arange(len(own))[:, None]), self.size).sum(axis=0)
        best = int(np.argmin(away))
        rest = np.delete(away, best).min(initial=len(own) * self.size)
        return self.names[best], float(rest / max(1, rest + away[best]))


def identify(docs: DataFrame, profiles: dict[str, np.ndarray], size: int = PROFILE_SIZE) -> DataFrame:
    """doc_id, lang_pred and score of every document, whole texts.

    A null text and one without letters is `und` with score 0, as is every text when no
    language was learned. Other columns are ignored; repeated rows give repeated results.
    """

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        identifier = Identifier(profiles, size)
        for batch in batches:
            named = [identifier.name(text.as_py()) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([n for n, _ in named], pa.string()), pa.array([s for _, s in named], pa.float64())],
                ["doc_id", "lang_pred", "score"],
            )

    return docs.select("doc_id", "text").mapInArrow(name, "doc_id long, lang_pred string, score double")
