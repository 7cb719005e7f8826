"""Tag toxic words with a linear-chain conditional random field and score documents by its marginals.

Learning takes document labels. Words and word beginnings that occur in significantly
more toxic than harmless documents form a lexicon; inside toxic documents the words it
marks are labelled toxic, everything else harmless. A two-state chain is fitted to these
labelled tokens. Forward-backward marginals say how likely each word is toxic in its
context; a logistic curve turns their sum and maximum into the document's score.

Long stretches without a marked word are one matrix power, so a document costs as much
as it has marked words.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenure.llm.sampling import bounded_sample
from tenure.llm.tokens import ALNUM, LOWER, chunks, prefix_hash, span_hash, word_spans

#: Labelled documents of each class that a model learns from.
DOCUMENTS_PER_CLASS = 5000
#: Bytes of the word beginnings that are features besides whole words.
BEGINNINGS = (3, 4, 5, 6, 7)
#: Likelihood ratio statistic and log odds that a lexicon entry needs, and the most entries kept.
SIGNIFICANCE, LEAST_ODDS, LEXICON_SIZE = 24.0, 1.5, 5000
#: Strengths of lexicon entries that the chain tells apart.
STRENGTHS = 6
#: Neighbours on each side of a marked word that the chain is fitted on, and the most such windows.
CONTEXT, WINDOWS = 8, 5_000
REJECT_FROM = 0.7


def features(chunk) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of each word and its beginnings (0 where the word is no longer), and the words' places."""
    starts, ends, firsts = word_spans(chunk, ALNUM)
    running = prefix_hash(LOWER[chunk.data])
    columns = [span_hash(running, starts, ends)]
    for k in BEGINNINGS:
        columns.append(np.where(ends - starts > k, span_hash(running, starts, np.minimum(starts + k, ends)) ^ np.uint64(k), 0))
    return np.stack(columns, axis=1), starts, ends, firsts


@dataclass
class Lexicon:
    """Feature hashes in order, and how strongly each points to toxic documents (1 to STRENGTHS)."""

    codes: np.ndarray
    strengths: np.ndarray

    def mark(self, hashed: np.ndarray) -> np.ndarray:
        """Strength of each word's strongest feature, 0 for unmarked words."""
        if not len(self.codes):
            return np.zeros(len(hashed), dtype=np.int64)
        found = np.zeros(len(hashed), dtype=np.int64)
        for column in hashed.T:
            at = np.minimum(np.searchsorted(self.codes, column), len(self.codes) - 1)
            found = np.maximum(found, np.where(self.codes[at] == column, self.strengths[at], 0))
        return found


def learn_lexicon(sample: DataFrame, toxic_docs: int, other_docs: int) -> Lexicon:
    """Features that significantly more toxic documents hold; `sample` has toxic and text."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic, held = batch.column(0).to_numpy(), ([], [])
            for chunk in chunks(batch.column(1)):
                hashed, _, _, firsts = features(chunk)
                for k in range(len(chunk)):
                    held[int(toxic[chunk.first + k])].append(np.unique(hashed[firsts[k] : firsts[k + 1]]))
            for label, parts in enumerate(held):
                if parts:
                    codes, n = np.unique(np.concatenate(parts), return_counts=True)
                    yield pa.RecordBatch.from_pydict({"code": codes.view(np.int64), "toxic": n * label, "other": n * (1 - label)})

    t, c, odds = F.col("toxic"), F.col("other"), lambda n, total: (n + 0.5) / (total + 1.0)
    rate = toxic_docs / max(1, toxic_docs + other_docs)
    term = lambda n, share: F.when(n > 0, n * F.log(n / ((t + c) * share))).otherwise(0.0)
    ratio = F.log(odds(t, toxic_docs) / odds(c, other_docs))
    totals = sample.select("toxic", "text").mapInArrow(count, "code long, toxic long, other long").groupBy("code")
    entries = (
        totals.agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
        .where(F.col("code") != 0)
        .withColumn("odds", ratio)
        .withColumn("g", 2 * (term(t, rate) + term(c, 1 - rate)))
        .where((F.col("g") >= SIGNIFICANCE) & (F.col("odds") >= LEAST_ODDS))
        .orderBy(F.desc("g"), "code")
        .limit(LEXICON_SIZE)
        .select("code", "odds")
        .toPandas()
    )
    codes = entries["code"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(codes)
    return Lexicon(codes[order], np.clip(entries["odds"].to_numpy(float)[order].astype(np.int64), 1, STRENGTHS))


class Chain:
    """Two-state linear chain: scores of the toxic state by strength, and of each change of state."""

    def __init__(self) -> None:
        self.emit = np.append(-3.0, np.zeros(STRENGTHS))
        self.move = np.zeros((2, 2))

    def marginals(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Of rows of equal length: chance of the toxic state at each place, and of each pair of states, summed."""
        local = np.exp(np.stack([np.zeros(symbols.shape), self.emit[symbols]], axis=-1))
        move, length = np.exp(self.move), symbols.shape[1]
        ahead, back = np.empty_like(local), np.ones_like(local)
        ahead[:, 0] = local[:, 0]
        for k in range(1, length):
            ahead[:, k - 1] /= ahead[:, k - 1].sum(axis=1, keepdims=True)
            ahead[:, k] = (ahead[:, k - 1] @ move) * local[:, k]
        for k in range(length - 2, -1, -1):
            back[:, k] = (back[:, k + 1] * local[:, k + 1]) @ move.T
            back[:, k] /= back[:, k].sum(axis=1, keepdims=True)
        both = ahead * back
        pairs = ahead[:, :-1, :, None] * move * (back * local)[:, 1:, None, :]
        pairs /= pairs.sum(axis=(2, 3), keepdims=True)
        return both[..., 1] / both.sum(axis=-1), pairs.sum(axis=(0, 1))

    def fit(self, symbols: np.ndarray, tags: np.ndarray, steps: int = 200, rate: float = 0.1, ridge: float = 1e-3) -> None:
        """Ascend the penalised likelihood of the tagged rows with Adam."""
        if not len(symbols):
            return
        seen = np.bincount(symbols.ravel(), weights=tags.ravel(), minlength=STRENGTHS + 1)
        changes = np.zeros((2, 2))
        np.add.at(changes, (tags[:, :-1].ravel(), tags[:, 1:].ravel()), 1)
        first, second = np.zeros(STRENGTHS + 5), np.zeros(STRENGTHS + 5)
        for step in range(1, steps + 1):
            toxic, pairs = self.marginals(symbols)
            expected = np.bincount(symbols.ravel(), weights=toxic.ravel(), minlength=STRENGTHS + 1)
            slope = np.append(seen - expected, (changes - pairs).ravel()) / len(symbols)
            slope -= ridge * np.append(self.emit, self.move.ravel())
            first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
            change = rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
            self.emit += change[: STRENGTHS + 1]
            self.move += change[STRENGTHS + 1 :].reshape(2, 2)


class Reader:
    """Marginals of a whole document from its marked words alone."""

    LIMIT = 256

    def __init__(self, chain: Chain) -> None:
        move = np.exp(chain.move)
        self.moves = [(move * [1.0, math.exp(e)]).tolist() for e in chain.emit]
        plain, power, self.gaps = np.array(self.moves[0]), np.eye(2), []
        for _ in range(self.LIMIT + 1):  # beyond it, a longer gap changes nothing
            self.gaps.append(power.tolist())
            power = power @ plain
            power /= power.sum()

    def read(self, places: list[int], symbols: list[int], length: int) -> list[float]:
        """Chance that each marked word is toxic; words before, between and after them are unmarked."""
        ahead, a, b, last = [], 1.0, 0.0, -1
        for place, symbol in zip(places, symbols, strict=True):
            for (p, q), (r, s) in (self.gaps[min(place - last - 1, self.LIMIT)], self.moves[symbol]):
                a, b = a * p + b * r, a * q + b * s
            a, b = a / (a + b), b / (a + b)
            ahead.append((a, b))
            last = place
        out, a, b, following = [0.0] * len(places), 1.0, 1.0, length
        for k in range(len(places) - 1, -1, -1):
            (p, q), (r, s) = self.gaps[min(following - places[k] - 1, self.LIMIT)]
            a, b = p * a + q * b, r * a + s * b
            out[k] = ahead[k][1] * b / (ahead[k][0] * a + ahead[k][1] * b)
            (p, q), (r, s) = self.moves[symbols[k]]
            a, b = p * a + q * b, r * a + s * b
            a, b, following = a / (a + b), b / (a + b), places[k]
        return out


@dataclass
class Model:
    lexicon: Lexicon
    chain: Chain
    #: Intercept, weight of the largest marginal, weight of the log of one plus their sum.
    curve: np.ndarray

    def score(self, chances: list[float]) -> float:
        x = self.curve[0]
        if chances:
            x += self.curve[1] * max(chances) + self.curve[2] * math.log1p(sum(chances))
        return 1 / (1 + math.exp(-min(max(x, -30.0), 30.0)))


def fit_curve(chances: list[list[float]], toxic: np.ndarray, weights: np.ndarray, ridge: float = 0.1) -> np.ndarray:
    """Logistic regression of the label on the marginals of each document, by Newton's method."""
    x = np.array([[1.0, max(c, default=0.0), math.log1p(sum(c))] for c in chances]).reshape(-1, 3)
    curve = np.array([-3.0, 0.0, 0.0])
    for _ in range(100 if len(x) else 0):
        p = 1 / (1 + np.exp(-np.clip(x @ curve, -30, 30)))
        slope = x.T @ (weights * (toxic - p)) - ridge * curve
        step = np.linalg.solve((x * (weights * p * (1 - p))[:, None]).T @ x + ridge * np.eye(3), slope)
        curve = curve + step / max(1.0, np.abs(step).max())  # full steps overshoot where classes are far apart
    return curve


def marked_words(sample: DataFrame, lexicon: Lexicon) -> list:
    """toxic, number of words, and place and strength of marked words, of each document of a bounded sample."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, toxic = [], batch.column(0).to_pylist()
            for chunk in chunks(batch.column(1)):
                hashed, _, _, firsts = features(chunk)
                marks = lexicon.mark(hashed)
                for k in range(len(chunk)):
                    own = marks[firsts[k] : firsts[k + 1]]
                    places = np.flatnonzero(own)
                    rows.append({"toxic": toxic[chunk.first + k], "n": len(own), "places": places, "symbols": own[places]})
            kind = pa.list_(pa.int64())
            yield pa.RecordBatch.from_pylist(rows, pa.schema({"toxic": pa.int64(), "n": pa.int64(), "places": kind, "symbols": kind}))

    return sample.select("toxic", "text").mapInArrow(mark, "toxic long, n long, places array<long>, symbols array<long>").collect()


def windows(rows: list) -> tuple[np.ndarray, np.ndarray]:
    """Marked words with their neighbours, and which of them are toxic: marked ones in toxic documents."""
    symbols, tags = [], []
    for row in rows:
        line = np.zeros(row.n + 2 * CONTEXT, dtype=np.int64)
        line[np.array(row.places, dtype=np.int64) + CONTEXT] = row.symbols
        for place in row.places[:: max(1, len(row.places) // 16)]:
            symbols.append(line[place : place + 2 * CONTEXT + 1])
            tags.append((symbols[-1] > 0) * int(row.toxic))
    every = max(1, -(-len(symbols) // WINDOWS))
    shape = (-1, 2 * CONTEXT + 1)
    return np.array(symbols[::every], dtype=np.int64).reshape(shape), np.array(tags[::every], dtype=np.int64).reshape(shape)


def learn(docs: DataFrame, labels: DataFrame, per_class: int = DOCUMENTS_PER_CLASS) -> Model:
    """Fit a model on documents (doc_id, text) with labels (doc_id, toxic 0 or 1).

    At most about `per_class` documents of each class are used, whole texts each. Labels
    other than 0 and 1 are left out. Without toxic examples every score is near zero.
    """
    labels = labels.where("toxic in (0, 1)").select("doc_id", F.col("toxic").cast("long").alias("toxic"))
    totals = {row.toxic: row["count"] for row in labels.groupBy("toxic").count().collect()}
    chosen = F.broadcast(bounded_sample(labels, "toxic", per_class))
    sample = docs.select("doc_id", "text").join(chosen, "doc_id")
    used = {label: min(n, per_class) for label, n in totals.items()}
    lexicon = learn_lexicon(sample, used.get(1, 0), used.get(0, 0))
    rows, chain = marked_words(sample, lexicon), Chain()
    chain.fit(*windows(rows))
    reader = Reader(chain)
    chances = [reader.read(row.places, row.symbols, row.n) for row in rows]
    toxic = np.array([row.toxic for row in rows], dtype=np.int64)
    weights = np.array([totals[label] / used[label] for label in toxic.tolist()])
    return Model(lexicon, chain, fit_curve(chances, toxic, weights))


SPAN = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("chance", pa.float64())])


def score_texts(texts: pa.Array, model: Model, reader: Reader) -> tuple[list[float], list[list[dict]]]:
    """Score and toxic spans of each text."""
    scores, spans = [], []
    for chunk in chunks(texts):
        hashed, starts, ends, firsts = features(chunk)
        marks = model.lexicon.mark(hashed)
        marked = np.flatnonzero(marks)
        cuts = np.searchsorted(marked, firsts)
        for k in range(len(chunk)):
            own = marked[cuts[k] : cuts[k + 1]]
            chances = reader.read((own - firsts[k]).tolist(), marks[own].tolist(), int(firsts[k + 1] - firsts[k]))
            scores.append(model.score(chances))
            base, toxic = int(chunk.bounds[k]), [(w, p) for w, p in zip(own.tolist(), chances, strict=True) if p >= 0.5]
            spans.append([{"start": int(starts[w]) - base, "end": int(ends[w]) - base, "chance": p} for w, p in toxic])
    return scores, spans


def score_documents(docs: DataFrame, model: Model) -> DataFrame:
    """doc_id, score from 0 to 1, and toxic spans: byte range in the UTF-8 text and chance, where it is 0.5 or more.

    Null and empty texts get the score of a text without marked words. Whole texts are
    read; other columns are ignored; repeated rows give repeated results.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = Reader(model.chain)
        for batch in batches:
            scores, spans = score_texts(batch.column(1), model, reader)
            columns = [batch.column(0), pa.array(scores, pa.float64()), pa.array(spans, pa.list_(SPAN))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "score", "spans"])

    return docs.select("doc_id", "text").mapInArrow(
        score, "doc_id long, score double, spans array<struct<start: long, end: long, chance: double>>"
    )


def toxicity_of(text: str, model: Model) -> Column:
    """The score as a column, for filters that keep the rest of the row in Spark."""

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        reader = Reader(model.chain)
        for texts in batches:
            yield pa.array(score_texts(texts, model, reader)[0], pa.float64())

    return F.arrow_udf(score, "double")(text)
