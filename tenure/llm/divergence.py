"""Audit how far the sources of each language differ in their words.

Tasks count terms with Arrow kernels: lower-case, split, encode as a dictionary and group by
hash. Their partial counts are merged by Spark and dealt into columnar shards by term. A
shard holds every source's counts of its terms, so it can sum the divergences of all pairs of
sources over them; only these sums and the shard's best terms travel on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenure.llm.store import written

#: Everything that separates terms: ASCII other than letters.
SEPARATORS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
#: Documents of a language that must hold a term.
LEAST_DOCUMENTS = 3
#: Terms listed for each source.
TOP_TERMS = 200
#: Shares are counted in parts of 10**SHARE_DIGITS.
SHARE_DIGITS = 9
#: Counts that one shard holds on average.
SHARD_ROWS = 200_000
#: Shares (terms x sources) that a shard compares at once.
TILE_CELLS = 1_000_000
#: Bytes of text that are split at once; a longer text stands alone.
SLICE_BYTES = 16 << 20

COUNTS = ["lang", "source", "term"]


def count_terms(batch: pa.RecordBatch) -> pa.Table:
    """lang, source, term, n (occurrences) and docs (rows with the term) of a batch of lang, source, text."""
    texts = pc.ascii_lower(batch.column(2).cast(pa.large_string()))
    lists = pc.split_pattern_regex(texts, SEPARATORS)
    term = pc.list_flatten(lists).dictionary_encode()
    row = pc.list_parent_indices(lists)
    per_row = pa.table({"row": row, "code": term.indices}).group_by(["row", "code"], use_threads=False).aggregate([([], "count_all")])
    found = pa.table({
        "lang": batch.column(0).take(per_row["row"]),
        "source": batch.column(1).take(per_row["row"]),
        "code": per_row["code"],
        "n": per_row["count_all"],
    })
    counts = found.group_by(["lang", "source", "code"], use_threads=False).aggregate([("n", "sum"), ("n", "count")])
    words = term.dictionary.take(counts["code"])
    counts = pa.table({"lang": counts["lang"], "source": counts["source"], "term": words, "n": counts["n_sum"], "docs": counts["n_count"]})
    return counts.filter(pc.not_equal(pc.binary_length(words), 0))


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows of about SLICE_BYTES of text.

    The rows are copied, as the split kernel misreads texts that do not begin at the start of their buffer.
    """
    ends = np.cumsum(pc.binary_length(batch.column(2)).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(batch):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + SLICE_BYTES, side="right")))
        yield batch.take(pa.array(range(start, stop)))
        start = stop


def _partial_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in _slices(batch):
            yield from count_terms(piece).cast(_PARTIAL).to_batches()


_FOUND = pa.schema([(c, pa.string()) for c in ("source", "part", "item")] + [("value", pa.int64())])
_PARTIAL = pa.schema([(c, pa.string()) for c in COUNTS] + [("n", pa.int64()), ("docs", pa.int64())])


def shares(counts: np.ndarray, total: np.ndarray | int) -> np.ndarray:
    """1 + floor(10**9 * counts / total) in whole numbers, by long division; 0 < counts <= total < 9 * 10**17."""
    share, rest = np.zeros_like(counts), counts
    for _ in range(SHARE_DIGITS):
        digit, rest = np.divmod(rest * 10, total)
        share = share * 10 + digit
    return share + 1


def excess(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """floor((p - q)**2 / q)"""
    return (p - q) ** 2 // q


def _compare(shard: pa.Table) -> pa.Table:
    """part, item and value of one shard: summed divergence from each other source, and the best terms of each source.

    Rows without a term name the sources: n is the source's total over all kept terms,
    lang_n the language's, and terms the number of kept terms.
    """
    lang = shard["lang"][0].as_py()
    named = pc.is_null(shard["term"])
    groups, counts = shard.filter(named), shard.filter(pc.invert(named))
    sources = groups["source"].combine_chunks()
    n_sources = len(sources)
    kept = groups["terms"][0].as_py()
    totals = groups["n"].to_numpy() + kept
    lang_total = groups["lang_n"][0].as_py() + kept
    terms = counts["term"].combine_chunks().dictionary_encode()
    column = pc.index_in(counts["source"].combine_chunks(), sources).to_numpy()
    row, n, lang_n = terms.indices.to_numpy(), counts["n"].to_numpy(), counts["lang_n"].to_numpy()
    order = np.argsort(row, kind="stable")
    row, column, n, lang_n = row[order], column[order], n[order], lang_n[order]

    distance = np.zeros((n_sources, n_sources), dtype=np.int64)
    best: list[list[tuple[np.ndarray, np.ndarray]]] = [[] for _ in range(n_sources)]
    height = max(1, TILE_CELLS // n_sources)
    for first in range(0, len(terms.dictionary), height):
        size = min(height, len(terms.dictionary) - first)
        span = slice(*np.searchsorted(row, [first, first + size]))
        held, of_lang = np.zeros((n_sources, size), dtype=np.int64), np.zeros(size, dtype=np.int64)
        held[column[span], row[span] - first] = n[span]
        of_lang[row[span] - first] = lang_n[span]
        p = np.stack([shares(c + 1, t) for c, t in zip(held, totals, strict=True)])
        q = shares(of_lang + 1, lang_total)
        for k in range(n_sources):
            distance[k] += excess(p[k], p).sum(axis=1)
            more = np.flatnonzero((held[k] > 0) & (p[k] > q))
            best[k].append((more + first, excess(p[k, more], q[more])))

    k, other = np.nonzero(~np.eye(n_sources, dtype=bool))
    parts = [pa.table({"source": sources.take(pa.array(k)), "part": ["pair"] * len(k), "item": sources.take(pa.array(other)), "value": distance[k, other]}, schema=_FOUND)]
    for k, found in enumerate(best):
        at, value = (np.concatenate(x) for x in zip(*found, strict=True)) if found else (np.zeros(0, np.int64),) * 2
        if len(value) > TOP_TERMS:  # ties with the last one stay; they are ranked later
            good = value >= np.partition(value, -TOP_TERMS)[-TOP_TERMS]
            at, value = at[good], value[good]
        words = terms.dictionary.take(pa.array(at))
        parts.append(pa.table({"source": [sources[k].as_py()] * len(at), "part": ["term"] * len(at), "item": words, "value": value}, schema=_FOUND))
    out = pa.concat_tables(parts)
    return out.add_column(0, "lang", pa.array([lang] * len(out), pa.string()))


def source_divergence(docs: DataFrame) -> DataFrame:
    """lang, source, part, item, value and rank: what sets each source of a language apart.

    A term is a run of ASCII letters and characters beyond ASCII, with A-Z lower-cased. A
    language keeps the terms that at least LEAST_DOCUMENTS of its rows hold. The share of a
    term is 1 + floor(10**9 * (n + 1) / (N + V)), with n its count, N the count of all kept
    terms and V their number. Part ``pair`` sums (p - q)**2 / q, rounded down per term, over
    all kept terms for every other source (shares p here, q there). Part ``term`` lists the
    TOP_TERMS terms with a share above the language's, by the same measure. Equal values are
    ranked by item.

    Null text, lang and source count as empty text; repeated rows count as often as they
    occur; a source without terms, or alone in its language, is compared all the same. No
    documents give no rows. Other columns are ignored.
    """
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    partial = docs.mapInArrow(_partial_counts, "lang string, source string, term string, n long, docs long")
    # Counts are summed within tasks already, so one exchange by term serves the sums and the window.
    # There, a term has one row per source of its language.
    merged = partial.repartition("lang", "term").groupBy(*COUNTS).agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    by_term = Window.partitionBy("lang", "term")
    counted = merged.select(
        *COUNTS, "n", F.sum("n").over(by_term).alias("lang_n"), F.sum("docs").over(by_term).alias("_docs"),
        (F.min("source").over(by_term) == F.col("source")).cast("long").alias("_first"),
    )
    kept = written(counted.where(F.col("_docs") >= LEAST_DOCUMENTS).drop("_docs"), "term-counts")

    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("n"), F.sum("_first").alias("first"), F.count("*").alias("rows"))
    groups = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").na.fill(0)
    whole = groups.groupBy("lang").agg(
        F.sum("n").alias("lang_n"), F.sum("first").alias("terms"), F.greatest(F.lit(1), F.ceil(F.sum("rows") / SHARD_ROWS)).cast("int").alias("shards")
    )
    groups = written(groups.select("lang", "source", "n").join(whole, "lang"), "sources")
    shards = groups.select("lang", "shards").distinct()
    dealt = kept.join(F.broadcast(shards), "lang").select(
        "lang", F.pmod(F.xxhash64("term"), F.col("shards")).cast("int").alias("shard"), "source", "term", "n", "lang_n", F.lit(0).cast("long").alias("terms")
    )
    named = groups.select(
        "lang", F.explode(F.sequence(F.lit(0), F.col("shards") - 1)).alias("shard"), "source", F.lit(None).cast("string").alias("term"), "n", "lang_n", "terms"
    )
    found = dealt.unionByName(named).groupBy("lang", "shard").applyInArrow(_compare, "lang string, source string, part string, item string, value long")
    found = written(found, "divergences")

    ranked = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = found.where("part = 'pair'").groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    best = found.where("part = 'term'").withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= TOP_TERMS)
    return pairs.withColumn("rank", F.row_number().over(ranked)).unionByName(best)
