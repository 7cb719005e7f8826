"""Random survival forest grown on Spark.

Several forests (cross-validation folds and a final model) grow together: every
training row carries a ``model`` id. Trees draw Poisson(1) bootstrap weights from a
hash of (seed, model, tree, row key), so any task can tell which rows a tree has.

1. Nodes with many rows are split level by level: tasks add their rows up in histograms
   over (candidate feature, feature bin, time bin), and each node's best log-rank split is
   chosen from their sum. Only the winners reach the driver.
2. Once a node has few rows, they go to one group, which grows all that lies below the node
   and fits the leaf curves. Nodes are spread over all tasks.

Features and event times are binned at quantiles of their distinct values, so a value
that few rows have still gets a bin; with no more distinct values than bins the split
search is exact. A threshold lies midway between two neighbouring values. Leaves hold
the steps of weighted Kaplan-Meier and Nelson-Aalen curves on the original times.

Risks, and curves on a grid of horizons, look up leaf values in broadcast arrays whose size
depends on the trees and on a fixed block of times. Curves at each row's own time meet the
leaf curves by slices of time; curves at all training event times join their table.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pandas as pd
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tenure.operators.scan import grouped_scan
from tenure.operators.survival import risk_table, survival_and_hazard

#: Training rows that one task takes at a time.
TASK_ROWS = 250_000
#: Nodes with more rows are split by histograms from all tasks; smaller ones are grown to their end in one task.
NODE_ROWS = 1_000_000
#: Bytes of drawn rows that a task sends at once.
SENT_BYTES = 32_000_000
#: Rows of a leaf whose curve one task fits.
LEAF_ROWS = 1_000_000
LEAF_STEPS = "model int, tree int, leaf int, time double, at_risk long, events long, survival double, hazard double"
#: Rows whose curves one task reads at their own times.
SLICE_ROWS = 100_000
#: Steps of leaf curves that one pass of curve prediction broadcasts, and that a task adds up at once.
CURVE_CELLS = 4_000_000

_POISSON_CDF = np.cumsum([np.exp(-1.0) / np.prod(np.arange(1, k + 1)) if k else np.exp(-1.0) for k in range(12)])


@dataclass
class ForestParams:
    n_trees: int = 100
    max_depth: int = 10
    min_samples_split: int = 20
    min_samples_leaf: int = 3
    max_features: int = 4
    feature_bins: int = 32
    time_bins: int = 128
    seed: int = 42
    bootstrap: bool = True


@dataclass
class Forest:
    """A fitted forest: node arrays per (model, tree) and the leaf curves as a DataFrame."""

    params: ForestParams
    features: list[str]
    models: list[int]
    split_feature: np.ndarray  # [model, tree, node] feature index, -1 for a leaf or unused node
    split_value: np.ndarray  # [model, tree, node] threshold on the feature value (x <= value goes left)
    leaves: DataFrame | None = None  # a row per step: model, tree, leaf, time, at_risk, events, survival, hazard
    leaf_risk: DataFrame | None = None  # model, tree, leaf, risk
    extra: dict = field(default_factory=dict)

    def model_index(self, model: int) -> int:
        return self.models.index(model)

    def only(self, model: int) -> Forest:
        """The forest of one model id."""
        at = self.model_index(model)
        return replace(
            self,
            models=[model],
            split_feature=self.split_feature[at : at + 1],
            split_value=self.split_value[at : at + 1],
            leaves=self.leaves.where(F.col("model") == model),
            leaf_risk=self.leaf_risk.where(F.col("model") == model),
            extra=dict(self.extra),
        )


def _mix64(x: np.ndarray) -> np.ndarray:
    """splitmix64 finaliser: a fast, well-spread 64-bit hash of unsigned integers."""
    with np.errstate(over="ignore"):
        z = x + np.uint64(0x9E3779B97F4A7C15)
        z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return z ^ (z >> np.uint64(31))


def bootstrap_weights(seed: int, model: np.ndarray, keys: np.ndarray, tree: int) -> np.ndarray:
    """Poisson(1) weight of each row in a tree, from a hash of (seed, model, tree, key)."""
    with np.errstate(over="ignore"):
        base = _mix64(keys.astype(np.uint64) ^ _mix64(np.uint64(seed) + model.astype(np.uint64) * np.uint64(1_000_003)))
        h = _mix64(base + np.array([tree], dtype=np.uint64) * np.uint64(0x632BE59BD9B4E019))
    u = (h >> np.uint64(11)).astype(np.float64) / float(1 << 53)
    return np.searchsorted(_POISSON_CDF, u, side="right")


def _candidate_features(seed: int, model: int, tree: int, node: int, n_features: int, k: int) -> np.ndarray:
    rng = np.random.default_rng([seed, model, tree, node])
    return np.sort(rng.choice(n_features, size=min(k, n_features), replace=False))


def _quantiles(values: F.Column, n: int) -> F.Column:
    """``n`` evenly spaced quantiles, smallest and largest value included."""
    return F.array_distinct(F.percentile_approx(values, [i / (n - 1) for i in range(n)], 10_000))


def _thresholds(base: DataFrame, models: list[int], n_features: int, bins: int) -> list[list[np.ndarray]]:
    """Split thresholds per model and feature, each midway between two neighbouring values."""
    values = base.select("model", F.posexplode("x").alias("feature", "value"))
    edges = values.distinct().groupBy("model", "feature").agg(_quantiles(F.col("value"), bins).alias("edges"))
    # A bin reaches from one edge (excluded) to the next. One row per model and feature is broadcast.
    slot = F.size(F.filter("edges", lambda e: e < F.col("value")))
    lows = (
        values.join(F.broadcast(edges), ["model", "feature"])
        .select("model", "feature", "value", slot.alias("slot"), F.get("edges", slot - 1).alias("below"))
        .where("slot > 0")
        .groupBy("model", "feature", "slot")
        .agg(F.min("value").alias("above"), F.min("below").alias("below"))
    )
    found = {(m, f): [] for m in models for f in range(n_features)}
    for r in lows.collect():
        middle = r["below"] + (r["above"] - r["below"]) / 2
        found[r["model"], r["feature"]].append(middle if middle < r["above"] else r["below"])
    return [[np.array(sorted(found[m, f]), dtype=np.float64) for f in range(n_features)] for m in models]


def _time_edges(base: DataFrame, models: list[int], bins: int) -> list[np.ndarray]:
    """Grid of event times per model."""
    times = base.where("event = 1").select("model", "time").distinct()
    found = {r[0]: r[1] for r in times.groupBy("model").agg(_quantiles(F.col("time"), bins)).collect()}
    return [np.array(found.get(m, [0.0]), dtype=np.float64) for m in models]


def _route(x: np.ndarray, model_idx: np.ndarray, feat: np.ndarray, value: np.ndarray, depth: int) -> np.ndarray:
    """Node reached by each row in each tree after ``depth`` levels; leaves keep their node."""
    n, (_, n_trees, n_nodes) = len(x), feat.shape
    nodes, columns = np.arange(n_nodes), np.ascontiguousarray(x.T).ravel()
    reached = np.zeros((n_trees, n), dtype=np.int64)
    for m in np.unique(model_idx):
        rows = np.flatnonzero(model_idx == m)
        for tree in range(n_trees):
            internal = feat[m, tree] >= 0
            column = np.where(internal, feat[m, tree], 0) * n
            # Children of a node side by side; a leaf is its own child.
            child = np.where(internal, [2 * nodes + 1, 2 * nodes + 2], nodes).T.ravel()
            node = np.zeros(len(rows), dtype=np.int64)
            for _ in range(depth):
                right = ~(columns[column[node] + rows] <= value[m, tree, node])
                node = child[2 * node + right]
            reached[tree, rows] = node
    return reached.T


def _training_rows(rows: DataFrame, key: str) -> DataFrame:
    return rows.select(
        F.col("model").cast("int").alias("model"),
        F.col(key).cast("long").alias("key"),
        "x",
        F.col("time").cast("double").alias("time"),
        F.col("event").cast("int").alias("event"),
    )


def cut_to_depth(spark: SparkSession, forest: Forest, rows: DataFrame, depth: int, key: str = "restaurant_id") -> Forest:
    """The forest that the same training rows (model, key, x, time, event) give with a smaller ``max_depth``.

    Splits depend only on what lies above them, so the upper levels stay and just the leaves are fitted anew.
    """
    above = np.arange(forest.split_feature.shape[2]) < 2**depth - 1
    cut = Forest(
        replace(forest.params, max_depth=depth),
        forest.features,
        forest.models,
        np.where(above, forest.split_feature, -1)[:, :, : 2 ** (depth + 1) - 1],
        np.where(above, forest.split_value, np.inf)[:, :, : 2 ** (depth + 1) - 1],
    )
    base = _training_rows(rows, key).checkpoint(eager=True)
    # Splits lie between neighbouring thresholds, so those in use place every row.
    n_feat = len(forest.features)
    used = [[np.unique(value[feat == f]) for f in range(n_feat)] for feat, value in zip(cut.split_feature, cut.split_value)]
    grid = Grid(cut.models, used, [np.zeros(1) for _ in cut.models])
    split_bin = np.full(cut.split_feature.shape, -1)
    for m, t, node in zip(*np.nonzero(cut.split_feature >= 0)):
        split_bin[m, t, node] = np.searchsorted(used[m][cut.split_feature[m, t, node]], cut.split_value[m, t, node])
    sizes = dict(base.groupBy("model").count().collect())
    _finish(spark, cut, _binned_rows(spark, base, grid, sum(sizes.values())), grid, split_bin,
            np.zeros(split_bin.shape, dtype=bool), max(sizes.values()))
    return cut


@dataclass
class Grid:
    """Split thresholds per model and feature, and edges of time bins per model."""

    models: list[int]
    thresholds: list[list[np.ndarray]]
    time_edges: list[np.ndarray]

    def shape(self) -> tuple[int, int]:
        """Most feature bins and most time bins."""
        return max(len(t) for row in self.thresholds for t in row) + 1, max(len(t) for t in self.time_edges) + 1

    def record(self) -> np.dtype:
        """A training row as one tree drew it; ``times_from`` counts the model's event times from the row's time on."""
        bins = ("bins", "u1" if self.shape()[0] <= 256 else "<u4", (len(self.thresholds[0]),))
        return np.dtype([bins, ("time", "<f8"), ("times_from", "<u4"), ("weight", "u1"), ("event", "u1")])


def _binned_rows(spark: SparkSession, base: DataFrame, grid: Grid, n_rows: int) -> DataFrame:
    """Training rows with their feature bins, in partitions of at most about TASK_ROWS rows.

    A task draws the rows of all trees from its partition, so rows are stored once.
    """
    event_times = base.where(F.col("event") == 1).select("model", "time").distinct().withColumn("_one", F.lit(1).cast("long"))
    later = grouped_scan(event_times, ["model"], ["time"], sums={"times_from": "_one"}, descending=True).drop("_one")
    model_pos = {m: i for i, m in enumerate(grid.models)}

    def binned(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            x = np.stack(pdf["x"].to_numpy())
            at = np.array([model_pos[m] for m in pdf["model"]])
            bins = np.zeros(x.shape, dtype=grid.record()["bins"].base)
            for m in np.unique(at):
                for f, edges in enumerate(grid.thresholds[m]):
                    bins[at == m, f] = np.searchsorted(edges, x[at == m, f], side="left")
            yield pdf.drop(columns="x").assign(bins=[b.tobytes() for b in bins])

    schema = "model int, key long, time double, event int, times_from long, bins binary"
    rows = base.join(later, ["model", "time"], "left").select("model", "key", "x", "time", "event", F.coalesce("times_from", F.lit(0)).alias("times_from"))
    parts = max(_parallelism(spark), -(-n_rows // TASK_ROWS))
    return rows.mapInPandas(binned, schema).repartitionByRange(parts, "model", "key").checkpoint(eager=True)


def _parallelism(spark: SparkSession) -> int:
    return max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))


def _drawn_rows(batches: Iterator[pd.DataFrame], grid: Grid, params: ForestParams, feature: np.ndarray, split_bin: np.ndarray):
    """Per model and tree of a partition: the rows that the tree drew, as records, and the node that each has reached."""
    frames = [f for f in batches if len(f)]
    if not frames:
        return
    pdf = pd.concat(frames, ignore_index=True)
    for model, part in pdf.groupby("model"):
        m = grid.models.index(model)
        records = np.empty(len(part), dtype=grid.record())
        records["bins"] = np.frombuffer(b"".join(part["bins"]), dtype=records.dtype["bins"].base).reshape(len(part), -1)
        for name in ["time", "event", "times_from"]:
            records[name] = part[name]
        bins = np.ascontiguousarray(records["bins"].T)
        keys, models = part["key"].to_numpy(), part["model"].to_numpy()
        for tree in range(params.n_trees):
            records["weight"] = bootstrap_weights(params.seed, models, keys, tree) if params.bootstrap else 1
            rows = np.flatnonzero(records["weight"])
            node = np.zeros(len(rows), dtype=np.int64)
            moving = np.arange(len(rows))
            while len(moving):
                f = feature[m, tree, node[moving]]
                moving, f = moving[f >= 0], f[f >= 0]
                right = bins[f, rows[moving]] > split_bin[m, tree, node[moving]]
                node[moving] = 2 * node[moving] + 1 + right
            yield m, tree, records[rows], node


def _histograms(bins: list[np.ndarray], time_bin: np.ndarray, weight: np.ndarray, event: np.ndarray, shape: tuple[int, int]) -> np.ndarray:
    """[weights or events, feature, feature bin, time bin] sums over the rows."""
    cells = [b.astype(np.int64) * shape[1] + time_bin for b in bins]
    size = shape[0] * shape[1]
    return np.array([[np.bincount(c, w, size).reshape(shape) for c in cells] for w in (weight, weight * event)])


def _best_split(sums: np.ndarray, min_split: float, min_leaf: float) -> tuple[int, int, float, float] | None:
    """Candidate, bin, and weights left and right of the split with the greatest log-rank statistic."""
    hw, he = sums
    total = hw[0].sum()
    n_k = hw[0].sum(axis=0)[::-1].cumsum()[::-1]
    d_k = he[0].sum(axis=0)
    ok_t = (d_k > 0) & (n_k > 0)
    if total < min_split or not ok_t.any():
        return None
    n_k, d_k = n_k[ok_t], d_k[ok_t]
    best = (-1.0, None)
    for j in range(len(hw)):
        n_l = hw[j].cumsum(axis=0)[:, ::-1].cumsum(axis=1)[:, ::-1]
        left_rows = n_l[:, 0]
        share = n_l[:, ok_t] / n_k
        excess = he[j].sum(axis=1).cumsum() - (d_k * share).sum(axis=1)
        variance = (d_k * share * (1 - share) * (n_k - d_k) / np.where(n_k > 1, n_k - 1, 1.0)).sum(axis=1)
        valid = (left_rows >= min_leaf) & (total - left_rows >= min_leaf) & (variance > 0)
        stat = np.where(valid, np.abs(excess) / np.sqrt(np.where(variance > 0, variance, 1.0)), -1.0)
        b = int(np.argmax(stat))
        if stat[b] > best[0]:
            best = (float(stat[b]), (j, b, float(left_rows[b]), float(total - left_rows[b])))
    return best[1]


def _curve(rows: np.ndarray) -> dict:
    """Steps of the weighted survival curve of a leaf's rows, and the leaf's risk.

    The risk is the cumulative hazard summed over the model's distinct training event times,
    i.e. each hazard step times the number of event times at or after it.
    """
    times, first, at = np.unique(rows["time"], return_index=True, return_inverse=True)
    at_risk = np.bincount(at, rows["weight"])[::-1].cumsum()[::-1]
    events = np.bincount(at, rows["weight"] * rows["event"])
    falls = events > 0
    risk = (events / at_risk * rows["times_from"][first])[falls].sum()
    return {"risk": risk, "times": times[falls], "at_risk": at_risk[falls].astype(np.int32), "events": events[falls].astype(np.int32)}


def fit_forest(
    spark: SparkSession,
    rows: DataFrame,
    features: list[str],
    params: ForestParams = ForestParams(),
    key: str = "restaurant_id",
) -> Forest:
    """Fit one forest per distinct ``model`` value of ``rows`` (columns: model, key, features, time, event)."""
    base = _training_rows(rows.withColumn("x", F.array(*[F.col(c).cast("double") for c in features])), key)
    base = base.repartition(_parallelism(spark), "key").checkpoint(eager=True)
    sizes = dict(base.groupBy("model").count().collect())
    models = sorted(sizes)
    n_feat, n_trees, max_nodes = len(features), params.n_trees, 2 ** (params.max_depth + 1) - 1
    grid = Grid(models, _thresholds(base, models, n_feat, params.feature_bins), _time_edges(base, models, params.time_bins))
    drawable = _binned_rows(spark, base, grid, sum(sizes.values()))

    shape = (len(models), n_trees, max_nodes)
    feat, split_bin = np.full(shape, -1), np.full(shape, -1)
    # Nodes with few rows are left to be grown to their end in one task each.
    growing, large = np.zeros(shape, dtype=bool), np.zeros(shape, dtype=bool)
    for m, model in enumerate(models):
        (large if sizes[model] > NODE_ROWS else growing)[m, :, 0] = params.max_depth > 0
    while large.any():
        found = _large_splits(spark, drawable, grid, params, feat, split_bin, large)
        large = np.zeros(shape, dtype=bool)
        for r in found:
            at = r["m"], r["tree"]
            feat[*at, r["node"]], split_bin[*at, r["node"]] = r["feature"], r["bin"]
            for child, weight in [(2 * r["node"] + 1, r["left"]), (2 * r["node"] + 2, r["right"])]:
                if 2 * child + 2 < max_nodes and weight >= params.min_samples_split:
                    (large if weight > NODE_ROWS else growing)[*at, child] = True

    forest = Forest(params, list(features), models, feat, np.full(shape, np.inf))
    _finish(spark, forest, drawable, grid, split_bin, growing, max(sizes.values()))
    for m, t, node in zip(*np.nonzero(feat >= 0)):
        forest.split_value[m, t, node] = grid.thresholds[m][feat[m, t, node]][split_bin[m, t, node]]
    return forest


def _large_splits(spark: SparkSession, drawable: DataFrame, grid: Grid, params: ForestParams, feat: np.ndarray,
                  split_bin: np.ndarray, large: np.ndarray) -> list:
    """Best splits of the nodes in ``large``, from histograms that every partition sends."""
    shape, n_feat = grid.shape(), len(grid.thresholds[0])
    state = spark.sparkContext.broadcast((feat, split_bin, large))

    def candidates(m: int, tree: int, node: int) -> np.ndarray:
        return _candidate_features(params.seed, grid.models[m], tree, node, n_feat, params.max_features)

    def histograms(batches):
        feature, bins, wanted = state.value
        for m, tree, rows, reached in _drawn_rows(batches, grid, params, feature, bins):
            for node in np.flatnonzero(wanted[m, tree]):
                part = rows[reached == node]
                if len(part):
                    time_bin = np.searchsorted(grid.time_edges[m], part["time"], side="right")
                    sums = _histograms([part["bins"][:, f] for f in candidates(m, tree, node)], time_bin, part["weight"].astype(float), part["event"], shape)
                    yield pd.DataFrame({"m": [m], "tree": [tree], "node": [node], "sums": [zlib.compress(sums.astype("<u4").tobytes(), 1)]})

    def search(pdf: pd.DataFrame) -> pd.DataFrame:
        m, tree, node = (int(pdf[c].iloc[0]) for c in ["m", "tree", "node"])
        sums = sum(np.frombuffer(zlib.decompress(s), dtype="<u4").astype(float) for s in pdf["sums"]).reshape(2, -1, *shape)
        best = _best_split(sums, params.min_samples_split, params.min_samples_leaf)
        found = [] if best is None else [(m, tree, node, candidates(m, tree, node)[best[0]], *best[1:])]
        return pd.DataFrame(found, columns=["m", "tree", "node", "feature", "bin", "left", "right"])

    node = ["m", "tree", "node"]
    sent = drawable.mapInPandas(histograms, "m int, tree int, node int, sums binary")
    # Few bytes but much work: a fixed number of partitions keeps all cores searching.
    found = sent.repartition(4 * _parallelism(spark), *node).groupBy(*node).applyInPandas(
        search, "m int, tree int, node int, feature int, bin int, left double, right double"
    ).collect()
    state.unpersist()
    return found


def _finish(spark: SparkSession, forest: Forest, drawable: DataFrame, grid: Grid, split_bin: np.ndarray, growing: np.ndarray, most_rows: int) -> None:
    """Grow the nodes in ``growing`` to their end, and fit the curves and risks of all leaves.

    Each node without a split is a group of its own. Leaves with more than LEAF_ROWS rows are
    put in order of time by a distributed scan instead.
    """
    params, shape, n_feat = forest.params, grid.shape(), len(forest.features)
    max_nodes = growing.shape[2]
    state = spark.sparkContext.broadcast((forest.split_feature.copy(), split_bin.copy(), growing))
    long_leaves = set()
    if most_rows > LEAF_ROWS:
        def counted(batches):
            for m, tree, _, reached in _drawn_rows(batches, grid, params, *state.value[:2]):
                nodes, n = np.unique(reached, return_counts=True)
                yield pd.DataFrame({"m": m, "tree": tree, "node": nodes, "n": n})

        counts = drawable.mapInPandas(counted, "m int, tree int, node int, n long").groupBy("m", "tree", "node").agg(F.sum("n").alias("n"))
        long_leaves = {tuple(r)[:3] for r in counts.where(F.col("n") > LEAF_ROWS).collect() if not growing[tuple(r)[:3]]}

    def sent(batches):
        parts, size = [], 0
        for m, tree, rows, reached in _drawn_rows(batches, grid, params, *state.value[:2]):
            order = np.argsort(reached, kind="stable")
            nodes, starts = np.unique(reached[order], return_index=True)
            parts += [(m, tree, node, rows[at].tobytes()) for node, at in zip(nodes, np.split(order, starts[1:])) if (m, tree, node) not in long_leaves]
            size += rows.nbytes
            if size > SENT_BYTES:
                yield pd.DataFrame(parts, columns=["m", "tree", "node", "rows"])
                parts, size = [], 0
        yield pd.DataFrame(parts, columns=["m", "tree", "node", "rows"])

    def grown(pdf: pd.DataFrame) -> pd.DataFrame:
        m, tree, top = (int(pdf[c].iloc[0]) for c in ["m", "tree", "node"])
        rows = np.frombuffer(b"".join(pdf["rows"]), dtype=grid.record())
        bins, weight, event = np.ascontiguousarray(rows["bins"].T), rows["weight"].astype(float), rows["event"]
        time_bin = np.searchsorted(grid.time_edges[m], rows["time"], side="right")
        out, todo, grows = [], [(top, np.arange(len(rows)))], state.value[2][m, tree, top]
        while todo:
            node, at = todo.pop()
            best = None
            if grows and 2 * node + 2 < max_nodes and weight[at].sum() >= params.min_samples_split:
                tried = _candidate_features(params.seed, grid.models[m], tree, node, n_feat, params.max_features)
                times, time_no = np.unique(time_bin[at], return_inverse=True)
                sums = _histograms([bins[f][at] for f in tried], time_no, weight[at], event[at], (shape[0], len(times)))
                best = _best_split(sums, params.min_samples_split, params.min_samples_leaf)
            place = {"model": grid.models[m], "tree": tree, "node": node}
            if best is None:
                out.append(place | {"feature": -1, "bin": -1} | _curve(rows[at]))
            else:
                f, b = tried[best[0]], best[1]
                left = bins[f][at] <= b
                todo += [(2 * node + 1, at[left]), (2 * node + 2, at[~left])]
                out.append(place | {"feature": f, "bin": b, "risk": None, "times": None, "at_risk": None, "events": None})
        return pd.DataFrame(out)

    group = ["m", "tree", "node"]
    nodes = drawable.mapInPandas(sent, "m int, tree int, node int, rows binary").repartition(4 * _parallelism(spark), *group).groupBy(*group).applyInPandas(
        grown, "model int, tree int, node int, feature int, bin int, risk double, times array<double>, at_risk array<int>, events array<int>"
    ).checkpoint(eager=True)
    for r in nodes.where("feature >= 0").select("model", "tree", "node", "feature", "bin").toPandas().itertuples():
        at = forest.model_index(r.model), r.tree, r.node
        forest.split_feature[at], split_bin[at] = r.feature, r.bin

    ends = nodes.where("feature < 0").withColumnRenamed("node", "leaf")
    forest.leaf_risk = ends.select("model", "tree", "leaf", "risk")
    forest.leaves = ends.select("model", "tree", "leaf", "times", "at_risk", "events").mapInPandas(_steps, LEAF_STEPS)
    if long_leaves:
        def members(batches):
            for m, tree, rows, reached in _drawn_rows(batches, grid, params, *state.value[:2]):
                for node in np.unique(reached):
                    if (m, tree, node) in long_leaves:
                        part = rows[reached == node]
                        yield pd.DataFrame({"model": grid.models[m], "tree": tree, "leaf": node} | {c: part[c] for c in ["time", "event", "weight", "times_from"]})

        leaf = ["model", "tree", "leaf"]
        drawn = drawable.mapInPandas(members, "model int, tree int, leaf int, time double, event int, weight double, times_from long").checkpoint(eager=True)
        curves = survival_and_hazard(risk_table(drawn, leaf, weight_col="weight"), leaf).where("events > 0").checkpoint(eager=True)
        later = drawn.select("model", "time", "times_from").distinct()
        risks = curves.join(later, ["model", "time"]).groupBy(*leaf).agg(F.sum(F.col("events") / F.col("at_risk") * F.col("times_from")).alias("risk"))
        every = drawn.select(*leaf).distinct().join(risks, leaf, "left").select(*leaf, F.coalesce("risk", F.lit(0.0)).alias("risk"))
        forest.leaf_risk = forest.leaf_risk.unionByName(every.checkpoint(eager=True))
        forest.leaves = forest.leaves.unionByName(curves.select(forest.leaves.columns))


def _steps(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row per step of each leaf's curve, from one row per leaf."""
    for pdf in batches:
        pdf = pdf[pdf["times"].map(len) > 0]
        if len(pdf):
            shares = [d / n for d, n in zip(pdf["events"], pdf["at_risk"])]
            steps = pdf[["model", "tree", "leaf"]].iloc[np.repeat(np.arange(len(pdf)), pdf["times"].map(len))]
            yield steps.assign(
                time=np.concatenate(list(pdf["times"])), at_risk=np.concatenate(list(pdf["at_risk"])), events=np.concatenate(list(pdf["events"])),
                survival=np.concatenate([np.cumprod(1 - s) for s in shares]), hazard=np.concatenate([np.cumsum(s) for s in shares]),
            )


def _reached(spark: SparkSession, forest: Forest) -> Callable[[pd.DataFrame], tuple[np.ndarray, np.ndarray]]:
    """A function for tasks: position of each row's model, and the leaf it reaches in every tree."""
    arrays = spark.sparkContext.broadcast((forest.split_feature, forest.split_value))
    model_pos = {m: i for i, m in enumerate(forest.models)}
    depth = forest.params.max_depth

    def reached(pdf: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
        at = np.array([model_pos[m] for m in pdf["model"]], dtype=np.int64)
        return at, _route(np.stack(pdf["x"].to_numpy()), at, *arrays.value, depth)

    return reached


def _prediction_rows(rows: DataFrame, key: str, carry: list[str]) -> tuple[DataFrame, str]:
    """Rows with model, key, x and the carried columns, and the DDL of all but x."""
    taken = rows.select(F.col("model").cast("int").alias("model"), F.col(key).cast("long").alias("key"), "x", *carry)
    return taken, ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in taken.schema if f.name != "x")


def predict_risk(spark: SparkSession, forest: Forest, rows: DataFrame, key: str = "restaurant_id",
                 carry: list[str] | None = None) -> DataFrame:
    """(model, key, carried columns, risk): the mean over trees of the leaf risk each row reaches."""
    taken, ddl = _prediction_rows(rows, key, carry or [])
    shared, reached = spark.sparkContext.broadcast(leaf_risks(forest)), _reached(spark, forest)

    def risks(batches):
        for pdf in batches:
            if not pdf.empty:
                at, leaf = reached(pdf)
                risk = shared.value[at[:, None], np.arange(leaf.shape[1])[None, :], leaf].mean(axis=1)
                yield pdf.drop(columns="x").assign(risk=risk)

    return taken.mapInPandas(risks, f"{ddl}, risk double")


def leaf_risks(forest: Forest) -> np.ndarray:
    """[model, tree, node] risk of every leaf."""
    leaf_risk = forest.leaf_risk.toPandas()  # one row per leaf
    table = np.zeros(forest.split_feature.shape)
    table[np.searchsorted(forest.models, leaf_risk["model"]), leaf_risk["tree"], leaf_risk["leaf"]] = leaf_risk["risk"]
    return table


def risk_column(spark: SparkSession, forest: Forest, x: Column) -> Column:
    """Risk of rows with the feature array ``x`` by a forest of one model: the mean over trees of the leaf risks."""
    shared = spark.sparkContext.broadcast((forest.split_feature, forest.split_value, leaf_risks(forest)))
    depth = forest.params.max_depth

    def risks(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        feature, value, risk = shared.value
        for xs in batches:
            if len(xs):
                leaf = _route(np.stack(xs.to_numpy()), np.zeros(len(xs), dtype=np.int64), feature, value, depth)
                yield pd.Series(risk[0, np.arange(leaf.shape[1])[None, :], leaf].mean(axis=1))
            else:
                yield pd.Series([], dtype=np.float64)

    return F.pandas_udf(risks, T.DoubleType(), F.PandasUDFType.SCALAR_ITER)(x)


@dataclass
class CurveBlock:
    """Steps of all leaf curves at a run of times, for use in tasks."""

    times: np.ndarray
    leaf_no: np.ndarray  # [model, tree, node] number of the leaf
    fallen: np.ndarray  # [leaf] how far its curve fell before these times
    first: np.ndarray  # [leaf] where its steps start in ``slot`` and ``drop``; they end where the next leaf's start
    slot: np.ndarray  # position of the step in ``times``
    drop: np.ndarray

    def survival(self, leaves: np.ndarray) -> np.ndarray:
        """[row, time] mean over trees of the curves of ``leaves`` (numbers by row and tree)."""
        n, trees = leaves.shape
        asked, width = leaves.ravel(), len(self.times)
        counts = self.first[asked + 1] - self.first[asked]
        step = np.arange(counts.sum()) + np.repeat(self.first[asked] - np.cumsum(counts) + counts, counts)
        cell = np.repeat(np.repeat(np.arange(n), trees) * width, counts) + self.slot[step]
        drops = np.bincount(cell, self.drop[step], n * width).astype(float).reshape(n, width)
        drops[:, 0] += self.fallen[leaves].sum(axis=1)
        return np.clip(1.0 - np.cumsum(drops, axis=1) / trees, 0.0, 1.0)


def _leaf_numbers(forest: Forest) -> tuple[np.ndarray, int]:
    """[model, tree, node] number of every leaf, and how many there are; nodes that no training row reached share the number after the last."""
    leaves = forest.leaf_risk.select("model", "tree", "leaf").toPandas()
    leaf_no = np.full(forest.split_feature.shape, len(leaves), dtype=np.int32)
    leaf_no[np.searchsorted(forest.models, leaves["model"]), leaves["tree"], leaves["leaf"]] = np.arange(len(leaves))
    return leaf_no, len(leaves)


def curve_blocks(spark: SparkSession, forest: Forest, grid: list[float]) -> Iterator[CurveBlock]:
    """All leaf curves at the times of ``grid``, in blocks of bounded size."""
    times = np.unique(np.asarray(grid, dtype=np.float64))
    leaf_no, n_leaves = _leaf_numbers(forest)

    def first_time_at(batches):
        for pdf in batches:
            slot = np.searchsorted(times, pdf["time"].to_numpy(), side="left")
            yield pdf.drop(columns="time").assign(slot=slot)[slot < len(times)]

    # A curve only falls, so the value at a time is the smallest up to it.
    leaf = ["model", "tree", "leaf"]
    before = F.lag("survival", 1, 1.0).over(Window.partitionBy(*leaf).orderBy("slot"))
    steps = (
        forest.leaves.where("events > 0")
        .select(*leaf, "time", "survival")
        .mapInPandas(first_time_at, "model int, tree int, leaf int, survival double, slot long")
        .groupBy(*leaf, "slot")
        .agg(F.min("survival").alias("survival"))
        .select(*leaf, "slot", (before - F.col("survival")).alias("drop"))
        .checkpoint(eager=True)
    )
    # One row per time. A block ends before its steps exceed CURVE_CELLS; one time has at most a step per leaf.
    sizes = np.zeros(len(times), dtype=np.int64)
    for r in steps.groupBy("slot").agg(F.count(F.lit(1)).alias("n")).collect():
        sizes[r["slot"]] = r["n"]
    fallen, start = np.zeros(n_leaves + 1), 0
    while start < len(times):
        stop = start + max(1, int(np.searchsorted(np.cumsum(sizes[start:]), CURVE_CELLS, side="right")))
        cells = steps.where(F.col("slot").between(start, stop - 1)).toPandas()
        number = leaf_no[np.searchsorted(forest.models, cells["model"]), cells["tree"], cells["leaf"]]
        order = np.argsort(number, kind="stable")
        drop = cells["drop"].to_numpy()
        first = np.searchsorted(number[order], np.arange(n_leaves + 2))
        yield CurveBlock(times[start:stop], leaf_no, fallen, first, (cells["slot"].to_numpy() - start)[order].astype(np.int32), drop[order])
        fallen = fallen + np.bincount(number, drop, n_leaves + 1)
        start = stop


def map_curves(spark: SparkSession, forest: Forest, rows: DataFrame, grid: list[float], schema: str,
               summarise: Callable[[pd.DataFrame, np.ndarray, np.ndarray], pd.DataFrame],
               key: str = "restaurant_id", carry: list[str] | None = None) -> DataFrame:
    """What ``summarise(rows, times, survival)`` makes of each batch of rows and block of times.

    ``survival`` has one line per row and one column per time: the mean over trees of the
    leaf curves that the row reaches.
    """
    taken, _ = _prediction_rows(rows, key, carry or [])
    reached = _reached(spark, forest)

    def over(block: CurveBlock) -> DataFrame:
        shared = spark.sparkContext.broadcast(block)

        def curves(batches):
            b = shared.value
            for pdf in batches:
                if not pdf.empty:
                    at, leaf = reached(pdf)
                    leaves = b.leaf_no[at[:, None], np.arange(leaf.shape[1])[None, :], leaf]
                    cells = len(b.times) + (b.first[leaves + 1] - b.first[leaves]).sum(axis=1)
                    cuts = np.flatnonzero(np.diff(np.cumsum(cells) // CURVE_CELLS)) + 1
                    for some in np.split(np.arange(len(pdf)), cuts):
                        yield summarise(pdf.iloc[some], b.times, b.survival(leaves[some]))

        return taken.mapInPandas(curves, schema)

    out = spark.createDataFrame([], schema)
    for block in curve_blocks(spark, forest, grid):
        out = out.unionByName(over(block))
    return out


def predict_curves(spark: SparkSession, forest: Forest, rows: DataFrame, grid: list[float],
                   key: str = "restaurant_id") -> DataFrame:
    """(model, key, time, survival) at every grid time: the mean over trees of the leaf curves."""

    def long(pdf: pd.DataFrame, times: np.ndarray, survival: np.ndarray) -> pd.DataFrame:
        return pd.DataFrame({
            "model": np.repeat(pdf["model"].to_numpy(), len(times)),
            "key": np.repeat(pdf["key"].to_numpy(), len(times)),
            "time": np.tile(times, len(pdf)),
            "survival": survival.reshape(-1),
        })

    return map_curves(spark, forest, rows, grid, "model int, key long, time double, survival double", long, key)


def reached_leaves(spark: SparkSession, forest: Forest, rows: DataFrame, key: str, carry: list[str]) -> DataFrame:
    """One row per row and tree: model, key, carried columns, tree and leaf."""
    taken, ddl = _prediction_rows(rows, key, carry)
    reached = _reached(spark, forest)

    def leaves(batches):
        for pdf in batches:
            if not pdf.empty:
                _, leaf = reached(pdf)
                n, trees = leaf.shape
                out = pdf.drop(columns="x").iloc[np.repeat(np.arange(n), trees)]
                yield out.assign(tree=np.tile(np.arange(trees), n), leaf=leaf.ravel())

    return taken.mapInPandas(leaves, f"{ddl}, tree int, leaf int")


def survival_at(spark: SparkSession, forest: Forest, rows: DataFrame, at: str, key: str = "restaurant_id",
                carry: list[str] | None = None) -> DataFrame:
    """(model, key, ``at``, carried columns, survival): each row's curve at its own time.

    Time is cut into slices with about equally many rows. The rows of a slice meet the steps
    that leaf curves take within it and the values they start it with, so nothing is sent
    per row and tree.
    """
    carried = [at, *(carry or [])]
    points, ddl = _prediction_rows(rows.withColumn(at, F.col(at).cast("double")), key, carried)
    wanted = -(-points.count() // SLICE_ROWS) + 1
    edges = points.agg(_quantiles(F.col(at), max(2, wanted)).alias("edges")).first()["edges"] or [0.0]
    splits, last = [-np.inf, *edges, np.inf], len(edges)

    def sliced(df: DataFrame, column: str) -> DataFrame:
        cut = Bucketizer(splits=splits, inputCol=column, outputCol="_slice", handleInvalid="keep").transform(df)
        return cut.withColumn("_slice", F.col("_slice").cast("int"))

    points = sliced(points, at)
    # One row per slice. Many rows with one time are spread over several parts.
    parts = F.broadcast(points.groupBy("_slice").agg(F.ceil(F.count(F.lit(1)) / SLICE_ROWS).cast("int").alias("_parts")).checkpoint(eager=True))
    leaf = ["model", "tree", "leaf"]
    steps = sliced(forest.leaves.where("events > 0").select(*leaf, "time", "survival"), "time")
    following = F.lead("_slice", 1, last).over(Window.partitionBy(*leaf).orderBy("_slice"))
    starts = steps.groupBy(*leaf, "_slice").agg(F.min("survival").alias("survival")).withColumn("_until", following).where("_slice < _until")
    starts = starts.withColumn("_slice", F.explode(F.sequence(F.col("_slice") + 1, "_until"))).select(*leaf, F.lit(-np.inf).alias("time"), "survival", "_slice")
    pieces = steps.unionByName(starts).join(parts, "_slice").withColumn("_part", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)))
    points = points.join(parts, "_slice").withColumn("_part", F.pmod(F.xxhash64("key", *carried), F.col("_parts")).cast("int"))
    reached, (numbers, n_leaves), models = _reached(spark, forest), _leaf_numbers(forest), forest.models
    leaf_no = spark.sparkContext.broadcast(numbers)
    names = ["model", "key", *carried]

    def read(rows: pd.DataFrame, pieces: pd.DataFrame) -> pd.DataFrame:
        # Steps in order of leaf and time; every leaf starts with 1 unless it fell before.
        number = leaf_no.value[np.searchsorted(models, pieces["model"]), pieces["tree"], pieces["leaf"]].astype(np.int64)
        times = np.unique(pieces["time"][pieces["time"] > -np.inf])
        width = len(times) + 1
        place = number * width + np.searchsorted(times, pieces["time"], side="right")
        started = np.setdiff1d(np.arange(n_leaves + 1) * width, place)
        places = np.concatenate([place, started])
        order = np.argsort(places)
        places, values = places[order], np.concatenate([pieces["survival"], np.ones(len(started))])[order]
        means = []
        for first in range(0, len(rows), 10_000):
            some = rows.iloc[first : first + 10_000]
            model, leaves = reached(some)
            now = np.searchsorted(times, some[at], side="right")
            total = np.zeros(len(some))
            for tree in range(leaves.shape[1]):
                asked = leaf_no.value[model, tree, leaves[:, tree]].astype(np.int64) * width + now
                total += values[np.searchsorted(places, asked, side="right") - 1]
            means.append(np.minimum(total / leaves.shape[1], 1.0))
        return rows[names].assign(survival=np.concatenate([*means, []]))

    group, tasks = ["_slice", "_part"], 4 * _parallelism(spark)
    met = points.repartition(tasks, *group).groupBy(*group).cogroup(pieces.repartition(tasks, *group).groupBy(*group))
    return met.applyInPandas(read, f"{ddl}, survival double")


def survival_curves(spark: SparkSession, forest: Forest, rows: DataFrame, times: DataFrame,
                    key: str = "restaurant_id") -> DataFrame:
    """(model, key, time, survival) of each row at every one of ``times`` (column ``time``).

    A row's curve falls where the curves of its leaves do, by their drop over the number of
    trees. Drops and asked times are put in order and summed up in one distributed scan.
    """
    leaf = ["model", "tree", "leaf"]
    steps = grouped_scan(forest.leaves.where("events > 0").select(*leaf, "time", "survival"), leaf, ["time"], lags={"_before": "survival"})
    share = (F.coalesce("_before", F.lit(1.0)) - F.col("survival")) / forest.params.n_trees
    drops = reached_leaves(spark, forest, rows, key, []).join(steps.select(*leaf, "time", share.alias("_drop")), leaf)
    drops = drops.groupBy("model", "key", "time").agg(F.sum("_drop").alias("_drop"), F.lit(0).alias("_asked"))
    # Every row is asked at every time: the result has just these rows.
    asked = times.select("time").distinct().crossJoin(rows.select(F.col("model").cast("int").alias("model"), F.col(key).cast("long").alias("key")))
    asked = asked.select("model", "key", "time", F.lit(0.0).alias("_drop"), F.lit(1).alias("_asked"))
    summed = grouped_scan(drops.unionByName(asked), ["model", "key"], ["time", "_asked"], sums={"_fallen": "_drop"})
    survival = F.greatest(F.lit(0.0), F.lit(1.0) - F.col("_fallen"))
    return summed.where("_asked = 1").select("model", "key", "time", survival.alias("survival"))


def node_table(spark: SparkSession, forest: Forest) -> DataFrame:
    """One row per grown node: model, tree, node, depth, feature name (NULL for leaves) and threshold."""
    recs = []
    n_models, n_trees, max_nodes = forest.split_feature.shape
    for mi in range(n_models):
        for t in range(n_trees):
            reached = {0}
            for nd in range(max_nodes):
                if nd not in reached:
                    continue
                f = int(forest.split_feature[mi, t, nd])
                depth = int(np.floor(np.log2(nd + 1)))
                if f >= 0:
                    reached.update({2 * nd + 1, 2 * nd + 2})
                    recs.append((forest.models[mi], t, nd, depth, forest.features[f], float(forest.split_value[mi, t, nd])))
                else:
                    recs.append((forest.models[mi], t, nd, depth, None, None))
    return spark.createDataFrame(
        recs, "model int, tree int, node int, depth int, feature string, threshold double"
    )


def save_forest(forest: Forest, path: str) -> None:
    """Parameters and node arrays as JSON, leaf curves and leaf risks as Parquet."""
    spark = forest.leaves.sparkSession
    meta = {
        "params": forest.params.__dict__,
        "features": forest.features,
        "models": forest.models,
        "split_feature": forest.split_feature.tolist(),
        "split_value": [[[None if not np.isfinite(v) else float(v) for v in tree] for tree in m] for m in forest.split_value],
        "extra": forest.extra,
    }
    spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1).write.mode("errorifexists").text(
        f"{path}/meta"
    )
    forest.leaves.write.mode("errorifexists").parquet(f"{path}/leaves")
    forest.leaf_risk.write.mode("errorifexists").parquet(f"{path}/leaf_risk")


def load_forest(spark: SparkSession, path: str) -> Forest:
    meta = json.loads(spark.read.text(f"{path}/meta").first()[0])
    values = np.array(
        [[[np.inf if v is None else v for v in tree] for tree in m] for m in meta["split_value"]], dtype=np.float64
    )
    forest = Forest(
        ForestParams(**meta["params"]),
        meta["features"],
        meta["models"],
        np.array(meta["split_feature"], dtype=np.int64),
        values,
        extra=meta.get("extra", {}),
    )
    forest.leaves = spark.read.parquet(f"{path}/leaves")
    forest.leaf_risk = spark.read.parquet(f"{path}/leaf_risk")
    return forest
