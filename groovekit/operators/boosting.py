"""Multiclass boosted trees, grown from histograms.

All classes share one objective, the cross-entropy of the softmax of their margins.  A round grows one
tree per class, and all of them together: for each level, every task sums the gradients of its rows by
class, node, feature and bin.  The sums alone choose the splits.  So a round takes as many passes over
the rows as its trees have levels, whatever the number of classes.

The sums stay in the tasks too: these exchange them by groups of features, and only the best split of
each group goes to the driver.

Gradients are summed as whole numbers, which makes the sums, and with them the model, the same
for any partitioning and order of the rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groovekit.config import work_root

BINS = 32
TASK_ROWS = 50_000
UNIT = 2.0**20  # gradients are rounded to this part of one
CHECKPOINT_ROUNDS = 25


@dataclass(frozen=True)
class Boosting:
    """Settings of a fit.  ``ridge`` and ``least_weight`` keep leaves with few rows from extreme values."""

    classes: int = 6
    depth: int = 5
    rate: float = 0.1
    rounds: int = 200
    ridge: float = 1.0
    least_weight: float = 1.0


@dataclass
class BoostedTrees:
    """A fitted model.  Trees are complete: node ``i`` has the children ``2i + 1`` and ``2i + 2``, and a
    row goes left where its feature is at most the threshold.  Arrays are by round, class and node."""

    start: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    gain: np.ndarray
    value: np.ndarray

    def margins(self, x: np.ndarray) -> np.ndarray:
        """One margin per class for each row; the largest is the likeliest class."""
        out, rows = np.tile(self.start, (len(x), 1)), np.arange(len(x))
        inner = self.feature.shape[2]
        for feature, threshold, value in zip(self.feature, self.threshold, self.value):
            for c in range(len(self.start)):
                node = np.zeros(len(x), np.int64)
                while len(x) and node[0] < inner:
                    node = 2 * node + 1 + (x[rows, feature[c][node]] > threshold[c][node])
                out[:, c] += value[c][node - inner]
        return out

    def importance(self, names: list[str]) -> list[tuple[str, float]]:
        """Each feature's share of the gain of all splits."""
        total = np.bincount(self.feature.ravel(), self.gain.ravel(), minlength=len(names))
        return list(zip(names, (total / (total.sum() or 1.0)).tolist()))

    def save(self, spark: SparkSession, path: str) -> None:
        """One row per round, with its trees; round -1 holds the starting margins."""
        rows = [(-1, [], [], [], self.start.tolist())]
        parts = zip(*(a.reshape(len(a), -1).tolist() for a in (self.feature, self.threshold, self.gain, self.value)))
        rows += [(k, *part) for k, part in enumerate(parts)]
        schema = "round int, feature array<int>, threshold array<double>, gain array<double>, value array<double>"
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> BoostedTrees:
        start, *rounds = spark.read.parquet(path).orderBy("round").collect()
        by_class = lambda name, kind: np.array([r[name] for r in rounds], kind).reshape(len(rounds), len(start.value), -1)
        return cls(np.array(start.value), by_class("feature", np.int64), *(by_class(c, float) for c in ("threshold", "gain", "value")))


@dataclass
class Block:
    """Some training rows of one task: the bin of each feature, the class, and the margins so far."""

    bins: np.ndarray
    label: np.ndarray
    margins: np.ndarray

    def nodes(self, splits: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """The place of each row in the level below the splits, by class."""
        node, rows = np.zeros((self.margins.shape[1], len(self.label)), np.int64), np.arange(len(self.label))
        for feature, edge in splits:
            for c, at in enumerate(node):
                node[c] = 2 * at + (self.bins[rows, feature[c][at]] > edge[c][at])
        return node

    def sums(self, splits: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """Gradient and curvature by class, node of the next level, feature and bin."""
        power = np.exp(self.margins - self.margins.max(axis=1, keepdims=True))
        p = power / power.sum(axis=1, keepdims=True)
        width, size = self.bins.shape[1], 2 ** len(splits)
        out = np.zeros((p.shape[1], 2, size * width * BINS))
        for c, node in enumerate(self.nodes(splits)):
            place = ((node[:, None] * width + np.arange(width)) * BINS + self.bins).ravel()
            for k, weight in enumerate((p[:, c] - (self.label == c), 2 * p[:, c] * (1 - p[:, c]))):
                out[c, k] = np.bincount(place, np.repeat(np.rint(weight * UNIT), width), out.shape[2])
        return out.reshape(p.shape[1], 2, size, width, BINS)

    def grown(self, splits: list[tuple[np.ndarray, np.ndarray]], value: np.ndarray) -> Block:
        """The rows after a round, with the leaves' values added to their margins."""
        return Block(self.bins, self.label, self.margins + np.take_along_axis(value, self.nodes(splits), axis=1).T)


def best_splits(sums: np.ndarray, features: np.ndarray, how: Boosting) -> np.ndarray:
    """The best split on some features by class and node: its gain, feature and bin edge, then gradient
    and curvature of the rows left of it and of all rows of the node."""
    left = sums.cumsum(axis=-1) / UNIT
    (g, h), (all_g, all_h) = np.moveaxis(left, 1, 0), np.moveaxis(left[..., -1:], 1, 0)
    quality = lambda g, h: g**2 / (h + how.ridge)
    gain = quality(g, h) + quality(all_g - g, all_h - h) - quality(all_g, all_h)
    gain[(h < how.least_weight) | (all_h - h < how.least_weight)] = 0
    best = gain.reshape(*gain.shape[:2], -1).argmax(axis=-1)
    feature, edge = np.divmod(best, BINS)
    at = (*np.indices(best.shape), feature, edge)
    return np.stack([gain[at], features[feature], edge, g[at], h[at], all_g[(*at[:3], 0)], all_h[(*at[:3], 0)]])


@dataclass
class Level:
    """The splits of a level by class and node.  ``sums`` holds gradient and curvature of the rows left of
    each split and of all rows of its node."""

    feature: np.ndarray
    edge: np.ndarray
    gain: np.ndarray
    sums: np.ndarray

    @classmethod
    def of(cls, found: np.ndarray) -> Level:
        """From the best splits of each group of features.  Without a gain all rows of a node go left."""
        gain, feature, edge, *sums = np.take_along_axis(found, found[:, :1].argmax(axis=0)[None], axis=0)[0]
        left, every, splits = np.array(sums[:2]), np.array(sums[2:]), gain > 1e-9
        feature, edge = (np.where(splits, a, other).astype(np.int64) for a, other in ((feature, 0), (edge, BINS)))
        return cls(feature, edge, np.where(splits, gain, 0.0), np.stack([np.where(splits, left, every), every]))

    def leaf_values(self, how: Boosting) -> np.ndarray:
        """What the leaves below the splits add to the margins, by class and leaf."""
        left, every = self.sums
        g, h = np.stack([left, every - left], axis=-1).reshape(2, len(self.gain), -1)
        return -how.rate * g / (h + how.ridge)


def next_level(rows: RDD, above: list[tuple[np.ndarray, np.ndarray]], width: int, how: Boosting) -> Level:
    """The splits of the level below those ``above``, for blocks of rows with ``width`` features."""
    tasks = rows.getNumPartitions()
    groups = np.array_split(np.arange(width), min(tasks, width))
    sums = rows.flatMap(lambda b: enumerate(np.array_split(b.sums(above), len(groups), axis=3)))
    if tasks > 1:
        sums = sums.reduceByKey(np.add, len(groups))
    found = sums.map(lambda group: (group[0], best_splits(group[1], groups[group[0]], how))).collectAsMap()
    return Level.of(np.stack([found[k] for k in sorted(found)]))


def fit_boosted(train: DataFrame, how: Boosting = Boosting()) -> BoostedTrees:
    """Trees for the rows of ``feature`` (an array of doubles, all of one length) and ``rating`` (a class).

    Features are compared by at most ``BINS`` bins of about equally many rows.  A class without rows
    gets a low margin.  The rows stay in their tasks, which send the driver only the splits they find.
    """
    spark = train.sparkSession
    work_root(spark)
    counts = {r.rating: r["count"] for r in train.groupBy("rating").count().collect()}
    total = sum(counts.values())
    if not total:
        raise ValueError("there are no rows to learn from")
    width = train.select(F.size("feature")).first()[0]
    wide = train.select(*[F.col("feature")[k].alias(f"f{k}") for k in range(width)])
    cuts = wide.approxQuantile(wide.columns, [k / BINS for k in range(1, BINS)], 0.002)
    edges = [np.unique(c) for c in cuts]
    start = np.log([(counts.get(c, 0) + 1) / (total + how.classes) for c in range(how.classes)])

    def blocks(rows: Iterator) -> Iterator[Block]:
        rows = list(rows)
        if rows:
            x = np.array([r.feature for r in rows])
            bins = np.column_stack([np.searchsorted(e, v) for e, v in zip(edges, x.T)]).astype(np.uint8)
            yield Block(bins, np.array([r.rating for r in rows]), np.tile(start, (len(rows), 1)))

    tasks = math.ceil(total / TASK_ROWS)
    rows = train.select("feature", "rating").repartition(tasks).rdd.mapPartitions(blocks).persist()
    rounds, before = [], None
    for number in range(how.rounds):
        levels = []
        for _ in range(how.depth):
            levels.append(next_level(rows, [(level.feature, level.edge) for level in levels], width, how))
            if before is not None:  # the first level has read and kept the new margins
                before.unpersist()
                before = None
        value, splits = levels[-1].leaf_values(how), [(level.feature, level.edge) for level in levels]
        before, rows = rows, rows.map(lambda b, splits=splits, value=value: b.grown(splits, value)).persist()
        if number % CHECKPOINT_ROUNDS == CHECKPOINT_ROUNDS - 1:
            rows.checkpoint()
        rounds.append((*(np.concatenate([getattr(level, a) for level in levels], axis=1) for a in ("feature", "edge", "gain")), value))
    for kept in (before, rows):
        kept.unpersist()
    feature, edge, gain, value = (np.array(a) for a in zip(*rounds))
    ends = np.full((width, BINS + 1), np.inf)  # the last bin of a feature has no upper end
    for k, e in enumerate(edges):
        ends[k, : len(e)] = e
    return BoostedTrees(start, feature, ends[feature, edge], gain, value)


def scored(model: BoostedTrees, rows: DataFrame, keep: list[str]) -> DataFrame:
    """The columns ``keep`` with ``scores``, a margin per class, and the ``predicted`` class."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.array(batch.column("feature").to_pylist()).reshape(len(batch), -1)
            margins = model.margins(x)
            found = [pa.array(margins.argmax(axis=1), pa.int32()), pa.array(margins.tolist(), pa.list_(pa.float64()))]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), *found], [*keep, "predicted", "scores"])

    schema = rows.select(*keep, F.lit(0).alias("predicted"), F.array(F.lit(0.0)).alias("scores")).schema
    return rows.select(*keep, "feature").mapInArrow(run, schema)
