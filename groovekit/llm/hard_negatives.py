"""Hard negatives for contrastive training: rows of another label that score nearly as high as a positive.

Scored pairs get the key (anchor, descending score, id) and are dealt to tasks by anchor and sorted
inside them.  One pass over a task's rows then meets every anchor's best rows first: a row of the
anchor's label opens a window of scores below its own, and later rows of other labels are its
negatives while they lie in that window.  So a task holds a few open windows and never an anchor's rows.

Before that, each task that scores rows keeps only pairs that can matter: first the best rows
of the anchor's label, then, with the windows known, the best rows of other labels in each.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groovekit.llm.components import stored
from groovekit.llm.query_blocks import TILE, highest, in_large_tasks, leaders, query_blocks
from groovekit.llm.vectors import matrix, usable

FOUND = np.dtype([("query", np.int64), ("score", np.int64), ("id", np.int64), ("row", np.int64)])
PAIRS = "anchor long, anchor_id long, score long, other boolean, id long"
ANCHORS_PER_TASK = 1_000


@dataclass(frozen=True)
class Mining:
    """How many positives an anchor has, how many negatives a positive has, and between which
    percentages of the positive's score those lie."""

    positives: int = 5
    negatives: int = 10
    least: int = 30
    most: int = 90


def windows_of(pairs: Iterator[tuple], mining: Mining) -> Iterator[tuple]:
    """(anchor's id, positive, rank, negative, scores of both) from ascending keys (anchor, -score,
    other label, id), each with the anchor's id."""
    anchor, windows = None, []
    for (of, below, other, row), anchor_id in pairs:
        if of != anchor:
            anchor, windows = of, []
        if not other:
            if len(windows) < mining.positives:
                windows.append([row, -below, 0])
            continue
        for window in windows:
            positive, score, used = window
            if used < mining.negatives and mining.least * score <= -100 * below <= mining.most * score:
                window[2] += 1
                yield anchor_id, positive, used + 1, row, score, -below


class Anchors:
    """A block of anchors, and the two searches of a task's rows for them."""

    def __init__(self, first: int, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, mining: Mining):
        self.first, self.ids, self.labels, self.vectors, self.mining = first, ids, labels, vectors, mining
        self.windows = np.full((len(ids), mining.positives), -1)  # scores of each anchor's positives; -1 has no window

    def scored(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        """Tiles of anchors against batches of rows: the first anchor's place, scores, equal labels,
        ids of the rows and their places in the task."""
        seen = 0
        for batch in batches:
            if not len(batch):
                continue
            ids, labels = batch.column("id").to_numpy(), batch.column("label").to_numpy()
            x = np.frombuffer(b"".join(batch.column("vector").to_pylist()), self.vectors.dtype).reshape(len(ids), self.vectors.shape[1])
            for start in range(0, len(self.ids), TILE):
                tile = slice(start, start + TILE)
                scores = (self.vectors[tile] @ x.T).astype(np.int64)
                yield start, scores, self.labels[tile, None] == labels, self.ids[tile, None] != ids, ids, seen + np.arange(len(ids))
            seen += len(ids)

    def best(self, scores: np.ndarray, allowed: np.ndarray, first: int, k: int, ids: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """The k best allowed rows of each anchor in a tile."""
        least = highest(np.where(allowed, scores, np.iinfo(np.int64).min), k)
        q, at = np.nonzero(allowed & (scores >= least[:, None]))
        found = np.zeros(len(q), FOUND)
        found["query"], found["score"], found["id"], found["row"] = q + first, scores[q, at], ids[at], rows[at]
        return leaders(found, k)

    def pairs(self, found: np.ndarray, other: bool) -> pa.RecordBatch:
        of = found["query"]
        columns = [of + self.first, self.ids[of], found["score"], np.full(len(found), other), found["id"]]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor", "anchor_id", "score", "other", "id"])

    def positives(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The best of a task's rows that have the anchor's label."""
        best = np.zeros(0, FOUND)
        for first, scores, same, apart, ids, rows in self.scored(batches):
            best = np.concatenate([best, self.best(scores, same & apart, first, self.mining.positives, ids, rows)])
        yield self.pairs(leaders(best, self.mining.positives), False)

    def negatives(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The best of a task's rows of other labels in any window of the anchor."""
        kept = [np.zeros(0, FOUND) for _ in self.windows.T]
        for first, scores, same, _, ids, rows in self.scored(batches):
            for k, window in enumerate(self.windows.T):
                score = window[first : first + TILE, None]
                inside = ~same & (100 * scores >= self.mining.least * score) & (100 * scores <= self.mining.most * score)
                kept[k] = np.concatenate([kept[k], self.best(scores, inside, first, self.mining.negatives, ids, rows)])
        found = [leaders(f, self.mining.negatives) for f in kept]
        yield self.pairs(np.unique(np.concatenate([*found, np.zeros(0, FOUND)])), True)


def hard_negatives(vectors: DataFrame, is_anchor: str, mining: Mining = Mining(), scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``, ``positive_score``, ``negative_score``.

    A score is the inner product of vectors whose components became ``floor(scale * x)``.  Anchors
    are the rows that meet the SQL condition ``is_anchor`` on ``id``.  Higher scores come first, and of
    equal ones the smaller id.  Ids and labels are whole numbers.  Rows with a null id or label, and
    vectors that are null or have null or non-finite components, take no part; shorter vectors count as
    if they ended in zeros.  Of rows with one id, each takes part, but none is the other's positive.
    Vectors so long that a hundredfold score could exceed 64-bit integers are refused.
    """
    labelled = vectors.select(F.struct(F.col(id_col).alias("row_id"), F.col(label_col).alias("row_label")).alias("both"), vector_col)
    own = [F.col("id")[name].cast("long").alias(as_) for name, as_ in (("row_id", "id"), ("row_label", "label"))]
    rows = usable(labelled, "both", vector_col).select(*own, "vector").dropna()
    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + F.pow(F.floor(scale * x.cast("double")).cast("double"), F.lit(2.0)))
    count, dims, reach = rows.agg(F.count("*"), F.max(F.size("vector")), F.max(length)).first()
    dims, reach = dims or 1, reach or 0.0
    if 100 * reach >= 2**63:
        raise ValueError(f"a hundred times {reach:.3g}, the largest inner product, does not fit in 64-bit integers")
    kind = np.float64 if reach < 2**53 else np.int64  # doubles are faster, and exact up to there

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.floor(scale * matrix(batch.column(2), dims)).astype(kind)
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array([r.tobytes() for r in x], pa.binary())], ["id", "label", "vector"])

    known = stored(rows.mapInArrow(whole, "id long, label long, vector binary"))
    read, pairs, first = in_large_tasks(known, count), None, 0
    for block in query_blocks(known.where(is_anchor).coalesce(8), dims):
        ids, labels = (np.array([r[c] for r in block], np.int64) for c in ("id", "label"))
        anchors = Anchors(first, ids, labels, np.vstack([np.frombuffer(r.vector, kind) for r in block]), mining)
        positive = stored(read.mapInArrow(anchors.positives, PAIRS))
        top = F.slice(F.sort_array(F.collect_list("score"), asc=False), 1, mining.positives).alias("scores")
        for r in positive.groupBy("anchor").agg(top).toLocalIterator():  # a few scores for each anchor of the block
            anchors.windows[r.anchor - first, : len(r.scores)] = r.scores
        found = positive.union(stored(read.mapInArrow(anchors.negatives, PAIRS)))
        pairs, first = found if pairs is None else pairs.union(found), first + len(block)
    spark, schema = vectors.sparkSession, "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    if pairs is None:
        return spark.createDataFrame([], schema)
    keyed = pairs.rdd.map(lambda r: ((r.anchor, -r.score, r.other, r.id), r.anchor_id))
    dealt = keyed.repartitionAndSortWithinPartitions(math.ceil(first / ANCHORS_PER_TASK), lambda key: key[0])
    return spark.createDataFrame(dealt.mapPartitions(lambda rows: windows_of(rows, mining)), schema, verifySchema=False)
