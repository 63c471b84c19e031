"""Exact top-k search by inner product with a table of pivot distances.

With one more component that lifts every candidate to the same length, the largest inner
products belong to the smallest distances.  The distances of all rows to a set of pivots are
worked out once; by the triangle inequality the largest difference of two rows' distances to a
pivot bounds their own distance from below.  Rows are stored in the order of their nearest pivot,
so neighbouring rows share a useful bound.  A query first meets the rows around its own pivot, and
then only those runs of rows, best bound first, that can still hold one of its best k.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from groovekit.llm.components import stored
from groovekit.llm.query_blocks import TASK_ROWS, TILE, highest, leaders, query_blocks
from groovekit.llm.vectors import matrix, usable

PIVOTS = 64
RUN_ROWS = 512  # neighbouring rows with a common bound
EXACT = 2.0**53
FOUND = np.dtype([("query", np.int64), ("score", np.int64), ("id", np.int64)])
RESULT = "query_id long, query long, id long, score long"


def exact_products(x: np.ndarray, q: np.ndarray, largest: float) -> np.ndarray:
    """Integer inner products, in Python's integers where doubles would round.  Raises if a product is
    beyond the range of a 64-bit integer."""
    if largest < EXACT:
        return (x @ q).astype(np.int64)
    whole = [[int(v) for v in row] for row in (*x, q)]
    found = [sum(a * b for a, b in zip(row, whole[-1])) for row in whole[:-1]]
    if any(not -(2**63) <= s < 2**63 for s in found):
        raise ValueError("an inner product does not fit a 64-bit integer; use a smaller scale")
    return np.array(found, np.int64)


class Pivots:
    """The pivots, and the distances of candidates and queries to them."""

    def __init__(self, points: np.ndarray, reach: float):
        self.points, self.reach = points, reach  # reach: the largest squared length of a row
        self.lifts = self.lift(points)

    def lift(self, x: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(self.reach - (x**2).sum(axis=1), 0))

    def distances(self, x: np.ndarray, lifts: np.ndarray | float) -> np.ndarray:
        square = (x**2).sum(axis=1)[:, None] + (self.points**2).sum(axis=1) - 2 * x @ self.points.T
        return np.sqrt(np.maximum(square + (lifts - self.lifts) ** 2, 0))

    def of_candidates(self, x: np.ndarray) -> np.ndarray:
        return self.distances(x, self.lift(x)[:, None])

    def of_queries(self, x: np.ndarray) -> np.ndarray:
        """A query is not lifted: only the directions of candidates matter to it."""
        return self.distances(x, 0.0)


class Block:
    """A block of queries and the search for their best rows."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, pivots: Pivots, k: int):
        self.ids, self.vectors, self.k, self.reach = ids, vectors, k, pivots.reach
        self.near, self.home = pivots.of_queries(vectors), pivots.of_candidates(vectors).argmin(axis=1)
        self.square = (vectors**2).sum(axis=1)
        self.least = np.full(len(ids), -np.inf)  # a score that the k-th best is known to reach

    def most(self, far: np.ndarray) -> np.ndarray:
        """The largest inner product that each query can have with rows at these distances."""
        apart = np.maximum(self.near - far.max(axis=0), far.min(axis=0) - self.near).max(axis=1)
        room = 1e-9 * (self.square + self.reach) + 1e-6  # for rounding
        return (self.square + self.reach - np.maximum(apart, 0) ** 2) / 2 + room

    def met(self, which: np.ndarray, ids: np.ndarray, x: np.ndarray, least: np.ndarray) -> np.ndarray:
        """The rows that may be among the k best of some queries."""
        scores = self.vectors[which] @ x.T
        lengths = math.sqrt((x**2).sum(axis=1).max() * self.square[which].max())
        room = 0.0 if lengths < EXACT else 1e-12 * lengths
        scores[self.ids[which, None] == ids] = -np.inf
        reached = np.maximum(least[which], highest(scores, self.k)) - room
        q, row = np.nonzero((scores >= reached[:, None]) & (scores > -np.inf))
        found = np.zeros(len(q), FOUND)
        found["query"], found["id"] = which[q], ids[row]
        if lengths < EXACT:
            found["score"] = scores[q, row]
        else:
            for one in np.unique(q):
                found["score"][q == one] = exact_products(x[row[q == one]], self.vectors[which[one]], lengths)
        return found

    def search(self, batches: Iterator[pa.RecordBatch], home_only: bool = False) -> Iterator[pa.RecordBatch]:
        """The k best of a task's rows for each query, or of those around the query's own pivot."""
        best, least = np.zeros(0, FOUND), self.least.copy()
        for batch in batches:
            ids, home = batch.column("id").to_numpy(), batch.column("home").to_numpy()
            x, far = (np.frombuffer(b"".join(batch.column(c).to_pylist())).reshape(len(ids), -1) for c in ("whole", "far"))
            runs = [slice(k, k + RUN_ROWS) for k in range(0, len(ids), RUN_ROWS)]
            bounds = [self.most(far[run]) for run in runs]
            for at in sorted(range(len(runs)), key=lambda k: -bounds[k].max()):
                run = runs[at]
                wanted = bounds[at] >= least
                if home_only:
                    wanted &= np.isin(self.home, home[run])
                able, found = np.flatnonzero(wanted), [best]
                for start in range(0, len(able), TILE):
                    found.append(self.met(able[start : start + TILE], ids[run], x[run], least))
                best = leaders(np.concatenate(found), self.k)
                full = best["query"][self.k - 1 :] == best["query"][: len(best) - self.k + 1]
                last = best[self.k - 1 :][full]
                least[last["query"]] = np.maximum(least[last["query"]], last["score"])
        yield pa.RecordBatch.from_arrays([pa.array(self.ids[best["query"]]), *(pa.array(best[c]) for c in ("query", "id", "score"))], ["query_id", "query", "id", "score"])


def pivot_table(vectors: DataFrame, scale: int, id_col: str, vector_col: str) -> tuple[DataFrame, Pivots]:
    """The written table of all rows (``id``, ``whole`` vector, ``far`` from each pivot, ``home`` pivot), in
    the order of their nearest pivot and their distance to it, and the pivots."""
    rows = usable(vectors, id_col, vector_col).where("id IS NOT NULL").select(F.col("id").cast("long"), "vector")
    n, dims = rows.agg(F.count("*"), F.max(F.size("vector"))).first()
    dims = max(dims or 1, 1)
    chosen = rows.orderBy(F.xxhash64("id"), "id").limit(PIVOTS).select("vector").toArrow().column(0).combine_chunks()
    points = np.floor(scale * matrix(chosen, dims)) if len(chosen) else np.zeros((1, dims))

    def lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.floor(scale * matrix(batch.column(1), dims))
            yield pa.RecordBatch.from_arrays([pa.array([(x**2).sum(axis=1).max(initial=0)])], ["reach"])

    pivots = Pivots(points, rows.mapInArrow(lengths, "reach double").agg(F.max("reach")).first()[0] or 0.0)

    def table(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.floor(scale * matrix(batch.column(1), dims))
            far = pivots.of_candidates(x)
            binary = [pa.array([r.tobytes() for r in m], pa.binary()) for m in (x, far)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *binary, pa.array(far.argmin(axis=1)), pa.array(far.min(axis=1))], ["id", "whole", "far", "home", "away"])

    known = rows.mapInArrow(table, "id long, whole binary, far binary, home long, away double")
    order = ["home", "away", "id"]  # with the id, copies of one vector spread over several tasks
    return stored(known.repartitionByRange(math.ceil(n / TASK_ROWS) or 1, *order).sortWithinPartitions(*order)), pivots


def top_products(vectors: DataFrame, is_query: str, k: int = 5, scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``query_id``, ``rank`` from 1, the id and ``score`` of the k largest inner products of each query.

    Components are first turned into ``floor(scale * x)``.  Queries are the rows that meet the SQL
    condition ``is_query`` on ``id``, and every row with another id is a candidate; equal scores go to the
    smaller id.  Ids are whole numbers.  Rows with a null id, and vectors that are null or have null or
    non-finite components, take no part.  Shorter vectors count as if they ended in zeros.  Of rows with
    one id, each is found, and each is a query of its own.
    """
    table, pivots = pivot_table(vectors, scale, id_col, vector_col)
    results = table.sparkSession.createDataFrame([], f"{RESULT}, block int")
    best_first = Window.partitionBy("block", "query").orderBy(F.desc("score"), "id")
    queries = table.where(is_query).select("id", "whole").coalesce(8)
    for number, rows in enumerate(query_blocks(queries, pivots.points.shape[1])):
        block = Block(np.array([r.id for r in rows], np.int64), np.vstack([np.frombuffer(r.whole) for r in rows]), pivots, k)
        at_home = table.mapInArrow(lambda batches: block.search(batches, home_only=True), RESULT).withColumn("block", F.lit(number))
        kth = at_home.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") == k)
        for r in kth.select("query", "score").toLocalIterator():  # one row per query of the block at most
            block.least[r.query] = r.score
        results = results.union(stored(table.mapInArrow(block.search, RESULT).withColumn("block", F.lit(number))))
    ranked = results.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias(id_col), "score")


def embedding_top_products(spark: SparkSession, tables: str) -> DataFrame:
    """The 5 largest inner products of every fiftieth embedding with all others."""
    return top_products(spark.read.parquet(f"{tables}/embeddings.parquet"), "id % 50 = 0")
