"""Approximate nearest neighbours by inner product, from randomly rotated one-bit codes.

A vector's code holds one bit per dimension: the signs of its rotated difference from a common
centre.  With two numbers beside the bits, the inner product with any query can be estimated from
them, and the random rotation bounds the error of the estimate (Gao and Long, 2024).  Only vectors
whose estimate could still reach the best ones within that bound are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from groovekit.llm.components import stored
from groovekit.llm.query_blocks import TILE, highest, in_large_tasks, leaders, query_blocks
from groovekit.llm.vectors import matrix, usable

SAMPLE = 1_000  # vectors whose mean is the centre
DEVIATIONS = 1.9  # width of the error bound; the estimate is outside of it for a few in a hundred
FOUND = np.dtype([("query", np.int64), ("score", np.float64), ("id", np.int64)])


@dataclass(frozen=True)
class OneBitCodes:
    """What turns vectors into codes: a centre and a random rotation."""

    centre: np.ndarray
    rotation: np.ndarray

    @classmethod
    def fitting(cls, sample: np.ndarray, seed: int = 5) -> OneBitCodes:
        """Codes around the mean of a sample."""
        dims = sample.shape[1]
        turn = np.linalg.qr(np.random.default_rng(seed).standard_normal((dims, dims)))[0]
        return cls(sample.mean(axis=0) if len(sample) else np.zeros(dims), turn)

    def encode(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The packed signs of each vector, the factor that turns their product with a rotated query
        into an estimate, and the error bound for a query of length 1."""
        turned = (x - self.centre) @ self.rotation
        dims = turned.shape[1]
        square, along = (turned**2).sum(axis=1), np.abs(turned).sum(axis=1) / np.sqrt(dims)
        along = np.where(along > 0, along, 1.0)  # a vector at the centre has length 0, and so has its estimate
        across = np.sqrt(np.maximum(square - along**2, 0) * square) / along
        return np.packbits(turned > 0, axis=1), square / along / np.sqrt(dims), DEVIATIONS * across / np.sqrt(max(dims - 1, 1))


def one_bit_index(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> tuple[DataFrame, OneBitCodes]:
    """The written index of all vectors (``id``, ``vector``, ``bits``, ``factor``, ``bound``) and its codes.

    Ids are whole numbers.  Rows with a null id, and vectors that are null, zero or have null or
    non-finite components, are left out.  Shorter vectors count as if they ended in zeros.  The codes
    are fitted on ``SAMPLE`` vectors, those whose ids hash lowest.
    """
    rows = usable(vectors, id_col, vector_col).where(F.col("id").isNotNull() & F.exists("vector", lambda x: x != 0))
    dims = rows.agg(F.max(F.size("vector"))).first()[0] or 1
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("vector").toArrow().column(0).combine_chunks()
    codes = OneBitCodes.fitting(matrix(sample, dims))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch.column(1), dims)
            bits, factor, bound = codes.encode(x)
            packed = [pa.array([r.tobytes() for r in m], pa.binary()) for m in (x, bits)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *packed, pa.array(factor), pa.array(bound)], ["id", "vector", "bits", "factor", "bound"])

    return stored(rows.select(F.col("id").cast("long"), "vector").mapInArrow(run, "id long, vector binary, bits binary, factor double, bound double")), codes


class Block:
    """A block of queries and the search for their nearest rows."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, codes: OneBitCodes, k: int):
        self.ids, self.vectors, self.k = ids, vectors, k
        self.turned = (vectors @ codes.rotation).astype(np.float32)
        self.centred, self.lengths = vectors @ codes.centre, np.linalg.norm(vectors, axis=1)
        self.dims = vectors.shape[1]

    def search(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The k nearest of a task's rows for each query."""
        best, least = np.zeros(0, FOUND), np.full(len(self.ids), -np.inf)
        for batch in batches:
            if not len(batch):
                continue
            ids, factor, bound = (batch.column(c).to_numpy() for c in ("id", "factor", "bound"))
            x = np.frombuffer(b"".join(batch.column("vector").to_pylist())).reshape(len(ids), self.dims)
            bits = np.frombuffer(b"".join(batch.column("bits").to_pylist()), np.uint8).reshape(len(ids), -1)
            signs = 2 * np.unpackbits(bits, axis=1, count=self.dims).astype(np.float32) - 1
            for start in range(0, len(self.ids), TILE):
                tile = slice(start, start + TILE)
                estimate = self.turned[tile] @ signs.T * factor + self.centred[tile, None]
                room = self.lengths[tile, None] * bound
                estimate[self.ids[tile, None] == ids] = -np.inf
                reached = np.maximum(least[tile], highest(estimate - room, self.k))
                q, row = np.nonzero((estimate + room >= reached[:, None]) & (estimate > -np.inf))
                found = np.zeros(len(q), FOUND)
                found["query"], found["id"] = q + start, ids[row]
                for part in range(0, len(q), 100_000):
                    at = slice(part, part + 100_000)
                    found["score"][at] = np.einsum("ij,ij->i", x[row[at]], self.vectors[q[at] + start])
                best = np.concatenate([best, leaders(found, self.k)])
            best = leaders(best, self.k)
            full = best["query"][self.k - 1 :] == best["query"][: len(best) - self.k + 1]
            least[best["query"][self.k - 1 :][full]] = best["score"][self.k - 1 :][full]
        yield pa.RecordBatch.from_arrays([pa.array(self.ids[best["query"]]), pa.array(best["query"]), pa.array(best["id"]), pa.array(best["score"])], ["query_id", "query", "id", "score"])


def nearest(index: DataFrame, codes: OneBitCodes, is_query: str, k: int = 20, id_col: str = "vec_id") -> DataFrame:
    """``query_id``, ``rank`` from 1, the id and ``score`` of the k largest inner products found per query.

    Queries are the rows of the index that meet the SQL condition ``is_query`` on ``id``; rows with
    another id are candidates.  Scores are exact and equal ones go to the smaller id.  Of rows with one
    id, each is found, and each is a query of its own.
    """
    rows, results = in_large_tasks(index, index.count()), None
    for number, block in enumerate(query_blocks(index.where(is_query).select("id", "vector").coalesce(8), len(codes.centre))):
        vectors = np.vstack([np.frombuffer(r.vector) for r in block])
        search = Block(np.array([r.id for r in block], np.int64), vectors, codes, k).search
        found = stored(rows.mapInArrow(search, "query_id long, query long, id long, score double").withColumn("block", F.lit(number)))
        results = found if results is None else results.union(found)
    if results is None:
        results = index.sparkSession.createDataFrame([], "query_id long, query long, id long, score double, block int")
    rank = F.row_number().over(Window.partitionBy("block", "query").orderBy(F.desc("score"), "id"))
    return results.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_col), "score")


def embedding_neighbours(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 nearest embeddings found for every twentieth one."""
    index, codes = one_bit_index(spark.read.parquet(f"{tables}/embeddings.parquet"))
    return nearest(index, codes, "id % 20 = 0")
