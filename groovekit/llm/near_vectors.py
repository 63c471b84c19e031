"""Near-duplicate embeddings by spherical-cap filters.

A filter is a direction; a vector passes it if their cosine reaches a height, that is, if the
vector lies in a cap around the direction, or if few other directions are closer.  Similar vectors share caps, so only vectors that
pass a common filter are compared.  The directions are a random product code: the dimensions
are split into blocks with a small random codebook each, and every combination of codewords
is a filter.  So millions of filters need little room, and those that a vector passes are
listed from the sums of its products with the codewords, without trying them all.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groovekit.llm.components import components, stored
from groovekit.llm.vectors import matrix, usable

CODES = 4  # independent codes; the filters of one code are related, so a pair can miss them together
SHARED = 6.0  # filters of a code that a pair at the lowest cosine shares on average
LEAST = 8  # best filters of a code that a vector passes whatever their height; caps lie in clumps and leave gaps


def cap_share(height: np.ndarray, dims: int) -> np.ndarray:
    """The share of random directions whose cosine with a given one is at least ``height``."""
    t = np.linspace(-1, 1, 20_001)
    density = np.maximum(1 - t**2, 1e-300) ** ((dims - 3) / 2)
    above = np.cumsum(density[::-1])[::-1]
    return np.interp(height, t, above / above[0])


def highest(values: np.ndarray) -> np.ndarray:
    """The LEAST highest values, or all if there are fewer."""
    return values if len(values) <= LEAST else np.partition(values, -LEAST)[-LEAST:]


@dataclass
class CapFilters:
    """A rotation, a codebook per block of dimensions, and the height of the caps."""

    rotation: np.ndarray
    codebooks: list[np.ndarray]
    height: float

    @classmethod
    def fitting(cls, dims: int, n: int, cosine: float, seed: int) -> CapFilters:
        """Caps that one in ``n`` random vectors falls into, and enough of them for SHARED."""
        rng = np.random.default_rng(seed)
        dims = max(dims, 3)
        heights = np.linspace(0, 0.95, 2000)
        share = cap_share(heights, dims)
        k = int(np.argmax(share <= 1 / max(n, 1000))) or len(heights) - 1
        # The chance that the second vector of a pair passes a filter that the first passes.
        t = np.linspace(heights[k], 0.999, 400)
        weight = (1 - t**2) ** ((dims - 3) / 2)
        other = cap_share((heights[k] - cosine * t) / np.sqrt((1 - cosine**2) * (1 - t**2)), max(dims - 1, 3))
        filters = SHARED / (share[k] * (weight @ other) / weight.sum())
        blocks = 1 if dims < 8 else 2 if dims < 16 else 4
        size = int(np.ceil(filters ** (1 / blocks)))
        books = []
        for part in np.array_split(np.arange(dims), blocks):
            words = rng.standard_normal((size, len(part)))
            books.append(words / np.linalg.norm(words, axis=1, keepdims=True) / np.sqrt(blocks))
        return cls(np.linalg.qr(rng.standard_normal((dims, dims)))[0], books, float(heights[k]))

    def passed(self, units: np.ndarray) -> Iterator[np.ndarray]:
        """For each unit vector the numbers of all filters that it passes: those in reach of the
        height, and its LEAST best ones in any case."""
        turned = units @ self.rotation
        ends = np.cumsum([b.shape[1] for b in self.codebooks])[:-1]
        products = [x @ b.T for x, b in zip(np.split(turned, ends, axis=1), self.codebooks)]
        half = len(products) // 2
        for row in zip(*products):
            left, right = np.zeros(1), np.zeros(1)
            for p in row[:half]:
                left = np.add.outer(left, p).ravel()
            for p in row[half:]:
                right = np.add.outer(right, p).ravel()
            height = min(self.height, highest(np.add.outer(highest(left), highest(right)).ravel()).min() - 1e-12)
            a = np.flatnonzero(left >= height - right.max())
            b = np.flatnonzero(right >= height - left.max())
            i, j = np.nonzero(np.add.outer(left[a], right[b]) >= height)
            yield a[i] * len(right) + b[j]


def near_vector_links(distinct: DataFrame, cosine: float) -> DataFrame:
    """Pairs (a, b) of ``node`` whose ``vector`` have at least the cosine."""
    n, dims = distinct.agg(F.count("*"), F.max(F.size("vector"))).first()
    codes = [CapFilters.fitting(dims or 1, n, cosine, seed) for seed in range(CODES)]
    width = len(codes[0].rotation)

    def passing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch.column(1), width)
            units = x / np.linalg.norm(x, axis=1, keepdims=True)
            numbered = [[f * CODES + k for f in code.passed(units)] for k, code in enumerate(codes)]
            found = [np.concatenate(f) for f in zip(*numbered)]
            nodes = np.repeat(batch.column(0).to_numpy(), [len(f) for f in found])
            yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(np.concatenate([*found, np.zeros(0, np.int64)]), pa.int64())], ["node", "filter"])

    def verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = matrix(batch.column(2), width), matrix(batch.column(3), width)
            scale = np.linalg.norm(x, axis=1) * np.linalg.norm(y, axis=1)
            keep = pa.array(np.einsum("ij,ij->i", x, y) / scale >= cosine)
            yield pa.RecordBatch.from_arrays([batch.column(0).filter(keep), batch.column(1).filter(keep)], ["a", "b"])

    caps = stored(distinct.select("node", "vector").mapInArrow(passing, "node long, filter long"))
    pairs = caps.withColumnRenamed("node", "a").join(caps.withColumnRenamed("node", "b"), "filter").where("a < b").select("a", "b").distinct()
    pairs = pairs.join(distinct.select(F.col("node").alias("a"), F.col("vector").alias("x")), "a")
    pairs = pairs.join(distinct.select(F.col("node").alias("b"), F.col("vector").alias("y")), "b")
    return pairs.select("a", "b", "x", "y").mapInArrow(verified, "a long, b long")


def near_vector_groups(vectors: DataFrame, cosine: float = 0.95, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Per row: the id, ``n_links`` (other rows at or above the cosine), ``component_id`` (the smallest
    id reachable over links) and ``kept`` (whether that is the row's own).

    Equal vectors are compared once, so a vector with very many copies costs no more than one.
    Vectors that are null, zero or have null or non-finite components have no links.  Vectors of
    different lengths are compared as if the shorter ended in zeros.
    """
    rows = usable(vectors, id_col, vector_col).where(F.exists("vector", lambda x: x != 0))
    distinct = rows.groupBy("vector").agg(F.count("*").alias("copies"), F.min("id").alias("least"))
    distinct = stored(distinct.withColumn("node", F.monotonically_increasing_id()))
    links = stored(near_vector_links(distinct, cosine))
    sizes = distinct.select("node", "copies")
    both = links.union(links.select("b", "a")).join(sizes.withColumnRenamed("node", "b"), "b")
    others = both.groupBy("a").agg(F.sum("copies").alias("others")).withColumnRenamed("a", "node")
    known = distinct.join(others, "node", "left").join(components(links), "node", "left")
    known = stored(known.withColumn("component", F.coalesce("component", "node")))
    named = known.groupBy("component").agg(F.min("least").alias("component_id"))
    known = known.join(named, "component").select("vector", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"), "component_id")
    every = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    out = every.join(known, "vector", "left")
    component = F.coalesce("component_id", "id")
    return out.select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), (F.col("id") == component).alias("kept"))


def embedding_near_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate groups of all embeddings."""
    return near_vector_groups(spark.read.parquet(f"{tables}/embeddings.parquet"))
