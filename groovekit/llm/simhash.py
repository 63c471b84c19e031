"""Near-duplicate texts by SimHash fingerprints.

A fingerprint has 64 bits: a bit is set if it is set in over half the hashes of the text's
word shingles.  Two texts are linked when their fingerprints differ in few bits.  The pairs
are found by the generalised pigeonhole principle: the bits are split into parts, each with a
threshold of its own, so that two fingerprints within the distance must be within the
threshold in at least one part.  Correlated bits share a part, and the thresholds are those
with the fewest expected probes and candidates.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from groovekit.llm.components import components, stored

SEED = 42
BITS = 64
CHECK_COST = 0.02  # of comparing a candidate, against that of shuffling a probe


def fingerprint(text: str, shingle_words: int) -> int:
    """The fingerprint as a signed 64-bit integer; 0 for a text without words."""
    words = text.encode("utf-8", "replace").lower().split()  # both for ASCII only
    if len(words) > shingle_words:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    else:
        shingles = [b" ".join(words)] if words else []
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(s, SEED) for s in shingles], np.uint64)
    ones = np.zeros(BITS, np.int64)
    for k in range(0, len(hashes), 65536):
        part = hashes[k : k + 65536].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle_words: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, fingerprint) per row of the whole texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t.as_py() or "", shingle_words) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())], ["id", "fingerprint"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, fingerprint long")


def joint_ones(prints: DataFrame) -> tuple[int, np.ndarray]:
    """How many fingerprints there are, and for each pair of bits in how many both are set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((BITS, BITS))
        for batch in batches:
            data = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint8).reshape(-1, 8)
            bits = np.unpackbits(data, axis=1, bitorder="little").astype(np.float32)
            total += bits.T @ bits
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BITS * BITS)), pa.array(total.ravel())], ["cell", "n"])

    counts = prints.select("fingerprint").mapInArrow(run, "cell long, n double").groupBy("cell").agg(F.sum("n").alias("n"))
    joint = np.zeros(BITS * BITS)
    for row in counts.collect():  # one row per pair of bits
        joint[row.cell] = row.n
    return prints.count(), joint.reshape(BITS, BITS)


def grouped_bits(joint: np.ndarray, n: int, parts: int) -> list[list[int]]:
    """Equal parts of the bits; each grows by the bit that correlates most with those it has."""
    p = joint.diagonal() / n
    spread = np.sqrt(np.maximum(p * (1 - p), 1e-9))
    related = np.abs(joint / n - np.outer(p, p)) / np.outer(spread, spread)
    free, out = list(range(BITS)), []
    for k in range(parts):
        size = (BITS - sum(map(len, out))) // (parts - k)
        part = [free.pop(0)]
        while len(part) < size:
            part.append(free.pop(int(np.argmax(related[np.ix_(part, free)].sum(axis=0)))))
        out.append(part)
    return out


def chance_within(joint: np.ndarray, n: int, part: list[int], most: int) -> np.ndarray:
    """The share of random pairs that differ in at most 0, 1, .. ``most`` bits of a part.

    The number of differing bits is taken as beta-binomial.  Its mean and variance follow exactly
    from the joint counts, so parts of correlated or rarely set bits show their many candidates.
    """
    both = joint[np.ix_(part, part)] / n
    p = both.diagonal()
    neither = 1 - p[:, None] - p[None, :] + both
    only = p[:, None] - both
    differ = 2 * (both * neither + only * only.T)  # a random pair differs in both bits
    np.fill_diagonal(differ, 2 * p * (1 - p))
    w, mean = len(part), differ.diagonal().sum()
    rate = min(max(mean / w, 1e-6), 1 - 1e-6)
    variance = differ.sum() - mean**2
    excess = max((variance / (w * rate * (1 - rate)) - 1) / max(w - 1, 1), 1e-6)
    a, b = (rate * (1 / min(excess, 0.999) - 1), (1 - rate) * (1 / min(excess, 0.999) - 1))
    log_beta = lambda x, y: math.lgamma(x) + math.lgamma(y) - math.lgamma(x + y)
    return np.cumsum([math.comb(w, k) * math.exp(log_beta(k + a, w - k + b) - log_beta(a, b)) for k in range(most + 1)])


def cheapest_thresholds(joint: np.ndarray, n: int, distance: int) -> list[tuple[list[int], int]]:
    """Parts of the bits with their thresholds.

    For m parts the thresholds must add up to ``distance - m + 1``; -1 leaves a part out.  Dynamic
    programming finds the cheapest thresholds for each m, and the cheapest m is used.
    """
    best: tuple[float, list] = (math.inf, [])
    for m in range(1, distance + 2):
        parts = grouped_bits(joint, n, m)
        reach = {0: (0.0, [])}  # sum of threshold + 1 so far: cost, thresholds
        for part in parts:
            chance = chance_within(joint, n, part, distance)
            ball = np.cumsum([math.comb(len(part), k) for k in range(distance + 1)])
            cost = [0.0, *(n * ball + CHECK_COST * n * n * chance)]
            step: dict[int, tuple[float, list]] = {}
            for total, (so_far, chosen) in reach.items():
                for t, c in enumerate(cost):
                    if total + t <= distance + 1 and so_far + c < step.get(total + t, (math.inf,))[0]:
                        step[total + t] = (so_far + c, [*chosen, t - 1])
            reach = step
        cost, chosen = reach[distance + 1]
        if cost < best[0]:
            best = (cost, [(p, t) for p, t in zip(parts, chosen) if t >= 0])
    return best[1]


def signed(bits: tuple[int, ...] | list[int]) -> int:
    """The bits as a signed 64-bit integer."""
    value = sum(1 << b for b in bits)
    return value - (1 << BITS) if value >= 1 << (BITS - 1) else value


def keys(mask_bits: list[int], part: int, flips: int) -> list[str]:
    """SQL for the keys (part, value of its bits) within ``flips`` bits of a fingerprint."""
    near = [signed(c) for k in range(flips + 1) for c in combinations(mask_bits, k)]
    return [f"struct({part} AS part, (fingerprint & {signed(mask_bits)}L) ^ ({c}L) AS value)" for c in near]


def exploded(keys: list[str]) -> Column:
    return F.expr(f"explode(array({', '.join(keys)}))")


def close_cells(prints: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) from each fingerprint to the smallest that equals it outside one run of
    ``distance`` bits.  All in such a cell are within the distance of each other, so one link each
    joins them, however many there are."""
    runs = [range(k, min(k + distance, BITS)) for k in range(0, BITS, distance)]
    cells = [keys([b for b in range(BITS) if b not in r], k, 0)[0] for k, r in enumerate(runs)]
    rows = prints.select("fingerprint", exploded(cells).alias("cell"))
    least = rows.groupBy("cell").agg(F.min("fingerprint").alias("b"), F.count("*").alias("n")).where("n > 1")
    return rows.join(least, "cell").select(F.col("fingerprint").alias("a"), "b").where("a <> b")


def fingerprint_groups(prints: DataFrame, distance: int) -> DataFrame:
    """(fingerprint, root) for the distinct fingerprints that are linked to another, directly or not.

    Cells of mutually close fingerprints are joined first; after that only pairs from different
    groups are links that matter, so a large group of near copies does not emit all its pairs.
    """
    cells = components(close_cells(prints, distance)).withColumnRenamed("node", "fingerprint")
    known = stored(prints.join(cells, "fingerprint", "left").select("fingerprint", F.coalesce("component", "fingerprint").alias("cell")))
    n, joint = joint_ones(known)
    if not n:
        return cells.withColumnRenamed("component", "root")
    plan = cheapest_thresholds(joint, n, distance)
    index = exploded([keys(bits, k, 0)[0] for k, (bits, _) in enumerate(plan)])
    probes = exploded([key for k, (bits, t) in enumerate(plan) for key in keys(bits, k, t)])
    left = known.select(F.col("fingerprint").alias("a"), F.col("cell").alias("cell_a"), index.alias("key"))
    right = known.select(F.col("fingerprint").alias("b"), F.col("cell").alias("cell_b"), probes.alias("key"))
    close = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance
    links = left.join(right, (left["key"] == right["key"]) & (F.col("a") < F.col("b")) & (F.col("cell_a") != F.col("cell_b")) & close)
    own = known.select(F.col("fingerprint").alias("a"), F.col("cell").alias("b"))
    return components(own.union(links.select("a", "b"))).toDF("fingerprint", "root")


def simhash_groups(
    docs: DataFrame, shingle_words: int = 4, distance: int = 4, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Per row: the id, ``fingerprint`` and ``component_id``, the smallest id reachable over links.

    Texts without words (null, empty or white space) have fingerprint 0 and are linked like any
    other.  Repeated rows get a row each.  A null id takes part in linking but is no component_id
    unless all ids of its group are null.  Other columns are not read.
    """
    rows = stored(fingerprints(docs, shingle_words, id_col, text_col))
    distinct = stored(rows.groupBy("fingerprint").agg(F.min("id").alias("least")))
    groups = fingerprint_groups(distinct.select("fingerprint"), distance)
    rooted = stored(distinct.join(groups, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint")))
    named = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    named = rooted.join(named, "root").select("fingerprint", "component_id")
    return rows.join(named, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")


def document_near_copies(spark: SparkSession, tables: str) -> DataFrame:
    """The near-copy group of every document: doc_id, fingerprint (16 hex digits), component_id."""
    groups = simhash_groups(spark.read.parquet(f"{tables}/documents.parquet"))
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))
