"""Labelled samples and calibration for the text classifiers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def id_remainder(id_col: Column, modulus: int) -> Column:
    """A repeatable fold number: the CRC-32 of the id's text, modulo ``modulus``."""
    return F.crc32(id_col.cast("string")) % modulus


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, most: dict[int, int]) -> tuple[list[str], list[int]]:
    """Texts and 0/1 labels of at most ``most[value]`` documents per label value.

    This sample is all that a model is fitted on, so what reaches the driver is bounded.  It is
    taken in the order of a hash of the id; rows with a null id, label or text are left out.
    """
    rows = labels.select("doc_id", F.col(label).cast("int").alias("label")).dropna()
    picked = None
    for value, n in most.items():
        part = rows.where(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(n)
        picked = part if picked is None else picked.union(part)
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text")).dropna()
    found = texts.join(F.broadcast(picked), "doc_id").select("text", "label").collect()
    found.sort()
    return [r.text for r in found], [r.label for r in found]


def logistic(x: np.ndarray, curve: np.ndarray) -> np.ndarray:
    """Values between 0 and 1 of a logistic curve; the last weight is its offset."""
    return 1 / (1 + np.exp(-np.clip(x @ curve[:-1] + curve[-1], -500, 500)))


def logistic_fit(x: np.ndarray, y: np.ndarray, penalty: float = 1e-3) -> np.ndarray:
    """The logistic curve that fits 0/1 outcomes best (Newton steps)."""
    a = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(a.shape[1])
    for _ in range(50):
        p = logistic(x, w)
        w = w + np.linalg.solve((a.T * (p * (1 - p))) @ a + penalty * np.eye(len(w)), a.T @ (y - p) - penalty * w)
    return w
