"""Searching all rows for a set of queries, without moving the rows.

The queries go to the tasks in blocks of bounded size.  Each task reads its own rows once for a
block and keeps only the leaders of every query, so what is shuffled afterwards does not grow
with the number of pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import islice

import numpy as np
from pyspark.sql import DataFrame, Row

BLOCK_VALUES = 2_000_000  # components of the queries that a task holds at once
TASK_ROWS = 16_384  # least rows of a task; smaller partitions are read together
TILE = 256  # queries compared with a batch of rows in one step


def query_blocks(queries: DataFrame, dims: int) -> Iterator[list[Row]]:
    """The queries in lists of at most ``BLOCK_VALUES`` components.  The driver reads the partitions
    one after the other and holds one list at a time."""
    rows = queries.toLocalIterator()
    while block := list(islice(rows, max(1, BLOCK_VALUES // max(dims, 1)))):
        yield block


def in_large_tasks(rows: DataFrame, count: int) -> DataFrame:
    """The rows in no more partitions than full tasks need."""
    return rows.coalesce(math.ceil(count / TASK_ROWS) or 1)


def leaders(found: np.ndarray, k: int) -> np.ndarray:
    """The k highest scores of each query, ties to the smaller id.  ``found`` has the fields
    ``query``, ``score`` and ``id``; the result is in that order."""
    found = found[np.lexsort((found["id"], -found["score"], found["query"]))]
    place = np.arange(len(found)) - np.searchsorted(found["query"], found["query"])
    return found[place < k]


def highest(scores: np.ndarray, k: int) -> np.ndarray:
    """The k-th highest value of every row, or the lowest if there are fewer."""
    k = min(k, scores.shape[1])
    return np.partition(scores, -k, axis=1)[:, -k]
