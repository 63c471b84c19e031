"""Row filters and order-aware deduplication.

Keep-first and keep-last are written as ``min_by`` / ``max_by`` aggregates over a
struct of the row, ordered by an explicit column.  Unlike a ranking window they
have a map-side partial step, so a key holding a large share of the rows is
reduced before the shuffle, and unlike ``dropDuplicates`` the surviving row is
defined by the order column rather than by chance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def drop_incomplete(df: DataFrame, columns: list[str] | None = None, empty_strings: bool = False) -> DataFrame:
    """Drop rows with a null (and, optionally, an empty string) in any of ``columns``."""
    cols = columns or df.columns
    types = dict(df.dtypes)
    cond = None
    for c in cols:
        t = F.col(c).isNotNull()
        if empty_strings and types[c] == "string":
            t = t & (F.col(c) != "")
        cond = t if cond is None else cond & t
    return df.where(cond)


def _order_struct(order_by: list[str | Column]) -> Column:
    cols = [F.col(o) if isinstance(o, str) else o for o in order_by]
    return cols[0] if len(cols) == 1 else F.struct(*cols)


def keep_one(df: DataFrame, keys: list[str], order_by: list[str | Column], keep: str = "first") -> DataFrame:
    """The first (smallest ``order_by``) or last (largest) row per key.

    ``order_by`` must identify rows within a key, so the choice is repeatable.
    """
    others = [c for c in df.columns if c not in keys]
    row = F.struct(*[F.col(c) for c in others])
    agg = F.min_by if keep == "first" else F.max_by
    if keep not in ("first", "last"):
        raise ValueError("keep must be 'first' or 'last'")
    out = df.groupBy(*keys).agg(agg(row, _order_struct(order_by)).alias("_row"))
    return out.select(*[F.col(k) for k in keys], *[F.col(f"_row.{c}").alias(c) for c in others]).select(*df.columns)
