"""Global positions, per-group top-n and fixed-size batches.

A global position (0, 1, 2, ... in a sort order) is usually written as
``row_number()`` over an unpartitioned window, which moves every row into one
task.  ``position`` instead sorts the rows with Spark's range-partitioned sort,
records each row's partition and its index inside the partition, and
checkpoints that, so the numbering is fixed even if a task is run again.  The
rows per partition (one small row per partition) give each partition's offset,
which is joined back.  No task holds more than its range partition, however
the sort keys are distributed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from groovekit.config import work_root

# monotonically_increasing_id() keeps the row index inside a partition in its low 33 bits.
_ROW_BITS = 33


def position(df: DataFrame, order_by: list[str], unique: str, name: str = "pos", start: int = 0) -> DataFrame:
    """Add ``name``: the position of each row in ascending (``order_by``, ``unique``)
    order, counted from ``start`` without gaps.

    ``unique`` must be distinct per row, so the order is total.  Nulls in
    ``order_by`` sort first, as in an ascending Spark sort.  The sorted rows
    are checkpointed to ``spark.checkpoint.dir``.
    """
    spark = df.sparkSession
    work_root(spark)
    pid = F.spark_partition_id()
    ranked = df.orderBy(*[F.col(c).asc() for c in order_by], F.col(unique).asc()).select(
        "*", pid.alias("_pos_part"),
        (F.monotonically_increasing_id() - F.shiftleft(pid.cast("bigint"), _ROW_BITS)).alias("_pos_row"),
    ).checkpoint(eager=True)
    sizes = ranked.groupBy("_pos_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_pos_part",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_pos_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_pos_off"),
    )
    # One row per partition of the sort: a bounded table, so it is broadcast.
    joined = ranked.join(F.broadcast(offsets), "_pos_part")
    return joined.select(
        *[F.col(c) for c in df.columns],
        (F.col("_pos_off") + F.col("_pos_row") + F.lit(start)).cast("bigint").alias(name),
    )


def top_n(df: DataFrame, key: str, n: int, order_by: list) -> DataFrame:
    """The first ``n`` rows per ``key`` in ``order_by`` order.

    The filter on ``row_number`` lets Spark insert a group limit before the
    shuffle, so no group sends more than ``n`` rows per map task.
    """
    w = Window.partitionBy(key).orderBy(*order_by)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).drop("_rn")


def batches(df: DataFrame, id_col: str, seq_col: str, size: int) -> DataFrame:
    """Group ids into batches of ``size`` consecutive ``seq`` values (from 0).

    One row per batch: ``batch``, ``ids`` (joined with ',' in seq order) and
    ``n``.  Every group holds at most ``size`` rows.
    """
    b = df.withColumn("batch", F.floor(F.col(seq_col) / F.lit(size)).cast("bigint"))
    g = b.groupBy("batch").agg(
        F.array_sort(F.collect_list(F.struct(F.col(seq_col).alias("s"), F.col(id_col).alias("i")))).alias("_m")
    )
    return g.select(
        "batch", F.array_join(F.col("_m.i"), ",").alias("ids"), F.size("_m").cast("int").alias("n")
    )
