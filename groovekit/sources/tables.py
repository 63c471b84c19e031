"""Scans of landed Parquet tables and headered CSV, and the table sinks.

A landed folder holds one Parquet dataset per table (``<name>.parquet``).  The
scans only name the columns a job needs, so Parquet column pruning applies and
filters reach the reader.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LANDED = (
    "chart_entries", "genre_rules", "search_responses", "track_responses",
    "audio_responses", "lyrics_responses",
)


CSV_FILE_ROWS = 500_000


def landed_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_landed(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan one landed table."""
    return spark.read.parquet(landed_path(tables_dir, name))


class SchemaMismatch(ValueError):
    """A table's columns do not meet the declared contract."""


def check_columns(columns: list[str], expected: list[str], contract: str = "ordered") -> None:
    """Check a column list against a declared one.

    ``ordered``: the same names in the same order; ``subset``: every expected
    name is present; ``same_set``: the same names in any order.
    """
    if contract == "ordered":
        ok = list(columns) == list(expected)
    elif contract == "subset":
        ok = set(expected) <= set(columns)
    elif contract == "same_set":
        ok = len(columns) == len(expected) and set(columns) == set(expected)
    else:
        raise ValueError(f"unknown contract {contract!r}")
    if not ok:
        raise SchemaMismatch(f"columns {list(columns)} do not meet the {contract} contract {list(expected)}")


def target_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath)


def finished_copy(spark: SparkSession, path: str) -> str | None:
    """A folder inside ``path`` that holds a finished write, if there is one."""
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    copies = [st.getPath() for st in fs.listStatus(root)] if fs.exists(root) else []
    return next((c.toString() for c in copies if fs.exists(c.suffix("/_SUCCESS"))), None)


def write_table(df: DataFrame, path: str, mode: str = "error", fmt: str = "parquet",
                order_by: list | None = None) -> None:
    """Write a stage table.

    ``mode`` is ``error`` (refuse an existing target), ``overwrite`` or
    ``append``.  ``order_by`` sorts the output (a range-partitioned sort) so that
    files hold rows in export order.
    """
    if mode not in ("error", "overwrite", "append"):
        raise ValueError(f"unknown mode {mode!r}")
    if mode == "error" and target_exists(df.sparkSession, path):
        raise FileExistsError(f"{path} exists; pass mode='overwrite' to replace it")
    out = df.orderBy(*order_by) if order_by else df
    writer = out.write.mode("errorifexists" if mode == "error" else mode)
    if fmt == "parquet":
        writer.parquet(path)
    elif fmt == "csv":
        (
            writer.option("header", True).option("escape", '"').option("maxRecordsPerFile", CSV_FILE_ROWS)
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .csv(path)
        )
    elif fmt == "json":
        writer.json(path)
    else:
        raise ValueError(f"unknown format {fmt!r}")


def _csv_safe(df: DataFrame) -> DataFrame:
    """Arrays are written as comma-joined text, since CSV has no array type."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.ArrayType):
            cols.append(F.array_join(F.col(f.name), ",").alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def write_csv(df: DataFrame, path: str, mode: str = "error", order_by: list | None = None) -> None:
    """Headered CSV sink; quotes are doubled and arrays joined with ','.  Files are bounded in rows, since
    one with quoted line breaks is read by one task."""
    write_table(_csv_safe(df), path, mode=mode, fmt="csv", order_by=order_by)


def read_csv(spark: SparkSession, path: str, schema: T.StructType, contract: str = "ordered",
             multiline: bool = True) -> DataFrame:
    """Headered CSV scan with declared types.

    The header is checked against the schema first.  Only an empty field reads
    as null, so texts such as ``None`` or ``N/A`` survive.  Array columns of the
    schema are read as text and split on ','.  ``multiline`` allows quoted
    newlines but keeps a file in one split; turn it off for files without them.
    """
    header = (
        spark.read.option("header", False).option("escape", '"').option("multiLine", multiline)
        .csv(path).limit(1).collect()
    )
    names = [] if not header else [v for v in header[0]]
    check_columns(names, [f.name for f in schema.fields], contract)
    text_schema = T.StructType([
        T.StructField(f.name, T.StringType() if isinstance(f.dataType, T.ArrayType) else f.dataType)
        for f in schema.fields
    ])
    df = (
        spark.read.option("header", True).option("escape", '"').option("multiLine", multiline)
        .option("nullValue", "").option("emptyValue", "").option("mode", "FAILFAST")
        .option("enforceSchema", False)
        .schema(text_schema).csv(path)
    )
    cols = []
    for f in schema.fields:
        if isinstance(f.dataType, T.ArrayType):
            cols.append(
                F.when(F.col(f.name).isNull(), F.lit(None))
                .otherwise(F.split(F.col(f.name), ",")).cast(f.dataType).alias(f.name)
            )
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)
