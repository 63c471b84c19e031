"""Stream sources over landed tables, and keyed tables as sinks.

A stream reads a landed Parquet table as files arrive.  Its results are merged by key into a table of
hash buckets, one version per micro-batch.  Readers use the newest version.
"""

from __future__ import annotations

import json
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groovekit.config import work_root
from groovekit.sources.tables import landed_path


def read_stream(spark: SparkSession, tables_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """A streaming scan of one landed table (a Parquet file or folder)."""
    path = landed_path(tables_dir, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if os.path.isdir(path) or "://" in path:
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))


class KeyedTable:
    """A table with one row per key, kept in hash buckets under ``path``.

    A batch rewrites only the buckets that its keys fall into, in a folder of its own, and is then
    entered as a version that names the folder of every bucket.  So a batch that is stopped half-way
    leaves the table as it was, and one that is run again after it was entered changes nothing.
    Folders that are in neither of the last two versions are removed if this object wrote them.

    The number of buckets is fixed by the first batch; for large tables choose it so that a bucket holds
    a few hundred megabytes.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, keys: list[str], buckets: int = 16):
        self.spark, self.path, self.schema, self.keys, self.buckets = spark, path, schema, keys, buckets
        self.root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        self.fs = self.root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self.made: dict[str, set[str]] = {}  # folders written by this object, and the buckets' folders in them

    def _last(self) -> tuple[int, dict]:
        """Number and content of the newest version."""
        versions = self.root.suffix("/versions")
        names = [st.getPath() for st in self.fs.listStatus(versions)] if self.fs.exists(versions) else []
        numbers = [int(p.getName()) for p in names if self.fs.exists(p.suffix("/_SUCCESS"))]
        if not numbers:
            return -1, {"buckets": self.buckets, "folders": {}}
        text = self.spark.read.text(os.path.join(self.path, "versions", f"{max(numbers):012d}"))
        return max(numbers), json.loads(text.first().value)

    def _read(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[os.path.join(self.path, f) for f in folders])

    def latest(self) -> DataFrame:
        return self._read(sorted(self._last()[1]["folders"].values()))

    def upsert(self, updates: DataFrame, batch_id: int, keep=None) -> None:
        """Merge ``updates``, which has one row per key, as version ``batch_id``.

        An update replaces the row with its key, unless ``keep(old, new)``, a Column over the two
        rows as structs, is true for them.
        """
        number, version = self._last()
        if number >= batch_id:
            return
        bucket = F.pmod(F.xxhash64(*self.keys), F.lit(version["buckets"])).cast("int")
        work_root(self.spark)
        new = updates.withColumn("bucket", bucket).checkpoint()  # a stream's batch would be computed again for each use
        touched = [str(r.bucket) for r in new.select("bucket").distinct().collect()]
        current = self._read([version["folders"][b] for b in touched if b in version["folders"]])
        old, cols = current.select(*self.keys, F.struct(*current.columns).alias("o")), current.columns
        both = old.join(new.select(*self.keys, F.struct(*cols).alias("n")), self.keys, "full")
        stays = F.col("n").isNull() if keep is None else F.col("n").isNull() | F.coalesce(keep(F.col("o"), F.col("n")), F.lit(False))
        merged = both.select(F.when(stays, F.col("o")).otherwise(F.col("n")).alias("r")).select("r.*")
        folder = f"data/{batch_id:012d}-{uuid.uuid4().hex[:12]}"
        merged.withColumn("bucket", bucket).repartition("bucket").write.partitionBy("bucket").parquet(os.path.join(self.path, folder))
        folders = version["folders"] | {b: f"{folder}/bucket={b}" for b in touched}
        entry = json.dumps({"buckets": version["buckets"], "folders": folders})
        self.spark.createDataFrame([(entry,)], "value string").coalesce(1).write.text(os.path.join(self.path, "versions", f"{batch_id:012d}"))
        self.made[folder] = {folders[b] for b in touched}
        used = {*folders.values(), *version["folders"].values()}
        for past in [f for f, parts in self.made.items() if not parts & used]:
            self.fs.delete(self.root.suffix(f"/{past}"), True)
            del self.made[past]


def run_available(query) -> None:
    """Wait for an ``availableNow`` query to drain its source, re-raising errors."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
