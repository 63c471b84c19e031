"""The corpus pipeline: from raw documents to a mixed, tokenised training set.

Each stage takes (spark, docs, tables) and returns the documents it keeps; ``run`` writes every
stage's result to the shared folder and reads it back for the next.

Null texts count as empty.  Rows with one id are judged together where a stage keeps or drops by id: all
go, or all stay.  Rows without an id are never dropped.  Other columns, whatever their names, are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groovekit.config import new_run_dir
from groovekit.llm.bpe import encode, read_vocabulary
from groovekit.llm.components import stored
from groovekit.llm.mixing import mixture
from groovekit.llm.quality import quality, trained_quality
from groovekit.llm.simhash import simhash_groups
from groovekit.llm.substrings import drop_repeated_passages

LEAST_QUALITY = 0.3


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that the compression classifier does not reject."""
    model = trained_quality(docs, spark.read.parquet(f"{tables}/labels.parquet"))
    rejected = quality(docs, model).where(F.col("score") < LEAST_QUALITY).select("doc_id")
    return docs.join(rejected, "doc_id", "left_anti").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near copies."""
    copies = simhash_groups(docs, shingle_words=4, distance=4).where("doc_id <> component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_repeats(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """All documents, without the passages that an earlier one has."""
    return drop_repeated_passages(docs).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents as often as the mixture uses them: each at least once, those of small sources up to
    twice.  They are written in the order of the mixture, so a file holds a stretch of mixed text.

    Rows are told apart by a number of their own; those that share an id are used separately.
    """
    rows = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("document")))
    uses = mixture(rows.select("row", "document.text", "document.source"), id_col="row").select("row", "block", "position")
    return rows.join(uses, "row").orderBy("block", "position").select("document.*")


def tokenise(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The documents with their token ids."""
    return encode(docs, read_vocabulary())


STAGES = [
    ("quality", drop_low_quality),
    ("near copies", drop_near_copies),
    ("repeated passages", drop_repeats),
    ("source mixture", mix_sources),
    ("tokens", tokenise),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Applies all stages to the documents table."""
    folder = new_run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
