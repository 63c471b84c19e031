"""Text quality from compression with learned dictionaries.

A text that resembles good text compresses better with a zstandard dictionary built from
good text than with one built from bad text.  The difference of the two compressed sizes,
relative to their sum, and the compressed size per byte (near 0 for text that only repeats
itself) give a quality score through a logistic curve fitted on other labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groovekit.llm.labelled import id_remainder, labelled_texts, logistic, logistic_fit

WINDOW = 1000  # bytes compressed at a time, so that a long text cannot become its own dictionary
DICTIONARY_BYTES = 65536


def windows(text: str) -> list[bytes]:
    data = text.encode("utf-8", "replace")
    return [data[i : i + WINDOW] for i in range(0, max(len(data), 1), WINDOW)]


class Dictionaries:
    """Compressors that start from the good and from the bad dictionary."""

    def __init__(self, good: bytes, bad: bytes):
        options = {"write_content_size": False, "write_checksum": False, "write_dict_id": False}
        self.good, self.bad = (
            zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(d), **options) for d in (good, bad)
        )

    def sizes(self, text: str) -> tuple[float, float]:
        """(bad - good) / (bad + good), and the mean compressed size per byte."""
        parts = windows(text)
        good = sum(len(self.good.compress(p)) for p in parts)
        bad = sum(len(self.bad.compress(p)) for p in parts)
        return (bad - good) / (bad + good), (bad + good) / (2 * sum(map(len, parts)) + 60)


@dataclass
class QualityModel:
    """Dictionary contents for good and bad text, and the calibration curve."""

    good: bytes
    bad: bytes
    curve: np.ndarray


def dictionary(texts: list[str]) -> bytes:
    """A dictionary of what recurs in the texts, or the texts' end where they are too few to train on."""
    samples = [w for t in texts for w in windows(t)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=64, d=8).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-DICTIONARY_BYTES:]


def fit_quality(texts: list[str], good: list[int]) -> QualityModel:
    """Builds the dictionaries from every second text of each label, the curve from the others."""
    sides: tuple[list, list] = ([], [])
    for value in (0, 1):
        rows = [(t, value) for t, y in zip(texts, good) if y == value]
        sides[0].extend(rows[::2])
        sides[1].extend(rows[1::2])
    model = QualityModel(*(dictionary([t for t, y in sides[0] if y == v]) for v in (1, 0)), np.zeros(3))
    both = Dictionaries(model.good, model.bad)
    found = np.array([both.sizes(t) for t, _ in sides[1]]).reshape(-1, 2)
    model.curve = logistic_fit(found, np.array([y for _, y in sides[1]], float))
    return model


def quality(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: the id, ``score`` (0..1, higher is better) and ``preference`` (the relative size difference).

    Whole texts are scored.  A null text counts as empty; an empty text compresses to the same
    size with either dictionary and is scored by the curve like any other.  Repeated rows get a
    row each; other columns are not read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = Dictionaries(model.good, model.bad)
        for batch in batches:
            found = np.array([both.sizes(t.as_py() or "") for t in batch.column(1)]).reshape(-1, 2)
            columns = [batch.column(0), pa.array(logistic(found, model.curve)), pa.array(found[:, 0])]
            yield pa.RecordBatch.from_arrays(columns, ["id", "score", "preference"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, score double, preference double").withColumnRenamed("id", id_col)


def trained_quality(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """A model from up to 2,500 good and 1,500 bad labelled documents, none of them held out."""
    learned = labels.where(id_remainder(F.col("doc_id"), 5) != 0)
    return fit_quality(*labelled_texts(docs, learned, "quality", {1: 2500, 0: 1500}))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality of every document: doc_id, held_out, score, predicted (1 from a score of 0.3).

    A fifth of the ids (``held_out``) is never learned from and serves to measure the accuracy.
    """
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    scored = quality(docs, trained_quality(docs, spark.read.parquet(f"{tables}/labels.parquet")))
    held_out = (id_remainder(F.col("doc_id"), 5) == 0).alias("held_out")
    return scored.select("doc_id", held_out, "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
