"""Fill-in-the-middle training texts.

A text is cut in three at word borders and its parts are put in another order behind sentinels,
so that a model learns to write a middle that fits both ends.  The parts change places inside one
byte buffer: two neighbouring segments swap by reversing each and then both together.  The same
swap on the finished text undoes it, so the original can be restored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"


def token_ends(text: bytes) -> np.ndarray:
    """Where the tokens of a text end.  A token is a word with the white space before it; white
    space at the end of the text is one more."""
    byte = np.frombuffer(text, np.uint8)
    space = (byte == 32) | ((byte >= 9) & (byte <= 13))
    inner = np.flatnonzero(~space[:-1] & space[1:]) + 1
    return np.append(inner, len(text)) if text else inner


def swap(buffer: bytearray, start: int, border: int) -> None:
    """Exchanges the segments start..border and border..end in place, by three reversals."""
    byte = np.frombuffer(buffer, np.uint8)
    for part in (slice(start, border), slice(border, None), slice(start, None)):
        byte[part] = byte[part][::-1]


def rearranged(text: bytes, first: int, second: int, form: str) -> bytes:
    """The text with the parts up to ``first``, up to ``second`` and the rest behind sentinels:
    prefix, suffix, middle in form ``psm``, and suffix, prefix, middle in form ``spm``."""
    buffer = bytearray(text)
    for at, sentinel in ((second, SUFFIX), (first, MIDDLE), (0, PREFIX)):
        buffer[at:at] = sentinel
    suffix = second + len(PREFIX + MIDDLE)
    swap(buffer, first + len(PREFIX) if form == "psm" else 0, suffix)
    return bytes(buffer)


def original(output: bytes, form: str) -> bytes:
    """The text that ``rearranged`` was given."""
    if form == "plain":
        return output
    buffer = bytearray(output)
    start, border = (output.find(SUFFIX), output.find(MIDDLE)) if form == "psm" else (0, output.find(PREFIX))
    swap(buffer, start, border)
    for sentinel in (PREFIX, MIDDLE, SUFFIX):  # now in this order, and nowhere else
        at = buffer.find(sentinel)
        del buffer[at : at + len(sentinel)]
    return bytes(buffer)


def code_points(text: bytes) -> int:
    """Characters of a UTF-8 text: all bytes but those that continue one."""
    return int(((np.frombuffer(text, np.uint8) & 0xC0) != 0x80).sum())


def fill_in_middle(docs: DataFrame, percent: int = 50, spm_percent: int = 80, seed: int = 42, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: the id, ``n`` (tokens), ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.

    ``percent`` of the texts are rearranged, and ``spm_percent`` of those begin with the suffix.  What
    happens to a text, and where it is cut, follows from a hash of the seed and its id, so rows with
    one id are cut at the same chance; a null id counts as empty.  A null text counts as empty.  Empty
    texts, and those that hold a sentinel already, stay ``plain`` and have no character counts.
    """
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit("")))
    digest = F.sha2(key, 256)
    draws = [F.conv(F.substring(digest, 1 + 8 * k, 8), 16, 10).cast("long").alias(f"h{k}") for k in range(4)]
    text = F.coalesce(F.col(text_col).cast("string"), F.lit("")).cast("binary")
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"), *draws)
    kind = rows.schema["id"].dataType

    def one(text: bytes, cut: int, other: int, whether: int, which: int) -> tuple:
        ends = np.append(0, token_ends(text))
        n = len(ends) - 1
        if not text or any(s in text for s in (PREFIX, SUFFIX, MIDDLE)) or whether % 100 >= percent:
            return n, "plain", None, None, text
        first, second = (int(ends[k]) for k in sorted((cut % (n + 1), other % (n + 1))))
        form = "spm" if which % 100 < spm_percent else "psm"
        return n, form, code_points(text[:first]), code_points(text[first:second]), rearranged(text, first, second, form)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary()]
        for batch in batches:
            done = [one(*row) for row in zip(*(c.to_pylist() for c in batch.columns[1:]))]
            columns = [pa.array([d[k] for d in done], t) for k, t in enumerate(types)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["id", "n", "form", "prefix_chars", "middle_chars", "output"])

    schema = f"id {kind.simpleString()}, n long, form string, prefix_chars long, middle_chars long, output binary"
    return rows.mapInArrow(run, schema).withColumn("output", F.col("output").cast("string")).withColumnRenamed("id", id_col)


def restore(rows: DataFrame) -> DataFrame:
    """The rows of ``fill_in_middle``, or others with its ``form`` and ``output``, and the original
    text of each as ``restored``.  Where either is null, so is the text."""
    schema = rows.select("*", F.lit(b"").alias("restored")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(batch.column("output").cast(pa.binary()).to_pylist(), batch.column("form").to_pylist())
            texts = [None if o is None or f is None else original(o, f) for o, f in pairs]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], schema.names)

    return rows.mapInArrow(run, schema).withColumn("restored", F.col("restored").cast("string"))


def document_fill_in_middle(spark: SparkSession, tables: str) -> DataFrame:
    """All documents as fill-in-the-middle texts: token count, form, lengths, and the digests of the
    output and of the text restored from it."""
    made = restore(fill_in_middle(spark.read.parquet(f"{tables}/documents.parquet")))
    digests = [F.sha2(F.col(c), 256).alias(f"{c}_sha256") for c in ("output", "restored")]
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", *digests)
