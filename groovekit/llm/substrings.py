"""Removal of lines and paragraphs that repeat across a corpus.

Texts are cut into units: lines, and in longer lines pieces whose borders follow from the words around
them, so that a passage has the same borders wherever it stands.  Each unit's words are normalised and
hashed.  The digests are grouped over all texts, the text with the smallest id keeps a unit at its first
place, and every other place of it is a repeat.  A text loses runs of neighbouring repeats that are long
enough; a short phrase or line that stands elsewhere too remains.  A cut begins and ends at unit borders,
so of a passage inside a longer line a few words can stay at either end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructType

LEAST_WORDS = 5  # of a unit inside a line; the last one of a line takes a shorter rest with it
MOST_WORDS = 64  # between places that can be borders, as in a text of one repeated word
BORDERS = 4  # one in so many places between words can be a border
SPANS = ArrayType(StructType().add("start", IntegerType()).add("end", IntegerType()))

#: 1 for white space, 2 for characters of scripts without spaces between words (each is half a word), 0 for others.
KIND = np.zeros(0x110000, np.uint8)
KIND[[c for c in range(0x3001) if chr(c).isspace()]] = 1
for _first, _last in [(0xE00, 0xEFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x3001, 0x30FF), (0x3400, 0x9FFF), (0xF900, 0xFAFF), (0xFF01, 0xFFEF), (0x20000, 0x3FFFF)]:
    KIND[_first : _last + 1] = 2

BASE = 0x9E3779B97F4A7C15
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def powers(n: int) -> list[np.ndarray]:
    """The first ``n`` powers of BASE and of its inverse, modulo 2**64."""
    if len(_powers[0]) < n:
        for k, base in enumerate((BASE, pow(BASE, -1, 1 << 64))):
            steps = np.full(2 * n, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return [p[:n] for p in _powers]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit numbers over all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each range of values that does not depend on where it stands."""
    up, down = powers(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:-1], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * down[starts])


def units(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each unit starts (and the text ends), its words, and its digest.  Case and the width of
    white space make no difference."""
    low = text.lower()
    if len(low) != len(text):
        low = "".join(c.lower()[0] for c in text)
    codes = np.frombuffer(low.encode("utf-32-le", "replace"), np.uint32)
    kind = KIND[codes]
    around = np.concatenate([[1], kind, [1]])
    starts = np.flatnonzero((kind == 2) | (kind == 0) & (around[:-2] != 0))
    if not len(starts):
        return np.array([len(text)]), np.zeros(0), np.zeros(0, np.int64)
    stops = np.flatnonzero((kind == 2) | (kind == 0) & (around[2:] != 0)) + 1
    words = range_hashes(mixed(codes + np.uint64(1)), starts, stops)
    count = np.cumsum(np.where(kind[starts] == 2, 0.5, 1.0))
    line = np.cumsum(codes == 10)[starts]
    closes = np.append(line[1:] != line[:-1], True)
    border = mixed(words[:-1] * np.uint64(3) + words[1:]) % np.uint64(BORDERS) == 0
    places = np.flatnonzero(closes | np.append(border, True))
    gaps = np.flatnonzero(np.diff(places, prepend=-1) > MOST_WORDS)
    places = np.union1d(places, [p for g in gaps for p in range((places[g - 1] if g else -1) + MOST_WORDS, places[g], MOST_WORDS)]).astype(int)
    ends, last, opened = [], 0.0, 0.0
    for word, total, close in zip((places + 1).tolist(), count[places].tolist(), closes[places].tolist()):
        if total - last >= LEAST_WORDS or close and last == opened:
            ends.append(word)
            last = total
        elif close:
            ends[-1] = word
        if close:
            last = opened = total
    ends = np.array(ends)
    firsts = np.concatenate([[0], ends[:-1]])
    at = np.append(starts[firsts], len(text))
    at[0] = 0
    return at, np.diff(count[ends - 1], prepend=0.0), range_hashes(words, firsts, ends).view(np.int64)


def repeated_spans(text: str, repeats: list[int], min_words: int) -> list[tuple[int, int]]:
    """The spans of runs of neighbouring repeated units that have at least ``min_words`` words."""
    at, words, _ = units(text)
    cut = np.zeros(len(words), bool)
    cut[repeats] = True
    runs = np.flatnonzero(np.diff(cut, prepend=False, append=False)).reshape(-1, 2)
    return [(int(at[a]), int(at[b])) for a, b in runs if words[a:b].sum() >= min_words]


def drop_repeated_passages(
    docs: DataFrame, min_words: int = 16, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """All rows and columns, with repeats cut from the text, and ``removed``: the spans
    ``{start, end}`` cut, as character offsets into the original text.

    A null text stays null, and a text that only repeats others becomes empty.  Rows that share id and
    text count as one document and are cut alike; of different texts with one id, either may rank first.
    A row without an id has no rank: it is neither compared nor cut.  A column named ``removed`` in the
    input is replaced.
    """
    columns = [c for c in docs.columns if c != "removed"]
    original = docs.select([docs[c] for c in columns])
    id_at, text_at = columns.index(id_col), columns.index(text_col)
    rows = original.toDF(*(f"c{k}" for k in range(len(columns))))
    rows = rows.withColumn("own", F.struct(F.col(f"c{id_at}").alias("id"), F.xxhash64(f"c{text_at}").alias("hash")))
    kind = original.schema[id_col].dataType.simpleString()

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [units(t)[2] for t in batch.column(2).to_pylist()]
            row = pa.array(np.repeat(np.arange(len(found)), [len(f) for f in found]), pa.int64())
            place = np.concatenate([np.zeros(0, np.int64), *(np.arange(len(f)) for f in found)])
            digest = np.concatenate([np.zeros(0, np.int64), *found])
            columns = [batch.column(0).take(row), batch.column(1).take(row), pa.array(place, pa.int32()), pa.array(digest)]
            yield pa.RecordBatch.from_arrays(columns, ["id", "hash", "place", "digest"])

    ranked = rows.where(F.col("own.id").isNotNull() & F.col(f"c{text_at}").isNotNull())
    found = ranked.select("own.id", "own.hash", f"c{text_at}").mapInArrow(digests, f"id {kind}, hash long, place int, digest long")
    where = F.struct("id", "hash", "place")
    first = found.groupBy("digest").agg(F.min(where).alias("first"), F.max(where).alias("last")).where("first <> last")
    again = found.join(first.select("digest", "first"), "digest").where(where != F.col("first"))
    repeats = again.groupBy(F.struct("id", "hash").alias("own")).agg(F.collect_set("place").alias("repeats"))

    def cutting(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, removed = batch.column(text_at).to_pylist(), []
            for i, places in enumerate(batch.column("repeats").to_pylist()):
                spans = repeated_spans(texts[i], places, min_words) if places else []
                if spans:
                    edges = [0, *(x for span in spans for x in span), len(texts[i])]
                    texts[i] = "".join(texts[i][a:b] for a, b in zip(edges[::2], edges[1::2]))
                removed.append([{"start": a, "end": b} for a, b in spans])
            arrays = batch.columns[: len(columns)]
            arrays[text_at] = pa.array(texts, batch.column(text_at).type)
            spans_type = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
            yield pa.RecordBatch.from_arrays([*arrays, pa.array(removed, spans_type)], [*columns, "removed"])

    return rows.join(repeats, "own", "left").drop("own").mapInArrow(cutting, original.schema.add("removed", SPANS))


def documents_without_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with repeated passages cut, and the spans that were cut."""
    return drop_repeated_passages(spark.read.parquet(f"{tables}/documents.parquet"))
