"""Byte-level BPE encoding and decoding with a given vocabulary.

The vocabulary file is one of the ``tokenizers`` library.  A text is cut where its split
pattern always cuts (before a space that starts a word, and around other white space), and
each distinct piece is encoded once per worker, since most words recur.  Token ids are kept
as little-endian unsigned 32-bit integers in one binary value per text, the form that
training loaders map into memory.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType
from tokenizers import Tokenizer

VOCABULARY = "byte_bpe_50k.json"
# White space as the split pattern knows it: unlike Python's, without the separators 0x1c-0x1f.
# A plain word before a full stop or comma is a piece of its own, so it is cached once.
PIECE = re.compile(r" ?[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f]+(?=[.,])| ?[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+(?![\S\x1c-\x1f])|[^\S\x1c-\x1f]+")
CACHED_PIECES = 500_000


def read_vocabulary(folder: str | None = None) -> str:
    """The vocabulary file's content; the folder defaults to the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as f:
        return f.read()


def byte_of_character() -> dict[str, int]:
    """Byte-level vocabularies write each byte as one printable character: itself where it is
    printable in Latin-1, else the next free character from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


class Codec:
    """Encodes texts and decodes ids; pieces seen before come from a cache of bounded size."""

    def __init__(self, vocabulary: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        byte = byte_of_character()
        self.token_bytes = [b""] * self.tokenizer.get_vocab_size()
        special = {t.content for t in self.tokenizer.get_added_tokens_decoder().values()}
        for token, i in self.tokenizer.get_vocab().items():
            self.token_bytes[i] = token.encode() if token in special else bytes(byte[c] for c in token)
        self.cache: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        out = []
        for text in texts:
            pieces = PIECE.findall(text)
            new = list({p for p in pieces if p not in self.cache})
            if new:
                ids = self.tokenizer.encode_batch_fast(new, add_special_tokens=False)
                self.cache.update((p, np.array(e.ids, "<u4").tobytes()) for p, e in zip(new, ids))
            out.append(b"".join(map(self.cache.__getitem__, pieces)))
            if len(self.cache) > CACHED_PIECES:
                self.cache.clear()
        return out

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.token_bytes.__getitem__, np.frombuffer(ids, "<u4").tolist()))

    def starts(self, ids: bytes) -> list[int]:
        """For each token, the index of the character that its first byte belongs to."""
        tokens = [self.token_bytes[i] for i in np.frombuffer(ids, "<u4").tolist()]
        data = np.frombuffer(b"".join(tokens), np.uint8)
        character = np.cumsum((data & 0xC0) != 0x80) - 1
        first = np.cumsum([0, *map(len, tokens)])[:-1]
        return character[first].tolist()


@lru_cache(maxsize=1)
def codec(vocabulary: str) -> Codec:
    return Codec(vocabulary)


def encode(docs: DataFrame, vocabulary: str, text_col: str = "text", offsets: bool = False) -> DataFrame:
    """Adds ``token_ids`` (binary, 4 bytes a token) and ``n_tokens`` to every row.

    ``offsets`` also adds ``token_starts``, the character index at which each token starts; the
    tokens of a character that is split between them share its index.  A null text counts as
    empty and has no tokens.  Columns of these names in the input are replaced.
    """
    added = ["token_ids", "n_tokens", "token_starts"][: 2 + offsets]
    rows = docs.drop(*added)
    names = [*rows.columns, *added]
    at = names.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = codec(vocabulary)
        for batch in batches:
            for k in range(0, batch.num_rows, 1000):
                part = batch.slice(k, 1000)
                ids = bpe.encode([t.as_py() or "" for t in part.column(at)])
                new = [pa.array(ids, pa.binary()), pa.array([len(i) // 4 for i in ids], pa.int64())]
                if offsets:
                    new.append(pa.array([bpe.starts(i) for i in ids], pa.list_(pa.int32())))
                yield pa.RecordBatch.from_arrays([*part.columns, *new], names)

    schema = rows.withColumns({"token_ids": F.lit(b""), "n_tokens": F.lit(0).cast("long")}).schema
    if offsets:
        schema = schema.add("token_starts", ArrayType(IntegerType()))
    return rows.mapInArrow(run, schema)


def decode(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """Replaces ``token_ids`` by ``decoded``, the bytes that the ids stand for.

    The bytes of a whole text are valid UTF-8.  Ids cut from the middle of a text may start or
    end inside a character; cast the bytes to a string and apply ``make_valid_utf8`` to read them.
    Null ids give null.
    """
    at = encoded.columns.index("token_ids")
    names = ["decoded" if c == "token_ids" else c for c in encoded.columns]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = codec(vocabulary)
        for batch in batches:
            for k in range(0, batch.num_rows, 1000):
                part = batch.slice(k, 1000)
                data = [None if i is None else bpe.decode(i) for i in part.column(at).to_pylist()]
                columns = part.columns
                columns[at] = pa.array(data, pa.binary())
                yield pa.RecordBatch.from_arrays(columns, names)

    return encoded.mapInArrow(run, encoded.withColumnRenamed("token_ids", "decoded").schema)


def document_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Encodes every document and decodes it again: doc_id, n_tokens, and the SHA-256 of the ids
    and of the decoded bytes, by which two tokenizer versions can be compared."""
    vocabulary = read_vocabulary()
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    encoded = encode(docs, vocabulary).select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), "token_ids")
    return decode(encoded, vocabulary).select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))
