"""WARC archives: one gzip member per record, written and read by Spark tasks.

Pages with equal payloads are stored once, as a ``response``; the others become ``revisit``
records that name it.  Archives are files of bounded size in a shared folder.  A task that is
run again writes new files, and only the files that successful tasks report are read, so a
lost executor leaves no doubled records.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import BinaryIO
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groovekit.config import new_run_dir
from groovekit.llm.components import stored

ARCHIVE_BYTES = 64 << 20
READ_BYTES = 1 << 20
SAME_PAYLOAD = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"
FIELDS = "id string, url string, record_type string, refers_to string, payload_digest string, payload_bytes long, payload binary"


def sha1(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def page_urn(id: str) -> str:
    """The name of a page in a header, where line breaks and brackets in its id would do harm."""
    return f"<urn:page:{quote(id, safe='')}>"


def record(id: str, url: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One record.  A revisit keeps the HTTP headers, with the payload's length, and no payload."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if refers_to else http + payload
    headers = [("WARC-Type", "revisit" if refers_to else "response"), ("WARC-Record-ID", page_urn(id)), ("WARC-Date", date)]
    if url is not None:  # control characters and spaces would break the header
        headers.append(("WARC-Target-URI", re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url)))
    if refers_to:
        headers += [("WARC-Refers-To", page_urn(refers_to)), ("WARC-Profile", SAME_PAYLOAD)]
    headers += [("WARC-Payload-Digest", f"sha1:{sha1(payload)}"), ("WARC-Block-Digest", f"sha1:{sha1(block)}")]
    headers += [("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(block)))]
    head = "WARC/1.0\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers) + "\r\n"
    return head.encode("utf-8", "replace") + block + b"\r\n\r\n"


def gzip_members(source: BinaryIO) -> Iterator[bytes]:
    """The content of each gzip member in turn, read piece by piece."""
    data = source.read(READ_BYTES)
    while data:
        unzip, parts = zlib.decompressobj(wbits=31), []
        while not unzip.eof:
            if not data:
                raise ValueError("the archive ends inside a record")
            parts.append(unzip.decompress(data))
            data = unzip.unused_data if unzip.eof else source.read(READ_BYTES)
        yield b"".join(parts)
        data = data or source.read(READ_BYTES)


def header_fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8").split("\r\n")[1:]
    return {k.lower(): v for k, _, v in (line.partition(": ") for line in lines)}


def read_record(member: bytes) -> dict:
    """The fields of a record, framed by its content length; raises where a digest does not fit."""
    head, _, rest = member.partition(b"\r\n\r\n")
    fields = header_fields(head)
    length = int(fields["content-length"])
    block, end = rest[:length], rest[length:]
    if not head.startswith(b"WARC/1.") or end != b"\r\n\r\n":
        raise ValueError(f"a record of {len(rest)} bytes does not have the {length} it states")
    http, _, payload = block.partition(b"\r\n\r\n")
    kind, digest = fields["warc-type"], fields["warc-payload-digest"].removeprefix("sha1:")
    if "sha1:" + sha1(block) != fields["warc-block-digest"] or kind == "response" and sha1(payload) != digest:
        raise ValueError(f"the digest of {fields['warc-record-id']} does not fit its content")
    name = lambda x: x and unquote(x.removeprefix("<urn:page:").removesuffix(">"))
    return {
        "id": name(fields["warc-record-id"]), "url": fields.get("warc-target-uri"), "record_type": kind,
        "refers_to": name(fields.get("warc-refers-to")), "payload_digest": digest,
        "payload_bytes": int(header_fields(http)["content-length"]), "payload": payload if kind == "response" else None,
    }


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", body_col: str = "html") -> DataFrame:
    """Writes a record per row to archives in ``folder`` and returns their paths (``path``).

    Of the rows with equal bodies the one with the smallest id is the response.  A null body is an
    empty one.  Null ids come after all others; rows that repeat the smallest id, or have none
    where all are null, are responses too.  Other columns are not stored.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url"), F.coalesce(F.col(body_col).cast("string"), F.lit("")).alias("body"))
    rows = rows.withColumn("digest", F.unhex(F.sha1("body")))
    first = rows.groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    refers_to = F.when(~F.col("id").eqNullSafe(F.col("first")), F.col("first")).cast("string")
    rows = rows.join(first, "digest", "left").select(F.coalesce(F.col("id").cast("string"), F.lit("")), "url", "body", refers_to)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        out, paths = None, []
        for batch in batches:
            for id, url, body, refers_to in zip(*batch.columns):
                if out is None:
                    paths.append(f"{uuid.uuid4().hex}.warc.gz")
                    out = store.open_output_stream(f"{root}/{paths[-1]}", compression=None)
                zip_ = zlib.compressobj(wbits=31)
                data = record(id.as_py(), url.as_py(), body.as_py().encode("utf-8", "replace"), refers_to.as_py(), date)
                out.write(zip_.compress(data) + zip_.flush())
                if out.tell() >= ARCHIVE_BYTES:
                    out.close()
                    out = None
        if out is not None:
            out.close()
        yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{p}" for p in paths], pa.string())], ["path"])

    return stored(rows.mapInArrow(run, "path string"))


def read_archives(paths: DataFrame) -> DataFrame:
    """The records of the archives named in ``path``, with verified digests.

    Columns: id, url, record_type, refers_to, payload_digest (base32 SHA-1), payload_bytes, payload
    (null for a revisit).  An archive is read front to back by one task and never held whole.
    """
    names = [x.split()[0] for x in FIELDS.split(", ")]
    types = [pa.binary() if n == "payload" else pa.int64() if n == "payload_bytes" else pa.string() for n in names]

    def batch(rows: list[dict]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r[n] for r in rows], t) for n, t in zip(names, types)], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p.as_py() for b in batches for p in b.column(0)):
            store, at = fs.FileSystem.from_uri(path)
            rows, held = [], 0
            with store.open_input_stream(at, compression=None) as source:
                for member in gzip_members(source):
                    rows.append(read_record(member))
                    held += len(member)
                    if held > 8 << 20 or len(rows) == 1000:
                        yield batch(rows)
                        rows, held = [], 0
            yield batch(rows)

    return paths.select("path").mapInArrow(run, FIELDS)


def page_archive_records(spark: SparkSession, tables: str) -> DataFrame:
    """Archives all pages and lists the records read back: page_id, payload_bytes, payload_digest,
    record_type, refers_to."""
    paths = write_archives(spark.read.parquet(f"{tables}/pages.parquet"), new_run_dir(spark, "warc"))
    ids = [F.col(c).try_cast("long").alias(n) for c, n in (("id", "page_id"), ("refers_to", "refers_to"))]
    return read_archives(paths).select(ids[0], "payload_bytes", "payload_digest", "record_type", ids[1])
