"""Web archives: pages to WARC records, one gzip member each, and back.

Writing goes through Spark's own writer, so the archives can lie in any store
that Spark reaches.  That writer ends every row with a separator; the zero byte
that ends the gzip trailer of a member serves as one, so a file is exactly the
sequence of its members.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orrery.llm.common import in_slices, table
from orrery.session import work_dir

HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
EMPTY_MEMBER = bytes.fromhex("1f8b08000000000000ff03000000000000000000")
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

READ_SCHEMA = ("page_id long, url string, payload binary, payload_bytes long, "
               "payload_digest string, record_type string, refers_to long")


def _record(page_id, url, payload: bytes, refers_to, date: str) -> bytes:
    """One WARC record; ``refers_to`` names the record that holds the same payload."""
    revisit = refers_to is not None
    block = HTTP_HEAD if revisit else HTTP_HEAD + payload
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}",
            f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
            f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{digest}",
            f"X-Payload-Length: {len(payload)}",
            "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    if url is not None:
        head.append("WARC-Target-URI: " + re.sub(
            r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url))
    if revisit:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {REVISIT_PROFILE}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _member(record: bytes, level: int) -> bytes:
    """A gzip member that ends in a zero byte.

    The last byte of a member is the top byte of its length, so it is zero below
    16 MiB; behind longer records an empty member supplies it.
    """
    packer = zlib.compressobj(level, zlib.DEFLATED, 31)
    member = packer.compress(record) + packer.flush()
    return member if member[-1] == 0 else member + EMPTY_MEMBER


def write_warc(pages: DataFrame, path: str, min_revisit_bytes: int = 0,
               date: str = "2026-01-01T00:00:00Z", level: int = 4) -> None:
    """Write one record per row of ``pages`` (page_id, url, html) as gzipped WARC files.

    A null html is an empty payload.  Of equal payloads of at least
    ``min_revisit_bytes`` bytes the one with the largest page_id is stored as a
    response; the others become revisit records without a body that refer to it.
    Rows that repeat that page_id are responses too.  Control characters and
    blanks of a url are percent-encoded.
    """
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url",
                        F.coalesce("html", F.lit("")).cast("binary").alias("payload")
                        ).withColumn("digest", F.sha1("payload"))
    owners = rows.groupBy("digest").agg(F.max("page_id").alias("owner"))
    refers = (F.length("payload") >= min_revisit_bytes) & ~F.col("page_id").eqNullSafe(F.col("owner"))
    planned = rows.join(owners, "digest").select(
        "page_id", "url", "payload", F.when(refers, F.col("owner")).alias("refers_to"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            members = [_member(_record(r["page_id"], r["url"], r["payload"], r["refers_to"], date),
                               level)[:-1] for r in batch.to_pylist()]
            yield pa.record_batch([pa.array(members, pa.binary())], names=["member"])

    (planned.mapInArrow(pack, "member binary").select(F.col("member").cast("string"))
     .write.option("lineSep", "\x00").text(path))


def members(data: bytes, chunk: int = 1 << 16) -> Iterator[bytes]:
    """The gzip members of an archive, one after the other, each decompressed step by step."""
    view, start = memoryview(data), 0
    while start < len(view):
        reader, parts = zlib.decompressobj(31), []
        while not reader.eof:
            if start >= len(view):
                raise ValueError("the archive ends inside a record")
            piece = view[start:start + chunk]
            parts.append(reader.decompress(piece))
            start += len(piece) - len(reader.unused_data)
        if record := b"".join(parts):
            yield record


def parse_record(record: bytes) -> dict:
    """The fields of one record; its length and payload digest must be right."""
    head, _, rest = record.partition(b"\r\n\r\n")
    lines = head.decode().split("\r\n")
    if not lines[0].startswith("WARC/"):
        raise ValueError("not a WARC record")
    fields = dict(line.split(": ", 1) for line in lines[1:])
    length = int(fields["Content-Length"])
    if rest[length:] != b"\r\n\r\n":
        raise ValueError(f"record {fields['WARC-Record-ID']} is not {length} bytes long")
    revisit = fields["WARC-Type"] == "revisit"
    payload = None if revisit else rest[:length].partition(b"\r\n\r\n")[2]
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if not revisit and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError(f"the payload of {fields['WARC-Record-ID']} does not match its digest")
    number = lambda name: int(n[0]) if (n := re.search(r"-?\d+", fields.get(name, ""))) else None
    return {"page_id": number("WARC-Record-ID"), "url": fields.get("WARC-Target-URI"),
            "payload": payload, "payload_bytes": int(fields["X-Payload-Length"]),
            "payload_digest": digest, "record_type": fields["WARC-Type"],
            "refers_to": number("WARC-Refers-To")}


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the archives under ``path``: one row per record, payload null for revisits.

    A cut-off member, a wrong length or a wrong digest raises an error.
    """
    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload", pa.binary()),
                            ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                            ("record_type", pa.string()), ("refers_to", pa.int64())])
        for batch in batches:
            for content in batch.column(0):
                rows, held = [], 0
                for record in members(content.as_py()):
                    rows.append(parse_record(record))
                    held += len(record)
                    if held > 8 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(unpack, READ_SCHEMA)


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the whole ``pages`` table and list the records read back from the archives."""
    path = work_dir(spark, "warc")
    write_warc(table(spark, folder, "pages"), path)
    return read_warc(spark, path).drop("payload")
