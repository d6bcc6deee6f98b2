"""Web archives (WARC 1.1) as tables, and a normaliser for whole-file gzip streams.

An archive compressed as one gzip stream can only be read from its beginning.
The normaliser inflates such a stream once, in bounded steps, rewrites every
record as a gzip member of its own and lists where each member lies, so that a
reader can fetch single records.  Archives are rows of a written table
(``archive``, ``content``), which any storage that Spark reaches can hold; the
content of a row is a complete ``.warc.gz`` file.
"""

from __future__ import annotations

import base64
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mietwerk.llm.staging import staged

_ARCHIVE_BYTES = 16 << 20
_STEP = 1 << 20
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_GZIP = 16 + zlib.MAX_WBITS
_INDEX = "array<struct<offset:long, length:long, record_id:string, record_type:string>>"
_DATE = "2026-01-01T00:00:00Z"


def record(page_id: int, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One WARC record; a revisit has the HTTP header of the full payload and no body."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{page_id}>",
            f"WARC-Date: {_DATE}", f"WARC-Target-URI: {quote(url or 'about:blank', safe=':/?#[]@!$&()*+,;=%~')}",
            f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}"]
    if refers_to is not None:
        head += [f"WARC-Profile: {_PROFILE}", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}", "", ""]
    return "\r\n".join(head).encode() + block + b"\r\n\r\n"


def header(data: bytes | bytearray, begin: int = 0) -> tuple[dict[str, str], int] | None:
    """Fields (lower-case names) and length of the header at ``begin``; None if it isn't all there."""
    end = data.find(b"\r\n\r\n", begin)
    if end < 0:
        return None
    lines = bytes(data[begin:end]).decode("utf-8", "replace").split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}, end + 4 - begin


def records(content: bytes) -> Iterator[bytes]:
    """The records of an archive, whether its gzip data is one stream or many members."""
    held, inflate, at = bytearray(), zlib.decompressobj(_GZIP), 0
    data = b""
    while True:
        if not data:
            data = content[at:at + _STEP]
            at += _STEP
            if not data:
                break
        held += inflate.decompress(data, 4 * _STEP)
        data = inflate.unconsumed_tail
        if inflate.eof:
            data, inflate = inflate.unused_data, zlib.decompressobj(_GZIP)
        begin = 0
        while found := header(held, begin):
            size = found[1] + int(found[0]["content-length"]) + 4
            if len(held) - begin < size:
                break
            yield bytes(held[begin:begin + size])
            begin += size
        del held[:begin]
    if held:
        raise ValueError("the archive ends within a record")


def write_archives(pages: DataFrame, least: int = 1000) -> DataFrame:
    """Archives of ``pages`` (``page_id``, ``url``, ``html``), each one gzip stream.

    Payloads are the html in UTF-8; a null html is an empty payload.  Of pages
    with equal payloads of at least ``least`` bytes, the one with the largest id
    is a response and the others are revisits of it.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha1("payload"))
    # Copies are found on ids and digests alone: the payloads of a page that many share stay spread by page.
    large = rows.where(F.octet_length("payload") >= least).select("page_id", "digest")
    first = large.groupBy("digest").agg(F.max("page_id").alias("first"), F.min("page_id").alias("last")).where("first <> last")
    again = large.join(first, "digest").where("page_id <> first").select(F.col("page_id").alias("again"), F.col("digest").alias("seen"), "first").distinct()
    rows = rows.join(again, (F.col("page_id") == F.col("again")) & (F.col("digest") == F.col("seen")), "left").select(
        "page_id", "url", "payload", "digest", F.col("first").alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, n = TaskContext.get().partitionId(), 0
        squeeze, out, size = zlib.compressobj(3, wbits=_GZIP), [], 0
        for b in batches:
            for page in zip(*(c.to_pylist() for c in b.columns), strict=True):
                raw = record(*page)
                out.append(squeeze.compress(raw))
                size += len(raw)
                if size >= _ARCHIVE_BYTES:
                    yield _archive(part, n, b"".join(out) + squeeze.flush())
                    squeeze, out, size, n = zlib.compressobj(3, wbits=_GZIP), [], 0, n + 1
        if size:
            yield _archive(part, n, b"".join(out) + squeeze.flush())

    return rows.mapInArrow(write, "archive string, content binary")


def _archive(part: int, n: int, content: bytes) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([f"part-{part:06d}-{n:06d}.warc.gz"]), pa.array([content], pa.binary())], ["archive", "content"])


def normalise(archives: DataFrame) -> DataFrame:
    """Each archive with every record as a gzip member of its own, and its ``index``.

    An index entry has the ``offset`` and ``length`` of a member, the record's id
    and its type.  A truncated archive stops the job with an error.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for name, content in zip(b.column(0), b.column(1), strict=True):
                out, index, at = [], [], 0
                for raw in records(content.as_py() or b""):
                    squeeze = zlib.compressobj(3, wbits=_GZIP)
                    member = squeeze.compress(raw) + squeeze.flush()
                    fields = header(raw)[0]
                    index.append({"offset": at, "length": len(member), "record_id": fields["warc-record-id"], "record_type": fields["warc-type"]})
                    out.append(member)
                    at += len(member)
                kind = pa.list_(pa.struct([("offset", pa.int64()), ("length", pa.int64()), ("record_id", pa.string()), ("record_type", pa.string())]))
                yield pa.RecordBatch.from_arrays([pa.array([name.as_py()]), pa.array([b"".join(out)], pa.binary()), pa.array([index], kind)],
                                                 ["archive", "content", "index"])

    return archives.select("archive", "content").mapInArrow(run, f"archive string, content binary, index {_INDEX}")


def read_records(archives: DataFrame) -> DataFrame:
    """One row for each record of normalised archives, fetched member by member through the index."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for content, index in zip(b.column(0), b.column(1), strict=True):
                data, rows = memoryview(content.as_buffer()), []
                for entry in index.as_py():
                    raw = zlib.decompress(data[entry["offset"]:entry["offset"] + entry["length"]], _GZIP)
                    fields, at = header(raw)
                    http, body = header(raw, at)
                    other = fields.get("warc-refers-to")
                    rows.append((int(entry["record_id"][10:-1]), int(http["content-length"]),
                                 base64.b32decode(fields["warc-payload-digest"][5:]).hex(), entry["record_type"], other and int(other[10:-1]),
                                 raw[at + body:-4] if other is None else None))
                for i in range(0, len(rows), 500):
                    cols = list(zip(*rows[i:i + 500], strict=True))
                    kinds = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary())
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(cols, kinds, strict=True)],
                                                     ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"])

    return archives.select("content", "index").mapInArrow(
        run, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary")


def archive_pages(pages: DataFrame) -> DataFrame:
    """The records of ``pages`` after they were written, normalised and read back.

    Both tables of archives stay in the shared work folder.
    """
    return read_records(staged(normalise(staged(write_archives(pages), "archives")), "normalised_archives"))
