"""Web archives: write pages as WARC records and read the archives back in order.

Each record is one gzip member, so a reader can start at any of them. A page whose payload equals
another's is kept as a short ``revisit`` record that points at the full one. The reader
decompresses piece by piece, takes each record's length from its header and checks the payload's
SHA-1 digest.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mobilake.llm.common import written
from mobilake.llm.files import create, open_stream
from mobilake.session import run_folder

REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
FILE_BYTES = 1 << 30
READ_BYTES = 1 << 16
RECORD = "record_id string, uri string, record_type string, refers_to string, payload_digest string, payload_bytes long, payload binary"


def record(record_id: str, uri: str, date: str, payload: bytes, refers_to: str | None) -> bytes:
    """One compressed record; with ``refers_to`` a revisit that leaves the payload out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(uri, safe="!#$%&'()*+,/:;=?@[]~"),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if refers_to is not None:
        fields |= {"WARC-Profile": REVISIT, "WARC-Refers-To": f"<{refers_to}>"}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    pack = zlib.compressobj(5, zlib.DEFLATED, 31)
    return pack.compress(head.encode() + block + b"\r\n\r\n") + pack.flush()


class _Member:
    """Reads one gzip member from a stream of compressed bytes, no more than asked for."""

    def __init__(self, stream, rest: bytes):
        self.stream, self.raw, self.unpack, self.ready = stream, rest, zlib.decompressobj(31), b""

    def more(self) -> bytes:
        if self.ready:
            out, self.ready = self.ready, b""
            return out
        while not self.unpack.eof:
            self.raw = self.raw or self.stream.read(READ_BYTES)
            if not self.raw:
                raise ValueError("the archive ends inside a record")
            out = self.unpack.decompress(self.raw, READ_BYTES)
            self.raw = self.unpack.unconsumed_tail
            if out:
                return out
        return b""

    def fields(self) -> dict[str, str]:
        """A header up to its empty line, by lower-case name; the first line under an empty name."""
        got = b""
        while b"\r\n\r\n" not in got:
            part = self.more()
            if not part:
                raise ValueError("a record ends inside its header")
            got += part
        head, _, self.ready = got.partition(b"\r\n\r\n")
        first, *lines = head.decode().split("\r\n")
        return {"": first} | {k.lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}

    def content(self, length: int) -> Iterator[bytes]:
        while length:
            part = self.more()
            if not part:
                raise ValueError("a record is shorter than its Content-Length")
            if len(part) > length:
                self.ready, part = part[length:], part[:length]
            length -= len(part)
            yield part

    def end(self) -> bytes:
        """Check the two line ends after the block; what follows the member in the stream."""
        tail = b""
        while part := self.more():
            tail += part
        if tail != b"\r\n\r\n":
            raise ValueError("a record is longer than its Content-Length")
        return self.unpack.unused_data


def records(stream) -> Iterator[tuple]:
    """The records of one archive in order, as the columns of ``RECORD``."""
    rest = stream.read(READ_BYTES)
    while rest:
        member = _Member(stream, rest)
        head = member.fields()
        if not head[""].startswith("WARC/"):
            raise ValueError("not a WARC record")
        before = int(head["content-length"])
        http, left = _http(member, before)
        digest, payload = hashlib.sha1(), []
        for part in member.content(left):
            digest.update(part)
            payload.append(part)
        kind, said = head["warc-type"], base64.b32decode(head["warc-payload-digest"].removeprefix("sha1:")).hex()
        if kind == "response" and said != digest.hexdigest():
            raise ValueError(f"{head['warc-record-id']}: the payload doesn't match its digest")
        refers = head.get("warc-refers-to")
        yield (
            head["warc-record-id"].strip("<>"), head["warc-target-uri"], kind, refers and refers.strip("<>"),
            said, int(http["content-length"]), b"".join(payload) if kind == "response" else None,
        )
        rest = member.end() or stream.read(READ_BYTES)


def _http(member: _Member, length: int) -> tuple[dict[str, str], int]:
    """The HTTP header of a block, and how many bytes of the block follow it."""
    got = b""
    for part in member.content(length):
        got += part
        if b"\r\n\r\n" in got:
            break
    head, mark, body = got.partition(b"\r\n\r\n")
    if not mark:
        raise ValueError("a block ends inside its HTTP header")
    member.ready = body + member.ready
    return {k.lower(): v.strip() for k, _, v in (x.partition(":") for x in head.decode().split("\r\n")[1:])}, length - len(head) - 4


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", least_bytes: int = 1000) -> DataFrame:
    """Write one record per row to archives in ``folder``; returns their paths.

    Of rows with equal payloads of at least ``least_bytes`` bytes, the one with the largest id gets
    the full record and the others revisit it. A NULL payload counts as empty, a NULL address as
    an empty one. An empty table gives no archive.
    """
    html = F.encode(F.coalesce(F.col(html_col), F.lit("")), "UTF-8")
    rows = pages.select(F.col(id_col).alias("id"), F.coalesce(F.col(url_col), F.lit("")).alias("url"), html.alias("payload"))
    rows = rows.withColumn("digest", F.when(F.octet_length("payload") >= least_bytes, F.sha1("payload")))
    same = rows.filter("digest is not null").groupBy("digest").agg(F.max("id").alias("full"), F.count("*").alias("n"))
    linked = rows.join(same.filter("n > 1").drop("n"), "digest", "left")
    urn = lambda c: F.concat(F.lit("urn:page:"), F.col(c).cast("string"))
    ready = linked.select(
        F.coalesce(urn("id"), F.lit("urn:page:")).alias("id"), "url", "payload", F.when(F.col("full") != F.col("id"), urn("full")).alias("refers_to")
    )
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        row = next(rows, None)
        while row is not None:
            path, stream = create(folder, ".warc.gz")
            size = 0
            with stream:
                while row is not None and size < FILE_BYTES:
                    page, url, payload, refers_to = row
                    size += stream.write(record(page, url, date, payload, refers_to))
                    row = next(rows, None)
            yield pa.RecordBatch.from_pydict({"path": [path]})

    return written(ready.mapInArrow(write, "path string"), "archives")


def read_archives(paths: DataFrame) -> DataFrame:
    """The records of every archive in ``paths``, one task reading one archive from its start on.

    A damaged record raises an error rather than being left out.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [x.split()[0] for x in RECORD.split(", ")]
        kinds = [pa.string()] * 5 + [pa.int64(), pa.binary()]
        pack = lambda rows: pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names=names)
        for batch in batches:
            for path in batch.column(0).to_pylist():
                with open_stream(path) as stream:
                    rows, size = [], 0
                    for row in records(stream):
                        rows.append(row)
                        size += row[5]
                        if size > READ_BYTES * 64:
                            yield pack(rows)
                            rows, size = [], 0
                    if rows:
                        yield pack(rows)

    return paths.repartition(max(1, min(paths.count(), 10_000))).mapInArrow(read, RECORD)


def archived_pages(pages: DataFrame) -> DataFrame:
    """Archive every page in the shared folder and list what the archives hold, a row per page."""
    paths = write_archives(pages, run_folder(pages.sparkSession, "warc"))
    page = lambda c: F.expr(f"try_cast(replace({c}, 'urn:page:', '') as long)")
    return read_archives(paths).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to")
    )
