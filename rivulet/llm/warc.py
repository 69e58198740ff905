"""WARC archives: write pages, and turn one-stream gzip archives into indexed ones."""

from __future__ import annotations

import base64
import gzip
import hashlib
import posixpath
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DATE = "1970-01-01T00:00:00Z"
READ_BYTES = 1 << 20
RECORD_SCHEMA = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def _open(path: str, write: bool = False) -> BinaryIO:
    """A file by path or URI, in any store that pyarrow can reach."""
    store, inner = fs.FileSystem.from_uri(path)
    if not write:
        return store.open_input_file(inner)
    store.create_dir(posixpath.dirname(inner), recursive=True)
    return store.open_output_stream(inner, compression=None)


def record_bytes(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str = DATE) -> bytes:
    """One WARC record; with ``refers_to`` a revisit, which names its payload but does not hold it.

    The record of a page without an id gets a random one.
    """
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:{f'uuid:{uuid.uuid4()}' if page_id is None else f'page:{page_id}'}>",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if url is not None:
        lines.insert(3, f"WARC-Target-URI: {quote(url, safe=':/?#[]@!$&()*+,;=%~')}")
    if refers_to is not None:
        lines += [
            f"WARC-Refers-To: <urn:page:{refers_to}>",
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        ]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_head(head: bytes) -> dict[str, str]:
    """Header fields of a WARC record or HTTP message by lower-case name."""
    lines = head.decode("utf-8").split("\r\n")[1:]
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines if line)}


def inflate(file: BinaryIO) -> Iterator[bytes]:
    """The content of a gzip file of one or more members, a piece at a time."""
    member, begun, more, rest = zlib.decompressobj(31), False, False, b""
    while more or rest or (rest := file.read(READ_BYTES)):
        piece = member.decompress(rest, READ_BYTES)
        begun, more, rest = True, len(piece) == READ_BYTES, member.unconsumed_tail
        if member.eof:
            member, begun, more, rest = zlib.decompressobj(31), False, False, member.unused_data
        if piece:
            yield piece
    if begun:
        raise EOFError("the archive ends inside a gzip member")


def split_records(stream: Iterator[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """(header fields, whole record) of each record in an inflated archive. Holds one record at a time."""
    held = bytearray()

    def fill(size: int) -> bool:
        while len(held) < size:
            piece = next(stream, None)
            if piece is None:
                return False
            held.extend(piece)
        return True

    while fill(1):
        seen = 0
        while (end := held.find(b"\r\n\r\n", max(0, seen - 3))) < 0:
            seen = len(held)
            if not fill(seen + 1):
                raise EOFError("the archive ends inside a record's header")
        fields = parse_head(bytes(held[:end]))
        size = end + 4 + int(fields["content-length"]) + 4
        if not fill(size):
            raise EOFError("the archive ends inside a record")
        yield fields, bytes(held[:size])
        del held[:size]


def mark_revisits(pages: DataFrame) -> DataFrame:
    """page_id, url, html, sha1 and refers_to: the page whose equal payload stands for this one's.

    Of pages with equal html (null counts as empty) that with the largest
    page_id keeps its payload, and has no refers_to. Pages without an id keep theirs
    only if no page with one has the same payload.
    """
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    pages = pages.withColumn("sha1", F.sha1("html"))
    repeated = pages.groupBy("sha1").agg(F.max("page_id").alias("kept"), F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    refers_to = F.when(~F.col("kept").eqNullSafe(F.col("page_id")), F.col("kept"))
    return pages.join(repeated.drop("n"), "sha1", "left").select("page_id", "url", "html", "sha1", refers_to.alias("refers_to"))


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write pages from ``mark_revisits`` as WARC files, each one gzip stream, below ``folder``.

    A row per file: path and n_records. A repeated task writes a new file; only
    the files in the result belong to it.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, count, file = f"{folder}/{uuid.uuid4().hex}.warc.gz", 0, None
        press = zlib.compressobj(6, zlib.DEFLATED, 31)
        for batch in batches:
            for page_id, url, text, sha1, refers_to in zip(*(batch.column(i) for i in range(5)), strict=True):
                file = file or _open(path, write=True)
                digest = base64.b32encode(bytes.fromhex(sha1.as_py())).decode()
                record = record_bytes(page_id.as_py(), url.as_py(), text.as_py().encode(), digest, refers_to.as_py())
                file.write(press.compress(record))
                count += 1
        if file:
            file.write(press.flush())
            file.close()
            yield pa.RecordBatch.from_pydict({"path": [path], "n_records": pa.array([count], pa.int64())})

    return pages.mapInArrow(run, "path string, n_records long")


def normalise_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Rewrite gzip archives with a member per record, and write an index beside each.

    ``archives`` has a path per row. Each file is inflated once, as a stream. An
    index file has a line per record: offset, length, type and record id. A row
    per new file: path, index_path, n_records.
    """

    def one(source: str) -> tuple[str, str, int]:
        path, offset, count = f"{folder}/{uuid.uuid4().hex}.warc.gz", 0, 0
        with _open(source) as file, _open(path, write=True) as out, _open(f"{path}.idx", write=True) as index:
            for fields, record in split_records(inflate(file)):
                member = gzip.compress(record, 6, mtime=0)
                out.write(member)
                index.write(f"{offset} {len(member)} {fields['warc-type']} {fields['warc-record-id']}\n".encode())
                offset += len(member)
                count += 1
        return path, f"{path}.idx", count

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for source in batch.column(0).to_pylist():
                path, index, count = one(source)
                yield pa.RecordBatch.from_pydict({"path": [path], "index_path": [index], "n_records": pa.array([count], pa.int64())})

    return archives.select("path").mapInArrow(run, "path string, index_path string, n_records long")


def read_archives(archives: DataFrame) -> DataFrame:
    """Every record of indexed archives (path, index_path), each read through its index entry.

    Returns page_id, payload_bytes, payload_digest, record_type and refers_to. A
    response's size and digest are taken from its payload, a revisit's from its
    headers. A page written without an id has none here.
    """

    def one(path: str, index_path: str) -> Iterator[tuple]:
        with _open(path) as file, _open(index_path) as index:
            for line in index.read().decode().splitlines():
                offset, length = map(int, line.split(" ", 2)[:2])
                file.seek(offset)
                head, _, block = gzip.decompress(file.read(length)).partition(b"\r\n\r\n")
                fields = parse_head(head)
                http, _, payload = block[:-4].partition(b"\r\n\r\n") if fields["warc-type"] == "response" else (block[:-8], b"", b"")
                refers_to = fields.get("warc-refers-to")
                size, digest = int(parse_head(http)["content-length"]), fields["warc-payload-digest"].removeprefix("sha1:")
                if refers_to is None:
                    size, digest = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
                number = lambda uri: int(uri.removeprefix("<urn:page:").removesuffix(">")) if uri.startswith("<urn:page:") else None
                yield number(fields["warc-record-id"]), size, digest, fields["warc-type"], refers_to and number(refers_to)

    names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, index_path in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                columns = zip(*one(path, index_path), strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    return archives.select("path", "index_path").mapInArrow(run, RECORD_SCHEMA)
