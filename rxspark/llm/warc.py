"""Writing web pages to WARC archives and reading archives back.

An archive is a series of gzip members, one per record, so it can be read from
any record on. Pages with equal content are stored once: the others become revisit
records that name the one that holds it.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxspark.sources.store import materialize

_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_CHUNK = 1 << 20
RECORDS = ("page_id bigint, url string, record_type string, refers_to bigint, payload binary, "
           "payload_bytes bigint, payload_digest string, intact boolean")


def _digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _name(page: int | None) -> str:
    return f"<urn:page:{'' if page is None else page}>"


def _page(name: str | None) -> int | None:
    """The page that a record is named after; null for records without one or from elsewhere."""
    number = (name or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number.removeprefix("-").isdecimal() else None


def record(page: int | None, url: str | None, payload: bytes, refers_to: int | None, written: str) -> bytes:
    """One WARC record as a gzip member: a response with its payload, or a revisit without it."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if refers_to is not None else http + payload
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": _name(page),
        "WARC-Date": written, "WARC-Target-URI": None if url is None else quote(url, safe="%/:=&?~#+!$,;'@()*[]"),
        "WARC-Payload-Digest": _digest(payload), "WARC-Block-Digest": _digest(block),
        "WARC-Profile": None if refers_to is None else _PROFILE,
        "WARC-Refers-To": None if refers_to is None else _name(refers_to),
        "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block)),
    }
    lines = "".join(f"{k}: {v}\r\n" for k, v in headers.items() if v is not None)
    press = zlib.compressobj(6, zlib.DEFLATED, 31)
    return press.compress(b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n") + press.flush()


def write_archives(pages: DataFrame, folder: str, shared_from: int = 1000, archive_bytes: int = 1 << 30,
                   id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Write a record per row of `pages` to new archives in `folder`; return their paths as `archive`.

    Of the pages whose payload (the html in UTF-8; null: empty) is equal and has at
    least `shared_from` bytes, the one with the largest id is a response and the
    others revisit it; smaller payloads are always responses. Rows that repeat an id
    and its payload all stay responses. A null url leaves its header out.

    `folder` is a URI that all executors reach (a mounted folder, HDFS or an object
    store). A retried task writes under another name and only finished archives are
    returned. An archive is closed once it exceeds `archive_bytes`.
    """
    rows = pages.select(F.col(id_col).cast("bigint").alias("page_id"), F.col(url_col).cast("string").alias("url"),
                        F.coalesce(F.encode(F.col(html_col), "UTF-8"), F.lit(b"")).alias("payload")).withColumn(
        "digest", F.when(F.octet_length("payload") >= shared_from, F.sha1("payload")))
    shared = rows.where("digest is not null").groupBy("digest").agg(
        F.max("page_id").alias("holder"), F.count("*").alias("n")).where("n > 1").select("digest", "holder")
    planned = rows.join(shared, "digest", "left").select(
        "page_id", "url", "payload", F.when(F.col("page_id").isNull() | (F.col("holder") != F.col("page_id")), F.col("holder")).alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = FileSystem.from_uri(folder)
        files.create_dir(base, recursive=True)
        written = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
        out, name, names = None, "", []
        for batch in batches:
            for row in zip(*batch.columns):
                if out is None:
                    name = f"pages-{uuid.uuid4().hex}.warc.gz"
                    out = files.open_output_stream(f"{base}/{name}", compression=None)
                out.write(record(*(v.as_py() for v in row), written))
                if out.tell() > archive_bytes:
                    out.close()
                    names.append(name)
                    out = None
        if out is not None:
            out.close()
            names.append(name)
        yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{n}" for n in names], pa.string())], ["archive"])

    return materialize(planned.mapInArrow(write, "archive string"))


def members(stream) -> Iterator[bytes]:
    """The decompressed records of an archive, read chunk by chunk."""
    left = b""
    while left or (left := stream.read(_CHUNK)):
        unpack, parts = zlib.decompressobj(31), []
        while not unpack.eof:
            parts.append(unpack.decompress(left))
            left = unpack.unused_data
            if not unpack.eof and not (left := stream.read(_CHUNK)):
                raise ValueError("the archive ends within a record")
        yield b"".join(parts)


def parse(data: bytes) -> tuple | None:
    """A record as a row of `RECORDS`, or null for one that is neither a response nor a revisit.

    Lengths that do not fit are an error, wrong digests make a record not intact; digests may be missing.
    """
    head, _, rest = data.partition(b"\r\n\r\n")
    version, *lines = head.decode("utf-8", "replace").split("\r\n")
    headers = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
    size = int(headers["content-length"])
    if not version.startswith("WARC/") or rest[size:] != b"\r\n\r\n":
        raise ValueError("a record is not framed as its length says")
    kind = headers["warc-type"]
    if kind not in ("response", "revisit"):
        return None
    block = rest[:size]
    http, _, payload = block.partition(b"\r\n\r\n")
    lengths = [int(x.split(b":")[1]) for x in http.split(b"\r\n") if x.lower().startswith(b"content-length:")]
    told = lengths[0] if lengths else None if kind == "revisit" else len(payload)
    digest = headers.get("warc-payload-digest")
    if not digest and kind == "response":
        digest = _digest(payload)
    intact = headers.get("warc-block-digest", _digest(block)) == _digest(block) and (
        kind == "revisit" or (len(payload) == told and digest == _digest(payload)))
    return (_page(headers["warc-record-id"]), headers.get("warc-target-uri"), kind, _page(headers.get("warc-refers-to")),
            None if kind == "revisit" else payload, told,
            base64.b32decode(digest[5:]).hex() if digest and digest.startswith("sha1:") else None, intact)


def read_archives(spark: SparkSession, archives: DataFrame, batch_bytes: int = 16 << 20) -> DataFrame:
    """One row per record of the archives named in the column `archive`: see `RECORDS`.

    Each archive is read from front to back, in a task of its own. Records other than responses and
    revisits (descriptions of the archive, requests) are passed over. Payload length and digest are
    those of the full payload, also for revisits, which carry none (null). `intact` says
    whether the block and payload match their digests.
    """
    schema = spark.createDataFrame([], RECORDS).schema
    names = schema.names
    kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary(), pa.int64(), pa.string(), pa.bool_()]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column(0).to_pylist():
                files, path = FileSystem.from_uri(archive)
                rows, size = [], 0
                with files.open_input_stream(path, compression=None) as stream:
                    for data in members(stream):
                        row = parse(data)
                        if row is None:
                            continue
                        rows.append(row)
                        size += len(data)
                        if size > batch_bytes:
                            yield _batch(rows, names, kinds)
                            rows, size = [], 0
                if rows:
                    yield _batch(rows, names, kinds)

    return archives.select("archive").repartition(max(1, archives.count())).mapInArrow(read, schema)


def _batch(rows: list[tuple], names: list[str], kinds: list[pa.DataType]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
