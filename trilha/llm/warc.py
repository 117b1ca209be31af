"""Web archives (WARC): writing pages as gzip-compressed records, and a splittable reader.

Every record is a gzip member of its own, so a reader may begin anywhere: a task gets a byte range,
looks for the gzip magic number, checks a candidate by decoding the start of its WARC header, and
from there reads record after record. It owns the records that start inside its range, and
reads the last one to its end even beyond the range.
"""

from __future__ import annotations

import base64
import datetime
import hashlib
import posixpath
import uuid
import zlib
from collections.abc import Iterable, Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trilha.llm.staging import staged

FILE_BYTES = 256 << 20
SPLIT_BYTES = 32 << 20
MOST_TASKS = 50_000  # beyond it, a task reads several ranges
CHUNK_BYTES = 1 << 20
BATCH_BYTES = 8 << 20
MAGIC = b"\x1f\x8b\x08"
_ID = "urn:record:"
_RECORD = "record_id string, record_type string, target_uri string, refers_to string, payload_bytes long, payload_digest string, payload binary"


def _filesystem(path: str) -> tuple[pafs.FileSystem, str]:
    """The store that holds a path; Hadoop's names for local and S3 paths are understood."""
    if path.startswith("file:"):
        return pafs.LocalFileSystem(), "/" + path[5:].lstrip("/")
    return pafs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1)) if "://" in path else (pafs.LocalFileSystem(), path)


def base32_sha1(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def _record(record_id: str | None, uri: str | None, refers_to: str | None, payload: bytes | None, size: int, digest: str, date: str) -> bytes:
    """One uncompressed record. A revisit keeps the HTTP header and leaves the payload out."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{_ID}{quote(record_id or '', safe='')}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(uri or "about:blank", safe=":/?#[]@!$&'()*+,;=%~"),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if refers_to is None:
        block += payload or b""
    else:
        headers["WARC-Refers-To"] = f"<{_ID}{quote(refers_to, safe='')}>"
        headers["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    headers["Content-Length"] = str(len(block))
    head = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def _writer(folder: str, date: str):
    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _filesystem(folder)
        store.create_dir(root, recursive=True)
        part, number, records, out, path, unfinished = TaskContext.get().partitionId(), 0, 0, None, "", ""

        def close() -> pa.RecordBatch:
            size = out.tell()
            out.close()
            store.move(unfinished, posixpath.join(root, path))  # a repeated task replaces its own files
            return pa.record_batch({"path": [posixpath.join(folder, path)], "bytes": [size], "records": [records]})

        for batch in batches:
            for record_id, uri, refers_to, payload, size, digest in zip(*(column.to_pylist() for column in batch.columns)):
                if out is None:
                    path, records = f"part-{part:05d}-{number:04d}.warc.gz", 0
                    unfinished = posixpath.join(root, f"_{path}.{uuid.uuid4().hex}")
                    out = store.open_output_stream(unfinished)
                pack = zlib.compressobj(6, zlib.DEFLATED, 31)
                record = _record(record_id, uri, refers_to, payload, size, base32_sha1(bytes.fromhex(digest)), date)
                out.write(pack.compress(record) + pack.flush())
                records += 1
                if out.tell() >= FILE_BYTES:
                    yield close()
                    out, number = None, number + 1
        if out is not None:
            yield close()

    return write


def write_warc(
    pages: DataFrame, folder: str, id_column: str = "page_id", url_column: str = "url", content_column: str = "html",
    shortest_revisit: int = 0, date: datetime.datetime | None = None,
) -> DataFrame:
    """Write one record per page under folder and return the files: path, bytes, records.

    Of pages with equal contents of at least shortest_revisit bytes, the one with the smallest id
    becomes a response and the others revisits that refer to it. A null content is an empty one, a
    null url becomes about:blank. The folder must be one that all executors reach.
    """
    content = F.encode(F.coalesce(F.col(content_column), F.lit("")), "UTF-8")
    rows = pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("uri"), content.alias("payload"))
    rows = rows.select("*", F.octet_length("payload").cast("long").alias("size"), F.sha1("payload").alias("digest"))
    digests = staged(rows.where(F.col("size") >= shortest_revisit).select("id", "size", "digest"), "digests")
    firsts = staged(digests.groupBy("digest", "size").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1"), "firsts")
    revisits = digests.join(firsts, ["digest", "size"]).where("id != first").select("id", F.col("first").alias("refers_to")).distinct()
    records = rows.join(revisits, "id", "left").select(
        F.col("id").cast("string").alias("id"), "uri", F.col("refers_to").cast("string").alias("refers_to"),
        F.when(F.col("refers_to").isNull(), F.col("payload")).alias("payload"), "size", "digest",
    )
    when = (date or datetime.datetime.now(datetime.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    return staged(records.mapInArrow(_writer(folder, when), "path string, bytes long, records long"), "archives")


def _starts_record(data: bytes) -> bool:
    try:
        return zlib.decompressobj(31).decompress(data, 16).startswith(b"WARC/")
    except zlib.error:
        return False


def _members(file, start: int, end: int, size: int) -> Iterator[bytes]:
    """The decompressed records of a file that start at start or later and before end."""

    def read(at: int, length: int = CHUNK_BYTES) -> bytes:
        file.seek(at)
        return file.read(min(length, size - at))

    at, exact = start, False
    while at < end:
        if not exact:  # look for the next magic number that begins a record
            data = read(at, CHUNK_BYTES + 512)
            found = data.find(MAGIC)
            while 0 <= found < CHUNK_BYTES and not _starts_record(data[found : found + 512]):
                found = data.find(MAGIC, found + 1)
            if not 0 <= found < CHUNK_BYTES:
                at += CHUNK_BYTES
                continue
            at += found
            if at >= end:
                return
        unpack, record, position = zlib.decompressobj(31), [], at
        try:
            while not unpack.eof and position < size:
                data = read(position)
                record.append(unpack.decompress(data))
                position += len(data)
        except zlib.error:
            pass
        if unpack.eof:
            yield b"".join(record)
            at = position - len(unpack.unused_data)
            exact = unpack.unused_data.startswith(MAGIC) if unpack.unused_data else at < size and read(at, 3) == MAGIC
        else:  # a damaged record: go on behind its magic number
            at, exact = at + 1, False


def parse_record(record: bytes) -> dict | None:
    """The fields of a response or revisit record; None for other types and for records without a
    header's end or a valid length. Header names count in any case."""
    head, found, rest = record.partition(b"\r\n\r\n")
    lines = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    fields = {name.strip().lower(): value.strip() for name, _, value in lines}
    kind, length = fields.get("warc-type"), fields.get("content-length", "")
    if not found or kind not in ("response", "revisit") or not (length.isascii() and length.isdigit()):
        return None
    http, _, payload = rest[: int(length)].partition(b"\r\n\r\n")
    size, digest = len(payload), base32_sha1(hashlib.sha1(payload).digest())
    if kind == "revisit":
        lengths = [line.split(b":")[1] for line in http.split(b"\r\n") if line.lower().startswith(b"content-length:")]
        size, digest, payload = int(lengths[0]) if lengths and lengths[0].strip().isdigit() else None, fields.get("warc-payload-digest", "").removeprefix("sha1:"), None

    def named(field: str) -> str | None:
        return unquote(fields.get(field.lower(), "").strip("<>").removeprefix(_ID)) or None

    return {
        "record_id": named("WARC-Record-ID"), "record_type": kind, "target_uri": fields.get("warc-target-uri"),
        "refers_to": named("WARC-Refers-To"), "payload_bytes": size, "payload_digest": digest, "payload": payload,
    }


def _read_ranges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([(n, {"long": pa.int64(), "binary": pa.binary()}.get(t, pa.string())) for n, t in (f.split() for f in _RECORD.split(", "))])
    for batch in batches:
        for path, size, start, end in zip(*(column.to_pylist() for column in batch.columns)):
            store, name = _filesystem(path)
            rows, held = [], 0
            with store.open_input_file(name) as file:
                for record in _members(file, start, end, size):
                    if row := parse_record(record):
                        rows.append(row)
                        held += len(record)
                    if held >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema)


def read_warc(files: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """The response and revisit records of archives given as (path, bytes), by tasks of split_bytes each.

    Columns: record_id, record_type, target_uri, refers_to, payload_bytes, payload_digest (base32
    SHA-1), payload. Damaged records are passed over; the records behind them are read.
    """
    ends = F.explode(F.sequence(F.lit(0), F.greatest(F.col("bytes") - 1, F.lit(0)), F.lit(split_bytes))).alias("start")
    ranges = files.where("bytes > 0").select("path", "bytes", ends).withColumn("end", F.least("bytes", F.col("start") + split_bytes))
    # A fixed number of tasks: adaptive execution would join ranges, whose rows are tiny, into one.
    tasks = max(1, min(ranges.count(), MOST_TASKS))
    return ranges.repartition(tasks).mapInArrow(_read_ranges, _RECORD)
