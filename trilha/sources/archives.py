"""Delivered ZIP archives as DataFrames.

An archive table has one row per delivered file: path, modificationTime, length and the
file's bytes in content (the layout of Spark's binaryFile source, so a landing folder can
be read with `spark.read.format("binaryFile")` or as a stream).

A ZIP cannot be split, so each archive is opened by one task; parallelism comes from the
number of archives. Two Python helpers open archives, one archive at a time:

* `archive_facts` reads every member once, which also checks it, and gives one nested row per
  archive: its members, and per required file the header, record counts, quoting and bytes
  undefined in Windows-1252;
* `file_records` gives the records of the required files, as arrays of fields.

Everything else (path safety, manifest, routing, header and record checks, verdicts,
loading) is Spark work over these rows, most of it within a row.
"""

from __future__ import annotations

import csv
import io
import itertools
import lzma
import struct
import zipfile
import zlib
from collections.abc import Iterable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from trilha.specs import RAW_TABLES

ARCHIVE_COLUMNS = ("path", "modificationTime", "length", "content")

# Bytes that Windows-1252 leaves undefined.
UNDEFINED_CP1252 = (0x81, 0x8D, 0x8F, 0x90, 0x9D)

REQUIRED_FILES = tuple(t.file_name for t in RAW_TABLES)

# Records per Arrow batch, and characters of fields after which a batch ends early.
BATCH_RECORDS = 8192
BATCH_CHARACTERS = 32 << 20

# Appended after a file's text when tokenizing: a character Windows-1252 decoding never
# produces. If the file ends inside a quoted field the marker is swallowed by that field,
# which is how an unclosed quote is detected without a second pass.
_END_MARK = "\n\ue000"

STAGED_SCHEMA = "path string, member string, resolved string, size bigint, content binary"
# Bytes of member content per Arrow batch when staging members.
STAGE_BATCH_BYTES = 64 << 20

MEMBER = "member_index int, member string, size bigint, resolved string"
FILE = (
    "file_name string, member string, size bigint, bad_bytes bigint, first_bad_offset bigint, "
    "header array<string>, records bigint, malformed bigint, unclosed_quote boolean"
)
# readable is false for anything but a complete ZIP, which then has no members and no files.
FACTS = f"readable boolean, members array<struct<{MEMBER}>>, files array<struct<{FILE}>>"

# record_number runs from 1 (0 is the header); width is the number of fields in the header.
# Every archive also has one row without file_name, so that archives without records are seen.
RECORD = "file_name string, record_number bigint, fields array<string>, width int, open_quote boolean"


def read_archives(spark: SparkSession, folder: str, table: str = "delivery_archives") -> DataFrame:
    """The archive table stored as `<folder>/<table>.parquet`."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def read_landing(spark: SparkSession, landing: str, glob: str = "*.zip") -> DataFrame:
    """Archives straight from a landing folder, through the binaryFile source."""
    return spark.read.format("binaryFile").option("pathGlobFilter", glob).load(landing).select(*ARCHIVE_COLUMNS)


def resolve_member(name: str) -> str | None:
    """The member's path relative to the extraction root, or None if it escapes the root.

    '.' and '..' segments apply in order; a name starting with '/' is outside.
    """
    if name.startswith("/"):
        return None
    parts: list[str] = []
    for seg in name.split("/"):
        if seg in ("", "."):
            continue
        if seg == "..":
            if not parts:
                return None
            parts.pop()
        else:
            parts.append(seg)
    return "/".join(parts)


# Errors raised by an incomplete or damaged archive, on opening or while reading a member.
# RuntimeError is what a password-protected member raises.
ZIP_ERRORS = (
    zipfile.BadZipFile, zipfile.LargeZipFile, OSError, EOFError, ValueError, RuntimeError, zlib.error, lzma.LZMAError, struct.error,
)


def _open_zip(content: bytes, verify: bool = False) -> zipfile.ZipFile | None:
    """The opened archive, or None when it is not a complete ZIP.

    verify also reads every member and checks its CRC, which the member listing does once
    per archive; the other passes skip it (a damaged archive is rejected by the listing,
    and read errors there only end that archive's output).
    """
    try:
        zf = zipfile.ZipFile(io.BytesIO(content))
        if verify and zf.testzip() is not None:
            return None
        return zf
    except ZIP_ERRORS:
        return None


def _required_members(zf: zipfile.ZipFile, required: tuple[str, ...]) -> dict[str, zipfile.ZipInfo]:
    """Required root files present in the archive: the last member resolving to each name
    wins, as it would on extraction."""
    chosen: dict[str, zipfile.ZipInfo] = {}
    for info in zf.infolist():
        resolved = resolve_member(info.filename)
        if resolved in required and not info.is_dir():
            chosen[resolved] = info
    return chosen


def stage_members_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """mapInPandas helper: the bytes of every file member of safe archives whose members all read well."""
    out: list[tuple] = []
    held = 0
    for pdf in batches:
        for path, content in zip(pdf["path"], pdf["content"]):
            zf = _open_zip(content, verify=True) if content is not None else None
            if zf is None:
                continue
            infos = [i for i in zf.infolist() if not i.is_dir()]
            resolved = [resolve_member(i.filename) for i in infos]
            if any(r is None for r in resolved):
                continue
            for info, res in zip(infos, resolved):
                data = zf.read(info)
                out.append((path, info.filename, res, info.file_size, data))
                held += len(data)
                if held >= STAGE_BATCH_BYTES:
                    yield pd.DataFrame(out, columns=["path", "member", "resolved", "size", "content"])
                    out, held = [], 0
    if out:
        yield pd.DataFrame(out, columns=["path", "member", "resolved", "size", "content"])


class _ByteTally(io.RawIOBase):
    """A readable stream that counts undefined Windows-1252 bytes as they pass."""

    def __init__(self, source):
        self.source = source
        self.bad = 0
        self.first = None
        self.offset = 0

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        data = self.source.read(len(buffer))
        n = len(data)
        buffer[:n] = data
        for b in UNDEFINED_CP1252:
            count = data.count(b)
            if count:
                self.bad += count
                pos = self.offset + data.find(bytes([b]))
                self.first = pos if self.first is None else min(self.first, pos)
        self.offset += n
        return n


# Stands for a carriage return that ends no line; Windows-1252 cannot hold this character.
_LONE_RETURN = "\ue001"


def _hide_returns(lines: Iterator[str]) -> Iterator[str]:
    """Lines in which only CRLF and LF are line ends, as the csv module would split at a lone CR too."""
    for line in lines:
        if "\r" in line:
            body = line.removesuffix("\r\n")
            line = body.replace("\r", _LONE_RETURN) + line[len(body) :]
        yield line


def read_records(stream: io.RawIOBase) -> Iterator[tuple[list[str], bool]]:
    """The records of a delivered CSV file, header first, and whether a quote is left open in them.

    Bytes decode as Windows-1252 (undefined bytes become U+FFFD). Records split at LF or
    CRLF outside quotes, ';' separates fields, '""' inside quotes is one quote, line breaks
    inside quotes are kept as delivered, and empty lines are not records. The file is
    streamed, so memory holds one record, not the file.
    """
    csv.field_size_limit(2**31 - 1)
    text = io.TextIOWrapper(io.BufferedReader(stream, 1 << 20), encoding="cp1252", errors="replace", newline="\n")
    lines = itertools.chain(_hide_returns(text), _END_MARK)
    for fields in csv.reader(lines, delimiter=";", quotechar='"', doublequote=True, strict=False):
        if fields == [_END_MARK[1:]]:
            return
        if fields:
            open_quote = fields[-1].endswith(_END_MARK)
            if open_quote:
                fields[-1] = fields[-1][: -len(_END_MARK)]
            yield [f.replace(_LONE_RETURN, "\r") for f in fields], open_quote


def _file_facts(tally: _ByteTally, tokenize: bool) -> dict:
    facts = {"header": None, "records": None, "malformed": None, "unclosed_quote": None}
    if tokenize:
        header, records, malformed, unclosed = None, 0, 0, False
        for fields, open_quote in read_records(tally):
            unclosed |= open_quote
            if header is None:
                header = fields
            else:
                records += 1
                malformed += len(fields) != len(header)
        facts = {"header": header, "records": records, "malformed": malformed, "unclosed_quote": unclosed}
    while tally.read(1 << 20):
        pass
    return facts | {"bad_bytes": tally.bad, "first_bad_offset": tally.first}


def examine(content: bytes | None, tokenize: bool) -> dict:
    """What `archive_facts` says about one archive. Every member is read to its end, so its
    checksum is verified."""
    try:
        zf = zipfile.ZipFile(io.BytesIO(content or b""))
        required = {info.header_offset: name for name, info in _required_members(zf, REQUIRED_FILES).items()}
        members, files = [], []
        for at, info in enumerate(zf.infolist()):
            members.append({"member_index": at, "member": info.filename, "size": info.file_size, "resolved": resolve_member(info.filename)})
            name = required.get(info.header_offset)
            with zf.open(info) as member:
                facts = _file_facts(_ByteTally(member), tokenize and name is not None)
            if name is not None:
                files.append({"file_name": name, "member": info.filename, "size": info.file_size, **facts})
        return {"readable": True, "members": members, "files": files}
    except ZIP_ERRORS:
        return {"readable": False, "members": [], "files": []}


def _ship_helpers() -> None:
    """Send this package's helper functions to Python workers by value, so executors need
    no installed copy of the package to run them."""
    import trilha

    cloudpickle.register_pickle_by_value(trilha)


def archive_facts(archives: DataFrame, tokenize: bool = True) -> DataFrame:
    """archives with `facts` (see FACTS) in one pass over their bytes.

    Without tokenize, files are read but not split into records: header, records,
    malformed and unclosed_quote are NULL.
    """
    _ship_helpers()
    fields = T.DataType.fromDDL(f"struct<{FACTS}>")
    arrow_fields = to_arrow_type(fields)

    def facts(contents: pa.Array) -> pa.Array:
        return pa.array([examine(content.as_py(), tokenize) for content in contents], arrow_fields)

    # marked as nondeterministic, so that no plan runs it twice
    return archives.withColumn("facts", F.arrow_udf(facts, fields).asNondeterministic()("content"))


def file_records(archives: DataFrame, keep: tuple[str, ...] = ("path",), files: tuple[str, ...] = REQUIRED_FILES) -> DataFrame:
    """Every record of the given files (see RECORD), with the archive's columns named in keep.

    Archives that cannot be read, or whose content is NULL, have only their row without file_name.
    """
    _ship_helpers()
    kept = archives.select(*keep)

    def split(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                own = batch.slice(at, 1)
                for rows in _record_rows(own.column(0)[0].as_py(), files):
                    names, numbers, fields, widths, quotes = zip(*rows)
                    repeated = [column.take(pa.array([0] * len(rows))) for column in own.columns[1:]]
                    yield pa.RecordBatch.from_arrays(
                        [*repeated, pa.array(names, pa.string()), pa.array(numbers, pa.int64()), pa.array(fields, pa.list_(pa.string())),
                         pa.array(widths, pa.int32()), pa.array(quotes, pa.bool_())],
                        [*own.schema.names[1:], "file_name", "record_number", "fields", "width", "open_quote"],
                    )

    schema = T.StructType([*kept.schema.fields, *T.DataType.fromDDL(RECORD).fields])
    return archives.select("content", *keep).mapInArrow(split, schema)


def _record_rows(content: bytes | None, files: tuple[str, ...]) -> Iterator[list[tuple]]:
    rows, characters = [(None, None, None, None, None)], 0
    zf = _open_zip(content) if content is not None else None
    for name, info in sorted(_required_members(zf, files).items()) if zf is not None else ():
        try:
            with zf.open(info) as member:
                width = None
                for number, (fields, open_quote) in enumerate(read_records(member)):
                    width = len(fields) if width is None else width
                    rows.append((name, number, fields, width, open_quote))
                    characters += sum(map(len, fields))
                    if len(rows) >= BATCH_RECORDS or characters >= BATCH_CHARACTERS:
                        yield rows
                        rows, characters = [], 0
        except ZIP_ERRORS:  # a damaged archive: its facts say so, and its records are never loaded
            continue
    if rows:
        yield rows


def staged_members(archives: DataFrame) -> DataFrame:
    """Every file member (with its bytes) of readable archives whose paths are all safe."""
    _ship_helpers()
    return archives.select("path", "content").mapInPandas(stage_members_batches, STAGED_SCHEMA)
