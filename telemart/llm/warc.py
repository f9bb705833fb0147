"""WARC archives as a Spark data source, and web pages archived without repeated payloads.

Each record is a gzip member of its own whose header states the member's length, as the WARC
standard suggests. The reader inflates a record's first bytes, parses its headers, and steps over
the rest of the member unless the record passes the pushed-down predicates and its payload is
wanted. Archives without such lengths, and uncompressed ones, are read too.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import BinaryIO

import pyarrow.fs as pafs
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (DataSource, DataSourceReader, DataSourceWriter, EqualTo, Filter,
                                    In, InputPartition, IsNotNull, StringStartsWith,
                                    WriterCommitMessage)

from telemart.llm.rows import ROW, numbered, stored, whole_text
from telemart.session import new_run_dir

SCHEMA = ("record_id string, record_type string, target_uri string, refers_to string, "
          "payload_digest string, payload_bytes long, payload binary")
#: Record header behind each column that predicates can be pushed to.
HEADERS = {"record_id": "warc-record-id", "record_type": "warc-type",
           "target_uri": "warc-target-uri", "refers_to": "warc-refers-to",
           "payload_digest": "warc-payload-digest"}
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Bytes inflated at a time while a record's headers are not complete.
HEADER_STEP = 4096
READ_BYTES = 1 << 20


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case Base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def open_folder(path: str) -> tuple[pafs.FileSystem, str]:
    """The file system and the path on it; paths without a scheme are local."""
    if path.startswith("file:/") and not path.startswith("file://"):
        path = "file://" + path[len("file:"):]
    return pafs.FileSystem.from_uri(path)


def format_record(row: Row, date: str) -> bytes:
    """One record as a gzip member that states its length. A revisit has the payload's length and
    digest, but not the payload."""
    payload = bytes(row.payload or b"")
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    revisit = row.record_type == "revisit"
    block = http if revisit else http + payload
    fields = [("WARC-Type", row.record_type), ("WARC-Record-ID", f"<{row.record_id}>"),
              ("WARC-Date", date), ("WARC-Target-URI", row.target_uri),
              ("WARC-Refers-To", row.refers_to and f"<{row.refers_to}>"),
              ("WARC-Profile", revisit and REVISIT_PROFILE),
              ("WARC-Payload-Digest", f"sha1:{payload_digest(payload)}"),
              ("Content-Type", "application/http; msgtype=response"),
              ("Content-Length", len(block))]
    head = "".join(f"{k}: {_one_line(v)}\r\n" for k, v in fields if v not in (None, False))
    record = b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"
    deflate = zlib.compressobj(4, zlib.DEFLATED, -zlib.MAX_WBITS)
    body = deflate.compress(record) + deflate.flush()
    length = 24 + len(body) + 8
    start = struct.pack("<4sIBBH2sHII", b"\x1f\x8b\x08\x04", 0, 0, 255, 12, b"sl", 8,
                        length % 2**32, len(record) % 2**32)
    return start + body + struct.pack("<II", zlib.crc32(record), len(record) % 2**32)


def _one_line(value: object) -> str:
    return str(value).replace("\r", "%0D").replace("\n", "%0A")


class _Member:
    """A gzip member that is inflated only as far as it is read."""

    def __init__(self, file: BinaryIO, start: int):
        self.file, self.start, self.inflate = file, start, zlib.decompressobj(zlib.MAX_WBITS | 16)
        self.data, self.fed = bytearray(), 0
        file.seek(start)
        head = file.read(24)
        file.seek(start)
        marked = len(head) == 24 and head[3] == 4 and head[12:16] == b"sl\x08\x00"
        self.length = struct.unpack("<I", head[16:20])[0] if marked else 0

    def read(self, size: int) -> bytes:
        while len(self.data) < size and not self.inflate.eof:
            more = self.inflate.unconsumed_tail
            if not more:
                more = self.file.read(HEADER_STEP if self.fed == 0 else READ_BYTES)
                self.fed += len(more)
                if not more:
                    raise ValueError(f"record at byte {self.start} is cut off")
            self.data += self.inflate.decompress(more, max(HEADER_STEP, size - len(self.data)))
        return bytes(self.data[:size])

    def end(self) -> int:
        if self.length:
            return self.start + self.length
        while not self.inflate.eof:
            self.data.clear()
            self.read(READ_BYTES)
        return self.start + self.fed - len(self.inflate.unused_data)


class _Plain:
    """An uncompressed record."""

    def __init__(self, file: BinaryIO, start: int):
        self.file, self.start, self.total = file, start, 0

    def read(self, size: int) -> bytes:
        self.file.seek(self.start)
        return self.file.read(size)

    def end(self) -> int:
        return self.start + self.total


def _headers(record: _Member | _Plain, start: int) -> tuple[dict[str, str], int]:
    """The header lines from ``start`` on, names in lower case, and where their block ends."""
    size = start + HEADER_STEP
    while (end := (data := record.read(size)).find(b"\r\n\r\n", start)) < 0:
        if len(data) < size:
            return {}, start
        size *= 2
    lines = data[start:end].decode("utf-8", "replace").split("\r\n")
    pairs = (line.partition(":") for line in lines[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}, end + 4


def read_records(file: BinaryIO, size: int, filters: list[Filter],
                 with_payload: bool) -> Iterator[tuple]:
    """Rows of ``SCHEMA`` for the records that pass the filters."""
    at = 0
    while at < size:
        file.seek(at)
        record = (_Member if file.read(2) == b"\x1f\x8b" else _Plain)(file, at)
        head, body = _headers(record, 0)
        length = int(head.get("content-length", 0))
        if isinstance(record, _Plain):
            if not head:
                raise ValueError(f"no record at byte {at}")
            record.total = body + length + 4
        values = {c: _value(head.get(h)) for c, h in HEADERS.items()}
        if all(_passes(f, values) for f in filters):
            is_http = head.get("content-type", "").startswith("application/http")
            http, first = _headers(record, body) if is_http else ({}, body)
            stated = http.get("content-length")
            payload = None
            if with_payload and values["record_type"] != "revisit":
                payload = record.read(body + length)[first:]
            yield (*values.values(), int(stated) if stated else body + length - first, payload)
        at = record.end()


def _value(header: str | None) -> str | None:
    return header and header.removeprefix("<").removesuffix(">").removeprefix("sha1:")


def _passes(f: Filter, values: dict[str, str | None]) -> bool:
    value = values[f.attribute[0]]
    match f:
        case EqualTo():
            return value == f.value
        case In():
            return value in f.value
        case StringStartsWith():
            return value is not None and value.startswith(f.value)
    return value is not None


@dataclass
class ArchivePart(InputPartition):
    """One archive file."""

    path: str
    size: int


class WarcReader(DataSourceReader):
    """Reads the archives of a folder, a task for each file."""

    def __init__(self, options: dict):
        self.path = options["path"]
        self.with_payload = options.get("payload", "true").lower() == "true"
        self.filters: list[Filter] = []

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        """Keeps predicates on record headers; Spark applies the others."""
        for f in filters:
            if (isinstance(f, EqualTo | In | StringStartsWith | IsNotNull)
                    and f.attribute[0] in HEADERS):
                self.filters.append(f)
            else:
                yield f

    def partitions(self) -> list[ArchivePart]:
        fs, folder = open_folder(self.path)
        files = fs.get_file_info(pafs.FileSelector(folder))
        return [ArchivePart(f.path, f.size) for f in sorted(files, key=lambda f: f.path)
                if f.is_file and f.base_name[0] not in "_."] or [ArchivePart("", 0)]

    def read(self, partition: ArchivePart) -> Iterator[tuple]:
        if partition.size:
            fs, _ = open_folder(self.path)
            with fs.open_input_file(partition.path) as file:
                yield from read_records(file, partition.size, self.filters, self.with_payload)


@dataclass
class WrittenPart(WriterCommitMessage):
    """A finished file that still has its hidden name."""

    name: str


class WarcWriter(DataSourceWriter):
    """Writes a file for each task. Files get their visible names when all tasks have succeeded, so
    repeated and failed attempts never show."""

    def __init__(self, options: dict):
        self.path = options["path"]
        self.date = options.get("date") or datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(self, iterator: Iterator[Row]) -> WrittenPart:
        fs, folder = open_folder(self.path)
        fs.create_dir(folder, recursive=True)
        name = f"{uuid.uuid4().hex}.warc.gz"
        with fs.open_output_stream(f"{folder}/_{name}", compression=None) as out:
            for row in iterator:
                out.write(format_record(row, self.date))
        return WrittenPart(name)

    def commit(self, messages: list[WrittenPart | None]) -> None:
        fs, folder = open_folder(self.path)
        for part in filter(None, messages):
            fs.move(f"{folder}/_{part.name}", f"{folder}/{part.name}")

    def abort(self, messages: list[WrittenPart | None]) -> None:
        fs, folder = open_folder(self.path)
        for part in filter(None, messages):
            fs.delete_file(f"{folder}/_{part.name}")


class WarcDataSource(DataSource):
    """``format("warc")``: option ``path`` is the folder; with ``payload`` false, payloads are null
    and never inflated; ``date`` is the date of written records."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: object) -> WarcReader:
        return WarcReader(self.options)

    def writer(self, schema: object, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are appended to, not overwritten")
        return WarcWriter(self.options)


def register(spark: SparkSession) -> None:
    """Makes the format known to the session and lets Spark push predicates to Python sources."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)


def page_records(pages: DataFrame, least_revisit: int = 0) -> DataFrame:
    """Pages (``page_id``, ``url``, ``html``) as records to write. Of equal payloads of at least
    ``least_revisit`` bytes, the one with the smallest page id is a response and the others revisit
    it; shorter ones are all responses. Null pages have empty payloads; of repeated rows, one is the
    response."""
    all_pages = numbered(pages.select("page_id", "url", F.encode(whole_text("html"), "utf-8")
                                      .alias("payload")))
    digest = F.sha2("payload", 256)
    marks = stored(all_pages.where(F.length("payload") >= least_revisit)
                   .select(ROW, "page_id", digest.alias("digest")))
    first = marks.groupBy("digest").agg(
        F.min("page_id").alias("first_id"), F.count(F.lit(1)).alias("n"),
        F.coalesce(F.min_by(ROW, "page_id"), F.min(ROW)).alias("first_row")).where("n > 1")
    again = marks.join(first, "digest").where(F.col(ROW) != F.col("first_row")).select(
        ROW, F.coalesce(F.col("first_id").cast("string"), F.lit("")).alias("first_id"))
    name = F.lit("urn:page:")
    return all_pages.join(again, ROW, "left").select(
        F.concat(name, F.coalesce(F.col("page_id").cast("string"), F.lit(""))).alias("record_id"),
        F.when(F.col("first_id").isNull(), "response").otherwise("revisit").alias("record_type"),
        F.col("url").alias("target_uri"), F.concat(name, "first_id").alias("refers_to"),
        F.lit(None).cast("string").alias("payload_digest"),
        F.length("payload").cast("long").alias("payload_bytes"), "payload")


def archive_pages(pages: DataFrame, folder: str | None = None) -> str:
    """Writes the pages as WARC files and returns their folder, a new one under the cluster's shared
    work folder by default."""
    spark = pages.sparkSession
    register(spark)
    folder = folder or new_run_dir(spark, "warc")
    page_records(pages).write.format("warc").mode("append").save(folder)
    return folder


def read_archive(spark: SparkSession, folder: str, with_payload: bool = True) -> DataFrame:
    """The records of a folder of archives."""
    register(spark)
    return spark.read.format("warc").option("payload", str(with_payload).lower()).load(folder)
