"""WARC archives as a Spark data source, and archives of web pages without repeated payloads.

Every record is a gzip member of its own whose header tells its length, so a reader inflates a
record's headers, checks the filters that Spark pushes down, and steps over the rest unseen.
Large files are read in ranges that begin at the next member.
"""

from __future__ import annotations

import base64
import struct
import uuid
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    EqualTo,
    Filter,
    In,
    InputPartition,
    StringStartsWith,
    WriterCommitMessage,
)
from pyspark.sql.types import StructType

from signalyard.llm.staging import staged
from signalyard.session import fresh_dir, load_table

SCHEMA = (
    "record_id string, record_type string, target_uri string, date string, refers_to string, "
    "payload_digest string, payload_bytes long, payload binary"
)
HEADER_COLUMNS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "target_uri": "warc-target-uri",
    "date": "warc-date",
    "refers_to": "warc-refers-to",
}
RANGE_BYTES = 128 << 20
BATCH_BYTES = 8 << 20
MAGIC = b"\x1f\x8b\x08"
BLANK_LINE = b"\r\n\r\n"
MANIFEST = "_records-"
PUSHDOWN_CONF = "spark.sql.python.filterPushdown.enabled"


def _filesystem(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path) if ":" in path else (fs.LocalFileSystem(), path)


def gzip_member(data: bytes) -> bytes:
    """``data`` as a gzip member with its own length, compressed and not, in an extra field."""
    deflate = zlib.compressobj(1, zlib.DEFLATED, -15)
    body = deflate.compress(data) + deflate.flush()
    size = 12 + 12 + len(body) + 8
    extra = b"sl" + struct.pack("<HII", 8, size, len(data) & 0xFFFFFFFF)
    return b"".join([
        MAGIC, b"\x04", bytes(5), b"\xff", struct.pack("<H", len(extra)), extra, body,
        struct.pack("<II", zlib.crc32(data), len(data) & 0xFFFFFFFF),
    ])


def _lines(fields: dict[str, object]) -> bytes:
    clean = {k: " ".join(str(v).split()) for k, v in fields.items() if v is not None}
    return "".join(f"{k}: {v}\r\n" for k, v in clean.items()).encode()


def record(row: dict, date: str) -> bytes:
    """One record; a revisit has the HTTP headers of its response but no payload."""
    http = b"HTTP/1.1 200 OK\r\n" + _lines({"Content-Type": "text/html; charset=utf-8", "Content-Length": row["payload_bytes"]})
    block = http + b"\r\n" + (row["payload"] or b"")
    revisit = row["record_type"] == "revisit"
    fields = {
        "WARC-Type": row["record_type"],
        "WARC-Record-ID": row["record_id"],
        "WARC-Date": date,
        "WARC-Target-URI": row["target_uri"],
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(row["payload_digest"])).decode(),
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None,
        "WARC-Refers-To": row["refers_to"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return b"WARC/1.1\r\n" + _lines(fields) + b"\r\n" + block + b"\r\n\r\n"


class _Window:
    """A file read at any place, a megabyte or more at a time."""

    def __init__(self, file: pa.NativeFile):
        self.file, self.size, self.start, self.held = file, file.size(), 0, b""

    def read(self, at: int, n: int) -> bytes:
        if not self.start <= at <= at + n <= self.start + len(self.held):
            self.file.seek(at)
            self.start, self.held = at, self.file.read(max(n, 1 << 20))
        return self.held[at - self.start : at - self.start + n]


class _Member:
    """A record inflated as far as it is asked for."""

    def __init__(self, window: _Window, start: int):
        self.window, self.start, self.at, self.text = window, start, start, bytearray()
        self.inflate = zlib.decompressobj(31)

    def more(self) -> bool:
        """Inflate the next piece; False at the end of the record."""
        if self.inflate.eof or self.at >= self.window.size:
            return False
        raw = self.window.read(self.at, 16 << 10)
        self.at += len(raw)
        self.text += self.inflate.decompress(raw)
        return True

    def find(self, mark: bytes, start: int = 0) -> int:
        """Where ``mark`` first stands from ``start`` on, else the length of the record."""
        while (found := self.text.find(mark, start)) < 0:
            start = max(start, len(self.text) - len(mark) + 1)
            if not self.more():
                return len(self.text)
        return found

    def part(self, start: int, end: int) -> bytes:
        while len(self.text) < end and self.more():
            pass
        return bytes(memoryview(self.text)[start:end])

    def end(self) -> int:
        head = self.window.read(self.start, 24)
        if head[3] & 4 and head[12:14] == b"sl":
            return self.start + struct.unpack("<I", head[16:20])[0]
        while self.more():
            self.text.clear()
        return self.at - len(self.inflate.unused_data)


def _starts_record(window: _Window, at: int) -> bool:
    try:
        return zlib.decompressobj(31).decompress(window.read(at, 4096), 5) == b"WARC/"
    except zlib.error:
        return False


def _next_member(window: _Window, at: int, end: int) -> int:
    while at < end:
        found = window.read(at, 1 << 16).find(MAGIC)
        if found >= 0 and _starts_record(window, at + found):
            return at + found
        at += found + 1 if found >= 0 else (1 << 16) - len(MAGIC) + 1
    return end


def _fields(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in lines.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs if name}


@dataclass
class FileRange(InputPartition):
    path: str
    start: int
    end: int


@dataclass
class WrittenFile(WriterCommitMessage):
    name: str


class WarcReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.path = options["path"]
        self.with_payload = options.get("payload", "true").lower() == "true"
        self.tests: list[tuple[str, str, object]] = []

    def partitions(self) -> Sequence[FileRange]:
        system, root = _filesystem(self.path)
        if (info := system.get_file_info(root)).is_file:
            files = [info]
        else:
            files = [f for f in system.get_file_info(fs.FileSelector(root, recursive=True)) if f.is_file]
            lists = [f for f in files if f.base_name.startswith(MANIFEST)]
            if lists:
                named = {n for f in lists for n in system.open_input_stream(f.path).read().decode().split()}
                files = [f for f in files if f.base_name in named]
        return [
            FileRange(f.path, start, min(start + RANGE_BYTES, f.size))
            for f in files if f.base_name.endswith(".warc.gz") for start in range(0, f.size, RANGE_BYTES)
        ] or [FileRange("", 0, 0)]

    def _wanted(self, row: dict) -> bool:
        return all(
            row[column] is not None and (row[column].startswith(value) if kind == "starts" else row[column] in value)
            for column, kind, value in self.tests
        )

    def _records(self, window: _Window, start: int, end: int) -> Iterator[dict]:
        at = _next_member(window, start, end) if start else start
        while at < end:
            member = _Member(window, at)
            start = member.find(BLANK_LINE) + len(BLANK_LINE)
            fields = _fields(member.part(0, start))
            row = {column: fields.get(name) for column, name in HEADER_COLUMNS.items()}
            if self._wanted(row):
                stop = start + int(fields["content-length"])
                http = {}
                if "application/http" in fields.get("content-type", ""):
                    body = min(member.find(BLANK_LINE, start) + len(BLANK_LINE), stop)
                    http, start = _fields(member.part(start, body)), body
                digest = fields.get("warc-payload-digest", "")
                row["payload_digest"] = base64.b32decode(digest[5:]).hex() if digest.startswith("sha1:") else digest or None
                row["payload_bytes"] = int(http.get("content-length", stop - start))
                row["payload"] = member.part(start, stop) if self.with_payload and row["record_type"] != "revisit" else None
                yield row
            at = member.end()

    def read(self, partition: FileRange) -> Iterator[pa.RecordBatch]:
        if not partition.path:
            return
        kinds = {"payload_bytes": pa.int64(), "payload": pa.binary()}
        names = [field.split()[0] for field in SCHEMA.split(", ")]
        schema = pa.schema([(name, kinds.get(name, pa.string())) for name in names])
        with _filesystem(self.path)[0].open_input_file(partition.path) as file:
            rows, held = [], 0
            for row in self._records(_Window(file), partition.start, partition.end):
                rows.append(row)
                held += 500 + len(row["payload"] or b"")
                if held > BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, held = [], 0
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema)


class FilteringWarcReader(WarcReader):
    """Takes equality, membership and prefix filters on the columns that record headers fill."""

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for one in filters:
            column = one.attribute[0] if isinstance(one, (EqualTo, In, StringStartsWith)) and len(one.attribute) == 1 else None
            if column not in HEADER_COLUMNS:
                yield one
            elif isinstance(one, StringStartsWith):
                self.tests.append((column, "starts", one.value))
            else:
                self.tests.append((column, "in", set(one.value) if isinstance(one, In) else {one.value}))


class WarcWriter(DataSourceArrowWriter):
    """Writes one file per task; only files of tasks that succeeded are listed for readers."""

    def __init__(self, options: dict[str, str]):
        self.path = options["path"]
        self.date = options.get("date") or datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WrittenFile:
        system, root = _filesystem(self.path)
        system.create_dir(root, recursive=True)
        name = f"{uuid.uuid4().hex}.warc.gz"
        with system.open_output_stream(f"{root}/{name}", compression=None) as out:
            for batch in iterator:
                for start in range(0, len(batch), 256):
                    for row in batch.slice(start, 256).to_pylist():
                        out.write(gzip_member(record(row, self.date)))
        return WrittenFile(name)

    def commit(self, messages: list[WrittenFile | None]) -> None:
        system, root = _filesystem(self.path)
        system.create_dir(root, recursive=True)
        with system.open_output_stream(f"{root}/{MANIFEST}{uuid.uuid4().hex}") as out:
            out.write("\n".join(m.name for m in messages if m).encode())


class WarcDataSource(DataSource):
    """``spark.read.format("warc")`` and ``df.write.format("warc")`` for folders of ``.warc.gz`` files.

    Options: ``path``; for reading ``payload`` ("false" leaves payloads unread and null) and
    ``pushdown`` ("true" where the session lets Python sources take filters); for writing ``date``.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        kind = FilteringWarcReader if self.options.get("pushdown", "false").lower() == "true" else WarcReader
        return kind(dict(self.options))

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        return WarcWriter(dict(self.options))


def read_warc(spark: SparkSession, path: str, payload: bool = True) -> DataFrame:
    """The records under ``path``. Filters reach the reader if ``spark.sql.python.filterPushdown.enabled`` is on."""
    spark.dataSource.register(WarcDataSource)
    options = {"payload": payload, "pushdown": spark.conf.get(PUSHDOWN_CONF, "false")}
    return spark.read.format("warc").options(**options).load(path)


def write_warc(records: DataFrame, path: str) -> None:
    """Adds ``records``, with the columns of :data:`SCHEMA` but ``date``, to the archives under ``path``."""
    records.sparkSession.dataSource.register(WarcDataSource)
    records.write.format("warc").mode("append").save(path)


def page_records(pages: DataFrame, least_bytes: int = 1000) -> DataFrame:
    """A record for every row of ``pages(page_id, url, html)``.

    Of equal payloads of ``least_bytes`` or more, that of the largest ``page_id`` becomes a
    response and the others revisits of it; rows that repeat that id are responses too. All
    other payloads are responses. A null html is an empty payload; a null url leaves the header
    out. Rows without ``page_id`` have an id that ends in a colon.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    rows = pages.select("page_id", F.col("url").alias("target_uri"), payload.alias("payload")).withColumns(
        {"payload_digest": F.sha1("payload"), "payload_bytes": F.octet_length("payload").cast("long")}
    )
    repeated = staged(
        rows.where(F.col("payload_bytes") >= least_bytes).groupBy("payload_digest")
        .agg(F.max("page_id").alias("kept"), F.count("*").alias("n")).where("n > 1 and kept is not null").drop("n"),
        "repeated-payloads",
    )
    again = F.col("kept").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("kept"))
    urn = lambda page: F.concat(F.lit("urn:page:"), F.coalesce(page.cast("string"), F.lit("")))
    return rows.join(repeated, "payload_digest", "left").select(
        urn(F.col("page_id")).alias("record_id"),
        F.when(again, "revisit").otherwise("response").alias("record_type"),
        "target_uri",
        F.when(again, urn(F.col("kept"))).alias("refers_to"),
        "payload_digest",
        "payload_bytes",
        F.when(~again, F.col("payload")).alias("payload"),
    )


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages written to WARC archives and read back, payloads of responses measured anew."""
    path = fresh_dir(spark, "warc")
    write_warc(page_records(load_table(spark, data_dir, "pages")), path)
    page = lambda urn: F.expr(f"try_cast(substring_index({urn}, ':', -1) as bigint)")
    full = F.col("record_type") == "response"
    return read_warc(spark, path).select(
        page("record_id").alias("page_id"),
        F.when(full, F.octet_length("payload").cast("long")).otherwise(F.col("payload_bytes")).alias("payload_bytes"),
        F.when(full, F.sha1("payload")).otherwise(F.col("payload_digest")).alias("payload_digest"),
        "record_type",
        page("refers_to").alias("refers_to"),
    )
