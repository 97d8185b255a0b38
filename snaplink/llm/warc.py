"""Web archives (WARC files) as a Spark data source.

``spark.dataSource.register(WarcDataSource)`` makes the format ``warc`` known, for reading and for
appending.  A row is one record.  Archives are ``.warc`` files or ``.warc.gz`` files with one gzip
member per record.  The writer notes each member's length in its gzip header, so a reader that
doesn't want a record's payload jumps over it; members without that note are decompressed piece by piece.

Reading plans whole files, small ones together, and looks at a record's headers first.  Conditions on
the columns of ``HEADERS`` are checked there, and what they reject is never decoded.  Name the columns
you need in the schema: without ``payload`` no payload is decoded.
"""

from __future__ import annotations

import base64
import hashlib
import io
import re
import struct
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In, InputPartition, StringStartsWith, WriterCommitMessage,
)
from pyspark.sql.types import StructType

from snaplink.llm.files import open_folder

SCHEMA = """record_id string, record_type string, target_uri string, warc_date string, refers_to string,
payload_digest string, payload_bytes bigint, payload binary"""
# Columns that are headers of a record.
HEADERS = {
    "record_id": "warc-record-id", "record_type": "warc-type", "target_uri": "warc-target-uri", "warc_date": "warc-date",
    "refers_to": "warc-refers-to", "payload_digest": "warc-payload-digest",
}
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HEAD_END = b"\r\n\r\n"
GZIP_START = struct.Struct("<4s6xH2sHII")  # magic and flags, length of the extra field, its name, its length, both lengths of the member
NOTED = (b"\x1f\x8b\x08\x04", 12, b"sl", 8)
PIECE = 1 << 16
BATCH_ROWS, BATCH_BYTES = 1024, 8 << 20
BASE32 = ("0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")  # digits of conv(), digits of RFC 4648


# ---------------------------------------------------------------- records as bytes


def gzip_member(data: bytes, level: int = 5) -> bytes:
    """``data`` as one gzip member whose header notes its compressed and plain length (0 if over 4 GB)."""
    squeeze = zlib.compressobj(level, zlib.DEFLATED, -15)
    body = squeeze.compress(data) + squeeze.flush()
    lengths = (GZIP_START.size + len(body) + 8, len(data))
    if max(lengths) >> 32:
        lengths = (0, 0)
    return GZIP_START.pack(*NOTED, *lengths) + body + struct.pack("<II", zlib.crc32(data), len(data) & 0xFFFFFFFF)


def _line(value: str) -> str:
    """A header value without spaces, line ends or other control characters, which are percent-encoded."""
    return re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", value)


def record_bytes(record: dict) -> bytes:
    """One record in the form of WARC 1.1, an HTTP response whose payload is left out if it revisits another."""
    payload = record.get("payload") or b""
    size = len(payload) if record.get("payload_bytes") is None else record["payload_bytes"]
    digest = record.get("payload_digest") or base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    revisit = record["record_type"] == "revisit"
    block = http if revisit else http + payload
    head = [
        "WARC/1.1",
        f"WARC-Type: {record['record_type']}",
        f"WARC-Record-ID: <{_line(record.get('record_id') or f'urn:uuid:{uuid.uuid4()}')}>",
        f"WARC-Date: {record.get('warc_date') or datetime.now(timezone.utc).strftime('%Y-%m-%dT%H:%M:%SZ')}",
        f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if record.get("target_uri") is not None:
        head.append(f"WARC-Target-URI: {_line(record['target_uri'])}")
    if revisit:
        head.append(f"WARC-Profile: {IDENTICAL}")
        if record.get("refers_to") is not None:
            head.append(f"WARC-Refers-To: <{_line(record['refers_to'])}>")
    return "\r\n".join(head).encode() + HEAD_END + block + HEAD_END


class _Plain:
    """A record in an uncompressed archive."""

    def __init__(self, file: io.BufferedReader):
        self.file, self.start = file, file.tell()

    def more(self) -> bytes:
        return self.file.read(PIECE)

    def leave(self, length: int) -> None:
        self.file.seek(self.start + length)


class _Member:
    """A record in a gzip member of its own, decompressed only as far as it is asked for."""

    def __init__(self, file: io.BufferedReader):
        self.file, self.start = file, file.tell()
        head = file.read(GZIP_START.size)
        *noted, self.length, _ = GZIP_START.unpack(head) if len(head) == GZIP_START.size else (b"", 0, 0)
        if tuple(noted) != NOTED:
            self.length = 0
        file.seek(self.start)
        self.inflate, self.seen = zlib.decompressobj(31), 0

    def more(self) -> bytes:
        while not self.inflate.eof:
            raw = self.inflate.unconsumed_tail or self.file.read(PIECE if self.seen else 2048)
            if not raw:
                raise ValueError("the archive ends inside a record")
            if data := self.inflate.decompress(raw, PIECE):
                self.seen += len(data)
                return data
        return b""

    def leave(self, length: int) -> None:
        if self.length:
            self.file.seek(self.start + self.length)
            return
        while self.more():
            pass
        if self.seen > length:
            raise ValueError("the archive is not compressed record by record")
        self.file.seek(self.file.tell() - len(self.inflate.unused_data))


def _headers(lines: bytes) -> dict[str, str]:
    """Header lines as a dictionary with lower-case names.  Folded lines are joined."""
    text = re.sub(r"\r\n[ \t]+", " ", lines.decode("utf-8", "replace"))
    pairs = (line.partition(":") for line in text.split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def _until_end_of_head(data: bytes, source: _Plain | _Member, limit: float = float("inf")) -> tuple[bytes, int]:
    """Read on until ``data`` holds an empty line, and say where that ends (-1 without one)."""
    while (end := data.find(HEAD_END)) < 0 and len(data) < limit and (piece := source.more()):
        data += piece
    return data, end + len(HEAD_END) if end >= 0 else -1


def read_records(file: io.BufferedReader, packed: bool, wanted: Callable[[dict], bool], payload: bool) -> Iterator[dict]:
    """Rows of one archive's records whose header columns are ``wanted``; payloads only if asked for.

    The payload of an HTTP response is what follows its HTTP headers, that of any other record its whole
    block.  A record that revisits another has none, but tells the length of the one that it stands for.
    """
    while file.peek(1):
        source = (_Member if packed else _Plain)(file)
        data, end = _until_end_of_head(b"", source)
        if end < 0 or not data.startswith(b"WARC/"):
            raise ValueError(f"no record begins at byte {source.start}")
        head = _headers(data[:end])
        size = int(head["content-length"])
        row = {column: head.get(name) for column, name in HEADERS.items()}
        for column in ("record_id", "refers_to", "target_uri"):
            row[column] = row[column] and row[column].removeprefix("<").removesuffix(">")
        row["payload_digest"] = row["payload_digest"] and row["payload_digest"].removeprefix("sha1:")
        if wanted(row):
            block, start = data[end:], 0
            if head.get("content-type", "").startswith("application/http"):
                block, start = _until_end_of_head(block, source, size)
                start = size if start < 0 else start
            if row["record_type"] == "revisit":
                told = _headers(block[:start]).get("content-length", "")
                row["payload_bytes"] = int(told) if told.isdigit() else None
            else:
                row["payload_bytes"] = size - start
                if payload:
                    pieces, have = [block], len(block)
                    while have < size and (piece := source.more()):
                        pieces.append(piece)
                        have += len(piece)
                    if have < size:
                        raise ValueError("the archive ends inside a record")
                    row["payload"] = b"".join(pieces)[start:size]
            yield row
        source.leave(end + size + len(HEAD_END))


# ---------------------------------------------------------------- the data source


@dataclass
class _Files(InputPartition):
    """Archives that one task reads."""

    paths: list[str]


@dataclass
class _Written(WriterCommitMessage):
    """A file that a task finished, still under its hidden name."""

    name: str


class WarcDataSource(DataSource):
    """Options: ``path``; ``partitionBytes``, what a task reads at least if there is as much (64 MB);
    ``verify``, to compare decoded payloads with their SHA-1 digests and fail on a difference (false)."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> DataSourceReader:
        return WarcReader(schema.names, self.options)

    def writer(self, schema: StructType, overwrite: bool) -> DataSourceArrowWriter:
        if overwrite:
            raise ValueError("archives are only appended to")
        return WarcWriter(self.options["path"])


class WarcReader(DataSourceReader):
    def __init__(self, columns: list[str], options: dict[str, str]):
        self.columns, self.folder = columns, options["path"]
        self.bytes, self.verify = int(options.get("partitionBytes", 64 << 20)), options.get("verify", "false").lower() == "true"
        self.tests: list[tuple[str, str, object]] = []

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        """Take over equality, membership and prefix conditions on header columns."""
        kinds = {EqualTo: "is", In: "in", StringStartsWith: "starts"}
        for f in filters:
            if type(f) in kinds and len(f.attribute) == 1 and f.attribute[0] in HEADERS:
                self.tests.append((f.attribute[0], kinds[type(f)], f.value))
            else:
                yield f

    def wanted(self, row: dict) -> bool:
        def holds(value: str | None, kind: str, other) -> bool:
            if value is None:
                return False
            return value == other if kind == "is" else value in other if kind == "in" else value.startswith(other)

        return all(holds(row[column], kind, value) for column, kind, value in self.tests)

    def partitions(self) -> Sequence[InputPartition]:
        system, path = open_folder(self.folder)
        found = system.get_file_info(fs.FileSelector(path, allow_not_found=True))
        parts, filled = [], self.bytes
        for f in sorted(found, key=lambda f: f.path):
            if re.search(r"/[^./][^/]*\.warc(\.gz)?$", f.path):
                if filled >= self.bytes:
                    parts.append(_Files([]))
                    filled = 0
                parts[-1].paths.append(f.path)
                filled += f.size
        return parts or [_Files([])]

    def read(self, partition: _Files) -> Iterator[pa.RecordBatch]:
        system, _ = open_folder(self.folder)
        kinds = {"payload_bytes": pa.int64(), "payload": pa.binary()}
        schema = pa.schema([(c, kinds.get(c, pa.string())) for c in self.columns])
        rows, held = [], 0
        for path in partition.paths:
            with system.open_input_file(path) as raw, io.BufferedReader(raw, 4 * PIECE) as file:
                for row in read_records(file, path.endswith(".gz"), self.wanted, "payload" in self.columns):
                    if self.verify and row.get("payload") is not None:
                        digest = base64.b32encode(hashlib.sha1(row["payload"]).digest()).decode()
                        if row["payload_digest"] not in (None, digest):
                            raise ValueError(f"{row['record_id']} in {path} has another payload than its digest says")
                    rows.append(row)
                    held += len(row.get("payload") or b"")
                    if len(rows) >= BATCH_ROWS or held >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)


class WarcWriter(DataSourceArrowWriter):
    """Each task writes a hidden file under a name of its own; files get their final names when all tasks are done."""

    def __init__(self, folder: str):
        self.folder = folder

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WriterCommitMessage:
        system, path = open_folder(self.folder)
        system.create_dir(path, recursive=True)
        name = f"{uuid.uuid4().hex}.warc.gz"
        with system.open_output_stream(f"{path}/.{name}", compression=None) as out:
            for batch in iterator:
                for at in range(0, batch.num_rows, 64):
                    for record in batch.slice(at, 64).to_pylist():
                        out.write(gzip_member(record_bytes(record)))
        return _Written(name)

    def commit(self, messages: list[WriterCommitMessage | None]) -> None:
        system, path = open_folder(self.folder)
        for m in filter(None, messages):
            system.move(f"{path}/.{m.name}", f"{path}/{m.name}")

    def abort(self, messages: list[WriterCommitMessage | None]) -> None:
        system, path = open_folder(self.folder)
        for m in filter(None, messages):
            system.delete_file(f"{path}/.{m.name}")


# ---------------------------------------------------------------- from and to tables


def base32_sha1(payload: Column | str) -> Column:
    """The SHA-1 digest in upper-case base 32, as archives give it."""
    hexa = F.sha1(payload)
    digits = [F.lpad(F.conv(F.substring(hexa, 5 * i + 1, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*digits), *BASE32)


def archive_records(pages: DataFrame, page_id: str, url: str, payload: str, least_bytes: int = 0,
                    prefix: str = "urn:page:") -> DataFrame:
    """One record per page, in the columns of ``SCHEMA``.

    Of pages with equal payloads of at least ``least_bytes`` bytes the one with the largest id is a
    response and the others revisit it; their payload isn't archived.  A NULL payload is an empty
    one.  Pages without an id are responses, and so are all rows that share the largest id.
    """
    body = F.coalesce(F.col(payload).cast("binary"), F.lit(b""))
    rows = pages.select(F.col(page_id).alias("page"), F.col(url).alias("target_uri"), body.alias("payload")).select(
        "*", base32_sha1("payload").alias("payload_digest"), F.octet_length("payload").cast("bigint").alias("payload_bytes"))
    # Only digests that occur again need the join, and they are one row each however often they occur.
    again = (
        rows.where(F.col("payload_bytes") >= least_bytes).groupBy("payload_digest")
        .agg(F.max("page").alias("kept"), F.count("*").alias("n")).where("n > 1").drop("n")
    )
    revisits = F.coalesce(F.col("page") != F.col("kept"), F.lit(False))
    return rows.join(again, "payload_digest", "left").select(
        F.concat(F.lit(prefix), F.col("page").cast("string")).alias("record_id"),
        F.when(revisits, "revisit").otherwise("response").alias("record_type"),
        "target_uri",
        F.when(revisits, F.concat(F.lit(prefix), F.col("kept").cast("string"))).alias("refers_to"),
        "payload_digest", "payload_bytes",
        F.when(~revisits, F.col("payload")).alias("payload"),
    )


def write_archives(records: DataFrame, folder: str) -> None:
    """Append records to the archives in ``folder``, one new file per task."""
    records.sparkSession.dataSource.register(WarcDataSource)
    records.write.format("warc").mode("append").save(folder)


def read_archives(spark: SparkSession, folder: str, columns: Sequence[str], verify: bool = False) -> DataFrame:
    """The named columns of all records in ``folder``.

    Conditions on header columns reach the archives, for which this switches filter pushdown to Python
    data sources on in the session.
    """
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)
    kinds = dict(field.split() for field in SCHEMA.split(","))
    schema = ", ".join(f"{c} {kinds[c]}" for c in columns)
    return spark.read.format("warc").schema(schema).option("verify", verify).load(folder)
