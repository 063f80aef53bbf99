"""WARC archives as a Spark data source.

Call :func:`register` and use the format ``warc``. Reading plans one partition per file, tests pushed filters on a
record's headers and skips the payload of records that fail them. Archives are written as ``.warc.gz`` with a gzip
member per record, whose extra field ``sl`` holds the member's length, so a skipped payload is neither read nor inflated.
Archives of other writers, compressed or not, can be read too.
"""

from __future__ import annotations

import contextlib
import datetime
import re
import struct
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In, InputPartition, WriterCommitMessage

from volforge.llm.tables import read, stored
from volforge.session import work_dir

SCHEMA = "record_type string, record_id string, target_uri string, refers_to string, payload_digest string, payload_length bigint, payload binary"
HEADERS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "payload_digest": "WARC-Payload-Digest",
}
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CHUNK = 1 << 16
HTTP_END = re.compile(rb"\r?\n\r?\n")

#: Smaller payloads are always stored; a revisit record would save nothing.
LEAST_SHARED_BYTES = 100


def header_block(first: str, fields: dict[str, str | None]) -> bytes:
    """Header lines; line breaks in a value would end the header and become spaces, and missing values are left out."""
    lines = [first, *(f"{name}: {' '.join(value.splitlines())}" for name, value in fields.items() if value is not None)]
    return "\r\n".join(lines).encode() + b"\r\n\r\n"


def parsed_headers(block: bytes) -> dict[str, str]:
    lines = block.decode("utf-8", "replace").replace("\r\n", "\n").split("\n")[1:]
    return {name.strip().lower(): value.strip() for name, found, value in (line.partition(":") for line in lines) if found}


def length_in(headers: dict[str, str], otherwise: int = 0) -> int:
    """The first number of the Content-Length header."""
    found = re.match(r"[0-9]+", headers.get("content-length", ""))
    return int(found[0]) if found else otherwise


def gzip_member(record: bytes) -> bytes:
    """The record as a gzip member that states its own length (subfield ``sl``: compressed, then inflated)."""
    deflate = zlib.compressobj(1, zlib.DEFLATED, -15)
    body = deflate.compress(record) + deflate.flush()
    start = b"\x1f\x8b\x08\x04" + bytes(6) + struct.pack("<H2sHII", 12, b"sl", 8, 24 + len(body) + 8, len(record) & 0xFFFFFFFF)
    return start + body + struct.pack("<II", zlib.crc32(record), len(record) & 0xFFFFFFFF)


class Records:
    """A file's records in order: headers first, then the content if it is asked for."""

    def __init__(self, file: pa.NativeFile, compressed: bool) -> None:
        self.file, self.compressed = file, compressed
        self.held = b""  # bytes that were read, and inflated, ahead
        self.inflate = None
        self.member_end = None

    def more(self) -> bool:
        """Read on; False at the end of the file."""
        if not self.compressed:
            data = self.file.read(CHUNK)
            self.held += data
            return bool(data)
        while True:
            if self.inflate is None or self.inflate.eof:
                data = self.inflate.unused_data if self.inflate else b""
                start = self.file.tell() - len(data)
                data += self.file.read(CHUNK) if len(data) < 24 else b""
                if not data:
                    return False
                self.inflate, self.member_end = zlib.decompressobj(31), None
                if len(data) >= 24 and data[3] == 4 and data[12:16] == b"sl\x08\x00":
                    self.member_end = start + struct.unpack("<I", data[16:20])[0]
            else:
                data = self.inflate.unconsumed_tail or self.file.read(CHUNK)
                if not data:
                    raise EOFError("the archive ends inside a record")
            out = self.inflate.decompress(data, CHUNK)
            if out:
                self.held += out
                return True

    def until(self, mark: bytes) -> bytes | None:
        searched = 0
        while (end := self.held.find(mark, searched)) < 0:
            searched = max(0, len(self.held) - len(mark))
            if not self.more():
                return None
        block, self.held = self.held[:end], self.held[end + len(mark) :]
        return block

    def take(self, size: int) -> bytes:
        parts = [self.held]
        length = len(self.held)
        while length < size:
            self.held = b""
            if not self.more():
                raise EOFError("the archive ends inside a record")
            parts.append(self.held)
            length += len(self.held)
        data = b"".join(parts)
        self.held = data[size:]
        return data[:size]

    def skip(self, size: int) -> None:
        """Pass over the rest of a record, by its member's length where that is known."""
        if self.member_end is not None:
            self.file.seek(self.member_end)
            self.held, self.inflate = b"", None
        elif not self.compressed and size > len(self.held):
            self.file.seek(self.file.tell() + size - len(self.held))
            self.held = b""
        else:
            while size > len(self.held):
                size -= len(self.held)
                self.held = b""
                if not self.more():
                    raise EOFError("the archive ends inside a record")
            self.held = self.held[size:]


@dataclass
class ArchiveFile(InputPartition):
    path: str


class WarcReader(DataSourceReader):
    def __init__(self, path: str, with_payload: bool) -> None:
        self.path, self.with_payload = path, with_payload
        self.wanted: dict[str, set[str]] = {}

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        """Take equality tests on header columns; Spark applies the rest."""
        for test in filters:
            column = test.attribute[0] if isinstance(test, (EqualTo, In)) and len(test.attribute) == 1 else None
            if column not in HEADERS:
                yield test
                continue
            values = {test.value} if isinstance(test, EqualTo) else set(test.value)
            self.wanted[column] = self.wanted.get(column, values) & values

    def partitions(self) -> list[ArchiveFile]:
        files, root = fs.FileSystem.from_uri(self.path)
        found = files.get_file_info(fs.FileSelector(root, recursive=True)) if files.get_file_info(root).type == fs.FileType.Directory else [files.get_file_info(root)]
        return [ArchiveFile(x.path) for x in found if x.type == fs.FileType.File and x.base_name[0] not in "._" and x.size]

    def read(self, partition: ArchiveFile) -> Iterator[tuple]:
        """The records of a file; one that ends inside a record gives those before it."""
        files, _ = fs.FileSystem.from_uri(self.path)
        with files.open_input_file(partition.path) as file, contextlib.suppress(EOFError):
            records = Records(file, partition.path.endswith(".gz"))
            while (block := records.until(b"\r\n\r\n")) is not None:
                headers = parsed_headers(block.lstrip())
                size = length_in(headers)
                row = {column: headers.get(name.lower()) for column, name in HEADERS.items()}
                if any(row[column] not in values for column, values in self.wanted.items()):
                    records.skip(size + 4)
                    continue
                start, payload = b"", None
                length = size
                if headers.get("content-type", "").startswith("application/http"):
                    # The HTTP header is looked for inside the record; without its end all of the record is payload.
                    while not (end := HTTP_END.search(start)) and len(start) < size:
                        start += records.take(min(CHUNK, size - len(start)))
                    header = start[: end.end()] if end else b""
                    start = start[len(header) :]
                    size -= len(header)
                    length = length_in(parsed_headers(header), size) if row["record_type"] == "revisit" else size
                if self.with_payload and row["record_type"] != "revisit":
                    payload = start + records.take(size - len(start))
                    records.take(4)
                else:
                    records.skip(size - len(start) + 4)
                yield (*row.values(), length, payload)


@dataclass
class WrittenFile(WriterCommitMessage):
    name: str | None


class WarcWriter(DataSourceArrowWriter):
    """Each task writes one file under a hidden name; the files of the tasks that count are then given their names."""

    def __init__(self, path: str) -> None:
        self.path = path

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WrittenFile:
        files, root = fs.FileSystem.from_uri(self.path)
        now = datetime.datetime.now(datetime.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
        name, file = None, None
        for batch in iterator:
            for i in range(batch.num_rows):
                if file is None:
                    name = f"{uuid.uuid4().hex}.warc.gz"
                    files.create_dir(root, recursive=True)
                    file = files.open_output_stream(f"{root}/_{name}", compression=None)
                row = {column: batch.column(column)[i].as_py() for column in batch.schema.names}
                payload = row["payload"] or b""
                http = header_block("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8", "Content-Length": str(row["payload_length"])})
                fields = {header: row[column] for column, header in HEADERS.items()}
                fields |= {"WARC-Date": now, "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(http) + len(payload))}
                if row["record_type"] == "revisit":
                    fields["WARC-Profile"] = SAME_PAYLOAD
                file.write(gzip_member(header_block("WARC/1.1", fields) + http + payload + b"\r\n\r\n"))
        if file is not None:
            file.close()
        return WrittenFile(name)

    def commit(self, messages: list[WrittenFile | None]) -> None:
        files, root = fs.FileSystem.from_uri(self.path)
        for message in messages:
            if message is not None and message.name:
                files.move(f"{root}/_{message.name}", f"{root}/{message.name}")

    def abort(self, messages: list[WrittenFile | None]) -> None:
        """Files of a failed job keep their hidden names, which readers pass over."""


class WarcSource(DataSource):
    """Options: ``path`` (a file or folder), and ``payload``, ``false`` to read headers only."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options["path"], self.options.get("payload", "true").lower() != "false")

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        return WarcWriter(self.options["path"])


def register(spark: SparkSession) -> None:
    """Make the format ``warc`` known to the session and let it push filters into Python data sources.

    Spark keeps the filters of a query with the DataFrame that ``load`` returned. Load an archive anew for a query with
    other filters, or store what was read.
    """
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def with_revisits(records: DataFrame) -> DataFrame:
    """``id``, ``uri`` and ``content`` as WARC records, with each shared payload stored once.

    Of records with equal payloads of 100 bytes or more the one with the smallest id is the response and the others
    revisit it. Null contents are empty, and several records under the smallest id are all responses.
    """
    content = F.coalesce(F.col("content").cast("binary"), F.lit(b""))
    full = records.select("id", "uri", content.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    shared = full.where(F.length("payload") >= LEAST_SHARED_BYTES).groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1")
    # Stored first, so that its size is known: a small table is sent to the payloads instead of moving them.
    shared = stored(shared.select("digest", "first"), "shared-payloads")
    urn = lambda column: F.concat(F.lit("<urn:record:"), column.cast("string"), F.lit(">"))
    revisit = F.col("first").isNotNull() & (F.col("id") != F.col("first"))
    return full.join(shared, "digest", "left").select(
        F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        urn(F.col("id")).alias("record_id"),
        F.col("uri").cast("string").alias("target_uri"),
        F.when(revisit, urn(F.col("first"))).alias("refers_to"),
        F.concat(F.lit("sha256:"), "digest").alias("payload_digest"),
        F.length("payload").cast("long").alias("payload_length"),
        F.when(~revisit, F.col("payload")).alias("payload"),
    )


def archive_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every web page, read the archives back and say what each record holds.

    Length and digest of a response are those of the payload that was read, not of its headers.
    """
    register(spark)
    pages = read(spark, tables_dir, "pages").select(F.col("page_id").alias("id"), F.col("url").alias("uri"), F.col("html").alias("content"))
    path = work_dir(spark, "archives")
    with_revisits(pages).write.format("warc").mode("append").save(path)
    number = lambda column: F.regexp_extract(column, "<urn:record:(.*)>", 1).cast("long")
    found = spark.read.format("warc").load(path).select(
        number("record_id").alias("page_id"),
        F.coalesce(F.length("payload").cast("long"), "payload_length").alias("payload_bytes"),
        F.coalesce(F.sha2("payload", 256), F.regexp_replace("payload_digest", "^sha256:", "")).alias("payload_digest"),
        "record_type",
        number("refers_to").alias("refers_to"),
        "target_uri",
    )
    return stored(found, "archived-pages")
