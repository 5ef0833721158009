"""Web pages in WARC archives: a Spark data source that reads and writes them.

Each record that is written is a gzip member that states its own packed length, so a reader
inflates a record's headers first and steps over the rest of records it doesn't want.  Gzip
archives of other tools don't say where a record ends: they are inflated from start to end,
but payloads that aren't wanted are dropped piece by piece.
"""

from __future__ import annotations

import base64
import gzip
import json
import struct
import uuid
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.datasource import (DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In, InputPartition,
                                    WriterCommitMessage)
from pyspark.sql.types import StructType

SCHEMA = ("page_id long, record_type string, url string, payload_bytes long, payload_digest string, refers_to long, "
          "payload binary")
#: Payloads shorter than this are stored each time.
SHORTEST_REVISIT = 1000
FILE_BYTES = 256 << 20
LISTED = "_committed-"
#: Start of the gzip extra field that holds a member's packed length.
_STATED = struct.pack("<H2sH", 8, b"sl", 4)
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _member(head: bytes, body: bytes) -> bytes:
    """One gzip member whose extra field ``sl`` holds its whole packed length."""
    packer = zlib.compressobj(6, zlib.DEFLATED, -15)
    packed = packer.compress(head) + packer.flush(zlib.Z_SYNC_FLUSH) + packer.compress(body) + packer.flush()
    length = 12 + 8 + len(packed) + 8
    return (struct.pack("<4BI2B", 31, 139, 8, 4, 0, 0, 255) + _STATED + struct.pack("<I", length) + packed
            + struct.pack("<2I", zlib.crc32(body, zlib.crc32(head)), (len(head) + len(body)) & 0xFFFFFFFF))


def _record(row: dict, date: str) -> bytes:
    """A response with its payload, or a revisit with the headers of the response only."""
    payload = row["payload"] or b""
    http = f"HTTP/1.1 200 OK\r\nContent-Length: {row['payload_bytes']}\r\n\r\n".encode()
    block = http + payload if row["record_type"] == "response" else http
    digest = base64.b32encode(bytes.fromhex(row["payload_digest"])).decode()
    head = {"WARC-Type": row["record_type"], "WARC-Record-ID": f"<urn:page:{row['page_id']}>", "WARC-Date": date,
            "WARC-Target-URI": None if row["url"] is None else row["url"].replace("\r", "%0D").replace("\n", "%0A"),
            "WARC-Payload-Digest": f"sha1:{digest}"}
    if row["record_type"] == "revisit":
        head |= {"WARC-Profile": _PROFILE, "WARC-Refers-To": f"<urn:page:{row['refers_to']}>"}
    head |= {"Content-Type": "application/http;msgtype=response", "Content-Length": len(block)}
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items() if v is not None)
    return _member(f"WARC/1.1\r\n{lines}\r\n".encode() + http, block[len(http):] + b"\r\n\r\n")


def _page(name: str | None) -> int | None:
    number = (name or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number.lstrip("-").isdigit() else None


def _sha1(digest: str | None) -> str | None:
    """A labelled digest in lower-case hex; null if there is none or it is of another kind."""
    kind, _, code = (digest or "").partition(":")
    if kind.lower() != "sha1" or len(code) not in (32, 40):
        return None
    return code.lower() if len(code) == 40 else base64.b32decode(code, casefold=True).hex()


def _fields(lines: list[bytes]) -> dict[str, str]:
    """Header fields by lower-case name."""
    named = (line.decode(errors="replace").partition(":") for line in lines)
    return {name.strip().lower(): value.strip() for name, _, value in named}


def _row(fields: dict[str, str], payload_bytes: int | None) -> dict:
    return {"page_id": _page(fields.get("warc-record-id")), "record_type": fields.get("warc-type"),
            "url": fields.get("warc-target-uri"), "payload_bytes": payload_bytes,
            "payload_digest": _sha1(fields.get("warc-payload-digest")), "refers_to": _page(fields.get("warc-refers-to"))}


def _sized_records(f) -> Iterator[tuple[dict, Callable[[], bytes]]]:
    """Each record's headers, and a function that reads its payload, where members state their length."""
    at, end = 0, f.size()
    while at < end:
        f.seek(at)
        length = struct.unpack("<I", f.read(20)[16:])[0]
        packed, unpacker, text = length - 28, zlib.decompressobj(-15), b""
        while text.count(b"\r\n\r\n") < 2 and packed > 0:
            part = f.read(min(packed, 1024))
            packed -= len(part)
            text += unpacker.decompress(part)
        head, http, begun = text.split(b"\r\n\r\n", 2)
        size = int(_fields(http.split(b"\r\n")[1:])["content-length"])
        yield (_row(_fields(head.split(b"\r\n")[1:]), size),
               lambda: (begun + unpacker.decompress(f.read(packed)))[:size])
        at += length


def _header_lines(stream, most: int = -1) -> tuple[list[bytes], int]:
    """Lines up to an empty one, of ``most`` bytes in all, and the bytes read."""
    lines, n = [], 0
    while n != most and (line := stream.readline(most - n if most >= 0 else -1)):
        n += len(line)
        if not line.strip():
            break
        lines.append(line)
    return lines, n


def _other_records(f) -> Iterator[tuple[dict, Callable[[], bytes]]]:
    """The same for gzip archives of any tool; an HTTP message's payload is what follows its headers."""
    f.seek(0)
    with gzip.GzipFile(fileobj=f) as stream:
        while line := stream.readline():
            if not line.strip():  # records end with empty lines
                continue
            fields = _fields(_header_lines(stream)[0])
            left, http = int(fields["content-length"]), {}
            if fields.get("content-type", "").lower().startswith("application/http"):
                lines, n = _header_lines(stream, left)
                left, http = left - n, _fields(lines[1:])
            end = stream.tell() + left
            size = left
            if fields.get("warc-type") == "revisit":  # its payload is elsewhere
                size = int(http["content-length"]) if http.get("content-length", "").isdigit() else None
            yield _row(fields, size), lambda: stream.read(left)
            while stream.tell() < end and stream.read(min(end - stream.tell(), 1 << 20)):
                pass


@dataclass
class Written(WriterCommitMessage):
    files: list[str]


class Writer(DataSourceArrowWriter):
    """Each task writes files under new names; only those of tasks that ended well are listed."""

    def __init__(self, folder: str, date: str):
        self.folder, self.date = folder, date

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        store, root = FileSystem.from_uri(self.folder)
        store.create_dir(root)
        files, out = [], None
        for batch in iterator:
            for i in range(batch.num_rows):
                if out is None or out.tell() > FILE_BYTES:
                    if out is not None:
                        out.close()
                    files.append(f"{uuid.uuid4().hex}.warc.gz")
                    out = store.open_output_stream(f"{root}/{files[-1]}", compression=None)
                out.write(_record(batch.slice(i, 1).to_pylist()[0], self.date))
        if out is not None:
            out.close()
        return Written(files)

    def commit(self, messages: list[Written | None]) -> None:
        store, root = FileSystem.from_uri(self.folder)
        store.create_dir(root)
        with store.open_output_stream(f"{root}/{LISTED}{uuid.uuid4().hex}.json") as out:
            out.write(json.dumps([f for m in messages if m for f in m.files]).encode())


@dataclass
class Archive(InputPartition):
    path: str


class Reader(DataSourceReader):
    """One partition per archive file; equality on record headers is tested before a payload is inflated."""

    def __init__(self, folder: str, columns: list[str]):
        self.folder, self.columns, self.wanted = folder, columns, []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for f in filters:
            if isinstance(f, (EqualTo, In)) and f.attribute[0] != "payload":
                self.wanted.append((f.attribute[0], {f.value} if isinstance(f, EqualTo) else set(f.value)))
            else:
                yield f

    def partitions(self) -> list[Archive]:
        store, root = FileSystem.from_uri(self.folder)
        names = [x.base_name for x in store.get_file_info(FileSelector(root))]
        lists = [name for name in names if name.startswith(LISTED)]
        if lists:
            names = []
            for name in lists:
                with store.open_input_stream(f"{root}/{name}") as f:
                    names += json.loads(f.read())
        return [Archive(f"{root}/{name}") for name in sorted(names) if name.endswith(".warc.gz")]

    def read(self, partition: Archive | None) -> Iterator[tuple]:
        if partition is None:  # the archive has no files
            return
        store, _ = FileSystem.from_uri(self.folder)
        with store.open_input_file(partition.path) as f:
            for row, payload in _sized_records(f) if f.read(16)[10:] == _STATED else _other_records(f):
                if all(row[name] in values for name, values in self.wanted):
                    if "payload" in self.columns:
                        row["payload"] = None if row["record_type"] == "revisit" else payload()
                    yield tuple(row.get(name) for name in self.columns)


class WarcSource(DataSource):
    """``spark.read.format("warc")``; leave ``payload`` out of the schema to read headers only."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> Reader:
        return Reader(self.options["path"], schema.names)

    def writer(self, schema: StructType, overwrite: bool) -> Writer:
        return Writer(self.options["path"], self.options.get("date", "1970-01-01T00:00:00Z"))


def page_records(pages: DataFrame) -> DataFrame:
    """WARC records of ``page_id, url, html`` rows.

    Of equal payloads of at least ``SHORTEST_REVISIT`` bytes, the page with the largest id
    is a response and the others revisit it.  A null html is an empty payload; rows that
    repeat the largest id are all responses, and null ids are responses too.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload).alias("payload_digest"),
                        F.octet_length(payload).cast("long").alias("payload_bytes"))
    first = (rows.where(F.col("payload_bytes") >= SHORTEST_REVISIT).groupBy("payload_digest")
             .agg(F.max("page_id").alias("kept"), F.count("*").alias("n")).where("n > 1").drop("n"))
    again = F.col("page_id") < F.col("kept")
    return rows.join(first, "payload_digest", "left").select(
        "page_id", F.when(again, "revisit").otherwise("response").alias("record_type"), "url", "payload_bytes",
        "payload_digest", F.when(again, F.col("kept")).alias("refers_to"),
        F.when(again, None).otherwise(F.col("payload")).alias("payload"))


def write_archive(pages: DataFrame, folder: str) -> None:
    """Write one record per page to new archive files in ``folder``."""
    pages.sparkSession.dataSource.register(WarcSource)
    page_records(pages).write.format("warc").mode("append").save(folder)


def read_archive(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """The records in ``folder``; without ``payloads`` none is kept.

    Gzip archives of other tools are read too, with all their record types.  ``page_id`` and
    ``refers_to`` are null there, as is a digest that isn't stated as SHA-1; a payload is the body of
    an HTTP message as it was sent, or else the whole block.  A damaged archive fails the job.
    """
    spark.dataSource.register(WarcSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    columns = SCHEMA if payloads else SCHEMA.rpartition(",")[0]
    return spark.read.format("warc").schema(columns).load(folder)
