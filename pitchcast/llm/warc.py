"""WARC archives as a Spark data source, format ``warc``.

Writing takes rows with the columns of ``SCHEMA`` and makes one compressed file per task,
one gzip member per record as the format recommends. Each member's header also holds its
compressed length, so a reader can jump to the next record. A task that is run again writes a
new file. When all tasks have ended, a list of the valid files is written, and readers go by
that list.

Reading plans one partition per file. For each record only the first bytes are decompressed,
up to the end of its headers. Equality filters on any header column are pushed down and
checked at this point. The payload is decoded only for records that pass, and not at all with
``option("payload", "false")``.

Pushing filters down needs ``spark.sql.python.filterPushdown.enabled``, which ``open_archive``
sets.

A null payload is written as an empty one and a null header is left out. Record ids are made
of the caller's page ids. Line breaks in addresses are written as ``%0A`` and ``%0D``.
"""

from __future__ import annotations

import base64
import json
import struct
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (DataSource, DataSourceReader, DataSourceWriter, EqualTo, Filter,
                                    InputPartition, WriterCommitMessage)
from pyspark.sql.types import StringType

from pitchcast.llm.tables import read_table, settled
from pitchcast.session import run_dir

PAGES = "pages"
FILE_LIST = "_archives.json"
LEAST_REVISIT_BYTES = 0
SCHEMA = ("record_type string, page_id long, refers_to long, target_uri string, record_date string, "
          "payload_digest string, payload_bytes long, payload binary")

_ID = "<urn:page:{}>"
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_FIRST_BYTES = 4096
# gzip member header with an extra field: its length, the mark "sl", the size of what follows,
# and the lengths of the compressed member and of the record.
_MEMBER = struct.Struct("<10sH2sHII")
_GZIP = b"\x1f\x8b\x08\x04\0\0\0\0\0\xff"
_HEADERS = {"WARC-Type": "record_type", "WARC-Record-ID": "page_id", "WARC-Refers-To": "refers_to",
            "WARC-Target-URI": "target_uri", "WARC-Date": "record_date",
            "WARC-Payload-Digest": "payload_digest", "X-Payload-Length": "payload_bytes"}
_COLUMNS = [*_HEADERS.values(), "payload"]


def _store(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path)


def record_bytes(row) -> bytes:
    """One record as a gzip member."""
    payload = bytes(row["payload"] or b"")
    block = _HTTP + payload if row["record_type"] == "response" else _HTTP
    lines = ["WARC/1.1"]
    for header, column in _HEADERS.items():
        value = row[column]
        if value is None:
            continue
        if column in ("page_id", "refers_to"):
            value = _ID.format(value)
        value = str(value).replace("\n", "%0A").replace("\r", "%0D")
        lines.append(f"{header}: {'sha1:' * (column == 'payload_digest')}{value}")
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    record = "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"
    packer = zlib.compressobj(1, zlib.DEFLATED, -zlib.MAX_WBITS)
    packed = packer.compress(record) + packer.flush()
    end = struct.pack("<II", zlib.crc32(record), len(record) & 0xFFFFFFFF)
    size = _MEMBER.size + len(packed) + len(end)
    return _MEMBER.pack(_GZIP, 12, b"sl", 8, size, len(record) & 0xFFFFFFFF) + packed + end


def _parsed(head: bytes) -> dict:
    found = dict.fromkeys(_COLUMNS)
    for line in head.decode().split("\r\n")[1:]:
        name, _, value = line.partition(": ")
        column = _HEADERS.get(name)
        if column in ("page_id", "refers_to"):
            found[column] = int(value.removeprefix("<urn:page:").removesuffix(">"))
        elif column == "payload_bytes":
            found[column] = int(value)
        elif column:
            found[column] = value.removeprefix("sha1:") if column == "payload_digest" else value
    return found


def read_records(file, wanted: dict, with_payload: bool) -> Iterator[tuple]:
    """The records of an archive whose headers equal ``wanted``."""
    while start := file.read(_MEMBER.size):
        _, _, _, _, size, _ = _MEMBER.unpack(start)
        packed = file.read(size - _MEMBER.size)
        unpacker = zlib.decompressobj(-zlib.MAX_WBITS)
        text = unpacker.decompress(packed, _FIRST_BYTES)
        while b"\r\n\r\n" not in text:
            text += unpacker.decompress(unpacker.unconsumed_tail, _FIRST_BYTES)
        head, _, block = text.partition(b"\r\n\r\n")
        record = _parsed(head)
        if any(record[name] != value for name, value in wanted.items()):
            continue
        if with_payload and record["record_type"] == "response":
            block += unpacker.decompress(unpacker.unconsumed_tail)
            record["payload"] = block.partition(b"\r\n\r\n")[2][:-4]
        yield tuple(record[name] for name in _COLUMNS)


@dataclass
class Archive(InputPartition):
    path: str


class ArchiveReader(DataSourceReader):
    def __init__(self, options):
        self.path = options["path"]
        self.with_payload = options.get("payload", "true").lower() == "true"
        self.wanted: dict = {}

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for f in filters:
            simple = isinstance(f, EqualTo) and len(f.attribute) == 1
            if simple and f.attribute[0] in _HEADERS.values() and f.attribute[0] not in self.wanted:
                self.wanted[f.attribute[0]] = f.value
            else:
                yield f

    def partitions(self) -> list[Archive]:
        store, root = _store(self.path)
        with store.open_input_stream(f"{root}/{FILE_LIST}") as file:
            return [Archive(name) for name in json.loads(file.read())]

    def read(self, partition: Archive) -> Iterator[tuple]:
        if partition is None:
            return
        store, root = _store(self.path)
        with store.open_input_stream(f"{root}/{partition.path}", compression=None,
                                     buffer_size=1 << 20) as file:
            yield from read_records(file, self.wanted, self.with_payload)


@dataclass
class Written(WriterCommitMessage):
    name: str


class ArchiveWriter(DataSourceWriter):
    def __init__(self, options):
        self.path = options["path"]

    def write(self, rows: Iterator) -> Written:
        store, root = _store(self.path)
        store.create_dir(root, recursive=True)
        name = f"{uuid.uuid4().hex}.warc.gz"
        with store.open_output_stream(f"{root}/{name}", compression=None,
                                     buffer_size=1 << 20) as file:
            for row in rows:
                file.write(record_bytes(row))
        return Written(name)

    def commit(self, messages: list[Written | None]) -> None:
        store, root = _store(self.path)
        store.create_dir(root, recursive=True)
        with store.open_output_stream(f"{root}/{FILE_LIST}") as file:
            file.write(json.dumps(sorted(m.name for m in messages if m)).encode())


class WarcSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> ArchiveReader:
        return ArchiveReader(self.options)

    def writer(self, schema, overwrite: bool) -> ArchiveWriter:
        return ArchiveWriter(self.options)


def open_archive(spark: SparkSession, path: str, payload: bool = True) -> DataFrame:
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)
    return spark.read.format("warc").option("payload", str(payload).lower()).load(path)


@F.udf(StringType(), useArrow=True)
def _base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def page_records(pages: DataFrame, least_bytes: int = LEAST_REVISIT_BYTES) -> DataFrame:
    """A record per page: of equal payloads the one with the smallest page id is a response and
    the others refer to it. Payloads under ``least_bytes`` are always responses."""
    payload = F.coalesce(F.encode("html", "UTF-8"), F.lit(b""))
    records = pages.select("page_id", F.col("url").alias("target_uri"), payload.alias("payload"))
    records = records.withColumn("sha1", F.unhex(F.sha1("payload")))
    records = records.withColumn("payload_bytes", F.octet_length("payload").cast("long"))
    # Only digests that occur again take part in the join, one row each.
    first = settled(records.where(F.col("payload_bytes") >= least_bytes).groupBy("sha1").agg(
        F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").select(
            F.col("sha1").alias("_sha1"), "first"))
    again = F.col("first") != F.col("page_id")
    return records.join(first, F.col("sha1") == F.col("_sha1"), "left").select(
        F.when(again, "revisit").otherwise("response").alias("record_type"), "page_id",
        F.when(again, F.col("first")).alias("refers_to"), "target_uri",
        F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("record_date"),
        _base32("sha1").alias("payload_digest"), "payload_bytes",
        F.when(again, F.lit(None)).otherwise(F.col("payload")).alias("payload"))


def write_archive(pages: DataFrame, path: str) -> None:
    """Writes every page as a record below ``path``."""
    pages.sparkSession.dataSource.register(WarcSource)
    page_records(pages).write.format("warc").mode("append").save(path)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the folder's pages to archives and returns what these hold about each page.

    Responses are read with their payload, whose length and digest are computed anew.
    Revisits are read by their headers alone.
    """
    path = run_dir(spark, "archive")
    write_archive(read_table(spark, folder, PAGES), path)
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    stored = open_archive(spark, path).where("record_type = 'response'")
    stored = stored.withColumn("payload_bytes", F.octet_length("payload").cast("long"))
    stored = stored.withColumn("payload_digest", _base32(F.unhex(F.sha1("payload"))))
    revisits = open_archive(spark, path, payload=False).where("record_type = 'revisit'")
    return stored.select(columns).unionByName(revisits.select(columns))
