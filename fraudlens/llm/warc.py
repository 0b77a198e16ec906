"""Web archives (WARC 1.1) as a Spark data source.

Records are compressed one by one, and an extra field of each gzip header tells
the compressed length. A reader unpacks the first bytes of a record to parse its
headers, applies the pushed filters, and jumps over a payload that is filtered
out or not asked for. Files are planned into partitions of bounded size.

``register_warc(spark)`` makes the format known; then ``spark.read.format("warc")
.load(folder)`` and ``df.write.format("warc").save(folder)`` work.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import urllib.parse
import uuid
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In, InputPartition, IsNotNull, StringStartsWith,
    WriterCommitMessage)
from pyspark.sql.types import StructType

from fraudlens.llm.storage import locate, new_file, open_file
from fraudlens.session import stage_table

#: What a record gives; payload is null for revisits.
RECORD = "record_type string, record_id string, refers_to string, url string, payload_digest string, payload_bytes long, payload binary"
HEADERS = {"record_type": "WARC-Type", "record_id": "WARC-Record-ID", "refers_to": "WARC-Refers-To",
           "url": "WARC-Target-URI", "payload_digest": "WARC-Payload-Digest"}
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

#: gzip with an extra field: sub-field "sl" holds the lengths of the packed and the plain record.
_GZIP = struct.Struct("<4s4x2sHccHII")
_START = b"\x1f\x8b\x08\x04"


def payload_digest(payload: bytes) -> str:
    """SHA-1 in base 32, as archives state it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def pack_record(headers: dict[str, str | None], block: bytes) -> bytes:
    """A record with its length, compressed on its own. Headers without a value are left out."""
    lines = [f"{k}: {v}" for k, v in headers.items() if v is not None]
    plain = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""]).encode() + block + b"\r\n\r\n"
    squeeze = zlib.compressobj(1, zlib.DEFLATED, -15)
    body = squeeze.compress(plain) + squeeze.flush() + struct.pack("<II", zlib.crc32(plain), len(plain) & 0xFFFFFFFF)
    return _GZIP.pack(_START, b"\x00\xff", 12, b"s", b"l", 8, _GZIP.size + len(body), len(plain) & 0xFFFFFFFF) + body


def _one_line(url: str | None) -> str | None:
    """Control characters and blanks at the ends would break a header."""
    if url is None:
        return None
    return "".join(urllib.parse.quote(c) if c < " " or c in "\x7f\x85  " else c for c in url)


class WarcWriter(DataSourceArrowWriter):
    """Writes a file for each task, complete or not at all."""

    def __init__(self, folder: str, date: str):
        self._folder, self._date, self._run = folder.rstrip("/"), date, uuid.uuid4().hex[:12]

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WriterCommitMessage:
        out = None
        path = f"{self._folder}/{self._run}-{TaskContext.get().partitionId():06d}.warc.gz"
        for batch in iterator:
            if out is None and batch.num_rows:
                opened = new_file(path)
                out = opened.__enter__()
            for row in batch.to_pylist():
                out.write(self.record(row))
        if out is not None:
            opened.__exit__(None, None, None)
        return WriterCommitMessage()

    def record(self, row: dict) -> bytes:
        """A response with its payload, or a revisit that states only the payload's length."""
        revisit = row["record_type"] == "revisit"
        http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['payload_bytes']}\r\n\r\n"
        return pack_record({
            "WARC-Type": row["record_type"], "WARC-Record-ID": row["record_id"], "WARC-Date": self._date,
            "WARC-Target-URI": _one_line(row["url"]), "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(row["sha1"])).decode(),
            "WARC-Profile": REVISIT if revisit else None, "WARC-Refers-To": row["refers_to"],
            "Content-Type": "application/http; msgtype=response"}, http.encode() + (b"" if revisit else row["payload"] or b""))


@dataclass
class Files(InputPartition):
    """Archive files that one task reads."""

    paths: list[str]


class WarcReader(DataSourceReader):
    """Reads the asked columns of the records that pass the pushed filters."""

    def __init__(self, folder: str, columns: list[str], partition_bytes: int, verify: bool):
        self._folder, self._columns, self._most, self._verify = folder.rstrip("/"), columns, partition_bytes, verify
        self._filters: list[Filter] = []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        """Take equality, membership and prefix tests on header fields."""
        for f in filters:
            if isinstance(f, (EqualTo, In, IsNotNull, StringStartsWith)) and len(f.attribute) == 1 and f.attribute[0] in HEADERS:
                self._filters.append(f)
            else:
                yield f

    def _wanted(self, record: dict) -> bool:
        def passes(f: Filter) -> bool:
            value = record[f.attribute[0]]
            if value is None or isinstance(f, IsNotNull):
                return value is not None
            return value.startswith(f.value) if isinstance(f, StringStartsWith) else value in (f.value if isinstance(f, In) else (f.value,))
        return all(map(passes, self._filters))

    def partitions(self) -> Sequence[InputPartition]:
        store, path = locate(self._folder)
        plan, size = [Files([])], 0
        for info in sorted(store.get_file_info(fs.FileSelector(path, recursive=True, allow_not_found=True)), key=lambda i: i.path):
            if info.is_file and info.path.endswith(".warc.gz"):
                if plan[-1].paths and size + info.size > self._most:
                    plan.append(Files([]))
                    size = 0
                plan[-1].paths.append(self._folder + info.path[len(path.rstrip("/")):])
                size += info.size
        return plan

    def read(self, partition: Files) -> Iterator[tuple]:
        for path in partition.paths:
            with open_file(path) as file:
                while start := file.read(_GZIP.size):
                    yield from self._record(file, start)

    def _record(self, file, start: bytes) -> Iterator[tuple]:
        magic, _, extra, s, l, _, packed, _ = _GZIP.unpack(start)
        if magic != _START or (extra, s, l) != (12, b"s", b"l"):
            raise ValueError("a record without its length")
        end = file.tell() + packed - len(start)
        unpack = zlib.decompressobj(-15)
        plain = b""

        def more(least: int) -> None:
            """Unpack at least so many further bytes, if the record has them."""
            nonlocal plain
            parts = []
            while least > 0 and not unpack.eof:
                data = unpack.unconsumed_tail or file.read(min(max(4096, least // 4), end - file.tell()))
                parts.append(unpack.decompress(data, max(8192, least)))
                least -= len(parts[-1])
            plain += b"".join(parts)

        def headers(begin: int) -> tuple[dict[str, str], int]:
            """The header lines from a place on, and where their block ends."""
            while (stop := plain.find(b"\r\n\r\n", begin)) < 0 and not unpack.eof:
                more(1)
            return dict(x.split(": ", 1) for x in plain[begin:stop].decode().split("\r\n")[1:]), stop + 4

        fields, block = headers(0)
        record = {name: fields.get(field) for name, field in HEADERS.items()}
        record["payload_digest"] = (record["payload_digest"] or "").removeprefix("sha1:") or None
        if self._wanted(record):
            http, payload = headers(block)
            record |= {"payload_bytes": int(http["Content-Length"]), "payload": None}
            if record["record_type"] == "response" and (self._verify or "payload" in self._columns):
                until = block + int(fields["Content-Length"])
                more(until - len(plain))
                record["payload"] = plain[payload:until]
                if payload_digest(record["payload"]) != record["payload_digest"]:
                    raise ValueError(f"the payload of {record['record_id']} is damaged")
            yield tuple(record[c] for c in self._columns)
        file.seek(end)


class WarcSource(DataSource):
    """The ``warc`` format.

    Options: ``path``; for reading ``partition_bytes`` (128 MB) and ``verify``, which
    checks payloads even if their column isn't asked for; for writing ``date``, the
    WARC-Date of the records.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return RECORD

    def reader(self, schema: StructType) -> DataSourceReader:
        return WarcReader(self.options["path"], schema.names, int(self.options.get("partition_bytes", 128 << 20)),
                          self.options.get("verify", "false").lower() == "true")

    def writer(self, schema: StructType, overwrite: bool) -> DataSourceArrowWriter:
        if overwrite:
            raise ValueError("archives are only added to; write to a new folder")
        return WarcWriter(self.options["path"], self.options.get("date", "2000-01-01T00:00:00Z"))


def register_warc(spark: SparkSession) -> None:
    """Make the format known to a session and let filters reach it."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def archive_pages(pages: DataFrame, folder: str, *, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                  least_revisit_bytes: int = 0, date: str = "2000-01-01T00:00:00Z") -> None:
    """Write a record for each page; a payload that several pages share is stored once.

    Of pages with equal payloads, the one with the smallest id becomes a response
    and the others revisits that refer to it. Payloads under ``least_revisit_bytes``
    are always responses. Null html is an empty payload. Rows that repeat the
    smallest id are responses too; pages without an id refer to others but nothing
    refers to them, and if no page of a payload has an id, all are responses. Other
    columns are ignored.
    """
    register_warc(pages.sparkSession)
    payload = F.encode(F.coalesce(F.col(html_col).cast("string"), F.lit("")), "utf-8")
    rows = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).cast("string").alias("url"), payload.alias("payload")
                        ).withColumn("sha1", F.sha1("payload")).withColumn("payload_bytes", F.octet_length("payload").cast("long"))
    shared = stage_table(rows.where(F.col("payload_bytes") >= least_revisit_bytes).groupBy("sha1").agg(
        F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1 and first is not null").drop("n"), "shared-payloads")
    name = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(c.cast("string"), F.lit("")), F.lit(">"))
    refers = F.when(F.col("first").isNotNull() & (F.col("payload_bytes") >= least_revisit_bytes) & ~F.col("page_id").eqNullSafe(F.col("first")), name(F.col("first")))
    (rows.join(shared, "sha1", "left").select("url", "payload", "sha1", "payload_bytes", name(F.col("page_id")).alias("record_id"), refers.alias("refers_to"))
     .select(F.when(F.col("refers_to").isNull(), "response").otherwise("revisit").alias("record_type"), "record_id", "refers_to", "url", "sha1", "payload_bytes",
             F.when(F.col("refers_to").isNull(), F.col("payload")).alias("payload"))
     .write.format("warc").option("date", date).mode("append").save(folder))


def read_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The archived pages' records by page id, every stored payload checked against its digest."""
    register_warc(spark)
    number = lambda c: F.regexp_extract(c, "^<urn:page:(-?[0-9]+)>$", 1).try_cast("long")
    records = spark.read.format("warc").schema(
        "record_id string, payload_bytes long, payload_digest string, record_type string, refers_to string").option("verify", "true").load(folder)
    return records.select(number(F.col("record_id")).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                          number(F.col("refers_to")).alias("refers_to"))
