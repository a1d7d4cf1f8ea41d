"""Web captures in WARC archives, found through a two-level index.

Captures are written as WARC records, each a gzip member of its own. A payload that was
captured before is not stored again: its record is a revisit that refers to the first capture.

The index lists captures in order of reversed-host keys (``com,example)/path``), in compressed
blocks. Each index file ends with a sparse directory, the first key and place of each block. A
search finds its file by the files' key bounds, its block by binary search in the directory,
and its captures by binary search in the block, and then reads just their bytes from the archive.

Archives and index files get names of their own in every attempt of a task, and only what the
finished tasks report is used, so tasks may fail and run again. The folder must be one that
all executors reach by a URI that Arrow's file systems know.

A null page is an empty payload, and a null address has the key "". Rows that repeat an id are
separate captures. Columns other than the three named are ignored.
"""

from __future__ import annotations

import bisect
import gzip
import hashlib
import json
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import lru_cache
from urllib.parse import urlsplit

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ambulytics.llm.tables import read_table, saved, small_batches, type_of
from ambulytics.session import fresh_location

REVISIT_BYTES = 100
BLOCK_CAPTURES = 3000
ARCHIVE_BYTES = 1 << 30
BROADCAST_PAYLOADS = 1_000_000
_LEVEL = 4
_CAPTURE = re.compile(r"<urn:capture:(.*)>")


def url_key(url: str | None) -> str:
    """Address with its host reversed, so that captures of a domain sort together."""
    try:
        parts = urlsplit((url or "").strip())
        host = ",".join(reversed((parts.hostname or "").split(".")))
        port = f":{parts.port}" if parts.port else ""
    except ValueError:
        return url or ""
    if not host:
        return url or ""
    return f"{host}{port}){parts.path or '/'}" + (f"?{parts.query}" if parts.query else "")


def _header(lines: list[tuple[str, object]]) -> bytes:
    text = "".join(f"{name}: {' '.join(str(value).splitlines())}\r\n" for name, value in lines if value is not None)
    return f"WARC/1.1\r\n{text}\r\n".encode("utf-8", "replace")


def warc_record(capture: object, url: str | None, payload: bytes, digest: str, refers_to: object, date: str) -> bytes:
    """One record: a response with its payload, or a revisit of the capture it refers to."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = _header([
        ("WARC-Type", "response" if refers_to is None else "revisit"),
        ("WARC-Record-ID", f"<urn:capture:{capture}>"),
        ("WARC-Date", date),
        ("WARC-Target-URI", url),
        ("WARC-Payload-Digest", f"sha256:{digest}"),
        ("WARC-Refers-To", None if refers_to is None else f"<urn:capture:{refers_to}>"),
        ("WARC-Profile", None if refers_to is None else "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        ("Content-Type", "application/http;msgtype=response"),
        ("Content-Length", len(block)),
    ])
    return gzip.compress(head + block + b"\r\n\r\n", _LEVEL, mtime=0)


def read_record(data: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields and payload of one compressed record."""
    data = zlib.decompress(data, wbits=31)
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[: int(fields["Content-Length"])]
    return fields, block.partition(b"\r\n\r\n")[2]


def _open(folder: str) -> tuple[pafs.FileSystem, str]:
    system, path = pafs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:") else f"file://{folder}")
    system.create_dir(path, recursive=True)
    return system, path


def _archive(folder: str, date: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = _open(folder)
        out, name, at = None, "", 0
        for batch in small_batches(batches, 2):
            rows = []
            for capture, url, page, digest, first in zip(*batch.columns, strict=True):
                if out is None or at > ARCHIVE_BYTES:
                    if out is not None:
                        out.close()
                    name, at = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = system.open_output_stream(f"{path}/{name}", compression=None)
                record = warc_record(
                    capture.as_py(), url.as_py(), (page.as_py() or "").encode("utf-8", "replace"), digest.as_py(), first.as_py(), date
                )
                out.write(record)
                rows.append((url_key(url.as_py()), name, at, len(record)))
                at += len(record)
            columns = list(zip(*rows, strict=True)) or [()] * 4
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.string(), pa.int64(), pa.int64()), strict=True)],
                ["key", "archive", "at", "size"],
            )
        if out is not None:
            out.close()

    return run


def write_archives(
    pages: DataFrame, folder: str, id_column: str = "page_id", url_column: str = "url", html_column: str = "html"
) -> DataFrame:
    """Write every page as a record under folder; returns where each is: key, archive, at, size."""
    html = F.coalesce(F.col(html_column), F.lit(""))
    rows = pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url"), html.alias("html"), F.sha2(html, 256).alias("digest"))
    seen = (
        rows.where(F.octet_length("html") >= REVISIT_BYTES).groupBy("digest")
        .agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    )
    seen = saved(seen, "repeated-payloads")
    if seen.count() <= BROADCAST_PAYLOADS:
        seen = F.broadcast(seen)
    refers_to = F.when(F.col("id").eqNullSafe(F.col("first")), None).otherwise(F.col("first"))
    records = rows.join(seen, "digest", "left").select("id", "url", "html", "digest", refers_to.alias("first"))
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    return saved(records.mapInArrow(_archive(folder, date), "key string, archive string, at bigint, size bigint"), "captures")


def _index_files(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines: list[tuple[str, str]] = []
        directory: list[tuple[str, int, int]] = []
        out, name, at, last = None, f"{uuid.uuid4().hex}.idx", 0, ""

        def flush() -> None:
            nonlocal out, at
            if out is None:
                system, path = _open(folder)
                out = system.open_output_stream(f"{path}/{name}", compression=None)
            block = gzip.compress(json.dumps(lines).encode(), _LEVEL, mtime=0)
            out.write(block)
            directory.append((lines[0][0], at, len(block)))
            at += len(block)
            lines.clear()

        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                lines.append(row)
                last = row[0]
                if len(lines) == BLOCK_CAPTURES:
                    flush()
        if lines:
            flush()
        if directory:
            end = gzip.compress(json.dumps(directory).encode(), _LEVEL, mtime=0)
            out.write(end + len(end).to_bytes(8, "little"))
            out.close()
            yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (name, directory[0][0], last)], ["file", "first_key", "last_key"])

    return run


def build_index(captures: DataFrame, folder: str) -> DataFrame:
    """Write the index of captures under folder; returns one row per index file: file, first_key, last_key."""
    parts = int(captures.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = captures.select("key", "archive", "at", "size").repartitionByRange(parts, "key", "archive", "at")
    return saved(
        ordered.sortWithinPartitions("key", "archive", "at").mapInArrow(_index_files(folder), "file string, first_key string, last_key string"),
        "index-files",
    )


class IndexReader:
    """Searches index files and reads captures, a range of bytes at a time."""

    def __init__(self, folder: str, files: list[tuple[str, str, str]]):
        self.system, self.path = _open(folder)
        self.files = sorted(files, key=lambda f: f[1:])
        self.firsts = [f[1] for f in self.files]
        self.open = lru_cache(64)(lambda name: self.system.open_input_file(f"{self.path}/{name}"))
        self.directory = lru_cache(64)(self._directory)
        self.block = lru_cache(8)(lambda name, at, size: json.loads(gzip.decompress(self.open(name).read_at(size, at))))

    def _directory(self, name: str) -> list[tuple[str, int, int]]:
        file = self.open(name)
        end = file.size() - 8
        size = int.from_bytes(file.read_at(8, end), "little")
        return json.loads(gzip.decompress(file.read_at(size, end - size)))

    def find(self, key: str) -> Iterator[tuple[str, int, int]]:
        """Archive, start and size of every capture with this key."""
        for k in range(bisect.bisect_right(self.firsts, key) - 1, -1, -1):
            name, _, last = self.files[k]
            if last < key:
                return
            directory = self.directory(name)
            at = max(bisect.bisect_left(directory, key, key=lambda d: d[0]) - 1, 0)
            while at < len(directory) and directory[at][0] <= key:
                lines = self.block(name, directory[at][1], directory[at][2])
                for line in range(bisect.bisect_left(lines, key, key=lambda x: x[0]), len(lines)):
                    if lines[line][0] != key:
                        break
                    yield tuple(lines[line][1:])
                at += 1

    def read(self, archive: str, at: int, size: int) -> tuple[dict[str, str], bytes]:
        return read_record(self.open(archive).read_at(size, at))


def _fetch(folder: str, files: list[tuple[str, str, str]]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = IndexReader(folder, files)
        for batch in batches:
            rows = []
            for key in batch.column(0).to_pylist():
                for place in reader.find(key):
                    fields, payload = reader.read(*place)
                    first = _CAPTURE.match(fields.get("WARC-Refers-To", ""))
                    rows.append({
                        "id": _CAPTURE.match(fields["WARC-Record-ID"])[1],
                        "url": fields.get("WARC-Target-URI"),
                        "record_type": fields["WARC-Type"],
                        "refers_to": first and first[1],
                        "payload_bytes": None if first else len(payload),
                        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha256:") if first else hashlib.sha256(payload).hexdigest(),
                    })
            yield pa.RecordBatch.from_pylist(rows, pa.schema([
                (n, pa.int64() if n == "payload_bytes" else pa.string())
                for n in ("id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest")
            ]))

    return run


def find_captures(urls: DataFrame, index_files: DataFrame, folder: str, url_column: str = "url") -> DataFrame:
    """Every capture of the addresses in urls, read from the archives by way of the index.

    Returns id, url, record_type, refers_to, payload_bytes and payload_digest; a revisit has the
    digest its record states and no size. Addresses with equal keys are searched once.
    """
    parts = int(urls.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # One row per index file: as many as the index had partitions.
    files = [tuple(r) for r in index_files.select("file", "first_key", "last_key").collect()]
    keys = urls.select(url_column).distinct().mapInArrow(
        lambda batches: (pa.RecordBatch.from_arrays([pa.array([url_key(u) for u in b.column(0).to_pylist()], pa.string())], ["key"]) for b in batches),
        "key string",
    ).distinct()
    return keys.repartitionByRange(parts, "key").sortWithinPartitions("key").mapInArrow(
        _fetch(folder, files),
        "id string, url string, record_type string, refers_to string, payload_bytes bigint, payload_digest string",
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, then read every one back through the index.

    The size of a revisit's payload is that of the response it refers to.
    """
    pages = read_table(spark, folder, "pages")
    archives = fresh_location(spark, "archives")
    index = build_index(write_archives(pages, archives), archives)
    found = saved(find_captures(pages, index, archives), "captures-read")
    sizes = found.where("refers_to is null").groupBy("id").agg(F.max("payload_bytes").alias("first_bytes")).withColumnRenamed("id", "refers_to")
    kind = type_of(pages, "page_id")
    return found.join(sizes, "refers_to", "left").select(
        F.col("id").cast(kind).alias("page_id"),
        "url",
        F.coalesce("payload_bytes", "first_bytes").alias("payload_bytes"),
        "payload_digest",
        "record_type",
        F.col("refers_to").cast(kind).alias("refers_to"),
    )
