"""Write web pages to WARC archives and find captures again through a two-level index.

Every record is a gzip member of its own, so one range read fetches it. The index lists captures by
reversed-host URL in sorted, compressed blocks; a sparse directory holds the first key and the byte
range of each block. A lookup binary-searches the directory, reads one block, searches that, and
reads the record.
"""

from __future__ import annotations

import base64
import bisect
import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Index lines that are sorted into one compressed block.
BLOCK_LINES = 1000
#: Bytes after which a task starts a new archive file.
ARCHIVE_BYTES = 1 << 30
_ENTRY = "key string, page_id long, file string, offset long, length long"
_BLOCK = "first_key string, file string, offset long, length long"
_RECORD = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, "
           "payload_digest string, payload binary")


def filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """The file system that holds ``path``, a local path or the URL of a shared store."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))


def url_key(url: str | None) -> str:
    """Sort key of a URL with the host reversed: ``com,example)/path?query``."""
    try:
        parts = urlsplit((url or "").strip())
        host = (parts.hostname or "").removeprefix("www.")
    except ValueError:  # not a URL; it sorts by its text
        return quote(url or "", safe="/?=&:%")
    query = f"?{parts.query}" if parts.query else ""
    return quote(",".join(reversed(host.split("."))) + ")" + (parts.path or "/") + query,
                 safe=",)/?=&:%;@+$!*'(~")


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int, url: str | None, payload: bytes, refers_to: int | None,
           date: str) -> bytes:
    """One WARC record; a revisit has the HTTP head alone and names the record it repeats."""
    head = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = head + (payload if refers_to is None else b"")
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
             f"WARC-Record-ID: <urn:page:{page_id}>", f"WARC-Date: {date}",
             f"WARC-Target-URI: {quote(url or '', safe=':/?#[]@!$&()*+,;=%~')}",
             f"WARC-Payload-Digest: sha1:{digest(payload)}"]
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                  "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _fields(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])


def parsed(data: bytes) -> tuple:
    """The columns of ``_RECORD`` from one record; sizes and digests are those of full payloads."""
    head, rest = data.split(b"\r\n\r\n", 1)
    fields = _fields(head)
    http, payload = rest[:int(fields["Content-Length"])].split(b"\r\n\r\n", 1)
    number = {k: int(fields[k].rsplit(":", 1)[1].rstrip(">")) for k in (
        "WARC-Record-ID", "WARC-Refers-To") if k in fields}
    return (number["WARC-Record-ID"], fields["WARC-Target-URI"], fields["WARC-Type"],
            number.get("WARC-Refers-To"), int(_fields(http)["Content-Length"]),
            fields["WARC-Payload-Digest"].removeprefix("sha1:"), payload)


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
    names, types = zip(*(part.split() for part in schema.split(", ")))
    columns = list(zip(*rows)) or [()] * len(names)
    return pa.RecordBatch.from_arrays(
        [pa.array(c, kinds[t]) for c, t in zip(columns, types)], names=list(names))


def _with_first(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Pages with ``refers_to``: the lowest page with the same payload, for all others of it."""
    html = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    pages = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"),
                         html.alias("html"))
    sums = pages.where(F.octet_length("html") >= min_revisit_bytes).select(
        "page_id", F.sha1("html").alias("sum"))
    firsts = sums.groupBy("sum").agg(F.min("page_id").alias("refers_to"),
                                     F.max("page_id").alias("last")).where("refers_to < last")
    later = (sums.join(firsts, "sum").where("page_id > refers_to")
             .select("page_id", "refers_to").distinct())
    return pages.join(later, "page_id", "left")


def write_archives(pages: DataFrame, path: str, min_revisit_bytes: int = 0,
                   date: str = "1970-01-01T00:00:00Z") -> None:
    """Write ``pages`` (``page_id, url, html``) as archives, index and directory under ``path``.

    Of pages with equal payloads of at least ``min_revisit_bytes``, the one with the lowest id is
    stored and the others revisit it. Null pages are empty payloads and null URLs empty ones; rows
    without a ``page_id`` are left out. Each attempt of a task writes files of its own, and the
    index lists those of finished tasks only, so a lost executor leaves no damage.
    """

    def archive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = filesystem(path)
        store.create_dir(f"{root}/archive", recursive=True)
        out, at, name = None, 0, ""
        for batch in batches:
            rows = []
            for page, url, html, first in zip(*(c.to_pylist() for c in batch.columns)):
                if out is None or at > ARCHIVE_BYTES:
                    if out:
                        out.close()
                    name, at = f"archive/{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(f"{root}/{name}", compression=None)
                data = gzip.compress(record(page, url, html, first, date), 6, mtime=0)
                out.write(data)
                rows.append((url_key(url), page, name, at, len(data)))
                at += len(data)
            yield _batch(rows, _ENTRY)
        if out:
            out.close()

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = filesystem(path)
        store.create_dir(f"{root}/index", recursive=True)
        name, at, held, out = f"index/{uuid.uuid4().hex}.gz", 0, [], None

        def blocks(least: int) -> Iterator[tuple]:
            nonlocal at, out
            while len(held) >= least:
                lines = held[:BLOCK_LINES]
                del held[:BLOCK_LINES]
                out = out or store.open_output_stream(f"{root}/{name}", compression=None)
                data = gzip.compress("\n".join(" ".join(map(str, x)) for x in lines).encode(), 6)
                out.write(data)
                yield lines[0][0], name, at, len(data)
                at += len(data)

        for batch in batches:
            held += zip(*(c.to_pylist() for c in batch.columns))
            yield _batch(list(blocks(BLOCK_LINES)), _BLOCK)
        yield _batch(list(blocks(1)), _BLOCK)
        if out:
            out.close()

    parts = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = _with_first(pages.where("page_id IS NOT NULL"), min_revisit_bytes)
    (rows.select("page_id", "url", "html", "refers_to").mapInArrow(archive, _ENTRY)
     .write.parquet(f"{path}/entries"))
    (pages.sparkSession.read.parquet(f"{path}/entries")
     .repartitionByRange(parts, "key", "page_id").sortWithinPartitions("key", "page_id")
     .mapInArrow(index, _BLOCK).write.parquet(f"{path}/directory"))


class Captures:
    """Range reads from the archives under ``path``, with files kept open."""

    def __init__(self, path: str):
        self.store, self.root = filesystem(path)
        self.files: dict[str, pa.NativeFile] = {}

    def _read(self, name: str, offset: int, length: int) -> bytes:
        if name not in self.files:
            if len(self.files) >= 64:
                self.files.pop(next(iter(self.files))).close()
            self.files[name] = self.store.open_input_file(f"{self.root}/{name}")
        return gzip.decompress(self.files[name].read_at(length, offset))

    def entries(self, name: str, offset: int, length: int) -> list[list[str]]:
        """The lines of an index block: key, page, file, offset and length."""
        return [line.split(" ") for line in
                self._read(name, offset, length).decode().split("\n")]

    def record(self, entry: list[str]) -> tuple:
        return parsed(self._read(entry[2], int(entry[3]), int(entry[4])))


def find_captures(spark: SparkSession, path: str, url: str) -> list[tuple]:
    """All records of one URL, as tuples of ``page_id, url, record_type, refers_to, ...``.

    The directory, one row per thousand captures, is narrowed by Spark to the blocks that can hold
    the URL.
    """
    key = url_key(url)
    blocks = spark.read.parquet(f"{path}/directory")
    start = blocks.where(F.col("first_key") < key).agg(F.max("first_key")).first()[0]
    near = blocks.where((F.col("first_key") <= key) & (F.col("first_key") >= (start or "")))
    captures, found = Captures(path), []
    for block in near.orderBy("first_key", "file", "offset").toLocalIterator():
        lines = captures.entries(*block[1:])
        at = bisect.bisect_left(lines, key, key=lambda line: line[0])
        while at < len(lines) and lines[at][0] == key:
            found.append(captures.record(lines[at]))
            at += 1
    return found


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every record under ``path``, block by block of the index.

    Columns: ``page_id, url, record_type, refers_to, payload_bytes, payload_digest, payload``.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        captures = Captures(path)
        for batch in batches:
            for _, *block in zip(*(c.to_pylist() for c in batch.columns)):
                lines = captures.entries(*block)
                lines.sort(key=lambda line: (line[2], int(line[3])))
                for at in range(0, len(lines), 100):
                    yield _batch([captures.record(x) for x in lines[at:at + 100]], _RECORD)

    blocks = spark.read.parquet(f"{path}/directory")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return blocks.repartition(parts, "file", "offset").mapInArrow(read, _RECORD)
