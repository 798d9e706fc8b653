"""WARC archives with a two-level capture index.

Each task writes its pages to an archive of its own, one compressed record
after another.  Index lines, sorted by URL with the host reversed, are packed
into compressed blocks, and a sparse directory at the end of each index file
has the first key of every block.  A lookup goes to the index files whose keys
span the URL, finds the block by binary search in the directory and reads only
that block, then only the records it names.

Archives and index files lie in the job's shared folder and have names used
once.  What a lost task has written is never named by the tables that Spark
commits, so a retry can't repeat or lose records.
"""

from __future__ import annotations

import bisect
import hashlib
import json
import re
import uuid
import zlib
from collections.abc import Iterator
from itertools import islice
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.session import new_run_dir

BLOCK_LINES = 2000
REVISIT_BYTES = 1000  # smaller payloads are always stored
_READ_BYTES = 4 << 20  # adjacent records are read together up to this size
_GZIP = 31
_TAIL = 8  # bytes at the end of an index file that say where its directory starts
_RECORD_ID = "urn:page:"
CAPTURES = "key string, archive string, start bigint, size bigint"


def url_key(url: str | None) -> str:
    """The URL with its host reversed, so that pages of a site and its parts sort together.

    Scheme and user don't count.  What is no URL is its own key, null is ''.
    """
    try:
        parts = urlsplit(url or "")
        host = (parts.hostname or "").split(".")
        port = f":{parts.port}" if parts.port else ""
    except ValueError:
        return url or ""
    if not parts.netloc:
        return url or ""
    return f"{','.join(reversed(host))}{port}){parts.path or '/'}" + (f"?{parts.query}" if parts.query else "")


def record(page: dict) -> bytes:
    """One compressed WARC record: a response with the payload, or a revisit that names it."""
    payload = page["payload"] or b""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
    block = http + payload if page["record_type"] == "response" else http
    fields = {"WARC-Type": page["record_type"], "WARC-Record-ID": f"<{_RECORD_ID}{_id_text(page['page_id'])}>",
              "WARC-Date": page["captured_at"],
              "WARC-Target-URI": re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", page["url"] or ""),
              "WARC-Payload-Digest": f"sha1:{page['digest']}", "X-Payload-Length": str(page["payload_bytes"])}
    if page["record_type"] == "revisit":
        fields |= {"WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                   "WARC-Refers-To": f"<{_RECORD_ID}{page['refers_to']}>"}
    fields |= {"Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    packer = zlib.compressobj(wbits=_GZIP)
    return packer.compress(f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n") + packer.flush()


def parse_record(packed: bytes) -> dict:
    """page_id, payload_bytes, payload_digest, record_type and refers_to of a record.

    Size and digest of a response are taken from its payload, and must agree with what the record says.
    """
    raw = zlib.decompress(packed, _GZIP)
    head, _, rest = raw.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    size, digest = int(fields["X-Payload-Length"]), fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if fields["WARC-Type"] == "response":
        payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")[2]
        if (len(payload), hashlib.sha1(payload).hexdigest()) != (size, digest):
            raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    return {"page_id": _page_id(fields["WARC-Record-ID"]), "payload_bytes": size, "payload_digest": digest,
            "record_type": fields["WARC-Type"], "refers_to": _page_id(fields.get("WARC-Refers-To"))}


def _id_text(page_id: int | None) -> str:
    return "" if page_id is None else str(page_id)


def _page_id(urn: str | None) -> int | None:
    number = (urn or "").removeprefix(f"<{_RECORD_ID}").removesuffix(">")
    return int(number) if number else None


def _open(folder: str) -> tuple[FileSystem, str]:
    """``folder`` as a path, or with a scheme, also in Spark's short form ``file:/folder``."""
    return FileSystem.from_uri(re.sub(r"^(file:)?/(?!/)", "file:///", folder))


def with_revisits(pages: DataFrame) -> DataFrame:
    """``pages`` (page_id, url, html) with payload, digest, record_type and refers_to.

    Of equal payloads of at least REVISIT_BYTES the one of the largest
    page_id is stored, and rows of other ids revisit it; rows that repeat
    that id, or have none if all have none, are stored too.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    full = pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload).alias("digest"),
                        F.octet_length(payload).cast("bigint").alias("payload_bytes"))
    repeated = (full.filter(F.col("payload_bytes") >= REVISIT_BYTES).groupBy("digest")
                .agg(F.max("page_id").alias("stored_id"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n"))
    revisits = F.col("stored_id").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("stored_id"))
    return (full.join(repeated, "digest", "left")
            .select("page_id", "url", "digest", "payload_bytes",
                    F.when(revisits, F.lit(None)).otherwise(F.col("payload")).alias("payload"),
                    F.when(revisits, "revisit").otherwise("response").alias("record_type"),
                    F.when(revisits, F.col("stored_id")).alias("refers_to")))


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write a record per row of ``pages`` under ``folder``; returns where each lies, see CAPTURES."""
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = _open(folder)
        files.create_dir(path, recursive=True)
        archive, at = f"{uuid.uuid4().hex}.warc.gz", 0
        with files.open_output_stream(f"{path}/{archive}", compression=None) as out:
            for batch in batches:
                lines = []
                for page in batch.to_pylist():
                    packed = record(page)
                    out.write(packed)
                    lines.append({"key": url_key(page["url"]), "archive": archive, "start": at, "size": len(packed)})
                    at += len(packed)
                yield pa.RecordBatch.from_pylist(lines, _schema("key", "archive", start=0, size=0))

    stamped = with_revisits(pages).withColumn(
        "captured_at", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'"))
    stamped.mapInArrow(write, CAPTURES).write.parquet(f"{folder}/captures")
    return pages.sparkSession.read.parquet(f"{folder}/captures")


def _schema(*texts: str, **numbers: int) -> pa.Schema:
    return pa.schema([(name, pa.string()) for name in texts] + [(name, pa.int64()) for name in numbers])


def write_index(captures: DataFrame, folder: str) -> list[tuple[str, str, str]]:
    """Write the sorted blocks and their directories; returns (first key, last key, index file) of each file.

    There are as many files as shuffle partitions, so the list is short.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines = (line for batch in batches for line in batch.to_pylist())
        block = list(islice(lines, BLOCK_LINES))
        if not block:
            return
        files, path = _open(folder)
        files.create_dir(path, recursive=True)
        name, at, first, directory = f"{uuid.uuid4().hex}.idx", 0, block[0]["key"], []
        with files.open_output_stream(f"{path}/{name}", compression=None) as out:
            while block:
                packed = zlib.compress(json.dumps([list(line.values()) for line in block]).encode())
                out.write(packed)
                directory.append((block[0]["key"], at, len(packed)))
                at, last = at + len(packed), block[-1]["key"]
                block = list(islice(lines, BLOCK_LINES))
            out.write(zlib.compress(json.dumps(directory).encode()) + at.to_bytes(_TAIL, "little"))
        yield pa.RecordBatch.from_pylist([{"first": first, "last": last, "file": name}], _schema("first", "last", "file"))

    order = ["key", "archive", "start"]  # so that a URL with very many captures spans several files
    (captures.select(*order, "size").repartitionByRange(*order).sortWithinPartitions(*order)
     .mapInArrow(write, "first string, last string, file string").write.parquet(f"{folder}/files"))
    rows = captures.sparkSession.read.parquet(f"{folder}/files").collect()
    return sorted((row["first"], row["last"], row["file"]) for row in rows)


class IndexFile:
    """Reads the directory of an index file, and then only the blocks that hold a key."""

    def __init__(self, files: FileSystem, path: str):
        self.file = files.open_input_file(path)
        size = self.file.size()
        start = int.from_bytes(self.file.read_at(_TAIL, size - _TAIL), "little")
        self.directory = json.loads(zlib.decompress(self.file.read_at(size - _TAIL - start, start)))
        self.firsts = [entry[0] for entry in self.directory]
        self.held: tuple[int, list] = (-1, [])

    def block(self, number: int) -> list:
        if self.held[0] != number:
            _, start, size = self.directory[number]
            self.held = number, json.loads(zlib.decompress(self.file.read_at(size, start)))
        return self.held[1]

    def captures(self, key: str) -> Iterator[list]:
        number = max(0, bisect.bisect_left(self.firsts, key) - 1)  # the key may start in the block before
        while number < len(self.firsts) and self.firsts[number] <= key:
            lines = self.block(number)
            at = bisect.bisect_left(lines, key, key=lambda line: line[0])
            while at < len(lines) and lines[at][0] == key:
                yield lines[at]
                at += 1
            number += 1


def find_captures(keys: DataFrame, index: list[tuple[str, str, str]], folder: str) -> DataFrame:
    """Where the records of ``keys`` (key, each once) lie; keys without a capture give no row."""
    firsts = [first for first, _, _ in index]

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for key in batch.column("key").to_pylist():
                at = bisect.bisect_right(firsts, key) - 1
                while at >= 0 and index[at][1] >= key:
                    out.append({"file": index[at][2], "key": key})
                    at -= 1
            yield pa.RecordBatch.from_pylist(out, _schema("file", "key"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (files, path), name, held = _open(folder), None, None
        for batch in batches:
            out = []
            for wanted in batch.to_pylist():
                if wanted["file"] != name:
                    name = wanted["file"]
                    held = IndexFile(files, f"{path}/{name}")
                for capture in held.captures(wanted["key"]):
                    out.append(dict(zip(("key", "archive", "start", "size"), capture)))
                    if len(out) == 10_000:
                        yield pa.RecordBatch.from_pylist(out, _schema("key", "archive", start=0, size=0))
                        out = []
            yield pa.RecordBatch.from_pylist(out, _schema("key", "archive", start=0, size=0))

    return (keys.select("key").mapInArrow(route, "file string, key string")
            .repartitionByRange("file", "key").sortWithinPartitions("file", "key").mapInArrow(search, CAPTURES))


def read_records(captures: DataFrame, folder: str) -> DataFrame:
    """The records at ``captures``, see parse_record, with url_key."""
    fields = _schema("payload_digest", "record_type", "url_key", page_id=0, payload_bytes=0, refers_to=0)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (files, path), name, file = _open(folder), None, None
        begin, held = 0, b""
        for batch in batches:
            out, wanted = [], batch.to_pylist()
            for i, capture in enumerate(wanted):
                start, end = capture["start"], capture["start"] + capture["size"]
                if capture["archive"] != name:
                    name, held = capture["archive"], b""
                    file = files.open_input_file(f"{path}/{name}")
                if not begin <= start <= end <= begin + len(held):
                    until = end
                    for after in wanted[i + 1:]:
                        if (after["archive"], after["start"]) != (name, until) or until - start > _READ_BYTES:
                            break
                        until += after["size"]
                    begin, held = start, file.read_at(until - start, start)
                out.append(parse_record(held[start - begin:end - begin]) | {"url_key": capture["key"]})
            yield pa.RecordBatch.from_pylist(out, fields)

    ordered = captures.repartitionByRange("archive", "start").sortWithinPartitions("archive", "start")
    return ordered.mapInArrow(read, "payload_digest string, record_type string, url_key string, "
                                    "page_id bigint, payload_bytes bigint, refers_to bigint")


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive every page, look every URL up in the index and return what the records say."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet")
    folder = new_run_dir(spark, "archives")
    captures = write_archives(pages, folder)
    index = write_index(captures, folder)
    found = find_captures(captures.select("key").distinct(), index, folder)
    return read_records(found, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key")
