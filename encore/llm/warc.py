"""WARC archives of web pages: a writer and a reader that splits compressed archives.

An archive is a row of gzip members with one record each. A reading task gets a byte range, looks for
the first gzip magic number in it that starts a record, and owns every record that starts in its range,
reading past the range's end for the last one.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from encore.llm.files import open_store

MAGIC = b"\x1f\x8b\x08"
#: Compressed bytes that are decompressed at a time, and bytes of records that are passed on together.
PIECE, PASSED_ON = 1 << 16, 8 << 20
#: Compressed bytes that surely hold the beginning of a record's header.
PROBE = 1 << 12
RANGE_BYTES = 32 << 20

FILES_SCHEMA = "path string, length long, records long"
RECORDS_SCHEMA = (
    "path string, position long, record_id string, record_type string, target_uri string, refers_to string, "
    "payload_digest string, payload_bytes long, payload binary"
)


def digest(payload: bytes) -> str:
    """The SHA-1 of a payload in base32, as archives write it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(record_id: str, uri: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One compressed record: a response, or a revisit without its payload if it refers to another record."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (b"" if refers_to else payload)
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if refers_to else 'response'}", f"WARC-Record-ID: <{record_id}>"]
    lines += [f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{digest(payload)}"]
    if uri is not None:
        lines.append(f"WARC-Target-URI: {quote(uri, safe=';/?:@&=+$,#[]!*()%~')}")
    if refers_to:
        lines.append(f"WARC-Refers-To: <{refers_to}>")
        lines.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    lines += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}", "", ""]
    member = zlib.compressobj(6, zlib.DEFLATED, 31)
    return member.compress("\r\n".join(lines).encode() + block + b"\r\n\r\n") + member.flush()


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write pages (record_id, uri, payload string, refers_to) into archives below `folder`.

    Each task writes one archive under a name of its own; the returned table of files, itself stored in
    the folder, names only those of tasks that succeeded, so an archive that a lost task left is never
    read. A null payload is empty, a null uri gives no target line, repeated rows give repeated records,
    and an empty table gives no archive.
    """
    archives = f"{folder}/archives"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_store(archives)
        path, count, out = f"{uuid.uuid4().hex}.warc.gz", 0, None
        for batch in batches:
            for row in batch.to_pylist():
                if out is None:
                    store.create_dir(root, recursive=True)
                    out = store.open_output_stream(f"{root}/{path}", compression=None)
                payload = (row["payload"] or "").encode()
                out.write(record(row["record_id"], row["uri"], payload, row["refers_to"], date))
                count += 1
        if out is not None:
            length = out.tell()
            out.close()
            yield pa.record_batch([[f"{archives}/{path}"], [length], [count]], ["path", "length", "records"])

    spark = pages.sparkSession
    pages.select("record_id", "uri", "payload", "refers_to").mapInArrow(write, FILES_SCHEMA).write.parquet(f"{folder}/files")
    return spark.read.parquet(f"{folder}/files")


def list_archives(spark: SparkSession, path: str) -> DataFrame:
    """The archives at a path or pattern, with their lengths; their contents are not read."""
    return spark.read.format("binaryFile").load(path).select("path", "length")


class Forward:
    """A file that is read forward, a stretch at a time; bytes are looked at again without another read."""

    def __init__(self, source: pa.NativeFile, ahead: int):
        self.source, self.ahead = source, ahead
        self.start, self.held = 0, b""

    def read(self, position: int, size: int) -> bytes:
        """Bytes from a position on, fewer at the file's end."""
        if not self.start <= position <= self.start + len(self.held):
            self.start, self.held = position, b""
        missing = position + size - self.start - len(self.held)
        if missing > 0:
            self.start, self.held = position, self.held[position - self.start :]
            self.source.seek(self.start + len(self.held))
            self.held += self.source.read(max(missing, self.ahead))
        return self.held[position - self.start : position - self.start + size]


def _starts_record(source: Forward, position: int) -> bool:
    try:
        header = zlib.decompressobj(31).decompress(source.read(position, PROBE), 64)
    except zlib.error:
        return False
    return re.match(rb"WARC/\d\.\d\r\n", header) is not None


def _next_record(source: Forward, low: int, high: int) -> int | None:
    """The first position in [low, high) where a record starts; after a record that is usually the first."""
    while low < high:
        if _starts_record(source, low):
            return low
        block = source.read(low + 1, min(source.ahead, high - low - 1) + len(MAGIC) - 1)
        at = block.find(MAGIC)
        if at >= 0:
            low += 1 + at
        else:
            low += max(1, len(block) - len(MAGIC) + 2)
    return None


def _inflate(source: Forward, position: int) -> tuple[bytes, int]:
    """The record at a position, and where it ends."""
    member, parts, at = zlib.decompressobj(31), [], position
    while not member.eof:
        block = source.read(at, PIECE)
        if not block:
            raise ValueError(f"the record at byte {position} is cut off")
        parts.append(member.decompress(block))
        at += len(block)
    return b"".join(parts), at - len(member.unused_data)


def parse(data: bytes) -> dict:
    """The fields of a record; one without an HTTP message has its whole block as payload."""
    head, _, block = data.partition(b"\r\n\r\n")
    fields = dict(re.findall(r"^([^:\r\n]+):[ \t]*([^\r\n]*)", head.decode("utf-8", "replace"), re.M))
    fields = {name.lower(): value.strip() for name, value in fields.items()}
    payload = block[: int(fields.get("content-length", len(block)))]
    size = None
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = payload.partition(b"\r\n\r\n")
        if stated := re.search(rb"(?im)^content-length:[ \t]*(\d+)", http):
            size = int(stated[1])
    kind, stated = fields.get("warc-type"), fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
    if kind != "revisit":
        size, found = len(payload), digest(payload)
        if stated and stated != found:
            raise ValueError(f"record {fields.get('warc-record-id')} has digest {found}, not {stated}")
        stated = found
    return {
        "record_id": fields.get("warc-record-id", "").strip("<>") or None,
        "record_type": kind,
        "target_uri": fields.get("warc-target-uri"),
        "refers_to": fields.get("warc-refers-to", "").strip("<>") or None,
        "payload_digest": stated,
        "payload_bytes": size,
        "payload": None if kind == "revisit" else payload,
    }


def read_archives(files: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Every record of archives (path, length), each archive read by as many tasks as it has ranges.

    A response's digest is checked against its payload; a revisit has the digest and size that it states
    and a null payload. A record that is cut off or fails its check raises an error, an archive without
    records gives none. Records must be gzip members of their own; text payloads can't hold the magic
    number, so a stored payload is never taken for a record.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                store, path = open_store(row["path"])
                rows, held = [], 0
                with store.open_input_file(path) as file:
                    source = Forward(file, range_bytes // 8 + 1)
                    at = _next_record(source, row["low"], row["high"])
                    while at is not None:
                        data, end = _inflate(source, at)
                        rows.append({"path": row["path"], "position": at} | parse(data))
                        held += len(data)
                        if held > PASSED_ON:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, held = [], 0
                        at = _next_record(source, end, row["high"])
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)

    text, number = pa.string(), pa.int64()
    kinds = [text, number, text, text, text, text, text, number, pa.binary()]
    schema = pa.schema([(field.split()[0], kind) for field, kind in zip(RECORDS_SCHEMA.split(", "), kinds)])
    starts = F.explode(F.sequence(F.lit(0), F.greatest("length", F.lit(1)) - 1, F.lit(range_bytes)))
    ranges = files.select("path", "length", starts.alias("low"))
    ranges = ranges.select("path", "low", F.least("length", F.col("low") + range_bytes).alias("high"))
    tasks = files.sparkSession.sparkContext.defaultParallelism * 4
    return ranges.repartition(tasks, "path", "low").mapInArrow(read, RECORDS_SCHEMA)


def page_records(pages: DataFrame, shortest_revisit: int = 0) -> DataFrame:
    """The records of pages (page_id, url, html), where equal pages are stored once.

    Of pages with equal text, that with the largest page_id carries it and the others refer to it; texts of
    fewer than `shortest_revisit` bytes are always stored. A null text is empty. Rows that repeat the
    largest page_id are all stored, and a page without an id refers to one that has an id.
    """
    text = F.coalesce("html", F.lit(""))
    found = pages.select("page_id", F.col("url").alias("uri"), text.alias("payload"), F.sha1(text).alias("equal"))
    keepers = found.groupBy("equal").agg(F.max("page_id").alias("keeper"), F.count("*").alias("pages"))
    joined = found.join(keepers.where("pages > 1").select("equal", "keeper"), "equal", "left")
    other = ~F.col("page_id").eqNullSafe(F.col("keeper")) & (F.octet_length("payload") >= shortest_revisit)
    name = lambda column: F.concat(F.lit("urn:page:"), F.coalesce(F.col(column).cast("string"), F.lit("")))
    return joined.select(
        name("page_id").alias("record_id"), "uri", "payload",
        F.when(F.col("keeper").isNotNull() & other, name("keeper")).alias("refers_to"),
    )
