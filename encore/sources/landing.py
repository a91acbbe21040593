"""The landing area: an inventory of landed objects and a reader of listen files.

Objects live at <root>/<bucket>/<key>. An inventory row holds an object's path,
bucket, key, size, landing time and first line. `list_landing` lists the whole
area with Spark's binaryFile source, selecting only metadata columns so no
content is read; `probe_objects` looks up only the objects a queue announced.
Either reads each file's first line in a small per-task helper (one short read
per file). Listen files are then read by byte ranges in one pass. Fields are bound by
the names in their own file's header, so the plan is the same for any number of files
and headers.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyarrow import fs as pafs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.functions.headers import BOM, header_names
from encore.functions.text import path_part

LISTEN_OUTPUT = ["source_key", "user_id", "track_id", "listen_time", "device"]

INVENTORY_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("bucket", T.StringType()),
        T.StructField("source_key", T.StringType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("header", T.StringType()),
    ]
)

FILE = ["bucket", "source_key"]
#: A task reads about so much of a file, in pieces of this size.
RANGE_BYTES = 64 << 20
PIECE_BYTES = 1 << 20
#: There is a task for each so many bytes, so that small files share tasks.
TASK_BYTES = 16 << 20
MOST_TASKS = 100_000
LINE_OPTIONS = {"quote": '"', "escape": '"', "mode": "PERMISSIVE"}


def spread(objects: DataFrame, *by: str) -> DataFrame:
    """Deal objects to as many tasks as there are cores; Spark would put their few bytes into one."""
    return objects.repartition(objects.sparkSession.sparkContext.defaultParallelism, *by)


def _root_path(root: str) -> str:
    """The path part of a root URI or local path, without a trailing slash."""
    if ":" in root.split("/", 1)[0]:
        rest = root.split(":", 1)[1]
        if rest.startswith("//"):
            rest = "/" + rest[2:].split("/", 1)[1] if "/" in rest[2:] else "/"
        root = rest
    return root.rstrip("/")


def locate(path_col, root: str, encoded: bool) -> tuple:
    """(bucket, key) columns of a file below <root>/<bucket>/<key>; null elsewhere.

    `encoded` is for Spark's percent-encoded scan paths (_metadata.file_path);
    binaryFile paths are plain text.
    """
    if encoded:
        p = path_part(path_col)
    else:
        p = F.regexp_replace(path_col, r"^[A-Za-z][A-Za-z0-9+.\-]*:(//[^/]*)?", "")
    prefix = _root_path(root) + "/"
    rel = F.when(p.startswith(prefix), F.substring(p, len(prefix) + 1, 1 << 30))
    bucket = F.substring_index(rel, "/", 1)
    key = F.substr(rel, F.length(bucket) + 2)
    return bucket, key


def open_path(uri: str):
    """A pyarrow file system and path for a Spark-style file URI."""
    if uri.startswith("file:"):
        local = uri[len("file:") :]
        while local.startswith("//"):
            local = local[1:]
        return pafs.LocalFileSystem(), local
    if uri.startswith("s3a://") or uri.startswith("s3n://"):
        uri = "s3://" + uri.split("://", 1)[1]
    return pafs.FileSystem.from_uri(uri)


def first_line(uri: str) -> str | None:
    """The first line of a file without its line end; None for an empty file."""
    fs, path = open_path(uri)
    chunks = []
    with fs.open_input_stream(path, compression=None) as f:
        while buf := f.read(64 * 1024):
            chunks.append(buf)
            if b"\n" in buf:
                break
    data = b"".join(chunks)
    if not data:
        return None
    line = data.split(b"\n", 1)[0]
    if line.endswith(b"\r"):
        line = line[:-1]
    return line.decode("utf-8", errors="replace")


def _with_headers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        pdf = pdf.copy()
        pdf["header"] = [first_line(u) if n else None for u, n in zip(pdf["path"], pdf["size_bytes"])]
        yield pdf


def list_landing(spark: SparkSession, root: str) -> DataFrame:
    """One row per landed object: path, bucket, source_key, size, time and header.

    Spark's file sources skip zero-byte objects, so they are absent here; every
    consumer treats an absent object like an empty one (not validated).
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(root)
        .select("path", F.col("length").alias("size_bytes"), F.col("modificationTime").alias("landed_at"))
    )
    return inventory_of(files, root)


def list_objects(spark: SparkSession, root: str) -> DataFrame:
    """(bucket, source_key) of every object in the landing area, also of empty ones and of any name.

    Upper folders are listed here, until there are files or enough folders to deal to tasks.
    """
    store, base = open_path(root)
    folders, found = [base], []
    while folders and not found and len(folders) < spark.sparkContext.defaultParallelism:
        inside = [entry for folder in folders for entry in store.get_file_info(pafs.FileSelector(folder))]
        folders = [entry.path for entry in inside if entry.type == pafs.FileType.Directory]
        found = [entry.path for entry in inside if entry.type == pafs.FileType.File]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for folder in rows["path"]:
                entries = open_path(root)[0].get_file_info(pafs.FileSelector(folder, recursive=True))
                yield pd.DataFrame({"path": [entry.path for entry in entries if entry.type == pafs.FileType.File]}, dtype=object)

    upper = spark.createDataFrame([(path,) for path in found], "path string")
    lower = spread(spark.createDataFrame([(path,) for path in folders], "path string"), "path")
    files = upper.unionByName(lower.mapInPandas(run, "path string"))
    inner = F.substring(F.col("path"), len(base.rstrip("/")) + 2, 1 << 30)
    bucket = F.substring_index(inner, "/", 1)
    return files.select(bucket.alias("bucket"), F.substr(inner, F.length(bucket) + 2).alias("source_key"))


def inventory_of(files: DataFrame, root: str) -> DataFrame:
    """Inventory rows for (path, size_bytes, landed_at) rows, e.g. one stream batch."""
    bucket, key = locate(F.col("path"), root, encoded=False)
    located = files.select(
        "path", bucket.alias("bucket"), key.alias("source_key"), "size_bytes", "landed_at"
    )
    return located.mapInPandas(_with_headers, INVENTORY_SCHEMA)


def _prober(root: str):
    base = root.rstrip("/")

    def probe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for bucket, key in zip(pdf["bucket"], pdf["source_key"]):
                if bucket is None or key is None:
                    continue
                uri = f"{base}/{bucket}/{key}"
                fs, path = open_path(uri)
                info = fs.get_file_info(path)
                if info.type != pafs.FileType.File:
                    continue
                size = int(info.size or 0)
                header = first_line(uri) if size else None
                landed = (
                    pd.Timestamp(info.mtime_ns // 1000, unit="us", tz="UTC") if info.mtime_ns else None
                )
                out.append((uri, bucket, key, size, landed, header))
            yield pd.DataFrame(out, columns=[f.name for f in INVENTORY_SCHEMA.fields])

    return probe


def probe_objects(pairs: DataFrame, root: str) -> DataFrame:
    """Inventory rows of the named objects only: (bucket, source_key) pairs.

    Each object is looked up where it should be (<root>/<bucket>/<key>) by a
    per-task helper; objects that do not exist are left out. Nothing else in the
    landing area is listed or opened, and zero-byte objects are found too.
    """
    named = pairs.select("bucket", "source_key").distinct()
    return spread(named, "bucket", "source_key").mapInPandas(_prober(root), INVENTORY_SCHEMA)


def layout_names(header: str) -> list[str]:
    """Column names of a header line, for binding: byte-order mark and quotes removed, lower case.

    Where several names differ only in case, the one written in lower case keeps
    the name and the others get a number.
    """
    text = header[1:] if header.startswith(BOM) else header
    names = [n[1:-1] if len(n) >= 2 and n.startswith('"') and n.endswith('"') else n for n in text.split(",")]
    out: list[str] = [""] * len(names)
    seen: dict[str, int] = {}
    for k in sorted(range(len(names)), key=lambda k: names[k] != names[k].lower()):
        name = names[k].lower()
        seen[name] = seen.get(name, 0) + 1
        out[k] = name if seen[name] == 1 else f"{name}_{seen[name]}"
    return out


def _column_place(names: Column, column: str) -> Column:
    """Where a header has a column, from 1: the name written in lower case if it is there, else any; 0 for none."""
    exact = F.array_position(names, column)
    return F.when(exact > 0, exact).otherwise(F.array_position(F.transform(names, F.lower), column)).cast("int")


def _whole_lines(source: pa.NativeFile, start: int, end: int) -> Iterator[str]:
    """The lines that begin in [start, end) of a file, in pieces of about PIECE_BYTES; the file's first is left out."""
    source.seek(max(start - 1, 0))
    place, rest, inside = max(start - 1, 0), b"", False
    while piece := source.read(PIECE_BYTES):
        if not inside:
            cut = piece.find(b"\n") + 1
            place += cut or len(piece)
            if not cut:
                continue
            if place >= end:
                return
            piece, inside = piece[cut:], True
        # The last line that begins before the end is the first to finish at end - 1 or later.
        last = piece.find(b"\n", max(end - 1 - place, 0)) + 1
        place += len(piece)
        cut = last or piece.rfind(b"\n") + 1
        if cut:
            yield (rest + piece[:cut]).decode("utf-8", "replace")
            rest = piece[cut:]
        else:
            rest += piece
        if last:
            return
    if rest:
        yield rest.decode("utf-8", "replace")


LINES_SCHEMA = "bucket string, source_key string, places array<int>, lines array<string>"


def _read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            store, path = open_path(row["path"])
            with store.open_input_file(path) as source:
                for text in _whole_lines(source, row["start"], row["end"]):
                    lines = text.replace("\r\n", "\n").removesuffix("\n").split("\n")
                    yield pa.RecordBatch.from_pydict(
                        {"bucket": [row["bucket"]], "source_key": [row["source_key"]], "places": [row["places"]], "lines": [lines]},
                        pa.schema([("bucket", pa.string()), ("source_key", pa.string()), ("places", pa.list_(pa.int32())), ("lines", pa.list_(pa.string()))]),
                    )


def read_listen_files(
    spark: SparkSession, files: DataFrame, root: str, columns=LISTEN_OUTPUT
) -> DataFrame:
    """Data lines of the given landed files, bound by header name and tagged by file.

    `files` are inventory rows. All are read in one pass, whatever their headers and
    names: tasks take byte ranges and read the lines that begin there, each file's
    layout travels with its lines, and Spark parses them. A missing column is null in
    all of a file's rows; values keep their exact text and an empty field is null.
    `columns` may include bucket.
    """
    names = header_names(F.col("header"))
    wanted = [name for name in columns if name not in FILE]
    known = files.where(F.col("header").isNotNull())
    width, size = known.agg(F.max(F.size(names)), F.sum("size_bytes")).first()
    if width is None:
        return spark.createDataFrame([], ", ".join(f"{c} string" for c in columns))
    starts = F.explode(F.sequence(F.lit(0), F.col("size_bytes") - 1, F.lit(RANGE_BYTES)))
    parts = known.select(
        "path", "bucket", "source_key", F.array(*[_column_place(names, name) for name in wanted]).alias("places"), starts.alias("start")
    ).withColumn("end", F.col("start") + RANGE_BYTES)
    tasks = max(spark.sparkContext.defaultParallelism, min(-(-size // TASK_BYTES), MOST_TASKS))
    pieces = parts.repartition(tasks, "path", "start").mapInArrow(_read_ranges, LINES_SCHEMA)
    lines = pieces.select(*FILE, "places", F.explode("lines").alias("line")).where(F.trim("line") != "")
    schema = ", ".join(f"_c{k} string" for k in range(width))
    # Most lines have no quotes and are only cut at their commas, which takes far less time than parsing.
    plain = ~(F.col("line").contains('"') | F.col("line").contains("\r"))
    fields = lines.select(
        *FILE, "places", F.when(plain, F.split("line", ",", -1)).alias("cut"), F.when(~plain, F.from_csv("line", schema, LINE_OPTIONS)).alias("fields")
    )
    parsed = F.when(F.col("cut").isNull(), F.array(*[F.col(f"fields._c{k}") for k in range(width)])).alias("parsed")
    values = fields.select(*FILE, "places", "cut", parsed)

    def value(k: int) -> Column:
        place = F.col("places")[k] - 1
        return F.when(F.col("cut").isNull(), F.get("parsed", place)).otherwise(F.nullif(F.get("cut", place), F.lit("")))

    bound = {name: value(k).alias(name) for k, name in enumerate(wanted)}
    return values.select(*[bound.get(name, F.col(name)) for name in columns])
