"""Stored tables whose readers see each change whole or not at all.

A change writes its rows to new folders that nobody reads yet. One small record,
written last, then names the folders that count from now on, for all tables of
the set at once. Who reads takes the newest record first, so a change that broke
off is never seen, and one that is under way disturbs nobody. Folders that no
record names any more are left to the store's own expiry rules, because someone
may still be reading them.

  <root>/<table>/part=<token>/date=<date>/part-*.parquet    rows
  <root>/releases/<number>.json                             what counts

A set has one writer at a time, such as a stream or a scheduled job. Where the
platform offers a table format with transactions, that does the same for many.
"""

from __future__ import annotations

import json
import math
import uuid
from dataclasses import dataclass, field

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.sinks.balance import balanced
from encore.sources.landing import open_path

PART = "part"
DATE = "date"
NO_DATE = "__HIVE_DEFAULT_PARTITION__"
#: A merged day gets one data file for each so many bytes that it took before.
FILE_BYTES = 128 << 20
#: So many small files of a day are merged into one, and so many of those again.
FAN_IN = 8


@dataclass
class Table:
    """The folders of a table that count, with the files and bytes in each."""

    schema: str
    folders: dict[str, dict] = field(default_factory=dict)

    def of_days(self, days: set[str]) -> Table:
        return Table(self.schema, {name: size for name, size in self.folders.items() if day_of_folder(name) in days})

    def without_days(self, days: set[str]) -> Table:
        return Table(self.schema, {name: size for name, size in self.folders.items() if day_of_folder(name) not in days})

    def split(self, names: set[str]) -> tuple[Table, Table]:
        """The named folders, and the others."""
        named = {name: size for name, size in self.folders.items() if name in names}
        return Table(self.schema, named), Table(self.schema, {name: size for name, size in self.folders.items() if name not in names})

    def plus(self, other: Table) -> Table:
        return Table(other.schema, self.folders | other.folders)

    def days(self) -> set[str]:
        return {day_of_folder(name) for name in self.folders}

    def sizes(self) -> dict[str, dict]:
        """The files and bytes of each day."""
        days = {day: {"files": 0, "bytes": 0} for day in self.days()}
        for name, found in self.folders.items():
            for measure in ("files", "bytes"):
                days[day_of_folder(name)][measure] += found[measure]
        return days


@dataclass
class Release:
    """One state of the set; `last` names the load that led to it."""

    number: int
    tables: dict[str, Table]
    last: str | None


def day_of_folder(name: str) -> str:
    """The date in a folder's name, or the mark for rows without one."""
    return name.rpartition(f"{DATE}=")[2]


def files_needed(size: dict) -> int:
    """How many files a day of this size is merged into."""
    return max(1, math.ceil(size["bytes"] / FILE_BYTES))


def write_whole(uri: str, text: str) -> None:
    """Write a small file that appears under its name only when it is complete."""
    store, path = open_path(uri)
    folder, _, name = path.rpartition("/")
    store.create_dir(folder, recursive=True)
    unfinished = f"{folder}/.{name}-{uuid.uuid4().hex}"
    with store.open_output_stream(unfinished, compression=None) as stream:
        stream.write(text.encode())
    store.move(unfinished, path)


def read_text(uri: str) -> str | None:
    """The text of a small file, or None where there is none."""
    store, path = open_path(uri)
    if store.get_file_info(path).type != fs.FileType.File:
        return None
    with store.open_input_stream(path, compression=None) as stream:
        return stream.read().decode()


class Releases:
    """The tables below one root that are published together."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def latest(self) -> Release:
        """What counts now; a new set has no tables."""
        store, path = open_path(f"{self.root}/releases")
        found = store.get_file_info(fs.FileSelector(path, allow_not_found=True))
        names = [file.base_name for file in found if file.base_name[0] != "."]
        if not names:
            return Release(0, {}, None)
        record = json.loads(read_text(f"{self.root}/releases/{max(names)}"))
        return Release(record["number"], {name: Table(**table) for name, table in record["tables"].items()}, record["last"])

    def publish(self, now: Release, tables: dict[str, Table], last: str | None = None) -> Release:
        """Replace the named tables in the state `now`, all at one moment; the others stay."""
        after = Release(now.number + 1, now.tables | tables, now.last if last is None else last)
        record = {"number": after.number, "last": after.last, "tables": {name: vars(table) for name, table in after.tables.items()}}
        write_whole(f"{self.root}/releases/{after.number:012d}.json", json.dumps(record))
        return after

    def write(self, rows: DataFrame, name: str, each: str | None = None) -> Table:
        """Write rows to new folders that no reader knows; rows with a `date` get a folder for each.

        With `each`, a column, so do its values, whose folders are parts of their own.
        """
        token = uuid.uuid4().hex
        if each:
            part = F.concat(F.lit(f"{token}-"), F.sha1(F.coalesce(each, F.lit(""))))
            parted = balanced(rows.withColumn(PART, part), PART, DATE)
            parted.write.partitionBy(PART, DATE).mode("append").parquet(f"{self.root}/{name}")
            return self._listed(name, token, rows.schema)
        target = f"{self.root}/{name}/{PART}={token}"
        dated = DATE in rows.columns
        writer = (balanced(rows, DATE).write.partitionBy(DATE) if dated else rows.write).mode("overwrite")
        writer.parquet(target)
        return self._listed(name, token, rows.schema)

    def _listed(self, name: str, token: str, schema: T.StructType) -> Table:
        table = Table(", ".join(f"`{column.name}` {column.dataType.simpleString()}" for column in schema))
        store, path = open_path(f"{self.root}/{name}")
        parts = [part.path for part in store.get_file_info(fs.FileSelector(path)) if part.base_name.startswith(f"{PART}={token}")]
        for file in (file for part in parts for file in store.get_file_info(fs.FileSelector(part, recursive=True))):
            if file.base_name.startswith("part-"):
                folder = file.path.rpartition("/")[0]
                size = table.folders.setdefault(folder[folder.rindex(f"{PART}={token}"):], {"files": 0, "bytes": 0})
                size["files"] += 1
                size["bytes"] += file.size
        return table

    def read(self, name: str, table: Table | None = None) -> DataFrame:
        """The rows of a table's folders, by default those that count now."""
        table = table or self.latest().tables[name]
        base = f"{self.root}/{name}"
        if not table.folders:
            return self.spark.createDataFrame([], table.schema)
        reader = self.spark.read.schema(f"{table.schema}, {PART} string").option("basePath", base)
        return reader.parquet(*[f"{base}/{folder}" for folder in sorted(table.folders)]).drop(PART)

    def merged(self, name: str, table: Table, combine=lambda rows: rows) -> Table:
        """Write each of the table's days anew, in one file for every FILE_BYTES that it took.

        `combine` may aggregate rows that different loads have for the same group.
        """
        pieces = {day: files_needed(size) for day, size in table.sizes().items()}
        rows = combine(self.read(name, table))
        # Days with one file need no list; larger ones are dealt evenly, also where rows are equal.
        several = {day: count for day, count in pieces.items() if count > 1}
        count = F.lit(1)
        for day, files in several.items():
            count = F.when(F.coalesce(F.col(DATE).cast("string"), F.lit(NO_DATE)) == day, F.lit(files)).otherwise(count)
        dealt = rows.withColumn("_piece", F.pmod(F.monotonically_increasing_id(), count))
        dealt = dealt.repartition(min(sum(pieces.values()), 10_000), DATE, "_piece").drop("_piece")
        token = uuid.uuid4().hex
        dealt.write.partitionBy(DATE).mode("overwrite").parquet(f"{self.root}/{name}/{PART}={token}")
        return self._listed(name, token, rows.schema)

    def tidied(self, name: str, table: Table, combine=lambda rows: rows) -> Table:
        """Merge small files of equal rank, so that a day's files grow with the logarithm of its loads.

        A day's files are ranked by size, each rank FAN_IN times the one below.
        FAN_IN files of one rank become one file of the next.
        """
        ranks: dict[tuple[str, int], list[str]] = {}
        for folder, found in table.folders.items():
            if found["bytes"] < FILE_BYTES:
                rank = found.get("rank", 0)
                ranks.setdefault((day_of_folder(folder), rank), []).append(folder)
        for rank in sorted({rank for _, rank in ranks}):
            full = {day: names for (day, of), names in ranks.items() if of == rank and len(names) >= FAN_IN}
            if not full:
                continue
            chosen = {folder for names in full.values() for folder in names}
            old = Table(table.schema, {folder: table.folders[folder] for folder in chosen})
            new = self.merged(name, old, combine)
            for folder, found in new.folders.items():
                found["rank"] = rank + 1
                ranks.setdefault((day_of_folder(folder), rank + 1), []).append(folder)
            table = Table(table.schema, {folder: found for folder, found in table.folders.items() if folder not in chosen}).plus(new)
        return table
