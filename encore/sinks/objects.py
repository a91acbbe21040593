"""Moving objects between the folders of a store, or between stores, inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame

from encore.sources.landing import open_path, spread

ARCHIVE_SCHEMA = "bucket STRING, key STRING, archive_key STRING, archived BOOLEAN"
PLACED_SCHEMA = "bucket STRING, output_key STRING, parts BIGINT"


def exists(uri: str) -> bool:
    """Whether an object, not a folder, is there."""
    store, path = open_path(uri)
    return store.get_file_info(path).type == fs.FileType.File


def move(source: str, target: str) -> None:
    """Move an object; between different stores it is copied whole and then deleted."""
    (store, path), (other, place) = open_path(source), open_path(target)
    other.create_dir(place.rsplit("/", 1)[0], recursive=True)
    if store.type_name == other.type_name:
        store.move(path, place)
    else:
        fs.copy_files(path, place, source_filesystem=store, destination_filesystem=other)
        store.delete_file(path)


def archive_objects(objects: DataFrame, landing: str, archive: str) -> DataFrame:
    """Move objects to <archive>/<bucket>/archived/<key>, in many tasks.

    `objects` has bucket, key and landed, which tells whether the object was in the
    landing area when this run looked. One that wasn't is reported as not
    archived. A task that is run again finds its earlier moves done. Store the
    result before it is used, as the moves must not depend on who reads it.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            out = []
            for bucket, key, landed in zip(rows["bucket"], rows["key"], rows["landed"]):
                archive_key = None if key is None else f"archived/{key}"
                target = f"{archive.rstrip('/')}/{bucket}/{archive_key}"
                source = f"{landing.rstrip('/')}/{bucket}/{key}"
                if landed and exists(source):
                    move(source, target)
                out.append((bucket, key, archive_key, bool(landed) and exists(target)))
            yield pd.DataFrame(out, columns=["bucket", "key", "archive_key", "archived"])

    return spread(objects.select("bucket", "key", "landed"), "bucket", "key").mapInPandas(run, ARCHIVE_SCHEMA)


def place_parts(routes: DataFrame, staged: str, out: str, token: str, header: str) -> DataFrame:
    """Move the part files that a write left in <staged>/route=<route> to <out>/<bucket>/<output_key>.

    A route without parts gets one that has only the header line. Parts carry this
    write's token, which tells them from those of an earlier write to the same place.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            counts = []
            for bucket, output_key, route in zip(rows["bucket"], rows["output_key"], rows["route"]):
                folder = f"{out.rstrip('/')}/{bucket}/{output_key}"
                store, source = open_path(f"{staged}/route={route}")
                for part in store.get_file_info(fs.FileSelector(source, allow_not_found=True)):
                    if part.base_name.startswith("part-"):
                        name = part.base_name.split("-", 2)[1]
                        move(f"{staged}/route={route}/{part.base_name}", f"{folder}/part-{token}-{name}.csv")
                target, place = open_path(folder)
                target.create_dir(place, recursive=True)
                own = [part for part in target.get_file_info(fs.FileSelector(place)) if token in part.base_name]
                if not own:
                    with target.open_output_stream(f"{place}/part-{token}-none.csv", compression=None) as stream:
                        stream.write(f"{header}\n".encode())
                counts.append(len(own))
            yield rows[["bucket", "output_key"]].assign(parts=counts)

    return spread(routes.select("bucket", "output_key", "route"), "route").mapInPandas(run, PLACED_SCHEMA)


def empty_other_parts(places: DataFrame, out: str) -> DataFrame:
    """Empty the parts at <out>/<bucket>/<output_key> that carry another token than the place's own.

    Who reads such a folder without regard to tokens then finds the newest results only.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            counts = []
            for bucket, output_key, token in zip(rows["bucket"], rows["output_key"], rows["token"]):
                store, place = open_path(f"{out.rstrip('/')}/{bucket}/{output_key}")
                old = [part for part in store.get_file_info(fs.FileSelector(place)) if part.size and token not in part.base_name]
                for part in old:
                    store.open_output_stream(part.path, compression=None).close()
                counts.append(len(old))
            yield rows[["bucket", "output_key"]].assign(parts=counts)

    return spread(places.select("bucket", "output_key", "token"), "output_key").mapInPandas(run, PLACED_SCHEMA)
