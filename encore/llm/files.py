"""Files in shared storage, opened inside tasks."""

from __future__ import annotations

import re

from pyarrow import fs
from pyspark.sql import DataFrame

from encore.session import scratch_path


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path as Spark writes it, and the path there."""
    path = re.sub(r"^s3[an]://", "s3://", re.sub(r"^file:/+", "/", path))
    return (fs.LocalFileSystem(), path) if path.startswith("/") else fs.FileSystem.from_uri(path)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared scratch folder and read it from there, so that it is computed once."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
