"""Comma-separated files read back without losing text (see encore.sinks.csv).

The reader and writer options make a round trip exact: quotes are doubled as in
RFC 4180 instead of backslash-escaped, edge spaces are kept, timestamps carry
microseconds and an offset, and quoted line breaks are read back with multiLine.
multiLine makes a file one split, so it is used only on files this library
wrote, whose size Spark bounds per task; landed files are read splittable.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "timestampFormat": TIMESTAMP_FORMAT,
}
READ_OPTIONS = {
    **CSV_OPTIONS,
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}


def string_schema(columns: Sequence[str]) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType()) for c in columns])


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str, **options) -> DataFrame:
    """Read CSV this library wrote, typed by `schema`."""
    return spark.read.options(**{**READ_OPTIONS, **options}).schema(schema).csv(path)


def read_csv_text(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Read headered CSV as exact text, binding columns by header name.

    All columns are read as strings under their header names, then `columns`
    are selected by name, so column order in the file does not matter.
    """
    df = spark.read.options(**READ_OPTIONS).option("inferSchema", "false").csv(path)
    return df.select(*columns)


def scan_result_parts(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Read the '.csv' part files of a result folder (or one '.csv' file).

    Markers and checksum files are skipped. A folder without any part file is
    an error rather than an empty result.
    """
    df = read_csv(spark, path, schema, pathGlobFilter="*.csv")
    if not df.inputFiles():
        raise FileNotFoundError(f"no .csv part files under {path}")
    return df
