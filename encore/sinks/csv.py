"""Headered CSV output that reads back exactly with encore.sources.csv."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from encore.sinks.balance import balanced
from encore.sources.csv import CSV_OPTIONS

WRITE_OPTIONS = {
    **CSV_OPTIONS,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), balance: bool = True
) -> None:
    """Overwrite `path` with headered CSV; with `partition_by`, only those partitions.

    Partitioned writes are rebalanced on the partition columns first: AQE splits
    a partition value holding many rows and merges small ones, so no task writes
    a third of the data and no task writes one file per partition value.
    """
    out = df
    if partition_by and balance:
        out = balanced(df, *partition_by)
    writer = out.write.mode("overwrite").options(**WRITE_OPTIONS)
    if partition_by:
        writer = writer.option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by)
    writer.csv(path)
