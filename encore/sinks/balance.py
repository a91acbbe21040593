"""How rows are dealt to tasks before a write that is partitioned by some of their columns."""

from __future__ import annotations

from pyspark.sql import DataFrame


def balanced(rows: DataFrame, *columns: str) -> DataFrame:
    """Rows dealt by `columns`, so that each of their values is written to few files.

    AQE splits values with many rows and merges small ones. Without it, as in streams
    with state, Spark ignores that hint, and every task would write a file for
    every value. Each value then goes to one task.
    """
    if rows.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true":
        return rows.hint("rebalance", *columns)
    return rows.repartition(*columns)
