"""Concatenation of parts whose column sets and orders differ."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_parts(parts: Sequence[DataFrame], columns: Sequence[str]) -> DataFrame:
    """UNION ALL by column name; a column a part lacks is null; repeats are kept."""
    if not parts:
        raise ValueError("union_parts needs at least one part")
    merged = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return merged.select(
        *[(F.col(c) if c in merged.columns else F.lit(None).cast("string")).alias(c) for c in columns]
    )
