"""Numeric coercions of raw catalog text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_duration_ms(text: Column) -> Column:
    """Track length text to whole milliseconds.

    The text, without surrounding spaces, is read as a number and truncated
    toward zero ('213000.99' gives 213000). Text that is no number, such as
    'n/a', and numbers beyond 64 bits give null. The fraction of a plain number
    is cut off as text, since a cast would round a long one.
    """
    trimmed = F.trim(text)
    whole = F.regexp_extract(trimmed, r"^([+-]?[0-9]*)\.?[0-9]*$", 1)
    plain = trimmed.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$")
    digits = F.when(whole.rlike("[0-9]"), whole).otherwise(F.lit("0"))
    return F.when(plain, digits.try_cast("bigint")).otherwise(
        trimmed.try_cast("decimal(38,10)").try_cast("bigint")
    )


def safe_average(total: Column, listeners: Column, scale: int = 5) -> Column:
    """total / listeners rounded half up; 0.0 with no listeners; null total stays null."""
    return F.when(
        listeners > 0, F.round(F.try_divide(total.cast("double"), listeners), scale)
    ).otherwise(F.lit(0.0))
