"""Text forms used by serving items and object keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Serving items carry days as ISO-8601 text in UTC with milliseconds.
ITEM_DAY_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"


def day_text(ts: Column) -> Column:
    """A timestamp as 2024-06-25T00:00:00.000Z (the session zone is UTC)."""
    return F.date_format(ts, ITEM_DAY_FORMAT)


def integer_text(value: Column) -> Column:
    """A whole number as plain decimal text; null stays null."""
    return value.cast("bigint").cast("string")


def double_text(value: Column) -> Column:
    """A double as plain decimal text with the shortest round-trip digits.

    Spark renders doubles of 1e7 and above (or below 1e-3) with an exponent,
    e.g. 1.23456785E7. Those are re-read as an exact decimal and printed plainly
    with trailing zeros removed, keeping one digit after the point, so the digits
    are unchanged: 12345678.5, 10000000.0. NaN and null give null.
    """
    s = value.cast("string")
    plain = F.regexp_replace(
        F.regexp_replace(s.try_cast("decimal(38,18)").cast("string"), "0+$", ""),
        r"\.$",
        ".0",
    )
    text = F.when(s.contains("E"), plain).otherwise(s)
    return F.when(F.isnan(value), F.lit(None).cast("string")).otherwise(text)


def url_decode_key(key: Column) -> Column:
    """Decode an object key as sent in a notification.

    '+' becomes a space and each %XX the byte it names, read as UTF-8. A '%' that
    does not start a valid sequence is kept as written.
    """
    escaped = F.regexp_replace(key, "%(?![0-9A-Fa-f]{2})", "%25")
    return F.url_decode(escaped)


def path_part(uri: Column) -> Column:
    """The path of a file URI without scheme or authority, percent-decoded.

    Spark reports scanned files percent-encoded (a space as %20); a literal '+'
    in a path must stay a '+', so it is protected before decoding.
    """
    no_scheme = F.regexp_replace(uri, r"^[A-Za-z][A-Za-z0-9+.\-]*:(//[^/]*)?", "")
    return F.url_decode(F.replace(no_scheme, F.lit("+"), F.lit("%2B")))
