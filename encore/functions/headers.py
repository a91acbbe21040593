"""The column contract of a landed listen file, checked on its header line."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Columns every listen file must name, in the order they are reported missing.
REQUIRED_LISTEN_COLUMNS = ("user_id", "track_id", "listen_time")

BOM = "\ufeff"


def header_names(header: Column) -> Column:
    """Split a header line at commas into its column names.

    A byte-order mark before the first name and one pair of surrounding double
    quotes on any name are removed. Case and inner spaces are kept.
    """
    no_bom = F.regexp_replace(header, "^" + BOM, "")
    return F.transform(F.split(no_bom, ",", -1), lambda n: F.regexp_replace(n, '^"(.*)"$', "$1"))


def missing_columns(header: Column, required=REQUIRED_LISTEN_COLUMNS) -> Column:
    """Required names absent from the header, in contract order; null for no header."""
    names = header_names(header)
    req = F.array(*[F.lit(c) for c in required])
    return F.when(header.isNotNull(), F.filter(req, lambda c: ~F.array_contains(names, c)))


def passes_contract(header: Column, required=REQUIRED_LISTEN_COLUMNS) -> Column:
    """True when a header exists and names every required column (never null)."""
    return F.coalesce(F.size(missing_columns(header, required)) == 0, F.lit(False))
