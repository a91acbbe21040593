"""Parsing of listen times and the one-day bucket used by every KPI."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A listen time is yyyy-MM-dd, a space or 'T', HH:mm:ss, an optional fraction of
# 1 to 6 digits and an optional 'Z', all in UTC. Ranges of hour, minute and second
# are checked here; whether the calendar day exists is left to the cast.
LISTEN_TIME_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
    r"(\.[0-9]{1,6})?Z?$"
)


def parse_listen_time(text: Column) -> Column:
    """Raw listen_time text to a UTC timestamp; anything unreadable becomes null.

    Surrounding spaces are ignored. The value is cast with an explicit 'Z' so the
    result does not depend on the session time zone, and `try_cast` turns
    impossible dates into null instead of failing under ANSI mode.
    """
    trimmed = F.trim(text)
    utc_text = F.concat(F.regexp_replace(trimmed, "Z$", ""), F.lit("Z"))
    return F.when(trimmed.rlike(LISTEN_TIME_PATTERN), utc_text.try_cast("timestamp"))


def day_of(ts: Column) -> Column:
    """Midnight UTC of a timestamp (null stays null): the daily KPI bucket."""
    return F.date_trunc("day", ts)


def utc_date_of(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, used as a partition value."""
    return F.to_date(F.date_trunc("day", ts))
