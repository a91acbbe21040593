"""Sittings: a listener's plays without a long pause between them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.functions.times import parse_listen_time

GAP_MINUTES = 30


def listening_sessions(listens: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """One row per session: user_id, session_start, session_end, listens and distinct tracks.

    A pause of more than `gap_minutes` begins a new session. Plays within one
    slot of that length always belong together, so they are combined before
    anything is put in order: however much a user plays, only one row per slot is
    left to sort. Plays without a user or a readable time are left out.
    """
    played = listens.select("user_id", "track_id", parse_listen_time(F.col("listen_time")).alias("at"))
    played = played.where(F.col("user_id").isNotNull() & F.col("at").isNotNull())
    slot = F.floor(F.unix_micros("at") / (gap_minutes * 60_000_000))
    tracks = played.groupBy("user_id", slot.alias("slot"), "track_id").agg(
        F.min("at").alias("first"), F.max("at").alias("last"), F.count(F.lit(1)).alias("listens")
    )
    slots = tracks.groupBy("user_id", "slot").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    in_order = Window.partitionBy("user_id").orderBy("slot")
    pause = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order))
    begins = F.when(pause.isNull() | (pause > gap_minutes * 60_000_000), F.col("first"))
    sessions = slots.select("user_id", "slot", F.last(begins, ignorenulls=True).over(in_order).alias("session_start"))
    return tracks.join(sessions, ["user_id", "slot"]).groupBy("user_id", "session_start").agg(
        F.max("last").alias("session_end"),
        F.sum("listens").cast("bigint").alias("listens"),
        F.count_distinct("track_id").alias("tracks"),
    )
