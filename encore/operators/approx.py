"""Approximate reach: HyperLogLog++ distinct listeners for very large days.

approx_count_distinct keeps a fixed-size sketch per group and merges sketches
map-side, so no (group, user) pairs are shuffled. A relative standard deviation
of 1% keeps the estimate well inside 5% of the exact count.

For reach over several days, each day and genre keeps a sketch of its listeners.
Sketches merge, so any range of days is answered from them alone, and a listener
heard on several days counts once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.functions.times import day_of, parse_listen_time

RELATIVE_SD = 0.01
#: 2^14 registers give a standard error of 0.8%, in at most 16 KB per day and genre.
SKETCH_SIZE = 14
WEEK = 7


def approx_unique_listeners(enriched: DataFrame, rsd: float = RELATIVE_SD) -> DataFrame:
    """Exact plays and approximate distinct listeners per day and genre."""
    return (
        enriched.withColumn("day", day_of(F.col("listen_time")))
        .groupBy("day", "track_genre")
        .agg(
            F.count(F.lit(1)).alias("listen_count"),
            F.approx_count_distinct("user_id", rsd).alias("approx_listeners"),
        )
    )


def approx_daily_listeners(listens: DataFrame, rsd: float = RELATIVE_SD) -> DataFrame:
    """Exact listens and approximate distinct listeners per UTC day of raw listens."""
    return (
        listens.withColumn("day", day_of(parse_listen_time(F.col("listen_time"))))
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("listens"),
            F.approx_count_distinct("user_id", rsd).alias("approx_listeners"),
        )
    )


def listener_summaries(enriched: DataFrame) -> DataFrame:
    """One row per day and genre: its plays and a sketch of its listeners; rows without a time are left out."""
    return (
        enriched.where(F.col("listen_time").isNotNull())
        .groupBy(day_of(F.col("listen_time")).alias("day"), "track_genre")
        .agg(F.count(F.lit(1)).alias("listen_count"), F.hll_sketch_agg("user_id", SKETCH_SIZE).alias("listeners"))
    )


def reach_between(summaries: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Plays and approximate distinct listeners per genre over the days from `first` to `last`."""
    days = summaries.where(F.to_date("day").between(F.lit(first), F.lit(last)))
    return days.groupBy("track_genre").agg(*_merged())


def reach_by_day(summaries: DataFrame, days: int = WEEK) -> DataFrame:
    """Plays and approximate distinct listeners per genre over the `days` days that end with each day.

    Each summary is dealt to the days whose window holds it, up to the last day of all.
    """
    latest = summaries.agg(F.max("day")).first()[0]
    ends = F.sequence("day", F.least(F.col("day") + F.make_dt_interval(F.lit(days - 1)), F.lit(latest)), F.make_dt_interval(F.lit(1)))
    return summaries.withColumn("day", F.explode(ends)).groupBy("day", "track_genre").agg(*_merged())


def _merged() -> list[Column]:
    return [
        F.sum("listen_count").cast("bigint").alias("listen_count"),
        F.hll_sketch_estimate(F.hll_union_agg("listeners")).alias("approx_listeners"),
    ]
