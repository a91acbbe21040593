"""Serving items: KPI rows as all-text items, and keyed upserts into a table.

An item put replaces the whole stored item with the same key. An upsert is one
aggregation by key that keeps the item of the newest version, be it stored or
put, so that results of an old file that is processed late replace nothing newer.
Grouping treats null keys as equal, which is the null-safe key match items need,
and max_by combines map-side, so the shuffle carries at most one row per key and
task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.functions.text import day_text, double_text, integer_text

GENRE_STATS_KEY = ("day", "track_genre")
TOP_SONGS_KEY = ("day", "track_genre", "rank")
GENRE_ITEM_COLUMNS = [
    "day",
    "track_genre",
    "listen_count",
    "unique_listeners",
    "total_listen_time",
    "avg_listen_time_per_user",
]
TOP_ITEM_COLUMNS = ["day", "track_genre", "track_name", "play_count", "rank"]


def genre_stats_items(stats: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Genre KPI rows as text items; nulls stay null."""
    return stats.select(
        *by,
        day_text(F.col("day")).alias("day"),
        "track_genre",
        integer_text(F.col("listen_count")).alias("listen_count"),
        integer_text(F.col("unique_listeners")).alias("unique_listeners"),
        integer_text(F.col("total_listen_time")).alias("total_listen_time"),
        double_text(F.col("avg_listen_time_per_user")).alias("avg_listen_time_per_user"),
    )


def top_songs_items(top: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Top-song rows as text items; titles keep their exact text."""
    return top.select(
        *by,
        day_text(F.col("day")).alias("day"),
        "track_genre",
        "track_name",
        integer_text(F.col("play_count")).alias("play_count"),
        integer_text(F.col("rank")).alias("rank"),
    )


def item_json(items: DataFrame, key: Sequence[str], attributes: Sequence[str]) -> DataFrame:
    """Key columns plus the item as one JSON object; null attributes stay JSON null."""
    pairs = []
    for c in attributes:
        pairs += [F.lit(c), F.col(c)]
    return items.select(*key, F.to_json(F.create_map(*pairs)).alias("item"))


def file_version(landed_at: Column, source_key: Column, bucket: Column) -> Column:
    """A text that orders the items of files: by landing time, then by key and bucket."""
    return F.concat_ws("\t", F.date_format(landed_at, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"), source_key, bucket)


def upsert_items(
    target: DataFrame,
    updates: DataFrame,
    key: Sequence[str],
    attributes: Sequence[str],
    version: str | None = None,
    extra: Sequence[str] = (),
) -> DataFrame:
    """Merge `updates` into `target` by `key`; the whole item is replaced.

    `version` names a column of the updates; of several items with one key the one
    with the greatest version stays. A target item has a version where the target
    has that column; without one it loses to every update, and so does one of equal
    version. `extra` names update columns carried into the result (null for target
    rows that lack them). The result gains `origin`: 'update' or 'store'. Re-applying
    the same updates yields the same table.
    """
    carried = [*extra, *([version] if version else [])]
    values = [c for c in attributes if c not in key] + carried

    def candidates(rows: DataFrame, origin: str) -> DataFrame:
        for name in carried:
            if name not in rows.columns:
                rows = rows.withColumn(name, F.lit(None).cast(updates.schema[name].dataType))
        order = F.struct(F.col(version) if version else F.lit(""), F.lit(origin == "update"))
        return rows.select(*key, order.alias("_order"), F.struct(*values, F.lit(origin).alias("origin")).alias("_item"))

    both = candidates(updates, "update").unionByName(candidates(target, "store"))
    merged = both.groupBy(*key).agg(F.max_by("_item", "_order").alias("_item"))
    return merged.select(*key, "_item.*").select(*attributes, *carried, "origin")


def reconcile(served: DataFrame, true_items: DataFrame) -> DataFrame:
    """Served genre items beside the items of the true daily KPIs, by day and genre.

    `served` also names the file an item came from. The status tells whether a
    key is only on one side, has the same values on both, or differs.
    """
    values = [c for c in GENRE_ITEM_COLUMNS if c not in GENRE_STATS_KEY]
    left = served.select(*GENRE_STATS_KEY, "source_key", F.struct(*values).alias("served"))
    right = true_items.select(*GENRE_STATS_KEY, F.lit(None).cast("string").alias("source_key"), F.struct(*values).alias("true"))
    # Grouping treats nulls as equal, so it pairs the two sides without a null-safe join.
    both = left.unionByName(right, allowMissingColumns=True).groupBy(*GENRE_STATS_KEY).agg(
        F.max("served").alias("served"), F.max("true").alias("true"), F.max("source_key").alias("source_key")
    )
    status = (
        F.when(F.col("true").isNull(), "only_served")
        .when(F.col("served").isNull(), "only_true")
        .when(F.to_json("served") == F.to_json("true"), "equal")
        .otherwise("differs")
    )
    return both.select(
        *GENRE_STATS_KEY,
        F.col("served.listen_count").alias("served_listen_count"),
        F.col("true.listen_count").alias("true_listen_count"),
        F.col("served.unique_listeners").alias("served_unique_listeners"),
        F.col("true.unique_listeners").alias("true_unique_listeners"),
        "source_key",
        status.alias("status"),
    )
