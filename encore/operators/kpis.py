"""Daily KPIs per genre and the most played titles per day and genre.

All of them group by (day, track_genre) plus optional extra keys such as
source_key for per-file results. Counts and sums aggregate map-side before the
shuffle. For exact distinct counts, rows are dealt by listener first, so that each
task holds the groups of its own listeners only, however many play one track. Ranking runs on the
already aggregated (day, genre, title) rows, and the top-k filter lets Spark
insert a WindowGroupLimit below the window's shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.functions.numbers import safe_average
from encore.functions.times import day_of

GENRE_STATS_COLUMNS = [
    "day",
    "track_genre",
    "listen_count",
    "unique_listeners",
    "total_listen_time",
    "avg_listen_time_per_user",
]
TOP_SONGS_COLUMNS = ["day", "track_genre", "track_name", "play_count", "rank"]
TOP_K = 3


def _keys(by: Sequence[str]) -> list[str]:
    return [*by, "day", "track_genre"]


def _partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def by_listener(enriched: DataFrame) -> DataFrame:
    """Enriched rows with their day, dealt by listener.

    A hot track's plays come from one task of the song join. Grouped there, nearly each
    of them would be a group of its own in that task's memory. Partitions have a fixed
    number, since Spark would merge them by their compressed size, and groups take many times that.
    """
    return enriched.withColumn("day", day_of(F.col("listen_time"))).repartition(_partitions(enriched), "user_id")


def genre_stats(enriched: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Plays, exact unique listeners, total and per-listener length per day and genre."""
    keys = _keys(by)
    stats = (
        by_listener(enriched)
        .groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("listen_count"),
            F.count_distinct("user_id").alias("unique_listeners"),
            F.sum("duration_ms").cast("bigint").alias("total_listen_time"),
        )
    )
    return stats.withColumn(
        "avg_listen_time_per_user",
        safe_average(F.col("total_listen_time"), F.col("unique_listeners")),
    ).select(*by, *GENRE_STATS_COLUMNS)


def order_stats(stats: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Global ascending order by (by..., day, genre), nulls first."""
    return stats.orderBy(*[F.col(c).asc_nulls_first() for c in _keys(by)])


def song_plays(enriched: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Plays per (day, genre, exact title); tracks sharing a title merge."""
    return (
        enriched.withColumn("day", day_of(F.col("listen_time")))
        .groupBy(*_keys(by), "track_name")
        .agg(F.count(F.lit(1)).alias("play_count"))
    )


def rank_window(by: Sequence[str] = ()) -> Window:
    """Descending plays, ties by title in code-point order with null last."""
    return Window.partitionBy(*_keys(by)).orderBy(
        F.col("play_count").desc(), F.col("track_name").asc_nulls_last()
    )


def rank_songs(plays: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Number titles 1, 2, 3, ... within each day and genre (a row number)."""
    return plays.withColumn("rank", F.row_number().over(rank_window(by)).cast("int")).select(
        *by, *TOP_SONGS_COLUMNS
    )


def top_k(ranked: DataFrame, k: int = TOP_K) -> DataFrame:
    """Keep ranks 1..k of every group."""
    return ranked.where(F.col("rank") <= k)


def top_songs_per_genre(enriched: DataFrame, k: int = TOP_K, by: Sequence[str] = ()) -> DataFrame:
    """The k most played titles per day and genre."""
    return top_k(rank_songs(song_plays(enriched, by), by), k)


def order_top_songs(top: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Global ascending order by (by..., day, genre, rank), nulls first."""
    return top.orderBy(*[F.col(c).asc_nulls_first() for c in _keys(by)], F.col("rank").asc())


ENRICHED_VIEW = "enriched_listens"

# Each listener's plays of a genre and day are summed first, so that listeners need no DISTINCT.
GENRE_STATS_SPARK_SQL = """
WITH heard AS (
  SELECT day, track_genre, user_id, count(*) AS plays, sum(duration_ms) AS length_ms
  FROM (
    SELECT /*+ REPARTITION({parts}, user_id) */ date_trunc('DAY', listen_time) AS day, track_genre, user_id, duration_ms
    FROM {view}
  )
  GROUP BY ALL
), genres AS (
  SELECT day, track_genre, CAST(sum(plays) AS BIGINT) AS listen_count, count(user_id) AS unique_listeners,
         CAST(sum(length_ms) AS BIGINT) AS total_listen_time
  FROM heard
  GROUP BY ALL
)
SELECT *, if(unique_listeners = 0, 0.0D, round(total_listen_time / nullif(unique_listeners, 0), 5))
          AS avg_listen_time_per_user
FROM genres
"""

TOP_SONGS_SPARK_SQL = """
WITH plays AS (
  SELECT date_trunc('DAY', listen_time) AS day, track_genre, track_name, count(*) AS play_count
  FROM {view}
  GROUP BY ALL
)
SELECT * FROM (
  SELECT *, CAST(row_number() OVER by_plays AS INT) AS rank
  FROM plays
  WINDOW by_plays AS (PARTITION BY day, track_genre ORDER BY play_count DESC, track_name NULLS LAST)
)
WHERE rank <= {k}
"""


def genre_stats_sql(enriched: DataFrame, view: str = ENRICHED_VIEW) -> DataFrame:
    """genre_stats through Spark SQL over a temp view of the enriched rows."""
    enriched.createOrReplaceTempView(view)
    return enriched.sparkSession.sql(GENRE_STATS_SPARK_SQL.format(view=view, parts=_partitions(enriched)))


def top_songs_sql(enriched: DataFrame, k: int = TOP_K, view: str = ENRICHED_VIEW) -> DataFrame:
    """top_songs_per_genre through Spark SQL over a temp view of the enriched rows."""
    enriched.createOrReplaceTempView(view)
    return enriched.sparkSession.sql(TOP_SONGS_SPARK_SQL.format(view=view, k=int(k)))


def day_totals(heard: DataFrame) -> DataFrame:
    """Plays and listeners of each genre and of its whole day.

    `heard` has a row for each day, genre and listener (null for unknown ones)
    with their plays. A listener counts for a day in the first genre they heard,
    so that genres add up to the day without a second aggregation of listens.
    """
    listener = Window.partitionBy("day", "user_id").orderBy("track_genre")
    first = F.col("user_id").isNotNull() & (F.row_number().over(listener) == 1)
    genres = heard.withColumn("first", first.cast("int")).groupBy("day", "track_genre").agg(
        F.sum("plays").cast("bigint").alias("listen_count"),
        F.count("user_id").alias("unique_listeners"),
        F.sum("first").alias("first"),
    )
    day = Window.partitionBy("day")
    return genres.select(
        "day",
        "track_genre",
        "listen_count",
        "unique_listeners",
        F.sum("listen_count").over(day).alias("day_listens"),
        F.sum("first").over(day).alias("day_listeners"),
    )


def genre_daily_share(enriched: DataFrame) -> DataFrame:
    """Each genre's share of its day's plays and of its day's distinct listeners.

    Distinct listeners of a day are not the sum over genres, since one user can
    hear several genres. Shares are rounded half up to 5 decimals; a day without
    listeners gives 0.0.
    """
    heard = by_listener(enriched).groupBy("day", "track_genre", "user_id").agg(F.count(F.lit(1)).alias("plays"))
    return day_totals(heard).select(
        "day",
        "track_genre",
        "listen_count",
        F.col("day_listens").alias("day_listen_count"),
        safe_average(F.col("listen_count"), F.col("day_listens")).alias("play_share"),
        "unique_listeners",
        "day_listeners",
        safe_average(F.col("unique_listeners"), F.col("day_listeners")).alias("listener_share"),
    )


def changed_stats(before: DataFrame, after: DataFrame) -> DataFrame:
    """Days and genres whose plays, listeners or time differ between two tables of genre KPIs, with both figures.

    The figures of a table that lacks the group are null.
    """
    figures = ["listen_count", "unique_listeners", "total_listen_time"]

    def side(stats: DataFrame, own: str) -> DataFrame:
        values = [F.col(name) if age == own else F.lit(None).cast("bigint") for name in figures for age in ("old", "new")]
        names = [f"{age}_{name}" for name in figures for age in ("old", "new")]
        return stats.select("day", "track_genre", *[value.alias(name) for value, name in zip(values, names)])

    both = side(before, "old").unionByName(side(after, "new"))
    paired = both.groupBy("day", "track_genre").agg(*[F.max(name).alias(name) for name in both.columns[2:]])
    same = [F.col(f"old_{name}").eqNullSafe(F.col(f"new_{name}")) for name in figures]
    return paired.where(~(same[0] & same[1] & same[2]))
