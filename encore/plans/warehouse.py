"""Jobs over a folder of tables (one Parquet dataset per table).

Each function takes a session and the folder holding listens, songs, users,
landing_files, notifications and the serving tables, and returns the job's
result as a DataFrame. Jobs that must store something write below the
session's shared checkpoint folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators import approx, enrich, kpis, listening, manifest, quality, serving, sessions
from encore.plans import cumulative
from encore.session import scratch_path, use_utc
from encore.sources.tables import Tables


def _t(spark: SparkSession, root: str) -> Tables:
    use_utc(spark)
    return Tables(spark, root)


def enriched_all(spark: SparkSession, root: str) -> DataFrame:
    """Enriched listens over the whole listens table."""
    t = _t(spark, root)
    return enrich.enrich_listens(t.listens, t.songs, t.users)


def enriched_accepted(spark: SparkSession, root: str, landed_before=None) -> DataFrame:
    """Enriched listens of accepted files only (optionally landed before a time)."""
    t = _t(spark, root)
    files = manifest.accepted_files(t.landing_files)
    if landed_before is not None:
        files = files.where(F.col("landed_at") < F.lit(landed_before))
    listens = t.listens.join(files.select("source_key"), "source_key", "left_semi")
    return enrich.enrich_listens(listens, t.songs, t.users)


# enrichment steps


def coerce_types(spark, root):
    """Every listen with listen_time parsed to a UTC timestamp (null when unreadable)."""
    return enrich.coerce_types(_t(spark, root).listens)


def clean_users(spark, root):
    """The user snapshot reduced to distinct (user_id, user_name) pairs."""
    return enrich.clean_users(_t(spark, root).users)


def clean_songs(spark, root):
    """The song catalog reduced to distinct rows of the six enrichment columns."""
    return enrich.clean_songs(_t(spark, root).songs)


def join_songs(spark, root):
    """Every listen with its catalog rows (left join on exact track_id; raw text)."""
    t = _t(spark, root)
    return enrich.join_songs(t.listens, enrich.clean_songs(t.songs))


def join_users(spark, root):
    """Every listen with its user names (left join on exact user_id; raw text)."""
    t = _t(spark, root)
    return enrich.join_users(t.listens, enrich.clean_users(t.users))


def fill_unknown(spark, root):
    """The song join with missing artists and album names set to 'Unknown'."""
    return enrich.fill_unknown(join_songs(spark, root))


def enrich_listens(spark, root):
    """All listens enriched with song and user attributes."""
    return enriched_all(spark, root)


# KPIs over all enriched listens


def genre_stats(spark, root):
    """Daily plays, unique listeners and listening time per genre, all listens."""
    return kpis.genre_stats(enriched_all(spark, root))


def genre_stats_sql(spark, root):
    """genre_stats written as Spark SQL over a view of the enriched listens."""
    return kpis.genre_stats_sql(enriched_all(spark, root))


def genre_stats_sorted(spark, root):
    """genre_stats in global order by day and genre, nulls first."""
    return kpis.order_stats(kpis.genre_stats(enriched_all(spark, root)))


def genre_stats_per_file(spark, root):
    """genre_stats computed for each landed file on its own."""
    return kpis.genre_stats(enriched_all(spark, root), by=["source_key"])


def song_plays(spark, root):
    """Plays per day, genre and exact title."""
    return kpis.song_plays(enriched_all(spark, root))


def rank_songs(spark, root):
    """Every title numbered within its day and genre by plays, ties by title."""
    return kpis.rank_songs(kpis.song_plays(enriched_all(spark, root)))


def top_songs_per_genre(spark, root):
    """The three most played titles per day and genre."""
    return kpis.top_songs_per_genre(enriched_all(spark, root))


def top_songs_top10(spark, root):
    """The ten most played titles per day and genre (k as a parameter)."""
    return kpis.top_songs_per_genre(enriched_all(spark, root), k=10)


def top_songs_sorted(spark, root):
    """The top three titles in global order by day, genre and rank."""
    return kpis.order_top_songs(kpis.top_songs_per_genre(enriched_all(spark, root)))


def top_songs_per_file(spark, root):
    """The top three titles per day and genre for each landed file on its own."""
    return kpis.top_songs_per_genre(enriched_all(spark, root), by=["source_key"])


def top_songs_sql(spark, root):
    """top_songs_per_genre written as Spark SQL with a ranked derived table."""
    return kpis.top_songs_sql(enriched_all(spark, root))


def daily_genre_stats(spark, root):
    """True daily genre KPIs over all accepted files together."""
    return kpis.genre_stats(enriched_accepted(spark, root))


def daily_top_songs(spark, root):
    """True daily top three titles per genre over all accepted files together."""
    return kpis.top_songs_per_genre(enriched_accepted(spark, root))


# data quality


def unmatched_tracks(spark, root):
    """Track ids heard but missing from the catalog, with listens and files."""
    t = _t(spark, root)
    return quality.unmatched_tracks(t.listens, t.songs)


def unmatched_users(spark, root):
    """User ids heard but missing from the user snapshot, with listens."""
    t = _t(spark, root)
    return quality.unmatched_users(t.listens, t.users)


def multi_genre_tracks(spark, root):
    """Tracks with several catalog rows and the extra rows their listens add."""
    t = _t(spark, root)
    return quality.multi_genre_tracks(t.listens, t.songs)


def user_name_conflicts(spark, root):
    """User ids with several names in the snapshot."""
    return quality.user_name_conflicts(_t(spark, root).users)


def bad_listen_times(spark, root):
    """Quarantined listens, written to their own table and read back from it."""
    path = scratch_path(spark, "quarantine")
    quality.bad_listen_times(_t(spark, root).listens).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def approx_unique_listeners(spark, root):
    """Exact plays and approximate distinct listeners per day and genre."""
    return approx.approx_unique_listeners(enriched_all(spark, root))


def approx_daily_listeners(spark, root):
    """Exact listens and approximate distinct listeners per day."""
    return approx.approx_daily_listeners(_t(spark, root).listens)


def genre_weekly_reach(spark, root):
    """Plays and approximate listeners per genre over the last seven days, for every day, from stored summaries."""
    path = scratch_path(spark, "listener-summaries")
    approx.listener_summaries(enriched_all(spark, root)).write.mode("overwrite").parquet(path)
    return approx.reach_by_day(spark.read.parquet(path))


def genre_heard_time(spark, root):
    """Listening time per day and genre as heard, a play ending when its listener starts a later one."""
    return listening.genre_heard_time(enriched_all(spark, root), _t(spark, root).listens)


def artist_stats(spark, root):
    """Plays, listeners and tracks per day and credited artist."""
    t = _t(spark, root)
    return listening.artist_stats(t.listens, t.songs)


# serving items and upserts


def genre_stats_items(spark, root):
    """genre_stats rows as all-text serving items."""
    return serving.genre_stats_items(genre_stats(spark, root))


def top_songs_items(spark, root):
    """Top-song rows as all-text serving items."""
    return serving.top_songs_items(top_songs_per_genre(spark, root))


def genre_stats_item_json(spark, root):
    """Each genre serving item as one JSON object text, nulls kept."""
    return serving.item_json(
        genre_stats_items(spark, root), serving.GENRE_STATS_KEY, serving.GENRE_ITEM_COLUMNS
    )


def _write_serving(df: DataFrame, spark: SparkSession, name: str) -> DataFrame:
    path = scratch_path(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def upsert_genre_stats(spark, root):
    """Genre items merged into the stored serving table, written and read back."""
    t = _t(spark, root)
    merged = serving.upsert_items(
        t.genre_stats_store,
        genre_stats_items(spark, root),
        serving.GENRE_STATS_KEY,
        serving.GENRE_ITEM_COLUMNS,
    )
    return _write_serving(merged, spark, "genre_stats_serving")


def upsert_top_songs(spark, root):
    """Top-song items merged into the stored serving table, written and read back."""
    t = _t(spark, root)
    merged = serving.upsert_items(
        t.top_songs_store,
        top_songs_items(spark, root),
        serving.TOP_SONGS_KEY,
        serving.TOP_ITEM_COLUMNS,
    )
    return _write_serving(merged, spark, "top_songs_serving")


# manifests and queue messages


def validate_files(spark, root):
    """Each landed file checked for the required header columns."""
    return manifest.validate_files(_t(spark, root).landing_files)


def parse_notifications(spark, root):
    """One (bucket, key) row per object record of each queue message."""
    return manifest.parse_notifications(_t(spark, root).notifications)


def parse_notifications_decoded(spark, root):
    """As parse_notifications, with URL-decoded object keys."""
    return manifest.parse_notifications(_t(spark, root).notifications, decode=True)


def file_manifest(spark, root):
    """Each queue record flagged by whether its object landed and passes."""
    t = _t(spark, root)
    return manifest.file_manifest(manifest.parse_notifications(t.notifications), t.landing_files)


def file_manifest_job(spark, root):
    """The manifest of every queue record, written as a table and read back."""
    path = scratch_path(spark, "manifest")
    file_manifest(spark, root).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def valid_files(spark, root):
    """The manifest records whose object passed validation."""
    return manifest.valid_records(file_manifest(spark, root))


def route_files(spark, root, run_ts=dt.datetime(2024, 6, 25, 12)):
    """Output locations of each landed file for the run that started at `run_ts`."""
    return manifest.route_files(_t(spark, root).landing_files, run_ts).drop("bucket")


def poll_notifications(spark, root):
    """Queue records grouped into polls of at most three messages."""
    return manifest.poll_records(_t(spark, root).notifications)


# stored enriched rows and cumulative KPIs


def write_enriched_by_day(spark, root):
    """Enriched listens of accepted files stored partitioned by day, read back."""
    path = scratch_path(spark, "enriched_by_day")
    cumulative.write_enriched_by_day(enriched_accepted(spark, root), path)
    return spark.read.parquet(path)


def incremental_daily_kpis(spark, root, second_load=dt.datetime(2024, 6, 16, tzinfo=dt.timezone.utc)):
    """Daily KPIs after two loads, of files landed before `second_load` and of later ones.

    The second load rewrites only the days it touches.
    """
    t = _t(spark, root)
    stored = scratch_path(spark, "daily_kpis")
    files = manifest.accepted_files(t.landing_files)
    early = F.col("landed_at") < F.lit(second_load)
    for load_id, cond in (("1", early), ("2", ~early)):
        keys = files.where(cond).select("source_key")
        listens = t.listens.join(keys, "source_key", "left_semi")
        rows = enrich.enrich_listens(listens, t.songs, t.users)
        cumulative.apply_load(spark, rows, stored, ["genre_stats"], load_id)
    return cumulative.read_kpis(spark, stored, "genre_stats")


# CSV round trips


def enriched_csv_roundtrip(spark, root):
    """Enriched listens written as headered CSV and read back, typed."""
    from encore.plans.files import ENRICHED_SCHEMA
    from encore.sinks.csv import write_csv
    from encore.sources.csv import read_csv

    path = scratch_path(spark, "enriched_csv")
    write_csv(enriched_all(spark, root), path)
    return read_csv(spark, path, ENRICHED_SCHEMA)


def kpi_csv_roundtrip(spark, root):
    """Both KPI tables written under one result root; the genre KPIs read back."""
    from encore.sinks.csv import write_csv
    from encore.sources.csv import read_csv

    result_root = scratch_path(spark, "kpis_csv")
    enriched = enriched_all(spark, root)
    write_csv(kpis.genre_stats(enriched), f"{result_root}/genre_stats")
    write_csv(kpis.top_songs_per_genre(enriched), f"{result_root}/top_songs_per_genre")
    schema = (
        "day TIMESTAMP, track_genre STRING, listen_count BIGINT, unique_listeners BIGINT, "
        "total_listen_time BIGINT, avg_listen_time_per_user DOUBLE"
    )
    return read_csv(spark, f"{result_root}/genre_stats", schema)


def late_listens(spark, root):
    """Listens dated before the day their file landed, per file and day."""
    t = _t(spark, root)
    return quality.late_listens(t.listens, t.landing_files)


def genre_variants(spark, root):
    """Genre spellings that differ only in case or surrounding spaces."""
    return quality.genre_variants(_t(spark, root).songs)


def genre_daily_share(spark, root):
    """Each genre's share of the day's plays and listeners, accepted files only."""
    return kpis.genre_daily_share(enriched_accepted(spark, root))


def listening_sessions(spark, root):
    """Each listener's sittings, with their length and the variety heard."""
    return sessions.listening_sessions(_t(spark, root).listens)


def file_quality_job(spark, root):
    """How usable the lines of each landed file are."""
    t = _t(spark, root)
    return quality.file_quality(t.listens, t.landing_files, t.songs, t.users)
