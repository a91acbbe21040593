"""Enrichment: listens joined to the song catalog and the user snapshot.

Dimensions are made distinct by whole projected row, never one row per key: a
track listed under two genres, or a user with two names, multiplies its listens.
Both joins are left outer equi-joins, so unknown tracks and users survive with
nulls. Both hash the snapshot's share of each partition and stream the listens
past it, so a hot track's listens are never sorted or held, at any size; AQE
splits its partition at run time (skew join). Users are joined first, while the
rows are still narrow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions.numbers import parse_duration_ms
from encore.functions.times import parse_listen_time
from encore.operators.skew import salted_left_join

LISTEN_COLUMNS = ["source_key", "user_id", "track_id", "listen_time", "device"]
USER_COLUMNS = ["user_id", "user_name"]
SONG_COLUMNS = ["track_id", "track_name", "track_genre", "artists", "album_name", "duration_ms"]
SONG_ATTRIBUTES = SONG_COLUMNS[1:]
FILLED_COLUMNS = ["artists", "album_name"]
UNKNOWN = "Unknown"

ENRICHED_COLUMNS = LISTEN_COLUMNS + SONG_ATTRIBUTES + ["user_name"]


def _listen_columns(listens: DataFrame) -> list[str]:
    """The listen columns present, in order, with the file's bucket; other extras are dropped."""
    present = set(listens.columns)
    return [c for c in ("bucket", *LISTEN_COLUMNS) if c in present]


def coerce_types(listens: DataFrame) -> DataFrame:
    """listen_time text to a UTC timestamp; every other column keeps its text."""
    return listens.withColumn("listen_time", parse_listen_time(F.col("listen_time")))


def clean_users(users: DataFrame) -> DataFrame:
    """user_id and user_name only, one row per distinct pair (null equals null)."""
    return users.select(*USER_COLUMNS).distinct()


def clean_songs(songs: DataFrame) -> DataFrame:
    """The six enrichment columns as raw text, one row per distinct combination."""
    return songs.select(*SONG_COLUMNS).distinct()


def typed_songs(songs: DataFrame) -> DataFrame:
    """The clean songs with their length as whole milliseconds."""
    return clean_songs(songs).withColumn("duration_ms", parse_duration_ms(F.col("duration_ms")))


def _hashed(snapshot: DataFrame) -> DataFrame:
    """Join by hashing the snapshot; a sort-merge join would sort all listens of a hot key in one task."""
    return snapshot.hint("shuffle_hash")


def _check_no_collision(left: DataFrame, right: DataFrame, key: str) -> None:
    clash = (set(left.columns) & set(right.columns)) - {key}
    if clash:
        raise ValueError(
            f"columns {sorted(clash)} exist on both sides of the join on {key}; "
            "rename the extra listen columns first"
        )


def join_songs(listens: DataFrame, songs: DataFrame, hot_tracks=None, salts: int = 32) -> DataFrame:
    """Every listen paired with every clean song row of its track_id (left outer).

    `hot_tracks` names track ids to spread over `salts` tasks by salting (see
    encore.operators.skew; listens without a track id are spread as well, even
    with an empty list); by default Spark's broadcast and AQE skew handling
    decide.
    """
    return _join_songs(listens.select(*_listen_columns(listens)), songs, hot_tracks, salts)


def _join_songs(left: DataFrame, songs: DataFrame, hot_tracks, salts: int = 32) -> DataFrame:
    cols = left.columns
    _check_no_collision(left, songs, "track_id")
    if hot_tracks is not None:
        joined = salted_left_join(left, songs.select(*SONG_COLUMNS), "track_id", hot_tracks, salts)
        return joined.select(*cols, *SONG_ATTRIBUTES)
    joined = left.join(_hashed(songs), left["track_id"] == songs["track_id"], "left")
    return joined.select(*[left[c] for c in cols], *[songs[c] for c in SONG_ATTRIBUTES])


def join_users(listens: DataFrame, users: DataFrame) -> DataFrame:
    """Every row paired with every clean user row of its user_id (left outer)."""
    _check_no_collision(listens, users, "user_id")
    joined = listens.join(_hashed(users), listens["user_id"] == users["user_id"], "left")
    return joined.select(*[listens[c] for c in listens.columns], users["user_name"])


def fill_unknown(df: DataFrame, cols=FILLED_COLUMNS, value: str = UNKNOWN) -> DataFrame:
    """Replace nulls (not empty text) in `cols` with `value`."""
    return df.na.fill(value, list(cols))


def enrich_listens(
    listens: DataFrame, songs: DataFrame, users: DataFrame, hot_tracks=None
) -> DataFrame:
    """The enriched listens: both joins, the Unknown fill and typed time and length.

    The projections of the snapshots run before `distinct`, since they define what a
    duplicate is; lengths are then parsed once per song. `hot_tracks` (e.g. from encore.operators.skew.frequent_keys)
    salts the song join for those tracks.
    """
    return enrich_with_clean(listens, typed_songs(songs), clean_users(users), hot_tracks)


def enrich_with_clean(
    listens: DataFrame, songs: DataFrame, users: DataFrame, hot_tracks=None
) -> DataFrame:
    """enrich_listens with snapshots already reduced by typed_songs and clean_users,
    e.g. once for all batches of a stream."""
    # Times are read before the joins deal hot keys' listens to few tasks.
    with_users = join_users(coerce_types(listens.select(*_listen_columns(listens))), users)
    enriched = fill_unknown(_join_songs(with_users, songs, hot_tracks))
    return enriched.select(*[c for c in ("bucket", *ENRICHED_COLUMNS) if c in enriched.columns])


def changed_tracks(before: DataFrame, now: DataFrame) -> DataFrame:
    """Tracks whose clean rows differ between two catalogs, with the enriched rows that each play had before (copies)."""
    sides = [clean_songs(songs).withColumn("before", F.lit(had)) for songs, had in ((before, 1), (now, 0))]
    rows = sides[0].unionByName(sides[1]).where(F.col("track_id").isNotNull())
    rows = rows.groupBy(*SONG_COLUMNS).agg(F.sum("before").alias("before"), F.count(F.lit(1)).alias("catalogs"))
    tracks = rows.groupBy("track_id").agg(F.sum("before").alias("before"), F.min("catalogs").alias("catalogs"))
    return tracks.where(F.col("catalogs") < 2).select("track_id", F.greatest("before", F.lit(1)).alias("copies"))


def enrich_again(enriched: DataFrame, changed: DataFrame, songs: DataFrame) -> DataFrame:
    """The enriched rows of changed tracks (see changed_tracks) with the songs of another catalog.

    A play that had a row for each of several songs becomes one play first.
    """
    own = [name for name in enriched.columns if name not in SONG_ATTRIBUTES]
    plays = enriched.join(changed, "track_id").groupBy(*own, "copies").agg(F.count(F.lit(1)).alias("rows"))
    each = F.explode(F.sequence(F.lit(1), (F.col("rows") / F.col("copies")).cast("int")))
    plays = plays.select(*own, each.alias("play"))
    return fill_unknown(plays.join(typed_songs(songs), "track_id", "left")).select(enriched.columns)
