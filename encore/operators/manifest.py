"""File manifests: which announced files exist, pass the header contract, and
where their outputs go.

Manifests hold one row per file or queue record, so their joins are small
compared with the listens; Spark still chooses the join strategy from sizes.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.functions.headers import missing_columns, passes_contract
from encore.functions.text import url_decode_key
from encore.operators.ordering import global_row_number

# The parts of a queue message that the pipeline reads: its object records, and
# the bucket name and object key of each.
BODIES_SCHEMA = "array<struct<Records: array<string>>>"
RECORD_SCHEMA = "eventTime string, s3 struct<bucket: struct<name: string>, object: struct<key: string>>"

POLL_SIZE = 3


def validate_files(landing: DataFrame) -> DataFrame:
    """One row per landed file: validated and the required columns it lacks."""
    return landing.select(
        "source_key",
        passes_contract(F.col("header")).alias("validated"),
        missing_columns(F.col("header")).alias("missing_columns"),
    )


def accepted_files(landing: DataFrame) -> DataFrame:
    """The landed files whose header passes the contract (all their columns)."""
    return landing.where(passes_contract(F.col("header")))


def _records(notifications: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per element of each message's list of records; bodies that aren't one JSON object give none."""
    # from_json ignores what follows the first value, so the body stands in a list
    # whose length shows whether it was exactly one.
    listed = F.from_json(F.concat(F.lit("["), "body", F.lit(", {}]")), BODIES_SCHEMA)
    bodies = notifications.select(*keep, "message_id", listed.alias("bodies")).where(F.size("bodies") == 2)
    elements = bodies.select(*keep, "message_id", F.posexplode(F.col("bodies")[0]["Records"]).alias("record_index", "element"))
    return elements.select(*keep, "message_id", "record_index", F.from_json("element", RECORD_SCHEMA).alias("rec"))


def object_events(notifications: DataFrame) -> DataFrame:
    """The objects that messages name, with the time of each event (null where it is unreadable)."""
    records = _records(notifications)
    return records.select(
        F.col("rec.s3.bucket.name").alias("bucket"),
        F.col("rec.s3.object.key").alias("source_key"),
        F.col("rec.eventTime").try_cast("timestamp").alias("landed_at"),
    )


def parse_notifications(notifications: DataFrame, decode: bool = False, keep: Sequence[str] = ()) -> DataFrame:
    """One (bucket, key) row per Records element of each valid message body.

    Bodies that are not JSON, lack Records or hold an empty list give no rows. An
    element that names no object gives a row without bucket and key. Keys stay as
    sent unless `decode` is set, which URL-decodes them. `keep` names columns of the
    message that its rows carry along.
    """
    records = _records(notifications, keep)
    key = F.col("rec.s3.object.key")
    return records.select(
        *keep,
        "message_id",
        F.col("record_index").cast("int").alias("record_index"),
        F.col("rec.s3.bucket.name").alias("bucket"),
        (url_decode_key(key) if decode else key).alias("key"),
    )


def file_manifest(records: DataFrame, landing: DataFrame) -> DataFrame:
    """Flag each record by whether its exact (bucket, key) landed and passes.

    A record naming no landed object, or a zero-byte one, is not validated and
    has null missing_columns.
    """
    checked = landing.select(
        F.col("bucket").alias("_bucket"),
        F.col("source_key").alias("_key"),
        passes_contract(F.col("header")).alias("_validated"),
        missing_columns(F.col("header")).alias("missing_columns"),
    )
    joined = records.join(
        checked,
        (records["bucket"] == checked["_bucket"]) & (records["key"] == checked["_key"]),
        "left",
    )
    return joined.select(
        "message_id",
        "record_index",
        "bucket",
        "key",
        F.coalesce(F.col("_validated"), F.lit(False)).alias("validated"),
        "missing_columns",
    )


def valid_records(manifest: DataFrame) -> DataFrame:
    """The manifest records whose file passed validation; none is a valid result."""
    return manifest.where(F.col("validated")).select("message_id", "record_index", "bucket", "key")


def announced_accepted(manifest: DataFrame) -> DataFrame:
    """Distinct (bucket, key) with at least one validated record."""
    return manifest.where(F.col("validated")).select("bucket", "key").distinct()


def run_stamp(run_ts: dt.datetime) -> str:
    """One 14-digit stamp per run, e.g. 20240625120000."""
    return run_ts.strftime("%Y%m%d%H%M%S")


def flat_key() -> Column:
    """A file's key without folders, which names its outputs; keys that differ only in '/' and '_' share it."""
    return F.replace(F.col("source_key"), F.lit("/"), F.lit("_"))


def route_files(landing: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Output locations of each landed file for one run.

    processed_key is 'processed/' plus the key with '/' flattened to '_' plus the
    stamp; presentation_key nests that under 'presentation/' with the stamp again;
    the two KPI folders sit below it. Only accepted files get these; every file
    gets archive_key.
    """
    stamp = F.lit(run_stamp(run_ts))
    ok = passes_contract(F.col("header"))
    processed = F.concat(F.lit("processed/"), flat_key(), stamp)
    presentation = F.concat(F.lit("presentation/"), processed, stamp)
    return landing.select(
        *[c for c in ("bucket", "source_key") if c in landing.columns],
        F.when(ok, processed).alias("processed_key"),
        F.when(ok, presentation).alias("presentation_key"),
        F.when(ok, F.concat(presentation, F.lit("/genre_stats"))).alias("genre_stats_key"),
        F.when(ok, F.concat(presentation, F.lit("/top_songs_per_genre"))).alias("top_songs_key"),
        F.concat(F.lit("archived/"), F.col("source_key")).alias("archive_key"),
    )


def assign_polls(notifications: DataFrame, poll_size: int = POLL_SIZE) -> DataFrame:
    """Queue order (sent_at, then message_id) cut into polls of `poll_size` messages."""
    numbered = global_row_number(
        notifications, [F.col("sent_at").asc(), F.col("message_id").asc()], name="_n"
    )
    return numbered.withColumn("poll", F.floor(F.col("_n") / poll_size).cast("int")).drop("_n")


def poll_records(notifications: DataFrame, poll_size: int = POLL_SIZE) -> DataFrame:
    """The announced objects of each poll; messages without records still take a slot."""
    polled = assign_polls(notifications, poll_size)
    records = parse_notifications(polled.select("message_id", "body"))
    return records.join(polled.select("message_id", "poll"), "message_id").select(
        "poll", "message_id", "record_index", "bucket", "key"
    )
