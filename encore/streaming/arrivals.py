"""Landed files as a stream, processed in bounded micro-batches.

The store's events drop one small JSON record (bucket, source_key, landed_at) for
each landed object into an arrival folder. The stream takes these records in the
order in which they came, at most `max_files` per trigger, and looks each object up
where it landed. So no object is missed for its age, its name or its size, and
the landing area is never listed. The checkpoint records which arrivals are done,
and the stream's state holds the newest version of each object that was taken: a
store may report an object any number of times, but it is taken once. An object that
lands again under its old name is taken again, and replaces what it was.

Exact distinct counts and row numbers are not supported on streaming
DataFrames, so each micro-batch is processed with the batch operators inside
foreachBatch. Every batch writes its outputs to partitions named by its batch id
with dynamic overwrite, so a batch replayed after a failure rewrites the same
partitions and changes nothing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from encore.functions.headers import passes_contract
from encore.operators import enrich, kpis, manifest, serving
from encore.plans import cumulative
from encore.plans.files import publish_results, write_kpis, write_results
from encore.session import shared_root, use_utc
from encore.sinks import serving as serving_table
from encore.sinks.objects import ARCHIVE_SCHEMA, archive_objects
from encore.sources.landing import FILE, LISTEN_OUTPUT, probe_objects, read_listen_files
from encore.streaming.snapshots import Snapshots

ARRIVAL_SCHEMA = "bucket STRING, source_key STRING, landed_at TIMESTAMP"
TAKEN_SCHEMA = "bucket STRING, source_key STRING, again BOOLEAN"
MAX_FILES_PER_TRIGGER = 3
#: Spark drops stream input that is older than a week unless told otherwise.
NEVER_TOO_OLD = "36500d"
BATCH = "batch_id"


def _newer_only(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """A row for an object whose arrival is newer than all that were reported before."""
    newest = max(int(rows["landed"].max()) for rows in batches)
    known = state.get[0] if state.exists else None
    if known is None or newest > known:
        state.update((newest,))
        yield pd.DataFrame({"bucket": [key[0]], "source_key": [key[1]], "again": [known is not None]})


def taken_once(reports: DataFrame) -> DataFrame:
    """The objects that a stream of reports (bucket, source_key, landed_at) names, each version once.

    `again` tells that an earlier version was taken before. Reports without a
    landing time are all of one version. Reports that name no object are left out.
    """
    named = reports.where(F.col("bucket").isNotNull() & F.col("source_key").isNotNull())
    landed = F.coalesce(F.unix_micros("landed_at"), F.lit(0)).alias("landed")
    return named.select(*FILE, landed).groupBy(*FILE).applyInPandasWithState(
        _newer_only, TAKEN_SCHEMA, "landed BIGINT", "append", GroupStateTimeout.NoTimeout
    )


def file_arrivals(spark: SparkSession, arrival_dir: str, max_files: int = MAX_FILES_PER_TRIGGER) -> DataFrame:
    """A stream of the objects that arrival records name, each version of an object once.

    Each record is a file of its own. Spark takes them by modification time, so
    records of objects that landed in the same millisecond may change places.
    """
    return taken_once(
        spark.readStream.schema(ARRIVAL_SCHEMA)
        .option("maxFilesPerTrigger", max_files)
        .option("maxFileAge", NEVER_TOO_OLD)
        .json(arrival_dir)
    )


def overwrite_partition(df: DataFrame, path: str, batch_id: int, fmt: str = "parquet") -> None:
    """Write one batch's rows as the batch's own partition, replacing it if present."""
    (
        df.withColumn(BATCH, F.lit(int(batch_id)).cast("bigint"))
        .write.option("partitionOverwriteMode", "dynamic")
        .mode("overwrite")
        .partitionBy(BATCH)
        .format(fmt)
        .save(path)
    )


class BatchContext:
    """What one micro-batch knows about its files, computed once."""

    def __init__(self, batch: DataFrame, landing_root: str, batch_id: int):
        self.spark = batch.sparkSession
        self.batch_id = batch_id
        self.root = landing_root
        # The stream's state is saved by the tasks that compute the batch, so all of them run once, here.
        shared_root(self.spark)
        self.arrived = batch.checkpoint(eager=True)
        self.idle = self.arrived.isEmpty()
        self.inventory = probe_objects(self.arrived, landing_root).cache()
        self._accepted = None
        self._enriched = None

    @property
    def accepted(self) -> DataFrame:
        if self._accepted is None:
            self._accepted = manifest.accepted_files(self.inventory).cache()
        return self._accepted

    def listens(self) -> DataFrame:
        return read_listen_files(self.spark, self.accepted, self.root, ["bucket", *LISTEN_OUTPUT])

    def enriched(self, snaps: Snapshots) -> DataFrame:
        """The batch's enriched rows, computed once and shared by all handlers."""
        if self._enriched is None:
            self._enriched = enrich.enrich_with_clean(self.listens(), *snaps.of_batch(self.batch_id)).cache()
        return self._enriched

    @property
    def name(self) -> str:
        """The batch's name among those of all streams; a batch that is processed again keeps it."""
        query = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        return f"{query}-{self.batch_id}"

    def release(self) -> None:
        for df in (self.inventory, self._accepted, self._enriched):
            if df is not None:
                df.unpersist()


def start_small(writer: DataStreamWriter, spark: SparkSession) -> StreamingQuery:
    """Start a stream of small batches, whose shuffles and state have no more partitions than there are cores.

    Spark doesn't merge small partitions in streams with state, so each batch would run
    all of the session's partitions in every step. A stream that is restarted keeps the
    number in its checkpoint.
    """
    name = "spark.sql.shuffle.partitions"
    usual = spark.conf.get(name)
    spark.conf.set(name, str(min(int(usual), spark.sparkContext.defaultParallelism)))
    try:
        return writer.start()
    finally:
        spark.conf.set(name, usual)


def start(
    stream: DataFrame,
    handler: Callable[[BatchContext], None],
    landing_root: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Run `handler` on every micro-batch; the checkpoint commits after it returns."""

    def each(batch: DataFrame, batch_id: int) -> None:
        use_utc(batch.sparkSession)
        ctx = BatchContext(batch, landing_root, batch_id)
        try:
            handler(ctx)
        finally:
            ctx.release()

    writer = stream.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return start_small(writer, stream.sparkSession)


# handlers, one per output


def if_any(handle: Callable[[BatchContext], None]) -> Callable[[BatchContext], None]:
    """Leave out batches that bring no object, such as those of repeated reports."""

    def run(ctx: BatchContext) -> None:
        if not ctx.idle:
            handle(ctx)

    return run


def record_arrivals(out: str) -> Callable[[BatchContext], None]:
    """Each arrival with its validation flag, in the partition of its batch."""

    def handle(ctx: BatchContext) -> None:
        rows = ctx.inventory.select(*FILE, passes_contract(F.col("header")).alias("validated"))
        overwrite_partition(rows, out, ctx.batch_id)

    return handle


def archive_consumed(spark: SparkSession, arrivals: str, landing: str, archive: str, batch_id: int) -> None:
    """Move the files of one recorded batch, and note them in the archive's list of moves.

    `arrivals` is what `record_arrivals` wrote.
    """
    taken = spark.read.parquet(arrivals).where(F.col(BATCH) == batch_id)
    named = taken.select("bucket", F.col("source_key").alias("key"), F.lit(True).alias("landed"))
    overwrite_partition(archive_objects(named, landing, archive), f"{archive.rstrip('/')}/moves", batch_id)


def archive_previous(arrivals: str, landing: str, archive: str) -> Callable[[BatchContext], None]:
    """Archive the files of the batch before, which has committed once a new batch runs."""

    def handle(ctx: BatchContext) -> None:
        if ctx.batch_id:
            archive_consumed(ctx.spark, arrivals, landing, archive, ctx.batch_id - 1)

    return handle


def archive_last(spark: SparkSession, arrivals: str, landing: str, archive: str) -> None:
    """Archive the files of the last batch, once the stream has stopped."""
    last = spark.read.parquet(arrivals).agg(F.max(BATCH)).first()[0]
    if last is not None:
        archive_consumed(spark, arrivals, landing, archive, last)


def write_enriched(out: str, snaps: Snapshots) -> Callable[[BatchContext], None]:
    def handle(ctx: BatchContext) -> None:
        overwrite_partition(ctx.enriched(snaps), out, ctx.batch_id)

    return if_any(handle)


def routed_results(out: str, run_ts: dt.datetime, snaps: Snapshots) -> Callable[[BatchContext], None]:
    """Each accepted file's enriched rows and KPIs at the places that route_files names for `run_ts`.

    A stream keeps its `run_ts` when it is restarted, so that a replayed batch
    writes to the same places.
    """

    def handle(ctx: BatchContext) -> None:
        routes = manifest.route_files(ctx.accepted, run_ts)
        enriched = ctx.enriched(snaps)
        rows = write_results(enriched, routes, "processed_key", out)
        written = [rows, *write_kpis(rows.rows, routes, out)]
        publish_results(routes, out, f"{manifest.run_stamp(run_ts)}-{ctx.name}", *written)

    return if_any(handle)


def per_file_kpis(
    stats_out: str | None, top_out: str | None, snaps: Snapshots
) -> Callable[[BatchContext], None]:
    """Genre KPIs and top songs of each accepted file of the batch, files apart."""

    def handle(ctx: BatchContext) -> None:
        enriched = ctx.enriched(snaps)
        if stats_out:
            overwrite_partition(kpis.genre_stats(enriched, by=FILE), stats_out, ctx.batch_id)
        if top_out:
            top = kpis.top_songs_per_genre(enriched, by=FILE)
            overwrite_partition(top, top_out, ctx.batch_id)

    return if_any(handle)


def serving_upsert(
    path: str, store: DataFrame, snaps: Snapshots, table: str
) -> Callable[[BatchContext], None]:
    """Upsert the batch's per-file items into a day-partitioned serving table.

    The table starts as a copy of `store`. Each batch merges its items, in
    arrival order within the batch, into the days they touch; a replayed batch
    applies the same items again, which changes nothing.
    """
    attrs = serving.GENRE_ITEM_COLUMNS if table == "genre_stats" else serving.TOP_ITEM_COLUMNS
    serving_table.initialise(store.withColumn("source_key", F.lit(None).cast("string")), path, [*attrs, "source_key"])

    def handle(ctx: BatchContext) -> None:
        enriched = ctx.enriched(snaps)
        if table == "genre_stats":
            items = serving.genre_stats_items(kpis.genre_stats(enriched, by=FILE), by=FILE)
            key = serving.GENRE_STATS_KEY
        else:
            items = serving.top_songs_items(
                kpis.top_songs_per_genre(enriched, by=FILE), by=FILE
            )
            key = serving.TOP_SONGS_KEY
        version = serving.file_version(F.col("landed_at"), F.col("source_key"), F.col("bucket"))
        items = items.join(ctx.accepted.select(*FILE, version.alias(serving_table.VERSION)), FILE)
        serving_table.upsert(
            ctx.spark,
            path,
            items,
            key,
            attrs,
            extra=["source_key"],
        )

    return if_any(handle)


def daily_kpis(root: str, kinds: Sequence[str], snaps: Snapshots) -> Callable[[BatchContext], None]:
    """Add the batch's enriched rows to the set at `root` and recompute every day it touches.

    Files that arrived again replace their earlier rows.
    """

    def handle(ctx: BatchContext) -> None:
        again = ctx.arrived.where("again").join(ctx.inventory, FILE, "left_semi").select(*FILE)
        replaced = None if again.isEmpty() else again
        cumulative.apply_load(ctx.spark, ctx.enriched(snaps), root, kinds, ctx.name, replaced)

    return if_any(handle)


def chain(*handlers: Callable[[BatchContext], None]) -> Callable[[BatchContext], None]:
    """Run several handlers on the same batch, in order."""

    def handle(ctx: BatchContext) -> None:
        for h in handlers:
            h(ctx)

    return handle
