"""The file pipeline: queue messages to manifest, enrichment, per-file KPIs,
serving loads and archiving, as one Spark application per run.

Every announced, accepted file is processed once, and its results stand alone at
the places that route_files names. All files of a run are written by one
distributed write, whose finished parts are then moved to their places. They count
once the run's record names them, all outputs at the same moment; a run that broke off
leaves earlier results as they were.

  <out>/manifest/, <out>/objects/       manifest rows and announced objects (Parquet)
  <out>/<bucket>/<processed_key>/       a file's enriched rows (CSV)
  <out>/<bucket>/<genre_stats_key>/     its genre KPIs (CSV)
  <out>/<bucket>/<top_songs_key>/       its top songs (CSV)
  <out>/runs/<stamp>.json               which parts of these count
  <out>/serving/<table>/                merged serving table (Parquet)
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.headers import passes_contract
from encore.operators import enrich, kpis, manifest, serving
from encore.session import together, use_utc
from encore.sinks import serving as serving_table
from encore.sinks.csv import write_csv
from encore.sinks.objects import archive_objects, empty_other_parts, place_parts
from encore.sinks.releases import read_text, write_whole
from encore.sources import csv
from encore.sources.csv import scan_result_parts
from encore.sources.landing import FILE, LISTEN_OUTPUT, list_objects, locate, probe_objects, read_listen_files

ENRICHED_SCHEMA = (
    "source_key STRING, user_id STRING, track_id STRING, listen_time TIMESTAMP, device STRING, "
    "track_name STRING, track_genre STRING, artists STRING, album_name STRING, "
    "duration_ms BIGINT, user_name STRING"
)
GENRE_STATS_SCHEMA = (
    "source_key STRING, day TIMESTAMP, track_genre STRING, listen_count BIGINT, "
    "unique_listeners BIGINT, total_listen_time BIGINT, avg_listen_time_per_user DOUBLE"
)
TOP_SONGS_SCHEMA = (
    "source_key STRING, day TIMESTAMP, track_genre STRING, track_name STRING, "
    "play_count BIGINT, rank INT"
)


#: Where the outputs of accepted files are, below their bucket.
PLACES = {
    "processed_key": "processed/*",
    "genre_stats_key": "presentation/processed/*/genre_stats",
    "top_songs_key": "presentation/processed/*/top_songs_per_genre",
}


@dataclass
class Run:
    """Where one run reads and writes."""

    landing: str
    out: str
    songs: str
    users: str
    run_ts: dt.datetime

    @property
    def stamp(self) -> str:
        return manifest.run_stamp(self.run_ts)

    @property
    def objects(self) -> str:
        return f"{self.out}/objects"

    @property
    def manifest(self) -> str:
        return f"{self.out}/manifest"

    def serving(self, table: str) -> str:
        return f"{self.out}/serving/{table}"


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """A users or songs snapshot: Parquet, or headered CSV read as exact text."""
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.parquet(path)
    return spark.read.options(header="true", escape='"', multiLine="true").csv(path)


@dataclass
class Prepared:
    """Inventory, manifest and the accepted announced files of one run."""

    inventory: DataFrame
    manifest: DataFrame | None
    files: DataFrame
    routes: DataFrame


def route_objects(objects: DataFrame, run: Run, rows: DataFrame | None = None) -> Prepared:
    """The accepted ones of these objects, with the places of their results."""
    files = manifest.accepted_files(objects)
    routes = manifest.route_files(files, run.run_ts).join(files.select(*FILE, "landed_at"), FILE)
    return Prepared(objects, rows, files, routes)


def prepare(spark: SparkSession, run: Run, notifications: DataFrame) -> Prepared:
    """Parse the queue, check each announced object and route the accepted ones.

    Only announced objects are looked up and opened (their first line), so the
    cost follows the queue, not the size of the landing area. What was found is
    written as tables first; everything after reads them.
    """
    use_utc(spark)
    records = manifest.parse_notifications(notifications)
    probe_objects(records.withColumnRenamed("key", "source_key"), run.landing).write.mode("overwrite").parquet(run.objects)
    objects = spark.read.parquet(run.objects)
    manifest.file_manifest(records, objects).write.mode("overwrite").parquet(run.manifest)
    return route_objects(objects, run, spark.read.parquet(run.manifest))


@dataclass
class Written:
    """One output of a run, whose parts are in place but don't count yet."""

    output: str
    token: str
    rows: DataFrame


def write_results(results: DataFrame, routes: DataFrame, output: str, out: str) -> Written:
    """Write each file's rows as headered CSV to <out>/<bucket>/<its route named `output`>.

    Every routed file gets its folder, also without rows. The rows are computed once
    and also kept with their types, for the steps that follow in the same run.
    """
    spark = results.sparkSession
    token = uuid.uuid4().hex
    staged = f"{out}/staged/{token}"
    results.write.parquet(f"{staged}/rows")
    rows = spark.read.schema(results.schema).parquet(f"{staged}/rows")
    columns = [c for c in results.columns if c != "bucket"]
    # A row's own file tells where it belongs, so rows needn't be joined to the routes.
    route = F.sha1(F.concat_ws("/", "bucket", manifest.flat_key())).alias("route")
    places = routes.select(*FILE, F.col(output).alias("output_key"), route)
    write_csv(rows.select(*columns, route), f"{staged}/parts", ["route"])
    place_parts(places, f"{staged}/parts", out, token, ",".join(columns)).write.parquet(f"{staged}/placed")
    return Written(output, token, rows)


def run_record(out: str, name: str) -> str:
    return f"{out}/runs/{name}.json"


def publish_results(routes: DataFrame, out: str, name: str, *written: Written) -> None:
    """Let these outputs of the run `name` count, all at one moment, in place of earlier ones."""
    record = run_record(out, name)
    counting = json.loads(read_text(record) or "{}") | {one.output: one.token for one in written}
    write_whole(record, json.dumps(counting))
    places = [routes.select("bucket", F.col(one.output).alias("output_key"), F.lit(one.token).alias("token")) for one in written]
    emptied = empty_other_parts(reduce(DataFrame.unionByName, places), out)
    emptied.write.parquet(f"{out}/staged/{written[0].token}/emptied")


def read_results(spark: SparkSession, run: Run, output: str, schema: str) -> DataFrame:
    """The rows of one output that count for a run, each with its file's bucket."""
    token = json.loads(read_text(run_record(run.out, run.stamp)) or "{}").get(output)
    if token is None:
        raise FileNotFoundError(f"run {run.stamp} has no complete {output}")
    found = csv.read_csv(spark, f"{run.out}/*/{PLACES[output]}", schema, pathGlobFilter=f"part-{token}-*.csv")
    return found.select(locate(F.col("_metadata.file_path"), run.out, encoded=True)[0].alias("bucket"), "*")


def write_enriched(spark: SparkSession, run: Run, prep: Prepared) -> Written:
    """Enrich each accepted file's listens and write them to its processed_key."""
    listens = read_listen_files(spark, prep.files, run.landing, ["bucket", *LISTEN_OUTPUT])
    enriched = enrich.enrich_listens(listens, read_snapshot(spark, run.songs), read_snapshot(spark, run.users))
    return write_results(enriched, prep.routes, "processed_key", run.out)


def write_kpis(enriched: DataFrame, routes: DataFrame, out: str) -> tuple[Written, Written]:
    """Each file's genre KPIs, then its top songs, written to their routes."""
    stats, top = kpis.genre_stats(enriched, by=FILE), kpis.top_songs_per_genre(enriched, by=FILE)
    return tuple(together(
        enriched.sparkSession,
        partial(write_results, stats, routes, "genre_stats_key", out),
        partial(write_results, top, routes, "top_songs_key", out),
    ))


def enrich_files(spark: SparkSession, run: Run, prep: Prepared) -> DataFrame:
    """The enrichment job on its own: the enriched rows, published."""
    written = write_enriched(spark, run, prep)
    publish_results(prep.routes, run.out, run.stamp, written)
    return written.rows


def kpi_files(spark: SparkSession, run: Run, prep: Prepared) -> tuple[DataFrame, DataFrame]:
    """The KPI job on its own: per-file genre KPIs and top songs of the published enriched rows."""
    written = write_kpis(read_results(spark, run, "processed_key", ENRICHED_SCHEMA), prep.routes, run.out)
    publish_results(prep.routes, run.out, run.stamp, *written)
    return written[0].rows, written[1].rows


def routed_outputs(spark: SparkSession, run: Run, prep: Prepared) -> DataFrame:
    """What is read back from each accepted file's three places, one row per file and output.

    `rows` counts data lines and `plays` the listens they stand for. A missing
    place raises an error.
    """
    outputs = {
        "processed": ("processed_key", ENRICHED_SCHEMA, F.lit(1)),
        "genre_stats": ("genre_stats_key", GENRE_STATS_SCHEMA, F.col("listen_count")),
        "top_songs": ("top_songs_key", TOP_SONGS_SCHEMA, F.col("play_count")),
    }
    parts = []
    for output, (route, schema, plays) in outputs.items():
        pattern = PLACES[route]

        def place(path, encoded):
            bucket, key = locate(path, run.out, encoded)
            return [bucket.alias("bucket"), F.regexp_replace(key, "/[^/]*$", "").alias("output_key")]

        wanted = prep.routes.select("bucket", "source_key", F.col(route).alias("output_key"))
        files = spark.read.format("binaryFile").load(f"{run.out}/*/{pattern}").select(*place(F.col("path"), False))
        missing = wanted.join(files, ["bucket", "output_key"], "left_anti").first()
        if missing:
            raise FileNotFoundError(f"{run.out}/{missing.bucket}/{missing.output_key}")
        rows = scan_result_parts(spark, f"{run.out}/*/{pattern}", schema)
        rows = rows.select(*place(F.col("_metadata.file_path"), True), plays.alias("plays"))
        found = rows.groupBy("bucket", "output_key").agg(F.count(F.lit(1)).alias("rows"), F.sum("plays").alias("plays"))
        parts.append(wanted.join(found, ["bucket", "output_key"], "left").select(
            "source_key", F.lit(output).alias("output"), "bucket", "output_key",
            F.coalesce("rows", F.lit(0)).alias("rows"), F.coalesce("plays", F.lit(0)).cast("bigint").alias("plays"),
        ))
    return reduce(DataFrame.unionByName, parts)


def load_serving(
    spark: SparkSession,
    run: Run,
    prep: Prepared,
    store: DataFrame,
    results: DataFrame,
    table: str,
    put: Callable[[str, list[dict]], None] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Upsert one KPI result set into its serving table, file by file in landing order.

    With `put`, the items that this load set are also sent to an external store:
    put(table, items) runs on the executors and raises on failure. Each item has a
    `version`; a store that keeps the greatest one of each key holds the same items
    after loads that broke off, were repeated or came late.

    The serving table starts as a copy of `store` and is updated in place, day
    by day. Returns the table and the number of items put per file. A failing
    write raises and fails the load; rerunning the load gives the same table.
    """
    if table == "genre_stats":
        items = serving.genre_stats_items(results, by=FILE)
        key, attrs = serving.GENRE_STATS_KEY, serving.GENRE_ITEM_COLUMNS
    else:
        items = serving.top_songs_items(results, by=FILE)
        key, attrs = serving.TOP_SONGS_KEY, serving.TOP_ITEM_COLUMNS
    version = serving.file_version(F.col("landed_at"), F.col("source_key"), F.col("bucket"))
    items = items.join(prep.routes.select(*FILE, version.alias(serving_table.VERSION)), FILE)
    path = run.serving(table)
    serving_table.initialise(
        store.select(*attrs).withColumn("source_key", F.lit(None).cast("string")), path, [*attrs, "source_key"]
    )
    merged = serving_table.upsert(
        spark,
        path,
        items,
        key,
        attrs,
        extra=["source_key"],
    )
    if put:
        serving_table.publish(merged.where("origin = 'update'").select(*attrs, serving_table.VERSION), partial(put, table))
    counts = items.groupBy(*FILE).agg(F.count(F.lit(1)).alias("items"))
    return serving_table.read(spark, path, [*attrs, "source_key"]), counts


def archive_files(spark: SparkSession, run: Run, prep: Prepared, archive_root: str) -> DataFrame:
    """Move each announced object to <archive_root>/<bucket>/archived/<key>.

    An object that wasn't in the landing area is reported as not archived and
    does not fail the run. The result is written before it is returned.
    """
    landed = prep.inventory.select("bucket", F.col("source_key").alias("key"), F.lit(True).alias("landed"))
    named = prep.manifest.select("bucket", "key").distinct().join(landed, ["bucket", "key"], "left")
    path = f"{run.out}/archived"
    archive_objects(named, run.landing, archive_root).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


@dataclass
class RunResult:
    report: DataFrame
    archived: DataFrame
    enriched: DataFrame
    genre_stats: DataFrame
    top_songs: DataFrame
    genre_serving: DataFrame
    top_serving: DataFrame


def run_all(
    spark: SparkSession,
    run: Run,
    notifications: DataFrame,
    genre_store: DataFrame,
    top_store: DataFrame,
    archive_root: str,
    put: Callable[[str, list[dict]], None] | None = None,
) -> RunResult:
    """The whole run, with one report row per announced (bucket, key).

    `put` also sends the items to an external store (see load_serving).

    Order: manifest, enrichment, genre KPIs, top songs, genre serving load, top
    songs serving load, then archiving once everything has been written. Any
    error propagates and leaves the landing area untouched. No messages: no-op.
    The report is written before the move, so nothing read afterwards depends
    on the landing area.
    """
    prep = prepare(spark, run, notifications)
    if prep.routes.isEmpty():
        return _nothing_to_load(spark, run, prep, genre_store, top_store, archive_root)
    rows = write_enriched(spark, run, prep)
    results = write_kpis(rows.rows, prep.routes, run.out)
    publish_results(prep.routes, run.out, run.stamp, rows, *results)
    enriched, stats, top = rows.rows, results[0].rows, results[1].rows
    genre_serving, gs_counts = load_serving(spark, run, prep, genre_store, stats, "genre_stats", put)
    top_serving, ts_counts = load_serving(spark, run, prep, top_store, top, "top_songs", put)
    counts = (
        enriched.groupBy(*FILE).agg(F.count(F.lit(1)).alias("enriched_rows"))
        .join(gs_counts.withColumnRenamed("items", "genre_stats_items"), FILE, "full")
        .join(ts_counts.withColumnRenamed("items", "top_songs_items"), FILE, "full")
        .withColumnRenamed("source_key", "key")
    )
    per_file = prep.manifest.groupBy("bucket", "key").agg(F.max("validated").alias("validated"))
    zero = F.lit(0).cast("bigint")
    report = per_file.join(counts, ["bucket", "key"], "left").select(
        "bucket",
        "key",
        "validated",
        *[
            F.when(F.col("validated"), F.coalesce(F.col(c).cast("bigint"), zero)).otherwise(zero).alias(c)
            for c in ("enriched_rows", "genre_stats_items", "top_songs_items")
        ],
    )
    report_path = f"{run.out}/report"
    report.write.mode("overwrite").parquet(report_path)
    archived = archive_files(spark, run, prep, archive_root)
    final = spark.read.parquet(report_path).join(archived, ["bucket", "key"], "left").select(
        "bucket",
        "key",
        "validated",
        "enriched_rows",
        "genre_stats_items",
        "top_songs_items",
        F.coalesce(F.col("archived"), F.lit(False)).alias("archived"),
    )
    return RunResult(final, archived, enriched, stats, top, genre_serving, top_serving)


def _nothing_to_load(spark, run, prep, genre_store, top_store, archive_root) -> RunResult:
    """No accepted file was announced: nothing is enriched or loaded.

    Announced objects (invalid or missing) are still archived and reported; with
    no messages at all the run writes only an empty manifest.
    """
    zero = F.lit(0).cast("bigint")
    per_file = prep.manifest.groupBy("bucket", "key").agg(F.max("validated").alias("validated"))
    report_path = f"{run.out}/report"
    per_file.write.mode("overwrite").parquet(report_path)
    archived = archive_files(spark, run, prep, archive_root)
    report = spark.read.parquet(report_path).join(archived, ["bucket", "key"], "left").select(
        "bucket",
        "key",
        "validated",
        zero.alias("enriched_rows"),
        zero.alias("genre_stats_items"),
        zero.alias("top_songs_items"),
        F.coalesce(F.col("archived"), F.lit(False)).alias("archived"),
    )
    empty = spark.createDataFrame([], ENRICHED_SCHEMA)
    return RunResult(
        report,
        archived,
        empty,
        spark.createDataFrame([], GENRE_STATS_SCHEMA),
        spark.createDataFrame([], TOP_SONGS_SCHEMA),
        genre_store,
        top_store,
    )


def recover_missed_files(
    spark: SparkSession, run: Run, notifications: DataFrame, genre_store: DataFrame, top_store: DataFrame
) -> DataFrame:
    """Process the landed files that no queue message names exactly, and report on each.

    `run` has the output folder of the runs that took the announced files, and a time
    of its own. A message may name a file by its encoded key ('encoded') or not at all
    ('unannounced'). Items in the serving tables keep the versions of their files, so a
    recovered file replaces nothing that landed later. Counted are the items of each
    table that are the file's own afterwards.
    """
    use_utc(spark)
    names = [manifest.parse_notifications(notifications, decode).select("bucket", F.col("key").alias("source_key")) for decode in (False, True)]
    missed = list_objects(spark, run.landing).join(names[0], FILE, "left_anti")
    path = f"{run.out}/missed/{run.stamp}"
    probe_objects(missed, run.landing).write.mode("overwrite").parquet(path)
    objects = spark.read.parquet(path)
    prep = route_objects(objects, run)
    rows = write_enriched(spark, run, prep)
    results = write_kpis(rows.rows, prep.routes, run.out)
    publish_results(prep.routes, run.out, run.stamp, rows, *results)
    counts = [rows.rows.groupBy(*FILE).agg(F.count(F.lit(1)).alias("enriched_rows"))]
    for table, store, result in (("genre_stats", genre_store, results[0]), ("top_songs", top_store, results[1])):
        served, _ = load_serving(spark, run, prep, store, result.rows, table)
        counts.append(served.groupBy("source_key").agg(F.count(F.lit(1)).alias(f"{table}_items")))
    encoded = names[1].distinct().withColumn("encoded", F.lit(True))
    report = objects.join(encoded, FILE, "left").join(counts[0], FILE, "left")
    for count in counts[1:]:
        report = report.join(count, "source_key", "left")
    validated = passes_contract(F.col("header"))
    return report.select(
        "source_key",
        F.when(F.col("encoded"), "encoded").otherwise("unannounced").alias("reason"),
        validated.alias("validated"),
        *[
            F.when(validated, F.coalesce(name, F.lit(0))).otherwise(0).cast("bigint").alias(name)
            for name in ("enriched_rows", "genre_stats_items", "top_songs_items")
        ],
    )


def daily_run(spark, run, notifications, genre_store, top_store, archive_root) -> DataFrame:
    """The scheduled run's per-file report (see run_all)."""
    return run_all(spark, run, notifications, genre_store, top_store, archive_root).report
