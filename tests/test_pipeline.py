"""The file pipeline end to end on a small landing area the test writes."""

import datetime as dt
import json
import os
import uuid

from pyspark.sql import functions as F

from encore.operators import manifest
from encore.plans import files
from encore.sources.landing import LISTEN_OUTPUT, probe_objects, read_listen_files

SONGS = [("A", "Alpha", "pop", None, "y", "100"), ("B", "Beta", "rock", "x", "y", "200.0")]
USERS = [("1", "Ana"), ("2", "Bo"), ("2", "Bob")]

# Invented landed files and queue messages.
FILES = {
    "in/a.csv": ("user_id,track_id,listen_time", ["1,A,2024-06-01 10:00:00", "2,B,2024-06-01 11:00:00"], 1),
    "in/b c.csv": ("track_id,user_id,listen_time,device", ["A,2,2024-06-01 12:00:00,tv"], 2),
    "in/bad.csv": ("user_id,listen_time", ["1,2024-06-01 10:00:00"], 3),
    "in/empty.csv": (None, [], 4),
}


def _message(mid, keys):
    records = [{"s3": {"bucket": {"name": "bkt"}, "object": {"key": k}}} for k in keys]
    return (mid, json.dumps({"Records": records}))


def _setup(spark, tmp_root):
    landing = os.path.join(tmp_root, "landing")
    for key, (header, lines, minute) in FILES.items():
        path = os.path.join(landing, "bkt", key)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w") as f:
            if header is not None:
                f.write("\n".join([header, *lines]) + "\n")
        t = dt.datetime(2024, 6, 2, 0, minute, tzinfo=dt.timezone.utc).timestamp()
        ns = int(t * 1e9) + 123456789
        os.utime(path, ns=(ns, ns))
    songs = os.path.join(tmp_root, "songs.parquet")
    users = os.path.join(tmp_root, "users.parquet")
    spark.createDataFrame(SONGS, "track_id string, track_name string, track_genre string, artists string, album_name string, duration_ms string").write.parquet(songs)
    spark.createDataFrame(USERS, "user_id string, user_name string").write.parquet(users)
    run = files.Run(landing, os.path.join(tmp_root, "out"), songs, users, dt.datetime(2024, 6, 2, 12))
    return run


GS = "day string, track_genre string, listen_count string, unique_listeners string, total_listen_time string, avg_listen_time_per_user string"
TS = "day string, track_genre string, track_name string, play_count string, rank string"


def test_run_all(spark, tmp_root):
    run = _setup(spark, tmp_root)
    msgs = spark.createDataFrame(
        [_message("m1", ["in/a.csv"]), _message("m2", ["in/b+c.csv", "in/bad.csv"]), _message("m3", ["in/a.csv", "in/gone.csv", "in/empty.csv"])],
        "message_id string, body string",
    )
    store = spark.createDataFrame([("2024-05-01T00:00:00.000Z", "pop", "1", "1", "1", "1.0")], GS)
    top_store = spark.createDataFrame([("2024-06-01T00:00:00.000Z", "pop", "Old", "9", "3")], TS)

    def put(table, items):
        with open(os.path.join(tmp_root, f"{table}-{uuid.uuid4().hex}.json"), "w") as f:
            json.dump(items, f)

    res = files.run_all(spark, run, msgs, store, top_store, os.path.join(tmp_root, "archive"), put)
    sent = [item for name in os.listdir(tmp_root) if name.startswith("genre_stats-") for item in json.load(open(f"{tmp_root}/{name}"))]
    assert sorted(item["track_genre"] for item in sent) == ["pop", "rock"]
    report = {r.key: r for r in res.report.collect()}
    assert set(report) == {"in/a.csv", "in/b+c.csv", "in/bad.csv", "in/gone.csv", "in/empty.csv"}
    a = report["in/a.csv"]
    # user 2 has two names, so listen 2 fans out to two rows
    assert (a.validated, a.enriched_rows, a.genre_stats_items, a.top_songs_items, a.archived) == (True, 3, 2, 2, True)
    assert report["in/b+c.csv"].validated is False and report["in/b+c.csv"].archived is False
    assert report["in/bad.csv"].validated is False and report["in/bad.csv"].archived is True
    assert report["in/empty.csv"].archived is True and report["in/gone.csv"].archived is False
    assert os.path.exists(os.path.join(tmp_root, "archive", "bkt", "archived", "in", "a.csv"))
    assert not os.path.exists(os.path.join(run.landing, "bkt", "in", "a.csv"))
    serving = {(r.day, r.track_genre): r for r in res.genre_serving.collect()}
    assert serving[("2024-05-01T00:00:00.000Z", "pop")].source_key is None
    assert serving[("2024-06-01T00:00:00.000Z", "pop")].listen_count == "1"
    top = {(r.day, r.track_genre, r.rank): r.track_name for r in res.top_serving.collect()}
    assert top[("2024-06-01T00:00:00.000Z", "pop", "1")] == "Alpha"
    assert top[("2024-06-01T00:00:00.000Z", "pop", "3")] == "Old"
    routes = manifest.route_files(spark.read.parquet(run.objects), run.run_ts).where("source_key = 'in/a.csv'").first()
    for key, rows in (("processed_key", 3), ("genre_stats_key", 2), ("top_songs_key", 2)):
        assert spark.read.option("header", True).csv(f"{run.out}/bkt/{routes[key]}").count() == rows


def test_equal_keys_in_two_buckets_stay_apart_and_a_rerun_replaces_results(spark, tmp_root):
    run = _setup(spark, tmp_root)
    other = os.path.join(run.landing, "other", "in", "a.csv")
    os.makedirs(os.path.dirname(other))
    with open(other, "w") as f:
        f.write("user_id,track_id,listen_time\n1,B,2024-06-01 10:00:00\n")
    bodies = [_message("m1", ["in/a.csv"]), ("m2", _message("", ["in/a.csv"])[1].replace("bkt", "other"))]
    for _ in range(2):
        prep = files.prepare(spark, run, spark.createDataFrame(bodies, "message_id string, body string"))
        enriched = files.enrich_files(spark, run, prep)
        stats, top = files.kpi_files(spark, run, prep)
        assert {(r.bucket, r["count"]) for r in enriched.groupBy("bucket").count().collect()} == {("bkt", 3), ("other", 1)}
        assert {(r.bucket, r["count"]) for r in stats.groupBy("bucket").count().collect()} == {("bkt", 2), ("other", 1)}


def test_files_are_read_whatever_their_names_and_headers(spark, tmp_root):
    landing = os.path.join(tmp_root, "landing")
    base = os.path.join(landing, "bkt")
    os.makedirs(base)
    lines = {"_x.csv": 'user_id,track_id,listen_time\n1,"A,""B",t\n', ".y.csv": "user_id,track_id,listen_time\n2,B,\n",
             "a[1].csv": "user_id,track_id,listen_time\n3,C,t\n", "b*{c}?.csv": "USER_ID,user_id,track_id,listen_time\n9,4,D,t\n"}
    for name, text in lines.items():
        with open(os.path.join(base, name), "w") as f:
            f.write(text)
    pairs = spark.createDataFrame([("bkt", name) for name in lines], "bucket string, source_key string")
    found = read_listen_files(spark, probe_objects(pairs, landing), landing, ["bucket", *LISTEN_OUTPUT])
    assert {tuple(r)[:5] for r in found.collect()} == {
        ("bkt", "_x.csv", "1", 'A,"B', "t"), ("bkt", ".y.csv", "2", "B", None), ("bkt", "a[1].csv", "3", "C", "t"), ("bkt", "b*{c}?.csv", "4", "D", "t"),
    }


def test_rows_go_to_their_places_without_a_join(spark, tmp_root, monkeypatch):
    run, plans, write = _setup(spark, tmp_root), [], files.write_csv

    def watched(rows, *more):
        plans.append(rows._jdf.queryExecution().optimizedPlan().toString())
        write(rows, *more)

    monkeypatch.setattr(files, "write_csv", watched)
    prep = files.prepare(spark, run, spark.createDataFrame([_message("m1", ["in/a.csv", "in/b c.csv"])], "message_id string, body string"))
    files.enrich_files(spark, run, prep)
    assert len(plans) == 1 and "Join" not in plans[0]
    found = files.read_results(spark, run, "processed_key", files.ENRICHED_SCHEMA)
    assert {r.source_key: r["count"] for r in found.groupBy("source_key").count().collect()} == {"in/a.csv": 3, "in/b c.csv": 2}


def test_objects_are_dealt_to_many_tasks(spark, tmp_root):
    pairs = spark.range(5000).select(F.lit("bkt").alias("bucket"), F.col("id").cast("string").alias("source_key"))
    assert probe_objects(pairs, tmp_root).rdd.getNumPartitions() >= 8


def test_no_messages_is_a_no_op(spark, tmp_root):
    run = _setup(spark, tmp_root)
    msgs = spark.createDataFrame([], "message_id string, body string")
    store = spark.createDataFrame([], GS)
    res = files.run_all(spark, run, msgs, store, spark.createDataFrame([], TS), os.path.join(tmp_root, "archive"))
    assert res.report.count() == 0
    assert os.path.exists(os.path.join(run.landing, "bkt", "in", "a.csv"))
    assert res.enriched.where(F.lit(True)).count() == 0


def test_a_run_that_broke_off_leaves_earlier_results(spark, tmp_root):
    """Its parts may be in place already; they count only when the run publishes them."""
    run = _setup(spark, tmp_root)
    messages = spark.createDataFrame([_message("m1", ["in/a.csv"])], "message_id string, body string")
    prep = files.prepare(spark, run, messages)
    assert files.enrich_files(spark, run, prep).count() == 3
    other = files.write_results(spark.createDataFrame([("bkt", "in/a.csv", "9")], "bucket string, source_key string, user_id string"), prep.routes, "processed_key", run.out)
    assert files.read_results(spark, run, "processed_key", files.ENRICHED_SCHEMA).count() == 3
    files.publish_results(prep.routes, run.out, run.stamp, other)
    place = f"{run.out}/bkt/{prep.routes.first().processed_key}"
    assert [r.user_id for r in spark.read.option("header", True).csv(place).collect()] == ["9"]


def test_missed_files_are_recovered_and_replace_nothing_newer(spark, tmp_root):
    run = _setup(spark, tmp_root)
    stores = spark.createDataFrame([], GS), spark.createDataFrame([], TS)
    messages = spark.createDataFrame([_message("m1", ["in/bad.csv", "in/b+c.csv"])], "message_id string, body string")
    late = files.Run(run.landing, run.out, run.songs, run.users, dt.datetime(2024, 6, 2, 13))
    files.run_all(spark, run, spark.createDataFrame([_message("m0", ["in/a.csv"])], "message_id string, body string"), *stores, f"{tmp_root}/archive")
    found = {r.source_key: tuple(r)[1:] for r in files.recover_missed_files(spark, late, messages, *stores).collect()}
    # b c.csv landed after a.csv, so its one item of the day's pop replaces that of a.csv.
    assert found == {"in/b c.csv": ("encoded", True, 2, 1, 1), "in/empty.csv": ("unannounced", False, 0, 0, 0)}
