"""Landed files, CSV round trips and queue messages, on small files the tests write."""

import datetime as dt
import os

import pytest

from encore.operators import manifest
from encore.operators.union import union_parts
from encore.sinks.csv import write_csv
from encore.sources import csv as csvio
from encore.sources.landing import list_landing, read_listen_files


def _write(path, text, mtime=None, raw=None):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as f:
        f.write(raw if raw is not None else text.encode("utf-8"))
    if mtime:
        os.utime(path, (mtime, mtime))


@pytest.fixture()
def landing(tmp_root):
    """A small invented landing area with one file per header variant."""
    root = os.path.join(tmp_root, "landing")
    b = os.path.join(root, "bkt", "in")
    _write(f"{b}/plain.csv", "user_id,track_id,listen_time\n1,A,2024-06-01 10:00:00\n 2,B,\n")
    _write(f"{b}/reordered.csv", "track_id,user_id,listen_time,device\nC,3,2024-06-01T11:00:00Z,phone\n")
    _write(f"{b}/quoted.csv", '"user_id","track_id","listen_time"\n4,"D,1",2024-06-01 12:00:00\n')
    _write(f"{b}/with bom.csv", "", raw="\ufeffuser_id,track_id,listen_time\r\n5,E,x\r\n".encode("utf-8"))
    _write(f"{b}/header_only.csv", "user_id,track_id,listen_time\n")
    _write(f"{b}/no_track.csv", "user_id,listen_time\n6,2024-06-01 13:00:00\n")
    _write(f"{b}/caps.csv", "USER_ID,TRACK_ID,LISTEN_TIME\n7,F,2024-06-01 14:00:00\n")
    _write(f"{b}/empty.csv", "")
    return root


def test_inventory_and_validation(spark, landing):
    inv = list_landing(spark, landing)
    checked = inv.select("bucket", "source_key").join(manifest.validate_files(inv), "source_key")
    got = {r.source_key: (r.bucket, r.validated, r.missing_columns) for r in checked.collect()}
    assert got["in/plain.csv"] == ("bkt", True, [])
    assert got["in/with bom.csv"][1] is True
    assert got["in/quoted.csv"][1] is True
    assert got["in/header_only.csv"][1] is True
    assert got["in/no_track.csv"] == ("bkt", False, ["track_id"])
    assert got["in/caps.csv"][1] is False
    assert "in/empty.csv" not in got


def test_listens_bind_by_header_name(spark, landing):
    inv = list_landing(spark, landing)
    rows = read_listen_files(spark, manifest.accepted_files(inv), landing).collect()
    got = sorted((r.source_key, r.user_id, r.track_id, r.listen_time, r.device) for r in rows)
    assert got == [
        ("in/plain.csv", " 2", "B", None, None),
        ("in/plain.csv", "1", "A", "2024-06-01 10:00:00", None),
        ("in/quoted.csv", "4", "D,1", "2024-06-01 12:00:00", None),
        ("in/reordered.csv", "3", "C", "2024-06-01T11:00:00Z", "phone"),
        ("in/with bom.csv", "5", "E", "x", None),
    ]


def test_small_files_share_tasks(spark, tmp_root):
    for n in range(30):
        _write(f"{tmp_root}/l/bkt/{n}.csv", "user_id,track_id,listen_time\n1,A,t\n")
    rows = read_listen_files(spark, list_landing(spark, f"{tmp_root}/l"), f"{tmp_root}/l")
    assert rows.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    assert rows.count() == 30


def test_lines_with_and_without_quotes_are_read_alike(spark, tmp_root):
    lines = ['1,A,,x', '"1","A",,x', "1,A", '"1",A', ",,", '"",A,', "1,a\rb, t ", '1,"a\rb", t ']
    _write(f"{tmp_root}/l/bkt/a.csv", "\n".join(["user_id,track_id,listen_time", *lines]) + "\n")
    found = read_listen_files(spark, list_landing(spark, f"{tmp_root}/l"), f"{tmp_root}/l", ["user_id", "track_id", "listen_time"])
    a, b = ("1", "A", None), ("1", "a\rb", " t ")
    assert sorted(map(tuple, found.collect()), key=str) == sorted([a] * 4 + [(None, None, None), (None, "A", None), b, b], key=str)


TRICKY = [
    ("a,b", 'say "hi"', "line\nbreak", "  padded  ", "NA", 1, dt.datetime(2024, 6, 1, 1, 2, 3, 456789), 12345678.5),
    (None, "Ünïcødé ✓", "x" * 5000, "\\back\\slash", "null", None, None, None),
]
TRICKY_SCHEMA = "a string, b string, c string, d string, e string, n bigint, t timestamp, v double"


def test_csv_round_trip_is_exact(spark, tmp_root):
    df = spark.createDataFrame(TRICKY, TRICKY_SCHEMA)
    path = os.path.join(tmp_root, "rt")
    write_csv(df, path)
    write_csv(df, path)
    back = csvio.read_csv(spark, path, TRICKY_SCHEMA)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)


def test_result_parts_skip_markers_and_fail_when_empty(spark, tmp_root):
    df = spark.createDataFrame([(1, "x"), (2, "y"), (2, "y")], "n int, s string").repartition(3)
    path = os.path.join(tmp_root, "parts")
    write_csv(df, path)
    _write(os.path.join(path, "notes.txt"), "not a part\n")
    back = csvio.scan_result_parts(spark, path, "n int, s string")
    assert sorted(map(tuple, back.collect())) == [(1, "x"), (2, "y"), (2, "y")]
    one = [f for f in os.listdir(path) if f.endswith(".csv")][0]
    assert csvio.scan_result_parts(spark, os.path.join(path, one), "n int, s string").count() >= 0
    empty = os.path.join(tmp_root, "noparts")
    _write(os.path.join(empty, "notes.txt"), "nothing\n")
    with pytest.raises(FileNotFoundError):
        csvio.scan_result_parts(spark, empty, "n int, s string")


def test_union_parts_aligns_by_name(spark):
    a = spark.createDataFrame([("f1", "1", "A", "t")], "source_key string, user_id string, track_id string, listen_time string")
    b = spark.createDataFrame([("f2", "B", "2", "t", "tv"), ("f2", "B", "2", "t", "tv")],
                              "source_key string, track_id string, user_id string, listen_time string, device string")
    c = spark.createDataFrame([("f3", "3", "t")], "source_key string, user_id string, listen_time string")
    cols = ["source_key", "user_id", "track_id", "listen_time", "device"]
    got = sorted(map(tuple, union_parts([a, b, c], cols).collect()))
    assert got == [("f1", "1", "A", "t", None), ("f2", "2", "B", "t", "tv"), ("f2", "2", "B", "t", "tv"),
                   ("f3", "3", None, "t", None)]


# Queue bodies, including deliberately broken JSON, made up for the test.
BODIES = [
    ("m1", '{"Records":[{"s3":{"bucket":{"name":"landing"},"object":{"key":"in/a.csv"}}}]}'),
    ("m2", '{"Records":[{"s3":{"bucket":{"name":"b"},"object":{"key":"x+y.csv"}}},'
           '{"s3":{"bucket":{"name":"b"},"object":{"key":"z.csv"}}}]}'),
    ("m3", '{"Records":[{"s3":{"bucket":{"name":"landing"},"object":{"key":"in/a.csv"}}}]}'),
    ("m4", '{"Event":"test"}'),
    ("m5", '{"Records":[]}'),
    ("m6", '{bad'),
    ("m7", '{"Records":[{"s3":{"bucket":{"name":"b"}}}]}'),
    ("m8", '{"Records":[{"s3":{"bucket":{"name":"b"},"object":{"key":"k"}}}]} and more'),
    ("m9", '{"Records":[{"s3":{"bucket":{"name":"b"},"object":{"key":"k"}}}]}]'),
    ("n1", '{"Event":"test"}, {"Records":[{"s3":{"bucket":{"name":"b"},"object":{"key":"k"}}}]}'),
    ("n2", '{"Records":[7, {"s3":{"bucket":{"name":"b"},"object":{"key":"k \\u00e9"}}}, null]}'),
    ("n3", None),
    ("n4", ""),
]


def test_parse_notifications(spark):
    df = spark.createDataFrame(BODIES, "message_id string, body string")
    got = sorted(map(tuple, manifest.parse_notifications(df).collect()), key=str)
    assert got == sorted([
        ("m1", 0, "landing", "in/a.csv"), ("m2", 0, "b", "x+y.csv"), ("m2", 1, "b", "z.csv"),
        ("m3", 0, "landing", "in/a.csv"), ("m7", 0, "b", None),
        ("n2", 0, None, None), ("n2", 1, "b", "k é"), ("n2", 2, None, None),
    ], key=str)
    dec = {(r.message_id, r.record_index): r.key for r in manifest.parse_notifications(df, decode=True).collect()}
    assert dec[("m2", 0)] == "x y.csv"


def test_route_files_example(spark):
    landing = spark.createDataFrame(
        [("in/a.csv", "user_id,track_id,listen_time"), ("in/b.csv", "user_id")], "source_key string, header string"
    )
    rows = {r.source_key: r for r in manifest.route_files(landing, dt.datetime(2024, 6, 25, 12)).collect()}
    a = rows["in/a.csv"]
    assert a.processed_key == "processed/in_a.csv20240625120000"
    assert a.presentation_key == "presentation/processed/in_a.csv2024062512000020240625120000"
    assert a.genre_stats_key == a.presentation_key + "/genre_stats"
    assert a.archive_key == "archived/in/a.csv"
    b = rows["in/b.csv"]
    assert b.processed_key is None and b.archive_key == "archived/in/b.csv"


def test_polls_hold_three_messages(spark):
    rows = [(f"m{i}", dt.datetime(2024, 6, 1, 0, 0, i // 2), "{}") for i in range(10)]
    df = spark.createDataFrame(rows, "message_id string, sent_at timestamp, body string")
    polls = {r.message_id: r.poll for r in manifest.assign_polls(df).collect()}
    order = sorted(rows, key=lambda r: (r[1], r[0]))
    assert [polls[m] for m, _, _ in order] == [i // 3 for i in range(10)]


def test_probe_finds_named_objects_only(spark, landing):
    from encore.sources.landing import probe_objects

    pairs = spark.createDataFrame(
        [("bkt", "in/plain.csv"), ("bkt", "in/empty.csv"), ("bkt", "in/gone.csv"), ("other", "in/plain.csv"), (None, "x")],
        "bucket string, source_key string",
    )
    got = {(r.bucket, r.source_key): (r.size_bytes, r.header) for r in probe_objects(pairs, landing).collect()}
    assert set(got) == {("bkt", "in/plain.csv"), ("bkt", "in/empty.csv")}
    assert got[("bkt", "in/empty.csv")] == (0, None)
    assert got[("bkt", "in/plain.csv")][1] == "user_id,track_id,listen_time"
