"""File streams on small landing areas the tests write."""

import datetime as dt
import json
import os

import pytest
from encore.streaming import arrivals

SONGS = [("A", "Alpha", "pop", "x", "y", "100"), ("B", "Beta", "rock", "x", "y", "200"), ("B", "Beta", "pop", "x", "y", "200")]
USERS = [("1", "Ana"), ("2", "Bo")]

# Invented listen files: (name, header, lines); the last one fails the header contract.
FILES = [
    ("a.csv", "user_id,track_id,listen_time", ["1,A,2024-06-01 10:00:00", "2,B,2024-06-01 11:00:00"]),
    ("b.csv", "track_id,user_id,listen_time,device", ["A,2,2024-06-01 12:00:00,tv"]),
    ("c.csv", "user_id,track_id,listen_time", ["1,B,2024-06-02 10:00:00"]),
    ("d.csv", "user_id,track_id,listen_time", ["2,A,2024-06-01 09:00:00", "2,A,2024-06-01 09:00:00"]),
    ("e.csv", "user_id,track_id,listen_time", ["1,A,2024-05-31 23:59:59"]),
    ("f.csv", "user_id,listen_time", ["1,2024-06-01 10:00:00"]),
]


def _land(root):
    base = os.path.join(root, "landing", "bkt", "in")
    os.makedirs(base)
    for i, (name, header, lines) in enumerate(FILES):
        with open(os.path.join(base, name), "w") as f:
            f.write("\n".join([header, *lines]) + "\n" if header else "")
        _arrive(root, name, i)
    return os.path.join(root, "landing")


def _arrive(root, name, minute, landed=None):
    """The store's record of a landed file; its own age is what Spark sees."""
    os.makedirs(f"{root}/came", exist_ok=True)
    came = dt.datetime(2024, 6, 1, 0, minute, tzinfo=dt.timezone.utc)
    with open(f"{root}/came/{minute:03d}.json", "w") as f:
        f.write(json.dumps({"bucket": "bkt", "source_key": f"in/{name}", "landed_at": (landed or came).isoformat()}))
    os.utime(f"{root}/came/{minute:03d}.json", (came.timestamp(), came.timestamp()))


def _rows(df):
    return sorted(map(tuple, df.collect()), key=lambda r: tuple((v is None, str(v)) for v in r))


def test_arrivals_come_three_at_a_time(spark, tmp_root):
    landing = _land(tmp_root)
    out = f"{tmp_root}/arrivals"
    q = arrivals.start(arrivals.file_arrivals(spark, f"{tmp_root}/came"), arrivals.record_arrivals(out), landing, f"{tmp_root}/ck")
    q.awaitTermination()
    rows = {r.source_key: (r.validated, r.batch_id) for r in spark.read.parquet(out).collect()}
    assert {k: v[1] for k, v in rows.items()} == {"in/a.csv": 0, "in/b.csv": 0, "in/c.csv": 0, "in/d.csv": 1, "in/e.csv": 1, "in/f.csv": 1}
    assert rows["in/f.csv"][0] is False and rows["in/a.csv"][0] is True


def test_no_object_is_missed(spark, tmp_root):
    """Later arrivals may have landed long before; names and sizes don't matter."""
    landing, out = _land(tmp_root), f"{tmp_root}/arrivals"
    for _ in range(2):
        source = arrivals.file_arrivals(spark, f"{tmp_root}/came")
        arrivals.start(source, arrivals.record_arrivals(out), landing, f"{tmp_root}/ck").awaitTermination()
        for k, (name, age) in enumerate([("_old.csv", 8 * 86400), ("empty.csv", 3600), ("a[1].csv", 0)]):
            path = f"{landing}/bkt/in/{name}"
            with open(path, "w") as f:
                f.write("" if name == "empty.csv" else "user_id,track_id,listen_time\n1,A,t\n")
            os.utime(path, (1717200000 - age, 1717200000 - age))
            if not os.path.exists(f"{tmp_root}/came/{30 + k:03d}.json"):
                _arrive(tmp_root, name, 30 + k)
                old = 1717200000 - age
                os.utime(f"{tmp_root}/came/{30 + k:03d}.json", (old, old))
    rows = {r.source_key: r.validated for r in spark.read.parquet(out).collect()}
    assert len(rows) == spark.read.parquet(out).count() == len(FILES) + 3
    assert rows["in/_old.csv"] and rows["in/a[1].csv"] and not rows["in/empty.csv"]


def test_stream_has_no_more_state_partitions_than_cores(spark, tmp_root):
    os.makedirs(f"{tmp_root}/came")
    with open(f"{tmp_root}/came/1.json", "w") as file:
        json.dump({"bucket": "b", "source_key": "k", "landed_at": "2024-06-01T00:00:00Z"}, file)
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        stream = arrivals.file_arrivals(spark, f"{tmp_root}/came")
        arrivals.start(stream, lambda batch: None, tmp_root, f"{tmp_root}/ck").awaitTermination()
        assert spark.conf.get("spark.sql.shuffle.partitions") == "40"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual)
    state = [name for name in os.listdir(f"{tmp_root}/ck/state/0") if name.isdigit()]
    assert len(state) == spark.sparkContext.defaultParallelism
