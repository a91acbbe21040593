"""Serving items and keyed upserts."""

import json
import os

from pyspark.sql import functions as F

from tables import data_dir
from encore.operators import serving
from encore.plans import warehouse

ATTRS = serving.TOP_ITEM_COLUMNS
SCHEMA = "day string, track_genre string, track_name string, play_count string, rank string"


def test_old_rank_survives_and_nulls_match(spark):
    store = spark.createDataFrame(
        [
            ("d1", "pop", "A", "9", "1"),
            ("d1", "pop", "B", "8", "2"),
            ("d1", "pop", "C", "7", "3"),
            ("d1", None, "N", "1", "1"),
            ("d1", None, "N", "1", "1"),
        ],
        SCHEMA,
    )
    updates = spark.createDataFrame(
        [("d1", "pop", "X", "5", "1"), ("d1", "pop", None, "4", "2"), ("d1", None, "M", "2", "1")], SCHEMA
    )
    merged = serving.upsert_items(store, updates, serving.TOP_SONGS_KEY, ATTRS)
    rows = {(r.track_genre, r.rank): (r.track_name, r.origin) for r in merged.collect()}
    assert merged.count() == 4
    assert rows[("pop", "1")] == ("X", "update")
    assert rows[("pop", "2")] == (None, "update")
    assert rows[("pop", "3")] == ("C", "store")
    assert rows[(None, "1")] == ("M", "update")
    again = serving.upsert_items(merged.drop("origin"), updates, serving.TOP_SONGS_KEY, ATTRS)
    assert sorted(map(tuple, again.drop("origin").collect()), key=str) == sorted(
        map(tuple, merged.drop("origin").collect()), key=str
    )


def test_later_update_wins(spark):
    store = spark.createDataFrame([("d1", "pop", "A", "9", "1")], SCHEMA)
    upd = spark.createDataFrame(
        [("d1", "pop", "Old", "1", "1", 1, "f1"), ("d1", "pop", "New", "2", "1", 2, "f2")],
        SCHEMA + ", landed int, source_key string",
    )
    merged = serving.upsert_items(
        store, upd, serving.TOP_SONGS_KEY, ATTRS, version="landed", extra=["source_key"]
    )
    assert [(r.track_name, r.source_key) for r in merged.collect()] == [("New", "f2")]
    late = serving.upsert_items(merged, upd.where("landed = 1"), serving.TOP_SONGS_KEY, ATTRS, version="landed", extra=["source_key"])
    assert [(r.track_name, r.origin) for r in late.collect()] == [("New", "store")]


def test_item_json_keeps_nulls(spark):
    items = warehouse.genre_stats_items(spark, data_dir("sf0.01"))
    cols = serving.GENRE_ITEM_COLUMNS
    rows = serving.item_json(items, cols, cols).collect()
    assert len(rows) == items.count()
    assert any(r["total_listen_time"] is None for r in rows)
    for r in rows:
        parsed = json.loads(r["item"])
        assert set(parsed) == set(cols)
        for c in cols:
            assert parsed[c] == r[c]


def test_item_texts(spark):
    items = warehouse.genre_stats_items(spark, data_dir("sf0.01"))
    bad = items.where(
        ~F.col("day").rlike(r"^\d{4}-\d{2}-\d{2}T00:00:00\.000Z$")
        | F.col("avg_listen_time_per_user").contains("E")
        | ~F.col("listen_count").rlike(r"^\d+$")
    )
    assert bad.count() == 0


def test_served_items_beside_true_ones(spark):
    schema = ", ".join(f"{c} string" for c in serving.GENRE_ITEM_COLUMNS)
    true = spark.createDataFrame([("d1", "pop", "2", "1", "5", "5.0"), ("d2", None, "1", "1", None, None)], schema)
    served = spark.createDataFrame(
        [("d1", "pop", "1", "1", "5", "5.0", "f"), ("d2", None, "1", "1", None, None, "f"), ("d3", "pop", "1", "1", "1", "1.0", None)],
        schema + ", source_key string",
    )
    found = {(r.day, r.status, r.source_key) for r in serving.reconcile(served, true).collect()}
    assert found == {("d1", "differs", "f"), ("d2", "equal", "f"), ("d3", "only_served", None)}
