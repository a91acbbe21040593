"""Reach from stored summaries, and the single reading of landed files."""

import datetime as dt
import io
import random

from pyspark.sql import functions as F

from tables import data_dir
from encore.operators import approx
from encore.plans import warehouse
from encore.sources import landing


def test_weekly_reach_is_close_to_the_exact_count(spark):
    enriched = warehouse.enriched_all(spark, data_dir("sf0.01")).where("listen_time is not null").cache()
    heard = enriched.select(F.date_trunc("day", "listen_time").alias("day"), "track_genre", "user_id")
    latest = heard.agg(F.max("day")).first()[0]
    exact = {}
    for row in heard.groupBy("day", "track_genre").agg(F.collect_set("user_id").alias("users"), F.count("*").alias("n")).collect():
        for days in range(7):
            day = row.day + dt.timedelta(days=days)
            if day <= latest:
                users, plays = exact.get((day, row.track_genre), (set(), 0))
                exact[day, row.track_genre] = (users | set(row.users), plays + row.n)
    found = {(r.day, r.track_genre): r for r in approx.reach_by_day(approx.listener_summaries(enriched)).collect()}
    assert set(found) == set(exact)
    for key, (users, plays) in exact.items():
        assert found[key].listen_count == plays
        assert abs(found[key].approx_listeners - len(users)) <= max(1, 0.05 * len(users))
        assert (found[key].approx_listeners == 0) == (not users)


def test_reach_over_any_days(spark):
    rows = [(dt.datetime(2024, 6, day), "pop", user) for day, user in ((1, "a"), (2, "a"), (2, "b"), (3, "c"), (3, None))]
    summaries = approx.listener_summaries(spark.createDataFrame(rows, "listen_time timestamp, track_genre string, user_id string"))
    found = approx.reach_between(summaries, dt.date(2024, 6, 1), dt.date(2024, 6, 2)).collect()
    assert [tuple(row) for row in found] == [("pop", 3, 2)]


def test_ranges_hold_each_line_once(monkeypatch):
    """Made-up files, with and without a last line end, cut at every place."""
    monkeypatch.setattr(landing, "PIECE_BYTES", 7)
    draw = random.Random(5)
    for _ in range(60):
        lines = ["".join(draw.choices("abé", k=draw.randrange(12))) for _ in range(draw.randrange(1, 9))]
        data = ("\n".join(lines) + draw.choice(["", "\n"])).encode()
        step = draw.randrange(1, 20)
        text = "".join(
            piece for start in range(0, len(data), step) for piece in landing._whole_lines(io.BytesIO(data), start, start + step)
        )
        assert text == data.decode().partition("\n")[2]


def test_the_plan_does_not_grow_with_headers(spark, tmp_root):
    def plan(count):
        rows = [(f"{tmp_root}/{k}", "b", f"k{k}", 10, "user_id,track_id" + ",x" * (k == 0) + f",c{k}") for k in range(count)]
        files = spark.createDataFrame(rows, "path string, bucket string, source_key string, size_bytes long, header string")
        return landing.read_listen_files(spark, files, tmp_root)._jdf.queryExecution().optimizedPlan().toString()

    assert len(plan(50).splitlines()) == len(plan(1).splitlines())
