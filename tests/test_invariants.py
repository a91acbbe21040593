"""Laws of the KPI tables and properties of the physical plans, on real tables."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql import Window

from tables import data_dir
from encore.operators import approx, enrich, kpis
from encore.plans import warehouse


@pytest.fixture(scope="module")
def enriched(spark):
    return warehouse.enriched_all(spark, data_dir("sf0.01")).cache()


def test_counts_add_up(enriched):
    stats = kpis.genre_stats(enriched)
    total = stats.agg(F.sum("listen_count")).first()[0]
    assert total == enriched.count()
    assert stats.where(F.col("unique_listeners") > F.col("listen_count")).count() == 0


def test_ranks_are_gapless_and_monotone(enriched):
    ranked = kpis.rank_songs(kpis.song_plays(enriched))
    g = ranked.groupBy("day", "track_genre").agg(F.count("*").alias("n"), F.max("rank").alias("m"), F.min("rank").alias("lo"))
    assert g.where((F.col("n") != F.col("m")) | (F.col("lo") != 1)).count() == 0
    w = Window.partitionBy("day", "track_genre").orderBy("rank")
    worse = ranked.withColumn("prev", F.lag("play_count").over(w)).where(F.col("prev") < F.col("play_count"))
    assert worse.count() == 0


def test_top3_equals_top10_cut(enriched):
    top3 = kpis.top_songs_per_genre(enriched, k=3)
    top10 = kpis.top_songs_per_genre(enriched, k=10).where("rank <= 3")
    assert top3.exceptAll(top10).count() == 0 and top10.exceptAll(top3).count() == 0


def test_result_does_not_depend_on_partitioning(spark, enriched):
    a = kpis.genre_stats(enriched)
    b = kpis.genre_stats(enriched.repartition(3, "user_id"))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_stay_in_the_jvm(spark, enriched):
    for df in (
        kpis.genre_stats(enriched),
        kpis.top_songs_per_genre(enriched),
        kpis.song_plays(enriched),
    ):
        df.write.format("noop").mode("overwrite").save()
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_top_k_is_pushed_below_the_window_shuffle(spark, enriched):
    df = kpis.top_songs_per_genre(enriched)
    df.write.format("noop").mode("overwrite").save()
    assert "WindowGroupLimit" in _plan(df)


def test_scans_prune_columns(spark):
    df = warehouse.genre_stats(spark, data_dir("sf0.01"))
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "popularity" not in text and "tempo" not in text and "user_age" not in text


def test_approx_listeners_within_bounds(spark, enriched):
    exact = kpis.genre_stats(enriched).select("day", "track_genre", "unique_listeners")
    est = approx.approx_unique_listeners(enriched)
    cond = exact["day"].eqNullSafe(est["day"]) & exact["track_genre"].eqNullSafe(est["track_genre"])
    joined = exact.join(est, cond, "full").collect()
    assert joined
    for r in joined:
        e, a = r["unique_listeners"], r["approx_listeners"]
        assert abs(a - e) <= max(1, 0.05 * e)
        assert (a == 0) == (e == 0)


def test_approx_daily_listeners_within_bounds(spark):
    listens = warehouse._t(spark, data_dir("sf0.01")).listens
    est = approx.approx_daily_listeners(listens)
    typed = enrich.coerce_types(listens)
    exact = typed.groupBy(F.date_trunc("day", F.col("listen_time")).alias("d")).agg(
        F.count("*").alias("n"), F.count_distinct("user_id").alias("exact")
    )
    rows = exact.join(est, exact["d"].eqNullSafe(est["day"]), "full").collect()
    assert rows
    for r in rows:
        assert r["n"] == r["listens"]
        assert abs(r["approx_listeners"] - r["exact"]) <= max(1, 0.05 * r["exact"])
