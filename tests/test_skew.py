"""Salted joins give exactly the rows of the plain join."""

from pyspark.sql import functions as F

from tables import data_dir
from encore.operators import enrich, kpis
from encore.operators.skew import frequent_keys, salted_left_join
from encore.plans import warehouse


def _sorted(df):
    return sorted(map(tuple, df.collect()), key=lambda r: tuple((v is None, str(v)) for v in r))


def test_frequent_keys_finds_the_hot_track(spark):
    listens = warehouse._t(spark, data_dir("sf0.01")).listens
    top = listens.where(F.col("track_id").isNotNull()).groupBy("track_id").count().orderBy(F.desc("count")).first()
    assert top["track_id"] in frequent_keys(listens, "track_id", 0.05)


def test_salted_enrichment_equals_plain(spark):
    t = warehouse._t(spark, data_dir("sf0.01"))
    hot = frequent_keys(t.listens, "track_id", 0.02)
    assert hot
    plain = enrich.enrich_listens(t.listens, t.songs, t.users)
    salted = enrich.enrich_listens(t.listens, t.songs, t.users, hot_tracks=hot)
    assert salted.count() == plain.count()
    assert _sorted(kpis.genre_stats(salted)) == _sorted(kpis.genre_stats(plain))
    assert salted.exceptAll(plain).count() == 0 and plain.exceptAll(salted).count() == 0


def test_salted_join_keeps_unmatched_and_null_keys(spark):
    big = spark.createDataFrame([("h", 1), ("h", 2), ("h", 2), (None, 3), ("x", 4), ("c", 5)], "k string, v int")
    small = spark.createDataFrame([("h", "a"), ("h", "b"), ("c", "z")], "k string, s string")
    want = _sorted(big.join(small, big["k"] == small["k"], "left").select(big["k"], "v", "s"))
    assert _sorted(salted_left_join(big, small, "k", ["h"], salts=4)) == want
    assert _sorted(salted_left_join(big, small, "k", [], salts=4)) == want
