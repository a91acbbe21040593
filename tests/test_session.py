"""Session settings and scratch locations."""

from encore.session import scratch_path, shared_root, tune


def test_tune_pins_utc_and_keeps_explicit_settings(spark):
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "false")
    try:
        tune(spark)
        assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
        assert spark.conf.get("spark.sql.adaptive.skewJoin.enabled") == "false"
        assert spark.conf.get("spark.sql.adaptive.enabled") == "true"
    finally:
        spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")


def test_scratch_paths_are_fresh_and_below_the_shared_root(spark):
    root = shared_root(spark).rstrip("/")
    a, b = scratch_path(spark, "x"), scratch_path(spark, "x")
    assert a != b and a.startswith(root) and b.startswith(root)
