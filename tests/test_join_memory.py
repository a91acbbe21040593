"""The joins of listens hold a share of the snapshot in memory, never the listens of a hot key."""

import pytest

from encore.operators import enrich, kpis


@pytest.mark.parametrize("broadcast", ["-1", "10MB"])
def test_listens_are_not_sorted_for_the_joins(spark, broadcast):
    listens = spark.createDataFrame(
        [("f", f"u{n % 3}", "hot" if n % 2 else None, "2024-06-01 10:00:00", None) for n in range(40)],
        ", ".join(f"{name} string" for name in enrich.LISTEN_COLUMNS),
    )
    songs = spark.createDataFrame([("hot", "Title", "pop", None, None, "1000")], ", ".join(f"{name} string" for name in enrich.SONG_COLUMNS))
    users = spark.createDataFrame([("u1", "Ann"), ("u1", "Anna")], "user_id string, user_name string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    try:
        enriched = enrich.enrich_listens(listens, songs, users)
        plan = enriched._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" not in plan and plan.count("ShuffledHashJoin") == 2
        rows = enriched.collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert len(rows) == 40 + sum(n % 3 == 1 for n in range(40))
    assert {(row.track_id, row.track_name, row.artists) for row in rows} == {("hot", "Title", "Unknown"), (None, None, "Unknown")}
    assert {(row.user_id, row.user_name) for row in rows} == {("u0", None), ("u1", "Ann"), ("u1", "Anna"), ("u2", None)}


def plan_of(rows):
    """The physical plan, from the result down to the tables."""
    return rows._jdf.queryExecution().executedPlan().toString()


LISTENS = ", ".join(f"{name} string" for name in enrich.LISTEN_COLUMNS)
SONGS = ", ".join(f"{name} string" for name in enrich.SONG_COLUMNS)


@pytest.mark.parametrize("kpi", [kpis.genre_stats, kpis.genre_stats_sql, kpis.genre_daily_share])
def test_plays_are_dealt_by_listener_before_they_are_grouped(spark, kpi):
    plays = [("f", f"u{n % 5}", "hot", "2024-06-01 10:00:00", None) for n in range(40)] + [("f", None, "hot", None, None)]
    songs = spark.createDataFrame([("hot", "Title", "pop", None, None, "1000")], SONGS)
    users = spark.createDataFrame([("u1", "Ann")], "user_id string, user_name string")
    stats = kpi(enrich.enrich_listens(spark.createDataFrame(plays, LISTENS), songs, users))
    above = plan_of(stats).split("ShuffledHashJoin")[0]
    dealt = above.index("hashpartitioning(user_id")
    assert "REPARTITION_BY_NUM" in above[dealt:].split("\n")[0]
    assert "Aggregate" in above[:dealt] and "Aggregate" not in above[dealt:]
    assert sorted((str(row.day)[:10], row.listen_count, row.unique_listeners) for row in stats.collect()) == [("2024-06-01", 40, 5), ("None", 1, 0)]
