"""A hand-built case with fan-out, orphans, nulls, ties, day boundaries and a bad time."""

import datetime as dt

import pytest

from encore.operators import enrich, kpis

# Small invented listens, songs and users; an empty field is null.
LISTENS = [
    ("f1", "1", "A", "2024-06-25 00:00:00"),
    ("f1", "1", "A", "2024-06-25 00:00:00"),
    ("f1", "2", "B", "2024-06-25 10:00:00"),
    ("f1", "3", "C", "2024-06-25 11:00:00"),
    ("f1", "3", "D", "2024-06-25 12:00:00"),
    ("f1", "2", "E", "2024-06-25 13:00:00"),
    ("f1", "9", "Z", "2024-06-25 23:59:59"),
    ("f1", None, "C", "2024-06-26 00:00:00"),
    ("f1", "1", "D", "not-a-time"),
]
SONGS = [
    ("A", "Alpha", "pop", "X", "One", "100", 1),
    ("A", "Alpha", "pop", "X", "One", "100", 2),
    ("B", "Alpha", "pop", None, None, "200", 1),
    ("C", "Gamma", "pop", "Y", "Two", "300", 1),
    ("C", "Gamma", "rock", "Y", "Two", "300", 1),
    ("D", "Delta", "pop", "Y", None, "400", 1),
    ("E", "Echo", "pop", "Z", "Three", "501", 1),
]
USERS = [("1", "Ana"), ("1", "Ana"), ("2", "Bo"), ("3", "Cy")]

D25 = dt.datetime(2024, 6, 25)
D26 = dt.datetime(2024, 6, 26)


@pytest.fixture(scope="module")
def enriched(spark):
    listens = spark.createDataFrame(
        [(*r, None) for r in LISTENS],
        "source_key string, user_id string, track_id string, listen_time string, device string",
    )
    songs = spark.createDataFrame(
        SONGS,
        "track_id string, track_name string, track_genre string, artists string, "
        "album_name string, duration_ms string, popularity int",
    )
    users = spark.createDataFrame(USERS, "user_id string, user_name string")
    return enrich.enrich_listens(listens, songs, users).cache()


def test_enrichment_fans_out_and_fills(enriched):
    assert enriched.count() == 11
    rows = enriched.collect()
    b = [r for r in rows if r.track_id == "B"][0]
    assert (b.artists, b.album_name) == ("Unknown", "Unknown")
    z = [r for r in rows if r.track_id == "Z"][0]
    assert (z.artists, z.album_name, z.track_genre, z.duration_ms) == ("Unknown", "Unknown", None, None)
    assert sum(1 for r in rows if r.track_id == "C") == 4


def _key(r):
    return tuple((v is None, v) for v in r)


def test_genre_stats(enriched):
    got = sorted([tuple(r) for r in kpis.genre_stats(enriched).collect()], key=_key)
    want = sorted(
        [
            (None, "pop", 1, 1, 400, 400.0),
            (D25, None, 1, 1, None, None),
            (D25, "pop", 6, 3, 1601, 533.66667),
            (D25, "rock", 1, 1, 300, 300.0),
            (D26, "pop", 1, 0, 300, 0.0),
            (D26, "rock", 1, 0, 300, 0.0),
        ],
        key=_key,
    )
    assert got == want


def test_top_songs(enriched):
    got = sorted([tuple(r) for r in kpis.top_songs_per_genre(enriched).collect()], key=_key)
    want = sorted(
        [
            (None, "pop", "Delta", 1, 1),
            (D25, None, None, 1, 1),
            (D25, "pop", "Alpha", 3, 1),
            (D25, "pop", "Delta", 1, 2),
            (D25, "pop", "Echo", 1, 3),
            (D25, "rock", "Gamma", 1, 1),
            (D26, "pop", "Gamma", 1, 1),
            (D26, "rock", "Gamma", 1, 1),
        ],
        key=_key,
    )
    assert got == want


def test_sql_forms_match_dataframe_forms(enriched):
    a = sorted(map(tuple, kpis.genre_stats(enriched).collect()), key=_key)
    b = sorted(map(tuple, kpis.genre_stats_sql(enriched).collect()), key=_key)
    assert a == b
    c = sorted(map(tuple, kpis.top_songs_per_genre(enriched).collect()), key=_key)
    d = sorted(map(tuple, kpis.top_songs_sql(enriched).collect()), key=_key)
    assert c == d


def test_global_orders(enriched):
    stats = [(r.day, r.track_genre) for r in kpis.order_stats(kpis.genre_stats(enriched)).collect()]
    assert stats[0] == (None, "pop")
    assert stats[1] == (D25, None)
    top = [(r.day, r.track_genre, r.rank) for r in kpis.order_top_songs(kpis.top_songs_per_genre(enriched)).collect()]
    assert top[2:5] == [(D25, "pop", 1), (D25, "pop", 2), (D25, "pop", 3)]
