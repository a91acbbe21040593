"""Column expressions on odd inputs."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from encore.functions.headers import missing_columns, passes_contract
from encore.functions.numbers import parse_duration_ms
from encore.functions.text import double_text, url_decode_key
from encore.functions.times import parse_listen_time

# Valid and deliberately malformed play times, made up for the test.
TIMES = [
    ("2024-06-05 13:22:01", dt.datetime(2024, 6, 5, 13, 22, 1)),
    ("2024-06-05T13:22:01", dt.datetime(2024, 6, 5, 13, 22, 1)),
    ("2024-06-05 13:22:01.123", dt.datetime(2024, 6, 5, 13, 22, 1, 123000)),
    ("2024-06-05T13:22:01Z", dt.datetime(2024, 6, 5, 13, 22, 1)),
    ("  2024-06-05 13:22:01.123456Z ", dt.datetime(2024, 6, 5, 13, 22, 1, 123456)),
    ("2024-06-05 23:59:59", dt.datetime(2024, 6, 5, 23, 59, 59)),
    ("2024-02-29 00:00:00", dt.datetime(2024, 2, 29)),
    ("2023-02-29 00:00:00", None),
    ("2024-06-31 10:00:00", None),
    ("2024-06-05 24:00:00", None),
    ("2024-06-05 13:60:00", None),
    ("2024-06-05 13:22:01.1234567", None),
    ("2024-06-05t13:22:01", None),
    ("1717593721", None),
    ("05/06/2024 13:22:01", None),
    ("yesterday", None),
    ("", None),
    (None, None),
]


def test_parse_listen_time(spark):
    df = spark.createDataFrame([(t,) for t, _ in TIMES], "t string")
    got = [r[0] for r in df.select(parse_listen_time(F.col("t"))).collect()]
    assert got == [w for _, w in TIMES]


def test_parse_listen_time_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2024-06-05 13:22:01",)], "t string")
        got = df.select(F.date_format(parse_listen_time(F.col("t")), "yyyy-MM-dd HH:mm:ssXXX")).first()[0]
        assert got == "2024-06-05 09:22:01-04:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


@pytest.mark.parametrize(
    "text,want",
    [("213000", 213000), ("213000.0", 213000), (" 213000.9 ", 213000), ("n/a", None), (None, None), ("", None)],
)
def test_parse_duration(spark, text, want):
    df = spark.createDataFrame([(text,)], "d string")
    assert df.select(parse_duration_ms(F.col("d"))).first()[0] == want


@pytest.mark.parametrize(
    "value,want",
    [(400.0, "400.0"), (533.66667, "533.66667"), (12345678.5, "12345678.5"), (10000000.0, "10000000.0"),
     (0.00012, "0.00012"), (0.0, "0.0"), (None, None), (float("nan"), None)],
)
def test_double_text(spark, value, want):
    df = spark.createDataFrame([(value,)], "v double")
    assert df.select(double_text(F.col("v"))).first()[0] == want


@pytest.mark.parametrize(
    "header,missing,ok",
    [
        ("user_id,track_id,listen_time", [], True),
        ("track_id,user_id,listen_time,device", [], True),
        ('"user_id","track_id","listen_time"', [], True),
        ("\ufeffuser_id,track_id,listen_time", [], True),
        ("user_id,listen_time", ["track_id"], False),
        ("USER_ID,TRACK_ID,LISTEN_TIME", ["user_id", "track_id", "listen_time"], False),
        (" user_id,track_id,listen_time", ["user_id"], False),
        (None, None, False),
    ],
)
def test_header_contract(spark, header, missing, ok):
    df = spark.createDataFrame([(header,)], "h string")
    row = df.select(missing_columns(F.col("h")), passes_contract(F.col("h"))).first()
    assert row[0] == missing and row[1] is ok


@pytest.mark.parametrize(
    "key,want",
    [("a+b.csv", "a b.csv"), ("a%20b.csv", "a b.csv"), ("a%2Bb", "a+b"), ("50%off", "50%off"),
     ("caf%C3%A9", "café"), ("plain/key.csv", "plain/key.csv")],
)
def test_url_decode_key(spark, key, want):
    df = spark.createDataFrame([(key,)], "k string")
    assert df.select(url_decode_key(F.col("k"))).first()[0] == want


@pytest.mark.parametrize(
    "text, want",
    [("12345678901234567890", None), ("213000.99999999999", 213000), ("-1.9", -1), (".5", 0), ("7.", 7), ("1e3", 1000), (".", None), ("1.2.3", None)],
)
def test_long_durations_are_cut_not_rounded(spark, text, want):
    df = spark.createDataFrame([(text,)], "d string")
    assert df.select(parse_duration_ms(F.col("d"))).first()[0] == want
