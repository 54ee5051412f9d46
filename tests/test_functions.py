"""Column functions on small made-up values, odd ones included."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from flowmart.functions import (
    day_key, first_non_blank, parse_best_effort, parse_day_first, phones_extract, slot_from_name,
)
from flowmart.operators.normalize import unit_normalization

UTC = dt.timezone.utc


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


def utc(*args):
    return dt.datetime(*args, tzinfo=UTC)


@pytest.mark.parametrize("text, expected", [
    ("2025-05-12T00:06:57.927275+03:00", utc(2025, 5, 11, 21, 6, 57)),
    ("2024-01-04T21:30:00Z", utc(2024, 1, 4, 21, 30, 0)),
    ("2025-05-11T06:17:32", utc(2025, 5, 11, 3, 17, 32)),
    ("11-05-2025 09:34:06", utc(2025, 5, 11, 6, 34, 6)),
    ("11.05.2025 04:00:42", utc(2025, 5, 11, 1, 0, 42)),
    ("1746941169", utc(2025, 5, 11, 5, 26, 9)),
    ("31-02-2025 00:00:00", None),
    ("2025-13-40T25:61:00", None),
    ("n/a", None), ("NaT", None), ("--", None), ("0", None), ("", None), ("2024", None),
    ("2025-05-12t01:23:07+03:00", None), (" 2025-05-12T01:23:07+03:00", None),
])
def test_parse_best_effort(spark, text, expected):
    got = one(spark, parse_best_effort("v"), text)
    got = None if got is None else got.replace(tzinfo=None)
    want = None if expected is None else expected.astimezone(UTC).replace(tzinfo=None)
    spark_utc = spark.conf.get("spark.sql.session.timeZone") == "UTC"
    assert spark_utc and got == want


def test_parse_is_independent_of_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("12-05-2025 08:00:00",)], "v string")
        secs = df.select(F.unix_seconds(parse_best_effort("v")).alias("s")).first()["s"]
        key = df.select(day_key(parse_best_effort("v")).alias("k")).first()["k"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert secs == int(utc(2025, 5, 12, 5, 0, 0).timestamp())
    assert key == 20250512


def test_day_key_uses_moscow_day(spark):
    assert one(spark, day_key("v"), utc(2025, 5, 12, 21, 30), "v timestamp") == 20250513
    assert one(spark, day_key("v"), utc(2025, 5, 12, 20, 59, 59), "v timestamp") == 20250512


def test_parse_day_first_gives_wall_time(spark):
    assert one(spark, parse_day_first("v"), "04-01-2024 08:00:00") == dt.datetime(2024, 1, 4, 8, 0)
    assert one(spark, parse_day_first("v"), "") is None
    assert one(spark, parse_day_first("v"), "31-02-2024 00:00:00") is None
    assert one(spark, parse_day_first("v"), "junk") is None


@pytest.mark.parametrize("text, expected", [
    ('["+7-900","+8-901"]', ["+7-900", "+8-901"]),
    ('["+7-900", null]', ["+7-900", "null"]),
    ("[]", []), ("", []), ("junk", []), ('{"a":1}', []), ("['+7-900']", []), (None, []),
    (r'["a\"b\u0041", 1.50, {"k": ["x", 2]}]', [r'a\"b\u0041', "1.50", '{"k": ["x", 2]}']),
    ('[[[[[1]]]], {"a": [[[["], "]]]]}]', ['[[[[1]]]]', '{"a": [[[["], "]]]]}']),
    ('["a"] x', []), ('["a"],["b"]', []), ('["a"', []),
])
def test_phones_extract(spark, text, expected):
    assert one(spark, phones_extract("v"), text) == expected


def test_first_non_blank(spark):
    df = spark.createDataFrame([("", "b"), (None, ""), ("a", "b")], "x string, y string")
    got = [r[0] for r in df.select(first_non_blank("x", "y")).collect()]
    assert got == ["b", None, "a"]


def test_slot_from_name(spark):
    assert one(spark, slot_from_name("v"), "psx_66.1_2025-05-12 00:10:00.txt") == dt.datetime(2025, 5, 11, 21, 10)
    assert one(spark, slot_from_name("v"), "notes.txt") is None


def test_bits_divide_toward_zero_per_record(spark):
    df = spark.createDataFrame([(0, -15, 15), (0, 16, 7), (3, -15, 15)], "idPSX int, upTx long, downTx long")
    got = [tuple(r) for r in unit_normalization(df).collect()]
    assert got == [(0, -1, 1), (0, 2, 0), (3, -15, 15)]


def test_scale_settings_grow_with_input():
    from flowmart.settings import scale_settings
    small = scale_settings(10 << 20, total_cores=8)
    large = scale_settings(100 << 40, total_cores=8000)
    assert small["spark.sql.shuffle.partitions"] == "16"
    assert int(large["spark.sql.shuffle.partitions"]) == (100 << 40) // (256 << 20)
    assert large["spark.sql.adaptive.skewJoin.enabled"] == "true"
