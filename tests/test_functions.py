"""Scalar functions: null tokens, status codes, timestamp parsing and
encodings, snapshot names."""

from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from talentlake.functions.cleaning import normalize_nulls, null_token_to_null
from talentlake.functions.codes import decode_status
from talentlake.functions.text import name_key_value
from talentlake.functions.times import (epoch_micros, format_iso, parse_timestamp,
                                        truncate_to_second, try_parse_timestamp, whole_units)

TEXT = StructType([StructField("v", StringType(), True)])


def values(spark, items):
    return spark.createDataFrame([(v,) for v in items], TEXT)


def test_null_tokens_exact(spark):
    df = values(spark, ["", "nan", "None", None, "NaN", "none", " ", "x"])
    got = [r[0] for r in df.select(null_token_to_null("v")).collect()]
    assert got == [None, None, None, None, "NaN", "none", " ", "x"]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.one_of(st.none(), st.sampled_from(["", "nan", "None", "NaN", " ", "a"]),
                          st.text(max_size=5)), max_size=12))
def test_normalize_nulls_is_idempotent(spark, items):
    df = values(spark, items)
    once = normalize_nulls(df)
    assert once.collect() == normalize_nulls(once).collect()


def test_decode_status(spark):
    df = spark.createDataFrame([("10",), ("7",), ("10.0",), ("-1",), ("3",), (None,)], TEXT)
    got = [r[0] for r in df.select(decode_status("v", StringType())).collect()]
    assert got == ["Open", "Open", "Open", "Closed", None, None]
    nums = spark.createDataFrame([(10,), (7,), (-1,), (0,), (None,)], "v long")
    got = [r[0] for r in nums.select(decode_status("v", nums.schema["v"].dataType)).collect()]
    assert got == ["Open", "Open", "Closed", None, None]


def test_strict_parse_accepts_iso_and_tokens(spark):
    df = values(spark, ["2024-01-02", "2024-01-02 03:04:05", "2024-01-02T03:04:05.123456", "", "None",
                        None])
    got = [r[0] for r in df.select(parse_timestamp("v", "v")).collect()]
    assert got == [datetime(2024, 1, 2), datetime(2024, 1, 2, 3, 4, 5),
                   datetime(2024, 1, 2, 3, 4, 5, 123456), None, None, None]


def test_strict_parse_fails_on_junk_and_lenient_gives_null(spark):
    df = values(spark, ["junk"])
    assert df.select(try_parse_timestamp("v")).collect()[0][0] is None
    with pytest.raises(PySparkException):
        df.select(parse_timestamp("v", "v")).collect()


def test_iso_format_and_epoch_micros(spark):
    df = spark.createDataFrame([(datetime(2024, 1, 1, 1, 2, 3, 900000),),
                                (datetime(2024, 1, 1, 0, 0, 7, 179575),), (None,)], "t timestamp_ntz")
    got = df.select(format_iso("t"), epoch_micros("t"), truncate_to_second("t")).collect()
    assert got[0][0] == "2024-01-01T01:02:03"
    assert got[1][1] == 1704067207179575
    assert got[0][2] == datetime(2024, 1, 1, 1, 2, 3)
    assert got[2] == (None, None, None)


def test_whole_units_truncate_toward_zero(spark):
    df = spark.createDataFrame([(1_500_000,), (-1_500_000,), (2_000_000,), (-2_000_000,), (0,)], "m long")
    got = [r[0] for r in df.select(whole_units(F.col("m"), 1_000_000)).collect()]
    assert got == [1, -1, 2, -2, 0]


def test_name_key():
    # made-up names for the test: decomposed accents, case and spacing
    assert name_key_value("  Hà   Van  ") == name_key_value("HÀ VAN")
    assert name_key_value("Hà") != name_key_value("Ha")
    assert name_key_value(None) is None


def test_elapsed_time_ignores_session_time_zone(spark):
    from talentlake.functions.times import elapsed_micros
    # a wall-clock time inside the 2024 spring-forward gap of Los Angeles
    df = spark.createDataFrame([(datetime(2024, 3, 10, 2, 22, 54), datetime(2024, 3, 14, 23, 13, 51, 5))],
                               "a timestamp_ntz, b timestamp_ntz")
    expected = ((datetime(2024, 3, 14, 23, 13, 51, 5) - datetime(2024, 3, 10, 2, 22, 54))
                // __import__("datetime").timedelta(microseconds=1))
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/Los_Angeles", "Asia/Ho_Chi_Minh"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            row = df.select(elapsed_micros("a", "b"), truncate_to_second("b"), epoch_micros("a")).first()
            assert row[0] == expected
            assert row[1] == datetime(2024, 3, 14, 23, 13, 51)
            assert row[2] == 1710037374000000
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
