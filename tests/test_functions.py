"""Column functions: epochs, text rules, day keys and the SQL epoch functions."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from eventide.functions.epoch import (epoch_micros_to_millis, epoch_micros_to_timestamp,
                                      epoch_micros_to_zoned, epoch_millis_to_timestamp,
                                      local_day_key_of_micros, local_hour_of_micros,
                                      register_epoch_functions)


def test_epoch_micros_edges(spark):
    df = spark.createDataFrame([(0,), (-1,), (None,), (1725235200123456,)], "t bigint")
    got = df.select(epoch_micros_to_timestamp("t").alias("c")).collect()
    assert [r["c"] for r in got] == [dt.datetime(1970, 1, 1), dt.datetime(1969, 12, 31, 23, 59, 59, 999999),
                                     None, dt.datetime(2024, 9, 2, 0, 0, 0, 123456)]


def test_epoch_millis_and_floor(spark):
    df = spark.createDataFrame([(-1,), (1999,), (1725235200123456,)], "t bigint")
    ms = [r[0] for r in df.select(epoch_micros_to_millis("t")).collect()]
    assert ms == [-1, 1, 1725235200123]
    got = spark.createDataFrame([(1,)], "m bigint").select(epoch_millis_to_timestamp("m")).first()[0]
    assert got == dt.datetime(1970, 1, 1, 0, 0, 0, 1000)


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_zoned_conversion_ignores_session_zone(spark, zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(1725235200123456,)], "t bigint")
        r = df.select(F.unix_micros(epoch_micros_to_zoned("t", "Asia/Hong_Kong")).alias("a"),
                      F.unix_micros(epoch_micros_to_zoned("t", "Asia/Hong_Kong", "convert")).alias("b"),
                      epoch_micros_to_timestamp("t").cast("string").alias("c")).first()
        assert (r["a"], r["b"]) == (1725206400123456, 1725235200123456)
        assert r["c"] == "2024-09-02 00:00:00.123456"
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_sql_functions_with_default_zone(spark):
    register_epoch_functions(spark)
    r = spark.sql("SELECT unix_micros(unix_micro_to_timestamp_tz(1725235200123456)) a, "
                  "unix_micros(unix_micro_to_timestamp_tz(1725235200123456, 'Asia/Hong_Kong')) b, "
                  "unix_ms_to_timestamp(-1) c, unix_micro_to_timestamp(0) d").first()
    assert r["a"] == 1725235200123456 and r["b"] == 1725206400123456
    assert r["c"] == dt.datetime(1969, 12, 31, 23, 59, 59, 999000) and r["d"] == dt.datetime(1970, 1, 1)


def test_local_day_and_hour(spark):
    df = spark.createDataFrame([(1740844800000000 - 1,), (1740844800000000,)], "t bigint")
    rows = df.select(local_day_key_of_micros("t", 8), local_hour_of_micros("t", 8)).collect()
    assert [tuple(r) for r in rows] == [("20250301", 23), ("20250302", 0)]
