"""The portable functions on small hand-built rows, including edge and NULL cases."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from wharf import functions as W

T = dt.datetime


def _one(spark, expr, schema, row):
    return spark.createDataFrame([row], schema).select(expr.alias("v")).first().v


@pytest.mark.parametrize("a,b,part,want", [
    (T(2018, 1, 1, 1), T(2018, 1, 1, 2, 1), "minute", 61),
    (T(2018, 1, 1), T(2018, 7, 1), "quarter", 2),
    (T(2019, 12, 31), T(2019, 12, 27), "week", -1),
    (T(2019, 12, 31), T(2019, 12, 30), "week", 0),
    (T(2019, 12, 31), T(2020, 1, 2), "week", 0),
    (T(2019, 12, 31), T(2020, 1, 6), "week", 1),
    (T(2019, 12, 31, 23, 59), T(2020, 1, 1), "year", 1),
    (T(2020, 1, 31), T(2020, 2, 1), "month", 1),
    (T(2020, 1, 1, 0, 0, 0, 900000), T(2020, 1, 1, 0, 0, 1, 100000), "second", 1),
    (T(2020, 1, 1, 0, 0, 0, 900000), T(2020, 1, 1, 0, 0, 1, 100000), "millisecond", 200),
    (T(2020, 1, 1, 0, 0, 0, 999999), T(2020, 1, 1, 0, 0, 1, 0), "microseconds", 1),
    (T(2020, 1, 1), T(2019, 12, 31, 23), "Day", -1),
    (None, T(2020, 1, 1), "day", None),
    (T(9999, 12, 31, 23, 59, 59, 999998), T(9999, 12, 31, 23, 59, 59, 999999), "microsecond", 1),
    (T(9999, 12, 31, 23, 59, 58, 999999), T(9999, 12, 31, 23, 59, 59, 0), "millisecond", 1),
    (T(1969, 12, 31, 23, 59, 59, 999999), T(1970, 1, 1), "second", 1),
])
def test_datediff_counts_boundaries(spark, a, b, part, want):
    got = _one(spark, W.datediff("a", "b", part), "a timestamp_ntz, b timestamp_ntz", (a, b))
    assert got == want


@pytest.mark.parametrize("t,n,part,want", [
    (T(2018, 1, 1, 1), 1, "hour", T(2018, 1, 1, 2)),
    (T(2018, 1, 1, 1), 1, "day", T(2018, 1, 2, 1)),
    (T(2018, 1, 31, 1), 1, "month", T(2018, 2, 28, 1)),
    (T(2024, 1, 31, 1, 2, 3, 456), 1, "month", T(2024, 2, 29, 1, 2, 3)),
    (T(2024, 2, 29), 1, "year", T(2025, 2, 28)),
    (T(2018, 1, 1), 1, "quarter", T(2018, 4, 1)),
    (T(2018, 1, 1), None, "day", T(2018, 1, 1)),
    (T(2018, 1, 1), -2, "weeks", T(2017, 12, 18)),
    (T(2018, 1, 1), 1, "millisecond", T(2018, 1, 1, 0, 0, 0, 1000)),
    (None, 1, "day", None),
])
def test_dateadd(spark, t, n, part, want):
    got = _one(spark, W.dateadd(part, F.col("n"), "t"), "t timestamp_ntz, n bigint", (t, n))
    assert got == want


def test_dateadd_rejects_unknown_part():
    with pytest.raises(ValueError):
        W.dateadd("fortnight", 1, "t")


def test_date_trunc_and_last_day(spark):
    row = (T(2018, 1, 5, 12, 34, 56, 789), dt.date(2024, 2, 10))
    df = spark.createDataFrame([row, (None, None)], "t timestamp_ntz, d date")
    got = df.select(W.date_trunc("day", "t"), W.date_trunc("month", "t"), W.date_trunc("week", "t"),
                    W.date_trunc("hour", "t"), W.date_trunc("minute", "t"), W.date_trunc("quarter", "t"),
                    W.last_day("d", "month"), W.last_day("d", "quarter"), W.last_day("d", "year")).collect()
    assert tuple(got[0]) == (T(2018, 1, 5), T(2018, 1, 1), T(2018, 1, 1), T(2018, 1, 5, 12), T(2018, 1, 5, 12, 34),
                             T(2018, 1, 1), dt.date(2024, 2, 29), dt.date(2024, 3, 31), dt.date(2024, 12, 31))
    assert all(v is None for v in got[1])


def test_date_functions_ignore_session_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        t = T(2024, 3, 10, 2, 30, 0, 5)  # a wall-clock time that does not exist in New York
        df = spark.createDataFrame([(t,)], "t timestamp_ntz")
        r = df.select(W.date_trunc("hour", "t").alias("h"), W.epoch_micros("t").alias("u"),
                      W.dateadd("month", 1, "t").alias("m")).first()
        assert r.h == T(2024, 3, 10, 2)
        assert r.u == (t - T(1970, 1, 1)) // dt.timedelta(microseconds=1)
        assert r.m == T(2024, 4, 10, 2, 30)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_arrays_and_aggregates(spark):
    df = spark.createDataFrame([("k1", 1, None), ("k1", 2, "x"), ("k2", None, None)], "k string, v bigint, s string")
    arr = df.select(W.array_construct(["k", "s"]).alias("a"), W.array_construct([], "bigint").alias("e"))
    first = arr.first()
    assert first.a == ["k1", None] and first.e == []
    assert df.select(W.array_append(W.array_construct(["k"]), "s").alias("a")).first().a == ["k1", None]
    assert df.select(W.array_concat(W.array_construct(["k", "k"]), W.array_construct(["k"])).alias("a")).first().a \
        == ["k1", "k1", "k1"]
    agg = {r.k: r for r in df.groupBy("k").agg(W.bool_or(F.col("v") > 1).alias("any"),
                                               W.any_value("s").alias("some")).collect()}
    assert agg["k1"].any is True and agg["k1"].some == "x"
    assert agg["k2"].any is None and agg["k2"].some is None
