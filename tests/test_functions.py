"""Column functions and small operators on hand-built rows, odd rows included."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lagoa.functions import (
    classify_threshold,
    demand_potential,
    format_currency,
    is_whole_number,
    local_date,
    local_time,
    parse_day_month_year,
    parse_locale_number,
    parse_mixed_decimal,
    round_half_up,
    to_utc_instant,
)
from lagoa.operators.filters import filter_above_average, filter_in


def test_above_average_is_strict_and_skips_nulls(spark):
    df = spark.createDataFrame([(Decimal("10"),), (Decimal("20"),), (Decimal("30"),), (None,)], "v decimal(18,2)")
    assert [r.v for r in filter_above_average(df, "v").collect()] == [Decimal("30.00")]
    equal = spark.createDataFrame([(Decimal("5"),), (Decimal("5"),)], "v decimal(18,2)")
    assert filter_above_average(equal, "v").count() == 0
    empty = spark.createDataFrame([(None,)], "v decimal(18,2)")
    assert filter_above_average(empty, "v").count() == 0


def test_filter_in_empty_list(spark):
    df = spark.createDataFrame([("A",)], "s string")
    assert filter_in(df, "s", []).count() == 0


def test_rounding_and_change(spark):
    from lagoa.operators.windows import percent_change

    rows = [(1, 1.004), (2, 1.005), (3, 0.0), (4, 5.0)]
    df = spark.createDataFrame(rows, "d int, close double").withColumn("k", F.lit("X"))
    df = df.withColumn("r", round_half_up("close"))
    from pyspark.sql import Window

    w = Window.partitionBy("k").orderBy("d")
    df = df.withColumn("prev", F.lag("r").over(w)).withColumn("chg", percent_change("r", "prev"))
    got = [(r.r, r.chg) for r in df.orderBy("d").collect()]
    assert got == [(1.0, None), (1.01, 1.0), (0.0, -100.0), (5.0, None)]


def test_local_dates_in_sao_paulo(spark):
    df = spark.createDataFrame(
        [("2024-01-08 00:00:00",), ("2024-01-08 02:59:59",), ("2024-01-08 03:00:00",), ("2018-01-08 02:30:00",)], "s string"
    ).withColumn("i", to_utc_instant("s"))
    got = [r.d for r in df.select(local_date("i").alias("d")).collect()]
    assert got == [dt.date(2024, 1, 7), dt.date(2024, 1, 7), dt.date(2024, 1, 8), dt.date(2018, 1, 8)]
    lt = df.select(local_time("i").alias("t")).first().t
    assert lt == dt.datetime(2024, 1, 7, 21, 0)


def test_local_date_ignores_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        df = spark.createDataFrame([("2024-01-08 02:59:59",)], "s string").select(local_date(to_utc_instant("s")).alias("d"))
        assert df.first().d == dt.date(2024, 1, 7)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_demand_potential_half_even_and_threshold(spark):
    vals = [150, 450, 750, 14849, 14850, 15150, None]
    df = spark.createDataFrame([(v,) for v in vals], "r bigint").select(demand_potential("r").alias("p"))
    df = df.withColumn("c", classify_threshold("p"))
    got = [(r.p, r.c) for r in df.collect()]
    assert [g[0] for g in got] == [0.0, 2.0, 2.0, 49.0, 50.0, 50.0, None]
    assert [g[1] for g in got] == ["NÃO", "NÃO", "NÃO", "NÃO", "SIM", "SIM", "NÃO"]


def test_format_currency(spark):
    df = spark.createDataFrame([(Decimal("1234.5"),), (Decimal("0"),), (None,)], "v decimal(18,2)")
    assert [r.f for r in df.select(format_currency("v").alias("f")).collect()] == ["R$ 1234,50", "R$ 0,00", None]


def test_parse_locale_number(spark):
    vals = ["12.345.600", "-1,02%", "R$ 1234,50", "15.00", "X", "+0,90%", "-", "", None, "1.234,50"]
    df = spark.createDataFrame([(v,) for v in vals], "s string").select(parse_locale_number("s").alias("n"))
    got = [r.n for r in df.collect()]
    assert got == [
        Decimal("12345600.00"),
        Decimal("-1.02"),
        Decimal("1234.50"),
        Decimal("1500.00"),
        None,
        Decimal("0.90"),
        None,
        None,
        None,
        Decimal("1234.50"),
    ]


def test_parse_mixed_decimal_and_dates(spark):
    df = spark.createDataFrame(
        [("1.234,50", "01/02/2024"), ("1234.50", "2024-02-01"), ("9,99", "01/02/24"), ("abc", "31/02/2024"), (None, "1/2/2024")],
        "v string, d string",
    )
    got = df.select(parse_mixed_decimal("v").alias("v"), parse_day_month_year("d").alias("d")).collect()
    assert [r.v for r in got] == [Decimal("1234.50"), Decimal("1234.50"), Decimal("9.99"), None, None]
    assert [r.d for r in got] == [dt.date(2024, 2, 1)] * 3 + [None, None]


def test_whole_number(spark):
    vals = ["12", "0", "X", "", None, "1 2", "-3", "12\n", "007"]
    df = spark.createDataFrame([(v,) for v in vals], "s string").select(is_whole_number("s").alias("w"))
    assert [r.w for r in df.collect()] == [True, True, False, False, None, False, False, False, True]
