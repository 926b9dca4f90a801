"""Column functions on hand cases; the inputs are made up for the tests."""

import datetime as dt
import random

from pyspark.sql import functions as F

from marketfold.functions import (attributes_text, bar_date, decimal_text, lookback_bounds,
                                  month_starts, ny_trade_day, round_cents)


def test_bar_date_ignores_zone(spark):
    df = spark.createDataFrame([("2024-07-01 23:00:00-05:00",), ("2024-07-01T04:00:00Z",),
                                ("2024-13-01T00:00:00Z",), ("garbage",), (None,)], "t string")
    got = [r[0] for r in df.select(bar_date("t")).collect()]
    assert got == [dt.date(2024, 7, 1), dt.date(2024, 7, 1), None, None, None]


def test_bar_date_reads_full_dates_only(spark):
    df = spark.createDataFrame([("2024-7-1T04:00",), ("2024-07-1T04",), (" 2024-07-01",), ("2024",), ("2023-02-29",), ("2024-02-29",)], "t string")
    assert [r[0] for r in df.select(bar_date("t")).collect()] == [None] * 5 + [dt.date(2024, 2, 29)]


def test_attributes_text(spark):
    df = spark.createDataFrame([(["a", "b"],), ([],), (["options_enabled"],)], "a array<string>")
    got = [r[0] for r in df.select(attributes_text("a")).collect()]
    assert got == ["['a', 'b']", "[]", "['options_enabled']"]


def test_lookback_bounds_clamp_day():
    assert lookback_bounds("2024-08-01") == (dt.date(2023, 6, 30), dt.date(2024, 7, 31))
    assert lookback_bounds("2025-03-01") == (dt.date(2024, 1, 28), dt.date(2025, 2, 28))
    assert month_starts("2024-11-01", "2025-01-01") == [dt.date(2024, 11, 1), dt.date(2024, 12, 1),
                                                         dt.date(2025, 1, 1)]


def test_ny_trade_day_daylight_edges(spark):
    cases = [
        # (UTC instant, New York date)
        ("2024-03-10 06:59:59", "2024-03-10"),   # 01:59 EST
        ("2024-03-10 07:00:00", "2024-03-10"),   # 03:00 EDT
        ("2024-07-02 03:59:59", "2024-07-01"),   # 23:59 EDT
        ("2024-07-02 04:00:00", "2024-07-02"),
        ("2024-11-03 05:59:59", "2024-11-03"),   # 01:59 EDT
        ("2024-11-03 06:00:00", "2024-11-03"),   # 01:00 EST
        ("2024-12-02 04:59:59", "2024-12-01"),   # 23:59 EST
        ("2025-01-01 04:30:00", "2024-12-31"),
    ]
    df = spark.createDataFrame([(a,) for a, _ in cases], "s string").select(
        F.to_timestamp(F.concat("s", F.lit("Z")), "yyyy-MM-dd HH:mm:ssX").alias("ts"))
    got = [str(r[0]) for r in df.select(ny_trade_day("ts")).collect()]
    assert got == [b for _, b in cases]


def test_round_cents_matches_python_round(spark):
    rng = random.Random(7)
    amounts = [(1234.56, 1 / 25), (5.35, 1 / 2)] + [
        (round(rng.uniform(-5000, 50000), rng.choice([2, 4])), 1 / rng.choice([2, 3, 7, 10, 25]))
        for _ in range(3000)]
    df = spark.createDataFrame(amounts, "cash double, w double")
    got = [r[0] for r in df.select(round_cents(F.col("cash") * F.col("w"))).collect()]
    assert got[:2] == [49.38, 2.67]
    assert got == [round(c * w, 2) for c, w in amounts]


def test_decimal_text(spark):
    df = spark.createDataFrame([("10234.5600",), (" -12.5 ",), ("",), (None,), ("abc",), ("0",)],
                               "c string")
    assert [r[0] for r in df.select(decimal_text("c")).collect()] == [10234.56, -12.5, None, None,
                                                                     None, 0.0]
