"""The backtest on what was known at the time, against one model run for each rebalance."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from marketfold.operators import adjust, assets, features, ingest, portfolio, raw
from marketfold.plans import queries as q
from marketfold.schemas import CORPORATE_ACTIONS


@pytest.fixture(scope="module")
def medium(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_each_rebalance_equals_a_model_run_on_what_was_known(spark, medium):
    got = q.unbiased_backtest(spark, medium, "2024-03-01", "2024-12-01").toPandas()
    bars, actions = q._traded(spark, medium)
    a, b = q._feeds(spark, medium)
    found = 0
    for end in (dt.date(2024, 5, 1), dt.date(2024, 10, 1), dt.date(2024, 12, 1)):
        midnight = F.unix_date(F.lit(end)) * 86_400_000_000
        then = actions.where((F.col("ex_date") < F.lit(end)) & (F.unix_micros("announced_at") < midnight))
        closes = raw.adjusted_raw_bars(bars.where(F.col("date") < F.lit(end)), then)
        known = ingest.ingest_frames(a.where(F.unix_micros("fetched_at") < midnight), b.limit(0)).assets
        if not known.isEmpty():  # the first asset batches were fetched in July 2024
            closes = closes.join(assets.current_symbols(known), "symbol", "left_semi")
        want = portfolio.fip_model(features.lookback_prices(closes, end)).collect()
        rows = got[got.interval_end == end]
        assert sorted(zip(rows["rank"], rows["symbol"])) == sorted((r["rank"], r["symbol"]) for r in want)
        found += len(want)
    assert found > 0


def test_factors_by_period_adjust_like_bars(spark, medium):
    bars, actions = q._traded(spark, medium)
    periods = q.adjustment_factors(spark, medium).withColumnRenamed("symbol", "s")
    inside = (F.col("symbol") == F.col("s")) & F.coalesce(F.col("date") >= F.col("valid_from"), F.lit(True)) & F.coalesce(
        F.col("date") < F.col("valid_to"), F.lit(True))
    scaled = bars.join(periods, inside, "left").select(
        "symbol", "date", (F.col("close") * F.coalesce("price_factor", F.lit(1.0))).alias("scaled"))
    both = scaled.join(raw.adjusted_raw_bars(bars, actions), ["symbol", "date"])
    assert both.count() == bars.count()
    assert both.where(F.abs(F.col("scaled") - F.col("close")) > 1e-9 * F.col("close")).count() == 0


def test_split_gives_two_periods(spark):
    days = [dt.date(2024, 10, d) for d in (1, 2, 3)]
    seen = dt.datetime(2024, 9, 1)
    actions = spark.createDataFrame([("A", days[1], "forward_split", 2.0, seen), ("A", days[2], "forward_split", 0.0, seen),
                                     ("A", days[0], "cash_dividend", 1.0, seen)], CORPORATE_ACTIONS)
    bars = spark.createDataFrame([("A", d, 10.0) for d in days], "symbol string, date date, close double")
    rows = sorted(adjust.factor_periods(adjust.action_factors(bars, actions)).collect(), key=lambda r: r.period)
    assert [tuple(r) for r in rows] == [("A", 1, None, days[1], 0.5, 2.0), ("A", 2, days[1], None, 1.0, 1.0)]
