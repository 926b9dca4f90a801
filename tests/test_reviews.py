"""Checks of vendor data, reloads, and measures of the strategy over time.

Rows built inside these tests are made up for them.
"""

import datetime as dt
import math
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from marketfold.operators import fold, raw, rebalance
from marketfold.plans import queries as q
from marketfold.schemas import CORPORATE_ACTIONS, RAW_BARS, TRADES

DAYS = [dt.date(2024, 10, d) for d in (1, 2, 3, 4)]


@pytest.fixture(scope="module")
def medium(data_dir):
    return os.path.join(data_dir, "sf0.01")


def _raw(spark, closes, symbol="A"):
    rows = [(symbol, d, c, c + 1.0 if c else None, c - 1.0 if c else None, c, 10.0) for d, c in zip(DAYS, closes)]
    return spark.createDataFrame(rows + rows[:1], RAW_BARS)  # the first row landed twice


def _split(spark, day, value=2.0):
    seen = [dt.datetime(2024, 9, 1), dt.datetime(2024, 9, 5)]
    return spark.createDataFrame([("A", day, "forward_split", value, s) for s in seen], CORPORATE_ACTIONS)


def test_adjustment_removes_the_jump_of_a_split(spark):
    rows = raw.adjusted_returns(_raw(spark, [100.0, 100.0, 50.0, 55.0]), _split(spark, DAYS[2])).collect()
    assert [tuple(r) for r in rows] == [("A", DAYS[2], ["forward_split"], DAYS[1], DAYS[2], -0.5, 0.0)]
    missing = raw.adjusted_returns(_raw(spark, [100.0, None, 50.0]), _split(spark, DAYS[2])).collect()
    assert (missing[0].raw_ret, missing[0].adjusted_ret) == (None, None)
    assert raw.adjusted_returns(_raw(spark, [100.0]), _split(spark, DAYS[2])).collect() == []


def test_months_loaded_before_a_split_are_listed(spark):
    bars = _raw(spark, [100.0, 100.0, 50.0, 55.0])
    symbols = spark.createDataFrame([("A",)], "symbol string")
    stored = bars.distinct().select("symbol", "date", "close").where(F.col("date") != F.lit(DAYS[3]))
    rows = raw.reload_plan(bars, _split(spark, DAYS[2]), stored, symbols).collect()
    assert [tuple(r) for r in rows] == [("A", "2024-10", 4, 1, 2)]
    right = raw.adjusted_raw_bars(bars, _split(spark, DAYS[2]))
    assert raw.reload_plan(bars, _split(spark, DAYS[2]), right, symbols).collect() == []


def test_trades_are_compared_with_the_bar_of_their_day(spark):
    def at(day, hour):
        return dt.datetime(2024, 10, day, hour, tzinfo=dt.timezone.utc)

    trades = [(1, "A", at(1, 15), 9.5), (2, "A", at(1, 16), 12.0), (2, "A", at(1, 16), 12.0), (3, "B", at(3, 15), 7.0)]
    trades = spark.createDataFrame([(i, s, t, p, 2.0, "X", ["@"], t) for i, s, t, p in trades], TRADES)
    rows = sorted(tuple(r) for r in raw.bar_trade_check(_raw(spark, [10.0, 10.0, 10.0, 10.0]), trades).collect())
    assert rows == [
        ("A", DAYS[0], "both", 10.0, 12.0, 10.0, 4.0, 1),
        ("A", DAYS[1], "bar_only", 10.0, None, 10.0, None, None),
        ("A", DAYS[2], "bar_only", 10.0, None, 10.0, None, None),
        ("B", DAYS[2], "trades_only", None, 7.0, None, 2.0, None)]


def test_closing_a_short_costs_cash(spark):
    cash = spark.createDataFrame([(1, 100.0), (2, None)], "account_id long, cash double")
    held = spark.createDataFrame([(1, "A", 5.0, "sell"), (1, "B", 3.0, "buy"), (1, "C", 9.0, "sell"), (9, "A", 1.0, "sell")],
                                 "account_id long, symbol string, qty double, side string")
    bars = spark.createDataFrame([("A", DAYS[0], 10.0), ("A", DAYS[1], None), ("A", DAYS[3], 99.0), ("B", DAYS[0], 20.0)],
                                 "symbol string, date date, close double")
    rows = sorted(tuple(r) for r in rebalance.cash_after_liquidation(cash, held, bars, DAYS[3]).collect())
    assert rows == [(1, 100.0, 3, 1, -10.0, 90.0), (2, None, 0, 0, 0.0, None)]


def test_reloaded_values_win_and_keep_the_first_insert(spark, small):
    bars = q.stored_bars(spark, small)
    old = bars.where("month = '2024-11'")
    batch = old.select("symbol", "date", *[F.lit(1.0).alias(c) for c in fold.MEASURE_COLS], F.lit("again").alias("run_id"),
                       F.struct(F.lit(dt.datetime(2020, 1, 1)).alias("fetched_at"), F.lit("j").alias("job"),
                                F.lit("again").alias("run_id")).alias("seq"))
    new = fold.fold_again(batch, bars)
    assert new.count() == bars.count()
    changed = new.where("update_id = 'again'")
    assert changed.count() == old.count() and changed.where("close <> 1 or insert_id = 'again'").count() == 0


def test_history_reload_takes_values_of_the_chosen_months(spark, small):
    before = {(r.symbol, r.date): r for r in q.catchup_stream(spark, small).collect()}
    after = {(r.symbol, r.date): r for r in q.history_reload(spark, small, "2024-07", "2024-08").collect()}
    assert before.keys() <= after.keys()
    for key, row in after.items():
        if key[1].strftime("%Y-%m") not in ("2024-07", "2024-08"):
            assert row == before[key]
        elif key in before:
            assert row.insert_id == before[key].insert_id
    assert any(after[k].update_id != before[k].update_id for k in before)


def test_arguments_are_values_and_views_stay_the_callers(spark, small):
    spark.range(3).createOrReplaceTempView("bars")
    rows = q.sql_with_arguments(spark, small)
    assert rows.columns == ["symbol", "date", "close"] and rows.where("close < 5").count() == 0 < rows.count()
    none = q.sql_with_arguments(spark, small, "SELECT * FROM bars WHERE symbol = :s", {"s": "x' OR 1=1; --"})
    assert none.count() == 0
    assert spark.table("bars").count() == 3
    spark.catalog.dropTempView("bars")
    with pytest.raises(Exception, match="UNBOUND_SQL_PARAMETER"):
        q.sql_with_arguments(spark, small, "SELECT :missing", {}).collect()


def test_the_account_grows_by_the_backtested_returns(spark, medium):
    curve = q.backtest_equity_curve(spark, medium).toPandas().sort_values("date")
    month = curve["date"].map(lambda d: d.replace(day=1))
    ends = curve.groupby(month)["nav"].last()
    growth = ends / ends.shift(fill_value=1.0) - 1
    returns = {r.interval_end: r.ret for r in q.backtest_returns(spark, medium).collect()}
    assert returns.keys() == set(growth.index) and any(returns.values())
    assert all(math.isclose(growth[e], r, abs_tol=1e-9) for e, r in returns.items())
    assert curve["drawdown"].max() <= 0


def test_double_sort_equals_pandas(spark, medium):
    panel = q.feature_panel(spark, medium).toPandas().sort_values(["symbol", "month"])
    after = panel.groupby("symbol")[["month", "ret"]].shift(-1)
    panel["next_ret"] = after["ret"].where(
        pd.PeriodIndex(after["month"].fillna("1900-01"), freq="M") == pd.PeriodIndex(panel["month"], freq="M") + 1)
    rows = panel[panel["pret"].notna() & panel["id"].notna() & (panel["prclag"] >= 5)].copy()
    for name, value, bins in (("mombin", "pret", 2), ("idbin", "id", 5)):
        rows[name] = rows.groupby("date")[value].transform(
            lambda x: pd.qcut(x, bins, labels=False) if len(set(x.quantile([i / bins for i in range(bins + 1)]))) > bins
            else float("nan"))
    rows = rows.dropna(subset=["mombin", "idbin", "next_ret"])
    expected = rows.groupby(["date", "mombin", "idbin"])["next_ret"].agg(["size", "mean"])
    got = {(r.date, r.mombin, r.idbin): (r.stocks, r.next_ret) for r in q.double_sort_returns(spark, medium).collect()}
    assert got.keys() == set(expected.index) and got
    assert all(n == expected.loc[k, "size"] and math.isclose(x, expected.loc[k, "mean"], abs_tol=1e-12)
               for k, (n, x) in got.items())
