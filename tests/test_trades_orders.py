"""Trade bars, sketches, order plans and corporate-action adjustment.

Rows built inside these tests are made up for them.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marketfold.operators import adjust, rebalance, trades
from marketfold.schemas import TRADES

T0 = dt.datetime(2024, 10, 1, 14, 0, tzinfo=dt.timezone.utc)


def _trades(spark, rows):
    data = [(tid, sym, T0 + dt.timedelta(minutes=m), p, s, "X", ["@"], T0 + dt.timedelta(minutes=m + 1))
            for tid, sym, m, p, s in rows]
    return spark.createDataFrame(data, TRADES)


def test_daily_bar_hand_case(spark):
    df = _trades(spark, [(1, "A", 0, 10.0, 1.0), (2, "A", 1, 12.0, 2.0), (3, "A", 2, 9.0, 1.0),
                         (3, "A", 2, 9.0, 1.0)])  # a repeated print counts once
    r = trades.daily_ohlcv(df).collect()[0]
    assert (r.open, r.high, r.low, r.close, r.volume, r.trade_count, r.vwap) == \
        (10.0, 12.0, 9.0, 9.0, 4.0, 3, 10.75)


def test_same_instant_orders_by_trade_id(spark):
    df = _trades(spark, [(7, "A", 0, 10.0, 1.0), (5, "A", 0, 11.0, 1.0)])
    r = trades.daily_ohlcv(df).collect()[0]
    assert (r.open, r.close) == (11.0, 10.0)


def test_approximations_within_bounds(spark, small):
    t = spark.read.parquet(f"{small}/trades.parquet")
    u = trades.unique_trades(t)
    from marketfold.functions import ny_trade_day
    exact = {r.day: r.n for r in u.groupBy(ny_trade_day("ts").alias("day"))
             .agg(F.countDistinct("symbol").alias("n")).collect()}
    for r in trades.approx_distinct_symbols(t).collect():
        assert abs(r.symbols - exact[r.day]) <= 0.05 * exact[r.day]
    sizes = {}
    for row in u.select("symbol", "size").collect():
        sizes.setdefault(row.symbol, []).append(row.size)
    for r in trades.approx_trade_size_quantiles(t).collect():
        s = sorted(sizes[r.symbol])
        n = len(s)
        assert r.trades == n
        for value, p in ((r.p50, 0.5), (r.p99, 0.99)):
            ranks = [i for i, x in enumerate(s) if x == value]
            assert any(abs(i - p * n) <= 0.01 * n + 1 for i in ranks)
    counts = u.groupBy("symbol").count().orderBy(F.desc("count"), "symbol").collect()
    top = trades.top_traded_symbols(t).collect()
    assert [(r.symbol, r.trades) for r in top] == [(c.symbol, c["count"]) for c in counts[:20]]
    assert [r["rank"] for r in top] == list(range(1, len(top) + 1))


def test_liquidation_and_cash(spark):
    pos = spark.createDataFrame([(1, "a1", "A", 5.0), (1, "a2", "B", -3.0), (1, "a3", "C", 0.0),
                                 (1, "a4", "D", None), (1, "a1", "A", 5.0)],
                                "account_id long, asset_id string, symbol string, qty double")
    got = sorted((r.symbol, r.qty, r.side) for r in rebalance.liquidate_positions(pos).collect())
    assert got == [("A", 5.0, "sell"), ("B", 3.0, "buy")]
    acc = spark.createDataFrame([
        (1, "10234.5600", dt.datetime(2024, 12, 1)), (1, "5.35", dt.datetime(2025, 1, 1)),
        (2, "", dt.datetime(2025, 1, 1)), (3, "-12.00", dt.datetime(2025, 1, 1))],
        "account_id long, cash string, as_of timestamp")
    cash = {r.account_id: r.cash for r in rebalance.account_cash(acc).collect()}
    assert cash == {1: 5.35, 2: None, 3: -12.0}
    buys = rebalance.buy_orders(rebalance.account_cash(acc), [("X", 0.5), ("Y", 0.5)]).collect()
    assert sorted((r.account_id, r.symbol, r.notional) for r in buys) == [(1, "X", 2.67), (1, "Y", 2.67)]


def test_order_status_current_row(spark):
    rows = [(1, 10, "A", "new", dt.datetime(2024, 12, 1)), (1, 10, "A", "FILLED ", dt.datetime(2024, 12, 2)),
            (2, 11, "B", "accepted", dt.datetime(2024, 12, 1)), (2, 11, "B", "accepted", dt.datetime(2024, 12, 1)),
            (3, 12, "C", "Held", dt.datetime(2024, 12, 3)), (3, 12, "C", "canceled", dt.datetime(2024, 12, 2))]
    df = spark.createDataFrame([(o, f"c{o}", a, s, "buy", "market", "day", None, 1.0, None, st, t)
                                for o, a, s, st, t in rows],
                               "order_id long, client_order_id string, account_id long, symbol string, "
                               "side string, type string, time_in_force string, notional double, "
                               "qty double, limit_price double, status string, updated_at timestamp")
    cur = {r.order_id: (r.status, r.updates, r.is_open) for r in rebalance.current_orders(df).collect()}
    assert cur == {1: ("filled", 2, False), 2: ("accepted", 1, True), 3: ("held", 2, True)}
    assert sorted(r.order_id for r in rebalance.cancel_orders(df).collect()) == [2, 3]


def test_rebalance_plan_phases(spark):
    cancels = spark.createDataFrame([(9, 1, "Z", "new")], "order_id long, account_id long, symbol string, status string")
    liq = spark.createDataFrame([(1, "a", "Q", 2.0, "sell")],
                                "account_id long, asset_id string, symbol string, qty double, side string")
    cash = spark.createDataFrame([(1, 100.0)], "account_id long, cash double")
    plan = rebalance.rebalance_plan(cancels, liq, rebalance.buy_orders(cash, [("X", 0.04)])).collect()
    assert [(r.phase_order, r.phase, r.symbol, r.type) for r in plan] == [
        (1, "cancel", "Z", None), (2, "liquidate", "Q", "market"), (3, "buy", "X", "market")]
    assert plan[2].notional == 4.0


def test_split_and_dividend_adjustment(spark):
    bars = spark.createDataFrame([
        ("A", dt.date(2024, 1, 2), 100.0, 1000.0), ("A", dt.date(2024, 1, 3), 50.0, 2000.0),
        ("B", dt.date(2024, 1, 2), 20.0, 10.0), ("B", dt.date(2024, 1, 3), 19.0, 10.0)],
        "symbol string, date date, close double, volume double").select(
        "symbol", "date", F.col("close").alias("open"), F.col("close").alias("high"),
        F.col("close").alias("low"), "close", "volume", F.lit(1.0).alias("trade_count"),
        F.col("close").alias("vwap"))
    actions = spark.createDataFrame([
        ("A", dt.date(2024, 1, 3), "forward_split", 2.0), ("A", dt.date(2024, 1, 3), "forward_split", 2.0),
        ("B", dt.date(2024, 1, 3), "cash_dividend", 1.0), ("B", dt.date(2024, 1, 3), "cash_dividend", None)],
        "symbol string, ex_date date, kind string, value double").withColumn(
        "announced_at", F.current_timestamp())
    got = {(r.symbol, r.date.day): (r.close, r.volume) for r in adjust.adjusted_bars(bars, actions).collect()}
    assert got[("A", 2)] == (50.0, 2000.0) and got[("A", 3)] == (50.0, 2000.0)
    assert got[("B", 2)][0] == pytest.approx(20.0 * (1 - 1.0 / 20.0))
    assert got[("B", 3)] == (19.0, 10.0)
