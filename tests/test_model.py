"""Model features, quantile bins and selection on hand cases and against pandas.

Prices built inside these tests are made up for them.
"""

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from marketfold.operators import binning, features, portfolio


def _prices(spark, rows):
    return spark.createDataFrame(rows, "symbol string, date date, close double")


def test_returns_and_flags(spark):
    closes = [10.0, None, 11.0, 11.0, 0.0, 5.0]
    rows = [("A", dt.date(2024, 1, 2 + i), c) for i, c in enumerate(closes)]
    d = features.daily_returns(_prices(spark, rows)).orderBy("date").collect()
    rets = [None if r.ret is None else round(r.ret, 12) for r in d]
    assert rets == [None, 0.0, 0.1, 0.0, -1.0, None]
    assert [r.up for r in d] == [0, 0, 1, 0, 0, 1]
    assert [r.down for r in d] == [0, 0, 0, 0, 1, 0]
    m = features.monthly_rollup(features.daily_returns(_prices(spark, rows))).collect()[0]
    assert (m.up, m.down, m.total) == (2, 1, 6)


def test_month_end_close_skips_null(spark):
    rows = [("A", dt.date(2024, 1, 30), 10.0), ("A", dt.date(2024, 1, 31), None)]
    m = features.monthly_rollup(features.daily_returns(_prices(spark, rows))).collect()[0]
    assert (m.date, m.close) == (dt.date(2024, 1, 31), 10.0)


def _geometric(spark, months):
    rows = []
    for m in months:
        first = dt.date(2023 + (m // 12), m % 12 + 1, 1)
        for day in (3, 10):
            rows.append(("A", first.replace(day=day), 10 * 1.1 ** m))
    return _prices(spark, rows)


def test_features_hand_case(spark):
    f = features.model_features(_geometric(spark, range(14))).orderBy("month").collect()
    with_pret = [r for r in f if r.pret is not None]
    assert len(with_pret) == 1 and with_pret[0].month == "2024-02"
    r = with_pret[0]
    assert r.pret == pytest.approx(1.048411978, abs=1e-9)
    assert r.id == pytest.approx(-0.5, abs=1e-12)
    assert r.mom_score == pytest.approx(0.524205989, abs=1e-9)


def test_short_history_has_no_eligible_row(spark):
    f = features.model_features(_geometric(spark, range(1, 14)))
    assert features.eligible_universe(f).count() == 0


def test_price_floor(spark):
    df = spark.createDataFrame([("A", 1.0, 0.1, 5.00), ("B", 1.0, 0.1, 4.99), ("C", 1.0, 0.1, None)],
                               "symbol string, pret double, id double, prclag double")
    assert [r.symbol for r in features.eligible_universe(df).collect()] == ["A"]


def _bins(spark, values, q):
    df = spark.createDataFrame([(f"S{i:03d}", float(v)) for i, v in enumerate(values)],
                               "symbol string, v double")
    df = df.withColumn("date", F.lit(dt.date(2024, 1, 31)))
    out = binning.add_quantile_bin(df, "v", q, "bin").orderBy("symbol").collect()
    return [r.bin for r in out]


def test_quantile_bins_match_hand_cases(spark):
    assert _bins(spark, [1, 2, 3, 4, 5, 6, 7], 5) == [0, 0, 1, 2, 3, 4, 4]
    assert _bins(spark, [1, 2], 5) == [0, 4]
    assert _bins(spark, [1, 2, 2, 3], 2) == [0, 0, 0, 1]
    assert _bins(spark, [1, 1, 1, 2], 2) == [None] * 4
    assert _bins(spark, [3.0], 5) == [None]


@pytest.mark.parametrize("q", [2, 5])
def test_quantile_bins_match_pandas_qcut(spark, q):
    import numpy as np
    rng = np.random.default_rng(3)
    for _ in range(6):
        n = int(rng.integers(6, 60))
        values = [float(x) for x in rng.integers(0, 40, n)]
        try:
            expected = pd.qcut(pd.Series(values), q, labels=False).tolist()
        except ValueError:
            expected = [None] * n
        assert _bins(spark, values, q) == expected


def test_selection_example(spark):
    rows = [("A", -0.2, -0.02), ("B", -0.1, -0.01), ("C", 0.1, 0.0), ("D", 0.2, 0.04),
            ("E", 0.3, -0.05)]
    df = spark.createDataFrame(rows, "symbol string, pret double, id double").select(
        "symbol", F.lit("2024-12").alias("month"), F.lit(dt.date(2024, 12, 31)).alias("date"),
        "pret", "id", (F.col("pret") * F.abs("id")).alias("mom_score"), F.lit(10.0).alias("prclag"))
    top = portfolio.top_positions(portfolio.fip_candidates(df), 25).collect()
    assert [(r["rank"], r.symbol, r.weight) for r in top] == [(1, "D", 0.04)]
    low = portfolio.top_positions(portfolio.fip_candidates(df, id_bin=0), 25).collect()
    assert [r.symbol for r in low] == ["E"]


def test_backtest_slices_match_single_runs(spark, small):
    from marketfold.plans import queries as q
    bt = q.fip_backtest(spark, small, "2024-07-01", "2024-12-01")
    for end in ["2024-07-01", "2024-10-01", "2024-12-01"]:
        single = [(r["rank"], r.symbol) for r in q.fip_portfolio(spark, small, end).collect()]
        multi = [(r["rank"], r.symbol) for r in
                 bt.where(F.col("interval_end") == F.lit(dt.date.fromisoformat(end))).collect()]
        assert sorted(single) == sorted(multi)


def test_align_start_recovers_a_stub_month_without_trading_days(spark, small):
    from marketfold.plans import queries as q
    # 2024-11-01: the lookback starts Saturday 2023-09-30, a stub month with no trading day.
    assert q.fip_backtest(spark, small).where(
        F.col("interval_end") == F.lit(dt.date(2024, 11, 1))).count() == 0
    default = q.eligible_universe(spark, small, "2024-11-01").count()
    assert default == 0
    aligned = features.eligible_universe(features.model_features(features.lookback_prices(
        q.stored_bars(spark, small), "2024-11-01", align_start=True)))
    assert aligned.count() > 0
