"""Physical plan checks: pruning and pushdown reach the scan, shuffles are the planned ones, and
no Python evaluation appears."""

import pytest

from marketfold.plans import queries as q

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df) -> str:
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_portfolio_plan_prunes_and_pushes(spark, small):
    df = q.fip_portfolio(spark, small)
    text = _formatted(df)
    assert "PartitionFilters: [isnotnull(month" in text and "(month#" in text
    assert "GreaterThanOrEqual(date,2023-11-30)" in text
    assert "LessThanOrEqual(date,2024-12-31)" in text
    assert "ReadSchema: struct<symbol:string,date:date,close:double>" in text
    assert "TakeOrderedAndProject" in text
    # One shuffle by symbol (daily and monthly steps), one by cross-section date.
    assert _plan(df).count("Exchange hashpartitioning") == 2


def test_trade_bars_hash_aggregate_after_one_dedup_shuffle(spark, small):
    df = q.daily_ohlcv(spark, small)
    text = _formatted(df)
    assert "ReadSchema: struct<trade_id:bigint,symbol:string,ts:timestamp,price:double,size:double>" in text
    plan = _plan(df)
    assert plan.count("HashAggregate") == 4  # partial and final, for the dedup and the bars
    assert "SortAggregate" not in plan
    assert plan.count("Exchange hashpartitioning") == 2


@pytest.mark.parametrize("name", ["fip_portfolio", "fip_backtest", "feature_panel", "daily_ohlcv",
                                  "run_lineage_summary", "adjusted_bars", "bin_edges",
                                  "universe_history", "approx_trade_size_quantiles"])
def test_no_python_evaluation(spark, small, name):
    plan = _plan(getattr(q, name)(spark, small))
    assert not any(node in plan for node in PYTHON_NODES)


def test_feature_panel_reads_months_not_days(spark, small):
    files = q.feature_panel(spark, small).inputFiles()
    assert files and all("/monthly/" in f for f in files)


def test_unbiased_backtest_works_out_its_factors_once(spark, small):
    # Only the adjustment for the returns still meets the actions and all bars.
    df = q.unbiased_backtest(spark, small)
    assert any("/factors/" in f for f in df.inputFiles())
