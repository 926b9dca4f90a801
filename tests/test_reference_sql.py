"""Queries compared with their reference SQL (DuckDB) on the small landing folder."""

import datetime as dt
import decimal
import math

import duckdb
import pytest

from marketfold.plans import queries as q
from marketfold.plans import reference_sql as ref

CASES = {
    "catchup": (q.catchup_stream, ref.CATCHUP_BARS_SQL),
    "history": (q.history_backfill, ref.HISTORY_BACKFILL_BARS_SQL),
    "upsert_bars": (q.upsert_bars, ref.UPSERT_BARS_SQL),
    "assets": (q.refresh_assets, ref.REFRESH_ASSETS_SQL),
    "tradable": (q.tradable_assets, ref.TRADABLE_ASSETS_SQL),
    "symbols": (q.current_symbols, ref.CURRENT_SYMBOLS_SQL),
    "lookback": (q.lookback_prices, ref.LOOKBACK_PRICES_SQL),
    "returns": (q.daily_returns, ref.DAILY_RETURNS_SQL),
    "flags": (q.direction_flags, ref.DIRECTION_FLAGS_SQL),
    "rollup": (q.monthly_rollup, ref.MONTHLY_ROLLUP_SQL),
    "features": (q.monthly_features, ref.MONTHLY_FEATURES_SQL),
    "eligible": (q.eligible_universe, ref.ELIGIBLE_UNIVERSE_SQL),
    "mombins": (q.momentum_bins, ref.MOMENTUM_BINS_SQL),
    "idbins": (q.discreteness_bins, ref.DISCRETENESS_BINS_SQL),
    "candidates": (q.fip_candidates, ref.FIP_CANDIDATES_SQL),
    "portfolio": (q.fip_portfolio, ref.FIP_PORTFOLIO_SQL),
    "ohlcv": (q.daily_ohlcv, ref.DAILY_OHLCV_SQL),
    "liquidate": (q.liquidate_positions, ref.LIQUIDATE_POSITIONS_SQL),
    "cash": (q.account_cash, ref.ACCOUNT_CASH_SQL),
    "cancel": (q.cancel_orders, ref.CANCEL_ORDERS_SQL),
    "key_check": (q.key_check, ref.KEY_CHECK_SQL),
    "bar_date": (q.bar_date_query, ref.BAR_DATE_SQL),
    "attributes": (q.attributes_text, ref.ATTRIBUTES_TEXT_SQL),
    "feature_panel": (q.feature_panel, ref.FEATURE_PANEL_SQL),
    "bin_edges": (q.bin_edges, ref.BIN_EDGES_SQL),
    "universe_bars": (q.universe_bars, ref.UNIVERSE_BARS_SQL),
    "lineage": (q.run_lineage_summary, ref.RUN_LINEAGE_SUMMARY_SQL),
    "restatements": (q.restatement_audit, ref.RESTATEMENT_AUDIT_SQL),
    "flatten": (q.flatten_bars, ref.FLATTEN_BARS_SQL),
    "validate": (q.validate_bars, ref.VALIDATE_BARS_SQL),
    "change_log": (q.asset_change_log, ref.ASSET_CHANGE_LOG_SQL),
    "stale": (q.stale_assets, ref.STALE_ASSETS_SQL),
    "conflicts": (q.symbol_id_conflicts, ref.SYMBOL_ID_CONFLICTS_SQL),
    "history_daily": (q.history_daily_diff, ref.HISTORY_DAILY_DIFF_SQL),
    "gaps": (q.bar_gap_report, ref.BAR_GAP_REPORT_SQL),
    "snapshot": (q.asset_snapshot, ref.ASSET_SNAPSHOT_SQL),
    "extract": (q.bars_extract, ref.BARS_EXTRACT_SQL),
    "universe_history": (q.universe_history, ref.UNIVERSE_HISTORY_SQL),
    "adjusted_portfolio": (q.adjusted_fip_portfolio, ref.ADJUSTED_FIP_PORTFOLIO_SQL),
    "backtest": (q.fip_backtest, ref.FIP_BACKTEST_SQL),
    "backtest_returns": (q.backtest_returns, ref.BACKTEST_RETURNS_SQL),
    "turnover": (q.portfolio_turnover, ref.PORTFOLIO_TURNOVER_SQL),
    "buy_orders": (q.buy_orders, ref.BUY_ORDERS_SQL),
    "as_of_run": (q.bars_as_of_run, ref.BARS_AS_OF_RUN_SQL),
    "rejected": (q.rejected_batches, ref.REJECTED_BATCHES_SQL),
    "net_rebalance": (q.net_rebalance, ref.NET_REBALANCE_SQL),
    "capacity": (q.order_capacity, ref.ORDER_CAPACITY_SQL),
    "fill_drift": (q.order_fill_drift, ref.ORDER_FILL_DRIFT_SQL),
    "order_status": (q.order_status_stream, ref.ORDER_STATUS_SQL),
}


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else v + 0.0
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9) + 0.0
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


@pytest.fixture(scope="module")
def duck(small):
    con = duckdb.connect()
    for t in ["asset_feed", "bar_feed", "trades", "accounts", "positions", "broker_orders",
              "corporate_actions"]:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{small}/{t}.parquet'")
    return con


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def _coarse(row):
    """Sort key that ignores float noise: floats rounded to 6 decimals."""
    return repr(tuple(round(x, 6) if isinstance(x, float) else x for x in row))


def assert_same_rows(got_rows, exp_rows):
    got = sorted((tuple(_norm(x) for x in r) for r in got_rows), key=_coarse)
    exp = sorted((tuple(_norm(x) for x in r) for r in exp_rows), key=_coarse)
    assert len(got) == len(exp)
    for g, e in zip(got, exp):
        assert _close(g, e), (g, e)


@pytest.mark.parametrize("case", ["candidates", "portfolio", "buy_orders", "adjusted_portfolio"])
def test_model_queries_match_reference_sql_where_there_is_a_portfolio(spark, small, duck, case):
    """The small tables give no portfolio for the default interval end, but one a month earlier."""
    query, sql = CASES[case]
    sql = (sql.replace("2024-12-31", "2024-11-30").replace("2023-11-30", "2023-10-30").replace("2023-11", "2023-10"))
    rows = query(spark, small, interval_end="2024-12-01").collect()
    assert rows
    assert_same_rows(rows, duck.sql(sql).fetchall())


@pytest.mark.parametrize("case", sorted(CASES))
def test_query_matches_reference_sql(spark, small, duck, case):
    query, sql = CASES[case]
    df = query(spark, small)
    res = duck.sql(sql)
    assert df.columns == res.columns
    assert_same_rows(df.collect(), res.fetchall())


def test_adjusted_bars_match_reference_sql_within_rounding(spark, small, duck):
    """Factor products may multiply in another order, so prices agree to 1e-9 relative."""
    got = {(r.symbol, r.date): r for r in q.adjusted_bars(spark, small).collect()}
    res = duck.sql(ref.ADJUSTED_BARS_SQL)
    cols = res.columns
    rows = res.fetchall()
    assert len(rows) == len(got)
    for row in rows:
        exp = dict(zip(cols, row))
        g = got[(exp["symbol"], exp["date"])]
        for c in ["open", "high", "low", "close", "volume", "trade_count", "vwap"]:
            if exp[c] is None or g[c] is None:
                assert exp[c] is None and g[c] is None
            else:
                assert math.isclose(exp[c], g[c], rel_tol=1e-9), (exp["symbol"], exp["date"], c)


def test_rebalance_refuses_an_empty_portfolio_unless_allowed(spark, small, duck):
    assert q.fip_portfolio(spark, small).count() == 0
    with pytest.raises(RuntimeError):
        q.monthly_rebalance(spark, small, allow_empty=False)
    plan = q.monthly_rebalance(spark, small)
    res = duck.sql(ref.MONTHLY_REBALANCE_SQL)
    assert plan.columns == res.columns
    assert_same_rows(plan.collect(), res.fetchall())
    assert {r.phase for r in plan.collect()} == {"cancel", "liquidate"}


def test_sql_over_stored_tables(spark, small):
    stored_rows = q.catchup_stream(spark, small).count()
    out = q.sql_query(spark, small, "SELECT count(*) AS n, count(DISTINCT date_format(date, 'yyyy-MM')) AS months FROM bars")
    row = out.collect()[0]
    assert row.n == stored_rows and row.months > 30
    assets = q.sql_query(spark, small, "SELECT count(*) AS n FROM assets").collect()[0].n
    assert assets == q.refresh_assets(spark, small).count()
