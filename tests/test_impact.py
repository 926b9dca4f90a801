"""Corrections traced to past portfolios, and the backtest over a grid of settings."""

import os

import pytest

from marketfold.functions import run_seq
from marketfold.operators import features, portfolio, sweep
from marketfold.plans import queries as q


@pytest.fixture(scope="module")
def medium(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.mark.parametrize("job", ["manual", "bars_history"])
def test_impact_equals_model_runs_before_and_after_each_batch(spark, medium, job):
    rows = sorted(q.correction_impact(spark, medium, job).collect(), key=lambda r: (r.run_id, r.interval_end))
    assert len({(r.run_id, r.interval_end) for r in rows}) == len(rows) > 0
    chosen = [rows[0], rows[-1]]
    if job == "bars_history":
        chosen = [next(r for r in rows if r.added), next(r for r in reversed(rows) if r.removed)]
    for r in chosen:
        seq = q._run_seq_lookup(spark, medium, job, r.run_id)
        sides, bars = [], []
        for before in (run_seq() < seq, run_seq() <= seq):
            stored = q._as_of(spark, medium, "one-side", before).stored_bars()
            prices = features.lookback_prices(stored, r.interval_end)
            sides.append({x.symbol for x in portfolio.fip_model(prices).collect()})
            bars.append({(x.symbol, x.date): x.close for x in prices.collect()})
        assert r.added == sorted(sides[1] - sides[0]) and r.removed == sorted(sides[0] - sides[1])
        missing = object()
        assert r.bars == sum(bars[0].get(k, missing) != close for k, close in bars[1].items())


def test_a_job_without_runs_has_no_impact(spark, small):
    assert q.correction_impact(spark, small, job="none").count() == 0


def test_the_models_own_settings_give_the_backtest(spark, medium):
    store = q.stored(spark, medium)
    first, last = q.parse_date("2023-10-01"), q.parse_date("2024-12-01")
    months = features.joined_months(features.monthly_slices(store.monthly(), store.stored_bars(), first, last), ["interval_end"])
    held = sweep.portfolios(months).where("window = 11 and skip = 2 and idbin = 4 and size = 25")
    want = q.fip_backtest(spark, medium, "2023-10-01", "2024-12-01")
    key = ["interval_end", "symbol", "weight"]
    assert want.count() == held.count() > 0
    assert held.select(*key).exceptAll(want.select(*key)).count() == 0


def test_sweep_compounds_the_backtest_returns(spark, medium):
    got = q.strategy_sweep(spark, medium).toPandas()
    assert len(got) == 16 and got.months.max() > 12
    own = got[(got.window == 11) & (got["skip"] == 2) & (got.idbin == 4) & (got["size"] == 25)].iloc[0]
    value = high = 1.0
    fall, held = 0.0, []
    for r in q.backtest_returns(spark, medium, last="2024-12-01").orderBy("interval_end").collect():
        value *= 1 + r.ret
        high = max(high, value)
        fall = min(fall, value / high - 1)
        held += [r.ret] if r.positions else []
    assert own.months == len(held)
    assert [own.mean_ret, own.growth, own.drawdown] == pytest.approx([sum(held) / len(held), value - 1, fall], abs=2e-9)


def test_sweep_without_portfolios_lists_every_setting(spark, medium):
    out = q.strategy_sweep(spark, medium, "2022-02-01", "2022-03-01", {"window": (11,), "skip": (2,), "idbin": (0, 4), "size": (5,)})
    assert sorted((r.idbin, r.months, r.mean_ret, r.growth, r.drawdown) for r in out.collect()) == [
        (0, 0, None, 0.0, 0.0), (4, 0, None, 0.0, 0.0)]
