"""Upsert fold: hand cases, rejections, universe, and the set-based fold against a run-by-run one.

Rows built inside these tests are made up for them.
"""

import datetime as dt
import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from marketfold.operators import batches, ingest
from marketfold.plans import queries as q
from marketfold.plans.store import BarStore
from marketfold.schemas import ASSET_FEED, BAR_FEED
from marketfold.session import new_work_dir
from tests.sequential_fold import fold as sequential_fold

T0 = dt.datetime(2024, 7, 1, 1, 0, tzinfo=dt.timezone.utc)


def _bars_feed(spark, rows):
    """rows: (job, run_id, minutes after T0, symbol, [(t, close)])"""
    data = [(j, r, T0 + dt.timedelta(minutes=m), s,
             [(t, c, c, c, c, 100.0, 1.0, c) for t, c in bl]) for j, r, m, s, bl in rows]
    return spark.createDataFrame(data, BAR_FEED)


def _asset_feed(spark, rows):
    """rows: (job, run_id, minutes after T0, id, symbol, status, shortable)"""
    data = [(j, r, T0 + dt.timedelta(minutes=m), i, "us_equity", "NYSE", s, f"{s} Inc", st,
             True, True, sh, True, True, None, None, 0.01, 25.0, ["a"]) for j, r, m, i, s, st, sh in rows]
    return spark.createDataFrame(data, ASSET_FEED)


def _table(df):
    return {(r.symbol, str(r.date)): (r.close, r.insert_id, r.update_id) for r in df.collect()}


def test_upsert_hand_case_and_replay(spark):
    r1 = [("j", "r1", 1, "A", [("2024-07-01T04:00:00Z", 10.0)]),
          ("j", "r1", 1, "B", [("2024-07-01T04:00:00Z", 20.0)])]
    r2 = [("j", "r2", 2, "B", [("2024-07-01T04:00:00Z", None)]),
          ("j", "r2", 2, "C", [("2024-07-01T04:00:00Z", 30.0)])]
    store = BarStore(spark, new_work_dir(spark, "test-upsert"))
    store.apply(None, _bars_feed(spark, r1), universe=False)
    store.apply(None, _bars_feed(spark, r2), universe=False)
    expected = {("A", "2024-07-01"): (10.0, "r1", "r1"), ("B", "2024-07-01"): (None, "r1", "r2"),
                ("C", "2024-07-01"): (30.0, "r2", "r2")}
    assert _table(store.bars()) == expected
    store.apply(None, _bars_feed(spark, r2), universe=False, skip_applied=False)
    store.apply(None, _bars_feed(spark, r1 + r2), universe=False, skip_applied=False)
    assert _table(store.bars()) == expected
    # Only the touched month folder exists.
    assert store.stored_bars().select("month").distinct().collect()[0][0] == "2024-07"


def test_bad_batches_rejected_whole(spark):
    good = [("j", "r1", 1, "A", [("2024-07-01T04:00:00Z", 10.0)])]
    dup = [("j", "r2", 2, "A", [("2024-07-01T04:00:00Z", 11.0), ("2024-07-01 00:00:00-04:00", 11.0)]),
           ("j", "r2", 2, "B", [("2024-07-02T04:00:00Z", 5.0)])]
    null_symbol = [("j", "r3", 3, None, [("2024-07-03T04:00:00Z", 1.0)]),
                   ("j", "r3", 3, "B", [("2024-07-03T04:00:00Z", 5.0)])]
    store = BarStore(spark, new_work_dir(spark, "test-reject"))
    store.apply(None, _bars_feed(spark, good + dup + null_symbol), universe=False)
    assert _table(store.bars()) == {("A", "2024-07-01"): (10.0, "r1", "r1")}
    rejected = {(r.run_id, r.reason) for r in store.rejected().collect()}
    assert rejected == {("r2", "duplicate_key"), ("r3", "null_symbol")}
    quarantined = {(r.run_id, r.symbol) for r in store.quarantined("bars").collect()}
    assert quarantined == {("r2", "A"), ("r2", "B"), ("r3", None), ("r3", "B")}
    checks = batches.key_check(batches.distinct_batch_bars(batches.flatten_bars(
        _bars_feed(spark, good + dup + null_symbol)))).collect()
    assert {(r.run_id, r.symbol, r.versions) for r in checks} == {("r2", "A", 2), ("r3", None, 1)}


def test_universe_hand_case(spark):
    assets = _asset_feed(spark, [
        ("j", "r1", 1, "id1", "A", "active", True), ("j", "r1", 1, "id2", "A", "active", True),
        ("j", "r1", 1, "id3", "B", "active", None), ("j", "r1", 1, "id4", "C", "inactive", True),
        # r3 makes A ineligible through both ids; r2's bars still see A.
        ("j", "r3", 3, "id1", "A", "inactive", True), ("j", "r3", 3, "id2", "A", "active", False)])
    bars = _bars_feed(spark, [(j, r, m, s, [("2024-07-0%dT04:00:00Z" % m, 1.0)])
                              for j, r, m in [("j", "r2", 2), ("j", "r4", 4)] for s in "ABC"])
    f = ingest.ingest_frames(assets, bars)
    kept = {(r.run_id, r.symbol) for r in f.kept.collect()}
    assert kept == {("r2", "A")}
    from marketfold.operators.assets import current_symbols
    assert current_symbols(f.assets).count() == 0


def _assert_same(spark_rows, ref, key):
    got = {key(r): r for r in spark_rows}
    assert set(got) == set(ref)
    for k, v in ref.items():
        for c, x in v.items():
            y = got[k][c]
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=0, abs_tol=1e-12), (k, c)
            else:
                assert x == y, (k, c, x, y)


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_set_based_fold_equals_sequential_fold(spark, request, folder):
    landing = request.getfixturevalue(folder)
    af = pd.read_parquet(f"{landing}/asset_feed.parquet")
    bf = pd.read_parquet(f"{landing}/bar_feed.parquet")
    assets, bars = sequential_fold(af, bf)
    f = ingest.ingest_frames(*q._feeds(spark, landing))
    def bar_key(r):
        return r["symbol"], str(r["date"])
    _assert_same(f.bars.collect(), bars, bar_key)
    _assert_same(f.assets.collect(), assets, lambda r: r["id"])
    _, raw = sequential_fold(af, bf, universe=False)
    _assert_same(ingest.ingest_frames(*q._feeds(spark, landing), universe=False).bars.collect(),
                 raw, bar_key)


def test_daily_ingest_equals_sequential_prefix(spark, small):
    af = pd.read_parquet(f"{small}/asset_feed.parquet")
    bf = pd.read_parquet(f"{small}/bar_feed.parquet")
    run = ("bars_daily", "scheduled__2024-12-30T00:00:00+00:00")
    _, bars = sequential_fold(af, bf, upto=run)
    _assert_same(q.daily_ingest(spark, small).collect(), bars,
                 lambda r: (r["symbol"], str(r["date"])))


def test_lineage_counts_are_consistent(spark, small):
    summary = q.run_lineage_summary(spark, small)
    final = q.catchup_stream(spark, small)
    totals = summary.agg(F.sum("inserted"), F.sum("updated")).first()
    assert totals[0] == final.count()
    restated = q.restatement_audit(spark, small).count()
    assert summary.agg(F.sum("restated")).first()[0] == restated
    rejected = summary.where("status = 'rejected'").select("job", "run_id")
    keyed = q.key_check(spark, small).select("job", "run_id").distinct()
    assert sorted(rejected.collect()) == sorted(keyed.collect())


@pytest.mark.parametrize("step, same_load", [("_write_bars", True), ("_publish", False)])
def test_a_load_that_fails_leaves_the_tables_as_they_were(spark, small, monkeypatch, step, same_load):
    a, b = q._feeds(spark, small)
    early = F.col("fetched_at") < "2024-09-01"
    store = BarStore(spark, new_work_dir(spark, "test-crash"))
    store.seed(a.where(early), b.where(early))
    before = sorted(store.bars().collect()), sorted(store.assets().collect())

    def failing(*args, **kwargs):
        raise RuntimeError("executor lost while publishing")

    with monkeypatch.context() as m:
        m.setattr(store, step, failing)
        with pytest.raises(RuntimeError):
            store.apply(a, b, load_id="load-1")
    assert (sorted(store.bars().collect()), sorted(store.assets().collect())) == before
    store.apply(a, b, load_id="load-1" if same_load else "load-2")
    clean = BarStore(spark, new_work_dir(spark, "test-clean"))
    clean.seed(a, b)
    assert sorted(store.bars().collect()) == sorted(clean.bars().collect())
    assert sorted(store.assets().collect()) == sorted(clean.assets().collect())


def test_seed_equals_a_staged_load(spark, small):
    a, b = q._feeds(spark, small)
    staged = BarStore(spark, new_work_dir(spark, "test-staged"))
    staged.apply(a, b)
    seeded = BarStore(spark, new_work_dir(spark, "test-seeded"))
    seeded.seed(a, b)
    assert sorted(seeded.stored_bars().collect()) == sorted(staged.stored_bars().collect())
    assert sorted(seeded.stored_assets().collect()) == sorted(staged.stored_assets().collect())
    assert sorted(r.run_id for r in seeded.rejected().collect()) == \
        sorted(r.run_id for r in staged.rejected().collect())
    with pytest.raises(RuntimeError):
        seeded.seed(a, b)
