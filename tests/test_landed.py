"""The stored tables follow the landing folder: new days, replaced and withdrawn files, late asset batches.

Files are cut from the small tables; changed prices are made up for these tests.
"""

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from marketfold.functions import run_seq
from marketfold.operators import batches, features, fold, ingest
from marketfold.plans import queries as q
from marketfold.plans.landed import LandingLog, landed_files
from marketfold.sources import read_landed
from marketfold.streaming.catchup import run_catchup_stream
from tests.test_streams import _land, _read, _rows

DAY = "scheduled__2024-12-30T00:00:00+00:00"
LATE = "scheduled__2024-10-15T00:00:00+00:00"


@pytest.fixture(scope="module")
def landing(small, tmp_path_factory):
    """A folder with the scheduled runs: one day and one earlier asset batch are still to come."""
    folder = str(tmp_path_factory.mktemp("landing"))
    af, bf = _read(small, "asset_feed"), _read(small, "bar_feed")
    day, late = af.run_id == DAY, (af.run_id == LATE) & (af.job == "bars_daily")
    _land(af[~day & ~late], folder, "asset_feed", "0")
    _land(bf[bf.run_id != DAY], folder, "bar_feed", "0")
    # In the late batch half of the assets can no longer be traded.
    changed = af[late].assign(tradable=[i % 2 == 0 for i in range(late.sum())]).drop_duplicates("id")
    return folder, af[day], bf[bf.run_id == DAY], changed


def test_tables_equal_a_fresh_load_after_every_change(spark, landing, tmp_path):
    folder, day_assets, day_bars, late_assets = landing
    store, ckpt = str(tmp_path / "store"), str(tmp_path / "ckpt")

    def caught_up():
        """Catch up, compare with a load of the folder as it is, and return which months were rewritten."""
        before = run.version()["bars"] if run else {}
        now = run_catchup_stream(spark, folder, store, ckpt)
        fresh = ingest.ingest_frames(*q._feeds(spark, folder))
        assert _rows(now.stored_bars().drop("month")) == _rows(fresh.bars.select(now.stored_bars().drop("month").columns))
        assert _rows(now.stored_assets()) == _rows(fresh.assets.select(now.stored_assets().columns))
        months = features.joined_months(now.monthly())
        whole = features.monthly_rollup(features.daily_returns(now.bars()))
        assert _rows(months) == _rows(whole)
        after = now.version()["bars"]
        return now, {m for m in before.keys() | after.keys() if before.get(m) != after.get(m)}

    run = None
    run, first = caught_up()
    assert len(first) > 30
    # One more day touches its month only.
    _land(day_assets, folder, "asset_feed", "1")
    _land(day_bars, folder, "bar_feed", "1")
    run, months = caught_up()
    assert months == {"month=2024-12"}
    table = _rows(run.bars())
    # The day's file is written again under its name, with other prices.
    path = f"{folder}/bar_feed.parquet/part-1.parquet"
    again = day_bars.assign(bars=[[b | {"c": 77.0} for b in bars] for bars in day_bars.bars])
    _land(again, folder, "bar_feed", "1")
    run, months = caught_up()
    assert months == {"month=2024-12"} and run.bars().where("close = 77").count() > 0
    # An asset batch that lands months late changes the universe of the runs until the next batch.
    _land(late_assets, folder, "asset_feed", "2")
    run, months = caught_up()
    assert months and months <= {"month=2024-09", "month=2024-10"}
    # With the file taken away and the first prices back, everything is as it was.
    os.rename(f"{folder}/asset_feed.parquet/part-2.parquet", str(tmp_path / "withdrawn"))
    _land(day_bars, folder, "bar_feed", "1")
    assert os.path.exists(path)
    run, _ = caught_up()
    assert _rows(run.bars()) == table


def test_a_load_onto_an_older_version_fails(spark, small, tmp_path):
    store = run_catchup_stream(spark, small, str(tmp_path / "store"), str(tmp_path / "ckpt"))
    old = store.version()
    store._publish(old)
    with pytest.raises(RuntimeError, match="another job"):
        store._publish(old)


def test_backtest_from_shared_months_equals_one_model_run_each(spark, data_dir):
    medium = os.path.join(data_dir, "sf0.01")
    shared = q.fip_backtest(spark, medium, "2024-10-01", "2024-12-01").toPandas()
    for end, rows in shared.groupby("interval_end"):
        single = q.fip_portfolio(spark, medium, interval_end=end).toPandas()
        pd.testing.assert_frame_equal(rows.drop(columns="interval_end").sort_values("rank").reset_index(drop=True),
                                      single.sort_values("rank").reset_index(drop=True))
    assert len(shared) > 0


def _shuffles(df):
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_rows_of_a_landed_file_stay_in_their_tasks(spark, small, tmp_path):
    path = next(iter(landed_files(spark, small, ["bar_feed"]))).split(" ", 1)[1]
    rows = LandingLog(spark, str(tmp_path)).landed("bar_feed", {path: "one"})
    assert _shuffles(rows) == 0
    assert {r.file for r in rows.select("file").distinct().collect()} == {"one"}
    assert rows.count() == read_landed(spark, small, "bar_feed").count()


def test_bars_are_shuffled_once_from_the_batch_to_the_table(spark):
    """Made-up bars of one symbol that is in the universe from the second to the third of four runs."""
    bars = spark.range(4).selectExpr(
        "'daily' job", "string(id) run_id", "timestamp_seconds(id) fetched_at", "'A' symbol", "date_add(date'2024-01-01', int(id)) date",
        *[f"double(id) {m}" for m in batches.MEASURE_COLS]).withColumn("seq", run_seq())
    status = bars.select("job", "run_id").withColumn("status", F.lit("applied"))
    events = bars.where("run_id in ('1', '3')").selectExpr("symbol", "seq", "if(run_id = '1', 1, -1) delta")
    kept = fold.in_universe(batches.accepted(bars, status), events)
    assert [r.run_id for r in kept.orderBy("run_id").collect()] == ["1", "2"]
    # Large tables are not broadcast. One shuffle for the bars, one for the events by symbol and run, one for these by symbol.
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert _shuffles(fold.fold_bars(kept)) <= 3
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_runs_that_landed_before_are_not_checked_again(spark, small, tmp_path, monkeypatch):
    folder, check, seen = str(tmp_path / "landing"), batches.key_versions, []

    def noted(rows):
        seen.append({r.run_id for r in rows.select("run_id").distinct().collect()})
        return check(rows)
    monkeypatch.setattr(batches, "key_versions", noted)
    _land(_read(small, "asset_feed"), folder, "asset_feed", "0")
    bars = _read(small, "bar_feed")
    for part, rows in enumerate((bars[bars.run_id.between("scheduled__2024-12-2", DAY, "left")], bars[bars.run_id == DAY])):
        _land(rows, folder, "bar_feed", str(part))
        run_catchup_stream(spark, folder, str(tmp_path / "store"), str(tmp_path / "ckpt"))
    assert len(seen[0]) > 1 and seen[1] == {DAY}


def test_batch_check_without_moving_bars_agrees_with_the_one_on_distinct_bars(spark):
    # Bars made up for this test: (run, symbol, bar text, open, high).
    rows = [("same twice", "A", "2024-07-01", 1.0, None), ("same twice", "A", "2024-07-01", 1.0, None),
            ("null moved", "A", "2024-07-01", 1.0, None), ("null moved", "A", "2024-07-01", None, 1.0),
            ("other text", "A", "2024-07-01", 1.0, 1.0), ("other text", "A", "2024-07-01T04:00:00Z", 1.0, 1.0),
            ("no text", "A", None, 1.0, 1.0), ("no text", "A", "", 1.0, 1.0),
            ("no symbol", None, "2024-07-01", 1.0, 1.0), ("two symbols", "A", "2024-07-01", 1.0, 1.0),
            ("two symbols", "B", "2024-07-01", 2.0, 1.0)]
    flat = spark.createDataFrame(rows, "run_id string, symbol string, t string, open double, high double").select(
        F.lit("made up").alias("job"), "run_id", F.timestamp_seconds(F.lit(0)).alias("fetched_at"), "symbol", "t",
        F.to_date(F.when(F.length("t") > 0, F.substring("t", 1, 10))).alias("date"), "open", "high",
        *[F.lit(None).cast("double").alias(m) for m in ("low", "close", "volume", "trade_count", "vwap")])

    def verdicts(checked):
        return {(r.run_id, r.status, r.reason) for r in batches.bar_batch_status(flat, checked).collect()}
    got = verdicts(batches.key_versions(flat))
    assert got == verdicts(batches.distinct_batch_bars(flat))
    assert {run for run, status, _ in got if status == "applied"} == {"same twice", "two symbols"}
