"""Streams fed in steps, restarted between steps and fed repeated files, match the batch results."""

import os

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from marketfold.operators import ingest, rebalance, trades
from marketfold.plans import queries as q
from marketfold.streaming.catchup import run_asset_stream, run_catchup_stream
from marketfold.streaming.orders import run_order_status_stream
from marketfold.streaming.trades import run_ohlcv_stream


SCHEMAS = {}


def _read(landing: str, name: str) -> pd.DataFrame:
    path = f"{landing}/{name}.parquet"
    SCHEMAS[name] = pq.read_schema(path).remove_metadata()
    return pd.read_parquet(path)


def _land(frame: pd.DataFrame, folder: str, name: str, part: str) -> None:
    """Land one file of a table, stored as a folder of Parquet files."""
    table_dir = os.path.join(folder, f"{name}.parquet")
    os.makedirs(table_dir, exist_ok=True)
    table = pa.Table.from_pandas(frame, schema=SCHEMAS[name], preserve_index=False)
    pq.write_table(table, os.path.join(table_dir, f"part-{part}.parquet"))


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _rounded(df):
    """Rows with floats to twelve digits: sums depend on the order of addition in the last ones."""
    return [tuple(float(f"{v:.12g}") if isinstance(v, float) else v for v in r) for r in _rows(df)]


def test_a_run_in_two_files_and_a_late_run_lose_nothing(spark, small, tmp_path):
    af, bf = _read(small, "asset_feed"), _read(small, "bar_feed")
    late = (bf.job == "manual") & (bf.fetched_at == bf[bf.job == "manual"].fetched_at.min())
    landing, store, ckpt = (str(tmp_path / x) for x in ("landing", "store", "ckpt"))
    _land(af, landing, "asset_feed", "0")
    _land(bf[~late].iloc[::2], landing, "bar_feed", "0")
    run_catchup_stream(spark, landing, store, ckpt)
    _land(bf[~late].iloc[1::2], landing, "bar_feed", "1")
    _land(bf[late], landing, "bar_feed", "2")
    streamed = run_catchup_stream(spark, landing, store, ckpt, max_files_per_trigger=1)
    keys = ["symbol", "date", "insert_id", "update_id"]
    batch = ingest.ingest_frames(*q._feeds(spark, small)).bars
    assert _rows(streamed.bars().select(*keys)) == _rows(batch.select(*keys))
    number = streamed.version()
    again = run_catchup_stream(spark, landing, store, ckpt)
    assert again.version() == number  # nothing new landed, nothing was folded


def test_a_day_without_a_landed_run_sees_no_later_run(spark, small):
    last = q.daily_ingest(spark, small, day="2024-06-01").agg({"date": "max"}).first()[0]
    assert last is None or str(last) <= "2024-06-01"


def test_catchup_stream_restarts_and_replays(spark, small, tmp_path):
    af = _read(small, "asset_feed")
    bf = _read(small, "bar_feed")
    cut = af["fetched_at"].sort_values().iloc[len(af) // 2]
    landing, store, ckpt = str(tmp_path / "landing"), str(tmp_path / "store"), str(tmp_path / "ckpt")
    _land(af[af.fetched_at <= cut], landing, "asset_feed", "0")
    _land(bf[bf.fetched_at <= cut], landing, "bar_feed", "0")
    run_catchup_stream(spark, landing, store, ckpt, max_files_per_trigger=1)
    # Restart: the rest lands, plus a repeated copy of an early run's files.
    _land(af[af.fetched_at > cut], landing, "asset_feed", "1")
    _land(bf[bf.fetched_at > cut], landing, "bar_feed", "1")
    first = bf.fetched_at.min()
    _land(af[af.fetched_at == first], landing, "asset_feed", "2")
    _land(bf[bf.fetched_at == first], landing, "bar_feed", "2")
    streamed = run_catchup_stream(spark, landing, store, ckpt, max_files_per_trigger=1)
    batch = ingest.ingest_frames(*q._feeds(spark, small)).bars
    cols = ["symbol", "date", "open", "high", "low", "close", "volume", "trade_count", "vwap",
            "insert_id", "update_id"]
    assert _rows(streamed.bars().select(*cols)) == _rows(batch.select(*cols))


def test_asset_stream_matches_batch(spark, small, tmp_path):
    af = _read(small, "asset_feed")
    landing = str(tmp_path / "landing")
    for i, (_, part) in enumerate(af.groupby(af.fetched_at.dt.month)):
        _land(part, landing, "asset_feed", str(i))
    store = run_asset_stream(spark, landing, str(tmp_path / "s"), str(tmp_path / "c"),
                             max_files_per_trigger=2)
    batch = ingest.ingest_frames(*q._feeds(spark, small)).assets
    cols = store.assets().columns
    assert _rows(store.assets()) == _rows(batch.select(*cols))


def test_ohlcv_stream_late_and_repeated_prints(spark, small, tmp_path):
    tr = _read(small, "trades").sort_values("received_at")
    landing, root, ckpt = str(tmp_path / "landing"), str(tmp_path / "state"), str(tmp_path / "ckpt")
    thirds = [tr.iloc[i::3] for i in range(3)]   # each file spans all days: late prints everywhere
    _land(thirds[0], landing, "trades", "0")
    run_ohlcv_stream(spark, landing, root, ckpt)
    _land(thirds[1], landing, "trades", "1")
    _land(thirds[0].head(50), landing, "trades", "2")  # repeated prints
    _land(thirds[2], landing, "trades", "3")
    store = run_ohlcv_stream(spark, landing, root, ckpt, max_files_per_trigger=1)
    batch = trades.daily_ohlcv(spark.read.parquet(f"{small}/trades.parquet"))

    # The stream's merged partials equal the batch but for the order of addition.
    assert _rounded(store.bars()) == _rounded(batch.select(*store.bars().columns))


def test_ohlcv_stream_goes_on_after_days_were_merged(spark, small, tmp_path):
    tr = _read(small, "trades")
    landing, root, ckpt = str(tmp_path / "landing"), str(tmp_path / "state"), str(tmp_path / "ckpt")
    parts = [tr.iloc[i::4] for i in range(4)]
    for i in (0, 1):
        _land(parts[i], landing, "trades", str(i))
    store = run_ohlcv_stream(spark, landing, root, ckpt, max_files_per_trigger=1)
    before = _rounded(store.bars())
    days = store.merge_days(many=2)
    assert len(days) > 50 and _rounded(store.bars()) == before
    assert store.merge_days(many=2) == []
    assert not set(store.merge_days(many=1)) & set(days)   # days of one batch, without new batches since
    assert _rounded(store.bars()) == before
    # Late prints, and repeated ones that only the merged ids know.
    for i, rows in enumerate((parts[2], parts[0].head(80), parts[3]), 2):
        _land(rows, landing, "trades", str(i))
    store = run_ohlcv_stream(spark, landing, root, ckpt, max_files_per_trigger=1)
    assert store.merge_days(many=2)
    batch = trades.daily_ohlcv(spark.read.parquet(f"{small}/trades.parquet"))
    assert _rounded(store.bars()) == _rounded(batch.select(*store.bars().columns))


def test_order_stream_out_of_order_updates(spark, small, tmp_path):
    bo = _read(small, "broker_orders").sort_values("updated_at", ascending=False)
    landing = str(tmp_path / "landing")
    half = len(bo) // 2
    _land(bo.iloc[:half], landing, "broker_orders", "0")   # newest updates first
    _land(bo.iloc[half:], landing, "broker_orders", "1")
    _land(bo.iloc[:20], landing, "broker_orders", "2")     # repeated rows
    store = run_order_status_stream(spark, landing, str(tmp_path / "s"), str(tmp_path / "c"),
                                    max_files_per_trigger=1)
    batch = rebalance.current_orders(spark.read.parquet(f"{small}/broker_orders.parquet"))
    cols = store.current().columns
    assert _rounded(store.current()) == _rounded(batch.select(*cols))
