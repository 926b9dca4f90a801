"""Query entry points: each takes (spark, landing_dir) plus keyword parameters and returns a DataFrame.

``landing_dir`` holds the landed tables (asset_feed, bar_feed, trades, accounts, positions,
broker_orders, corporate_actions) as Parquet. Jobs that write (loads, streams, CSV files, order
plans) work in a fresh folder below the session's shared folder (``spark.checkpoint.dir``).

Model and research queries read the stored bar table produced by the catch-up stream. It is built
once per landing folder and reused (``stored``), as a scheduled pipeline would leave it for them.
"""

from __future__ import annotations

import hashlib
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketfold.functions import attributes_text as render_attributes
from marketfold.functions import add_months, bar_date, lookback_bounds, month_starts, nan_to_null, parse_date, run_seq
from marketfold.operators import adjust, assets, audit, batches, fold, ingest, portfolio
from marketfold.operators import features as feat
from marketfold.operators import fills, impact, known, raw, rebalance, sweep, trades
from marketfold.operators.binning import bin_edges as _bin_edges
from marketfold.operators.binning import discreteness_bins as _discreteness_bins
from marketfold.operators.binning import momentum_bins as _momentum_bins
from marketfold.plans.landed import RUNS, kept_bars, run_months, started_before
from marketfold.plans.store import BarStore
from marketfold.schemas import ASSET_SNAPSHOT_COLS, ASSET_TABLE, ASSET_TABLE_COLS, BAR_TABLE, MEASURE_COLS
from marketfold.session import configure, new_work_dir, sanitize, shared_dir
from marketfold.sources import read_landed
from marketfold.sources.csvio import read_csv, write_csv
from marketfold.streaming.catchup import landing_log, run_asset_stream, run_catchup_stream
from marketfold.streaming.orders import run_order_status_stream
from marketfold.streaming.trades import run_ohlcv_stream

DEFAULT_END = "2025-01-01"
DEFAULT_DAY = "2024-12-30"
DAILY_JOB, HISTORY_JOB, MANUAL_JOB = "bars_daily", "bars_history", "manual"
BACKTEST_FIRST, BACKTEST_LAST = "2022-02-01", "2025-01-01"
FEATURE_COLS = ["symbol", "month", "date", "close", "imbalance", "ret", "logret", "pret", "id",
                "mom_score", "prclag"]
ELIGIBLE_COLS = ["symbol", "month", "date", "pret", "id", "mom_score", "prclag"]


def _feeds(spark, landing):
    return read_landed(spark, landing, "asset_feed"), read_landed(spark, landing, "bar_feed")


def daily_run_id(day) -> str:
    return f"scheduled__{parse_date(day).isoformat()}T00:00:00+00:00"


# ------------------------------------------------------------------------------- stored tables

def stored(spark: SparkSession, landing: str) -> BarStore:
    """The tables kept for the folder ``landing``, brought up to date with what has landed since.

    They lie below ``spark.marketfold.store.dir`` if the session sets it, so that other sessions go on
    with them, and else below the session's shared folder.
    """
    configure(spark)
    root = _kept_below(spark, landing)
    return run_catchup_stream(spark, landing, root, f"{root}/checkpoint")


def _kept_below(spark: SparkSession, landing: str) -> str:
    top = spark.conf.get("spark.marketfold.store.dir", None) or shared_dir(spark)
    return f"{top.rstrip('/')}/marketfold-store-{hashlib.sha1(landing.rstrip('/').encode()).hexdigest()[:16]}"


def stored_bars(spark: SparkSession, landing: str) -> DataFrame:
    """The stored bar table with its month partition column."""
    return stored(spark, landing).stored_bars()


def stored_assets(spark: SparkSession, landing: str) -> DataFrame:
    return stored(spark, landing).stored_assets()


# -------------------------------------------------------------------------------------- ingest

def refresh_assets(spark, landing):
    """Apply every landed asset snapshot in fetch order as a staged, keyed upsert."""
    configure(spark)
    store = BarStore(spark, new_work_dir(spark, "refresh-assets"))
    store.apply(read_landed(spark, landing, "asset_feed"), None)
    return store.assets()


def _run_seq_lookup(spark, landing, job, run_id):
    """The (fetched_at, job, run_id) of a landed run, or None when it was never landed."""
    row = _landed_runs(spark, landing).where((F.col("job") == job) & (F.col("run_id") == run_id)) \
        .agg(F.min("fetched_at").alias("f")).first()
    if row is None or row["f"] is None:
        return None
    return F.struct(F.lit(row["f"]).alias("fetched_at"), F.lit(job).alias("job"),
                    F.lit(run_id).alias("run_id"))


def _landed_runs(spark, landing):
    """One row per landed run and file, from the log of the kept tables."""
    gone = stored(spark, landing).version().get("gone", [])
    return landing_log(spark, _kept_below(spark, landing)).read("runs", RUNS).where(~F.col("file").isin(gone))


def _as_of(spark, landing, purpose, before):
    """A store of its own that holds the kept tables as the runs satisfying ``before`` left them."""
    return started_before(stored(spark, landing), landing_log(spark, _kept_below(spark, landing)),
                          new_work_dir(spark, purpose), before)


def _before(run_id):
    """Condition for runs fetched before a run that never landed would have been.

    A scheduled run covers the day in its id and is fetched after that day has ended.
    """
    day = F.to_date(F.regexp_extract(F.lit(run_id), r"__(\d{4}-\d{2}-\d{2})T", 1))
    end = F.unix_date(F.date_add(day, 1)) * 86_400_000_000
    return F.unix_micros("fetched_at") < end


def _run_staged(spark, landing, job, run_id, purpose):
    """A store holding every run ordered before (job, run_id); then that run applied on its own."""
    configure(spark)
    seq = _run_seq_lookup(spark, landing, job, run_id)
    if seq is None:
        return _as_of(spark, landing, purpose, _before(run_id))
    store = _as_of(spark, landing, purpose, run_seq() < seq)
    a, b = _feeds(spark, landing)
    this = (F.col("job") == job) & (F.col("run_id") == run_id)
    store.apply(a.where(this), b.where(this), load_id=f"{job}__{run_id}")
    return store


def daily_ingest(spark, landing, day=DEFAULT_DAY):
    """One daily interval: refresh assets, derive the universe, upsert that day's bars."""
    return _run_staged(spark, landing, DAILY_JOB, daily_run_id(day), "daily-ingest").bars()


def history_backfill(spark, landing, first=None, last=None):
    """Backfill from the monthly history runs, all or those from month ``first`` to ``last`` (YYYY-MM)."""
    configure(spark)
    month = F.regexp_extract("run_id", r"__(\d{4}-\d{2})-", 1)
    chosen = (month >= (first or "")) & (month <= (last or "9999"))
    a, b = (feed.where(chosen) for feed in _feeds(spark, landing))
    store = BarStore(spark, new_work_dir(spark, "history-backfill"))
    store.apply(ingest.only_job(a, HISTORY_JOB), ingest.only_job(b, HISTORY_JOB))
    return store.bars()


def history_reload(spark, landing, first="2023-01", last="2023-12"):
    """Load the monthly history runs from ``first`` to ``last`` again, for today's universe.

    The result is a table of its own; the kept tables stay as the landed runs made them.
    """
    source = stored(spark, landing)
    runs = [daily_run_id(d) for d in month_starts(f"{first}-01", f"{last}-01")]
    feed = read_landed(spark, landing, "bar_feed").where(
        (F.col("job") == HISTORY_JOB) & F.col("run_id").isin(runs))
    store = BarStore(spark, new_work_dir(spark, "history-reload"))
    store.reload(source, feed, assets.current_symbols(source.stored_assets()))
    return store.bars()


def reload_plan(spark, landing, tolerance=0.01):
    """Symbol-months to load again: bars are missing, or miss splits and dividends known by now."""
    store = stored(spark, landing)
    return raw.reload_plan(read_landed(spark, landing, "raw_bars"), read_landed(spark, landing, "corporate_actions"),
                           store.bars(), assets.current_symbols(store.stored_assets()), tolerance)


def catchup_stream(spark, landing):
    """Load every run that landed since the last call into the kept tables, and return the bars."""
    return stored(spark, landing).bars()


def replay_and_corrections(spark, landing):
    """Catch up, then fold every batch a second time: the stored table does not change."""
    configure(spark)
    work = new_work_dir(spark, "replay")
    store = run_catchup_stream(spark, landing, f"{work}/store", f"{work}/checkpoint")
    a, b = _feeds(spark, landing)
    store.apply(a, b, skip_applied=False, load_id="replay")
    return store.bars()


def bars_as_of_run(spark, landing, job=MANUAL_JOB, run_id=None):
    """The stored bar table right after run (job, run_id); empty when the run does not exist."""
    if run_id is None:
        first = _landed_runs(spark, landing).where((F.col("job") == job) & (F.col("kind") == "bars")).orderBy(
            "fetched_at", "run_id").select("run_id").first()
        run_id = first["run_id"] if first else None
    seq = _run_seq_lookup(spark, landing, job, run_id) if run_id is not None else None
    if seq is None:
        return spark.createDataFrame([], BAR_TABLE)
    return _as_of(spark, landing, "as-of-run", run_seq() <= seq).bars()


def rejected_batches(spark, landing):
    """Every landed asset or bar batch the loads rejected, with the reason, from the run ledger."""
    return stored(spark, landing).rejected()


def _frames(spark, landing, universe=True):
    a, b = _feeds(spark, landing)
    return ingest.ingest_frames(a, b, universe=universe)


def run_lineage_summary(spark, landing):
    """Per landed bar run: applied or rejected, distinct bars, kept, inserted, updated, restated."""
    f = _frames(spark, landing)
    return audit.run_lineage_summary(f.bar_status, fold.bar_history(f.kept))


def restatement_audit(spark, landing):
    """Stored bars a later run replaced with different values."""
    return audit.restatement_audit(fold.bar_history(_frames(spark, landing).kept))


def validate_bars(spark, landing):
    """Landed bars breaking key or value rules, written to a quarantine table and read back."""
    path = f"{new_work_dir(spark, 'validate-bars')}/quarantine"
    batches.validate_bars(read_landed(spark, landing, "bar_feed")).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def asset_change_log(spark, landing):
    """Changes each applied asset snapshot made to stored assets, by column."""
    return assets.asset_change_log(_frames(spark, landing).asset_applied)


def stale_assets(spark, landing):
    """Stored assets absent from the latest applied asset snapshot."""
    f = _frames(spark, landing)
    return assets.stale_assets(f.assets, f.asset_status)


def history_daily_diff(spark, landing):
    """Disagreements between the history job's and the daily job's bars."""
    return audit.history_daily_diff(_frames(spark, landing, universe=False).bar_applied)


def universe_bars(spark, landing):
    """Applied bars limited to the universe at their run."""
    return _frames(spark, landing).kept.select("job", "run_id", "symbol", "date", *MEASURE_COLS)


def key_check(spark, landing):
    """Keys that make a landed bar batch invalid."""
    return batches.key_check(batches.distinct_batch_bars(
        batches.flatten_bars(read_landed(spark, landing, "bar_feed"))))


def upsert_bars(spark, landing):
    """Fold every bar batch, without a universe filter, into a month-partitioned bar table."""
    configure(spark)
    store = BarStore(spark, new_work_dir(spark, "upsert-bars"))
    store.apply(None, read_landed(spark, landing, "bar_feed"), universe=False)
    return store.bars()


def upsert_assets(spark, landing, job=DAILY_JOB, run_id=daily_run_id(DEFAULT_DAY)):
    """Merge one run's asset batch into the asset table built from every earlier run."""
    configure(spark)
    a = read_landed(spark, landing, "asset_feed")
    seq = _run_seq_lookup(spark, landing, job, run_id)
    store = _as_of(spark, landing, "upsert-assets", _before(run_id) if seq is None else run_seq() < seq)
    if seq is None:
        return store.assets()
    store.apply(a.where((F.col("job") == job) & (F.col("run_id") == run_id)), None,
                load_id=f"{job}__{run_id}")
    return store.assets()


def staged_load(spark, landing, job=DAILY_JOB, run_id=daily_run_id(DEFAULT_DAY)):
    """One run's universe bars as staged by its load, stamped with the run id.

    The store first holds every run ordered before (job, run_id). The run is then loaded twice
    under a staging folder named after the sanitized run id: the second staging replaces the
    first, and each load drops its staging after the merge. The staged rows are kept in the
    session's checkpoint folder and returned.
    """
    configure(spark)
    seq = _run_seq_lookup(spark, landing, job, run_id)
    if seq is None:
        return spark.createDataFrame([], BAR_TABLE)
    a, b = _feeds(spark, landing)
    store = _as_of(spark, landing, "staged-load", run_seq() < seq)
    this = (F.col("job") == job) & (F.col("run_id") == run_id)
    staged = {}

    def keep(rows: DataFrame) -> None:
        stamped = rows.select("symbol", "date", *MEASURE_COLS, F.col("run_id").alias("insert_id"),
                              F.col("run_id").alias("update_id"))
        staged["rows"] = stamped.checkpoint(eager=True)

    for replay in (False, True):
        store.apply(a.where(this), b.where(this), load_id=f"{job}__{run_id}",
                    skip_applied=not replay, on_staged=keep)
    return staged.get("rows", spark.createDataFrame([], BAR_TABLE))


# ------------------------------------------------------------------------------ asset queries

def _asset_table(spark, landing):
    """The final asset table (every asset batch applied), as left by the catch-up stream."""
    return stored(spark, landing).stored_assets()


def tradable_assets(spark, landing):
    return assets.tradable_assets(_asset_table(spark, landing))


def current_symbols(spark, landing):
    return assets.current_symbols(_asset_table(spark, landing))


def symbol_id_conflicts(spark, landing):
    return assets.symbol_id_conflicts(_asset_table(spark, landing))


def asset_history(spark, landing):
    """Every past version of each asset with the time it was valid."""
    return assets.asset_history(_frames(spark, landing).asset_applied)


def universe_history(spark, landing):
    f = _frames(spark, landing)
    return assets.universe_history(f.asset_applied, f.asset_status)


def asset_feed_stream(spark, landing):
    """The asset table maintained by a stream over asset snapshots."""
    configure(spark)
    work = new_work_dir(spark, "asset-stream")
    return run_asset_stream(spark, landing, f"{work}/store", f"{work}/checkpoint").assets()


def asset_snapshot(spark, landing, job=None, run_id=None):
    """One landed asset snapshot (default: the latest fetched run), US equities only."""
    a = read_landed(spark, landing, "asset_feed")
    if job is None or run_id is None:
        last = a.orderBy(F.desc("fetched_at"), F.desc("job"), F.desc("run_id")).select(
            "job", "run_id").first()
        job, run_id = last["job"], last["run_id"]
    rows = a.where((F.col("job") == job) & (F.col("run_id") == run_id))
    return batches.asset_snapshot_rows(rows).select(*ASSET_SNAPSHOT_COLS)


def attributes_text(spark, landing):
    a = read_landed(spark, landing, "asset_feed").select("attributes").distinct()
    return a.select("attributes", render_attributes("attributes").alias("text"))


def csv_export(spark, landing, job=None, run_id=None):
    """Write one run's stamped asset batch as headed CSV, then read it back with its schema."""
    snap = asset_snapshot(spark, landing, job, run_id)
    if run_id is None:
        a = read_landed(spark, landing, "asset_feed")
        run_id = a.orderBy(F.desc("fetched_at"), F.desc("job"), F.desc("run_id")).first()["run_id"]
    batch = snap.select(*[render_attributes("attributes").alias("attributes") if c == "attributes" else F.col(c)
                          for c in ASSET_SNAPSHOT_COLS],
                        F.lit(run_id).alias("insert_id"), F.lit(run_id).alias("update_id"))
    path = f"{new_work_dir(spark, 'csv-export')}/assets_csv"
    write_csv(batch.select(*ASSET_TABLE_COLS), path)
    return read_csv(spark, path, ASSET_TABLE)


def csv_load(spark, landing, job=DAILY_JOB, run_id=daily_run_id(DEFAULT_DAY)):
    """Write one bar batch as CSV and bulk-load it into typed staging, failing on any bad row."""
    bars = batches.flatten_bars(read_landed(spark, landing, "bar_feed").where(
        (F.col("job") == job) & (F.col("run_id") == run_id)))
    batch = bars.select("symbol", "date", *MEASURE_COLS, F.lit(run_id).alias("insert_id"),
                        F.lit(run_id).alias("update_id")).distinct()
    work = new_work_dir(spark, "csv-load")
    write_csv(batch, f"{work}/csv")
    read_csv(spark, f"{work}/csv", BAR_TABLE).write.mode("overwrite").parquet(f"{work}/staging")
    return spark.read.schema(BAR_TABLE).parquet(f"{work}/staging")


# --------------------------------------------------------------------------------- bar queries

def flatten_bars(spark, landing):
    f = batches.flatten_bars(read_landed(spark, landing, "bar_feed"))
    return f.select("job", "run_id", "fetched_at", "symbol", "t", "date", *MEASURE_COLS)


def bar_date_query(spark, landing):
    b = read_landed(spark, landing, "bar_feed").select(F.inline("bars")).select("t").distinct()
    return b.select("t", bar_date("t").alias("date"))


def bars_extract(spark, landing, start="2024-12-01", end=DEFAULT_END):
    """Landed bars of all runs in [start, end) for symbols in the final universe."""
    a, b = _feeds(spark, landing)
    distinct = batches.flatten_bars(b).select("job", "run_id", "symbol", "date", *MEASURE_COLS) \
        .where(F.col("date") >= F.lit(parse_date(start))) \
        .where(F.col("date") < F.lit(parse_date(end))).distinct()
    universe = assets.current_symbols(_asset_table(spark, landing))
    return distinct.join(universe, "symbol", "left_semi").select(
        "job", "run_id", "symbol", "date", *MEASURE_COLS)


def bar_gap_report(spark, landing):
    return audit.bar_gap_report(stored(spark, landing).bars())


def sql_query(spark, landing, sql="SELECT symbol, count(*) AS bars, min(date) AS first_date, "
                                  "max(date) AS last_date FROM bars GROUP BY symbol", args=None):
    """Run caller-supplied SQL over the stored tables, registered as views ``bars`` and ``assets``.

    ``args`` holds values for named (``:name``) or positional (``?``) parameters of the text.
    """
    return _stored_sql(spark, landing, sql, args)


def _stored_sql(spark, landing, sql, args):
    """Run SQL in a session of its own, so views named like the stored tables stay the caller's."""
    own = spark.newSession()
    own.conf.set("spark.sql.session.timeZone", spark.conf.get("spark.sql.session.timeZone"))
    own.conf.set("spark.sql.shuffle.partitions", spark.conf.get("spark.sql.shuffle.partitions"))
    store = BarStore(own, stored(spark, landing).root)
    store.bars().createOrReplaceTempView("bars")
    store.assets().createOrReplaceTempView("assets")
    return own.sql(sql, args=args)


def sql_with_arguments(spark, landing, sql="SELECT symbol, date, close FROM bars WHERE date BETWEEN :start AND :end "
                                           "AND close >= :min_close", args=None):
    """Run caller-supplied SQL whose values come as named arguments: by default, a month's closes from 5 up."""
    default = {"start": parse_date("2024-12-01"), "end": parse_date("2024-12-31"), "min_close": 5.0}
    return _stored_sql(spark, landing, sql, default if args is None else args)


# ------------------------------------------------------------------------------- model queries

def lookback_prices(spark, landing, interval_end=DEFAULT_END):
    return feat.lookback_prices(stored_bars(spark, landing), interval_end)


def daily_returns(spark, landing, interval_end=DEFAULT_END):
    d = feat.daily_returns(lookback_prices(spark, landing, interval_end))
    return d.select("symbol", "date", "close", "ret")


def direction_flags(spark, landing, interval_end=DEFAULT_END):
    d = feat.daily_returns(lookback_prices(spark, landing, interval_end))
    return d.select("symbol", "date", "up", "down", "total")


def monthly_rollup(spark, landing, interval_end=DEFAULT_END):
    return feat.monthly_rollup(feat.daily_returns(lookback_prices(spark, landing, interval_end)))


def monthly_features(spark, landing, interval_end=DEFAULT_END):
    return feat.model_features(lookback_prices(spark, landing, interval_end)).select(*FEATURE_COLS)


def feature_panel(spark, landing):
    """Monthly features over the whole stored history, no lookback slice.

    Each load rolls its bars up by month, so no daily bar is read here.
    """
    return feat.monthly_features(feat.joined_months(stored(spark, landing).monthly())).select(*FEATURE_COLS)


def eligible_universe(spark, landing, interval_end=DEFAULT_END):
    return feat.eligible_universe(monthly_features(spark, landing, interval_end)).select(*ELIGIBLE_COLS)


def momentum_bins(spark, landing, interval_end=DEFAULT_END):
    return _momentum_bins(eligible_universe(spark, landing, interval_end))


def discreteness_bins(spark, landing, interval_end=DEFAULT_END):
    return _discreteness_bins(eligible_universe(spark, landing, interval_end))


def bin_edges(spark, landing, interval_end=DEFAULT_END):
    return _bin_edges(eligible_universe(spark, landing, interval_end))


def fip_candidates(spark, landing, interval_end=DEFAULT_END):
    return portfolio.fip_candidates(eligible_universe(spark, landing, interval_end))


def fip_portfolio(spark, landing, interval_end=DEFAULT_END, n=portfolio.NUM_POSITIONS,
                  align_start=False, id_bin=portfolio.ID_BIN):
    """Stored closes to the momentum portfolio for an interval end: top N, equal weights.

    ``align_start`` starts the lookback on the first of its month; ``id_bin`` picks the
    discreteness quintile (4, the most discrete, by default; 0 is the least).
    """
    prices = feat.lookback_prices(stored_bars(spark, landing), interval_end, align_start=align_start)
    return portfolio.fip_model(prices, n, id_bin=id_bin)


def _backtest_ends(spark, first=BACKTEST_FIRST, last=BACKTEST_LAST):
    return spark.createDataFrame([(d,) for d in month_starts(first, last)], "interval_end date")


def fip_backtest(spark, landing, first=BACKTEST_FIRST, last=BACKTEST_LAST, n=portfolio.NUM_POSITIONS):
    """The portfolio for every month-start interval end, all in one job."""
    store, by = stored(spark, landing), ["interval_end"]
    months = feat.monthly_slices(store.monthly(), store.stored_bars(), parse_date(first), parse_date(last))
    return portfolio.portfolio(feat.monthly_features(feat.joined_months(months, by), by), n, by)


def backtest_returns(spark, landing, first=BACKTEST_FIRST, last=BACKTEST_LAST):
    ports = fip_backtest(spark, landing, first, last)
    return portfolio.backtest_returns(ports, stored_bars(spark, landing),
                                      _backtest_ends(spark, first, last))


def backtest_equity_curve(spark, landing, first=BACKTEST_FIRST, last=BACKTEST_LAST):
    """Daily account value and drawdown of the backtested portfolios, held one month each."""
    end = add_months(parse_date(last), 1) - timedelta(days=1)
    return portfolio.equity_curve(fip_backtest(spark, landing, first, last), stored_bars(spark, landing),
                                  parse_date(first), end)


def double_sort_returns(spark, landing):
    """Next month's mean return by momentum half and discreteness quintile, over all history."""
    return portfolio.double_sort_returns(feature_panel(spark, landing))


def strategy_sweep(spark, landing, first=BACKTEST_FIRST, last="2024-12-01", settings=sweep.SETTINGS):
    """Mean return, growth and drawdown of the backtest for every combination of its settings."""
    store = stored(spark, landing)
    first, last = parse_date(first), parse_date(last)
    months = feat.monthly_slices(store.monthly(), store.stored_bars(), first, last)
    return sweep.outcomes(sweep.portfolios(feat.joined_months(months, ["interval_end"]), settings), store.monthly(),
                          _backtest_ends(spark, first, last), settings)


def correction_impact(spark, landing, job=MANUAL_JOB, first=BACKTEST_FIRST, n=portfolio.NUM_POSITIONS):
    """Past portfolios that each batch of a job reaches, with the holdings it would have changed.

    Only months within a lookback of the corrected ones are read.
    """
    store, log = stored(spark, landing), landing_log(spark, _kept_below(spark, landing))
    near = {add_months(parse_date(f"{m}-01"), k).strftime("%Y-%m") for m in run_months(store, log, job) if m[:1].isdigit()
            for k in range(-feat.LOOKBACK_MONTHS, feat.LOOKBACK_MONTHS + 1)}
    ledger = store.ledger().where("kind = 'bars' and status = 'applied'").select("job", run_seq().alias("seq"))
    versions = impact.close_versions(kept_bars(store, log, sorted(near)), impact.moments(ledger, F.col("job") == job))
    path = f"{new_work_dir(spark, 'correction-impact')}/versions"
    versions.write.parquet(path)
    versions = spark.read.parquet(path)
    reach = impact.reached(versions, parse_date(first))
    # No portfolio after the last month read can be reached.
    last = add_months(parse_date(f"{max(near, default=first[:7])}-01"), 1)
    return impact.changed_portfolios(versions, reach, parse_date(first), last, n)


def portfolio_turnover(spark, landing, first=BACKTEST_FIRST, last=BACKTEST_LAST):
    return portfolio.portfolio_turnover(fip_backtest(spark, landing, first, last),
                                        parse_date(first), parse_date(last))


def adjusted_bars(spark, landing):
    return adjust.adjusted_bars(stored(spark, landing).bars(),
                                read_landed(spark, landing, "corporate_actions"))


def adjusted_returns_check(spark, landing):
    """Returns across every split and dividend, before and after adjustment."""
    return raw.adjusted_returns(read_landed(spark, landing, "raw_bars"),
                                read_landed(spark, landing, "corporate_actions"))


def bar_trade_check(spark, landing):
    """The vendor's unadjusted daily bars beside those made from raw trades."""
    return raw.bar_trade_check(read_landed(spark, landing, "raw_bars"), read_landed(spark, landing, "trades"))


def adjustment_factors(spark, landing):
    """Each symbol's price and volume factors by period between its splits and dividends."""
    return adjust.factor_periods(adjust.action_factors(*_traded(spark, landing)))


def _traded(spark, landing):
    """Closes as traded, each bar once, and the corporate actions."""
    bars = read_landed(spark, landing, "raw_bars").select("symbol", "date", nan_to_null("close").alias("close")).distinct()
    return bars, read_landed(spark, landing, "corporate_actions")


def unbiased_backtest(spark, landing, first=BACKTEST_FIRST, last=BACKTEST_LAST, n=portfolio.NUM_POSITIONS):
    """The backtest on what was known at each rebalance, with the return of the month after."""
    bars, actions = _traded(spark, landing)
    events = fold.universe_events(ingest.ingest_frames(*_feeds(spark, landing)).asset_applied)
    # A few rows for each symbol, which several steps need: without the copy each would go through all bars for them.
    path = f"{new_work_dir(spark, 'unbiased-backtest')}/factors"
    adjust.action_factors(bars, actions).write.parquet(path)
    return known.backtest(bars, raw.adjusted_raw_bars(bars, actions), spark.read.parquet(path), events,
                          parse_date(first), parse_date(last), n)


def adjusted_fip_portfolio(spark, landing, interval_end=DEFAULT_END, n=portfolio.NUM_POSITIONS):
    # Months before the lookback add nothing; later bars give later dividends their reference close.
    start, _ = lookback_bounds(interval_end)
    bars = stored_bars(spark, landing).where(F.col("month") >= start.strftime("%Y-%m"))
    adj = adjust.adjusted_bars(bars, read_landed(spark, landing, "corporate_actions"))
    return portfolio.fip_model(feat.lookback_prices(adj, interval_end), n)


# ---------------------------------------------------------------------------------- rebalance

def cancel_orders(spark, landing):
    """Open orders to cancel, recorded as an order-plan table."""
    path = f"{new_work_dir(spark, 'cancel-plan')}/plan"
    rebalance.cancel_orders(read_landed(spark, landing, "broker_orders")).write.mode("overwrite") \
        .parquet(path)
    return spark.read.parquet(path)


def liquidate_positions(spark, landing):
    return rebalance.liquidate_positions(read_landed(spark, landing, "positions"))


def account_cash(spark, landing):
    return rebalance.account_cash(read_landed(spark, landing, "accounts"))


def cash_after_liquidation(spark, landing, interval_end=DEFAULT_END):
    """What each account can spend once all its positions are sold or bought back."""
    return rebalance.cash_after_liquidation(account_cash(spark, landing), liquidate_positions(spark, landing),
                                            stored_bars(spark, landing), parse_date(interval_end))


def _holdings(spark, landing, interval_end, n):
    # The portfolio has at most n rows.
    rows = fip_portfolio(spark, landing, interval_end, n).collect()
    return [(r["symbol"], r["weight"]) for r in sorted(rows, key=lambda r: r["rank"])]


def buy_orders(spark, landing, interval_end=DEFAULT_END, n=portfolio.NUM_POSITIONS):
    return rebalance.buy_orders(account_cash(spark, landing), _holdings(spark, landing, interval_end, n))


def monthly_rebalance(spark, landing, interval_end=DEFAULT_END, n=portfolio.NUM_POSITIONS,
                      allow_empty=True):
    """Cancel, liquidate, then buy: the full order plan per account, written as a table.

    Accounts are cleared even when the model picks nothing, unless ``allow_empty`` is false; then the job fails.
    """
    holdings = _holdings(spark, landing, interval_end, n)
    if not holdings and not allow_empty:
        raise RuntimeError(f"empty portfolio for interval end {interval_end}")
    plan = rebalance.rebalance_plan(
        rebalance.cancel_orders(read_landed(spark, landing, "broker_orders")),
        liquidate_positions(spark, landing),
        rebalance.buy_orders(account_cash(spark, landing), holdings))
    path = f"{new_work_dir(spark, 'rebalance-plan')}/plan"
    plan.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def net_rebalance(spark, landing, interval_end="2024-12-01", n=portfolio.NUM_POSITIONS):
    """Orders for the difference between what each account holds and the portfolio, written as a table."""
    plan = rebalance.net_orders(account_cash(spark, landing), read_landed(spark, landing, "positions"),
                                _holdings(spark, landing, interval_end, n))
    path = f"{new_work_dir(spark, 'net-rebalance')}/plan"
    plan.write.parquet(path)
    return spark.read.parquet(path)


def order_capacity(spark, landing, interval_end=DEFAULT_END, n=portfolio.NUM_POSITIONS):
    """How many days of usual trading the rebalance orders of all accounts equal, by symbol."""
    return rebalance.order_capacity(buy_orders(spark, landing, interval_end, n), liquidate_positions(spark, landing),
                                    stored_bars(spark, landing), parse_date(interval_end))


def order_fill_drift(spark, landing):
    """How far the market moved between the placing and the filling of each order."""
    return fills.fill_drift(read_landed(spark, landing, "broker_orders"), read_landed(spark, landing, "trades"))


def order_status_stream(spark, landing):
    configure(spark)
    work = new_work_dir(spark, "order-status")
    return run_order_status_stream(spark, landing, f"{work}/state", f"{work}/checkpoint").current()


# ------------------------------------------------------------------------------------- trades

def daily_ohlcv(spark, landing):
    return trades.daily_ohlcv(read_landed(spark, landing, "trades"))


def daily_ohlcv_stream(spark, landing):
    configure(spark)
    work = new_work_dir(spark, "ohlcv-stream")
    return run_ohlcv_stream(spark, landing, f"{work}/state", f"{work}/checkpoint").bars()


def approx_distinct_symbols(spark, landing):
    return trades.approx_distinct_symbols(read_landed(spark, landing, "trades"))


def approx_trade_size_quantiles(spark, landing):
    return trades.approx_trade_size_quantiles(read_landed(spark, landing, "trades"))


def approx_top_traded_symbols(spark, landing):
    return trades.top_traded_symbols(read_landed(spark, landing, "trades"))
