"""Composition of the ingest operators: landed feeds to folded asset and bar tables.

``ingest_frames`` is pure: it returns lazily planned DataFrames for every stage so jobs and audits
can pick the parts they need. The store (``marketfold.plans.store``) adds staging and writes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketfold.operators import batches as B
from marketfold.operators import fold
from marketfold.schemas import ASSET_PAYLOAD_COLS, MEASURE_COLS

BAR_ROW_COLS = ["job", "run_id", "fetched_at", "seq", "symbol", "date", *MEASURE_COLS]


@dataclass
class IngestFrames:
    asset_rows: DataFrame        # US-equity batch rows, attributes as text, with seq
    asset_status: DataFrame      # one row per asset batch: applied / rejected
    asset_applied: DataFrame     # rows of applied asset batches
    assets: DataFrame            # folded asset table with lineage and seqs
    distinct_bars: DataFrame     # distinct bars per batch and key, with versions
    bar_status: DataFrame        # one row per landed bar run: applied / rejected, bars
    bar_applied: DataFrame       # distinct bars of applied bar batches
    kept: DataFrame              # applied bars whose symbol was in the universe at their run
    bars: DataFrame              # folded bar table with lineage and seqs


def ingest_frames(asset_feed: DataFrame, bar_feed: DataFrame,
                  prior_assets: DataFrame | None = None, prior_bars: DataFrame | None = None,
                  universe: bool = True) -> IngestFrames:
    """Apply every asset and bar batch of the feeds, in run order, onto optional prior tables."""
    asset_rows = B.asset_batch_rows(asset_feed)
    asset_status = B.asset_batch_status(asset_rows)
    asset_applied = B.accepted(asset_rows, asset_status)
    assets = fold.fold_assets(asset_applied.select("id", *ASSET_PAYLOAD_COLS, "run_id", "seq"),
                              prior_assets)
    distinct = B.distinct_batch_bars(B.flatten_bars(bar_feed))
    bar_status = B.bar_batch_status(bar_feed, distinct)
    bar_applied = B.accepted(distinct, bar_status).select(*BAR_ROW_COLS)
    if universe:
        kept = fold.in_universe(bar_applied, fold.universe_events(asset_applied, prior_assets))
    else:
        kept = bar_applied
    bars = fold.fold_bars(kept, prior_bars)
    return IngestFrames(asset_rows, asset_status, asset_applied, assets, distinct, bar_status,
                        bar_applied, kept, bars)


def only_job(feed: DataFrame, job: str) -> DataFrame:
    return feed.where(F.col("job") == job)
