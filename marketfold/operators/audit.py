"""Audits over landed and stored bars: job disagreements, gaps, lineage and restatements."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketfold.schemas import MEASURE_COLS


def history_daily_diff(applied_bars: DataFrame, history_job: str = "bars_history",
                       daily_job: str = "bars_daily") -> DataFrame:
    """(symbol, date) where the history job's latest bar and the daily job's latest bar differ."""
    latest = applied_bars.where(F.col("job").isin(history_job, daily_job)).groupBy(
        "job", "symbol", "date").agg(F.max_by(F.struct(*MEASURE_COLS), "seq").alias("b"))
    h = latest.where(F.col("job") == history_job).select("symbol", "date", F.col("b").alias("h"))
    d = latest.where(F.col("job") == daily_job).select("symbol", "date", F.col("b").alias("d"))
    both = h.join(d, ["symbol", "date"])
    fields = F.array_compact(F.array(*[
        F.when(~F.col(f"h.{m}").eqNullSafe(F.col(f"d.{m}")), F.lit(m)) for m in sorted(MEASURE_COLS)]))
    out = both.select("symbol", "date", F.col("h.close").alias("history_close"),
                      F.col("d.close").alias("daily_close"), F.col("h.volume").alias("history_volume"),
                      F.col("d.volume").alias("daily_volume"), fields.alias("fields"))
    return out.where(F.size("fields") > 0)


def bar_gap_report(bars: DataFrame) -> DataFrame:
    """Per symbol: date range, stored rows, market days without a row, rows with NULL close.

    A market day is a date on which any stored symbol has a bar. Market days are numbered once (one
    row per calendar day, a small table), so the days inside a symbol's range are a difference of
    two numbers rather than a range join.
    """
    days = bars.select("date").distinct()
    numbered = days.select("date", F.row_number().over(Window.orderBy("date")).alias("idx"))
    per = bars.groupBy("symbol").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("bars"),
        F.sum(F.col("close").isNull().cast("long")).alias("null_closes"))
    first = numbered.select(F.col("date").alias("first_date"), F.col("idx").alias("i0"))
    last = numbered.select(F.col("date").alias("last_date"), F.col("idx").alias("i1"))
    out = per.join(first, "first_date").join(last, "last_date")
    return out.select("symbol", "first_date", "last_date", F.col("bars").cast("long").alias("bars"),
                      (F.col("i1") - F.col("i0") + 1 - F.col("bars")).cast("long").alias("missing"),
                      F.col("null_closes").cast("long").alias("null_closes"))


def run_lineage_summary(status: DataFrame, history: DataFrame) -> DataFrame:
    """Per landed bar run: status, distinct bars, bars kept by the universe, inserted/updated/restated.

    ``status`` is one row per bar run (from ``bar_batch_status``); ``history`` the kept bars of
    applied runs with their replaced version (``fold.bar_history``).
    """
    per_run = history.groupBy("job", "run_id").agg(
        F.count(F.lit(1)).alias("in_universe"),
        F.sum(F.col("prev").isNull().cast("long")).alias("inserted"),
        F.sum(F.col("prev").isNotNull().cast("long")).alias("updated"),
        F.sum(F.col("restated").cast("long")).alias("restated"))
    out = status.join(per_run, ["job", "run_id"], "left")
    zero = F.lit(0).cast("long")
    applied = F.col("status") == "applied"
    return out.select(
        "job", "run_id", "fetched_at", "status", "bars",
        *[F.when(applied, F.coalesce(F.col(c), zero)).otherwise(zero).cast("long").alias(c)
          for c in ["in_universe", "inserted", "updated", "restated"]])


def restatement_audit(history: DataFrame) -> DataFrame:
    """Every stored bar a later applied run overwrote with different measures."""
    return history.where("restated").select(
        "symbol", "date", "job", "run_id", F.col("prev.run_id").alias("prev_update_id"),
        F.col("prev.close").alias("old_close"), F.col("close").alias("new_close"))


def table_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """One row on how a stored bar table changed: rows now stored, and keys inserted, removed, changed."""
    def state(df: DataFrame, name: str) -> DataFrame:
        return df.select("symbol", "date", F.struct(*MEASURE_COLS, "insert_id", "update_id").alias(name))

    old, new = state(before, "old"), state(after, "new")
    both = old.unionByName(new, allowMissingColumns=True).groupBy("symbol", "date").agg(
        F.max("old").alias("old"), F.max("new").alias("new"))
    had, has = F.col("old").isNotNull(), F.col("new").isNotNull()
    return both.agg(
        F.count_if(has).alias("stored"), F.count_if(has & ~had).alias("inserted"),
        F.count_if(had & ~has).alias("removed"),
        F.count_if(had & has & ~F.col("old").eqNullSafe(F.col("new"))).alias("changed"))
