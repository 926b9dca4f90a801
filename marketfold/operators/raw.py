"""Checks of vendor data against unadjusted bars, trades and corporate actions.

Unadjusted bars hold one row per symbol and market day; rows landed twice count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketfold.functions import month_key, ny_trade_day
from marketfold.operators.adjust import adjusted_bars, clean_actions
from marketfold.operators.trades import finish_partials, ohlcv_partials, unique_trades


def adjusted_raw_bars(raw: DataFrame, actions: DataFrame) -> DataFrame:
    """Unadjusted bars after adjustment: symbol, date and close."""
    missing = F.lit(None).cast("double")
    bars = raw.select("symbol", "date", "close").distinct().withColumns(
        dict.fromkeys(("open", "high", "low", "vwap", "volume", "trade_count"), missing))
    return adjusted_bars(bars, actions).select("symbol", "date", "close")


def adjusted_returns(raw: DataFrame, actions: DataFrame) -> DataFrame:
    """Return across each ex-date before and after adjustment, which should remove the jump.

    Bars and ex-dates of a symbol are put in one order, an ex-date before the bar of its day. The bars
    next to an ex-date are then the last one before it and the first one on or after it.
    """
    adjusted = adjusted_raw_bars(raw, actions).withColumnRenamed("close", "adjusted")
    bars = raw.select("symbol", "date", "close").distinct().join(adjusted, ["symbol", "date"])
    events = clean_actions(actions).groupBy("symbol", F.col("ex_date").alias("date")).agg(
        F.array_sort(F.collect_set("kind")).alias("kinds"))
    rows = bars.select("symbol", "date", F.struct("date", "close", "adjusted").alias("bar")).unionByName(
        events, allowMissingColumns=True)
    order = Window.partitionBy("symbol").orderBy("date", F.col("bar").isNotNull())
    before = F.last("bar", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, -1))
    after = F.first("bar", ignorenulls=True).over(order.rowsBetween(1, Window.unboundedFollowing))
    pairs = rows.withColumn("p", before).withColumn("n", after).where(
        F.col("kinds").isNotNull() & F.col("p.date").isNotNull() & F.col("n.date").isNotNull())

    def change(close: str):
        return F.round(F.try_divide(F.col(f"n.{close}"), F.col(f"p.{close}")) - 1, 9) + 0.0

    return pairs.select("symbol", F.col("date").alias("ex_date"), "kinds", F.col("p.date").alias("prev_date"),
                        F.col("n.date").alias("next_date"), change("close").alias("raw_ret"),
                        change("adjusted").alias("adjusted_ret"))


def reload_plan(raw: DataFrame, actions: DataFrame, stored: DataFrame, symbols: DataFrame,
                tolerance: float = 0.01) -> DataFrame:
    """Symbol-months whose stored bars are missing or not adjusted for every action known today."""
    stored = stored.select("symbol", "date", F.col("close").alias("stored"), F.lit(True).alias("found"))
    rows = adjusted_raw_bars(raw, actions).join(symbols, "symbol", "left_semi").join(
        stored, ["symbol", "date"], "left")
    stale = F.abs(F.col("stored") - F.col("close")) > tolerance * F.col("close")
    return rows.groupBy("symbol", month_key("date").alias("month")).agg(
        F.count("*").alias("days"), F.count_if(F.col("found").isNull()).alias("missing"),
        F.count_if(stale).alias("stale")).where(F.col("missing") + F.col("stale") > 0)


def bar_trade_check(raw: DataFrame, trades: DataFrame) -> DataFrame:
    """Daily bars beside the bars made from trades, with the trades priced outside the bar's range.

    Trades are counted by price before they meet the bars, so a day of a busy symbol is as many rows
    as it has prices. Only days from the first to the last traded day count.
    """
    day = ny_trade_day("ts")
    span = trades.agg(F.min(day).alias("first"), F.max(day).alias("last")).first()
    bars = raw.distinct().where(F.col("date").between(F.lit(span["first"]), F.lit(span["last"])))
    unique = unique_trades(trades)
    made = finish_partials(ohlcv_partials(unique)).select(
        "symbol", F.col("day").alias("date"), F.col("close").alias("trade_close"),
        F.col("volume").alias("trade_volume"), F.lit(True).alias("traded"))
    prices = unique.groupBy("symbol", day.alias("date"), "price").agg(F.count("*").alias("n"))
    off = (F.col("price") < F.col("low")) | (F.col("price") > F.col("high"))
    outside = prices.join(bars.select("symbol", "date", "low", "high"), ["symbol", "date"]).where(
        "low is not null and high is not null").groupBy("symbol", "date").agg(
        F.sum(F.when(off, F.col("n")).otherwise(0)).alias("trades_outside"))
    both = bars.select("symbol", "date", F.col("close").alias("bar_close"), F.col("volume").alias("bar_volume"),
                       F.lit(True).alias("listed")).join(made, ["symbol", "date"], "full")
    status = F.when(F.col("traded").isNull(), "bar_only").when(F.col("listed").isNull(), "trades_only").otherwise("both")
    return both.join(outside, ["symbol", "date"], "left").select(
        "symbol", "date", status.alias("status"), "bar_close", "trade_close", "bar_volume", "trade_volume",
        "trades_outside")
