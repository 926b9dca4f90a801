"""Daily bars and approximate statistics from raw trade prints.

Repeated prints (same trade_id) are removed with a shuffle keyed by the whole print, which spreads
evenly even when one symbol holds a large share of all trades. The per-(symbol, day) aggregates then run with
map-side partial aggregation, so a hot symbol is pre-aggregated in every task before its shuffle.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketfold.functions import ny_trade_day


TRADE_COLS = ["trade_id", "symbol", "ts", "price", "size"]


def unique_trades(trades: DataFrame) -> DataFrame:
    """Each trade once. Repeated prints are identical rows, so de-duplicating the projected
    columns is de-duplicating by trade_id; with no aggregate buffers it runs as a hash aggregate,
    and copies collapse in each task before the shuffle."""
    return trades.select(*TRADE_COLS).dropDuplicates()


# The order of prints, (ts, trade_id), packed into one whole decimal: epoch microseconds times
# 10^20 plus trade_id shifted to be non-negative. A decimal ordering key keeps min_by/max_by
# buffers updatable in place, so the bars aggregate by hashing instead of sorting every print.
_TID_SHIFT = Decimal(2 ** 63)
_TS_FACTOR = Decimal(10 ** 20)


def print_order(ts="ts", trade_id="trade_id"):
    micros = F.unix_micros(F.col(ts)).cast("decimal(38,0)")
    tid = F.col(trade_id).cast("decimal(38,0)") + F.lit(_TID_SHIFT)
    return (micros * F.lit(_TS_FACTOR) + tid).cast("decimal(38,0)")


def ohlcv_partials(trades: DataFrame, keys=("symbol", "day")) -> DataFrame:
    """Mergeable per-(symbol, day) partial bars of deduplicated trades."""
    staged = trades.withColumn("day", ny_trade_day("ts")).withColumn("_order", print_order())
    return staged.groupBy(*keys).agg(
        F.min("_order").alias("first_order"), F.min_by("price", "_order").alias("first_price"),
        F.max("_order").alias("last_order"), F.max_by("price", "_order").alias("last_price"),
        F.max("price").alias("high"), F.min("price").alias("low"),
        F.sum("size").alias("volume"), F.count(F.lit(1)).alias("trade_count"),
        F.sum(F.col("price") * F.col("size")).alias("pv"),
    )


def merge_partials(partials: DataFrame) -> DataFrame:
    """Combine partial bars of the same (symbol, day) into the final bar."""
    return finish_partials(joined_partials(partials))


def joined_partials(partials: DataFrame) -> DataFrame:
    """One partial bar for each (symbol, day), which later ones can still be merged with."""
    return partials.groupBy("symbol", "day").agg(
        F.min("first_order").alias("first_order"), F.min_by("first_price", "first_order").alias("first_price"),
        F.max("last_order").alias("last_order"), F.max_by("last_price", "last_order").alias("last_price"),
        F.max("high").alias("high"), F.min("low").alias("low"),
        F.sum("volume").alias("volume"), F.sum("trade_count").alias("trade_count"),
        F.sum("pv").alias("pv"))


def finish_partials(p: DataFrame) -> DataFrame:
    volume = F.col("volume").cast("double")
    return p.select(
        "symbol", "day", F.col("first_price").alias("open"), "high", "low",
        F.col("last_price").alias("close"), volume.alias("volume"),
        F.col("trade_count").cast("long").alias("trade_count"),
        F.try_divide(F.col("pv").cast("double"), volume).alias("vwap"))


def daily_ohlcv(trades: DataFrame) -> DataFrame:
    """One bar per symbol and New York trading day: OHLC, volume, trade count and VWAP."""
    return finish_partials(ohlcv_partials(unique_trades(trades)))


def approx_distinct_symbols(trades: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct symbols per New York trading day."""
    return trades.groupBy(ny_trade_day("ts").alias("day")).agg(
        F.approx_count_distinct("symbol", rsd).cast("long").alias("symbols"))


def approx_trade_size_quantiles(trades: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Exact trade count and approximate median and 99th-percentile size per symbol.

    ``percentile_approx`` keeps a mergeable quantile summary with rank error 1/accuracy of n.
    """
    q = F.percentile_approx("size", [0.5, 0.99], accuracy)
    out = unique_trades(trades).groupBy("symbol").agg(
        F.count(F.lit(1)).alias("trades"), q.alias("_q"))
    return out.select("symbol", "trades", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p99"))


def top_traded_symbols(trades: DataFrame, k: int = 20) -> DataFrame:
    """The k symbols with the most distinct trades, ranked by count descending, then symbol.

    Counts are exact (the error bound is 0), so every symbol clearly above the k-th is present.
    """
    counts = unique_trades(trades).groupBy("symbol").agg(F.count(F.lit(1)).alias("trades"))
    top = counts.orderBy(F.desc("trades"), F.asc("symbol")).limit(k)
    w = Window.orderBy(F.desc("trades"), F.asc("symbol"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "symbol", "trades")
