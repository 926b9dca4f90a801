"""The strategy on what was known at each rebalance: no later listing, delisting, split or announcement.

Adjusted closes differ from one rebalance to the next, since each knows other actions. Between two
ex-dates of a symbol, though, all closes share one factor. Bars are therefore rolled up once by month and
by the stretch between ex-dates; each rebalance scales these few rows by the factors it knows and joins
them. No daily bar is copied or adjusted for a rebalance.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketfold.functions import month_key
from marketfold.operators import features as feat
from marketfold.operators import fold, portfolio

BY = ["interval_end"]


def stretches(bars: DataFrame, factors: DataFrame) -> DataFrame:
    """``bars`` (symbol, date, close) with ``month`` and ``stretch``, the number of ex-dates up to their day."""
    ex = factors.select("symbol", F.col("ex_date").alias("date")).distinct().withColumn("ex", F.lit(1))
    # An ex-date comes before the bar of its day, which no longer takes its factor.
    w = Window.partitionBy("symbol").orderBy("date", F.col("ex").isNull()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return bars.unionByName(ex, allowMissingColumns=True).withColumn("stretch", F.count("ex").over(w)).where(
        F.col("ex").isNull()).select("symbol", "date", "close", "stretch", month_key("date").alias("month"))


def known_months(bars: DataFrame, factors: DataFrame, first_end, last_end) -> DataFrame:
    """Monthly rows of every lookback slice, on closes adjusted for the actions known at its interval end."""
    bars = stretches(bars, factors)
    parts = feat.monthly_slices(feat.month_parts(bars, ["stretch"]), bars, first_end, last_end, by=["stretch"])
    ends = F.transform(F.sequence(F.lit(1), F.lit(feat.LOOKBACK_MONTHS + 1)), lambda k: F.add_months(F.trunc("ex_date", "MM"), k))
    midnight = F.unix_date("interval_end") * 86_400_000_000
    known = factors.select("*", F.explode(ends).alias("interval_end")).where(F.unix_micros("known_from") < midnight).select(
        *BY, "symbol", F.col("ex_date").alias("date"), "price_factor")
    # All steps go by symbol. Moving the monthly rows once lets go of the memory of the daily steps before the next ones start.
    rows = parts.unionByName(known, allowMissingColumns=True).repartition("symbol")
    # Backwards in time, an action is met before all bars of earlier days.
    w = Window.partitionBy(*BY, "symbol").orderBy(F.desc("date"), F.col("price_factor").isNotNull())
    factor = F.coalesce(F.product("price_factor").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)), F.lit(1.0))
    rows = rows.withColumn("f", factor).where(F.col("price_factor").isNull()).withColumns(
        {c: F.col(c) * F.col("f") for c in ("first_close", "close")})
    # Stretches of a month meet like months do; their rows then make up the month's.
    met = feat.joined_months(rows.withColumn("month", F.struct("month", "stretch")), BY)
    priced = F.when(F.col("close").isNotNull(), F.col("date"))
    return met.groupBy(*BY, "symbol", F.col("month.month").alias("month")).agg(
        F.max("date").alias("date"), F.max_by("close", priced).alias("close"),
        *[F.sum(c).alias(c) for c in ("up", "down", "total")])


def tradable_then(features: DataFrame, events: DataFrame) -> DataFrame:
    """Rows of ``features`` whose symbol was in the universe at their interval end.

    An interval end before the first asset batch has no universe yet and keeps every symbol.
    """
    at = F.timestamp_micros(F.unix_date("interval_end") * 86_400_000_000)
    rows = features.withColumn("seq", F.struct(at.alias("fetched_at"), F.lit("").alias("job"), F.lit("").alias("run_id")))
    first = events.agg(F.min("seq").alias("first"))
    early = rows.join(F.broadcast(first), F.coalesce(F.col("seq") < F.col("first"), F.lit(True)), "left_semi")
    return fold.in_universe(rows, events).unionByName(early).drop("seq")


def backtest(bars: DataFrame, adjusted: DataFrame, factors: DataFrame, events: DataFrame, first_end, last_end,
             n: int = portfolio.NUM_POSITIONS) -> DataFrame:
    """Portfolios of every month-start interval end on what was known then, with the return of the month after.

    ``bars`` are closes as traded, ``adjusted`` the same closes adjusted for every action, for the returns.
    """
    panel = feat.monthly_features(known_months(bars, factors, first_end, last_end), BY)
    held = portfolio.portfolio(tradable_then(panel, events), n, BY)
    closes = portfolio.monthly_closes(adjusted.withColumn("month", month_key("date")))
    priced = portfolio.with_entry(held.select(*BY, "rank", "symbol", "weight"), closes, ["rank"]).join(
        closes.withColumnRenamed("last_close", "exit"), ["symbol", "month"], "left")
    gain = F.when(F.col("entry") != 0, F.col("exit") / F.col("entry") - 1)
    return priced.select(*BY, "rank", "symbol", "weight", (F.round(gain, 9) + 0.0).alias("next_ret"))
