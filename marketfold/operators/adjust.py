"""Back-adjustment of stored daily bars for splits and cash dividends.

A bar dated d takes every action of its symbol with ex_date > d; factors multiply. Two windows over
one shuffle by symbol do the work, with bars and actions in one ordered stream per symbol:

* ascending, to find each dividend's reference close P (the stored close on the symbol's last bar
  date before the ex-date);
* descending, for the running product of the factors of all later actions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PRICE_COLS = ["open", "high", "low", "close", "vwap"]
SPLIT_KINDS = ["forward_split", "reverse_split"]
DIVIDEND_KIND = "cash_dividend"


def clean_actions(actions: DataFrame) -> DataFrame:
    """Actions once per (symbol, ex_date, kind, value), announcement time ignored; NULL values dropped."""
    return actions.where(F.col("value").isNotNull()).select(
        "symbol", "ex_date", "kind", "value").distinct()


def action_factors(bars: DataFrame, actions: DataFrame) -> DataFrame:
    """Price and volume factor of every action that counts: symbol, ex_date, known_from and the factors.

    ``bars`` (symbol, date, close) give dividends their reference close. Dividends without one or with a
    factor of 0 or less are left out, and so are splits whose value is not above 0. ``known_from`` is the
    first announcement.
    """
    a = actions.where(F.col("value").isNotNull()).groupBy("symbol", "ex_date", "kind", "value").agg(
        F.min("announced_at").alias("known_from"))
    rows = bars.select("symbol", "date", F.struct("close").alias("bar")).unionByName(
        a.withColumn("date", F.col("ex_date")), allowMissingColumns=True)
    # Actions come before the bar of their day.
    before = Window.partitionBy("symbol").orderBy("date", F.col("bar").isNotNull()).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("ref", F.last("bar", ignorenulls=True).over(before)["close"]).where(F.col("ex_date").isNotNull())
    split = F.col("kind").isin(SPLIT_KINDS) & (F.col("value") > 0)
    price = F.when(split, 1 / F.col("value")).when(
        F.col("kind") == DIVIDEND_KIND, 1 - F.try_divide(F.col("value"), F.col("ref")))
    return rows.select("symbol", "ex_date", "known_from", price.alias("price_factor"),
                       F.when(split, F.col("value")).otherwise(1.0).alias("volume_factor")).where("price_factor > 0")


def factor_periods(factors: DataFrame) -> DataFrame:
    """Factors of each symbol by period between ex-dates, the last one without an end and with factors of 1."""
    dates = factors.groupBy("symbol", "ex_date").agg(
        F.product("price_factor").alias("p"), F.product("volume_factor").alias("v"))
    ends = dates.unionByName(dates.select("symbol").distinct(), allowMissingColumns=True)
    w = Window.partitionBy("symbol").orderBy(F.col("ex_date").asc_nulls_last())
    later = w.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    return ends.select("symbol", F.row_number().over(w).alias("period"), F.lag("ex_date").over(w).alias("valid_from"),
                       F.col("ex_date").alias("valid_to"), F.coalesce(F.product("p").over(later), F.lit(1.0)).alias("price_factor"),
                       F.coalesce(F.product("v").over(later), F.lit(1.0)).alias("volume_factor"))


def adjusted_bars(bars: DataFrame, actions: DataFrame) -> DataFrame:
    """Stored bars with prices and volume adjusted for all later splits and dividends."""
    cols = ["symbol", "date", *PRICE_COLS, "volume", "trade_count"]
    b = bars.select(*cols, F.lit(0).alias("_kind"))
    a = clean_actions(actions).select("symbol", F.col("ex_date").alias("date"), "kind", "value",
                                      F.lit(1).alias("_kind"))
    rows = b.unionByName(a, allowMissingColumns=True)
    # Ascending: the last bar strictly before an action's ex-date (actions sort before same-day bars).
    asc = (Window.partitionBy("symbol").orderBy(F.col("date"), F.col("_kind").desc())
           .rowsBetween(Window.unboundedPreceding, -1))
    last_bar = F.last(F.when(F.col("_kind") == 0, F.struct(F.col("close").alias("c"))),
                      ignorenulls=True).over(asc)
    rows = rows.withColumn("_ref", last_bar.getField("c"))
    is_split = (F.col("_kind") == 1) & F.col("kind").isin(SPLIT_KINDS)
    div_factor = 1 - F.try_divide(F.col("value"), F.col("_ref"))
    is_div = ((F.col("_kind") == 1) & (F.col("kind") == DIVIDEND_KIND)
              & F.col("_ref").isNotNull() & (div_factor > 0))
    price_f = (F.when(is_split, 1 / F.col("value")).when(is_div, div_factor)
               .otherwise(F.lit(1.0)))
    vol_f = F.when(is_split, F.col("value")).otherwise(F.lit(1.0))
    rows = rows.withColumn("_pf", price_f).withColumn("_vf", vol_f)
    # Descending: actions with ex_date > d come before bar d; same-day actions come after it.
    desc = (Window.partitionBy("symbol").orderBy(F.col("date").desc(), F.col("_kind").asc())
            .rowsBetween(Window.unboundedPreceding, 0))
    rows = rows.withColumn("_p", F.product("_pf").over(desc)).withColumn(
        "_v", F.product("_vf").over(desc))
    out = rows.where(F.col("_kind") == 0)
    return out.select("symbol", "date",
                      *[(F.col(c) * F.col("_p")).alias(c) for c in ["open", "high", "low", "close"]],
                      (F.col("volume") * F.col("_v")).alias("volume"), "trade_count",
                      (F.col("vwap") * F.col("_p")).alias("vwap"))
