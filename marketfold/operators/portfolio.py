"""Candidate selection, the top-N equal-weight portfolio, and backtest measures."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketfold.functions import month_key
from marketfold.operators.binning import discreteness_bins, momentum_bins
from marketfold.operators.features import eligible_universe, model_features

NUM_POSITIONS = 25
MOM_BIN = 1   # upper momentum half
ID_BIN = 4    # highest information-discreteness quintile
CANDIDATE_COLS = ["symbol", "month", "date", "pret", "id", "mom_score", "prclag"]


def candidate_order():
    """Score descending, then symbol, then date: a total order of candidates."""
    return [F.desc("mom_score"), F.asc("symbol"), F.asc("date")]


def binned(eligible: DataFrame, by: Sequence[str] = (), **kw) -> DataFrame:
    """Eligible rows with both bins; the two bins are computed independently on the same rows."""
    return discreteness_bins(momentum_bins(eligible, by, **kw), by, **kw)


def select_bins(df: DataFrame, mom_bin: int = MOM_BIN, id_bin: int = ID_BIN) -> DataFrame:
    return df.where((F.col("mombin") == mom_bin) & (F.col("idbin") == id_bin))


def fip_candidates(eligible: DataFrame, by: Sequence[str] = (), mom_bin: int = MOM_BIN,
                   id_bin: int = ID_BIN, **kw) -> DataFrame:
    """Rows in the chosen bins numbered 1, 2, ... by score descending, then symbol, then date."""
    chosen = select_bins(binned(eligible, by, **kw), mom_bin, id_bin)
    w = Window.partitionBy(*by).orderBy(*candidate_order())
    return chosen.select(*by, *CANDIDATE_COLS, F.row_number().over(w).alias("position"))


def top_positions(candidates: DataFrame, n: int = NUM_POSITIONS,
                  by: Sequence[str] = ()) -> DataFrame:
    """The first ``n`` candidates as (rank, symbol, weight = 1/n), even when fewer qualify."""
    if by:
        ranked = candidates.where(F.col("position") <= n)
    else:
        # A global top-n: Spark plans TakeOrderedAndProject, keeping n rows per task.
        ranked = candidates.orderBy("position").limit(n)
    return ranked.select(*by, F.col("position").cast("int").alias("rank"), "symbol",
                         F.lit(1.0 / n).alias("weight"))


def fip_model(prices: DataFrame, n: int = NUM_POSITIONS, by: Sequence[str] = (),
              mom_bin: int = MOM_BIN, id_bin: int = ID_BIN, **kw) -> DataFrame:
    """Daily closes (symbol, date, close) to the portfolio (rank, symbol, weight)."""
    return portfolio(model_features(prices, by), n, by, mom_bin, id_bin, **kw)


def portfolio(features: DataFrame, n: int = NUM_POSITIONS, by: Sequence[str] = (),
              mom_bin: int = MOM_BIN, id_bin: int = ID_BIN, **kw) -> DataFrame:
    """Monthly features to the portfolio (rank, symbol, weight)."""
    eligible = eligible_universe(features)
    if not by:
        chosen = select_bins(binned(eligible, by, **kw), mom_bin, id_bin)
        top = chosen.orderBy(*candidate_order()).limit(n)
        w = Window.orderBy(*candidate_order())
        return top.select(F.row_number().over(w).cast("int").alias("rank"), "symbol",
                          F.lit(1.0 / n).alias("weight"))
    return top_positions(fip_candidates(eligible, by, mom_bin, id_bin, **kw), n, by)


def monthly_closes(bars: DataFrame) -> DataFrame:
    """The latest non-NULL close of every symbol and month with one."""
    return bars.where(F.col("close").isNotNull()).groupBy("symbol", "month").agg(
        F.max_by("close", "date").alias("last_close"))


def with_entry(portfolios: DataFrame, closes: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Positions with ``month`` and ``entry``, the symbol's latest monthly close of an earlier month."""
    pos = portfolios.select("interval_end", "symbol", "weight", *keep,
                            month_key("interval_end").alias("month"))
    sweep = pos.withColumn("_kind", F.lit(0)).unionByName(
        closes.withColumn("_kind", F.lit(1)), allowMissingColumns=True)
    w = (Window.partitionBy("symbol").orderBy("month", "_kind")
         .rowsBetween(Window.unboundedPreceding, -1))
    return sweep.withColumn("entry", F.last("last_close", ignorenulls=True).over(w)) \
                .where(F.col("_kind") == 0).drop("last_close", "_kind")


def held_returns(portfolios: DataFrame, closes: DataFrame, by: Sequence[str]) -> DataFrame:
    """Positions, priced positions and return of each portfolio ``by`` over the month of its interval end.

    A position without both prices (or with an entry price of 0 or less) earns 0.
    """
    keep = [c for c in by if c != "interval_end"]
    priced = with_entry(portfolios, closes, keep).join(closes.withColumnRenamed("last_close", "exit"), ["symbol", "month"], "left")
    ok = F.col("entry").isNotNull() & F.col("exit").isNotNull() & (F.col("entry") > 0)
    gain = F.when(ok, F.col("exit") / F.col("entry") - 1).otherwise(F.lit(0.0))
    return priced.groupBy(*by).agg(F.count(F.lit(1)).alias("positions"), F.sum(ok.cast("long")).alias("priced"),
                                   F.sum(F.col("weight") * gain).alias("ret"))


def backtest_returns(portfolios: DataFrame, bars: DataFrame, interval_ends: DataFrame) -> DataFrame:
    """Return of each portfolio over the calendar month starting at its interval end.

    entry = the symbol's latest non-NULL close dated before E, exit = its latest non-NULL close in
    E's month; a position without both prices (or with entry <= 0) earns 0. ``interval_ends`` lists
    the E to report (one column ``interval_end``); only those whose month has a stored bar are kept.
    """
    per_end = held_returns(portfolios, monthly_closes(bars), ["interval_end"])
    months = bars.select("month").distinct()
    ends = interval_ends.withColumn("month", month_key("interval_end")).join(
        months, "month", "left_semi")
    out = ends.join(per_end, "interval_end", "left")
    return out.select(
        "interval_end",
        F.coalesce("positions", F.lit(0)).cast("long").alias("positions"),
        F.coalesce("priced", F.lit(0)).cast("long").alias("priced"),
        F.coalesce("ret", F.lit(0.0)).alias("ret"),
    )


def portfolio_turnover(portfolios: DataFrame, first_end, last_end) -> DataFrame:
    """Symbols held, added, removed and kept at each E versus E minus one month."""
    cur = portfolios.select("interval_end", "symbol", F.lit(1).alias("cur"), F.lit(0).alias("prev"))
    prev = portfolios.select(F.add_months("interval_end", 1).alias("interval_end"), "symbol",
                             F.lit(0).alias("cur"), F.lit(1).alias("prev"))
    both = cur.unionByName(prev).groupBy("interval_end", "symbol").agg(
        F.max("cur").alias("cur"), F.max("prev").alias("prev"))
    both = both.where(F.col("interval_end").between(F.lit(first_end), F.lit(last_end)))
    c, p = F.col("cur") == 1, F.col("prev") == 1
    return both.groupBy("interval_end").agg(
        F.sum(c.cast("long")).alias("held"),
        F.sum((c & ~p).cast("long")).alias("added"),
        F.sum((p & ~c).cast("long")).alias("removed"),
        F.sum((c & p).cast("long")).alias("kept"),
    )


def equity_curve(portfolios: DataFrame, bars: DataFrame, first_day, last_day) -> DataFrame:
    """Account value on every market day when the portfolios are held in turn, split anew each month.

    A position grows with its symbol's latest close since the month began; one without an entry price
    above 0 stays cash. The value starts at 1. All windows are over positions of one month or over
    market days, of which the calendar allows few.
    """
    bars = bars.where(F.col("date") <= F.lit(last_day))
    days = bars.where(F.col("date") >= F.lit(first_day)).select("date", "month").distinct()
    held = with_entry(portfolios, monthly_closes(bars)).where("entry > 0").join(days, "month").join(
        bars.select("symbol", "date", "close"), ["symbol", "date"], "left")
    so_far = Window.partitionBy("month", "symbol").orderBy("date")
    price = F.coalesce(F.last("close", ignorenulls=True).over(so_far), F.col("entry"))
    gains = held.withColumn("gain", F.col("weight") * (price / F.col("entry") - 1)).groupBy("date").agg(
        F.sum("gain").alias("gain"))
    sizes = portfolios.groupBy(month_key("interval_end").alias("month")).agg(F.count("*").alias("positions"))
    growth = 1 + F.coalesce("gain", F.lit(0.0))
    daily = days.join(gains, "date", "left").join(sizes, "month", "left").withColumn("growth", growth)
    order = Window.orderBy("date")
    ends = F.coalesce(F.lead("month").over(order) != F.col("month"), F.lit(True))
    daily = daily.withColumn("closed", F.when(ends, F.col("growth")).otherwise(1.0))
    start = F.coalesce(F.product("closed").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(1.0))
    daily = daily.withColumn("nav", start * F.col("growth"))
    high = F.greatest(F.lit(1.0), F.max("nav").over(order))
    return daily.select(
        "date", F.coalesce("positions", F.lit(0)).cast("long").alias("positions"), "nav",
        (F.round(F.col("nav") / F.lag("nav", 1, 1.0).over(order) - 1, 9) + 0.0).alias("ret"),
        (F.round(F.col("nav") / high - 1, 9) + 0.0).alias("drawdown"))


def double_sort_returns(panel: DataFrame) -> DataFrame:
    """Mean return of the following month by momentum half and discreteness quintile.

    Bins are cut over every eligible row of a cross-section, whether or not a next return is known.
    """
    following = F.lead(F.struct("month", "ret")).over(Window.partitionBy("symbol").orderBy("month"))
    next_month = month_key(F.add_months(F.to_date(F.concat("month", F.lit("-01"))), 1))
    rows = panel.withColumn("_f", following).withColumn(
        "next_ret", F.when(F.col("_f.month") == next_month, F.col("_f.ret")))
    return binned(eligible_universe(rows)).where(
        "mombin is not null and idbin is not null and next_ret is not null").groupBy(
        "date", "mombin", "idbin").agg(F.count("*").alias("stocks"), F.avg("next_ret").alias("next_ret"))
