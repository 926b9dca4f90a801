"""Model features: daily returns and direction flags, monthly rollup, momentum and discreteness.

Every operator takes ``by``, extra key columns that separate independent model runs (for example
one per interval end in a backtest). All windows are partitioned by ``by + symbol``, so one shuffle
by symbol serves the daily steps, the monthly rollup and the monthly windows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketfold.functions import lookback_bounds, month_key
from marketfold.schemas import MONTH_PARTS

# Model constants: rolling window of 11 monthly values, skipping the latest 2 rows (the current
# and previous month), and the price floor on the previous month-end close.
WINDOW_MONTHS = 11
SKIP_MONTHS = 2
MIN_PRICE = 5.0
LOOKBACK_MONTHS = 13
FEATURE_DECIMALS = 12


def lookback_prices(bars: DataFrame, interval_end, months: int = LOOKBACK_MONTHS,
                    align_start: bool = False) -> DataFrame:
    """symbol, date, close of stored bars with start <= date <= end (both inclusive).

    ``end`` = interval end - 1 day and ``start`` = end - 13 months, day clamped. Both bounds are
    literals, and the matching ``month`` range prunes partitions of the stored table.
    """
    start, end = lookback_bounds(interval_end, months, align_start)
    sliced = bars
    if "month" in bars.columns:
        sliced = sliced.where(F.col("month").between(start.strftime("%Y-%m"), end.strftime("%Y-%m")))
    return sliced.where(F.col("date").between(F.lit(start), F.lit(end))).select("symbol", "date", "close")


def daily_returns(prices: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per symbol in date order: ``filled`` close (latest non-NULL so far), ``ret`` and flags.

    ret = filled / previous filled - 1 (NULL on the first row, when either is NULL, or when the
    previous filled close is 0). up/down compare filled closes, so a rise from 0 still counts.
    """
    w = Window.partitionBy(*by, "symbol").orderBy("date")
    filled = F.last("close", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))
    step = prices.withColumn("filled", filled)
    prev = F.lag("filled").over(w)
    step = step.withColumn("prev_filled", prev)
    cur, prv = F.col("filled"), F.col("prev_filled")
    return step.select(
        *by, "symbol", "date", "close", "filled",
        F.when(prv != 0, F.try_divide(cur, prv) - 1).alias("ret"),
        F.coalesce((cur > prv).cast("int"), F.lit(0)).alias("up"),
        F.coalesce((cur < prv).cast("int"), F.lit(0)).alias("down"),
        F.lit(1).alias("total"),
    )


def monthly_rollup(daily: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One row per symbol and month: last bar date, last non-NULL close, sums of up, down, total."""
    close_date = F.when(F.col("close").isNotNull(), F.col("date"))
    return daily.groupBy(*by, "symbol", month_key("date").alias("month")).agg(
        F.max("date").alias("date"),
        F.max_by("close", close_date).alias("close"),
        F.sum("up").cast("long").alias("up"),
        F.sum("down").cast("long").alias("down"),
        F.sum("total").cast("long").alias("total"),
    )


def month_parts(bars: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Roll each month of ``bars`` (by, symbol, date, close, month) up on its own.

    The first close of a month cannot be compared within it, so it is kept and ``joined_months`` does that.
    A change of bars therefore changes the rows of its own month only.
    """
    daily = daily_returns(bars, [*by, "month"])
    priced = F.when(F.col("close").isNotNull(), F.col("date"))
    return daily.groupBy(*by, "symbol", "month").agg(
        F.max("date").alias("date"), F.min_by("close", priced).alias("first_close"), F.max_by("close", priced).alias("close"),
        *[F.sum(c).cast("long").alias(c) for c in ("up", "down", "total")]).select(*by, *MONTH_PARTS.names)


def joined_months(parts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The rows of ``monthly_rollup`` from those of ``month_parts``: first closes meet the last ones before."""
    w = Window.partitionBy(*by, "symbol").orderBy("month")
    before = F.last("close", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1))
    rows = parts.withColumn("before", before)

    def more(rises):
        return F.coalesce(rises.cast("long"), F.lit(0))
    return rows.select(*by, "symbol", "month", "date", "close",
                       (F.col("up") + more(F.col("first_close") > F.col("before"))).alias("up"),
                       (F.col("down") + more(F.col("first_close") < F.col("before"))).alias("down"), "total")


def monthly_slices(parts: DataFrame, bars: DataFrame, first_end, last_end, months: int = LOOKBACK_MONTHS,
                   by: Sequence[str] = ()) -> DataFrame:
    """Monthly rows of every lookback slice between two month-start interval ends, with ``interval_end``.

    A slice holds ``months`` whole months, whose rows all slices share, and the last days of the month
    before them, which are rolled up for that slice alone. No daily bar is copied.
    """
    month = F.to_date(F.concat("month", F.lit("-01")))
    ends = F.transform(F.sequence(F.lit(1), F.lit(months)), lambda k: F.add_months(month, k))
    whole = parts.select("*", F.explode(ends).alias("interval_end"))
    end = F.add_months(F.trunc("date", "MM"), months + 1)
    stub = bars.where(F.col("date") >= F.add_months(F.date_sub(end, 1), -months)).select(*by, "symbol", "date", "close", "month")
    stub = month_parts(stub, by).withColumn("interval_end", F.add_months(month, months + 1))
    return whole.unionByName(stub).where(F.col("interval_end").between(F.lit(first_end), F.lit(last_end)))


def monthly_returns(monthly: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Imbalance, lagged price and returns of every month against the row before it."""
    base = monthly.select(
        *by, "symbol", "month", "date", "close",
        ((F.col("down") - F.col("up")) / F.col("total")).alias("imbalance"),
        F.lag("close").over(Window.partitionBy(*by, "symbol").orderBy("month")).alias("prclag"),
    )
    ret = F.when(F.col("prclag") != 0, F.try_divide(F.col("close"), F.col("prclag")) - 1)
    base = base.withColumn("ret", ret)
    return base.withColumn("logret", F.when(1 + F.col("ret") > 0, F.log(1 + F.col("ret"))))


def with_momentum(returns: DataFrame, by: Sequence[str] = (), window: int = WINDOW_MONTHS, skip: int = SKIP_MONTHS) -> DataFrame:
    """Add pret, id and mom_score over the ``window`` rows that end ``skip`` rows before each row.

    pret is the sum of the log returns, id the sign of pret times the mean imbalance of the same rows;
    both need all values and are rounded to 12 decimals.
    """
    w = Window.partitionBy(*by, "symbol").orderBy("month")
    frame = w.rowsBetween(-(window + skip - 1), -skip)
    full = F.lit(window)
    pret = F.when(F.count("logret").over(frame) == full, F.sum("logret").over(frame))
    mean_imb = F.when(F.count("imbalance").over(frame) == full, F.avg("imbalance").over(frame))
    feats = returns.withColumn("pret", F.round(pret, FEATURE_DECIMALS) + 0.0).withColumn("_mean_imb", mean_imb)
    feats = feats.withColumn(
        "id", F.round(F.signum("pret") * F.col("_mean_imb"), FEATURE_DECIMALS) + 0.0)
    return feats.withColumn("mom_score", F.col("pret") * F.abs(F.col("id"))).drop("_mean_imb")


def monthly_features(monthly: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Imbalance, returns, skip-month momentum, information discreteness, score and lagged price.

    Rows are numbered per symbol in month order (months without bars are skipped), so momentum covers
    rows t-12..t-2.
    """
    return with_momentum(monthly_returns(monthly, by), by).select(
        *by, "symbol", "month", "date", "close", "imbalance", "ret", "logret", "pret", "id", "mom_score", "prclag")


def eligible_universe(features: DataFrame, min_price: float = MIN_PRICE) -> DataFrame:
    """Rows with both features and a previous month-end close of at least ``min_price``."""
    return features.where(F.col("pret").isNotNull() & F.col("id").isNotNull()
                          & (F.col("prclag") >= F.lit(min_price)))


def model_features(prices: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Daily prices to the monthly feature panel."""
    return monthly_features(monthly_rollup(daily_returns(prices, by), by), by)
