"""The backtest for a grid of settings: does the strategy hold up away from its own?

All settings share the monthly rows and returns of each lookback, and rows are binned once for each
momentum window. Quintiles and portfolio sizes only pick among them, so a larger grid costs little more.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketfold.functions import month_key
from marketfold.operators import features as feat
from marketfold.operators import portfolio

#: Months of momentum, months skipped after them, discreteness quintile and number of positions.
SETTINGS = {"window": (6, 11), "skip": (1, 2), "idbin": (0, 4), "size": (10, 25)}
ENDS = ["interval_end"]


def portfolios(monthly: DataFrame, settings: dict = SETTINGS) -> DataFrame:
    """Positions for every interval end of ``monthly`` and every combination of ``settings``.

    Only rows of the month before an interval end compete, as they do in the model's own settings, whose
    window fills the lookback.
    """
    rows = feat.monthly_returns(monthly, ENDS)
    spans = list(product(settings["window"], settings["skip"]))
    for i, (window, skip) in enumerate(spans):
        rows = feat.with_momentum(rows, ENDS, window, skip).withColumn(
            f"span{i}", F.struct(F.lit(window).alias("window"), F.lit(skip).alias("skip"), "pret", "id", "mom_score"))
        rows = rows.drop("pret", "id", "mom_score")
    latest = rows.where(F.col("month") == month_key(F.add_months("interval_end", -1)))
    spread = latest.select(*ENDS, "symbol", "month", "date", "prclag", F.inline(F.array(*[f"span{i}" for i in range(len(spans))])))
    by = [*ENDS, "window", "skip"]
    chosen = portfolio.binned(feat.eligible_universe(spread), by).where(
        (F.col("mombin") == portfolio.MOM_BIN) & F.col("idbin").isin(list(settings["idbin"])))
    place = F.row_number().over(Window.partitionBy(*by, "idbin").orderBy(*portfolio.candidate_order()))
    sizes = F.explode(F.array(*[F.lit(s) for s in settings["size"]]))
    top = chosen.withColumn("place", place).where(F.col("place") <= max(settings["size"]))
    return top.withColumn("size", sizes).where(F.col("place") <= F.col("size")).select(
        *by, F.col("idbin").cast("int").alias("idbin"), "size", "symbol", (F.lit(1.0) / F.col("size")).alias("weight"))


def outcomes(held: DataFrame, monthly: DataFrame, ends: DataFrame, settings: dict = SETTINGS) -> DataFrame:
    """Months with a portfolio, their mean return, total growth and deepest drawdown of each combination.

    A month without a portfolio earns nothing. ``monthly`` holds each symbol's last close by month.
    """
    by = list(settings)
    grid = ends
    for name, values in settings.items():
        grid = grid.withColumn(name, F.explode(F.array(*[F.lit(v) for v in values])))
    closes = monthly.where(F.col("close").isNotNull()).select("symbol", "month", F.col("close").alias("last_close"))
    returns = grid.join(portfolio.held_returns(held, closes, [*ENDS, *by]), [*ENDS, *by], "left")
    order = Window.partitionBy(*by).orderBy("interval_end").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    value = returns.withColumn("value", F.product(1 + F.coalesce("ret", F.lit(0.0))).over(order))
    fall = F.col("value") / F.greatest(F.lit(1.0), F.max("value").over(order)) - 1

    def rounded(x):
        return F.round(x, 9) + 0.0
    return value.withColumn("fall", fall).groupBy(*by).agg(
        F.count("ret").alias("months"), rounded(F.avg("ret")).alias("mean_ret"),
        rounded(F.max_by("value", "interval_end") - 1).alias("growth"), rounded(F.min("fall")).alias("drawdown"))
