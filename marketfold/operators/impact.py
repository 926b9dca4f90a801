"""Which past portfolios a late correction of bars reaches, and how they change.

A corrected close matters to every portfolio whose lookback holds its day. To compare such a portfolio
just before and just after the correcting batch, the stored bars of both moments are needed. No table is
copied for that: each version of a bar carries the moments at which it was the stored one, each month of a
symbol is rolled up once for every moment at which it changed, and a portfolio picks the rows that were
valid at its moment. All batches and portfolios are computed in one job.

Moments are numbered in run order: 2i is just before the i-th batch looked at, and 2i + 1 just after it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketfold.functions import month_key
from marketfold.operators import features as feat
from marketfold.operators import portfolio

MOMENT = ["moment", "interval_end"]


def moments(runs: DataFrame, chosen: Column) -> DataFrame:
    """The first moment at which each of ``runs`` (seq) counts, and its batch number where ``chosen``.

    The window is over runs, one row each. Runs after the last chosen one count at none of the moments.
    """
    order = Window.orderBy("seq")
    rows = runs.select("seq", F.coalesce(chosen, F.lit(False)).alias("picked")).distinct()
    so_far = F.count_if("picked").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    rows = rows.withColumn("n", so_far)
    return rows.select("seq", F.when(F.col("picked"), F.col("n")).alias("batch"),
                       F.when(F.col("picked"), 2 * F.col("n") + 1).otherwise(2 * F.col("n") + 2).alias("since"))


def close_versions(kept: DataFrame, runs: DataFrame) -> DataFrame:
    """Every close a bar has had: symbol, date, month, close, seq, batch and the moments since and until.

    ``kept`` holds the bars of applied runs that were stored. A run that leaves a close as it was makes no
    version. ``until`` is null for the close that stays.
    """
    w = Window.partitionBy("symbol", "date").orderBy("seq")
    before = F.lag(F.struct("close")).over(w)
    new = kept.select("symbol", "date", "close", "seq", before.alias("before")).where(
        F.col("before").isNull() | ~F.col("close").eqNullSafe(F.col("before.close")))
    return new.drop("before").join(runs, "seq").withColumn("until", F.lead("since").over(w)).select(
        "symbol", "date", month_key("date").alias("month"), "close", "seq", "batch", "since", "until")


def reached(versions: DataFrame, first_end) -> DataFrame:
    """Portfolios that each batch reaches: batch, seq, interval_end, and the number of ``bars`` it changed there.

    They are those at month starts from ``first_end`` to the day the batch was fetched (UTC) whose lookback
    holds a bar that the batch inserted or gave another close.
    """
    months = F.sequence(F.lit(1), F.lit(feat.LOOKBACK_MONTHS + 1))
    ends = F.transform(months, lambda k: F.add_months(F.trunc("date", "MM"), k))
    fetched = F.date_from_unix_date(F.floor(F.unix_micros("seq.fetched_at") / 86_400_000_000).cast("int"))
    end = F.col("interval_end")
    return versions.where("batch is not null").select("batch", "seq", "date", F.explode(ends).alias("interval_end")).where(
        end.between(F.lit(first_end), fetched)
        & (F.col("date") >= F.add_months(F.date_sub(end, 1), -feat.LOOKBACK_MONTHS))
    ).groupBy("batch", "seq", "interval_end").agg(F.count("*").alias("bars"))


def months_at(versions: DataFrame, first_end, last_end) -> DataFrame:
    """Monthly rows of every lookback slice, one for each time their month changed, with since and until."""
    by = ["since", "until"]
    changes = versions.select("symbol", "month", "since").distinct().withColumn(
        "until", F.lead("since").over(Window.partitionBy("symbol", "month").orderBy("since")))
    # A month holds few bars of a symbol, so each change meets few versions.
    stored = versions.select("symbol", "month", "date", "close", F.col("since").alias("v_since"), F.col("until").alias("v_until"))
    bars = changes.join(stored, ["symbol", "month"]).where(
        (F.col("v_since") <= F.col("since")) & F.coalesce(F.col("since") < F.col("v_until"), F.lit(True)))
    bars = bars.select(*by, "symbol", "date", "close", "month")
    return feat.monthly_slices(feat.month_parts(bars, by), bars, first_end, last_end, by=by)


def changed_portfolios(versions: DataFrame, reach: DataFrame, first_end, last_end, n: int = portfolio.NUM_POSITIONS) -> DataFrame:
    """One row per batch and portfolio it reaches: the symbols it ``added`` and ``removed``, in order.

    ``versions`` must hold every month in the lookback of the portfolios in ``reach``.
    """
    both = reach.select("interval_end", F.explode(F.array(2 * F.col("batch"), 2 * F.col("batch") + 1)).alias("moment"))
    valid = (F.col("since") <= F.col("moment")) & F.coalesce(F.col("moment") < F.col("until"), F.lit(True))
    months = months_at(versions, first_end, last_end).join(both, "interval_end").where(valid).drop("since", "until")
    held = portfolio.portfolio(feat.monthly_features(feat.joined_months(months, MOMENT), MOMENT), n, MOMENT)
    after = F.col("moment") % 2 == 1
    sides = held.groupBy(F.floor(F.col("moment") / 2).alias("batch"), "interval_end", "symbol").agg(
        F.bool_or(after).alias("after"), F.bool_or(~after).alias("before"))

    def only(side: str, other: str) -> Column:
        return F.array_sort(F.collect_set(F.when(F.col(side) & ~F.col(other), F.col("symbol"))))
    moved = sides.groupBy("batch", "interval_end").agg(only("after", "before").alias("added"), only("before", "after").alias("removed"))
    none = F.array().cast("array<string>")
    return reach.join(moved, ["batch", "interval_end"], "left").select(
        F.col("seq.job").alias("job"), F.col("seq.run_id").alias("run_id"), "interval_end", "bars",
        F.coalesce("added", none).alias("added"), F.coalesce("removed", none).alias("removed"))
