"""Properties: results do not depend on partitioning or row order, and later bars never change a
portfolio. Extra bars added here are made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from marketfold.operators import features, ingest, portfolio
from marketfold.plans import queries as q


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_fold_ignores_partitioning_and_order(spark, small):
    a, b = q._feeds(spark, small)
    base = ingest.ingest_frames(a, b)
    shuffled = ingest.ingest_frames(a.repartition(7).orderBy(F.rand(3)),
                                    b.repartition(3).orderBy(F.rand(5)))
    assert _rows(base.bars) == _rows(shuffled.bars)
    assert _rows(base.assets) == _rows(shuffled.assets)


def test_bars_after_the_interval_end_never_change_the_portfolio(spark, small):
    bars = q.stored_bars(spark, small)
    end = "2024-12-01"
    before = portfolio.fip_model(features.lookback_prices(bars, end))
    # Made-up bars from the interval end on, with extreme closes for every stored symbol.
    days = F.array(*[F.struct(F.lit(dt.date(2024, 12, d)).alias("date"),
                              F.lit(1e6 * d).alias("close")) for d in range(1, 28)])
    late = bars.select("symbol").distinct().select("symbol", F.inline(days)) \
        .withColumn("month", F.lit("2024-12"))
    extended = bars.select("symbol", "date", "close", "month").unionByName(late)
    after = portfolio.fip_model(features.lookback_prices(extended, end))
    assert _rows(before) == _rows(after)
    assert before.count() > 0


def test_backfill_month_by_month_equals_one_job(spark, small):
    from marketfold.plans.store import BarStore
    from marketfold.session import new_work_dir
    a, b = q._feeds(spark, small)
    months = [f"scheduled__2022-{m:02d}-01T00:00:00+00:00" for m in range(1, 7)]

    def history(df):
        return df.where((F.col("job") == "bars_history") & F.col("run_id").isin(months))

    one_job = BarStore(spark, new_work_dir(spark, "test-backfill-one"))
    one_job.apply(history(a), history(b))
    by_month = BarStore(spark, new_work_dir(spark, "test-backfill-each"))
    for run_id in months:
        this = F.col("run_id") == run_id
        by_month.apply(history(a).where(this), history(b).where(this), load_id=run_id)
    assert _rows(one_job.bars()) == _rows(by_month.bars())
    assert _rows(one_job.assets()) == _rows(by_month.assets())
    assert one_job.bars().count() > 0
