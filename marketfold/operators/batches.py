"""Landed batches: flattening, run order, key checks and value rules.

A batch is everything one run ``(job, run_id)`` landed. Runs are ordered by ``seq`` = (fetched_at,
job, run_id). A batch is accepted or rejected as a whole, and that decision depends only on the
batch itself, so it is computed for all batches at once with one aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketfold.functions import attributes_text, bar_date, nan_to_null, run_seq
from marketfold.schemas import ASSET_PAYLOAD_COLS, BAR_MEASURES, MEASURE_COLS

RUN_KEYS = ["job", "run_id", "fetched_at"]


# ----------------------------------------------------------------------------------------- assets

def asset_snapshot_rows(asset_feed: DataFrame) -> DataFrame:
    """US-equity rows of the asset feed, identical landed rows once, attributes still a list."""
    return asset_feed.where(F.col("asset_class") == "us_equity").dropDuplicates()


def asset_batch_rows(asset_feed: DataFrame) -> DataFrame:
    """Asset batch rows: US equities, identical rows once, attributes as stored text, with ``seq``."""
    rows = asset_snapshot_rows(asset_feed)
    return rows.select(
        *RUN_KEYS, "id",
        *[attributes_text("attributes").alias(c) if c == "attributes" else F.col(c)
          for c in ASSET_PAYLOAD_COLS],
        run_seq().alias("seq"),
    )


def asset_batch_status(batch_rows: DataFrame) -> DataFrame:
    """One row per asset batch: ``status`` 'applied' or 'rejected' and the ``reason``.

    A batch is rejected when it holds a NULL id or one id with two different rows.
    """
    per_id = batch_rows.groupBy(*RUN_KEYS, "id").agg(F.count(F.lit(1)).alias("rows"))
    flags = per_id.groupBy(*RUN_KEYS).agg(
        F.max(F.col("id").isNull().cast("int")).alias("null_id"),
        F.max((F.col("rows") > 1).cast("int")).alias("repeated_id"),
    )
    reason = (F.when(F.col("null_id") == 1, F.lit("null_id"))
              .when(F.col("repeated_id") == 1, F.lit("repeated_id")))
    return flags.select(
        *RUN_KEYS,
        F.when(reason.isNull(), F.lit("applied")).otherwise(F.lit("rejected")).alias("status"),
        reason.alias("reason"),
        run_seq().alias("seq"),
    )


def accepted(rows: DataFrame, status: DataFrame) -> DataFrame:
    """Rows of applied batches only.

    The status side has one row per run, so it is sent to the rows, which stay where they are.
    """
    ok = status.where(F.col("status") == "applied").select("job", "run_id")
    return rows.join(F.broadcast(ok), ["job", "run_id"], "left_semi")


# ------------------------------------------------------------------------------------------- bars

def flatten_bars(bar_feed: DataFrame) -> DataFrame:
    """One row per listed bar: identical responses once, NaN as NULL, date cut from the bar text."""
    return listed_bars(bar_feed.dropDuplicates())


def listed_bars(responses: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per listed bar of every response, with the columns ``keep`` of the response."""
    flat = responses.select(*RUN_KEYS, "symbol", *keep, F.inline("bars"))
    return flat.select(
        *RUN_KEYS, "symbol", *keep, "t", bar_date("t").alias("date"),
        *[nan_to_null(src).alias(dst) for dst, src in BAR_MEASURES],
    )


def distinct_batch_bars(flat: DataFrame) -> DataFrame:
    """Distinct bars per batch and key, with ``versions`` = distinct bars sharing the key.

    One aggregation on (run, symbol, date) both removes repeated bars and counts conflicting ones;
    partial aggregation merges the sets before the shuffle.
    """
    bar = F.struct("t", *MEASURE_COLS)
    grouped = flat.groupBy(*RUN_KEYS, "symbol", "date").agg(F.collect_set(bar).alias("bars"))
    return grouped.select(
        *RUN_KEYS, "symbol", "date", F.size("bars").cast("long").alias("versions"),
        F.inline("bars"),
    ).withColumn("seq", run_seq())


def key_versions(flat: DataFrame) -> DataFrame:
    """One row per batch and key of listed bars, with ``versions`` = 1, or 2 where its bars differ.

    It tells ``bar_batch_status`` which batches to apply, without moving the bars: each one counts by a 64-bit hash.
    """
    # Listed bars hold no NaN, so it can stand for NULL, which a hash would pass over.
    bar = F.xxhash64(F.isnull("t"), "t", *[F.coalesce(m, F.lit(float("nan"))) for m in MEASURE_COLS])
    keys = flat.select(*RUN_KEYS, "symbol", "date", bar.alias("bar")).groupBy(*RUN_KEYS, "symbol", "date").agg(
        F.min("bar").alias("low"), F.max("bar").alias("high"))
    return keys.select(*RUN_KEYS, "symbol", "date", F.when(F.col("low") < F.col("high"), 2).otherwise(1).alias("versions"))


def key_check(distinct_bars: DataFrame) -> DataFrame:
    """Keys that make a bar batch invalid: NULL symbol, or more than one distinct bar per key."""
    bad = distinct_bars.where(F.col("symbol").isNull() | (F.col("versions") > 1))
    return bad.select("job", "run_id", "symbol", "date", "versions").dropDuplicates(
        ["job", "run_id", "symbol", "date"])


def bar_batch_status(bar_feed: DataFrame, distinct_bars: DataFrame) -> DataFrame:
    """One row per landed bar run (empty responses included): status, reason, distinct bar count."""
    flags = distinct_bars.groupBy("job", "run_id").agg(
        F.max(F.col("symbol").isNull().cast("int")).alias("null_symbol"),
        F.max((F.col("versions") > 1).cast("int")).alias("duplicate_key"),
        F.count(F.lit(1)).alias("bars"),
    )
    runs = bar_feed.select(*RUN_KEYS).distinct()
    joined = runs.join(flags, ["job", "run_id"], "left")
    reason = (F.when(F.col("null_symbol") == 1, F.lit("null_symbol"))
              .when(F.col("duplicate_key") == 1, F.lit("duplicate_key")))
    return joined.select(
        *RUN_KEYS,
        F.when(reason.isNull(), F.lit("applied")).otherwise(F.lit("rejected")).alias("status"),
        reason.alias("reason"),
        F.coalesce(F.col("bars"), F.lit(0)).cast("long").alias("bars"),
        run_seq().alias("seq"),
    )


# ------------------------------------------------------------------------------------ value rules

def validate_bars(bar_feed: DataFrame) -> DataFrame:
    """One row per landed bar and broken rule (job, run_id, symbol, date, close, rule).

    A bar listed twice in one response is one bar. Comparisons with NULL break no rule except
    ``null_close``.
    """
    flat = flatten_bars(bar_feed).dropDuplicates()
    key = ["job", "run_id", "symbol", "date"]
    rows = flat.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy(*key)))
    o, h, lo, c, v = (F.col(x) for x in ("open", "high", "low", "close", "volume"))
    rules = [
        ("null_symbol", F.col("symbol").isNull()),
        ("duplicate_key", (F.col("_n") > 1) & F.col("symbol").isNotNull()),
        ("bad_date", F.col("date").isNull()),
        ("null_close", c.isNull()),
        ("nonpositive_price", (o <= 0) | (h <= 0) | (lo <= 0) | (c <= 0)),
        ("high_below_low", h < lo),
        ("outside_range", (o < lo) | (o > h) | (c < lo) | (c > h)),
        ("negative_volume", v < 0),
    ]
    broken = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]))
    return rows.select("job", "run_id", "symbol", "date", "close",
                       F.explode(broken).alias("rule"))
