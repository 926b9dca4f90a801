"""Operators over the stored asset table and the sequence of applied asset batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketfold.operators.fold import eligible, universe_events
from marketfold.schemas import ASSET_PAYLOAD_COLS, ASSET_TABLE_COLS


def tradable_assets(assets: DataFrame) -> DataFrame:
    """Stored assets that are active, tradable, fractionable and shortable (NULL fails)."""
    return assets.where(eligible()).select(*ASSET_TABLE_COLS)


def current_symbols(assets: DataFrame) -> DataFrame:
    """Distinct symbols of the tradable assets: the universe whose bars get loaded."""
    return tradable_assets(assets).select("symbol").distinct()


def symbol_id_conflicts(assets: DataFrame) -> DataFrame:
    """Symbols held by two or more ids, with the ids and how many are active or eligible."""
    grouped = assets.groupBy("symbol").agg(
        F.array_sort(F.collect_list("id")).alias("ids"),
        F.count(F.lit(1)).alias("_n"),
        F.sum((F.col("status") == "active").cast("long")).alias("active_ids"),
        F.sum(eligible().cast("long")).alias("eligible_ids"),
    )
    return grouped.where(F.col("_n") > 1).select(
        "symbol", "ids", F.coalesce("active_ids", F.lit(0)).alias("active_ids"), "eligible_ids")


def stale_assets(assets: DataFrame, applied_status: DataFrame) -> DataFrame:
    """Stored ids absent from the latest applied asset batch, with when each was last seen.

    ``assets`` carries ``update_seq``; an id is in the latest batch exactly when its update_seq is
    that batch's seq. The latest seq is one row, joined on a constant key.
    """
    latest = applied_status.where(F.col("status") == "applied").agg(F.max("seq").alias("_latest"))
    tagged = assets.withColumn("_k", F.lit(1)).join(
        F.broadcast(latest.withColumn("_k", F.lit(1))), "_k")
    return tagged.where(F.col("update_seq") != F.col("_latest")).select(
        "id", "symbol", "status", "update_id", F.col("update_seq.fetched_at").alias("last_seen"))


def asset_change_log(applied_rows: DataFrame) -> DataFrame:
    """Per applied batch and already-stored id: the payload columns the batch changed.

    Compares each version with the id's previous version (NULL equals NULL); first appearances and
    unchanged rewrites are not listed.
    """
    w = Window.partitionBy("id").orderBy("seq")
    prev = F.lag(F.struct(*ASSET_PAYLOAD_COLS)).over(w)
    staged = applied_rows.withColumn("_prev", prev)
    names = sorted(ASSET_PAYLOAD_COLS)
    changed = F.array_compact(F.array(*[
        F.when(~F.col(c).eqNullSafe(F.col(f"_prev.{c}")), F.lit(c)) for c in names]))
    out = staged.where(F.col("_prev").isNotNull()).select(
        "id", "job", "run_id", "fetched_at", changed.alias("changed_columns"))
    return out.where(F.size("changed_columns") > 0)


def asset_history(applied_rows: DataFrame) -> DataFrame:
    """Every version of each asset with the time it was valid; ``valid_to`` is NULL for the current one.

    A version ends when a batch changes one of its columns (NULL equals NULL). Of batches fetched at the same
    moment the last one counts. An id that later batches lack keeps its version.
    """
    at = applied_rows.groupBy("id", F.col("fetched_at").alias("valid_from")).agg(
        F.max_by(F.struct(*ASSET_PAYLOAD_COLS), "seq").alias("version"))
    w = Window.partitionBy("id").orderBy("valid_from")
    changes = at.withColumn("before", F.lag("version").over(w)).where(~F.col("version").eqNullSafe(F.col("before")))
    return changes.select("id", "version.*", "valid_from", F.lead("valid_from").over(w).alias("valid_to"))


def universe_history(applied_rows: DataFrame, applied_status: DataFrame) -> DataFrame:
    """Universe size after each applied asset batch and symbols added or removed by it."""
    events = universe_events(applied_rows)
    net = events.groupBy("symbol", "seq").agg(F.sum("delta").alias("net"))
    w = Window.partitionBy("symbol").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    after = net.withColumn("after", F.sum("net").over(w))
    after = after.withColumn("before", F.col("after") - F.col("net"))
    moves = after.groupBy("seq").agg(
        F.sum(((F.col("before") == 0) & (F.col("after") > 0)).cast("long")).alias("added"),
        F.sum(((F.col("before") > 0) & (F.col("after") == 0)).cast("long")).alias("removed"),
    )
    runs = applied_status.where(F.col("status") == "applied").select("job", "run_id", "fetched_at", "seq")
    joined = runs.join(moves, "seq", "left").fillna(0, ["added", "removed"])
    # One row per applied run: a small table, so the running total runs in one task.
    total = Window.orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    return joined.select(
        "job", "run_id", "fetched_at",
        F.sum(F.col("added") - F.col("removed")).over(total).cast("long").alias("size"),
        F.col("added").cast("long").alias("added"), F.col("removed").cast("long").alias("removed"),
    )
