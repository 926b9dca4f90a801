"""The keyed upsert fold, expressed as set operations instead of a loop over runs.

Applying batches one after another in run order, where a batch replaces all payload columns of
the keys it holds and keeps the first ``insert_id``, has a closed form:

* a key's values and ``update_id`` come from the latest applied batch holding it (the largest seq);
* its ``insert_id`` comes from the earliest one (the smallest seq).

Both are ordinary aggregations with map-side partial aggregation, so thousands of runs fold in one
shuffle, and the result does not depend on how the runs were grouped into jobs. Folding a batch a
second time changes nothing, because its seq ties with itself. Stored rows carry ``insert_seq`` and
``update_seq`` so later folds can continue from them.

The bar universe of a run depends on the asset table right after that run's asset batch. It is an
as-of lookup: each asset version is valid from its run until the id's next version, and a symbol is
in the universe while at least one of its ids has an eligible version. Version changes become +1/-1
events per symbol, and their running sum gives the spans of runs during which the symbol is in the
universe. A run's bars of the symbol are kept if the run lies in one of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketfold.schemas import ASSET_PAYLOAD_COLS, MEASURE_COLS


def eligible(status="status", tradable="tradable", fractionable="fractionable",
             shortable="shortable") -> Column:
    """Active, tradable, fractionable and shortable; a NULL flag fails."""
    return ((F.col(status) == "active")
            & F.coalesce(F.col(tradable), F.lit(False))
            & F.coalesce(F.col(fractionable), F.lit(False))
            & F.coalesce(F.col(shortable), F.lit(False)))


def _versions(rows: DataFrame, payload: list[str]) -> DataFrame:
    """Batch rows as versions: values plus update and insert lineage taken from their own run."""
    return rows.select(*payload, F.col("seq").alias("update_seq"), F.col("seq").alias("insert_seq"))


def _fold(versions: DataFrame, key: list[str], values: list[str]) -> DataFrame:
    """Latest values and both lineages of each key. Run ids are read from the seqs, so they aren't moved twice."""
    folded = versions.groupBy(*key).agg(
        F.max(F.struct("update_seq", *values)).alias("_v"), F.min("insert_seq").alias("insert_seq"))
    return folded.select(*key, *[F.col(f"_v.{c}").alias(c) for c in values],
                         F.col("insert_seq.run_id").alias("insert_id"), F.col("_v.update_seq.run_id").alias("update_id"),
                         "insert_seq", F.col("_v.update_seq").alias("update_seq"))


# ----------------------------------------------------------------------------------------- assets

def fold_assets(batch_rows: DataFrame, prior: DataFrame | None = None) -> DataFrame:
    """Asset table after folding applied batch rows (id, payload, run_id, seq) onto ``prior``."""
    versions = _versions(batch_rows, ["id", *ASSET_PAYLOAD_COLS])
    if prior is not None:
        versions = versions.unionByName(prior.select(*versions.columns))
    return _fold(versions, ["id"], ASSET_PAYLOAD_COLS)


def universe_events(batch_rows: DataFrame, prior: DataFrame | None = None) -> DataFrame:
    """Membership changes of the universe: (symbol, seq, delta) with delta +1 or -1.

    ``batch_rows`` are applied asset batch rows; ``prior`` is a stored asset table whose rows act as
    each id's version from its ``update_seq``.
    """
    versions = batch_rows.select("id", "symbol", eligible().alias("elig"), "seq")
    if prior is not None:
        versions = versions.unionByName(
            prior.select("id", "symbol", eligible().alias("elig"), F.col("update_seq").alias("seq")))
    w = Window.partitionBy("id").orderBy("seq")
    prev_symbol, prev_elig = F.lag("symbol").over(w), F.lag("elig").over(w)
    staged = versions.select(
        "id", "symbol", "elig", "seq",
        prev_symbol.alias("prev_symbol"), prev_elig.alias("prev_elig"),
        (F.row_number().over(w) == 1).alias("first"),
    )
    changed = (F.col("first") | ~F.col("symbol").eqNullSafe(F.col("prev_symbol"))
               | (F.col("elig") != F.col("prev_elig")))
    start = F.when(F.col("elig") & changed,
                   F.struct(F.col("symbol").alias("symbol"), F.lit(1).alias("delta")))
    end = F.when(~F.col("first") & F.col("prev_elig") & changed,
                 F.struct(F.col("prev_symbol").alias("symbol"), F.lit(-1).alias("delta")))
    events = staged.select("seq", F.explode(F.array_compact(F.array(start, end))).alias("e"))
    return events.select(F.col("e.symbol").alias("symbol"), "seq", F.col("e.delta").alias("delta"))


def universe_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Where two series of membership events differ: (seq, delta), +1 where a symbol begins to differ.

    A symbol differs while it is in one universe and not in the other. At any time the sum of all deltas
    so far is the number of symbols that differ then.
    """
    both = old.select("symbol", "seq", F.col("delta").alias("o"), F.lit(0).alias("n")).unionByName(
        new.select("symbol", "seq", F.lit(0).alias("o"), F.col("delta").alias("n")))
    steps = both.groupBy("symbol", "seq").agg(F.sum("o").alias("o"), F.sum("n").alias("n"))
    w = Window.partitionBy("symbol").orderBy("seq")
    so_far = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    differs = ((F.sum("o").over(so_far) > 0) != (F.sum("n").over(so_far) > 0)).cast("int")
    return steps.withColumn("differs", differs).withColumn(
        "delta", F.col("differs") - F.lag("differs", 1, 0).over(w)).where("delta <> 0").groupBy("seq").agg(
        F.sum("delta").alias("delta"))


def in_universe(rows: DataFrame, events: DataFrame) -> DataFrame:
    """Keep rows (with ``symbol`` and ``seq``) whose symbol is in the universe at their seq.

    Events at the same seq as a row count first: a run's asset batch is applied before its bars.
    Events are made into the few spans of time that each symbol spent in the universe, which do not
    overlap. Rows meet the spans of their symbol, so they are shuffled once, by symbol, and a fold by
    symbol and date goes on from there.
    """
    w = Window.partitionBy("symbol").orderBy("seq")
    so_far = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    steps = events.groupBy("symbol", "seq").agg(F.sum("delta").alias("delta")).withColumn("inside", F.sum("delta").over(so_far) > 0)
    turns = steps.withColumn("before", F.lag("inside", 1, False).over(w)).where("inside <> before")
    spans = turns.select(F.col("symbol").alias("_symbol"), "inside", F.col("seq").alias("_from"),
                         F.lead("seq").over(w).alias("_until")).where("inside").drop("inside")
    during = (F.col("seq") >= F.col("_from")) & (F.col("_until").isNull() | (F.col("seq") < F.col("_until")))
    return rows.join(spans, (F.col("symbol") == F.col("_symbol")) & during, "left_semi")


# ------------------------------------------------------------------------------------------- bars

def fold_bars(kept: DataFrame, prior: DataFrame | None = None) -> DataFrame:
    """Bar table after folding kept bars (symbol, date, measures, run_id, seq) onto ``prior``.

    Output: symbol, date, the seven measures, insert_id, update_id, insert_seq, update_seq.
    """
    versions = _versions(kept, ["symbol", "date", *MEASURE_COLS])
    if prior is not None:
        versions = versions.unionByName(prior.select(*versions.columns))
    return _fold(versions, ["symbol", "date"], MEASURE_COLS)


def fold_again(kept: DataFrame, stored: DataFrame) -> DataFrame:
    """Stored bars after applying ``kept`` once more: its values win whatever run wrote the stored ones."""
    values, first = [*MEASURE_COLS, "update_id", "update_seq"], ["insert_id", "insert_seq"]
    again = fold_bars(kept)
    both = again.withColumn("_turn", F.lit(1)).unionByName(
        stored.select(*again.columns).withColumn("_turn", F.lit(0)))
    return both.groupBy("symbol", "date").agg(
        F.max_by(F.struct(*values), "_turn").alias("_new"), F.min_by(F.struct(*first), "_turn").alias("_old"),
    ).select("symbol", "date", "_new.*", "_old.*")


def bar_history(kept: DataFrame) -> DataFrame:
    """Kept bars with the version each one replaced (``prev``: measures and run_id, or NULL)."""
    w = Window.partitionBy("symbol", "date").orderBy("seq")
    prev = F.lag(F.struct(*MEASURE_COLS, "run_id")).over(w)
    hist = kept.withColumn("prev", prev)
    differs = F.lit(False)
    for m in MEASURE_COLS:
        differs = differs | ~F.col(m).eqNullSafe(F.col(f"prev.{m}"))
    return hist.withColumn("restated", F.col("prev").isNotNull() & differs)
