"""The landing log: landed rows by file and month, and the stored tables kept in step with it.

Layout below the folder of a log::

    bars/month=.../file=.../    landed bars, one row per listed bar
    assets/file=.../            landed asset rows
    runs/kind=.../file=.../     the runs of each file, with the months their bars lie in

A landed file is known by its path, size and time of change. A file that was replaced is thus a new
one, and the rows of the old one no longer count. ``refresh`` finds the runs that new and vanished
files touch, the months of their bars, and the months of other runs whose universe they change. Only
those months are folded again, each from all its landed rows, so the tables always equal a load of
everything that lies in the landing folder.
"""

from __future__ import annotations

import hashlib
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketfold.files import FileOps
from marketfold.functions import bar_date, month_key, run_seq
from marketfold.operators import batches as B
from marketfold.operators import fold
from marketfold.operators.ingest import BAR_ROW_COLS
from marketfold.plans.store import LEDGER, SEQ, BarStore
from marketfold.schemas import ASSET_FEED, ASSET_PAYLOAD_COLS, LANDED, MEASURE_COLS, D, DT, L, S, TS

FILE = T.StructField("file", S)
RUN = [T.StructField("job", S), T.StructField("run_id", S), T.StructField("fetched_at", TS)]
BARS = T.StructType([*RUN, T.StructField("symbol", S), T.StructField("t", S), T.StructField("date", DT),
                     *[T.StructField(m, D) for m in MEASURE_COLS], T.StructField("month", S), FILE])
ASSETS = T.StructType([*ASSET_FEED.fields, FILE])
RUNS = T.StructType([*RUN, T.StructField("months", T.ArrayType(S)), T.StructField("kind", S), FILE])
UNIVERSE = T.StructType([T.StructField("symbol", S), T.StructField("seq", SEQ), T.StructField("delta", L)])
#: Folder that Spark writes rows with a NULL partition value to.
NO_MONTH = "__HIVE_DEFAULT_PARTITION__"


def landed_files(spark: SparkSession, landing: str, tables: list[str]) -> dict[str, str]:
    """Id of every file that lies in the landing folder now, by table and path."""
    files, out = FileOps(spark), {}
    for name in tables:
        path = f"{landing.rstrip('/')}/{name}.parquet"
        if not files.exists(path):
            raise FileNotFoundError(path)
        for file, state in files.data_files(path).items():
            out[f"{name} {file}"] = hashlib.sha1(f"{file} {state}".encode()).hexdigest()[:16]
    return out


class LandingLog:
    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root, self.files = spark, root, FileOps(spark)

    def landed(self, name: str, paths: dict[str, str]) -> DataFrame:
        """Rows of the table ``name`` in the landed files ``paths``, with the ``file`` id of theirs."""
        # A short list of file names: sent to the rows, so that no file's rows are gathered in one task.
        ids = F.broadcast(self.spark.createDataFrame([(self.files.uri(p), f) for p, f in paths.items()], "_uri string, file string"))
        return self.spark.read.schema(LANDED[name]).parquet(*paths).withColumn(
            "_uri", F.regexp_replace("_metadata.file_path", "^file:/+", "file:/")).join(ids, "_uri", "left").withColumn(
            "file", F.coalesce("file", F.raise_error(F.concat(F.lit("not a landed file: "), "_uri")))).drop("_uri")

    def add(self, arrived: list[tuple[str, str, str]]) -> None:
        """Log the rows of landed files (table, path, id); a file logged before is written again."""
        for name in sorted({table for table, _, _ in arrived}):
            rows = self.landed(name, {path: file for table, path, file in arrived if table == name})
            months = F.array().cast("array<string>")
            if name == "bar_feed":
                months = F.array_distinct(F.transform("bars.t", lambda t: F.coalesce(month_key(bar_date(t)), F.lit(NO_MONTH))))
                bars = B.listed_bars(rows, ["file"]).withColumn("month", month_key("date"))
                self._write(bars.select(*BARS.names).hint("rebalance", "month"), "bars", "month", "file")
            else:
                self._write(rows, "assets", "file")
            runs = rows.select(*B.RUN_KEYS, "file", months.alias("months")).groupBy(*B.RUN_KEYS, "file").agg(
                F.array_distinct(F.flatten(F.collect_set("months"))).alias("months"))
            kind = "bars" if name == "bar_feed" else "assets"
            self._write(runs.withColumn("kind", F.lit(kind)).coalesce(1), "runs", "kind", "file")

    def _write(self, df: DataFrame, name: str, *by: str) -> None:
        # Each file has partitions of its own, so logging it again after a crash repeats nothing.
        df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*by).parquet(f"{self.root}/{name}")

    def read(self, name: str, schema: T.StructType, below: list[str] | None = None) -> DataFrame:
        """The log ``name``, or what of it lies in the folders ``below``."""
        top = f"{self.root}/{name}"
        paths = [top] if below is None else [f"{top}/{b}" for b in below]
        paths = [p for p in paths if self.files.exists(p)]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("basePath", top).parquet(*paths).select(*schema.names)

    def months(self) -> list[str]:
        return [m.split("=")[1] for m in self.files.names(f"{self.root}/bars") if m.startswith("month=")]


def distinct_list(months: DataFrame) -> list[str]:
    """Months of the column ``months``: as many as the calendar allows."""
    return [r[0] for r in months.select(F.explode("months").alias("m")).distinct().collect()]


def refresh(store: BarStore, log: LandingLog, landed: dict[str, str]) -> list[str]:
    """Bring ``store`` in step with the ``landed`` files, all of them logged. Returns the months folded."""
    base = store.version()
    known, now = set(base.get("landed", {}).values()), set(landed.values())
    first = not known or base.get("universe") is None
    gone = sorted((set(base.get("gone", [])) | known) - now)
    changed = sorted(known ^ now)
    live = ~F.col("file").isin(gone)
    load = uuid.uuid4().hex[:16]
    seq = run_seq()

    runs = log.read("runs", RUNS)
    if first:
        touched = runs.select("kind", "job", "run_id").distinct()
    else:
        touched = runs.where(F.col("file").isin(changed)).select("kind", "job", "run_id").distinct()
    # All files of the touched runs: a run may lie in several.
    touched = store._step(store.path(f"staging/{load}/touched"), runs.join(touched, ["kind", "job", "run_id"], "left_semi"))
    bars_of = touched.where("kind = 'bars'")
    months = set(log.months() if first else distinct_list(bars_of))

    # Assets and the universe. Runs after all others are folded onto the stored table; a run before them,
    # or one that changed, has it folded from the whole log.
    tables, statuses = {}, []
    universe = store.table("universe", UNIVERSE, base)
    if not touched.where("kind = 'assets'").isEmpty():
        new, others = touched.where("kind = 'assets'"), runs.where(live & (F.col("kind") == "assets")).join(
            touched, ["kind", "job", "run_id"], "left_anti")
        both = new.select(seq.alias("new")).unionByName(others.select(seq.alias("old")), allowMissingColumns=True)
        later = not first and both.agg(F.coalesce(F.min("new") > F.max("old"), F.lit(True))).first()[0] and new.where(
            F.col("file").isin(sorted(known))).isEmpty()
        rows = log.read("assets", ASSETS, [f"file={f}" for f in sorted(now - known)] if later else None).where(live).drop("file")
        rows = store._step(store.path(f"staging/{load}/assets"), B.asset_batch_rows(rows))
        status = B.asset_batch_status(rows)
        good = B.accepted(rows, status)
        prior = store.stored_assets(base) if later else None
        tables["assets"] = store._write_assets(
            fold.fold_assets(good.select("id", *ASSET_PAYLOAD_COLS, "run_id", "seq"), prior), load)
        events = fold.universe_events(good, prior).select("symbol", "seq", F.col("delta").cast("long").alias("delta"))
        if later:
            # The stored assets stand for events that are known already.
            events = universe.unionByName(events.join(
                new, (F.col("seq.job") == new["job"]) & (F.col("seq.run_id") == new["run_id"]), "left_semi"))
        tables["universe"] = store._write("universe", events, load)
        new_universe = store.table("universe", UNIVERSE, tables)
        statuses.append(status.join(new, ["job", "run_id"], "left_semi").select(F.lit("assets").alias("kind"), *LEDGER.names[1:-1]))
        if not first:
            months |= set(distinct_list(runs.where(live & (F.col("kind") == "bars")).join(
                affected(runs, fold.universe_changes(universe, new_universe)), ["job", "run_id"], "left_semi")))
        universe = new_universe

    # Bars of the months to fold: all of them are read, so a touched run is checked as a whole.
    months = sorted(months)
    rows = log.read("bars", BARS, [f"month={m}" for m in months]).where(live)
    # Other runs keep the verdict that the ledger has.
    checked = rows if first else rows.join(F.broadcast(bars_of.select("job", "run_id").distinct()), ["job", "run_id"], "left_semi")
    status = B.bar_batch_status(bars_of.where(live), B.key_versions(checked))
    statuses.append(status.select(F.lit("bars").alias("kind"), *LEDGER.names[1:-1]))
    ledger = reduce(DataFrame.unionByName, statuses).withColumn("load", F.lit(load))
    if not first:
        ledger = store.ledger(base).join(touched, ["kind", "job", "run_id"], "left_anti").unionByName(ledger)
    tables["ledger"] = store._write("ledger", ledger, load)
    # A bar that landed twice is folded twice, which changes nothing.
    kept = B.accepted(rows.withColumn("seq", seq), store.ledger(tables).where("kind = 'bars'")).select(*BAR_ROW_COLS)
    folder = store._write_bars(fold.fold_bars(fold.in_universe(kept, universe)), load) if months else None
    store._publish(base, folder, [f"month={m}" for m in months], landed=landed, gone=gone, **tables)
    store.files.delete(store.path(f"staging/{load}"))
    return months


def affected(runs: DataFrame, changes: DataFrame) -> DataFrame:
    """Bar runs (job, run_id) during which the universe differs, by ``universe_changes``.

    Runs and changes are one row per run at most, so their running sum is one small window.
    """
    at = runs.where("kind = 'bars'").select("job", "run_id", run_seq().alias("seq"), F.lit(0).cast("long").alias("delta")).distinct()
    both = at.unionByName(changes, allowMissingColumns=True)
    order = Window.orderBy("seq", F.col("job").isNotNull()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return both.withColumn("differ", F.sum("delta").over(order)).where("job is not null and differ > 0").select("job", "run_id")


def started_before(store: BarStore, log: LandingLog, root: str, before: Column) -> BarStore:
    """A new store below ``root`` as ``store`` was after the runs that satisfy ``before``, and no others.

    Months without later runs are taken over where they lie. ``before`` refers to fetched_at, job and run_id.
    """
    base, out = store.version(), BarStore(store.spark, root)
    live = ~F.col("file").isin(base.get("gone", []))
    earlier = F.coalesce(before, F.lit(False))
    later = log.read("runs", RUNS).where(live & (F.col("kind") == "bars") & ~earlier)
    months = sorted(distinct_list(later))
    rows = log.read("assets", ASSETS).where(live & earlier).drop("file")
    ledger = store.ledger(base).where(earlier)
    good = B.accepted(B.asset_batch_rows(rows), ledger.where("kind = 'assets'"))
    assets = out._write_assets(fold.fold_assets(good.select("id", *ASSET_PAYLOAD_COLS, "run_id", "seq")), "start")
    universe = store.table("universe", UNIVERSE, base).select("*", "seq.*").where(earlier).select(*UNIVERSE.names)
    bars = log.read("bars", BARS, [f"month={m}" for m in months]).where(live & earlier).drop("month", "file")
    kept = B.accepted(bars.withColumn("seq", run_seq()), ledger.where("kind = 'bars'")).select(*BAR_ROW_COLS)
    folder = out._write_bars(fold.fold_bars(fold.in_universe(kept, universe)), "start") if months else None
    start = {"number": 0, "bars": base["bars"]}
    out._publish(start, folder, [f"month={m}" for m in months], assets=assets, ledger=out._write("ledger", ledger, "start"))
    return out


def kept_bars(store: BarStore, log: LandingLog, months: list[str]) -> DataFrame:
    """Landed bars of ``months`` that the loads of ``store`` applied, from every run that brought them."""
    live = ~F.col("file").isin(store.version().get("gone", []))
    bars = log.read("bars", BARS, [f"month={m}" for m in months]).where(live).drop("month", "file")
    good = B.accepted(B.distinct_batch_bars(bars), store.ledger().where("kind = 'bars'")).select(*BAR_ROW_COLS)
    return fold.in_universe(good, store.table("universe", UNIVERSE))


def run_months(store: BarStore, log: LandingLog, job: str) -> list[str]:
    """Months in which the bars of a job's runs lie."""
    live = ~F.col("file").isin(store.version().get("gone", []))
    return distinct_list(log.read("runs", RUNS).where(live & (F.col("kind") == "bars") & (F.col("job") == job)))
