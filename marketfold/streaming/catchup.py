"""Catch-up stream: every landed asset and bar run, in run order, in the stored tables.

Each call compares the landed files with those that the tables stand for. New and replaced files are
announced in a folder that is read as a stream, so a call that was cut off goes on where it stopped.
Each micro-batch adds the rows of some files to the landing log. Once the stream has caught up, the
months that the files affect are folded from the log and published as a new version in one step. A run
may therefore arrive in several files, or after runs fetched later, and is still checked and applied as
a whole. The tables always equal a load of everything that lies in the landing folder: a replaced file
counts with its new rows alone, and a file taken away no longer counts. With no file changed, nothing
is read. There is no watermark: a late restatement counts at any age.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketfold.files import FileOps
from marketfold.operators.audit import table_changes
from marketfold.plans.landed import RUNS, LandingLog, landed_files, refresh
from marketfold.plans.store import BarStore
from marketfold.schemas import BAR_TABLE

ARRIVAL = "table string, path string, file string"
TABLES = ["asset_feed", "bar_feed"]


def landing_log(spark: SparkSession, store_root: str) -> LandingLog:
    return LandingLog(spark, f"{store_root}/landed")


def run_catchup_stream(spark: SparkSession, landing_dir: str, store_root: str, checkpoint: str,
                       max_files_per_trigger: int | None = None, tables: list[str] = TABLES) -> BarStore:
    """Take in everything that landed or changed since the last call, then stop. Returns the current tables."""
    store, log, files = BarStore(spark, f"{store_root}/tables"), landing_log(spark, store_root), FileOps(spark)
    known, now = store.version().get("landed", {}), landed_files(spark, landing_dir, tables)
    if known == now and known:
        return store
    new = [k for k in now if known.get(k) != now[k]]
    step = max_files_per_trigger or max(1, len(new))
    for i in range(0, len(new), step):
        lines = [json.dumps({"table": k.split(" ", 1)[0], "path": k.split(" ", 1)[1], "file": now[k]}) for k in new[i:i + step]]
        files.write_text(f"{store_root}/arrivals/{uuid.uuid4().hex}.json", "\n".join(lines))
    if new:
        arrivals = spark.readStream.schema(ARRIVAL).option("maxFilesPerTrigger", 1).json(f"{store_root}/arrivals")
        # A micro-batch is one short list of file names.
        query = (arrivals.writeStream.foreachBatch(lambda df, _: log.add([tuple(r) for r in df.distinct().collect()]))
                 .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
        query.awaitTermination()
    refresh(store, log, now)
    return store


def catchup_with_changes(spark: SparkSession, landing_dir: str, store_root: str, checkpoint: str,
                         before: DataFrame | None = None) -> tuple[BarStore, DataFrame]:
    """One call of the catch-up stream, and a row on what it changed against the bars ``before``.

    ``new_runs`` counts the runs of which nothing had landed until this call.
    """
    def runs() -> int:
        return landing_log(spark, store_root).read("runs", RUNS).select("job", "run_id").distinct().count()

    known = runs()
    store = run_catchup_stream(spark, landing_dir, store_root, checkpoint)
    before = spark.createDataFrame([], BAR_TABLE) if before is None else before
    changes = table_changes(before, store.bars())
    return store, changes.select(F.lit(runs() - known).cast("long").alias("new_runs"), "*")


def run_asset_stream(spark: SparkSession, landing_dir: str, store_root: str, checkpoint: str,
                     max_files_per_trigger: int | None = None) -> BarStore:
    """Maintain the stored asset table from asset snapshots read as a stream."""
    return run_catchup_stream(spark, landing_dir, store_root, checkpoint, max_files_per_trigger, ["asset_feed"])
