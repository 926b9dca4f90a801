"""Daily bars kept current from trade prints read as a stream.

Each micro-batch (``foreachBatch``):

1. removes prints repeated within the batch and prints already seen in earlier batches (an anti
   join on (day, trade_id) against the id log, reading only the days the batch touches);
2. stages the new prints, then writes their ids and their per-(symbol, day) partial bars to two logs
   partitioned by (day, batch). Re-running a batch overwrites exactly its own partitions, so a
   restart neither loses nor double-counts prints;
3. the bar for a (symbol, day) is the merge of its partials over all batches, so a late print simply
   adds a partial to its day whatever its age. No watermark drops anything.

Once the stream has caught up, days that many batches wrote to are merged, so that reading them does not
get slower with every batch. A small file names the merged folders when they are complete; readers then
pass over the batches that they stand for.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketfold.functions import ny_trade_day
from marketfold.operators.trades import joined_partials, merge_partials, ohlcv_partials, unique_trades
from marketfold.files import FileOps
from marketfold.sources import read_landed_stream


#: Files that a batch writes for each day it touches, at most.
WRITERS = 16
#: Batches of a day that are merged once so many have come together.
MANY = 16


class TradeBarStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root, self.files = spark, root.rstrip("/"), FileOps(spark)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def apply(self, trades: DataFrame, batch_id: int) -> None:
        spark = self.spark
        new = unique_trades(trades).withColumn("day", ny_trade_day("ts"))
        if self.files.is_dir(self.path("ids")):
            # The touched days, bounded by the calendar, prune the log's partitions.
            days = [r["day"] for r in new.select("day").distinct().collect()]
            seen = self.log("ids").where(
                F.col("day").isin(days) & (F.col("batch") != batch_id))
            new = new.join(seen.select("day", "trade_id"), ["day", "trade_id"], "left_anti")
        staging = self.path(f"staging/batch-{batch_id}")
        new.select("day", "trade_id", "symbol", "ts", "price", "size").write.mode("overwrite") \
            .parquet(staging)
        staged = spark.read.parquet(staging).withColumn("batch", F.lit(batch_id))
        writer_opts = {"partitionOverwriteMode": "dynamic"}
        # A day is written by several tasks, as a batch may hold little else than one day.
        staged.select("day", "batch", "trade_id").repartition("day", F.pmod(F.xxhash64("trade_id"), F.lit(WRITERS))).write.mode("overwrite") \
            .options(**writer_opts).partitionBy("day", "batch").parquet(self.path("ids"))
        ohlcv_partials(staged, keys=("symbol", "day", "batch")).repartition(
            "day", F.pmod(F.xxhash64("symbol"), F.lit(WRITERS))).write \
            .mode("overwrite").options(**writer_opts).partitionBy("day", "batch") \
            .parquet(self.path("partials"))
        self.files.delete(staging)

    def bars(self) -> DataFrame:
        return merge_partials(self.log("partials"))

    def merged(self) -> dict[str, list]:
        """Days with merged rows: the folder that holds them, and the last batch that they stand for."""
        newest = max((n for n in self.files.names(self.path("merged")) if n.endswith(".json")), default=None)
        return json.loads(self.files.read_text(self.path(f"merged/{newest}"))) if newest else {}

    def log(self, name: str) -> DataFrame:
        """Rows of the log ``ids`` or ``partials``: merged days, and the batches after them."""
        rows, merged = self.spark.read.parquet(self.path(name)), self.merged()
        if not merged:
            return rows
        # One entry for each day of the calendar, read from partition names alone.
        upto = F.create_map(*[F.lit(x) for day, (_, last) in merged.items() for x in (day, last)])
        rows = rows.where(F.coalesce(F.col("batch") > upto[F.col("day").cast("string")], F.lit(True)))
        for folder, last in sorted({tuple(m) for m in merged.values()}):
            top = self.path(f"merged/{folder}/{name}")
            days = [f"{top}/day={day}" for day, m in merged.items() if m[0] == folder]
            rows = rows.unionByName(self.spark.read.option("basePath", top).parquet(*days).withColumn("batch", F.lit(last)))
        return rows

    def merge_days(self, many: int = MANY) -> list[str]:
        """Merge the days to which at least ``many`` batches wrote since they were last merged; return them.

        To be called while no batch is running.
        """
        merged, batches = self.merged(), {}
        for folder in self.files.names(self.path("partials")):
            day = folder.partition("=")[2]
            numbers = [int(b.partition("=")[2]) for b in self.files.names(self.path(f"partials/{folder}"))]
            batches[day] = [n for n in numbers if n > merged.get(day, [None, -1])[1]]
        last = max((n for new in batches.values() for n in new), default=-1)
        days = sorted(day for day, new in batches.items() if len(new) >= many and day[:1].isdigit())
        if days:
            # Each merge has a folder of its own, as other days may still lie in those of earlier ones.
            number = sum(n.endswith(".json") for n in self.files.names(self.path("merged"))) + 1
            folder = f"{number:08d}"
            chosen = F.col("day").cast("string").isin(days)
            for name, rows in (("ids", self.log("ids").where(chosen).select("day", "trade_id")),
                               ("partials", joined_partials(self.log("partials").where(chosen)))):
                rows.hint("rebalance", "day").write.mode("overwrite").option(
                    "partitionOverwriteMode", "static").partitionBy("day").parquet(self.path(f"merged/{folder}/{name}"))
            self.files.write_text(self.path(f"merged/{folder}.json"), json.dumps(merged | {day: [folder, last] for day in days}))
        return days


def run_ohlcv_stream(spark: SparkSession, landing_dir: str, root: str, checkpoint: str,
                     max_files_per_trigger: int | None = None) -> TradeBarStore:
    store = TradeBarStore(spark, root)
    query = (read_landed_stream(spark, landing_dir, "trades", max_files_per_trigger)
             .writeStream.foreachBatch(lambda df, batch_id: store.apply(df, batch_id))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    store.merge_days()
    return store
