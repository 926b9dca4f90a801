"""Current status of every broker order, kept from the order update log read as a stream.

Each micro-batch appends one row per order it updates: the latest update (by ``updated_at``) and the
set of distinct update times seen (rows equal in order_id and updated_at are copies). Readers merge
these rows by taking the later update and the union of times, so an out-of-order update never rolls
a status back. A re-executed micro-batch overwrites its own folder and no other, so a crash loses
nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketfold.operators.rebalance import OPEN_STATUSES
from marketfold.sources import read_landed_stream

ORDER_FIELDS = ["account_id", "symbol", "side", "type", "status", "updated_at"]


class OrderStateStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.log = spark, f"{root.rstrip('/')}/updates"

    def apply(self, updates: DataFrame, batch_id: int) -> None:
        updates.groupBy("order_id").agg(
            F.max_by(F.struct(*ORDER_FIELDS), "updated_at").alias("latest"),
            F.collect_set("updated_at").alias("stamps"),
        ).write.mode("overwrite").parquet(f"{self.log}/batch={batch_id}")

    def current(self) -> DataFrame:
        state = self.spark.read.parquet(self.log).groupBy("order_id").agg(
            F.max_by("latest", F.col("latest.updated_at")).alias("latest"),
            F.array_distinct(F.flatten(F.collect_list("stamps"))).alias("stamps"))
        status = F.lower(F.trim(F.col("latest.status")))
        return state.select(
            "order_id", *[F.col(f"latest.{c}").alias(c) for c in ["account_id", "symbol", "side", "type"]],
            status.alias("status"), F.col("latest.updated_at").alias("updated_at"),
            F.size("stamps").cast("long").alias("updates"), status.isin(OPEN_STATUSES).alias("is_open"))


def run_order_status_stream(spark: SparkSession, landing_dir: str, root: str, checkpoint: str,
                            max_files_per_trigger: int | None = None) -> OrderStateStore:
    store = OrderStateStore(spark, root)
    query = (read_landed_stream(spark, landing_dir, "broker_orders", max_files_per_trigger)
             .writeStream.foreachBatch(lambda df, batch_id: store.apply(df, batch_id))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return store
