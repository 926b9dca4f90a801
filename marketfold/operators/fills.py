"""Prices at the moments an order was placed and filled, from raw trades.

The last trade before a moment is found without gathering all trades of a symbol in one task. Trades and
moments are sorted within an hour of a symbol; only what each such hour ends with, a row for every hour of
the calendar, passes on to later hours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketfold.operators.rebalance import current_orders


def last_prices(moments: DataFrame, trades: DataFrame) -> DataFrame:
    """``moments`` (symbol, at and other columns) with ``price``, that of the symbol's last trade up to then.

    Of trades at one instant, the one with the largest trade_id is last. Without a trade the price is null.
    """
    hour = F.floor(F.unix_micros("at") / 3_600_000_000).alias("hour")
    prints = trades.where(F.col("symbol").isNotNull()).select("symbol", F.col("ts").alias("at"), "trade_id", F.struct("price").alias("trade"))
    rows = prints.unionByName(moments.withColumn("asked", F.lit(True)), allowMissingColumns=True).select("*", hour)
    # Trades of the same instant count, so they come before the moment.
    w = Window.partitionBy("symbol", "hour").orderBy("at", F.col("asked").isNotNull(), "trade_id")
    seen = F.last("trade", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    rows = rows.withColumn("seen", seen).withColumn("ends", F.lead("at").over(w).isNull())
    before = F.last("seen", ignorenulls=True).over(
        Window.partitionBy("symbol").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1))
    hours = rows.where("ends").select("symbol", "hour", before.alias("before"))
    return rows.where("asked").join(hours, ["symbol", "hour"], "left").select(
        *moments.columns, F.coalesce("seen", "before")["price"].alias("price"))


def fill_drift(broker_orders: DataFrame, trades: DataFrame) -> DataFrame:
    """Filled orders with the market price when they were placed and filled; a positive ``drift`` cost money."""
    filled = current_orders(broker_orders).where("status = 'filled'")
    placed = broker_orders.groupBy("order_id").agg(F.min("updated_at").alias("placed_at"))
    moments = filled.join(placed, "order_id").select(
        "order_id", "account_id", "symbol", "side", F.inline(F.array(
            F.struct(F.lit("placed").alias("what"), F.col("placed_at").alias("at")),
            F.struct(F.lit("filled").alias("what"), F.col("updated_at").alias("at")))))
    priced = last_prices(moments, trades)
    whats = ("placed", "filled")
    orders = priced.groupBy("order_id", "account_id", "symbol", "side").agg(
        *[F.max(F.when(F.col("what") == w, F.col("at"))).alias(f"{w}_at") for w in whats],
        *[F.max(F.when(F.col("what") == w, F.col("price"))).alias(f"{w}_price") for w in whats])
    move = F.try_divide(F.col("filled_price"), F.col("placed_price")) - 1
    return orders.withColumn("drift", F.round(F.when(F.col("side") == "buy", move).otherwise(-move), 9) + 0.0)
