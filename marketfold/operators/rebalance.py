"""Order plans for a monthly rebalance: cancel open orders, liquidate positions, buy the portfolio.

Broker calls are replaced by reading snapshot tables and producing order-plan rows; nothing is sent.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketfold.functions import decimal_text, round_cents

OPEN_STATUSES = ["new", "pending_new", "accepted", "held", "partially_filled"]


def current_orders(broker_orders: DataFrame) -> DataFrame:
    """One row per order from its latest update: normalized status, update count and openness."""
    rows = broker_orders.dropDuplicates()
    latest = F.max_by(F.struct("account_id", "symbol", "side", "type", "status", "updated_at"),
                      "updated_at")
    agg = rows.groupBy("order_id").agg(latest.alias("_c"), F.count(F.lit(1)).alias("updates"))
    status = F.lower(F.trim(F.col("_c.status")))
    return agg.select(
        "order_id", F.col("_c.account_id").alias("account_id"), F.col("_c.symbol").alias("symbol"),
        F.col("_c.side").alias("side"), F.col("_c.type").alias("type"), status.alias("status"),
        F.col("_c.updated_at").alias("updated_at"), F.col("updates").cast("long").alias("updates"),
        status.isin(OPEN_STATUSES).alias("is_open"),
    )


def cancel_orders(broker_orders: DataFrame) -> DataFrame:
    """Orders whose current status is open: the cancel plan."""
    return current_orders(broker_orders).where("is_open").select(
        "order_id", "account_id", "symbol", "status")


def liquidate_positions(positions: DataFrame) -> DataFrame:
    """Close every held position: sell longs, buy back shorts, quantity |qty|."""
    rows = positions.dropDuplicates().where(F.col("qty").isNotNull() & (F.col("qty") != 0))
    return rows.select(
        "account_id", "asset_id", "symbol", F.abs("qty").alias("qty"),
        F.when(F.col("qty") > 0, F.lit("sell")).otherwise(F.lit("buy")).alias("side"),
    )


def account_cash(accounts: DataFrame) -> DataFrame:
    """Each account's cash, as a number, from its latest snapshot (cash, not equity)."""
    latest = accounts.dropDuplicates().groupBy("account_id").agg(
        F.max_by(F.struct("as_of", "cash"), "as_of").alias("_s"))
    return latest.select("account_id", F.col("_s.as_of").alias("as_of"),
                         decimal_text(F.col("_s.cash")).alias("cash"))


def cash_after_liquidation(cash: DataFrame, liquidations: DataFrame, bars: DataFrame, interval_end) -> DataFrame:
    """Cash of each account once all its positions are closed at their latest close before a date.

    Buying back a short costs cash. Positions without a price are counted and bring nothing.
    """
    prices = bars.where(F.col("close").isNotNull() & (F.col("date") < F.lit(interval_end))).groupBy(
        "symbol").agg(F.max_by("close", "date").alias("price"))
    worth = F.col("qty") * F.col("price") * F.when(F.col("side") == "sell", 1).otherwise(-1)
    closed = liquidations.join(prices, "symbol", "left").groupBy("account_id").agg(
        F.count("*").alias("positions"), F.count_if(F.col("price").isNull()).alias("unpriced"),
        F.sum(worth).alias("proceeds"))
    proceeds = F.coalesce("proceeds", F.lit(0.0))
    return cash.join(closed, "account_id", "left").select(
        "account_id", "cash", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("positions", "unpriced")],
        proceeds.alias("proceeds"), (F.col("cash") + proceeds).alias("cash_after"))


def buy_orders(cash: DataFrame, holdings: list[tuple[str, float]]) -> DataFrame:
    """One market day buy per account and holding, notional = cash x weight in cents.

    ``holdings`` is the collected portfolio, at most N (symbol, weight) pairs, so it travels as a
    literal and each account row expands locally: no join and no shuffle. Rows with NULL cash or a
    notional of 0 or less are dropped.
    """
    if not holdings:
        return cash.select("account_id").where(F.lit(False)).select(
            "account_id", F.lit(None).cast("string").alias("symbol"),
            F.lit(None).cast("double").alias("notional"), F.lit("buy").alias("side"),
            F.lit("market").alias("type"), F.lit("day").alias("time_in_force"))
    lit_holdings = F.array(*[F.struct(F.lit(s).alias("symbol"), F.lit(float(w)).alias("weight"))
                             for s, w in holdings])
    rows = cash.where(F.col("cash").isNotNull()).select(
        "account_id", "cash", F.explode(lit_holdings).alias("h"))
    rows = rows.select("account_id", F.col("h.symbol").alias("symbol"),
                       round_cents(F.col("cash") * F.col("h.weight")).alias("notional"))
    return rows.where(F.col("notional") > 0).select(
        "account_id", "symbol", "notional", F.lit("buy").alias("side"),
        F.lit("market").alias("type"), F.lit("day").alias("time_in_force"))


def net_orders(cash: DataFrame, positions: DataFrame, holdings: list[tuple[str, float]]) -> DataFrame:
    """Orders that move each account from what it holds to the portfolio by trading only the difference.

    An account is worth its cash and positions. ``holdings``, the collected portfolio, has at most N
    (symbol, weight) pairs and travels as a literal. Accounts without a cash figure get no orders.
    """
    held = positions.dropDuplicates().where(F.col("qty") != 0).groupBy("account_id", "symbol").agg(
        F.coalesce(F.sum("market_value"), F.lit(0.0)).alias("held"))
    worth = held.groupBy("account_id").agg(F.sum("held").alias("held"))
    totals = cash.where(F.col("cash").isNotNull()).join(worth, "account_id", "left").select(
        "account_id", (F.col("cash") + F.coalesce("held", F.lit(0.0))).alias("total"))
    pairs = F.array(*[F.struct(F.lit(s).alias("symbol"), F.lit(float(w)).alias("weight")) for s, w in holdings]).cast(
        "array<struct<symbol:string,weight:double>>")
    wanted = totals.select("account_id", "total", F.inline(pairs)).withColumn("held", F.lit(0.0))
    rows = held.join(totals, "account_id").withColumn("weight", F.lit(0.0)).unionByName(wanted).groupBy("account_id", "symbol").agg(
        F.sum("held").alias("held"), F.sum("weight").alias("weight"), F.max("total").alias("total"))
    rows = rows.withColumn("target", F.greatest("total", F.lit(0.0)) * F.col("weight"))
    return rows.select(
        "account_id", "symbol", "held", "target", F.when(F.col("target") > F.col("held"), "buy").otherwise("sell").alias("side"),
        round_cents(F.abs(F.col("target") - F.col("held"))).alias("notional"), F.lit("market").alias("type"),
        F.lit("day").alias("time_in_force")).where("notional > 0")


def order_capacity(buys: DataFrame, liquidations: DataFrame, bars: DataFrame, interval_end: date, days: int = 30) -> DataFrame:
    """Orders of all accounts by symbol beside the value that the symbol trades on a usual day.

    ``bars`` need their ``month`` column. Quantities are added up by symbol before they meet prices.
    """
    bought = buys.groupBy("symbol").agg(F.count("*").alias("orders"), F.sum("notional").alias("bought"))
    closed = liquidations.groupBy("symbol").agg(
        F.count("*").alias("closings"), *[F.sum(F.when(F.col("side") == side, F.col("qty"))).alias(side) for side in ("buy", "sell")])
    before = bars.where(F.col("date") < F.lit(interval_end))
    recent = F.col("date") >= F.lit(interval_end - timedelta(days=days))
    market = before.groupBy("symbol").agg(
        F.max_by("close", F.when(F.col("close").isNotNull(), F.col("date"))).alias("price"),
        F.avg(F.when(recent, F.col("close") * F.col("volume"))).alias("daily_value"))
    # A null symbol has orders of its own, but no price.
    both = bought.unionByName(closed, allowMissingColumns=True).groupBy("symbol").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("orders", "bought", "closings", "buy", "sell")])
    worth = {side: F.coalesce(F.col(side) * F.col("price"), F.lit(0.0)) for side in ("buy", "sell")}
    return both.join(market, "symbol", "left").select(
        "symbol", (F.col("orders") + F.col("closings")).alias("orders"),
        F.when(F.col("price").isNull(), F.col("closings")).otherwise(0).alias("unpriced"),
        (F.col("bought") + worth["buy"]).alias("buy_value"), worth["sell"].alias("sell_value"), "daily_value").withColumn(
        "days", F.try_divide(F.col("buy_value") + F.col("sell_value"), F.col("daily_value")))


PLAN_COLS = ["phase_order", "phase", "account_id", "order_id", "symbol", "side", "qty", "notional",
             "type", "time_in_force"]


def rebalance_plan(cancels: DataFrame, liquidations: DataFrame, buys: DataFrame) -> DataFrame:
    """Union of the three phases with a phase column and its order."""
    c = cancels.select(F.lit(1).alias("phase_order"), F.lit("cancel").alias("phase"), "account_id",
                       "order_id", "symbol", F.lit(None).cast("string").alias("side"),
                       F.lit(None).cast("double").alias("qty"),
                       F.lit(None).cast("double").alias("notional"),
                       F.lit(None).cast("string").alias("type"),
                       F.lit(None).cast("string").alias("time_in_force"))
    liq = liquidations.select(F.lit(2).alias("phase_order"), F.lit("liquidate").alias("phase"),
                              "account_id", F.lit(None).cast("long").alias("order_id"), "symbol",
                              "side", "qty", F.lit(None).cast("double").alias("notional"),
                              F.lit("market").alias("type"), F.lit("day").alias("time_in_force"))
    b = buys.select(F.lit(3).alias("phase_order"), F.lit("buy").alias("phase"), "account_id",
                    F.lit(None).cast("long").alias("order_id"), "symbol", "side",
                    F.lit(None).cast("double").alias("qty"), "notional", "type", "time_in_force")
    return c.unionByName(liq).unionByName(b).select(*PLAN_COLS)
