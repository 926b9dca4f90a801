"""Declared schemas of landed inputs and stored tables.

Every reader passes one of these; nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, B, D, TS, DT = T.StringType(), T.BooleanType(), T.DoubleType(), T.TimestampType(), T.DateType()
L = T.LongType()


def _fields(spec):
    return T.StructType([T.StructField(name, typ, True) for name, typ in spec])


# The 15 payload columns of an asset, in stored order.
ASSET_PAYLOAD = [
    ("asset_class", S), ("exchange", S), ("symbol", S), ("name", S), ("status", S),
    ("tradable", B), ("marginable", B), ("shortable", B), ("easy_to_borrow", B), ("fractionable", B),
    ("min_order_size", D), ("min_trade_increment", D), ("price_increment", D),
    ("maintenance_margin_requirement", D), ("attributes", S),
]
ASSET_PAYLOAD_COLS = [n for n, _ in ASSET_PAYLOAD]

ASSET_FEED = _fields(
    [("job", S), ("run_id", S), ("fetched_at", TS), ("id", S)]
    + [(n, t) for n, t in ASSET_PAYLOAD if n != "attributes"]
    + [("attributes", T.ArrayType(S, True))]
)

# Stored asset table: id, payload with attributes as text, lineage.
ASSET_TABLE = _fields([("id", S)] + ASSET_PAYLOAD + [("insert_id", S), ("update_id", S)])
ASSET_TABLE_COLS = [f.name for f in ASSET_TABLE.fields]

# Landed asset rows as they come (attributes still a list): asset_snapshot.
ASSET_SNAPSHOT_COLS = ["id"] + ASSET_PAYLOAD_COLS

BAR_ELEMENT = _fields([("t", S), ("o", D), ("h", D), ("l", D), ("c", D), ("v", D), ("n", D), ("vw", D)])
BAR_FEED = _fields(
    [("job", S), ("run_id", S), ("fetched_at", TS), ("symbol", S), ("bars", T.ArrayType(BAR_ELEMENT, True))]
)

# The seven bar measures and the landed field each comes from.
BAR_MEASURES = [("open", "o"), ("high", "h"), ("low", "l"), ("close", "c"),
                ("volume", "v"), ("trade_count", "n"), ("vwap", "vw")]
MEASURE_COLS = [m for m, _ in BAR_MEASURES]

BAR_TABLE = _fields([("symbol", S), ("date", DT)] + [(m, D) for m in MEASURE_COLS]
                    + [("insert_id", S), ("update_id", S)])
BAR_TABLE_COLS = [f.name for f in BAR_TABLE.fields]

# Monthly rows that depend on the bars of their own month alone.
MONTH_PARTS = _fields([("symbol", S), ("date", DT), ("first_close", D), ("close", D), ("up", L), ("down", L),
                       ("total", L), ("month", S)])

# The kept monthly feature table; changed_in is the refresh that last changed the row.
FEATURES = _fields([("symbol", S), ("date", DT)] + [(c, D) for c in (
    "close", "imbalance", "ret", "logret", "pret", "id", "mom_score", "prclag")] + [("changed_in", T.IntegerType()), ("month", S)])

TRADES = _fields([("trade_id", L), ("symbol", S), ("ts", TS), ("price", D), ("size", D),
                  ("exchange", S), ("conditions", T.ArrayType(S, True)), ("received_at", TS)])

ACCOUNTS = _fields([("account_id", L), ("account_number", S), ("status", S), ("currency", S),
                    ("cash", S), ("equity", S), ("as_of", TS)])

POSITIONS = _fields([("account_id", L), ("asset_id", S), ("symbol", S), ("qty", D), ("side", S),
                     ("avg_entry_price", D), ("market_value", D), ("as_of", TS)])

BROKER_ORDERS = _fields([("order_id", L), ("client_order_id", S), ("account_id", L), ("symbol", S),
                         ("side", S), ("type", S), ("time_in_force", S), ("notional", D), ("qty", D),
                         ("limit_price", D), ("status", S), ("updated_at", TS)])

CORPORATE_ACTIONS = _fields([("symbol", S), ("ex_date", DT), ("kind", S), ("value", D),
                             ("announced_at", TS)])

RAW_BARS = _fields([("symbol", S), ("date", DT), ("open", D), ("high", D), ("low", D), ("close", D),
                    ("volume", D)])

LANDED = {
    "asset_feed": ASSET_FEED,
    "bar_feed": BAR_FEED,
    "trades": TRADES,
    "accounts": ACCOUNTS,
    "positions": POSITIONS,
    "broker_orders": BROKER_ORDERS,
    "corporate_actions": CORPORATE_ACTIONS,
    "raw_bars": RAW_BARS,
}
