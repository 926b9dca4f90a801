"""Reference SQL (DuckDB dialect) stating what several queries return, for tests.

Each constant is a complete query over the landed tables registered as views under their names
(asset_feed, bar_feed, trades, accounts, positions, broker_orders). The SQL states results the plain
way: the universe of a run joins the run to every earlier asset version and keeps each id's latest,
where the Spark jobs use an event sweep. Model constants are for the default interval end,
2025-01-01 (lookback 2023-11-30 to 2024-12-31).
"""

from __future__ import annotations

_MEASURES = ["open", "high", "low", "close", "volume", "trade_count", "vwap"]
_SRC = {"open": "o", "high": "h", "low": "l", "close": "c", "volume": "v", "trade_count": "n",
        "vwap": "vw"}
_NAN_NULL = ", ".join(f"CASE WHEN isnan(b.{_SRC[m]}) THEN NULL ELSE b.{_SRC[m]} END AS {m}"
                      for m in _MEASURES)
_M = ", ".join(_MEASURES)


def _ingest_ctes(job_filter: str = "TRUE", universe: bool = True, upto: str | None = None) -> str:
    """CTEs ending in ``stored``: the bar table after every applied batch, in run order.

    ``upto`` names a run as (job, run_id) SQL literals; only runs ordered no later are applied.
    """
    limit = "TRUE" if upto is None else \
        f"r.ord <= (SELECT min(ord) FROM all_runs WHERE (job, run_id) = ({upto}))"
    keep = "SELECT k.* FROM b_ok k SEMI JOIN universe u ON k.ord = u.ord AND k.symbol = u.symbol" \
        if universe else "SELECT * FROM b_ok"
    return f"""
all_runs AS (
  SELECT job, run_id, fetched_at, row_number() OVER (ORDER BY fetched_at, job, run_id) AS ord
  FROM (SELECT DISTINCT job, run_id, fetched_at FROM asset_feed WHERE {job_filter}
        UNION SELECT DISTINCT job, run_id, fetched_at FROM bar_feed WHERE {job_filter})),
af AS (SELECT DISTINCT * FROM asset_feed WHERE asset_class = 'us_equity' AND {job_filter}),
a_bad AS (SELECT DISTINCT job, run_id FROM (SELECT job, run_id, id, count(*) AS n FROM af GROUP BY ALL)
          WHERE id IS NULL OR n > 1),
a_ok AS (SELECT r.ord, af.* FROM af ANTI JOIN a_bad USING (job, run_id)
         JOIN all_runs r USING (job, run_id) WHERE {limit}),
flat AS (SELECT job, run_id, symbol, b.t AS t,
                CASE WHEN regexp_matches(substr(b.t, 1, 10), '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$')
                     THEN try_strptime(substr(b.t, 1, 10), '%Y-%m-%d')::DATE END AS date, {_NAN_NULL}
         FROM (SELECT DISTINCT * FROM bar_feed WHERE {job_filter}) f, unnest(f.bars) AS u(b)),
dbars AS (SELECT DISTINCT * FROM flat),
b_bad AS (SELECT DISTINCT job, run_id FROM (SELECT job, run_id, symbol, date, count(*) AS n
          FROM dbars GROUP BY ALL) WHERE symbol IS NULL OR n > 1),
b_ok AS (SELECT r.ord, d.* FROM dbars d ANTI JOIN b_bad USING (job, run_id)
         JOIN all_runs r USING (job, run_id) WHERE {limit}),
bar_runs AS (SELECT DISTINCT ord FROM b_ok),
asset_at_run AS (SELECT r.ord, v.id,
                arg_max(v.symbol, v.ord) AS symbol,
                arg_max(v.status = 'active' AND coalesce(v.tradable, FALSE)
                        AND coalesce(v.fractionable, FALSE) AND coalesce(v.shortable, FALSE), v.ord) AS elig
         FROM bar_runs r JOIN a_ok v ON v.ord <= r.ord GROUP BY r.ord, v.id),
universe AS (SELECT DISTINCT ord, symbol FROM asset_at_run WHERE elig),
kept AS ({keep}),
stored AS (
  SELECT symbol, date, {_M},
         first_value(run_id) OVER (PARTITION BY symbol, date ORDER BY ord) AS insert_id,
         run_id AS update_id
  FROM kept QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY ord DESC) = 1)"""


_BAR_COLS = f"symbol, date, {_M}, insert_id, update_id"

CATCHUP_BARS_SQL = f"WITH {_ingest_ctes()} SELECT {_BAR_COLS} FROM stored"
_HISTORY_ONLY = "job = 'bars_history'"
HISTORY_BACKFILL_BARS_SQL = f"WITH {_ingest_ctes(_HISTORY_ONLY)} SELECT {_BAR_COLS} FROM stored"
UPSERT_BARS_SQL = f"WITH {_ingest_ctes(universe=False)} SELECT {_BAR_COLS} FROM stored"

_ASSET_PAYLOAD = ["asset_class", "exchange", "symbol", "name", "status", "tradable", "marginable",
                  "shortable", "easy_to_borrow", "fractionable", "min_order_size",
                  "min_trade_increment", "price_increment", "maintenance_margin_requirement"]

REFRESH_ASSETS_SQL = f"""
WITH {_ingest_ctes()},
text_rows AS (SELECT *, '[' || array_to_string(list_transform(attributes, lambda x: '''' || x || ''''), ', ')
                         || ']' AS attributes_text FROM a_ok)
SELECT id, {", ".join(_ASSET_PAYLOAD)}, attributes_text AS attributes,
       first_value(run_id) OVER (PARTITION BY id ORDER BY ord) AS insert_id, run_id AS update_id
FROM text_rows QUALIFY row_number() OVER (PARTITION BY id ORDER BY ord DESC) = 1
"""

_DEFAULT_SLICE = "date BETWEEN DATE '2023-11-30' AND DATE '2024-12-31'"


def _model(price_filter: str = _DEFAULT_SLICE, prices_from: str = "stored", by: str = "") -> str:
    """CTEs from stored bars to ``candidates``: the model over bars that pass the filter.

    ``by`` is an extra leading key (with a trailing comma) separating independent model runs.
    """
    over_all = f"PARTITION BY {by[:-2]} " if by else ""
    return f"""
prices AS (SELECT {by}symbol, date, close FROM {prices_from} WHERE {price_filter}),
filled AS (SELECT *, last_value(close IGNORE NULLS) OVER (PARTITION BY {by}symbol ORDER BY date
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS f FROM prices),
lagged AS (SELECT *, lag(f) OVER (PARTITION BY {by}symbol ORDER BY date) AS pf FROM filled),
daily AS (SELECT {by}symbol, date, close, CASE WHEN pf <> 0 THEN f / pf - 1 END AS ret,
                 CASE WHEN f > pf THEN 1 ELSE 0 END AS up, CASE WHEN f < pf THEN 1 ELSE 0 END AS down,
                 1 AS total FROM lagged),
monthly AS (SELECT {by}symbol, strftime(date, '%Y-%m') AS month, max(date) AS date,
                   arg_max(close, date) FILTER (WHERE close IS NOT NULL) AS close,
                   sum(up)::BIGINT AS up, sum(down)::BIGINT AS down, sum(total)::BIGINT AS total
            FROM daily GROUP BY {by}symbol, month),
m1 AS (SELECT *, (down - up) / total::DOUBLE AS imbalance,
              lag(close) OVER (PARTITION BY {by}symbol ORDER BY month) AS prclag FROM monthly),
m2 AS (SELECT *, CASE WHEN prclag <> 0 THEN close / prclag - 1 END AS ret FROM m1),
m3 AS (SELECT *, CASE WHEN 1 + ret > 0 THEN ln(1 + ret) END AS logret FROM m2),
m4 AS (SELECT *,
         CASE WHEN count(logret) OVER w = 11 THEN sum(logret) OVER w END AS pret_raw,
         CASE WHEN count(imbalance) OVER w = 11 THEN avg(imbalance) OVER w END AS mean_imb
       FROM m3 WINDOW w AS (PARTITION BY {by}symbol ORDER BY month
                            ROWS BETWEEN 12 PRECEDING AND 2 PRECEDING)),
m5 AS (SELECT *, round(pret_raw, 12) + 0.0 AS pret FROM m4),
features AS (SELECT *, round(sign(pret) * mean_imb, 12) + 0.0 AS id FROM m5),
scored AS (SELECT {by}symbol, month, date, close, imbalance, ret, logret, pret, id,
                  pret * abs(id) AS mom_score, prclag FROM features),
eligible AS (SELECT {by}symbol, month, date, pret, id, mom_score, prclag FROM scored
             WHERE pret IS NOT NULL AND id IS NOT NULL AND prclag >= 5),
ranked AS (SELECT *, count(*) OVER (PARTITION BY {by}date) AS n,
              rank() OVER (PARTITION BY {by}date ORDER BY pret) - 1 AS rp,
              rank() OVER (PARTITION BY {by}date ORDER BY id) - 1 AS ri,
              quantile_cont(pret, [0, 0.5, 1]) OVER (PARTITION BY {by}date) AS ep,
              quantile_cont(id, [0, 0.2, 0.4, 0.6, 0.8, 1]) OVER (PARTITION BY {by}date) AS ei
           FROM eligible),
binned AS (SELECT {by}symbol, month, date, pret, id, mom_score, prclag,
             CASE WHEN n > 1 AND ep[1] < ep[2] AND ep[2] < ep[3]
                  THEN (greatest(rp * 2 - 1, 0) // (n - 1))::INT END AS mombin,
             CASE WHEN n > 1 AND ei[1] < ei[2] AND ei[2] < ei[3] AND ei[3] < ei[4] AND ei[4] < ei[5]
                       AND ei[5] < ei[6]
                  THEN (greatest(ri * 5 - 1, 0) // (n - 1))::INT END AS idbin
           FROM ranked),
candidates AS (SELECT {by}symbol, month, date, pret, id, mom_score, prclag,
                 row_number() OVER ({over_all}ORDER BY mom_score DESC, symbol, date)::INT AS position
               FROM binned WHERE mombin = 1 AND idbin = 4)"""


_WITH_MODEL = f"WITH {_ingest_ctes()}, {_model()}"

LOOKBACK_PRICES_SQL = f"{_WITH_MODEL} SELECT symbol, date, close FROM prices"
DAILY_RETURNS_SQL = f"{_WITH_MODEL} SELECT symbol, date, close, ret FROM daily"
DIRECTION_FLAGS_SQL = f"{_WITH_MODEL} SELECT symbol, date, up, down, total FROM daily"
MONTHLY_ROLLUP_SQL = f"{_WITH_MODEL} SELECT * FROM monthly"
MONTHLY_FEATURES_SQL = f"{_WITH_MODEL} SELECT * FROM scored"
ELIGIBLE_UNIVERSE_SQL = f"{_WITH_MODEL} SELECT * FROM eligible"
MOMENTUM_BINS_SQL = f"{_WITH_MODEL} SELECT * EXCLUDE (idbin) FROM binned"
DISCRETENESS_BINS_SQL = f"{_WITH_MODEL} SELECT * EXCLUDE (mombin) FROM binned"
FIP_CANDIDATES_SQL = f"{_WITH_MODEL} SELECT * FROM candidates"
FIP_PORTFOLIO_SQL = (f"{_WITH_MODEL} SELECT position AS rank, symbol, 1.0 / 25 AS weight "
                     "FROM candidates WHERE position <= 25")

DAILY_OHLCV_SQL = """
WITH t AS (SELECT DISTINCT ON (trade_id) * FROM trades),
d AS (SELECT *, epoch_us(ts) AS us, year(timezone('UTC', ts)) AS y FROM t),
z AS (SELECT *,
        (epoch_us(make_timestamp(y, 3, 1, 0, 0, 0)) + ((7 - dayofweek(make_date(y, 3, 1))) % 7 + 7) * 86400000000
          + 7 * 3600000000) AS dst_start,
        (epoch_us(make_timestamp(y, 11, 1, 0, 0, 0)) + ((7 - dayofweek(make_date(y, 11, 1))) % 7) * 86400000000
          + 6 * 3600000000) AS dst_end
      FROM d),
l AS (SELECT *, make_timestamp(us + CASE WHEN us >= dst_start AND us < dst_end THEN -4 ELSE -5 END
                * 3600000000)::DATE AS day FROM z)
SELECT symbol, day, arg_min(price, (ts, trade_id)) AS open, max(price) AS high, min(price) AS low,
       arg_max(price, (ts, trade_id)) AS close,
       sum(size) AS volume, count(*)::BIGINT AS trade_count,
       sum(price * size) / sum(size) AS vwap
FROM l GROUP BY symbol, day
"""

LIQUIDATE_POSITIONS_SQL = """
SELECT account_id, asset_id, symbol, abs(qty) AS qty, CASE WHEN qty > 0 THEN 'sell' ELSE 'buy' END AS side
FROM (SELECT DISTINCT * FROM positions) WHERE qty IS NOT NULL AND qty <> 0
"""

ACCOUNT_CASH_SQL = """
SELECT account_id, as_of,
       CASE WHEN trim(cash) = '' THEN NULL ELSE TRY_CAST(trim(cash) AS DECIMAL(38, 12))::DOUBLE END AS cash
FROM (SELECT DISTINCT * FROM accounts)
QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY as_of DESC) = 1
"""

CANCEL_ORDERS_SQL = """
SELECT order_id, account_id, symbol, lower(trim(status)) AS status
FROM (SELECT DISTINCT * FROM broker_orders)
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
    AND lower(trim(status)) IN ('new', 'pending_new', 'accepted', 'held', 'partially_filled')
"""

KEY_CHECK_SQL = f"""
WITH flat AS (SELECT job, run_id, symbol, b.t AS t,
                     try_strptime(substr(b.t, 1, 10), '%Y-%m-%d')::DATE AS date, {_NAN_NULL}
              FROM (SELECT DISTINCT * FROM bar_feed) f, unnest(f.bars) AS u(b))
SELECT job, run_id, symbol, date, count(*)::BIGINT AS versions
FROM (SELECT DISTINCT * FROM flat) GROUP BY ALL HAVING symbol IS NULL OR count(*) > 1
"""

BAR_DATE_SQL = """
SELECT DISTINCT b.t AS t, try_strptime(substr(b.t, 1, 10), '%Y-%m-%d')::DATE AS date
FROM bar_feed f, unnest(f.bars) AS u(b)
"""

ATTRIBUTES_TEXT_SQL = """
SELECT attributes, '[' || array_to_string(list_transform(attributes, lambda x: '''' || x || ''''), ', ')
                   || ']' AS text
FROM (SELECT DISTINCT attributes FROM asset_feed)
"""

TRADABLE_ASSETS_SQL = f"""
SELECT * FROM ({REFRESH_ASSETS_SQL})
WHERE status = 'active' AND tradable AND fractionable AND shortable
"""

CURRENT_SYMBOLS_SQL = f"SELECT DISTINCT symbol FROM ({TRADABLE_ASSETS_SQL})"

FEATURE_PANEL_SQL = f"WITH {_ingest_ctes()}, {_model('TRUE')} SELECT * FROM scored"

BIN_EDGES_SQL = f"""{_WITH_MODEL}
SELECT date, count(*)::BIGINT AS n, quantile_cont(pret, [0, 0.5, 1]) AS pret_edges,
       quantile_cont(id, [0, 0.2, 0.4, 0.6, 0.8, 1]) AS id_edges,
       NOT (pret_edges[1] < pret_edges[2] AND pret_edges[2] < pret_edges[3]) AS pret_degenerate,
       NOT (id_edges[1] < id_edges[2] AND id_edges[2] < id_edges[3] AND id_edges[3] < id_edges[4]
            AND id_edges[4] < id_edges[5] AND id_edges[5] < id_edges[6]) AS id_degenerate
FROM eligible GROUP BY date
"""

UNIVERSE_BARS_SQL = f"WITH {_ingest_ctes()} SELECT job, run_id, symbol, date, {_M} FROM kept"

_DIFFERS = " OR ".join(f"{m} IS DISTINCT FROM p_{m}" for m in _MEASURES)
_LAGS = ", ".join(f"lag({m}) OVER w AS p_{m}" for m in _MEASURES)
_HISTORY = f"""
hist AS (SELECT *, lag(ord) OVER w AS p_ord, lag(run_id) OVER w AS p_run, {_LAGS}
         FROM kept WINDOW w AS (PARTITION BY symbol, date ORDER BY ord)),
hist2 AS (SELECT *, p_ord IS NOT NULL AND ({_DIFFERS}) AS restated FROM hist)"""

RUN_LINEAGE_SUMMARY_SQL = f"""
WITH {_ingest_ctes()}, {_HISTORY},
per_run AS (SELECT job, run_id, count(*) AS in_universe,
                   count(*) FILTER (WHERE p_ord IS NULL) AS inserted,
                   count(*) FILTER (WHERE p_ord IS NOT NULL) AS updated,
                   count(*) FILTER (WHERE restated) AS restated
            FROM hist2 GROUP BY ALL),
n_bars AS (SELECT job, run_id, count(*) AS bars FROM dbars GROUP BY ALL),
runs AS (SELECT DISTINCT job, run_id, fetched_at FROM bar_feed)
SELECT r.job, r.run_id, r.fetched_at,
       CASE WHEN x.job IS NULL THEN 'applied' ELSE 'rejected' END AS status,
       coalesce(n.bars, 0)::BIGINT AS bars,
       (CASE WHEN x.job IS NULL THEN coalesce(p.in_universe, 0) ELSE 0 END)::BIGINT AS in_universe,
       (CASE WHEN x.job IS NULL THEN coalesce(p.inserted, 0) ELSE 0 END)::BIGINT AS inserted,
       (CASE WHEN x.job IS NULL THEN coalesce(p.updated, 0) ELSE 0 END)::BIGINT AS updated,
       (CASE WHEN x.job IS NULL THEN coalesce(p.restated, 0) ELSE 0 END)::BIGINT AS restated
FROM runs r LEFT JOIN b_bad x USING (job, run_id) LEFT JOIN n_bars n USING (job, run_id)
LEFT JOIN per_run p USING (job, run_id)
"""

RESTATEMENT_AUDIT_SQL = f"""
WITH {_ingest_ctes()}, {_HISTORY}
SELECT symbol, date, job, run_id, p_run AS prev_update_id, p_close AS old_close, close AS new_close
FROM hist2 WHERE restated
"""

_FLAT_ALL = f"""
flat_all AS (SELECT job, run_id, fetched_at, symbol, b.t AS t,
                    CASE WHEN regexp_matches(substr(b.t, 1, 10), '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$')
                         THEN try_strptime(substr(b.t, 1, 10), '%Y-%m-%d')::DATE END AS date, {_NAN_NULL}
             FROM (SELECT DISTINCT * FROM bar_feed) f, unnest(f.bars) AS u(b))"""

FLATTEN_BARS_SQL = f"WITH {_FLAT_ALL} SELECT * FROM flat_all"

VALIDATE_BARS_SQL = f"""
WITH {_FLAT_ALL},
d AS (SELECT DISTINCT * FROM flat_all),
k AS (SELECT *, count(*) OVER (PARTITION BY job, run_id, symbol, date) AS n FROM d),
r AS (
  SELECT job, run_id, symbol, date, close, 'null_symbol' AS rule FROM k WHERE symbol IS NULL
  UNION ALL SELECT job, run_id, symbol, date, close, 'duplicate_key' FROM k
            WHERE n > 1 AND symbol IS NOT NULL
  UNION ALL SELECT job, run_id, symbol, date, close, 'bad_date' FROM k WHERE date IS NULL
  UNION ALL SELECT job, run_id, symbol, date, close, 'null_close' FROM k WHERE close IS NULL
  UNION ALL SELECT job, run_id, symbol, date, close, 'nonpositive_price' FROM k
            WHERE open <= 0 OR high <= 0 OR low <= 0 OR close <= 0
  UNION ALL SELECT job, run_id, symbol, date, close, 'high_below_low' FROM k WHERE high < low
  UNION ALL SELECT job, run_id, symbol, date, close, 'outside_range' FROM k
            WHERE open < low OR open > high OR close < low OR close > high
  UNION ALL SELECT job, run_id, symbol, date, close, 'negative_volume' FROM k WHERE volume < 0)
SELECT * FROM r
"""

_ALL_PAYLOAD = _ASSET_PAYLOAD + ["attributes"]
_A_LAGS = ", ".join(f"lag({c}) OVER w AS p_{c}" for c in _ALL_PAYLOAD)
_A_CHANGED = ", ".join(f"CASE WHEN {c} IS DISTINCT FROM p_{c} THEN '{c}' END" for c in sorted(_ALL_PAYLOAD))

ASSET_CHANGE_LOG_SQL = f"""
WITH {_ingest_ctes()},
t AS (SELECT ord, job, run_id, fetched_at, id, {", ".join(_ASSET_PAYLOAD)},
             '[' || array_to_string(list_transform(attributes, lambda x: '''' || x || ''''), ', ')
             || ']' AS attributes FROM a_ok),
l AS (SELECT *, lag(ord) OVER w AS p_ord, {_A_LAGS} FROM t WINDOW w AS (PARTITION BY id ORDER BY ord)),
c AS (SELECT id, job, run_id, fetched_at, p_ord,
             list_filter([{_A_CHANGED}], lambda x: x IS NOT NULL) AS changed_columns FROM l)
SELECT id, job, run_id, fetched_at, changed_columns FROM c
WHERE p_ord IS NOT NULL AND len(changed_columns) > 0
"""

STALE_ASSETS_SQL = f"""
WITH {_ingest_ctes()},
latest AS (SELECT id, symbol, status, run_id AS update_id, fetched_at AS last_seen, ord FROM a_ok
           QUALIFY row_number() OVER (PARTITION BY id ORDER BY ord DESC) = 1)
SELECT id, symbol, status, update_id, last_seen FROM latest WHERE ord < (SELECT max(ord) FROM a_ok)
"""

SYMBOL_ID_CONFLICTS_SQL = f"""
SELECT symbol, list_sort(list(id)) AS ids,
       count(*) FILTER (WHERE status = 'active')::BIGINT AS active_ids,
       count(*) FILTER (WHERE status = 'active' AND coalesce(tradable, FALSE)
                        AND coalesce(fractionable, FALSE) AND coalesce(shortable, FALSE))::BIGINT
         AS eligible_ids
FROM ({REFRESH_ASSETS_SQL}) GROUP BY symbol HAVING count(*) > 1
"""

_HD_FIELDS = ", ".join(f"CASE WHEN h.{m} IS DISTINCT FROM d.{m} THEN '{m}' END" for m in sorted(_MEASURES))

HISTORY_DAILY_DIFF_SQL = f"""
WITH {_ingest_ctes()},
latest AS (SELECT * FROM b_ok WHERE job IN ('bars_history', 'bars_daily')
           QUALIFY row_number() OVER (PARTITION BY job, symbol, date ORDER BY ord DESC) = 1),
both_jobs AS (
  SELECT h.symbol, h.date, h.close AS history_close, d.close AS daily_close,
         h.volume AS history_volume, d.volume AS daily_volume,
         list_filter([{_HD_FIELDS}], lambda x: x IS NOT NULL) AS fields
  FROM latest h JOIN latest d ON h.symbol = d.symbol AND h.date = d.date
  WHERE h.job = 'bars_history' AND d.job = 'bars_daily')
SELECT * FROM both_jobs WHERE len(fields) > 0
"""

BAR_GAP_REPORT_SQL = f"""
WITH {_ingest_ctes()},
days AS (SELECT DISTINCT date FROM stored),
per AS (SELECT symbol, min(date) AS first_date, max(date) AS last_date, count(*) AS bars,
               count(*) FILTER (WHERE close IS NULL) AS null_closes FROM stored GROUP BY symbol)
SELECT symbol, first_date, last_date, bars::BIGINT AS bars,
       ((SELECT count(*) FROM days WHERE date BETWEEN first_date AND last_date) - bars)::BIGINT
         AS missing,
       null_closes::BIGINT AS null_closes
FROM per
"""

ASSET_SNAPSHOT_SQL = """
WITH latest AS (SELECT job, run_id FROM asset_feed ORDER BY fetched_at DESC, job DESC, run_id DESC
                LIMIT 1)
SELECT DISTINCT id, asset_class, exchange, symbol, name, status, tradable, marginable, shortable,
       easy_to_borrow, fractionable, min_order_size, min_trade_increment, price_increment,
       maintenance_margin_requirement, attributes
FROM asset_feed SEMI JOIN latest USING (job, run_id) WHERE asset_class = 'us_equity'
"""

BARS_EXTRACT_SQL = f"""
WITH {_FLAT_ALL}, universe AS ({CURRENT_SYMBOLS_SQL})
SELECT DISTINCT job, run_id, symbol, date, {_M} FROM flat_all
WHERE date >= DATE '2024-12-01' AND date < DATE '2025-01-01'
  AND symbol IN (SELECT symbol FROM universe)
"""

UNIVERSE_HISTORY_SQL = f"""
WITH {_ingest_ctes()},
a_runs AS (SELECT DISTINCT ord, job, run_id, fetched_at FROM a_ok),
at_run AS (SELECT r.ord, v.id, arg_max(v.symbol, v.ord) AS symbol,
                  arg_max(v.status = 'active' AND coalesce(v.tradable, FALSE)
                          AND coalesce(v.fractionable, FALSE) AND coalesce(v.shortable, FALSE), v.ord)
                    AS elig
           FROM a_runs r JOIN a_ok v ON v.ord <= r.ord GROUP BY r.ord, v.id),
uni AS (SELECT DISTINCT ord, symbol FROM at_run WHERE elig),
prev AS (SELECT ord, job, run_id, fetched_at, lag(ord) OVER (ORDER BY ord) AS p_ord FROM a_runs)
SELECT p.job, p.run_id, p.fetched_at,
       (SELECT count(*) FROM uni u WHERE u.ord = p.ord)::BIGINT AS size,
       (SELECT count(*) FROM uni u WHERE u.ord = p.ord AND NOT EXISTS
          (SELECT 1 FROM uni v WHERE v.ord = p.p_ord AND v.symbol = u.symbol))::BIGINT AS added,
       (SELECT count(*) FROM uni v WHERE v.ord = p.p_ord AND NOT EXISTS
          (SELECT 1 FROM uni u WHERE u.ord = p.ord AND u.symbol = v.symbol))::BIGINT AS removed
FROM prev p
"""

_ADJUSTED = """
act AS (SELECT DISTINCT symbol, ex_date, kind, value FROM corporate_actions WHERE value IS NOT NULL),
ref_close AS (SELECT a.*, (SELECT s.close FROM stored s WHERE s.symbol = a.symbol AND s.date < a.ex_date
                           ORDER BY s.date DESC LIMIT 1) AS p FROM act a),
fac AS (SELECT symbol, ex_date,
               CASE WHEN kind IN ('forward_split', 'reverse_split') THEN 1 / value
                    WHEN kind = 'cash_dividend' AND p IS NOT NULL AND 1 - value / p > 0
                    THEN 1 - value / p ELSE 1.0 END AS pf,
               CASE WHEN kind IN ('forward_split', 'reverse_split') THEN value ELSE 1.0 END AS vf
        FROM ref_close),
f AS (SELECT b.symbol, b.date, coalesce(product(x.pf), 1.0) AS pf, coalesce(product(x.vf), 1.0) AS vf
      FROM stored b LEFT JOIN fac x ON x.symbol = b.symbol AND x.ex_date > b.date
      GROUP BY b.symbol, b.date),
adjusted AS (
  SELECT s.symbol, s.date, s.open * f.pf AS open, s.high * f.pf AS high, s.low * f.pf AS low,
         s.close * f.pf AS close, s.volume * f.vf AS volume, s.trade_count, s.vwap * f.pf AS vwap
  FROM stored s JOIN f USING (symbol, date))"""

ADJUSTED_BARS_SQL = f"WITH {_ingest_ctes()}, {_ADJUSTED} SELECT * FROM adjusted"

ADJUSTED_FIP_PORTFOLIO_SQL = f"""
WITH {_ingest_ctes()}, {_ADJUSTED}, {_model(_DEFAULT_SLICE, 'adjusted')}
SELECT position AS rank, symbol, 1.0 / 25 AS weight FROM candidates WHERE position <= 25
"""

_MANUAL_FIRST = ("'manual', (SELECT run_id FROM bar_feed WHERE job = 'manual' "
                 "ORDER BY fetched_at, run_id LIMIT 1)")
_DAILY_RUN = "'bars_daily', 'scheduled__2024-12-30T00:00:00+00:00'"

BARS_AS_OF_RUN_SQL = f"WITH {_ingest_ctes(upto=_MANUAL_FIRST)} SELECT {_BAR_COLS} FROM stored"
DAILY_INGEST_SQL = f"WITH {_ingest_ctes(upto=_DAILY_RUN)} SELECT {_BAR_COLS} FROM stored"

UPSERT_ASSETS_SQL = f"""
WITH {_ingest_ctes(upto=_DAILY_RUN)},
text_rows AS (SELECT *, '[' || array_to_string(list_transform(attributes, lambda x: '''' || x || ''''), ', ')
                         || ']' AS attributes_text FROM a_ok)
SELECT id, {", ".join(_ASSET_PAYLOAD)}, attributes_text AS attributes,
       first_value(run_id) OVER (PARTITION BY id ORDER BY ord) AS insert_id, run_id AS update_id
FROM text_rows QUALIFY row_number() OVER (PARTITION BY id ORDER BY ord DESC) = 1
"""

STAGED_LOAD_SQL = f"""
WITH {_ingest_ctes(upto=_DAILY_RUN)}
SELECT symbol, date, {_M}, run_id AS insert_id, run_id AS update_id FROM kept
WHERE job = 'bars_daily' AND run_id = 'scheduled__2024-12-30T00:00:00+00:00'
"""

CSV_LOAD_SQL = f"""
WITH {_FLAT_ALL}
SELECT DISTINCT symbol, date, {_M}, run_id AS insert_id, run_id AS update_id FROM flat_all
WHERE job = 'bars_daily' AND run_id = 'scheduled__2024-12-30T00:00:00+00:00'
"""

CSV_EXPORT_SQL = """
WITH latest AS (SELECT job, run_id FROM asset_feed ORDER BY fetched_at DESC, job DESC, run_id DESC
                LIMIT 1)
SELECT DISTINCT id, asset_class, exchange, symbol, name, status, tradable, marginable, shortable,
       easy_to_borrow, fractionable, min_order_size, min_trade_increment, price_increment,
       maintenance_margin_requirement,
       '[' || array_to_string(list_transform(attributes, lambda x: '''' || x || ''''), ', ') || ']'
         AS attributes,
       run_id AS insert_id, run_id AS update_id
FROM asset_feed SEMI JOIN latest USING (job, run_id) WHERE asset_class = 'us_equity'
"""

ORDER_STATUS_SQL = """
SELECT order_id, account_id, symbol, side, type, lower(trim(status)) AS status, updated_at,
       (count(*) OVER (PARTITION BY order_id))::BIGINT AS updates,
       lower(trim(status)) IN ('new', 'pending_new', 'accepted', 'held', 'partially_filled') AS is_open
FROM (SELECT DISTINCT * FROM broker_orders)
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
"""

_ENDS = """
ends AS (SELECT e::DATE AS e FROM generate_series(DATE '2022-02-01', DATE '2025-01-01',
                                                  INTERVAL 1 MONTH) AS g(e)),
sliced AS (SELECT x.e, s.symbol, s.date, s.close FROM stored s JOIN ends x
           ON s.date BETWEEN ((x.e - INTERVAL 1 DAY) - INTERVAL 13 MONTH)::DATE
                         AND (x.e - INTERVAL 1 DAY)::DATE)"""

_BACKTEST = f"WITH {_ingest_ctes()}, {_ENDS}, {_model('TRUE', 'sliced', 'e, ')}"

FIP_BACKTEST_SQL = f"""{_BACKTEST}
SELECT e AS interval_end, position AS rank, symbol, 1.0 / 25 AS weight FROM candidates
WHERE position <= 25
"""

BACKTEST_RETURNS_SQL = f"""{_BACKTEST},
ports AS (SELECT e, symbol, 1.0 / 25 AS weight FROM candidates WHERE position <= 25),
priced AS (
  SELECT p.e, p.weight,
         (SELECT s.close FROM stored s WHERE s.symbol = p.symbol AND s.date < p.e
            AND s.close IS NOT NULL ORDER BY s.date DESC LIMIT 1) AS entry,
         (SELECT s.close FROM stored s WHERE s.symbol = p.symbol AND s.close IS NOT NULL
            AND s.date >= p.e AND s.date < p.e + INTERVAL 1 MONTH ORDER BY s.date DESC LIMIT 1) AS exit
  FROM ports p),
per_end AS (SELECT e, count(*) AS positions,
                   count(*) FILTER (WHERE entry IS NOT NULL AND exit IS NOT NULL AND entry > 0) AS priced,
                   sum(weight * CASE WHEN entry IS NOT NULL AND exit IS NOT NULL AND entry > 0
                                     THEN exit / entry - 1 ELSE 0 END) AS ret
            FROM priced GROUP BY e)
SELECT x.e AS interval_end, coalesce(positions, 0)::BIGINT AS positions,
       coalesce(priced, 0)::BIGINT AS priced, coalesce(ret, 0.0) AS ret
FROM ends x LEFT JOIN per_end USING (e)
WHERE EXISTS (SELECT 1 FROM stored s WHERE strftime(s.date, '%Y-%m') = strftime(x.e, '%Y-%m'))
"""

PORTFOLIO_TURNOVER_SQL = f"""{_BACKTEST},
ports AS (SELECT e, symbol FROM candidates WHERE position <= 25),
flat_pairs AS (
  SELECT e, symbol, bool_or(c) AS cur, bool_or(p) AS prev FROM (
    SELECT c.e, c.symbol, TRUE AS c, FALSE AS p FROM ports c
    UNION ALL SELECT (p.e + INTERVAL 1 MONTH)::DATE, p.symbol, FALSE, TRUE FROM ports p)
  GROUP BY e, symbol)
SELECT e AS interval_end, count(*) FILTER (WHERE cur)::BIGINT AS held,
       count(*) FILTER (WHERE cur AND NOT prev)::BIGINT AS added,
       count(*) FILTER (WHERE prev AND NOT cur)::BIGINT AS removed,
       count(*) FILTER (WHERE cur AND prev)::BIGINT AS kept
FROM flat_pairs WHERE e BETWEEN DATE '2022-02-01' AND DATE '2025-01-01' GROUP BY e
"""

BUY_ORDERS_SQL = f"""{_WITH_MODEL},
ports AS (SELECT symbol, 1.0 / 25 AS weight FROM candidates WHERE position <= 25),
cash AS ({ACCOUNT_CASH_SQL}),
orders AS (SELECT c.account_id, p.symbol, printf('%.2f', c.cash * p.weight)::DOUBLE AS notional
           FROM cash c, ports p WHERE c.cash IS NOT NULL)
SELECT account_id, symbol, notional, 'buy' AS side, 'market' AS type, 'day' AS time_in_force
FROM orders WHERE notional > 0
"""

REJECTED_BATCHES_SQL = f"""
WITH {_ingest_ctes()},
a_reason AS (SELECT job, run_id, CASE WHEN bool_or(id IS NULL) THEN 'null_id' ELSE 'repeated_id' END
               AS reason
             FROM (SELECT job, run_id, id, count(*) AS n FROM af GROUP BY ALL)
             GROUP BY job, run_id HAVING bool_or(id IS NULL) OR max(n) > 1),
b_reason AS (SELECT job, run_id,
                    CASE WHEN bool_or(symbol IS NULL) THEN 'null_symbol' ELSE 'duplicate_key' END AS reason
             FROM (SELECT job, run_id, symbol, date, count(*) AS n FROM dbars GROUP BY ALL)
             GROUP BY job, run_id HAVING bool_or(symbol IS NULL) OR max(n) > 1)
SELECT 'assets' AS kind, r.job, r.run_id, r.fetched_at, x.reason FROM a_reason x JOIN all_runs r USING (job, run_id)
UNION ALL
SELECT 'bars', r.job, r.run_id, r.fetched_at, x.reason FROM b_reason x JOIN all_runs r USING (job, run_id)
"""

MONTHLY_REBALANCE_SQL = f"""
WITH buys AS ({BUY_ORDERS_SQL}),
cancels AS ({CANCEL_ORDERS_SQL}),
liquidations AS ({LIQUIDATE_POSITIONS_SQL})
SELECT 1 AS phase_order, 'cancel' AS phase, account_id, order_id, symbol, NULL::VARCHAR AS side,
       NULL::DOUBLE AS qty, NULL::DOUBLE AS notional, NULL::VARCHAR AS type,
       NULL::VARCHAR AS time_in_force FROM cancels
UNION ALL
SELECT 2, 'liquidate', account_id, NULL::BIGINT, symbol, side, qty, NULL::DOUBLE, 'market', 'day'
FROM liquidations
UNION ALL
SELECT 3, 'buy', account_id, NULL::BIGINT, symbol, side, NULL::DOUBLE, notional, type, time_in_force
FROM buys
"""

NET_REBALANCE_SQL = f"""
WITH {_ingest_ctes()}, {_model("date BETWEEN DATE '2023-10-30' AND DATE '2024-11-30'")},
ports AS (SELECT symbol, 1.0 / 25 AS weight FROM candidates WHERE position <= 25),
cash AS (SELECT account_id, cash FROM ({ACCOUNT_CASH_SQL}) WHERE cash IS NOT NULL),
held AS (SELECT account_id, symbol, coalesce(sum(market_value), 0) AS held
         FROM (SELECT DISTINCT * FROM positions WHERE qty <> 0) GROUP BY ALL),
totals AS (SELECT account_id, cash + coalesce((SELECT sum(held) FROM held h WHERE h.account_id = c.account_id), 0) AS total
           FROM cash c),
lines AS (SELECT account_id, symbol FROM held UNION SELECT account_id, symbol FROM cash, ports),
planned AS (
  SELECT account_id, symbol, coalesce(held, 0.0) AS held,
         CASE WHEN total > 0 THEN total * coalesce(weight, 0) ELSE 0 END::DOUBLE AS target
  FROM lines JOIN totals USING (account_id) LEFT JOIN held USING (account_id, symbol) LEFT JOIN ports USING (symbol))
SELECT account_id, symbol, held, target, CASE WHEN target > held THEN 'buy' ELSE 'sell' END AS side,
       printf('%.2f', abs(target - held))::DOUBLE AS notional, 'market' AS type, 'day' AS time_in_force
FROM planned WHERE printf('%.2f', abs(target - held))::DOUBLE > 0
"""

ORDER_CAPACITY_SQL = f"""
WITH {_ingest_ctes()},
buys AS ({BUY_ORDERS_SQL}),
liquidations AS ({LIQUIDATE_POSITIONS_SQL}),
prices AS (SELECT symbol, arg_max(close, date) AS price FROM stored
           WHERE close IS NOT NULL AND date < DATE '2025-01-01' GROUP BY symbol),
usual AS (SELECT symbol, avg(close * volume) AS daily_value FROM stored
          WHERE date BETWEEN DATE '2024-12-02' AND DATE '2024-12-31' GROUP BY symbol),
orders AS (SELECT symbol, side, notional AS worth, FALSE AS unpriced FROM buys
           UNION ALL SELECT symbol, side, qty * price, price IS NULL FROM liquidations LEFT JOIN prices USING (symbol)),
summed AS (SELECT symbol, count(*) AS orders, count(*) FILTER (WHERE unpriced) AS unpriced,
                  coalesce(sum(worth) FILTER (WHERE side = 'buy'), 0.0) AS buy_value,
                  coalesce(sum(worth) FILTER (WHERE side = 'sell'), 0.0) AS sell_value
           FROM orders GROUP BY symbol)
SELECT s.*, daily_value, CASE WHEN daily_value <> 0 THEN (buy_value + sell_value) / daily_value END AS days
FROM summed s LEFT JOIN usual USING (symbol)
"""

ORDER_FILL_DRIFT_SQL = """
WITH filled AS (
  SELECT order_id, arg_max(account_id, updated_at) AS account_id, arg_max(symbol, updated_at) AS symbol,
         arg_max(side, updated_at) AS side, min(updated_at) AS placed_at, max(updated_at) AS filled_at
  FROM broker_orders GROUP BY order_id HAVING lower(trim(arg_max(status, updated_at))) = 'filled'),
priced AS (
  SELECT *, (SELECT t.price FROM trades t WHERE t.symbol = f.symbol AND t.ts <= f.placed_at
             ORDER BY t.ts DESC, t.trade_id DESC LIMIT 1) AS placed_price,
         (SELECT t.price FROM trades t WHERE t.symbol = f.symbol AND t.ts <= f.filled_at
          ORDER BY t.ts DESC, t.trade_id DESC LIMIT 1) AS filled_price
  FROM filled f)
SELECT *, round(CASE WHEN placed_price <> 0 THEN (filled_price / placed_price - 1) * CASE side WHEN 'buy' THEN 1 ELSE -1 END END, 9)
          AS drift
FROM priced
"""
