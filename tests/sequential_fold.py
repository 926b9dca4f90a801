"""A plain-Python, run-by-run fold of landed batches: the brute-force statement of the upsert rules.

Runs are applied one at a time in (fetched_at, job, run_id) order with dictionaries, exactly as the
rules read, so the set-based Spark fold can be checked against it on small tables.
"""
import math
import pandas as pd

PAYLOAD = ["asset_class","exchange","symbol","name","status","tradable","marginable","shortable",
           "easy_to_borrow","fractionable","min_order_size","min_trade_increment","price_increment",
           "maintenance_margin_requirement","attributes"]
MEAS = [("open","o"),("high","h"),("low","l"),("close","c"),("volume","v"),("trade_count","n"),("vwap","vw")]

def nn(x):
    if x is None: return None
    if isinstance(x, float) and math.isnan(x): return None
    return x

def norm(v):
    if v is None: return None
    try:
        if pd.isna(v): return None
    except (TypeError, ValueError):
        pass
    return v

def attrs_text(a):
    return "[" + ", ".join("'" + x + "'" for x in a) + "]"

def elig(r):
    return r["status"] == "active" and r["tradable"] is True and r["fractionable"] is True and r["shortable"] is True

def fold(af, bf, jobs=None, universe=True, upto=None):
    af = af.copy(); bf = bf.copy()
    runs = {}
    for df in (af, bf):
        for j, r, f in df[["job","run_id","fetched_at"]].drop_duplicates().itertuples(index=False):
            runs[(j, r)] = f
    order = sorted(runs, key=lambda k: (runs[k], k[0], k[1]))
    if jobs: order = [k for k in order if k[0] in jobs]
    if upto is not None:
        order = order[: order.index(upto) + 1] if upto in order else []
    assets, bars = {}, {}
    arows = {}
    for row in af.itertuples(index=False):
        d = row._asdict()
        if d["asset_class"] != "us_equity": continue
        d = {k: norm(v) if k != "attributes" else v for k, v in d.items()}
        key = (d["job"], d["run_id"])
        rec = tuple([d["id"]] + [attrs_text(list(d["attributes"])) if c == "attributes" else d[c] for c in PAYLOAD])
        arows.setdefault(key, set()).add(rec)
    brows = {}
    for row in bf.itertuples(index=False):
        d = row._asdict()
        key = (d["job"], d["run_id"])
        resp = (d["symbol"], tuple(tuple((b["t"],) + tuple(nn(b[s]) for _, s in MEAS)) for b in d["bars"]))
        brows.setdefault(key, set()).add(resp)
    for key in order:
        if key in arows:
            recs = arows[key]
            ids = [r[0] for r in recs]
            if None not in ids and len(ids) == len(set(ids)):
                for r in recs:
                    vals = dict(zip(PAYLOAD, r[1:]))
                    old = assets.get(r[0])
                    assets[r[0]] = dict(vals, insert_id=old["insert_id"] if old else key[1], update_id=key[1])
        if key in brows:
            distinct = set()
            for sym, bl in brows[key]:
                for b in bl:
                    distinct.add((sym,) + b)
            bykey = {}
            bad = False
            for b in distinct:
                if b[0] is None: bad = True
                k = (b[0], b[1][:10])
                bykey.setdefault(k, []).append(b)
            if any(len(v) > 1 for v in bykey.values()): bad = True
            if bad: continue
            uni = {a["symbol"] for a in assets.values() if elig(a)}
            for (sym, day), [b] in bykey.items():
                if universe and sym not in uni: continue
                old = bars.get((sym, day))
                bars[(sym, day)] = dict(zip([m for m, _ in MEAS], b[2:]), insert_id=old["insert_id"] if old else key[1], update_id=key[1])
    return assets, bars
