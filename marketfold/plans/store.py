"""The stored tables and the staged, keyed load that maintains them.

Layout below a store root (a folder in the cluster's shared storage)::

    assets/<load>/                 asset master, one row per id, with lineage
    bars/load=<load>/month=...     daily bars, one row per (symbol, date), of the months a load touched
    monthly/load=<load>/month=...  the same months rolled up, one row per symbol
    ledger/<load>/                 every run applied or rejected (with the reason), and the load that did it
    versions/<number>.json         which folders are current
    quarantine/                 staged rows of rejected batches, partitioned by load
    staging/<load>/             run-scoped staging of one load; removed after a successful merge

A load (``BarStore.apply``) takes any number of runs: it stages each batch under a run-scoped
folder, rejects bad batches whole, folds the good ones onto the stored tables, and writes only the
months its bars touch. Written folders never change. A load becomes visible, assets and bars
together, when the file of the next version appears, so a load that fails at any point leaves the
tables as they were. Folding is idempotent, so a retried or replayed load publishes the same rows.
A load that started from a version which is no longer the newest fails, so none is ever lost to another.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Callable, Iterable
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketfold.files import FileOps
from marketfold.functions import month_key
from marketfold.operators import batches as B
from marketfold.operators import features, fold
from marketfold.operators.ingest import BAR_ROW_COLS, ingest_frames
from marketfold.schemas import ASSET_PAYLOAD, ASSET_PAYLOAD_COLS, BAR_TABLE, BAR_TABLE_COLS, MONTH_PARTS, S
from marketfold.session import sanitize

SEQ = T.StructType([T.StructField("fetched_at", T.TimestampType()),
                    T.StructField("job", T.StringType()),
                    T.StructField("run_id", T.StringType())])
LINEAGE_SEQ = [T.StructField("insert_seq", SEQ), T.StructField("update_seq", SEQ)]

STORED_ASSETS = T.StructType([T.StructField("id", S)]
                             + [T.StructField(n, t) for n, t in ASSET_PAYLOAD]
                             + [T.StructField("insert_id", S), T.StructField("update_id", S)]
                             + LINEAGE_SEQ)
STORED_BARS = T.StructType(list(BAR_TABLE.fields) + LINEAGE_SEQ + [T.StructField("month", S)])
LEDGER = T.StructType([T.StructField(n, T.TimestampType() if n == "fetched_at" else S)
                       for n in ("kind", "job", "run_id", "fetched_at", "status", "reason", "load")])
#: What a store without any load holds. Months map to the folder of the load that wrote them.
EMPTY = {"number": 0, "bars": {}}


class MonthStore:
    """Tables below ``root`` that are published by version, the table ``main`` by month."""

    main = "bars"

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.files = FileOps(spark)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def version(self) -> dict:
        """The newest version: its number, the folder of each table and that of each month's bars."""
        newest = max(self.files.names(self.path("versions")), default=None)
        return json.loads(self.files.read_text(self.path(f"versions/{newest}"))) if newest else EMPTY

    def _publish(self, base: dict, bars: str | None = None, months: Iterable[str] = (), **tables) -> None:
        """Make new ``tables`` and the months of the load ``bars`` current, on top of the version ``base``.

        ``months`` names those that the load wrote anew; the ones it left without a row go. Fails if
        another load has published since ``base`` was read.
        """
        written = [m for m in self.files.names(self.path(f"{self.main}/{bars}")) if m.startswith("month=")] if bars else []
        kept = {m: load for m, load in base["bars"].items() if m not in set(months)}
        new = base | tables | {"number": base["number"] + 1,
                               "bars": kept | {m: self.path(f"{self.main}/{bars}") for m in written}}
        self.files.write_text(self.path(f"versions/{new['number']:08d}.json"), json.dumps(new))

    def table(self, name: str, schema: T.StructType, version: dict | None = None) -> DataFrame:
        """A table that is written anew as a whole: assets, ledger or universe."""
        folder = (version or self.version()).get(name)
        if folder is None:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.path(folder))

    def by_month(self, name: str, schema: T.StructType, version: dict | None = None) -> DataFrame:
        """A table kept by month, ``bars`` or ``monthly``, with its ``month`` partition column."""
        months = (version or self.version())["bars"]
        # Months may lie in the folders of another store that this one was started from.
        roots: dict[str, list[str]] = {}
        for month, load in months.items():
            roots.setdefault(load.rsplit("/", 2)[0], []).append(f"{load.rsplit('/', 1)[1]}/{month}")
        parts = []
        for root, paths in roots.items():
            # A sole load whose months are all current is read as a whole, which saves listing each.
            loads = {p.split("/")[0] for p in paths}
            if len(loads) == 1 and {m for m in self.files.names(f"{root}/{name}/{min(loads)}")} == {p.split("/")[1] for p in paths}:
                paths = list(loads)
            parts.append(self.spark.read.schema(schema).option("basePath", f"{root}/{name}").parquet(
                *[f"{root}/{name}/{p}" for p in paths]).select(*schema.fieldNames()))
        return reduce(DataFrame.unionAll, parts) if parts else self.spark.createDataFrame([], schema)

    def _write(self, name: str, df: DataFrame, load: str) -> str:
        folder = f"{name}/{load}"
        df.write.mode("overwrite").parquet(self.path(folder))
        return folder

    def _step(self, path: str, df: DataFrame) -> DataFrame:
        """Write ``df`` to ``path`` in place of an earlier attempt, and read it back."""
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)


class BarStore(MonthStore):
    """Stored asset and bar tables below ``root``, with staged, keyed, idempotent loads."""

    # ------------------------------------------------------------------------------------- reads
    def ensure_tables(self) -> None:
        """Publish empty tables as the first version when there is none."""
        if not self.version()["number"]:
            self._publish(self.version())

    def _write_bars(self, df: DataFrame, load: str) -> str:
        """Write bars by month, then their monthly rows; return the load's folder."""
        folder = f"load={load}"
        rows = df.withColumn("month", month_key("date")).select(*STORED_BARS.fieldNames())
        # Rebalancing gives a large month several tasks and small ones a file each.
        rows.hint("rebalance", "month").write.mode("overwrite") \
            .option("partitionOverwriteMode", "static").partitionBy("month").parquet(self.path(f"bars/{folder}"))
        if self.files.names(self.path(f"bars/{folder}")):
            written = self.spark.read.schema(STORED_BARS).parquet(self.path(f"bars/{folder}"))
            features.month_parts(written).hint("rebalance", "month").write.mode("overwrite") \
                .option("partitionOverwriteMode", "static").partitionBy("month").parquet(self.path(f"monthly/{folder}"))
        return folder

    def _write_assets(self, df: DataFrame, load: str) -> str:
        folder = f"assets/{load}"
        df.select(*STORED_ASSETS.fieldNames()).write.mode("overwrite").parquet(self.path(folder))
        return folder

    def stored_assets(self, version: dict | None = None) -> DataFrame:
        return self.table("assets", STORED_ASSETS, version)

    def stored_bars(self, version: dict | None = None) -> DataFrame:
        """The stored bar table with its ``month`` partition column and lineage seqs."""
        return self.by_month("bars", STORED_BARS, version)

    def monthly(self) -> DataFrame:
        """The monthly rows of the stored bars, as ``features.month_parts`` gives them."""
        return self.by_month("monthly", MONTH_PARTS)

    def assets(self) -> DataFrame:
        return self.stored_assets().select(*[f.name for f in STORED_ASSETS.fields][:18])

    def bars(self) -> DataFrame:
        return self.stored_bars().select(*BAR_TABLE_COLS)

    def rejected(self) -> DataFrame:
        """Batches rejected by their key check: kind, job, run_id, fetched_at, reason."""
        return self.ledger().where(F.col("status") == "rejected").select(
            "kind", "job", "run_id", "fetched_at", "reason").distinct()

    def ledger(self, version: dict | None = None) -> DataFrame:
        return self.table("ledger", LEDGER, version)

    def quarantined(self, kind: str) -> DataFrame | None:
        """Staged rows of rejected batches (kind 'assets' or 'bars'), with the load that set them aside."""
        path = self.path(f"quarantine/{kind}")
        return self.spark.read.parquet(path) if self.files.exists(path) else None

    # ----------------------------------------------------------------------------------- loads
    def seed(self, asset_feed: DataFrame, bar_feed: DataFrame | None, universe: bool = True) -> None:
        """Fill an empty store with every run of the feeds in one set-based fold.

        With nothing stored yet there is nothing to merge with, so no batch needs staging. The
        result is the one ``apply`` gives for the same runs.
        """
        base = self.version()
        if base["number"]:
            raise RuntimeError(f"store {self.root} is not empty")
        rows = B.asset_batch_rows(asset_feed)
        a_status = B.asset_batch_status(rows)
        status = a_status.select(F.lit("assets").alias("kind"), *B.RUN_KEYS, "status", "reason")
        bars = None
        if bar_feed is None:
            assets = fold.fold_assets(
                B.accepted(rows, a_status).select("id", *ASSET_PAYLOAD_COLS, "run_id", "seq"))
        else:
            f = ingest_frames(asset_feed, bar_feed, universe=universe)
            assets, bars = f.assets, self._write_bars(f.bars, "seed")
            status = status.unionByName(f.bar_status.select(
                F.lit("bars").alias("kind"), *B.RUN_KEYS, "status", "reason"))
        folder = self._write_assets(assets, "seed")
        ledger = self._write("ledger", status.withColumn("load", F.lit("seed")), "seed")
        self._publish(base, bars, assets=folder, ledger=ledger)

    def apply(self, asset_feed: DataFrame | None, bar_feed: DataFrame | None,
              universe: bool = True, skip_applied: bool = True, load_id: str | None = None,
              on_staged: Callable[[DataFrame], None] | None = None) -> dict:
        """Stage, check and fold the runs of ``asset_feed`` and ``bar_feed`` into the stored tables.

        Runs already in the ledger are skipped unless ``skip_applied`` is False (a replay, which
        folds them again and changes nothing). Staging lies in a folder named after the load, which
        replaces what an earlier attempt left there. ``on_staged`` is called with the staged bars to be merged (run keys, symbol, date,
        measures) before the merge. Returns the load id and the months rewritten.
        """
        spark = self.spark
        self.ensure_tables()
        base = self.version()
        if "since" in base:
            # Imported tables stand for all earlier runs already.
            asset_feed, bar_feed = (feed if feed is None else feed.where(F.unix_micros("fetched_at") >= base["since"])
                                    for feed in (asset_feed, bar_feed))
        raw = load_id or uuid.uuid4().hex
        # Different ids may read alike once they are safe as a folder name; the hash keeps them apart.
        load = f"{sanitize(raw)}-{hashlib.sha1(raw.encode()).hexdigest()[:8]}"
        attempt = f"{load}-{uuid.uuid4().hex[:8]}"
        staging = self.path(f"staging/{load}")
        done = self.ledger(base) if skip_applied else None

        def not_done(df: DataFrame, kind: str) -> DataFrame:
            if done is None:
                return df
            ran = done.where(F.col("kind") == kind).select("job", "run_id").distinct()
            return df.join(F.broadcast(ran), ["job", "run_id"], "left_anti")

        # 1. Stage the batches under this load's folder. A load of one run (a scheduled daily run)
        #    is named after that run; a load of many runs (a micro-batch, a backfill) keeps the run
        #    keys as columns, so its staging holds one folder, not one per run.
        staged_assets = staged_bars = runs = None
        if asset_feed is not None:
            staged_assets = self._step(f"{staging}/assets",
                                       not_done(B.asset_batch_rows(asset_feed), "assets"))
        if bar_feed is not None:
            distinct = B.distinct_batch_bars(not_done(B.flatten_bars(bar_feed), "bars"))
            staged_bars = self._step(f"{staging}/bars", distinct)
            runs = not_done(bar_feed.select(*B.RUN_KEYS).distinct(), "bars")

        # 2. Key checks: whole batches are applied or rejected.
        parts = []
        if staged_assets is not None:
            parts.append(B.asset_batch_status(staged_assets).select(
                F.lit("assets").alias("kind"), *B.RUN_KEYS, "status", "reason"))
        if staged_bars is not None:
            parts.append(B.bar_batch_status(runs, staged_bars).select(
                F.lit("bars").alias("kind"), *B.RUN_KEYS, "status", "reason"))
        if not parts:
            return {"load": load, "months": []}
        status = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
        status = self._step(f"{staging}/status", status.withColumn("load", F.lit(load)))

        # Rejected batches keep their staged rows in quarantine, one partition per load, so a retried
        # load rewrites the same partition.
        rejected = status.where(F.col("status") == "rejected").select("kind", "job", "run_id")
        if rejected.limit(1).count():
            for kind, staged in (("assets", staged_assets), ("bars", staged_bars)):
                if staged is None:
                    continue
                bad = rejected.where(F.col("kind") == kind).select("job", "run_id")
                staged.join(bad, ["job", "run_id"], "left_semi") \
                    .withColumn("load", F.lit(load)).write.mode("overwrite") \
                    .option("partitionOverwriteMode", "dynamic").partitionBy("load") \
                    .parquet(self.path(f"quarantine/{kind}"))

        def applied(df: DataFrame, kind: str) -> DataFrame:
            ok = status.where((F.col("kind") == kind) & (F.col("status") == "applied"))
            return df.join(F.broadcast(ok.select("job", "run_id")), ["job", "run_id"], "left_semi")

        # 3. Universe as of each bar run, from the asset table as it stood before this load plus
        #    this load's asset batches.
        prior_assets = self.stored_assets(base)
        applied_assets = applied(staged_assets, "assets") if staged_assets is not None else None
        months: list[str] = []
        if staged_bars is not None:
            applied_bars = applied(staged_bars, "bars").select(*BAR_ROW_COLS)
            if universe:
                versions = applied_assets if applied_assets is not None else \
                    spark.createDataFrame([], staged_assets_schema())
                kept = fold.in_universe(applied_bars, fold.universe_events(versions, prior_assets))
            else:
                kept = applied_bars
            kept = self._step(f"{staging}/kept", kept)
            if on_staged is not None:
                on_staged(kept)
            # The touched months: bounded by the calendar, so the list is small. Bars whose date
            # cannot be read have no month and share a partition of their own.
            months = sorted((r[0] for r in kept.select(month_key("date")).distinct().collect()),
                            key=lambda m: (m is None, m))

        # 4. Assets and bars: fold the applied batches onto the stored rows, bars in the touched
        #    months only, and publish both with the ledger at once. Then drop this load's staging.
        new, bar_folder = {"ledger": self._write("ledger", self.ledger(base).unionByName(status.select(*LEDGER.names)), attempt)}, None
        if applied_assets is not None:
            new["assets"] = self._write_assets(fold.fold_assets(
                applied_assets.select("id", *ASSET_PAYLOAD_COLS, "run_id", "seq"), prior_assets), attempt)
        if months:
            known = F.col("month").isin([m for m in months if m is not None])
            prior = self.stored_bars(base).where(
                F.coalesce(known, F.lit(False)) | (F.col("month").isNull() & F.lit(None in months)))
            bar_folder = self._write_bars(fold.fold_bars(kept, prior), attempt)
        # Only the landing log knows which files and universe the tables stand for, so that is left open.
        self._publish(base, bar_folder, universe=None, landed={}, **new)
        self.files.delete(staging)
        return {"load": load, "months": months}

    def take_over(self, assets: DataFrame, bars: DataFrame, since: datetime) -> None:
        """Fill this empty store with the asset and bar tables of another database, lineage included.

        They stand for every run fetched before ``since``; later loads skip those runs. A null or repeated
        key fails the import and leaves the store empty.
        """
        base = self.version()
        if base["number"]:
            raise RuntimeError(f"store {self.root} is not empty")
        micros, folders = int(since.timestamp() * 1_000_000), {}
        for name, df, key, write, schema in (("assets", assets, ["id"], self._write_assets, STORED_ASSETS),
                                             ("bars", bars, ["symbol", "date"], self._write_bars, STORED_BARS)):
            # Every later run is ordered after the imported rows.
            seqs = {f"{kind}_seq": F.struct(F.timestamp_micros(F.lit(micros)).alias("fetched_at"), F.lit("").alias("job"),
                                            F.col(f"{kind}_id").alias("run_id")) for kind in ("insert", "update")}
            # Nobody sees what is written before it is published, so the keys are checked where the rows will stay.
            folders[name] = write(df.withColumns(seqs), "import")
            rows = self.spark.read.schema(schema).parquet(self.path(f"{name}/{folders[name].split('/')[-1]}"))
            missing = reduce(Column.__or__, [F.col(k).isNull() for k in key])
            bad = rows.groupBy(*key).agg(F.count("*").alias("rows")).where(missing | (F.col("rows") > 1)).first()
            if bad:
                raise ValueError(f"{name}: key {tuple(bad[k] for k in key)} is null or repeated")
        self._publish(base, folders["bars"], assets=folders["assets"], since=micros)

    def reload(self, source: BarStore, bar_feed: DataFrame, symbols: DataFrame) -> None:
        """Fill this empty store with the tables of ``source`` after loading bar runs a second time.

        The runs apply in fetch order on top of the stored bars, for ``symbols`` alone. Their values
        replace stored ones even where a later run wrote those; a stored key keeps its insert_id.
        Rejected batches are recorded in the ledger and change nothing.
        """
        distinct = B.distinct_batch_bars(B.flatten_bars(bar_feed))
        base = self.version()
        status = self._step(self.path("ledger/reload"), B.bar_batch_status(bar_feed, distinct).select(
            F.lit("bars").alias("kind"), *B.RUN_KEYS, "status", "reason").withColumn("load", F.lit("reload")))
        kept = B.accepted(distinct, status).select(*BAR_ROW_COLS).join(symbols, "symbol", "left_semi")
        bars = self._write_bars(fold.fold_again(kept, source.stored_bars()), "reload")
        self._publish(base, bars, assets=self._write_assets(source.stored_assets(), "reload"), ledger="ledger/reload")


def staged_assets_schema() -> T.StructType:
    fields = [T.StructField("job", S), T.StructField("run_id", S),
              T.StructField("fetched_at", T.TimestampType()), T.StructField("seq", SEQ),
              T.StructField("id", S)] + [T.StructField(n, t) for n, t in ASSET_PAYLOAD]
    return T.StructType(fields)
