"""The monthly feature table, kept between loads, with the refresh that last changed each row."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketfold.operators import features as feat
from marketfold.plans.store import BarStore, MonthStore
from marketfold.schemas import FEATURES

#: Values that differ by no more than this are the same.
TOLERANCE = 1e-9
VALUES = [f.name for f in FEATURES.fields if f.dataType.typeName() == "double"]


class FeatureTable(MonthStore):
    """Features of every symbol and month of a bar store, and ``changed_in``.

    A month's features look back on earlier months alone. So a refresh compares the months from the first
    one whose bars changed, and rewrites those in which a row is new, gone or different.
    """

    main = "features"

    def read(self) -> DataFrame:
        return self.by_month("features", FEATURES)

    def refresh(self, store: BarStore, number: int) -> list[str]:
        """Bring the table in step with ``store``, marking what changes with ``number``. Returns the months rewritten."""
        base, now = self.version(), store.version()["bars"]
        seen = base.get("seen", {})
        bars = [m for m in seen.keys() | now.keys() if seen.get(m) != now.get(m)]
        if not bars:
            return []
        first = min("" if "__" in m else m.split("=")[1] for m in bars)
        recent = F.coalesce("month", F.lit("")) >= first
        new = feat.monthly_features(feat.joined_months(store.monthly())).where(recent)
        old = self.read().where(recent)
        both = new.select("symbol", "month", F.struct("*").alias("new")).unionByName(
            old.select("symbol", "month", F.struct("*").alias("old")), allowMissingColumns=True).groupBy("symbol", "month").agg(
            F.max("new").alias("new"), F.max("old").alias("old"))
        differs = ~F.col("new.date").eqNullSafe(F.col("old.date"))
        for c in VALUES:
            a, b = F.col(f"new.{c}"), F.col(f"old.{c}")
            differs = differs | (a.isNull() != b.isNull()) | F.coalesce(F.abs(a - b) > TOLERANCE, F.lit(False))
        differs = F.col("new").isNull() | F.col("old").isNull() | differs
        load = uuid.uuid4().hex[:16]
        rows = both.withColumn("changed_in", F.when(differs, F.lit(number)).otherwise(F.col("old.changed_in")))
        rows = self._step(self.path(f"staging/{load}"), rows.withColumn("differs", differs))
        # At most as many months as the calendar has.
        months = [r[0] for r in rows.where("differs").select("month").distinct().collect()]
        kept = rows.where("new is not null").where(F.col("month").isin([m for m in months if m]) | (
            F.col("month").isNull() & F.lit(None in months))).select("new.*", "changed_in").select(*FEATURES.names)
        kept.hint("rebalance", "month").write.partitionBy("month").parquet(self.path(f"features/load={load}"))
        self._publish(base, f"load={load}", [f"month={m or '__HIVE_DEFAULT_PARTITION__'}" for m in months], seen=now)
        self.files.delete(self.path(f"staging/{load}"))
        return sorted(months, key=lambda m: m or "")
