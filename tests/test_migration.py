"""A store filled from another database's dump goes on like one that loaded every run itself."""

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from marketfold.plans import queries as q
from marketfold.plans.migration import migrate, write_dump
from marketfold.plans.store import BarStore
from marketfold.sources.csvio import write_csv

CUT = datetime(2024, 9, 10, tzinfo=timezone.utc)


@pytest.fixture(scope="module")
def old(spark, small):
    return q._as_of(spark, small, "old", F.unix_micros("fetched_at") < int(CUT.timestamp() * 1_000_000))


def test_migrated_store_equals_one_that_loaded_everything(spark, small, old, tmp_path):
    # Made-up names that are hard to keep in a text file.
    names = ['Comma, Inc', 'The "Best"', 'two\nlines', '  blanks  ', '', None]
    first = old.assets().orderBy("id").limit(len(names)).select("id").collect()
    odd = spark.createDataFrame([("x" + r.id, n) for r, n in zip(first, names)], "id string, name string")
    extra = old.assets().drop("name").withColumn("id", F.concat(F.lit("x"), "id")).join(odd, "id").withColumn("status", F.lit("inactive"))
    write_dump(old.assets().unionByName(extra), old.bars(), f"{tmp_path}/dump")
    store = BarStore(spark, f"{tmp_path}/store")
    migrate(spark, f"{tmp_path}/dump", small, store, CUT)
    want = q.catchup_stream(spark, small)
    assert store.bars().count() == want.count() and store.bars().exceptAll(want).count() == 0
    assets = q.refresh_assets(spark, small).unionByName(extra)
    assert store.assets().count() == assets.count() and store.assets().exceptAll(assets).count() == 0


@pytest.mark.parametrize("fault", ["repeated key", "null key", "bad number", "other header"])
def test_a_bad_dump_fails_and_leaves_the_store_empty(spark, small, old, tmp_path, fault):
    bars = old.bars().limit(5)
    if fault == "repeated key":
        bars = bars.unionByName(bars.limit(1).withColumn("close", F.lit(1.0)))
    if fault == "null key":
        bars = bars.withColumn("symbol", F.lit(None).cast("string"))
    if fault == "bad number":
        bars = bars.withColumn("close", F.lit("12,5x"))
    write_dump(old.assets(), bars, f"{tmp_path}/dump")
    if fault == "other header":
        write_csv(old.bars().limit(5), f"{tmp_path}/dump/bars")
    store = BarStore(spark, f"{tmp_path}/store")
    with pytest.raises(Exception):
        migrate(spark, f"{tmp_path}/dump", small, store, CUT)
    assert store.version()["number"] == 0


def test_import_keeps_no_second_copy_of_the_dump(spark, old, tmp_path, monkeypatch):
    store = BarStore(spark, f"{tmp_path}/store")
    monkeypatch.setattr(store, "_step", lambda path, df: pytest.fail(f"copied to {path}"))
    store.take_over(old.assets(), old.bars(), CUT)
    assert store.bars().exceptAll(old.bars()).isEmpty() and store.bars().count() == old.bars().count()
