"""Moving an existing database into a store: its two tables come as CSV files, later runs from the landing folder."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from marketfold.plans.store import BarStore
from marketfold.schemas import ASSET_TABLE, BAR_TABLE
from marketfold.sources import read_landed
from marketfold.sources.csvio import read_csv, write_csv

#: Columns that the old database names otherwise than in upper case of ours; the misspelling is its own.
OLD_NAMES = {"date": "TIMESTAMP", "maintenance_margin_requirement": "MAINTENANCE_MARGIN_REQUREMENT"}


def old_schema(table: T.StructType) -> T.StructType:
    """The columns of ``table`` under their names in the old database."""
    return T.StructType([T.StructField(OLD_NAMES.get(f.name, f.name.upper()), f.dataType) for f in table])


def write_dump(assets: DataFrame, bars: DataFrame, folder: str) -> None:
    """Write both tables as the old database dumps them."""
    for name, df, table in (("assets", assets, ASSET_TABLE), ("bars", bars, BAR_TABLE)):
        write_csv(df.select(*table.names).toDF(*old_schema(table).names), f"{folder}/{name}")


def migrate(spark: SparkSession, dump: str, landing: str, store: BarStore, since: datetime) -> None:
    """Fill the empty ``store`` from a dump taken at ``since``, then load every run fetched from then on.

    A header that names other columns, a value of the wrong type and a null or repeated key fail the import.
    """
    tables = [read_csv(spark, f"{dump}/{name}", old_schema(table), enforceSchema="false").toDF(*table.names)
              for name, table in (("assets", ASSET_TABLE), ("bars", BAR_TABLE))]
    store.take_over(*tables, since)
    store.apply(read_landed(spark, landing, "asset_feed"), read_landed(spark, landing, "bar_feed"))
