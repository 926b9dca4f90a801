"""Readers for the landing area: vendor responses, raw trades and broker snapshots.

Each table is read with its declared schema (``marketfold.schemas.LANDED``), never inferred, so a
changed file cannot silently change a column type. Only the columns a job selects are read from
Parquet, and its filters are pushed to the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketfold.files import FileOps
from marketfold.schemas import LANDED


def landed_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_landed(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Batch read of one landed table below ``base``."""
    return spark.read.schema(LANDED[name]).parquet(landed_path(base, name))


def read_landed_stream(spark: SparkSession, base: str, name: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of one landed table; new files arriving there become new micro-batches.

    A table stored as a folder of files is watched as that folder. A table stored as a single file
    is watched as the files of that name in its parent folder.
    """
    reader = spark.readStream.schema(LANDED[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = landed_path(base, name)
    if FileOps(spark).is_dir(path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base.rstrip("/"))
