"""Session helpers: where shared work folders live, and settings every job relies on."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir`` (or the context's checkpoint dir).

    Stores, staging and stream checkpoints go below it so that every executor sees them and a lost
    executor loses nothing. Raises when the session names no such folder.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not path and sc.master.startswith("local"):
        # A single-machine session has no shared storage to name; a private folder serves.
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="marketfold-"))
        path = sc.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "no shared folder: set spark.checkpoint.dir or call sparkContext.setCheckpointDir()")
    return path.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder below the shared folder for one job run."""
    return f"{shared_dir(spark)}/{sanitize(purpose)}-{uuid.uuid4().hex[:12]}"


def sanitize(text: str) -> str:
    """Make a run id or job name safe as a single path segment."""
    return re.sub(r"[^A-Za-z0-9_.-]+", "_", text).strip("._") or "_"


def configure(spark: SparkSession) -> None:
    """Settings the jobs assume: adaptive execution with skew handling.

    Writes that replace only some partitions ask for dynamic partition overwrite themselves, so the
    session's own default is left alone.
    """
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
