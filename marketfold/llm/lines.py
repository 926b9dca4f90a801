"""Line de-duplication: lines repeated across documents stay in the first document only.

An index of line hashes is kept as levelled sorted runs, as in a log-structured merge tree. Every
run is a bucketed, sorted table, so a new batch is anti-joined with the runs by merging, without
moving them again. The lines it adds form a new run, and a full level is compacted into one run of
the next level. Only hashes and positions travel through the index; texts are read to be split and
once more to drop lines.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketfold.llm.common import SPACES, ascii_lower, free_name, matched, table, text_key, written
from marketfold.session import new_work_dir

KEY = ["hash_a", "hash_b"]
RUN = "hash_a long, hash_b long, owner long"


class SortedRuns:
    """Known line hashes, each with the document that owns it, in levels of sorted runs."""

    def __init__(self, spark: SparkSession, fanout: int):
        self.spark, self.fanout = spark, fanout
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[list[tuple[str, str]]] = [[]]
        self.tables: list[str] = []

    def unseen(self, owners: DataFrame) -> DataFrame:
        """Rows of ``owners`` whose hash is in no run."""
        for level in self.levels:
            for name, _ in level:
                owners = owners.join(self.spark.table(name).hint("merge"), KEY, "left_anti")
        return owners

    def add(self, owners: DataFrame, level: int = 0) -> None:
        """Store new hashes as a run; compact the level once it holds ``fanout`` runs."""
        name, path = f"line_run_{uuid.uuid4().hex}", new_work_dir(self.spark, "line-run")
        (owners.repartition(self.buckets, *KEY).write.option("path", path)
         .bucketBy(self.buckets, *KEY).sortBy(*KEY).saveAsTable(name))
        self.tables.append(name)
        self.levels[level].append((name, path))
        if len(self.levels[level]) >= self.fanout:
            full, self.levels[level] = self.levels[level], []
            if level + 1 == len(self.levels):
                self.levels.append([])
            self.add(self.spark.read.schema(RUN).parquet(*[p for _, p in full]), level + 1)

    def owners(self) -> DataFrame:
        return self.spark.read.schema(RUN).parquet(*[p for level in self.levels for _, p in level])

    def forget(self) -> None:
        """Remove the runs' names from the catalog; their files stay in the work folder."""
        for name in self.tables:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")


def line_hashes(docs: DataFrame, min_chars: int) -> DataFrame:
    """Position and 128-bit hash of every line whose key has at least ``min_chars`` code points."""
    key = ascii_lower(F.btrim("line", F.lit(SPACES)))
    return docs.select("doc_id", text_key(F.col("text")).alias("text_key"),
                       F.posexplode(F.split("text", "\n")).alias("pos", "line")).select(
        "doc_id", "text_key", "pos", key.alias("key")).where(F.length("key") >= min_chars).select(
        "doc_id", "text_key", "pos", F.xxhash64("key").alias("hash_a"),
        F.xxhash64(F.lit(1), "key").alias("hash_b"))


def dedup_lines(docs: DataFrame, min_chars: int = 10, batches: int = 4, fanout: int = 3,
                counts: tuple[str, str] = ("n_lines", "n_dropped")) -> DataFrame:
    """``docs`` without lines that an earlier document holds; adds the ``counts`` of all and of dropped lines.

    A line's key is the line without white space at its ends and with A-Z in lower case. Documents
    enter the index in ``batches`` by ascending id, so the smallest id owns a key and keeps all its
    lines with that key; rows with a null id come last. Shorter keys are never dropped. A null or
    empty text is one empty line. Repeated rows share their id and so never drop each other's
    lines. Columns of ``docs`` named like the ``counts`` are replaced; all others stay as they are.
    """
    spark = docs.sparkSession
    cuts = docs.approxQuantile("doc_id", [i / batches for i in range(1, batches)], 0.01)
    batch = sum((F.coalesce(F.col("doc_id") > c, F.lit(True)).cast("int") for c in cuts), F.lit(0))
    lines = written(line_hashes(docs, min_chars).withColumn("batch", batch), "line-hashes", "batch")
    runs = SortedRuns(spark, fanout)
    last = F.lit(2 ** 63 - 1)
    for i in range(batches):
        firsts = lines.where(F.col("batch") == i).groupBy(*KEY).agg(
            F.min(F.coalesce("doc_id", last)).alias("owner"))
        runs.add(runs.unseen(firsts))
    repeated = lines.join(runs.owners(), KEY).where(F.col("owner") < F.coalesce("doc_id", last))
    dropped = written(repeated.groupBy("doc_id", "text_key").agg(
        F.sort_array(F.collect_set("pos")).alias("dropped")), "dropped-lines")
    runs.forget()
    return without_lines(docs.drop(*counts), dropped, counts)


def without_lines(docs: DataFrame, dropped: DataFrame, counts: tuple[str, str]) -> DataFrame:
    """Join the kept stretches between dropped positions, so the work is linear in the lines."""
    gone, lines, bounds = (free_name(docs, c) for c in ("_dropped", "_lines", "_ends"))
    all_lines = F.split(F.coalesce("text", F.lit("")), "\n")
    ends = F.concat(F.array(F.lit(-1)), F.col(gone), F.array(F.size(lines)))
    kept = F.flatten(F.transform(F.sequence(F.lit(0), F.size(gone)), lambda i: F.slice(
        lines, F.get(bounds, i) + 2, F.get(bounds, i + 1) - F.get(bounds, i) - 1)))
    return (matched(docs, dropped.withColumnRenamed("dropped", gone), "left").withColumn(lines, all_lines)
            .withColumn(bounds, ends)
            .withColumn("text", F.when(F.col(gone).isNull(), F.col("text"))
                        .otherwise(F.array_join(kept, "\n")))
            .withColumn(counts[0], F.size(lines).cast("long"))
            .withColumn(counts[1], F.coalesce(F.size(gone), F.lit(0)).cast("long"))
            .drop(lines, bounds, gone))


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """The documents with repeated lines dropped, with their own columns."""
    counts = free_name(docs, "n_lines"), free_name(docs, "n_dropped")
    return dedup_lines(docs, counts=counts).select(*docs.columns)


def line_report(spark: SparkSession, folder: str) -> DataFrame:
    """Line de-duplication of all documents: counts, and a digest of the text that stays."""
    out = dedup_lines(table(spark, folder, "documents").select("doc_id", "text"))
    return out.select("doc_id", "n_lines", "n_dropped",
                      F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
