"""Helpers shared by the text operators: tables, work folders and rows matched back to documents."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from marketfold.session import new_work_dir

#: Characters that separate words: blank, tab, line feed, vertical tab, form feed, return.
SPACES = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def written(df: DataFrame, purpose: str, *partition_by: str) -> DataFrame:
    """``df`` written below the session's shared folder and read again.

    What follows then starts from files that every executor can read, so a lost executor costs no
    recomputation of what came before.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, purpose)
    writer = df.write
    (writer.partitionBy(*partition_by) if partition_by else writer).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def ascii_lower(text: Column) -> Column:
    return F.translate(text, UPPER, LOWER)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: crc32 of its id as text leaves 1 modulo 3."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def training_sample(rows: DataFrame, key: str, most: int, by: str | None = None, turn: str | None = None) -> list[Row]:
    """At most ``most`` different ``rows`` for training a model, in order of ``key``; all if there are fewer.

    With ``by``, each of its values gives an equal share at most, but at least one row. Rows are chosen by a
    hash of all their columns, so rows without an id or with a reused one are told apart. Only hashes are
    ranked, and each task ranks its own first; then one pass reads the rows up to the last hash chosen.
    Where ``rows`` come from a join, a hash taken before it and named by ``turn`` spares moving all texts.
    """
    turn, group = F.col(turn) if turn else F.xxhash64(*rows.columns), F.col(by) if by else F.lit(0)
    each = max(1, most // max(1, rows.select(by).distinct().count())) if by else most
    hashes = rows.select(group.alias("g"), turn.alias("turn")).withColumn(
        "n", F.dense_rank().over(Window.partitionBy("g").orderBy("turn"))).where(F.col("n") <= each)
    last = hashes.groupBy("g").agg(F.max("turn").alias("turn")).collect()
    chosen = reduce(Column.__or__, [group.eqNullSafe(F.lit(r["g"])) & (turn <= r["turn"]) for r in last], F.lit(False))
    return sorted(rows.where(chosen).distinct().collect(), key=lambda r: (r[key] is None, r[key] or 0, str(r)))


def free_name(docs: DataFrame, name: str) -> str:
    """``name``, or a longer one if ``docs`` has a column of that name."""
    taken = {c.lower() for c in docs.columns}
    while name.lower() in taken:
        name += "_"
    return name


def matched(docs: DataFrame, picked: DataFrame, how: str = "left_semi") -> DataFrame:
    """Rows of ``docs`` whose (doc_id, text) is in ``picked`` (columns doc_id, text_key and more).

    The text takes part as a hash, so that rows sharing an id are told apart. The picked side is
    narrow: it is hashed per partition, and the texts are moved once and never sorted.
    """
    right = picked.select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"),
                          *[c for c in picked.columns if c not in ("doc_id", "text_key")])
    on = docs["doc_id"].eqNullSafe(right["_id"]) & text_key(docs["text"]).eqNullSafe(right["_key"])
    joined = docs.join(right.hint("shuffle_hash"), on, how)
    if how == "left_semi":
        return joined
    return joined.select(*[docs[c] for c in docs.columns], *[right[c] for c in right.columns[2:]])


def text_key(text: Column) -> Column:
    return F.xxhash64(text)


def from_texts(docs: DataFrame, keep: list[str], compute: Callable[[list[str]], dict[str, np.ndarray]],
               added: str) -> DataFrame:
    """Columns ``keep`` of ``docs`` and the columns ``added`` that ``compute`` makes from its texts.

    ``compute`` gets the texts of one Arrow batch, a null text as an empty one, and returns arrays.
    An array named ``row`` says which text each output row belongs to; without it there is one
    row for each text. Kept columns never pass through pandas, so null ids stay exact.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            out = compute([t or "" for t in b.column("text").to_pylist()])
            row = out.pop("row", None)
            kept = [b.column(c) if row is None else b.column(c).take(pa.array(row)) for c in keep]
            yield pa.RecordBatch.from_arrays([*kept, *map(pa.array, out.values())], [*keep, *out])

    source = docs.select(*keep, "text")
    types = ", ".join(f"{c} {t}" for c, t in source.dtypes[:-1])
    return source.mapInArrow(run, f"{types}, {added}")
