"""Best-fit packing of tokenized documents into sequences of a fixed length.

Pieces of one length are interchangeable, so bins are planned over the histogram of lengths, which
has at most as many entries as a sequence has tokens, and never over the pieces. Every piece then
finds its place from its rank among the pieces of its length. The plan is vector best-fit: a bin has
a residual token, document and attention-cost capacity, and takes the class of pieces that leaves
the smallest residual under all three.
"""

from __future__ import annotations

import os
import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketfold.llm.common import from_texts, table, written
from marketfold.llm.tokens import word_ids

#: Slices of the pieces of one length that are ranked apart.
SLICES = 256


def pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int = 0) -> DataFrame:
    """Token pieces of whole texts: ids, then ``end_id``, cut only where longer than ``capacity``.

    The tokenizer's definition travels to the tasks, which need not see the file.
    """
    with open(tokenizer, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())
    end = np.array([end_id], "<u4").tobytes()

    def cut(texts: list[str]) -> dict[str, np.ndarray]:
        encode, rows = word_ids(definition.value).encode, []
        for row, text in enumerate(texts):
            ids = encode(text) + end
            for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                part = ids[at:at + 4 * capacity]
                rows.append((row, piece, at // 4, len(part) // 4, zlib.crc32(part)))
        row, piece, *longs = np.array(rows, np.int64).reshape(-1, 5).T
        return {"row": row, "piece": piece.astype(np.int32), **dict(zip(("start", "length", "ids_crc32"), longs))}

    return from_texts(docs, ["doc_id"], cut, "piece int, start long, length long, ids_crc32 long")


def plan(counts: dict[int, int], capacity: int, most_docs: int, most_cost: int) -> pd.DataFrame:
    """Bins for ``counts`` pieces of each length, as rows (length, rank, copies, bins, sequence, offset).

    A row places pieces of one length: those ranked from ``rank`` fill ``copies`` places, from
    ``offset`` on, in each of ``bins`` sequences that start at number ``sequence``. A bin opens with
    the longest piece left. It then takes, among the classes that fit every residual, the one
    that leaves the residual vector of least norm, as often as it fits. The bin is repeated while
    its classes last, so the number of rows depends on the number of lengths alone.
    """
    lengths = np.array(sorted(counts), np.int64)
    left = np.array([counts[int(x)] for x in lengths], np.int64)
    limits = np.array([capacity, most_docs, most_cost], float)
    needs = np.stack([lengths, np.ones_like(lengths), lengths ** 2], axis=1) / limits
    rank, sequence, rows = np.zeros_like(left), 0, []
    while left.any():
        residual, taken, first = np.ones(3), {}, True
        while True:
            fits = np.nonzero((left > 0) & (needs <= residual + 1e-12).all(axis=1))[0]
            fits = fits[[i not in taken for i in fits]] if taken else fits
            if not len(fits):
                break
            best = fits[-1] if first else fits[np.argmin(((residual - needs[fits]) ** 2).sum(axis=1))]
            times = int(min(left[best], ((residual + 1e-12) / needs[best]).min()))
            taken[best], residual, first = times, residual - times * needs[best], False
        if not taken:
            raise ValueError("a single piece exceeds the capacities of a sequence")
        bins, offset = int(min(left[i] // n for i, n in taken.items())), 0
        for i, n in taken.items():
            rows.append((lengths[i], rank[i], n, bins, sequence, offset))
            rank[i] += n * bins
            left[i] -= n * bins
            offset += n * lengths[i]
        sequence += bins
    return pd.DataFrame(rows, columns=["length", "rank", "copies", "bins", "sequence", "offset"], dtype=np.int64)


def packed(docs: DataFrame, tokenizer: str, capacity: int = 2048, most_docs: int | None = None,
           most_cost: int | None = None) -> DataFrame:
    """Every piece of every document with the sequence and offset where it stands.

    ``most_docs`` (pieces in a sequence) and ``most_cost`` (sum of squared lengths, the work of
    attention within documents) default to bounds that any full sequence meets. Null texts count as
    empty and give one piece that holds the end id alone. Repeated rows are packed each.
    """
    cut = written(pieces(docs, tokenizer, capacity), "token-pieces")
    counts = {r["length"]: r["n"] for r in cut.groupBy("length").agg(F.count("*").alias("n")).collect()}
    rows = plan(counts, capacity, most_docs or capacity, most_cost or capacity ** 2).sort_values(["length", "rank"])
    part = cut.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(SLICES)))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = part.groupBy("length", "part").agg(F.count("*").alias("n")).select(
        "length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    inside = Window.partitionBy("length", "part").orderBy("doc_id", "piece", "ids_crc32")
    ranked = part.withColumn("row", F.row_number().over(inside)).join(bases, ["length", "part"]).withColumn(
        "rank", F.col("base") + F.col("row") - 1)
    columns = {c: rows[c].to_numpy() for c in rows}

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        # Lengths are small and ranks far below 2^48, so one number orders both.
        order = (columns["length"] << 48) + columns["rank"]
        at = np.searchsorted(order, (length.to_numpy() << 48) + rank.to_numpy(), side="right") - 1
        r = {c: v[at] for c, v in columns.items()}
        copy, bin_ = np.divmod(rank.to_numpy() - r["rank"], r["bins"])
        return pd.DataFrame({"sequence_id": r["sequence"] + bin_, "offset": r["offset"] + copy * r["length"]})

    return ranked.withColumn("place", place("length", "rank")).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "place.*")


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return packed(table(spark, folder, "documents"), tokenizer_file())
