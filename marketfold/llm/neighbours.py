"""Approximate nearest neighbours through shifted Hilbert curves.

Vectors are projected to a few dimensions and ordered along a Hilbert curve; several random
projections and shifts give several orders. A query is compared exactly with a window of each order
around its own place, and the best of all windows are merged. Windows are shares of the order, so
recall does not depend on the table's size. Orders are cut into blocks of bounded size, and a task
compares one block of queries with one block of vectors.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketfold.llm.common import table

#: Dimensions of a projection and bits for each: together one 64-bit key, of which 63 are used.
DIMENSIONS, BITS = 9, 7
#: A part of an order is never shorter than this, so that small tables are searched whole.
LEAST_ROWS = 100


def hilbert_keys(cells: np.ndarray) -> np.ndarray:
    """Place on the Hilbert curve of each row of ``cells``, integers of ``BITS`` bits.

    From the highest bit down, the curve's orientation in each sub-cube is undone by exchanging
    and inverting lower bits; the bits are then read across dimensions as a Gray code.
    """
    x = cells.astype(np.int64).T.copy()
    for bit in range(BITS - 1, 0, -1):
        low = (1 << bit) - 1
        for i in range(len(x)):
            high = (x[i] >> bit) & 1 == 1
            swap = np.where(high, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(high, low, swap)
            x[i] ^= swap if i else 0
    key, parity = np.zeros(x.shape[1], np.int64), np.zeros(x.shape[1], np.int64)
    for bit in range(BITS - 1, -1, -1):
        for row in x:
            parity ^= (row >> bit) & 1
            key = key << 1 | parity
    return key


def curves(size: int, orders: int, seed: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """A random orthonormal projection and shift for each order."""
    rng = np.random.default_rng(seed)
    return [(np.linalg.qr(rng.normal(size=(size, min(DIMENSIONS, size))))[0], rng.random(min(DIMENSIONS, size)) * 0.5)
            for _ in range(orders)]


def distinct_vectors(vectors: DataFrame, k: int) -> DataFrame:
    """Usable vectors, equal ones as one row with the ``k`` + 1 smallest ids that carry them."""
    usable = vectors.where(
        "vec_id is not null and vector is not null and size(vector) > 0 and exists(vector, x -> x <> 0)"
        " and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
    first = Window.partitionBy("vector").orderBy("vec_id")
    return usable.select("vec_id", "vector").distinct().withColumn("n", F.row_number().over(first)).where(
        F.col("n") <= k + 1).groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")).withColumn(
        "class", F.get("ids", 0))


def nearest(vectors: DataFrame, is_query, k: int = 5, orders: int = 6, blocks: int = 16, reach: int = 2,
            block_rows: int = 20_000, seed: int = 0) -> DataFrame:
    """Rows (query_id, rank, vec_id, score): the ``k`` largest cosines found for each query row.

    ``vectors`` has vec_id and vector; ``is_query`` is a condition on vec_id. Each of ``orders`` curves
    is cut into ``blocks`` equal parts, and a query sees its own part and ``reach`` parts on either side.
    Vectors that are null, empty, zero or hold null or non-finite components take no part, nor do
    vectors of another length than the commonest. A vector is no neighbour of itself, but of
    its copies, which cost nothing: equal vectors are searched once. Ties go to the smaller id.
    """
    spark = vectors.sparkSession
    vectors = vectors.select("vec_id", F.col("vector").cast("array<double>").alias("vector"))
    lengths = vectors.where("size(vector) > 0").groupBy(F.size("vector").alias("size")).count()
    common = lengths.orderBy(F.desc("count"), "size").first()
    if common is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    vectors = vectors.where(F.size("vector") == common["size"])
    classes = distinct_vectors(vectors, k).checkpoint()
    asked = vectors.where(is_query).join(classes.select("vector", "class"), "vector").select(
        F.col("vec_id").alias("query_id"), "class").distinct().checkpoint()
    shared = spark.sparkContext.broadcast(curves(common["size"], orders, seed))

    @F.pandas_udf("array<long>")
    def keys(vector: pd.Series) -> pd.Series:
        x = np.stack(vector.to_numpy())
        x = x / np.abs(x).max(axis=1, keepdims=True)  # squares of the largest values stay finite
        x *= np.sqrt(x.shape[1]) / np.linalg.norm(x, axis=1, keepdims=True)
        found = [hilbert_keys(((0.5 / (1 + np.exp(-1.7 * (x @ p))) + shift) * ((1 << BITS) - 1)).astype(np.int64))
                 for p, shift in shared.value]
        return pd.Series(list(np.stack(found, axis=1)))

    keyed = classes.select("class", "vector", keys("vector").alias("keys")).checkpoint()
    rows = keyed.count()
    blocks = max(1, min(blocks, rows // LEAST_ROWS))
    cuts = keyed.select(*[F.percentile_approx(F.get("keys", i), [b / blocks for b in range(1, blocks + 1)], 10_000)
                          for i in range(orders)]).first()
    places = F.array(*[F.struct(F.lit(i).alias("curve"), sum(
        ((F.get("keys", i) > c).cast("int") for c in (cuts[i] or [])[:-1]), F.lit(0)).alias("block")) for i in range(orders)])
    placed = keyed.select("class", "vector", F.inline(places))
    slices = max(1, -(-rows // (blocks * block_rows)))  # of a part, so that a task's share is bounded
    mine = F.pmod(F.xxhash64("class"), F.lit(slices)).cast("int")  # as the type decides where keys meet
    every = F.sequence(F.lit(0), F.lit(slices - 1))
    here = placed.withColumn("part", mine).withColumn("queries", F.explode(every))
    near = F.sequence(F.greatest(F.col("block") - reach, F.lit(0)), F.least(F.col("block") + reach, F.lit(blocks - 1)))
    there = placed.join(asked.select("class").distinct(), "class").withColumn("queries", mine).withColumn(
        "part", F.explode(every)).withColumn("block", F.explode(near))
    there = there.toDF(*there.columns)  # columns of its own, as both sides come from one table
    on = ["curve", "block", "part", "queries"]

    def compare(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        names = ["class", "found", "score"]
        if queries.empty or rows.empty:
            return pd.DataFrame({"class": [], "found": [], "score": []}).astype({"class": "int64", "found": "int64"})
        order = rows.sort_values("class")
        x, ids = np.stack(order["vector"].to_numpy()), order["class"].to_numpy()
        lengths, out = np.linalg.norm(x, axis=1), []
        for start in range(0, len(queries), 256):
            part = queries.iloc[start:start + 256]
            q = np.stack(part["vector"].to_numpy())
            scores = (q @ x.T) / (np.linalg.norm(q, axis=1)[:, None] * lengths)
            best = np.argsort(-scores, axis=1, kind="stable")[:, :k + 1]
            out.append(pd.DataFrame(dict(zip(names, (
                np.repeat(part["class"].to_numpy(), best.shape[1]), ids[best].ravel(),
                np.take_along_axis(scores, best, axis=1).ravel())))))
        return pd.concat(out)

    found = there.groupBy(*on).cogroup(here.groupBy(*on)).applyInPandas(
        compare, "class long, found long, score double").groupBy("class", "found").agg(F.max("score").alias("score"))
    best = Window.partitionBy("class").orderBy(F.desc("score"), "found")
    top = found.withColumn("n", F.row_number().over(best)).where(F.col("n") <= k + 1)
    named = top.join(classes.select(F.col("class").alias("found"), "ids"), "found").select(
        "class", "score", F.explode("ids").alias("vec_id"))
    final = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return asked.join(named, "class").where("vec_id <> query_id").withColumn(
        "rank", F.row_number().over(final)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def neighbour_report(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 nearest embeddings of every embedding whose id is divisible by 50."""
    vectors = table(spark, folder, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return nearest(vectors, F.col("vec_id") % 50 == 0, k=5)
