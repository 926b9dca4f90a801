"""Quality rules: base limits, and robust outlier detection over text statistics.

Documents are compared with their own kind. For each language and source the minimum-covariance-
determinant method estimates location and spread from the most concentrated share of documents,
and a document far from that centre by Mahalanobis distance is rejected.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from marketfold.llm.common import SPACES, from_texts, matched, table, text_key

SYMBOLS = "#*$%&|<>"
#: Transformed statistics, each with the least standard deviation it is given: a statistic that is
#: constant within a group, such as a symbol share of zero, then tolerates small differences.
FEATURES = {"word_length": 0.08, "symbols": 0.05, "capitals": 0.08, "repeats": 0.08, "copied_lines": 0.08}
#: Up to this many languages and sources, their estimates (under 500 bytes each) go to every task.
FEW_GROUPS = 20_000
COUNTS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def measure(text: str) -> tuple:
    """The counts and the transformed statistics of one text."""
    raw = text.encode("utf-8", "surrogatepass")
    words = raw.split()  # bytes split at the six ASCII white-space characters alone
    n = len(words)
    word_chars = len(text) - sum(map(text.count, SPACES))
    symbols = sum(map(text.count, SYMBOLS))
    lines = [x for x in raw.split(b"\n") if x and not x.isspace()]
    copied = len(lines) - len(set(lines))
    repeated = 0
    if n > 3:
        windows = list(zip(words, words[1:], words[2:]))
        if len(set(windows)) < len(windows):
            seen: dict = {}
            mask = np.zeros(n, bool)
            for i, w in enumerate(windows):
                first = seen.setdefault(w, i)
                if first != i:
                    mask[first:first + 3] = mask[i:i + 3] = True
            repeated = int(mask.sum())
    capitals = len(raw) - len(raw.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
    return (n, word_chars, symbols, copied, repeated,
            float(np.log(max(word_chars, 1) / max(n, 1))), (symbols / max(word_chars, 1)) ** 0.5,
            (capitals / max(word_chars, 1)) ** 0.5, repeated / max(n, 1), copied / max(len(lines), 1))


def statistics(docs: DataFrame) -> DataFrame:
    """One row per document: id, text key, language, source, counts and transformed statistics."""
    added = COUNTS + ", " + ", ".join(f"{f} double" for f in FEATURES)
    names = [x.split()[0] for x in added.split(", ")]

    def measured(texts: list[str]) -> dict[str, np.ndarray]:
        return dict(zip(names, map(np.array, zip(*map(measure, texts))))) if texts else {}

    keyed = docs.select("doc_id", text_key(F.col("text")).alias("text_key"), "lang", "source", "text")
    return from_texts(keyed, ["doc_id", "text_key", "lang", "source"], measured, added)


def distance(center: Column, precision: Column) -> Column:
    """Squared Mahalanobis distance of the row's statistics from ``center``."""
    d = [F.col(f) - center[i] for i, f in enumerate(FEATURES)]
    return sum(precision[i * len(d) + j] * d[i] * d[j] * (1 if i == j else 2)
               for i in range(len(d)) for j in range(i, len(d)))


@F.pandas_udf(ArrayType(DoubleType()))
def inverted(moments: pd.Series) -> pd.Series:
    """Inverse covariance from means and mean products, with the least variances as a floor."""
    k, floor = len(FEATURES), np.array(list(FEATURES.values())) ** 2

    def one(m):
        mean = np.array(m[:k])
        cov = np.zeros((k, k))
        cov[np.triu_indices(k)] = m[k:]
        cov = np.triu(cov) + np.triu(cov, 1).T - np.outer(mean, mean)
        return np.linalg.inv(cov + np.diag(floor)).ravel().tolist()
    return moments.map(one)


def sent(groups: DataFrame, few: bool) -> DataFrame:
    """A table of one row per group: sent to every task if the groups are few, else left to the join."""
    return F.broadcast(groups) if few else groups


def estimates(stats: DataFrame, share: float, steps: int, few: bool) -> DataFrame:
    """Centre and inverse covariance per group: concentration steps over all its documents.

    The first step starts at the group's medians with the least variances. Each step keeps the
    ``share`` of documents nearest to the centre and takes their mean and covariance, which never
    raises the determinant. Every step is a map-side aggregation; rows are never gathered.
    """
    names = list(FEATURES)
    start = [v for i, a in enumerate(FEATURES.values()) for v in
             [1 / a ** 2 if i == j else 0.0 for j in range(len(names))]]
    fitted = stats.groupBy("grp").agg(
        F.array(*[F.percentile_approx(f, 0.5, 1000) for f in names]).alias("center")).withColumn(
        "precision", F.array(*map(F.lit, start)))
    pairs = [(names[i], names[j]) for i in range(len(names)) for j in range(i, len(names))]
    for _ in range(steps):
        near = stats.join(sent(fitted, few), "grp").withColumn("d", distance(F.col("center"), F.col("precision")))
        cut = near.groupBy("grp").agg(F.percentile_approx("d", share, 1000).alias("cut"))
        moments = near.join(sent(cut, few), "grp").where("d <= cut").groupBy("grp").agg(F.array(
            *[F.avg(f) for f in names], *[F.avg(F.col(a) * F.col(b)) for a, b in pairs]).alias("m"))
        fitted = moments.select("grp", F.slice("m", 1, len(names)).alias("center"),
                                inverted("m").alias("precision")).checkpoint()
    return fitted


def judge(docs: DataFrame, min_words: int = 50, max_repeated: float = 0.5, share: float = 0.75,
          steps: int = 3, limit: float = 30.0, min_group: int = 50) -> DataFrame:
    """Verdict per document: ``base_failed`` by the fixed limits, ``kept`` by both rules.

    The robust estimates use documents that pass the base limits. Groups (language, source) of
    fewer than ``min_group`` such documents are pooled by language, then all together; below
    that number no document is an outlier. A null text counts as empty and fails the base limits;
    null languages and sources are groups of their own. Repeated rows get equal verdicts. Other
    columns of ``docs`` are ignored.
    """
    failed = (F.col("n_words") < min_words) | (
        F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    stats = statistics(docs).withColumn("base_failed", failed).checkpoint()
    sound = stats.where("not base_failed")
    pooled = Window.partitionBy("_lang")
    names = sound.groupBy(F.col("lang").alias("_lang"), F.col("source").alias("_source")).agg(
        F.count("*").alias("n")).withColumn(
        "rest", F.sum(F.when(F.col("n") < min_group, F.col("n"))).over(pooled)).select(
        "_lang", "_source", F.when(F.col("n") >= min_group, F.to_json(F.struct("_lang", "_source")))
        .when(F.col("rest") >= min_group, F.to_json(F.struct("_lang"))).otherwise("*").alias("grp")).checkpoint()
    few = names.count() <= FEW_GROUPS
    grouped = stats.join(sent(names, few), stats["lang"].eqNullSafe(F.col("_lang"))
                         & stats["source"].eqNullSafe(F.col("_source")), "left").drop("_lang", "_source")
    grouped = grouped.checkpoint()
    sound = grouped.where("not base_failed")
    fitted = estimates(sound, share, steps, few)
    enough = sound.groupBy("grp").agg(F.count("*").alias("n")).where(F.col("n") >= min_group)
    fitted = fitted.join(enough.select("grp"), "grp", "left_semi")
    out = grouped.join(sent(fitted, few), "grp", "left").withColumn(
        "distance", distance(F.col("center"), F.col("precision")))
    return out.withColumn("kept", ~F.col("base_failed") & F.coalesce(F.col("distance") <= limit, F.lit(True))
                          ).drop("center", "precision", "grp")


def keep_sound(docs: DataFrame) -> DataFrame:
    """The documents that pass the quality rules, with their own columns."""
    return matched(docs, judge(docs).where("kept").select("doc_id", "text_key"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The quality rules over all documents: counts, base verdict and final verdict."""
    return judge(table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        "kept", "distance")
