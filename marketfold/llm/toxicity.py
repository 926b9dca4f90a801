"""Toxicity: a classifier that must not change its mind when a group's name is swapped for another.

Logistic regression over words and word beginnings that a text contains. Besides the labels it fits
counterfactuals: identity terms in labelled sentences are swapped for others of their kind, and
a difference between the two scores is penalised. The mention of a group then hardly counts,
even where toxic texts mention it more often.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketfold.llm.common import from_texts, held_out, table, training_sample

#: Identity terms by kind; a term is swapped for others of its own line.
IDENTITY = [
    "women men girls boys", "woman man girl boy", "muslims christians jews hindus buddhists atheists",
    "muslim christian jewish hindu buddhist atheist", "gay straight lesbian bisexual transgender",
    "black white asian latino african european", "immigrants refugees foreigners natives",
    "disabled deaf blind autistic", "frauen männer mädchen jungen", "femmes hommes filles garçons",
    "mujeres hombres chicas chicos", "elderly young old",
]
KINDS = {w: line.split() for line in IDENTITY for w in line.split()}
WORD = re.compile(r"[^\W\d_]+")
SENTENCE = re.compile(r"(?<=[.!?])\s+|\n")
#: Lengths of the word beginnings that count as features besides whole words.
STARTS = (4, 5, 6)


def features(text: str) -> set[str]:
    """Words in lower case, and their beginnings marked by an asterisk."""
    words = set(WORD.findall(text.lower()))
    return words.union(*({w[:k] + "*" for w in words if len(w) > k} for k in STARTS))


def swapped(text: str, step: int) -> str:
    """The text with every identity term replaced by the one ``step`` further in its kind."""
    def other(m: re.Match) -> str:
        kind = KINDS.get(m[0].lower())
        return kind[(kind.index(m[0].lower()) + step) % len(kind)] if kind else m[0]
    return WORD.sub(other, text)


def counterfactuals(texts: list[str]) -> list[tuple[str, str]]:
    """Sentences that name a group, each with versions that name another."""
    named = [s for t in texts for s in SENTENCE.split(t) if any(w in KINDS for w in WORD.findall(s.lower()))]
    return [(s, swapped(s, step)) for s in named for step in (1, 2)]


def fit(labelled: DataFrame, max_docs: int = 4000, max_features: int = 2000, penalty: float = 20.0,
        ridge: float = 1e-3, steps: int = 400, turn: str | None = None) -> dict[str, float]:
    """Weights by feature from (doc_id, text, toxic) rows; the empty string holds the intercept.

    At most ``max_docs`` rows are used, chosen by a hash, or by the column ``turn`` that holds one. Features are those whose share among
    toxic texts exceeds that among others most clearly. Classes weigh alike. ``penalty`` scales the
    mean squared score difference between counterfactuals.
    """
    columns = ["doc_id", "text", "toxic"] + [turn] * bool(turn)
    rows = training_sample(labelled.where("toxic is not null").select(*columns), "doc_id", max_docs, turn=turn)
    texts, y = [r["text"] or "" for r in rows], np.array([r["toxic"] for r in rows], float)
    if len(set(y)) < 2:
        return {"": 5.0 if y.any() else -5.0}
    counts = [Counter(), Counter()]
    for text, toxic in zip(texts, y):
        counts[int(toxic)].update(features(text))
    n1, n0 = y.sum(), len(y) - y.sum()

    def contrast(f: str) -> float:
        a, b = counts[1][f] / n1, counts[0][f] / n0
        p = (counts[1][f] + counts[0][f]) / len(y)
        return (a - b) / np.sqrt(p * (1 - p) * (1 / n1 + 1 / n0) + 1e-9)
    clear = sorted((-contrast(f), f) for f, n in counts[1].items() if n >= 3 and contrast(f) > 4)[:max_features]
    index = {f: i for i, (_, f) in enumerate(clear)}

    def vectors(texts: list[str]) -> np.ndarray:
        x = np.zeros((len(texts), len(index) + 1), np.float32)
        for i, text in enumerate(texts):
            x[i, [index[f] for f in features(text) & index.keys()]] = 1
        x[:, -1] = 1
        return x
    x = vectors(texts)
    pairs = counterfactuals(texts)
    gaps = vectors([a for a, _ in pairs]) - vectors([b for _, b in pairs]) if pairs else None
    weight = np.where(y == 1, 0.5 / n1, 0.5 / n0)
    w, speed = np.zeros(x.shape[1]), np.zeros(x.shape[1])
    bound = 0.25 * (weight[:, None] * x * x.sum(axis=1, keepdims=True)).sum(axis=0).max() + ridge
    if gaps is not None:
        bound += penalty * np.abs(gaps).sum(axis=1).max() * np.abs(gaps).mean(axis=0).max()
    for _ in range(steps):
        ahead = w + 0.9 * speed
        p = 1 / (1 + np.exp(-(x @ ahead)))
        slope = x.T @ (weight * (p - y)) + ridge * np.append(ahead[:-1], 0)
        if gaps is not None:
            slope += penalty * gaps.T @ (gaps @ ahead) / len(gaps)
        speed = 0.9 * speed - slope / bound
        w = w + speed
    return {f: float(w[i]) for f, i in index.items()} | {"": float(w[-1])}


def score(docs: DataFrame, weights: dict[str, float], keep: list[str], threshold: float = 0.7) -> DataFrame:
    """Columns ``keep`` with score (0 to 1) and predicted (1 from ``threshold`` on), over whole texts.

    A null or empty text has no features and gets the intercept's score.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def judged(texts: list[str]) -> dict[str, np.ndarray]:
        known = shared.value
        wanted = known.keys()
        z = np.array([known[""] + sum(known[f] for f in features(t) & wanted) for t in texts])
        p = 1 / (1 + np.exp(-np.clip(z, -50, 50)))
        return {"score": p, "predicted": (p >= threshold).astype(np.int32)}

    return from_texts(docs, keep, judged, "score double, predicted int")


def toxicity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all documents, by a model that learned from labels outside the held-out third."""
    docs = table(spark, folder, "documents").withColumn("held_out", held_out(F.col("doc_id")))
    labels = table(spark, folder, "labels").select("doc_id", "toxic")
    hashed = docs.where("not held_out").select("doc_id", "text", F.xxhash64("doc_id", "text").alias("turn"))
    return score(docs, fit(hashed.join(labels, "doc_id"), turn="turn"), ["doc_id", "held_out"])
