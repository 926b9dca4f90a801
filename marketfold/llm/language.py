"""Language identification by a convolutional network over bytes, trained in numpy.

A text is cut into windows of fixed length. Filters of several widths slide over a window's bytes,
each keeps its strongest response, and a softmax layer turns those into language probabilities. A
text's language is the one with the highest mean probability over all its windows.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketfold.llm.common import from_texts, held_out, table, training_sample

WINDOW = 256
WIDTHS = (2, 3, 4)
#: Training windows that one document gives at most.
MOST_WINDOWS = 200


def strongest(found: np.ndarray) -> np.ndarray:
    """Maximum over positions, by halves: far faster than a maximum along a middle axis."""
    while (n := found.shape[1]) > 1:
        found = np.maximum(found[:, :(n + 1) // 2], found[:, n // 2:])
    return found[:, 0]


class ByteNetwork:
    """Filters as one weight per place, byte and filter; ``out`` and ``bias`` form the softmax."""

    def __init__(self, languages: list[str], filters: int, seed: int):
        rng = np.random.default_rng(seed)
        self.languages = languages
        self.filters = [rng.normal(0, 0.3, (w, 256, filters)).astype(np.float32) for w in WIDTHS]
        self.out = rng.normal(0, 0.3, (filters * len(WIDTHS), len(languages))).astype(np.float32)
        self.bias = np.zeros(len(languages), np.float32)

    def pairs(self) -> list[list[np.ndarray]]:
        """Weights by two bytes at once, so that a filter needs one or two lookups per position."""
        return [[(f[i][:, None] + f[i + 1][None]).reshape(65536, -1) if i + 1 < len(f) else f[i]
                 for i in range(0, len(f), 2)] for f in self.filters]

    def responses(self, windows: np.ndarray, pairs: list) -> list[np.ndarray]:
        """Response of each filter at each position, for each width: (windows, positions, filters)."""
        two = windows[:, :-1].astype(np.int32) << 8 | windows[:, 1:]
        out = []
        for width, tables in zip(WIDTHS, pairs):
            n = WINDOW - width + 1
            out.append(sum(np.take(t, (two if len(t) > 256 else windows)[:, 2 * i:2 * i + n], axis=0)
                           for i, t in enumerate(tables)))
        return out

    def softmax(self, pooled: np.ndarray) -> np.ndarray:
        z = np.maximum(pooled, 0) @ self.out + self.bias
        z = np.exp(z - z.max(axis=1, keepdims=True))
        return z / z.sum(axis=1, keepdims=True)

    def probabilities(self, windows: np.ndarray, pairs: list) -> np.ndarray:
        parts = [self.softmax(np.concatenate([*map(strongest, self.responses(windows[i:i + 64], pairs))], axis=1))
                 for i in range(0, len(windows), 64)]
        return np.concatenate(parts)

    def train(self, windows: np.ndarray, labels: np.ndarray, epochs: int, rate: float, seed: int) -> None:
        """Adam over shuffled batches; a pooled filter passes its gradient to its strongest position."""
        rng = np.random.default_rng(seed)
        weights = [*self.filters, self.out, self.bias]
        first, second, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
        for _ in range(epochs):
            order = rng.permutation(len(windows))
            for i in range(0, len(order), 64):
                x, y = windows[order[i:i + 64]], labels[order[i:i + 64]]
                found = self.responses(x, self.pairs())
                at = [r.argmax(axis=1) for r in found]
                pooled = np.concatenate([r.max(axis=1) for r in found], axis=1)
                slope = self.softmax(pooled)
                slope[np.arange(len(y)), y] -= 1
                slope /= len(y)
                back = (slope @ self.out.T) * (pooled > 0)
                grads = [np.zeros_like(f) for f in self.filters]
                k = self.filters[0].shape[2]
                for g, best, b in zip(grads, at, np.split(back, len(WIDTHS), axis=1)):
                    for j in range(len(g)):
                        np.add.at(g[j], (x[np.arange(len(x))[:, None], best + j], np.arange(k)), b)
                grads += [np.maximum(pooled, 0).T @ slope, slope.sum(axis=0)]
                step += 1
                for w, g, m, v in zip(weights, grads, first, second):
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    w -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)


def windows_of(text: str) -> np.ndarray:
    """All bytes of a text in windows, the last one padded with zeros."""
    raw = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    return np.pad(raw, (0, -len(raw) % WINDOW)).reshape(-1, WINDOW)


def fit(labelled: DataFrame, max_docs: int = 3000, windows_per_doc: int = 3, filters: int = 8,
        epochs: int = 12, rate: float = 0.01, seed: int = 0) -> ByteNetwork | None:
    """Train on (doc_id, text, lang) rows: at most ``max_docs`` of them, an equal share for each language.

    Of a language with few documents each gives more windows, so that it is learned as well as others.
    Windows start at seeded places and some are cut short, as short texts are. Returns None where no row
    has both text and language.
    """
    rows = training_sample(labelled.where("lang is not null and text <> ''").select("doc_id", "text", "lang"), "doc_id",
                           max_docs, by="lang")
    if not rows:
        return None
    languages = sorted({r["lang"] for r in rows})
    rng = np.random.default_rng(seed)
    windows, labels = [], []
    docs = Counter(r["lang"] for r in rows)
    for r in rows:
        whole = r["text"].encode("utf-8", "replace")
        for _ in range(min(MOST_WINDOWS, -(-windows_per_doc * len(rows) // (len(docs) * docs[r["lang"]])))):
            start = int(rng.integers(max(1, len(whole) - WINDOW + 1)))
            size = WINDOW if rng.random() < 0.6 else int(rng.integers(8, WINDOW))
            raw = whole[start:start + size]
            windows.append(np.frombuffer(raw.ljust(WINDOW, b"\0"), np.uint8))
            labels.append(languages.index(r["lang"]))
    model = ByteNetwork(languages, filters, seed)
    model.train(np.array(windows), np.array(labels), epochs, rate, seed)
    return model


def identify(docs: DataFrame, model: ByteNetwork | None, keep: list[str]) -> DataFrame:
    """Columns ``keep`` with lang_pred and score, the mean probability over the whole text.

    Texts that are null or have no letter get ``und`` and 0, as do all texts without a model.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(texts: list[str]) -> dict[str, np.ndarray]:
        model = shared.value
        names, scores = np.full(len(texts), "und", object), np.zeros(len(texts))
        pairs = model and model.pairs()
        for i, text in enumerate(texts):
            if model and any(map(str.isalpha, text)):
                mean = model.probabilities(windows_of(text), pairs).mean(axis=0, dtype=float)
                names[i], scores[i] = model.languages[mean.argmax()], min(mean.max(), 1.0)
        return {"lang_pred": names, "score": scores}

    return from_texts(docs, keep, predict, "lang_pred string, score double")


def language_report(spark: SparkSession, folder: str) -> DataFrame:
    """The language of all documents, by a model that never saw the held-out third."""
    docs = table(spark, folder, "documents").withColumn("held_out", held_out(F.col("doc_id")))
    return identify(docs, fit(docs.where("not held_out")), ["doc_id", "held_out"])
