"""SimHash near-duplicates: fingerprints a few bits apart, found through Golay-code keys.

A 64-bit fingerprint is cut into segments of 23, 23 and 18 bits. If two fingerprints differ in at
most 3 bits, at least two of the three segments differ in at most one bit each. The perfect binary
Golay code turns that into equal keys. Every 23-bit word has one codeword within 3 bits, and words
exactly 3 bits away have five more at 4 bits. If one word differs from another in at most one bit,
its nearest codeword is therefore among the other's one or six codewords. A fingerprint posts its
nearest codewords and looks up all of them, for each pair of segments, and matches are verified.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketfold.llm.common import from_texts, matched, table, text_key
from marketfold.llm.components import components

#: Generator x^11+x^9+x^7+x^6+x^5+x+1 of the (23, 12) Golay code, as a bit mask.
GENERATOR, BITS = 0b101011100011, 23
SEGMENTS = ((0, 23), (23, 23), (46, 18))
#: The keys above find every pair up to this many differing bits.
REACH = 3
LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def fingerprint(text: str, shingle: int) -> int:
    """SimHash over XXH64 of word shingles, as an unsigned integer; 0 without words."""
    words = text.encode("utf-8", "surrogatepass").translate(LOWER).split()
    if not words:
        return 0
    n = max(len(words) - shingle + 1, 1)
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(b" ".join(words[i:i + shingle]), 42) for i in range(n)), np.uint64, n)
    ones = np.unpackbits(hashes.view(np.uint8).reshape(n, 8), axis=1, bitorder="little").sum(
        axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.uint64)[0])


def syndrome(words: np.ndarray) -> np.ndarray:
    left = words.copy()
    for bit in range(BITS - 1, 10, -1):
        left ^= ((left >> bit) & 1) * (GENERATOR << (bit - 11))
    return left


@cache
def error_table() -> np.ndarray:
    """For each syndrome the errors that lead to a codeword: one of up to 3 bits, then of 4 bits."""
    errors = np.full((2048, 6), -1, np.int64)
    used = np.zeros(2048, int)
    for weight in range(5):
        words = np.array([sum(1 << b for b in c) for c in combinations(range(BITS), weight)], np.int64)
        for s, e in zip(syndrome(words), words):
            errors[s, used[s]] = e
            used[s] += 1
    return errors


def codewords(segment: np.ndarray) -> np.ndarray:
    """Indices (top 12 bits) of each word's codewords, the nearest first; -1 where there are fewer."""
    errors = error_table()[syndrome(segment)]
    return np.where(errors < 0, -1, (segment[:, None] ^ errors) >> 11)


def keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows (key, looks_up, print): one posted key and all looked-up keys per pair of segments."""
    for b in batches:
        prints = b["print"].to_numpy()
        for start in range(0, len(prints), 5000):
            part = prints[start:start + 5000]
            found = [codewords((part >> low) & ((1 << width) - 1)) for low, width in SEGMENTS]
            for pair, (i, j) in enumerate(combinations(range(len(SEGMENTS)), 2)):
                left, right = found[i][:, :, None], found[j][:, None, :]
                key = np.where((left < 0) | (right < 0), -1, pair << 24 | left << 12 | right).reshape(len(part), -1)
                row, column = np.nonzero(key >= 0)
                yield pd.DataFrame({"key": key[row, column], "looks_up": column > 0, "print": part[row]})


def spanning(lab: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which links (a, b) join parts not joined yet; ``lab`` is brought up to date."""
    used = np.zeros(len(a), bool)
    while (open_ := np.nonzero(lab[a] != lab[b])[0]).size:
        high, low = np.maximum(lab[a[open_]], lab[b[open_]]), np.minimum(lab[a[open_]], lab[b[open_]])
        roots, first = np.unique(high, return_index=True)
        used[open_[first]] = True
        parent = np.arange(len(lab))
        parent[roots] = low[first]
        while (up := parent[parent] != parent).any():
            parent[up] = parent[parent][up]
        lab[:] = parent[lab]
    return used


def verified(max_bits: int):
    """Links within rows sorted by key, as a spanning set for each key rather than all pairs."""
    def within(rows: pd.DataFrame) -> pd.DataFrame:
        key, looks, prints = (rows[c].to_numpy() for c in ("key", "looks_up", "print"))
        lab, out, step = np.arange(len(key)), [], 1
        left = np.nonzero(~looks)[0]
        while (left := left[left + step < len(key)]).size:
            left = left[key[left] == key[left + step]]
            near = left[np.bitwise_count(prints[left] ^ prints[left + step]) <= max_bits]
            out.append((near, near + step)) if (near := near[spanning(lab, near, near + step)]).size else None
            step += 1
        a, b = (np.concatenate([x[i] for x in out]) if out else np.zeros(0, int) for i in (0, 1))
        return pd.DataFrame({"a": prints[a], "b": prints[b]})

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        for b in batches:
            if not len(b):
                continue
            last = b["key"].iloc[-1]
            cut = int(b["key"].searchsorted(last))
            if cut or (held and held[-1]["key"].iloc[-1] != last):
                yield within(pd.concat([*held, b.iloc[:cut]], ignore_index=True))
                held = []
            held.append(b.iloc[cut:])
        if held:
            yield within(pd.concat(held, ignore_index=True))
    return scan


def blocks_compared(keyed: DataFrame, most: int) -> DataFrame:
    """``keyed`` with the rows of very frequent keys dealt out to pairs of blocks of about ``most`` rows.

    Each pair of blocks has a key of its own, so the comparisons under one key become many tasks. A posted
    fingerprint meets every block as posted one, and its own block meets those of all others.
    """
    large = keyed.groupBy("key").count().where(F.col("count") > most).select(
        "key", F.ceil(F.col("count") / most).cast("int").alias("blocks")).checkpoint()
    if large.isEmpty():
        return keyed
    blocks = F.coalesce("blocks", F.lit(1))
    rows = keyed.join(large, "key", "left").withColumn("others", F.sequence(F.lit(0), blocks - 1)).withColumn(
        "own", F.pmod(F.xxhash64("print"), blocks).cast("int"))

    def pair(first, second, looks_up):
        return F.struct(first.alias("i"), second.alias("j"), F.lit(looks_up).alias("looks_up"))
    met = F.transform("others", lambda o: pair(o, F.col("own"), True))
    posted = F.concat(F.transform("others", lambda o: pair(F.col("own"), o, False)), F.filter(met, lambda p: p["i"] != p["j"]))
    dealt = rows.select("key", "print", F.explode(F.when(F.col("looks_up"), met).otherwise(posted)).alias("p"))
    return dealt.select((F.shiftleft("key", 36) + F.shiftleft(F.col("p.i").cast("long"), 18) + F.col("p.j")).alias("key"),
                        "p.looks_up", "print")


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 3, block: int = 20_000) -> DataFrame:
    """Columns doc_id, text_key, print, root and component_id (smallest doc_id linked over any steps).

    ``root`` is a fingerprint that names the group; a component_id may be null or shared by groups.

    Texts are put in lower case (A-Z), cut into words at ASCII white space and hashed as ``shingle``-word
    shingles with repeats; a text of fewer words is one shingle, and a text without words has
    fingerprint 0, which links like any other. Null ids take part but never name a component
    unless all its ids are null. Equal fingerprints are one node of the graph, so copies cost
    nothing, and ``max_bits`` may be at most 3. Keys with more than ``block`` fingerprints are split.
    """
    if not 0 <= max_bits <= REACH:
        raise ValueError(f"max_bits must be from 0 to {REACH}")

    def printed(texts: list[str]) -> dict[str, np.ndarray]:
        return {"print": np.array([fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64)}

    keyed = docs.select("doc_id", text_key(F.col("text")).alias("text_key"), "text")
    prints = from_texts(keyed, ["doc_id", "text_key"], printed, "print long").checkpoint()
    nodes = prints.groupBy("print").agg(F.min("doc_id").alias("low")).checkpoint()
    keyed = nodes.select("print").mapInPandas(keys, "key long, looks_up boolean, print long")
    links = blocks_compared(keyed, block).repartition("key").sortWithinPartitions("key", "looks_up", "print").mapInPandas(
        verified(max_bits), "a long, b long")
    roots = components(links).withColumnRenamed("node", "print")
    named = nodes.join(roots, "print", "left").withColumn("root", F.coalesce("root", "print"))
    lows = named.groupBy("root").agg(F.min("low").alias("component_id"))
    classes = named.join(lows, "root").select("print", "root", "component_id").checkpoint()
    return prints.join(classes, "print")


def keep_first_copies(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest id.

    Of a group's rows with that id, or of all its rows if none has an id, one text is kept, chosen
    by text hash. Rows equal in id and text are one document and stay together.
    """
    found = near_duplicates(docs, shingle, max_bits)
    first = found.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).groupBy(
        "root", "component_id").agg(F.min("text_key").alias("text_key"))
    return matched(docs, first.select(F.col("component_id").alias("doc_id"), "text_key"))


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprints (3-word shingles) of all documents, grouped at up to 3 differing bits."""
    found = near_duplicates(table(spark, folder, "documents"), shingle=3, max_bits=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
