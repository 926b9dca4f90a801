"""Periodic runs: stretches of words that repeat at once, found with an enhanced suffix array.

Junk text often repeats a phrase many times in a row. Within such a run the last two repeats form a
square that no next word continues. Both halves then begin suffixes that share exactly one period of
words, so they lie in one interval of the longest-common-prefix array, but in different children of
it. For each interval it is enough to take the suffixes outside its largest child and to look one
depth ahead and one behind in the inverse suffix array. Each square found is rotated to the left as
far as it goes, which gives the whole run. The intervals come from a stack; no tree is built.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketfold.llm.common import from_texts

#: Words that are hashed and sorted at once while looking for texts with repeats.
CHUNK = 500_000


def suffixes(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffix array and its inverse, by doubling the number of words that are in order."""
    rank, n, size = words.astype(np.int64), len(words), 1
    while True:
        key = rank * (n + 1)
        key[:n - size] += rank[size:] + 1
        order = np.argsort(key, kind="stable")
        key = key[order]
        rank[order] = np.concatenate([[0], np.cumsum(key[1:] != key[:-1])])
        if rank[order[-1]] == n - 1:
            return order, rank
        size *= 2


def shared_prefixes(words: list[int], order: list[int], rank: list[int]) -> list[int]:
    """Words that each suffix shares with the one before it in order; 0 for the first."""
    n, out, same = len(words), [0] * len(words), 0
    for i, r in enumerate(rank):
        if not r:
            same = 0
            continue
        j = order[r - 1]
        stop = n - max(i, j)
        while same < stop and words[i + same] == words[j + same]:
            same += 1
        out[r] = same
        same -= same > 0
    return out


def intervals(shared: list[int], deepest: int) -> Iterator[tuple[int, int, int, int, int]]:
    """Intervals (depth, first, last, first and last of the largest child) of depth 1 to ``deepest``."""
    open_ = [[0, 0, 0, 0]]
    for i, depth in enumerate([*shared[1:], 0]):
        first = i
        while depth < open_[-1][0]:
            d, left, a, b = open_.pop()
            if i - first > b - a:
                a, b = first, i
            if d <= deepest:
                yield d, left, i, a, b
            first = left
        if depth > open_[-1][0]:
            open_.append([depth, first, first, i])
        elif i - first > open_[-1][3] - open_[-1][2]:
            open_[-1][2:] = first, i


def squares(words: np.ndarray, min_words: int, min_repeats: int) -> list[tuple[int, int]]:
    """(period, end) of the squares that end a run, where a run of the least length is possible."""
    n = len(words)
    order, rank = suffixes(words)
    shared = shared_prefixes(words.tolist(), order.tolist(), rank.tolist())
    found: set[tuple[int, int]] = set()
    source = intervals(shared, n // min_repeats)
    while block := list(islice(source, CHUNK)):
        depth, first, last, a, b = np.array(block).T
        # Suffixes outside the largest child: those before it and those behind it.
        starts, sizes = np.concatenate([first, b + 1]), np.concatenate([a - first, last - b])
        of = np.repeat(np.tile(np.arange(len(depth)), 2), sizes)
        at = order[np.arange(len(of)) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)]
        d = depth[of]
        for other, left in ((at + d, at), (at - d, at - d)):
            inside = (other >= 0) & (other < n)
            inside[inside] = ((rank[other[inside]] >= first[of[inside]]) & (rank[other[inside]] <= last[of[inside]]))
            period, end = d[inside], left[inside] + 2 * d[inside]
            begin = end - np.maximum(min_words, min_repeats * period)
            closed = (end == n) | (words[end - period] != words[np.minimum(end, n - 1)])
            long = closed & (begin >= 0)
            long[long] = words[begin[long]] == words[begin[long] + period[long]]
            found.update(zip(period[long].tolist(), end[long].tolist()))
    return sorted(found)


def rotated(words: np.ndarray, start: int, period: int) -> int:
    """Where the run begins that holds the square at ``start``."""
    step = 32
    while start > 0:
        low = max(0, start - step)
        differ = np.flatnonzero(words[low:start] != words[low + period:start + period])
        if differ.size:
            return low + int(differ[-1]) + 1
        start, step = low, step * 2
    return 0


def runs(words: np.ndarray, min_words: int, min_repeats: int) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run in ``words``, given as one number for each distinct word."""
    out, ending = [], defaultdict(list)
    for period, end in squares(words, min_words, min_repeats):
        start = end - 2 * period
        # A square of a word that itself repeats belongs to the run of the shorter period.
        if any(period % p == 0 and s <= start for s, p in ending[end]):
            continue
        start = rotated(words, start, period)
        if end - start >= max(min_words, min_repeats * period):
            ending[end].append((start, period))
            out.append((start, end - start, period))
    return sorted(out, key=lambda r: (r[0], r[2]))


def repeating(texts: list[np.ndarray], span: int) -> set[int]:
    """Positions of the texts that hold some ``span`` words twice (by hash, so at times one more)."""
    text = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    mixed = np.concatenate(texts).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + text.astype(np.uint64)
    done = 1
    while done < span:
        step = min(done, span - done)
        mixed ^= mixed >> np.uint64(29)
        mixed = mixed[:-step] * np.uint64(0xBF58476D1CE4E5B9) + mixed[step:] if len(mixed) > step else mixed[:0]
        done += step
    inside = text[:len(mixed)] == text[span - 1:]
    mixed, text = mixed[inside], text[:len(inside)][inside]
    order = np.argsort(mixed)
    twice = (mixed[order[1:]] == mixed[order[:-1]]) & (text[order[1:]] == text[order[:-1]])
    return set(text[order[1:]][twice].tolist())


def chunks(texts: Iterable[str]) -> Iterator[list[tuple[list[bytes], np.ndarray]]]:
    """Words of each text with their numbers, some texts at a time."""
    part, size, numbers = [], 0, {}
    for text in texts:
        words = text.encode("utf-8", "surrogatepass").split()
        part.append((words, np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))))
        size += len(words)
        if size >= CHUNK:
            yield part
            part, size, numbers = [], 0, {}
    if part:
        yield part


def collapsed(texts: list[str], min_words: int, min_repeats: int) -> dict[str, np.ndarray]:
    names = ("starts", "lengths", "periods")
    out = {c: np.empty(len(texts), object) for c in (*names, "collapsed")}
    # Within a run of period p the words from its start and from p later agree this long.
    span = -(-min_words * (min_repeats - 1) // min_repeats)
    row = 0
    for part in chunks(texts):
        repeated = repeating([ids for _, ids in part], span)
        for i, (words, ids) in enumerate(part):
            found = runs(np.unique(ids, return_inverse=True)[1], min_words, min_repeats) if i in repeated else []
            for c, values in zip(names, np.array(found, np.int64).reshape(-1, 3).T):
                out[c][row] = values
            if found:
                kept = np.ones(len(words), bool)
                for start, length, period in found:
                    kept[start + period:start + length] = False
                words = [words[k] for k in np.flatnonzero(kept)]
            out["collapsed"][row] = b" ".join(words).decode("utf-8", "surrogatepass")
            row += 1
    return out


def collapse_runs(docs: DataFrame, keep: list[str], min_words: int = 24, min_repeats: int = 3) -> DataFrame:
    """Columns ``keep`` with the runs of each text, and the text with each run cut to one period.

    Words are parted by ASCII white space. A run is a stretch of words with a smallest period, at
    least ``min_words`` long and ``min_repeats`` periods long, that no neighbouring word continues.
    ``runs`` holds (start, length, period) by start, counted in words from 0. ``collapsed`` holds the
    words that no run repeats, joined by blanks. A null or empty text has no runs and an empty
    ``collapsed``. Rows are judged one by one, so repeated rows agree; columns of ``docs`` outside
    ``keep`` are ignored, whatever their names.
    """
    if min_repeats < 2:
        raise ValueError("min_repeats must be at least 2")
    found = from_texts(docs, keep, lambda texts: collapsed(texts, min_words, min_repeats),
                       "starts array<long>, lengths array<long>, periods array<long>, collapsed string")
    parts = F.arrays_zip(*[F.col(c).alias(n) for c, n in (("starts", "start"), ("lengths", "length"), ("periods", "period"))])
    return found.select(*keep, parts.cast("array<struct<start:long,length:long,period:long>>").alias("runs"), "collapsed")


def run_report(docs: DataFrame) -> DataFrame:
    """Runs of every document: their number, the one with most repeats, and digests of runs and text."""
    found = collapse_runs(docs, ["doc_id"])

    def order(a, b):
        # Lengths over periods are compared as whole numbers, so equal ratios tie exactly.
        more = b["length"] * a["period"] - a["length"] * b["period"]
        more = F.when(more != 0, more).when(a["start"] != b["start"], a["start"] - b["start"])
        return F.signum(more.otherwise(a["period"] - b["period"])).cast("int")

    best = F.get(F.array_sort("runs", order), F.lit(0))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
