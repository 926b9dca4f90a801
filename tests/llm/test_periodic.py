"""Periodic runs against a search that tries every period at every place. All texts are made up here."""

import hashlib
import random

import numpy as np
import pytest

from marketfold.llm import periodic


def every_run(words, min_words, min_repeats):
    out, n = [], len(words)
    for q in range(1, n // min_repeats + 1):
        i = 0
        while i + q < n:
            j = i
            while j + q < n and words[j] == words[j + q]:
                j += 1
            s, e = i, j + q
            if j > i and e - s >= max(min_words, min_repeats * q) and not any(
                    all(words[k] == words[k + p] for k in range(s, e - p)) for p in range(1, q)):
                out.append((s, e - s, q))
            i = j + 1
    return sorted(out, key=lambda r: (r[0], r[2]))


def made_up(rng):
    words = [rng.randrange(rng.choice([1, 2, 3, 5])) for _ in range(rng.randint(1, 60))]
    a, p = rng.randrange(len(words)), rng.randint(1, 8)
    return words[:a] + [words[a + (i - a) % p] if a + (i - a) % p < i else words[i] for i in range(a, len(words))]


@pytest.mark.parametrize("least", [(1, 2), (4, 2), (6, 3), (24, 3), (10, 4)])
def test_runs_match_every_period_tried(least):
    rng = random.Random(str(least))
    for _ in range(400):
        words = made_up(rng)
        text = " ".join(map(str, words))
        got = periodic.collapsed(["", text, "a b", text], *least)
        for i in (1, 3):
            assert list(zip(got["starts"][i], got["lengths"][i], got["periods"][i])) == every_run(words, *least)


def test_long_repeats_stay_quick():
    assert periodic.runs(np.zeros(100_000, int), 24, 3) == [(0, 100_000, 1)]
    assert periodic.runs(np.arange(100_000) % 30_000, 24, 3) == [(0, 100_000, 30_000)]


def test_report_of_odd_rows(spark):
    chant = "no more " * 20
    rows = [(1, None, 7), (2, "", 7), (3, " \n\t", 7), (4, "x " + chant + "end", 7), (4, "x " + chant + "end", 7),
            (None, "word " * 50_000, 7), (5, "plain text", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int")
    got = sorted(map(tuple, periodic.run_report(docs).collect()), key=str)

    def sha(text):
        return hashlib.sha256(text.encode()).hexdigest()
    none = (0, None, None, None, None, sha(""))
    chanted = (4, 1, 1, 40, 2, 20_000, sha("1,40,2\n"), sha("x no more end"))
    assert got == sorted([(1, *none, sha("")), (2, *none, sha("")), (3, *none, sha("")), chanted, chanted,
                          (None, 1, 0, 50_000, 1, 50_000_000, sha("0,50000,1\n"), sha("word")),
                          (5, *none, sha("plain text"))], key=str)
    assert periodic.run_report(docs.limit(0)).collect() == []
