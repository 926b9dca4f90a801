"""Filters and scans on small rows made up for the tests, checked against plain Python."""

import hashlib
import re
from collections import defaultdict
from itertools import product
from re import _parser as parser

import pytest

from marketfold.llm import licenses, lines, quality, simhash

DOCS = "doc_id long, text string, lang string, source string, n_chars long, _id string, kept string"


def frame(spark, texts, first=0):
    rows = [(i, t, "en", "a", 0, "x", "y") for i, t in enumerate(texts, first)]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def odd(spark):
    """Null, empty, blank, very long, repeated and clashing rows, and a null id."""
    long = "word " * 30_000 + "end"
    shared = "A line that several documents share."
    texts = [None, "", " \n\t\n", long, long, f"{shared}\nown line number one\nshort\nshort", f"  {shared.upper()} \nshort",
             f"x\n{shared}\n{shared}\nlast of them all", "all rights reserved cc by cc by", "Ünï\x00code ¿ ½"]
    docs = frame(spark, texts)
    return docs.union(docs.where("doc_id in (5, 6)")).union(
        spark.createDataFrame([(None, shared, None, None, None, None, None)], DOCS))


def test_lines_match_plain_python(spark, odd):
    out = lines.dedup_lines(odd, batches=3, fanout=2).collect()
    assert len(out) == odd.count()
    rows = [(r.doc_id, r.text or "") for r in odd.collect()]

    def key(line):
        return "".join(c.lower() if c.isascii() else c for c in line.strip(" \t\n\x0b\x0c\r"))
    holders = defaultdict(set)
    for i, text in rows:
        for line in text.split("\n"):
            holders[key(line)].add(float("inf") if i is None else i)
    want = sorted((str(i), "\n".join(x for x in t.split("\n") if len(key(x)) < 10 or min(holders[key(x)]) == (
        float("inf") if i is None else i))) for i, t in rows)
    assert sorted((str(r.doc_id), r.text or "") for r in out) == want


def test_lines_of_an_empty_table(spark, odd):
    assert lines.drop_repeated_lines(odd.limit(0)).collect() == []


def test_compaction_keeps_every_line_hash(spark):
    runs = lines.SortedRuns(spark, fanout=2)
    for i in range(5):
        batch = spark.createDataFrame([(n, n, i) for n in range(i * 3, i * 3 + 6)], "hash_a long, hash_b long, owner long")
        runs.add(runs.unseen(batch))
    found = {r.hash_a: r.owner for r in runs.owners().collect()}
    runs.forget()
    assert found == {n: max(0, (n - 3) // 3) for n in range(18)}


@pytest.mark.parametrize("bits", [0, 1, 3])
def test_golay_keys_find_every_near_fingerprint(spark, bits):
    import numpy as np
    import pandas as pd
    rng = np.random.default_rng(bits)
    prints = rng.integers(-2 ** 63, 2 ** 63 - 1, 300, np.int64)
    near = prints.copy()
    for i in range(len(near)):
        for b in rng.choice(64, bits, replace=False):
            near[i] ^= np.int64(np.uint64(1 << int(b)).view(np.int64))
    keyed = [pd.concat(simhash.keys(iter([pd.DataFrame({"print": p})]))) for p in (prints, near)]
    posted, looked = keyed[0][~keyed[0]["looks_up"]], keyed[1]
    pairs = posted.merge(looked, on="key")
    found = set(zip(pairs["print_x"], pairs["print_y"]))
    assert all((a, b) in found for a, b in zip(prints, near))


def test_simhash_groups_match_all_pairs(spark, odd):
    texts = ["the quick brown fox jumps over the lazy dog " * 20 + f"tail {i}" for i in range(12)] + ["", None, "one two"]
    docs = odd.union(frame(spark, texts, 100))
    got = {r.doc_id: r.component_id for r in simhash.near_duplicates(docs).collect() if r.doc_id is not None}
    prints = {r.doc_id: simhash.fingerprint(r.text or "", 3) for r in docs.collect() if r.doc_id is not None}
    want = {i: i for i in prints}
    for _ in prints:
        want = {i: min(want[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 3) for i in prints}
    assert got == want
    split = simhash.near_duplicates(docs, block=3)
    assert {r.doc_id: r.component_id for r in split.collect() if r.doc_id is not None} == want
    kept = {r.doc_id for r in simhash.keep_first_copies(docs).collect()}
    assert kept == set(want.values()) | {None}  # the row without id is like no other


def test_groups_without_ids_or_with_a_reused_id_each_keep_a_text(spark):
    def text(topic):
        return " ".join(f"{topic}{j}" for j in range(200))
    rows = [(None, text("a")), (None, text("b")), (None, text("c")), (1, text("d")), (2, text("d")),
            (1, text("e")), (3, text("e")), (None, text("e"))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = sorted(((r.doc_id or 0, r.text[0]) for r in simhash.keep_first_copies(docs).collect()))
    assert kept == [(0, "a"), (0, "b"), (0, "c"), (1, "d"), (1, "e")]


def test_quality_rules(spark, odd):
    prose = [" ".join(f"{'abcdefghij'[(i * 7 + j * j) % 10]}ord{(i * j) % 97}" for j in range(120)) for i in range(80)]
    noisy = " ".join(f"w%%%{j}$$$" for j in range(120))
    docs = frame(spark, [*prose, noisy, "same words here " * 40, "too short"], 100).union(odd)
    got = {r.doc_id: r for r in quality.judge(docs).collect()}
    assert sum(got[100 + i].kept for i in range(80)) >= 78
    assert not got[180].kept and not got[180].base_failed
    assert got[181].base_failed and got[182].base_failed and got[0].base_failed
    assert got[181].n_repeat_words == 120 and got[7].n_dup_lines == 1
    assert quality.keep_sound(docs).columns == docs.columns
    assert quality.keep_sound(docs.limit(0)).collect() == []


def test_licence_rules(spark, odd):
    texts = ["Licensed under the Apache License, Version 2.0.", "SPDX-License-Identifier: MIT", "no licence words",
             "This work is licensed under the GNU General Public License, version 3. All rights reserved."]
    got = {r.doc_id: r for r in licenses.detect(frame(spark, texts, 100).union(odd)).collect()}
    labels = {i: [x.label for x in r.found] for i, r in got.items()}
    assert labels[100] == ["apache-2.0"] and labels[101] == ["mit"] and labels[102] == []
    assert "gpl-3.0" in labels[103] and "gpl" not in labels[103]
    assert [(x.first, x.label) for x in got[103].base] == [(7, "gpl"), (12, "reserved")]
    assert [(x.first, x.label) for x in got[8].base] == [(0, "reserved"), (3, "cc-by"), (5, "cc-by")]
    assert got[0].n_words == 0 and got[9].n_words == 4


def spellings(parsed):
    """Texts that match a parsed expression: every alternative, with and without each optional part."""
    parts = []
    for kind, arg in parsed:
        if kind is parser.LITERAL:
            parts.append([chr(arg)])
        elif kind is parser.IN:
            parts.append([c for c in "0123456789abcdefghijklmnopqrstuvwxyz" if any(
                k is parser.LITERAL and ord(c) == v or k is parser.RANGE and v[0] <= ord(c) <= v[1]
                or k is parser.CATEGORY and c == ("7" if v is parser.CATEGORY_DIGIT else "x") for k, v in arg)])
        elif kind is parser.BRANCH:
            parts.append([s for branch in arg[1] for s in spellings(branch)])
        elif kind is parser.SUBPATTERN:
            parts.append(spellings(arg[-1]))
        else:
            least, most, repeated = arg
            parts.append([s * n for n in {least, min(least + 1, most)} for s in spellings(repeated)])
    return {"".join(p) for p in product(*parts)}


def test_every_spelling_of_a_licence_rule_is_tried():
    for _, root, keyword, _, expression in licenses.rules():
        texts = spellings(parser.parse(expression))
        assert texts and all(re.fullmatch(expression, t) for t in texts)
        assert [t for t in texts if root not in t or keyword not in t] == [], expression
    roots = {r[1] for r in licenses.rules()}
    assert all(any(r in phrase for r in roots) for phrase in licenses.BASE)


def test_named_licences_are_never_hidden(spark):
    texts = {"May not be reproduced except under the MIT License without written permission": {"mit", "written-permission"},
             "see https://creativecommons.org/licenses/by-nc/4.0/": {"cc-by-nc"}, "It is public domain.": {"public-domain"},
             "WTFPL": {"wtfpl"}, "Data under ODbL 1.0": {"odbl-1.0"}, "the Sleepycat License": {"sleepycat"}}
    got = licenses.detect(frame(spark, texts)).collect()
    assert {r.text: {x.label for x in r.found} for r in got} == texts
    assert len(licenses.rules()) >= 300


def test_spaced_licence_names(spark):
    texts = {"Creative Commons Attribution-Non-Commercial-ShareAlike 4.0": "cc-by-nc-sa-4.0",
             "Creative Commons Attribution-Non-Commercial 3.0": "cc-by-nc",
             '"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND': "warranty-disclaimer"}
    got = licenses.detect(frame(spark, texts)).collect()
    assert {r.text: [x.label for x in r.found] for r in got} == {t: [label] for t, label in texts.items()}


def test_digest_of_kept_text(spark, small):
    out = {r.doc_id: r for r in lines.line_report(spark, small).collect()}
    docs = spark.read.parquet(f"{small}/documents.parquet").collect()
    untouched = [d for d in docs if out[d.doc_id].n_dropped == 0]
    assert untouched and all(out[d.doc_id].kept_sha256 == hashlib.sha256((d.text or "").encode()).hexdigest()
                             for d in untouched)
