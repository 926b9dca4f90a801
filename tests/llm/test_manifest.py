"""The manifest against a tree built level by level in plain Python. All rows are made up here."""

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from marketfold.llm import manifest

ROWS = "doc_id long, grp string, leaf string, claimed string"


def digest(*nodes):
    return sha256("".join(nodes).encode()).hexdigest()


def tree(nodes, fanout):
    """The root, and for each node its steps upward: (place in its run, run)."""
    steps, below = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + fanout, len(nodes))) for i in range(0, len(nodes), fanout)]
        for run in runs:
            for k in run:
                for leaf in below[k]:
                    steps[leaf].append((k - run[0], [nodes[j] for j in run]))
        below = [[leaf for k in run for leaf in below[k]] for run in runs]
        nodes = [digest(*[nodes[k] for k in run]) for run in runs]
    return nodes[0], steps


def plain(rows, fanout):
    groups = sorted({r[1] for r in rows}, key=lambda g: (g is not None, (g or "").encode()))
    found, roots = [], []
    for g in groups:
        own = sorted((r for r in rows if r[1] == g), key=lambda r: (r[0] is not None, r[0] or 0, *r[2:]))
        root, steps = tree([r[2] for r in own], fanout)
        roots.append(root)
        found += [(r, root, s, len(roots) - 1) for r, s in zip(own, steps)]
    top, above = tree(roots, fanout)
    out = []
    for (doc_id, _, leaf, node), sub, steps, g in found:
        steps = steps + above[g]
        for place, run in steps:
            node = digest(*run[:place], node, *run[place + 1:])
        siblings = [x for place, run in steps for i, x in enumerate(run) if i != place]
        out.append((doc_id, leaf, sub, top, digest(*siblings), node, node == top))
    return sorted(out, key=str)


@pytest.mark.parametrize("fanout, height, n, groups", [(2, 1, 23, ["en", None, "", "fr"]), (3, 1, 40, ["en", "x"]), (2, 12, 9, ["en"])])
def test_proofs_match_a_plain_tree(spark, fanout, height, n, groups):
    rng = random.Random(n)
    rows = [(rng.choice([None, i, i, i]), rng.choice(groups + groups[:1] * 3), digest(str(i)), digest(str(i if i % 7 else -1)))
            for i in range(n)]
    rows += rows[:2]
    got = manifest.prove(spark.createDataFrame(rows, ROWS), fanout, height).collect()
    assert sorted(map(tuple, got), key=str) == plain(rows, fanout)


def test_rows_digest_and_changed_copies(spark):
    rows = [(1, "é|", "en", "web", 2, 3), (2, None, None, None, None, None), (3, "", "en", "web", 0, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, root long")
    got = {r.doc_id: r for r in manifest.proof_report(docs, {"n_chars": "root"}).collect()}
    assert got[1].leaf == digest("1:1", "3:web", "2:en", "1:2", "3:é|")
    assert got[2].leaf == digest("1:2", "-", "-", "-", "-")
    assert [got[i].verified for i in (1, 2, 3)] == [False, True, True]
    assert manifest.proof_report(docs.where(F.lit(False)), {}).collect() == []
