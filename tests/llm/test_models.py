"""Trained models, packing, mixing and search, on held-out rows or against brute force."""

import os
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marketfold.llm import html, language, neighbours, packing, toxicity
from marketfold.llm.common import held_out


def test_language_on_held_out_documents(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    out = language.language_report(spark, folder).join(truth, "doc_id").where("held_out and lang_pred <> 'und'")
    assert out.where("lang = lang_pred").count() >= 0.95 * out.count()


def test_language_without_letters_or_training_rows(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "12 + 34"), (4, "words")], "doc_id long, text string")
    model = language.fit(docs.withColumn("lang", F.lit(None).cast("string")))
    assert {r.lang_pred for r in language.identify(docs, model, ["doc_id"]).collect()} == {"und"}


def test_toxicity_on_held_out_documents(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    out = toxicity.toxicity_report(spark, folder).join(labels, "doc_id").where("held_out").collect()
    assert np.mean([r.predicted == r.toxic for r in out]) > 0.97
    assert np.mean([r.predicted for r in out if r.toxic]) > 0.8


def test_swapped_identity_terms_hardly_change_a_score(spark):
    """Made-up insults that mostly mention one group: the group's name must not carry the score."""
    rows = [(i, f"the {'muslims' if i % 10 else 'hindus'} are awful{i % 3} today.", 1) for i in range(60)]
    rows += [(100 + i, f"the {'hindus' if i % 10 else 'muslims'} are here{i % 3} today.", 0) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")

    def gap(penalty):
        w = toxicity.fit(docs, penalty=penalty)
        score = [w[""] + sum(w.get(f, 0) for f in toxicity.features(f"the {g} are good")) for g in ("muslims", "hindus")]
        return abs(score[0] - score[1])
    assert gap(20.0) < 0.2 * gap(0.0)


def test_main_text():
    potentials = html.Potentials()
    page = ("<body><nav><a href=x>Home</a></nav><article class=post><h1>T &amp; t</h1><p>One<script>x='</p>'</script>"
            "\n two<p><b>three<br><ul><li>four</ul></article><div id=comments><p>first!</p></div><footer>(c)</footer>")
    potentials.learn(html.Tree(page))
    assert html.main_text(page, potentials) == "T & t\nOne two\nthree\nfour"
    assert html.main_text("", potentials) == ""


@pytest.mark.parametrize("start, end", [
    ("<head><title>x</title><body>", ""), ("<head><title>x</title>", ""), ("<body><form>", "</form>"),
    ("<body><div class='page no-sidebar'>", "</div>"), ("<body><form><div class=has-header>", "</div></form>")])
def test_main_text_with_an_open_head_or_a_wrapped_article(start, end):
    page = (f"<html>{start}<nav>Home</nav><article><h1>Title</h1><p>One two</p></article>"
            f"<div class=related><article><p>Another page</p></article></div>{end}<footer>(c)</footer>")
    assert html.main_text(page, html.Potentials()) == "Title\nOne two"


def test_packing_round_trip(spark, small):
    file = packing.tokenizer_file()
    tokenizer = Tokenizer.from_file(file)
    docs = spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text").union(
        spark.createDataFrame([(None, None), (-1, ""), (-2, "long " * 9000)], "doc_id long, text string"))
    out = packing.packed(docs, file).collect()
    lengths, places = defaultdict(int), defaultdict(list)
    for r in out:
        lengths[r.doc_id] += r.length
        places[r.sequence_id].append((r.offset, r.length))
    for d in docs.collect():
        assert lengths[d.doc_id] == len(tokenizer.encode(d.text or "", add_special_tokens=False).ids) + 1
    for place in places.values():
        ends = [0, *np.cumsum([n for _, n in sorted(place)])]
        assert [o for o, _ in sorted(place)] == ends[:-1] and ends[-1] <= 2048
    assert len(places) <= 1.02 * sum(lengths.values()) / 2048 + 1


def test_packing_respects_every_capacity():
    counts = {5: 40, 30: 17, 64: 9, 100: 3}
    rows = packing.plan(counts, capacity=100, most_docs=4, most_cost=10_000)
    used, placed = defaultdict(lambda: np.zeros(3)), defaultdict(int)
    for r in rows.itertuples():
        placed[r.length] += r.copies * r.bins
        for b in range(r.bins):
            used[r.sequence + b] += np.array([r.length, 1, r.length ** 2]) * r.copies
    assert placed == counts
    assert all((u <= [100, 4, 10_000]).all() for u in used.values())


def test_neighbours_against_brute_force(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").collect()
    ids, x = np.array([r.vec_id for r in rows]), np.array([r.embedding for r in rows], float)
    x /= np.linalg.norm(x, axis=1)[:, None]
    found = defaultdict(set)
    for r in neighbours.neighbour_report(spark, folder).collect():
        found[r.query_id].add(r.vec_id)
    hits = []
    for i in np.nonzero(ids % 50 == 0)[0]:
        cosines = x @ x[i]
        cosines[i] = -2
        hits.append(len(found[ids[i]] & set(ids[np.argsort(-cosines)[:5]].tolist())) / 5)
    assert np.mean(hits) >= 0.9


def test_unusable_and_equal_vectors(spark):
    rows = [(i, [1.0, 2.0]) for i in range(0, 9)] + [
        (50, [2.0, 1.0]), (51, None), (52, [0.0, 0.0]), (53, [1.0, None]), (54, [float("nan"), 1.0]), (55, [1.0])]
    out = neighbours.nearest(spark.createDataFrame(rows, "vec_id long, vector array<double>"), F.col("vec_id") % 50 == 0)
    got = defaultdict(list)
    for r in sorted(out.collect()):
        got[r.query_id].append(r.vec_id)
    assert got == {0: [1, 2, 3, 4, 5], 50: [0, 1, 2, 3, 4]}


def test_held_out_rule(spark):
    from zlib import crc32
    rows = spark.range(50).select("id", held_out(F.col("id")).alias("h")).collect()
    assert all(r.h == (crc32(str(r.id).encode()) % 3 == 1) for r in rows)
