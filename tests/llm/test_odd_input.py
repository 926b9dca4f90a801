"""Clashing column names, broken pages and samples of rows without ids. All rows are made up here."""

import random
import time

import pytest
from pyspark.sql import functions as F

from marketfold.llm import html, language
from marketfold.llm.common import training_sample

EXTRA = ["_dropped", "_lines", "_ends", "n_lines", "N_Dropped", "_copies", "_copy", "_words", "_roots", "_id", "_key",
         "text_key", "copies", "kept", "batch", "root", "print", "grp"]


def test_any_page_is_read():
    rng, potentials = random.Random(0), html.Potentials()
    bits = ["<![foo[x]]>", "<![CDATA[", "]]>", "<!", "<!-", "<!--", "-->", "<?", "</", "<p", ">", "<li>", "<ul>", "</ul>", "<td>",
            "&#x", "&amp", "text ", "<a href='", "'", "</p>", "<script>", "</script>", "<title>", "<!doctype [", "<table>", "\x00", "<b/>"]
    for _ in range(3000):
        html.main_text("".join(rng.choice(bits) for _ in range(rng.randint(1, 25))), potentials)
    page = "<body><article><p>One</p><![foo[x]]><p>two</p><![if IE]><p>three</p><![endif]></article>"
    assert html.main_text(page, potentials) == "One\ntwo\nthree"


@pytest.mark.parametrize("tag", ["li", "div", "span", "td", "dd", "p"])
def test_open_tags_take_time_in_proportion(tag):
    start = time.process_time()
    text = html.main_text("<article><ul>" + f"<{tag}>word " * 50_000, html.Potentials())
    assert text.count("word") == 50_000
    assert time.process_time() - start < 10


def test_samples_keep_their_bound_without_ids(spark):
    rows = spark.range(20_000).select(
        F.when(F.col("id") % 2 == 0, F.col("id") % 5).alias("doc_id"), F.concat(F.lit("text "), F.col("id") % 15_000).alias("text"),
        F.when(F.col("id") == 7, "rare").when(F.col("id") % 3 == 0, "de").otherwise("en").alias("lang"))
    assert len(training_sample(rows, "doc_id", 300)) == 300
    by = [r.lang for r in training_sample(rows, "doc_id", 300, by="lang")]
    assert {x: by.count(x) for x in set(by)} == {"en": 100, "de": 100, "rare": 1}
    assert len(training_sample(rows.limit(5), "doc_id", 300)) == 5


def test_a_rare_language_is_learned(spark):
    def text(i, letters):
        return "".join(random.Random(i).choices(letters, k=300))
    rows = [(i, text(i, "abcde "), "one") for i in range(1500)] + [(i, text(i, "fghij "), "two") for i in range(1500, 3000)]
    rows.append((3000, text(3000, "xyzvw "), "rare"))
    model = language.fit(spark.createDataFrame(rows, "doc_id long, text string, lang string"), max_docs=600)
    docs = spark.createDataFrame([(1, text(-1, "xyzvw ")), (2, text(-2, "fghij ")), (3, "½ ² ①")], "doc_id long, text string")
    assert [r.lang_pred for r in sorted(language.identify(docs, model, ["doc_id"]).collect())] == ["rare", "two", "und"]
