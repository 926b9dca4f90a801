"""Licence detection: ordered signature rules, resolved where their matches overlap.

The rules stand in ``license_rules.txt``, the strongest first. A rule's expression is tried only on
texts that hold its root and its keyword, which plain substring search finds. A detection whose
words lie inside another detection is suppressed; of two with the same words the earlier rule stays.
Notices that name no licence, such as "all rights reserved", suppress only each other.
Three base phrases are counted besides and always keep their label. Everything is built-in column
functions on one row, so nothing is shuffled.
"""

from __future__ import annotations

import json
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketfold.llm.common import ascii_lower, free_name, table

#: Phrases that are counted at all their places, with their labels.
BASE = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
#: Labels of notices that name no licence.
GENERAL = ("written-permission", "with-permission", "warranty-disclaimer", "licensed", "commercial", "proprietary", "eula",
           "royalty-free", "copyright-reserved", "copyright", "creative-commons", "spdx-other", "some-rights", "no-rights")
#: Everything but digits, a-z and characters above ASCII ends a word.
GAPS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Marks around a match; they end words and so never occur in the text that is searched.
OPEN, CLOSE = "\x01", "\x02"


def rules() -> list[tuple[int, str, str, str, str]]:
    """(rank, root, keyword, label, expression), by priority."""
    lines = Path(__file__).with_name("license_rules.txt").read_text(encoding="utf-8").splitlines()
    parts = [x.split(" | ", 3) for x in lines if x and not x.startswith("#")]
    return [(i, *map(str.strip, x)) for i, x in enumerate(parts)]


def places(text: Column, pattern: Column) -> Column:
    """Word spans (first, last) of every match of ``pattern`` at word ends."""
    whole = F.concat(F.lit("(?<= )(?:"), pattern, F.lit(")(?= )"))
    marked = F.regexp_replace(text, whole, F.lit(f"{OPEN}$0{CLOSE}"))
    words = F.transform(F.split(F.trim(marked), " "), lambda w, i: F.struct(w.alias("w"), i.alias("i")))
    edges = F.filter(words, lambda x: x["w"].contains(OPEN) | x["w"].contains(CLOSE))
    firsts = F.transform(F.filter(edges, lambda x: x["w"].startswith(OPEN)), lambda x: x["i"])
    lasts = F.transform(F.filter(edges, lambda x: x["w"].endswith(CLOSE)), lambda x: x["i"])
    return F.zip_with(firsts, lasts, lambda a, b: F.struct(a.alias("first"), b.alias("last")))


def literal(rows: list[tuple]) -> Column:
    """Rules (rank, root, keyword, label, pattern) as one constant array column."""
    names = ("rank", "root", "keyword", "label", "pattern")
    schema = "array<struct<rank:int,root:string,keyword:string,label:string,pattern:string>>"
    return F.from_json(F.lit(json.dumps([dict(zip(names, r)) for r in rows])), schema)


def spans(text: Column, chosen: Column) -> Column:
    """Detections (first, negative last, rank, label) of the chosen rules, in that order."""
    found = F.transform(chosen, lambda r: F.transform(places(text, r["pattern"]), lambda p: F.struct(
        p["first"].alias("first"), (-p["last"]).alias("minus_last"), r["rank"].alias("rank"),
        r["label"].alias("label"))))
    return F.array_sort(F.flatten(found))


def resolved(found: Column) -> Column:
    """Detections that no other one suppresses, in order; a general notice never suppresses a named licence."""
    general = F.array(*map(F.lit, GENERAL))
    named = outermost(F.filter(found, lambda x: ~F.array_contains(general, x["label"])))
    notices = F.filter(outermost(found), lambda x: F.array_contains(general, x["label"]))
    return F.array_sort(F.concat(named, notices))


def outermost(found: Column) -> Column:
    """Detections that lie in no other: in this order, those that reach beyond all before them."""
    start = F.struct(F.lit(-1).alias("reach"), F.slice(found, 1, 0).alias("kept"))
    return F.aggregate(found, start, lambda acc, x: F.when(-x["minus_last"] > acc["reach"], F.struct(
        (-x["minus_last"]).alias("reach"), F.concat(acc["kept"], F.array(x)).alias("kept"))).otherwise(acc),
        lambda acc: acc["kept"])


def detect(docs: DataFrame) -> DataFrame:
    """``docs`` with n_words, base (places of the base phrases) and found (detections that stay).

    Both are arrays of (first, minus_last, rank, label), with words counted from 0. Texts are whole;
    a null text has no words. Rows are judged one by one, so repeated rows agree. Columns of
    ``docs`` named like the added ones are replaced.
    """
    every = rules()
    whole, held = free_name(docs, "_words"), free_name(docs, "_roots")
    roots = F.array(*[F.lit(r) for r in dict.fromkeys(r[1] for r in every)])
    signatures = literal(every)
    base = literal([(i, k, k, v, k) for i, (k, v) in enumerate(BASE.items())])
    words = F.trim(F.regexp_replace(ascii_lower(F.coalesce("text", F.lit(""))), GAPS, " "))
    text = F.col(whole)
    none = F.array().cast("array<struct<first:int,minus_last:int,rank:int,label:string>>")
    present = F.filter(roots, lambda k: text.contains(k))
    chosen = F.filter(signatures, lambda r: F.array_contains(F.col(held), r["root"]) & text.contains(r["keyword"]))
    blanks = F.length(whole) - F.length(F.replace(whole, F.lit(" "), F.lit("")))
    # Generators keep the optimiser from copying these columns into every rule's test.
    prepared = docs.withColumn(whole, F.explode(F.array(F.concat(F.lit(" "), words, F.lit(" "))))).withColumn(
        held, F.explode(F.array(present)))
    gated = F.size(held) > 0
    return prepared.withColumn("n_words", F.when(F.length(whole) > 2, blanks - 1).otherwise(0).cast("long")).withColumn(
        "base", F.when(gated, spans(text, F.filter(base, lambda r: text.contains(r["keyword"])))).otherwise(none)
    ).withColumn("found", F.explode(F.array(F.when(gated, spans(text, chosen)).otherwise(none)))).withColumn(
        "found", F.explode(F.array(resolved(F.col("found"))))).drop(whole, held)


def label_text(*found: str) -> Column:
    labels = [F.transform(c, lambda x: x["label"]) for c in found]
    return F.array_join(F.array_sort(F.array_distinct(F.concat(*labels))), ",")


def license_report(spark: SparkSession, folder: str) -> DataFrame:
    """Licence labels of all documents. The score rises from 0 to 1 with the words detected."""
    found = detect(table(spark, folder, "documents").select("doc_id", "text"))
    firsts = F.transform("base", lambda x: x["first"].cast("long"))
    covered = F.aggregate("found", F.lit(0), lambda n, x: n - x["minus_last"] - x["first"] + 1)
    covered = F.greatest(covered, F.size("base"))
    return found.select(
        "doc_id", "n_words", F.size("base").cast("long").alias("n_base"), F.array_min(firsts).alias("first_word"),
        F.array_max(firsts).alias("last_word"), label_text("base").alias("base_labels"),
        label_text("base", "found").alias("labels"), (1 - F.pow(F.lit(0.8), covered)).alias("score"))
