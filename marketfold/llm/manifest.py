"""Merkle manifest of a table: one digest that vouches for every row, and each row's proof.

The rows of a group (a language) are the leaves of a tree, in order of their key; the groups' roots
are the leaves of a tree above. Leaves are laid out in parts of equal, aligned size. Every part
hashes its own subtree, and the levels above it are filled by a butterfly exchange. In each round,
``fanout`` parts that differ in one digit of their number swap the roots they hold, so all of them
know their siblings there and hash the common parent themselves. After the last round every part
holds the upper half of its proofs, and nothing has to be passed down.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketfold.llm.common import written

#: The upper half of a proof, from the part upward: the digests of each run and the node's place in it.
PROOF = "array<struct<place:int,run:array<string>>>"


def row_digest(*values: Column) -> Column:
    """SHA-256 of the values one after another, each as its length in bytes, a colon and its text."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def joined(nodes: list[str]) -> str:
    return sha256("".join(nodes).encode()).hexdigest()


def levels(nodes: list[str], fanout: int, height: int | None) -> list[list[str]]:
    """All levels from ``nodes`` up: ``height`` more of them, or as many as lead to a single root."""
    out = [nodes]
    while len(out) <= height if height is not None else len(out[-1]) > 1:
        out.append([joined(out[-1][i:i + fanout]) for i in range(0, len(out[-1]), fanout)])
    return out


def exchanged(parts: DataFrame, fanout: int) -> DataFrame:
    """Columns tree, part, root of the tree and proof, for the ``parts`` (tree, part, root) of some trees.

    Parts are numbered from 0 in each tree. Their number is filled up to a power of ``fanout`` with parts
    that hold nothing, which swap and hash like the others, so each has a partner for every digit.
    """
    counts = parts.groupBy("tree").agg(F.max("part").alias("last"))
    rounds, most = 0, counts.agg(F.max("last")).first()[0] or 0
    while fanout ** rounds <= most:
        rounds += 1
    width = sum((F.when(F.col("last") >= fanout ** r, fanout ** (r + 1) - fanout ** r).otherwise(0)
                 for r in range(rounds)), F.lit(1)).cast("long")
    fill = counts.where(width > F.col("last") + 1).select(
        "tree", F.explode(F.sequence(F.col("last") + 1, width - 1)).alias("part"), F.lit(None).cast("string").alias("root"))
    state = parts.unionByName(fill).join(counts, "tree").withColumn("proof", F.array().cast(PROOF))
    for r in range(rounds):
        size = fanout ** r
        # Partners share every digit of their numbers but this one.
        digit = F.floor(F.col("part") / size) % fanout
        met = state.withColumn("digit", digit).groupBy("tree", "last", (F.col("part") - F.col("digit") * size).alias("low")).agg(
            F.array_sort(F.collect_list(F.struct("digit", "part", "root", "proof"))).alias("members"))
        run = F.filter(F.transform("members", lambda m: m["root"]), lambda x: x.isNotNull())
        met = met.select("tree", "last", run.alias("run"), F.explode("members").alias("m"))
        parent = F.when(F.size("run") > 0, F.sha2(F.array_join("run", ""), 256))
        step = F.array(F.struct(F.col("m.digit").cast("int").alias("place"), "run")).cast(PROOF)
        # Smaller trees are complete by now and go through unchanged.
        open_ = F.col("last") >= size
        state = met.select("tree", "m.part", F.when(open_, parent).otherwise(F.col("m.root")).alias("root"), "last",
                           F.when(open_, F.concat("m.proof", step)).otherwise(F.col("m.proof")).alias("proof"))
    return state.where(F.col("part") <= F.col("last")).drop("last")


def numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with ``place``, their number within their tree, and ``total``, the rows of the tree.

    Rows are sorted by range over all tasks, and only the counts of each task and tree are summed, so
    a tree with most of the rows is no burden for a single task.
    """
    ranged = written(rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order).withColumn(
        "seq", F.monotonically_increasing_id()), "manifest-order").withColumn("task", F.shiftright("seq", 33))
    tree = Window.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    shifts = ranged.groupBy("tree", "task").agg(F.count("*").alias("n"), F.min("seq").alias("first")).select(
        "tree", "task", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("total"))
    return ranged.join(shifts, ["tree", "task"]).select(*rows.columns, (F.col("seq") + F.col("shift")).alias("place"), "total")


def prove(rows: DataFrame, fanout: int = 2, height: int = 12) -> DataFrame:
    """Proof of every row of ``rows`` (doc_id, grp, leaf, claimed), checked against the manifest's root.

    ``leaf`` is a row's digest and ``claimed`` that of the copy to be checked. Leaves of a group ascend by
    doc_id, null first, rows with equal ids by digest; groups ascend by name, null first. Every run of
    ``fanout`` nodes has one parent, the last run may be shorter, and a lone node is its own root. A part
    holds ``fanout ** height`` leaves. Returns doc_id, leaf, subroot, root, proof_sha256 (digest of all
    siblings, upward and left to right), folded_root (what the claimed digest leads to) and verified.
    Other columns are ignored, and an empty table gives no rows.
    """
    size = fanout ** height
    # Names get a first letter, so that null sorts before them and is a name like any other.
    named = rows.select(F.coalesce(F.concat(F.lit("="), "grp"), F.lit("")).alias("tree"), "doc_id", "leaf", "claimed")
    placed = numbered(written(named, "manifest-leaves"), ["doc_id", "leaf", "claimed"]).withColumn(
        "part", F.floor(F.col("place") / size)).drop("place")

    def ordered(part: pa.Table) -> tuple[pa.Table, list[list[str]]]:
        part = part.sort_by([(c, "ascending") for c in ("doc_id", "leaf", "claimed")])
        # Arrow sorts null ids last.
        nulls = part["doc_id"].null_count
        part = pa.concat_tables([part.slice(len(part) - nulls), part.slice(0, len(part) - nulls)])
        alone = part["total"][0].as_py() <= size
        return part, levels(part["leaf"].to_pylist(), fanout, None if alone else height)

    def rooted(part: pa.Table) -> pa.Table:
        _, own = ordered(part)
        return pa.table({"tree": part["tree"][:1], "part": part["part"][:1], "root": own[-1]})

    def folded(part: pa.Table, upper: pa.Table) -> pa.Table:
        part, own = ordered(part)
        proof = upper.to_pylist()[0]
        steps = [(s["place"], s["run"]) for s in proof["proof"]]
        above = "".join("".join(run[:place] + run[place + 1:]) for place, run in steps)
        digests, roots = [], []
        for i, node in enumerate(part["claimed"].to_pylist()):
            siblings = []
            for level in own[:-1]:
                place = i % fanout
                run = level[i - place:i - place + fanout]
                left, right = run[:place], run[place + 1:]
                siblings += left + right
                node, i = joined([*left, node, *right]), i // fanout
            for place, run in steps:
                node = joined([*run[:place], node, *run[place + 1:]])
            digests.append(joined([*siblings, above]))
            roots.append(node)
        n = len(part)
        return pa.table({"doc_id": part["doc_id"], "leaf": part["leaf"], "subroot": pa.array([proof["subroot"]] * n),
                         "root": pa.array([proof["root"]] * n), "proof_sha256": pa.array(digests),
                         "folded_root": pa.array(roots)})

    own = written(placed.groupBy("tree", "part").applyInArrow(rooted, "tree string, part long, root string"), "manifest-roots")
    lower = written(exchanged(own, fanout), "manifest-parts")
    # The groups' roots swap in the same way, as the parts of one tree above them.
    heads = numbered(lower.where("part = 0").select(F.lit("").alias("tree"), F.col("tree").alias("name"), "root"), ["name"])
    top = exchanged(heads.select("tree", F.col("place").alias("part"), "root"), fanout).withColumnRenamed("part", "place")
    top = heads.select("name", "place").join(top, "place").select(
        F.col("name").alias("tree"), F.col("root").alias("top"), F.col("proof").alias("above"))
    proofs = lower.join(top, "tree").select(
        "tree", "part", F.col("root").alias("subroot"), F.col("top").alias("root"), F.concat("proof", "above").alias("proof"))
    types = ", ".join(f"{c} string" for c in ("leaf", "subroot", "root", "proof_sha256", "folded_root"))
    return placed.groupBy("tree", "part").cogroup(proofs.groupBy("tree", "part")).applyInArrow(
        folded, f"doc_id {dict(rows.dtypes)['doc_id']}, {types}").withColumn("verified", F.col("folded_root") == F.col("root"))


def proof_report(docs: DataFrame, claimed: dict[str, str]) -> DataFrame:
    """Proofs of all documents, checked against a copy of them.

    ``claimed`` names, for columns that the copy may hold otherwise, the column with the copy's value.
    """
    fields = ["doc_id", "source", "lang", "n_chars", "text"]
    return prove(docs.select("doc_id", F.col("lang").alias("grp"), row_digest(*map(F.col, fields)).alias("leaf"),
                             row_digest(*[F.col(claimed.get(c, c)) for c in fields]).alias("claimed")))
