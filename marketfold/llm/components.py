"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame) -> DataFrame:
    """Rows (node, root): the smallest node reachable from each node of ``links`` (a, b).

    Every round hooks each node and its parent to the smallest grandparent among its neighbours and
    then halves the paths, so chains of any length close in logarithmically many rounds. Rounds
    are joins and minimum aggregations with a reliable checkpoint; only a flag reaches the driver.
    """
    # One pass makes both directions, as a second evaluation of the links might find other ones.
    both = links.select(F.inline(F.array(F.struct("a", "b"), F.struct(
        F.col("b").alias("a"), F.col("a").alias("b"))))).distinct().checkpoint()
    state = both.groupBy(F.col("a").alias("node")).agg(
        F.least(F.min("b"), F.first("a")).alias("root")).checkpoint()
    while True:
        up = state.select(F.col("node").alias("root"), F.col("root").alias("grand"))
        known = state.join(up, "root").select("node", "root", "grand").checkpoint()
        near = both.join(known.select(F.col("node").alias("b"), "grand"), "b").groupBy("a").agg(
            F.min("grand").alias("low")).withColumnRenamed("a", "node")
        seen = known.join(near, "node")
        offers = seen.select("node", F.least("grand", "low").alias("root")).union(
            seen.select(F.col("root").alias("node"), F.least("grand", "low").alias("root")))
        new = offers.groupBy("node").agg(F.min("root").alias("root"))
        new = new.join(state.withColumnRenamed("root", "old"), "node").checkpoint()
        changed = not new.where("root <> old").isEmpty()
        state = new.select("node", "root")
        if not changed:
            return state
