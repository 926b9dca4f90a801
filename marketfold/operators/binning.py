"""Quantile bins within cross-sections, with linearly interpolated, right-closed edges.

With r = rank - 1 (rows strictly smaller) among n rows, the bin of q equal-count bins reduces to
integer arithmetic: ``greatest(r*q - 1, 0) div (n - 1)``. Ties share a bin. A cross-section whose
q+1 edges are not all distinct (always so for n = 1) cannot be binned and gets NULL bins, or an error
with ``on_degenerate="raise"``. The edges are the exact interpolated quantiles from ``percentile``.

A cross-section is the rows sharing a last-bar ``date`` (not a month), plus any ``by`` keys. It holds
at most one row per symbol, so its window fits one task whatever the size of the history.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MOM_BINS = 2
ID_BINS = 5


def _fractions(q: int) -> Column:
    return F.array(*[F.lit(k / q) for k in range(q + 1)])


def _degenerate(edges: Column, q: int) -> Column:
    return F.exists(F.sequence(F.lit(1), F.lit(q)), lambda i: edges[i] == edges[i - 1])


def add_quantile_bin(df: DataFrame, value: str, q: int, name: str,
                     by: Sequence[str] = (), cross: str = "date",
                     on_degenerate: str = "null") -> DataFrame:
    """Add column ``name``: the 0-based quantile bin of ``value`` among rows of one cross-section."""
    part = Window.partitionBy(*by, cross)
    n = F.count(F.lit(1)).over(part)
    r = F.rank().over(part.orderBy(value)) - 1
    edges = F.percentile(F.col(value), _fractions(q)).over(part)
    staged = df.withColumn(f"_{name}_n", n).withColumn(f"_{name}_r", r) \
               .withColumn(f"_{name}_deg", _degenerate(edges, q))
    nn, rr, deg = F.col(f"_{name}_n"), F.col(f"_{name}_r"), F.col(f"_{name}_deg")
    if on_degenerate == "raise":
        deg = F.when(deg, F.raise_error(F.lit(f"repeated quantile edges for {value}"))).otherwise(deg)
    binned = F.when(~deg & (nn > 1),
                    F.floor(F.greatest(rr * q - 1, F.lit(0)) / (nn - 1)).cast("int"))
    return staged.withColumn(name, binned).drop(f"_{name}_n", f"_{name}_r", f"_{name}_deg")


def momentum_bins(eligible: DataFrame, by: Sequence[str] = (), **kw) -> DataFrame:
    return add_quantile_bin(eligible, "pret", MOM_BINS, "mombin", by, **kw)


def discreteness_bins(eligible: DataFrame, by: Sequence[str] = (), **kw) -> DataFrame:
    return add_quantile_bin(eligible, "id", ID_BINS, "idbin", by, **kw)


def bin_edges(eligible: DataFrame, by: Sequence[str] = (), cross: str = "date") -> DataFrame:
    """Per cross-section: size, momentum and discreteness edges, and degenerate flags."""
    out = eligible.groupBy(*by, cross).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile("pret", _fractions(MOM_BINS)).alias("pret_edges"),
        F.percentile("id", _fractions(ID_BINS)).alias("id_edges"),
    )
    return out.select(*by, cross, "n", "pret_edges", "id_edges",
                      _degenerate(F.col("pret_edges"), MOM_BINS).alias("pret_degenerate"),
                      _degenerate(F.col("id_edges"), ID_BINS).alias("id_degenerate"))
