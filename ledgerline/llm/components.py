"""Connected components of a link table, by alternating star contractions.

Every round re-hangs each node's neighbours on the smallest id among them
(first the larger neighbours, then the smaller ones), which flattens
chains in a logarithmic number of rounds.  Links stay in Spark tables; only
two sums per round reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.work import Workspace


def _hang(pairs: DataFrame) -> DataFrame:
    """``(node, other)`` pairs with ``low``, the smallest id among the node and its others."""
    lowest = pairs.groupBy("node").agg(F.least("node", F.min("other")).alias("low"))
    return pairs.join(lowest, "node")


def components(links: DataFrame, work: Workspace) -> DataFrame:
    """``(id, component)`` for every id in ``links`` (two id columns ``a``, ``b``).

    ``component`` is the smallest id reachable.  Ids without a link are not
    listed; links of an id to itself and repeated links change nothing.
    """
    def tidy(df):
        return df.where("a > b").distinct()

    edges = work.save(tidy(links.select(F.greatest("a", "b").alias("a"),
                                        F.least("a", "b").alias("b"))), "links")
    def state():
        return edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    before = state()
    while True:
        both = edges.select(F.col("a").alias("node"), F.col("b").alias("other")).unionByName(
            edges.select(F.col("b").alias("node"), F.col("a").alias("other")))
        large = tidy(_hang(both).where("other > node").select(
            F.col("other").alias("a"), F.col("low").alias("b")))
        small = _hang(large.select(F.col("a").alias("node"), F.col("b").alias("other")))
        edges = work.save(tidy(small.select(F.col("other").alias("a"), F.col("low").alias("b"))
                               .unionByName(small.select(F.col("node").alias("a"),
                                                         F.col("low").alias("b")))), "links")
        after = state()
        if after == before:
            break
        before = after
    roots = edges.select(F.col("b").alias("id")).distinct()
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
        roots.select("id", F.col("id").alias("component")))
