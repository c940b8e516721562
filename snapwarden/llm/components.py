"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapwarden.llm.parts import save


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for every node that a link has.

    ``links`` has ``a`` and ``b`` (long). In turn, each node hands its larger neighbours, then
    its smaller ones, to the smallest node it knows, until every component is a star around its
    smallest node. The number of rounds grows with the logarithm of the longest path. Links are
    only ever aggregated and joined by node, and every round is saved.
    """
    links = save(links.where("a <> b").select(F.greatest("a", "b").alias("a"),
                                              F.least("a", "b").alias("b")).distinct(), "links")
    before = _digest(links)
    while True:
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = (both.join(least, "a").where("b > a")
                 .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(
            F.explode(F.array(F.struct("a", F.col("least").alias("b")),
                              F.struct(F.col("b").alias("a"), F.col("least").alias("b"))))
            .alias("link")).select("link.*").where("a <> b").distinct()
        links = save(small, "links")
        now = _digest(links)
        if now == before:
            break
        before = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionAll(
        links.select("b", "b").distinct())


def _digest(links: DataFrame) -> tuple:
    return links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
