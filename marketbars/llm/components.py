"""Connected components of a graph given as links between ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars.llm.tables import written


def components(links: DataFrame) -> DataFrame:
    """`links` has ids `a` and `b`. Returns `id` and `root`, the least id it is linked to by any path.

    Every round links each id's greater neighbours, then its lesser ones, to
    the least of them. Paths at least halve, so rounds grow with the
    logarithm of the longest path. Each round is written out.
    """
    def to_least(edges: DataFrame, upwards: bool) -> DataFrame:
        least = edges.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        kept = edges.where("b > a") if upwards else edges.where("b < a")
        moved = kept.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        if not upwards:
            moved = moved.unionByName(least.select("a", F.col("least").alias("b")))
        return moved.where("a <> b").distinct()

    edges = written(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                    .distinct(), "components")
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        after = written(to_least(to_least(both, upwards=True), upwards=False), "components")
        if after.exceptAll(edges).isEmpty() and edges.exceptAll(after).isEmpty():
            return after.select(F.col("a").alias("id"), F.col("b").alias("root"))
        edges = after
