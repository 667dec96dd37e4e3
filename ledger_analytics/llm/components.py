"""Connected components of a graph whose links are too many for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ledger_analytics.llm.common import written


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b), both long; root names its component.

    Each round merges every node into the neighbour (or itself) that has the
    smallest pseudo-random priority, which is drawn anew, and keeps the links
    between different results.  Components shrink by a constant factor on
    average whatever their shape, so the number of rounds follows the logarithm
    of the largest component.  Smallest neighbours are combined before the
    shuffle, and the joins run against written tables, so a node with very many
    links can be split.  Links to itself and repeated links do no harm.
    """
    level = written(links.select("a", "b"), "links")
    merges = []
    while not level.isEmpty():
        def priority(column: str):
            return F.struct(F.xxhash64(F.lit(len(merges)), column).alias("draw"), F.col(column).alias("node"))

        both = level.unionByName(level.select(F.col("b").alias("a"), F.col("a").alias("b")))
        best = both.groupBy("a").agg(F.min(priority("b")).alias("other"))
        merge = written(best.select(
            F.col("a").alias("node"),
            F.least("other", priority("a"))["node"].alias("root")), "merges")
        merges.append(merge)
        level = written(
            level.join(merge.select(F.col("node").alias("a"), F.col("root").alias("x")), "a")
            .join(merge.select(F.col("node").alias("b"), F.col("root").alias("y")), "b")
            .where("x <> y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct(),
            "links")
    if not merges:
        return links.select(F.col("a").alias("node"), F.col("b").alias("root")).limit(0)
    roots = merges.pop()
    while merges:
        later = roots.select(F.col("node").alias("root"), F.col("root").alias("last"))
        roots = written(merges.pop().join(later, "root", "left")
                        .select("node", F.coalesce("last", "root").alias("root")), "roots")
    return roots
