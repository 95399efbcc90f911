"""Connected components of a graph held as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablegate.session import work_root


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """Ties every node's neighbours to the smallest of them (and itself).

    ``larger`` re-ties the neighbours above the node, otherwise those below it.  Minima are combined before the
    shuffle and joined back, so a node with very many neighbours is never gathered in one task.
    """
    if larger:
        links = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = links.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        tied = links.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        return tied.where("a <> b").distinct()
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    tied = links.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return tied.union(least.toDF("a", "b")).where("a <> b").distinct()


def smallest_reachable(links: DataFrame) -> DataFrame:
    """Columns ``node, root``: the smallest node that each linked node can reach.

    ``links`` has two long columns, in any direction, repeats and self-links allowed.  Alternating large-star and
    small-star steps end in stars around the smallest nodes after about log(longest path) rounds; each round is
    checkpointed, so a lost executor costs one round at most.  Nodes without a link to another node are not listed.
    """
    work_root(links.sparkSession)
    links = links.toDF("a", "b").where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    while True:
        links = _star(_star(links, larger=True), larger=False).checkpoint()
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.toDF("node", "root")
        before = now
