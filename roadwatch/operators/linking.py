"""Connected components: which things hang together over any number of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.sources.sinks import work_table


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); the component is its least node.

    Alternates between linking each node's larger neighbours and its smaller
    ones to the least node around it, until only stars are left; the number
    of rounds grows with the logarithm of the longest chain.  Neighbours are
    never gathered: a node in a third of all links is a skewed join, which
    Spark splits.  Every round is stored, so lost executors cost one round.
    """
    stars = work_table(links.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    seen = None
    while True:
        both = stars.union(stars.select("b", "a"))
        least = both.groupBy(F.col("a").alias("n")).agg(F.least(F.min("b"), F.first("a")).alias("m"))
        larger = both.where("b > a").join(least, F.col("a") == F.col("n")).select(
            F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = larger.groupBy(F.col("a").alias("n")).agg(F.min("b").alias("m"))
        joined = larger.join(least, F.col("a") == F.col("n"))
        stars = work_table(joined.where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                           .union(least.select("n", "m")).distinct(), "links")
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    return (stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .union(stars.select("b", "b").distinct()))
