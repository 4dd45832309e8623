"""Connected components of a large graph, given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rackline.session import checkpoint_root


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: (node, root) from links (a, b).

    Every round hangs each node's neighbours on its smallest neighbour, first the larger ones,
    then the smaller ones, so the links never grow in number and chains shorten quickly. The
    links of a round are checkpointed, and the rounds end when nothing changes any more.
    """
    checkpoint_root(links.sparkSession)

    def hang(both: DataFrame, larger: bool) -> DataFrame:
        least = both.groupBy("a").agg(F.min("b").alias("least"))
        joined = both.join(least, "a").withColumn("least", F.least("a", "least"))
        kept = joined.filter("b > a") if larger else joined
        made = kept.select(F.col("b").alias("a"), F.col("least").alias("b"))
        if not larger:
            made = made.union(joined.select("a", F.col("least").alias("b")))
        return made.filter("a > b").distinct()

    current = (links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
               .filter("a > b").distinct().checkpoint())
    state = None
    while True:
        both = current.union(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        current = hang(hang(both, True), False).checkpoint()
        now = current.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state:
            break
        state = now
    return current.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        current.select("b", "b").distinct())
