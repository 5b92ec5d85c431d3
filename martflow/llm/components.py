"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from martflow.llm.common import settle


def components(links: DataFrame) -> DataFrame:
    """Rows (``node``, ``component``) for every node in links (``a``, ``b``).

    A component is named by its smallest node. Each round hangs every node's larger
    neighbours, then the smaller ones, on the smallest neighbour; the number of rounds grows
    with the logarithm of a component's length. Nothing but counts reaches the driver. Links
    of a node to itself are ignored; no links give no rows.
    """
    links = links.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links = settle(links)
    state = None
    while True:
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m"))
        links = (both.join(least, "a").where("b > a")
                 .select(F.col("b").alias("a"), F.least("a", "m").alias("b")).distinct())
        least = links.groupBy("a").agg(F.min("b").alias("m"))
        small = links.join(least, "a")
        links = settle(small.select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b")
                       .unionAll(least.select("a", F.col("m").alias("b"))).distinct())
        new = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if new == state:
            break
        state = new
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
