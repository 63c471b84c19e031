"""Connected components of a graph that may have very large stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groovekit.config import work_root


def stored(df: DataFrame) -> DataFrame:
    """The rows written to the shared checkpoint folder, where they outlive a lost executor."""
    work_root(df.sparkSession)  # sets the folder for local sessions that have none
    return df.checkpoint()


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the links (a, b); a component is its smallest node.

    Each round hands every node's larger neighbours to its smallest one, then every node's
    smaller neighbours (Kiveris et al., 2014), so long chains halve and the number of links never
    grows.  A node's smallest neighbour is an aggregate that is combined before the shuffle, so
    a node with a large share of all links is no bottleneck.
    """
    links = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    links, before = stored(links), None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        smallest = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(smallest, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = stored(smaller.union(smallest).distinct())
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
