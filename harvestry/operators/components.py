"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harvestry.plans.common import write_table


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of ``edges`` (``a``, ``b``) is linked to.

    Returns ``node``, ``component`` for every node except the smallest of its
    component. Each round ties all neighbours of a node to the smallest of them,
    first the larger and then the smaller ones, until nothing changes; the number
    of rounds grows with the logarithm of the component's size. Rounds are stored,
    and only a checksum reaches the driver.
    """
    spark = edges.sparkSession
    links = write_table(spark, edges.filter("a != b").select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component")).distinct(), "links")
    before = None
    while (now := links.agg(F.count("*"), F.expr("bit_xor(xxhash64(node, component))")).first()) != before:
        before = now
        both = links.union(links.select("component", "node"))
        smallest = both.groupBy("node").agg(F.min("component").alias("least"))
        larger = (both.join(smallest, "node").filter("component > node")
                  .select(F.col("component").alias("node"), F.least("node", "least").alias("component")))
        smallest = larger.groupBy("node").agg(F.min("component").alias("least"))
        smaller = (larger.join(smallest, "node").filter("component != least")
                   .select(F.col("component").alias("node"), F.col("least").alias("component")))
        links = write_table(spark, smaller.union(smallest).distinct(), "links")
    return links
