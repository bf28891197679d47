"""Connected components of a link table by repeated Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach, as ``node`` and ``component``.

    ``links`` has two columns of one ordered type.  Each round points every node's
    larger neighbours, then its smaller ones, at its smallest neighbour, until the
    links form one star per component; the number of rounds grows with the
    logarithm of the number of nodes.  Only minima by node are gathered, never a
    node's neighbours, and every round starts from a stored table.
    """
    a, b = links.columns
    # A link points from the larger node to the smaller one.
    links = links.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("node"), F.least(a, b).alias("to")).distinct()
    links = stored(links, "links")
    while True:
        both = links.unionByName(links.select(F.col("to").alias("node"), F.col("node").alias("to")))
        smallest = both.groupBy("node").agg(F.min("to").alias("__low"))
        smallest = smallest.select("node", F.least("node", "__low").alias("__low"))
        large = (both.where(F.col("to") > F.col("node")).join(smallest, "node")
                 .select(F.col("to").alias("node"), F.col("__low").alias("to")).distinct())
        low = large.groupBy("node").agg(F.min("to").alias("__low"))
        small = (large.join(low, "node")
                 .select(F.explode(F.array(F.struct("node", F.col("__low").alias("to")),
                                           F.struct(F.col("to").alias("node"), F.col("__low").alias("to")))).alias("e"))
                 .select("e.*").where(F.col("node") != F.col("to")).distinct())
        new = stored(small, "links")
        # Stars are left when no node has two links and no end of a link has one.
        ends = new.select(F.col("node"), F.lit(1).alias("__from"), F.lit(0).alias("__to")).unionByName(
            new.select(F.col("to").alias("node"), F.lit(0).alias("__from"), F.lit(1).alias("__to")))
        open_nodes = (ends.groupBy("node").agg(F.sum("__from").alias("n"), F.max("__to").alias("t"))
                      .where((F.col("n") > 1) | ((F.col("n") > 0) & (F.col("t") > 0))))
        links = new
        if open_nodes.isEmpty():
            break
    roots = links.select(F.col("to").alias("node")).distinct()
    return links.select("node", F.col("to").alias("component")).unionByName(
        roots.select("node", F.col("node").alias("component")))
