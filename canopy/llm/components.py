"""Connected components of a graph of links, as repeated joins and minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canopy.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component): the smallest node that each linked node can reach.

    ``links`` has the columns ``a`` and ``b``; direction, repeats and links of a
    node to itself make no difference. Each step ties every node to the
    smallest of its neighbours, first from the larger side and then from the
    smaller, until nothing changes. That halves long chains, so the steps grow
    with the logarithm of the longest one. Links never outnumber the input's,
    and each step is written to the checkpoint folder.
    """
    links = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .where("a <> b").distinct())
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        links = (both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .where("a <> b").distinct())
        least = links.groupBy("a").agg(F.min("b").alias("low"))
        links = materialize(links.join(least, "a")
                            .select(F.explode(F.array(F.struct(F.col("a"), F.col("low").alias("b")),
                                                      F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("x"))
                            .select("x.a", "x.b").where("a <> b").distinct())
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
