"""Connected components of a large graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saltmarsh.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node it can reach), from edges ``a``, ``b``.

    Alternates two steps until nothing changes: every node links its larger
    neighbours, then its smaller ones, to the smallest neighbour. The number of
    rounds grows with the logarithm of the graph's size. Each round starts from
    a stored table. Nodes without an edge to another node are not returned.
    """
    links = stored(edges.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links")
    before = None
    while True:
        both = links.unionAll(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.min("v").alias("m"))
        larger = both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.least("u", "m").alias("v")).distinct()
        larger = stored(larger, "larger")
        lowest = larger.groupBy("u").agg(F.min("v").alias("m"))
        hung = larger.join(lowest, "u")
        smaller = hung.select(F.col("v").alias("u"), F.col("m").alias("v")).unionAll(hung.select("u", F.col("m").alias("v")))
        links = stored(smaller.where("u != v").distinct(), "links")
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("u").alias("node"), F.col("v").alias("root"))
        before = state
