"""Connected components of a large graph of links."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.staging import stage


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (smallest node reachable) for each node of the links (a, b).

    Alternates two steps until nothing changes: every node hangs its larger neighbours under
    its smallest neighbour, then its smaller ones. Each step only takes minima per node and
    joins them back, so a node with very many links is never gathered in one place.
    """
    ends = (F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
    edges = stage(links.where("a <> b").select(*ends).distinct(), "components")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
        least = both.groupBy("high").agg(F.least(F.min("low"), F.first("high")).alias("least"))
        large = both.join(least, "high").where("low > high").select(F.col("low").alias("high"), F.col("least").alias("low"))
        large = large.where("high <> low").distinct()
        least = large.groupBy("high").agg(F.min("low").alias("least"))
        small = large.join(least, "high").where("low <> least").select(F.col("low").alias("high"), F.col("least").alias("low"))
        edges = stage(small.unionByName(least.select("high", F.col("least").alias("low"))).distinct(), "components")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(roots)
