"""Connected components of large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shroud.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of the links ``(a, b)``.

    Alternates two steps until nothing changes: every node hands its larger neighbours, then its
    smaller ones, to the smallest node it knows. That takes few rounds even for long chains, and
    no node's neighbours are ever gathered in one place.
    """
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct()
    # A round names its edges many times over; its plan would repeat everything that makes the links.
    edges = stored(edges, "links")
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy(F.col("a").alias("of")).agg(F.least(F.min("b"), F.first("a")).alias("least"))
        edges = both.join(least, F.col("a") == F.col("of")).filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        least = edges.groupBy(F.col("a").alias("of")).agg(F.min("b").alias("least"))
        met = edges.join(least, F.col("a") == F.col("of"))
        edges = met.select("a", F.col("least").alias("b")).union(met.select(F.col("b").alias("a"), F.col("least").alias("b")))
        edges = stored(edges.filter("a > b").distinct(), "components")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct())
        before = now
