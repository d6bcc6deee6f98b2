"""Tables written to the shared work folder, and connected components.

Every table here is a written one, so a lost executor costs a reread and never
a recomputed chain of joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mietwerk.session import fresh_dir


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder on shared storage and read back."""
    spark = df.sparkSession
    path = fresh_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def components(edges: DataFrame, name: str = "components") -> DataFrame:
    """(node, root): the smallest node reachable from each node that has an edge.

    ``edges`` has long columns ``a`` and ``b``.  Alternates large-star and
    small-star steps (Kiveris et al. 2014): each points neighbours at the
    smallest node of a neighbourhood, found by an aggregate with map-side
    partial results, until nothing changes.  Only one row of totals reaches
    the driver in each round.
    """
    def totals(e: DataFrame) -> tuple:
        return tuple(e.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    def larger_to_smallest(both: DataFrame) -> DataFrame:
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        return both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))

    e = staged(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), name)
    seen = totals(e)
    while True:
        both = e.union(e.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = larger_to_smallest(both).distinct()
        # Every node also points at its own smallest neighbour.
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = (large.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .union(low.select("a", F.col("low").alias("b"))).where("a <> b")
                 .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
        e = staged(small, name)
        now = totals(e)
        if now == seen:
            break
        seen = now
    return e.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        e.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
