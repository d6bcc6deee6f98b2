"""Reports over the stored table and the capture log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mietwerk import schemas
from mietwerk.functions.literals import utc_day
from mietwerk.operators.groups import staged


def known_counts(rentals: DataFrame) -> DataFrame:
    """Stored rows per site (rows, not distinct offers)."""
    return rentals.groupBy("site").agg(F.count(F.lit(1)).alias("n"))


def sorted_known_ids(rentals: DataFrame, sites: Sequence[str] = schemas.API_SITES) -> DataFrame:
    """Each stored row of a site with its 1-based position in ascending id order.

    Distinct ids are dealt to partitions by range, from a sample, so each gets
    about as many whatever the ids are.  The row counts of the partitions before it
    say where a partition's positions begin, and repeated ids expand to
    consecutive positions.
    """
    spark = rentals.sparkSession
    ids = rentals.where(F.col("site").isin(list(sites)) & F.col("offer_id").isNotNull())
    counts = ids.groupBy("site", "offer_id").agg(F.count(F.lit(1)).alias("c"))
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = staged(counts.repartitionByRange(ranges, "site", "offer_id").withColumn("part", F.spark_partition_id()), "sorted_ids")
    before = Window.partitionBy("site").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each site and partition.
    offsets = (ranged.groupBy("site", "part").agg(F.sum("c").alias("held"))
               .select("site", "part", F.coalesce(F.sum("held").over(before), F.lit(0)).alias("offset")))
    up_to = F.sum("c").over(Window.partitionBy("site", "part").orderBy("offer_id")) + F.col("offset")
    return (ranged.join(offsets, ["site", "part"]).withColumn("last", up_to)
            .select("site", F.explode(F.sequence(F.col("last") - F.col("c") + 1, F.col("last"))).alias("pos"), "offer_id"))


def stored_duplicate_offers(rentals: DataFrame) -> DataFrame:
    """Offers stored more than once for the same site, with their ids.

    Pairs stored once are dropped by a count computed with map-side partial
    aggregation before any id list is collected, so only true duplicates
    carry an id list through the second aggregation.
    """
    pairs = rentals.select("site", "offer_id", "id")
    dup_keys = pairs.groupBy("site", "offer_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    return (
        pairs.join(dup_keys, ["site", "offer_id"], "left_semi")
        .groupBy("site", "offer_id")
        .agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("first_id"),
             F.sort_array(F.collect_list("id")).alias("ids"))
    )


def approx_distinct_offers(captures: DataFrame, rsd: float = 0.005) -> DataFrame:
    """HyperLogLog++ estimate of distinct detail URLs per site and UTC day."""
    return (
        captures.where((F.col("kind") == "detail") & F.col("fetched_at").isNotNull())
        .groupBy("site", utc_day("fetched_at").alias("day"))
        .agg(F.approx_count_distinct("url", rsd).cast("double").alias("n_offers_est"))
    )
