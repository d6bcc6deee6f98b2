"""Stored offers brought up to date with their newest valid capture."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mietwerk import schemas
from mietwerk.operators import cleaning, projection


def newest_valid_offers(captures: DataFrame) -> DataFrame:
    """The newest capture without a reject reason of each ``(site, offer_id)``, as typed columns before the postcode lookup.

    Captures are reduced by a maximum with partial results, so an offer that is
    fetched all the time shrinks to one row in every task.
    """
    details = captures.where(F.col("kind") == "detail")
    projected = [projection.flat_projection(details.where(F.col("site") == schemas.FLAT_SITE), keep=("fetched_at",)),
                 projection.sectioned_projection(details.where(F.col("site") == schemas.SECTIONED_SITE), keep=("fetched_at",))]
    values = [f for f in schemas.RENTAL_SCHEMA.fields if f.name not in ("site", "offer_id")]
    rows = []
    for p in projected:
        valid = cleaning.coerce_columns(p).withColumn("reason", cleaning.first_reason()).where(F.col("reason").isNull())
        rows.append(valid.select("site", "offer_id", F.struct("fetched_at", "capture_id", *[F.col(f.name).cast(f.dataType).alias(f.name) for f in values]).alias("row")))
    newest = reduce(DataFrame.unionByName, rows).groupBy("site", "offer_id").agg(F.max("row").alias("row"))
    return newest.select("site", "offer_id", *[F.col("row")[f.name].alias(f.name) for f in values])


def refresh_stored_offers(stored: DataFrame, captures: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """``stored`` with the values of each offer's newest valid capture, and whether there was one as ``refreshed``.

    Every stored row stays, repeated offers too, and keeps its ``id``; no offer is
    added.  A newer capture that would be rejected changes nothing.  Refreshing the
    result with the same captures gives the same values.
    """
    keys = stored.select("site", "offer_id").distinct()
    newest = newest_valid_offers(captures).join(keys, ["site", "offer_id"], "left_semi")
    newest = cleaning.fill_coordinates(newest, cleaning.gazetteer_by_postcode(gazetteer)).select(
        F.col("site").alias("new_site"), F.col("offer_id").alias("new_id"), F.struct(*schemas.RENTAL_COLUMNS).alias("new"))
    both = stored.join(newest, (F.col("site") == F.col("new_site")) & (F.col("offer_id") == F.col("new_id")), "left")
    found = F.col("new").isNotNull()
    return both.select("id", *[F.when(found, F.col("new")[c]).otherwise(F.col(c)).alias(c) for c in schemas.RENTAL_COLUMNS], found.alias("refreshed"))


def write_refreshed(rows: DataFrame, target: str) -> DataFrame:
    """``rows`` written as a new stored table, partitioned by site, and read back with ``refreshed``."""
    rows.write.mode("errorifexists").partitionBy("site").parquet(target)
    return rows.sparkSession.read.schema(rows.schema).parquet(target).select(*rows.columns)
