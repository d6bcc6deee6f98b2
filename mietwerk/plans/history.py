"""How the rents of stored offers changed over their captures."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mietwerk import schemas
from mietwerk.functions.literals import strict_offer_id, to_double, utc_day
from mietwerk.operators.sections import parameter
from mietwerk.sources.json_bodies import decode_json

_RENTS = ("warmmiete", "kaltmiete")


def captured_rents(captures: DataFrame) -> DataFrame:
    """Offer id and both rents of every distinct, dated, well-formed API detail capture that states a rent."""
    details = captures.where((F.col("kind") == "detail") & F.col("fetched_at").isNotNull())
    flat = decode_json(details.where(F.col("site") == schemas.FLAT_SITE), schemas.FLAT_DETAIL_SCHEMA).select(
        "site", "capture_id", "fetched_at", F.col("doc.offer_id").alias("raw_id"),
        F.col("doc.total_costs").alias("warm"), F.col("doc.rent_costs").alias("cold"))
    params = F.col("doc.adTargetingParameters")
    sectioned = decode_json(details.where(F.col("site") == schemas.SECTIONED_SITE), schemas.SECTIONED_DETAIL_SCHEMA).select(
        "site", "capture_id", "fetched_at", parameter(params, "obj_scoutId").alias("raw_id"),
        parameter(params, "obj_totalRent").alias("warm"), parameter(params, "obj_baseRent").alias("cold"))
    return (
        flat.unionByName(sectioned)
        .select("site", "capture_id", "fetched_at", strict_offer_id("raw_id").alias("offer_id"),
                to_double("warm").alias("warmmiete"), to_double("cold").alias("kaltmiete"))
        .where("offer_id is not null and (warmmiete is not null or kaltmiete is not null)")
        .dropDuplicates(["capture_id"])
    )


def _runs(rows: DataFrame, *keys: str) -> DataFrame:
    """Joins neighbouring rows of equal rents; ``step`` numbers what is left within ``keys``."""
    order = Window.partitionBy(*keys).orderBy("first.fetched_at", "first.capture_id")
    rents = F.struct(*_RENTS)
    changed = ~F.lag(rents).over(order).eqNullSafe(rents)
    return (
        rows.withColumn("changed", changed.cast("int"))
        .withColumn("step", F.sum("changed").over(order).cast("int"))
        .groupBy(*keys, "step", *_RENTS)
        .agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("n_captures").alias("n_captures"))
    )


def offer_price_history(captures: DataFrame, rentals: DataFrame) -> DataFrame:
    """One row per stored offer and unbroken run of captures with the same two rents.

    An offer that is fetched all the time would fill one task, so runs are first
    built for each day of an offer, and only those are joined over its days.
    ``in_store`` says whether the store holds the offer with these rents.
    """
    stored = rentals.select("site", "offer_id", *_RENTS).distinct()
    seen = captured_rents(captures).join(stored.select("site", "offer_id").distinct(), ["site", "offer_id"], "left_semi")
    at = F.struct("fetched_at", "capture_id")
    single = seen.select("site", "offer_id", utc_day("fetched_at").alias("day"), *_RENTS,
                         at.alias("first"), at.alias("last"), F.lit(1).cast("long").alias("n_captures"))
    runs = _runs(_runs(single, "site", "offer_id", "day").drop("step"), "site", "offer_id")
    keys = ("site", "offer_id", *_RENTS)
    held = stored.select(*[F.col(c).alias(f"stored_{c}") for c in keys])
    same = "site = stored_site and offer_id = stored_offer_id and " + " and ".join(f"{c} <=> stored_{c}" for c in _RENTS)
    return runs.join(held, F.expr(same), "left").select(
        "site", "offer_id", "step", *_RENTS, F.col("first.fetched_at").alias("first_seen"),
        F.col("last.fetched_at").alias("last_seen"), "n_captures", F.col("stored_site").isNotNull().alias("in_store"))
