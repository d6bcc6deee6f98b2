"""Validation, geocoding and coercion of projected offers into stored rows.

Coercion follows the narrow literal rules of :mod:`mietwerk.functions`.  A
row without a strict integer id or a postcode of at least 10000 is rejected;
if either coordinate is missing, both come from the postcode table (0.0
counts as present, so there is no per-column ``coalesce``).
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mietwerk import schemas
from mietwerk.functions.literals import default_rooms, strict_offer_id, strip_ws, to_double, to_int, zero_fill

MIN_POSTCODE = 10000

# Order in which reject reasons are tested; the first that applies is given.
REJECT_REASONS = (
    "malformed_body", "missing_field", "bad_code", "missing_address_line",
    "bad_ratio", "bad_offer_id", "bad_postcode",
)

MONEY_AND_AREA = ("warmmiete", "kaltmiete", "nebenkosten", "heizungskosten", "area", "preis_qm_kalt")
ZERO_FILLED = ("balcony", "energy_building_year", "kitchen_availability", "cellar",
               "pets_allowed", "elevator", "garden", "handicap_accessible")


def _as_double(df: DataFrame, name: str) -> Column:
    t = df.schema[name].dataType
    return F.col(name).cast("double") if isinstance(t, T.NumericType) else to_double(f"`{name}`")


def _as_int(df: DataFrame, name: str) -> Column:
    t = df.schema[name].dataType
    return F.col(name).cast("int") if isinstance(t, T.IntegralType) else to_int(f"`{name}`")


def gazetteer_by_postcode(gazetteer: DataFrame) -> DataFrame:
    """One averaged coordinate pair per postcode.

    Codes are stripped and must be all ASCII digits; ``'01067'`` becomes 1067.
    Means skip null coordinates; ``n_places`` counts every row of the group.
    """
    code = strip_ws(F.col("postal_code"))
    return (
        gazetteer.where(code.rlike("^[0-9]+$"))
        .select(code.try_cast("int").alias("postcode"), "latitude", "longitude")
        .where(F.col("postcode").isNotNull())
        .groupBy("postcode")
        .agg(F.avg("latitude").alias("latitude"), F.avg("longitude").alias("longitude"),
             F.count(F.lit(1)).alias("n_places"))
    )


def filter_postcode(df: DataFrame, minimum: int = MIN_POSTCODE) -> DataFrame:
    """Keep rows whose postcode parses by ``to_int`` and is at least ``minimum``."""
    pc = _as_int(df, "postcode")
    return df.withColumn("postcode", pc).where(F.col("postcode") >= minimum)


def fill_coordinates(df: DataFrame, places: DataFrame, only: Column | None = None) -> DataFrame:
    """If either coordinate is null, take both from ``places`` for the postcode.

    ``df`` needs an integer ``postcode`` and double coordinates; ``places`` is
    :func:`gazetteer_by_postcode` output, at most one row per postcode, so the
    left join never multiplies rows.  ``only`` restricts the replacement to
    some rows.  Adds ``looked_up``.
    """
    g = places.select("postcode", F.col("latitude").alias("_g_lat"), F.col("longitude").alias("_g_lng"))
    lookup = F.col("geo_latitude").isNull() | F.col("geo_longitude").isNull()
    if only is not None:
        lookup = lookup & F.coalesce(only, F.lit(False))
    return (
        df.join(g, "postcode", "left")
        .withColumn("looked_up", lookup)
        .withColumn("geo_latitude", F.when(F.col("looked_up"), F.col("_g_lat")).otherwise(F.col("geo_latitude")))
        .withColumn("geo_longitude", F.when(F.col("looked_up"), F.col("_g_lng")).otherwise(F.col("geo_longitude")))
        .drop("_g_lat", "_g_lng")
    )


def coerce_columns(df: DataFrame, minimum: int = MIN_POSTCODE) -> DataFrame:
    """Typed values for a projected frame plus ``bad_offer_id`` and ``bad_postcode``."""
    out = {c: F.col(c) for c in df.columns}
    for name in MONEY_AND_AREA + ("geo_latitude", "geo_longitude"):
        out[name] = _as_double(df, name)
    out["num_rooms"] = default_rooms(_as_double(df, "num_rooms"))
    for name in ZERO_FILLED:
        out[name] = zero_fill(_as_int(df, name))
    out["floor_level"] = _as_int(df, "floor_level")
    out["postcode"] = _as_int(df, "postcode")
    t = df.schema["offer_id"].dataType
    out["offer_id"] = F.col("offer_id").cast("bigint") if isinstance(t, T.IntegralType) else strict_offer_id("`offer_id`")
    typed = df.select(*[c.alias(n) for n, c in out.items()])
    return typed.select(
        "*",
        F.col("offer_id").isNull().alias("bad_offer_id"),
        (~F.coalesce(F.col("postcode") >= minimum, F.lit(False))).alias("bad_postcode"),
    )


def clean_rentals(projected: DataFrame, places: DataFrame, minimum: int = MIN_POSTCODE) -> DataFrame:
    """Validate, geocode and coerce projected offers into the 34 stored columns.

    Rows without a strict integer id or a usable postcode are dropped; the
    filter runs before the postcode lookup so rejected rows never join.
    """
    typed = coerce_columns(projected, minimum)
    kept = typed.where(~F.col("bad_offer_id") & ~F.col("bad_postcode"))
    return fill_coordinates(kept, places).select(*[
        F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.RENTAL_SCHEMA.fields])


def first_reason() -> Column:
    """The first failing reason in :data:`REJECT_REASONS` order, else null."""
    tests = [
        ("malformed_body", F.col("malformed")),
        ("missing_field", F.col("missing_field")),
        ("bad_code", F.col("bad_code")),
        ("missing_address_line", F.col("missing_line")),
        ("bad_ratio", F.col("bad_ratio")),
        ("bad_offer_id", F.col("bad_offer_id")),
        ("bad_postcode", F.col("bad_postcode")),
    ]
    out = None
    for reason, test in tests:
        cond = F.coalesce(test, F.lit(False))
        out = F.when(cond, F.lit(reason)) if out is None else out.when(cond, F.lit(reason))
    return out


def assess(projected: DataFrame, places: DataFrame, minimum: int = MIN_POSTCODE) -> DataFrame:
    """Coerce, flag and geocode in one pass: ``reason`` is null for accepted rows.

    Only accepted rows take part in the postcode lookup; rejected rows keep
    their coordinates as parsed.
    """
    typed = coerce_columns(projected, minimum).withColumn("reason", first_reason())
    return fill_coordinates(typed, places, only=F.col("reason").isNull())


def split_rejects(assessed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(accepted, rejects)`` of an :func:`assess` frame."""
    accepted = assessed.where(F.col("reason").isNull())
    rejects = assessed.where(F.col("reason").isNotNull()).select("site", "url", "reason")
    return accepted, rejects


def to_stored_columns(df: DataFrame) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.RENTAL_SCHEMA.fields])


def union_sources(*dfs: DataFrame) -> DataFrame:
    """Union-all by column name; a column one side lacks is null there."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d, allowMissingColumns=True)
    return out


@dataclass(frozen=True)
class Stage:
    """A cleaning stage: a DataFrame transformation with a priority (lower runs first)."""

    name: str
    priority: int
    fn: Callable[[DataFrame], DataFrame]


def apply_stages(
    df: DataFrame,
    stages: Iterable[Stage],
    source: str | None = None,
    overrides: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    """Run stages in priority order; ``overrides[source]`` names stages switched off."""
    off = set((overrides or {}).get(source, ())) if source is not None else set()
    for st in sorted(stages, key=lambda s: (s.priority, s.name)):
        if st.name not in off:
            df = df.transform(st.fn)
    return df
