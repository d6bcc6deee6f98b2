"""Projection of decoded payloads onto the 34 stored columns, before cleaning.

Values stay the raw strings of the payload, except the decoded code lists,
the y/n flags and the computed base rent per square metre.  Each projection
also carries the flags that decide whether the offer is rejected, so the
accepted rows and the rejects come from one pass over the bodies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mietwerk import schemas
from mietwerk.functions.literals import decode_code, price_per_sqm, recode_property_type, yes_no_flag
from mietwerk.operators import sections as sec
from mietwerk.sources.json_bodies import decode_json

# Code lists of the flat site, indexed by the numeric code; index 0 means unknown.
CATEGORY_CODES = [None, "Wohnung", "Wohnung", "Haus"]
KITCHEN_CODES = [None, 1, 1, 1, 0]
HANDICAP_CODES = [None, 1, 0]
HEATING_CODES = [None, "central_heating", "gas_heating", "self_contained_central_heating", "district_heating"]


def _null_s():
    return F.lit(None).cast("string")


def decoded_codes(prefix: str = "") -> dict[str, tuple[Column, Column]]:
    """The four flat-site code fields as ``name -> (value, bad)``.

    ``prefix`` is the SQL path of the struct holding the fields (``"doc."``),
    or empty for top-level columns.
    """
    return {
        "property_type": decode_code(f"{prefix}category", CATEGORY_CODES),
        "kitchen_availability": decode_code(f"{prefix}kitchen_availability", KITCHEN_CODES),
        "handicap_accessible": decode_code(f"{prefix}handicap_accessible", HANDICAP_CODES),
        "heating": decode_code(f"{prefix}heating", HEATING_CODES),
    }


def any_bad(codes: dict[str, tuple[Column, Column]]) -> Column:
    bad = F.lit(False)
    for _, b in codes.values():
        bad = bad | b
    return bad


def flat_projection(details: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Flat detail captures as raw stored columns plus reject flags.

    Input columns ``site, url, capture_id, body``.  Output keeps ``capture_id``
    and the columns ``keep``, and adds ``malformed``, ``bad_code`` and ``bad_ratio``.
    """
    d = decode_json(details, schemas.FLAT_DETAIL_SCHEMA)
    doc = F.col("doc")
    codes = decoded_codes("doc.")
    ratio = price_per_sqm("doc.rent_costs", "doc.property_size")
    cols = {
        "site": F.lit(schemas.FLAT_SITE),
        "title": doc["offer_title"],
        "url": F.col("url"),
        "image": _null_s(),
        "property_type": codes["property_type"][0].cast("string"),
        "warmmiete": doc["total_costs"],
        "kaltmiete": doc["rent_costs"],
        "nebenkosten": doc["utility_costs"],
        "heizungskosten": _null_s(),
        "kaution": doc["bond_costs"],
        "area": doc["property_size"],
        "num_rooms": doc["number_of_rooms"],
        "address": doc["street"],
        "postcode": doc["postcode"],
        "geo_latitude": doc["geo_latitude"],
        "geo_longitude": doc["geo_longitude"],
        "offer_id": doc["offer_id"],
        "balcony": doc["balcony"],
        "energy_building_year": doc["energy_building_year"],
        "kitchen_availability": codes["kitchen_availability"][0].cast("int"),
        "cellar": doc["cellar"],
        "pets_allowed": _null_s(),
        "energy_efficiency_class": doc["energy_efficiency_class"],
        "energy_consumption": doc["energy_consumption"],
        "elevator": doc["elevator"],
        "floor_level": doc["floor_level"],
        "garden": doc["garden"],
        "handicap_accessible": codes["handicap_accessible"][0].cast("int"),
        "freetext_property_description": doc["freetext_property_description"],
        "freetext_area_description": doc["freetext_area_description"],
        "freetext_other": doc["freetext_other"],
        "heating": codes["heating"][0].cast("string"),
        "preis_qm_kalt": ratio,
        "available_from_date": doc["available_from_date"],
    }
    return d.select(
        "capture_id", *keep, "malformed",
        F.lit(False).alias("missing_field"),
        F.coalesce(any_bad(codes), F.lit(False)).alias("bad_code"),
        F.lit(False).alias("missing_line"),
        ratio.isNull().alias("bad_ratio"),
        *[c.alias(n) for n, c in cols.items()],
    )


# Stored column <- targeting parameter key, for values kept as raw strings.
SECTIONED_PARAMETER_COLUMNS = {
    "warmmiete": "obj_totalRent",
    "kaltmiete": "obj_baseRent",
    "nebenkosten": "obj_serviceCharge",
    "heizungskosten": "obj_heatingCosts",
    "area": "obj_livingSpace",
    "num_rooms": "obj_noRooms",
    "postcode": "obj_zipCode",
    "offer_id": "obj_scoutId",
    "energy_building_year": "obj_yearConstructed",
    "energy_efficiency_class": "obj_energyEfficiencyClass",
    "energy_consumption": "obj_thermalChar",
    "floor_level": "obj_floor",
    "heating": "obj_heatingType",
}
# Stored amenity flag <- y/n targeting parameter key.
SECTIONED_FLAG_COLUMNS = {
    "balcony": "obj_balcony",
    "kitchen_availability": "obj_hasKitchen",
    "cellar": "obj_cellar",
    "pets_allowed": "obj_petsAllowed",
    "elevator": "obj_lift",
    "garden": "obj_garden",
    "handicap_accessible": "obj_barrierFree",
}


def sectioned_projection(details: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Sectioned detail captures as raw stored columns plus reject flags.

    Output keeps ``capture_id`` and ``keep`` and adds ``malformed``, ``missing_field``
    (sections or parameters null), ``missing_line`` and ``bad_ratio``.
    """
    d = decode_json(details, schemas.SECTIONED_DETAIL_SCHEMA)
    s = F.col("doc.sections")
    p = F.col("doc.adTargetingParameters")
    par = {k: sec.parameter(p, k) for k in schemas.PARAMETER_KEYS}
    address, missing_line = sec.section_address(s)
    location = sec.section_location(s)
    deposit, _stated = sec.section_costs(s)
    texts = sec.section_texts(s)
    ratio = price_per_sqm("try_element_at(doc.adTargetingParameters, 'obj_baseRent')",
                          "try_element_at(doc.adTargetingParameters, 'obj_livingSpace')")
    cols: dict[str, Column] = {
        "site": F.lit(schemas.SECTIONED_SITE),
        "title": sec.section_title(s),
        "url": F.col("url"),
        "image": _null_s(),
        "property_type": recode_property_type(par["obj_immotype"]),
    }
    for name in ("warmmiete", "kaltmiete", "nebenkosten", "heizungskosten"):
        cols[name] = par[SECTIONED_PARAMETER_COLUMNS[name]]
    cols["kaution"] = deposit
    cols["area"] = par["obj_livingSpace"]
    cols["num_rooms"] = par["obj_noRooms"]
    cols["address"] = address
    cols["postcode"] = par["obj_zipCode"]
    cols["geo_latitude"] = location["lat"]
    cols["geo_longitude"] = location["lng"]
    cols["offer_id"] = par["obj_scoutId"]
    cols["balcony"] = yes_no_flag(par["obj_balcony"])
    cols["energy_building_year"] = par["obj_yearConstructed"]
    for name in ("kitchen_availability", "cellar", "pets_allowed"):
        cols[name] = yes_no_flag(par[SECTIONED_FLAG_COLUMNS[name]])
    cols["energy_efficiency_class"] = par["obj_energyEfficiencyClass"]
    cols["energy_consumption"] = par["obj_thermalChar"]
    cols["elevator"] = yes_no_flag(par["obj_lift"])
    cols["floor_level"] = par["obj_floor"]
    cols["garden"] = yes_no_flag(par["obj_garden"])
    cols["handicap_accessible"] = yes_no_flag(par["obj_barrierFree"])
    cols["freetext_property_description"] = texts["property_description"]
    cols["freetext_area_description"] = texts["area_description"]
    cols["freetext_other"] = texts["other"]
    cols["heating"] = par["obj_heatingType"]
    cols["preis_qm_kalt"] = ratio
    cols["available_from_date"] = sec.section_availability(s)
    assert list(cols) == schemas.RENTAL_COLUMNS
    return d.select(
        "capture_id", *keep, "malformed",
        (s.isNull() | p.isNull()).alias("missing_field"),
        F.lit(False).alias("bad_code"),
        missing_line.alias("missing_line"),
        ratio.isNull().alias("bad_ratio"),
        *[c.alias(n) for n, c in cols.items()],
    )


def projection_rejected(df: DataFrame) -> Column:
    """True for rows a projection leaves out (malformed or a flagged field)."""
    return (F.col("malformed") | F.col("missing_field") | F.col("bad_code")
            | F.col("missing_line") | F.col("bad_ratio"))


def project_flat_offer(details: DataFrame) -> DataFrame:
    """Accepted flat payloads as the 34 columns before cleaning."""
    p = flat_projection(details)
    return p.where(~projection_rejected(p)).select(*schemas.RENTAL_COLUMNS)


def project_sectioned_offer(details: DataFrame) -> DataFrame:
    """Accepted sectioned payloads as the 34 columns before cleaning."""
    p = sectioned_projection(details)
    return p.where(~projection_rejected(p)).select(*schemas.RENTAL_COLUMNS)


def conform_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Align rows to a declared field list.

    Declared fields the rows lack become typed nulls; a column that is not
    declared is an error rather than being dropped silently.
    """
    declared = [f.name for f in schema.fields]
    extra = [c for c in df.columns if c not in declared]
    if extra:
        raise ValueError(f"undeclared columns: {extra}")
    present = set(df.columns)
    return df.select(*[
        (F.col(f.name).cast(f.dataType) if f.name in present else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in schema.fields
    ])
