"""Declared schemas: the stored rental row, the HTML listing row and payloads.

Every JSON leaf is declared as a string: values are coerced later by the
narrow literal rules in :mod:`mietwerk.functions.literals`, because a typed
``from_json`` field silently turns the JSON string ``"3"`` into null.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, D, I, L = T.StringType(), T.DoubleType(), T.IntegerType(), T.LongType()

# The 34 stored columns of a rental offer, in stored order.
RENTAL_FIELDS: list[tuple[str, T.DataType]] = [
    ("site", S), ("title", S), ("url", S), ("image", S), ("property_type", S),
    ("warmmiete", D), ("kaltmiete", D), ("nebenkosten", D), ("heizungskosten", D),
    ("kaution", S), ("area", D), ("num_rooms", D), ("address", S), ("postcode", I),
    ("geo_latitude", D), ("geo_longitude", D), ("offer_id", L),
    ("balcony", I), ("energy_building_year", I), ("kitchen_availability", I),
    ("cellar", I), ("pets_allowed", I), ("energy_efficiency_class", S),
    ("energy_consumption", S), ("elevator", I), ("floor_level", I), ("garden", I),
    ("handicap_accessible", I), ("freetext_property_description", S),
    ("freetext_area_description", S), ("freetext_other", S), ("heating", S),
    ("preis_qm_kalt", D), ("available_from_date", S),
]
RENTAL_COLUMNS = [n for n, _ in RENTAL_FIELDS]
RENTAL_SCHEMA = T.StructType([T.StructField(n, t) for n, t in RENTAL_FIELDS])

# The stored table adds a store row id in front of the 34 columns.
STORED_SCHEMA = T.StructType([T.StructField("id", L)] + list(RENTAL_SCHEMA.fields))
STORED_COLUMNS = ["id"] + RENTAL_COLUMNS

# The 21 string fields of an HTML listing row, in declared order.
HTML_LISTING_COLUMNS = [
    "title", "url", "image", "address", "warmmiete", "kaltmiete", "nebenkosten",
    "kaution", "area", "num_rooms", "facts", "keywords", "heizkosten", "parking",
    "building_year", "text_summary", "text_description", "text_ausstattung",
    "text_lage", "text_sonstiges", "online_id",
]
HTML_LISTING_SCHEMA = T.StructType([T.StructField(n, S) for n in HTML_LISTING_COLUMNS])

# Capture table read by every job: one row per capture record.
CAPTURE_SCHEMA = T.StructType([
    T.StructField("capture_id", L), T.StructField("site", S), T.StructField("kind", S),
    T.StructField("url", S), T.StructField("body", S),
    T.StructField("fetched_at", T.TimestampType()),
])
API_CAPTURE_SCHEMA = CAPTURE_SCHEMA
PAGE_CAPTURE_SCHEMA = T.StructType([
    T.StructField("capture_id", L), T.StructField("site", S), T.StructField("kind", S),
    T.StructField("url", S), T.StructField("html", S),
    T.StructField("fetched_at", T.TimestampType()),
])

GAZETTEER_SCHEMA = T.StructType([
    T.StructField("postal_code", S), T.StructField("place_name", S),
    T.StructField("state_name", S), T.StructField("latitude", D),
    T.StructField("longitude", D), T.StructField("accuracy", I),
])

SEARCH_SCHEMA = T.StructType([
    T.StructField("search_id", L), T.StructField("site", S), T.StructField("base_url", S),
    T.StructField("dim_param", S), T.StructField("dim_values", T.ArrayType(S)),
    T.StructField("fixed_params", S), T.StructField("size_param", S),
    T.StructField("page_size", I), T.StructField("page_param", S), T.StructField("pages", I),
])

# The 28 fields of a flat-site detail payload.
FLAT_DETAIL_FIELDS = [
    "offer_id", "offer_title", "category", "total_costs", "rent_costs", "utility_costs",
    "bond_costs", "property_size", "number_of_rooms", "street", "postcode",
    "geo_latitude", "geo_longitude", "available_from_date",
    "freetext_property_description", "freetext_area_description", "freetext_other",
    "floor_level", "kitchen_availability", "balcony", "garden", "cellar", "heating",
    "elevator", "energy_building_year", "energy_efficiency_class",
    "energy_consumption", "handicap_accessible",
]

CORRUPT_COLUMN = "_corrupt_body"


def _with_corrupt(fields: list[T.StructField]) -> T.StructType:
    return T.StructType(fields + [T.StructField(CORRUPT_COLUMN, S)])


FLAT_DETAIL_SCHEMA = _with_corrupt([T.StructField(n, S) for n in FLAT_DETAIL_FIELDS])

FLAT_LIST_SCHEMA = _with_corrupt([
    T.StructField("_embedded", T.StructType([
        T.StructField("offers", T.ArrayType(T.StructType([
            T.StructField("offer_id", S), T.StructField("offer_title", S)]))),
    ])),
])

MARKER_LIST_SCHEMA = _with_corrupt([
    T.StructField("markers", T.ArrayType(T.StructType([
        T.StructField("objects", T.ArrayType(T.StructType([T.StructField("id", S)]))),
    ]))),
])

SECTION_TYPE = T.StructType([
    T.StructField("type", S), T.StructField("title", S), T.StructField("text", S),
    T.StructField("location", T.StructType([T.StructField("lat", S), T.StructField("lng", S)])),
    T.StructField("addressLine1", S), T.StructField("addressLine2", S),
    T.StructField("attributes", T.ArrayType(T.StructType([
        T.StructField("label", S), T.StructField("text", S)]))),
])

SECTIONED_DETAIL_SCHEMA = _with_corrupt([
    T.StructField("sections", T.ArrayType(SECTION_TYPE)),
    T.StructField("adTargetingParameters", T.MapType(S, S)),
])

# The 21 targeting-parameter keys of a sectioned detail payload.
PARAMETER_KEYS = [
    "obj_totalRent", "obj_baseRent", "obj_serviceCharge", "obj_heatingCosts",
    "obj_livingSpace", "obj_noRooms", "obj_zipCode", "obj_balcony",
    "obj_yearConstructed", "obj_scoutId", "obj_hasKitchen", "obj_cellar",
    "obj_petsAllowed", "obj_energyEfficiencyClass", "obj_lift", "obj_thermalChar",
    "obj_floor", "obj_garden", "obj_barrierFree", "obj_heatingType", "obj_immotype",
]

# Site names as they appear in the capture tables.
FLAT_SITE = "wg-gesucht"
SECTIONED_SITE = "immoscout"
HTML_SITE = "immowelt"
PROXY_SITE = "proxy-list"
API_SITES = (FLAT_SITE, SECTIONED_SITE)
