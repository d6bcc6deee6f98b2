"""Column expressions used across the jobs; all run inside the JVM."""

from mietwerk.functions.literals import (
    decode_code,
    default_rooms,
    first_token,
    price_per_sqm,
    recode_property_type,
    run_stamp,
    strict_offer_id,
    strip_ws,
    to_double,
    to_int,
    yes_no_flag,
    zero_fill,
)

__all__ = [
    "decode_code", "default_rooms", "first_token", "price_per_sqm",
    "recode_property_type", "run_stamp", "strict_offer_id", "strip_ws",
    "to_double", "to_int", "yes_no_flag", "zero_fill",
]
