"""Decoding of JSON response bodies into declared structs.

A body is *malformed* when it is null, empty, not valid JSON, or valid JSON
that is not an object (``[]``, ``null``, ``"text"``, ``3``).  Leaves are
declared as strings, so a JSON number arrives as its decimal text
(``1.50`` reads as ``'1.5'``) and ``true`` as ``'true'``.

``from_json`` marks a record corrupt both for invalid JSON and for a nested
value of an unexpected type.  Only in the second, rare case is the body still
an object; a second, schema-free parse (evaluated only for corrupt records)
tells the two apart, so type drift inside a payload never reads as a
malformed body.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mietwerk import schemas

_OPTIONS = {"columnNameOfCorruptRecord": schemas.CORRUPT_COLUMN, "mode": "PERMISSIVE", "allowSingleQuotes": "false"}


def parse_body(body: Column, schema: T.StructType) -> Column:
    """``from_json`` with a corrupt-record column (the schema must declare it)."""
    return F.from_json(body, schema, _OPTIONS)


def _ends_there(body: Column) -> Column:
    """True unless something stands behind the first JSON value, where ``from_json`` stops to read."""
    alone = F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1
    return F.endswith(F.rtrim(body, F.lit(" \t\r\n")), F.lit("}")) & F.coalesce(alone, F.lit(False))


def as_object(body: Column) -> Column:
    """The members of a JSON object as text; null for any other body."""
    members = F.from_json(body, T.MapType(T.StringType(), T.StringType()), {"allowSingleQuotes": "false"})
    return F.when(_ends_there(body), members)


def is_malformed(parsed: Column, body: Column) -> Column:
    """True when the body is not a JSON object (see module docstring)."""
    return parsed.isNull() | ~_ends_there(body) | (parsed[schemas.CORRUPT_COLUMN].isNotNull() & as_object(body).isNull())


def decode_json(df: DataFrame, schema: T.StructType, body: str = "body", out: str = "doc") -> DataFrame:
    """Adds ``out`` (the parsed struct, null when malformed) and ``malformed``.

    The parse is placed in a projection that also holds the (non-deterministic)
    partition id.  Catalyst does not push filters through such a projection,
    so a later filter on a decoded field reads the parsed struct instead of
    being rewritten into a second parse of the body below it.
    """
    parsed = parse_body(F.col(body), schema)
    # Always false, but keeps the partition id alive so the barrier is not pruned.
    barrier = F.col("_decode_task") < 0
    return (
        df.select("*", parsed.alias("_parsed"), F.spark_partition_id().alias("_decode_task"))
        .withColumn("malformed", is_malformed(F.col("_parsed"), F.col(body)) | barrier)
        .withColumn(out, F.when(~F.col("malformed"), F.col("_parsed")))
        .drop("_parsed", "_decode_task")
    )


# Large and small JSON numbers as the parser writes them: 1.23456785E7, 1.0E-4.
_EXPONENT_FORM = r"^(-?)(\\d)[.](\\d+)E(-?\\d+)$"


def plain_numbers_sql(values: str, body: str) -> str:
    """SQL for the array ``values`` with numbers in exponent form as decimal text.

    A text that stands in quotation marks in ``body`` is a string and stays as it is.
    """
    part = f"regexp_extract(v, '{_EXPONENT_FORM}', %d)"
    digits = f"concat({part % 2}, rtrim('0', {part % 3}))"
    places = f"cast({part % 4} as int)"
    small = f"concat('0.', repeat('0', -{places} - 1), {digits})"
    large = (f"concat(rpad(substr({digits}, 1, {places} + 1), {places} + 1, '0'), '.',"
             f" coalesce(nullif(substr({digits}, {places} + 2), ''), '0'))")
    plain = f"concat({part % 1}, if({places} < 0, {small}, {large}))"
    return (f"transform({values}, v -> if(contains(v, 'E') and v rlike '{_EXPONENT_FORM}'"
            f" and not contains({body}, concat('\"', v, '\"')), {plain}, v))")


def decode_flat_details(details: DataFrame) -> DataFrame:
    """Flat detail bodies as ``capture_id, malformed`` and the 28 string fields."""
    d = decode_json(details, schemas.FLAT_DETAIL_SCHEMA)
    values = "array(" + ", ".join(f"doc.{n}" for n in schemas.FLAT_DETAIL_FIELDS) + ")"
    return d.select("capture_id", "malformed", F.expr(plain_numbers_sql(values, "body")).alias("values")).select(
        "capture_id", "malformed", *[F.col("values")[i].alias(n) for i, n in enumerate(schemas.FLAT_DETAIL_FIELDS)])


def decode_sectioned_details(details: DataFrame) -> DataFrame:
    """Sectioned detail bodies as ``capture_id, malformed, sections, params``."""
    d = decode_json(details, schemas.SECTIONED_DETAIL_SCHEMA)
    return d.select(
        "capture_id", "malformed",
        F.col("doc.sections").alias("sections"),
        F.expr("map_from_arrays(map_keys(doc.adTargetingParameters), "
               + plain_numbers_sql("map_values(doc.adTargetingParameters)", "body") + ")").alias("params"),
    )


def malformed_captures(captures: DataFrame) -> DataFrame:
    """Captures whose body is not a JSON object, as rejects ``malformed_body``.

    Only the malformed test runs here, so the body is parsed without a schema.
    """
    return (
        captures.where(as_object(F.col("body")).isNull())
        .select("capture_id", "site", "kind", "url", F.lit("malformed_body").alias("reason"))
        .dropDuplicates(["capture_id"])
    )
