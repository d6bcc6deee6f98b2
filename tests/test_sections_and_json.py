"""Body decoding and the ordered section rules, on payloads made up for the tests."""

import json

from pyspark.sql import functions as F

from mietwerk import schemas
from mietwerk.operators import sections as sec
from mietwerk.sources.json_bodies import decode_json


def _decode(spark, bodies, schema):
    df = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "capture_id long, body string")
    return decode_json(df, schema).orderBy("capture_id")


def test_malformed_bodies(spark):
    bodies = [None, "", "[]", "null", "3", '"x"', "<html>busy</html>", '{"offer_id": "1', "{}",
              '{"offer_id": 7, "offer_title": "T", "rent_costs": 1.50, "balcony": true}']
    rows = _decode(spark, bodies, schemas.FLAT_DETAIL_SCHEMA).collect()
    assert [r.malformed for r in rows] == [True] * 8 + [False, False]
    last = rows[-1].doc
    assert (last.offer_id, last.rent_costs, last.balcony) == ("7", "1.5", "true")


def test_nested_type_drift_is_not_malformed(spark):
    body = json.dumps({"sections": [{"type": "TITLE", "title": "A", "location": "not an object"}],
                       "adTargetingParameters": {"obj_scoutId": "1"}})
    row = _decode(spark, [body], schemas.SECTIONED_DETAIL_SCHEMA).first()
    assert row.malformed is False


def _sections(spark, secs):
    body = json.dumps({"sections": secs, "adTargetingParameters": {}})
    return _decode(spark, [body], schemas.SECTIONED_DETAIL_SCHEMA).select(F.col("doc.sections").alias("s"))


def test_location_and_address_from_different_map_sections(spark):
    df = _sections(spark, [
        {"type": "MAP", "location": {"lat": "52.5", "lng": "13.4"}, "addressLine1": "a", "addressLine2": "b"},
        {"type": "MAP", "addressLine1": sec.ADDRESS_PLACEHOLDER, "addressLine2": "10115 Berlin"},
    ])
    address, missing = sec.section_address(F.col("s"))
    loc = sec.section_location(F.col("s"))
    r = df.select(address, missing, loc["lat"], loc["lng"]).first()
    assert tuple(r) == (" 10115 Berlin", False, "52.5", "13.4")


def test_null_address_line_flags(spark):
    df = _sections(spark, [{"type": "MAP", "addressLine1": "x", "addressLine2": None},
                           {"type": "MAP", "addressLine1": "a", "addressLine2": "b"}])
    address, missing = sec.section_address(F.col("s"))
    assert tuple(df.select(address, missing).first()) == (None, True)


def test_costs_availability_and_texts(spark):
    df = _sections(spark, [
        {"type": "ATTRIBUTE_LIST", "title": "Kosten", "attributes": [
            {"label": "Kaution", "text": "1"}, {"label": "Preis/m²", "text": "10 €"},
            {"label": "Deposit", "text": "2"}]},
        {"type": "ATTRIBUTE_LIST", "title": "Main criteria", "attributes": [
            {"label": "Vacant from", "text": "sofort"}, {"label": "Bezugsfrei ab", "text": "later"}]},
        {"type": "ATTRIBUTE_LIST", "title": "Hauptkriterien", "attributes": [{"label": "Etage", "text": "2"}]},
        {"type": "TEXT_AREA", "title": "Ausstattung und Lage", "text": "furn"},
        {"type": "TEXT_AREA", "title": "Lage", "text": "area1"},
        {"type": "TEXT_AREA", "title": "Location", "text": "area2"},
        {"type": "TITLE", "title": "first"}, {"type": "TITLE", "title": "second"},
    ])
    deposit, price = sec.section_costs(F.col("s"))
    texts = sec.section_texts(F.col("s"))
    r = df.select(deposit, price, sec.section_availability(F.col("s")), texts["furnishing"],
                  texts["area_description"], texts["property_description"], sec.section_title(F.col("s"))).first()
    assert tuple(r) == ("2", "10 €", "sofort", "furn", "area2", None, "second")
