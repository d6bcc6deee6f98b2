"""Values that once came out wrong: odd JSON, white space, time zones, deep pages, partial streams."""

import datetime
import os

from pyspark.sql import functions as F

from mietwerk import schemas
from mietwerk.functions.literals import run_stamp, utc_day
from mietwerk.operators import html_tree, listings
from mietwerk.plans import api_ingest
from mietwerk.sinks import writers
from mietwerk.sources.json_bodies import decode_flat_details, decode_sectioned_details, malformed_captures
from mietwerk.streaming import ingest_stream

NIGHT = datetime.datetime(2026, 3, 2, 2, 5, tzinfo=datetime.timezone.utc)


def test_stamps_and_days_are_utc_in_any_session(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = spark.createDataFrame([(NIGHT,), (None,)], "t timestamp").select(run_stamp("t"), utc_day("t")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert tuple(row[0]) == ("260302_0205", datetime.date(2026, 3, 2)) and tuple(row[1]) == (None, None)


def test_only_whole_json_objects_are_valid(spark):
    # Bodies made up for the test.
    bodies = ["{\'offer_id\':\'1\'}", '{"offer_id":"1"} trailing', '{"offer_id":"1"}\n ', "[]", None]
    df = spark.createDataFrame([(i, "wg-gesucht", "detail", "u", b) for i, b in enumerate(bodies)], "capture_id long, site string, kind string, url string, body string")
    assert {r.capture_id for r in malformed_captures(df).collect()} == {0, 1, 3, 4}


def test_csv_feed_keeps_outer_spaces(spark, scratch):
    fields = [f.name for f in schemas.HTML_LISTING_SCHEMA.fields]
    df = spark.range(1).select(*[F.lit(" x ").alias(c) for c in fields])
    path = writers.write_csv_feed(spark, df, os.path.join(scratch, "csv"), NIGHT)
    assert set(writers.read_csv_feed(spark, path, schemas.HTML_LISTING_SCHEMA).first()) == {" x "}


def test_entry_without_title_and_with_bad_id_has_both_rejects(spark):
    entries = spark.createDataFrame([(schemas.FLAT_SITE, "l", None, None)], "site string, list_url string, title string, offer_id long")
    assert sorted(r.reason for r in api_ingest.list_rejects(entries).collect()) == ["bad_offer_id", "missing_field"]


def test_deep_pages_have_texts():
    node = root = html_tree.Node("b", {}, None)
    for _ in range(5000):
        node.children.append(html_tree.Node("b", {}, None))
        node = node.children[0]
    node.children.append("deep")
    assert list(root.texts()) == ["deep"]


def test_newest_offers_read_no_body(spark, small):
    from mietwerk.plans import catalog

    plan = catalog.newest_offers(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "body" not in plan.split("ReadSchema")[-1]


def test_stream_takes_lists_and_details_in_any_order(spark, small, scratch):
    """A first batch of lists alone or details alone leaves the result as it is in one go."""
    from mietwerk.sources import tables

    captures = tables.api_captures(spark, small)
    expected = None
    for first in ("list", "detail"):
        state = ingest_stream.CaptureStreamState(spark, os.path.join(scratch, first), tables.rentals(spark, small), tables.gazetteer(spark, small), outputs=("frontier",))
        state.process(captures.where(F.col("kind") == first), 0)
        state.process(captures.where(F.col("kind") != first), 1)
        got = sorted(map(str, ingest_stream.frontier_rows(state).collect()))
        expected = expected or sorted(map(str, listings.crawl_frontier(listings.list_entries(captures), listings.known_ids(tables.rentals(spark, small))).select("site", "url", "offer_id", "parent_url", "listings").collect()))
        assert got == expected


def test_large_and_small_json_numbers_are_decimal_text(spark):
    # A body made up for the test; the offer's title is a string that only looks like such a number.
    body = '{"rent_costs":12345678.5,"bond_costs":0.0001,"total_costs":-10000000.0,"utility_costs":1.50,"floor_level":3,"offer_title":"1.5E9"}'
    df = spark.createDataFrame([(1, body), (2, "[]")], "capture_id long, body string")
    got = {r.capture_id: r for r in decode_flat_details(df).collect()}
    assert [got[1][c] for c in ("rent_costs", "bond_costs", "total_costs", "utility_costs", "floor_level", "offer_title", "street")] == [
        "12345678.5", "0.0001", "-10000000.0", "1.5", "3", "1.5E9", None]
    assert got[2].malformed and got[2].rent_costs is None
    params = decode_sectioned_details(spark.createDataFrame([(1, '{"adTargetingParameters":{"a":0.00012,"b":null}}'), (2, "{}")], df.schema)).collect()
    assert [r.params for r in params] == [{"a": "0.00012", "b": None}, None]


def test_query_strings_keep_their_names():
    doc = html_tree.parse_html("<title>a &amp; <a href=x>b</a></title><textarea><a href=y></a></textarea>"
                               "<a HREF='?a=1&copy=2&region=3&amp;b=&auml;&copy' id=q>t</a><a href=?x=&lt&y>u</a>")
    assert [a.attrs for a in doc.iter("a")] == [{"href": "?a=1&copy=2&region=3&b=ä©", "id": "q"}, {"href": "?x=<&y"}]
    assert next(doc.iter("title")).first_text() == "a & <a href=x>b</a>"
