"""Sink round trips into fresh folders, and jobs against their DuckDB statements."""

import datetime
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from mietwerk import schemas
from mietwerk.plans import catalog, expected_sql
from mietwerk.sinks import writers


def test_json_and_csv_feeds_round_trip(spark, scratch):
    # Listing rows made up for the test, with a comma, quotes, a line break and Unicode.
    rows = [tuple(f"{c} \"q\", ü\nx" if c == "text_lage" else (None if c == "image" else c)
                  for c in schemas.HTML_LISTING_COLUMNS)]
    df = spark.createDataFrame(rows, schemas.HTML_LISTING_SCHEMA)
    ts = datetime.datetime(2026, 3, 2, 7, 5, tzinfo=datetime.timezone.utc)
    jp = writers.write_json_feed(spark, df, os.path.join(scratch, "json"), ts)
    cp = writers.write_csv_feed(spark, df, os.path.join(scratch, "csv"), ts)
    assert jp.endswith("260302_0705") and cp.endswith("260302_0705")
    assert writers.read_json_feed(spark, jp, schemas.HTML_LISTING_SCHEMA).collect() == df.collect()
    assert writers.read_csv_feed(spark, cp, schemas.HTML_LISTING_SCHEMA).collect() == df.collect()
    empty = spark.createDataFrame([], schemas.HTML_LISTING_SCHEMA)
    assert writers.write_json_feed(spark, empty, os.path.join(scratch, "json2"), ts) is None
    assert not os.path.exists(os.path.join(scratch, "json2"))


def test_run_snapshot_replaces_only_its_run(spark, scratch):
    base = spark.createDataFrame([("wg-gesucht", "u1"), ("immoscout", "u2")], "site string, url string")
    rows = base.select(*[(base[c] if c in ("site", "url") else F.lit(None).cast(t)).alias(c)
                         for c, t in schemas.RENTAL_FIELDS])
    root = os.path.join(scratch, "snap")
    t1 = datetime.datetime(2026, 3, 2, 7, 5, tzinfo=datetime.timezone.utc)
    t2 = datetime.datetime(2026, 3, 3, 7, 5, tzinfo=datetime.timezone.utc)
    writers.write_run_snapshot(spark, rows, root, t1)
    writers.write_run_snapshot(spark, rows, root, t2)
    writers.write_run_snapshot(spark, rows.where("site = 'immoscout'"), root, t2)
    got = sorted((r.site, r.run) for r in writers.read_run_snapshot(spark, root).collect())
    # The repeated run has no rows of the other site any more.
    assert got == [("immoscout", "260302_0705"), ("immoscout", "260303_0705"), ("wg-gesucht", "260302_0705")]


def _duck(root):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ("api_captures", "page_captures", "rentals", "gazetteer", "searches"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(root, t + '.parquet')}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return "NaN" if v != v else round(v, 9)
    if isinstance(v, datetime.datetime):
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(v)
    return v


@pytest.mark.parametrize("name", sorted(expected_sql.all_sql()))
@pytest.mark.parametrize("which", ["small", "odd"])
def test_jobs_match_their_sql(spark, request, name, which):
    root = request.getfixturevalue(which)
    con = _duck(root)
    want = sorted((tuple(_norm(v) for v in r) for r in con.execute(expected_sql.all_sql()[name]).fetchall()), key=repr)
    got = sorted((tuple(_norm(v) for v in r) for r in getattr(catalog, name)(spark, root).collect()), key=repr)
    assert got == want
