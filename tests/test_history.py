"""Rent histories of stored offers, on captures made up for the tests."""

import glob
import json
import os
from datetime import datetime

from pyspark.sql import functions as F

from mietwerk.plans import catalog
from mietwerk.plans.history import offer_price_history
from mietwerk.session import checkpoint_root


def test_history_joins_equal_neighbours_over_days_and_keeps_returns(spark):
    def capture(i, day, hour, rent, offer="7"):
        body = json.dumps({"offer_id": offer, "total_costs": rent, "rent_costs": None})
        return (i, "wg-gesucht", "detail", f"u{offer}", body, datetime(2026, 3, day, hour))

    rows = [capture(1, 2, 9, "500"), capture(2, 2, 10, "500"), capture(2, 2, 10, "500"), capture(3, 3, 9, "500"),
            capture(4, 3, 10, "550"), capture(5, 4, 9, "500"), capture(6, 4, 10, ""), capture(7, 4, 9, "1", offer="8"),
            (8, "wg-gesucht", "detail", "u7", "[]", datetime(2026, 3, 5)), capture(9, 6, 9, "500")]
    captures = spark.createDataFrame(rows, "capture_id long, site string, kind string, url string, body string, fetched_at timestamp")
    rentals = spark.createDataFrame([("wg-gesucht", 7, 550.0, None), ("wg-gesucht", 7, 1.0, None)],
                                    "site string, offer_id long, warmmiete double, kaltmiete double")
    got = offer_price_history(captures, rentals).orderBy("step").collect()
    assert [(r.step, r.warmmiete, r.first_seen.day, r.last_seen.day, r.n_captures, r.in_store) for r in got] == [
        (1, 500.0, 2, 3, 3, False), (2, 550.0, 3, 3, 1, True), (3, 500.0, 4, 6, 2, False)]


def _written(spark, job):
    work = os.path.join(checkpoint_root(spark).removeprefix("file:"), "work", job)
    return spark.read.parquet(max(glob.glob(f"{work}/*/rejects"), key=os.path.getmtime))


def test_jobs_write_their_rejects(spark, odd):
    pages = catalog.page_completeness(spark, odd)
    assert _written(spark, "page_completeness").count() == pages.where(~F.col("complete")).count() > 0
    offers = catalog.split_rejects(spark, odd)
    assert _written(spark, "split_rejects").count() == offers.where("reason is not null").count() > 0
    catalog.crawl_frontier(spark, odd)
    lists = catalog.malformed_captures(spark, odd).where("kind = 'list'")
    assert _written(spark, "crawl_frontier").count() == lists.count() > 0
