"""Ingest of the HTML site and the proxy-list export.

Two HTML passes: one over list pages (declared ids and cards), one over the
first-seen detail page of each frontier URL.  The detail pass runs after the
frontier join, so pages nobody listed are never parsed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mietwerk import schemas
from mietwerk.operators import html_pages as hp
from mietwerk.operators import listings


@dataclass
class HtmlRun:
    pages: DataFrame

    def site_pages(self, kind: str, site: str = schemas.HTML_SITE) -> DataFrame:
        return self.pages.where((F.col("site") == site) & (F.col("kind") == kind))

    def parsed_lists(self) -> DataFrame:
        return hp.list_page_pass(listings.distinct_captures(self.site_pages("list")))

    def frontier(self) -> DataFrame:
        return hp.html_frontier(self.parsed_lists())

    def first_seen_details(self) -> DataFrame:
        return listings.dedup_captures(self.site_pages("detail"), body="html")

    def attached(self) -> DataFrame:
        f = self.frontier().select("url")
        return self.first_seen_details().join(f, "url", "inner")


def assess_html(run: HtmlRun) -> DataFrame:
    """Every attached frontier URL with its listing row and ``reason``."""
    att = run.attached()
    empty = F.col("html").isNull() | (F.length("html") == 0)
    parsed = hp.detail_page_pass(att.where(~empty))
    rows = hp.project_html_offer(parsed).withColumn(
        "reason", F.when(F.col("missing"), F.lit("missing_field")))
    bad = att.where(empty).select("url", F.lit("malformed_body").alias("reason"))
    return rows.unionByName(bad, allowMissingColumns=True)


def ingest_html_listings(run: HtmlRun) -> DataFrame:
    """Accepted listing rows: the 21 raw strings per frontier URL."""
    a = assess_html(run)
    return a.where(F.col("reason").isNull()).select(*schemas.HTML_LISTING_COLUMNS)


def html_rejects(run: HtmlRun) -> DataFrame:
    """Rejects of the HTML ingest: incomplete list pages and lost detail pages."""
    incomplete = (
        hp.page_completeness(run.parsed_lists()).where(~F.col("complete"))
        .select(F.lit(schemas.HTML_SITE).alias("site"), "url", F.lit("incomplete_page").alias("reason"))
    )
    lost = assess_html(run).where(F.col("reason").isNotNull()).select(
        F.lit(schemas.HTML_SITE).alias("site"), "url", "reason")
    return incomplete.unionByName(lost)


def proxy_lines(pages: DataFrame) -> DataFrame:
    """``capture_id, pos, line`` (``host:port``) of the captured proxy-list tables."""
    tables = listings.distinct_captures(
        pages.where((F.col("site") == schemas.PROXY_SITE) & (F.col("kind") == "table")))
    return hp.complete_pairs(hp.html_table_rows(tables))


def run_and_export(spark, run: HtmlRun, work: str, run_ts) -> DataFrame:
    """Assess the HTML pages once, write both feeds and the rejects.

    Returns the accepted listing rows, read from the staged assessment.
    """
    import os

    from mietwerk.sinks import writers

    staging = os.path.join(work, "assessed")
    assess_html(run).select(*schemas.HTML_LISTING_COLUMNS, "reason").write.mode("errorifexists").parquet(staging)
    assessed = spark.read.parquet(staging)
    rows = assessed.where(F.col("reason").isNull()).select(*schemas.HTML_LISTING_COLUMNS)
    writers.write_json_feed(spark, rows, os.path.join(work, "feeds", "json"), run_ts)
    writers.write_csv_feed(spark, rows, os.path.join(work, "feeds", "csv"), run_ts)
    rejects = assessed.where(F.col("reason").isNotNull()).select(
        F.lit(schemas.HTML_SITE).alias("site"), "url", "reason")
    incomplete = (
        hp.page_completeness(run.parsed_lists()).where(~F.col("complete"))
        .select(F.lit(schemas.HTML_SITE).alias("site"), "url", F.lit("incomplete_page").alias("reason"))
    )
    writers.write_rejects(rejects.unionByName(incomplete), os.path.join(work, "rejects"))
    return rows
