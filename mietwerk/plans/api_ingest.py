"""Ingest of the two JSON APIs: list captures and detail captures to stored rows.

One DataFrame plan per run::

    list captures -> entries -> frontier (minus swaps, bad ids, stored offers)
    detail captures -> first seen per URL --\\
    frontier ---------------------------------> attach -> decode + project
        -> coerce, flag (first failing reason) -> postcode lookup -> accepted | rejects

Shuffles: the per-URL reduction of list entries, the per-URL first-seen
reduction of detail captures (both with map-side partial aggregation), the
anti-join against stored ids (adaptive execution picks broadcast or
sort-merge from measured sizes and splits skewed partitions) and the
frontier/capture join.  The postcode table is broadcast behind a row-count
check.  Bodies cross one shuffle, already reduced to one per URL and task.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mietwerk import schemas
from mietwerk.operators import cleaning, listings, projection


@dataclass
class ApiRun:
    """The inputs of one API ingest run (stored offers as read at its start).

    ``staged_entries``, when given, replaces the list entries decoded from
    ``captures`` (a stream keeps its entries in a log of its own).
    """

    captures: DataFrame
    stored: DataFrame
    gazetteer: DataFrame
    staged_entries: DataFrame | None = None

    def entries(self) -> DataFrame:
        if self.staged_entries is not None:
            return self.staged_entries
        return listings.list_entries(self.captures)

    def known(self) -> DataFrame:
        return listings.known_ids(self.stored)

    def frontier(self) -> DataFrame:
        return listings.crawl_frontier(self.entries(), self.known())

    def firsts(self) -> DataFrame:
        return listings.first_seen_details(
            self.captures.where(F.col("site").isin(list(schemas.API_SITES))))

    def attached(self) -> DataFrame:
        return listings.attach_details(self.frontier(), self.firsts())

    def places(self) -> DataFrame:
        return cleaning.gazetteer_by_postcode(self.gazetteer)


def projected_offers(attached: DataFrame, site: str) -> DataFrame:
    """Projection with reject flags for one site's attached detail captures."""
    rows = attached.where(F.col("site") == site)
    if site == schemas.FLAT_SITE:
        return projection.flat_projection(rows)
    return projection.sectioned_projection(rows)


def assess_site(run: ApiRun, site: str) -> DataFrame:
    """Every fetched frontier URL of ``site`` with ``reason`` (null = accepted)."""
    return cleaning.assess(projected_offers(run.attached(), site), run.places())


def assess_all(run: ApiRun, sites: tuple[str, ...] = schemas.API_SITES) -> DataFrame:
    return reduce(DataFrame.unionByName, [assess_site(run, s) for s in sites])


def accepted_rows(assessed: DataFrame) -> DataFrame:
    return cleaning.to_stored_columns(assessed.where(F.col("reason").isNull()))


def ingest_flat_api(run: ApiRun) -> DataFrame:
    """New, cleaned rows of the flat site (one per fetched frontier URL)."""
    return accepted_rows(assess_site(run, schemas.FLAT_SITE))


def ingest_sectioned_api(run: ApiRun) -> DataFrame:
    """New, cleaned rows of the sectioned site (one per fetched frontier URL)."""
    return accepted_rows(assess_site(run, schemas.SECTIONED_SITE))


def ingest_all_api_sources(run: ApiRun) -> DataFrame:
    """Both API ingests against the same stored snapshot, unioned by name."""
    return cleaning.union_sources(ingest_flat_api(run), ingest_sectioned_api(run))


def split_rejects(run: ApiRun) -> DataFrame:
    """``site, url, capture_id, reason`` for every fetched frontier URL."""
    return assess_all(run).select("site", "url", "capture_id", "reason")


def list_rejects(entries: DataFrame) -> DataFrame:
    """Lost list entries: null flat titles and ids that fail the strict parse."""
    null_title = entries.where((F.col("site") == schemas.FLAT_SITE) & F.col("title").isNull()).select(
        "site", F.col("list_url").alias("url"), F.lit("missing_field").alias("reason"))
    swap = (F.col("site") == schemas.FLAT_SITE) & F.col("title").isNotNull() & listings.is_swap(F.col("title"))
    bad_id = entries.where(~swap & F.col("offer_id").isNull()).select(
        "site", F.col("list_url").alias("url"), F.lit("bad_offer_id").alias("reason"))
    return null_title.unionByName(bad_id)


# Entry-level outcomes, in the order in which they win over later ones.
ENTRY_OUTCOMES = ("missing_field", "skipped_swap", "bad_offer_id", "skipped_known")


def ingest_outcomes(run: ApiRun, group_by: tuple[str, ...] = ()) -> DataFrame:
    """How every listed offer ended, counted per ``(site, outcome)``.

    An offer key is the site plus its detail URL, or plus the raw id when no
    URL can be built.  A key with one entry that may be fetched is pending,
    rejected with a reason or accepted, whatever its other entries hold.  Any
    other key has the first of :data:`ENTRY_OUTCOMES` that one of its entries has.
    """
    e = run.entries().join(run.known().withColumn("stored", F.lit(True)), ["site", "offer_id"], "left")
    flat = F.col("site") == schemas.FLAT_SITE
    title_low = F.lower(F.col("title"))
    swap_hit = F.lit(False)
    for t in listings.SWAP_TERMS:
        swap_hit = swap_hit | title_low.contains(t)
    rank = (
        F.when(flat & F.col("title").isNull(), F.lit(1))
        .when(flat & swap_hit, F.lit(2))
        .when(F.col("offer_id").isNull(), F.lit(3))
        .when(F.col("stored").isNotNull(), F.lit(4))
        .otherwise(F.lit(0))
    )
    raw_key = F.when(F.col("url").isNull(), F.col("raw_id"))
    extra = [c for c in group_by if c in e.columns]
    keys = (
        e.select("site", "url", raw_key.alias("raw_key"), rank.alias("rank"), *extra)
        .groupBy("site", "url", "raw_key", *extra).agg(F.min("rank").alias("rank"))
    )
    fetched = split_rejects(run).select("site", "url", F.coalesce("reason", F.lit("accepted")).alias("fetch_outcome"))
    labels = F.array(*[F.lit(o) for o in ENTRY_OUTCOMES])
    outcome = (
        F.when(F.col("rank") > 0, F.get(labels, F.col("rank") - 1))
        .when(F.col("fetch_outcome").isNull(), F.lit("pending"))
        .otherwise(F.col("fetch_outcome"))
    )
    return (
        keys.join(fetched, ["site", "url"], "left")
        .groupBy("site", outcome.alias("outcome"), *extra).agg(F.count(F.lit(1)).alias("n"))
    )


def run_and_store(spark, run: ApiRun, store: str, rejects: str, work: str | None = None,
                  sites: tuple[str, ...] = schemas.API_SITES) -> DataFrame:
    """Assess once, append accepted rows to ``store`` and write the rejects.

    The assessed offers are written once to a staging table next to the
    rejects, which cuts the lineage: both sinks and the returned rows read that
    table instead of parsing the bodies again.  Returns the accepted rows.
    """
    import os

    from mietwerk.sinks import writers

    staging = os.path.join(work or os.path.dirname(rejects), "assessed")
    cols = ["site", "url", "capture_id", "reason"] + [c for c in schemas.RENTAL_COLUMNS if c not in ("site", "url")]
    assess_all(run, sites).select(*cols).write.mode("errorifexists").parquet(staging)
    assessed = spark.read.parquet(staging)
    accepted = accepted_rows(assessed)
    writers.append_rentals(spark, accepted, store)
    writers.write_rejects(assessed.where(F.col("reason").isNotNull()), rejects)
    return accepted
