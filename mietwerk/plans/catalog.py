"""Table-level jobs: each takes ``(spark, root)`` and returns a DataFrame.

``root`` is the folder holding the input tables (``api_captures``,
``page_captures``, ``rentals``, ``gazetteer``, ``searches``, ``pages``), one
Parquet file or folder each.  Jobs that write (the stored table, feeds,
snapshots, text exports) write into a fresh folder under the session's
checkpoint directory and return what they wrote, read back.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mietwerk import schemas
from mietwerk.functions import literals as lit
from mietwerk.operators import cleaning, html_pages as hp, listings, projection, sections as sec
from mietwerk.plans import api_ingest, drift, drivers, history, html_ingest, market, refresh, stored
from mietwerk.plans.api_ingest import ApiRun
from mietwerk.plans.html_ingest import HtmlRun
from mietwerk.session import fresh_dir
from mietwerk.sinks import writers
from mietwerk.sources import json_bodies, tables

FLAT, SECT = schemas.FLAT_SITE, schemas.SECTIONED_SITE


def api_run(spark: SparkSession, root: str, site: str | None = None) -> ApiRun:
    return ApiRun(_captures(spark, root, site), tables.rentals(spark, root), tables.gazetteer(spark, root))


def html_run(spark: SparkSession, root: str) -> HtmlRun:
    return HtmlRun(tables.page_captures(spark, root))


def _captures(spark, root, site=None, kind=None) -> DataFrame:
    df = tables.api_captures(spark, root)
    if site is not None:
        df = df.where(F.col("site") == site)
    if kind is not None:
        df = df.where(F.col("kind") == kind)
    return df


def _distinct(df: DataFrame) -> DataFrame:
    return listings.distinct_captures(df)


# ------------------------------------------------------------------ sources

def scan_captures(spark: SparkSession, root: str) -> DataFrame:
    return tables.scan_captures(spark, tables.table_path(root, "api_captures"),
                                tables.table_path(root, "page_captures"))


def scan_rentals(spark: SparkSession, root: str) -> DataFrame:
    return tables.rentals(spark, root)


def decode_flat_details(spark: SparkSession, root: str) -> DataFrame:
    return json_bodies.decode_flat_details(_distinct(_captures(spark, root, FLAT, "detail")))


def decode_sectioned_details(spark: SparkSession, root: str) -> DataFrame:
    return json_bodies.decode_sectioned_details(_distinct(_captures(spark, root, SECT, "detail")))


def malformed_captures(spark: SparkSession, root: str) -> DataFrame:
    return json_bodies.malformed_captures(
        _captures(spark, root).where(F.col("site").isin(list(schemas.API_SITES))))


# ---------------------------------------------------------- lists, frontier

def unnest_flat_offers(spark: SparkSession, root: str) -> DataFrame:
    return listings.unnest_flat_offers(_distinct(_captures(spark, root, FLAT, "list")))


def unnest_markers(spark: SparkSession, root: str) -> DataFrame:
    return listings.unnest_markers(_distinct(_captures(spark, root, SECT, "list")))


def detail_urls(spark: SparkSession, root: str) -> DataFrame:
    e = listings.list_entries(tables.api_captures(spark, root))
    return e.select("site", "capture_id", "pos", "raw_id", "url")


def drop_swap_offers(spark: SparkSession, root: str) -> DataFrame:
    return listings.drop_swap_offers(unnest_flat_offers(spark, root))


def only_new_offers(spark: SparkSession, root: str) -> DataFrame:
    run = api_run(spark, root)
    pairs = listings.usable_entries(run.entries()).select("site", "offer_id").distinct()
    return listings.only_new_offers(pairs, run.known())


def crawl_frontier(spark: SparkSession, root: str) -> DataFrame:
    """Detail URLs to fetch; list captures that are no JSON object are written as rejects."""
    run = api_run(spark, root)
    lists = run.captures.where(F.col("site").isin(list(schemas.API_SITES)) & (F.col("kind") == "list"))
    _store_rejects(spark, json_bodies.malformed_captures(lists), "crawl_frontier")
    return run.frontier()


def pending_detail_urls(spark: SparkSession, root: str) -> DataFrame:
    run = api_run(spark, root)
    return listings.pending_detail_urls(run.frontier(), run.captures)


def dedup_captures(spark: SparkSession, root: str) -> DataFrame:
    return listings.first_seen_details(tables.api_captures(spark, root))


def attach_details(spark: SparkSession, root: str) -> DataFrame:
    return api_run(spark, root).attached()


def page_yield(spark: SparkSession, root: str) -> DataFrame:
    run = api_run(spark, root)
    return listings.page_yield(run.entries(), listings.object_list_pages(run.captures), run.known())


def newest_offers(spark: SparkSession, root: str) -> DataFrame:
    details = tables.api_captures(spark, root).where(F.col("site").isin(list(schemas.API_SITES)) & (F.col("kind") == "detail"))
    firsts = listings.dedup_captures(details, body=None)
    return listings.newest_offers(firsts, 100)


def search_grid(spark: SparkSession, root: str) -> DataFrame:
    return listings.search_grid(tables.searches(spark, root))


# ------------------------------------------------------------ sectioned body

def _sectioned_docs(spark, root) -> DataFrame:
    d = decode_sectioned_details(spark, root)
    return d.where(~F.col("malformed"))


def section_title(spark: SparkSession, root: str) -> DataFrame:
    return _sectioned_docs(spark, root).select("capture_id", sec.section_title(F.col("sections")).alias("title"))


def section_location(spark: SparkSession, root: str) -> DataFrame:
    loc = sec.section_location(F.col("sections"))
    return _sectioned_docs(spark, root).select("capture_id", loc["lat"].alias("lat"), loc["lng"].alias("lng"))


def section_address(spark: SparkSession, root: str) -> DataFrame:
    address, missing = sec.section_address(F.col("sections"))
    return _sectioned_docs(spark, root).select("capture_id", address.alias("address"), missing.alias("missing_line"))


def section_costs(spark: SparkSession, root: str) -> DataFrame:
    deposit, price = sec.section_costs(F.col("sections"))
    return _sectioned_docs(spark, root).select("capture_id", deposit.alias("deposit"),
                                               price.alias("stated_price_sqm"))


def section_availability(spark: SparkSession, root: str) -> DataFrame:
    return _sectioned_docs(spark, root).select(
        "capture_id", sec.section_availability(F.col("sections")).alias("available_from"))


def section_texts(spark: SparkSession, root: str) -> DataFrame:
    t = sec.section_texts(F.col("sections"))
    return _sectioned_docs(spark, root).select(
        "capture_id", *[t[n].alias(n) for n in ("property_description", "furnishing", "area_description", "other")])


def parameter_columns(spark: SparkSession, root: str) -> DataFrame:
    d = _sectioned_docs(spark, root)
    return d.select("capture_id", *[sec.parameter(F.col("params"), k).alias(k) for k in schemas.PARAMETER_KEYS],
                    F.col("params").isNull().alias("missing_params"))


def yes_no_flags(spark: SparkSession, root: str) -> DataFrame:
    p = parameter_columns(spark, root)
    return p.select("capture_id", *[lit.yes_no_flag(F.col(k)).alias(n)
                                    for n, k in projection.SECTIONED_FLAG_COLUMNS.items()])


def recode_property_type(spark: SparkSession, root: str) -> DataFrame:
    p = parameter_columns(spark, root)
    return p.select("capture_id", lit.recode_property_type(F.col("obj_immotype")).alias("property_type"))


# ----------------------------------------------------------------- flat body

def _flat_docs(spark, root) -> DataFrame:
    return decode_flat_details(spark, root).where(~F.col("malformed"))


def decode_codes(spark: SparkSession, root: str) -> DataFrame:
    d = _flat_docs(spark, root)
    codes = projection.decoded_codes()
    return d.select(
        "capture_id",
        *[codes[n][0].cast("int" if n in ("kitchen_availability", "handicap_accessible") else "string").alias(n)
          for n in ("property_type", "kitchen_availability", "handicap_accessible", "heating")],
        F.coalesce(projection.any_bad(codes), F.lit(False)).alias("bad_code"),
    )


def price_per_sqm(spark: SparkSession, root: str) -> DataFrame:
    flat = _flat_docs(spark, root).select(
        F.lit(FLAT).alias("site"), "capture_id", lit.price_per_sqm("rent_costs", "property_size").alias("ratio"))
    sect = parameter_columns(spark, root).select(
        F.lit(SECT).alias("site"), "capture_id", lit.price_per_sqm("obj_baseRent", "obj_livingSpace").alias("ratio"))
    return flat.unionByName(sect).withColumn("bad_ratio", F.col("ratio").isNull())


def default_rooms(spark: SparkSession, root: str) -> DataFrame:
    flat = _flat_docs(spark, root).select(
        F.lit(FLAT).alias("site"), "capture_id", lit.default_rooms(lit.to_double("number_of_rooms")).alias("num_rooms"))
    sect = parameter_columns(spark, root).select(
        F.lit(SECT).alias("site"), "capture_id", lit.default_rooms(lit.to_double("obj_noRooms")).alias("num_rooms"))
    return flat.unionByName(sect)


def _long_fields(df: DataFrame, fields, value_fn) -> DataFrame:
    arr = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("raw"), value_fn(F.col(f)).alias("value"))
                    for f in fields])
    return df.select("capture_id", F.explode(arr).alias("x")).select("capture_id", "x.field", "x.raw", "x.value")


DOUBLE_FIELDS = ("total_costs", "rent_costs", "utility_costs", "property_size", "number_of_rooms",
                 "geo_latitude", "geo_longitude")
INT_FIELDS = ("postcode", "floor_level", "balcony", "garden", "cellar", "elevator", "energy_building_year")


def to_double(spark: SparkSession, root: str) -> DataFrame:
    return _long_fields(_flat_docs(spark, root), DOUBLE_FIELDS, lit.to_double)


def to_int(spark: SparkSession, root: str) -> DataFrame:
    return _long_fields(_flat_docs(spark, root), INT_FIELDS, lit.to_int)


def zero_fill(spark: SparkSession, root: str) -> DataFrame:
    t = to_int(spark, root)
    return (t.where(F.col("field").isin("balcony", "garden", "cellar", "elevator", "energy_building_year"))
            .select("capture_id", "field", lit.zero_fill("value").alias("value")))


def strict_offer_id(spark: SparkSession, root: str) -> DataFrame:
    e = listings.list_entries(tables.api_captures(spark, root)).select(
        F.lit("list").alias("source"), "site", "capture_id", "pos", F.col("raw_id").alias("raw"))
    flat = _flat_docs(spark, root).select(
        F.lit("detail").alias("source"), F.lit(FLAT).alias("site"), "capture_id",
        F.lit(-1).alias("pos"), F.col("offer_id").alias("raw"))
    sect = parameter_columns(spark, root).select(
        F.lit("detail").alias("source"), F.lit(SECT).alias("site"), "capture_id",
        F.lit(-1).alias("pos"), F.col("obj_scoutId").alias("raw"))
    return e.unionByName(flat).unionByName(sect).withColumn("offer_id", lit.strict_offer_id("raw"))


def run_stamp(spark: SparkSession, root: str) -> DataFrame:
    ts = tables.api_captures(spark, root).select("fetched_at").where(F.col("fetched_at").isNotNull()).distinct()
    return ts.select("fetched_at", lit.run_stamp("fetched_at").alias("stamp"))


# ----------------------------------------------------------- projections

def _first_seen_api(spark, root, site) -> DataFrame:
    return listings.first_seen_details(_captures(spark, root, site))


def project_flat_offer(spark: SparkSession, root: str) -> DataFrame:
    return projection.project_flat_offer(_first_seen_api(spark, root, FLAT))


def project_sectioned_offer(spark: SparkSession, root: str) -> DataFrame:
    return projection.project_sectioned_offer(_first_seen_api(spark, root, SECT))


def _projected_both(spark, root) -> list[DataFrame]:
    """Both sites' projections, kept apart: their raw column types differ."""
    return [project_flat_offer(spark, root), project_sectioned_offer(spark, root)]


def filter_postcode(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.union_sources(*[
        cleaning.filter_postcode(p).select("site", "url", "postcode") for p in _projected_both(spark, root)])


def fill_coordinates(spark: SparkSession, root: str) -> DataFrame:
    kept = cleaning.union_sources(*[
        cleaning.filter_postcode(p).select(
            "site", "url", "postcode", lit.to_double("geo_latitude").alias("geo_latitude"),
            lit.to_double("geo_longitude").alias("geo_longitude"))
        for p in _projected_both(spark, root)])
    places = cleaning.gazetteer_by_postcode(tables.gazetteer(spark, root))
    return cleaning.fill_coordinates(kept, places).select(
        "site", "url", "postcode", "geo_latitude", "geo_longitude", "looked_up")


def gazetteer_by_postcode(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.gazetteer_by_postcode(tables.gazetteer(spark, root))


def clean_rentals(spark: SparkSession, root: str) -> DataFrame:
    places = cleaning.gazetteer_by_postcode(tables.gazetteer(spark, root))
    return cleaning.union_sources(*[cleaning.clean_rentals(p, places) for p in _projected_both(spark, root)])


def apply_stages(spark: SparkSession, root: str) -> DataFrame:
    """The cleaning of both API sources run as prioritised stages.

    The storage stage of the source list is switched off for the HTML site,
    whose rows never enter the stored table; the API rows pass every stage.
    """
    places = cleaning.gazetteer_by_postcode(tables.gazetteer(spark, root))
    stages = [
        cleaning.Stage("validate", 100, lambda d: cleaning.coerce_columns(d).where(
            ~F.col("bad_offer_id") & ~F.col("bad_postcode"))),
        cleaning.Stage("geocode", 200, lambda d: cleaning.fill_coordinates(d, places)),
        cleaning.Stage("store_columns", 300, cleaning.to_stored_columns),
    ]
    overrides = {schemas.HTML_SITE: ("validate", "geocode", "store_columns")}
    outs = [cleaning.apply_stages(project_flat_offer(spark, root), stages, FLAT, overrides),
            cleaning.apply_stages(project_sectioned_offer(spark, root), stages, SECT, overrides)]
    return cleaning.union_sources(*outs)


# -------------------------------------------------------------- ingests

def _store_rejects(spark: SparkSession, rejects: DataFrame, job: str) -> None:
    writers.write_rejects(rejects, os.path.join(fresh_dir(spark, job), "rejects"))


def split_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Every fetched offer with its first failing reason; those with one are written as rejects."""
    path = os.path.join(fresh_dir(spark, "split_rejects"), "assessed")
    api_ingest.split_rejects(api_run(spark, root)).write.parquet(path)
    assessed = spark.read.parquet(path)
    _store_rejects(spark, assessed.where(F.col("reason").isNotNull()), "split_rejects")
    return assessed


def _ingest_and_store(spark: SparkSession, root: str, job: str, site: str | None = None) -> DataFrame:
    """Ingest one API or both into a copy of the stored table, write rejects, return the accepted rows."""
    work = fresh_dir(spark, job)
    store, rejects = os.path.join(work, "rentals"), os.path.join(work, "rejects")
    writers.initialise_store(tables.rentals(spark, root), store)
    sites = schemas.API_SITES if site is None else (site,)
    return api_ingest.run_and_store(spark, api_run(spark, root, site), store, rejects, sites=sites)


def ingest_flat_api(spark: SparkSession, root: str) -> DataFrame:
    return _ingest_and_store(spark, root, "ingest_flat_api", FLAT)


def ingest_sectioned_api(spark: SparkSession, root: str) -> DataFrame:
    return _ingest_and_store(spark, root, "ingest_sectioned_api", SECT)


def union_sources(spark: SparkSession, root: str) -> DataFrame:
    run = api_run(spark, root)
    return cleaning.union_sources(api_ingest.ingest_flat_api(run), api_ingest.ingest_sectioned_api(run))


def ingest_all_api_sources(spark: SparkSession, root: str) -> DataFrame:
    return _ingest_and_store(spark, root, "ingest_all_api_sources")


def append_rentals(spark: SparkSession, root: str) -> DataFrame:
    work = fresh_dir(spark, "append_rentals")
    store = os.path.join(work, "rentals")
    writers.initialise_store(tables.rentals(spark, root), store)
    new = api_ingest.ingest_all_api_sources(api_run(spark, root))
    writers.append_rentals(spark, new, store)
    return tables.scan_rentals(spark, store)


def ingest_outcomes(spark: SparkSession, root: str) -> DataFrame:
    return api_ingest.ingest_outcomes(api_run(spark, root))


def ingest_rejects(spark: SparkSession, root: str) -> DataFrame:
    run = api_run(spark, root)
    malformed = json_bodies.malformed_captures(
        run.captures.where(F.col("site").isin(list(schemas.API_SITES)))).select("site", "url", "reason")
    fetched = api_ingest.split_rejects(run).where(F.col("reason").isNotNull()).select("site", "url", "reason")
    html = html_ingest.html_rejects(html_run(spark, root))
    return (malformed.unionByName(api_ingest.list_rejects(run.entries())).unionByName(fetched)
            .unionByName(html).distinct())


def write_run_snapshot(spark: SparkSession, root: str) -> DataFrame:
    rows = api_ingest.ingest_all_api_sources(api_run(spark, root))
    out = fresh_dir(spark, "run_snapshots")
    writers.write_run_snapshot(spark, rows, out, _run_time(tables.api_captures(spark, root)))
    return writers.read_run_snapshot(spark, out)


def _run_time(captures: DataFrame):
    """The run time of a replayed crawl: its latest fetch time."""
    return captures.agg(F.max("fetched_at").alias("t")).first()["t"]


# ------------------------------------------------------------------- HTML

def _parsed_lists(spark, root) -> DataFrame:
    return html_run(spark, root).parsed_lists()


def _parsed_details(spark, root) -> DataFrame:
    pages = _distinct(html_run(spark, root).site_pages("detail"))
    return hp.detail_page_pass(pages)


def html_expected_ids(spark: SparkSession, root: str) -> DataFrame:
    return hp.html_expected_ids(_parsed_lists(spark, root))


def html_cards(spark: SparkSession, root: str) -> DataFrame:
    return hp.html_cards(_parsed_lists(spark, root))


def page_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Completeness of every HTML list page; incomplete ones are written as rejects."""
    path = os.path.join(fresh_dir(spark, "page_completeness"), "pages")
    hp.page_completeness(_parsed_lists(spark, root)).write.parquet(path)
    pages = spark.read.parquet(path)
    _store_rejects(spark, pages.where(~F.col("complete")).select(
        F.lit(schemas.HTML_SITE).alias("site"), "url", F.lit("incomplete_page").alias("reason")), "page_completeness")
    return pages


def resolve_card_links(spark: SparkSession, root: str) -> DataFrame:
    return hp.resolve_card_links(html_cards(spark, root)).select("capture_id", "pos", "estate_id", "href", "link")


def filter_domains(spark: SparkSession, root: str) -> DataFrame:
    return hp.filter_domains(resolve_card_links(spark, root))


def html_frontier(spark: SparkSession, root: str) -> DataFrame:
    return html_run(spark, root).frontier()


def html_meta(spark: SparkSession, root: str) -> DataFrame:
    return hp.html_meta(_parsed_details(spark, root))


def html_quick_facts(spark: SparkSession, root: str) -> DataFrame:
    return hp.html_quick_facts(_parsed_details(spark, root))


def html_hard_facts(spark: SparkSession, root: str) -> DataFrame:
    return hp.html_hard_facts(_parsed_details(spark, root))


def html_price_table(spark: SparkSession, root: str) -> DataFrame:
    return hp.html_price_table(_parsed_details(spark, root))


def html_labelled_values(spark: SparkSession, root: str) -> DataFrame:
    return hp.html_labelled_values(_parsed_details(spark, root))


def html_text_blocks(spark: SparkSession, root: str) -> DataFrame:
    return hp.html_text_blocks(_parsed_details(spark, root))


def first_token(spark: SparkSession, root: str) -> DataFrame:
    return hp.first_tokens(_parsed_details(spark, root))


def project_html_offer(spark: SparkSession, root: str) -> DataFrame:
    firsts = html_run(spark, root).first_seen_details()
    p = hp.project_html_offer(hp.detail_page_pass(firsts))
    return p.where(~F.col("missing")).select(*schemas.HTML_LISTING_COLUMNS)


def conform_schema(spark: SparkSession, root: str) -> DataFrame:
    return projection.conform_schema(project_html_offer(spark, root), schemas.HTML_LISTING_SCHEMA)


def ingest_html_listings(spark: SparkSession, root: str) -> DataFrame:
    """Listing rows of the HTML site; also writes both feeds and the rejects."""
    run = html_run(spark, root)
    work = fresh_dir(spark, "ingest_html_listings")
    return html_ingest.run_and_export(spark, run, work, _run_time(run.pages))


def write_json_feed(spark: SparkSession, root: str) -> DataFrame:
    run = html_run(spark, root)
    rows = html_ingest.ingest_html_listings(run)
    path = writers.write_json_feed(spark, rows, fresh_dir(spark, "json_feed"), _run_time(run.pages))
    return writers.read_json_feed(spark, path, schemas.HTML_LISTING_SCHEMA)


def write_csv_feed(spark: SparkSession, root: str) -> DataFrame:
    run = html_run(spark, root)
    rows = html_ingest.ingest_html_listings(run)
    path = writers.write_csv_feed(spark, rows, fresh_dir(spark, "csv_feed"), _run_time(run.pages))
    return writers.read_csv_feed(spark, path, schemas.HTML_LISTING_SCHEMA)


def html_table_rows(spark: SparkSession, root: str) -> DataFrame:
    pages = _distinct(tables.page_captures(spark, root).where(F.col("kind") == "table"))
    return hp.html_table_rows(pages)


def complete_pairs(spark: SparkSession, root: str) -> DataFrame:
    return hp.complete_pairs(html_table_rows(spark, root))


def export_proxy_list(spark: SparkSession, root: str) -> DataFrame:
    """Proxy ``host:port`` lines; also written as a text file."""
    lines = html_ingest.proxy_lines(tables.page_captures(spark, root))
    writers.write_lines(lines, fresh_dir(spark, "proxies"))
    return lines


def page_links(spark: SparkSession, root: str) -> DataFrame:
    return hp.page_links(tables.read_table(spark, root, "pages"))


def extract_with(spark: SparkSession, root: str) -> DataFrame:
    schema = T.StructType([T.StructField("property", T.StringType()), T.StructField("content", T.StringType())])
    pages = _distinct(tables.page_captures(spark, root))
    return hp.extract_with(pages, hp.open_graph_rows, schema)


# ------------------------------------------------------------ stored table

def known_ids(spark: SparkSession, root: str) -> DataFrame:
    return listings.known_ids(tables.rentals(spark, root))


def known_counts(spark: SparkSession, root: str) -> DataFrame:
    return stored.known_counts(tables.rentals(spark, root))


def sorted_known_ids(spark: SparkSession, root: str) -> DataFrame:
    return stored.sorted_known_ids(tables.rentals(spark, root))


def stored_duplicate_offers(spark: SparkSession, root: str) -> DataFrame:
    return stored.stored_duplicate_offers(tables.rentals(spark, root))


def offer_price_history(spark: SparkSession, root: str) -> DataFrame:
    return history.offer_price_history(tables.api_captures(spark, root), tables.rentals(spark, root))


def approx_distinct_offers(spark: SparkSession, root: str) -> DataFrame:
    return stored.approx_distinct_offers(tables.api_captures(spark, root))


def refresh_stored_offers(spark: SparkSession, root: str) -> DataFrame:
    """Stored offers with the values of their newest valid capture, written as a new stored table."""
    rows = refresh.refresh_stored_offers(tables.rentals(spark, root), tables.api_captures(spark, root), tables.gazetteer(spark, root))
    return refresh.write_refreshed(rows, os.path.join(fresh_dir(spark, "refresh_stored_offers"), "rentals"))


# ------------------------------------------------------------------ market

def all_portal_offers(spark: SparkSession, root: str) -> DataFrame:
    return market.all_portal_offers(tables.api_captures(spark, root), tables.page_captures(spark, root), tables.gazetteer(spark, root))


def same_flat_offers(spark: SparkSession, root: str) -> DataFrame:
    return market.same_flat_offers(all_portal_offers(spark, root))


def monthly_rent_index(spark: SparkSession, root: str) -> DataFrame:
    return market.monthly_rent_index(all_portal_offers(spark, root))


def rent_drivers(spark: SparkSession, root: str) -> DataFrame:
    return drivers.rent_drivers(tables.rentals(spark, root))


# ------------------------------------------------------- changes of format

def rejects_by_day(spark: SparkSession, root: str) -> DataFrame:
    return drift.rejects_by_day(tables.api_captures(spark, root), tables.page_captures(spark, root))


def payload_fields(spark: SparkSession, root: str) -> DataFrame:
    return drift.payload_fields(tables.api_captures(spark, root))


# -------------------------------------------------------------- streaming

def _stream_state(spark: SparkSession, root: str, name: str, outputs):
    from mietwerk.streaming import ingest_stream as st

    work = fresh_dir(spark, name)
    state = st.CaptureStreamState(spark, os.path.join(work, "state"), tables.rentals(spark, root),
                                  tables.gazetteer(spark, root), outputs=outputs)
    st.run_capture_stream(spark, tables.table_path(root, "api_captures"), state, os.path.join(work, "checkpoint"))
    return state


def stream_ingest_captures(spark: SparkSession, root: str) -> DataFrame:
    """API captures ingested as a stream; returns the rows the stream stored."""
    from mietwerk.streaming import ingest_stream as st

    return st.stored_rows(_stream_state(spark, root, "stream_ingest_captures", ("stored", "rejects")))


def stream_frontier(spark: SparkSession, root: str) -> DataFrame:
    from mietwerk.streaming import ingest_stream as st

    return st.frontier_rows(_stream_state(spark, root, "stream_frontier", ("frontier",)))


def stream_outcome_counts(spark: SparkSession, root: str) -> DataFrame:
    from mietwerk.streaming import ingest_stream as st

    return st.outcome_counts(_stream_state(spark, root, "stream_outcome_counts", ("outcomes",)))


def daily_incremental_ingest(spark: SparkSession, root: str) -> DataFrame:
    """One ingest run per UTC day; returns every stored row with its run day."""
    from mietwerk.plans import daily

    rows = daily.daily_runs(tables.api_captures(spark, root), tables.rentals(spark, root),
                            tables.gazetteer(spark, root))
    target = os.path.join(fresh_dir(spark, "daily_incremental_ingest"), "rentals")
    daily.store_daily_runs(rows, target)
    schema = T.StructType(list(schemas.RENTAL_SCHEMA.fields) + [T.StructField("run_day", T.DateType())])
    return spark.read.schema(schema).parquet(target).select(*schemas.RENTAL_COLUMNS, "run_day")
