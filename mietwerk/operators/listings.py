"""List pages, entries, detail URLs and the fetch frontier.

The frontier is the table of detail URLs still worth fetching: listed
entries minus swap offers, unusable ids and offers already stored.  All
grouping here is keyed on ``(site, url)`` or ``(site, offer_id)`` and runs as
hash or sort aggregates with partial (map-side) aggregation, so a promoted
offer listed on every page collapses to one row per map task before it is
shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mietwerk import schemas
from mietwerk.functions.literals import strict_offer_id
from mietwerk.sources.json_bodies import as_object, decode_json

# Detail URL patterns of the two API sites.
FLAT_DETAIL_PREFIX = "https://www.flatshare.example.com/api/public/offers/"
SECTIONED_DETAIL_PREFIX = "https://api.scout.example.com/expose/"
SECTIONED_DETAIL_SUFFIX = "?searchId=&nextgen=false"

# Title substrings that mark a flat swap rather than a rental, matched in any case.
SWAP_TERMS = ("tausch", "swap")

_FLAT_LIST_SCHEMA = T.StructType([
    T.StructField("_embedded", T.StructType([T.StructField("offers", T.ArrayType(T.StringType()))])),
    T.StructField(schemas.CORRUPT_COLUMN, T.StringType()),
])
_MARKER_LIST_SCHEMA = T.StructType([
    T.StructField("markers", T.ArrayType(T.StringType())),
    T.StructField(schemas.CORRUPT_COLUMN, T.StringType()),
])
_OFFER_ENTRY = "offer_id string, offer_title string, _bad string"
_MARKER_ENTRY = "objects array<string>, _bad string"
_OBJECT_ENTRY = "id string, _bad string"
_ENTRY_OPTIONS = {"columnNameOfCorruptRecord": "_bad"}


def distinct_captures(captures: DataFrame) -> DataFrame:
    """One row per capture id (rows equal in capture id are copies)."""
    return captures.dropDuplicates(["capture_id"])


def unnest_flat_offers(list_captures: DataFrame) -> DataFrame:
    """One row per element of ``_embedded.offers`` of flat-site list bodies.

    Columns ``capture_id, list_url, pos, offer_id, offer_title``.  Each element
    is decoded on its own, so an element that is not an object gives a row
    with both fields null instead of losing the page.
    """
    d = decode_json(list_captures, _FLAT_LIST_SCHEMA)
    entries = F.transform(
        F.col("doc._embedded.offers"), lambda e: F.from_json(e, _OFFER_ENTRY, _ENTRY_OPTIONS))
    return (
        d.where(~F.col("malformed"))
        .select("capture_id", F.col("url").alias("list_url"), F.posexplode(entries).alias("pos", "e"))
        .select("capture_id", "list_url", F.col("pos").cast("int").alias("pos"),
                F.col("e.offer_id").alias("offer_id"), F.col("e.offer_title").alias("offer_title"))
    )


def unnest_markers(list_captures: DataFrame) -> DataFrame:
    """One row per ``markers[].objects[]`` element of sectioned-site list bodies.

    ``pos`` runs over all objects of a capture; a marker with a null, missing
    or empty object list contributes nothing and leaves the others intact.
    """
    d = decode_json(list_captures, _MARKER_LIST_SCHEMA)
    markers = F.transform(
        F.col("doc.markers"), lambda m: F.from_json(m, _MARKER_ENTRY, _ENTRY_OPTIONS))
    per_marker = F.transform(
        markers,
        lambda m, i: F.transform(
            F.coalesce(m["objects"], F.array().cast("array<string>")),
            lambda o: F.struct(i.alias("marker_pos"),
                               F.from_json(o, _OBJECT_ENTRY, _ENTRY_OPTIONS)["id"].alias("offer_id")),
        ),
    )
    objects = F.flatten(F.coalesce(per_marker, F.array().cast(
        "array<array<struct<marker_pos:int,offer_id:string>>>")))
    return (
        d.where(~F.col("malformed"))
        .select("capture_id", F.col("url").alias("list_url"), F.posexplode(objects).alias("pos", "o"))
        .select("capture_id", "list_url", F.col("o.marker_pos").cast("int").alias("marker_pos"),
                F.col("pos").cast("int").alias("pos"), F.col("o.offer_id").alias("offer_id"))
    )


def flat_detail_url(raw_id: Column, prefix: str = FLAT_DETAIL_PREFIX) -> Column:
    """Flat site: the id normalised to an integer in plain digits; null when bad."""
    return F.concat(F.lit(prefix), strict_offer_id(raw_id).cast("string"))


def sectioned_detail_url(
    raw_id: Column,
    prefix: str = SECTIONED_DETAIL_PREFIX,
    suffix: str = SECTIONED_DETAIL_SUFFIX,
) -> Column:
    """Sectioned site: the raw id text unchanged; null when the id is null."""
    return F.concat(F.lit(prefix), raw_id, F.lit(suffix))


def detail_url(site: Column, raw_id: Column) -> Column:
    return (
        F.when(site == schemas.FLAT_SITE, flat_detail_url(raw_id))
        .when(site == schemas.SECTIONED_SITE, sectioned_detail_url(raw_id))
    )


def drop_swap_offers(offers: DataFrame, terms: Sequence[str] = SWAP_TERMS,
                     title: str = "offer_title") -> DataFrame:
    """Drop entries whose title contains a swap term in any letter case.

    A plain substring test, so ``Wärmetauscher`` is dropped too; null titles
    are dropped as well.
    """
    return offers.where(~is_swap(F.col(title), terms))


def is_swap(title: Column, terms: Sequence[str] = SWAP_TERMS) -> Column:
    """True for a swap title or a null title."""
    low = F.lower(title)
    hit = F.lit(False)
    for t in terms:
        hit = hit | low.contains(t.lower())
    return title.isNull() | hit


def list_entries(api_captures: DataFrame) -> DataFrame:
    """Entries of all distinct API list captures of both sites.

    Columns ``site, capture_id, list_url, pos, raw_id, title, offer_id, url``
    where ``offer_id`` is the strict integer id and ``url`` the detail URL.
    ``title`` is null for the sectioned site, whose lists carry no titles.
    """
    lists = distinct_captures(api_captures.where(F.col("kind") == "list"))
    flat = unnest_flat_offers(lists.where(F.col("site") == schemas.FLAT_SITE)).select(
        F.lit(schemas.FLAT_SITE).alias("site"), "capture_id", "list_url", "pos",
        F.col("offer_id").alias("raw_id"), F.col("offer_title").alias("title"))
    marked = unnest_markers(lists.where(F.col("site") == schemas.SECTIONED_SITE)).select(
        F.lit(schemas.SECTIONED_SITE).alias("site"), "capture_id", "list_url", "pos",
        F.col("offer_id").alias("raw_id"), F.lit(None).cast("string").alias("title"))
    return flat.unionByName(marked).select(
        "*", strict_offer_id(F.col("raw_id")).alias("offer_id"),
        detail_url(F.col("site"), F.col("raw_id")).alias("url"))


def usable_entries(entries: DataFrame) -> DataFrame:
    """Entries that may be fetched: no flat swap or null title, a valid id."""
    not_swap = (F.col("site") != schemas.FLAT_SITE) | ~is_swap(F.col("title"))
    return entries.where(not_swap & F.col("offer_id").isNotNull())


def known_ids(rentals: DataFrame, sites: Sequence[str] = schemas.API_SITES) -> DataFrame:
    """Distinct ``(site, offer_id)`` pairs already stored for the given sites."""
    return (
        rentals.where(F.col("site").isin(list(sites)))
        .select("site", "offer_id").where(F.col("offer_id").isNotNull()).distinct()
    )


def only_new_offers(pairs: DataFrame, known: DataFrame) -> DataFrame:
    """Pairs not stored for the same site (an equi anti-join on both keys)."""
    return pairs.join(known, ["site", "offer_id"], "left_anti")


def crawl_frontier(entries: DataFrame, known: DataFrame) -> DataFrame:
    """Detail URLs to fetch: one row per ``(site, url)``.

    ``offer_id`` is the integer id, ``parent_url`` the smallest list URL that
    lists it and ``listings`` the number of list entries giving this URL.
    Entries are reduced per URL before the anti-join, so a URL listed on
    every page reaches the join once.
    """
    per_url = (
        usable_entries(entries)
        .groupBy("site", "url")
        .agg(F.first("offer_id").alias("offer_id"), F.min("list_url").alias("parent_url"),
             F.count(F.lit(1)).alias("listings"))
    )
    return only_new_offers(per_url, known).select("site", "url", "offer_id", "parent_url", "listings")


def first_seen_key() -> list[Column]:
    """Order of "first seen": smallest fetched_at, null last, then capture id."""
    return [F.col("fetched_at").isNull().alias("late"), F.col("fetched_at"), F.col("capture_id")]


def dedup_captures(details: DataFrame, body: str | None = "body") -> DataFrame:
    """One capture per ``(site, url)``: the first seen.

    A min-aggregate over ``(null fetched_at last, fetched_at, capture_id,
    body)`` with partial aggregation, so a URL fetched thousands of times is
    reduced inside each map task before the shuffle.  Exact copies tie and
    collapse.  Without ``body`` no body is read.
    """
    kept = [F.col(body).alias("body")] if body else []
    w = F.min(F.struct(*first_seen_key(), *kept)).alias("w")
    return (
        details.groupBy("site", "url").agg(w)
        .select("site", "url", F.col("w.capture_id").alias("capture_id"),
                F.col("w.fetched_at").alias("fetched_at"), *([F.col("w.body").alias(body)] if body else []))
    )


def first_seen_details(api_captures: DataFrame) -> DataFrame:
    return dedup_captures(api_captures.where(F.col("kind") == "detail"))


def attach_details(frontier: DataFrame, firsts: DataFrame) -> DataFrame:
    """Pair each frontier URL with its first-seen detail capture (inner join)."""
    return frontier.join(firsts, ["site", "url"], "inner").select(
        "site", "url", "offer_id", "parent_url", "capture_id", "fetched_at", "body")


def pending_detail_urls(frontier: DataFrame, api_captures: DataFrame) -> DataFrame:
    """Frontier URLs with no detail capture at all (any body counts)."""
    captured = api_captures.where(F.col("kind") == "detail").select("site", "url").distinct()
    return frontier.join(captured, ["site", "url"], "left_anti").select(
        "site", "url", "offer_id", "parent_url")


def page_yield(entries: DataFrame, list_pages: DataFrame, known: DataFrame) -> DataFrame:
    """Per ``(site, list_url)``: entries new and already stored, zero for empty pages."""
    flagged = (
        usable_entries(entries)
        .join(known.withColumn("stored", F.lit(True)), ["site", "offer_id"], "left")
        .groupBy("site", "list_url")
        .agg(F.count_if(F.col("stored").isNull()).alias("n_new"),
             F.count_if(F.col("stored").isNotNull()).alias("n_known"))
    )
    return (
        list_pages.select("site", "list_url").distinct()
        .join(flagged, ["site", "list_url"], "left")
        .select("site", "list_url", F.coalesce("n_new", F.lit(0)).alias("n_new"),
                F.coalesce("n_known", F.lit(0)).alias("n_known"))
    )


def object_list_pages(api_captures: DataFrame) -> DataFrame:
    """Distinct API list captures whose body is a JSON object: ``site, list_url``."""
    return (
        api_captures.where((F.col("kind") == "list") & F.col("site").isin(list(schemas.API_SITES)))
        .where(as_object(F.col("body")).isNotNull())
        .select("site", F.col("url").alias("list_url")).distinct()
    )


def newest_offers(firsts: DataFrame, n: int = 100) -> DataFrame:
    """The newest ``n`` URLs per site by fetch time (null last, ties by URL).

    ``row_number() <= n`` lets Spark insert a partial group limit before the
    shuffle, so each map task forwards at most ``n`` rows per site.
    """
    w = Window.partitionBy("site").orderBy(F.col("fetched_at").desc_nulls_last(), F.col("url").asc())
    return (
        firsts.select("site", "url", "fetched_at")
        .withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= n)
    )


def search_grid(searches: DataFrame) -> DataFrame:
    """Expand each search into list URLs, one per dimension value and page.

    Each URL is built from the base URL alone, so page parameters never pile
    up.  A search without dimension values has one slot with a null value.
    """
    values = F.when(F.size("dim_values") > 0, F.col("dim_values")).otherwise(
        F.array(F.lit(None).cast("string")))
    pages = F.when(F.col("pages") >= 1, F.sequence(F.lit(1), F.col("pages"))).otherwise(
        F.array().cast("array<int>"))
    g = searches.select("*", F.explode(values).alias("dim_value")).select(
        "*", F.explode(pages).alias("page"))
    parts = F.concat_ws(
        "&",
        F.when(F.col("dim_value").isNotNull() & F.col("dim_param").isNotNull(),
               F.concat(F.col("dim_param"), F.lit("="), F.col("dim_value"))),
        F.col("fixed_params"),
        F.when(F.col("size_param").isNotNull() & F.col("page_size").isNotNull(),
               F.concat(F.col("size_param"), F.lit("="), F.col("page_size").cast("string"))),
        F.concat(F.col("page_param"), F.lit("="), F.col("page").cast("string")),
    )
    sep = F.when(F.col("base_url").contains("?"), F.lit("&")).otherwise(F.lit("?"))
    return g.select("search_id", "site", "dim_value", F.col("page").cast("int").alias("page"),
                    F.concat(F.col("base_url"), sep, parts).alias("url"))
