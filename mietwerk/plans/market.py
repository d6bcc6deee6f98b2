"""The rental market over all portals: one typed offer table, flats and rent levels."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mietwerk import schemas
from mietwerk.functions.literals import default_rooms, german_number, utc_day
from mietwerk.operators import cleaning, html_pages, listings, projection
from mietwerk.operators.groups import components, staged
from mietwerk.operators.medians import exact_medians

OFFER_COLUMNS = ("site", "url", "title", "address", "postcode", "geo_latitude", "geo_longitude", "warmmiete", "kaltmiete",
                 "nebenkosten", "area", "num_rooms", "preis_qm_kalt", "first_seen")

# Two offers may be one flat if area (square metres) and base rent (euros) differ by no more than this.
AREA_BAND, RENT_BAND = 1, 10


def _api_offers(captures: DataFrame, places: DataFrame) -> list[DataFrame]:
    """Valid offers of both API sites, flat swaps left out."""
    firsts = listings.first_seen_details(captures.where(F.col("site").isin(list(schemas.API_SITES))))
    flat = projection.flat_projection(firsts.where(F.col("site") == schemas.FLAT_SITE), keep=("fetched_at",))
    sectioned = projection.sectioned_projection(firsts.where(F.col("site") == schemas.SECTIONED_SITE), keep=("fetched_at",))
    return [cleaning.assess(p, places).where(F.col("reason").isNull()).withColumn("first_seen", F.col("fetched_at")).select(*OFFER_COLUMNS)
            for p in (flat.where(~listings.is_swap(F.col("title"))), sectioned)]


def _html_offers(pages: DataFrame, places: DataFrame) -> DataFrame:
    """Listing rows of the HTML site with their German numbers read."""
    details = pages.where((F.col("site") == schemas.HTML_SITE) & (F.col("kind") == "detail"))
    firsts = listings.dedup_captures(details, body="html").withColumn("seen", F.unix_micros("fetched_at"))
    rows = html_pages.project_html_offer(html_pages.detail_page_pass(firsts, ("capture_id", "url", "seen")), keep=("seen",)).where("not missing")
    postcode = F.regexp_extract("address", r"(?<![0-9])([0-9]{5})(?![0-9])", 1).try_cast("int")
    read = rows.select(
        F.lit(schemas.HTML_SITE).alias("site"), "url", "title", "address", postcode.alias("postcode"),
        *[F.lit(None).cast("double").alias(c) for c in ("geo_latitude", "geo_longitude")],
        *[german_number(c).alias(c) for c in ("warmmiete", "kaltmiete", "nebenkosten", "area")],
        default_rooms(german_number("num_rooms")).alias("num_rooms"), F.timestamp_micros("seen").alias("first_seen"))
    per_sqm = F.when(F.col("area") != 0, F.col("kaltmiete") / F.col("area"))
    kept = read.where(F.col("postcode") >= cleaning.MIN_POSTCODE).withColumn("preis_qm_kalt", per_sqm)
    return cleaning.fill_coordinates(kept, places).select(*OFFER_COLUMNS)


def all_portal_offers(captures: DataFrame, pages: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """The captured offers of all three portals as one typed table, one row per site and URL.

    Each offer has the values of its first capture, whether it is stored or not.
    API offers are cleaned as for the store, without flat swaps.  The HTML site
    gives text: its numbers are read as German ones, the postcode is the first
    run of five digits in the address, and coordinates come from the postcode.
    """
    places = cleaning.gazetteer_by_postcode(gazetteer)
    return reduce(DataFrame.unionByName, [*_api_offers(captures, places), _html_offers(pages, places)])


def same_flat_offers(offers: DataFrame) -> DataFrame:
    """Groups offers that advertise one flat: ``first_site``, ``first_url``, ``n_offers`` and ``n_sites`` for each offer.

    Offers match when postcode and rooms are equal and area and base rent, cut to
    whole numbers, differ by no more than a narrow band; matches chain.  Offers
    with equal numbers form one cell, however many there are.  Of cells in two
    neighbouring rows of area, in order of rent, only neighbours need a link, so the
    number of links grows with the cells and not with their pairs.
    """
    offers = staged(offers.select("site", "url", "postcode", "num_rooms", "area", "kaltmiete", "first_seen"), "flat_offers")
    cell = ["postcode", "num_rooms", "area", "rent"]
    usable = F.coalesce((F.col("area") > 0) & (F.col("kaltmiete") > 0) & F.col("postcode").isNotNull(), F.lit(False))
    placed = offers.where(usable).select("site", "url", "postcode", "num_rooms", F.floor("area").alias("area"), F.floor("kaltmiete").alias("rent"), "first_seen")
    cells = staged(placed.select(*cell).distinct().select("*", F.monotonically_increasing_id().alias("cell")), "flat_cells")

    rows = F.explode(F.sequence(F.col("area") - AREA_BAND, F.col("area")))
    order = Window.partitionBy("postcode", "num_rooms", "band").orderBy("rent", "area")
    near = (cells.select("*", rows.alias("band"))
            .select("cell", "rent", F.lag("cell").over(order).alias("other"), F.lag("rent").over(order).alias("other_rent"))
            .where(F.col("rent") - F.col("other_rent") <= RENT_BAND))
    roots = components(near.select(F.col("cell").alias("a"), F.col("other").alias("b")), "flat_components")
    flats = cells.join(roots, F.col("cell") == F.col("node"), "left").select(*cell, F.coalesce("root", "cell").alias("flat"))

    named = staged(placed.join(flats, cell).select("site", "url", "first_seen", "flat"), "flat_named")
    first = F.min(F.struct(F.col("first_seen").isNull(), "first_seen", "site", "url")).alias("first")
    groups = named.groupBy("flat").agg(first, F.count("*").alias("n_offers"), F.size(F.collect_set("site")).cast("long").alias("n_sites"))
    matched = named.join(groups, "flat").select("site", "url", F.col("first.site").alias("first_site"), F.col("first.url").alias("first_url"), "n_offers", "n_sites")
    alone = offers.where(~usable).select("site", "url", F.col("site").alias("first_site"), F.col("url").alias("first_url"),
                                         F.lit(1).cast("long").alias("n_offers"), F.lit(1).cast("long").alias("n_sites"))
    return matched.unionByName(alone)


def monthly_rent_index(offers: DataFrame) -> DataFrame:
    """Median base rent per square metre by month and postcode, beside the market's and with the change on the month before.

    An offer counts in the UTC month in which it was first seen.
    """
    dated = offers.where("first_seen is not null and preis_qm_kalt > 0")
    rents = staged(dated.select(F.trunc(utc_day("first_seen"), "month").alias("month"), "postcode", "preis_qm_kalt"), "monthly_rents")
    local = staged(exact_medians(rents, ["month", "postcode"], "preis_qm_kalt", "median_sqm"), "monthly_medians")
    market = exact_medians(rents, ["month"], "preis_qm_kalt", "market_median").drop("n")
    before = local.select(F.add_months("month", 1).alias("month"), "postcode", F.col("median_sqm").alias("earlier"))
    return (local.join(market, "month").join(before, ["month", "postcode"], "left")
            .select("month", "postcode", F.col("n").alias("n_offers"), "median_sqm", "market_median",
                    (F.col("median_sqm") / F.col("earlier") - 1).alias("change")))
