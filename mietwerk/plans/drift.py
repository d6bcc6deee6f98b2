"""Reports that show when a portal changes what it delivers: reject reasons by day, and members of JSON bodies."""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mietwerk import schemas
from mietwerk.functions.literals import utc_day
from mietwerk.operators import cleaning, html_pages, listings, projection
from mietwerk.sources.json_bodies import as_object


def judged_details(details: DataFrame) -> DataFrame:
    """``site, fetched_at, reason`` of API detail captures, each by itself."""
    flat = projection.flat_projection(details.where(F.col("site") == schemas.FLAT_SITE), keep=("fetched_at",))
    sectioned = projection.sectioned_projection(details.where(F.col("site") == schemas.SECTIONED_SITE), keep=("fetched_at",))
    return reduce(DataFrame.union, [cleaning.coerce_columns(p).select("site", "fetched_at", cleaning.first_reason().alias("reason"))
                                    for p in (flat, sectioned)])


def judged_lists(lists: DataFrame) -> DataFrame:
    """``site, fetched_at, reason`` of the entries of API list captures, and of malformed lists as a whole."""
    malformed = lists.where(as_object(F.col("body")).isNull()).select("site", "fetched_at", F.lit("malformed_body").alias("reason"))
    untitled = (F.col("site") == schemas.FLAT_SITE) & F.col("title").isNull()
    entries = listings.list_entries(lists).select(
        "capture_id", "site", F.when(untitled, "missing_field").when(F.col("offer_id").isNull(), "bad_offer_id").alias("reason"))
    return entries.join(lists.select("capture_id", "fetched_at"), "capture_id").select("site", "fetched_at", "reason").union(malformed)


def judged_pages(pages: DataFrame) -> DataFrame:
    """``site, fetched_at, reason`` of the HTML site's list and detail pages."""
    lists = html_pages.page_completeness(html_pages.list_page_pass(pages.where("kind = 'list'"))).select(
        "capture_id", F.when(~F.col("complete"), "incomplete_page").alias("reason"))
    details = pages.where("kind = 'detail'")
    read = html_pages.project_html_offer(html_pages.detail_page_pass(details)).select(
        "capture_id", F.when(F.col("missing"), "missing_field").alias("reason"))
    empty = details.where("coalesce(html, '') = ''").select("capture_id", F.lit("malformed_body").alias("reason"))
    return lists.union(read).union(empty).join(pages.select("capture_id", "site", "fetched_at"), "capture_id").select("site", "fetched_at", "reason")


def rejects_by_day(captures: DataFrame, pages: DataFrame) -> DataFrame:
    """Reject reasons per site and UTC day: ``site, day, reason, n, n_items``.

    Every capture with a fetch time is judged by itself, whether or not its offer
    is listed or stored.  ``n_items`` counts all items of the site and day, so
    that ``n / n_items`` shows a change of format on busy and quiet days alike.
    """
    api = listings.distinct_captures(captures.where(F.col("fetched_at").isNotNull() & F.col("site").isin(list(schemas.API_SITES))))
    html = listings.distinct_captures(pages.where(F.col("fetched_at").isNotNull() & (F.col("site") == schemas.HTML_SITE)))
    items = judged_details(api.where("kind = 'detail'")).union(judged_lists(api.where("kind = 'list'"))).union(judged_pages(html))
    counts = items.groupBy("site", utc_day("fetched_at").alias("day"), "reason").agg(F.count("*").alias("n"))
    # One row for each site, day and reason is left here.
    per_day = counts.groupBy("site", "day").agg(F.sum("n").alias("n_items"), F.collect_list(F.struct("reason", "n")).alias("reasons"))
    return (per_day.select("site", "day", "n_items", F.inline("reasons")).where("reason is not null")
            .select("site", "day", "reason", "n", "n_items"))


_KINDS = {str: "string", bool: "boolean", int: "number", float: "number", type(None): "null", dict: "object", list: "array"}
_FIELDS = "site string, kind string, path string, type string, n_captures long, n_values long, first_seen timestamp, last_seen timestamp"


def json_members(body: str) -> dict[tuple[str, str], int]:
    """How often each (path, type) occurs below the root object of ``body``."""
    found: dict[tuple[str, str], int] = {}
    left = [("", json.loads(body, strict=False))]
    while left:
        path, value = left.pop()
        below = [(f"{path}.{k}" if path else k, v) for k, v in value.items()] if isinstance(value, dict) else [(path + "[]", v) for v in value]
        for name, v in below:
            found[name, _KINDS[type(v)]] = found.get((name, _KINDS[type(v)]), 0) + 1
            if isinstance(v, (dict, list)):
                left.append((name, v))
    return found


def payload_fields(captures: DataFrame) -> DataFrame:
    """Every member of the JSON bodies, by site, kind, path and type, with its counts and dates.

    Members are counted within each batch of bodies, so only these counts are
    shuffled.  Bodies that are not JSON objects are left out.
    """
    bodies = listings.distinct_captures(captures).where(as_object(F.col("body")).isNotNull())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            held: dict[tuple, list] = {}
            for site, kind, body, at in zip(*(c.to_pylist() for c in b.columns), strict=True):
                for key, n in json_members(body).items():
                    row = held.setdefault((site, kind, *key), [0, 0, at, at])
                    row[0] += 1
                    row[1] += n
                    if at is not None:
                        row[2:] = (at, at) if row[2] is None else (min(row[2], at), max(row[3], at))
            cols = list(zip(*((s, k, p.encode("utf-8", "replace").decode(), t, *v) for (s, k, p, t), v in held.items()), strict=True)) or [[]] * 8
            kinds = [pa.string()] * 4 + [pa.int64()] * 2 + [b.schema.field("fetched_at").type] * 2
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(cols, kinds, strict=True)],
                                             ["site", "kind", "path", "type", "n_captures", "n_values", "first_seen", "last_seen"])

    return (bodies.select("site", "kind", "body", "fetched_at").mapInArrow(run, _FIELDS)
            .groupBy("site", "kind", "path", "type")
            .agg(F.sum("n_captures").alias("n_captures"), F.sum("n_values").alias("n_values"),
                 F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen")))
