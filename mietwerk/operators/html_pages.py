"""Distributed extraction from captured HTML pages.

Each page kind has one *HTML pass*: a ``mapInArrow`` that parses every page
once with :mod:`mietwerk.operators.html_tree` and returns the raw strings
and arrays the jobs need.  Cutting, stripping and assembling then happen in
Column expressions inside the JVM.  Spark's ``xpath_*`` functions need
well-formed XML, which captured pages are not, hence the Python pass.

The pass functions are pickled by value, so executors need nothing but the
Python standard library and pyarrow.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from urllib.parse import urljoin, urlsplit

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mietwerk.functions.literals import first_token, strip_ws
from mietwerk.operators import html_tree as ht

# Labels of the six free-text blocks of a detail page and their output columns.
TEXT_BLOCKS = (
    ("text_description", "Objektbeschreibung"),
    ("text_ausstattung", "Ausstattung"),
    ("text_sonstiges", "Sonstiges"),
    ("parking", "KFZ Stellplatz"),
    ("keywords", "Stichworte"),
    ("text_lage", "Lagebeschreibung"),
)
# The one block whose absence gives null instead of an empty string.
NULLABLE_BLOCK = "text_sonstiges"
ONLINE_ID_PREFIX = "Online-ID: "
ALLOWED_DOMAINS = ("welt-homes.example.com",)
PROXY_TABLE_ID = "proxylisttable"
# Pages that a task parses before it hands their rows on.
_AT_ONCE = 64


def _register_by_value() -> None:
    """Pickle the functions of this module and of the page trees by value, so workers need not import them."""
    import sys

    from pyspark import cloudpickle

    for module in (ht, sys.modules[__name__]):
        cloudpickle.register_pickle_by_value(module)


def _few_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
    """The rows of the batches, few at a time, so that memory depends on neither batch nor table size."""
    for b in batches:
        for i in range(0, b.num_rows, _AT_ONCE):
            yield b.slice(i, _AT_ONCE).to_pylist()


def _read_page(extract: Callable, row: dict, text: str):
    """What ``extract`` gives for a page; its tree is freed at once."""
    tree = ht.parse_html(text)
    try:
        got = extract(tree, row)
        return got if isinstance(got, dict) else list(got)
    finally:
        ht.release(tree)


def html_pass(
    pages: DataFrame,
    extract: Callable[[ht.Node, dict], dict],
    schema: T.StructType,
    keys: Sequence[str] = ("capture_id", "url"),
    html: str = "html",
) -> DataFrame:
    """Run ``extract(tree, row)`` once per page; one output row per page.

    Pages with null or empty HTML get all extracted fields null.
    """
    _register_by_value()
    key_fields = [pages.schema[k] for k in keys]
    out_schema = T.StructType(key_fields + list(schema.fields))
    names = [f.name for f in schema.fields]
    arrow_schema = _arrow_schema(out_schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _few_pages(batches):
            out = []
            for r in rows:
                rec = {k: r[k] for k in keys}
                text = r[html]
                got = _read_page(extract, r, text) if text else {}
                for n in names:
                    rec[n] = got.get(n)
                out.append(rec)
            yield pa.RecordBatch.from_pylist(out, schema=arrow_schema)

    src = pages.select(*keys, html)
    return src.mapInArrow(run, out_schema)


def html_rows(
    pages: DataFrame,
    extract: Callable[[ht.Node, dict], Iterable[dict]],
    schema: T.StructType,
    keys: Sequence[str] = ("capture_id", "url"),
    html: str = "html",
    keep_errors: bool = False,
) -> DataFrame:
    """Run ``extract(tree, row)`` yielding zero or more rows per page.

    With ``keep_errors`` an exception becomes one row with ``error`` set
    instead of failing the task, so one broken page never loses the others.
    """
    _register_by_value()
    key_fields = [pages.schema[k] for k in keys]
    extra = [T.StructField("error", T.StringType())] if keep_errors else []
    out_schema = T.StructType(key_fields + list(schema.fields) + extra)
    names = [f.name for f in schema.fields]
    arrow_schema = _arrow_schema(out_schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _few_pages(batches):
            out = []
            for r in rows:
                base = {k: r[k] for k in keys}
                try:
                    text = r[html]
                    produced = _read_page(extract, r, text) if text else []
                except Exception as e:
                    if not keep_errors:
                        raise
                    out.append({**base, **{n: None for n in names}, "error": f"{type(e).__name__}: {e}"})
                    continue
                for got in produced:
                    rec = dict(base)
                    for n in names:
                        rec[n] = got.get(n)
                    if keep_errors:
                        rec["error"] = None
                    out.append(rec)
            yield pa.RecordBatch.from_pylist(out, schema=arrow_schema)

    src = pages.select(*keys, html)
    return src.mapInArrow(run, out_schema)


def _arrow_schema(schema: T.StructType) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema
    return to_arrow_schema(schema)


# ---------------------------------------------------------------- list pages

LIST_PAGE_SCHEMA = T.StructType([
    T.StructField("has_input", T.BooleanType()),
    T.StructField("estate_ids_value", T.StringType()),
    T.StructField("cards", T.ArrayType(T.StructType([
        T.StructField("estate_id", T.StringType()), T.StructField("href", T.StringType())]))),
])


def extract_list_page(doc: ht.Node, row: dict) -> dict:
    """Declared ids (hidden ``input#estateIds``) and the offer cards of a list page."""
    inp = ht.first(n for n in doc.iter("input") if n.attrs.get("id") == "estateIds")
    cards = []
    for card in doc.iter("div"):
        if not card.has_class("listitem_wrap"):
            continue
        href = None
        for a in card.iter("a"):
            p = a.parent
            if p is not None and p.tag == "div" and p.has_class("listitem"):
                href = a.attrs.get("href")
                break
        cards.append({"estate_id": card.attrs.get("data-estateid"), "href": href})
    return {
        "has_input": inp is not None,
        "estate_ids_value": None if inp is None else inp.attrs.get("value"),
        "cards": cards,
    }


def list_page_pass(list_pages: DataFrame) -> DataFrame:
    return html_pass(list_pages, extract_list_page, LIST_PAGE_SCHEMA)


def html_expected_ids(parsed_lists: DataFrame) -> DataFrame:
    """``capture_id, url, expected_ids, n_expected`` from the hidden id field."""
    ids = F.split(F.col("estate_ids_value"), ",", -1)
    return parsed_lists.select(
        "capture_id", "url", ids.alias("expected_ids"), F.size(ids).cast("int").alias("n_expected")
    ).withColumn("n_expected", F.when(F.col("expected_ids").isNotNull(), F.col("n_expected")))


def html_cards(parsed_lists: DataFrame) -> DataFrame:
    """One row per offer card: ``capture_id, list_url, pos, estate_id, href``."""
    return parsed_lists.select(
        "capture_id", F.col("url").alias("list_url"), F.posexplode("cards").alias("pos", "c")
    ).select("capture_id", "list_url", F.col("pos").cast("int").alias("pos"),
             F.col("c.estate_id").alias("estate_id"), F.col("c.href").alias("href"))


def page_completeness(parsed_lists: DataFrame) -> DataFrame:
    """A list page is complete when its card count equals its declared id count."""
    return parsed_lists.select("capture_id", "url", _declared().alias("n_expected"), _shown().alias("n_cards"), _complete().alias("complete"))


def _declared() -> Column:
    return F.when(F.col("estate_ids_value").isNotNull(), F.size(F.split("estate_ids_value", ",", -1))).cast("int")


def _shown() -> Column:
    return F.coalesce(F.size("cards"), F.lit(0)).cast("int")


def _complete() -> Column:
    return _declared().isNotNull() & (_shown() == _declared())


# ------------------------------------------------------------ link resolving

def _resolve(base: str | None, href: str | None) -> str | None:
    if href is None or base is None:
        return None
    try:
        return urljoin(base, href)
    except ValueError:
        return None


def _host(link: str | None) -> str | None:
    if link is None:
        return None
    try:
        return urlsplit(link).hostname
    except ValueError:
        return None


@F.pandas_udf(T.StringType())
def resolve_link(base: pd.Series, href: pd.Series) -> pd.Series:
    """RFC 3986 resolution of ``href`` against ``base`` (Arrow-batched)."""
    return pd.Series([_resolve(b, h) for b, h in zip(base, href)], dtype=object)


@F.pandas_udf(T.StringType())
def link_host(link: pd.Series) -> pd.Series:
    """Lower-cased host of a URL; null when it has none."""
    return pd.Series([_host(x) for x in link], dtype=object)


def resolve_card_links(cards: DataFrame) -> DataFrame:
    """Adds ``link``: each card's href made absolute against its page URL."""
    return cards.withColumn("link", resolve_link(F.col("list_url"), F.col("href")))


def host_allowed(host, domains: Sequence[str] = ALLOWED_DOMAINS):
    h = F.lower(host)
    ok = F.lit(False)
    for d in domains:
        d = d.lower()
        ok = ok | (h == d) | h.endswith("." + d)
    return F.coalesce(ok, F.lit(False))


def filter_domains(df: DataFrame, domains: Sequence[str] = ALLOWED_DOMAINS, link: str = "link") -> DataFrame:
    """Keep rows whose link host is an allowed domain or one of its subdomains."""
    return df.where(host_allowed(link_host(F.col(link)), domains))


def html_frontier(parsed_lists: DataFrame, domains: Sequence[str] = ALLOWED_DOMAINS) -> DataFrame:
    """Detail URLs from complete list pages: one row per distinct allowed link."""
    cards = html_cards(parsed_lists.where(_complete()))
    kept = filter_domains(resolve_card_links(cards), domains)
    best = F.min(F.struct("list_url", "capture_id", "pos", "estate_id"))
    return (
        kept.groupBy(F.col("link").alias("url"))
        .agg(best.alias("b"), F.count(F.lit(1)).alias("listings"))
        .select("url", F.col("b.estate_id").alias("estate_id"),
                F.col("b.list_url").alias("parent_url"), "listings")
    )


# -------------------------------------------------------------- detail pages

_S = T.StringType()
DETAIL_PAGE_SCHEMA = T.StructType(
    [T.StructField(n, _S) for n in (
        "og_title", "og_image", "summary", "address", "facts",
        "hard_rent_raw", "hard_area_raw", "hard_rooms_raw",
        "kaltmiete_raw", "nebenkosten_raw", "heizkosten", "warmmiete_row",
        "kaution_raw", "online_id_raw", "building_year_raw",
    )]
    + [T.StructField("kaltmiete_label", T.BooleanType()),
       T.StructField("nebenkosten_label", T.BooleanType()),
       T.StructField("kaution_label", T.BooleanType())]
    + [T.StructField(n, _S) for n, _ in TEXT_BLOCKS]
)


def _first_text_of(nodes) -> str | None:
    for n in nodes:
        t = n.first_text()
        if t is not None:
            return t
    return None


def _labelled_divs(doc: ht.Node, label: str) -> list[ht.Node]:
    return [d for d in doc.iter("div") if d.labelled(label)]


def _section_p_text(containers: list[ht.Node]) -> str | None:
    """First text of a ``p`` directly inside a ``div.section_content`` of the containers."""
    for c in containers:
        for p in c.iter("p"):
            par = p.parent
            if par is not None and par.tag == "div" and par.has_class("section_content"):
                t = p.first_text()
                if t is not None:
                    return t
    return None


def _price_value(blocks: list[ht.Node], tag: str, label: str, value_in_strong: bool):
    """``(label_found, value)`` for the first ``tag`` labelled ``label`` in the blocks."""
    for b in blocks:
        for n in b.iter(tag):
            if not n.labelled(label):
                continue
            gp = n.parent.parent if n.parent is not None else None
            if gp is None:
                return True, None
            for d in gp.iter("div"):
                if not d.has_class("datacontent"):
                    continue
                if value_in_strong:
                    s = ht.first(d.child_elements("strong"))
                    if s is not None and s.first_text() is not None:
                        return True, s.first_text()
                    continue
                if d.first_text() is not None:
                    return True, d.first_text()
            return True, None
    return False, None


def _second_child_div(n: ht.Node) -> ht.Node | None:
    divs = n.child_elements("div")
    return divs[1] if len(divs) > 1 else None


def extract_detail_page(doc: ht.Node, row: dict) -> dict:
    """All raw values of a detail page in one walk over its tree."""
    out: dict = {}
    metas = ht.head_metas(doc)
    for prop, col in (("og:title", "og_title"), ("og:image", "og_image")):
        m = ht.first(x for x in metas if x.attrs.get("property") == prop)
        out[col] = None if m is None else m.attrs.get("content")

    qf = ht.first(d for d in doc.iter("div") if d.has_class("quickfacts"))
    if qf is not None:
        out["summary"] = (lambda h: None if h is None else h.first_text())(ht.first(qf.iter("h1")))
        loc = ht.first(d for d in qf.child_elements("div") if d.attrs.get("class") == "location")
        span = None if loc is None else ht.first(loc.child_elements("span"))
        out["address"] = None if span is None else span.first_text()
        mk = ht.first(d for d in qf.iter("div") if d.has_class("merkmale"))
        out["facts"] = None if mk is None else mk.first_text()

    hf = ht.first(d for d in doc.iter("div") if d.has_class("hardfacts"))
    if hf is not None:
        ds = hf.child_elements("div")
        if len(ds) > 0:
            s = ht.first(ds[0].child_elements("strong"))
            out["hard_rent_raw"] = None if s is None else s.first_text()
        if len(ds) > 1:
            out["hard_area_raw"] = ds[1].first_text()
        if len(ds) > 2:
            out["hard_rooms_raw"] = ds[2].first_text()

    blocks = ht.parents(h for h in doc.iter("h2") if h.labelled("Preise"))
    out["kaltmiete_label"], out["kaltmiete_raw"] = _price_value(blocks, "strong", "Kaltmiete", True)
    out["nebenkosten_label"], out["nebenkosten_raw"] = _price_value(blocks, "div", "Nebenkosten", False)
    out["heizkosten"] = _price_value(blocks, "div", "Heizkosten", False)[1]
    out["warmmiete_row"] = _price_value(blocks, "div", "Warmmiete", False)[1]

    kaution_boxes = ht.parents(_labelled_divs(doc, "Kaution"))
    out["kaution_label"] = bool(kaution_boxes)
    out["kaution_raw"] = _section_p_text(kaution_boxes)
    immo = ht.parents(ht.parents(h for h in doc.iter("h2") if h.labelled("Immobilie")))
    out["online_id_raw"] = _section_p_text(immo)
    year = None
    for box in ht.parents(_labelled_divs(doc, "Wohnanlage")):
        d2 = _second_child_div(box)
        if d2 is None:
            continue
        year = _first_text_of(d2.child_elements("p"))
        if year is not None:
            break
    out["building_year_raw"] = year

    for col, label in TEXT_BLOCKS:
        boxes = ht.parents(_labelled_divs(doc, label))
        if not boxes:
            out[col] = None if col == NULLABLE_BLOCK else ""
            continue
        parts = []
        for box in boxes:
            d2 = _second_child_div(box)
            if d2 is None:
                continue
            for p in d2.child_elements("p"):
                for t in p.texts():
                    s = t.strip()
                    if s:
                        parts.append(s)
        out[col] = "\n".join(parts)
    return out


def detail_page_pass(detail_pages: DataFrame, keys: Sequence[str] = ("capture_id", "url")) -> DataFrame:
    """One row per detail page (non-empty HTML) with every raw value."""
    pages = detail_pages.where(F.col("html").isNotNull() & (F.length("html") > 0))
    return html_pass(pages, extract_detail_page, DETAIL_PAGE_SCHEMA, keys)


def html_meta(parsed: DataFrame) -> DataFrame:
    return parsed.select("capture_id", "og_title", "og_image")


def html_quick_facts(parsed: DataFrame) -> DataFrame:
    return parsed.select("capture_id", "summary", "address", "facts")


def hard_facts_columns() -> dict:
    missing = (F.col("hard_rent_raw").isNull() | F.col("hard_area_raw").isNull()
               | F.col("hard_rooms_raw").isNull())
    return {
        "headline_rent": F.when(~missing, first_token("hard_rent_raw", drop_dots=True)),
        "area": F.when(~missing, first_token("hard_area_raw", strip="after")),
        "rooms": F.when(~missing, strip_ws("hard_rooms_raw")),
        "missing": missing,
    }


def html_hard_facts(parsed: DataFrame) -> DataFrame:
    return parsed.select("capture_id", *[c.alias(n) for n, c in hard_facts_columns().items()])


def price_columns() -> dict:
    return {
        "kaltmiete": first_token("kaltmiete_raw", strip="after"),
        "nebenkosten": first_token("nebenkosten_raw", strip="after"),
        "heizkosten": F.col("heizkosten"),
        "warmmiete_row": F.col("warmmiete_row"),
        "label_without_value": (
            (F.col("kaltmiete_label") & F.col("kaltmiete_raw").isNull())
            | (F.col("nebenkosten_label") & F.col("nebenkosten_raw").isNull())),
    }


def html_price_table(parsed: DataFrame) -> DataFrame:
    return parsed.select("capture_id", *[c.alias(n) for n, c in price_columns().items()])


def labelled_columns() -> dict:
    online = F.replace(strip_ws("online_id_raw"), F.lit(ONLINE_ID_PREFIX), F.lit(""))
    return {
        "kaution": first_token("kaution_raw", strip="before"),
        "online_id": online,
        "building_year": strip_ws("building_year_raw"),
        "missing": (F.col("online_id_raw").isNull() | F.col("building_year_raw").isNull()
                    | (F.col("kaution_label") & F.col("kaution_raw").isNull())),
    }


def html_labelled_values(parsed: DataFrame) -> DataFrame:
    return parsed.select("capture_id", *[c.alias(n) for n, c in labelled_columns().items()])


def html_text_blocks(parsed: DataFrame) -> DataFrame:
    return parsed.select("capture_id", *[n for n, _ in TEXT_BLOCKS])


def first_tokens(parsed: DataFrame) -> DataFrame:
    """Raw and cut text of the five German-formatted values, one row per field."""
    specs = [
        ("headline_rent", "hard_rent_raw", first_token("hard_rent_raw", drop_dots=True)),
        ("area", "hard_area_raw", first_token("hard_area_raw", strip="after")),
        ("kaltmiete", "kaltmiete_raw", first_token("kaltmiete_raw", strip="after")),
        ("nebenkosten", "nebenkosten_raw", first_token("nebenkosten_raw", strip="after")),
        ("kaution", "kaution_raw", first_token("kaution_raw", strip="before")),
    ]
    rows = F.array(*[F.struct(F.lit(f).alias("field"), F.col(r).alias("raw"), t.alias("token"))
                     for f, r, t in specs])
    return (parsed.select("capture_id", F.explode(rows).alias("x"))
            .select("capture_id", "x.field", "x.raw", "x.token")
            .where(F.col("raw").isNotNull()))


def project_html_offer(parsed: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The 21-string listing row plus ``missing`` for pages lacking mandatory values."""
    hard = hard_facts_columns()
    price = price_columns()
    lab = labelled_columns()
    warm = F.coalesce(price["warmmiete_row"], hard["headline_rent"])
    cols = {
        "title": F.col("og_title"), "url": F.col("url"), "image": F.col("og_image"),
        "address": F.col("address"), "warmmiete": warm, "kaltmiete": price["kaltmiete"],
        "nebenkosten": price["nebenkosten"], "kaution": lab["kaution"], "area": hard["area"],
        "num_rooms": hard["rooms"], "facts": F.col("facts"), "keywords": F.col("keywords"),
        "heizkosten": price["heizkosten"], "parking": F.col("parking"),
        "building_year": lab["building_year"], "text_summary": F.col("summary"),
        "text_description": F.col("text_description"), "text_ausstattung": F.col("text_ausstattung"),
        "text_lage": F.col("text_lage"), "text_sonstiges": F.col("text_sonstiges"),
        "online_id": lab["online_id"],
    }
    missing = hard["missing"] | lab["missing"] | F.coalesce(price["label_without_value"], F.lit(False))
    return parsed.select("capture_id", *keep, *[c.alias(n) for n, c in cols.items()], missing.alias("missing"))


# ------------------------------------------------------------------- tables

TABLE_ROW_SCHEMA = T.StructType([
    T.StructField("pos", T.IntegerType()),
    T.StructField("cells", T.ArrayType(T.StringType())),
])


def table_row_extractor(table_id: str = PROXY_TABLE_ID):
    def extract(doc: ht.Node, row: dict):
        rows = [tr for t in doc.iter("table") if t.attrs.get("id") == table_id for tr in t.iter("tr")]
        for i, tr in enumerate(rows):
            if i == 0:
                continue
            yield {"pos": i, "cells": [td.first_text() for td in tr.child_elements("td")]}
    return extract


def html_table_rows(pages: DataFrame, table_id: str = PROXY_TABLE_ID) -> DataFrame:
    """Rows of the tables with id ``table_id`` after the first: ``capture_id, pos, cells``."""
    return html_rows(pages, table_row_extractor(table_id), TABLE_ROW_SCHEMA, keys=("capture_id",)) \
        .select("capture_id", "pos", "cells")


def complete_pairs(rows: DataFrame, sep: str = ":") -> DataFrame:
    """Rows whose first two cells are non-empty, joined as ``host:port``."""
    a = F.try_element_at(F.col("cells"), F.lit(1))
    b = F.try_element_at(F.col("cells"), F.lit(2))
    ok = a.isNotNull() & b.isNotNull() & (F.length(a) > 0) & (F.length(b) > 0)
    return rows.where(ok).select("capture_id", "pos", F.concat(a, F.lit(sep), b).alias("line"))


# -------------------------------------------------------------------- links

LINK_SCHEMA = T.StructType([
    T.StructField("pos", T.IntegerType()), T.StructField("href", T.StringType()),
    T.StructField("link", T.StringType()), T.StructField("host", T.StringType()),
])

_URL_WS = " \t\n\r\f"


def extract_links(doc: ht.Node, row: dict):
    """Every ``a`` with an href, resolved against the page URL."""
    base = row.get("url")
    pos = 0
    for a in doc.iter("a"):
        if "href" not in a.attrs:
            continue
        href = a.attrs["href"].strip(_URL_WS)
        link = _resolve(base, href) if base is not None else href
        yield {"pos": pos, "href": href, "link": link, "host": _host(link)}
        pos += 1


def page_links(pages: DataFrame) -> DataFrame:
    """``page_id, pos, href, link, host`` for every hyperlink of raw web pages."""
    return html_rows(pages, extract_links, LINK_SCHEMA, keys=("page_id", "url")) \
        .select("page_id", "pos", "href", "link", "host")


def extract_with(
    pages: DataFrame,
    fn: Callable[[ht.Node, dict], Iterable[dict]],
    schema: T.StructType,
    keys: Sequence[str] = ("capture_id", "url"),
    html: str = "html",
) -> DataFrame:
    """Run a caller's page function (zero or more rows per page), keeping errors per row."""
    return html_rows(pages, fn, schema, keys=keys, html=html, keep_errors=True)


def open_graph_rows(doc: ht.Node, row: dict) -> Iterator[dict]:
    """A page function for :func:`extract_with`: one row per Open Graph property of a page."""
    for m in doc.iter("meta"):
        prop = m.attrs.get("property")
        if prop and prop.startswith("og:"):
            yield {"property": prop, "content": m.attrs.get("content")}
