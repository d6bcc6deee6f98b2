"""HTML passes on pages made up for the tests, plus the messy shared web pages."""

import gc

from pyspark.sql import functions as F
from pyspark.sql import types as T

from mietwerk.operators import html_pages as hp
from mietwerk.operators import html_tree as ht

DETAIL = """<html><head>
<meta property="og:title" content="Helle Wohnung &amp; Balkon"><meta property="og:image" content="https://example.com/11.jpg">
<script>document.write("</p>");</script>
</head><body>
<div class="quickfacts"><h1>2 Zimmer</h1><div class="location"><span>10115 Berlin</span></div><div class="merkmale">Balkon</div></div>
<div class="hardfacts"><div><strong>1.200 €</strong></div><div>65,5 m²</div><div> 2 </div></div>
<div><h2>Preise und Kosten</h2>
  <div><div><strong>Kaltmiete</strong></div><div class="datacontent"><strong>1.050 €</strong></div></div>
  <div><div><div>Nebenkosten</div><div class="datacontent">150 €</div></div></div>
  <div><div><div>Heizkosten</div><div class="datacontent">inklusive</div></div></div>
</div>
<div><div>Kaution</div><div class="section_content"><p> 3.150 € </p></div></div>
<div><div><h2>Immobilie</h2></div><div class="section_content"><p>Online-ID: AB11</p></div></div>
<div><div>Wohnanlage</div><div><p>Baujahr: 1910</p></div></div>
<div><div>Objektbeschreibung</div><div><p> Ruhig. <br> <br><b>Saniert.</b></div></div>
</body></html>"""

LIST = """<html><head><script>var s = "<div class=\\"listitem_wrap\\">";</script></head><body>
<input type="hidden" id="estateIds" value="11,12,13">
<div class="listitem_wrap" data-estateid="11"><div class="listitem"><a href="/expose/11">A</a></div></div>
<div class="listitem_wrap" data-estateid="12"><div class="listitem"><a href="https://m.welt-homes.example.com/expose/12">B</a></div></div>
<div class="listitem_wrap ad"><div class="listitem"><a href="https://ads.tracker.example.net/x">Ad</a></div></div>
</body></html>"""

TABLE = """<table id="other"><tr><td>x</td></tr></table><table id="proxylisttable"><thead><tr><th>IP</th><th>Port</th></tr></thead>
<tbody><tr><td>192.0.2.1</td><td>8080</td></tr><tr><td></td><td>80</td></tr><tr><td> 198.51.100.2 </td><td>3128</td>
</tbody><tfoot><tr><th>IP</th><th>Port</th></tr></tfoot></table>"""


def _pages(spark, html, url="https://www.welt-homes.example.com/liste/berlin?cp=1"):
    return spark.createDataFrame([(1, url, html)], "capture_id long, url string, html string")


def test_detail_page_worked_example(spark):
    parsed = hp.detail_page_pass(_pages(spark, DETAIL, "https://www.welt-homes.example.com/expose/11"))
    row = hp.project_html_offer(parsed).first().asDict()
    assert row["missing"] is False
    assert (row["warmmiete"], row["area"], row["num_rooms"]) == ("1200", "65,5", "2")
    assert (row["kaltmiete"], row["nebenkosten"], row["heizkosten"]) == ("1.050", "150", "inklusive")
    assert (row["kaution"], row["online_id"], row["building_year"]) == ("3.150", "AB11", "Baujahr: 1910")
    assert row["text_description"] == "Ruhig.\nSaniert."
    assert (row["text_lage"], row["text_sonstiges"]) == ("", None)
    assert row["title"] == "Helle Wohnung & Balkon"
    assert (row["address"], row["facts"], row["text_summary"]) == ("10115 Berlin", "Balkon", "2 Zimmer")


def test_warmmiete_row_overrides_headline_and_missing_value_rejects(spark):
    html = DETAIL.replace('<div><div><div>Heizkosten',
                          '<div><div><div>Warmmiete</div><div class="datacontent">1.250 €</div></div></div>'
                          '<div><div><div>Heizkosten')
    row = hp.project_html_offer(hp.detail_page_pass(_pages(spark, html))).first()
    assert row.warmmiete == "1.250 €"
    broken = DETAIL.replace('<div class="datacontent"><strong>1.050 €</strong></div>', "")
    assert hp.project_html_offer(hp.detail_page_pass(_pages(spark, broken))).first().missing is True


def test_hard_facts_of_a_page(spark):
    assert hp.html_hard_facts(hp.detail_page_pass(_pages(spark, DETAIL))).collect() == [(1, "1200", "65,5", "2", False)]


def test_labelled_values_of_a_page(spark):
    assert hp.html_labelled_values(hp.detail_page_pass(_pages(spark, DETAIL))).collect() == [(1, "3.150", "AB11", "Baujahr: 1910", False)]


def test_price_table_of_a_page(spark):
    assert hp.html_price_table(hp.detail_page_pass(_pages(spark, DETAIL))).collect() == [(1, "1.050", "150", "inklusive", None, False)]


def test_hard_facts_are_null_together(spark):
    page = DETAIL.replace("<div>65,5 m²</div>", "<div></div>")
    assert hp.html_hard_facts(hp.detail_page_pass(_pages(spark, page))).collect() == [(1, None, None, None, True)]


def test_price_label_without_value_is_marked(spark):
    page = DETAIL.replace('<div class="datacontent">150 €</div>', "")
    assert hp.html_price_table(hp.detail_page_pass(_pages(spark, page))).collect() == [(1, "1.050", None, "inklusive", None, True)]


def test_labelled_values_without_online_id_are_marked(spark):
    page = DETAIL.replace("<p>Online-ID: AB11</p>", "")
    assert hp.html_labelled_values(hp.detail_page_pass(_pages(spark, page))).collect() == [(1, "3.150", None, "Baujahr: 1910", True)]


def test_tasks_parse_few_pages_at_once_and_free_their_trees(spark):
    def trees(doc, row):
        yield {"trees": sum(isinstance(o, ht.Node) and o.tag == "#document" for o in gc.get_objects())}

    pages = spark.range(500).selectExpr("id as capture_id", "'https://www.welt-homes.example.com/' as url", "'<p>a</p>' as html").coalesce(1)
    found = hp.html_rows(pages, trees, T.StructType().add("trees", "long"))
    assert (found.count(), found.agg(F.max("trees")).first()[0]) == (500, 1)


def test_list_page_cards_links_and_completeness(spark):
    parsed = hp.list_page_pass(_pages(spark, LIST))
    ids = hp.html_expected_ids(parsed).first()
    assert (ids.expected_ids, ids.n_expected) == (["11", "12", "13"], 3)
    cards = hp.resolve_card_links(hp.html_cards(parsed)).orderBy("pos").collect()
    assert [c.estate_id for c in cards] == ["11", "12", None]
    assert cards[0].link == "https://www.welt-homes.example.com/expose/11"
    kept = hp.filter_domains(hp.resolve_card_links(hp.html_cards(parsed))).collect()
    assert sorted(k.estate_id for k in kept) == ["11", "12"]
    assert hp.page_completeness(parsed).first().complete is True
    incomplete = hp.list_page_pass(_pages(spark, LIST.replace("11,12,13", "11,12")))
    assert hp.page_completeness(incomplete).first().complete is False


def test_table_rows_and_pairs(spark):
    rows = hp.html_table_rows(_pages(spark, TABLE)).orderBy("pos").collect()
    assert [(r.pos, r.cells) for r in rows] == [(1, ["192.0.2.1", "8080"]), (2, [None, "80"]),
                                                (3, [" 198.51.100.2 ", "3128"]), (4, [])]
    lines = [r.line for r in hp.complete_pairs(hp.html_table_rows(_pages(spark, TABLE))).orderBy("pos").collect()]
    assert lines == ["192.0.2.1:8080", " 198.51.100.2 :3128"]


def test_links_of_every_shared_page_parse(spark, small):
    from mietwerk.sources import tables

    pages = tables.read_table(spark, small, "pages")
    links = hp.page_links(pages)
    assert links.count() > 0
    assert links.where(F.col("link").isNull() & F.col("href").isNotNull()).count() == 0
