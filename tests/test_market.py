"""Offers over all portals, flats, medians and refreshed stored offers against brute force.  Made-up rows are marked as such."""

import datetime
import random
import re
import statistics
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

import model
from mietwerk.functions.literals import german_number
from mietwerk.operators.medians import exact_medians
from mietwerk.plans import api_ingest, catalog, market, refresh
from mietwerk.sources import tables
from test_ingest_model import _inputs, _same


def plain_german(text):
    s = re.sub("€$", "", text.strip()).strip() if text is not None else ""
    return float(s.replace(".", "").replace(",", ".")) if re.fullmatch(r"([0-9]+|[0-9]{1,3}(\.[0-9]{3})+)(,[0-9]+)?", s) else None


def test_german_numbers(spark):
    texts = ["1.200 €", "65,5", "1.20", "1.2000", "12.345.678,90€", " 7 ", "", None, "€", "VB", "-5", "1,", ",5", "1200,5 €", "1.200.00", "5 €€", "０", "70 m²", " 812 €\n"]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select("t", german_number("t").alias("n")).collect()
    assert [r.n for r in got] == [plain_german(r.t) for r in got]
    assert [r.n for r in got][:4] == [1200.0, 65.5, None, None]


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_all_portal_offers(spark, request, folder):
    root = request.getfixturevalue(folder)
    captures, _, gazetteer = _inputs(spark, root)
    place, want = model.places(gazetteer), {}
    for key, c in model.first_seen(captures).items():
        reason, row = model.judged(c, place)
        if reason is None and not (key[0] == model.FLAT and (row["title"] is None or model.is_swap(row["title"]))):
            want[key] = row | {"first_seen": c["fetched_at"]}
    firsts = {r.url: r.fetched_at for r in catalog.html_run(spark, root).first_seen_details().select("url", "fetched_at").collect()}
    for r in catalog.project_html_offer(spark, root).collect():
        code = re.search(r"(?<![0-9])[0-9]{5}(?![0-9])", r.address or "")
        if code and int(code[0]) >= 10000:
            row = {k: plain_german(r[k]) for k in ("warmmiete", "kaltmiete", "nebenkosten", "area", "num_rooms")}
            row["num_rooms"] = row["num_rooms"] or 1.0
            row["preis_qm_kalt"] = row["kaltmiete"] / row["area"] if row["area"] and row["kaltmiete"] is not None else None
            row["geo_latitude"], row["geo_longitude"] = place.get(int(code[0]), (None, None))
            want["immowelt", r.url] = row | {"title": r.title, "address": r.address, "postcode": int(code[0]), "first_seen": firsts[r.url] and firsts[r.url].timestamp()}
    rows = catalog.all_portal_offers(spark, root).collect()
    got = {(r.site, r.url): r.asDict() for r in rows}
    assert len(rows) == len(got) and {s for s, _ in got} == {"wg-gesucht", "immoscout", "immowelt"}
    assert set(got) == set(want)
    for key, row in got.items():
        row["first_seen"] = row["first_seen"] and row["first_seen"].timestamp()
        bad = {c: (row[c], want[key][c]) for c in market.OFFER_COLUMNS[2:] if not _same(row[c], want[key][c])}
        assert not bad, (key, bad)


OFFER = "site string, url string, postcode int, num_rooms double, area double, kaltmiete double, first_seen timestamp, preis_qm_kalt double"


def made_up_offers(n, seed):
    """Offers invented for the tests: a long chain, a crowded cell, unusable numbers and random ones."""
    r, day = random.Random(seed), datetime.datetime(2026, 3, 1, 12)
    rows = [("b", f"chain{i}", 10115, 2.0, 50.0 + i // 3, 500.9 + 10 * i, day, 9.5) for i in range(60)]
    rows += [("a", f"same{i}", 10117, 2.0, 70.2, 700.0, None, 1.0) for i in range(80)]
    rows += [("a", "none", 10117, 2.0, None, 700.0, day, None), ("a", "zero", 10117, 2.0, 70.0, 0.0, day, 0.0), ("c", "less", 10117, 2.0, -70.0, 700.0, day, -10.0)]
    for i in range(n):
        area, rent = r.uniform(0.2, 12), r.uniform(0.5, 160)
        rows.append((r.choice("abc"), f"u{i}", r.choice([12000, 12001]), r.choice([1.0, 1.5]), area, rent, r.choice([None, day + datetime.timedelta(days=r.randint(0, 80))]), round(rent / area, r.choice([0, 9])) or None))
    return rows


def test_same_flat_offers(spark):
    rows = made_up_offers(250, 1)
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    def usable(x):
        return (x[4] or 0) > 0 and (x[5] or 0) > 0

    for i, x in enumerate(rows):
        for j, y in enumerate(rows[:i]):
            if usable(x) and usable(y) and x[2:4] == y[2:4] and abs(int(x[4]) - int(y[4])) <= 1 and abs(int(x[5]) - int(y[5])) <= 10:
                root[find(i)] = find(j)
    flats = defaultdict(list)
    for i, x in enumerate(rows):
        flats[find(i)].append(x)
    want = {}
    for flat in flats.values():
        first = min(flat, key=lambda x: (x[6] is None, x[6] or 0, x[0], x[1]))
        want |= {x[:2]: (*first[:2], len(flat), len({y[0] for y in flat})) for x in flat}
    got = market.same_flat_offers(spark.createDataFrame(rows, OFFER)).collect()
    assert {tuple(r[:2]): tuple(r[2:]) for r in got} == want and len(got) == len(rows)
    assert want["b", "chain59"][1] == "chain0"


def test_monthly_rent_index(spark):
    groups, months = defaultdict(list), defaultdict(list)
    rows = made_up_offers(400, 2)
    for x in rows:
        if x[6] is not None and (x[7] or 0) > 0:
            groups[x[6].date().replace(day=1), x[2]].append(x[7])
            months[x[6].date().replace(day=1)].append(x[7])
    median = {k: statistics.median(v) for k, v in groups.items()}
    want = {}
    for (month, code), values in groups.items():
        before = median.get(((month - datetime.timedelta(days=1)).replace(day=1), code))
        want[month, code] = (len(values), median[month, code], statistics.median(months[month]), before and median[month, code] / before - 1)
    got = {(r.month, r.postcode): tuple(r[2:]) for r in market.monthly_rent_index(spark.createDataFrame(rows, OFFER)).collect()}
    assert got == want and any(v[3] for v in want.values())


def test_medians_of_equal_and_extreme_values(spark):
    groups = {1: [2.0] * 9 + [3.0], 2: [1e-300, 1e300], 3: [5.0], 4: [1.0, 2.0, 2.0, 7.0], 5: [1.0] * 3 + [8.0] * 3}
    rows = spark.createDataFrame([(k, v) for k, values in groups.items() for v in values], "k int, v double")
    got = exact_medians(rows, ["k"], "v").collect()
    assert {r.k: (r.n, r.median) for r in got} == {k: (len(v), statistics.median(v)) for k, v in groups.items()}


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_refreshed_stored_offers(spark, request, folder):
    root = request.getfixturevalue(folder)
    captures, rentals, gazetteer = _inputs(spark, root)
    place, newest = model.places(gazetteer), {}
    for c in captures:
        reason, row = model.judged(c, place) if c["kind"] == "detail" else ("list", None)
        at = (c["fetched_at"] is not None, c["fetched_at"] or 0, c["capture_id"])
        if reason is None and at >= newest.get((c["site"], row["offer_id"]), (at,))[0]:
            newest[c["site"], row["offer_id"]] = (at, row)
    got = {r.id: r.asDict() for r in catalog.refresh_stored_offers(spark, root).collect()}
    assert len(got) == len(rentals) and any(r["refreshed"] for r in got.values())
    for old in rentals:
        _, new = newest.get((old["site"], old["offer_id"]), (None, None))
        row = got[old["id"]]
        assert row["refreshed"] == (new is not None)
        bad = {c: (row[c], v) for c, v in (new or old).items() if not _same(row[c], v)}
        assert not bad, (old["id"], bad)


def test_second_refresh_changes_nothing(spark, small):
    captures, places = tables.api_captures(spark, small), tables.gazetteer(spark, small)
    once = refresh.refresh_stored_offers(tables.rentals(spark, small), captures, places)
    again = refresh.refresh_stored_offers(once.drop("refreshed"), captures, places)
    assert once.exceptAll(again).count() == again.exceptAll(once).count() == 0


def test_an_entry_without_title_does_not_hide_a_good_one(spark, small):
    """Invented list captures: one URL is listed first without and then with a title."""
    body = '{"_embedded":{"offers":[{"offer_id":"77","offer_title":%s}]}}'
    lists = spark.createDataFrame([(i, "wg-gesucht", "list", f"l{i}", body % t, None) for i, t in enumerate(["null", '"Zimmer"'])], tables.api_captures(spark, small).schema)
    run = api_ingest.ApiRun(lists, tables.rentals(spark, small).limit(0), tables.gazetteer(spark, small))
    assert [tuple(r) for r in api_ingest.ingest_outcomes(run).collect()] == [("wg-gesucht", "pending", 1)]


def test_positions_of_extreme_ids(spark):
    """Invented ids at both ends of the range, one of them stored twice."""
    from mietwerk.plans.stored import sorted_known_ids

    ids = [-5, 2**63 - 1, 3, 3, -2**63]
    rows = spark.createDataFrame([("immoscout", i) for i in ids], "site string, offer_id long")
    assert sorted((r.pos, r.offer_id) for r in sorted_known_ids(rows).collect()) == list(enumerate(sorted(ids), 1))


def test_bodies_with_more_than_one_value_are_malformed(spark):
    """Invented bodies."""
    from mietwerk.sources.json_bodies import decode_flat_details

    bodies = ['{"rent_costs":1}', '{"rent_costs":1}{"a":2}', '{"rent_costs":1},{"a":2}', ' {"a":"}{"}\n', '{"a":1} x }', "[{}]"]
    rows = spark.createDataFrame(list(enumerate(bodies)), "capture_id long, body string")
    assert [r.malformed for r in decode_flat_details(rows).orderBy("capture_id").collect()] == [False, True, True, False, True, True]
    assert rows.where(F.col("body").isNull()).count() == 0
