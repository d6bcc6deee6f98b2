"""Reports on formats and rents against brute force over the small and the odd tables."""

import datetime
import json
import math
from collections import Counter, defaultdict

import numpy as np
import pytest

import model
from mietwerk.plans import catalog, drift, drivers
from mietwerk.sources import tables


def _day(t):
    return t.astimezone(datetime.timezone.utc).date()


@pytest.fixture(scope="module", params=["small", "odd"])
def root(request):
    return request.getfixturevalue(request.param)


def test_rejects_by_day(spark, root):
    captures = {r.capture_id: r.asDict() for r in tables.api_captures(spark, root).collect() if r.fetched_at and r.site in (model.FLAT, model.SECT)}
    times = {i: c["fetched_at"] for i, c in captures.items()}
    items = []
    for i, c in captures.items():
        if c["kind"] == "detail":
            items.append((c["site"], times[i], model.judged(c, {})[0]))
        elif model.load_object(c["body"]) is None:
            items.append((c["site"], times[i], "malformed_body"))
        else:
            for e in model.list_entries([c]):
                untitled = c["site"] == model.FLAT and e["title"] is None
                items.append((c["site"], times[i], "missing_field" if untitled else "bad_offer_id" if e["offer_id"] is None else None))
    pages = {r.capture_id: r for r in tables.page_captures(spark, root).collect() if r.fetched_at and r.site == "immowelt"}
    complete = {r.capture_id: r.complete for r in catalog.page_completeness(spark, root).collect()}
    lost = {r.capture_id: r.missing for r in drift.html_pages.project_html_offer(catalog._parsed_details(spark, root)).select("capture_id", "missing").collect()}
    for i, p in pages.items():
        if p.kind == "list":
            items.append((p.site, p.fetched_at, None if complete[i] else "incomplete_page"))
        elif p.kind == "detail":
            items.append((p.site, p.fetched_at, "malformed_body" if not p.html else "missing_field" if lost[i] else None))
    n, total = Counter(), Counter()
    for site, at, reason in items:
        n[site, _day(at), reason] += 1
        total[site, _day(at)] += 1
    got = {(r.site, r.day, r.reason): (r.n, r.n_items) for r in catalog.rejects_by_day(spark, root).collect()}
    assert got == {k: (v, total[k[:2]]) for k, v in n.items() if k[2]} and got


def test_payload_fields(spark, root):
    want = defaultdict(lambda: [set(), 0, []])

    def walk(c, path, v):
        kind = {str: "string", bool: "boolean", int: "number", float: "number", type(None): "null", dict: "object", list: "array"}[type(v)]
        if path:
            w = want[c.site, c.kind, path, kind]
            w[0].add(c.capture_id)
            w[1] += 1
            w[2] += [c.fetched_at] if c.fetched_at else []
        for k, x in v.items() if isinstance(v, dict) else [("[]", x) for x in v] if isinstance(v, list) else []:
            walk(c, path + k if k == "[]" and isinstance(v, list) else f"{path}.{k}".lstrip("."), x)

    for c in {r.capture_id: r for r in tables.api_captures(spark, root).collect()}.values():
        if model.load_object(c.body) is not None:
            walk(c, "", json.loads(c.body))
    got = {tuple(r)[:4]: tuple(r)[4:] for r in catalog.payload_fields(spark, root).collect()}
    assert got == {k: (len(i), n, min(t, default=None), max(t, default=None)) for k, (i, n, t) in want.items()}


def test_members_of_nested_arrays():
    assert drift.json_members('{"a":[[1,"x"],{}],"b":{"c":null,"c.d":true}}') == {
        ("a", "array"): 1, ("a[]", "array"): 1, ("a[]", "object"): 1, ("a[][]", "number"): 1, ("a[][]", "string"): 1,
        ("b", "object"): 1, ("b.c", "null"): 1, ("b.c.d", "boolean"): 1}


def _regression(rows):
    """Ordinary least squares with one column for every postcode."""
    codes = sorted({r["postcode"] for r in rows})
    x = np.array([[math.log(r["area"]), *(float(r[f]) for f in drivers.FEATURES[1:]), *(r["postcode"] == c for c in codes)] for r in rows], float)
    y = np.log([r["preis_qm_kalt"] for r in rows])
    if np.linalg.matrix_rank(x) < x.shape[1]:
        return None
    b = np.linalg.lstsq(x, y, rcond=None)[0]
    error = np.sqrt(np.diag(np.linalg.inv(x.T @ x)) * ((y - x @ b) ** 2).sum() / (len(y) - x.shape[1]))
    return b[:8], error[:8]


def test_rent_drivers(spark, root):
    rentals = tables.rentals(spark, root)
    first = {}
    for r in sorted(rentals.collect(), key=lambda r: r.id):
        first.setdefault((r.site, r.offer_id), r)
    rows = [r for r in first.values() if all(r[c] is not None and 0 < r[c] < math.inf for c in ("preis_qm_kalt", "area"))]
    r = np.random.default_rng(1)
    made_up = [x.asDict() | {"offer_id": i, "id": i, "postcode": 10000 + i % 7} | {f: int(r.integers(2)) for f in drivers.FEATURES[1:]} for i, x in enumerate(rows[:200])]
    for table, held in ((rentals, [x.asDict() for x in rows]), (spark.createDataFrame(made_up, rentals.schema), made_up)):
        got = drivers.rent_drivers(table).collect()
        want = _regression(held)
        assert [g.feature for g in got] == list(drivers.FEATURES)
        assert {(g.n_offers, g.n_postcodes) for g in got} == {(len(held), len({x["postcode"] for x in held}))}
        if want is None:
            assert {(g.effect, g.std_error) for g in got} == {(None, None)}
        else:
            assert np.allclose([g.effect for g in got], want[0], rtol=1e-7) and np.allclose([g.std_error for g in got], want[1], rtol=1e-7)
    assert {(g.effect, g.n_offers) for g in drivers.rent_drivers(rentals.where("false")).collect()} == {(None, 0)}
