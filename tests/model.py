"""A brute-force, single-machine statement of the API ingest rules.

Plain Python over collected rows, written from the rules rather than from
the Spark code, so the Spark jobs can be checked against it on small tables.
"""

from __future__ import annotations

import json
import math
import re

FLAT, SECT = "wg-gesucht", "immoscout"
FLAT_PREFIX = "https://www.flatshare.example.com/api/public/offers/"
SECT_PREFIX, SECT_SUFFIX = "https://api.scout.example.com/expose/", "?searchId=&nextgen=false"
PLACEHOLDER = "The full address is available from the agent."


def strip(s):
    return None if s is None else re.sub(r"^\s+|\s+$", "", s)


def text(v):
    """A JSON leaf as text: strings as is, numbers as decimal text, booleans lower case."""
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, int):
        return str(v)
    if isinstance(v, float):
        return repr(v)
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"))


def load_object(body):
    if body is None:
        return None
    try:
        v = json.loads(body)
    except ValueError:
        return None
    return v if isinstance(v, dict) else None


def to_int(s, bits=32):
    s = strip(s)
    if s is None:
        return None
    if re.fullmatch(r"[+-]?[0-9]+", s):
        v = int(s)
        return v if -(2 ** (bits - 1)) <= v < 2 ** (bits - 1) else None
    return {"true": 1, "false": 0}.get(s)


def strict_id(s):
    s = strip(s)
    if s is None or not re.fullmatch(r"[+-]?[0-9]+", s):
        return None
    v = int(s)
    return v if -(2 ** 63) <= v < 2 ** 63 else None


def to_double(s):
    s = strip(s)
    if s is None:
        return None
    if re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", s):
        v = float(s)
        return None if math.isinf(v) else v
    return {"true": 1.0, "false": 0.0}.get(s)


def code(s, values):
    s = strip(s)
    if s is None or not re.fullmatch(r"[+-]?[0-9]+", s):
        return None, True
    i = int(s)
    if i < 0 or i >= len(values):
        return None, True
    return values[i], False


def ratio(rent, area):
    r, a = to_double(rent), to_double(area)
    if r is None or a is None or a == 0:
        return None
    return r / a


def places(gazetteer_rows):
    groups = {}
    for g in gazetteer_rows:
        c = strip(g["postal_code"])
        if c is None or not re.fullmatch(r"[0-9]+", c):
            continue
        groups.setdefault(int(c), []).append(g)
    out = {}
    for pc, rows in groups.items():
        lat = [r["latitude"] for r in rows if r["latitude"] is not None]
        lng = [r["longitude"] for r in rows if r["longitude"] is not None]
        out[pc] = (sum(lat) / len(lat) if lat else None, sum(lng) / len(lng) if lng else None)
    return out


def is_swap(title):
    return title is None or "tausch" in title.lower() or "swap" in title.lower()


def list_entries(captures):
    seen = set()
    out = []
    for c in captures:
        if c["kind"] != "list" or c["capture_id"] in seen:
            continue
        seen.add(c["capture_id"])
        doc = load_object(c["body"])
        if doc is None:
            continue
        if c["site"] == FLAT:
            emb = doc.get("_embedded")
            offers = emb.get("offers") if isinstance(emb, dict) else None
            for e in offers if isinstance(offers, list) else []:
                raw = text(e.get("offer_id")) if isinstance(e, dict) else None
                title = text(e.get("offer_title")) if isinstance(e, dict) else None
                i = strict_id(raw)
                url = None if i is None else FLAT_PREFIX + str(i)
                out.append(dict(site=FLAT, list_url=c["url"], raw=raw, title=title, offer_id=i, url=url))
        elif c["site"] == SECT:
            markers = doc.get("markers")
            for m in markers if isinstance(markers, list) else []:
                objs = m.get("objects") if isinstance(m, dict) else None
                for o in objs if isinstance(objs, list) else []:
                    raw = text(o.get("id")) if isinstance(o, dict) else None
                    url = None if raw is None else SECT_PREFIX + raw + SECT_SUFFIX
                    out.append(dict(site=SECT, list_url=c["url"], raw=raw, title=None,
                                    offer_id=strict_id(raw), url=url))
    return out


def frontier(entries, known):
    out = {}
    for e in entries:
        if e["site"] == FLAT and is_swap(e["title"]):
            continue
        if e["offer_id"] is None or (e["site"], e["offer_id"]) in known:
            continue
        k = (e["site"], e["url"])
        f = out.setdefault(k, dict(offer_id=e["offer_id"], parent_url=e["list_url"], listings=0))
        f["parent_url"] = min(f["parent_url"], e["list_url"])
        f["listings"] += 1
    return out


def first_seen(captures):
    best = {}
    for c in captures:
        if c["kind"] != "detail":
            continue
        key = (c["fetched_at"] is None, c["fetched_at"] or 0, c["capture_id"])
        k = (c["site"], c["url"])
        if k not in best or key < best[k][0]:
            best[k] = (key, c)
    return {k: v[1] for k, v in best.items()}


CATEGORY = [None, "Wohnung", "Wohnung", "Haus"]
KITCHEN = [None, 1, 1, 1, 0]
HANDICAP = [None, 1, 0]
HEATING = [None, "central_heating", "gas_heating", "self_contained_central_heating", "district_heating"]


def flat_offer(doc, url):
    """``(reason, raw row)`` of a flat payload."""
    f = {k: text(v) for k, v in doc.items()}
    g = f.get
    pt, b1 = code(g("category"), CATEGORY)
    ki, b2 = code(g("kitchen_availability"), KITCHEN)
    ha, b3 = code(g("handicap_accessible"), HANDICAP)
    he, b4 = code(g("heating"), HEATING)
    if b1 or b2 or b3 or b4:
        return "bad_code", None
    q = ratio(g("rent_costs"), g("property_size"))
    if q is None:
        return "bad_ratio", None
    row = dict(site=FLAT, title=g("offer_title"), url=url, image=None, property_type=pt,
               warmmiete=g("total_costs"), kaltmiete=g("rent_costs"), nebenkosten=g("utility_costs"),
               heizungskosten=None, kaution=g("bond_costs"), area=g("property_size"),
               num_rooms=g("number_of_rooms"), address=g("street"), postcode=g("postcode"),
               geo_latitude=g("geo_latitude"), geo_longitude=g("geo_longitude"), offer_id=g("offer_id"),
               balcony=g("balcony"), energy_building_year=g("energy_building_year"),
               kitchen_availability=ki, cellar=g("cellar"), pets_allowed=None,
               energy_efficiency_class=g("energy_efficiency_class"),
               energy_consumption=g("energy_consumption"), elevator=g("elevator"),
               floor_level=g("floor_level"), garden=g("garden"), handicap_accessible=ha,
               freetext_property_description=g("freetext_property_description"),
               freetext_area_description=g("freetext_area_description"),
               freetext_other=g("freetext_other"), heating=he, preis_qm_kalt=q,
               available_from_date=g("available_from_date"))
    return None, row


def _of(sections, kind):
    return [s for s in sections if s.get("type") == kind]


def _named(items, key, *words):
    """The items whose ``key`` holds one of ``words``."""
    return [x for x in items if isinstance(x.get(key), str) and any(w in x[key] for w in words)]


def _last(values):
    return values[-1] if values else None


def section_coordinates(sections):
    place = _last([s["location"] for s in _of(sections, "MAP") if s.get("location") is not None]) or {}
    return text(place.get("lat")), text(place.get("lng"))


def section_address(sections):
    """``(a line is missing somewhere, address)``."""
    lines = [(text(s.get("addressLine1")), text(s.get("addressLine2"))) for s in _of(sections, "MAP")]
    whole = _last([x for x in lines if None not in x])
    return any(None in x for x in lines), whole and " ".join(whole).replace(PLACEHOLDER, "")


def section_deposit(sections):
    costs = _named(_of(sections, "ATTRIBUTE_LIST"), "title", "Kosten", "Costs")
    found = [a for s in costs for a in _named(s.get("attributes") or [], "label", "Kaution", "Deposit")]
    return text((_last(found) or {}).get("text"))


def section_available_from(sections):
    costs = _named(_of(sections, "ATTRIBUTE_LIST"), "title", "Kosten", "Costs")
    main = [s for s in _named(_of(sections, "ATTRIBUTE_LIST"), "title", "Hauptkriterien", "Main criteria") if s not in costs]
    found = [_named(s.get("attributes") or [], "label", "Bezugsfrei", "Vacant")[:1] for s in main]
    return text((_last([f[0] for f in found if f]) or {}).get("text"))


TEXT_RULES = {"description": ("Objektbeschreibung", "Property description"), "furnishing": ("Ausstattung", "Furnishing"),
              "area": ("Lage", "Location"), "other": ("Sonstiges", "Further notes")}


def section_text(sections, wanted):
    """Text of the last free-text section whose first matching rule is ``wanted``."""
    def rule(section):
        return next((name for name, words in TEXT_RULES.items() if _named([section], "title", *words)), None)
    return text((_last([s for s in _of(sections, "TEXT_AREA") if rule(s) == wanted]) or {}).get("text"))


# Stored columns that are one parameter as it is, and those that are y or n.
PARAMETERS = {"warmmiete": "obj_totalRent", "kaltmiete": "obj_baseRent", "nebenkosten": "obj_serviceCharge", "heizungskosten": "obj_heatingCosts",
              "area": "obj_livingSpace", "num_rooms": "obj_noRooms", "postcode": "obj_zipCode", "offer_id": "obj_scoutId",
              "energy_building_year": "obj_yearConstructed", "energy_efficiency_class": "obj_energyEfficiencyClass",
              "energy_consumption": "obj_thermalChar", "floor_level": "obj_floor", "heating": "obj_heatingType"}
FLAGS = {"balcony": "obj_balcony", "kitchen_availability": "obj_hasKitchen", "cellar": "obj_cellar", "pets_allowed": "obj_petsAllowed",
         "elevator": "obj_lift", "garden": "obj_garden", "handicap_accessible": "obj_barrierFree"}


def sectioned_offer(doc, url):
    sections, params = doc.get("sections"), doc.get("adTargetingParameters")
    if not (isinstance(sections, list) and isinstance(params, dict)):
        return "missing_field", None
    line_missing, address = section_address(sections)
    if line_missing:
        return "missing_address_line", None
    value = {k: text(v) for k, v in params.items()}
    per_sqm = ratio(value.get("obj_baseRent"), value.get("obj_livingSpace"))
    if per_sqm is None:
        return "bad_ratio", None
    kind = value.get("obj_immotype")
    lat, lng = section_coordinates(sections)
    row = {column: value.get(name) for column, name in PARAMETERS.items()}
    row |= {column: {"y": 1, "n": 0}.get(value.get(name)) for column, name in FLAGS.items()}
    row |= {"site": SECT, "url": url, "image": None, "title": text((_last(_of(sections, "TITLE")) or {}).get("title")),
            "property_type": {"haus_miete": "Haus", "wohnung_miete": "Wohnung"}.get(kind, kind), "preis_qm_kalt": per_sqm,
            "address": address, "geo_latitude": lat, "geo_longitude": lng, "kaution": section_deposit(sections),
            "available_from_date": section_available_from(sections),
            "freetext_property_description": section_text(sections, "description"),
            "freetext_area_description": section_text(sections, "area"), "freetext_other": section_text(sections, "other")}
    return None, row


def _num(v, parse):
    return v if isinstance(v, (int, float)) and not isinstance(v, bool) else parse(v)


def clean(row, place):
    """``(reason, stored row)`` after id, postcode and coordinate rules."""
    oid = strict_id(row["offer_id"])
    if oid is None:
        return "bad_offer_id", None
    pc = to_int(row["postcode"])
    if pc is None or pc < 10000:
        return "bad_postcode", None
    out = dict(row)
    out["offer_id"], out["postcode"] = oid, pc
    for k in ("warmmiete", "kaltmiete", "nebenkosten", "heizungskosten", "area", "preis_qm_kalt"):
        out[k] = _num(row[k], to_double)
    lat, lng = to_double(row["geo_latitude"]), to_double(row["geo_longitude"])
    if lat is None or lng is None:
        lat, lng = place.get(pc, (None, None))
    out["geo_latitude"], out["geo_longitude"] = lat, lng
    rooms = to_double(row["num_rooms"])
    out["num_rooms"] = 1.0 if rooms is None or rooms == 0 else rooms
    for k in ("balcony", "energy_building_year", "kitchen_availability", "cellar", "pets_allowed",
              "elevator", "garden", "handicap_accessible"):
        v = _num(row[k], to_int)
        out[k] = 0 if v is None else v
    out["floor_level"] = to_int(row["floor_level"])
    return None, out


def judged(capture, place):
    """``(reason, stored row)`` of one detail capture."""
    doc = load_object(capture["body"])
    if doc is None:
        return "malformed_body", None
    reason, row = (flat_offer if capture["site"] == FLAT else sectioned_offer)(doc, capture["url"])
    return (reason, None) if reason else clean(row, place)


def ingest(captures, rentals, gazetteer):
    """``(outcome per (site, url) of the fetched frontier, accepted rows by (site, url))``."""
    known = {(r["site"], r["offer_id"]) for r in rentals}
    entries = list_entries(captures)
    front = frontier(entries, known)
    firsts = first_seen(captures)
    place = places(gazetteer)
    reasons, accepted = {}, {}
    for (site, url), f in front.items():
        c = firsts.get((site, url))
        if c is None:
            continue
        reason, row = judged(c, place)
        reasons[(site, url)] = reason
        if reason is None:
            accepted[(site, url)] = row
    return entries, front, reasons, accepted
