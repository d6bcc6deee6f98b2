"""Field extraction from the ordered ``sections`` array of sectioned payloads.

Every rule is an array expression over one row's sections, so nothing is
exploded and regrouped: no shuffle, and section order is kept.  Label and
title tests are case-sensitive substring matches against a German and an
English spelling.  The rules differ in which match wins, exactly as the
source folds its sections:

* title, location, address, deposit, stated price: the last match wins;
* availability: the first match inside a section, from the last section
  that has one;
* free texts: each section goes to the first class its title passes, and the
  last section of a class wins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Labels and titles the rules look for, each as (German, English).
COST_TITLES = ("Kosten", "Costs")
DEPOSIT_LABELS = ("Kaution", "Deposit")
PRICE_SQM_LABELS = ("Preis/m", "Net Price/m")
MAIN_CRITERIA_TITLES = ("Hauptkriterien", "Main criteria")
AVAILABILITY_LABELS = ("Bezugsfrei", "Vacant")
TEXT_CLASSES = (
    ("property_description", ("Objektbeschreibung", "Property description")),
    ("furnishing", ("Ausstattung", "Furnishing")),
    ("area_description", ("Lage", "Location")),
    ("other", ("Sonstiges", "Further notes")),
)
# Placeholder the portal puts in place of a hidden street address.
ADDRESS_PLACEHOLDER = "The full address is available from the agent."

_EMPTY_ATTRS = "array<struct<label:string,text:string>>"


def contains_any(c: Column, terms: Sequence[str]) -> Column:
    """Case-sensitive substring test; a null value matches nothing."""
    hit = F.lit(False)
    for t in terms:
        hit = hit | F.coalesce(c.contains(t), F.lit(False))
    return hit


def _of_type(sections: Column, kind: str) -> Column:
    return F.filter(sections, lambda s: F.coalesce(s["type"] == kind, F.lit(False)))


def _last(arr: Column) -> Column:
    return F.try_element_at(arr, F.lit(-1))


def _first(arr: Column) -> Column:
    return F.try_element_at(arr, F.lit(1))


def section_title(sections: Column) -> Column:
    """Title of the last ``TITLE`` section."""
    return _last(_of_type(sections, "TITLE"))["title"]


def section_location(sections: Column) -> Column:
    """Location struct ``(lat, lng)`` of the last ``MAP`` section that has one."""
    with_loc = F.filter(_of_type(sections, "MAP"), lambda s: s["location"].isNotNull())
    return _last(with_loc)["location"]


def section_address(sections: Column, placeholder: str = ADDRESS_PLACEHOLDER) -> tuple[Column, Column]:
    """``(address, missing_line)`` from the ``MAP`` sections.

    ``missing_line`` is true when any ``MAP`` section lacks a line, and then
    the address is null.  Otherwise the last section's two lines are joined
    with a space and every placeholder sentence removed, without trimming.
    """
    maps = _of_type(sections, "MAP")
    missing = F.coalesce(
        F.exists(maps, lambda s: s["addressLine1"].isNull() | s["addressLine2"].isNull()),
        F.lit(False))
    last = _last(maps)
    joined = F.concat(last["addressLine1"], F.lit(" "), last["addressLine2"])
    address = F.when(~missing, F.replace(joined, F.lit(placeholder), F.lit("")))
    return address, missing


def _attributes(sections: Column) -> Column:
    return F.flatten(F.transform(sections, lambda s: F.coalesce(s["attributes"], F.array().cast(_EMPTY_ATTRS))))


def _cost_sections(sections: Column) -> Column:
    return F.filter(_of_type(sections, "ATTRIBUTE_LIST"), lambda s: contains_any(s["title"], COST_TITLES))


def section_costs(sections: Column) -> tuple[Column, Column]:
    """``(deposit, stated_price_sqm)`` from cost lists; the last match wins."""
    attrs = _attributes(_cost_sections(sections))
    deposit = _last(F.filter(attrs, lambda a: contains_any(a["label"], DEPOSIT_LABELS)))["text"]
    price = _last(F.filter(
        attrs,
        lambda a: ~contains_any(a["label"], DEPOSIT_LABELS) & contains_any(a["label"], PRICE_SQM_LABELS),
    ))["text"]
    return deposit, price


def section_availability(sections: Column) -> Column:
    """Move-in text: first match in a section, from the last section with one."""
    lists = F.filter(
        _of_type(sections, "ATTRIBUTE_LIST"),
        lambda s: ~contains_any(s["title"], COST_TITLES) & contains_any(s["title"], MAIN_CRITERIA_TITLES),
    )
    hits = F.transform(
        lists,
        lambda s: _first(F.filter(
            F.coalesce(s["attributes"], F.array().cast(_EMPTY_ATTRS)),
            lambda a: contains_any(a["label"], AVAILABILITY_LABELS))),
    )
    return _last(F.filter(hits, lambda h: h.isNotNull()))["text"]


def _text_class(title: Column) -> Column:
    out = None
    for name, terms in TEXT_CLASSES:
        test = contains_any(title, terms)
        out = F.when(test, F.lit(name)) if out is None else out.when(test, F.lit(name))
    return out


def section_texts(sections: Column) -> dict[str, Column]:
    """Text of the last ``TEXT_AREA`` section of each class, keyed by class."""
    classified = F.transform(
        _of_type(sections, "TEXT_AREA"),
        lambda s: F.struct(_text_class(s["title"]).alias("cls"), s["text"].alias("text")),
    )
    return {name: _last(F.filter(classified, _class_is(name)))["text"] for name, _ in TEXT_CLASSES}


def _class_is(name: str):
    return lambda x: x["cls"] == name


def parameter(params: Column, key: str) -> Column:
    """Exact, case-sensitive lookup in the targeting parameters; null when missing."""
    return F.try_element_at(params, F.lit(key))
