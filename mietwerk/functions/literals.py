"""Narrow literal parsing and small recodings as built-in Column expressions.

Values arrive as raw strings.  Parsing is deliberately narrower than Python's
``int``/``float``: surrounding white space is stripped, then only plain ASCII
literals are accepted (no ``1_000``, ``nan``, ``inf``, ``0x1p3`` or ``1d``),
plus the JSON booleans ``true``/``false`` as 1/0 for numeric fields.  Guards
are regular expressions in front of ``try_cast`` so that ANSI mode never
raises and every expression stays inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Unicode white space at either end of a string.
_EDGE_WS = r"(?U)^\s+|\s+\z"
_INT_LITERAL = r"^[+-]?[0-9]+$"
_DECIMAL_LITERAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


# The same rules as SQL text, used when the input is a column name or path:
# one expression per call instead of a tree of small Column objects, which
# keeps plan construction cheap for wide projections.
_STRIP_SQL = r"'(?U)^\\s+|\\s+\\z'"
_INT_SQL = "'^[+-]?[0-9]+$'"
_DECIMAL_SQL = r"'^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?$'"


def _stripped_sql(name: str) -> str:
    return f"regexp_replace({name}, {_STRIP_SQL}, '')"


def to_int_sql(name: str) -> str:
    s = _stripped_sql(name)
    return (f"CASE WHEN {s} RLIKE {_INT_SQL} THEN try_cast({s} AS INT) "
            f"WHEN {s} = 'true' THEN 1 WHEN {s} = 'false' THEN 0 END")


def to_double_sql(name: str) -> str:
    s = _stripped_sql(name)
    v = f"try_cast({s} AS DOUBLE)"
    return (f"CASE WHEN {s} RLIKE {_DECIMAL_SQL} THEN (CASE WHEN abs({v}) != double('Infinity') THEN {v} END) "
            f"WHEN {s} = 'true' THEN 1.0D WHEN {s} = 'false' THEN 0.0D END")


def strict_offer_id_sql(name: str) -> str:
    s = _stripped_sql(name)
    return f"CASE WHEN {s} RLIKE {_INT_SQL} THEN try_cast({s} AS BIGINT) END"


def _sql_literal(v) -> str:
    if v is None:
        return "NULL"
    if isinstance(v, str):
        return "'" + v.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return repr(v)


def strip_ws(c: ColumnOrName) -> Column:
    """Remove Unicode white space at both ends (``trim`` only removes spaces)."""
    return F.regexp_replace(_col(c), _EDGE_WS, "")


def _boolean_number(s: Column, one: Column, zero: Column) -> Column:
    return F.when(s == "true", one).when(s == "false", zero)


def to_int(c: ColumnOrName) -> Column:
    """Integer literal within the 32-bit range, or ``true``/``false``; else null.

    ``'3.0'``, ``'1e3'``, ``'EG'`` and ``'10115.0'`` give null; ``'+7'`` gives 7
    and ``'01067'`` gives 1067.
    """
    if isinstance(c, str):
        return F.expr(to_int_sql(c))
    s = strip_ws(c)
    return (
        F.when(s.rlike(_INT_LITERAL), s.try_cast("int"))
        .otherwise(_boolean_number(s, F.lit(1), F.lit(0)))
    )


def to_double(c: ColumnOrName) -> Column:
    """Decimal or exponent literal, or ``true``/``false``; else null.

    ``'1e3'`` gives 1000.0, ``'1.200'`` gives 1.2 and ``'.5'`` gives 0.5, while
    ``'1,5'``, ``'1d'``, ``'0x1p3'``, ``'nan'``, ``'inf'`` and ``'1_000'`` give null.
    Literals too large for a double give null rather than infinity.
    """
    if isinstance(c, str):
        return F.expr(to_double_sql(c))
    s = strip_ws(c)
    v = s.try_cast("double")
    finite = F.when(F.abs(v) != F.lit(float("inf")), v)
    return F.when(s.rlike(_DECIMAL_LITERAL), finite).otherwise(
        _boolean_number(s, F.lit(1.0), F.lit(0.0)))


def german_number(c: ColumnOrName) -> Column:
    """A number as German pages write it, with or without a euro sign at the end; else null.

    ``'1.200 €'`` gives 1200.0 and ``'65,5'`` gives 65.5.  Dots must group digits in
    threes, so ``'1.20'`` gives null, and so do signs, units and empty decimals.
    """
    s = strip_ws(F.regexp_replace(strip_ws(c), "€$", ""))
    plain = F.translate(s, ",.", ".")
    return F.when(s.rlike(r"^([0-9]+|[0-9]{1,3}(\.[0-9]{3})+)(,[0-9]+)?\z"), to_double(plain))


def strict_offer_id(c: ColumnOrName) -> Column:
    """Offer id as a 64-bit integer: an ASCII integer literal or null (a bad id)."""
    if isinstance(c, str):
        return F.expr(strict_offer_id_sql(c))
    s = strip_ws(c)
    return F.when(s.rlike(_INT_LITERAL), s.try_cast("bigint"))


def decode_code(c: ColumnOrName, values: Sequence) -> tuple[Column, Column]:
    """Look a numeric code up in a positional list.

    Returns ``(value, bad)``.  The stripped code must be an ASCII integer
    literal indexing ``values``; null, negative, too large or non-integer codes
    are bad and give a null value.  Index 0 is a valid "unknown" entry.
    """
    if isinstance(c, str):
        s_sql = _stripped_sql(c)
        idx_sql = f"CASE WHEN {s_sql} RLIKE {_INT_SQL} THEN try_cast({s_sql} AS INT) END"
        ok_sql = f"({idx_sql} IS NOT NULL AND {idx_sql} >= 0 AND {idx_sql} < {len(values)})"
        arr_sql = "array(" + ", ".join(_sql_literal(v) for v in values) + ")"
        return (F.expr(f"CASE WHEN {ok_sql} THEN get({arr_sql}, {idx_sql}) END"),
                F.expr(f"NOT {ok_sql}"))
    s = strip_ws(c)
    idx = F.when(s.rlike(_INT_LITERAL), s.try_cast("int"))
    ok = idx.isNotNull() & (idx >= 0) & (idx < len(values))
    arr = F.array(*[F.lit(v) for v in values])
    value = F.when(ok, F.get(arr, idx))
    return value, ~ok


def yes_no_flag(c: ColumnOrName) -> Column:
    """Exactly ``y`` gives 1, exactly ``n`` gives 0, anything else null."""
    x = _col(c)
    return F.when(x == "y", F.lit(1)).when(x == "n", F.lit(0)).otherwise(F.lit(None).cast("int"))


# Property type labels of the sectioned site and their German names.
PROPERTY_TYPE_LABELS = {"haus_miete": "Haus", "wohnung_miete": "Wohnung"}


def recode_property_type(c: ColumnOrName, labels: dict[str, str] | None = None) -> Column:
    """Recode known property types, passing other values through unchanged."""
    x = _col(c)
    out = None
    for raw, label in (labels or PROPERTY_TYPE_LABELS).items():
        out = (F.when(x == raw, F.lit(label)) if out is None else out.when(x == raw, F.lit(label)))
    return out.otherwise(x) if out is not None else x


def price_per_sqm(rent: ColumnOrName, area: ColumnOrName) -> Column:
    """Base rent over area by :func:`to_double`; null when either is null or area is 0."""
    if isinstance(rent, str) and isinstance(area, str):
        r_sql, a_sql = to_double_sql(rent), to_double_sql(area)
        return F.expr(f"CASE WHEN ({a_sql}) != 0 THEN try_divide({r_sql}, {a_sql}) END")
    r, a = to_double(rent), to_double(area)
    return F.when(a != 0, F.try_divide(r, a))


def zero_fill(c: ColumnOrName) -> Column:
    """Null becomes 0 (so 0 means "no or unknown")."""
    return F.coalesce(_col(c), F.lit(0))


def default_rooms(c: ColumnOrName) -> Column:
    """Unknown or zero rooms (also -0.0) become 1.0; fractions and negatives stay."""
    v = _col(c)
    return F.when(v.isNull() | (v == 0), F.lit(1.0)).otherwise(v)


def first_token(c: ColumnOrName, strip: str = "none", drop_dots: bool = False) -> Column:
    """Text before the first U+0020 space.

    ``strip`` is ``"after"`` (cut, then strip), ``"before"`` (strip, then cut)
    or ``"none"``.  ``drop_dots`` removes every ``.`` from the token, as for the
    headline rent (``'1.200 €'`` gives ``'1200'``).
    """
    x = _col(c)
    if strip == "before":
        x = strip_ws(x)
    tok = F.split_part(x, F.lit(" "), F.lit(1))
    if strip == "after":
        tok = strip_ws(tok)
    if drop_dots:
        tok = F.replace(tok, F.lit("."), F.lit(""))
    return tok


def run_stamp(ts: ColumnOrName) -> Column:
    """``yyMMdd_HHmm`` of an instant in UTC, whatever the session's time zone."""
    minute = F.pmod(F.floor(F.unix_seconds(_col(ts)) / 60), F.lit(1440))
    clock = F.format_string("%02d%02d", F.floor(minute / 60), minute % 60)
    return F.concat(F.date_format(utc_day(ts), "yyMMdd"), F.lit("_"), clock)


def utc_day(ts: ColumnOrName) -> Column:
    """The UTC calendar day of an instant, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / 86400).cast("int"))
