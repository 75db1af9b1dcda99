"""Cleansing rules of the silver layer and the gold merge, as Column expressions.

Code tables hold the values the source system writes; they must be spelled
exactly like this for downstream reports to agree.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.functions.text import _col, drop_char, first_chars, from_position, trim_spaces

UNKNOWN = "n/a"

# Marital status codes of the CRM and their spelled-out values.
MARITAL_STATUS_CODES = {"M": "Married", "S": "Single"}
# Gender codes of the CRM.
CRM_GENDER_CODES = {"M": "Male", "F": "Female"}
# Product line codes of the CRM.
PRODUCT_LINE_CODES = {"M": "Mountain", "R": "Road", "S": "Other Sales", "T": "Touring"}
# Gender codes of the ERP (other values pass through untouched).
ERP_GENDER_CODES = {"M": "Male", "F": "Female"}
# Country codes of the ERP and the names they stand for.
COUNTRY_CODES = {"US": "United States", "USA": "United States", "DE": "Germany"}


def _code(c: Column) -> Column:
    return F.upper(trim_spaces(c))


def decode(c: Column | str, mapping: Mapping[str, str], default: str = UNKNOWN) -> Column:
    """Map a code, compared trimmed and upper-cased, to its value; else ``default``.

    NULL and words that are not codes (such as ``'Male'``) give ``default``.
    """
    code = _code(_col(c))
    out = None
    for key, value in mapping.items():
        out = (F.when(code == key, value) if out is None else out.when(code == key, value))
    return out.otherwise(default)


def standardize(c: Column | str, mapping: Mapping[str, str], blank: str = UNKNOWN,
                trim_rest: bool = False) -> Column:
    """Map known codes, turn NULL or blank into ``blank``, pass the rest through.

    ``trim_rest`` chooses whether passed-through values are trimmed.
    """
    c = _col(c)
    code = _code(c)
    out = F.when(code.isNull() | (code == ""), blank)
    grouped: dict[str, list[str]] = {}
    for key, value in mapping.items():
        grouped.setdefault(value, []).append(key)
    for value, keys in grouped.items():
        out = out.when(code.isin(*keys), value)
    return out.otherwise(trim_spaces(c) if trim_rest else c)


def decode_marital_status(c: Column | str) -> Column:
    return decode(c, MARITAL_STATUS_CODES)


def decode_crm_gender(c: Column | str) -> Column:
    return decode(c, CRM_GENDER_CODES)


def decode_product_line(c: Column | str) -> Column:
    return decode(c, PRODUCT_LINE_CODES)


def normalize_erp_gender(c: Column | str) -> Column:
    """M/F spelled out, NULL or blank -> 'n/a', anything else unchanged (untrimmed)."""
    c = _col(c)
    code = _code(c)
    out = None
    for key, value in ERP_GENDER_CODES.items():
        out = (F.when(code == key, value) if out is None else out.when(code == key, value))
    return out.when(code.isNull() | (code == ""), UNKNOWN).otherwise(c)


def normalize_country(c: Column | str) -> Column:
    """Country codes spelled out, NULL or blank -> 'n/a', the rest trimmed."""
    return standardize(c, COUNTRY_CODES, trim_rest=True)


def extract_category_id(prd_key: Column | str) -> Column:
    """First five characters of the product key with '-' turned into '_'."""
    return F.translate(first_chars(_col(prd_key), 5), "-", "_")


def extract_product_number(prd_key: Column | str) -> Column:
    """The product key from its seventh character on ('' when shorter)."""
    return from_position(_col(prd_key), 7)


def strip_key_prefix(c: Column | str, prefix: str = "NAS") -> Column:
    """Remove one leading ``prefix``, matched in any case; other ids unchanged."""
    c = _col(c)
    return F.when(F.upper(c).startswith(prefix.upper()), from_position(c, len(prefix) + 1)).otherwise(c)


def drop_key_separator(c: Column | str, position: int = 3) -> Column:
    """Remove the separator at ``position`` whatever it is; NULL gives ''."""
    return drop_char(c, position)


def fill_missing(c: Column | str, value) -> Column:
    return F.coalesce(_col(c), F.lit(value))


def int_to_date(c: Column | str, on_invalid: str = "error") -> Column:
    """Read an integer ``yyyyMMdd`` as a date.

    NULL, 0, or a value whose decimal text is not eight characters gives NULL.
    An eight-character value that is no calendar date fails the query
    (``on_invalid="error"``) or gives NULL (``on_invalid="null"``).  A day that
    every month has needs no check, so its date is put together from the
    digits; only the others are read as text, which takes several times longer.
    A query reads up to three such dates several times, and the JVM no longer
    compiles a stage whose expressions grow too long.
    """
    if on_invalid not in ("error", "null"):
        raise ValueError("on_invalid must be 'error' or 'null'")
    c = _col(c)
    # Eight characters of decimal text: 8 digits, or a minus sign and 7 digits.
    eight_chars = c.between(10_000_000, 99_999_999) | c.between(-9_999_999, -1_000_000)
    in_every_month = (c % 10_000).between(101, 1228) & (c % 100).between(1, 28)
    date = F.try_to_date(c.cast("string"), "yyyyMMdd")
    if on_invalid == "error":
        date = F.coalesce(date, F.raise_error(F.concat(F.lit("invalid yyyyMMdd date: "), c.cast("string"))).cast("date"))
    from_digits = F.make_date((c / 10_000).cast("int"), (c % 10_000 / 100).cast("int"), (c % 100).cast("int"))
    return F.when(eight_chars, F.when(in_every_month, from_digits).otherwise(date))


def null_if_future(c: Column | str, as_of: dt.datetime) -> Column:
    """NULL for values later than the run clock; any earlier value is kept."""
    c = _col(c)
    return F.when(c.cast("timestamp_ntz") > F.lit(as_of.isoformat(sep=" ")).cast("timestamp_ntz"), F.lit(None).cast("date")).otherwise(c)


def repair_amount(amount: Column | str, quantity: Column | str, price: Column | str) -> Column:
    """Recompute a missing, non-positive or inconsistent line amount as qty * |price|.

    A comparison with NULL is not true, so a positive amount survives when
    quantity or price is unknown.
    """
    a, q, p = _col(amount), _col(quantity), _col(price)
    expected = q * F.abs(p)
    return F.when(a.isNull() | (a <= 0) | (a != expected), expected).otherwise(a)


def repair_price(amount: Column | str, quantity: Column | str, price: Column | str) -> Column:
    """A missing or zero price becomes amount / quantity truncated toward zero.

    Division by a zero or unknown quantity gives NULL; any other price becomes
    its absolute value.  Reads the raw amount, not the repaired one.
    """
    a, q, p = _col(amount), _col(quantity), _col(price)
    # Spark's ``div`` truncates toward zero, like the source's integer division.
    derived = F.call_function("div", a, F.nullif(q, F.lit(0))).cast("int")
    return F.when(p.isNull() | (p == 0), derived).otherwise(F.abs(p))


def prefer_trusted(primary: Column | str, fallback: Column | str,
                   trusted: Iterable[str] = ("MALE", "FEMALE")) -> Column:
    """Keep ``primary`` when it holds a trusted value (any case) or ``fallback`` is NULL."""
    p, f = _col(primary), _col(fallback)
    return F.when(F.upper(p).isin(*trusted), p).otherwise(F.coalesce(f, p))
