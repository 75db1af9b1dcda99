"""String helpers that reproduce the source system's comparison rules.

The source compares strings ignoring letter case and trailing spaces, and its
TRIM removes spaces only (tabs stay).  ``match_key`` is the normal form used for
every string comparison and join; outputs keep the original spelling.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def match_key(c: Column | str) -> Column:
    """Case- and trailing-space-insensitive comparison key: ``upper(rtrim(c))``."""
    return F.upper(F.rtrim(_col(c)))


def trim_spaces(c: Column | str) -> Column:
    """Remove leading and trailing spaces (not tabs).  NULL stays NULL."""
    return F.trim(_col(c))


def first_chars(c: Column | str, n: int) -> Column:
    """The first ``n`` characters (the whole string when shorter)."""
    return F.substring(_col(c), 1, n)


def from_position(c: Column | str, start: int) -> Column:
    """Everything from 1-based ``start`` on; ``''`` when the string is shorter."""
    return F.substr(_col(c), F.lit(start))


def drop_char(c: Column | str, position: int) -> Column:
    """Remove the character at 1-based ``position``; NULL becomes ``''``.

    Mirrors ``CONCAT(LEFT(c, p-1), SUBSTRING(c, p+1, ...))`` where CONCAT treats
    NULL as empty.
    """
    c = _col(c)
    return F.concat_ws("", first_chars(c, position - 1), from_position(c, position + 1))
