"""Normalisation of the text codes of the on-time layout."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A usable aircraft registration: N, then 1 to 5 digits, then 0 to 2 letters.
TAIL_PATTERN = r"^N[0-9]{1,5}[A-Z]{0,2}$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def norm_code(c: str | Column) -> Column:
    """Carrier or airport code, trimmed and upper-cased."""
    return F.upper(F.trim(_col(c)))


def clean_tail(c: str | Column = "tail_num") -> Column:
    """Trimmed, upper-cased tail number, or null when it is not a usable registration.

    Null, empty, placeholder (``000000``, ``UNKNOW``) and junk values become null.
    """
    t = norm_code(c)
    return F.when(t.rlike(TAIL_PATTERN), t)


def change_kind(c: str | Column = "change_kind") -> Column:
    """Change kind of the feed, trimmed and lower-cased (``upsert`` or ``delete``)."""
    return F.lower(F.trim(_col(c)))


def flag_is_one(c: str | Column) -> Column:
    """True where a 0/1 flag is 1; a null flag counts as 0."""
    return _col(c).isNotNull() & (_col(c) == 1)


def flag_not_one(c: str | Column) -> Column:
    """True where a 0/1 flag is not 1; a null flag counts as 0."""
    return _col(c).isNull() | (_col(c) != 1)
