"""Text normalisation and strict parsing built from Spark SQL functions.

Regular expressions are anchored with ``\\A`` and ``\\z``: Java's ``$``
also matches before a final line break, which would let ``'SP\\n'`` pass.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DIGITS = r"\A[0-9]+\z"
NUMBER = r"\A[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\z"
TWO_CAPITALS = r"\A[A-Z]{2}\z"
MAX_DOUBLE = 1.7976931348623157e308


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def space_trim(c: str | Column) -> Column:
    """Strip leading and trailing U+0020 only (tabs and line breaks stay)."""
    return F.trim(col(c))


def digits_only(c: str | Column) -> Column:
    return col(c).rlike(DIGITS)


def parse_int_text(c: str | Column) -> Column:
    """Digits-only text (after trimming spaces) as int; NULL otherwise or on overflow."""
    t = space_trim(c)
    return F.when(t.rlike(DIGITS), t.try_cast("int"))


def is_finite(x: Column) -> Column:
    return x.between(-MAX_DOUBLE, MAX_DOUBLE) & ~F.isnan(x)


def strict_number(c: str | Column) -> Column:
    """A finite decimal number with '.' as mark (after trimming spaces), else NULL."""
    t = space_trim(c)
    x = t.try_cast("double")
    return F.when(t.rlike(NUMBER) & is_finite(x), x)


def finite_double(x: Column) -> Column:
    return F.when(is_finite(x), x)


def pad_code(c: str | Column, width: int = 7) -> Column:
    """Trim spaces; 1..width ASCII digits left-padded with zeros, else NULL."""
    t = space_trim(c)
    return F.when(t.rlike(rf"\A[0-9]{{1,{width}}}\z"), F.lpad(t, width, "0"))


def normalize_state(c: str | Column) -> Column:
    """Trim spaces and upper-case a state code."""
    return F.upper(space_trim(c))
