"""Text cleaning and parsing of numbers held as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A whole number: optional sign, then digits only (\z: no trailing line break either).
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# A plain decimal number: optional sign, digits, optionally a dot and more digits.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]*)?\z"
# Missing-value markers used by the credits file.
MISSING_MARKERS = ("NA", "\\N")


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: str | Column) -> Column:
    """Remove leading and trailing U+0020 only; tabs and other white space stay."""
    return F.btrim(col_of(c), F.lit(" "))


def trim_white(c: str | Column) -> Column:
    """Remove leading and trailing white space of any kind (Unicode aware)."""
    return F.regexp_replace(col_of(c), r"(?U)^\s+|\s+$", "")


def integer_text(c: str | Column, type_: str = "bigint") -> Column:
    """The value of a text column holding a plain integer, else null."""
    c = col_of(c)
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast(type_))


def decimal_text(c: str | Column) -> Column:
    """The value of a text column holding a plain decimal number with a dot, else null.

    ``'6,5'``, ``'NA'`` and the empty string give null; ``'NaN'`` and
    ``'1e3'`` are not plain numbers either.
    """
    c = col_of(c)
    return F.when(c.rlike(DECIMAL_PATTERN), c.try_cast("double"))


def nonempty(c: str | Column) -> Column:
    """The value itself, or null when it is null or the empty string."""
    c = col_of(c)
    return F.when(c != F.lit(""), c)


def split_genres(c: str | Column) -> Column:
    """Comma-separated genre text as an array of parts trimmed of white space,
    empty parts dropped, case kept. Null text gives an empty array."""
    parts = F.transform(F.split(F.coalesce(col_of(c), F.lit("")), ","), lambda p: trim_white(p))
    return F.filter(parts, lambda p: p != F.lit(""))


def collapse_white(c: str | Column) -> Column:
    """Strip white space at both ends and collapse inner runs to one space."""
    return F.regexp_replace(trim_white(c), r"(?U)\s+", " ")
