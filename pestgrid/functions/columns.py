"""Scalar column helpers: flags, numeric coercion, coordinate cells and formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Substring whose presence in a result marks rat signs (case-sensitive).
RAT_NEEDLE = "Rat"

# Decimal or exponent text, as a whole string.
_DECIMAL_RE = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"
_INTEGER_RE = r"^[+-]?[0-9]+\z"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def flag_contains(col: Column | str, needle: str = RAT_NEEDLE) -> Column:
    """True when the text holds ``needle`` (case-sensitive); null text gives False."""
    return F.coalesce(_c(col).contains(needle), F.lit(False))


def is_number(text: Column | str, kind: str = "double") -> Column:
    """Whether text is a valid number of the kind: 32-bit ``int`` or ``double``.

    A double accepts decimal or exponent text, or exactly ``NaN``; suffixes such
    as ``d`` or ``f`` and thousands separators are rejected.
    """
    t = _c(text)
    if kind == "int":
        return t.rlike(_INTEGER_RE) & t.try_cast("int").isNotNull()
    if kind == "double":
        return t.rlike(_DECIMAL_RE) | (t == "NaN")
    raise ValueError(kind)


def coerce_number(text: Column | str, kind: str = "double") -> Column:
    """Text to a number of the kind, null where it is not a valid number."""
    t = _c(text)
    return F.when(is_number(t, kind), t.try_cast(kind))


def usable_coordinates(lat: Column | str = "latitude", lon: Column | str = "longitude") -> Column:
    """Both coordinates present, not NaN and not zero."""
    la, lo = _c(lat), _c(lon)
    return (
        la.isNotNull() & lo.isNotNull() & ~F.isnan(la) & ~F.isnan(lo) & (la != 0) & (lo != 0)
    )


def cell_index(coord: Column | str, digits: int = 3) -> Column:
    """Integer cell index of a coordinate: value times 10^digits, ties to even (null for NaN)."""
    return F.rint(_c(coord) * float(10 ** digits)).try_cast("long")


def round_coordinate(coord: Column | str, digits: int = 3) -> Column:
    """Round to ``digits`` decimals with ties to even, as ``rint(x * 10^d) / 10^d``.

    ``round`` and ``bround`` on the decimal value disagree with the
    binary-scaled rounding that map tools apply; this form matches it. Adding
    ``0.0`` turns ``-0.0`` into ``0.0``.
    """
    scale = float(10 ** digits)
    return F.rint(_c(coord) * scale) / scale + F.lit(0.0)


def format_count(col: Column | str) -> Column:
    """A whole number as text with comma thousands separators."""
    return F.format_number(_c(col).cast("long"), 0)
