"""Text cleaning and strict number parsing as built-in Spark expressions.

Source files hold every field as text, padded with spaces.  Spark's own casts are
too lenient for them (``'1d'`` casts to 1.0, ``'NaN'`` to NaN) or too strict (ANSI mode
raises on ``'-'``), so numbers are parsed only when the trimmed text matches an
explicit pattern, and become NULL otherwise.  Everything stays a JVM expression, so
parsing runs inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
DIGITS_PATTERN = r"^[0-9]+$"
SIGNED_DIGITS_PATTERN = r"^[+-]?[0-9]+$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_spaces(c: str | Column) -> Column:
    """Remove leading and trailing U+0020 spaces only; other blanks such as U+00A0 stay."""
    return F.trim(_col(c))


def is_digits(c: str | Column) -> Column:
    """True when the text is one or more ASCII digits (NULL for NULL input)."""
    return _col(c).rlike(DIGITS_PATTERN)


def is_decimal_text(c: str | Column) -> Column:
    """True when the text is a decimal number with optional sign, fraction and exponent."""
    return _col(c).rlike(DECIMAL_PATTERN)


def parse_digits_int(c: str | Column) -> Column:
    """Trimmed text as int when it is only digits, else NULL (``'1995.0'`` gives NULL)."""
    t = strip_spaces(c)
    return F.when(is_digits(t), t.try_cast("int"))


def parse_signed_int(c: str | Column) -> Column:
    """Trimmed text as int when it is only digits with an optional sign, else NULL."""
    t = strip_spaces(c)
    return F.when(t.rlike(SIGNED_DIGITS_PATTERN), t.try_cast("int"))


def parse_decimal(c: str | Column) -> Column:
    """Trimmed text as double when it is a decimal number, else NULL (``'-'`` and ``''`` too)."""
    t = strip_spaces(c)
    return F.when(is_decimal_text(t), t.try_cast("double"))


def label_from(*parts: str | Column, sep: str = " - ") -> Column:
    """Join the non-NULL parts with ``sep``; all parts NULL gives ``''``."""
    return F.concat_ws(sep, *[_col(p) for p in parts])


def descending_text_key(c: str | Column) -> Column:
    """An array that orders text in reverse, for picking the smallest text with ``max``.

    Each character becomes its negated code point, followed by a 0 terminator, so a
    prefix ranks above its extensions.  NULL text stays NULL.
    """
    col = _col(c)
    chars = F.transform(F.split(col, ""), lambda ch: -F.ascii(ch))
    return F.when(col.isNotNull(), F.concat(F.filter(chars, lambda x: x.isNotNull()), F.array(F.lit(0))))
