"""Column expressions shared by every job."""

from tsrefinery.functions.text import (
    descending_text_key,
    label_from,
    parse_decimal,
    parse_digits_int,
    parse_signed_int,
    strip_spaces,
    is_decimal_text,
    is_digits,
)

__all__ = [
    "descending_text_key",
    "label_from",
    "parse_decimal",
    "parse_digits_int",
    "parse_signed_int",
    "strip_spaces",
    "is_decimal_text",
    "is_digits",
]
