"""Strict checks for numbers written in text fields.

Casting alone is too lenient (Spark accepts ``' 1'`` as an int and ``'NaN'`` as a double), so a
field must first match a plain decimal pattern; the cast then only has to rule out overflow.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional fraction (or a bare fraction),
# optional exponent. No hex, no NaN or Infinity words, no type suffixes.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# White space and control characters: every code point from U+0000 to U+0020.
BLANK_CHARACTERS = "".join(chr(c) for c in range(0x21))


def trim_blank(field: Column) -> Column:
    """Drop surrounding white space and control characters (code points up to U+0020)."""
    return F.btrim(field, F.lit(BLANK_CHARACTERS))


def decimal_value(trimmed: Column) -> Column:
    """A trimmed field as a double when it is a finite decimal number; else null."""
    value = trimmed.try_cast("double")
    return F.when(trimmed.rlike(DECIMAL_PATTERN) & is_finite(value), value)


def is_finite(value: Column) -> Column:
    """True for a non-null, non-NaN, non-infinite double."""
    return value.isNotNull() & ~F.isnan(value) & (F.abs(value) < F.lit(float("inf")))
