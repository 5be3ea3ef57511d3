"""Splitting rules for documents and comma-separated lines.

Both follow the classic "split, then drop trailing empty fields" rule of Java's ``String.split``:
leading and inner empty fields stay, trailing ones go, and an empty string is one empty field.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

def _no_strings() -> Column:
    return F.array().cast("array<string>")


def word_tokens(text: Column) -> Column:
    """Tokens of a document, split at single U+0020 spaces.

    A null text has no tokens; the empty string is one empty token; a text of only spaces has
    none; otherwise trailing spaces are dropped and the rest is split at every single space,
    so ``" a  b "`` gives ``["", "a", "", "b"]``. Tabs, other white space and punctuation stay
    inside tokens, and case is kept.
    """
    trimmed = F.rtrim(text)
    return (
        F.when(text.isNull(), _no_strings())
        .when(text == F.lit(""), F.array(F.lit("")))
        .when(trimmed == F.lit(""), _no_strings())
        .otherwise(F.split(trimmed, " "))
    )


def csv_fields(text: Column) -> Column:
    """Fields of a comma-separated line with trailing empty fields dropped.

    ``""`` gives ``[""]``, a line of only commas gives ``[]``, and ``"a,,b,,"`` gives
    ``["a", "", "b"]``. No quoting is recognised.
    """
    stripped = F.rtrim(text, F.lit(","))
    return (
        F.when(text == F.lit(""), F.array(F.lit("")))
        .when(stripped == F.lit(""), _no_strings())
        .otherwise(F.split(stripped, ","))
    )


def utf16_length(word: Column) -> Column:
    """Length in UTF-16 code units: a character beyond U+FFFF counts two."""
    return (F.octet_length(F.encode(word, "UTF-16BE")) / F.lit(2)).cast("long")
