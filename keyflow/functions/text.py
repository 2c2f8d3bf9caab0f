"""Text columns: UTF-8 repair, lower-casing, single-space tokens and comma fields.

All expressions are Spark built-ins, so they stay inside whole-stage code
generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utf8_text(col: Column) -> Column:
    """Bytes read as UTF-8; each maximal invalid byte subpart becomes one U+FFFD."""
    return F.make_valid_utf8(col.cast("string"))


def utf8_valid(col: Column) -> Column:
    """True when the bytes are valid UTF-8, null for null."""
    return F.is_valid_utf8(col.cast("string"))


def lower_text(col: Column) -> Column:
    """Locale-independent full lower-casing (final sigma and dotted capital I included)."""
    return F.lower(col)


def space_tokens(text: Column) -> Column:
    """Split at each single space U+0020, keeping leading and inner empty tokens.

    Trailing empty tokens are dropped, so a spaces-only text gives no token and the
    empty text gives one empty token.  Tabs, newlines and punctuation stay inside
    tokens.
    """
    body = F.rtrim(text)  # removes trailing U+0020 only
    return (F.when(text == "", F.array(F.lit("")))
            .when(body == "", F.array().cast("array<string>"))
            .otherwise(F.split(body, " ", -1)))


def comma_fields(text: Column) -> Column:
    """Split at every comma, dropping trailing empty fields; nothing is trimmed."""
    body = F.rtrim(text, F.lit(","))
    return (F.when(text == "", F.array(F.lit("")))
            .when(body == "", F.array().cast("array<string>"))
            .otherwise(F.split(body, ",", -1)))
