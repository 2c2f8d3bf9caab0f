"""Record envelope columns: header access and the 8-byte count encoding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from keyflow.functions.text import utf8_text


def count_to_bytes(count: Column) -> Column:
    """A 64-bit count as 8 big-endian two's-complement bytes (258 -> 00..01 02)."""
    return F.unhex(F.lpad(F.hex(count.cast("bigint")), 16, "0"))


def bytes_to_count(value: Column) -> Column:
    """The inverse of :func:`count_to_bytes`."""
    return F.conv(F.hex(value), 16, -10).cast("bigint")


def header_count(headers: Column) -> Column:
    """Number of headers; 0 for a null or empty list."""
    return F.when(headers.isNull(), F.lit(0)).otherwise(F.size(headers))


def first_header(headers: Column) -> Column:
    """The first header by position, whatever its name; null when there is none."""
    return F.get(headers, 0)


def named_header(headers: Column, name: str) -> Column:
    """The first header whose name is exactly ``name``; null when there is none."""
    return F.get(F.filter(headers, lambda h: h["key"] == F.lit(name)), 0)


def has_header(headers: Column, name: str) -> Column:
    """True when some header is named exactly ``name`` (false for a null list)."""
    return F.coalesce(F.exists(headers, lambda h: h["key"] == F.lit(name)), F.lit(False))


def header_text(header: Column) -> Column:
    """A header's value read as UTF-8 with U+FFFD replacement."""
    return utf8_text(header["value"])


def append_header(headers: Column, name: str, text: Column) -> Column:
    """``headers`` (a null list taken as empty) with one UTF-8 text header appended."""
    new = F.struct(F.lit(name).alias("key"), F.encode(text, "UTF-8").alias("value"))
    return F.array_append(F.coalesce(headers, F.array().cast("array<struct<key:string,value:binary>>")), new)
