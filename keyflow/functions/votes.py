"""Colour votes: ``user,colour`` text split into fields and classified."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from keyflow.functions.text import comma_fields, lower_text, utf8_text

# The colours a vote may name, compared after lower-casing, never trimmed.
ALLOWED_COLOURS = ("red", "green", "blue")

# Reasons a vote is dropped, in the order they are checked.
NULL_VALUE = "null_value"
NO_COMMA = "no_comma"
MISSING_FIELD = "missing_field"
COLOUR_NOT_ALLOWED = "colour_not_allowed"


def parse_vote(value: Column, allowed: tuple[str, ...] = ALLOWED_COLOURS) -> Column:
    """Vote bytes to ``struct<user_raw, user, colour, reason>``.

    Field 1 is the user (``user`` lower-cased, ``user_raw`` as written), field 2
    lower-cased is the colour, later fields are ignored.  ``reason`` is null for a
    valid vote; the fields are null when the text has fewer than two fields.
    """
    text = utf8_text(value)
    fields = comma_fields(text)
    two = F.size(fields) >= 2
    user_raw = F.when(two, F.get(fields, 0))
    colour = F.when(two, lower_text(F.get(fields, 1)))
    reason = (F.when(value.isNull(), F.lit(NULL_VALUE))
              .when(~text.contains(","), F.lit(NO_COMMA))
              .when(~two, F.lit(MISSING_FIELD))
              .when(~colour.isin(*allowed), F.lit(COLOUR_NOT_ALLOWED)))
    return F.struct(user_raw.alias("user_raw"), lower_text(user_raw).alias("user"),
                    colour.alias("colour"), reason.alias("reason"))
