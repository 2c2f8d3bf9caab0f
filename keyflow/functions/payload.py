"""Payment payloads: strict JSON decoding with reasons, normalised encoding, audit text.

Decoding runs entirely on Spark's JSON reader:

* ``from_json`` with a corrupt-record column finds text that does not begin with
  one complete strict-JSON object (single quotes and NaN are refused; text after
  the object is ignored; a repeated field keeps its last value);
* ``json_object_keys`` lists the top-level names, so unknown or mis-cased fields
  are found;
* ``name`` and ``timestamp`` are read as variants, so an object or array is told
  apart from a string holding the same characters; a number keeps the text it
  was written with, taken from the payload;
* ``amount`` is read as text and accepted only if it is a plain decimal number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Names of the three payment fields, in output order.
TRANSACTION_FIELDS = ("name", "amount", "timestamp")

# Rejection reasons, in the order the checks run.
MALFORMED_JSON = "malformed_json"
UNKNOWN_FIELD = "unknown_field"
BAD_TYPE = "bad_type"

# An amount given as text must be a decimal number: sign, fraction and exponent optional.
DECIMAL_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# A payload time: yyyy-MM-ddTHH:mm, then optionally :ss, then optionally 1 to 9 fraction digits.
LOCAL_DATE_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?\z"

_PARSE_SCHEMA = "name variant, amount string, timestamp variant, _corrupt string"
_PARSE_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedFieldNames": "false",
}


def _is_container(json_text: Column) -> Column:
    return json_text.startswith("{") | json_text.startswith("[")


# A JSON number token, as the grammar allows it.
_JSON_NUMBER = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"


# The first object of a text, if flat; the possessive loops need no stack on long strings.
_FIRST_OBJECT = r'(?s)^\s*\{(?:[^"{}]++|"(?:[^"\\]++|\\.)*+")*+\}'

# Amounts beyond this have no double to hold them.
LARGEST_DOUBLE = 1.7976931348623157e308


def _number_as_written(raw: Column, field_name: str, json_text: Column) -> Column:
    """The number token of ``field_name`` exactly as written in ``raw``.

    The parsed value is re-printed by the JSON reader (7.10 becomes 7.1), so the
    token is taken from the first object of the raw text: the last ``"field": number`` whose value
    equals the parsed one (the last repeat of a field wins).  In an accepted
    payload every such match outside strings is a top-level field, since a nested
    one would have made the payload a bad type.
    """
    pattern = f'"{field_name}"[ \t\n\r]*:[ \t\n\r]*({_JSON_NUMBER})'
    # Not flat: an earlier repeat of a field held a container.
    first = F.regexp_extract(raw, _FIRST_OBJECT, 0)
    first = F.when(first == "", raw).otherwise(first)
    # A number too large for a double is re-printed as a quoted infinity.
    same = F.filter(F.regexp_extract_all(first, F.lit(pattern), 1),
                    lambda c: c.cast("double") == F.btrim(json_text, F.lit('"')).try_cast("double"))
    return F.coalesce(F.try_element_at(same, F.lit(-1)), json_text)


def _scalar_text(field: Column, json_text: Column, raw: Column, field_name: str) -> Column:
    """A JSON scalar as text: strings as is, booleans as JSON text, numbers as written."""
    return (F.when(field.isNull() | (json_text == "null"), F.lit(None).cast("string"))
            .when(F.schema_of_variant(field) == "STRING", F.variant_get(field, "$", "string"))
            .when(_is_container(json_text), F.lit(None).cast("string"))
            .when(json_text.isin("true", "false"), json_text)
            .otherwise(_number_as_written(raw, field_name, json_text)))


def _decoded(text: Column, parsed: Column, keys: Column, name_json: Column,
             ts_json: Column) -> Column:
    text_is_null = text.isNull()
    malformed = (text_is_null | parsed.isNull() | parsed["_corrupt"].isNotNull() | keys.isNull())
    unknown = F.exists(keys, lambda k: ~k.isin(*TRANSACTION_FIELDS))
    raw_amount = parsed["amount"]
    amount_ok = raw_amount.isNull() | (raw_amount == "") | (
        raw_amount.rlike(DECIMAL_NUMBER) & (F.abs(raw_amount.try_cast("double")) <= LARGEST_DOUBLE))
    bad_type = (~amount_ok | F.coalesce(_is_container(name_json), F.lit(False))
                | F.coalesce(_is_container(ts_json), F.lit(False)))
    error = (F.when(malformed, F.lit(MALFORMED_JSON))
             .when(unknown, F.lit(UNKNOWN_FIELD))
             .when(bad_type, F.lit(BAD_TYPE)))
    ok = error.isNull()
    amount = (F.when(raw_amount.isNull() | (raw_amount == ""), F.lit(0.0))
              .otherwise(raw_amount.cast("double")))
    return F.struct(
        F.when(ok, _scalar_text(parsed["name"], name_json, text, "name")).alias("name"),
        F.when(ok, amount).alias("amount"),
        F.when(ok, _scalar_text(parsed["timestamp"], ts_json, text, "timestamp")).alias("timestamp"),
        error.alias("error"),
    )


def decode_transaction(text: Column) -> Column:
    """Decode payment JSON text into ``struct<name, amount, timestamp, error>``.

    ``error`` is ``malformed_json``, ``unknown_field`` or ``bad_type`` (the first
    failing check, in that order) and the three fields are then null.  A null,
    missing or empty amount reads as 0.0; a number or boolean in a text field
    reads as its JSON text as written.  For whole tables prefer :func:`with_transaction`,
    which parses each value only once.
    """
    parsed = F.from_json(text, _PARSE_SCHEMA, _PARSE_OPTIONS)
    return _decoded(text, parsed, F.json_object_keys(text),
                    F.to_json(parsed["name"]), F.to_json(parsed["timestamp"]))


def with_transaction(df: DataFrame, text: Column, out: str = "txn") -> DataFrame:
    """``df`` plus column ``out`` = :func:`decode_transaction` of ``text``.

    The JSON parse, the key listing and the field texts are computed in their own
    projection first; the checks then read those columns, so each value is parsed
    once instead of once per check.  The result passes through ``inline``, below which
    Spark moves no filter on it: a filter would take a copy of the parse along for each
    field that it reads.
    """
    staged = (df.withColumn("_txt", text)
              .withColumn("_parsed", F.from_json(F.col("_txt"), _PARSE_SCHEMA, _PARSE_OPTIONS))
              .withColumn("_keys", F.json_object_keys(F.col("_txt")))
              .withColumn("_name_json", F.to_json(F.col("_parsed.name")))
              .withColumn("_ts_json", F.to_json(F.col("_parsed.timestamp"))))
    decoded = _decoded(F.col("_txt"), F.col("_parsed"), F.col("_keys"),
                       F.col("_name_json"), F.col("_ts_json"))
    return (staged.select("*", F.inline(F.array(F.struct(decoded.alias(out)))))
            .drop("_txt", "_parsed", "_keys", "_name_json", "_ts_json"))


def _significant_digits(text: Column) -> Column:
    """Number of significant digits in a decimal or E-notation number text."""
    mantissa = F.regexp_replace(F.regexp_extract(text, r"^-?([0-9.]+)", 1), r"\.", "")
    return F.length(F.regexp_replace(F.regexp_replace(mantissa, "^0+", ""), "0+$", ""))


def _shortest_text(d: Column) -> Column:
    """The shortest decimal that reads back as ``d``, laid out as Java prints doubles."""
    candidates = F.array(*[F.format_string(f"%.{p}e", d) for p in range(17)])
    best = F.get(F.filter(candidates, lambda c: c.cast("double") == d), 0)
    pattern = r"^(-?)([0-9])(?:\.([0-9]+))?e([+-][0-9]+)$"
    sign = F.regexp_extract(best, pattern, 1)
    digits = F.regexp_replace(F.concat(F.regexp_extract(best, pattern, 2),
                                       F.regexp_extract(best, pattern, 3)), "0+$", "")
    digits = F.when(digits == "", F.lit("0")).otherwise(digits)
    exp = F.regexp_extract(best, pattern, 4).cast("int")
    n = F.length(digits)
    whole = F.when(n <= exp + 1, F.concat(digits, F.repeat(F.lit("0"), exp + 1 - n))).otherwise(
        digits.substr(F.lit(1), exp + 1))
    after = F.when(n > exp + 1, digits.substr(exp + 2, n)).otherwise(F.lit("0"))
    plain = F.when(exp >= 0, F.concat(whole, F.lit("."), after)).otherwise(
        F.concat(F.lit("0."), F.repeat(F.lit("0"), -exp - 1), digits))
    rest = F.when(n > 1, digits.substr(F.lit(2), n)).otherwise(F.lit("0"))
    scientific = F.concat(digits.substr(F.lit(1), F.lit(1)), F.lit("."), rest, F.lit("E"),
                          exp.cast("string"))
    magnitude = F.abs(d)
    body = F.when((magnitude >= 1e-3) & (magnitude < 1e7), plain).otherwise(scientific)
    return F.concat(sign, body)


def double_text(d: Column) -> Column:
    """A double as the shortest decimal that reads back to it, with at least one
    fraction digit, in E-notation from 10^7 up and below 10^-3 (5.0, 1.5, 1.0E7,
    1.5E-4).

    Spark prints doubles with the JVM's algorithm, which gives the shortest form
    for up to 15 significant digits.  Longer outputs, and subnormal numbers, are
    replaced by the shortest round-tripping ``%e`` form, laid out the same way.
    """
    fast = d.cast("string")
    # Sixteen significant digits need at least seventeen characters, so the digit
    # count (three regular expressions) runs only on long outputs.
    long_output = (F.length(fast) >= 17) & (_significant_digits(fast) >= 16)
    checked = long_output | (F.abs(d) < 1e-300)
    return (F.when(d.isNull() | (d == 0), fast)
            .when(checked, _shortest_text(d))
            .otherwise(fast))


def _json_text(value: Column) -> Column:
    """A string as a JSON string literal (or ``null``), escaped as Spark's JSON writer does."""
    wrapped = F.to_json(F.array(value.cast("string")))
    return wrapped.substr(F.lit(2), F.length(wrapped) - 2)


def transaction_json(name: Column, amount: Column, timestamp: Column) -> Column:
    """Compact JSON in field order with nulls written out.

    Strings escape only quote, backslash and control characters; the amount is
    written by :func:`double_text`.
    """
    amount_text = F.coalesce(double_text(amount.cast("double")), F.lit("null"))
    return F.concat(F.lit('{"name":'), _json_text(name), F.lit(',"amount":'), amount_text,
                    F.lit(',"timestamp":'), _json_text(timestamp), F.lit("}"))


def transaction_text(name: Column, amount: Column, timestamp: Column) -> Column:
    """``Transaction(name=N, amount=A, timestamp=T)`` with null parts written as null."""
    def part(c: Column) -> Column:
        return F.coalesce(c.cast("string"), F.lit("null"))
    return F.concat(F.lit("Transaction(name="), part(name), F.lit(", amount="),
                    F.coalesce(double_text(amount.cast("double")), F.lit("null")),
                    F.lit(", timestamp="), part(timestamp), F.lit(")"))


def parse_local_timestamp(text: Column) -> Column:
    """Zone-less ISO local date-time text to ``timestamp_ntz``.

    Minute, second and 1 to 9 fraction digits are read; digits past the sixth are
    dropped, not rounded.  Any other form, or an impossible date or time, is null.
    """
    micro = F.regexp_replace(text, r"(\.[0-9]{6})[0-9]+$", "$1")
    return F.when(text.rlike(LOCAL_DATE_TIME), micro.try_cast("timestamp_ntz"))
