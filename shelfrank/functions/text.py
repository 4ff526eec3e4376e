"""Strict parsers for ids, numbers, timestamps, JSON and CSV in string columns. Malformed input yields null.

Spark's built-in conversions are more lenient: they accept ``1d`` and ``NaN`` as doubles, ``2025-05`` as a
timestamp, and CSV lines with an unclosed quote.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfrank.functions.numbers import finite_or_null, is_true
from shelfrank.functions.times import MINUTE

_INTEGER = r"\A *[+-]?[0-9]+ *\z"
_NUMBER = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *\z"

_HOURS_MINUTES = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]"
_ZONE = rf"(?:Z|[+-]{_HOURS_MINUTES})"
_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_ISO_TIME = (
    rf"\A{_DATE}(?:[T ]{_HOURS_MINUTES}:[0-5][0-9](?:\.[0-9]{{1,6}})?{_ZONE}?)?\z"
)

# Possessive quantifiers keep the regex matcher iterative, so long fields cannot overflow the stack.
_CSV_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_CSV_RECORD = rf"\A{_CSV_FIELD}(?:,{_CSV_FIELD})*+\z"

_JSON_OPTIONS = {"allowSingleQuotes": "false"}


def to_integer(text: Column) -> Column:
    """Parse ASCII digits with an optional sign and surrounding spaces as a bigint. Overflow yields null."""
    return F.when(text.rlike(_INTEGER), text.try_cast("bigint"))


def to_number(text: Column) -> Column:
    """Parse a finite decimal number with an optional sign, exponent and surrounding spaces."""
    return F.when(text.rlike(_NUMBER), finite_or_null(text.try_cast("double")))


def to_exact_id(text: Column) -> Column:
    """Parse an id in canonical decimal form: no padding, plus sign or leading zeros."""
    parsed_id = text.try_cast("bigint")
    return F.when(parsed_id.cast("string") == text, parsed_id)


def to_instant(text: Column) -> Column:
    """Parse an ISO date with an optional time (up to six fractional digits) and offset, defaulting to UTC."""
    local_datetime = F.when(
        F.length(text) == 10, F.concat(text, F.lit("T00:00:00"))
    ).otherwise(F.regexp_replace(text, _ZONE + r"\z", ""))
    local_as_utc = F.concat(local_datetime, F.lit("Z")).try_cast("timestamp")
    # Spark rejects offsets beyond 18 hours, so the offset is applied separately.
    minutes = F.substring(text, -5, 2).try_cast("bigint") * 60 + F.substring(
        text, -2, 2
    ).try_cast("bigint")
    sign = F.when(F.length(text) > 10, F.substring(text, -6, 1))
    offset = F.when(sign == "+", minutes).when(sign == "-", -minutes).otherwise(0)
    return F.when(
        text.rlike(_ISO_TIME),
        F.timestamp_micros(F.unix_micros(local_as_utc) - offset * MINUTE),
    )


def is_json_object(text: Column, allow_nan: bool = False) -> Column:
    """Check that ``text`` is exactly one JSON object. ``allow_nan`` permits NaN and infinite values."""
    # Spark stops parsing after the first value, so wrap the text in an array and check that a trailing sentinel is
    # reached. The sentinel is the text's own hash, which the text cannot contain.
    sentinel = F.md5(text)
    options = _JSON_OPTIONS | {"allowNonNumericNumbers": str(allow_nan).lower()}
    wrapped = F.concat(F.lit("["), text, F.lit(',{"_":"'), sentinel, F.lit('"}]'))
    parsed_sentinel = F.get(
        F.from_json(wrapped, "array<struct<_:string>>", options), 1
    )["_"]
    return is_true(
        F.btrim(text, F.lit(" \t\r\n")).startswith("{") & (parsed_sentinel == sentinel)
    )


def parse_json_fields(text: Column, schema: str) -> Column:
    """Parse a logged JSON object into a struct. Fields of the wrong type become null."""
    return F.when(
        is_json_object(text, allow_nan=True), F.from_json(text, schema, _JSON_OPTIONS)
    )


def csv_fields(line: Column) -> Column:
    """Split an RFC 4180 record into unquoted fields, or return null if the quoting is malformed."""

    def unquote(field: Column) -> Column:
        inner = field.substr(F.lit(2), F.length(field) - 2)
        return F.when(
            field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
        ).otherwise(field)

    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_CSV_FIELD}),"), 1
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_CSV_RECORD), F.transform(raw_fields, unquote)
    )
