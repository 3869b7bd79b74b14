"""Parse fields, numbers and dates from feed lines."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    regexp_replace,
    replace,
    rtrim,
    split,
    substring_index,
    when,
)

# The patterns end in \z because Java's $ also matches before a trailing line break.
_PLAIN_INTEGER = r"^[0-9]{1,9}\z"
_DIGITS = r"([0-9]++\.?[0-9]*+|\.[0-9]++)"
_ZEROS = r"(0++\.?0*+|\.0++)"
_BOUNDED_EXPONENT_NUMBER = rf"^ *[+-]?{_DIGITS}([eE][+-]?0*[0-9]{{1,4}})? *\z"
_ZERO_OR_UNDERFLOW_NUMBER = (
    rf"^ *[+-]?({_ZEROS}[eE][+-]?[0-9]++|{_DIGITS}[eE]-0*+[0-9]{{5,}}) *\z"
)
_SEPARATED_DATE = r"^ *(?!0000)[0-9]{4}[/.-][0-9]{1,2}[/.-][0-9]{1,2} *\z"
_COMPACT_DATE = r"^ *(?!0000)([0-9]{4})([0-9]{2})([0-9]{2}) *\z"


def line_text(raw_line: Column) -> Column:
    """Strip trailing CR and LF characters, treating null as an empty string."""
    has_line_end = raw_line.endswith("\r") | raw_line.endswith("\n")
    return when(has_line_end, rtrim(raw_line, lit("\r\n"))).otherwise(
        or_empty(raw_line)
    )


def split_fields(text: Column, num_fields: int) -> Column:
    """Split on commas into ``num_fields`` fields plus any remainder. Quoting is not supported."""
    return split(text, ",", num_fields + 1)


def first_field(text: Column) -> Column:
    return substring_index(text, ",", 1)


def field_at(text: Column, index: int) -> Column:
    """Return the field at a 0-based index (or the last if out of range) without a full split."""
    return substring_index(substring_index(text, ",", index + 1), ",", -1)


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return when(text != "", text)


def or_empty(value: Column) -> Column:
    """Cast a value to string, replacing null with an empty string."""
    return coalesce(value.cast("string"), lit(""))


def to_number(text: Column) -> Column:
    """Parse a number such as ``+5.`` or ``4.8E2`` as an int, rounding half away from zero.

    Returns null for non-numeric text or int overflow. Digits are parsed as an exact decimal.
    Exponents beyond 9999 are not expanded, since no field may have enough digits to offset them.
    """
    return (
        when(text == "", None)
        .when(text.rlike(_PLAIN_INTEGER), text.try_cast("int"))
        .when(text.rlike(_ZERO_OR_UNDERFLOW_NUMBER), 0)
        .when(
            text.rlike(_BOUNDED_EXPONENT_NUMBER),
            text.try_cast("decimal(10,0)").try_cast("int"),
        )
    )


def to_duration(text: Column) -> Column:
    """Parse a duration in minutes, returning 0 for an empty field and null for non-numeric text."""
    return when(text.isin("", "0"), 0).otherwise(to_number(text))


def to_date(text: Column) -> Column:
    """Parse ``yyyyMMdd`` or ``yyyy/M/d`` (separated by ``/``, ``-`` or ``.``); null if invalid."""
    normalized = replace(replace(text, lit("/"), lit("-")), lit("."), lit("-"))
    return (
        when(text.rlike(_SEPARATED_DATE), normalized)
        .when(
            text.rlike(_COMPACT_DATE), regexp_replace(text, _COMPACT_DATE, "$1-$2-$3")
        )
        .try_cast("date")
    )
