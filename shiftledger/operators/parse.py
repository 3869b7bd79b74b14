"""Parse raw feed lines into typed rows with employee keys and rejection reasons."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    get,
    greatest,
    make_valid_utf8,
    octet_length,
    size,
    when,
)

from shiftledger.functions import fields, ids
from shiftledger.functions.clock import format_minutes
from shiftledger.functions.encoding import bytes_if_invalid_utf8
from shiftledger.functions.names import unescape_name
from shiftledger.functions.values import any_of
from shiftledger.operators.frames import with_columns_evaluated_once
from shiftledger.schemas import (
    ATTENDANCE_FEED,
    CLOCK_FIELDS,
    EMPLOYEE_FEED,
    MINUTE_FIELDS,
    NAME_FIELDS,
    Feed,
)

MAX_FIELD_BYTES = 1024

DAMAGED_BYTES = "DAMAGED_BYTES"


def raw_field(feed: Feed, name: str) -> Column:
    """Return a field's raw value from a split or parsed line, or null if the line is too short."""
    return get("fields", feed.fields.index(name))


def split_lines(lines: DataFrame, feed: Feed) -> DataFrame:
    """Strip the line ending from ``line_text`` and add the ``fields`` array."""
    text = col("line_text")
    stripped = lines.withColumn("line_text", fields.line_text(text))
    return with_columns_evaluated_once(
        stripped, {"fields": fields.split_fields(text, len(feed.fields))}
    )


def parse_lines(lines: DataFrame, feed: Feed) -> DataFrame:
    """Add the feed's fields as typed columns, the ``employee_id`` key and a rejection ``reason``.

    No lines are dropped: ``reason`` is the first validation error, or null for a valid line. Clock
    fields do not affect validation and are parsed by ``with_clock_times``. For invalid UTF-8, the
    raw bytes are kept in ``line_bytes`` and ``line_text`` is sanitised. Supports streaming input.
    """
    columns = _employee_columns() if feed is EMPLOYEE_FEED else _attendance_columns()
    text = col("line_text")
    utf8_cols = {
        "line_bytes": bytes_if_invalid_utf8(text),
        "line_text": make_valid_utf8(text),
    }
    return with_columns_evaluated_once(
        split_lines(lines.withColumns(utf8_cols), feed), columns
    )


def with_clock_minutes(parsed: DataFrame) -> DataFrame:
    """Add the four attendance clock fields as minutes, null where missing or invalid."""
    return with_columns_evaluated_once(parsed, _clock_minutes())


def with_clock_times(parsed: DataFrame) -> DataFrame:
    """Add the four attendance clock fields in the ``HH:MM`` format used by the tables."""
    formatted_times = {name: format_minutes(col(name)) for name in CLOCK_FIELDS}
    return with_clock_minutes(parsed).withColumns(formatted_times)


def key_columns(id_a: Column, output_col: str = "employee_id") -> dict[str, Column]:
    """Derive ``id_number`` and the key from a sender ID, for ``with_columns_evaluated_once``."""
    return {
        "id_number": ids.six_digit_number(id_a),
        output_col: ids.employee_key(id_a, col("id_number")),
    }


def accepted(parsed: DataFrame) -> DataFrame:
    return parsed.filter(col("reason").isNull())


def rejected(parsed: DataFrame) -> DataFrame:
    return parsed.filter(col("reason").isNotNull())


@cache
def _employee_columns() -> dict[str, Column]:
    """Build employee columns. Allow blank IDs and any integer flag; empty flags/names are null."""
    raw = _raw_fields(EMPLOYEE_FEED)
    reason = (
        _layout_error(raw)
        .when(col("is_valid").isNull() & (raw["is_valid"] != ""), "BAD_NUMBER")
        .when(col("employee_id").isNull(), "BAD_ID")
    )
    return {
        **key_columns(raw["employee_id_a"]),
        **{
            name: unescape_name(fields.null_if_empty(raw[name])) for name in NAME_FIELDS
        },
        "is_valid": fields.to_number(raw["is_valid"]),
        "reason": reason,
    }


@cache
def _attendance_columns() -> dict[str, Column]:
    """Build attendance columns. Invalid breaks reject a line even if schedules are not loaded."""
    raw = _raw_fields(ATTENDANCE_FEED)
    reason = (
        _layout_error(raw)
        .when(col("attendance_date").isNull(), "BAD_DATE")
        .when(any_of(col(name).isNull() for name in MINUTE_FIELDS), "BAD_NUMBER")
        .when(raw["employee_id_a"] == "", "MISSING_ID")
        .when(col("employee_id").isNull(), "BAD_ID")
    )
    return {
        **key_columns(raw["employee_id_a"]),
        "attendance_date": fields.to_date(raw["attendance_date"]),
        "attendance_type_code": fields.null_if_empty(raw["attendance_type_code"]),
        **{name: fields.to_duration(raw[name]) for name in MINUTE_FIELDS},
        "reason": reason,
    }


@cache
def _clock_minutes() -> dict[str, Column]:
    return {
        name: fields.to_number(raw_field(ATTENDANCE_FEED, name))
        for name in CLOCK_FIELDS
    }


def _raw_fields(feed: Feed) -> dict[str, Column]:
    return {name: raw_field(feed, name) for name in feed.fields}


def _layout_error(raw: dict[str, Column]) -> Column:
    """Start a ``when`` chain with the validation checks common to both feed layouts."""
    longest_field_bytes = greatest(*(octet_length(field) for field in raw.values()))
    too_long = (octet_length(raw["employee_id_b"]) > ids.MAX_KEY_BYTES) | (
        (octet_length("line_text") > MAX_FIELD_BYTES)
        & (longest_field_bytes > MAX_FIELD_BYTES)
    )
    return (
        when(col("line_bytes").isNotNull(), DAMAGED_BYTES)
        .when(size("fields") < len(raw), "SHORT_ROW")
        .when(too_long, "FIELD_TOO_LONG")
    )
