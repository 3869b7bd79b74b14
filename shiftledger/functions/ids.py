"""Convert between the sender's employee numbers (ID A) and stored keys (ID B).

A standard key is ``H``, six digits and a check digit: number 123 is stored as ``H0001232``.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    lpad,
    ltrim,
    octet_length,
    pmod,
    substr,
    substring,
    trim,
    when,
)

KEY_PREFIX = "H"
MAX_KEY_BYTES = 8

# Keys generated from a blank ID and the number 0. They do not identify a specific employee.
PLACEHOLDER_KEYS = ("H", "H0000000")

_NUMERIC_SENDER_ID = r"^ *[0-9]{1,20} *\z"
_KEY_PATTERN = r"^H[0-9]{7}\z"


def key_from_number(number: Column) -> Column:
    """Build the standard key for an int from 0 to 999999.

    The Luhn-style check digit makes the digit sum a multiple of ten. The first digit of each
    pair is doubled, and a two-digit product contributes the sum of its digits.
    """
    checksum = lit(0)
    for divisor in (10_000, 100, 1):
        pair = (number / divisor).cast("int") % 100
        checksum = (
            checksum + (pair / 10).cast("int") * 2 + (pair >= 50).cast("int") + pair
        )
    digits = (number * 10 + pmod(-checksum, lit(10))).cast("string")
    return concat(lit(KEY_PREFIX), lpad(digits, 7, "0"))


def is_numeric_sender_id(id_a: Column) -> Column:
    return id_a.rlike(_NUMERIC_SENDER_ID)


def six_digit_number(id_a: Column) -> Column:
    """Return the first six digits of a numeric ID (the part used in its key), otherwise null."""
    return when(is_numeric_sender_id(id_a), substring(trim(id_a), 1, 6).try_cast("int"))


def employee_key(id_a: Column, number: Column) -> Column:
    """Return the stored key for a sender ID and its ``six_digit_number``, or null if invalid.

    Numeric IDs are converted, IDs that already start with ``H`` pass through without check digit
    validation, and blank IDs map to ``H``.
    """
    trimmed = trim(id_a)
    return (
        when(number.isNotNull(), key_from_number(number))
        .when(trimmed == "", KEY_PREFIX)
        .when(_is_passthrough_key(trimmed), trimmed)
    )


def id_form(id_a: Column) -> Column:
    """Classify an ID by how ``employee_key`` handles it: blank, passed, padded, cut or invalid."""
    trimmed = trim(id_a)
    return (
        when(trimmed == "", "blank")
        .when(_is_passthrough_key(trimmed), "passed")
        .when(
            is_numeric_sender_id(id_a),
            when(length(trimmed) > 6, "cut").otherwise("padded"),
        )
        .otherwise("invalid")
    )


def fix_check_digit(key: Column) -> Column:
    """Return the key with its check digit recomputed, or null if it is not in standard format."""
    number = substring(key, 2, 6).try_cast("int")
    return when(key.rlike(_KEY_PATTERN), key_from_number(number))


def exported_id(key: Column) -> Column:
    """Return the ID A for a default export by stripping the key's ``H`` and leading zeros.

    The result may be empty. It retains the check digit, so reimporting it usually creates a
    different employee.
    """
    return _strip_leading_zeros(
        when(key.startswith(KEY_PREFIX), substr(key, lit(2))).otherwise(key)
    )


def reimportable_id(key: Column) -> Column:
    """Return an ID A that round-trips to the same key."""
    return when(
        fix_check_digit(key) == key, normalize_digits(substring(key, 2, 6))
    ).otherwise(key)


def normalize_digits(digits: Column) -> Column:
    """Strip leading zeros, returning ``0`` if all digits are zero."""
    stripped = _strip_leading_zeros(digits)
    return when(stripped == "", "0").otherwise(stripped)


def _strip_leading_zeros(text: Column) -> Column:
    return ltrim(text, lit("0"))


def _is_passthrough_key(trimmed_id: Column) -> Column:
    return trimmed_id.startswith(KEY_PREFIX) & (
        octet_length(trimmed_id) <= MAX_KEY_BYTES
    )
