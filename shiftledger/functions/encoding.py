"""Detect invalid UTF-8. Spark reads invalid bytes into strings as is, but alters them later."""

from pyspark.sql import Column
from pyspark.sql.functions import decode, is_valid_utf8, length, regexp_extract, when

# The well-formed UTF-8 byte sequences, as in table 3-7 of the Unicode Standard.
_UTF8_SEQUENCES = (
    r"[\x00-\x7F]++",
    r"[\xC2-\xDF][\x80-\xBF]",
    r"\xE0[\xA0-\xBF][\x80-\xBF]",
    r"[\xE1-\xEC][\x80-\xBF]{2}",
    r"\xED[\x80-\x9F][\x80-\xBF]",
    r"[\xEE-\xEF][\x80-\xBF]{2}",
    r"\xF0[\x90-\xBF][\x80-\xBF]{2}",
    r"[\xF1-\xF3][\x80-\xBF]{3}",
    r"\xF4[\x80-\x8F][\x80-\xBF]{2}",
)


def bytes_if_invalid_utf8(text: Column) -> Column:
    """Return the raw bytes of a string if it is invalid UTF-8, otherwise null."""
    return when(~is_valid_utf8(text), text.cast("binary"))


def valid_utf8_prefix_length(raw_bytes: Column) -> Column:
    """Return the length in bytes of the longest valid UTF-8 prefix."""
    latin1_text = decode(raw_bytes, "ISO-8859-1")
    return length(regexp_extract(latin1_text, f"^(?:{'|'.join(_UTF8_SEQUENCES)})*+", 0))
