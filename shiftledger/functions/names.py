"""Escape names for feed files and normalize them for matching."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, java_method, lit, regexp_replace, replace


def escape_name(name: Column) -> Column:
    """Replace commas with tabs, since feed files do not support quoting."""
    return replace(name, lit(","), lit("\t"))


def unescape_name(field: Column) -> Column:
    """Convert tabs back to commas for storage. Tabs in the original name also become commas."""
    return replace(field, lit("\t"), lit(","))


def name_key(name: Column) -> Column:
    """Build a match key by normalizing width, case, spacing and Unicode form; empty for null.

    Spark has no NFKC function and its ``lower`` depends on the JVM locale, so both steps call
    static methods of libraries that ship with Spark.
    """
    normalized = java_method(
        lit("com.ibm.icu.text.Normalizer"),
        lit("compose"),
        coalesce(name, lit("")),
        lit(True),
    )
    lowercased = java_method(
        lit("org.apache.commons.lang3.StringUtils"), lit("toRootLowerCase"), normalized
    )
    return regexp_replace(lowercased, "[ \t]", "")
