"""Column helpers for minute values, aggregation and row comparison."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit


def or_zero(value: Column | str) -> Column:
    return coalesce(value, lit(0))


def clamp_non_negative(value: Column | str) -> Column:
    """Replace null and negative values with 0."""
    return greatest(value, lit(0))


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 for empty or all-null input."""
    return or_zero(F.sum(value))


def sum_columns(column_names: Iterable[str]) -> list[Column]:
    """Return the ``total`` of each column, aliased to its original name."""
    return [total(name).alias(name) for name in column_names]


def worked() -> Column:
    """Return whether an attendance row has positive working minutes."""
    return col("working_minutes") > 0


def any_of(conditions: Iterable[Column]) -> Column:
    """Build a balanced OR tree so that thousands of conditions do not nest too deeply for Spark."""
    conditions = list(conditions) or [lit(False)]
    mid = len(conditions) // 2
    return any_of(conditions[:mid]) | any_of(conditions[mid:]) if mid else conditions[0]


def is_distinct_from(left: Column, right: Column) -> Column:
    """Test for null-safe inequality: two nulls compare equal, including inside structs."""
    return ~left.eqNullSafe(right)
