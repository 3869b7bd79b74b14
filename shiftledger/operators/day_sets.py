"""Represent sets of days within a month as bitmasks, with bit 0 as the first day.

This allows checking which days are present without joining the daily tables. Partial aggregation
builds one bitmask per table, so each task shuffles only one row per employee and month.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, date_add, dayofmonth

from shiftledger.functions import bits
from shiftledger.functions.dates import month_start
from shiftledger.functions.values import or_zero
from shiftledger.operators.frames import union_all
from shiftledger.schemas import MONTH_KEY


def day_bitmask() -> Column:
    """Return a bitmask with only the bit for the row's ``attendance_date`` set."""
    return bits.only(dayofmonth("attendance_date") - 1)


def monthly_day_bitmasks(**tables: DataFrame) -> DataFrame:
    """Return bitmasks of the days present per employee and month, one column per table name."""
    day_mask = day_bitmask()
    daily_masks = union_all(
        df.select("employee_id", month_start(), day_mask.alias(name))
        for name, df in tables.items()
    )
    return daily_masks.groupBy(*MONTH_KEY).agg(
        *(or_zero(bit_or(name)).alias(name) for name in tables)
    )


def bit_position_to_date(position: Column) -> Column:
    """Convert a bit position to the corresponding date in the row's month."""
    return date_add("month_start", position)
