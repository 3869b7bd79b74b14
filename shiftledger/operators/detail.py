"""Join daily attendance, schedule and timecard records.

The join key, employee and date, is unique in each table, so the joins cannot skew and each table
is shuffled once. The tables grow at the same rate, so none gets a broadcast hint.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shiftledger.functions.clock import clock_minutes
from shiftledger.operators.frames import with_columns_evaluated_once
from shiftledger.schemas import ATTENDANCE_FEED, DAY_KEY, TIMESTAMPS

DETAIL_COLUMNS = ("employee_id", *ATTENDANCE_FEED.fields[2:])


def join_days(first: DataFrame, *others: DataFrame, how: str = "left") -> DataFrame:
    """Join daily DataFrames on employee and date, dropping their shared timestamp columns."""
    joined = first.drop(*TIMESTAMPS)
    for other in others:
        joined = joined.join(other.drop(*TIMESTAMPS), list(DAY_KEY), how)
    return joined


def daily_detail(
    attendances: DataFrame, schedules: DataFrame, timecards: DataFrame
) -> DataFrame:
    """Return every attendance row with its scheduled and clocked times, null where missing."""
    return join_days(attendances, schedules, timecards).select(*DETAIL_COLUMNS)


def with_minutes(
    shifts: DataFrame, time_cols: tuple[str, str], prefix: str = ""
) -> DataFrame:
    """Add the start and end times in minutes as ``<prefix>start`` and ``<prefix>end``."""
    start, end = (clock_minutes(col(name)) for name in time_cols)
    return with_columns_evaluated_once(
        shifts, {f"{prefix}start": start, f"{prefix}end": end}
    )


def spans(shifts: DataFrame, time_cols: tuple[str, str], prefix: str = "") -> DataFrame:
    """Apply ``with_minutes`` and keep shifts that have valid times and end after they start."""
    parsed = with_minutes(shifts, time_cols, prefix)
    return parsed.filter(col(f"{prefix}end") > col(f"{prefix}start"))
