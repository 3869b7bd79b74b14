"""Clock time helpers. Feeds use minutes after midnight; tables store ``HH:MM`` strings.

Hours do not wrap at midnight, so ``31:00`` means 07:00 on the next day.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    floor,
    lit,
    lpad,
    make_dt_interval,
    substring,
    when,
)

MINUTES_PER_DAY = 1440

# Exclusive limit in minutes: a two-digit hour can represent at most 99:59.
CLOCK_LIMIT = 6000

_TIME_PATTERN = r"^[0-9]{2}:[0-5][0-9]\z"


def format_minutes(minutes: Column) -> Column:
    """Format minutes as ``HH:MM``. The two-character fields corrupt out-of-range values."""
    hours = floor(minutes / 60).cast("string")
    minute_of_hour = (minutes % 60).cast("string")
    return concat(lpad(hours, 2, "0"), lit(":"), lpad(minute_of_hour, 2, "0"))


def is_valid_time(time: Column) -> Column:
    return time.rlike(_TIME_PATTERN)


def clock_minutes(time: Column) -> Column:
    """Parse ``HH:MM`` into minutes after midnight, or null if missing or malformed."""
    hours, minutes = (substring(time, start, 2).try_cast("int") for start in (1, 4))
    return when(is_valid_time(time), hours * 60 + minutes)


def span_minutes(start_minute: Column, end_minute: Column) -> Column:
    """Return the shift duration, or null if a bound is missing or the duration is not positive."""
    return when(end_minute > start_minute, end_minute - start_minute)


def timestamp_at_minute(day: Column, minute: Column) -> Column:
    """Return the local timestamp ``minute`` minutes after the start of ``day``."""
    return day.cast("timestamp_ntz") + make_dt_interval(mins=minute)
