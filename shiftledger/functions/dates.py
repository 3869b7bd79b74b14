"""Calendar arithmetic that does not depend on the session's time zone."""

from calendar import monthrange
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, replace, trunc, year


@dataclass(frozen=True)
class Period:
    """An inclusive date range. It is empty if a bound is missing or the bounds are reversed."""

    first: date | None
    last: date | None

    @classmethod
    def from_text(cls, text: str) -> "Period":
        """Parse a period in the form ``2024-05-01/2024-05-31``."""
        first, _, last = text.partition("/")
        return cls(date.fromisoformat(first), date.fromisoformat(last))

    @property
    def is_empty(self) -> bool:
        return self.first is None or self.last is None or self.first > self.last

    def covers(self, day: Column) -> Column:
        if self.is_empty:
            return lit(False)
        return day.between(date_literal(self.first), date_literal(self.last))

    def months(self) -> list[date]:
        """Return the first day of each month that overlaps the period."""
        if self.is_empty:
            return []
        first, last = (day.year * 12 + day.month - 1 for day in (self.first, self.last))
        return [
            date(index // 12, index % 12 + 1, 1) for index in range(first, last + 1)
        ]


def merge_consecutive_months(months: Iterable[date]) -> list[Period]:
    """Merge months, given by their first day, into the fewest periods that cover them exactly."""
    periods: list[Period] = []
    for month in sorted(months):
        is_consecutive = periods and (month - periods[-1].last).days == 1
        first = periods.pop().first if is_consecutive else month
        periods.append(
            Period(first, month.replace(day=monthrange(month.year, month.month)[1]))
        )
    return periods


def date_literal(day: date) -> Column:
    """Create a date literal. Unlike ``lit``, this supports years before 1000."""
    return lit(day.isoformat()).cast("date")


def time_literal(timestamp: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal. Unlike ``lit``, this applies no time zone conversion."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def month_start(day: Column | str = "attendance_date") -> Column:
    """Truncate a date to the first day of its month, aliased as ``month_start``."""
    return trunc(day, "month").alias("month_start")


def month_number(day: Column | str) -> Column:
    """Return a month index that is consecutive across year boundaries."""
    return year(day) * 12 + F.month(day)


def format_date(day: Column, separator: str) -> Column:
    """Format a date as zero-padded year, month and day joined by ``separator``."""
    return replace(day.cast("string"), lit("-"), lit(separator))
