"""Read-only validation and profiling of the feeds."""

from shiftledger.plans.feeds.drift import delivery_value_drift
from shiftledger.plans.feeds.files import (
    check_feed_headers,
    feed_line_counts,
    repeated_files,
)
from shiftledger.plans.feeds.lines import (
    clock_time_warnings,
    convert_shift_times,
    default_missing_minutes,
    drop_keyless_attendances,
    latest_attendance_lines,
    parse_attendance_feed,
    parse_employee_feed,
    quarantine_rejects,
)
from shiftledger.plans.feeds.profile import feed_field_profile, heavy_feed_ids

__all__ = [
    "check_feed_headers",
    "clock_time_warnings",
    "convert_shift_times",
    "default_missing_minutes",
    "delivery_value_drift",
    "drop_keyless_attendances",
    "feed_field_profile",
    "feed_line_counts",
    "heavy_feed_ids",
    "latest_attendance_lines",
    "parse_attendance_feed",
    "parse_employee_feed",
    "quarantine_rejects",
    "repeated_files",
]
