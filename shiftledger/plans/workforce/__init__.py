"""Reports on working time and headcount."""

from shiftledger.plans.workforce.overtime import (
    long_work_streaks,
    overtime_limit_watch,
    top_overtime_employees,
)
from shiftledger.plans.workforce.shifts import (
    schedule_adherence,
    short_rest_intervals,
    staffing_by_half_hour,
)
from shiftledger.plans.workforce.totals import (
    approx_active_headcount,
    approx_minutes_percentiles,
    attendance_rollup,
    headcount_movements,
)

__all__ = [
    "approx_active_headcount",
    "approx_minutes_percentiles",
    "attendance_rollup",
    "headcount_movements",
    "long_work_streaks",
    "overtime_limit_watch",
    "schedule_adherence",
    "short_rest_intervals",
    "staffing_by_half_hour",
    "top_overtime_employees",
]
