"""Monthly payroll aggregates."""

from shiftledger.plans.payroll.closing import (
    monthly_payroll_totals,
    monthly_timesheet,
    payroll_back_adjustments,
)
from shiftledger.plans.payroll.control_totals import monthly_control_totals

__all__ = [
    "monthly_control_totals",
    "monthly_payroll_totals",
    "monthly_timesheet",
    "payroll_back_adjustments",
]
