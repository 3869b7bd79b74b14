"""Consistency checks for the stored tables."""

from shiftledger.plans.audits.links import (
    attendance_gaps,
    orphan_rows,
    work_after_deactivation,
)
from shiftledger.plans.audits.minutes import (
    break_rule_audit,
    late_night_audit,
    over_60_audit,
    timecard_exceptions,
    working_minutes_audit,
)
from shiftledger.plans.audits.sample import audit_sample

__all__ = [
    "attendance_gaps",
    "audit_sample",
    "break_rule_audit",
    "late_night_audit",
    "orphan_rows",
    "over_60_audit",
    "timecard_exceptions",
    "work_after_deactivation",
    "working_minutes_audit",
]
