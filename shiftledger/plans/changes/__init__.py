"""Track the changes made by deliveries."""

from shiftledger.plans.changes.attendances import (
    attendance_import_preview,
    correction_lag,
    revert_delivery,
    stale_overwrites,
    unresolved_rejects,
)
from shiftledger.plans.changes.employees import (
    attendance_with_employee_as_of,
    employee_history,
    employee_snapshot_diff,
)

__all__ = [
    "attendance_import_preview",
    "attendance_with_employee_as_of",
    "correction_lag",
    "employee_history",
    "employee_snapshot_diff",
    "revert_delivery",
    "stale_overwrites",
    "unresolved_rejects",
]
