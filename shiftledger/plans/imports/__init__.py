"""Load deliveries into the stored tables."""

from shiftledger.plans.imports.increments import (
    import_into_buckets,
    import_last_delivery,
)
from shiftledger.plans.imports.steps import (
    last_row_wins,
    split_attendance_feed,
    stamp_audit_columns,
    upsert_attendances,
    upsert_employees,
    upsert_timecards,
    upsert_work_schedules,
)

__all__ = [
    "import_into_buckets",
    "import_last_delivery",
    "last_row_wins",
    "split_attendance_feed",
    "stamp_audit_columns",
    "upsert_attendances",
    "upsert_employees",
    "upsert_timecards",
    "upsert_work_schedules",
]
