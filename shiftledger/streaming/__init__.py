"""Streaming jobs that update tables incrementally and resume after a restart."""

from shiftledger.streaming.admission import (
    stream_admit_deliveries,
    stream_delivery_status,
)
from shiftledger.streaming.attendances import (
    stream_distinct_records,
    stream_import_attendances,
)
from shiftledger.streaming.overtime_alerts import stream_overtime_alerts
from shiftledger.streaming.reject_monitor import stream_reject_monitor
from shiftledger.streaming.roster import stream_employee_roster
from shiftledger.streaming.unmatched_shifts import stream_unmatched_shifts

__all__ = [
    "stream_admit_deliveries",
    "stream_delivery_status",
    "stream_distinct_records",
    "stream_employee_roster",
    "stream_import_attendances",
    "stream_overtime_alerts",
    "stream_reject_monitor",
    "stream_unmatched_shifts",
]
