"""Export the stored tables to the external system."""

from shiftledger.plans.exports.bulk import (
    export_monthly_folders,
    export_requested_periods,
)
from shiftledger.plans.exports.incremental import export_changed_since
from shiftledger.plans.exports.round_trip import export_round_trip
from shiftledger.plans.exports.views import (
    attendance_detail,
    derive_export_ids,
    filter_period,
    join_schedules,
    recode_name_delimiters,
    scan_employees,
)

__all__ = [
    "attendance_detail",
    "derive_export_ids",
    "export_changed_since",
    "export_monthly_folders",
    "export_requested_periods",
    "export_round_trip",
    "filter_period",
    "join_schedules",
    "recode_name_delimiters",
    "scan_employees",
]
