"""Statistical models trained on the stored history."""

from shiftledger.models.anomalies import attendance_anomaly_scores
from shiftledger.models.clock_out import impute_clock_out
from shiftledger.models.leavers import leaver_risk
from shiftledger.models.overtime_forecast import month_end_overtime_forecast
from shiftledger.models.record_linkage import link_employee_records
from shiftledger.models.type_codes import suggest_type_codes
from shiftledger.models.work_patterns import work_pattern_clusters

__all__ = [
    "attendance_anomaly_scores",
    "impute_clock_out",
    "leaver_risk",
    "link_employee_records",
    "month_end_overtime_forecast",
    "suggest_type_codes",
    "work_pattern_clusters",
]
