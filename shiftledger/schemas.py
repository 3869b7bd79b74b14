"""Table schemas and the two feed file layouts shared by all jobs."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace


@dataclass(frozen=True, eq=False)
class Table:
    """A table schema: key, value and audit columns with their SQL types.

    ``month_of`` names the date column that the warehouse uses for monthly partitioning.
    """

    name: str
    keys: Mapping[str, str]
    values: Mapping[str, str]
    audit: Mapping[str, str] = field(default_factory=dict)
    month_of: str | None = None

    @property
    def columns(self) -> dict[str, str]:
        return {**self.keys, **self.values, **self.audit}

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{name} {sql_type}" for name, sql_type in self.columns.items()
        )

    @property
    def traced(self) -> "Table":
        """This schema plus the provenance columns that link imported rows to their source lines."""
        return replace(self, audit={**self.audit, **PROVENANCE})


@dataclass(frozen=True, eq=False)
class Feed:
    """The layout of one of a delivery's two files, and the archive table for its raw lines."""

    name: str
    header: str
    fields: tuple[str, ...]
    archive: Table

    @property
    def file_column(self) -> str:
        """The column of ``deliveries`` that holds this feed's file name."""
        return f"{self.name}_file"


EMPLOYEE_KEY = {"employee_id": "string"}
DAY_KEY = {"employee_id": "string", "attendance_date": "date"}
MONTH_KEY = {"employee_id": "string", "month_start": "date"}
LINE_KEY = {"delivery_id": "bigint", "line_no": "bigint"}
TIMESTAMPS = {"creation_date": "timestamp_ntz", "last_update_date": "timestamp_ntz"}
PROVENANCE = {
    "inserted_by": "bigint",
    "last_delivery_id": "bigint",
    "last_line_no": "bigint",
}

# The order in which feed lines are applied.
LOAD_ORDER = ("received_at", "delivery_id", "line_no")

DURATIONS = (
    "working_minutes",
    "absence_minutes",
    "over_time_minutes",
    "midnight_working_minutes",
    "over_60_over_time_minutes",
)
PLANNED_TIMES = ("scheduled_start_time", "scheduled_end_time")
CLOCKED_TIMES = ("start_time", "end_time")
CLOCK_FIELDS = PLANNED_TIMES + CLOCKED_TIMES
MINUTE_FIELDS = ("working_minutes", "breaking_minutes", *DURATIONS[1:])
NAME_FIELDS = ("family_name", "given_name")

EMPLOYEES = Table(
    "employees",
    EMPLOYEE_KEY,
    {"family_name": "string", "given_name": "string", "is_valid": "int"},
    TIMESTAMPS,
)
ATTENDANCES = Table(
    "attendances",
    DAY_KEY,
    {"attendance_type_code": "string", **dict.fromkeys(DURATIONS, "int")},
    TIMESTAMPS,
    month_of="attendance_date",
)
WORK_SCHEDULES = Table(
    "work_schedules",
    DAY_KEY,
    {**dict.fromkeys(PLANNED_TIMES, "string"), "breaking_minutes": "int"},
    TIMESTAMPS,
    month_of="attendance_date",
)
TIMECARDS = Table(
    "timecards",
    DAY_KEY,
    dict.fromkeys(CLOCKED_TIMES, "string"),
    TIMESTAMPS,
    month_of="attendance_date",
)
DAILY_TABLES = (ATTENDANCES, WORK_SCHEDULES, TIMECARDS)
STORED_TABLES = (EMPLOYEES, *DAILY_TABLES)

DELIVERIES = Table(
    "deliveries",
    {"delivery_id": "bigint"},
    {
        "extracted_at": "timestamp_ntz",
        "received_at": "timestamp_ntz",
        "employees_file": "string",
        "attendances_file": "string",
    },
)
EXPORT_REQUESTS = Table(
    "export_requests",
    {"request_id": "bigint"},
    {"requested_at": "timestamp_ntz", "date_from": "date", "date_to": "date"},
)
REJECTS = Table(
    "rejects",
    {"feed": "string", **LINE_KEY},
    {"file_name": "string", "line_text": "string", "reason": "string"},
)
DAMAGED_LINES = Table(
    "damaged_lines",
    REJECTS.keys,
    {"file_name": "string", "bad_offset": "int", "line_bytes": "binary"},
)
IMPORT_LOG = Table(
    "import_log",
    {"delivery_id": "bigint"},
    {
        "status": "string",
        "error_code": "int",
        "employee_lines": "bigint",
        "attendance_lines": "bigint",
        "rejected_lines": "bigint",
        "employees_inserted": "bigint",
        "attendances_inserted": "bigint",
        "employees_after": "bigint",
        "attendances_after": "bigint",
    },
    {"received_at": "timestamp_ntz", "failed_file": "string", "run_no": "int"},
)

# Header rows that both systems write and expect. They must match exactly.
EMPLOYEE_HEADER = "社員ID_A,社員ID_B,姓,名,有効フラグ"
ATTENDANCE_HEADER = "社員ID_A,社員ID_B,日付,勤務種別コード,出勤予定時刻,退勤予定時刻,出勤時刻,退勤時刻,稼働時間（分）,休憩時間（分）,遅刻・早退・欠勤時間（分）,時間外時間（分）,深夜稼働時間（分）,60時間超時間外時間（分）"

EMPLOYEE_FEED = Feed(
    "employees",
    EMPLOYEE_HEADER,
    ("employee_id_a", "employee_id_b", *EMPLOYEES.values),
    Table("employee_feed", LINE_KEY, {"line_text": "string"}),
)
ATTENDANCE_FEED = Feed(
    "attendances",
    ATTENDANCE_HEADER,
    (
        "employee_id_a",
        "employee_id_b",
        "attendance_date",
        "attendance_type_code",
        *CLOCK_FIELDS,
        *MINUTE_FIELDS,
    ),
    Table("attendance_feed", LINE_KEY, {"line_text": "string"}),
)
FEEDS = (EMPLOYEE_FEED, ATTENDANCE_FEED)
