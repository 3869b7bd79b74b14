"""Preview the rows and formatting of an export without writing any files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shiftledger.functions import ids
from shiftledger.functions.dates import Period
from shiftledger.functions.fields import null_if_empty
from shiftledger.functions.names import escape_name, unescape_name
from shiftledger.operators.detail import daily_detail, join_days
from shiftledger.plans import defaults
from shiftledger.schemas import ATTENDANCES, NAME_FIELDS, TIMESTAMPS
from shiftledger.sources.dataset import Dataset


def attendance_detail(
    spark: SparkSession, data_dir: str, period: Period = defaults.PERIOD
) -> DataFrame:
    """Return each employee's days in a period with scheduled and actual times, as stored."""
    return daily_detail(*Dataset(spark, data_dir).daily_tables(period))


def scan_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the key, names and active flag of all employees, including inactive ones."""
    return Dataset(spark, data_dir).employees.drop(*TIMESTAMPS)


def filter_period(
    spark: SparkSession, data_dir: str, period: Period = defaults.PERIOD
) -> DataFrame:
    """List the attendance rows in a period, including its start and end dates."""
    return Dataset(spark, data_dir).read_period(ATTENDANCES, period)


def join_schedules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join the scheduled times and break onto each attendance row; null if unmatched."""
    data = Dataset(spark, data_dir)
    return join_days(data.attendances, data.work_schedules)


def derive_export_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee's ID A for both standard and reimportable exports."""
    employee_id = col("employee_id")
    return Dataset(spark, data_dir).employees.select(
        employee_id.alias("employee_id_b"),
        null_if_empty(ids.exported_id(employee_id)).alias("employee_id_a"),
        ids.reimportable_id(employee_id).alias("reimportable_id_a"),
    )


def recode_name_delimiters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee's names as escaped on export and as unescaped on reimport."""
    escaped = {name: escape_name(col(name)) for name in NAME_FIELDS}
    return Dataset(spark, data_dir).employees.select(
        "employee_id",
        *(field.alias(f"sent_{name}") for name, field in escaped.items()),
        *(
            unescape_name(null_if_empty(field)).alias(f"loaded_{name}")
            for name, field in escaped.items()
        ),
    )
