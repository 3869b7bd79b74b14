"""Erase former employees whose records are past the retention period."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, explode, get, lit, trim, when

from shiftledger.concurrency import run_concurrently
from shiftledger.functions import fields
from shiftledger.functions.dates import date_literal
from shiftledger.functions.values import sum_columns
from shiftledger.operators.frames import union_all, with_columns_evaluated_once
from shiftledger.operators.parse import key_columns
from shiftledger.operators.skew import broadcast_or_salted_lookup
from shiftledger.plans import defaults
from shiftledger.plans.archive import Archive
from shiftledger.schemas import ATTENDANCE_FEED, EMPLOYEES, FEEDS, STORED_TABLES, Table
from shiftledger.sources.warehouse import Warehouse, create_warehouse
from shiftledger.sources.workspace import materialize, scratch_folder

ERASURE_LOG = Table(
    "erasure_log",
    {"table_name": "string", "employee_id": "string"},
    {"rows_before": "bigint", "rows_after": "bigint"},
)

_TABLES = (*STORED_TABLES, *(feed.archive for feed in FEEDS))


def erase_former_employees(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cut_off: date = defaults.RETAIN_FROM,
) -> DataFrame:
    """Rewrite all tables and both feeds without former employees, and return a row count log.

    An employee is erased if they are inactive after the import and have no daily records on or
    after ``cut_off``. The cleaned tables and the log are written to a new warehouse at
    ``output_dir`` in one commit; deleting the source tables is left to their owner. In the log, a
    null ``employee_id`` aggregates all other rows.
    """
    archive = Archive(spark, data_dir)
    cleaned = create_warehouse(spark, output_dir)
    with scratch_folder(spark) as scratch:
        due = materialize(_keys_to_erase(archive, cut_off), scratch)
        counts = run_concurrently(
            spark,
            (partial(_erase_from_table, archive, cleaned, t, due) for t in _TABLES),
        )
        default_rows = spark.range(1).withColumn(
            "table_name", explode(lit([t.name for t in _TABLES]))
        )
        log = union_all([union_all(counts).join(due, "owner", "left"), default_rows])
        log = log.groupBy(*ERASURE_LOG.keys).agg(*sum_columns(ERASURE_LOG.values))
        cleaned.replace(ERASURE_LOG, log)
    cleaned.commit()
    return cleaned.read(ERASURE_LOG)


def _keys_to_erase(archive: Archive, cut_off: date) -> DataFrame:
    """Return the keys due for erasure, as both ``owner`` and ``employee_id``."""
    daily_rows = union_all([*archive.daily_tables(), archive.accepted(ATTENDANCE_FEED)])
    recent_ids = daily_rows.filter(
        col("attendance_date") >= date_literal(cut_off)
    ).select("employee_id")
    return (
        archive.imported(EMPLOYEES)
        .filter(col("is_valid") == 0)
        .join(recent_ids.distinct(), "employee_id", "left_anti")
        .select(col("employee_id").alias("owner"), "employee_id")
    )


def _erase_from_table(
    archive: Archive, cleaned: Warehouse, table: Table, due: DataFrame
) -> DataFrame:
    """Write ``table`` without the ``due`` keys; return row counts per owner before and after."""
    source_rows = _with_owner(archive.read(table))
    due = due.withColumnRenamed("employee_id", "due")
    flagged = broadcast_or_salted_lookup(source_rows, due, ["owner"], table.keys)
    cleaned.replace(table, flagged.filter(col("due").isNull()))
    versions = {
        "rows_before": source_rows,
        "rows_after": _with_owner(cleaned.read(table)),
    }
    counts = (
        rows.groupBy("owner").agg(count("*").alias(name))
        for name, rows in versions.items()
    )
    return union_all(counts).withColumn("table_name", lit(table.name))


def _with_owner(rows: DataFrame) -> DataFrame:
    """Add the employee key as ``owner``. Raw data lines use ID A's key, falling back to ID B."""
    if "employee_id" in rows.columns:
        return rows.withColumn("owner", col("employee_id"))
    id_a = get("fields", 0)
    id_b = get("fields", 1)
    id_fields = fields.split_fields(fields.line_text(col("line_text")), 2)
    owner = coalesce(when(id_a != "", col("key")), trim(id_b))
    keyed = with_columns_evaluated_once(
        rows, {"fields": id_fields, **key_columns(id_a, "key")}
    )
    return keyed.select(*rows.columns, when(col("line_no") > 0, owner).alias("owner"))
