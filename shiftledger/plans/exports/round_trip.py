"""Validate an export by reimporting it and comparing the result with the stored tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    explode_outer,
    lit,
    struct,
    when,
)

from shiftledger.functions.values import is_distinct_from
from shiftledger.operators.detail import daily_detail
from shiftledger.operators.export_lines import export_line
from shiftledger.operators.frames import union_all
from shiftledger.operators.merge import pack_values
from shiftledger.plans import defaults
from shiftledger.plans.exports.period import file_name, write_feed_files
from shiftledger.plans.imports.from_files import import_delivery
from shiftledger.schemas import (
    ATTENDANCE_FEED,
    DAY_KEY,
    EMPLOYEE_FEED,
    FEEDS,
    STORED_TABLES,
    Table,
)
from shiftledger.sources.dataset import Dataset
from shiftledger.sources.warehouse import create_warehouse
from shiftledger.sources.workspace import new_folder_path


def export_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load a reimportable export of the full history into empty tables and return the mismatches.

    Both files and the ``reloaded`` warehouse are written to ``output_dir``. The files are sorted by
    key, so if two keys collide after conversion, the row with the greater key takes precedence.
    """
    stored = Dataset(spark, data_dir)
    folder = output_dir or new_folder_path(spark, "round-trip")
    root = create_warehouse(spark, f"{folder}/reloaded").root
    rows_by_feed = {
        EMPLOYEE_FEED: stored.employees.orderBy("employee_id"),
        ATTENDANCE_FEED: daily_detail(*stored.daily_tables()).orderBy(*DAY_KEY),
    }
    lines = {
        feed: rows_by_feed[feed].select(export_line(feed, reimportable=True))
        for feed in FEEDS
    }
    write_feed_files(spark, lines, folder, defaults.RUN_TIME)
    file_names = (file_name(feed, defaults.RUN_TIME) for feed in FEEDS)
    import_delivery(spark, root, folder, *file_names, load_shifts=True)

    reloaded = Dataset(spark, root)
    mismatches = union_all(
        _find_mismatches(t, stored.read(t), reloaded.read(t)) for t in STORED_TABLES
    )
    return mismatches.select("table_name", *DAY_KEY, "problem", "change.*")


def _find_mismatches(table: Table, stored: DataFrame, reloaded: DataFrame) -> DataFrame:
    before, after = col("stored"), col("returned")

    def diff_column(name: str) -> Column:
        diff = struct(
            lit(name).alias("column_name"),
            before[name].cast("string").alias("stored_value"),
            after[name].cast("string").alias("returned_value"),
        )
        return when(is_distinct_from(before[name], after[name]), diff)

    row_problem = when(after.isNull(), "row_lost").when(before.isNull(), "row_added")
    column_diffs = when(
        row_problem.isNull(), array_compact(array(*map(diff_column, table.values)))
    )
    return (
        pack_values(table, stored)
        .join(pack_values(table, reloaded, "returned"), list(table.keys), "full")
        .filter(is_distinct_from(before, after))
        .select(
            lit(table.name).alias("table_name"),
            *table.keys,
            row_problem.otherwise("value_changed").alias("problem"),
            explode_outer(column_diffs).alias("change"),
        )
    )
