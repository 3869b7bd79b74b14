"""Resolve employee key collisions caused by truncating sender numbers to six digits."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, trim, when

from shiftledger.concurrency import run_concurrently
from shiftledger.functions import ids
from shiftledger.functions.values import is_distinct_from
from shiftledger.operators.broadcast import broadcast_if_small
from shiftledger.operators.frames import union_all
from shiftledger.operators.parse import raw_field
from shiftledger.operators.ranking import with_prefix_sum
from shiftledger.operators.skew import salted_lookup, broadcast_or_salted_lookup
from shiftledger.plans.archive import Archive
from shiftledger.schemas import (
    ATTENDANCES,
    DAY_KEY,
    EMPLOYEES,
    FEEDS,
    LINE_KEY,
    LOAD_ORDER,
    STORED_TABLES,
    Feed,
    Table,
)
from shiftledger.sources.warehouse import Warehouse, create_warehouse
from shiftledger.sources.workspace import (
    materialize,
    materialize_with_metrics,
    scratch_folder,
)

NEW_KEYS = Table(
    "new_keys",
    {"old_id": "string", "source_number": "string"},
    {"employee_id": "string"},
)

HIGHEST_NUMBER = 999_999

_FEED_BY_TABLE = dict(zip((EMPLOYEES, ATTENDANCES), FEEDS))


def split_collided_employees(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign unique keys to colliding employees, re-import, and return the affected keys' rows.

    The smallest sender number keeps the existing key, as does the number that key is exported as.
    The others get the lowest unused keys until none remain. ``new_keys`` and both complete repaired
    tables are written to a new warehouse at ``output_dir`` in one commit. ``recovered`` flags the
    rows that a regular import would have overwritten.
    """
    archive = Archive(spark, data_dir)
    repaired = create_warehouse(spark, output_dir)
    with scratch_folder(spark) as scratch:
        lines = {
            t: materialize(_lines_with_source_ids(archive, t, f), scratch)
            for t, f in _FEED_BY_TABLE.items()
        }
        repaired.replace(
            NEW_KEYS, _assign_new_keys(archive, union_all(lines.values()), scratch)
        )

        def load_table(table: Table) -> None:
            new_keys = repaired.read(NEW_KEYS)
            rekeyed = broadcast_or_salted_lookup(
                lines[table], new_keys, NEW_KEYS.keys, LINE_KEY, None, scratch
            )
            rekeyed = rekeyed.withColumn(
                "employee_id", coalesce("employee_id", "old_id")
            )
            repaired.replace(table.traced, archive.merged(table, rekeyed))

        run_concurrently(
            spark, (partial(load_table, table) for table in _FEED_BY_TABLE)
        )
    repaired.commit()
    return _build_split_report(repaired)


def _lines_with_source_ids(archive: Archive, table: Table, feed: Feed) -> DataFrame:
    """Return the accepted lines with their key as ``old_id`` and a nullable ``source_number``."""
    id_a = raw_field(feed, "employee_id_a")
    source_number = when(
        ids.is_numeric_sender_id(id_a), ids.normalize_digits(trim(id_a))
    )
    columns = (
        *LOAD_ORDER,
        *table.keys,
        *table.values,
        source_number.alias("source_number"),
    )
    return (
        archive.accepted(feed)
        .select(*columns)
        .withColumnRenamed("employee_id", "old_id")
    )


def _assign_new_keys(archive: Archive, lines: DataFrame, scratch: str) -> DataFrame:
    """Match employees who need a new key to unused keys by joining on their sorted row index."""

    def with_row_index(rows: DataFrame, *order_by: Column) -> DataFrame:
        return with_prefix_sum(rows, "place", lit(1), order_by, scratch)

    source_ids = materialize(lines.select(*NEW_KEYS.keys).distinct(), scratch)
    numeric_id = col("source_number").cast("decimal(20, 0)")
    old_id = col("old_id")
    min_numbers = source_ids.groupBy("old_id").agg(F.min(numeric_id).alias("smallest"))
    to_rekey = salted_lookup(
        source_ids, min_numbers, ["old_id"], ["source_number"], None, scratch
    ).filter(
        (numeric_id > col("smallest"))
        & (col("source_number") != ids.exported_id(old_id))
    )
    to_rekey, rekey_metrics = materialize_with_metrics(
        to_rekey, {"count": count("*")}, scratch
    )

    stored_keys = (archive.read(table).select("employee_id") for table in STORED_TABLES)
    used_keys = union_all(
        [source_ids.select(old_id.alias("employee_id")), *stored_keys]
    ).distinct()
    used_keys, used_metrics = materialize_with_metrics(
        used_keys, {"count": count("*")}, scratch
    )
    numbers = archive.spark.range(
        1, min(rekey_metrics["count"] + used_metrics["count"], HIGHEST_NUMBER) + 1
    )
    candidate_keys = numbers.select(ids.key_from_number(col("id")).alias("employee_id"))
    unused_keys = candidate_keys.join(used_keys, "employee_id", "anti")
    return with_row_index(to_rekey, old_id, numeric_id).join(
        with_row_index(unused_keys, col("employee_id")), "place"
    )


def _build_split_report(repaired: Warehouse) -> DataFrame:
    """Return the rows of each key ``family``: an original key and the new keys split from it."""
    new_keys = repaired.read(NEW_KEYS)
    original_keys = new_keys.select(col("old_id").alias("employee_id")).distinct()
    members = union_all([new_keys, original_keys]).withColumn(
        "family", coalesce("old_id", "employee_id")
    )
    rows = union_all(
        repaired.read(table.traced).withColumn("table_name", lit(table.name))
        for table in _FEED_BY_TABLE
    ).join(broadcast_if_small(members), "employee_id")

    lineage = struct("last_update_date", "last_delivery_id", "last_line_no")
    source_line = when(col("last_delivery_id").isNotNull(), lineage)
    collision_key = struct("table_name", "family", "attendance_date")
    rows = materialize(rows.withColumn("shared", collision_key))
    # A regular import keeps only the latest source line per table, key family and date.
    latest_lines = rows.groupBy("shared").agg(F.max(source_line).alias("winner"))
    return salted_lookup(rows, latest_lines, ["shared"], ["employee_id"]).select(
        "table_name",
        *DAY_KEY,
        *NEW_KEYS.keys,
        *EMPLOYEES.values,
        *ATTENDANCES.values,
        is_distinct_from(source_line, col("winner")).alias("recovered"),
    )
