"""Merge employees that are stored under several keys."""

from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, trim, when

from shiftledger.concurrency import run_concurrently
from shiftledger.functions.dates import time_literal
from shiftledger.functions.values import is_distinct_from
from shiftledger.operators.frames import union_all
from shiftledger.operators.graph import connected_components
from shiftledger.operators.parse import raw_field
from shiftledger.operators.skew import salted_lookup, broadcast_or_salted_lookup
from shiftledger.plans.archive import Archive
from shiftledger.plans.identity.duplicates import NAME_KEYS, with_name_keys
from shiftledger.plans.identity.keys import with_reimported_id
from shiftledger.schemas import DAILY_TABLES, DAY_KEY, EMPLOYEE_FEED, EMPLOYEES, Table
from shiftledger.sources.warehouse import Warehouse, create_warehouse
from shiftledger.sources.workspace import materialize

MERGED_KEYS = Table("merged_keys", {"source_id": "string"}, {"employee_id": "string"})


def conflicts_table(table: Table) -> Table:
    """Define the table for daily rows discarded in favor of a row with different values."""
    keys = {"source_id": "string", **table.keys}
    return Table(
        f"clashing_{table.name}",
        keys,
        table.values,
        {**table.audit, "kept_id": "string"},
    )


def merge_duplicate_employees(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Remap the daily rows of duplicate keys to the oldest key, and return each row's outcome.

    Duplicates have matching names and are linked, directly or transitively, by a re-import or by
    ID B. When rows share a date, the surviving key's row is preferred, then the latest updated.
    The four merged tables, ``merged_keys`` and the discarded conflicting rows are written to a new
    warehouse at ``output_dir`` in one commit.
    """
    archive = Archive(spark, data_dir)
    merged = create_warehouse(spark, output_dir)
    survivors = materialize(_survivor_mapping(archive))
    is_merged = col("source_id") != col("employee_id")
    merged.replace(MERGED_KEYS, survivors.filter(is_merged))
    duplicate_ids = merged.read(MERGED_KEYS).select(
        col("source_id").alias("employee_id")
    )
    merged.replace(
        EMPLOYEES, archive.employees.join(duplicate_ids, "employee_id", "left_anti")
    )
    merge_tasks = (
        partial(_merge_daily_table, archive.read(t), t, survivors, merged)
        for t in DAILY_TABLES
    )
    outcomes = union_all(run_concurrently(spark, merge_tasks))
    merged.commit()
    return outcomes.filter(is_merged).select(
        "table_name",
        "source_id",
        "attendance_date",
        "employee_id",
        "kept_id",
        "outcome",
    )


def _survivor_mapping(archive: Archive) -> DataFrame:
    """Map each ``source_id`` that has a duplicate to its group's surviving ``employee_id``."""
    edge_columns = ["source", "target"]
    reimport_matches = with_reimported_id(archive.employees).filter("is_taken")
    id_b = trim(raw_field(EMPLOYEE_FEED, "employee_id_b"))
    edges = reimport_matches.select("employee_id", "reimported_id").toDF(*edge_columns)
    edges = edges.union(archive.accepted(EMPLOYEE_FEED).select("employee_id", id_b))
    edges = materialize(edges.filter(col("source") != col("target")).distinct())

    name = struct(*NAME_KEYS).alias("name")
    names = materialize(with_name_keys(archive.employees).select("employee_id", name))
    for endpoint in edge_columns:
        edges = broadcast_or_salted_lookup(
            edges, names.toDF(endpoint, f"{endpoint}_name"), [endpoint], edge_columns
        )
    components = connected_components(
        edges.filter(col("source_name") == col("target_name"))
    )

    members = components.join(archive.employees, col("node") == col("employee_id"))
    oldest_id = F.min(struct(*_nulls_last_key(col("creation_date")), "employee_id"))[
        "employee_id"
    ]
    survivors = members.groupBy("root").agg(oldest_id.alias("employee_id"))
    return salted_lookup(components, survivors, ["root"], ["node"]).select(
        col("node").alias("source_id"), "employee_id"
    )


def _merge_daily_table(
    rows: DataFrame, table: Table, survivors: DataFrame, merged: Warehouse
) -> DataFrame:
    """Write a merged daily table and its conflicts; return duplicate groups' rows with outcomes."""
    rows = rows.withColumnRenamed("employee_id", "source_id")
    rows = broadcast_or_salted_lookup(
        rows, survivors, ["source_id"], ["attendance_date"]
    )
    source_id = col("source_id")
    survivor_id = col("employee_id")
    values = struct(*table.values)
    candidates = materialize(rows.filter(survivor_id.isNotNull()))

    age = time_literal(datetime.max) - col("last_update_date")
    sort_key = struct(
        source_id != survivor_id,
        *_nulls_last_key(age),
        source_id,
        values.alias("values"),
    )
    winners = candidates.groupBy(*DAY_KEY).agg(F.min(sort_key).alias("winner"))
    outcome = (
        when(source_id == col("winner.source_id"), "moved")
        .when(is_distinct_from(values, col("winner.values")), "clash")
        .otherwise("identical")
    )
    resolved = materialize(
        salted_lookup(candidates, winners, DAY_KEY, ["source_id"])
        .withColumns({"kept_id": col("winner.source_id"), "outcome": outcome})
        .drop("winner")
    )
    unaffected = rows.filter(survivor_id.isNull()).withColumn("employee_id", source_id)
    merged.replace(
        table, union_all([unaffected, resolved.filter(col("outcome") == "moved")])
    )
    merged.replace(conflicts_table(table), resolved.filter(col("outcome") == "clash"))
    return resolved.withColumn("table_name", lit(table.name))


def _nulls_last_key(value: Column) -> tuple[Column, Column]:
    return value.isNull(), value
