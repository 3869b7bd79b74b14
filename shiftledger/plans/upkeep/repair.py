"""Repair and replay quarantined lines that have only formatting errors."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    forall,
    length,
    lit,
    split,
    substr,
    transform,
    translate,
    when,
)

from shiftledger.operators.broadcast import broadcast_if_small
from shiftledger.operators.frames import union_all
from shiftledger.operators.parse import DAMAGED_BYTES, accepted
from shiftledger.operators.rewrite import upsert
from shiftledger.plans.archive import Archive
from shiftledger.plans.imports.from_archive import import_archive
from shiftledger.plans.imports.run import parsed_for
from shiftledger.schemas import (
    ATTENDANCES,
    DAY_KEY,
    EMPLOYEES,
    FEEDS,
    IMPORT_LOG,
    LINE_KEY,
    LOAD_ORDER,
    NAME_FIELDS,
    REJECTS,
    Feed,
    Table,
)
from shiftledger.sources.warehouse import Warehouse
from shiftledger.sources.workspace import materialize, scratch_folder

REPAIR_LOG = Table(
    "repair_log",
    REJECTS.keys,
    dict.fromkeys(("repaired_text", "old_reason", "new_reason", "outcome"), "string")
    | DAY_KEY,
)

_FREE_TEXT_FIELDS = (*NAME_FIELDS, "attendance_type_code")


def replay_repaired_rejects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Import the deliveries, repair and replay the rejected lines, and return the repair log."""
    warehouse = import_archive(Archive(spark, data_dir), output_dir)
    repair_rejects(warehouse)
    return warehouse.read(REPAIR_LOG)


def repair_rejects(warehouse: Warehouse) -> None:
    """Attempt to repair each of a warehouse's ``rejects`` once, and commit the resulting changes.

    A repaired line keeps its original position in load order, so it never overwrites a later one.
    Lines that are still invalid stay quarantined unchanged. So do lines that were not valid UTF-8:
    their text now parses, but contains replacement characters instead of the original ones.
    """
    join_keys = list(REJECTS.keys)
    rejects = warehouse.read(REJECTS)
    pending = rejects.join(warehouse.read(REPAIR_LOG), join_keys, "left_anti")
    if pending.isEmpty():
        return
    with scratch_folder(warehouse.spark) as scratch:
        received_times = warehouse.read(IMPORT_LOG).select("delivery_id", "received_at")
        pending = pending.join(
            broadcast_if_small(received_times, scratch), "delivery_id"
        )
        outcomes = union_all(
            _replay_rejects(
                warehouse,
                feed,
                table,
                pending.filter(col("feed") == feed.name),
                scratch,
            )
            for feed, table in zip(FEEDS, (EMPLOYEES, ATTENDANCES))
        )
        warehouse.append(REPAIR_LOG, outcomes)
    loaded = warehouse.read(REPAIR_LOG).filter(col("new_reason").isNull())
    warehouse.replace(REJECTS, rejects.join(loaded, join_keys, "left_anti"))
    warehouse.commit()


def repaired_text(text: Column, feed: Feed) -> Column:
    """Unquote a fully quoted line, clear ID B, and normalize digits and spaces outside free text."""
    raw_fields = split(text, ",")
    all_quoted = forall(raw_fields, lambda field: field.rlike(r'(?s)^".*"\z'))
    unquoted = transform(
        raw_fields, lambda field: substr(field, lit(2), length(field) - 2)
    )
    free_text_indices = [
        index for index, name in enumerate(feed.fields) if name in _FREE_TEXT_FIELDS
    ]

    def normalize_field(field: Column, index: Column) -> Column:
        return (
            when(index == feed.fields.index("employee_id_b"), "")
            .when(index.isin(free_text_indices), field)
            .otherwise(translate(field, "０１２３４５６７８９\t\u3000", "0123456789  "))
        )

    return array_join(
        transform(when(all_quoted, unquoted).otherwise(raw_fields), normalize_field),
        ",",
    )


def _replay_rejects(
    warehouse: Warehouse, feed: Feed, table: Table, rejects: DataFrame, scratch: str
) -> DataFrame:
    text = repaired_text(col("line_text"), feed).alias("repaired_text")
    repaired = rejects.select(*LOAD_ORDER, col("reason").alias("old_reason"), text)
    lines = parsed_for(
        feed, [table], repaired.withColumn("line_text", col("repaired_text"))
    )
    encoding_error = when(col("old_reason") == DAMAGED_BYTES, DAMAGED_BYTES)
    lines = materialize(
        lines.withColumn("reason", coalesce(encoding_error, "reason")), scratch
    )
    valid_lines = accepted(lines)
    upsert(warehouse, table, valid_lines, scratch)

    partitions = warehouse.parts_of(table, valid_lines)
    applied_lines = warehouse.read(table.traced, partitions).select(
        "last_delivery_id", "last_line_no"
    )
    applied_lines = applied_lines.toDF(*LINE_KEY).withColumn("wins", lit(True))
    is_valid = col("reason").isNull()
    outcome = (
        when(~is_valid, "still_rejected")
        .when(col("wins"), "applied")
        .otherwise("superseded")
    )
    return lines.join(applied_lines, list(LINE_KEY), "left").withColumns(
        {
            "new_reason": col("reason"),
            "outcome": outcome,
            **{key: when(is_valid, col(key)) for key in table.keys},
        }
    )
