"""Reconstruct the change history that is lost when the import overwrites rows."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql.functions import asc_nulls_first, lag, struct

from shiftledger.functions.values import is_distinct_from
from shiftledger.operators.frames import union_all
from shiftledger.operators.merge import latest_line_per_key
from shiftledger.schemas import Table


def state_window(table: Table) -> WindowSpec:
    """Return a per-key window in load order, with the stored row (null ``received_at``) first."""
    return Window.partitionBy(*table.keys).orderBy(
        asc_nulls_first("received_at"), "delivery_id"
    )


def distinct_states(table: Table, existing: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each key's initial state and every state that differs from the previous one.

    States come from the existing row and the key's last line in each delivery. Lines are
    deduplicated first, so each window partition holds at most one row per delivery.
    """
    states = union_all(
        [
            existing.select(*table.keys, *table.values),
            latest_line_per_key(lines, [*table.keys, "delivery_id"], table.values),
        ]
    )
    values = struct(*table.values)
    is_change = is_distinct_from(values, lag(values).over(state_window(table)))
    return (
        states.withColumn("is_change", is_change).filter("is_change").drop("is_change")
    )
