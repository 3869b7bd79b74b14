"""Compute running totals and ranks without moving the whole table to a single partition."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from shiftledger.operators.frames import union_all
from shiftledger.sources.workspace import materialize


def with_prefix_sum(
    df: DataFrame,
    output_col: str,
    value: Column,
    order_by: Sequence[Column],
    scratch: str | None = None,
) -> DataFrame:
    """Add the sum of ``value`` over all preceding rows. ``order_by`` must have no ties.

    Rows are range-partitioned and each partition is summed independently. Only the totals, one
    per shuffle partition, are moved to a single task.
    """
    partitioned = df.repartitionByRange(*order_by).withColumn(
        "_range", spark_partition_id()
    )
    partitioned = materialize(partitioned, scratch)

    def sum_preceding(column: Column, window) -> Column:
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        return coalesce(F.sum(column).over(preceding_window), lit(0))

    offsets = partitioned.groupBy("_range").agg(
        sum_preceding(F.sum(value), Window.orderBy("_range")).alias("_start")
    )
    local_sum = sum_preceding(value, Window.partitionBy("_range").orderBy(*order_by))
    return partitioned.join(broadcast(offsets), "_range").select(
        *df.columns, (col("_start") + local_sum).alias(output_col)
    )


def with_running_aggregates(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    values: Mapping[str, Column],
    agg_func: Callable[[str], Column] = F.sum,
    scratch: str | None = None,
) -> DataFrame:
    """Add a running aggregate of each of ``values`` per group, including the current row.

    Works like a window function but scales to any group size. Large groups are range-partitioned,
    and each range is seeded with one extra row aggregating all preceding ranges. ``agg_func`` must
    be able to combine its own partial results, as sum does. ``df`` should be stored or
    materialized; ties keep their stored order.
    """
    partitioned = df.withColumns({**values, "_row": monotonically_increasing_id()})
    partitioned = partitioned.repartitionByRange(*group_by, *order_by, "_row")
    partitioned = materialize(
        partitioned.withColumn("_range", spark_partition_id()), scratch
    )

    group_window = Window.partitionBy(*group_by).orderBy("_range")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    seed_rows = (
        partitioned.groupBy(*group_by, "_range")
        .agg(*(agg_func(name).alias(name) for name in values))
        .withColumns({name: agg_func(name).over(preceding_window) for name in values})
        .dropna("all", subset=list(values))
    )
    is_input_row = col("_row").isNotNull()
    local_window = Window.partitionBy(*group_by, "_range").orderBy(
        is_input_row, *order_by, "_row"
    )
    running_window = local_window.rowsBetween(Window.unboundedPreceding, 0)
    return (
        union_all([partitioned, seed_rows])
        .withColumns({name: agg_func(name).over(running_window) for name in values})
        .filter(is_input_row)
        .drop("_row", "_range")
    )
