"""Upsert feed lines into a table using one aggregation and one join.

The result is equivalent to applying the lines sequentially in load order, regardless of their
arrival order or how they are split across runs.
"""

from collections.abc import Iterable, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    least,
    lit,
    max_by,
    min_by,
    shiftleft,
    shiftright,
    struct,
    when,
)

from shiftledger.functions.values import any_of, is_distinct_from
from shiftledger.operators.frames import union_all
from shiftledger.schemas import CLOCK_FIELDS, LOAD_ORDER, PROVENANCE, Table

# Maps a traced row's last-write columns to the load-order columns of the line that wrote it.
_LAST_WRITE_COLUMNS = {
    "last_update_date": "received_at",
    "last_delivery_id": "delivery_id",
    "last_line_no": "line_no",
}

_ORIGIN_COLUMNS = ("received_at", "delivery_id")

# Low bits of a packed load order that hold the line number. An int rank fits in the high bits.
_LINE_NO_BITS = 32


def latest_line_agg(columns: Iterable[str] = (), among: Column | None = None) -> Column:
    """Return an aggregate of a group's latest line as a struct of its load order and ``columns``.

    If ``among`` is given, only matching lines are considered; the result is null if none match.
    Partial aggregation avoids a bottleneck even when one hot key has a third of all lines.
    """
    line = struct(*LOAD_ORDER, *columns)
    return F.max(line if among is None else when(among, line))


def latest_line_per_key(
    lines: DataFrame, keys: Iterable[str], columns: Iterable[str]
) -> DataFrame:
    """Return the load order and ``columns`` of the latest line for each key."""
    keys, columns = list(keys), list(columns)
    non_key_cols = [
        f"last.{name}" for name in (*LOAD_ORDER, *columns) if name not in keys
    ]
    return (
        lines.groupBy(*keys)
        .agg(latest_line_agg(columns).alias("last"))
        .select(*keys, *non_key_cols)
    )


def select_struct_fields(struct_col: str, field_names: Iterable[str]) -> Column:
    """Select fields of a struct column into a new struct for comparison."""
    return struct(*(col(f"{struct_col}.{name}").alias(name) for name in field_names))


def pack_values(table: Table, df: DataFrame, output_col: str = "stored") -> DataFrame:
    """Select the keys and a struct of values. After an outer join, a null struct means no match."""
    return df.select(*table.keys, struct(*table.values).alias(output_col))


def applies_to_table(table: Table) -> Column:
    """Check if an accepted line applies to ``table``. Schedules and timecards need a clock time."""
    time_cols = [name for name in table.values if name in CLOCK_FIELDS]
    return (
        any_of(col(name).isNotNull() for name in time_cols) if time_cols else lit(True)
    )


def merge_lines(table: Table, existing: DataFrame, lines: DataFrame) -> DataFrame:
    """Upsert accepted ``lines``, returning the ``table.traced`` columns plus ``merge_result``.

    The latest line per key overwrites all values, including with nulls, and sets the last-write
    columns even if no value changes. A new row's creation date is when its first line was received.
    Rows are never deleted. ``merge_result`` is inserted, changed, unchanged or untouched. If
    ``existing`` has provenance columns, late-arriving lines do not overwrite newer data.
    """
    return merge_deduplicated(table, existing, deduplicate_lines(table, lines))


def deduplicate_lines(
    table: Table, lines: DataFrame, dealt_by: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate applicable lines by key, keeping the ``last`` line and the ``first``'s origin.

    Taking the max of a struct requires a sort aggregate. Lines with a ``load_rank`` (their
    delivery's position in load order) are first reduced by a hash aggregate, which needs no sort.
    Lines already partitioned by ``dealt_by``, columns derived from the key, are not reshuffled.
    """
    lines = lines.filter(applies_to_table(table))
    if "load_rank" in lines.columns:
        lines = _pre_aggregate_lines(table, lines)
    else:
        lines = lines.withColumn("origin", struct(*_ORIGIN_COLUMNS))
    latest_line = latest_line_agg(table.values).alias("last")
    return lines.groupBy(*table.keys, *dealt_by).agg(
        latest_line, F.min("origin").alias("first")
    )


def _pre_aggregate_lines(table: Table, lines: DataFrame) -> DataFrame:
    """Keep the latest line and earliest ``origin`` per combination of key and string values.

    Hash aggregation supports only fixed-width buffers, so the load order is packed into one long.
    String columns and any line number bits that do not fit become grouping keys.
    """
    string_cols = [name for name, dtype in table.values.items() if dtype == "string"]
    fixed_width_cols = [
        name for name in (*LOAD_ORDER, *table.values) if name not in string_cols
    ]
    low_bits = col("line_no").bitwiseAND((1 << _LINE_NO_BITS) - 1)
    packed_order = shiftleft(col("load_rank").cast("long"), _LINE_NO_BITS) + low_bits
    origin = struct(*(min_by(name, "order").alias(name) for name in _ORIGIN_COLUMNS))
    return (
        lines.withColumn("order", packed_order)
        .groupBy(*table.keys, *string_cols, shiftright("line_no", _LINE_NO_BITS))
        .agg(
            *(max_by(name, "order").alias(name) for name in fixed_width_cols),
            origin.alias("origin"),
        )
    )


def merge_deduplicated(
    table: Table,
    existing: DataFrame,
    incoming: DataFrame,
    broadcast: bool = False,
    dealt_by: Sequence[str] = (),
) -> DataFrame:
    """Upsert the output of ``deduplicate_lines``; see ``merge_lines``.

    A full outer join shuffles both sides regardless of size. If ``incoming`` is materialized and
    has passed the size check, set ``broadcast``: a left join then updates existing rows without
    shuffling them, and unmatched incoming rows are added with a union.
    """
    keys = list(table.keys)
    missing_provenance = {
        n: lit(None).cast(t) for n, t in PROVENANCE.items() if n not in existing.columns
    }
    target = existing.withColumns({**missing_provenance, "in_table": lit(True)})
    if broadcast:
        # Existing keys are unique, so matches cannot outnumber incoming rows and can be broadcast.
        matched_keys = existing.select(keys).join(F.broadcast(incoming), keys, "semi")
        inserts = incoming.join(F.broadcast(matched_keys), keys, "anti")
        joined = union_all([target.join(F.broadcast(incoming), keys, "left"), inserts])
    else:
        joined = target.join(incoming, [*keys, *dealt_by], "full")
    return joined.select(*_merged_columns(table))


@cache
def _merged_columns(table: Table) -> list[Column]:
    is_new = col("in_table").isNull()
    last_write_order = struct(
        *(col(target).alias(source) for target, source in _LAST_WRITE_COLUMNS.items())
    )
    should_apply = col("last").isNotNull() & (
        col("last_delivery_id").isNull()
        | (select_struct_fields("last", LOAD_ORDER) >= last_write_order)
    )
    column_mapping = {name: name for name in table.values} | _LAST_WRITE_COLUMNS
    creation_date = when(
        is_new | col("inserted_by").isNotNull(),
        least("creation_date", "first.received_at"),
    ).otherwise(col("creation_date"))
    merge_result = (
        when(is_new, "inserted")
        .when(~should_apply, "untouched")
        .when(
            is_distinct_from(
                struct(*table.values), select_struct_fields("last", table.values)
            ),
            "changed",
        )
        .otherwise("unchanged")
    )
    updates = {
        target: when(should_apply, col(f"last.{source}")).otherwise(col(target))
        for target, source in column_mapping.items()
    } | {
        "creation_date": creation_date,
        "inserted_by": when(is_new, col("first.delivery_id")).otherwise(
            col("inserted_by")
        ),
        "merge_result": merge_result,
    }
    output_cols = (*table.traced.columns, "merge_result")
    return [updates.get(name, col(name)).alias(name) for name in output_cols]
