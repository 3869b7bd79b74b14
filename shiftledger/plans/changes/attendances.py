"""Preview, audit and revert the changes that deliveries make to attendance rows."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    datediff,
    desc,
    inline,
    lit,
    struct,
    when,
)

from shiftledger.functions.dates import month_start
from shiftledger.functions.values import is_distinct_from
from shiftledger.operators.history import distinct_states
from shiftledger.operators.merge import (
    select_struct_fields,
    latest_line_agg,
    pack_values,
)
from shiftledger.operators.parse import accepted, raw_field, rejected
from shiftledger.operators.skew import salted_lookup
from shiftledger.plans.archive import Archive
from shiftledger.schemas import (
    ATTENDANCE_FEED,
    ATTENDANCES,
    DAY_KEY,
    LINE_KEY,
    LOAD_ORDER,
)
from shiftledger.sources.workspace import materialize, save_result

_VALUE_COLUMNS = tuple(ATTENDANCES.values)


def attendance_import_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the import: list each stored value it would overwrite, with the source line."""
    archive = Archive(spark, data_dir)
    lines = archive.accepted(ATTENDANCE_FEED)
    latest_lines = lines.groupBy(*DAY_KEY).agg(
        latest_line_agg(_VALUE_COLUMNS).alias("last")
    )
    comparisons = (
        struct(
            lit(name).alias("column_name"),
            col(f"stored.{name}").cast("string").alias("old_value"),
            col(f"last.{name}").cast("string").alias("new_value"),
        )
        for name in _VALUE_COLUMNS
    )
    return (
        latest_lines.join(
            pack_values(ATTENDANCES, archive.within_reach(ATTENDANCES)), list(DAY_KEY)
        )
        .filter(
            is_distinct_from(
                col("stored"), select_struct_fields("last", _VALUE_COLUMNS)
            )
        )
        .select(
            *DAY_KEY, inline(array(*comparisons)), "last.delivery_id", "last.line_no"
        )
        .filter(is_distinct_from(col("old_value"), col("new_value")))
    )


def stale_overwrites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days for which a late-arriving delivery overwrote more recently extracted values."""
    by_freshness = struct("extracted_at", *LOAD_ORDER, *_VALUE_COLUMNS)
    output_columns = [
        col(f"{prefix}.{name}").alias(f"{prefix}_{name}")
        for prefix in ("winner", "freshest")
        for name in (*LINE_KEY, "working_minutes")
    ]
    return (
        Archive(spark, data_dir)
        .accepted(ATTENDANCE_FEED)
        .groupBy(*DAY_KEY)
        .agg(
            latest_line_agg(["extracted_at", *_VALUE_COLUMNS]).alias("winner"),
            F.max(by_freshness).alias("freshest"),
        )
        .filter(col("winner.extracted_at") < col("freshest.extracted_at"))
        .filter(
            is_distinct_from(
                select_struct_fields("winner", _VALUE_COLUMNS),
                select_struct_fields("freshest", _VALUE_COLUMNS),
            )
        )
        .select(*DAY_KEY, *output_columns)
    )


def revert_delivery(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    delivery_id: int | None = None,
) -> DataFrame:
    """Write the attendances rebuilt without one delivery, and return the rows that differ.

    Defaults to the delivery with the most accepted attendance lines. Changes from all other
    deliveries, earlier or later, are preserved.
    """
    archive = Archive(spark, data_dir)
    lines = materialize(
        archive.accepted(ATTENDANCE_FEED).select(*LOAD_ORDER, *DAY_KEY, *_VALUE_COLUMNS)
    )
    if delivery_id is None:
        line_counts = lines.groupBy("delivery_id").count()
        largest = line_counts.orderBy(desc("count"), "delivery_id").first()
        delivery_id = largest and largest.delivery_id
    reverted_id = lit(delivery_id).cast("bigint")
    is_retained = col("delivery_id") != reverted_id

    repaired = archive.merged(ATTENDANCES, lines.filter(is_retained))
    save_result(repaired.select(*ATTENDANCES.columns), ATTENDANCES.name, output_dir)

    restored = when(col("kept").isNull(), col("stored")).otherwise(
        select_struct_fields("kept", _VALUE_COLUMNS)
    )
    return (
        lines.groupBy(*DAY_KEY)
        .agg(
            latest_line_agg(_VALUE_COLUMNS).alias("last"),
            latest_line_agg(_VALUE_COLUMNS, among=is_retained).alias("kept"),
        )
        .filter(col("last.delivery_id") == reverted_id)
        .join(
            pack_values(ATTENDANCES, archive.within_reach(ATTENDANCES)),
            list(DAY_KEY),
            "left",
        )
        .withColumn("restored", restored)
        .filter(
            is_distinct_from(
                col("restored"), select_struct_fields("last", _VALUE_COLUMNS)
            )
        )
        .select(
            *DAY_KEY,
            when(col("restored").isNull(), "delete")
            .otherwise("restore")
            .alias("repair"),
            "restored.*",
            col("kept.delivery_id").alias("source_delivery_id"),
        )
    )


def correction_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the lag from attendance date to last change, to help decide when to close a month."""
    archive = Archive(spark, data_dir)
    stored = archive.within_reach(ATTENDANCES)
    states = distinct_states(ATTENDANCES, stored, archive.accepted(ATTENDANCE_FEED))
    lag = datediff(F.max("received_at").cast("date"), "attendance_date")
    month_window = Window.partitionBy("month_start")
    cumulative_count = F.sum("record_count").over(month_window.orderBy("lag_days"))
    return (
        states.filter(col("received_at").isNotNull())
        .groupBy(*DAY_KEY)
        .agg(lag.alias("lag_days"), count("*").alias("changes"))
        .groupBy(month_start(), "lag_days")
        .agg(count("*").alias("record_count"), F.sum("changes").alias("change_count"))
        .withColumn(
            "settled_share", cumulative_count / F.sum("record_count").over(month_window)
        )
    )


def unresolved_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the employee days that need resending: a rejected line has no later accepted line.

    ``impact`` is ``stale`` if the tables hold older values for the day, else ``missing``.
    """
    archive = Archive(spark, data_dir)
    keyed_lines = (
        archive.parsed(ATTENDANCE_FEED)
        .filter(raw_field(ATTENDANCE_FEED, "employee_id_a") != "")
        .dropna(subset=list(DAY_KEY))
    )
    lines = materialize(keyed_lines.select(*DAY_KEY, *LOAD_ORDER, "reason"))
    latest_accepted = (
        accepted(lines).groupBy(*DAY_KEY).agg(latest_line_agg().alias("last_good"))
    )
    unresolved_days = (
        salted_lookup(rejected(lines), latest_accepted, list(DAY_KEY), list(LINE_KEY))
        .filter(col("last_good").isNull() | (struct(*LOAD_ORDER) > col("last_good")))
        .groupBy(*DAY_KEY)
        .agg(
            count("*").alias("open_lines"),
            latest_line_agg(["reason"]).alias("last"),
            (count("last_good") > 0).alias("was_loaded"),
        )
    )
    stored = archive.within_reach(ATTENDANCES).select(
        *DAY_KEY, lit(True).alias("was_stored")
    )
    impact = when(col("was_loaded") | col("was_stored"), "stale").otherwise("missing")
    return (
        unresolved_days.join(stored, list(DAY_KEY), "left")
        .select(*DAY_KEY, "open_lines", "last.*", impact.alias("impact"))
        .drop("received_at")
    )
